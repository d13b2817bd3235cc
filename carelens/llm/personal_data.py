"""Find personal data by fixed patterns and by contexts learned from what those find."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.tables import written
from carelens.sources.tables import read_table

# Each expression starts only where a run of its characters starts, or where the match
# before ended, and never gives back characters, so it takes time in proportion to the text.
# Where a match starts with a digit, the digit is tested before what precedes it: few characters are digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?<![0-9][\x20-]?[0-9])(?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
#: Words with a digit, which may be identifiers that no pattern knows.
UNKNOWN = r"(?<![^\s\p{Z}])[^\s\p{Z}0-9]*+[0-9][^\s\p{Z}]*+"
#: Quick tests that every text with a match passes, for patterns that take long to search for.
NEEDED = {"email": "contains(text, '@')", "unknown": "text rlike '[0-9]'"}
#: Characters before an identifier that nearly always hold its context words; where they don't, its whole line is read.
NEAR_CHARS = 48

#: A context needs this many different identifiers of a kind that the patterns know ...
LEAST_SEEDS = 5
#: ... and this confidence, before unknown identifiers in it are believed.
LEAST_CONFIDENCE = 0.9
ROUNDS = 3


def _last_line(text: Column) -> Column:
    return F.substring_index(F.translate(text, "\r\u2028\u2029", "\n\n\n"), "\n", -1)


def _end(gap: Column) -> Column:
    """The end of ``gap``: from a line end, or with two whole words at least, or all of it."""
    near = F.regexp_replace(F.right(gap, F.lit(NEAR_CHARS)), r"^[^\s\p{Z}]++", "")
    enough = (F.length(gap) > NEAR_CHARS) & near.rlike(r"[^\s\p{Z}]++[\s\p{Z}]++[^\s\p{Z}]")
    return F.when(enough, near).otherwise(F.right(gap, F.length(_last_line(gap)) + 1))


def _contexts(before: Column) -> Column:
    """The last word and the last two words on the line that ``before`` ends in, in lower case."""
    line = _last_line(before)
    words = F.trim(F.regexp_replace(F.lower(line), r"[\s\p{Z}]++", " "))
    return F.array_remove(F.array_distinct(F.array(*(F.substring_index(words, " ", -n) for n in (1, 2)))), "")


def _occurrences(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Matches with ``start``, ``end`` (in characters), ``value`` and the words before as ``contexts``."""

    def found(kind: str, pattern: str) -> Column:
        values = F.when(F.expr(NEEDED.get(kind, "true")), F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
        return F.struct(F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern"), values.alias("values"))

    # Few texts have a match of a kind, and only these are cut at the matches.
    kinds = texts.select("id", "text", F.explode(F.array(*(found(k, p) for k, p in patterns.items()))).alias("k")).filter(F.size("k.values") > 0)
    gaps = F.transform(F.split("text", F.col("k.pattern"), -1), lambda g: F.struct(F.length(g).alias("skip"), _end(g).alias("before")))
    rows = kinds.select("id", F.monotonically_increasing_id().alias("row"), "k.kind", F.arrays_zip(gaps.alias("gap"), F.col("k.values").alias("value")).alias("found"))
    each = rows.select("id", "row", "kind", F.posexplode("found").alias("at", "f")).filter("f.value is not null")
    order = Window.partitionBy("row", "kind").orderBy("at")
    end = F.sum(F.col("f.gap.skip") + F.length("f.value")).over(order)
    # Two words before a match may themselves be matches, so the text goes back over two of them.
    earlier = [F.coalesce(F.lag(part, n).over(order), F.lit("")) for n in (2, 1) for part in ("f.gap.before", "f.value")]
    before = F.concat(*earlier, "f.gap.before")
    placed = each.select("id", "row", "kind", (end - F.length("f.value")).alias("start"), end.alias("end"), F.col("f.value").alias("value"), before.alias("before"))
    return placed.withColumn("contexts", _contexts(F.col("before"))).drop("before")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers; shorter numbers are filled up with zeros on the left."""
    even = F.lpad(digits, 20, "0")
    doubled = F.translate(F.regexp_replace(even, "(.).", "$1"), "0123456789", "0246813579")
    single = F.regexp_replace(even, ".(.)", "$1")
    total = F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), lambda s, i: s + F.substring(F.concat(doubled, single), i, F.lit(1)).cast("int"))
    return total % 10 == 0


def known_identifiers(texts: DataFrame) -> DataFrame:
    """Identifiers that match a pattern and its check."""
    digits = _digits(F.col("value"))
    valid = (
        F.when(F.col("kind") == "ip", F.forall(F.split("value", r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) < 4) & F.forall(F.split("value", r"\."), lambda part: F.right(part, F.lit(9)).cast("int") <= 255))
        .when(F.col("kind") == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(F.col("kind") == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )
    return _occurrences(texts, PATTERNS).filter(valid)


def _believed(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contexts with high confidence, and the unknown identifiers (``value``, ``_kind``) that have it too.

    ``pairs`` has each ``context`` and ``value`` that occur together, with
    the identifier's ``known_kind`` or null.
    """
    seeded = pairs.filter("known_kind is not null").groupBy(F.col("known_kind").alias("kind"), "context").count().filter(F.col("count") >= LEAST_SEEDS).drop("count")
    seed = F.col("known_kind").isNotNull()
    confidence = F.when(seed & (F.col("known_kind") == F.col("kind")), 1.0).otherwise(0.0)
    graph = written(pairs.join(seeded, "context").select("kind", "context", "value", seed.alias("seed"), confidence.alias("confidence")), "personal-data-contexts")
    for turn in range(ROUNDS):
        believed = graph.groupBy("kind", "context").agg(F.avg("confidence").alias("_context"))
        mean = graph.join(believed, ["kind", "context"]).groupBy("kind", "value").agg(F.avg("_context").alias("_value"), F.first("seed").alias("_seed"))
        if turn + 1 < ROUNDS:
            graph = graph.join(mean.drop("_seed"), ["kind", "value"]).withColumn("confidence", F.when(F.col("seed"), F.col("confidence")).otherwise(F.col("_value"))).drop("_value")
    identifiers = mean.filter(~F.col("_seed") & (F.col("_value") >= LEAST_CONFIDENCE)).groupBy("value").agg(F.max_by("kind", F.struct("_value", "kind")).alias("_kind"))
    return written(believed.filter(F.col("_context") >= LEAST_CONFIDENCE), "personal-data-believed"), written(identifiers, "personal-data-found")


def learned_identifiers(texts: DataFrame, known: DataFrame) -> DataFrame:
    """Unknown identifiers in contexts that nearly always precede known ones of a kind.

    A context is the word or the two words before an identifier on its line.
    Contexts and identifiers form a graph for each kind.  Known identifiers
    have confidence 1, or 0 if they are of another kind; unknown ones start
    at 0.  In every round a context gets the mean confidence of its different
    identifiers, and an unknown identifier the mean of its contexts.

    Unknown identifiers that end with high confidence then count as known, and
    contexts are derived again from all of them, until no more are added.
    """
    unknown = _occurrences(texts, {"unknown": UNKNOWN})
    value = F.regexp_replace("value", r"[^\p{L}0-9]++$", "")
    unknown = unknown.withColumn("value", value).withColumn("end", F.col("start") + F.length("value")).filter("size(contexts) > 0 and value <> ''")
    spans = known.select("id", F.col("start").alias("_start"), F.col("end").alias("_end"))
    unknown = written(unknown.join(spans, (unknown.id == spans.id) & (F.col("start") < F.col("_end")) & (F.col("_start") < F.col("end")), "left_anti"), "personal-data-unknown")

    every = known.unionByName(unknown.withColumn("kind", F.lit(None).cast("string")))
    pairs = every.select("kind", "value", F.explode("contexts").alias("context")).groupBy("context", "value").agg(F.max("kind").alias("known_kind"))
    pairs = written(pairs, "personal-data-pairs")
    best = []
    while True:
        contexts, identifiers = _believed(pairs)
        best.append(contexts)
        if identifiers.isEmpty():
            break
        pairs = pairs.join(identifiers, "value", "left").withColumn("known_kind", F.coalesce("known_kind", "_kind")).drop("_kind")
        pairs = written(pairs, "personal-data-pairs")
    place = ["id", "row", "start", "end", "value"]
    found = unknown.select(*place, F.explode("contexts").alias("context")).join(reduce(DataFrame.unionByName, best), "context")
    return found.groupBy(*place).agg(F.max_by("kind", F.struct("_context", "kind")).alias("kind"))


def _summary(spans: DataFrame, name: str) -> DataFrame:
    """All spans of a document as one text, by start and then kind."""
    rank = reduce(lambda when, k: when.when(F.col("kind") == k, KINDS.index(k)), KINDS[1:], F.when(F.col("kind") == KINDS[0], 0))
    item = F.struct("start", rank.alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("span"))
    return spans.groupBy("id").agg(F.array_join(F.array_sort(F.collect_list(item)).getField("span"), ",").alias(name))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in each text: e-mail and IP addresses, card and phone numbers.

    Fixed patterns find most of it.  The words before these finds teach
    further contexts, in which identifiers of any form are found as well.

    Returns one row per input row: ``id_col``; ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone`` with the numbers found by patterns;
    ``base_sha256``, a digest of these spans; and ``spans``, all spans as
    ``kind:start:end`` in characters, joined by commas.  Null texts count as
    empty.  Rows without an id get no spans.  Rows that repeat an id get the
    spans of all of them.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    known = written(known_identifiers(texts), "personal-data-known")
    spans = known.drop("contexts").unionByName(learned_identifiers(texts, known))
    counts = known.groupBy("id").agg(*(F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in KINDS))
    found = _summary(spans, "spans").join(_summary(known, "base"), "id", "left").join(counts, "id", "left")
    return texts.select("id").join(found, "id", "left").select(
        F.col("id").alias(id_col),
        *(F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data(read_table(spark, data_dir, "documents"))
