"""Exact duplicate documents by distributed most-significant-digit radix partitioning."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.tables import likely_in, written
from carelens.sources.tables import read_table

#: Bytes compared by the first split.
FIRST_BYTES = 128
#: Each later split compares this many times the bytes of the one before, ...
GROWTH = 4
#: ... but no more than this, so that a split's keys stay small for any length of text.
MOST_BYTES = 1 << 18
#: A group with more than this share of all rows is dealt to several tasks; at most 200 groups are that large.
LARGE_SHARE = 0.005

# A single space already is what a run of white space becomes, so only other runs match.
_OTHER_SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def collapse_white_space(text: Column) -> Column:
    """``text`` with every run of white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), _OTHER_SPACE_RUNS, " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal up to runs of white space.

    Texts are split like keys of a radix sort, most significant digit
    first: by length and first bytes, then every group that still has
    several documents by its next, longer stretch of bytes.  A group is
    done when it holds one document or when its texts have ended.  What
    decides is the bytes themselves, not a digest.  Each split aggregates
    before it shuffles, so a group of any size is no burden for one task.

    Returns one row per input row: ``id_col``, ``keep_id`` (the smallest id
    of the group), ``group_size``, ``kept`` and ``text_sha256`` of the
    collapsed text.  Null texts count as empty ones and are equal to each
    other.  A row whose id is null stands for itself and is kept.  Rows that
    repeat an id share its result.  Other columns are ignored.
    """
    body = collapse_white_space(F.col(text_col)).cast("binary")
    texts = docs.select(F.col(id_col).alias("id"), body.alias("body"))
    heads = written(
        texts.select(
            "id",
            F.length("body").cast("long").alias("size"),
            F.substring("body", 1, FIRST_BYTES).alias("digit"),
            F.sha2("body", 256).alias("text_sha256"),
        ),
        "exact-dedup-heads",
    )
    open_groups = written(_split(heads.filter("id is not null"), ["size", "digit"], heads.count()), "exact-dedup-split")
    done = [open_groups.filter(F.col("size") <= FIRST_BYTES)]
    open_groups = open_groups.filter(F.col("size") > FIRST_BYTES)
    longest, members = _extent(open_groups)
    if longest > FIRST_BYTES:
        wanted = open_groups.select("id").distinct()
        bodies = written(likely_in(texts, "id", open_groups.select("id")).join(wanted, "id"), "exact-dedup-texts")
    at, width = FIRST_BYTES, FIRST_BYTES * GROWTH
    while at < longest:
        digits = bodies.select("id", F.substring("body", at + 1, width).alias("digit"))
        state = open_groups.select("id", "size", "branch").join(digits, "id")
        open_groups = written(_split(state, ["branch", "digit"], members), "exact-dedup-split")
        at += width
        width = min(width * GROWTH, MOST_BYTES)
        done.append(open_groups.filter(F.col("size") <= at))
        open_groups = open_groups.filter(F.col("size") > at)
        longest, members = _extent(open_groups)
    groups = reduce(DataFrame.unionByName, done).groupBy("id").agg(F.min("branch").alias("branch"), F.max("members").alias("members"))
    keep = F.coalesce("branch", "id")
    return heads.join(groups, "id", "left").select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("members", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(keep == F.col("id"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def _extent(open_groups: DataFrame) -> tuple[int, int]:
    """Bytes of the longest text in open groups, and the number of rows there."""
    return open_groups.agg(F.coalesce(F.max("size"), F.lit(0)), F.count("*")).first()


def _split(rows: DataFrame, by: list[str], total: int) -> DataFrame:
    """Split groups by their next digit; only groups of several documents go on.

    A group's new name is its smallest id.  ``total`` is the number of rows;
    large groups are told by their share of it, and each of their parts meets
    its own copy of the group's name.
    """
    most = max(1, int(total * LARGE_SHARE))
    groups = rows.groupBy(*by).agg(F.min("id").alias("_name"), F.count("*").alias("members")).filter("members > 1")
    groups = groups.withColumn("parts", F.ceil(F.col("members") / most).cast("int"))
    large = F.broadcast(groups.filter("parts > 1").select(*by, "parts"))
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int")
    dealt = rows.join(large, by, "left").select("id", *sorted({"size", *by}), part.alias("part"))
    names = groups.select(*by, "_name", "members", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(names, [*by, "part"]).select("id", "size", F.col("_name").alias("branch"), "members")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another one's text, and which of them stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
