"""Join documents whose word n-gram sets are similar, exactly and without comparing all pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.shingles import mix, text_shingles, whitespace_classes
from carelens.llm.signature_tree import bitmap, similar_forest
from carelens.llm.tables import likely_in, map_batches, unused_names, without, written
from carelens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
#: Tokens (and documents, each as DOC_COST of them) that one task compares at a time.
CELL_TOKENS = 4 << 20
DOC_COST = 512
#: Frequent hashes that are known to every task, ...
FREQUENT_TOKENS = 1 << 16
#: ... found by counting every task's hashes, batch by batch, and keeping so many of them.
COUNTED_TOKENS = 1 << 18
#: Documents remembered to tell whether two groups are the same one.
GROUP_IDS = 1 << 20


def token_set(shingles: np.ndarray) -> np.ndarray:
    """Distinct hashes in order."""
    tokens = np.sort(shingles)
    return tokens[np.concatenate([[True], tokens[1:] != tokens[:-1]])] if len(tokens) else tokens


def _merged_counts(tokens: np.ndarray, counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct tokens with their summed counts; no more than the ``most`` most frequent ones."""
    order = np.argsort(tokens, kind="stable")
    tokens, counts = tokens[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])[: len(tokens)])
    tokens, counts = tokens[starts], np.add.reduceat(counts, starts) if len(starts) else counts
    if len(tokens) > most:
        keep = np.sort(np.argpartition(-counts, most)[:most])
        tokens, counts = tokens[keep], counts[keep]
    return tokens, counts


def frequent_tokens(docs: DataFrame, words: int) -> np.ndarray:
    """Hashes that many documents share, the rarest first: a sketch of bounded size over all documents.

    A hash that only one document of a batch has is not counted there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = whitespace_classes()
        tokens, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            every = np.sort(np.concatenate([np.zeros(0, np.uint64), *map(token_set, text_shingles(batch.column(0), words, classes, short_texts=True))]))
            starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]])[: len(every)])
            several = np.diff(np.append(starts, len(every)))
            repeated = several > 1
            tokens, counts = _merged_counts(np.concatenate([tokens, every[starts[repeated]]]), np.concatenate([counts, several[repeated]]), COUNTED_TOKENS)
        tokens, counts = _merged_counts(tokens, counts, FREQUENT_TOKENS)
        yield pa.record_batch([pa.array(tokens.view(np.int64)), pa.array(counts)], names=["token", "n"])

    counted = docs.select("text").transform(map_batches, run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counted = written(counted.withColumn("level", F.floor(4 * F.log2("n")).cast("int")), "similarity-token-counts")
    room, chosen = FREQUENT_TOKENS, F.lit(False)
    for level, size in counted.groupBy("level").count().orderBy(F.desc("level")).collect():  # at most 4 levels for each bit of a count
        # Of the last level only a part fits; which one makes no difference to the links found.
        chosen |= (F.col("level") == level) & (F.pmod("token", F.lit(1000)) < 1000 * room // size)
        room -= size
        if room <= 0:
            break
    rows = counted.filter(chosen).select("n", "token").toPandas().sort_values(["n", "token"])
    return rows["token"].to_numpy(np.int64).view(np.uint64)


def _prefix(tokens: np.ndarray, length: int, frequent: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The first ``length`` of a set's hashes: rare ones by value, then frequent ones, rarest first."""
    if not len(frequent) or not length:
        return tokens[:length]
    at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
    known = frequent[at] == tokens
    rare = tokens[~known][:length]
    if len(rare) == length:
        return rare
    later = tokens[known][np.argsort(ranks[at[known]], kind="stable")]
    return np.concatenate([rare, later[: length - len(rare)]])


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document its set's size, digest, bitmap and prefix.

    All hashes have one order, and the prefix holds so many of a set's first
    ones that two similar sets always share one of them.  Frequent hashes
    come last, so a passage that many documents share brings no others
    together than those that hold little else.
    """
    by_rarity = frequent_tokens(docs, words)
    order = np.argsort(by_rarity)
    shared = docs.sparkSession.sparkContext.broadcast((by_rarity[order], order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import xxhash

        classes = whitespace_classes()
        frequent, ranks = shared.value
        for batch in batches:
            sizes, keys, bitmaps, prefixes = [], [], [], []
            for shingles in text_shingles(batch.column(1), words, classes, short_texts=True):
                tokens = token_set(shingles)
                sizes.append(len(tokens))
                keys.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                bitmaps.append(bitmap(tokens).tobytes() if len(tokens) else b"")
                length = len(tokens) - (percent * len(tokens) + 99) // 100 + 1 if len(tokens) else 0
                prefixes.append(_prefix(tokens, length, frequent, ranks).view(np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in prefixes])]).astype(np.int32)
            prefix = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(bitmaps, pa.binary()), prefix], names=["id", "size", "key", "bitmap", "prefix"])

    return docs.transform(map_batches, run, "id long, size long, key binary, bitmap binary, prefix array<long>")


def _shared_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token, the groups of documents that share one, named by their members."""
    token, ids, named = None, [np.zeros(0, np.int64)], None

    def group(token: int, ids: list[np.ndarray], named: int | None) -> tuple[np.ndarray, np.ndarray]:
        members = np.concatenate(ids)
        if named is None:
            named = mix(members.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)
        return np.full(len(members), named), members

    for batch in batches:
        tokens, docs = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
        ends = np.concatenate([starts[1:], [len(tokens)]])
        out = []
        if len(starts) and tokens[0] == token:
            ids.append(docs[: ends[0]])
            if sum(map(len, ids)) > GROUP_IDS:
                named = named or int(token)
                out.append(group(token, ids, named))
                ids = [ids[-1][:0]]
            starts, ends = starts[1:], ends[1:]
        if len(starts):
            if named is not None or sum(map(len, ids)) > 1:
                out.append(group(token, ids, named))
            inner, stops = starts[:-1], ends[:-1]
            several = stops - inner > 1
            for low, high in zip(inner[several].tolist(), stops[several].tolist()):
                out.append(group(0, [docs[low:high]], None))
            token, ids, named = tokens[-1], [docs[starts[-1] :]], None
        if out:
            yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out)], names=["group", "id"])
    if named is not None or sum(map(len, ids)) > 1:
        yield pa.record_batch([pa.array(x) for x in group(token, ids, named)], names=["group", "id"])


def _cells(members: DataFrame) -> DataFrame:
    """Deal the rows of every group out to cells of bounded size that cover all its pairs.

    A group that is too large for one task is cut into parts, and there is
    a cell for every two parts.
    """
    load = members.groupBy("group").agg(F.ceil(F.sum(F.col("size") + DOC_COST) / CELL_TOKENS).cast("int").alias("parts")).filter("parts > 1")
    load = written(load, "similarity-large-groups")
    part = F.pmod(F.xxhash64("id"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    dealt = members.join(load, "group", "left").withColumn("part", part).withColumn("other", other)
    cell = dealt.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("part", "other", "parts")
    return cell.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high", "id")


def _links(percent: int, exact: bool):
    """Links within each cell; the last column has bitmaps, or for an exact test the sets themselves."""

    def cell_links(ids: list[int], sizes: list[int], data: list[bytes]) -> Iterator[tuple[int, int]]:
        arrays = [np.frombuffer(d, np.uint64) for d in data]
        if exact:
            def linked(i: int, j: int) -> bool:
                both = np.concatenate([arrays[i], arrays[j]])
                both.sort(kind="stable")
                return (100 + percent) * int((both[1:] == both[:-1]).sum()) >= percent * len(both)

            edges = similar_forest(np.array(sizes), [bitmap(a, 4) for a in arrays], percent, linked)
        else:
            edges = similar_forest(np.array(sizes), arrays, percent)
        return ((ids[i], ids[j]) for i, j in edges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, found = None, ([], [], []), []
        for batch in batches:
            cells = zip(*(batch.column(c).to_pylist() for c in ("group", "low", "high")))
            for cell, *row in zip(cells, *(batch.column(c).to_pylist() for c in ("id", "size", "data"))):
                if cell != current:
                    if len(held[0]) > 1:
                        found += cell_links(*held)
                    current, held = cell, ([], [], [])
                for column, value in zip(held, row):
                    column.append(value)
            if found:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])
                found = []
        if len(held[0]) > 1 and (found := list(cell_links(*held))):
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found)], names=["a", "b"])

    return run


def similar_components(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that are linked by similar texts, directly or through others.

    A text's set holds its distinct runs of ``words`` words (A-Z in lower
    case, words between white space); a shorter text is one run.  Documents
    link when the Jaccard similarity of their sets is at least ``percent`` %.

    Equal sets are merged first.  Sets that share a hash of their prefixes
    meet in groups, where a tree of combined bitmaps and size ranges rules
    out pairs that cannot be similar enough.  What is left is compared
    exactly, again along such trees.  No link is lost.

    Returns one row per input row: ``id_col``, ``n_shingles`` and
    ``component_id``, the smallest id of the group.  Null, empty and blank
    texts have no runs and link with nothing.  A row without an id has no
    component.  Rows that repeat an id are one document if their texts are
    equal.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketch = written(sketches(texts, words, percent), "similarity-sketches")
    filled = sketch.filter("size > 0 and id is not null")
    copies = filled.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    copies = written(filled.select("id", "key").join(copies, "key").select("id", "first").distinct(), "similarity-copies")
    later = copies.filter("id <> first").select("id")
    distinct = without(filled, "id", later)

    tokens = distinct.select(F.explode("prefix").alias("token"), "id").repartition("token").sortWithinPartitions("token", "id")
    groups = written(tokens.transform(map_batches, _shared_tokens, "group long, id long").distinct(), "similarity-groups")
    bitmaps = sketch.select("id", "size", F.col("bitmap").alias("data")).dropDuplicates(["id"])
    possible = _cells(groups.join(bitmaps, "id")).transform(map_batches, _links(percent, exact=False), "a long, b long")
    candidates = written(connected_components(possible), "similarity-candidates")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = whitespace_classes()
        for batch in batches:
            found = [token_set(s) for s in text_shingles(batch.column(1), words, classes, short_texts=True)]
            yield pa.record_batch([batch.column(0), pa.array([len(s) for s in found], pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())], names=["id", "size", "data"])

    wanted = likely_in(texts, "id", candidates.select("id")).transform(map_batches, sets, "id long, size long, data binary")
    members = written(wanted.join(candidates.withColumnRenamed("component", "group"), "id"), "similarity-sets")
    linked = connected_components(_cells(members).transform(map_batches, _links(percent, exact=True), "a long, b long"))

    first = F.coalesce("first", "id")
    return (
        sketch.select("id", "size")
        .join(copies, "id", "left")
        .withColumn("first", first)
        .join(linked.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "first").alias("component_id"))
    )


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only one row of each group of similar documents; columns and other rows stay as they are.

    The row with the smallest id stays.  Rows that repeat an id, or have
    none, are documents of their own here, so copies of them go too; a row
    without an id stays only if its group has no id at all.
    """
    (row,) = unused_names(docs, "row")
    rows = written(docs.withColumn(row, F.monotonically_increasing_id()), "near-duplicate-rows")
    groups = similar_components(rows, words, percent, row, text_col).select(F.col(row).alias("row"), F.col("component_id").alias("component"))
    groups = written(groups, "near-duplicate-groups")
    several = groups.filter("component <> row").select("component").distinct()
    members = groups.join(several, "component").select("component", "row")
    members = written(members.join(rows.select(F.col(row).alias("row"), F.col(id_col).alias("id")), "row"), "near-duplicate-members")
    order = F.struct(F.col("id").isNull(), "id", "row")
    first = members.groupBy("component").agg(F.min(order).getField("row").alias("first"))
    later = members.join(first, "component").filter("row <> first").select(F.col("row").alias(row))
    return without(rows, row, written(later, "near-duplicates")).drop(row)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return similar_components(read_table(spark, data_dir, "documents"), words=4, percent=85)
