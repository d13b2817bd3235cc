"""Drop lines that other documents hold too, found through sharded minimal perfect hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.llm.shingles import WHITE_SPACE, mix
from carelens.llm.tables import map_batches, mark_likely, partitions_for, unused_names, written
from carelens.sources.tables import read_table

#: Shorter lines (in characters, without white space around them) always stay.
SHORTEST_LINE = 10
#: Line hashes per index shard; a shard takes about 30 bytes for each.
LINES_PER_SHARD = 1 << 18
#: Look-ups that one task makes in one shard.
PROBES_PER_TASK = 1 << 20
#: Bits per remaining key in each level of a perfect hash.
SPREAD = 2


def line_key(line: bytes) -> bytes:
    """What makes lines equal: the line without white space around it, A-Z in lower case."""
    return line.strip(WHITE_SPACE).lower()


def _hash(key: bytes) -> bytes | None:
    import xxhash

    if len(key) >= SHORTEST_LINE and (len(key) >= 4 * SHORTEST_LINE or len(key.decode()) >= SHORTEST_LINE):
        return xxhash.xxh3_128_digest(key)
    return None


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, hashes = [], []
        for row, text in enumerate(batch.column(1).to_pylist()):
            own = {h for line in text.split(b"\n") if (h := _hash(line_key(line)))} if text else ()
            rows += [row] * len(own)
            hashes += own
        pair = np.frombuffer(b"".join(hashes), "<i8").reshape(-1, 2)
        yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pair[:, 0].copy()), pa.array(pair[:, 1].copy())], names=["id", "h1", "h2"])


def _positions(h1: np.ndarray, h2: np.ndarray, level: int, size: int) -> np.ndarray:
    salt = np.uint64((level * 0x9E3779B97F4A7C15) & 0xFFFFFFFFFFFFFFFF)
    return (mix(h1.view(np.uint64) + mix(h2.view(np.uint64) + salt)) % np.uint64(size)).astype(np.int64)


def perfect_hash(h1: np.ndarray, h2: np.ndarray) -> list[np.ndarray]:
    """A minimal perfect hash of distinct pairs, as one bit array per level.

    A key that meets no other one at its position in a level has its bit
    set there; the rest go on to the next level.  A key's slot is the number
    of bits set before its own.
    """
    levels = []
    while len(h1):
        size = SPREAD * len(h1) + 1
        at = _positions(h1, h2, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = ~alone[at]
        h1, h2 = h1[left], h2[left]
    return levels


def slots(levels: list[np.ndarray], h1: np.ndarray, h2: np.ndarray) -> np.ndarray:
    """The slot of each pair; for pairs that the hash does not hold, any slot or -1."""
    found = np.full(len(h1), -1, np.int64)
    before = 0
    todo = np.arange(len(h1))
    for level, bits in enumerate(levels):
        at = _positions(h1[todo], h2[todo], level, len(bits))
        hit = bits[at]
        rank = np.cumsum(bits)
        found[todo[hit]] = before + rank[at[hit]] - 1
        before += int(rank[-1])
        todo = todo[~hit]
    return found


INDEX = "shard int, sizes binary, bits binary, fingerprints binary, counts binary, owners binary"


def _build_shard(table: pa.Table) -> pa.Table:
    """One shard: the perfect hash and, by slot, fingerprint, document count and first document."""
    h1, h2, counts, owners = (table[c].to_numpy() for c in ("h1", "h2", "documents", "owner"))
    levels = perfect_hash(h1, h2)
    order = np.argsort(slots(levels, h1, h2))
    sizes = np.array([len(x) for x in levels], np.int64)
    arrays = [sizes.tobytes(), np.packbits(np.concatenate(levels)).tobytes(), h2[order].tobytes(), counts[order].astype(np.uint32).tobytes(), owners[order].tobytes()]
    return pa.table([table["shard"].slice(0, 1), *(pa.array([a], pa.binary()) for a in arrays)], names=[c.split(" ")[0] for c in INDEX.split(", ")])


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look lines up in their shard's arrays, which come ahead of them in the stream."""
    shard = None
    for batch in batches:
        is_index = batch.column("bits").is_valid().to_numpy(zero_copy_only=False)
        starts = [0, *np.flatnonzero(is_index).tolist(), batch.num_rows]
        for low, high in zip(starts[:-1], starts[1:]):
            if low < high and is_index[low]:
                row = batch.slice(low, 1).to_pylist()[0]
                sizes = np.frombuffer(row["sizes"], np.int64)
                bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=int(sizes.sum())).astype(bool)
                levels = np.split(bits, np.cumsum(sizes)[:-1])
                shard = levels, *(np.frombuffer(row[c], t) for c, t in (("fingerprints", np.int64), ("counts", np.uint32), ("owners", np.int64)))
                low += 1
            if low == high or shard is None:
                continue
            levels, fingerprints, counts, owners = shard
            part = batch.slice(low, high - low)
            ids, h1, h2 = (part.column(c).to_numpy() for c in ("id", "h1", "h2"))
            at = slots(levels, h1, h2)
            drop = (at >= 0) & (fingerprints[at] == h2) & (counts[at] > 1) & (owners[at] != ids)
            pairs = np.stack([h1[drop], h2[drop]], axis=1)
            yield pa.record_batch([pa.array(ids[drop]), pa.array([p.tobytes() for p in pairs], pa.binary())], names=["id", "line"])


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines that each document loses: ``id`` and the line's hash as ``line``.

    Lines of several documents are indexed in shards.  Every document's
    lines are sent to their shard and looked up there.  Shards with many
    look-ups are copied to several tasks.
    """
    body = F.col(text_col).cast("binary")
    lines = written(docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), body).transform(map_batches, _line_hashes, "id long, h1 long, h2 long"), "line-hashes")
    shared = lines.groupBy("h1", "h2").agg(F.min("id").alias("owner"), F.max("id").alias("_last"), F.count("*").alias("documents")).filter("owner < _last").drop("_last")
    shared = written(shared, "shared-lines")
    shards = partitions_for(shared.count(), LINES_PER_SHARD)
    shard = F.pmod("h1", F.lit(shards)).cast("int").alias("shard")
    index = written(shared.select("*", shard).groupBy("shard").applyInArrow(_build_shard, INDEX), "line-index")
    lines = lines.select("*", shard)
    busy = lines.groupBy("shard").agg(F.ceil(F.count("*") / PROBES_PER_TASK).cast("int").alias("copies")).filter("copies > 1")
    busy = written(busy, "line-shard-load")
    copies = F.coalesce("copies", F.lit(1))
    probes = lines.join(busy, "shard", "left").select("shard", F.pmod(F.xxhash64("id"), copies).cast("int").alias("copy"), "id", "h1", "h2")
    arrays = index.join(busy, "shard", "left").select(F.explode(F.sequence(F.lit(0), copies - 1)).alias("copy"), *index.columns)
    stream = arrays.unionByName(probes, allowMissingColumns=True).repartition("shard", "copy")
    stream = stream.sortWithinPartitions("shard", "copy", F.col("bits").isNull())
    return stream.transform(map_batches, _probe, "id long, line binary")


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches end in the columns text and gone; they come back with text, n_lines and n_dropped."""
    for batch in batches:
        texts, counts, dropped = [], [], []
        for text, gone in zip(batch.columns[-2].to_pylist(), batch.columns[-1].to_pylist()):
            lines, gone = text.split(b"\n"), set(gone)
            kept = [line for line in lines if _hash(line_key(line)) not in gone]
            texts.append(b"\n".join(kept))
            counts.append(len(lines))
            dropped.append(len(lines) - len(kept))
        added = pa.array(texts, pa.binary()), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64())
        yield pa.record_batch([*batch.columns[:-2], *added], names=[*batch.schema.names[:-1], "n_lines", "n_dropped"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from every text the lines that a document with a smaller id holds too.

    Lines are equal if they are so without white space around them and with
    A-Z in lower case.  Only lines of ten characters or more count; a line
    repeated in one document only stays.  All columns and rows stay;
    ``n_lines`` (before) and ``n_dropped`` are added and replace columns of
    those names.  A null or empty text is one empty line and comes back
    empty.  Rows without an id come back unchanged.  Rows that repeat an id
    count as one document.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn(text_col, F.coalesce(text_col, F.lit("")))
    columns = [*docs.columns, "n_lines", "n_dropped"]
    gone = written(repeated_lines(docs, id_col, text_col), "repeated-lines")
    number, likely, lines = unused_names(docs, "number", "likely", "lines")
    marked = mark_likely(docs.withColumn(number, F.col(id_col).cast("long")), number, gone.select(F.col("id").alias(number)), likely)
    n_lines = F.length(text_col) - F.length(F.replace(text_col, F.lit("\n"), F.lit(""))) + 1
    others = marked.filter(~F.col(likely)).withColumns({"n_lines": n_lines.cast("long"), "n_dropped": F.lit(0).cast("long")})
    by_doc = gone.groupBy(F.col("id").alias(number)).agg(F.collect_list("line").alias(lines))
    rest = [c for c in docs.columns if c != text_col]
    touched = marked.filter(F.col(likely)).join(by_doc, number, "left").select(*rest, F.col(text_col).cast("binary"), F.coalesce(lines, F.array().cast("array<binary>")))
    schema = T.StructType([*(docs.schema[c] for c in rest), T.StructField(text_col, T.BinaryType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    touched = touched.transform(map_batches, _drop_lines, schema).withColumn(text_col, F.col(text_col).cast("string"))
    return others.select(columns).unionByName(touched)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from each document because another one holds them, and a digest of what stays."""
    docs = drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
