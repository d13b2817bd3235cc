"""Shared steps of the text operators: written intermediate tables and a size-bounded pre-filter."""

from __future__ import annotations

import ctypes
import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelens.session import run_folder

#: Bytes of a batch of rows handed to Python, so that long texts don't add up there.
BATCH_BYTES = 4 << 20
#: Keys for each 64-bit word of the membership bitmap: about one other key in eight then looks like a member.
KEYS_PER_WORD = 8
#: Fewest and most words, each a row to broadcast.  The most take less than 100 MB and stay useful up to 50 million keys.
FEWEST_WORDS, MOST_WORDS = 1 << 16, 1 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the session's shared folder and read it back.

    This cuts the lineage: later jobs read the table and never repeat the
    work before it, also when executors are lost.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _give_back_memory() -> None:
    """Return freed memory to the system, where the C library can."""
    pa.default_memory_pool().release_unused()
    library = ctypes.CDLL(None)
    if hasattr(library, "malloc_trim"):
        library.malloc_trim(0)


def map_batches(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``mapInArrow`` with batches of bounded size; the session keeps that bound.

    Spark keeps its Python workers for later tasks, so they give back what
    they no longer use: after every few megabytes of input and at the end.
    """
    rows.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for batch in batches:
            yield batch
            done += batch.nbytes
            if done >= BATCH_BYTES:
                _give_back_memory()
                done = 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(read(batches))
        _give_back_memory()

    return rows.mapInArrow(run, schema)


def partitions_for(rows: int, rows_per_partition: int) -> int:
    """Partitions so that each holds at most about ``rows_per_partition`` rows."""
    return max(1, math.ceil(rows / rows_per_partition))


def _slot(key: Column, words: int) -> tuple[Column, Column]:
    code = F.xxhash64(key)
    word = F.pmod(code, F.lit(words)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.shiftright(code, 40), F.lit(64)).cast("int"))
    return word, bit


def unused_names(rows: DataFrame, *names: str) -> list[str]:
    """The given column names, changed where ``rows`` has them already, in any case of letters."""
    taken = {c.lower() for c in rows.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        out.append(name)
    return out


def mark_likely(rows: DataFrame, key: str, wanted: DataFrame, likely: str) -> DataFrame:
    """Add the column ``likely``: false only for rows whose ``key`` does not occur in ``wanted``.

    ``wanted`` becomes a bitmap, so wide rows that an exact join would not
    match anyway need not be shuffled for it.  The bitmap grows with the rows
    of ``wanted`` up to ``MOST_WORDS``; it should be a written table, because
    they are counted first.
    """
    words = min(max(wanted.count() // KEYS_PER_WORD, FEWEST_WORDS), MOST_WORDS)
    slot, mark, marks = unused_names(rows, "slot", "mark", "marks")
    word, bit = _slot(F.col(key), words)
    bitmap = wanted.select(word.alias(slot), bit.alias(mark)).groupBy(slot).agg(F.bit_or(mark).alias(marks))
    found = F.coalesce(F.col(marks).bitwiseAND(F.col(mark)) != 0, F.lit(False))
    return rows.withColumns({slot: word, mark: bit}).join(F.broadcast(bitmap), slot, "left").select(*rows.columns, found.alias(likely))


def likely_in(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``key`` may occur in ``wanted``; every row that does occur stays."""
    (likely,) = unused_names(rows, "likely")
    return mark_likely(rows, key, wanted, likely).filter(F.col(likely)).drop(likely)


def without(rows: DataFrame, key: str, unwanted: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``key`` does not occur in the written table ``unwanted``; null keys stay."""
    unwanted = unwanted.select(key)
    (likely,) = unused_names(rows, "likely")
    marked = mark_likely(rows, key, unwanted, likely)
    checked = marked.filter(F.col(likely)).join(unwanted.distinct(), key, "left_anti").select(*marked.columns)
    return marked.filter(~F.col(likely)).unionByName(checked).drop(likely)
