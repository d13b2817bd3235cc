"""Exact order statistics over a distributed column.

Spark's exact ``percentile`` aggregate keeps every distinct value of the
column in one final buffer, which does not survive very large inputs.  Here
equal values are counted first, the counts are range-partitioned by value,
and each rank is read inside the one partition that holds it.  Only one
total per partition and the answers reach the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.session import checkpoint_root


def kth_smallest_many(df: DataFrame, column: str, ranks: list[int]) -> dict[int, float]:
    """Values at the given 0-based ranks among the non-null values of ``column``."""
    checkpoint_root(df.sparkSession)
    values = df.select(F.col(column).cast("double").alias("v")).filter("v is not null")
    counts = values.groupBy("v").agg(F.count(F.lit(1)).alias("n")).repartitionByRange("v")
    # Range bounds are sampled, so the partitions are fixed before they are read twice.
    counts = counts.withColumn("part", F.spark_partition_id()).checkpoint()
    totals = counts.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect()
    running = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    wanted, starts, below = F.array().cast("array<bigint>"), F.lit(0), 0
    parts = []
    for total in totals:
        inside = [k for k in set(ranks) if below <= k < below + total.n]
        if inside:
            parts.append(total.part)
            ranks_here = F.array(*(F.lit(k - below) for k in inside))
            hits = F.filter(ranks_here, lambda k: (k >= F.col("upto") - F.col("n")) & (k < F.col("upto")))
            hits = F.transform(hits, lambda k: k.cast("bigint") + F.col("below"))
            wanted = F.when(F.col("part") == total.part, hits).otherwise(wanted)
            starts = F.when(F.col("part") == total.part, F.lit(below)).otherwise(starts)
        below += total.n
    found = counts.filter(F.col("part").isin(parts)).withColumns({"upto": running, "below": starts.cast("bigint")})
    return {row.rank: row.v for row in found.select("v", F.explode(wanted).alias("rank")).collect()}


def kth_smallest(df: DataFrame, column: str, k: int) -> float:
    """The value at 0-based rank ``k`` among the non-null values of ``column``."""
    return kth_smallest_many(df, column, [k])[k]


def exact_quantiles(df: DataFrame, column: str, probs: list[float]) -> list[float | None]:
    """Linear-interpolated quantiles (position p * (n - 1) in sorted order)."""
    n = df.filter(F.col(column).isNotNull()).count()
    if n == 0:
        return [None for _ in probs]
    spots = []
    for p in probs:
        h = p * (n - 1)
        lo_rank = math.floor(h)
        spots.append((h, lo_rank, min(lo_rank + 1, n - 1)))
    at = kth_smallest_many(df, column, sorted({r for _, a, b in spots for r in (a, b)}))
    return [at[a] + (h - a) * (at[b] - at[a]) for h, a, b in spots]
