"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node of each component, for all nodes with an edge.

    ``edges`` has two columns of longs, in either direction and with any
    repeats; null ends and loops are ignored.  Each turn hangs every node's
    larger neighbours, then its smaller ones, below the smallest node it
    sees, until only stars are left.  All steps aggregate before they
    shuffle, so a node may have any number of neighbours.  Returns ``id``
    and ``component``; nodes without edges do not appear.
    """
    a, b = edges.columns
    state = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u > v").distinct()
    state, before = written(state, "components"), None
    while (now := state.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()) != before:
        before = now
        both = state.unionByName(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(least, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        state = written(small.unionByName(least.withColumnRenamed("low", "v")).distinct(), "components")
    roots = state.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
    return state.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(roots)
