"""Running statistics over ordered rows that stay parallel under key skew.

A plain ``Window.partitionBy(member)`` sends every row of one member to one
task.  When a single member holds a large share of all claims that task
becomes the whole job.  ``running_stats`` instead splits each key into
ordered chunks (for claims: one chunk per claim date), computes the
statistics inside each chunk in parallel, then adds per-chunk offsets that
come from a much smaller table with one row per chunk (a segmented prefix
scan).  The result equals the single-window computation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_stats(
    df: DataFrame,
    key: str,
    chunk: str,
    order: list[Column],
    value: str,
    window_rows: int,
    prefix: str = "run_",
) -> DataFrame:
    """Add running and rolling statistics of ``value`` per ``key``.

    Rows are ordered by ``chunk`` then ``order`` within each ``key``; the
    chunk column must be compatible with that order (rows of an earlier
    chunk come first).  Added columns (with ``prefix``):

    * ``sum``   -- sum of non-null values from the first row through this one
    * ``avg``   -- mean of non-null values from the first row through this one
    * ``roll``  -- sum over this row and up to ``window_rows - 1`` rows before
    * ``pos``   -- 1-based position in the order
    * ``rev``   -- 1-based position in the reverse order

    Sums over frames holding only nulls are null.
    """
    k = window_rows
    n_tail = k - 1
    w = Window.partitionBy(key, chunk).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    roll = w.rowsBetween(-n_tail, Window.currentRow)
    v = F.col(value)

    local = (
        df.withColumn("_pos", F.row_number().over(w))
        .withColumn("_csum", F.sum(v).over(run))
        .withColumn("_ccnt", F.count(v).over(run))
        .withColumn("_rsum", F.sum(v).over(roll))
        .withColumn("_rcnt", F.count(v).over(roll))
        .withColumn("_n", F.count(F.lit(1)).over(whole))
    )

    # One row per chunk: size, sums and its last (k-1) values in order.
    tail_item = F.when(
        F.col("_pos") > F.col("_n") - n_tail, F.struct(F.col("_pos"), v.alias("v"))
    )
    chunks = local.groupBy(key, chunk).agg(
        F.count(F.lit(1)).alias("_cn"),
        F.sum(v).alias("_cs"),
        F.count(v).alias("_cc"),
        F.sort_array(F.collect_list(tail_item)).alias("_tail"),
    )
    wc = Window.partitionBy(key).orderBy(chunk)
    before = wc.rowsBetween(Window.unboundedPreceding, -1)
    recent = wc.rowsBetween(-n_tail, -1)
    chunks = chunks.select(
        key,
        chunk,
        F.coalesce(F.sum("_cn").over(before), F.lit(0)).alias("_off_n"),
        F.sum("_cs").over(before).alias("_off_s"),
        F.coalesce(F.sum("_cc").over(before), F.lit(0)).alias("_off_c"),
        F.sum("_cn").over(Window.partitionBy(key)).alias("_total_n"),
        F.flatten(F.collect_list("_tail").over(recent)).alias("_prev"),
    ).select(
        key,
        chunk,
        "_off_n",
        "_off_s",
        "_off_c",
        "_total_n",
        # the values of the (k-1) rows just before this chunk, oldest first
        F.expr(
            f"transform(slice(_prev, greatest(size(_prev) - {n_tail} + 1, 1), "
            f"{n_tail}), x -> x.v)"
        ).alias("_carry"),
    )

    joined = local.join(chunks, [key, chunk], "inner")
    need = F.greatest(F.lit(k) - F.col("_pos"), F.lit(0))
    take = F.least(need, F.size("_carry"))
    carry_part = F.when(
        take > 0, F.slice("_carry", F.size("_carry") - take + 1, take)
    ).otherwise(F.array().cast("array<double>"))
    carry_vals = F.filter(carry_part, lambda x: x.isNotNull())
    carry_sum = F.aggregate(carry_vals, F.lit(0.0), lambda acc, x: acc + x)
    run_cnt = F.col("_off_c") + F.col("_ccnt")
    run_sum = F.coalesce(F.col("_off_s"), F.lit(0.0)) + F.coalesce(
        F.col("_csum"), F.lit(0.0)
    )
    roll_cnt = F.col("_rcnt") + F.size(carry_vals)
    roll_sum = F.coalesce(F.col("_rsum"), F.lit(0.0)) + carry_sum
    pos = F.col("_off_n") + F.col("_pos")
    out = joined.select(
        *[F.col(c) for c in df.columns],
        F.when(run_cnt > 0, run_sum).alias(f"{prefix}sum"),
        F.when(run_cnt > 0, run_sum / run_cnt).alias(f"{prefix}avg"),
        F.when(roll_cnt > 0, roll_sum).alias(f"{prefix}roll"),
        pos.alias(f"{prefix}pos"),
        (F.col("_total_n") - pos + 1).alias(f"{prefix}rev"),
    )
    return out


def next_in_order(
    df: DataFrame,
    key: str,
    chunk: str,
    order: list[str],
    fields: list[str],
    prefix: str = "next_",
) -> DataFrame:
    """Add the ``fields`` of the next row per ``key`` in (chunk, order) order.

    The lookup runs inside (key, chunk) partitions; the last row of a chunk
    takes the first row of the key's next chunk from a one-row-per-chunk
    table, so a key with very many rows is still spread over many tasks.
    ``order`` columns must be non-null.
    """
    w = Window.partitionBy(key, chunk).orderBy(*order)
    local = df
    for f in fields:
        local = local.withColumn(f"_ln_{f}", F.lead(f).over(w))
    local = local.withColumn("_last", F.lead(F.lit(True)).over(w).isNull())

    firsts = df.groupBy(key, chunk).agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(f).alias(f"_f_{f}") for f in fields])).alias("_first")
    )
    wc = Window.partitionBy(key).orderBy(chunk)
    nxt = firsts.select(
        key, chunk, F.lead("_first").over(wc).alias("_nc")
    )
    joined = local.join(nxt, [key, chunk], "inner")
    out_cols = [F.col(c) for c in df.columns]
    for f in fields:
        out_cols.append(
            F.when(F.col("_last"), F.col(f"_nc._f_{f}"))
            .otherwise(F.col(f"_ln_{f}"))
            .alias(f"{prefix}{f}")
        )
    out_cols.append(
        (~F.col("_last") | F.col("_nc").isNotNull()).alias(f"{prefix}exists")
    )
    return joined.select(*out_cols)
