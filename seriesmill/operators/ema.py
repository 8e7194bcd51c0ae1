"""Adjusted exponential moving average as Spark window expressions.

For row ``t`` of a series, with ``r = (span - 1) / (span + 1)``::

    ema(t) = sum(r^(t-s) * x_s) / sum(r^(t-s))   over rows s <= t with x_s present

Spark has no exponential window, and the textbook rewrite
``r^t * sum(r^-s * x_s)`` overflows a double after about ten thousand rows at
span 30. Rows are therefore cut into blocks of ``B`` rows with ``r^B`` below
1e-17. Inside a block the running sums are scaled by ``r^-j`` (``j`` the row's
position in its block, so the scale stays below e^40); the previous block's
closing sums carry in with weight ``r^(j+1)``. Weights older than that are
below 1e-17 of the current row's own weight.

A missing value adds nothing: a row without a value has the moving average of
the last row with one (the common factor ``r^(t-s)`` cancels), so missing rows
take that value forward, and rows before the first value stay null.

All windows are partitioned by the series key (the block windows add the block
number to it, which the existing hash partitioning already satisfies), so the
whole operator costs one shuffle and a few sorts of rows that are already
clustered. A series holds one row per day, so its window partition stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def block_size(span: float) -> int:
    """Rows per block so that ``r^B < e^-40``."""
    r = (span - 1.0) / (span + 1.0)
    return max(1, math.ceil(40.0 / -math.log(r)))


def ema(df: DataFrame, value: str = "open", span: float = 30, keys: list[str] | None = None,
        order: str = "date", out: str = "ema") -> DataFrame:
    """Add column ``out``: the adjusted moving average of ``value`` per key, rows ordered by ``order``."""
    keys = keys or ["series_id"]
    if span < 1:
        raise ValueError("span must be at least 1")
    w = Window.partitionBy(*keys).orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if span == 1:
        return df.withColumn(out, F.last(value, ignorenulls=True).over(upto))
    r = (span - 1.0) / (span + 1.0)
    size = block_size(span)
    x = F.col(value)
    present = x.isNotNull() & ~F.isnan(x)
    steps = (df.withColumn("_t", F.row_number().over(w) - 1)
             .withColumn("_b", F.floor(F.col("_t") / size))
             .withColumn("_j", F.col("_t") - F.col("_b") * size))
    wb = Window.partitionBy(*keys, "_b").orderBy("_t")
    wb_upto = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scale_up = F.pow(F.lit(r), -F.col("_j"))
    scale_down = F.pow(F.lit(r), F.col("_j"))
    local = (steps
             .withColumn("_ln", scale_down * F.sum(F.when(present, x * scale_up).otherwise(0.0)).over(wb_upto))
             .withColumn("_ld", scale_down * F.sum(F.when(present, scale_up).otherwise(0.0)).over(wb_upto)))
    wt = Window.partitionBy(*keys).orderBy("_t")
    carried = (local
               .withColumn("_pn", F.lag("_ln").over(wt))
               .withColumn("_pd", F.lag("_ld").over(wt))
               .withColumn("_cn", F.coalesce(F.first("_pn").over(wb_upto), F.lit(0.0)))
               .withColumn("_cd", F.coalesce(F.first("_pd").over(wb_upto), F.lit(0.0))))
    decay = F.pow(F.lit(r), F.col("_j") + 1)
    at_value = F.when(present, (F.col("_ln") + decay * F.col("_cn")) / (F.col("_ld") + decay * F.col("_cd")))
    wt_upto = wt.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    result = (carried.withColumn("_ev", at_value)
              .withColumn(out, F.last("_ev", ignorenulls=True).over(wt_upto)))
    return result.drop("_t", "_b", "_j", "_ln", "_ld", "_pn", "_pd", "_cn", "_cd", "_ev")


def ema_lagged(df: DataFrame, lag: int = 1, keys: list[str] | None = None, order: str = "date",
               source: str = "ema", out: str = "ema_lag") -> DataFrame:
    """Add ``out``: the value of ``source`` ``lag`` rows earlier in the same series."""
    keys = keys or ["series_id"]
    w = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn(out, F.lag(source, lag).over(w))
