"""Feature drift: total variation distance of daily feature histograms from a
baseline period, over fixed bins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlake.functions.numeric import usable_amount
from fraudlake.functions.time import utc_date, utc_hour
from fraudlake.operators.aggregates import bin_index

# Amount bin edges: (-inf, 0), [0, 10), [10, 25), [25, 50), [50, 100), [100, 250), [250, 500), [500, 1000), [1000, inf).
DRIFT_AMOUNT_EDGES = [0.0, 10.0, 25.0, 50.0, 100.0, 250.0, 500.0, 1000.0]


def daily_drift(current: DataFrame, baseline_start: str = "2024-01-01", baseline_end: str = "2024-02-01",
                threshold: float = 0.3) -> DataFrame:
    """Per feature (amount, hour) and day from ``baseline_end`` on: half the
    sum over bins of |day share - baseline share|, and whether it exceeds
    ``threshold``.  One pass bins every row; shares come from grouped counts
    of the (small) per-day histograms."""
    lo = dt.date.fromisoformat(baseline_start)
    hi = dt.date.fromisoformat(baseline_end)
    rows = current.where(F.col("ts").isNotNull()).select(
        utc_date("ts").alias("day"),
        F.explode(F.array(
            F.struct(F.lit("amount").alias("feature"),
                     F.when(usable_amount().isNotNull(), bin_index(F.col("amount"), DRIFT_AMOUNT_EDGES)).alias("bin")),
            F.struct(F.lit("hour").alias("feature"), utc_hour("ts").alias("bin")))).alias("f"))
    binned = rows.select("day", "f.feature", "f.bin").where(F.col("bin").isNotNull())
    hist = binned.groupBy("feature", "day", "bin").agg(F.count(F.lit(1)).alias("n"))
    base = (hist.where((F.col("day") >= F.lit(lo)) & (F.col("day") < F.lit(hi)))
            .groupBy("feature", "bin").agg(F.sum("n").alias("n")))
    base = base.withColumn("q", F.col("n") / F.sum("n").over(Window.partitionBy("feature")))
    cur = hist.where(F.col("day") >= F.lit(hi))
    cur = cur.withColumn("p", F.col("n") / F.sum("n").over(Window.partitionBy("feature", "day")))
    days = cur.select("feature", "day").distinct()
    grid = days.join(base.select("feature", "bin", "q"), "feature", "left")
    full = (grid.join(cur.select("feature", "day", "bin", "p"), ["feature", "day", "bin"], "full_outer"))
    dist = full.groupBy("feature", "day").agg(
        (F.sum(F.abs(F.coalesce("p", F.lit(0.0)) - F.coalesce("q", F.lit(0.0)))) / 2).alias("drift_score"))
    return dist.select("feature", "day", "drift_score", (F.col("drift_score") > threshold).alias("breached"))

