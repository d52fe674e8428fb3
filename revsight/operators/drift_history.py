"""Drift of arriving rows against a stored profile of the reference table.

The profile holds every monitored column's values and how often each occurs.
That is all the drift statistics need, so the reference table is read once; two
profiles merge by adding their counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.reviews import round9
from revsight.operators import drift
from revsight.operators.ranks import value_counts_cdf

PERIOD = "arrival_month"


def column_profile(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                   keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column, x, value, rows): how often each value occurs.

    ``x`` is null for categorical columns, ``value`` for numeric ones, and
    both for a column's missing values.
    """
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")
    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"), text.alias("value"))
               for c in numeric]
    entries += [F.struct(F.lit(c).alias("column"), number.alias("x"), F.col(c).cast("string").alias("value"))
                for c in categorical]
    return (rows.select(*keys, F.inline(F.array(*entries))).groupBy(*keys, "column", "x", "value")
            .agg(F.count("*").alias("rows")))


def drift_by_period(profile: DataFrame, current: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Missing-rate change, PSI, distance and alert of every column and period of ``current``.

    ``current`` is a profile with a period in front. The distance is the
    Kolmogorov-Smirnov statistic of a numeric and the total variation of a
    categorical column.
    """
    gk = [PERIOD, "column"]
    # Each period is compared with the whole profile: values that stay away count too.
    reference = profile.join(current.select(*gk).distinct(), "column")
    counts = (reference.select(*gk, "x", "value", F.col("rows").alias("r"), F.lit(0).cast("long").alias("c"))
              .unionByName(current.select(*gk, "x", "value", F.lit(0).cast("long").alias("r"), F.col("rows").alias("c"))))
    change = F.col("current_missing_rate") - F.col("reference_missing_rate")
    sizes = current.groupBy(*gk).agg(F.sum("rows").alias("current_rows")).join(
        drift.missing_rates(counts, [PERIOD]).select(*gk, change.alias("missing_change")), gk)
    cdf = value_counts_cdf(counts.where(F.col("column").isin(*numeric)), gk, "x",
                           measures={"r": F.col("r"), "c": F.col("c")})
    numbers = drift.numeric_psi(cdf, [PERIOD]).join(drift.ks_test(cdf, [PERIOD]), gk).select(
        *gk, "psi", F.col("ks_statistic").alias("distance"), (round9(F.col("p_value")) < drift.KS_P_VALUE).alias("far"))
    shares = drift.category_shares(
        counts.where(F.col("column").isin(*categorical)).groupBy(*gk, F.coalesce("value", F.lit(drift.MISSING)).alias("value"))
        .agg(F.sum("r").alias("reference_count"), F.sum("c").alias("current_count")), [PERIOD])
    categories = drift.categorical_drift(shares, [PERIOD]).select(
        *gk, "psi", F.col("tvd").alias("distance"), (round9(F.col("tvd")) >= drift.TVD_ALERT).alias("far"))
    found = sizes.join(numbers.unionByName(categories), gk, "left").fillna(0.0, ["psi", "distance"])
    alert = (F.coalesce("far", F.lit(False)) | (round9(F.col("psi")) >= drift.PSI_ALERT)
             | (round9(F.abs("missing_change")) >= drift.MISSING_RATE_CHANGE))
    return found.select(*gk, "current_rows", "missing_change", "psi", "distance", alert.alias("drift_detected"))


def with_drift_start(history: DataFrame) -> DataFrame:
    """Add ``drift_since``: the first period of a column's unbroken run of drifting periods up to this one."""
    so_far = Window.partitionBy("column").orderBy(PERIOD)
    last_calm = F.max(F.when(~F.col("drift_detected"), F.col(PERIOD))).over(so_far)
    run = Window.partitionBy("column", "_calm").orderBy(PERIOD)
    first = F.min(F.when(F.col("drift_detected"), F.col(PERIOD))).over(run)
    return (history.withColumn("_calm", last_calm).withColumn("drift_since", F.when(F.col("drift_detected"), first))
            .drop("_calm"))
