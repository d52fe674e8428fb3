"""Exact running totals, quantiles and row numbers without a single-task sort.

A window ordered over a whole column (or over one class) sends every row to
one task. Instead, rows are put into ordered buckets; each bucket computes its
local running totals, and small per-bucket totals give each bucket its offset.
The only per-row work happens in parallel buckets; the offset table has
(key groups x buckets) rows.

Numeric values are first reduced to one row per distinct value, and a fixed
number of cut points between those values makes the buckets. Rows in any other
order are range-partitioned. ``keys`` name a few groups, such as columns,
classes or models.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsight.session import materialize

_BUCKET = "_bucket"

# Buckets that the distinct values of each group are dealt into.
VALUE_BUCKETS = 128
# A sketched quantile's rank is off by at most one part in so many.
SKETCH_ACCURACY = 10_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")), 1)


def running_totals(counts: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   measures: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Add ``cum_<m>`` (inclusive running sum in ``order`` within ``keys``) and
    ``total_<m>`` (sum within ``keys``) for each measure column.

    ``order`` must be a total order within ``keys`` for row-level results to be
    deterministic; ties in ``order`` otherwise share a bucket boundary freely.
    """
    keys = list(keys)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    nb = _bucket_count(counts, buckets)
    # One fixed evaluation of the range partitioning: the bucket ids feed both
    # the local running sums and the offsets, so they must not be re-sampled.
    ranged = materialize(counts.repartitionByRange(nb, *[F.col(k) for k in keys], *order_cols)
                         .withColumn(_BUCKET, F.spark_partition_id()))
    return _bucket_totals(ranged, keys, order_cols, measures)


def _same_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Keys may be null (a null label is a class of its own): compare them null-safely."""
    return reduce(and_, [left[k].eqNullSafe(right[f"_k_{i}"]) for i, k in enumerate(keys)], F.lit(True))


def _bucket_totals(ranged: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   measures: Sequence[str]) -> DataFrame:
    """Running totals of rows whose ordered bucket is in the column ``_BUCKET``."""
    local = Window.partitionBy(*keys, _BUCKET).orderBy(*order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = ranged.groupBy(*keys, _BUCKET).agg(*[F.sum(m).alias(f"_bt_{m}") for m in measures])
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = per_bucket.select(
        *[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], F.col(_BUCKET).alias("_kb"),
        *[F.coalesce(F.sum(f"_bt_{m}").over(earlier), F.lit(0)).alias(f"_off_{m}") for m in measures],
        *[F.sum(f"_bt_{m}").over(whole).alias(f"total_{m}") for m in measures])
    running = ranged.select("*", *[F.sum(m).over(local).alias(f"_run_{m}") for m in measures])
    joined = running.join(F.broadcast(offsets), (running[_BUCKET] == offsets["_kb"]) & _same_keys(running, offsets, keys))
    return joined.select(
        *[c for c in ranged.columns if c != _BUCKET],
        *[(F.col(f"_run_{m}") + F.col(f"_off_{m}")).alias(f"cum_{m}") for m in measures],
        *[F.col(f"total_{m}") for m in measures])


def cuts_below(cuts: str, value: str, size: int) -> Column:
    """How many of a sorted array's ``size`` cut points lie below a value, by binary search."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(size.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(F.col(cuts), at + step - 1) < F.col(value), at + step).otherwise(at))


def _with_value_buckets(counts: DataFrame, keys: Sequence[str], value: str, buckets: int) -> DataFrame:
    """Add the bucket of each distinct value: how many of its group's cut points lie below it.

    The cut points are fetched once, so that every reader of the buckets sees the same ones.
    """
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    found = counts.groupBy(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)]).agg(
        F.percentile_approx(F.col(value).cast("double"), shares, F.lit(10 * buckets)).alias("_cuts"))
    cuts = F.broadcast(counts.sparkSession.createDataFrame(found.collect(), found.schema))
    return counts.join(cuts, _same_keys(counts, cuts, keys)).select(
        *counts.columns, cuts_below("_cuts", value, buckets - 1).alias(_BUCKET))


def value_counts_cdf(df: DataFrame, keys: Sequence[str], value: str,
                     measures: dict[str, Column] | None = None, buckets: int = VALUE_BUCKETS) -> DataFrame:
    """One row per (keys, distinct non-null number) with count columns and their
    running totals in ascending order of the number.

    ``measures`` maps output names to 0/1 (or weight) expressions; by default a
    single measure ``n`` counts rows.
    """
    measures = measures or {"n": F.lit(1)}
    # Written once: cut points, bucket totals and running totals all read these counts, not the rows.
    counts = materialize(df.where(F.col(value).isNotNull()).groupBy(*keys, value)
                         .agg(*[F.sum(expr).alias(name) for name, expr in measures.items()]))
    return _bucket_totals(_with_value_buckets(counts, keys, value, buckets), keys, [value], list(measures))


def quantile_aggregates(value: str, cum: str, total: str, quantiles: dict[str, float],
                        prefix: str = "") -> tuple[list, list]:
    """Aggregate expressions (and the final projections) that read exact
    interpolated quantiles off a per-value table with running counts."""
    v = F.col(value).cast("double")
    aggs, finals = [], []
    for name, q in quantiles.items():
        pos = (F.col(total) - 1) * F.lit(float(q))
        lo, hi = F.floor(pos), F.ceil(pos)
        key = f"{prefix}{name}"
        aggs += [F.min(F.when(F.col(cum) > lo, v)).alias(f"_lo_{key}"),
                 F.min(F.when(F.col(cum) > hi, v)).alias(f"_hi_{key}"),
                 F.max(F.when(F.col(total) > 0, pos - lo)).alias(f"_fr_{key}")]
        finals.append((F.col(f"_lo_{key}") + (F.col(f"_hi_{key}") - F.col(f"_lo_{key}")) * F.col(f"_fr_{key}"))
                      .alias(key))
    return aggs, finals


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    Returns one row per key group: the keys, ``n`` (non-null values) and one
    double column per requested quantile name. Nulls are ignored; a group
    without values gets no row.

    A sketch first brackets every quantile. Clipping the values to a bracket
    leaves its quantile as it is, but only a few ten-thousandths of the rows
    still differ, so that the exact step merges short tables of counts: rows
    are counted by their clipped values, and only these counts reach the quantiles.
    """
    keys = list(keys)
    x = F.col("_x")
    values = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_x"))
    margin = 2 / SKETCH_ACCURACY
    shares = [share for q in quantiles.values() for share in (max(q - margin, 0.0), min(q + margin, 1.0))]
    brackets = F.broadcast(values.groupBy(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)]).agg(
        F.percentile_approx("_x", F.array(*[F.lit(s) for s in shares]), F.lit(SKETCH_ACCURACY)).alias("_cuts"),
        F.count("*").alias("_rows")))

    def clipped(i: int) -> Column:
        # Groups of few rows keep all values: there the sketch may be off by as much as a bracket, a single row.
        inside = F.greatest(F.col("_cuts")[2 * i], F.least(F.col("_cuts")[2 * i + 1], x))
        return F.when(F.col("_rows") <= 2 * SKETCH_ACCURACY, x).otherwise(inside)

    counts = values.join(brackets, _same_keys(values, brackets, keys)).groupBy(
        *keys, *[clipped(i).alias(f"_y_{i}") for i in range(len(quantiles))]).agg(F.count("*").alias("_n"))
    return counts.groupBy(*keys).agg(
        F.sum("_n").alias("n"),
        *[F.percentile(f"_y_{i}", F.lit(float(q)), F.col("_n")).alias(name) for i, (name, q) in enumerate(quantiles.items())])


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                name: str = "row_number", buckets: int | None = None) -> DataFrame:
    """1-based row number in ``order`` within ``keys``, plus ``group_rows``.

    ``order`` should be a total order so numbering is repeatable.
    """
    marked = df.withColumn("_one", F.lit(1))
    out = running_totals(marked, keys, order, ["_one"], buckets)
    return (out.withColumnRenamed("cum__one", name)
            .withColumnRenamed("total__one", "group_rows")
            .drop("_one"))
