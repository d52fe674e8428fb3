"""Numeric summaries, distributions, outliers and correlation.

Quantiles are exact (linear interpolation between order statistics) and are
computed from per-value counts, never by sorting a whole column in one task.
Where a few statistics (fences, cut-offs, a histogram range) are needed to
label rows, they are aggregated first and reach the driver as scalars.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.reviews import sentiment_of
from revsight.functions.text import title_and_body, word_count
from revsight.operators.ranks import exact_quantiles, value_counts_cdf
from revsight.session import materialize

# Product-month features used by the correlation, VIF and PCA reports.
PANEL_FEATURES = (
    "monthly_reviews", "monthly_negative_rate", "monthly_positive_rate",
    "monthly_not_recommended_rate", "monthly_avg_helpful", "monthly_avg_length_words",
    "prev_month_avg_rating", "rolling_3m_avg_rating",
)


def numeric_long(df: DataFrame, columns: dict, ids: Sequence[str] = ()) -> DataFrame:
    """(ids..., column, x) with x as double; ``columns`` maps names to expressions."""
    structs = [F.struct(F.lit(name).alias("column"),
                        (F.col(expr) if isinstance(expr, str) else expr).cast("double").alias("x"))
               for name, expr in columns.items()]
    return df.select(*ids, F.inline(F.array(*structs)))


def every_column(report: DataFrame, columns: Iterable[str], defaults: dict | None = None) -> DataFrame:
    """``report`` with one row for each listed column: one that had no values
    gets the given defaults and nulls."""
    names = report.sparkSession.createDataFrame([(name,) for name in columns], "column string")
    return names.join(report, "column", "left").fillna(defaults or {}).select(*report.columns)


def review_numeric_columns() -> dict:
    """Numeric review columns as exported: rating, helpful votes, body words."""
    return {"reviews_rating": "reviews_rating", "reviews_num_helpful": "reviews_num_helpful",
            "text_words": word_count("reviews_text")}


def corrected_skew_kurtosis(n, g1, g2):
    """Bias-corrected sample skewness G1 and excess kurtosis G2 from the
    population forms g1, g2 (as pandas and most statistics packages report)."""
    nd = n.cast("double")
    skew = F.when(n > 2, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    kurt = F.when(n > 3, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    return skew, kurt


def numeric_summary(long: DataFrame) -> DataFrame:
    """Count, mean, median, mode, min, percentiles, max, std, skewness,
    kurtosis and distinct values per column of a (column, x) table."""
    long = materialize(long.where(F.col("x").isNotNull()).select("column", "x"))  # read several times below
    moments = long.groupBy("column").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.min("x").alias("min"), F.max("x").alias("max"), F.stddev_samp("x").alias("std"),
        F.skewness("x").alias("_g1"), F.kurtosis("x").alias("_g2"))
    # The smallest of the most frequent values, without holding all values in one task.
    values = long.groupBy("column", "x").agg(F.count("*").alias("n")).groupBy("column").agg(
        F.max(F.struct("n", (-F.col("x")).alias("minus"))).alias("_top"), F.count("*").alias("distinct"))
    values = values.select("column", (-F.col("_top.minus")).alias("mode"), "distinct")
    qs = exact_quantiles(long, ["column"], "x",
                         {"median": 0.5, "p25": 0.25, "p75": 0.75, "p90": 0.9, "p95": 0.95}).drop("n")
    skew, kurt = corrected_skew_kurtosis(F.col("count"), F.col("_g1"), F.col("_g2"))
    out = moments.join(values, on="column").join(qs, on="column")
    return out.select("column", F.col("count").cast("bigint"), "mean", "median", "mode", "min", "p25",
                      "p75", "p90", "p95", "max", "std", skew.alias("skewness"), kurt.alias("kurtosis"),
                      F.col("distinct").cast("bigint"))


# Plain-language bands of skewness and excess kurtosis.
def skew_band(c) -> F.Column:
    return (F.when(c > 1, "strong right").when(c > 0.5, "moderate right")
            .when(c < -1, "strong left").when(c < -0.5, "moderate left")
            .when(c.isNotNull(), "symmetric"))


def kurtosis_band(c) -> F.Column:
    return F.when(c > 1, "heavy tails").when(c < -1, "flat").when(c.isNotNull(), "near normal")


def distribution_shape(summary: DataFrame) -> DataFrame:
    return summary.select("column", "skewness", "kurtosis",
                          skew_band(F.col("skewness")).alias("skew_band"),
                          kurtosis_band(F.col("kurtosis")).alias("kurtosis_band"))


def sentiment_lengths(clean: DataFrame) -> DataFrame:
    """(sentiment, x): rated clean reviews with words of title + body."""
    s = sentiment_of("reviews_rating")
    return clean.where(s.isNotNull()).select(s.alias("sentiment"),
                                             word_count(title_and_body()).cast("double").alias("x"))


def histogram(rows: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width bins over the range of x, per sentiment, empty bins kept."""
    lo, hi = rows.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return rows.sparkSession.createDataFrame(
            [], "sentiment string, bin int, bin_start double, bin_end double, count bigint, density double")
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    counts = rows.groupBy("sentiment", b.alias("bin")).agg(F.count("*").alias("count"))
    classes = rows.groupBy("sentiment").agg(F.count("*").alias("_rows"))
    grid = classes.select("sentiment", "_rows", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, on=["sentiment", "bin"], how="left").fillna(0, subset=["count"])
    start = F.lit(lo) + F.col("bin") * F.lit(width)
    return out.select("sentiment", "bin", start.alias("bin_start"), (start + F.lit(width)).alias("bin_end"),
                      F.col("count").cast("bigint"),
                      (F.col("count") / (F.col("_rows") * F.lit(width))).alias("density"))


def density_curve(rows: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density per sentiment on an even grid over the range
    of x, with Scott's bandwidth s * n^(-1/5).

    Rows are reduced to per-value counts first; each distinct value is then
    evaluated against the fixed-size grid.
    """
    lo, hi = rows.agg(F.min("x"), F.max("x")).first()
    if lo is None:
        return rows.sparkSession.createDataFrame([], "sentiment string, point int, x double, density double")
    step = (hi - lo) / (points - 1)
    stats = rows.groupBy("sentiment").agg(F.count("*").alias("n"), F.stddev_samp("x").alias("s"))
    stats = stats.withColumn("h", F.when((F.col("n") >= 2) & (F.col("s") > 0),
                                         F.col("s") * F.pow(F.col("n").cast("double"), -0.2)))
    values = rows.groupBy("sentiment", "x").agg(F.count("*").alias("c"))
    grid_point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    per_value = values.join(stats, on="sentiment").select("sentiment", "x", "c", "n", "h", grid_point)
    g = F.lit(lo) + F.col("point") * F.lit(step)
    z = (g - F.col("x")) / F.col("h")
    contrib = F.col("c") * F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi))
    dens = per_value.groupBy("sentiment", "point").agg(
        F.sum(F.when(F.col("h").isNotNull(), contrib)).alias("_s"), F.first("n").alias("n"),
        F.first("h").alias("h"))
    return dens.select("sentiment", F.col("point").cast("int"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                       F.when(F.col("h").isNotNull(), F.col("_s") / (F.col("n") * F.col("h"))).alias("density"))


def box_stats(rows: DataFrame, key: str = "sentiment") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group of (key, x)."""
    q = exact_quantiles(rows, [key], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75}) \
        .withColumn("iqr", F.col("q3") - F.col("q1"))
    values = rows.where(F.col("x").isNotNull()).groupBy(key, "x").agg(F.count("*").alias("c"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    joined = values.join(q, on=key)
    agg = joined.groupBy(key, "q1", "median", "q3", "iqr").agg(
        F.sum("c").alias("rows"),
        F.min(F.when(F.col("x") >= lo_f, F.col("x"))).alias("lower_whisker"),
        F.max(F.when(F.col("x") <= hi_f, F.col("x"))).alias("upper_whisker"),
        F.sum(F.when((F.col("x") < lo_f) | (F.col("x") > hi_f), F.col("c")).otherwise(0)).alias("outliers"))
    return agg.select(key, F.col("rows").cast("bigint"), "q1", "median", "q3", "iqr", "lower_whisker",
                      "upper_whisker", F.col("outliers").cast("bigint"))


def iqr_fences(long: DataFrame, k: float = 1.5) -> DataFrame:
    q = exact_quantiles(long, ["column"], "x", {"q1": 0.25, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    return q.withColumns({"lower_fence": F.col("q1") - k * F.col("iqr"),
                          "upper_fence": F.col("q3") + k * F.col("iqr")})


def iqr_outlier_summary(long: DataFrame, k: float = 1.5) -> DataFrame:
    fences = iqr_fences(long, k)
    values = long.where(F.col("x").isNotNull()).groupBy("column", "x").agg(F.count("*").alias("c"))
    out_cond = (F.col("x") < F.col("lower_fence")) | (F.col("x") > F.col("upper_fence"))
    agg = values.join(fences, on="column").groupBy(
        "column", "q1", "q3", "iqr", "lower_fence", "upper_fence", "n").agg(
        F.sum(F.when(out_cond, F.col("c")).otherwise(0)).alias("outliers"),
        F.min(F.when(out_cond, F.col("x"))).alias("outlier_min"),
        F.max(F.when(out_cond, F.col("x"))).alias("outlier_max"))
    return agg.select("column", "q1", "q3", "iqr", "lower_fence", "upper_fence",
                      F.col("outliers").cast("bigint"),
                      (100.0 * F.col("outliers") / F.col("n")).alias("outlier_pct"),
                      "outlier_min", "outlier_max")


def scalar_rows(df: DataFrame, key: str) -> dict:
    """Collect a small per-key statistics table (one row per column) as a dict."""
    return {r[key]: r.asDict() for r in df.collect()}


def zscore_outlier_summary(long: DataFrame, z: float = 3.0) -> DataFrame:
    stats = long.where(F.col("x").isNotNull()).groupBy("column").agg(
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("sd"), F.count("x").alias("n"))
    values = long.where(F.col("x").isNotNull()).groupBy("column", "x").agg(F.count("*").alias("c"))
    zz = F.when(F.col("sd") > 0, F.abs(F.col("x") - F.col("mean")) / F.col("sd"))
    out_cond = F.coalesce(zz > z, F.lit(False))
    agg = values.join(stats, on="column").groupBy("column", "mean", "sd", "n").agg(
        F.sum(F.when(out_cond, F.col("c")).otherwise(0)).alias("outliers"),
        F.min(F.when(out_cond, F.col("x"))).alias("outlier_min"),
        F.max(F.when(out_cond, F.col("x"))).alias("outlier_max"))
    return agg.select("column", "mean", "sd", F.col("outliers").cast("bigint"),
                      (100.0 * F.col("outliers") / F.col("n")).alias("outlier_pct"), "outlier_min", "outlier_max")


def pearson_matrix(df: DataFrame, features: Sequence[str] = PANEL_FEATURES) -> DataFrame:
    """Pearson r for every ordered pair, each pair on its complete rows."""
    feats = list(features)
    aggs = []
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i:]]
    for j, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        xa, xb = F.when(both, F.col(a).cast("double")), F.when(both, F.col(b).cast("double"))
        aggs += [F.count_if(both).alias(f"n{j}"), F.covar_samp(xa, xb).alias(f"c{j}"),
                 F.stddev_samp(xa).alias(f"sa{j}"), F.stddev_samp(xb).alias(f"sb{j}")]
    one = df.agg(*aggs)
    rows = []
    for j, (a, b) in enumerate(pairs):
        ok = (F.col(f"n{j}") >= 2) & (F.col(f"sa{j}") > 0) & (F.col(f"sb{j}") > 0)
        r = F.lit(1.0) if a == b else F.least(F.lit(1.0), F.greatest(
            F.lit(-1.0), F.col(f"c{j}") / (F.col(f"sa{j}") * F.col(f"sb{j}"))))
        for x, y in ((a, b), (b, a)) if a != b else ((a, b),):
            rows.append(F.struct(F.lit(x).alias("column_a"), F.lit(y).alias("column_b"),
                                 F.col(f"n{j}").cast("bigint").alias("pairs"), F.when(ok, r).alias("r")))
    return one.select(F.inline(F.array(*rows)))


def spearman_matrix(df: DataFrame, features: Sequence[str] = PANEL_FEATURES) -> DataFrame:
    """Spearman rho: Pearson correlation of mid-ranks, ranked within each
    pair's complete rows."""
    feats = list(features)
    pairs = [(a, b) for i, a in enumerate(feats) for b in feats[i:]]
    keyed = df.select(*feats)
    structs = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                        F.col(a).cast("double").alias("xa"), F.col(b).cast("double").alias("xb"))
               for a, b in pairs]
    long = keyed.select(F.inline(F.array(*structs))).where(
        F.col("xa").isNotNull() & F.col("xb").isNotNull())
    sides = long.select("column_a", "column_b", F.lit("a").alias("side"), F.col("xa").alias("v")).unionByName(
        long.select("column_a", "column_b", F.lit("b").alias("side"), F.col("xb").alias("v")))
    ranks = value_counts_cdf(sides, ["column_a", "column_b", "side"], "v")
    ranks = ranks.select("column_a", "column_b", "side", "v",
                         (F.col("cum_n") - F.col("n") + (F.col("n") + 1) / 2.0).alias("rank"))
    ra = ranks.where(F.col("side") == "a").select("column_a", "column_b", F.col("v").alias("xa"),
                                                  F.col("rank").alias("ra"))
    rb = ranks.where(F.col("side") == "b").select("column_a", "column_b", F.col("v").alias("xb"),
                                                  F.col("rank").alias("rb"))
    ranked = long.join(ra, on=["column_a", "column_b", "xa"]).join(rb, on=["column_a", "column_b", "xb"])
    per_pair = ranked.groupBy("column_a", "column_b").agg(
        F.count("*").alias("pairs"), F.covar_samp("ra", "rb").alias("c"),
        F.stddev_samp("ra").alias("sa"), F.stddev_samp("rb").alias("sb"))
    ok = (F.col("pairs") >= 2) & (F.col("sa") > 0) & (F.col("sb") > 0)
    rho = F.when(F.col("column_a") == F.col("column_b"), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("c") / (F.col("sa") * F.col("sb")))))
    upper = per_pair.select("column_a", "column_b", F.col("pairs").cast("bigint"), F.when(ok, rho).alias("rho"))
    lower = upper.where(F.col("column_a") != F.col("column_b")).select(
        F.col("column_b").alias("column_a"), F.col("column_a").alias("column_b"), "pairs", "rho")
    full = upper.unionByName(lower)
    # Pairs with no complete row still get a row.
    all_pairs = df.sparkSession.createDataFrame(
        [(a, b) for a in feats for b in feats], "column_a string, column_b string")
    return all_pairs.join(full, on=["column_a", "column_b"], how="left").select(
        "column_a", "column_b", F.coalesce(F.col("pairs"), F.lit(0)).cast("bigint").alias("pairs"), "rho")


def correlation_band(c) -> F.Column:
    return (F.when(c >= 0.8, "very strong").when(c >= 0.6, "strong").when(c >= 0.4, "moderate")
            .when(c >= 0.2, "weak").otherwise("very weak"))


def correlated_pairs(matrix: DataFrame, strong: float = 0.70) -> DataFrame:
    pairs = matrix.where((F.col("column_a") < F.col("column_b")) & F.col("r").isNotNull())
    pairs = pairs.withColumn("abs_r", F.abs("r"))
    # One row per pair of a fixed feature list: a single ordered window is enough.
    ranked = pairs.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("abs_r"), F.asc("column_a"), F.asc("column_b"))))
    return ranked.select("column_a", "column_b", "r", "abs_r", correlation_band(F.col("abs_r")).alias("band"),
                         (F.col("abs_r") >= strong).alias("high"), F.col("rank").cast("int"))


# Severity bands of the variance inflation factor.
def vif_band(c) -> F.Column:
    return F.when(c >= 10, "high").when(c >= 5, "moderate").when(c.isNotNull(), "low")


def gram_matrix(df: DataFrame, features: Sequence[str]) -> tuple[np.ndarray, int]:
    """X'X over rows where every feature is present, via one aggregation."""
    feats = list(features)
    complete = df.where(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in feats]))
    aggs = [F.count("*").alias("n")]
    idx = [(i, j) for i in range(len(feats)) for j in range(i, len(feats))]
    for i, j in idx:
        aggs.append(F.sum(F.col(feats[i]).cast("double") * F.col(feats[j]).cast("double")).alias(f"g{i}_{j}"))
    row = complete.agg(*aggs).first()
    g = np.zeros((len(feats), len(feats)))
    for i, j in idx:
        g[i, j] = g[j, i] = row[f"g{i}_{j}"] or 0.0
    return g, int(row["n"])


def vif(df: DataFrame, features: Sequence[str] = PANEL_FEATURES) -> DataFrame:
    """Variance inflation without an added constant: G_ii * (G^-1)_ii."""
    feats = list(features)
    g, n = gram_matrix(df, feats)
    values = [None] * len(feats)
    if n > 0 and np.linalg.matrix_rank(g) == len(feats):
        inv = np.linalg.inv(g)
        values = [float(g[i, i] * inv[i, i]) for i in range(len(feats))]
    out = df.sparkSession.createDataFrame(list(zip(feats, values)), "feature string, vif double")
    return out.withColumn("band", vif_band(F.col("vif")))
