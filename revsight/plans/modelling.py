"""Reports on the fitted transforms of the risk model.

Each job learns its statistics on the modelling table's training months
(``year_month <= TRAINING_CUTOFF_MONTH``) and applies them to every row,
reporting in long (row, feature) form where the transform is per feature.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.models.stages import DateParts, HybridImputer, pressure
from revsight.operators.ranks import exact_quantiles, row_numbers
from revsight.operators.stats import PANEL_FEATURES, numeric_long
from revsight.plans.common import TRAINING_CUTOFF_MONTH, modelling_rows
from revsight.plans.profiling import numeric_features

LABEL = "sales_drop_risk"
KEY = ["name", "year_month"]
CATEGORICAL = ("name", "brand", "primary_categories")


def is_training(c: str = "year_month") -> F.Column:
    return F.col(c) <= F.lit(TRAINING_CUTOFF_MONTH)


def _table(spark, root):
    return modelling_rows(spark, root)


def date_parts_job(spark: SparkSession, root: str) -> DataFrame:
    """Year and month numbers of the date-like columns, chosen on training rows."""
    table = _table(spark, root)
    model = DateParts(exclude=[LABEL]).fit(table.where(is_training()))
    parts = model.transform(table.withColumn("_keep", F.struct(*KEY)))
    cols = [c for d in model.getOrDefault(model.dateCols) for c in (f"{d}_year", f"{d}_month")]
    return parts.select("_keep.*", *[F.col(c).cast("int") for c in cols])


def _imputation(table: DataFrame):
    feats = numeric_features(table)
    model = HybridImputer(exclude=[c for c in table.columns if c not in feats]).fit(
        table.where(is_training()).select(*feats))
    return feats, {c: v for c, v in model.fills().items() if c in feats}


def hybrid_impute_job(spark: SparkSession, root: str) -> DataFrame:
    """Every row's value of each feature that had nulls in training, imputed
    with the training median (0 when all training values were null)."""
    table = _table(spark, root)
    _, fills = _imputation(table)
    if not fills:
        return spark.createDataFrame([], "name string, year_month string, column string, was_null boolean, value double")
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).isNull().alias("was_null"),
                        F.coalesce(F.col(c).cast("double"), F.lit(float(v))).alias("value"))
               for c, v in fills.items()]
    return table.select(*KEY, F.inline(F.array(*structs)))


def imputation_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per feature before and after imputation, for train and test rows."""
    table = _table(spark, root)
    feats, fills = _imputation(table)
    split = F.when(is_training(), "train").otherwise("test")
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).isNull().cast("int").alias("before"),
                        (F.col(c).isNull() & F.lit(c not in fills)).cast("int").alias("after")) for c in feats]
    long = table.select(split.alias("split"), F.inline(F.array(*structs)))
    agg = long.groupBy("split", "column").agg(F.count("*").alias("_n"), F.sum("before").alias("nulls_before"),
                                              F.sum("after").alias("nulls_after"))
    return agg.select("split", "column", F.col("nulls_before").cast("bigint"),
                      (100.0 * F.col("nulls_before") / F.col("_n")).alias("pct_before"),
                      F.col("nulls_after").cast("bigint"),
                      (100.0 * F.col("nulls_after") / F.col("_n")).alias("pct_after"))


def helpfulness_pressure_job(spark: SparkSession, root: str, quantile: float = 0.75) -> DataFrame:
    """Negative rate x log(1 + helpful votes), flagged above the training quantile."""
    table = _table(spark, root)
    p = pressure(F.col("monthly_negative_rate"), F.col("monthly_avg_helpful"))
    scored = table.select(*KEY, p.alias("pressure"))
    cut = exact_quantiles(scored.where(is_training()).withColumn("column", F.lit("pressure")),
                               ["column"], "pressure", {"cut": quantile}).first()
    cutoff = cut["cut"] if cut else None
    high = (F.col("pressure") > F.lit(cutoff)).cast("int") if cutoff is not None else F.lit(0)
    return scored.withColumn("high_pressure", high)


def one_hot_encode_job(spark: SparkSession, root: str) -> DataFrame:
    """Position of each row's category among the sorted training categories;
    null for a category never seen in training (it encodes to all zeros)."""
    table = _table(spark, root)
    structs = [F.struct(F.lit(c).alias("column"), F.coalesce(F.col(c).cast("string"), F.lit("missing"))
                        .alias("value")) for c in CATEGORICAL]
    long = table.select(*KEY, is_training().alias("_train"), F.inline(F.array(*structs)))
    cats = long.where("_train").select("column", "value").distinct()
    # Sorted positions within each column via range buckets: a column with a
    # very large vocabulary is not sorted in one task.
    cats = row_numbers(cats, ["column"], ["value"], name="_rn").select(
        "column", "value", (F.col("_rn") - 1).alias("position"), F.col("group_rows").alias("category_count"))
    counts = cats.select("column", "category_count").distinct()
    out = long.join(cats.select("column", "value", "position"), on=["column", "value"], how="left") \
        .join(counts, on="column", how="left")
    return out.select(*KEY, "column", F.coalesce(F.col("category_count"), F.lit(0)).cast("int").alias("category_count"),
                      F.col("position").cast("int"))


def _feature_long(table: DataFrame, feats) -> DataFrame:
    return numeric_long(table, {f: f for f in feats}, ids=[*KEY, "_train"])


def robust_statistics(long: DataFrame) -> DataFrame:
    q = exact_quantiles(long.where("_train"), ["column"], "x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return q.withColumn("scale", F.when(F.col("q3") - F.col("q1") != 0, F.col("q3") - F.col("q1")).otherwise(1.0))


def _robust_scaled(spark, root):
    table = _table(spark, root).withColumn("_train", is_training())
    long = _feature_long(table, numeric_features(table))
    stats = robust_statistics(long)
    scaled = long.join(stats.select("column", "median", "scale"), on="column", how="left") \
        .withColumn("scaled", (F.col("x") - F.col("median")) / F.col("scale"))
    return long, scaled


def robust_scale_job(spark: SparkSession, root: str) -> DataFrame:
    """(value - training median) / training IQR (1 when the IQR is 0)."""
    _, scaled = _robust_scaled(spark, root)
    return scaled.select(*KEY, "column", "scaled")


def _describe(long: DataFrame, value: str, suffix: str) -> DataFrame:
    q = exact_quantiles(long, ["column"], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    mm = long.groupBy("column").agg(F.min(value).alias(f"min_{suffix}"), F.max(value).alias(f"max_{suffix}"))
    return q.select("column", F.col("median").alias(f"median_{suffix}"),
                    (F.col("q3") - F.col("q1")).alias(f"iqr_{suffix}")).join(mm, on="column", how="full")


def scaling_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Median, IQR, min and max of each feature on training rows, before and after scaling."""
    long, scaled = _robust_scaled(spark, root)
    train = scaled.where("_train")
    before = _describe(train, "x", "before")
    after = _describe(train, "scaled", "after")
    feats = long.select("column").distinct()
    out = feats.join(before, on="column", how="left").join(after, on="column", how="left")
    return out.select("column", "median_before", "iqr_before", "min_before", "max_before",
                      "median_after", "iqr_after", "min_after", "max_after")


def variance_report_job(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Population variance of each robust-scaled feature on training rows and
    whether it passes the threshold (strictly greater)."""
    long, scaled = _robust_scaled(spark, root)
    feats = long.select("column").distinct()
    var = scaled.where("_train").groupBy("column").agg(F.var_pop("scaled").alias("variance"))
    out = feats.join(var, on="column", how="left")
    return out.select("column", "variance", F.coalesce(F.col("variance") > threshold, F.lit(False)).alias("kept"))


def standard_scale_job(spark: SparkSession, root: str) -> DataFrame:
    """(value - training mean) / training population std (1 when the std is 0)."""
    table = _table(spark, root).withColumn("_train", is_training())
    long = _feature_long(table, numeric_features(table))
    stats = long.where("_train").groupBy("column").agg(F.avg("x").alias("_m"), F.stddev_pop("x").alias("_s"))
    stats = stats.withColumn("_s", F.when(F.coalesce(F.col("_s"), F.lit(0.0)) != 0, F.col("_s")).otherwise(1.0))
    out = long.join(stats, on="column", how="left")
    return out.select(*KEY, "column", ((F.col("x") - F.col("_m")) / F.col("_s")).alias("scaled"))


# ------------------------------------------------------------------ PCA and logistic fit

def _complete(table: DataFrame, feats) -> DataFrame:
    return table.where(reduce(lambda a, b: a & b, [F.col(f).isNotNull() for f in feats]))


def standardised_panel(table: DataFrame, feats=PANEL_FEATURES):
    """Rows with all features present, standardised by training mean and
    population std (0 replaced by 1); returns (rows, training rows, means, stds)."""
    feats = list(feats)
    complete = _complete(table, feats)
    train = complete.where(is_training())
    row = train.agg(*[F.avg(f).alias(f"m_{f}") for f in feats], *[F.stddev_pop(f).alias(f"s_{f}") for f in feats]).first()
    means = [row[f"m_{f}"] or 0.0 for f in feats]
    stds = [row[f"s_{f}"] if row[f"s_{f}"] else 1.0 for f in feats]
    z = [((F.col(f) - F.lit(m)) / F.lit(s)).alias(f) for f, m, s in zip(feats, means, stds)]
    rows = complete.select(*KEY, LABEL, is_training().alias("_train"), *z)
    return rows, means, stds


def fit_panel_pca(table: DataFrame, feats=PANEL_FEATURES):
    """Principal components of the standardised training rows, each signed so
    that its largest-magnitude entry is positive; returns (components, ratios)."""
    feats = list(feats)
    rows, _, _ = standardised_panel(table, feats)
    vec = VectorAssembler(inputCols=feats, outputCol="v").transform(rows.where("_train"))
    model = PCA(k=len(feats), inputCol="v", outputCol="pcs").fit(vec)
    pc = model.pc.toArray().copy()
    for j in range(pc.shape[1]):
        i = int(np.argmax(np.abs(pc[:, j])))
        if pc[i, j] < 0:
            pc[:, j] = -pc[:, j]
    return rows, pc, [float(x) for x in model.explainedVariance.toArray()]


def pca_variance_job(spark: SparkSession, root: str, share: float = 0.95) -> DataFrame:
    _, _, ratios = fit_panel_pca(_table(spark, root))
    cum = np.cumsum(ratios)
    needed = next((i + 1 for i, c in enumerate(cum) if round(float(c), 9) >= share), len(ratios))
    rows = [(i + 1, ratios[i], float(cum[i]), i < needed) for i in range(len(ratios))]
    return spark.createDataFrame(rows, "component int, explained_ratio double, cumulative double, kept boolean")


def pca_projection_job(spark: SparkSession, root: str) -> DataFrame:
    feats = list(PANEL_FEATURES)
    rows, pc, _ = fit_panel_pca(_table(spark, root), feats)
    score = lambda j: reduce(lambda a, b: a + b, [F.col(f) * F.lit(float(pc[i, j])) for i, f in enumerate(feats)])
    return rows.select(*KEY, score(0).alias("pc1"), score(1).alias("pc2"), F.col(LABEL).cast("int"))


def pca_loadings_job(spark: SparkSession, root: str) -> DataFrame:
    feats = list(PANEL_FEATURES)
    _, pc, _ = fit_panel_pca(_table(spark, root), feats)
    out = []
    for j in (0, 1):
        order = sorted(range(len(feats)), key=lambda i: (-abs(pc[i, j]), feats[i]))
        rank = {i: r + 1 for r, i in enumerate(order)}
        out += [(j + 1, feats[i], float(pc[i, j]), rank[i]) for i in range(len(feats))]
    return spark.createDataFrame(out, "component int, feature string, loading double, rank int")


def logistic_fit_job(spark: SparkSession, root: str, C: float = 1.0) -> DataFrame:
    """L2 logistic regression (C form, unweighted, intercept unpenalised) of the
    risk label on the standardised panel features, fitted on training rows."""
    feats = list(PANEL_FEATURES)
    rows, _, _ = standardised_panel(_table(spark, root), feats)
    train = rows.where(F.col("_train") & F.col(LABEL).isNotNull())
    data = VectorAssembler(inputCols=feats, outputCol="v").transform(train) \
        .withColumn("_y", F.col(LABEL).cast("double")).cache()
    n = data.count()
    lr = LogisticRegression(featuresCol="v", labelCol="_y", regParam=1.0 / (C * max(n, 1)), elasticNetParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-12, family="binomial")
    model = lr.fit(data)
    data.unpersist()
    coef = [float(x) for x in model.coefficients.toArray()]
    order = sorted(range(len(feats)), key=lambda i: (-abs(coef[i]), feats[i]))
    rank = {i: r + 1 for r, i in enumerate(order)}
    out = [(f, coef[i], rank[i]) for i, f in enumerate(feats)] + [("(intercept)", float(model.intercept), None)]
    return spark.createDataFrame(out, "feature string, coefficient double, rank int")
