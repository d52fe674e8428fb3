"""Profiling and statistics jobs over the review export and the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, IntegralType

from revsight.functions.text import word_count
from revsight.operators import profile, stats
from revsight.operators.ranks import exact_quantiles
from revsight.plans.common import clean_review_table, modelling_rows, raw_reviews_per_id, raw_table

# Columns of the categorical reports.
CATEGORICAL_REVIEW_COLUMNS = ("name", "brand", "manufacturer", "primary_categories", "reviews_username")
RARE_CATEGORY_COLUMNS = ("brand", "manufacturer", "primary_categories", "reviews_username")
VALUE_COUNT_COLUMNS = ("brand", "primary_categories", "reviews_rating", "reviews_do_recommend")
ASSOCIATION_COLUMNS = ("brand", "manufacturer", "reviews_username")


def column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_profile(raw_table(spark, root, "product_reviews"))


def approx_column_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.approx_column_profile(raw_table(spark, root, "product_reviews"))


def column_kinds_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.column_kinds(raw_table(spark, root, "product_reviews"))


def null_map_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.null_map(raw_table(spark, root, "product_reviews"), key="review_id")


def duplicate_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_summary(raw_table(spark, root, "product_reviews"))


def duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.duplicate_rows(clean_review_table(spark, root))


def _review_numbers(spark: SparkSession, root: str) -> DataFrame:
    return stats.numeric_long(raw_reviews_per_id(spark, root), stats.review_numeric_columns())


def numeric_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.every_column(stats.numeric_summary(_review_numbers(spark, root)),
                              stats.review_numeric_columns(), {"count": 0, "distinct": 0})


def distribution_shape_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.distribution_shape(numeric_summary_job(spark, root))


def categorical_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.categorical_summary(raw_reviews_per_id(spark, root), CATEGORICAL_REVIEW_COLUMNS)


def rare_categories_job(spark: SparkSession, root: str, max_count: int = 5) -> DataFrame:
    return profile.rare_categories(raw_reviews_per_id(spark, root), RARE_CATEGORY_COLUMNS, max_count)


def value_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.value_counts(clean_review_table(spark, root), VALUE_COUNT_COLUMNS)


def crosstab_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.crosstab(clean_review_table(spark, root))


def crosstab_shares_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.crosstab_shares(clean_review_table(spark, root))


def top_by_class_share_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.top_by_class_share(clean_review_table(spark, root))


def class_balance_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.class_balance(clean_review_table(spark, root))


def histogram_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.histogram(stats.sentiment_lengths(clean_review_table(spark, root)))


def density_curve_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.density_curve(stats.sentiment_lengths(clean_review_table(spark, root)))


def box_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.box_stats(stats.sentiment_lengths(clean_review_table(spark, root)))


def iqr_outlier_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.every_column(stats.iqr_outlier_summary(_review_numbers(spark, root)),
                              stats.review_numeric_columns(), {"outliers": 0})


def iqr_outlier_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that are IQR outliers in any numeric column, with per-column flags."""
    reviews = raw_reviews_per_id(spark, root)
    cols = stats.review_numeric_columns()
    fences = stats.scalar_rows(stats.iqr_fences(stats.numeric_long(reviews, cols)), "column")
    values = reviews.select("review_id", *[(F.col(e) if isinstance(e, str) else e).cast("double").alias(n)
                                           for n, e in cols.items()])
    flags = {}
    for name, out in (("reviews_rating", "rating_outlier"), ("reviews_num_helpful", "helpful_outlier"),
                      ("text_words", "words_outlier")):
        f = fences.get(name)
        if f is None:
            flags[out] = F.lit(False)
        else:
            x = F.col(name)
            flags[out] = F.coalesce((x < F.lit(f["lower_fence"])) | (x > F.lit(f["upper_fence"])), F.lit(False))
    flagged = values.select("review_id", *[v.alias(k) for k, v in flags.items()])
    count = sum((F.col(k).cast("int") for k in flags), F.lit(0))
    return flagged.withColumn("outlier_columns", count.cast("int")).where(F.col("outlier_columns") > 0)


def zscore_outlier_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.every_column(stats.zscore_outlier_summary(_review_numbers(spark, root)),
                              stats.review_numeric_columns(), {"outliers": 0})


def zscore_outlier_rows_job(spark: SparkSession, root: str, z: float = 3.0) -> DataFrame:
    """Reviews whose helpful votes lie more than z population deviations from the mean."""
    reviews = raw_reviews_per_id(spark, root)
    mean, sd = reviews.agg(F.avg("reviews_num_helpful"), F.stddev_pop("reviews_num_helpful")).first()
    votes = F.col("reviews_num_helpful")
    if not sd:
        return reviews.where(F.lit(False)).select("review_id", "name", votes.alias("votes"),
                                                  F.lit(None).cast("double").alias("z"))
    scored = reviews.where(votes.isNotNull()).select(
        "review_id", "name", votes.alias("votes"), ((votes - F.lit(mean)) / F.lit(sd)).alias("z"))
    return scored.where(F.abs("z") > z)


def winsorize_job(spark: SparkSession, root: str, lo: float = 0.01, hi: float = 0.99) -> DataFrame:
    """Words and helpful votes clipped to their 1st and 99th percentiles; nulls stay."""
    reviews = raw_reviews_per_id(spark, root)
    cols = {"words": word_count("reviews_text"), "votes": "reviews_num_helpful"}
    bounds = stats.scalar_rows(exact_quantiles(stats.numeric_long(reviews, cols), ["column"], "x",
                                               {"lo": lo, "hi": hi}), "column")
    out = reviews.select("review_id", word_count("reviews_text").cast("bigint").alias("words"),
                         F.col("reviews_num_helpful").alias("votes"))
    for c in ("words", "votes"):
        b = bounds.get(c)
        x = F.col(c).cast("double")
        clipped = F.least(F.greatest(x, F.lit(b["lo"])), F.lit(b["hi"])) if b else x
        out = out.withColumn(f"{c}_winsorized", F.when(F.col(c).isNotNull(), clipped))
    return out.select("review_id", "words", "words_winsorized", "votes", "votes_winsorized")


def trim_to_quantile_job(spark: SparkSession, root: str, q: float = 0.95) -> DataFrame:
    """Reviews with helpful votes at most their q-quantile; missing votes drop out."""
    reviews = raw_reviews_per_id(spark, root)
    cut = stats.scalar_rows(exact_quantiles(stats.numeric_long(reviews, {"votes": "reviews_num_helpful"}),
                                            ["column"], "x", {"cut": q}), "column")
    votes = F.col("reviews_num_helpful")
    if "votes" not in cut:
        return reviews.where(F.lit(False)).select("review_id", votes.alias("votes"))
    return reviews.where(votes <= F.lit(cut["votes"]["cut"])).select("review_id", votes.alias("votes"))


def sample_rows_job(spark: SparkSession, root: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """A repeatable sample of complete reviews for plotting, without replacement.

    Rows are ordered by a seeded hash of the review id, so the sample does not
    depend on partitioning; the top-n is taken per partition then merged.
    """
    reviews = raw_reviews_per_id(spark, root)
    words = word_count("reviews_text")
    complete = reviews.select("review_id", F.col("reviews_rating").alias("rating"),
                              F.col("reviews_num_helpful").alias("votes"), words.alias("words")) \
        .where(F.col("rating").isNotNull() & F.col("votes").isNotNull() & F.col("words").isNotNull())
    return complete.orderBy(F.xxhash64(F.lit(seed), "review_id"), "review_id").limit(n)


def approx_numeric_quantiles_job(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles (relative rank error 1/accuracy) with exact counts."""
    qs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    long = stats.numeric_long(raw_reviews_per_id(spark, root),
                              {"reviews_num_helpful": "reviews_num_helpful",
                               "text_words": word_count("reviews_text")}).where(F.col("x").isNotNull())
    agg = long.groupBy("column").agg(F.count("x").alias("n"),
                                     F.percentile_approx("x", F.array(*[F.lit(q) for q in qs]), accuracy)
                                     .alias("_v"))
    return agg.select("column", F.posexplode("_v").alias("_i", "value"), "n").select(
        "column", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("n").cast("bigint"), F.col("value").cast("double"))


def cramers_v_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.cramers_v(raw_reviews_per_id(spark, root), ASSOCIATION_COLUMNS)


def match_rate_job(spark: SparkSession, root: str) -> DataFrame:
    return profile.match_rate(raw_reviews_per_id(spark, root))


def numeric_features(df: DataFrame, exclude=("sales_drop_risk",)) -> list[str]:
    """int, bigint and double columns of a table, label excluded."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (IntegralType, FractionalType)) and f.name not in exclude]


def stats_by_class_job(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, median, sample std, min and max per risk class and feature."""
    table = modelling_rows(spark, root)
    feats = numeric_features(table)
    long = stats.numeric_long(table, {f: f for f in feats}, ids=["sales_drop_risk"]).where(F.col("x").isNotNull())
    moments = long.groupBy("sales_drop_risk", "column").agg(
        F.count("x").alias("count"), F.avg("x").alias("mean"), F.stddev_samp("x").alias("std"),
        F.min("x").alias("min"), F.max("x").alias("max"))
    med = exact_quantiles(long, ["sales_drop_risk", "column"], "x", {"median": 0.5}).drop("n")
    out = moments.join(med, on=["sales_drop_risk", "column"], how="left")
    return out.select(F.col("sales_drop_risk").cast("int"), F.col("column").alias("feature"),
                      F.col("count").cast("bigint"), "mean", "median",
                      F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "max")


def pearson_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.pearson_matrix(modelling_rows(spark, root))


def spearman_matrix_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.spearman_matrix(modelling_rows(spark, root))


def correlated_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlated_pairs(pearson_matrix_job(spark, root))


def vif_job(spark: SparkSession, root: str) -> DataFrame:
    return stats.vif(modelling_rows(spark, root))
