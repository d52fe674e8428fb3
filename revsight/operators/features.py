"""Product, product-month and modelling tables with the sales-drop risk label.

Review rows are aggregated once by (product, month), with undated reviews in
a month-less group. Both the product table and the monthly panel are rolled
up from those partial sums, so the review-level data is shuffled once, and
map-side partial aggregation keeps a product with a large share of reviews
from overloading one task. Windows run only over the small monthly panel.

'Previous month' means the previous observed month of the product, and the
three-month rolling means cover the current and up to two previous observed
months (calendar gaps are not filled).
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.reviews import (is_negative, is_neutral, is_positive, not_recommended,
                                        round9, safe_ratio, year_month)
from revsight.functions.text import title_and_body, word_count

PRODUCT_FEATURE_COLUMNS = [
    "name", "total_reviews", "avg_rating", "min_rating", "max_rating", "negative_reviews",
    "neutral_reviews", "positive_reviews", "not_recommended_count", "avg_helpful_votes",
    "total_helpful_votes", "avg_review_length_words", "first_review_date", "last_review_date",
    "brand", "primary_categories", "negative_review_rate", "positive_review_rate",
    "not_recommended_rate", "review_period_days", "review_frequency",
]

PANEL_COLUMNS = [
    "name", "year_month", "monthly_reviews", "monthly_avg_rating", "monthly_negative_reviews",
    "monthly_positive_reviews", "monthly_not_recommended", "monthly_avg_helpful",
    "monthly_avg_length_words", "brand", "primary_categories", "monthly_negative_rate",
    "monthly_positive_rate", "monthly_not_recommended_rate", "year_month_date",
    "prev_month_avg_rating", "prev_month_negative_rate", "rating_change", "negative_rate_change",
    "rolling_3m_avg_rating", "rolling_3m_negative_rate", "sales_drop_risk",
]

# The label's rule inputs, left out of the modelling table.
LABEL_RULE_INPUTS = ["monthly_avg_rating", "rating_change", "negative_rate_change", "rolling_3m_negative_rate"]

# Thresholds of the sales-drop rule.
RATING_DROP = -0.5
NEGATIVE_RATE_RISE = 0.10
ROLLING_NEGATIVE_RATE = 0.15
LOW_RATING = 4.0


def product_month_partials(clean: DataFrame) -> DataFrame:
    """Additive partial aggregates per (name, year_month) of clean reviews.

    Reviews without a date form the group whose ``year_month`` is null; they
    count for the product table but not for the panel.
    """
    rating = F.col("reviews_rating")
    rows = (clean.where(F.col("name").isNotNull())
            .select("name", "review_id", "brand", "primary_categories", "reviews_rating",
                    "reviews_do_recommend", "reviews_num_helpful", "reviews_date",
                    year_month("reviews_date").alias("year_month"),
                    word_count(title_and_body()).alias("_words")))
    return rows.groupBy("name", "year_month").agg(
        F.count("*").alias("rows"),
        F.count(rating).alias("rated"),
        F.sum(rating).alias("rating_sum"),
        F.min(rating).alias("rating_min"),
        F.max(rating).alias("rating_max"),
        F.count_if(is_negative()).alias("negative"),
        F.count_if(is_neutral()).alias("neutral"),
        F.count_if(is_positive()).alias("positive"),
        F.count_if(not_recommended()).alias("not_recommended"),
        F.sum("reviews_num_helpful").alias("votes_sum"),
        F.count("reviews_num_helpful").alias("votes_n"),
        F.sum("_words").alias("words_sum"),
        F.count("_words").alias("words_n"),
        F.min("reviews_date").alias("date_min"),
        F.max("reviews_date").alias("date_max"),
        F.min(F.struct("review_id", "brand", "primary_categories")).alias("first_row"),
    )


def _product_rollup() -> list[tuple[str, F.Column]]:
    """Aggregates rolling (product, month) partials up to the product."""
    return [
        ("total_reviews", F.sum("rated")),
        ("_rating_sum", F.sum("rating_sum")),
        ("min_rating", F.min("rating_min")),
        ("max_rating", F.max("rating_max")),
        ("negative_reviews", F.sum("negative")),
        ("neutral_reviews", F.sum("neutral")),
        ("positive_reviews", F.sum("positive")),
        ("not_recommended_count", F.sum("not_recommended")),
        ("total_helpful_votes", F.sum("votes_sum")),
        ("_votes_n", F.sum("votes_n")),
        ("_words_sum", F.sum("words_sum")),
        ("_words_n", F.sum("words_n")),
        ("first_review_date", F.min("date_min")),
        ("last_review_date", F.max("date_max")),
        ("_first", F.min("first_row")),
    ]


def _product_columns() -> list[F.Column]:
    """Product feature columns (without the name) from the rolled-up aggregates."""
    total = F.col("total_reviews")
    span_days = F.floor((F.unix_micros("last_review_date") - F.unix_micros("first_review_date"))
                        / F.lit(86_400_000_000)).cast("bigint")
    return [
        total.cast("bigint").alias("total_reviews"),
        safe_ratio(F.col("_rating_sum"), total).alias("avg_rating"),
        F.col("min_rating"), F.col("max_rating"),
        F.col("negative_reviews").cast("bigint").alias("negative_reviews"),
        F.col("neutral_reviews").cast("bigint").alias("neutral_reviews"),
        F.col("positive_reviews").cast("bigint").alias("positive_reviews"),
        F.col("not_recommended_count").cast("bigint").alias("not_recommended_count"),
        safe_ratio(F.col("total_helpful_votes"), F.col("_votes_n")).alias("avg_helpful_votes"),
        F.col("total_helpful_votes"),
        safe_ratio(F.col("_words_sum"), F.col("_words_n")).alias("avg_review_length_words"),
        F.col("first_review_date"), F.col("last_review_date"),
        F.col("_first.brand").alias("brand"),
        F.col("_first.primary_categories").alias("primary_categories"),
        safe_ratio(F.col("negative_reviews"), total).alias("negative_review_rate"),
        safe_ratio(F.col("positive_reviews"), total).alias("positive_review_rate"),
        safe_ratio(F.col("not_recommended_count"), total).alias("not_recommended_rate"),
        span_days.alias("review_period_days"),
        safe_ratio(total, span_days).alias("review_frequency"),
    ]


def product_features_from_partials(partials: DataFrame) -> DataFrame:
    """Roll the monthly partials up to one row per product."""
    rolled = partials.groupBy("name").agg(*[e.alias(n) for n, e in _product_rollup()])
    return rolled.select("name", *_product_columns())


def product_features(clean: DataFrame) -> DataFrame:
    """One row per non-null product name of the clean reviews."""
    return product_features_from_partials(product_month_partials(clean))


def product_feature_history(partials: DataFrame) -> DataFrame:
    """Product features as they stood when each product-month began, with the month's risk label.

    ``partials`` holds dated reviews only. A product's first month has no past:
    its counts are 0 and its other features null.
    """
    past = Window.partitionBy("name").orderBy("year_month").rowsBetween(Window.unboundedPreceding, -1)
    counts = {"total_reviews", "negative_reviews", "neutral_reviews", "positive_reviews", "not_recommended_count"}
    rolled = partials.select("name", "year_month", *[
        (F.coalesce(e.over(past), F.lit(0)) if n in counts else e.over(past)).alias(n) for n, e in _product_rollup()])
    labels = panel_from_partials(partials).select("name", "year_month", "sales_drop_risk")
    features = [c for c in PRODUCT_FEATURE_COLUMNS if c not in ("name", "brand", "primary_categories")]
    return (rolled.select("name", "year_month", *_product_columns()).join(labels, ["name", "year_month"])
            .select("name", "year_month", *features, "sales_drop_risk"))


def _monthly_columns() -> list[F.Column]:
    rated = F.col("rated")
    return [
        rated.cast("bigint").alias("monthly_reviews"),
        safe_ratio(F.col("rating_sum"), rated).alias("monthly_avg_rating"),
        F.col("negative").cast("bigint").alias("monthly_negative_reviews"),
        F.col("positive").cast("bigint").alias("monthly_positive_reviews"),
        F.col("not_recommended").cast("bigint").alias("monthly_not_recommended"),
        safe_ratio(F.col("votes_sum"), F.col("votes_n")).alias("monthly_avg_helpful"),
        safe_ratio(F.col("words_sum"), F.col("words_n")).alias("monthly_avg_length_words"),
        safe_ratio(F.col("negative"), rated).alias("monthly_negative_rate"),
        safe_ratio(F.col("positive"), rated).alias("monthly_positive_rate"),
        safe_ratio(F.col("not_recommended"), rated).alias("monthly_not_recommended_rate"),
        F.to_date(F.concat(F.col("year_month"), F.lit("-01"))).alias("year_month_date"),
    ]


def panel_from_partials(partials: DataFrame, with_products: bool = False) -> DataFrame:
    """Monthly panel with lags, changes, rolling means and the risk label.

    Product-level values (first-row brand and category, and with
    ``with_products`` every product feature) come from windows over each
    product's partials, so no second pass over the reviews and no join is
    needed; all windows share one exchange on the product name.
    """
    by_product = Window.partitionBy("name")
    rollup = _product_rollup() if with_products else [("_first", F.min("first_row"))]
    rolled = partials.select("*", *[e.over(by_product).alias(n) for n, e in rollup])
    monthly = rolled.where(F.col("year_month").isNotNull())
    product_cols = [c for c in _product_columns()] if with_products else [
        F.col("_first.brand").alias("brand"), F.col("_first.primary_categories").alias("primary_categories")]
    monthly = monthly.select("name", "year_month", *_monthly_columns(), *product_cols)
    extra = [c for c in PRODUCT_FEATURE_COLUMNS if c not in ("name", "brand", "primary_categories")] \
        if with_products else []
    return add_risk_signals(monthly, keep=extra)


def add_risk_signals(monthly: DataFrame, keep=()) -> DataFrame:
    """Lags, changes, rolling means and the sales-drop label per product."""
    by_month = Window.partitionBy("name").orderBy("year_month")
    last3 = by_month.rowsBetween(-2, Window.currentRow)
    rating, neg_rate = F.col("monthly_avg_rating"), F.col("monthly_negative_rate")
    df = monthly.select(
        "*",
        F.lag(rating).over(by_month).alias("prev_month_avg_rating"),
        F.lag(neg_rate).over(by_month).alias("prev_month_negative_rate"),
        F.avg(rating).over(last3).alias("rolling_3m_avg_rating"),
        F.avg(neg_rate).over(last3).alias("rolling_3m_negative_rate"),
    )
    df = df.withColumns({
        "rating_change": rating - F.col("prev_month_avg_rating"),
        "negative_rate_change": neg_rate - F.col("prev_month_negative_rate"),
    })
    df = df.withColumn("_warning", _warning().cast("int"))
    df = df.withColumn("sales_drop_risk",
                       F.coalesce(F.lag("_warning").over(by_month), F.lit(0)).cast("int"))
    return df.select(*PANEL_COLUMNS, *keep)


def _signals() -> dict[str, F.Column]:
    """The terms of the sales-drop rule; a term on a null value is null."""
    return {"rating_fell": round9(F.col("rating_change")) <= RATING_DROP,
            "negative_rate_rose": round9(F.col("negative_rate_change")) >= NEGATIVE_RATE_RISE,
            "negative_rate_high": round9(F.col("rolling_3m_negative_rate")) >= ROLLING_NEGATIVE_RATE,
            "rating_low": round9(F.col("monthly_avg_rating")) < LOW_RATING}


def _warning() -> F.Column:
    """The sales-drop rule on one row; a null term is false."""
    return reduce(or_, [F.coalesce(signal, F.lit(False)) for signal in _signals().values()])


def next_month_risk(panel: DataFrame) -> DataFrame:
    """The sales-drop rule on each product's latest month, which tells the label of its next one, signal by signal."""
    latest = panel.withColumn("_n", F.row_number().over(Window.partitionBy("name").orderBy(F.desc("year_month"))))
    signals = {name: F.coalesce(signal, F.lit(False)) for name, signal in _signals().items()}
    return latest.where("_n = 1").select(
        "name", F.col("year_month").alias("last_month"), "monthly_avg_rating", "rating_change", "negative_rate_change",
        "rolling_3m_negative_rate", *[signal.alias(name) for name, signal in signals.items()],
        _warning().cast("int").alias("at_risk"))


def monthly_risk_panel(clean: DataFrame) -> DataFrame:
    """Product-month panel of clean reviews with a name and a date."""
    return panel_from_partials(product_month_partials(clean))


def modelling_table_from(panel: DataFrame, products: DataFrame) -> DataFrame:
    """Panel without the label's rule inputs, joined to its product's features."""
    panel_cols = [c for c in PANEL_COLUMNS if c not in LABEL_RULE_INPUTS and c != "sales_drop_risk"]
    product_cols = [c for c in PRODUCT_FEATURE_COLUMNS if c not in ("name", "brand", "primary_categories")]
    joined = panel.join(products.select("name", *product_cols), on="name", how="left")
    return joined.select(*panel_cols, *product_cols, "sales_drop_risk")


MODELLING_COLUMNS = ([c for c in PANEL_COLUMNS if c not in LABEL_RULE_INPUTS and c != "sales_drop_risk"]
                     + [c for c in PRODUCT_FEATURE_COLUMNS if c not in ("name", "brand", "primary_categories")]
                     + ["sales_drop_risk"])


def modelling_table(clean: DataFrame) -> DataFrame:
    """The table the risk model trains on, from one pass over clean reviews."""
    return panel_from_partials(product_month_partials(clean), with_products=True).select(*MODELLING_COLUMNS)


def yearly_class_totals(panel: DataFrame, clean: DataFrame) -> DataFrame:
    """Each panel row with its year's negative, neutral and positive review counts.

    Counts come from the reviews themselves (each review once), over all
    products' dated, named reviews of that year.
    """
    dated = clean.where(F.col("name").isNotNull() & F.col("reviews_date").isNotNull())
    totals = dated.groupBy(F.year("reviews_date").alias("year")).agg(
        F.count_if(is_negative()).alias("year_negative"),
        F.count_if(is_neutral()).alias("year_neutral"),
        F.count_if(is_positive()).alias("year_positive"))
    rows = panel.select("name", "year_month", F.substring("year_month", 1, 4).cast("int").alias("year"))
    out = rows.join(totals, on="year", how="left")
    return out.select("name", "year_month", "year",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("year_negative", "year_neutral", "year_positive")])
