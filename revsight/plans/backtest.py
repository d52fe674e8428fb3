"""The risk model tested as it would be used: trained on the past, scored on the year that follows."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.models import risk
from revsight.operators.features import (MODELLING_COLUMNS, modelling_table_from, panel_from_partials,
                                         product_features_from_partials, product_month_partials)
from revsight.plans.common import clean_review_table
from revsight.plans.training import KEY, LABEL, METRIC_COLS
from revsight.session import work_path
from revsight.sources.tables import write_parquet


def year_rows(partials: DataFrame, year: int) -> tuple[DataFrame, DataFrame]:
    """Training rows from the months before ``year``, and test rows of that year.

    Test rows know their own and earlier months, but of their product only what
    was known when the year began: null for a product that is new in it.
    """
    past = partials.where(F.col("year_month") < str(year))
    train = panel_from_partials(past, with_products=True).select(*MODELLING_COLUMNS)
    upto = panel_from_partials(partials.where(F.col("year_month") < str(year + 1)))
    test = modelling_table_from(upto.where(F.col("year_month") >= str(year)), product_features_from_partials(past))
    return train, test


def risk_backtest(partials: DataFrame, workers: int = 4) -> DataFrame:
    """Rows, positives and metrics of every year but the first, each scored by a
    model that was fitted on earlier years only.

    Metrics are null when the training rows hold a single label. The fits do not
    depend on each other and run side by side.
    """
    spark = partials.sparkSession
    years = [r[0] for r in partials.where(F.col("year_month").isNotNull())
             .select(F.substring("year_month", 1, 4).cast("int")).distinct().collect()]
    folder = work_path(spark, "risk_backtest")

    def score_year(year: int) -> DataFrame:
        train, test = (write_parquet(rows, f"{folder}/{year}/{part}")
                       for part, rows in zip(("train", "test"), year_rows(partials, year)))
        size = train.agg(F.count("*").alias("rows"), F.count_distinct(LABEL).alias("labels")).first()
        if size["labels"] < 2:
            scored = test.select(*KEY, LABEL, F.lit(None).cast("double").alias("probability"))
        else:
            model = risk.risk_pipeline().fit(train)
            scored = risk.score(model, test, keep=[*KEY, LABEL]).drop("prediction")
        return scored.select("*", F.lit(year).alias("test_year"), F.lit(size["rows"]).cast("bigint").alias("train_rows"))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(score_year, sorted(years)[1:]))
    if not parts:
        return spark.createDataFrame([], "test_year int, train_rows bigint, test_rows bigint, test_positives bigint, "
                                     + ", ".join(f"{m} double" for m in METRIC_COLS))
    scored = write_parquet(reduce(DataFrame.unionByName, parts), f"{folder}/scored")
    counts = scored.groupBy("test_year", "train_rows").agg(
        F.count("*").alias("test_rows"), F.count_if(F.col(LABEL) == 1).alias("test_positives"))
    metrics = risk.evaluate(scored.where(F.col("probability").isNotNull()), ["test_year"])
    return counts.join(metrics.select("test_year", *METRIC_COLS), "test_year", "left").select(
        "test_year", "train_rows", "test_rows", "test_positives", *METRIC_COLS)


def risk_backtest_job(spark: SparkSession, root: str) -> DataFrame:
    """Reviews are reduced to product-months once; every year starts from these."""
    clean = clean_review_table(spark, root)
    dated = product_month_partials(clean.where(F.col("reviews_date").isNotNull()))
    return risk_backtest(write_parquet(dated, work_path(spark, "backtest_months")))
