"""Review-level derived columns and review-level reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsight.functions.reviews import (is_negative, is_positive, ratio_or_zero, round9, sentiment_code, sentiment_of,
                                        year_month)
from revsight.functions.text import bigrams, clean_words, strip_spaces, title_and_body, word_count
from revsight.functions.text import char_count
from revsight.session import materialize


def text_length(clean: DataFrame) -> DataFrame:
    """Characters and words of title + body, and words of the body alone."""
    full = title_and_body()
    return clean.select("review_id",
                        char_count(full).alias("chars"),
                        word_count(full).alias("words"),
                        word_count("reviews_text").alias("body_words"))


def sentiment_labels(reviews: DataFrame, rating: str = "reviews_rating") -> DataFrame:
    """Sentiment class and ordinal code of each review from its star rating."""
    return reviews.select("review_id", F.col(rating).alias("rating"),
                          sentiment_of(rating).alias("sentiment"),
                          sentiment_code(rating).alias("code"))


# Right-closed body-length segments: upper word count and label.
LENGTH_SEGMENTS = ((10, "1-10"), (30, "11-30"), (75, "31-75"))
LONG_SEGMENT = "76+"


def length_segment_of(words) -> F.Column:
    """Segment of a word count; zero words or null give null."""
    words = F.col(words) if isinstance(words, str) else words
    expr = F.when(words.isNull() | (words <= 0), F.lit(None).cast("string"))
    for upper, label in LENGTH_SEGMENTS:
        expr = expr.when(words <= upper, F.lit(label))
    return expr.otherwise(F.lit(LONG_SEGMENT))


def length_segments(clean: DataFrame) -> DataFrame:
    words = word_count("reviews_text")
    return clean.select("review_id", words.alias("words"), length_segment_of(words).alias("segment"))


def vote_segment_of(votes, cuts: Sequence[int] = (0, 5, 20)) -> F.Column:
    """Label whole vote counts by right-closed ranges ending at each cut."""
    votes = F.col(votes) if isinstance(votes, str) else votes
    expr = None
    lower = None
    for cut in cuts:
        label = str(cut) if lower is None and cut == 0 else f"{0 if lower is None else lower + 1}-{cut}"
        expr = F.when(votes <= cut, F.lit(label)) if expr is None else expr.when(votes <= cut, F.lit(label))
        lower = cut
    return expr.otherwise(F.lit(f"{lower + 1}+"))


def vote_segments(clean: DataFrame, cuts: Sequence[int] = (0, 5, 20)) -> DataFrame:
    """Helpful votes per word of title + body, and the vote segment."""
    words = word_count(title_and_body())
    votes = F.col("reviews_num_helpful")
    return clean.select("review_id", votes.alias("votes"), words.alias("words"),
                        F.when(words != 0, votes / words).alias("votes_per_word"),
                        vote_segment_of(votes, cuts).alias("segment"))


def cleaned_texts(clean: DataFrame) -> DataFrame:
    """Lower-cased bodies without punctuation or stop words; empty results drop."""
    words = clean_words("reviews_text")
    return (clean.where(F.col("reviews_text").isNotNull())
            .select("review_id", words.alias("_w"))
            .where(F.size("_w") > 0)
            .select("review_id", F.array_join("_w", " ").alias("clean_text"),
                    F.size("_w").alias("words")))


def top_words_by_sentiment(clean: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent cleaned words per sentiment class.

    Each review gives all its words and, apart from them, its different words. Both
    are added up from within each partition, so memory grows with the vocabulary only.
    """
    texts = clean.select(sentiment_of("reviews_rating").alias("sentiment"), clean_words("reviews_text").alias("_w"))
    entries = F.concat(
        F.transform("_w", lambda w: F.struct(w.alias("word"), F.lit(1).alias("occurrences"), F.lit(0).alias("reviews"))),
        F.transform(F.array_distinct("_w"),
                    lambda w: F.struct(w.alias("word"), F.lit(0).alias("occurrences"), F.lit(1).alias("reviews"))))
    per_word = (texts.where(F.col("sentiment").isNotNull()).select("sentiment", F.inline(entries))
                .groupBy("sentiment", "word").agg(F.sum("occurrences").alias("occurrences"),
                                                  F.sum("reviews").alias("reviews")))
    ranked = per_word.withColumn("rank", F.row_number().over(
        Window.partitionBy("sentiment").orderBy(F.desc("occurrences"), F.asc("word"))))
    return ranked.where(F.col("rank") <= k).select(
        "sentiment", F.col("rank").cast("int").alias("rank"), "word",
        F.col("occurrences").cast("bigint").alias("occurrences"), F.col("reviews").cast("bigint").alias("reviews"))


def terms_by_product(clean: DataFrame) -> DataFrame:
    """(name, negative, term): every word and word pair of each negative or positive review, once per review.

    A review with words also holds the empty term, which thus counts a product's reviews in the same pass.
    """
    negative = is_negative("reviews_rating")
    # A text unpacks to dozens of terms. Reviews are dealt to a fixed number of tasks, as small parts of a shuffle
    # would otherwise be put together by the size of their texts, and fill a task's memory with terms.
    tasks = int(clean.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rated = clean.where(F.col("name").isNotNull() & (negative | is_positive("reviews_rating"))).select(
        "review_id", "name", negative.alias("negative"), "reviews_text").repartition(tasks, "name", "review_id")
    texts = rated.select("name", "negative", clean_words("reviews_text").alias("_w"))
    terms = F.when(F.size("_w") > 0, F.array_distinct(F.concat("_w", bigrams(F.col("_w")), F.array(F.lit("")))))
    # explode() would work the terms out again for a filter of its own.
    return texts.select("name", "negative", F.explode_outer(terms).alias("term")).where(F.col("term").isNotNull())


def complaint_terms(clean: DataFrame, k: int = 10, min_reviews: int = 2) -> DataFrame:
    """The words and word pairs that set each product's negative reviews apart from its positive ones.

    A term scores the share of the product's negative reviews that hold it, less
    that of its positive ones. The ``k`` best terms per product are ranked, ties
    by number of negative reviews and then by term. Counting starts within each
    partition, so a product with a large share of all reviews needs no task of its own.
    """
    counts = terms_by_product(clean).groupBy("name", "term").agg(
        F.count_if("negative").alias("negative_reviews"), F.count_if(~F.col("negative")).alias("positive_reviews"))
    # Written once, as both sides of the join read it; terms of too few negative reviews are left out.
    counts = materialize(counts.where((F.col("term") == "") | (F.col("negative_reviews") >= min_reviews)))
    totals = counts.where(F.col("term") == "").select("name", F.col("negative_reviews").alias("_negative"),
                                                      F.col("positive_reviews").alias("_positive"))
    found = counts.where(F.col("term") != "")
    score = F.col("negative_reviews") / F.col("_negative") - ratio_or_zero(F.col("positive_reviews"), F.col("_positive"))
    scored = found.join(totals, "name").withColumn("score", score).where(round9(F.col("score")) > 0)
    best_first = Window.partitionBy("name").orderBy(round9(F.col("score")).desc(), F.desc("negative_reviews"), F.asc("term"))
    return scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "name", "rank", "term", "negative_reviews", "positive_reviews", "score")


def sentiment_over_time(clean: DataFrame) -> DataFrame:
    """Monthly counts and shares of each sentiment class over all products."""
    rated = clean.where(F.col("reviews_date").isNotNull() & F.col("reviews_rating").isNotNull())
    s = sentiment_of("reviews_rating")
    monthly = rated.groupBy(year_month("reviews_date").alias("year_month")).agg(
        F.count("*").alias("reviews"),
        F.count_if(s == "negative").alias("negative"),
        F.count_if(s == "neutral").alias("neutral"),
        F.count_if(s == "positive").alias("positive"))
    return monthly.select("year_month", "reviews", "negative", "neutral", "positive",
                          *[(F.col(c) / F.col("reviews")).alias(f"{c}_share")
                            for c in ("negative", "neutral", "positive")])


def dedupe_reviews(clean: DataFrame) -> DataFrame:
    """One review per (product, body, rating): the earliest id is kept."""
    keyed = clean.groupBy("name", "reviews_text", "reviews_rating").agg(
        F.min("review_id").alias("kept_review_id"), F.count("*").alias("_n"))
    return keyed.select("kept_review_id", "name", "reviews_text", "reviews_rating",
                        (F.col("_n") - 1).cast("bigint").alias("duplicates"))


def brand_normalisation(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Brand spellings folded by case and edge spaces; rare brands become 'other'."""
    branded = clean.where(F.col("brand").isNotNull())
    per_brand = branded.groupBy("brand").count().withColumn(
        "normalised", F.lower(strip_spaces("brand")))
    per_norm = per_brand.groupBy("normalised").agg(F.sum("count").alias("_norm_reviews"))
    total = per_brand.agg(F.sum("count")).first()[0] or 0
    out = per_brand.join(per_norm, on="normalised")
    return out.select(
        "brand", "normalised",
        F.when(F.col("_norm_reviews") < F.lit(min_share * total), F.lit("other"))
        .otherwise(F.col("normalised")).alias("grouped"),
        F.col("count").cast("bigint").alias("reviews"))


def top_category_rows(clean: DataFrame, k: int = 5) -> DataFrame:
    """Reviews of the k most frequent primary categories, with the category rank."""
    counts = clean.where(F.col("primary_categories").isNotNull()).groupBy("primary_categories").count()
    # The k most frequent categories: k rows, ranked together and broadcast.
    top = (counts.orderBy(F.desc("count"), F.asc("primary_categories")).limit(k)
           .withColumn("category_rank", F.row_number().over(
               Window.orderBy(F.desc("count"), F.asc("primary_categories")))))
    return clean.join(F.broadcast(top.select("primary_categories", "category_rank")),
                      on="primary_categories", how="inner").select(
        "review_id", "primary_categories", F.col("category_rank").cast("int").alias("category_rank"))
