"""Review-level column expressions: dates, ratings, sentiment classes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Review times are exported as ISO 8601 UTC with milliseconds, for example
# 2017-03-03T16:56:05.000Z. Any other form is treated as unknown.
REVIEW_DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
REVIEW_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# Sentiment classes and their ordinal codes, by star rating.
SENTIMENTS = ("negative", "neutral", "positive")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_review_date(c="reviews_date") -> Column:
    """UTC timestamp of an exported review time; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(REVIEW_DATE_SHAPE), F.try_to_timestamp(c, F.lit(REVIEW_DATE_FORMAT)))


def valid_rating(c="reviews_rating") -> Column:
    """The rating when it lies in 1..5, else null."""
    c = _col(c)
    return F.when(c.between(1, 5), c)


def sentiment_of(c="reviews_rating") -> Column:
    """negative for 1-2 stars, neutral for 3, positive for 4-5, else null."""
    c = _col(c)
    return (F.when(c.isin(1, 2), F.lit("negative"))
            .when(c == 3, F.lit("neutral"))
            .when(c.isin(4, 5), F.lit("positive")))


def sentiment_code(c="reviews_rating") -> Column:
    c = _col(c)
    return F.when(c.isin(1, 2), F.lit(0)).when(c == 3, F.lit(1)).when(c.isin(4, 5), F.lit(2))


def is_negative(c="reviews_rating") -> Column:
    return _col(c).between(1, 2)


def is_neutral(c="reviews_rating") -> Column:
    return _col(c) == 3


def is_positive(c="reviews_rating") -> Column:
    return _col(c).between(4, 5)


def not_recommended(c="reviews_do_recommend") -> Column:
    """Explicitly not recommended; a missing answer is not a 'no'."""
    return _col(c) == F.lit(False)


def year_month(ts="reviews_date") -> Column:
    """UTC calendar month as yyyy-MM (the session runs in UTC)."""
    return F.date_format(_col(ts), "yyyy-MM")


def round9(c: Column) -> Column:
    """Round before threshold comparisons so 0.3 - 0.2 >= 0.1 holds."""
    return F.round(c, 9)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den)


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den, 0 when den is 0 (metric convention)."""
    return F.coalesce(F.when(den != 0, num.cast("double") / den), F.lit(0.0))


def calendar_features(df, ts: str = "reviews_date"):
    """Year, month, quarter, yyyy-MM month and month start of a UTC timestamp."""
    t = F.col(ts)
    return df.withColumns({
        "year": F.year(t), "month": F.month(t), "quarter": F.quarter(t),
        "year_month": year_month(t), "year_month_date": F.trunc(t, "month"),
    })


def rating_flags(df, rating: str = "reviews_rating", recommend: str = "reviews_do_recommend"):
    """0/1 flags: negative (<= 2), neutral (3), positive (>= 4) and explicitly
    not recommended; a null input gives 0."""
    r = F.col(rating)
    flag = lambda cond: F.coalesce(cond, F.lit(False)).cast("int")
    return df.withColumns({
        "is_negative": flag(r <= 2), "is_neutral": flag(r == 3), "is_positive": flag(r >= 4),
        "is_not_recommended": flag(not_recommended(recommend)),
    })


def fill_categories(df, columns, value: str = "unknown"):
    """Categories as strings with nulls replaced by ``value``."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in columns})
