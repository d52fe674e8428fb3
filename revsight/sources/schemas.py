"""Explicit schemas of the input tables.

Reading with a declared schema keeps types stable from file to file and
lets a malformed file fail loudly instead of silently changing a type.
"""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)


def _fields(spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


_S, _B, _D, _I, _L, _T = StringType(), BooleanType(), DoubleType(), IntegerType(), LongType(), TimestampType()

# Raw review export: one row per exported line, product attributes repeated.
PRODUCT_REVIEWS = _fields([
    ("review_id", _L), ("id", _S), ("date_added", _S), ("date_updated", _S), ("name", _S),
    ("asins", _S), ("brand", _S), ("categories", _S), ("primary_categories", _S),
    ("image_urls", _S), ("listing_keys", _S), ("manufacturer", _S), ("manufacturer_number", _S),
    ("reviews_date", _S), ("reviews_date_seen", _S), ("reviews_did_purchase", _B),
    ("reviews_do_recommend", _B), ("reviews_source_id", _S), ("reviews_num_helpful", _D),
    ("reviews_rating", _I), ("reviews_source_urls", _S), ("reviews_text", _S),
    ("reviews_title", _S), ("reviews_username", _S), ("source_urls", _S),
])

# Newer review batch: the export's columns without the two always-empty ones,
# plus the arrival time of each line.
NEW_REVIEWS = StructType(
    [f for f in PRODUCT_REVIEWS.fields if f.name not in ("reviews_did_purchase", "reviews_source_id")]
    + [StructField("ingested_at", _T, True)])

# Hand-labelled review texts for sentiment training.
LABELLED_REVIEWS = _fields([("sample_id", _L), ("review_text", _S), ("sentiment", _S)])

# Scored product-months of the risk models.
RISK_SCORES = _fields([
    ("score_id", _L), ("model_name", _S), ("snapshot", _S), ("name", _S), ("year_month", _S),
    ("sales_drop_risk", _I), ("predicted_risk", _I), ("risk_probability", _D), ("scored_at", _T),
])

# Scored reviews of the sentiment models.
SENTIMENT_SCORES = _fields([
    ("score_id", _L), ("review_id", _L), ("model_name", _S), ("snapshot", _S), ("target", _S),
    ("prediction", _S), ("prob_negativo", _D), ("prob_neutro", _D), ("prob_positivo", _D),
    ("scored_at", _T),
])

TABLE_SCHEMAS = {
    "product_reviews": PRODUCT_REVIEWS,
    "new_reviews": NEW_REVIEWS,
    "labelled_reviews": LABELLED_REVIEWS,
    "risk_scores": RISK_SCORES,
    "sentiment_scores": SENTIMENT_SCORES,
}

# Columns the clean review table leaves out: almost always empty in the export.
DROPPED_REVIEW_COLUMNS = ("reviews_did_purchase", "reviews_source_id")
