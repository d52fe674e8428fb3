"""Table and column profiling: shape, nulls, distinct values, duplicates,
categorical summaries, contingency tables and association.

Column-wise reports reshape the table to long (column, value) form and
count once, so the number of scans does not grow with the number of
columns; categorical work never pivots a wide table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, FractionalType, IntegralType, StringType,
                               TimestampNTZType, TimestampType)

from revsight.functions.reviews import parse_review_date, sentiment_of
from revsight.functions.text import strip_spaces, word_count
from revsight.operators.ranks import row_numbers
from revsight.operators.reviews import length_segment_of

SENTIMENT_ORDER = ("negative", "neutral", "positive")
FLAGS = 62  # yes-or-no flags packed into one bigint


def _inline(rows_exprs) -> F.Column:
    return F.inline(F.array(*rows_exprs))


def long_values(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = (),
                null_as: str | None = None) -> DataFrame:
    """Reshape to (ids..., column, value) with values as strings.

    Booleans render as 'true'/'false' and numbers as their decimal text;
    ``null_as`` replaces nulls when given.
    """
    cols = list(columns)
    value_exprs = []
    for c in cols:
        v = F.col(c).cast("string")
        if null_as is not None:
            v = F.coalesce(v, F.lit(null_as))
        value_exprs.append(F.struct(F.lit(c).alias("column"), v.alias("value")))
    return df.select(*ids, _inline(value_exprs))


def _value_text(field) -> F.Column:
    """A column's value as text for exact distinct counting; -0.0 and 0.0 are
    one value, as in Spark's own distinct."""
    c = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        c = c + F.lit(0.0)
    return c.cast("string")


def per_column_values(df: DataFrame) -> DataFrame:
    """(column index, value text, rows): one grouped pass over the long form."""
    structs = [F.struct(F.lit(i).alias("i"), _value_text(f).alias("v")) for i, f in enumerate(df.schema.fields)]
    return df.select(F.inline(F.array(*structs))).groupBy("i", "v").agg(F.count("*").alias("n"))


def _column_list(df: DataFrame) -> DataFrame:
    fields = [(i, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(fields, "i int, column string, data_type string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, non-null and null counts, null share and distinct values
    (null counted as one value when present), with the table's shape.

    The table is reshaped to (column, value) and counted once, so the cost
    does not grow with a separate distinct aggregation per column.
    """
    per = per_column_values(df).groupBy("i").agg(
        F.count("*").alias("distinct"), F.sum("n").alias("_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("nulls"))
    out = _column_list(df).join(per, on="i", how="left")
    # One row per column: the table's row count is spread over that small table.
    rows = F.coalesce(F.max("_rows").over(Window.partitionBy()), F.lit(0))
    out = out.withColumn("table_rows", rows.cast("bigint"))
    nulls = F.coalesce(F.col("nulls"), F.lit(0))
    return out.select(
        "column", "data_type", (F.col("table_rows") - nulls).cast("bigint").alias("non_null"),
        nulls.cast("bigint").alias("nulls"),
        F.when(F.col("table_rows") > 0, 100.0 * nulls / F.col("table_rows")).otherwise(F.lit(0.0)).alias("null_pct"),
        F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint").alias("distinct"),
        "table_rows", F.lit(len(df.columns)).alias("table_columns"))


def approx_column_profile(df: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Exact null counts with sketched counts of distinct non-null values for huge inputs.

    The table is reshaped to (column, value) so each column gets its own
    HyperLogLog sketch in one grouped pass. With 2**14 registers its error is
    under 1%, and small counts are practically exact.
    """
    structs = [F.struct(F.lit(i).alias("i"), _value_text(f).alias("v")) for i, f in enumerate(df.schema.fields)]
    per = df.select(F.inline(F.array(*structs))).groupBy("i").agg(
        F.count("*").alias("_rows"), F.count("v").alias("_filled"),
        F.hll_sketch_estimate(F.hll_sketch_agg("v", F.lit(lg_config_k))).alias("_distinct"))
    out = _column_list(df).join(per, on="i", how="left")
    filled, rows = F.coalesce("_filled", F.lit(0)), F.coalesce("_rows", F.lit(0))
    return out.select("column", "data_type", filled.cast("bigint").alias("non_null"),
                      (rows - filled).cast("bigint").alias("nulls"),
                      F.coalesce("_distinct", F.lit(0)).cast("bigint").alias("approx_distinct"))


def column_kinds(df: DataFrame, text_min_mean_length: float = 30.0) -> DataFrame:
    """boolean, date, numeric, text or categorical, first rule that applies."""
    per = per_column_values(df).groupBy("i").agg(
        F.count("*").alias("_groups"), F.count_if(F.col("v").isNull()).alias("_has_null"),
        (F.sum(F.char_length("v") * F.col("n")) / F.sum(F.when(F.col("v").isNotNull(), F.col("n")))).alias("_len"))
    fields = df.schema.fields
    kind = F.lit("categorical")
    for i, f in reversed(list(enumerate(fields))):
        t, lname = f.dataType, f.name.lower()
        if isinstance(t, BooleanType):
            k = F.lit("boolean")
        elif isinstance(t, (DateType, TimestampType, TimestampNTZType)) or "date" in lname or "time" in lname:
            k = F.lit("date")
        elif isinstance(t, (IntegralType, FractionalType)):
            k = F.lit("numeric")
        elif isinstance(t, StringType):
            k = F.when(F.col("_len") > text_min_mean_length, F.lit("text")).otherwise(F.lit("categorical"))
        else:
            k = F.lit("categorical")
        kind = F.when(F.col("i") == i, k).otherwise(kind)
    out = _column_list(df).join(per, on="i", how="left")
    groups = F.coalesce(F.col("_groups"), F.lit(0))
    return out.select("column", kind.alias("kind"), groups.cast("bigint").alias("distinct_with_null"),
                      (groups - F.coalesce(F.col("_has_null"), F.lit(0))).cast("bigint").alias("distinct_non_null"))


def null_map(df: DataFrame, date_col: str = "reviews_date", key: str | None = None) -> DataFrame:
    """Null share of every column within each review year ('unknown' when the
    date is missing or malformed). With ``key``, repeated lines count once."""
    cols = df.columns
    # Years and null flags are whole numbers, so that copies collapse without moving or sorting texts.
    year = F.date_format(parse_review_date(date_col), "yyyy").cast("int").alias("_year")
    flags = [reduce(Column.bitwiseOR, [F.when(F.col(c).isNull(), F.lit(1 << j)).otherwise(F.lit(0)).cast("bigint")
                                       for j, c in enumerate(cols[i:i + FLAGS])]).alias(f"_f{i // FLAGS}")
             for i in range(0, len(cols), FLAGS)]
    rows = df.select(*([F.col(key).alias("_key")] if key else []), year, *flags)
    if key:
        rows = rows.dropDuplicates(["_key"])
    is_null = lambda i: F.col(f"_f{i // FLAGS}").bitwiseAND(F.lit(1 << i % FLAGS)) != 0
    block = F.coalesce(F.lpad(F.col("_year").cast("string"), 4, "0"), F.lit("unknown"))
    per_block = rows.groupBy(block.alias("block")).agg(
        F.count("*").alias("_rows"), *[F.count_if(is_null(i)).alias(f"_n{i}") for i in range(len(cols))])
    return per_block.select("block", _inline([
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 (F.col(f"_n{i}") / F.col("_rows")).alias("null_share")) for i, c in enumerate(cols)]))


def _digest(df: DataFrame, columns: Sequence[str]) -> F.Column:
    """SHA-256 of the values of some plain columns: equal for equal values, nulls included, and for no others."""
    texts = [_value_text(df.schema[c]) for c in columns]
    # Each value stands behind its length, so that no two rows run together to the same text.
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def duplicate_summary(df: DataFrame, text_col: str = "reviews_text") -> DataFrame:
    """Rows beyond the first occurrence, for whole rows and for one text column.

    Rows are compared by digests, which are much shorter than the rows.
    """
    subsets = {"all_columns": df.columns, text_col: [text_col]}
    digests = df.select(_inline([F.struct(F.lit(i).alias("i"), _digest(df, columns).alias("digest"))
                                 for i, columns in enumerate(subsets.values())]))
    groups = digests.groupBy("i", "digest").agg(F.count("*").alias("_n"))
    found = groups.groupBy("i").agg(F.sum("_n").alias("rows"), F.count("*").alias("_distinct"))
    # An empty table has both rows too.
    names = df.sparkSession.range(len(subsets)).select(
        F.col("id").cast("int").alias("i"), F.array(*map(F.lit, subsets))[F.col("id").cast("int")].alias("subset"))
    both = names.join(found, "i", "left").select(
        "subset", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("rows") - F.col("_distinct"), F.lit(0)).cast("bigint").alias("duplicates"))
    return both.withColumn("duplicate_pct",
                           F.when(F.col("rows") > 0, 100.0 * F.col("duplicates") / F.col("rows")).otherwise(0.0))


def duplicate_rows(clean: DataFrame, text_col: str = "reviews_text") -> DataFrame:
    """Bodies written two or more times, with how often and across how many
    products; ranked by occurrences, then text."""
    per_text = (clean.where(F.col(text_col).isNotNull()).groupBy(text_col)
                .agg(F.count("*").alias("occurrences"), F.count_distinct("name").alias("products"))
                .where(F.col("occurrences") >= 2))
    ranked = row_numbers(per_text, [], [F.desc("occurrences"), F.asc(text_col)], name="rank")
    return ranked.select(text_col, F.col("occurrences").cast("bigint"), F.col("products").cast("bigint"),
                         F.col("rank").cast("int"))


def value_frequencies(df: DataFrame, columns: Sequence[str], null_as: str | None = None) -> DataFrame:
    """(column, value, count) over the listed columns; nulls kept as a value."""
    return long_values(df, columns, null_as=null_as).groupBy("column", "value").agg(F.count("*").alias("count"))


def categorical_summary(df: DataFrame, columns: Sequence[str], rare_max: int = 5) -> DataFrame:
    """Cardinality (null as one value), dominant non-null value and rare values."""
    freq = value_frequencies(df, columns)
    present = F.col("value").isNotNull()
    per_col = freq.groupBy("column").agg(
        F.sum("count").alias("_rows"),
        F.count("*").alias("cardinality"),
        F.min(F.when(present, F.struct((-F.col("count")).alias("neg"), F.col("value").alias("v")))).alias("_top"),
        F.count_if(present & (F.col("count") <= rare_max)).alias("rare_values"))
    return per_col.select(
        "column", F.col("cardinality").cast("bigint"),
        (100.0 * F.col("cardinality") / F.col("_rows")).alias("cardinality_pct"),
        F.col("_top.v").alias("top_value"),
        (-F.col("_top.neg")).cast("bigint").alias("top_count"),
        (100.0 * -F.col("_top.neg") / F.col("_rows")).alias("top_pct"),
        F.col("rare_values").cast("bigint"))


def rare_categories(df: DataFrame, columns: Sequence[str], max_count: int = 5) -> DataFrame:
    freq = value_frequencies(df, columns)
    return freq.where(F.col("value").isNotNull() & F.col("count").between(1, max_count)).select(
        "column", "value", F.col("count").cast("bigint"))


def value_counts(df: DataFrame, columns: Sequence[str], top: int = 15) -> DataFrame:
    """Top values per column by count (ties by value, null last) with shares."""
    freq = value_frequencies(df, columns)
    by_col = Window.partitionBy("column")
    ranked = freq.select("*", F.sum("count").over(by_col).alias("_rows"),
                         F.row_number().over(by_col.orderBy(F.desc("count"), F.asc_nulls_last("value")))
                         .alias("rank"))
    return ranked.where(F.col("rank") <= top).select(
        "column", F.col("rank").cast("int"), "value", F.col("count").cast("bigint"),
        (100.0 * F.col("count") / F.col("_rows")).alias("pct"))


def _sentiment_counts(df: DataFrame, row_expr: F.Column, row_name: str) -> DataFrame:
    s = sentiment_of("reviews_rating")
    grouped = (df.where(s.isNotNull()).select(row_expr.alias(row_name), s.alias("_s"))
               .where(F.col(row_name).isNotNull())
               .groupBy(row_name).agg(*[F.count_if(F.col("_s") == lab).alias(lab) for lab in SENTIMENT_ORDER]))
    return grouped.select(row_name, _inline([
        F.struct(F.lit(lab).alias("sentiment"), F.col(lab).cast("bigint").alias("count"))
        for lab in SENTIMENT_ORDER]))


def crosstab(clean: DataFrame, row_col: str = "primary_categories") -> DataFrame:
    """Counts of each observed row value against the three sentiments, zeros kept."""
    return _sentiment_counts(clean, F.col(row_col), row_col)


def crosstab_shares(clean: DataFrame) -> DataFrame:
    """Row percentages of sentiment by primary category and by body-length segment."""
    by_cat = _sentiment_counts(clean, F.col("primary_categories"), "row_value") \
        .withColumn("dimension", F.lit("primary_categories"))
    by_len = _sentiment_counts(clean, length_segment_of(word_count("reviews_text")), "row_value") \
        .withColumn("dimension", F.lit("length_segment"))
    counts = by_cat.unionByName(by_len)
    total = F.sum("count").over(Window.partitionBy("dimension", "row_value"))
    with_pct = counts.withColumn("pct", 100.0 * F.col("count") / total)
    return with_pct.select(
        "dimension", "row_value", "sentiment", "count", "pct",
        F.format_string("%d (%.1f%%)", F.col("count"), F.round("pct", 1)).alias("cell"))


def top_by_class_share(clean: DataFrame, min_rows: int = 20, k: int = 10) -> DataFrame:
    """Products with the highest negative and positive shares among products
    with at least ``min_rows`` rated reviews."""
    rated = clean.where(F.col("name").isNotNull() & F.col("reviews_rating").isNotNull())
    s = sentiment_of("reviews_rating")
    per_product = rated.groupBy("name").agg(
        F.count("*").alias("reviews"),
        F.count_if(s == "negative").alias("negative"),
        F.count_if(s == "positive").alias("positive")).where(F.col("reviews") >= min_rows)
    long = per_product.select("name", "reviews", _inline([
        F.struct(F.lit(c).alias("class"), F.col(c).alias("class_reviews")) for c in ("negative", "positive")]))
    long = long.withColumn("share", F.col("class_reviews") / F.col("reviews"))
    ranked = long.withColumn("rank", F.row_number().over(
        Window.partitionBy("class").orderBy(F.desc("share"), F.desc("reviews"), F.asc("name"))))
    return ranked.where(F.col("rank") <= k).select(
        "class", F.col("rank").cast("int"), "name", F.col("reviews").cast("bigint"),
        F.col("class_reviews").cast("bigint"), "share")


# Severity bands of the class imbalance ratio: upper bound (exclusive) and label.
IMBALANCE_BANDS = ((2, "acceptable"), (5, "moderate"), (10, "high"))


def class_balance(clean: DataFrame) -> DataFrame:
    """Sentiment class counts and shares, majority and minority, ratio and band."""
    s = sentiment_of("reviews_rating")
    one = clean.where(s.isNotNull()).agg(*[F.count_if(s == lab).alias(f"{lab}_count") for lab in SENTIMENT_ORDER])
    total = sum((F.col(f"{lab}_count") for lab in SENTIMENT_ORDER), F.lit(0))
    pairs = [F.struct(F.col(f"{lab}_count").alias("c"), F.lit(lab).alias("l")) for lab in SENTIMENT_ORDER]
    # majority: largest count, ties to the alphabetically first name; minority: smallest count, same tie rule
    majority = F.array_sort(F.array(*[F.struct((-p.c).alias("k"), p.l.alias("l")) for p in pairs]))[0]["l"]
    minority = F.array_sort(F.array(*[F.struct(p.c.alias("k"), p.l.alias("l")) for p in pairs]))[0]["l"]
    out = one.select(
        *[F.col(f"{lab}_count").cast("bigint") for lab in SENTIMENT_ORDER],
        *[F.when(total > 0, F.col(f"{lab}_count") / total).alias(f"{lab}_share") for lab in SENTIMENT_ORDER],
        majority.alias("majority"), minority.alias("minority"))
    count_of = lambda label_col: F.coalesce(*[F.when(label_col == lab, F.col(f"{lab}_count")) for lab in SENTIMENT_ORDER])
    out = out.withColumn("ratio", F.when(count_of(F.col("minority")) > 0,
                                         count_of(F.col("majority")) / count_of(F.col("minority"))))
    band = None
    for upper, label in IMBALANCE_BANDS:
        band = F.when(F.col("ratio") < upper, F.lit(label)) if band is None else band.when(F.col("ratio") < upper, F.lit(label))
    return out.withColumn("band", F.when(F.col("ratio").isNotNull(), band.otherwise(F.lit("severe"))))


def match_rate(df: DataFrame, a: str = "brand", b: str = "manufacturer") -> DataFrame:
    """Share of rows where two columns agree ignoring case and edge spaces."""
    same = (F.col(a).isNotNull() & F.col(b).isNotNull()
            & (F.lower(strip_spaces(a)) == F.lower(strip_spaces(b))))
    one = df.agg(F.count("*").alias("rows"), F.count_if(same).alias("matches"))
    return one.select("rows", "matches", (F.col("rows") - F.col("matches")).alias("differing"),
                      F.when(F.col("rows") > 0, 100.0 * F.col("matches") / F.col("rows")).alias("match_pct"))


def cramers_v(df: DataFrame, columns: Sequence[str], missing: str = "missing") -> DataFrame:
    """Bias-corrected Cramer's V for every unordered pair of columns.

    Nulls form their own category. The chi-squared statistic comes from the
    sparse non-empty cells joined to their row and column totals; a 2 x 2
    table gets Yates' continuity correction.
    """
    cols = sorted(columns)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    cells = None
    for a, b in pairs:
        part = df.select(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                         F.coalesce(F.col(a).cast("string"), F.lit(missing)).alias("x"),
                         F.coalesce(F.col(b).cast("string"), F.lit(missing)).alias("y"))
        cells = part if cells is None else cells.unionByName(part)
    key = ["column_a", "column_b"]
    cells = cells.groupBy(*key, "x", "y").agg(F.count("*").alias("o"))
    row_tot = cells.groupBy(*key, "x").agg(F.sum("o").alias("R"))
    col_tot = cells.groupBy(*key, "y").agg(F.sum("o").alias("C"))
    per_row = row_tot.groupBy(*key).agg(F.count("*").alias("r"), F.sum("R").alias("n"),
                                        F.sum(1.0 / F.col("R")).alias("inv_r"))
    per_col = col_tot.groupBy(*key).agg(F.count("*").alias("k"), F.sum(1.0 / F.col("C")).alias("inv_c"))
    joined = cells.join(row_tot, on=[*key, "x"]).join(col_tot, on=[*key, "y"])
    per_pair = joined.groupBy(*key).agg(
        F.sum(F.col("o") * F.col("o") / (F.col("R") * F.col("C"))).alias("s"),
        F.first(F.struct("o", "R", "C")).alias("cell"))
    t = per_pair.join(per_row, on=key).join(per_col, on=key)
    n = F.col("n").cast("double")
    d = F.abs(F.col("cell.o") - F.col("cell.R") * F.col("cell.C") / n)
    yates = F.pow(d - F.least(F.lit(0.5), d), 2) * n * F.col("inv_r") * F.col("inv_c")
    chi2 = F.when((F.col("r") == 2) & (F.col("k") == 2), yates).otherwise(n * (F.col("s") - 1.0))
    t = t.withColumn("chi2", chi2)
    phi2 = F.greatest(F.lit(0.0), F.col("chi2") / n - F.try_divide((F.col("k") - 1) * (F.col("r") - 1), n - 1))
    r_corr = F.col("r") - F.try_divide(F.pow(F.col("r") - 1, 2), n - 1)
    k_corr = F.col("k") - F.try_divide(F.pow(F.col("k") - 1, 2), n - 1)
    denom = F.least(r_corr - 1, k_corr - 1)
    return t.select(*key, F.col("n").cast("bigint").alias("rows"),
                    F.when((denom > 0) & (n > 1), F.sqrt(phi2 / denom)).alias("v"))
