"""Data drift between a reference and a current table.

Both sides are tagged and unioned, then every statistic comes from grouped
counts, so the work does not grow with the number of monitored columns:

* categorical shares, PSI and total variation from one (column, value) count
  table; with both sides smoothed by the same 1e-6 per category, PSI reduces
  to sum((c - r) * ln((c + e) / (r + e))) / (1 + K * e), a single aggregation;
* Kolmogorov-Smirnov from running totals of per-value counts;
* numeric PSI from the reference side's exact deciles, joined to the rows as
  a small per-column array of bin edges.

Optional ``keys`` (for example a model name) run the same statistics per group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, IntegralType

from revsight.functions.reviews import round9
from revsight.functions.text import char_count, is_blank, word_count
from revsight.operators.ranks import quantile_aggregates, value_counts_cdf
from revsight.session import materialize

EPSILON = 1e-6
MISSING = "__MISSING__"
SIDE = "_side"  # 0 = reference, 1 = current

# Alert thresholds.
KS_P_VALUE = 0.05
PSI_ALERT = 0.20
TVD_ALERT = 0.20
MISSING_RATE_CHANGE = 0.10

DECILES = {f"q{i}": i / 10 for i in range(11)}


def add_text_monitor_features(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Characters, words and a blank flag for each listed text column present."""
    out = df
    for c in text_columns:
        if c not in df.columns:
            continue
        text = F.coalesce(F.col(c), F.lit(""))
        out = out.withColumns({
            f"{c}_char_count": char_count(text),
            f"{c}_word_count": word_count(text),
            f"{c}_empty": is_blank(text).cast("int"),
        })
    return out


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, (IntegralType, FractionalType)) and not isinstance(dtype, BooleanType)


def monitored_columns(reference: DataFrame, current: DataFrame,
                      columns: Sequence[str] | None = None,
                      exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """(numeric, categorical) columns to compare; numeric only when both sides are.

    Raises when a requested column is missing on either side, or when the two
    tables share no column.
    """
    ref_types = {f.name: f.dataType for f in reference.schema.fields}
    cur_types = {f.name: f.dataType for f in current.schema.fields}
    if columns is not None:
        missing = [c for c in columns if c not in ref_types or c not in cur_types]
        if missing:
            raise ValueError(f"columns missing on a side: {missing}")
        chosen = list(columns)
    else:
        chosen = sorted(c for c in ref_types if c in cur_types and c not in exclude)
    if not chosen:
        raise ValueError("the reference and current tables share no column")
    numeric = [c for c in chosen if _is_numeric(ref_types[c]) and _is_numeric(cur_types[c])]
    categorical = [c for c in chosen if c not in numeric]
    return numeric, categorical


def tag_sides(reference: DataFrame, current: DataFrame, columns: Sequence[str],
              keys: Sequence[str] = ()) -> DataFrame:
    cols = [*keys, *columns]
    return (reference.select(*cols, F.lit(0).alias(SIDE))
            .unionByName(current.select(*cols, F.lit(1).alias(SIDE))))


def side_rows(tagged: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows per side: (keys..., n_ref, n_cur)."""
    return tagged.groupBy(*keys).agg(F.count_if(F.col(SIDE) == 0).alias("n_ref"),
                                     F.count_if(F.col(SIDE) == 1).alias("n_cur"))


def category_counts(tagged: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column, value, reference_count, current_count); null is '__MISSING__'."""
    structs = [F.struct(F.lit(c).alias("column"),
                        F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias("value"))
               for c in columns]
    long = tagged.select(*keys, SIDE, F.inline(F.array(*structs)))
    return long.groupBy(*keys, "column", "value").agg(
        F.count_if(F.col(SIDE) == 0).alias("reference_count"),
        F.count_if(F.col(SIDE) == 1).alias("current_count"))


def category_shares(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Shares of each category per side; an empty side has all shares 0.

    Side sizes come from the counts themselves (null is a category, so each
    column's counts add up to the side's rows), via a per-column totals
    table of (keys x columns) rows joined back. It is broadcast: joined by a
    shuffle, all values of a column would meet in one task.
    """
    gk = [*keys, "column"]
    totals = counts.groupBy(*gk).agg(F.sum("reference_count").alias("n_ref"),
                                     F.sum("current_count").alias("n_cur"))
    shares = counts.join(F.broadcast(totals), on=gk)
    return shares.withColumns({
        "reference_share": F.when(F.col("n_ref") > 0, F.col("reference_count") / F.col("n_ref")).otherwise(0.0),
        "current_share": F.when(F.col("n_cur") > 0, F.col("current_count") / F.col("n_cur")).otherwise(0.0),
    })


def categorical_drift(shares: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per column: categories in the union, PSI and total variation distance."""
    r, c = F.col("reference_share"), F.col("current_share")
    both = (F.col("n_ref") > 0) & (F.col("n_cur") > 0)
    agg = shares.groupBy(*keys, "column").agg(
        F.count("*").alias("categories"),
        F.sum((c - r) * F.log((c + EPSILON) / (r + EPSILON))).alias("_s"),
        F.sum(F.abs(c - r)).alias("_abs"),
        F.first(both).alias("_both"),
        F.min(F.when(F.col("reference_count") > 0,
                     F.struct((-F.col("reference_count")).alias("k"), F.col("value").alias("v"),
                              r.alias("s")))).alias("_rt"),
        F.min(F.when(F.col("current_count") > 0,
                     F.struct((-F.col("current_count")).alias("k"), F.col("value").alias("v"),
                              c.alias("s")))).alias("_ct"),
        F.count_if((F.col("reference_count") == 0) & (F.col("current_count") > 0)).alias("new_categories"))
    return agg.select(
        *keys, "column", F.col("categories").cast("bigint"),
        F.when(F.col("_both"), F.col("_s") / (1 + F.col("categories") * EPSILON)).otherwise(0.0).alias("psi"),
        F.when(F.col("_both"), 0.5 * F.col("_abs")).otherwise(0.0).alias("tvd"),
        F.col("_rt.v").alias("reference_top"), F.col("_rt.s").alias("reference_top_share"),
        F.col("_ct.v").alias("current_top"), F.col("_ct.s").alias("current_top_share"),
        F.col("new_categories").cast("bigint"))


def numeric_values(tagged: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column, _side, x) for non-null values."""
    structs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in columns]
    return tagged.select(*keys, SIDE, F.inline(F.array(*structs))).where(F.col("x").isNotNull())


def numeric_cdf(values: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, column, distinct value): counts on each side (r, c) and their
    running totals (cum_r, cum_c) and totals (total_r, total_c).

    This one table, far smaller than the rows when values repeat, gives the
    KS statistic, both sides' exact quantiles, PSI bin counts and means.
    """
    gk = [*keys, "column"]
    return value_counts_cdf(values, gk, "x", measures={
        "r": (F.col(SIDE) == 0).cast("long"), "c": (F.col(SIDE) == 1).cast("long")})


def ks_test(cdf: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Two-sample KS statistic and its one-term asymptotic p-value per column."""
    gk = [*keys, "column"]
    ok = (F.col("total_r") > 0) & (F.col("total_c") > 0)
    gap = F.when(ok, F.abs(F.col("cum_r") / F.col("total_r") - F.col("cum_c") / F.col("total_c")))
    agg = cdf.groupBy(*gk).agg(F.max("total_r").alias("n_reference"), F.max("total_c").alias("n_current"),
                               F.coalesce(F.max(gap), F.lit(0.0)).alias("ks_statistic"))
    n, m = F.col("n_reference").cast("double"), F.col("n_current").cast("double")
    e = F.when((n > 0) & (m > 0), n * m / (n + m))
    lam = (F.sqrt(e) + 0.12 + 0.11 / F.sqrt(e)) * F.col("ks_statistic")
    p = F.when(e.isNull(), F.lit(1.0)).otherwise(F.least(F.lit(1.0), 2 * F.exp(-2 * lam * lam)))
    return agg.select(*gk, F.col("n_reference").cast("bigint"), F.col("n_current").cast("bigint"),
                      "ks_statistic", p.alias("p_value"))


def side_summaries(cdf: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per column: reference deciles, both medians and means, range and sizes."""
    gk = [*keys, "column"]
    ref_aggs, ref_finals = quantile_aggregates("x", "cum_r", "total_r", DECILES, prefix="ref_")
    cur_aggs, cur_finals = quantile_aggregates("x", "cum_c", "total_c", {"median": 0.5}, prefix="cur_")
    agg = cdf.groupBy(*gk).agg(
        F.max("total_r").alias("_nr"), F.max("total_c").alias("_nc"),
        F.min("x").alias("_lo"), F.max("x").alias("_hi"),
        F.sum(F.col("x") * F.col("r")).alias("_sr"), F.sum(F.col("x") * F.col("c")).alias("_sc"),
        *ref_aggs, *cur_aggs)
    return agg.select(*gk, "_nr", "_nc", "_lo", "_hi", *ref_finals, *cur_finals,
                      F.when(F.col("_nr") > 0, F.col("_sr") / F.col("_nr")).alias("reference_mean"),
                      F.when(F.col("_nc") > 0, F.col("_sc") / F.col("_nc")).alias("current_mean"))


def numeric_psi(cdf: DataFrame, keys: Sequence[str] = (), bins: int = 10,
                summaries: DataFrame | None = None) -> DataFrame:
    """PSI per column over the reference side's deciles (left-closed bins,
    open outer bins); ten equal-width bins over both sides' range when the
    deciles give two edges or fewer; 0 when a side is empty or the range is
    a single point. Bins are filled from the per-value counts."""
    gk = [*keys, "column"]
    summ = summaries if summaries is not None else side_summaries(cdf, keys)
    lo, hi = F.col("_lo"), F.col("_hi")
    deciles = F.array_distinct(F.array_sort(F.array(*[F.col(f"ref_{q}") for q in DECILES])))
    single_point = F.abs(hi - lo) <= 1e-9 * F.greatest(F.abs(lo), F.abs(hi))
    equal_width = F.transform(F.sequence(F.lit(0), F.lit(bins)), lambda i: lo + i * (hi - lo) / bins)
    usable = (F.col("_nr") > 0) & (F.col("_nc") > 0)
    edges = (F.when(~usable, F.lit(None))
             .when(F.size(deciles) > 2, deciles)
             .when(single_point, F.lit(None))
             .otherwise(equal_width))
    spec = summ.select(*gk, "_nr", "_nc", edges.alias("_edges"))
    spec = spec.withColumns({
        "bins": F.coalesce(F.size("_edges") - 1, F.lit(0)),
        "_inner": F.slice("_edges", 2, F.size("_edges") - 2),
    })
    binned = cdf.select(*gk, "x", "r", "c").join(
        F.broadcast(spec.where(F.col("_edges").isNotNull()).select(*gk, "_inner")), on=gk)
    binned = binned.select(*gk, "r", "c", F.size(F.filter("_inner", lambda e: e <= F.col("x"))).alias("bin"))
    counts = binned.groupBy(*gk, "bin").agg(F.sum("r").alias("r"), F.sum("c").alias("c"))
    grid = spec.where(F.col("_edges").isNotNull()).select(
        *gk, "_nr", "_nc", "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin"))
    full = grid.join(counts, on=[*gk, "bin"], how="left").fillna(0, subset=["r", "c"])
    rr = (F.col("r") + EPSILON) / (F.col("_nr") + F.col("bins") * EPSILON)
    cc = (F.col("c") + EPSILON) / (F.col("_nc") + F.col("bins") * EPSILON)
    psi = full.groupBy(*gk).agg(F.sum((cc - rr) * F.log(cc / rr)).alias("psi"))
    return spec.join(psi, on=gk, how="left").select(
        *gk, F.col("bins").cast("int"), F.coalesce(F.col("psi"), F.lit(0.0)).alias("psi"))


# Longer category values are counted under their beginning and a digest.
LONG_VALUE = 64


def counts_by_side(tagged: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                   keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., column, x, value, r, c): rows on each side for every number or
    category of every column; both are null for a missing value. Written once,
    as all statistics of a report read it."""
    number, text = F.lit(None).cast("double"), F.lit(None).cast("string")

    def category(c: str) -> F.Column:
        v = F.col(c).cast("string")
        return F.when(F.octet_length(v) > LONG_VALUE, F.concat(F.left(v, F.lit(32)), F.lit("... "), F.md5(v))).otherwise(v)

    entries = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"), text.alias("value")) for c in numeric]
    entries += [F.struct(F.lit(c).alias("column"), number.alias("x"), category(c).alias("value")) for c in categorical]
    return materialize(tagged.select(*keys, SIDE, F.inline(F.array(*entries))).groupBy(*keys, "column", "x", "value").agg(
        F.count_if(F.col(SIDE) == 0).alias("r"), F.count_if(F.col(SIDE) == 1).alias("c")))


def missing_rates(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Null share of each column on each side (0 for an empty side), from its counts by side."""
    missing = F.col("x").isNull() & F.col("value").isNull()

    def rate(side: str) -> F.Column:
        return F.coalesce(F.try_divide(F.sum(F.when(missing, F.col(side)).otherwise(0)), F.sum(side)), F.lit(0.0))

    return counts.groupBy(*keys, "column").agg(rate("r").alias("reference_missing_rate"),
                                               rate("c").alias("current_missing_rate"))


def _alert(*terms) -> F.Column:
    out = F.lit(False)
    for t in terms:
        out = out | F.coalesce(t, F.lit(False))
    return out


def drift_report(reference: DataFrame, current: DataFrame, columns: Sequence[str] | None = None,
                 keys: Sequence[str] = (), force_categorical: Sequence[str] = ()) -> DataFrame:
    """One row per monitored column (per key group): missing rates, primary
    and secondary statistics, the alert and a short text of details."""
    numeric, categorical = monitored_columns(
        reference.drop(*keys), current.drop(*keys), columns)
    numeric = [c for c in numeric if c not in force_categorical]
    categorical = sorted(set(categorical) | (set(force_categorical) & set(reference.columns)))
    tagged = tag_sides(reference, current, [*numeric, *categorical], keys)
    counts = counts_by_side(tagged, numeric, categorical, keys)
    miss = missing_rates(counts, keys)
    gk = [*keys, "column"]
    parts = []
    if numeric:
        cdf = materialize(value_counts_cdf(counts.where(F.col("column").isin(*numeric)), gk, "x",
                                           measures={"r": F.col("r"), "c": F.col("c")}))
        summ = materialize(side_summaries(cdf, keys))
        psi = numeric_psi(cdf, keys, summaries=summ)
        ks = ks_test(cdf, keys)
        num_cols = F.array(*[F.lit(c) for c in numeric])
        base = miss.where(F.array_contains(num_cols, F.col("column")))
        num = (base.join(psi, on=gk, how="left").join(ks, on=gk, how="left")
               .join(summ.select(*gk, "reference_mean", "current_mean", "ref_q5", "cur_median"), on=gk, how="left"))
        change = F.abs(F.col("current_missing_rate") - F.col("reference_missing_rate"))
        parts.append(num.select(
            *gk, F.lit("numeric").alias("feature_type"), "reference_missing_rate", "current_missing_rate",
            F.lit("PSI").alias("primary_metric"), F.coalesce(F.col("psi"), F.lit(0.0)).alias("primary_value"),
            F.lit("KS p-value").alias("secondary_metric"),
            F.coalesce(F.col("p_value"), F.lit(1.0)).alias("secondary_value"),
            _alert(round9(F.coalesce(F.col("p_value"), F.lit(1.0))) < KS_P_VALUE,
                   round9(F.coalesce(F.col("psi"), F.lit(0.0))) >= PSI_ALERT,
                   round9(change) >= MISSING_RATE_CHANGE).alias("drift_detected"),
            F.format_string("reference mean %s, current mean %s; reference median %s, current median %s",
                            F.col("reference_mean"), F.col("current_mean"), F.col("ref_q5"),
                            F.col("cur_median")).alias("details")))
    if categorical:
        shares = category_shares(counts.where(F.col("column").isin(*categorical)).select(
            *gk, F.coalesce("value", F.lit(MISSING)).alias("value"), F.col("r").alias("reference_count"),
            F.col("c").alias("current_count")), keys)
        cat = categorical_drift(shares, keys)
        base = miss.where(~F.array_contains(F.array(*[F.lit(c) for c in numeric] or [F.lit("")]),
                                            F.col("column")))
        joined = base.join(cat, on=gk, how="left")
        change = F.abs(F.col("current_missing_rate") - F.col("reference_missing_rate"))
        parts.append(joined.select(
            *gk, F.lit("categorical").alias("feature_type"), "reference_missing_rate", "current_missing_rate",
            F.lit("PSI").alias("primary_metric"), F.coalesce(F.col("psi"), F.lit(0.0)).alias("primary_value"),
            F.lit("TVD").alias("secondary_metric"), F.coalesce(F.col("tvd"), F.lit(0.0)).alias("secondary_value"),
            _alert(round9(F.coalesce(F.col("psi"), F.lit(0.0))) >= PSI_ALERT,
                   round9(F.coalesce(F.col("tvd"), F.lit(0.0))) >= TVD_ALERT,
                   round9(change) >= MISSING_RATE_CHANGE).alias("drift_detected"),
            F.format_string("reference top %s (%s), current top %s (%s); %s new categories",
                            F.col("reference_top"), F.col("reference_top_share"), F.col("current_top"),
                            F.col("current_top_share"), F.col("new_categories")).alias("details")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def drift_summary(report: DataFrame, reference_rows: int, current_rows: int) -> DataFrame:
    """Row counts of both sides, columns monitored, alerts and alerted columns."""
    per = report.agg(F.count("*").alias("columns_monitored"),
                     F.count_if("drift_detected").alias("alert_count"),
                     F.array_sort(F.array_distinct(F.collect_list(
                         F.when(F.col("drift_detected"), F.col("column"))))).alias("alerted_columns"))
    return per.select(F.lit(reference_rows).cast("bigint").alias("reference_rows"),
                      F.lit(current_rows).cast("bigint").alias("current_rows"),
                      F.col("columns_monitored").cast("bigint"), F.col("alert_count").cast("bigint"),
                      "alerted_columns")


def side_sizes(reference: DataFrame, current: DataFrame) -> tuple[int, int]:
    """Rows of each side from one aggregation over the tagged union."""
    row = side_rows(tag_sides(reference.select(F.lit(1).alias("_one")),
                              current.select(F.lit(1).alias("_one")), [])).first()
    return (row["n_ref"], row["n_cur"]) if row else (0, 0)


def schema_drift(reference: DataFrame, current: DataFrame) -> list[tuple]:
    """Columns added, missing or retyped between two schemas, by exact name."""
    ref = {f.name: f.dataType.simpleString() for f in reference.schema.fields}
    cur = {f.name: f.dataType.simpleString() for f in current.schema.fields}
    rows = []
    for name in list(ref) + [c for c in cur if c not in ref]:
        rt, ct = ref.get(name), cur.get(name)
        change = "added" if rt is None else "missing" if ct is None else "retyped" if rt != ct else "same"
        rows.append((name, change, rt, ct))
    return rows
