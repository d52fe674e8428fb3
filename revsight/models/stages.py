"""``pyspark.ml`` stages of the risk model.

Every statistic is learned in ``fit`` from the rows it is given (the training
rows) and applied unchanged in ``transform``. Learned state is kept in Params
(JSON-friendly lists and strings), so a fitted pipeline saves and loads with
the standard ML persistence. Statistics are computed with Spark aggregations;
only the resulting numbers reach the driver.
"""

from __future__ import annotations

import json

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, FractionalType, IntegralType, StringType,
                               TimestampNTZType, TimestampType)

from revsight.operators.ranks import exact_quantiles

_DATE_TYPES = (DateType, TimestampType, TimestampNTZType)


def _numeric_cols(df: DataFrame, exclude=()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (IntegralType, FractionalType)) and not isinstance(f.dataType, BooleanType)
            and f.name not in exclude]


def _param(name, doc, conv=TypeConverters.toString):
    return Param(Params._dummy(), name, doc, typeConverter=conv)


class _Persist(DefaultParamsReadable, DefaultParamsWritable):
    pass


# ------------------------------------------------------------------ columns

class DropSuffixColumns(Transformer, _Persist):
    """Drops columns ending with a suffix (copies left behind by a join)."""

    suffix = _param("suffix", "suffix of columns to drop")

    def __init__(self, suffix: str = "_y"):
        super().__init__()
        self._setDefault(suffix="_y")
        self._set(suffix=suffix)

    def _transform(self, df):
        s = self.getOrDefault(self.suffix)
        return df.drop(*[c for c in df.columns if c.endswith(s)])


def parse_date_like(c) -> F.Column:
    """A timestamp from a date, timestamp or date-like string (yyyy-MM included)."""
    return F.col(c).try_cast("timestamp")


class DateParts(Estimator, _Persist):
    """Replaces date-like columns with ``<col>_year`` and ``<col>_month``.

    A column is date-like if its type is a date or timestamp, or if its name
    contains one of ``nameHints`` and some training value parses as a date.
    """

    nameHints = _param("nameHints", "name fragments of date-like strings", TypeConverters.toListString)
    exclude = _param("exclude", "columns never treated as dates", TypeConverters.toListString)

    def __init__(self, nameHints=("date", "year_month"), exclude=()):
        super().__init__()
        self._setDefault(nameHints=["date", "year_month"], exclude=[])
        self._set(nameHints=list(nameHints), exclude=list(exclude))

    def _fit(self, df):
        hints = self.getOrDefault(self.nameHints)
        skip = set(self.getOrDefault(self.exclude))
        typed, candidates = [], []
        for f in df.schema.fields:
            if f.name in skip:
                continue
            if isinstance(f.dataType, _DATE_TYPES):
                typed.append(f.name)
            elif isinstance(f.dataType, StringType) and any(h in f.name.lower() for h in hints):
                candidates.append(f.name)
        parsed = []
        if candidates:
            row = df.agg(*[F.count(parse_date_like(c)).alias(c) for c in candidates]).first()
            parsed = [c for c in candidates if row[c]]
        cols = [f.name for f in df.schema.fields if f.name in set(typed) | set(parsed)]
        return DatePartsModel(dateCols=cols)


class DatePartsModel(Model, _Persist):
    dateCols = _param("dateCols", "date-like columns", TypeConverters.toListString)

    def __init__(self, dateCols=()):
        super().__init__()
        self._setDefault(dateCols=[])
        self._set(dateCols=list(dateCols))

    def _transform(self, df):
        out = df
        for c in self.getOrDefault(self.dateCols):
            if c not in out.columns:
                continue
            ts = parse_date_like(c)
            out = out.withColumns({f"{c}_year": F.year(ts), f"{c}_month": F.month(ts)}).drop(c)
        return out


class HybridImputer(Estimator, _Persist):
    """Imputes columns that have nulls in the training rows.

    Numbers get the exact training median (0 when all training values are
    null) and strings the smallest most frequent value ('missing' when all
    are null); each imputed column gains a 0/1 ``<col>_is_null`` flag.
    Columns without training nulls are left as they are.
    """

    exclude = _param("exclude", "columns never imputed", TypeConverters.toListString)

    def __init__(self, exclude=()):
        super().__init__()
        self._setDefault(exclude=[])
        self._set(exclude=list(exclude))

    def _fit(self, df):
        skip = set(self.getOrDefault(self.exclude))
        nums = _numeric_cols(df, skip)
        strs = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in skip]
        cols = nums + strs
        if not cols:
            return HybridImputerModel()
        nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        num_fill = [c for c in nums if nulls[c]]
        str_fill = [c for c in strs if nulls[c]]
        fills = {}
        if num_fill:
            long = df.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x")) for c in num_fill])))
            med = {r["column"]: r["median"] for r in
                   exact_quantiles(long, ["column"], "x", {"median": 0.5}).collect()}
            fills.update({c: float(med.get(c) if med.get(c) is not None else 0.0) for c in num_fill})
        modes = {}
        if str_fill:
            long = df.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in str_fill])))
            top = long.where(F.col("v").isNotNull()).groupBy("column", "v").count().groupBy("column").agg(
                F.min(F.struct((-F.col("count")).alias("k"), F.col("v").alias("v"))).alias("t"))
            modes = {r["column"]: r["t"]["v"] for r in top.collect()}
            modes = {c: modes.get(c, "missing") for c in str_fill}
        return HybridImputerModel(numericFills=json.dumps(fills), stringFills=json.dumps(modes))


class HybridImputerModel(Model, _Persist):
    numericFills = _param("numericFills", "JSON map of numeric fill values")
    stringFills = _param("stringFills", "JSON map of string fill values")

    def __init__(self, numericFills="{}", stringFills="{}"):
        super().__init__()
        self._setDefault(numericFills="{}", stringFills="{}")
        self._set(numericFills=numericFills, stringFills=stringFills)

    def fills(self) -> dict:
        out = dict(json.loads(self.getOrDefault(self.numericFills)))
        out.update(json.loads(self.getOrDefault(self.stringFills)))
        return out

    def _transform(self, df):
        fills = self.fills()
        exprs = {}
        for c, v in fills.items():
            if c not in df.columns:
                continue
            exprs[f"{c}_is_null"] = F.col(c).isNull().cast("int")
            exprs[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        return df.withColumns(exprs) if exprs else df


class HelpfulnessPressure(Estimator, _Persist):
    """Adds negative rate x log(1 + helpful votes) and a flag for rows above the
    training quantile of that pressure. Does nothing if an input is absent."""

    rateCol = _param("rateCol", "negative-rate column")
    helpfulCol = _param("helpfulCol", "helpful-votes column")
    quantile = _param("quantile", "training quantile of the flag", TypeConverters.toFloat)

    def __init__(self, rateCol="monthly_negative_rate", helpfulCol="monthly_avg_helpful", quantile=0.75):
        super().__init__()
        self._setDefault(rateCol="monthly_negative_rate", helpfulCol="monthly_avg_helpful", quantile=0.75)
        self._set(rateCol=rateCol, helpfulCol=helpfulCol, quantile=quantile)

    def _fit(self, df):
        rate, helpful = self.getOrDefault(self.rateCol), self.getOrDefault(self.helpfulCol)
        model = HelpfulnessPressureModel(rateCol=rate, helpfulCol=helpful, cutoff=float("nan"))
        if rate not in df.columns or helpful not in df.columns:
            return model
        p = pressure(F.col(rate), F.col(helpful))
        q = exact_quantiles(df.select(F.lit("p").alias("column"), p.alias("x")), ["column"], "x",
                            {"cut": self.getOrDefault(self.quantile)}).first()
        model._set(cutoff=float(q["cut"]) if q and q["cut"] is not None else float("nan"))
        return model


def pressure(rate: F.Column, helpful: F.Column) -> F.Column:
    return F.coalesce(rate, F.lit(0.0)) * F.log1p(F.greatest(F.coalesce(helpful, F.lit(0.0)), F.lit(-0.99999)))


class HelpfulnessPressureModel(Model, _Persist):
    rateCol = _param("rateCol", "negative-rate column")
    helpfulCol = _param("helpfulCol", "helpful-votes column")
    cutoff = _param("cutoff", "training cut-off of the flag", TypeConverters.toFloat)

    def __init__(self, rateCol="monthly_negative_rate", helpfulCol="monthly_avg_helpful", cutoff=float("nan")):
        super().__init__()
        self._setDefault(rateCol="monthly_negative_rate", helpfulCol="monthly_avg_helpful", cutoff=float("nan"))
        self._set(rateCol=rateCol, helpfulCol=helpfulCol, cutoff=cutoff)

    def _transform(self, df):
        rate, helpful = self.getOrDefault(self.rateCol), self.getOrDefault(self.helpfulCol)
        if rate not in df.columns or helpful not in df.columns:
            return df
        cut = self.getOrDefault(self.cutoff)
        p = pressure(F.col(rate), F.col(helpful))
        high = (p > F.lit(cut)).cast("int") if cut == cut else F.lit(0)
        return df.withColumns({"helpfulness_pressure": p, "high_helpfulness_pressure": high})


class BalancedLogisticRegression(Estimator, _Persist):
    """Logistic regression minimising sum(log-loss * weight) + penalty / C.

    With ``classWeight='balanced'`` a row weighs n / (classes x rows of its
    class). Spark minimises the weighted mean loss plus regParam * penalty,
    so regParam = 1 / (C x total weight) gives the same optimum.
    """

    featuresCol = _param("featuresCol", "features")
    labelCol = _param("labelCol", "label")
    C = _param("C", "inverse regularisation strength", TypeConverters.toFloat)
    penalty = _param("penalty", "'l2' or 'l1'")
    classWeight = _param("classWeight", "'balanced' or 'none'")
    maxIter = _param("maxIter", "iterations", TypeConverters.toInt)

    def __init__(self, featuresCol="components", labelCol="sales_drop_risk", C=1.0, penalty="l2",
                 classWeight="balanced", maxIter=3000):
        super().__init__()
        self._setDefault(featuresCol="components", labelCol="sales_drop_risk", C=1.0, penalty="l2",
                         classWeight="balanced", maxIter=3000)
        self._set(featuresCol=featuresCol, labelCol=labelCol, C=C, penalty=penalty, classWeight=classWeight,
                  maxIter=maxIter)

    def _fit(self, df):
        label = self.getOrDefault(self.labelCol)
        rows = df.where(F.col(label).isNotNull())
        counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
        n = sum(counts.values())
        if self.getOrDefault(self.classWeight) == "balanced" and counts:
            weight = F.lit(1.0)
            for cls, cnt in counts.items():
                weight = F.when(F.col(label) == cls, F.lit(n / (len(counts) * cnt))).otherwise(weight)
        else:
            weight = F.lit(1.0)
        weighted = rows.withColumn("__weight", weight).withColumn("__label", F.col(label).cast("double"))
        l1 = self.getOrDefault(self.penalty) == "l1"
        lr = LogisticRegression(featuresCol=self.getOrDefault(self.featuresCol), labelCol="__label",
                                weightCol="__weight", regParam=1.0 / (self.getOrDefault(self.C) * max(n, 1)),
                                elasticNetParam=1.0 if l1 else 0.0, standardization=False,
                                maxIter=self.getOrDefault(self.maxIter), family="binomial")
        return lr.fit(weighted)
