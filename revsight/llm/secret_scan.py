"""Incremental secret scanning over a ledger of text contents.

Every version of a document is addressed by the SHA-256 of its text. The ledger
records which contents were scanned by which version of which rule, and what was
found. A run scans only pairs of content and rule version that the ledger
lacks, then joins the findings back to every document with that content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.texts import full_text

LEDGER_SCHEMA = "content string, rule string, spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class Rule:
    """A pattern; matches whose ``group`` has fewer than ``min_length`` characters are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# The access and hex patterns name their least length themselves: it is that of
# the whole run, so no shorter match can hide a longer one.
RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, min_length=8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
)


def match_spans(text: Column, rule: Rule) -> Column:
    """Code point spans of the leftmost non-overlapping matches that are long enough.

    The text between matches and the matches alternate, so running lengths of
    the two give every position.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    parts = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)).alias("gap"),
                         matches.alias("match"), values.alias("value"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        first = seen["at"] + F.length(part["gap"])
        end = first + F.length(part["match"])
        span = F.array(F.struct(first.cast("long").alias("start"), end.cast("long").alias("end")))
        return F.struct(end.cast("long").alias("at"),
                        F.when(F.length(part["value"]) >= rule.min_length, F.concat(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, start, step, lambda seen: seen["spans"])).otherwise(
        F.array().cast("array<struct<start:long,end:long>>"))


def empty_ledger(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)


def with_content(versions: DataFrame) -> DataFrame:
    """doc_id, the whole text and the SHA-256 that addresses it."""
    text = full_text(versions)
    return versions.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                           F.sha2(text, 256).alias("content"))


def scan_unseen(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """New ledger rows: each content scanned by each rule version it has not met.

    ``versions`` holds doc_id and text, one row per historical version. Equal
    texts are scanned once. Contents without findings get rows as well, so they
    are not scanned again.
    """
    seen = ledger.groupBy("content").agg(F.collect_set("rule").alias("seen"))
    contents = (with_content(versions).groupBy("content").agg(F.first("text").alias("text"))
                .join(seen, "content", "left")
                .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>"))))
    results = F.array(*[
        F.when(~F.array_contains("seen", rule.key),
               F.struct(F.lit(rule.key).alias("rule"), match_spans(F.col("text"), rule).alias("spans")))
        for rule in rules])
    return (contents.select("content", F.explode(results).alias("found")).where(F.col("found").isNotNull())
            .select("content", "found.rule", "found.spans"))


def findings_by_document(versions: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """The ledger's findings for every document: doc_id and ``spans``.

    ``spans`` is an array of (start, order, kind, end) sorted by start, then by
    the rules' order. Documents without findings have an empty array; null
    texts count as empty; rows that repeat an id each get their own findings.
    """
    current = F.array(*[F.struct(F.lit(rule.key).alias("rule"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"))
                        for order, rule in enumerate(rules)])
    rule = F.element_at(F.filter(current, lambda r: r["rule"] == F.col("rule")), 1)
    found = (ledger.where(F.size("spans") > 0).withColumn("named", rule).where(F.col("named").isNotNull())
             .select("content", F.explode("spans").alias("span"), "named")
             .groupBy("content")
             .agg(F.sort_array(F.collect_list(F.struct("span.start", "named.order", "named.kind", "span.end"))).alias("spans")))
    return (with_content(versions).select("doc_id", "content").join(found, "content", "left")
            .select("doc_id", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans")))


def scan_secrets(versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger at ``ledger_path`` has not seen, add it there, and return all findings.

    The ledger is a Parquet table that this function creates when it is missing
    and appends to otherwise, in a folder that all executors share.
    """
    spark = versions.sparkSession
    empty_ledger(spark).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    scan_unseen(versions, ledger, rules).write.mode("append").parquet(ledger_path)
    return findings_by_document(versions, spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path), rules)
