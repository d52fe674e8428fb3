"""Line de-duplication against levelled sorted runs of line hashes.

The lines met so far are kept as runs: tables of 128-bit line hashes, bucketed
and sorted by hash. A new batch of documents joins its own line hashes with each
run, bucket by bucket, so a run is never shuffled. Lines already in a run go;
the rest become a new run. Once a level has several runs they are merged into
one run of the next level, so a store of n batches has about log n runs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsight.llm.texts import ascii_lower, full_text
from revsight.session import materialize, work_path

MIN_CHARS = 10
KEY = ["key_a", "key_b"]
STRIPPED = " \t\n\x0b\x0c\r"
FIRST_ID = -(2 ** 63)  # stands for a null id, which comes first


@dataclass
class LineRuns:
    """The runs of a store, by level; ``merge_at`` runs of a level become one of the next.

    Runs have as many buckets as shuffles have partitions, unless ``buckets`` says otherwise.
    """

    spark: SparkSession
    buckets: int = 0
    merge_at: int = 3
    levels: list[list[str]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.buckets = self.buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def tables(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def _write(self, keys: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (keys.select(*KEY).repartition(self.buckets, *KEY)
         .write.bucketBy(self.buckets, *KEY).sortBy(*KEY)
         .option("path", work_path(self.spark, "line_runs")).saveAsTable(name))
        return name

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Store new hashes as one run, merging full levels upwards."""
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(self._write(keys))
        if len(self.levels[level]) >= self.merge_at:
            full, self.levels[level] = self.levels[level], []
            self.add(reduce(DataFrame.union, [self.spark.table(name) for name in full]), level + 1)
            for name in full:
                self.spark.sql(f"DROP TABLE {name}")


def text_lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_keys(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per line that can repeat: id, text_mark, position and the hash of its key.

    The key is the line without ASCII white space at its ends and with A to Z in
    lower case; shorter keys than ``min_chars`` are left out. ``text_mark`` tells
    apart texts that share an id.
    """
    text = full_text(documents)
    key = ascii_lower(F.btrim(F.col("line"), F.lit(STRIPPED)))
    return (documents.select(_id(F.col("doc_id")).alias("id"), F.xxhash64(text).alias("text_mark"),
                             F.posexplode(text_lines(text)).alias("position", "line"))
            .withColumn("key", key).where(F.length("key") >= min_chars)
            .select("id", "text_mark", "position", F.xxhash64("key").alias("key_a"),
                    F.xxhash64(F.lit(1), "key").alias("key_b")))


def _id(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(FIRST_ID))


def repeated_in_batch(lines: DataFrame, runs: LineRuns) -> DataFrame:
    """The lines of a batch (from :func:`line_keys`) that must go; adds the others to ``runs``.

    A line goes when its key is in a run, or when a document of the batch with a
    smaller id has it. Batches come in ascending order of ids.
    """
    keys = lines.groupBy(*KEY).agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    checked = keys.withColumn("seen", F.lit(False))
    for run in runs.tables():
        checked = (checked.join(run.withColumn("in_run", F.lit(True)), KEY, "left")
                   .withColumn("seen", F.col("seen") | F.coalesce("in_run", F.lit(False))).drop("in_run"))
    checked = materialize(checked)  # also cuts the tie to runs that a merge replaces
    runs.add(checked.where(~F.col("seen")))
    repeated = checked.where(F.col("seen") | (F.col("last_id") > F.col("first_id")))
    return (lines.join(repeated, KEY).where(F.col("seen") | (F.col("id") > F.col("first_id")))
            .select("id", "text_mark", "position"))


def in_batches(lines: DataFrame, batches: int) -> list[DataFrame]:
    """Cut the lines into batches of ascending ids with about as many lines each."""
    shares = [i / batches for i in range(1, batches)]
    cuts = lines.agg(F.percentile_approx("id", shares, 1000).alias("cuts")).first()["cuts"] if shares else []
    edges = [None, *sorted(set(cuts or [])), None]
    return [lines.where((F.lit(True) if low is None else F.col("id") > low)
                        & (F.lit(True) if high is None else F.col("id") <= high))
            for low, high in zip(edges, edges[1:], strict=False)]


def remaining_lines(documents: DataFrame, runs: LineRuns | None = None, batches: int = 4,
                    min_chars: int = MIN_CHARS) -> DataFrame:
    """Each document, as the struct ``document``, with the ``text`` of the lines that stay, n_lines and n_dropped.

    See :func:`drop_repeated_lines`.
    """
    runs = runs or LineRuns(documents.sparkSession)
    lines = materialize(line_keys(documents, min_chars))
    repeated = [repeated_in_batch(batch, runs) for batch in in_batches(lines, batches)]
    dropped = (reduce(DataFrame.union, repeated).groupBy("id", "text_mark")
               .agg(F.collect_set("position").alias("dropped_lines")))
    # The document travels in one column, so its own column names cannot clash with these.
    whole = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("document"),
                             _id(documents["doc_id"]).alias("id"), F.xxhash64(full_text(documents)).alias("text_mark"))
    text = F.coalesce(F.col("document.text").cast("string"), F.lit(""))
    every = F.sequence(F.lit(0), F.size("all_lines") - 1)
    kept = F.array_join(F.transform(F.array_except(every, "dropped_lines"), lambda i: F.get("all_lines", i)), "\n")
    return (whole.join(dropped, ["id", "text_mark"], "left")
            .select("document", text_lines(text).alias("all_lines"), "dropped_lines")
            .select("document", F.when(F.col("dropped_lines").isNull(), text).otherwise(kept).alias("text"),
                    F.size("all_lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped_lines"), F.lit(0)).cast("long").alias("n_dropped")))


def drop_repeated_lines(documents: DataFrame, runs: LineRuns | None = None, batches: int = 4,
                        min_chars: int = MIN_CHARS) -> DataFrame:
    """Keep each line only in the document with the smallest id that has it.

    Lines are compared without white space at their ends and without regard to
    the case of A to Z; those with fewer than ``min_chars`` characters always
    stay, and so do repeats within one document. Returns all columns of
    ``documents`` with ``text`` holding the lines that stay, and adds n_lines
    and n_dropped, which replace columns of these names. A null or empty text is
    one empty line. Rows that share an id are one document. An empty table gives
    no rows.

    The table is taken in ``batches`` by ascending id. With ``runs`` from earlier
    calls, lines of those earlier documents count as seen.
    """
    added = ["text", "n_lines", "n_dropped"]
    return remaining_lines(documents, runs, batches, min_chars).select(
        *[F.col("document")[c].alias(c) for c in documents.columns if c not in added], *added)


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The same documents and columns, with the lines that stay as ``text`` and their length as ``n_chars``, if there."""
    replaced = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return remaining_lines(documents).select(
        *[replaced.get(c, F.col("document")[c]).alias(c) for c in documents.columns])
