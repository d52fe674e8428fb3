"""Readers and writers for the review tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsight.sources.schemas import NEW_REVIEWS, TABLE_SCHEMAS

# Bytes of the files that one micro-batch takes. Every micro-batch commits all of its
# state and reads the tables it adds to, so many small files should share one.
STREAM_BATCH_SIZE = 1 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table under ``root`` with the columns and types it really has."""
    return spark.read.parquet(table_path(root, name))


def require_columns(table: DataFrame, name: str) -> DataFrame:
    """The columns declared for table ``name``; an error if one is missing or has another type."""
    found = {f.name: f.dataType.simpleString() for f in table.schema.fields}
    wrong = [f"{f.name}: {found.get(f.name, 'missing')} instead of {f.dataType.simpleString()}"
             for f in TABLE_SCHEMAS[name].fields if found.get(f.name) != f.dataType.simpleString()]
    if wrong:
        raise ValueError(f"table {name} is not as declared: " + "; ".join(wrong))
    return table.select(*TABLE_SCHEMAS[name].fieldNames())


def read_review_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Arriving review files as a stream, cut into micro-batches by number of files or else by their size."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", STREAM_BATCH_SIZE)
    return spark.readStream.schema(NEW_REVIEWS).option(*limit).parquet(source)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table or folder has been written, on whatever file system the path names."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` and return the written table, which cuts its lineage."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


# Fields that mean "no value", as data-frame tools write and read them.
NULL_MARKS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
              "NA", "NULL", "NaN", "None", "n/a", "nan", "null")
# Types tried in turn for a column without a declared type; text fits always.
INFERRED_TYPES = ("bigint", "double", "boolean", "timestamp")


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read a CSV export with a header row; a missing file is an error.

    Inner quotes are doubled. A field that consists of a null mark is null,
    whatever its column's type. Names lose their outer spaces. With ``schema``,
    its columns are returned in its types, and a value that does not fit is an
    error; without, each column gets the first type that fits all its values.

    Set ``multi_line`` when quoted fields hold line breaks; each file is then
    read by one task, so a large export should come as many files.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "FAILFAST")
    table = reader.option("multiLine", multi_line).option("lineSep", "\n").csv(path)
    table = table.toDF(*[name.strip() for name in table.columns])
    table = table.select(*[F.when(~F.col(name).isin(*NULL_MARKS), F.col(name)).alias(name) for name in table.columns])
    types = {f.name: f.dataType for f in schema.fields} if schema else inferred_types(table)
    return table.select(*[F.col(name).cast(kind).alias(name) for name, kind in types.items()])


def inferred_types(table: DataFrame) -> dict[str, str]:
    """The first of ``INFERRED_TYPES`` that every value of a text column can be cast to, else string."""
    fits = table.agg(*[F.every(F.col(name).isNull() | F.col(name).try_cast(kind).isNotNull()).alias(f"{i} {kind}")
                       for i, name in enumerate(table.columns) for kind in INFERRED_TYPES],
                     *[F.count(name).alias(f"{i} values") for i, name in enumerate(table.columns)]).first()
    return {name: next((kind for kind in INFERRED_TYPES if fits[f"{i} values"] and fits[f"{i} {kind}"]), "string")
            for i, name in enumerate(table.columns)}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as CSV with a header row and doubled-quote escaping."""
    (df.write.mode(mode).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX").csv(path))
    return path
