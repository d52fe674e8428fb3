"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Runtime settings every job relies on. Times are read and bucketed in UTC,
# adaptive execution re-plans joins and shuffles from runtime sizes and
# splits skewed join partitions (one product can hold a large share of rows).
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

WORK_DIR_KEY = "spark.revsight.workDir"


def build_session(master: str | None = None, app_name: str = "revsight",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in RUNTIME_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to a session created elsewhere."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def _configured_dir(spark: SparkSession) -> str | None:
    conf = spark.sparkContext.getConf()
    for key in (WORK_DIR_KEY, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None) if key == WORK_DIR_KEY else conf.get(key, None)
        if value:
            return value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables, models and checkpoints.

    Uses ``spark.revsight.workDir`` or the cluster's ``spark.checkpoint.dir``.
    Only a local-mode session without either setting gets a fresh folder on
    this machine, which is also made its checkpoint folder.
    """
    base = _configured_dir(spark)
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base + "/checkpoints")
        return base
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or spark.revsight.workDir) to a shared folder")
    base = tempfile.mkdtemp(prefix="revsight-")
    spark.conf.set(WORK_DIR_KEY, base)
    spark.sparkContext.setCheckpointDir(base + "/checkpoints")
    return base


def work_path(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A path under the shared folder; ``unique`` adds a fresh run id."""
    pieces = [shared_dir(spark), *parts]
    if unique:
        pieces.append(uuid.uuid4().hex)
    return "/".join(pieces)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the reliable checkpoint folder and cut its lineage.

    Used where later steps must all see one fixed evaluation of a frame,
    for example bucket ids taken from a range partitioning.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
