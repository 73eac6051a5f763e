"""Spark session settings and the reliable checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits skewed partitions (one
# accession or organization may hold a large share of all rows), and times are handled in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Record builders are wide projections of nested structs; inferring filters from their constraints
    # costs seconds of planning per query and yields nothing, as they carry no filters to infer.
    "spark.sql.constraintPropagation.enabled": "false",
}

# Runtime settings a job applies to whatever session it is given.
RUNTIME_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# How stage tables and outputs are compressed; repeated keys and texts take about a third less than by default.
PARQUET_COMPRESSION = "zstd"


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings these plans rely on to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "archivum",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session configured for these jobs (used by tests, benchmarks and command-line runs)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.driver.memory"] = driver_memory
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the reliable checkpoint folder, taking it from the session.

    On a cluster the folder must be shared storage named by ``spark.checkpoint.dir``. Only a local-mode
    session without that setting gets a fresh private folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="archivum-checkpoint-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running numbering jobs")


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing the frame as a Parquet table under the shared checkpoint folder.

    Every consumer then reads the same rows, also after executor loss, and later reads prune columns
    and give adaptive execution real sizes. Each call writes a new folder of its own.
    """
    import uuid

    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/archivum-tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").option("compression", PARQUET_COMPRESSION).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
