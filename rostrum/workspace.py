"""Intermediate storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rostrum.session import changed_settings
from rostrum.sources.files import make_temporary_folder

STEP_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Reading back the written table truncates the lineage, so upstream shuffle files are no longer needed.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    # Keep Arrow batches small: a Python worker holds several copies of each batch of text in memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may do without the setting; it gets a folder that ends with it.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(
            configured_dir
            or make_temporary_folder(spark, tempfile.gettempdir(), "rostrum")
        )
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, name: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent`` (default: the shared folder), timestamped to sort chronologically."""
    return f"{parent or get_shared_folder(spark)}/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that later actions do not recompute it."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def materialize_as_table(
    df: DataFrame, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`materialize`, but write compressed Parquet to allow column pruning. It is deleted after the run."""
    spark = df.sparkSession
    with changed_settings(spark, STEP_SETTINGS):
        return write_table(
            df,
            f"{make_temporary_folder(spark, get_shared_folder(spark), name)}/rows",
            partition_by,
        )
