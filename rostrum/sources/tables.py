"""Locate and read the input tables."""

from pyspark.sql import DataFrame, SparkSession

from rostrum import schema
from rostrum.sources import csv_export, speech_store
from rostrum.sources.files import glob_paths, get_size_bytes


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the named table exists in ``data_dir`` as Parquet or CSV."""
    return bool(glob_paths(spark, f"{data_dir}/{name}.{{parquet,csv,csv.*}}"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the first of these locations that exists, as either a file or a directory:

    1. ``<data_dir>/<name>.parquet``.
    2. For speeches, the table an ingestion job stored in its work directory ``data_dir``. It includes ``year``.
    3. ``<data_dir>/<name>.csv``, which may be compressed, as in ``<name>.csv.gz``.
    4. ``data_dir`` itself as CSV, optionally compressed, unless it contains other tables.

    CSV columns are matched by header name.
    """
    table_schema = schema.TABLE_SCHEMAS[name]
    if glob_paths(spark, f"{data_dir}/{name}.parquet"):
        return spark.read.schema(table_schema).parquet(f"{data_dir}/{name}.parquet")
    if (
        name == "speeches"
        and (stored_df := speech_store.read_stored_speeches(spark, data_dir))
        is not None
    ):
        return stored_df
    has_tables = table_exists(spark, data_dir, f"{{{','.join(schema.TABLE_SCHEMAS)}}}")
    path = f"{data_dir}/{name}.{{csv,csv.*}}" if has_tables else data_dir
    if not get_size_bytes(spark, path):
        raise FileNotFoundError(
            f"Found no table {name!r}, as Parquet or CSV, at {data_dir}"
        )

    df = (
        csv_export.read_speeches(spark, path)
        if name == "speeches"
        else csv_export.read_csv(spark, path)
    )
    matched_fields = [field for field in table_schema if field.name in df.columns]
    if not matched_fields:
        raise ValueError(
            f"The header of {path} names none of the columns of {name!r}: {table_schema.names}"
        )
    return df.select(
        [df[field.name].try_cast(field.dataType) for field in matched_fields]
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions, to avoid idle cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the speeches with enough partitions for parallel text processing."""
    return ensure_min_partitions(read_table(spark, data_dir, "speeches"))
