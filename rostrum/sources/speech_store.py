"""Ingest speeches into a stored table and apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rostrum.operators.documents import with_year
from rostrum.operators.joins import broadcast_if_small
from rostrum.operators.versions import (
    as_initial_versions,
    latest_versions,
    filter_newer_versions,
)
from rostrum.schema import FEED_SCHEMA, SPEECHES_SCHEMA
from rostrum.sources.csv_export import validate_records
from rostrum.sources.stored_table import StoredTable
from rostrum.workspace import materialize


def read_stored_speeches(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """Read the current speeches, with ``year``, that this module stored in ``store_dir``, or ``None`` if absent."""
    schema = StructType(
        [*SPEECHES_SCHEMA, FEED_SCHEMA["withdrawn"], StructField("year", IntegerType())]
    )
    for path in (f"{store_dir}/speeches", store_dir):
        table = StoredTable(
            spark, path, schema, ["speech_id"], live="withdrawn IS NOT TRUE"
        )
        if table.versions():
            return table.read().drop("withdrawn")
    return None


def _overwrite_tables(
    valid_df: DataFrame, rejected_df: DataFrame, store_dir: str
) -> tuple[StoredTable, StoredTable]:
    spark = valid_df.sparkSession
    valid_df = with_year(valid_df)
    speeches = StoredTable(
        spark,
        f"{store_dir}/speeches",
        valid_df.schema,
        ["speech_id"],
        partition_by=["year"],
    )
    quarantine = StoredTable(spark, f"{store_dir}/quarantine", rejected_df.schema)
    quarantine.replace(rejected_df, quarantine.next_version())
    speeches.replace(valid_df, speeches.next_version())
    return speeches, quarantine


def ingest_records(
    records: DataFrame, store_dir: str
) -> tuple[StoredTable, StoredTable]:
    """Load archived CSV records into the ``speeches`` (partitioned by year) and ``quarantine`` tables.

    Each table is overwritten atomically, so rerunning a load never creates duplicates.
    """
    return _overwrite_tables(*validate_records(records), store_dir)


def build_archive(
    speeches: DataFrame, records: DataFrame, deliveries: DataFrame, store_dir: str
) -> tuple[StoredTable, StoredTable]:
    """Union ``speeches`` with CSV records that have new ids, apply the feed and write as in :func:`ingest_records`."""
    valid_df, rejected_df = validate_records(records)
    base_df = speeches.select(SPEECHES_SCHEMA.names).unionByName(
        valid_df.join(speeches, "speech_id", "left_anti")
    )
    latest_df = materialize(latest_versions(deliveries))
    unchanged_df = base_df.join(
        broadcast_if_small(latest_df.select("speech_id")), "speech_id", "left_anti"
    )
    upserts = latest_df.filter(~F.col("withdrawn")).select(SPEECHES_SCHEMA.names)
    return _overwrite_tables(unchanged_df.unionByName(upserts), rejected_df, store_dir)


def merge_feed(speeches: DataFrame, deliveries: DataFrame, store_dir: str) -> DataFrame:
    """Upsert deliveries into the table in ``store_dir``, seeded from ``speeches``, and return its current rows.

    ``origin`` indicates whether a speech was ``kept``, ``updated`` or ``inserted``. Only changed rows are written.
    Each row stores its version and withdrawn speeches leave tombstones, so the merge is idempotent and
    independent of delivery order.
    """
    base_df = as_initial_versions(with_year(speeches)).withColumn(
        "origin", F.lit("kept")
    )
    table = StoredTable(
        speeches.sparkSession,
        store_dir,
        base_df.schema,
        ["speech_id"],
        partition_by=["year"],
    )
    table.replace(base_df, 0)

    latest_df = materialize(with_year(latest_versions(deliveries)))
    existing_df = table.read(only=latest_df).select(
        "speech_id", "revised_at", "delivery_id", "origin"
    )
    origin = F.when(
        F.col("replaced.origin").isin("kept", "updated"), "updated"
    ).otherwise("inserted")
    table.upsert(
        filter_newer_versions(latest_df, existing_df).withColumn("origin", origin),
        table.next_version(),
    )
    return table.read().filter(~F.col("withdrawn")).select(*speeches.columns, "origin")
