"""Helpers for reading the feed as a stream and running streaming queries over all available data."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rostrum.schema import FEED_SCHEMA
from rostrum.session import changed_settings
from rostrum.workspace import materialize

BATCH_BYTES = 64 * 1024**3

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream deliveries from a Parquet folder or a single file. Each micro-batch contains at least one file."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # The file source treats a plain path as a folder; a single-alternative glob can also match a file.
    glob = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(glob)
    )


def deduplicate_text_deliveries(feed: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the ID, cleaned text and extra ``columns`` of non-withdrawn deliveries with text, deduplicated by ID.

    There is no watermark because deliveries may arrive arbitrarily late. The state holds one ID per delivery, and
    the micro-batch size bounds how many duplicates of one delivery a task can receive.
    """
    text_deliveries = feed.filter(
        ~F.col("withdrawn") & F.col("speech_processed").isNotNull()
    )
    return text_deliveries.select(
        "delivery_id", *columns, "speech_processed"
    ).dropDuplicates(["delivery_id"])


def _run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Process all available data. State uses RocksDB with one partition per core, unless the session overrides it."""
    defaults = {
        **_ROCKSDB_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
    }
    with changed_settings(
        spark,
        {name: spark.conf.get(name, str(value)) for name, value in defaults.items()},
    ):
        query = (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    query.awaitTermination()


def for_each_batch(
    stream: DataFrame, folder: str, batch_fn: Callable[[DataFrame, int], None]
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID. The last batch may be replayed after a restart.

    Each batch is first materialized exactly once, so the streaming state advances however ``batch_fn`` uses it.
    The rest is ordinary batch processing, so adaptive query execution, which stateful streams disable, is re-enabled.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        with changed_settings(
            materialized_df.sparkSession, {"spark.sql.adaptive.enabled": True}
        ):
            batch_fn(materialized_df, batch_id)

    _run_available_now(
        stream.sparkSession,
        stream.writeStream.outputMode("update").foreachBatch(process_batch),
        folder,
    )


def append_to_table(stream: DataFrame, folder: str, table_name: str) -> DataFrame:
    """Append a stream to a Parquet table with exactly-once semantics and return the full table."""
    spark = stream.sparkSession
    path = f"{folder}/{table_name}"
    _run_available_now(
        spark, stream.writeStream.format("parquet").option("path", path), folder
    )
    return spark.read.schema(stream.schema).parquet(path)
