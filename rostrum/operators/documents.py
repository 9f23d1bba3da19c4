"""Prepare speeches as documents for the other operators, and define the aggregation levels used in reports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.functions import dates, text
from rostrum.session import TASK_TEXT_BYTES, changed_settings, get_setting

MEMBER_AND_PARTY = ("member", "party")
ENTITY = ("level", "entity")
SLICE = (*ENTITY, "year")

_PORTIONS_PER_SPLIT = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def with_terms(speeches: DataFrame) -> DataFrame:
    """Add ``terms``, the tokens of the cleaned text; null where there is no text."""
    return speeches.withColumn("terms", text.terms("speech_processed"))


def with_year(speeches: DataFrame) -> DataFrame:
    """Add ``year``; null if the sitting date has none. An existing column is kept to allow partition pruning."""
    return (
        speeches
        if "year" in speeches.columns
        else speeches.withColumn("year", dates.year())
    )


def filter_dated(speeches: DataFrame) -> DataFrame:
    """Add ``year`` and drop the speeches where it is null."""
    return filter_not_null(with_year(speeches), "year")


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null. Unlike ``dropna``, this is pushed down to the scan."""
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def text_partitions(
    df: DataFrame, column: str = "speech_processed", budget_factor: int = 1
) -> int:
    """Compute a partition count that uses every core and targets ``budget_factor`` times the per-task text budget.

    Spark sizes partitions by compressed bytes, but text exploded to one row per word is many times larger.
    """
    spark = df.sparkSession
    size = df.agg(F.sum(F.octet_length(column))).first()[0] or 0
    return max(
        spark.sparkContext.defaultParallelism,
        -(-size // (budget_factor * get_setting(spark, TASK_TEXT_BYTES))),
    )


@contextmanager
def word_sized_tasks(documents: DataFrame) -> Iterator[None]:
    """Temporarily size tasks so that counting the documents' words fits in memory.

    Files are read in small splits, and shuffles get at least one partition per split. Spark coalesces small ones.
    """
    spark = documents.sparkSession
    split_bytes = _PORTIONS_PER_SPLIT * get_setting(spark, TASK_TEXT_BYTES)
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        n_splits = documents.select().rdd.getNumPartitions()
        needs_more_partitions = int(spark.conf.get(_SHUFFLE_PARTITIONS)) < n_splits
        with changed_settings(
            spark, {_SHUFFLE_PARTITIONS: n_splits} if needs_more_partitions else {}
        ):
            yield


def explode_levels(
    speeches: DataFrame, levels: Sequence[str] = MEMBER_AND_PARTY
) -> DataFrame:
    """Explode each speech to one row per ``level`` with a non-null ``entity``, so one pass covers all levels.

    The built-in levels are ``member``, ``party`` and ``year``; any other level is treated as a column name.
    """
    level_cols = {
        "member": F.col("member_name"),
        "party": F.col("political_party"),
        "year": dates.year_digits(),
    }
    entities = [
        F.struct(
            F.lit(level).alias("level"),
            level_cols.get(level, F.col(level)).cast("string").alias("entity"),
        )
        for level in levels
    ]
    return filter_not_null(speeches.select("*", F.inline(F.array(*entities))), "entity")
