"""Speech versioning: the delivery with the latest ``revised_at`` is current; ties go to the higher ``delivery_id``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_COLUMNS = ("speech_id", "revised_at", "delivery_id", "withdrawn")


def _version_sort_key(prefix: str = "") -> Column:
    return F.struct(f"{prefix}revised_at", f"{prefix}delivery_id")


def as_initial_versions(speeches: DataFrame) -> DataFrame:
    """Convert exported speeches to initial versions. Their null version sorts first, so any delivery supersedes it."""
    null_version = {
        "revised_at": F.lit(None).cast("timestamp_ntz"),
        "delivery_id": F.lit(None).cast("long"),
    }
    return speeches.withColumns({**null_version, "withdrawn": F.lit(False)})


def latest_versions(deliveries: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the latest delivery for each speech, with any additional ``aggregates`` over all its deliveries.

    Using an aggregation deduplicates frequently revised speeches before the shuffle, and also works on streams.
    """
    value_cols = [column for column in deliveries.columns if column != "speech_id"]
    latest = deliveries.groupBy("speech_id").agg(
        F.max_by(F.struct(*value_cols), _version_sort_key()).alias("latest"),
        *aggregates,
    )
    return latest.select("*", "latest.*").drop("latest")


def filter_newer_versions(latest: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the ``latest`` versions that are newer than the stored ones, each with the stored row as ``replaced``.

    ``replaced`` is null for a new speech. Stale and duplicate deliveries are dropped.
    """
    existing = stored.select("speech_id", F.struct(*stored.columns).alias("replaced"))
    return latest.join(existing, "speech_id", "left").filter(
        _version_sort_key() > _version_sort_key("replaced.")
    )
