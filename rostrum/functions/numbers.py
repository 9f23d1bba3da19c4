"""Numeric expressions shared across analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RANK_DECIMALS = 6
SPLIT_SEED = 5043


def round_for_ranking(score: Column | str, decimals: int = RANK_DECIMALS) -> Column:
    """Return a sort key that treats scores as tied when they are equal to ``decimals`` places.

    This prevents floating-point noise from affecting the ranking.
    """
    column = F.col(score) if isinstance(score, str) else score
    return F.rint(column * 10.0**decimals)


def idf(num_docs: Column, doc_freq: Column, floor: bool = False) -> Column:
    """Compute the smoothed inverse document frequency of a term found in ``doc_freq`` of ``num_docs`` documents.

    With ``floor`` the ratio is rounded down first, so a term in at least half the documents gets zero weight.
    """
    ratio = (num_docs + 1) / (doc_freq + 1)
    return F.ln(F.floor(ratio) if floor else ratio)


def split_bucket(row_id: Column | str = "speech_id", seed: int = SPLIT_SEED) -> Column:
    """Hash the id into a bucket from 0 to 99, so that splits are deterministic regardless of partitioning."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), row_id))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % 100).cast("int")
