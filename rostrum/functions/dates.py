"""Extract years and periods from ``day/month/year`` strings. Malformed dates never raise an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CUT_YEAR = 2009

# Years have four digits, which bounds the size of any per-year collection.
MAX_YEARS = 10_000


def _extract_year_or_empty(date: Column | str) -> Column:
    return F.regexp_extract(date, "^[^/]*/[^/]*/([0-9]{4})", 1)


def year_digits(date: Column | str = "sitting_date") -> Column:
    """Return the four leading digits of the third ``/``-separated field, or null if there is no match."""
    return F.nullif(_extract_year_or_empty(date), F.lit(""))


def year(date: Column | str = "sitting_date") -> Column:
    """Return the year as an integer, or null if it cannot be parsed."""
    return _extract_year_or_empty(date).try_cast("int")


def period(year_number: Column, cutoff_year: int = CUT_YEAR) -> Column:
    """Label years below ``cutoff_year`` as ``before`` and the rest as ``after``. Null years stay null."""
    return F.when(year_number < cutoff_year, "before").when(
        year_number >= cutoff_year, "after"
    )
