"""Data profiling, cleaning, filtering and splitting of speeches before text analysis."""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.functions import dates
from rostrum.functions.numbers import SPLIT_SEED, split_bucket
from rostrum.operators.counting import term_occurrences
from rostrum.operators.documents import (
    ENTITY,
    MEMBER_AND_PARTY,
    SLICE,
    explode_levels,
    filter_not_null,
    with_terms,
    with_year,
)
from rostrum.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    cross_join_values,
)
from rostrum.operators.offsets import with_offsets
from rostrum.schema import SPEECH_COLUMNS
from rostrum.workspace import materialize

TRAIN_PERCENT = 80
PART_BYTES = 65_536
_DIGEST_BYTES = 64
_MAX_LISTED_STOP_WORDS = 10_000


def column_report(
    speeches: DataFrame, columns: Sequence[str] = SPEECH_COLUMNS
) -> DataFrame:
    """Profile each string column and the year in one scan: nulls, blanks, distinct values, skew and maximum length.

    Long values are grouped by their SHA-256 digest to avoid shuffling the full text.
    """
    value, row_count = F.col("value"), F.col("rows")
    value_counts = (
        speeches.select(*columns, dates.year_digits().alias("year"))
        .unpivot([], [*columns, "year"], "column_name", "value")
        .groupBy(
            "column_name",
            F.when(F.octet_length(value) < _DIGEST_BYTES, value)
            .otherwise(F.sha2(value, 256))
            .alias("value"),
            F.length(value).alias("length"),
            (F.ltrim(value) == "").alias("blank"),
        )
        .agg(F.count("*").alias("rows"))
    )
    placeholder_rows = speeches.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit([*columns, "year"])).alias("column_name"),
        F.lit(0).alias("rows"),
    )
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            F.sum(F.when(value.isNull(), row_count)).alias("null_rows"),
            F.sum(F.when(F.col("blank"), row_count)).alias("blank_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), row_count)).alias("top_rows"),
            F.max("length").alias("max_length"),
        )
        .fillna(0)
    )


def attributed_speeches(speeches: DataFrame, cut: int = dates.CUT_YEAR) -> DataFrame:
    """Return speeches with a non-null speaker and text, adding ``year`` and ``period`` relative to the ``cut`` year."""
    attributed = with_year(filter_not_null(speeches, "member_name", "speech_processed"))
    return attributed.withColumn("period", dates.period(F.col("year"), cut))


def complete_speeches(speeches: DataFrame) -> DataFrame:
    """Drop speeches with a null in any column other than the derived ``year``."""
    return filter_not_null(speeches, *speeches.drop("year").columns)


def slice_speeches(speeches: DataFrame, **filters: str | int) -> DataFrame:
    """Filter speeches by column values, for example ``political_party="green", year=2010``."""
    filtered = with_year(speeches)
    for column, value in filters.items():
        filtered = filtered.filter(F.col(column) == value)
    return filtered


def train_test_split(
    speeches: DataFrame, train_percent: int = TRAIN_PERCENT, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add ``bucket`` and ``split`` (``train`` or ``test``), derived deterministically from the speech id."""
    bucketed = speeches.withColumn("bucket", split_bucket(seed=seed))
    return bucketed.withColumn(
        "split", F.when(F.col("bucket") < train_percent, "train").otherwise("test")
    )


def slice_counts(
    speeches: DataFrame, levels: Sequence[str] = MEMBER_AND_PARTY
) -> DataFrame:
    """Count speeches, texts and sitting days per entity and year, filling inactive years with zeros."""
    speeches = with_year(speeches).withColumn(
        "has_text", F.col("speech_processed").isNotNull()
    )
    counts = materialize(
        explode_levels(speeches, levels)
        .groupBy(*SLICE)
        .agg(
            F.count("*").alias("speeches"),
            F.count_if("has_text").alias("documents"),
            F.count_distinct("sitting_date").alias("sitting_days"),
        )
    )
    entity_years = cross_join_values(
        counts.select(*ENTITY).distinct(), speeches.select("year")
    )
    return entity_years.join(counts, list(SLICE), "left").fillna(0)


def stop_terms(stop_words: DataFrame) -> DataFrame:
    """Return the distinct lowercased stop words in a ``term`` column."""
    return (
        filter_not_null(stop_words, "word")
        .select(F.lower("word").alias("term"))
        .distinct()
    )


def remove_stop_words(speeches: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Remove stop words from the cleaned text and drop speeches that are left empty.

    Adds ``kept_terms`` and ``removed_terms``. A small stop word list is applied per row without a shuffle; a large
    one is applied with an anti-join on the exploded terms.
    """
    documents = with_terms(filter_not_null(speeches, "speech_processed"))
    stop_terms_df = materialize(stop_terms(stop_words))
    if stop_terms_df.count() <= _MAX_LISTED_STOP_WORDS and fits_broadcast(
        stop_terms_df
    ):
        stop_word_list = [row.term for row in stop_terms_df.collect()]
        remover = StopWordsRemover(
            inputCol="terms",
            outputCol="kept",
            stopWords=stop_word_list,
            caseSensitive=True,
        )
        filtered = remover.transform(documents)
    else:
        remaining_terms = (
            term_occurrences(documents, ["speech_id"])
            .join(broadcast_if_small(stop_terms_df), "term", "left_anti")
            .groupBy("speech_id")
            .agg(_collect_ordered("term", "position").alias("kept"))
        )
        filtered = documents.join(remaining_terms, "speech_id")
    result_struct = F.struct(
        F.array_join("kept", " ").alias("speech_processed"),
        F.size("kept").alias("kept_terms"),
        (F.size("terms") - F.size("kept")).alias("removed_terms"),
    )
    # Emit zero or one row with inline; a filter would make Spark evaluate stop word removal twice per text.
    non_empty_result = F.inline(F.when(F.size("kept") > 0, F.array(result_struct)))
    passthrough_columns = [
        column for column in speeches.columns if column != "speech_processed"
    ]
    return filtered.select(*passthrough_columns, non_empty_result).select(
        *speeches.columns, "kept_terms", "removed_terms"
    )


def _collect_ordered(value_col: str, order_col: str) -> Column:
    """Aggregate a group's non-null values into an array, sorted by ``order_col``."""
    return F.sort_array(
        F.collect_list(
            F.when(F.col(value_col).isNotNull(), F.struct(order_col, value_col))
        )
    )[value_col]


def _concat_texts(speeches: DataFrame, keys: Sequence[str]) -> DataFrame:
    document = F.array_join(_collect_ordered("speech_processed", "speech_id"), " ")
    return speeches.groupBy(*keys).agg(
        F.count("speech_processed").alias("texts"), document.alias("document")
    )


def document_parts(
    speeches: DataFrame, keys: Sequence[str], part_bytes: int = PART_BYTES
) -> DataFrame:
    """Concatenate each group's texts in ``speech_id`` order into consecutive chunks.

    A text's ``part`` is its starting byte offset in the group's full document, integer-divided by ``part_bytes``,
    so a part exceeds that size by at most one text. Offsets are computed from text sizes, without sorting the texts
    themselves. Groups with no text produce no rows.
    """
    speeches = filter_not_null(speeches, "speech_processed")
    size_bytes = F.octet_length("speech_processed").cast("long") + 1
    sizes = materialize(
        speeches.select(
            F.struct(*keys).alias("group"), "speech_id", size_bytes.alias("size")
        )
    )
    part = F.expr(f"group_offset div {part_bytes:d}").alias("part")
    nonzero_parts = materialize(
        with_offsets(sizes, "group", ["speech_id"], "size")
        .select("speech_id", part)
        .filter("part > 0")
    )
    speeches_with_part = speeches.join(
        broadcast_if_small(nonzero_parts), "speech_id", "left"
    ).fillna(0, ["part"])
    return _concat_texts(speeches_with_part, [*keys, "part"])


def group_documents(speeches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Concatenate each group's texts in ``speech_id`` order into a single ``document``.

    Spark strings must be smaller than 2 GB. For larger groups, use :func:`document_parts`; none of the
    analyses requires a group's text as a single string.
    """
    return _concat_texts(speeches, keys)


def length_quantiles(
    speeches: DataFrame, keys: Sequence[str], percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute each group's text count, maximum length and approximate length quantiles, with length in terms."""
    lengths = with_terms(filter_not_null(speeches, "speech_processed", *keys)).select(
        *keys, F.size("terms").alias("length")
    )
    summary = lengths.groupBy(*keys).agg(
        F.count("*").alias("speeches"),
        F.max("length").alias("max_length"),
        F.percentile_approx("length", [percent / 100 for percent in percents]).alias(
            "quantiles"
        ),
    )
    quantiles = {
        f"p{percent}": F.col("quantiles")[i] for i, percent in enumerate(percents)
    }
    return summary.withColumns(quantiles).drop("quantiles")
