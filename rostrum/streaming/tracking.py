"""Tables updated incrementally from the feed: speech versions, word and phrase counts, lexicon usage and vocabulary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostrum.analyses.lexicon import topic_terms
from rostrum.operators.counting import phrase_counts, term_occurrences, term_statistics
from rostrum.operators.documents import (
    filter_dated,
    filter_not_null,
    with_terms,
    with_year,
)
from rostrum.operators.joins import broadcast_if_small
from rostrum.operators.ranking import top_k
from rostrum.operators.versions import VERSION_COLUMNS, latest_versions
from rostrum.operators.vocabulary import (
    DEFAULT_LIMITS,
    VocabularyLimits,
    select_vocabulary,
    with_sentinel,
)
from rostrum.sources.stored_table import StoredTable
from rostrum.streaming.changes import SignedCounts, build_changelog
from rostrum.streaming.feed import deduplicate_text_deliveries, for_each_batch
from rostrum.streaming.live_counts import LiveCounts
from rostrum.workspace import materialize


def track_latest_speeches(feed: DataFrame, folder: str) -> DataFrame:
    """Track each speech's latest version and its number of ``versions``.

    A withdrawn speech keeps its row as a tombstone, so a late-arriving older version cannot restore it.
    """
    columns = [
        *VERSION_COLUMNS,
        "member_name",
        "political_party",
        "year",
        "speech_processed",
    ]
    deliveries = with_year(feed).select(columns).dropDuplicates(["delivery_id"])
    latest = latest_versions(deliveries, F.count("*").alias("versions"))
    table = StoredTable(
        feed.sparkSession, f"{folder}/speeches", latest.schema, ["speech_id"]
    )
    for_each_batch(latest, folder, table.upsert)
    return table.read().select(*columns, "versions").drop("revised_at")


def track_party_word_counts(feed: DataFrame, folder: str) -> DataFrame:
    """Track term frequency (``uses``) and document frequency (``speeches``) per party over the current versions."""

    def count_party_terms(speeches: DataFrame, extra_keys: list[str]) -> DataFrame:
        statistics = term_statistics(
            with_terms(filter_not_null(speeches, "political_party")),
            [*extra_keys, "political_party"],
        )
        return statistics.withColumnsRenamed({"occurrences": "uses", "df": "speeches"})

    changelog = build_changelog(feed, ["political_party", "speech_processed"])
    counts = SignedCounts(
        changelog, folder, ["political_party", "term"], count_party_terms
    )
    for_each_batch(changelog, folder, counts.add)
    return counts.read()


def track_top_phrases_by_year(feed: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """Track each year's ``k`` most frequent phrases over the current versions, republishing after every micro-batch.

    Only years whose counts have changed since the last publication are re-ranked.
    """

    def count_phrases(speeches: DataFrame, extra_keys: list[str]) -> DataFrame:
        return phrase_counts(with_terms(filter_dated(speeches)), [*extra_keys, "year"])

    changelog = build_changelog(feed, ["sitting_date", "speech_processed"])
    counts = SignedCounts(
        changelog, folder, ["year", "phrase"], count_phrases, partition_by=["year"]
    )
    schema = StructType.fromDDL(
        "year int, rank int, phrase string, uses bigint, share double"
    )
    output_table = StoredTable(feed.sparkSession, f"{folder}/top-phrases", schema)

    def publish_top_phrases(batch_df: DataFrame, batch_id: int) -> None:
        counts.add(batch_df, batch_id)
        is_changed_year = F.col("year").isin(
            counts.table.upserted([batch_id]).agg(F.collect_set("year")).first()[0]
        )
        current_counts = counts.read().filter(is_changed_year)
        totals = current_counts.groupBy("year").agg(F.sum("uses").alias("total"))
        top_phrases = top_k(
            current_counts, ["year"], [F.desc("uses"), "phrase"], k
        ).join(totals, "year")
        ranked = top_phrases.withColumn("share", F.col("uses") / F.col("total")).drop(
            "total"
        )
        output_table.replace(
            ranked.unionByName(output_table.read().filter(~is_changed_year)), batch_id
        )

    for_each_batch(changelog, folder, publish_top_phrases)
    return output_table.read()


def track_daily_lexicon_usage(
    feed: DataFrame, lexicon: DataFrame, folder: str
) -> DataFrame:
    """Track lexicon term occurrences (``uses``) and matching ``deliveries`` per revision date and topic.

    All versions are counted, including superseded ones. Late arrivals are attributed to their revision date.
    """
    keys = ["revised_day", "topic_id"]
    schema = StructType.fromDDL(
        "revised_day date, topic_id bigint, uses bigint, deliveries bigint"
    )
    table = StoredTable(feed.sparkSession, f"{folder}/counts", schema, keys)
    lexicon_terms = broadcast_if_small(topic_terms(lexicon))

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialize(
            term_occurrences(with_terms(batch_df), ["revised_day", "delivery_id"])
            .join(lexicon_terms, "term")
            .groupBy(keys)
            .agg(
                F.count("*").alias("uses"),
                F.count_distinct("delivery_id").alias("deliveries"),
            )
        )
        grouped = batch_counts.unionByName(table.read(only=batch_counts)).groupBy(keys)
        table.upsert(
            grouped.agg(
                F.sum("uses").alias("uses"), F.sum("deliveries").alias("deliveries")
            ),
            batch_id,
        )

    revised_day = F.to_date("revised_at").alias("revised_day")
    for_each_batch(
        deduplicate_text_deliveries(feed, revised_day), folder, upsert_counts
    )
    return table.read()


def refresh_vocabulary(
    speeches: DataFrame,
    deliveries: DataFrame,
    folder: str,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Update the stored vocabulary from a batch of deliveries and return it joined with the original.

    The first run stores the speeches' term statistics; later runs tokenise only the speeches affected by a
    delivery. A term's ``old_`` or ``new_`` columns are null if it is missing from that vocabulary.
    """

    def count_terms(versions: DataFrame, extra_keys: list[str]) -> DataFrame:
        return term_statistics(
            with_sentinel(with_terms(filter_not_null(versions, "speech_processed"))),
            extra_keys,
        )

    statistics = LiveCounts(
        speeches.sparkSession,
        folder,
        ["speech_processed"],
        ["term"],
        count_terms,
        speeches,
    )
    statistics.apply(deliveries)
    refreshed = select_vocabulary(statistics.table.read(), limits)
    vocabulary = StoredTable(
        speeches.sparkSession, f"{folder}/vocabulary", refreshed.schema
    )
    vocabulary.replace(refreshed, vocabulary.next_version())

    def prefix_columns(terms: DataFrame, prefix: str) -> DataFrame:
        return terms.select(
            "term",
            F.col("term_id").alias(f"{prefix}_term_id"),
            F.col("idf").alias(f"{prefix}_idf"),
        )

    original = select_vocabulary(statistics.table.original(), limits)
    joined_df = prefix_columns(original, "old").join(
        prefix_columns(vocabulary.read(), "new"), "term", "full"
    )
    return joined_df.select("term", "old_term_id", "new_term_id", "old_idf", "new_idf")
