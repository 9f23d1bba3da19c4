"""Topic usage analyses based on a lexicon, a lookup table of ``topic_id`` and ``term``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostrum.analyses.terms import text_documents
from rostrum.functions import text
from rostrum.functions.numbers import round_for_ranking
from rostrum.functions.vectors import ml_norm
from rostrum.models.vectorizer import Vectorizer, vector_entries
from rostrum.operators.counting import term_occurrences
from rostrum.operators.documents import (
    ENTITY,
    MEMBER_AND_PARTY,
    explode_levels,
    filter_dated,
    filter_not_null,
    with_terms,
)
from rostrum.operators.joins import broadcast_if_small, cross_join_values
from rostrum.operators.ranking import top_k
from rostrum.operators.vocabulary import (
    DEFAULT_LIMITS,
    SENTINEL_TERM,
    VocabularyLimits,
    with_sentinel,
)
from rostrum.workspace import materialize


def topic_terms(lexicon: DataFrame) -> DataFrame:
    """Lowercase and deduplicate lexicon entries, dropping those with a null topic or term."""
    return (
        filter_not_null(lexicon, "topic_id", "term")
        .select("topic_id", F.lower("term").alias("term"))
        .distinct()
    )


def usage(
    speeches: DataFrame, lexicon: DataFrame, levels: Sequence[str] = MEMBER_AND_PARTY
) -> DataFrame:
    """Count lexicon matches (``uses``) per entity and topic, and how many of them were written in lowercase.

    A term listed under two topics counts toward both. Topics that an entity never uses produce no row.
    """
    documents = speeches.withColumn(
        "terms", F.array_remove(text.raw_tokens("speech_processed"), "")
    )
    matches = (
        term_occurrences(documents, speeches.columns)
        .withColumns({"written": F.col("term"), "term": F.lower("term")})
        .join(broadcast_if_small(topic_terms(lexicon)), "term")
    )
    return (
        explode_levels(matches, levels)
        .groupBy(*ENTITY, "topic_id")
        .agg(
            F.count("*").alias("uses"),
            F.count_if(F.col("written") == F.col("term")).alias("lower_case_uses"),
        )
    )


def trend(
    speeches: DataFrame, lexicon: DataFrame, key: str = "political_party"
) -> DataFrame:
    """Compute topic usage per thousand terms by group and year, along with the previous year's rate."""
    entries = topic_terms(lexicon)
    # The sentinel ends each document, so its position is the document length. One pass counts matches and total terms.
    sentinel_entry = speeches.sparkSession.range(1, numPartitions=1).select(
        F.lit(SENTINEL_TERM).alias("term")
    )
    counts = materialize(
        term_occurrences(
            with_sentinel(with_terms(filter_dated(filter_not_null(speeches, key)))),
            [key, "year"],
        )
        .join(
            broadcast_if_small(
                entries.unionByName(sentinel_entry, allowMissingColumns=True)
            ),
            "term",
        )
        .groupBy(key, "year", "topic_id")
        .agg(
            F.count_if(F.col("term") != SENTINEL_TERM).alias("uses"),
            F.sum("position").alias("terms"),
        )
    )
    term_totals = counts.filter(
        F.col("topic_id").isNull() & (F.col("terms") > 0)
    ).select(key, "year", "terms")
    previous_year_window = (
        Window.partitionBy(key, "topic_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        cross_join_values(term_totals, entries.select("topic_id"))
        .join(counts.drop("terms"), [key, "year", "topic_id"], "left")
        .fillna(0, ["uses"])
        .withColumn("per_thousand", 1000 * F.col("uses") / F.col("terms"))
        .withColumn(
            "previous_per_thousand", F.max("per_thousand").over(previous_year_window)
        )
    )


def top_speeches(
    speeches: DataFrame,
    lexicon: DataFrame,
    k: int = 10,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the top ``k`` speeches per topic by summed TF-IDF weight of its terms, divided by the speech's vector norm."""
    documents = text_documents(speeches)
    vectorizer = Vectorizer.fit(documents, limits)
    in_vocab_terms = topic_terms(lexicon).join(
        F.broadcast(vectorizer.table(speeches.sparkSession)), "term"
    )
    speech_columns = ["speech_id", "member_name", "norm"]
    scored = (
        vector_entries(
            vectorizer.transform(documents).withColumn("norm", ml_norm("weights")),
            speech_columns,
        )
        .join(
            broadcast_if_small(
                in_vocab_terms.filter(F.col("idf") > 0).select("term_id", "topic_id")
            ),
            "term_id",
        )
        .groupBy("topic_id", *speech_columns)
        .agg((F.sum("weight") / F.col("norm")).alias("score"))
    )
    ranked = top_k(
        scored, ["topic_id"], [round_for_ranking("score").desc(), "speech_id"], k
    )
    return ranked.select("topic_id", "rank", "speech_id", "member_name", "score")
