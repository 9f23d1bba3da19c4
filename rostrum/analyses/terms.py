"""Term counts, the inverted index, vocabularies and TF-IDF weights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rostrum.functions import text
from rostrum.functions.vectors import ml_indices, ml_values
from rostrum.models.vectorizer import Vectorizer
from rostrum.operators.counting import (
    term_frequencies,
    term_occurrences,
    term_statistics,
)
from rostrum.operators.documents import (
    ENTITY,
    MEMBER_AND_PARTY,
    explode_levels,
    filter_dated,
    filter_not_null,
    with_terms,
)
from rostrum.operators.joins import join_lookup
from rostrum.operators.profiles import Profiles
from rostrum.operators.ranking import top_k
from rostrum.operators.vocabulary import (
    DEFAULT_LIMITS,
    VocabularyLimits,
    fit_vocabulary,
)
from rostrum.workspace import materialize


def text_documents(speeches: DataFrame) -> DataFrame:
    """Return speeches with non-null cleaned text, including empty text, with a ``terms`` column added."""
    return with_terms(filter_not_null(speeches, "speech_processed"))


def inverted_index(speeches: DataFrame) -> DataFrame:
    """Build an inverted index with each term's per-speech frequency ``tf`` and document frequency ``df``."""
    documents = text_documents(speeches)
    doc_frequencies = term_statistics(documents).select("term", "df")
    postings = join_lookup(
        term_frequencies(documents, ["speech_id"]), doc_frequencies, ["term"], "df"
    )
    return postings.select("speech_id", "term", "tf", "df")


def word_counts(
    speeches: DataFrame, levels: Sequence[str] = MEMBER_AND_PARTY
) -> DataFrame:
    """Count occurrences of each raw token per entity, preserving case and empty tokens."""
    documents = explode_levels(
        speeches.withColumn("terms", text.raw_tokens("speech_processed")), levels
    )
    grouped_tokens = term_occurrences(documents, ENTITY).groupBy(
        *ENTITY, F.col("term").alias("token")
    )
    return grouped_tokens.agg(F.count("*").alias("uses"))


def vocabulary(
    speeches: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Fit the corpus vocabulary, returning ``term``, ``term_id``, ``occurrences``, ``df`` and ``idf``."""
    return fit_vocabulary(text_documents(speeches), limits)


def count_vectors(
    speeches: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Encode each speech as a sparse vector of ascending ``term_ids`` and their ``counts``."""
    documents = text_documents(speeches)
    vectorizer = Vectorizer.fit(documents, limits)
    return vectorizer.transform(documents).select(
        "speech_id",
        F.lit(len(vectorizer.terms)).alias("vector_size"),
        ml_indices("counts").alias("term_ids"),
        ml_values("counts").cast("array<int>").alias("counts"),
    )


def tfidf(speeches: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS) -> DataFrame:
    """Compute the unnormalised TF-IDF ``weight`` per speech and vocabulary term, without shuffling the speeches."""
    idf_lookup = F.broadcast(
        vocabulary(speeches, limits).select("term", "term_id", "idf")
    )
    return (
        term_frequencies(text_documents(speeches), ["speech_id"])
        .join(idf_lookup, "term")
        .select(
            "speech_id",
            "term",
            "term_id",
            "tf",
            (F.col("tf") * F.col("idf")).alias("weight"),
        )
    )


def member_party_profiles(
    speeches: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> Profiles:
    """Fit one profile per member and party, treating a null party as a separate group."""
    return Profiles.fit(
        with_terms(filter_not_null(speeches, "member_name")),
        ["member_name", "political_party"],
        limits,
    )


def rising_terms(speeches: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` terms per year by growth in usage over the previous calendar year."""
    counts = materialize(
        term_occurrences(with_terms(filter_dated(speeches)), ["year"])
        .groupBy("year", "term")
        .agg(F.count("*").alias("uses"))
    )
    totals = counts.groupBy("year").agg(F.sum("uses").alias("total"))
    previous_totals = totals.select(
        (F.col("year") + 1).alias("year"), F.col("total").alias("previous_total")
    )
    previous_year_window = (
        Window.partitionBy("term").orderBy("year").rangeBetween(-1, -1)
    )
    smoothed_count = F.col("uses") + 1
    previous_smoothed_count = F.col("previous_uses") + 1
    counts_with_previous = counts.withColumn(
        "previous_uses", F.coalesce(F.sum("uses").over(previous_year_window), F.lit(0))
    )
    growth = (smoothed_count / F.col("total")) / (
        previous_smoothed_count / F.col("previous_total")
    )
    return (
        top_k(
            counts_with_previous,
            ["year"],
            [(smoothed_count / previous_smoothed_count).desc(), "term"],
            k,
        )
        .join(totals.join(previous_totals, "year"), "year")
        .select("year", "rank", "term", "uses", "previous_uses", growth.alias("growth"))
    )
