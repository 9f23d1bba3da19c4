"""Sentence splitting, tokenization, and keyword extraction per slice (one entity's speeches in one year)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.analyses.contrast import contrast_slices
from rostrum.functions import text
from rostrum.functions.numbers import idf, round_for_ranking
from rostrum.operators import yake
from rostrum.operators.counting import term_statistics
from rostrum.operators.documents import (
    ENTITY,
    MEMBER_AND_PARTY,
    SLICE,
    explode_levels,
    filter_dated,
    filter_not_null,
    text_partitions,
    word_sized_tasks,
)
from rostrum.operators.joins import broadcast_if_small, join_lookup
from rostrum.operators.ranking import top_k
from rostrum.operators.vocabulary import DEFAULT_LIMITS, VocabularyLimits
from rostrum.workspace import materialize

_REPORT = (*SLICE, "rank", "keyword", "score")
# Sentinel appended to every text to count documents in the same pass as terms. Real terms never contain a space.
_MARKER = " "
# A speech has far fewer keywords than words, so one task can aggregate the keywords of several text partitions.
_PORTIONS_PER_SUM = 8


def sentences(speeches: DataFrame) -> DataFrame:
    """Split each raw speech into numbered sentences."""
    return speeches.select(
        "speech_id",
        F.posexplode(text.sentences("speech")).alias("sentence_no", "sentence"),
    )


def sentence_tokens(speeches: DataFrame) -> DataFrame:
    """Split each sentence into numbered tokens, separating punctuation from words."""
    tokens = F.posexplode(text.tokens("sentence")).alias("position", "token")
    return sentences(speeches).select("speech_id", "sentence_no", tokens)


def slices(
    speeches: DataFrame,
    levels: Sequence[str] = MEMBER_AND_PARTY,
    as_written: bool = False,
) -> DataFrame:
    """Tokenize each dated text into ``terms`` and emit one row per slice (``level``, ``entity``, ``year``) it is in.

    With ``as_written``, case and the empty tokens between consecutive spaces are preserved.
    """
    tokenize = text.raw_tokens if as_written else text.terms
    return explode_levels(
        filter_dated(filter_not_null(speeches, "speech_processed")).withColumn(
            "terms", tokenize("speech_processed")
        ),
        levels,
    )


def contrasting_slices(
    speeches: DataFrame,
    levels: Sequence[str] = MEMBER_AND_PARTY,
    pairs: int = 50,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Filter the output of :func:`slices` to the entities and years of the most contrasting ``pairs``."""
    with word_sized_tasks(speeches):
        slice_keys = materialize(contrast_slices(speeches, levels, pairs, limits))
    return slices(speeches, levels).join(
        broadcast_if_small(slice_keys), list(SLICE), "left_semi"
    )


def tfidf_keywords(slices_df: DataFrame, k: int = 10, floor: bool = False) -> DataFrame:
    """Return the top ``k`` terms per slice by TF-IDF, with document frequencies computed within the slice.

    With ``floor``, terms that appear in at least half of the slice's speeches score zero.
    """
    with word_sized_tasks(slices_df):
        term_stats = materialize(
            term_statistics(
                slices_df.withColumn("terms", F.array_append("terms", _MARKER)), SLICE
            )
        )
    is_sentinel = F.col("term") == _MARKER
    doc_counts = term_stats.filter(is_sentinel).select(
        *SLICE, F.col("df").alias("texts")
    )
    scored = join_lookup(
        term_stats.filter(~is_sentinel), doc_counts, SLICE, "texts"
    ).select(
        *SLICE,
        F.col("term").alias("keyword"),
        (F.col("occurrences") * idf(F.col("texts"), F.col("df"), floor)).alias("score"),
    )
    return top_k(
        scored, SLICE, [round_for_ranking("score").desc(), "keyword"], k
    ).select(*_REPORT)


def yake_keywords(
    slices_df: DataFrame, k: int = 10, reward_recurrence: bool = True
) -> DataFrame:
    """Return the top ``k`` keywords per slice by aggregating per-speech YAKE scores. Lower scores are better.

    Scores are combined as ``1 / sum(1 / score)``, which improves with every speech that has the keyword.
    Without ``reward_recurrence`` they are summed instead. A speech in multiple slices is scored only once.
    """
    num_partitions = text_partitions(slices_df)
    by_speech = slices_df.repartition(num_partitions, "speech_id").groupBy("speech_id")
    texts = by_speech.agg(
        F.first("speech_processed").alias("speech_processed"),
        F.collect_list(F.struct(*SLICE)).alias("slices"),
    )
    score = F.col("score")
    num_agg_partitions = max(
        slices_df.sparkSession.sparkContext.defaultParallelism,
        num_partitions // _PORTIONS_PER_SUM,
    )
    keyword_scores = (
        _explode_keywords_by_slice(
            yake.cleaned_text_keywords(
                texts, keep=["slices"], partitions=num_partitions
            ),
            num_agg_partitions,
        )
        .groupBy(*SLICE, "keyword")
        .agg(
            (1 / F.sum(1 / score) if reward_recurrence else F.sum(score)).alias("score")
        )
    )
    return top_k(
        keyword_scores,
        SLICE,
        [round_for_ranking(score, yake.SCORE_DECIMALS), "keyword"],
        k,
    ).select(*_REPORT)


def _explode_keywords_by_slice(
    speech_keywords: DataFrame, partitions: int
) -> DataFrame:
    """Repartition per-speech keywords by year and keyword, then explode them to one row per slice.

    A speech's slices share the same year, so each keyword is shuffled once for all of them before being exploded.
    A speech id can span multiple years only if several speeches share that id.
    """
    years = F.explode(F.array_distinct("slices.year")).alias("year")
    return (
        speech_keywords.select("slices", years, "score", "keyword")
        .withColumn(
            "slices",
            F.filter(
                "slices", lambda slice_key: slice_key.year.eqNullSafe(F.col("year"))
            ),
        )
        .select("year", "slices.level", "slices.entity", "score", "keyword")
        .repartition(partitions, "year", "keyword")
        .select(F.inline(F.arrays_zip(*ENTITY)), "year", "keyword", "score")
    )


def contrast_keywords(
    speeches: DataFrame, levels: Sequence[str] = MEMBER_AND_PARTY, k: int = 10
) -> DataFrame:
    """Extract TF-IDF and YAKE keywords from the same contrasting slices, labelled by ``method``."""
    slices_df = contrasting_slices(speeches, levels)
    tfidf_results = tfidf_keywords(slices_df, k, floor=True).withColumn(
        "method", F.lit("tfidf")
    )
    return tfidf_results.union(
        yake_keywords(slices_df, k, reward_recurrence=False).withColumn(
            "method", F.lit("yake")
        )
    )
