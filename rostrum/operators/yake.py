"""YAKE keyword extraction implemented with window functions over a table of word occurrences.

Follows Campos et al., "YAKE! Keyword extraction from single documents using multiple local features",
Information Sciences 509 (2020). Lower scores are better. All features are computed per speech, so the input is
repartitioned by ``speech_id`` once and no later step shuffles. The partition count scales with the text size,
so that each task can sort its words in memory.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.functions import text
from rostrum.functions.numbers import round_for_ranking
from rostrum.operators.documents import filter_not_null, text_partitions
from rostrum.operators.joins import broadcast_if_small
from rostrum.operators.ranking import top_k

KEYWORDS = 10
THRESHOLD = 0.5
SCORE_DECIMALS = 12

# Columns holding the current word and the next two words of an n-gram.
_NGRAM_COLUMNS = ("term", "second", "third")


def cleaned_text_keywords(
    speeches: DataFrame,
    k: int = KEYWORDS,
    threshold: float = THRESHOLD,
    keep: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Return each speech's top ``k`` n-grams of one to three terms that score below ``threshold``.

    Cleaned text is a single lower-case sentence without stop words, so term scores depend only on frequency and
    context diversity. Returns ``speech_id``, ``rank``, ``keyword``, ``score`` and the passthrough columns in
    ``keep``, which are populated only on each speech's first word while the words are sorted.
    Passing ``partitions`` skips size estimation, and also avoids the shuffle if the input is already
    partitioned by ``speech_id`` into that many partitions.
    """
    position = F.col("position")
    words = (
        filter_not_null(speeches, "speech_processed")
        .repartition(partitions or text_partitions(speeches), "speech_id")
        .select("speech_id", *keep, text.terms("speech_processed").alias("terms"))
        .select("*", F.posexplode_outer("terms").alias("position", "term"))
        .filter(position.isNotNull())
        .select(
            "speech_id",
            "position",
            "term",
            F.get("terms", position - 1).alias("previous"),
            F.get("terms", position + 1).alias("second"),
            F.get("terms", position + 2).alias("third"),
            F.lit(False).alias("stop"),
            *(F.when(position == 0, F.col(name)).alias(name) for name in keep),
        )
    )
    score = _word_score(
        casing=F.lit(0.0), lateness=F.lit(math.log(math.log(3))), spread=F.lit(1.0)
    )
    return _top_ngrams(
        _with_frequencies(words).withColumn("word_score", score), k, threshold, keep
    )


def raw_text_keywords(
    speeches: DataFrame,
    stop_terms: DataFrame,
    k: int = KEYWORDS,
    threshold: float = math.inf,
) -> DataFrame:
    """Return each raw speech's top ``k`` n-grams of one to three words, using all YAKE features.

    Words score better if they are capitalised, appear early or occur in many sentences. An n-gram cannot span
    punctuation or a number, or start or end with a stop word. ``stop_terms`` must be deduplicated.
    """
    term_window = Window.partitionBy("speech_id", "term")
    term_stats = {
        "upper_case": F.greatest(
            *(F.count_if(flag).over(term_window) for flag in ("acronym", "capitalised"))
        ),
        "held_by": F.sort_array(F.collect_set("sentence_no").over(term_window)),
    }
    words = _with_frequencies(_tokenize_raw_text(speeches, stop_terms)).withColumns(
        term_stats
    )
    sentence_ids = F.col("held_by")
    sentence_freq = F.size("held_by")
    median = (
        sentence_ids[F.shiftright(sentence_freq - 1, 1)]
        + sentence_ids[F.shiftright(sentence_freq, 1)]
    ) / 2
    score = _word_score(
        casing=F.col("upper_case") / (1 + F.ln("uses_1")),
        lateness=F.ln(F.ln(3 + median)),
        spread=sentence_freq / F.col("sentences"),
    )
    return _top_ngrams(words.withColumn("word_score", score), k, threshold)


def _tokenize_raw_text(speeches: DataFrame, stop_terms: DataFrame) -> DataFrame:
    """Return one row per word of the raw text, with its neighbours up to the nearest punctuation or number."""
    tokens = text.tokens("sentence", marks=r"\p{P}\p{S}", spaces=r"\s\p{Z}")
    position = F.col("position")
    token = F.col("token")
    next_term = F.get("terms", position + 1)
    token_features = {
        "term": F.get("terms", position),
        "previous": F.get("terms", position - 1),
        "second": next_term,
        "third": F.when(next_term.isNotNull(), F.get("terms", position + 2)),
        "acronym": token.rlike(r"^\p{Lu}[^\p{Ll}\p{Lu}]*\p{Lu}\P{Ll}*$"),
        "capitalised": token.rlike(r"^\p{Lu}") & (position > F.col("first_word")),
    }
    return (
        filter_not_null(speeches, "speech")
        .repartition(text_partitions(speeches, "speech"), "speech_id")
        .select("speech_id", text.sentences("speech").alias("pieces"))
        .withColumn("sentences", F.size("pieces"))
        .select(
            "speech_id",
            "sentences",
            F.posexplode_outer("pieces").alias("sentence_no", "sentence"),
        )
        .select("speech_id", "sentences", "sentence_no", tokens.alias("tokens"))
        .withColumn(
            "terms",
            F.transform("tokens", lambda x: F.when(x.rlike(r"\p{L}"), F.lower(x))),
        )
        .withColumn(
            "first_word", F.array_position(F.transform("terms", F.isnotnull), True) - 1
        )
        .select("*", F.posexplode_outer("tokens").alias("position", "token"))
        .withColumns(token_features)
        .drop("tokens", "terms")
        .filter(F.col("term").isNotNull())
        .withColumn(
            "position",
            F.shiftleft(F.col("sentence_no").cast("long"), 32) + F.col("position"),
        )
        .join(
            broadcast_if_small(stop_terms.select("term", F.lit(True).alias("stop"))),
            "term",
            "left",
        )
        .withColumn("stop", F.col("stop").isNotNull())
    )


def _with_frequencies(words: DataFrame) -> DataFrame:
    """Add each word's ``frequency`` and ``relatedness``, plus statistics for the n-grams that start at it.

    ``uses_<length>`` is the n-gram's count in the speech, and ``first_<length>`` is its first position.
    Windows are applied from the finest grouping to the coarsest so that they share a single sort. Each depends
    on the previous one, which prevents Spark from reordering them.
    """
    term_window = Window.partitionBy("speech_id", "term")
    speech_window = Window.partitionBy("speech_id")

    def build_ngram_stats(n: int, position_col: str) -> dict[str, Column]:
        ngram_window = Window.partitionBy("speech_id", *_NGRAM_COLUMNS[:n])
        return {
            f"uses_{n}": F.count("*").over(ngram_window),
            f"first_{n}": F.min(position_col).over(ngram_window),
        }

    def compute_diversity(neighbour: str) -> Column:
        ratio = F.try_divide(
            F.size(F.collect_set(neighbour).over(term_window)),
            F.count(neighbour).over(term_window),
        )
        return F.coalesce(ratio, F.lit(0.0))

    tf = F.col("uses_1")
    non_stop_tf = F.when(_is_first_occurrence(1) & ~F.col("stop"), tf)
    features = {
        "frequency": tf
        / (
            F.avg(non_stop_tf).over(speech_window)
            + F.stddev_pop(non_stop_tf).over(speech_window)
        ),
        "relatedness": 1 + F.col("variety") * tf / F.max(tf).over(speech_window),
    }
    return (
        words.withColumns(build_ngram_stats(3, "position"))
        .withColumns(build_ngram_stats(2, "first_3"))
        .withColumns(
            build_ngram_stats(1, "first_2")
            | {"variety": compute_diversity("previous") + compute_diversity("second")}
        )
        .withColumns(features)
    )


def _is_first_occurrence(n: int) -> Column:
    """Check whether this row is the n-gram's first occurrence. Filtering on this avoids a ``distinct``."""
    return F.col("position") == F.col(f"first_{n}")


def _word_score(casing: Column, lateness: Column, spread: Column) -> Column:
    """Return the YAKE score of a single word, or null for a stop word."""
    relatedness = F.col("relatedness")
    return F.when(
        ~F.col("stop"),
        relatedness * lateness / (casing + (F.col("frequency") + spread) / relatedness),
    )


def _top_ngrams(
    words: DataFrame, k: int, threshold: float, keep: Sequence[str] = ()
) -> DataFrame:
    """Score each distinct n-gram once and return the top ``k`` per speech.

    A stop word is allowed only in the middle of an n-gram and does not contribute to its score.
    """
    position_window = Window.partitionBy("speech_id").orderBy("position")
    first = F.col("word_score")
    second = F.col("second_score")
    third = F.col("third_score")

    def score_ngram(n: int, score_product: Column, score_sum: Column) -> Column:
        score = F.when(
            _is_first_occurrence(n),
            score_product / (F.col(f"uses_{n}") * (1 + score_sum)),
        )
        return F.struct(
            F.concat_ws(" ", *_NGRAM_COLUMNS[:n]).alias("keyword"), score.alias("score")
        )

    ngrams = F.array(
        score_ngram(1, first, first),
        score_ngram(2, first * second, first + second),
        score_ngram(
            3,
            first * F.nvl(second, F.lit(1.0)) * third,
            first + F.nvl(second, F.lit(0.0)) + third,
        ),
    )
    next_word_scores = {
        f"{name}_score": F.when(
            F.col(name).isNotNull(), F.lead(first, offset).over(position_window)
        )
        for offset, name in enumerate(_NGRAM_COLUMNS[1:], start=1)
    }
    passthrough_cols = {name: F.first(name).over(position_window) for name in keep}
    scored = words.withColumns(next_word_scores | passthrough_cols).select(
        "speech_id", *keep, F.inline(ngrams)
    )
    candidates = scored.filter(F.col("score") < threshold)
    top_keywords = top_k(
        candidates,
        ["speech_id"],
        [round_for_ranking("score", SCORE_DECIMALS), "keyword"],
        k,
    )
    return top_keywords.select("speech_id", "rank", "keyword", "score", *keep)
