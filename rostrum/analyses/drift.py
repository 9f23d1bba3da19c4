"""Language drift for members and parties. Lower cosine similarity indicates greater drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostrum.functions import dates
from rostrum.functions.numbers import round_for_ranking
from rostrum.functions.vectors import cosine
from rostrum.operators.cosine_search import least_similar_first, compare_with_previous
from rostrum.operators.counting import term_occurrences
from rostrum.operators.documents import (
    ENTITY,
    MEMBER_AND_PARTY,
    explode_levels,
    filter_dated,
    filter_not_null,
    with_terms,
)
from rostrum.operators.joins import broadcast_if_small, join_in_blocks, join_lookup
from rostrum.operators.profiles import Profiles
from rostrum.operators.ranking import top_k
from rostrum.operators.vocabulary import DEFAULT_LIMITS, VocabularyLimits
from rostrum.workspace import materialize


def _with_period(speeches: DataFrame, cut: int) -> DataFrame:
    attributed = with_terms(filter_dated(filter_not_null(speeches, "member_name")))
    return attributed.withColumn("period", dates.period(F.col("year"), cut))


def language_drift(
    speeches: DataFrame,
    levels: Sequence[str] = MEMBER_AND_PARTY,
    cut: int = dates.CUT_YEAR,
    k: int = 50,
    by_rank: bool = False,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the top ``k`` entities per level by drift between the years before ``cut`` and from ``cut`` onward.

    With ``by_rank``, a separate vocabulary is fitted per period and weights are aligned by vocabulary rank.
    This compares how concentrated the language is, rather than which words it uses.
    """
    scope, keys = (
        (["level", "period"], ["entity"])
        if by_rank
        else (["level"], ["entity", "period"])
    )
    vectors = Profiles.fit(
        explode_levels(_with_period(speeches, cut), levels), keys, limits, scope
    ).vectors()
    ranked = top_k(
        compare_with_previous(vectors, ENTITY, "period"),
        ["level"],
        [least_similar_first(), "entity"],
        k,
    )
    return ranked.select("level", "rank", "entity", "cosine")


def drift_terms(
    speeches: DataFrame,
    key: str = "political_party",
    cut: int = dates.CUT_YEAR,
    k: int = 10,
) -> DataFrame:
    """Return each group's top ``k`` terms per direction (``up``, ``down``) by change in share across the ``cut`` year."""
    counts = materialize(
        term_occurrences(
            _with_period(filter_not_null(speeches, key), cut), [key, "period"]
        )
        .groupBy(key, "term")
        .agg(
            *(
                F.count_if(F.col("period") == period).alias(period)
                for period in ("before", "after")
            )
        )
    )
    totals = (
        counts.groupBy(key)
        .agg(
            F.sum("before").alias("all_before"),
            F.sum("after").alias("all_after"),
            F.count("*").alias("terms"),
        )
        .filter("all_before > 0 AND all_after > 0")
    )
    shares = join_lookup(counts, totals, [key], "terms").withColumns(
        {
            f"share_{period}": F.col(period) / F.col(f"all_{period}")
            for period in ("before", "after")
        }
    )
    share_delta = round_for_ranking(F.col("share_after") - F.col("share_before"), 12)
    changed_terms = shares.filter(share_delta != 0).withColumn(
        "direction", F.when(share_delta > 0, "up").otherwise("down")
    )
    ranked = top_k(
        changed_terms, [key, "direction"], [F.abs(share_delta).desc(), "term"], k
    )
    return ranked.select(
        key, "direction", "rank", "term", "share_before", "share_after"
    )


def yearly_drift(
    speeches: DataFrame,
    key: str = "member_name",
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the ``cosine`` similarity between each group's yearly profile and that of its previous active year."""
    vectors = Profiles.fit(
        with_terms(filter_dated(filter_not_null(speeches, key))), [key, "year"], limits
    ).vectors()
    return compare_with_previous(vectors, [key], "year").withColumnRenamed(
        "previous", "previous_year"
    )


def cut_scan(
    speeches: DataFrame,
    key: str = "political_party",
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute each group's before/after ``cosine`` for every candidate ``cut_year``, flagging the lowest as ``sharpest``."""
    profiles = Profiles.fit(
        with_terms(filter_dated(filter_not_null(speeches, key))), [key, "year"], limits
    )
    cut_years = materialize(
        profiles.sizes()
        .select(
            key,
            F.lead("year")
            .over(Window.partitionBy(key).orderBy("year"))
            .alias("cut_year"),
        )
        .filter(F.col("cut_year").isNotNull())
    )

    def sum_weights_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("weight")).otherwise(0.0))

    before, after = F.col("before"), F.col("after")
    similarities = (
        profiles.weights()
        .repartition(key, "term_id")
        .join(broadcast_if_small(cut_years), key)
        .groupBy(key, "term_id", "cut_year")
        .agg(
            sum_weights_if(F.expr("year < cut_year")).alias("before"),
            sum_weights_if(F.expr("year >= cut_year")).alias("after"),
        )
        .groupBy(key, "cut_year")
        .agg(
            F.try_divide(
                F.sum(before * after),
                F.sqrt(F.sum(before * before) * F.sum(after * after)),
            ).alias("cosine")
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(least_similar_first(), "cut_year")
    )
    is_max_drift = (rank == 1) & F.col("cosine").isNotNull()
    return cut_years.join(similarities, [key, "cut_year"], "left").withColumn(
        "sharpest", is_max_drift
    )


def party_switch_drift(
    speeches: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute pairwise ``cosine`` similarity between the per-party profiles of each member who switched parties."""
    keys = ["member_name", "political_party"]
    profiles = materialize(
        Profiles.fit(
            with_terms(filter_not_null(speeches, *keys)), keys, limits
        ).vectors()
    )
    left, right = (
        profiles.toDF(
            "member_name", f"party_{side}", f"speeches_{side}", f"vector_{side}"
        )
        for side in "ab"
    )
    pairs = join_in_blocks(left, right, ["member_name"]).filter("party_a < party_b")
    similarity = cosine("vector_a", "vector_b").alias("cosine")
    return pairs.select(
        "member_name", "party_a", "party_b", "speeches_a", "speeches_b", similarity
    )
