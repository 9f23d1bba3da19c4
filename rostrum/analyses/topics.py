"""Topic modelling for the whole corpus and per year, with topic metrics for speeches and speakers."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.analyses import lexicon
from rostrum.analyses.corpus import train_test_split
from rostrum.analyses.terms import text_documents
from rostrum.functions.vectors import ml_indices
from rostrum.models.concurrent import fit_each
from rostrum.models.topic_model import (
    DEFAULT_TOPICS,
    ONLINE_TOPICS,
    TopicModel,
    TopicSettings,
    WeightedCorpus,
    corpus_totals,
    weighted_rows,
)
from rostrum.models.vectorizer import Vectorizer
from rostrum.operators.documents import (
    ENTITY,
    MEMBER_AND_PARTY,
    filter_not_null,
    with_year,
)
from rostrum.operators.reports import create_small_dataframe
from rostrum.operators.vocabulary import DEFAULT_LIMITS, VocabularyLimits
from rostrum.sources.model_store import load_or_fit
from rostrum.workspace import materialize_as_table

_TOP_TERMS = "topic int, rank int, term string, weight double"
_BOUNDS = "log_likelihood double, log_perplexity double"


@dataclass(frozen=True)
class CorpusTopics:
    """A topic model fitted on all speeches, with the reports derived from it.

    If the corpus has no positive weights, ``model`` is None: topics have no terms and every topic share is zero.
    """

    corpus: WeightedCorpus
    model: TopicModel | None
    settings: TopicSettings

    @classmethod
    def fit(
        cls,
        speeches: DataFrame,
        keep: Sequence[str] = (),
        settings: TopicSettings = DEFAULT_TOPICS,
        limits: VocabularyLimits = DEFAULT_LIMITS,
        tfidf: bool = True,
        model_folder: str | None = None,
    ) -> "CorpusTopics":
        """Fit a model on TF-IDF weights or raw term counts. The ``keep`` columns are passed through to the mixtures.

        If ``model_folder`` is given, load the model from it, or fit one and save it there if none exists.
        """
        documents = text_documents(speeches)

        @cache
        def build_corpus(vectorizer: Vectorizer) -> WeightedCorpus:
            return WeightedCorpus.of(documents, vectorizer, keep)

        def fit_model() -> TopicModel | None:
            vectorizer = Vectorizer.fit(documents, limits)
            corpus = build_corpus(vectorizer if tfidf else vectorizer.unweighted())
            return TopicModel.fit(corpus, settings) if corpus.entries else None

        model = (
            load_or_fit(speeches.sparkSession, model_folder, TopicModel.load, fit_model)
            if model_folder
            else fit_model()
        )
        return cls(
            build_corpus(model.vectorizer if model else Vectorizer((), ())),
            model,
            settings,
        )

    @cached_property
    def bounds(self) -> tuple[float, float] | None:
        """The corpus's log-likelihood (a lower bound) and log-perplexity (an upper bound)."""
        return self.model and self.model.bounds(self.corpus)

    def top_terms(self) -> DataFrame:
        """Return each topic's top terms with their probabilities, plus the model's fit metrics."""
        rows = (
            [(*row, *self.bounds) for row in self.model.top_terms(self.settings.words)]
            if self.model
            else []
        )
        return create_small_dataframe(
            self.corpus.rows.sparkSession, rows, f"{_TOP_TERMS}, {_BOUNDS}"
        )

    def mixtures(self) -> DataFrame:
        """Return one row per speech and ``topic``, with the topic's ``share`` of the speech."""
        metadata_df = self.corpus.rows.drop("weights", "place")
        if self.model is None:
            return metadata_df.select(
                "*",
                F.posexplode(F.lit([0.0] * self.settings.topics)).alias(
                    "topic", "share"
                ),
            )
        return self.model.mixtures(self.corpus.rows, metadata_df.columns)

    def with_words(self, df: DataFrame) -> DataFrame:
        """Add a ``topic_words`` column with the space-separated top terms of each row's ``topic``."""
        topic_words = (
            self.model.topic_words(self.settings.words) if self.model else F.lit("")
        )
        return df.withColumn("topic_words", topic_words)

    def word_usage(
        self, speeches: DataFrame, levels: Sequence[str] = MEMBER_AND_PARTY
    ) -> DataFrame:
        """Count how often each entity uses each topic's top terms, listing its most used topics first."""
        topic_terms = self.top_terms().select(F.col("topic").alias("topic_id"), "term")
        usage_df = lexicon.usage(speeches, topic_terms, levels).withColumnRenamed(
            "topic_id", "topic"
        )
        return self.with_words(usage_df).orderBy(*ENTITY, F.desc("uses"), "topic")


def _build_overall_and_yearly_corpora(
    speeches: DataFrame, limits: VocabularyLimits
) -> tuple[WeightedCorpus, dict[int, WeightedCorpus]]:
    """Vectorize the speeches once and return the overall corpus plus one for each year with non-zero weights.

    The weights table is partitioned by year, so each yearly fit reads only its own partition.
    """
    documents = with_year(text_documents(speeches))
    vectorizer = Vectorizer.fit(documents, limits)
    weights_df = materialize_as_table(
        weighted_rows(documents, vectorizer, ["year"]).hint("rebalance", "year"),
        "weights",
        ["year"],
    )
    totals_by_year = {
        year: totals
        for year, *totals in weights_df.groupBy("year").agg(*corpus_totals()).collect()
    }
    term_indices = filter_not_null(weights_df, "year").select(
        "year", F.explode(ml_indices("weights")).alias("position")
    )
    yearly_corpora = {
        year: WeightedCorpus(
            vectorizer, weights_df.filter(F.col("year") == year), *totals_by_year[year]
        ).narrowed(sorted(used_indices))
        for year, used_indices in sorted(
            term_indices.groupBy("year").agg(F.collect_set("position")).collect()
        )
    }
    return (
        WeightedCorpus(
            vectorizer,
            weights_df,
            *map(sum, zip((0, 0, 0.0), *totals_by_year.values(), strict=True)),
        ),
        yearly_corpora,
    )


def _fit_scopes(
    spark: SparkSession,
    corpora: Mapping[int | str, WeightedCorpus],
    settings: TopicSettings,
    compute_metrics: Callable[[TopicModel, WeightedCorpus], tuple],
) -> list[tuple]:
    """Fit the corpora concurrently, allocating cores by size. Return one row per scope and top term, with metrics."""
    total_entries = sum(corpus.entries for corpus in corpora.values())

    def fit_scope(scope: int | str) -> list[tuple]:
        model = TopicModel.fit(
            corpora[scope], settings, corpora[scope].entries / total_entries
        )
        metrics = compute_metrics(model, corpora[scope])
        return [(scope, *row, *metrics) for row in model.top_terms(settings.words)]

    non_empty_scopes = [scope for scope, corpus in corpora.items() if corpus.entries]
    return [
        row for rows in fit_each(spark, fit_scope, non_empty_scopes) for row in rows
    ]


def topics_by_year(
    speeches: DataFrame,
    settings: TopicSettings = DEFAULT_TOPICS,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each year's topics and fit metrics. Topic ids are not comparable across years."""
    spark, (_, yearly_corpora) = (
        speeches.sparkSession,
        _build_overall_and_yearly_corpora(speeches, limits),
    )
    rows = _fit_scopes(
        spark,
        yearly_corpora,
        settings,
        lambda model, corpus: (corpus.documents, *model.bounds(corpus)),
    )
    return create_small_dataframe(
        spark, rows, f"year int, {_TOP_TERMS}, documents bigint, {_BOUNDS}"
    )


def topics_overall_and_yearly(
    speeches: DataFrame,
    settings: TopicSettings = DEFAULT_TOPICS,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return the topics and fit metrics for each ``scope`` (``all`` and each year), using shared term weights."""

    def compute_metrics(model: TopicModel, corpus: WeightedCorpus) -> tuple:
        return corpus.documents, corpus.weight, *model.bounds(corpus)

    spark, (overall_corpus, yearly_corpora) = (
        speeches.sparkSession,
        _build_overall_and_yearly_corpora(speeches, limits),
    )
    corpora = {"all": overall_corpus} | {
        f"{year:04d}": corpus for year, corpus in yearly_corpora.items()
    }
    schema = (
        f"scope string, {_TOP_TERMS}, documents bigint, total_weight double, {_BOUNDS}"
    )
    return create_small_dataframe(
        spark, _fit_scopes(spark, corpora, settings, compute_metrics), schema
    )


def topic_lineage(
    speeches: DataFrame,
    settings: TopicSettings = ONLINE_TOPICS,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Fit each year's topics and link them with :func:`link_topics`."""
    spark, (_, yearly_corpora) = (
        speeches.sparkSession,
        _build_overall_and_yearly_corpora(speeches, limits),
    )
    rows = _fit_scopes(spark, yearly_corpora, settings, lambda *_: ())
    return link_topics(create_small_dataframe(spark, rows, f"year int, {_TOP_TERMS}"))


def link_topics(yearly_terms: DataFrame) -> DataFrame:
    """Link each topic to its ``previous_topic``: the previous year's topic with the most terms in common."""
    topics = yearly_terms.groupBy("year", "topic").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("rank", "term")))["term"], " "
        ).alias("topic_words")
    )
    previous_terms = yearly_terms.select(
        (F.col("year") + 1).alias("year"),
        F.col("topic").alias("previous_topic"),
        "term",
    )
    links = (
        yearly_terms.join(previous_terms, ["year", "term"])
        .groupBy("year", "topic", "previous_topic")
        .agg(F.count("*").cast("int").alias("shared"))
        .groupBy("year", "topic")
        .agg(
            F.min_by(
                "previous_topic", F.struct(-F.col("shared"), "previous_topic")
            ).alias("previous_topic"),
            F.max("shared").alias("shared_words"),
        )
    )
    return topics.join(links, ["year", "topic"], "left").fillna(0, ["shared_words"])


def mean_shares(mixtures: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return each group's mean ``share`` of each topic, over its ``documents`` with non-zero weights.

    The Dirichlet prior gives such a document a positive share of every topic.
    """
    valid_df = mixtures.dropna(subset=list(group_keys)).filter(F.col("share") > 0)
    return valid_df.groupBy(*group_keys, "topic").agg(
        F.count("*").alias("documents"), F.avg("share").alias("share")
    )


def select_topic_count(
    speeches: DataFrame,
    candidates: Sequence[int] = (5, 10, 20),
    settings: TopicSettings = ONLINE_TOPICS,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Fit each candidate topic count on the training split; ``chosen`` marks the lowest held-out perplexity."""
    spark = speeches.sparkSession
    documents = train_test_split(text_documents(speeches))
    is_training = F.col("split") == "train"
    vectorizer = Vectorizer.fit(documents.filter(is_training), limits)
    training, held_out = (
        WeightedCorpus.of(documents.filter(predicate), vectorizer)
        for predicate in (is_training, ~is_training)
    )

    def fit_and_evaluate(num_topics: int) -> tuple[float, float]:
        return TopicModel.fit(
            training, replace(settings, topics=num_topics)
        ).held_out_bounds(held_out)

    topic_counts = sorted(candidates) if training.entries and held_out.entries else []
    bounds = dict(
        zip(topic_counts, fit_each(spark, fit_and_evaluate, topic_counts), strict=True)
    )
    best_count = min(
        topic_counts, key=lambda num_topics: bounds[num_topics][1], default=None
    )
    rows = [
        (num_topics, held_out.weight, *bounds[num_topics], num_topics == best_count)
        for num_topics in topic_counts
    ]
    return create_small_dataframe(
        spark, rows, f"topics int, held_out_weight double, {_BOUNDS}, chosen boolean"
    )
