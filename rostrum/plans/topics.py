"""Topic modelling jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.analyses import topics
from rostrum.analyses.topics import CorpusTopics
from rostrum.models.topic_model import ONLINE_TOPICS
from rostrum.operators.documents import with_year
from rostrum.operators.vocabulary import VocabularyLimits
from rostrum.sources.tables import read_corpus, read_table, ensure_min_partitions
from rostrum.workspace import new_folder_path, write_table

SAMPLE_LIMITS = VocabularyLimits(size=10_000)


def _fit_corpus_topics(speeches: DataFrame, work_dir: str | None) -> CorpusTopics:
    return CorpusTopics.fit(speeches, model_folder=work_dir and f"{work_dir}/model")


def corpus_topics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit ten topics to the full corpus and return their top terms with goodness-of-fit metrics.

    If ``work_dir`` is set, the model is saved there for later runs of this job and of :func:`topic_word_usage`.
    """
    return _fit_corpus_topics(read_corpus(spark, data_dir), work_dir).top_terms()


def topics_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model per year using the corpus-wide vocabulary."""
    return topics.topics_by_year(read_corpus(spark, data_dir))


def topics_overall_and_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights once and reuse them to fit ten corpus-wide topics and ten topics per year."""
    return topics.topics_overall_and_yearly(read_corpus(spark, data_dir))


def topic_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each year's topics to the previous year's to identify persistent and new topics."""
    return topics.topic_lineage(read_corpus(spark, data_dir))


def topic_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose the number of topics by log-likelihood and perplexity on held-out speeches."""
    return topics.select_topic_count(read_corpus(spark, data_dir))


def sample_topic_mixtures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit ten topics to the unkeyed sample and return a surrogate id and topic mixture for each speech.

    The topics and goodness-of-fit bounds are written to the ``topics`` table.
    """
    sample = with_year(
        ensure_min_partitions(read_table(spark, data_dir, "speech_sample"))
    ).withColumns(
        {
            "doc_id": F.monotonically_increasing_id(),
            "text_md5": F.md5("speech_processed"),
        }
    )
    model = CorpusTopics.fit(
        sample, keep=["doc_id", "year", "text_md5"], limits=SAMPLE_LIMITS
    )
    write_table(
        model.top_terms().coalesce(1), new_folder_path(spark, "topics", work_dir)
    )
    return model.with_words(model.mixtures())


def topic_word_usage(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit the corpus topic model, then count occurrences of each topic's top ten terms per member and party.

    The topics, term weights and goodness-of-fit bounds are written to the ``topics`` table. A model saved in
    ``work_dir`` by :func:`corpus_topics` is reused without refitting.
    """
    speeches = read_corpus(spark, data_dir)
    model = _fit_corpus_topics(speeches, work_dir)
    write_table(
        model.top_terms().coalesce(1), new_folder_path(spark, "topics", work_dir)
    )
    return model.word_usage(speeches).select(
        "level", "entity", "topic", "topic_words", "uses"
    )


def topic_shares(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the mean topic shares per party and year.

    The per-speech topic mixtures are written to the ``mixtures`` table.
    """
    group_cols = ["political_party", "year"]
    model = CorpusTopics.fit(
        with_year(read_corpus(spark, data_dir)),
        ["speech_id", *group_cols],
        ONLINE_TOPICS,
    )
    mixtures = write_table(
        model.mixtures(), new_folder_path(spark, "mixtures", work_dir)
    )
    return model.with_words(topics.mean_shares(mixtures, group_cols))
