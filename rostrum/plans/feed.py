"""Incremental jobs over the speech feed. Rerunning with the same ``work_dir`` processes only new records."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.analyses import party
from rostrum.analyses.similarity import member_profiles
from rostrum.analyses.topics import CorpusTopics
from rostrum.models.classifier import PartyClassifier
from rostrum.models.topic_model import ONLINE_TOPICS, TopicModel
from rostrum.operators.reports import create_small_dataframe
from rostrum.plans import sql_parts as sql
from rostrum.sources.model_store import load_or_fit
from rostrum.sources.tables import read_corpus, read_table
from rostrum.streaming import scoring, topic_learning, tracking
from rostrum.streaming.feed import read_feed
from rostrum.workspace import new_folder_path

_STANDING = f"{sql.LATEST_VERSIONS_CTE}, {sql.texts('latest WHERE NOT withdrawn')}"

_DELIVERED = f"""delivered AS (
    SELECT DISTINCT delivery_id, revised_at, speech_id, member_name, {sql.TERMS} AS terms
    FROM speech_feed WHERE NOT withdrawn AND speech_processed IS NOT NULL),
delivered_terms AS (SELECT * EXCLUDE (terms), unnest(terms) AS term FROM delivered)"""


def _read_speech_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, f"{data_dir}/speech_feed.parquet")


def _load_or_fit_topic_model(
    spark: SparkSession, data_dir: str, folder: str
) -> TopicModel | None:
    def fit() -> TopicModel | None:
        return CorpusTopics.fit(
            read_corpus(spark, data_dir), settings=ONLINE_TOPICS
        ).model

    return load_or_fit(spark, f"{folder}/model", TopicModel.load, fit)


def stream_latest_speeches(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table with the latest version of each speech."""
    return tracking.track_latest_speeches(
        _read_speech_feed(spark, data_dir),
        work_dir or new_folder_path(spark, "latest-speeches"),
    )


STREAM_LATEST_SPEECHES_SQL = f"""
WITH {sql.LATEST_VERSIONS_CTE}
SELECT speech_id, delivery_id, withdrawn, member_name, political_party, {sql.YEAR} AS year, speech_processed,
       versions
FROM latest
JOIN (SELECT speech_id, count(DISTINCT delivery_id) AS versions FROM speech_feed GROUP BY ALL) USING (speech_id)
"""


def stream_word_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain word counts per party as speeches are inserted, updated and withdrawn."""
    return tracking.track_party_word_counts(
        _read_speech_feed(spark, data_dir),
        work_dir or new_folder_path(spark, "word-counts"),
    )


STREAM_WORD_COUNTS_SQL = f"""
WITH {_STANDING}
SELECT political_party, term, count(*) AS uses, count(DISTINCT speech_id) AS speeches
FROM (SELECT political_party, speech_id, unnest(terms) AS term FROM texts)
WHERE political_party IS NOT NULL GROUP BY ALL
"""


def stream_top_phrases(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the ten most frequent phrases per year."""
    return tracking.track_top_phrases_by_year(
        _read_speech_feed(spark, data_dir),
        work_dir or new_folder_path(spark, "top-phrases"),
    )


STREAM_TOP_PHRASES_SQL = f"""
WITH {_STANDING}
SELECT year, {sql.rank_column("year", "count(*) DESC, phrase")}, phrase, count(*) AS uses,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM (SELECT year, {sql.TRIGRAM} AS phrase FROM texts WHERE year IS NOT NULL)
GROUP BY year, phrase QUALIFY rank <= 10
"""


def stream_lexicon_daily(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count daily lexicon matches per topic in incoming speech versions."""
    lexicon = read_table(spark, data_dir, "topic_lexicon")
    return tracking.track_daily_lexicon_usage(
        _read_speech_feed(spark, data_dir),
        lexicon,
        work_dir or new_folder_path(spark, "lexicon-daily"),
    )


STREAM_LEXICON_DAILY_SQL = f"""
WITH {_DELIVERED}, {sql.LEXICON_CTE}
SELECT CAST(revised_at AS DATE) AS revised_day, topic_id, count(*) AS uses,
       count(DISTINCT delivery_id) AS deliveries
FROM delivered_terms JOIN lexicon USING (term) GROUP BY ALL
"""


def stream_speaker_drift(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score each incoming speech by cosine similarity to its speaker's past speeches."""
    profiles = member_profiles(read_corpus(spark, data_dir))
    return scoring.score_speaker_similarity(
        _read_speech_feed(spark, data_dir),
        profiles,
        work_dir or new_folder_path(spark, "speaker-drift"),
    )


STREAM_SPEAKER_DRIFT_SQL = f"""
WITH {sql.MEMBER_WEIGHTS_CTE}, {_DELIVERED},
fresh AS (
    SELECT delivery_id, member_name, term, sum(idf) AS fresh_weight
    FROM delivered_terms JOIN vocabulary USING (term) GROUP BY ALL),
norms AS (SELECT id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY id),
cosines AS (
    SELECT delivery_id,
           coalesce(sum(fresh_weight * weight), 0) / nullif(norm * sqrt(sum(fresh_weight ** 2)), 0) AS cosine
    FROM fresh JOIN profiles USING (member_name) JOIN norms USING (id) LEFT JOIN weights USING (id, term)
    GROUP BY delivery_id, norm)
SELECT delivery_id, speech_id, member_name, cosine
FROM delivered LEFT JOIN cosines USING (delivery_id) WHERE member_name IS NOT NULL
"""


def refresh_vocabulary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the stored vocabulary and IDF from the feed, and report which terms were added or removed."""
    speeches = read_corpus(spark, data_dir)
    feed = read_table(spark, data_dir, "speech_feed")
    return tracking.refresh_vocabulary(
        speeches, feed, work_dir or new_folder_path(spark, "vocabulary")
    )


REFRESH_VOCABULARY_SQL = f"""
WITH {sql.LATEST_VERSIONS_CTE},
corpora AS (
    SELECT 'old' AS corpus, speech_id, sitting_date, speech_processed FROM speeches
    UNION ALL
    SELECT 'new', speech_id, sitting_date, speech_processed FROM speeches ANTI JOIN latest USING (speech_id)
    UNION ALL
    SELECT 'new', speech_id, sitting_date, speech_processed FROM latest WHERE NOT withdrawn),
{sql.texts("corpora WHERE speech_processed IS NOT NULL")},
{sql.weights("texts", "corpus, speech_id", scope="corpus")}
SELECT term, max(term_id) FILTER (scope = 'old') AS old_term_id, max(term_id) FILTER (scope = 'new') AS new_term_id,
       max(idf) FILTER (scope = 'old') AS old_idf, max(idf) FILTER (scope = 'new') AS new_idf
FROM vocabulary GROUP BY term
"""


def stream_party_predictions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Predict the party of each incoming speech with a classifier trained on the stored speeches."""
    folder = work_dir or new_folder_path(spark, "party-predictions")
    classifier = load_or_fit(
        spark,
        f"{folder}/model",
        PartyClassifier.load,
        lambda: party.train(read_corpus(spark, data_dir)),
    )
    if classifier is None:
        return create_small_dataframe(spark, [], scoring.PREDICTIONS_SCHEMA)
    return scoring.predict_parties(
        _read_speech_feed(spark, data_dir), classifier, folder
    )


def stream_topic_mixtures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Infer the topic mixture of each incoming speech with a model trained on the stored speeches."""
    folder = work_dir or new_folder_path(spark, "topic-mixtures")
    model = _load_or_fit_topic_model(spark, data_dir, folder)
    if model is None:
        return create_small_dataframe(spark, [], scoring.MIXTURES_SCHEMA)
    return scoring.infer_topic_mixtures(
        _read_speech_feed(spark, data_dir), model, folder
    )


def stream_topic_updates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally train the topic model on incoming speeches, and return its current topics."""
    folder = work_dir or new_folder_path(spark, "topic-updates")
    model = _load_or_fit_topic_model(spark, data_dir, folder)
    if model is None:
        return create_small_dataframe(spark, [], topic_learning.REPORT_SCHEMA)
    return topic_learning.learn_topics(
        _read_speech_feed(spark, data_dir), model, folder
    )
