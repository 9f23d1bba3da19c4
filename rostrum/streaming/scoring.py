"""Streaming inference: score each delivery once using models and profiles fitted on the stored speeches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostrum.models.classifier import PartyClassifier
from rostrum.models.topic_model import DEFAULT_TOPICS, TopicModel
from rostrum.operators.counting import term_frequencies
from rostrum.operators.documents import filter_not_null, with_terms
from rostrum.operators.joins import broadcast_if_small, join_lookup
from rostrum.operators.profiles import Profiles
from rostrum.sources.stored_table import StoredTable
from rostrum.streaming.feed import (
    append_to_table,
    deduplicate_text_deliveries,
    for_each_batch,
)
from rostrum.workspace import materialize

PREDICTIONS_SCHEMA = "delivery_id bigint, speech_id bigint, political_party string, predicted_party string, probability double"
MIXTURES_SCHEMA = (
    "delivery_id bigint, topic int, speech_id bigint, share double, topic_words string"
)
_SIMILARITY_SCHEMA = (
    "delivery_id bigint, speech_id bigint, member_name string, cosine double"
)


def predict_parties(
    feed: DataFrame, classifier: PartyClassifier, folder: str
) -> DataFrame:
    """Return the ``predicted_party`` and the actual party for each delivery with text."""
    predictions = classifier.predict(
        deduplicate_text_deliveries(feed, "speech_id", "political_party")
    )
    return append_to_table(predictions.drop("speech_processed"), folder, "predictions")


def infer_topic_mixtures(
    feed: DataFrame,
    model: TopicModel,
    folder: str,
    num_words: int = DEFAULT_TOPICS.words,
) -> DataFrame:
    """Infer each topic's ``share`` of every delivered text that has nonzero term weights under the model."""
    weighted = model.weigh(with_terms(deduplicate_text_deliveries(feed, "speech_id")))
    shares = model.mixtures(weighted, ["delivery_id", "speech_id"]).filter(
        F.col("share") > 0
    )
    topic_words = model.topic_words(num_words).alias("topic_words")
    return append_to_table(
        shares.select("delivery_id", "topic", "speech_id", "share", topic_words),
        folder,
        "mixtures",
    )


def score_speaker_similarity(
    feed: DataFrame, member_profiles: Profiles, folder: str
) -> DataFrame:
    """Compute the ``cosine`` similarity of each attributed delivery to its speaker's profile (null if there is none).

    The term is part of the join key, which spreads prolific speakers across partitions and avoids skew.
    """
    member_profiles = member_profiles.stored()
    vocabulary = F.broadcast(
        member_profiles.vocabulary.select("term", "term_id", "idf")
    )
    profile_weights = materialize(
        member_profiles.weights().select(
            "member_name", "term_id", F.col("weight").alias("past")
        )
    )
    norms = materialize(
        profile_weights.groupBy("member_name").agg(
            F.sqrt(F.sum(F.col("past") ** 2)).alias("past_norm")
        )
    )
    profile_weights = broadcast_if_small(profile_weights)
    table = StoredTable(
        feed.sparkSession, f"{folder}/scores", StructType.fromDDL(_SIMILARITY_SCHEMA)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        tfidf = F.col("tf") * F.col("idf")
        dot_products = (
            term_frequencies(with_terms(batch_df), ["delivery_id", "member_name"])
            .join(vocabulary, "term")
            .join(profile_weights, ["member_name", "term_id"], "left")
            .groupBy("delivery_id")
            .agg(
                F.sum(tfidf * F.nvl("past", F.lit(0.0))).alias("dot"),
                F.sqrt(F.sum(tfidf**2)).alias("norm"),
            )
        )
        speakers = (
            batch_df.groupBy("member_name").count().join(norms, "member_name", "left")
        )
        joined_df = join_lookup(batch_df, speakers, ["member_name"], "count").join(
            dot_products, "delivery_id", "left"
        )
        table.upsert(
            joined_df.withColumn(
                "cosine", F.try_divide("dot", F.col("norm") * F.col("past_norm"))
            ),
            batch_id,
        )

    for_each_batch(
        deduplicate_text_deliveries(
            filter_not_null(feed, "member_name"), "speech_id", "member_name"
        ),
        folder,
        score_batch,
    )
    return table.read()
