"""Prepare document and label inputs for the operators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.operators.joins import broadcast_if_small
from rostrum.workspace import materialize_as_table

MAX_TRAINING_ROWS = 200_000


def texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    doc_id = documents[id_column]
    text = documents[text_column].cast("string")
    return documents.filter(doc_id.isNotNull()).select(
        doc_id.alias("id"), F.coalesce(text, F.lit("")).alias("text")
    )


def labelled_texts(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the distinct pairs of ``text`` and ``label`` (0 or 1) for at most ``max_rows`` labelled ids.

    Ids are sampled by hash, so the sample does not depend on partitioning. Null labels are dropped, non-zero labels
    become 1, and an id with conflicting labels gets 1. Texts are deduplicated within each label.
    """
    binary_labels = labels.select(
        labels[id_column].alias("id"),
        (labels[label_column].cast("double") != 0).alias("label"),
    )
    binary_labels = (
        binary_labels.dropna()
        .groupBy("id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    sampled_labels = materialize_as_table(
        binary_labels.orderBy(F.xxhash64("id"), "id").limit(max_rows), "chosen-labels"
    )
    labelled_df = texts(documents, id_column, text_column).join(
        broadcast_if_small(sampled_labels), "id"
    )
    return labelled_df.select("text", "label").distinct()
