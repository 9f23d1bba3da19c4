"""Helpers for building small test corpora. All texts, addresses and insults in this folder are synthetic test data."""

from pyspark.sql import functions as F

from rostrum.operators.reports import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "key",
    "size",
    "row",
    "version",
    "score",
    "label",
    "fingerprint",
    "component_id",
    "shard",
    "_slice",
]


def random_text(rng, num_words, vocabulary=5000):
    """Generate random lowercase words with a Zipf-like skew towards the start of the vocabulary."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "w" + str(word_id).translate(str.maketrans("0123456789", "bcdfgjklmq"))
        for word_id in word_ids
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with internal ones. Operators must neither read them nor fail on them."""
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame from ``rows`` and add the conflicting columns."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, schema).coalesce(3)
    )
