"""Columns and schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The string columns of a speech, in export order.
CATEGORY_COLUMNS = (
    "member_name",
    "sitting_date",
    "parliamentary_period",
    "parliamentary_session",
    "parliamentary_sitting",
    "political_party",
    "government",
    "member_region",
    "roles",
    "member_gender",
)
SPEECH_COLUMNS = (*CATEGORY_COLUMNS, "speech", "speech_processed")


def _string_fields(names: Iterable[str]) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


SPEECHES_SCHEMA = StructType(
    [StructField("speech_id", LongType()), *_string_fields(SPEECH_COLUMNS)]
)

EXPORT_SCHEMA = StructType(_string_fields(["row_label", *SPEECH_COLUMNS]))

FEED_SCHEMA = StructType(
    [
        StructField("delivery_id", LongType()),
        StructField("revised_at", TimestampNTZType()),
        StructField("withdrawn", BooleanType()),
        *SPEECHES_SCHEMA,
    ]
)

TABLE_SCHEMAS = {
    "speeches": SPEECHES_SCHEMA,
    "speech_sample": StructType(_string_fields(["sitting_date", "speech_processed"])),
    "speech_csv": StructType(
        [
            StructField("record_id", LongType()),
            *_string_fields(["file_name", "record_text"]),
        ]
    ),
    "speech_feed": FEED_SCHEMA,
    "topic_lexicon": StructType(
        [StructField("topic_id", LongType()), *_string_fields(["term"])]
    ),
    "stop_words": StructType(_string_fields(["word"])),
}
