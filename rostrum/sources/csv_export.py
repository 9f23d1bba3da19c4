"""Read, write and validate CSV exports of speeches."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rostrum.operators.joins import join_lookup
from rostrum.operators.ranking import number_rows
from rostrum.schema import EXPORT_SCHEMA, SPEECH_COLUMNS
from rostrum.workspace import materialize

# Quoted fields may contain commas and newlines, quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The first column of an export is an unnamed row number.
HEADER = ",".join(["", *SPEECH_COLUMNS])
HEADER_PREFIX = ",member_name,"

PART_BYTES = 64 * 1024 * 1024
_MAX_NAME_LENGTH = 100


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header, loading all columns as strings.

    Without a ``schema``, column names come from the header and an unnamed first column becomes ``row_label``.
    Repeated headers in concatenated exports are skipped. Empty and missing fields are null, and extra fields
    are dropped.
    """
    df = spark.read.options(
        header=True, multiLine=True, recursiveFileLookup=True, **CSV_OPTIONS
    ).csv(path, schema)
    df = df.withColumnRenamed("_c0", "row_label")
    if df.columns[:2] == ["row_label", "member_name"]:
        df = df.filter("NOT (row_label IS NULL AND member_name <=> 'member_name')")
    return df


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header to a new directory, in the dialect that :func:`read_csv` expects."""
    df.write.options(header=True, **CSV_OPTIONS).csv(path)


def read_speeches(spark: SparkSession, path: str) -> DataFrame:
    """Read speeches from CSV and ensure that each has a unique ``speech_id``.

    The first row with a given numeric id or row label keeps it. Rows with a missing, invalid or duplicate id get a
    negative surrogate id derived from a content hash, so a bad row never changes another row's id.
    """
    raw_df = read_csv(spark, path)
    id_col = next(
        (F.col(name) for name in ("speech_id", "row_label") if name in raw_df.columns),
        F.lit(None),
    )
    speeches = raw_df.withColumn("speech_id", id_col.try_cast("long"))
    if speeches.agg(F.count("*") == F.count_distinct("speech_id")).first()[0]:
        return speeches

    row_position = F.format_string(
        "%s %019d", F.input_file_name(), F.monotonically_increasing_id()
    )
    indexed_df = materialize(
        speeches.withColumns(
            {"_place": row_position, "_content": F.xxhash64(F.to_json(F.struct("*")))}
        )
    )
    first_positions = (
        indexed_df.groupBy("speech_id")
        .agg(F.min("_place").alias("_place"))
        .dropna()
        .select("_place")
    )
    invalid_id_df = number_rows(
        indexed_df.join(first_positions, "_place", "left_anti"),
        ["_place"],
        ["_content"],
    )
    rekeyed_df = invalid_id_df.withColumn(
        "speech_id", F.xxhash64("_content", "row_index").bitwiseOR(-(2**63))
    )
    return (
        indexed_df.join(first_positions, "_place", "left_semi")
        .select(speeches.columns)
        .union(rekeyed_df.select(speeches.columns))
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read exports as raw records for :func:`validate_records`. This is the inverse of :func:`restore_files`.

    ``path`` is a file or directory, optionally compressed. Records with the wrong field count keep their original
    text. All others are re-serialised with every field quoted.
    """
    read_schema = StructType(
        [*EXPORT_SCHEMA, StructField("_corrupt_record", StringType())]
    )
    quoted_fields = (
        F.concat(F.lit('"'), F.replace(name, F.lit('"'), F.lit('""')), F.lit('"'))
        for name in EXPORT_SCHEMA.names
    )
    csv_record = F.array_join(F.array(*quoted_fields), ",", null_replacement="")
    records = read_csv(spark, path, read_schema).select(
        F.input_file_name().alias("file_name"),
        F.monotonically_increasing_id().alias("record_id"),
        F.coalesce("_corrupt_record", csv_record).alias("record_text"),
    )
    return materialize(records)


def filter_data_records(records: DataFrame) -> DataFrame:
    """Drop empty and header rows from the archived records."""
    record = F.col("record_text")
    return records.filter((record != "") & ~record.startswith(HEADER_PREFIX))


def restore_files(
    records: DataFrame,
    output_dir: str,
    part_bytes: int = PART_BYTES,
    compression: str = "none",
) -> None:
    """Restore archived ``(file_name, record_id, record_text)`` rows as CSV files in a new directory.

    Multiline CSV is not splittable, so a large file is restored as part files of about ``part_bytes``.
    Each part starts with the header and preserves the order of its records.
    """
    safe_name = F.regexp_replace(
        F.right("file_name", F.lit(_MAX_NAME_LENGTH)), r"[^\w.-]", "_"
    )
    records = filter_data_records(records).withColumn(
        "file", F.concat_ws("-", safe_name, F.crc32("file_name"))
    )
    file_sizes = records.groupBy("file").agg(
        F.sum(F.octet_length("record_text")).alias("file_bytes")
    )
    is_first_in_part = (
        F.row_number().over(Window.partitionBy("file", "part").orderBy("record_id"))
        == 1
    )
    (
        join_lookup(records, file_sizes, ["file"], "file_bytes")
        .withColumn(
            "part",
            F.pmod(F.xxhash64("record_id"), F.ceil(F.col("file_bytes") / part_bytes)),
        )
        .select(
            "file",
            "part",
            F.concat_ws("\n", F.when(is_first_in_part, HEADER), "record_text").alias(
                "value"
            ),
        )
        .write.partitionBy("file", "part")
        .text(output_dir, compression=compression)
    )


def _field_count(record: Column) -> Column:
    return F.regexp_count(F.regexp_replace(record, '"[^"]*"', ""), F.lit(",")) + 1


def validate_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse archived records and return the typed speeches and the rejected records, each with its ``reason``.

    Records with identical values are deduplicated. Conflicting records with the same id are all rejected,
    since there is no way to tell which is correct.
    """
    record = F.col("record_text")
    speech_id = F.regexp_extract(record, r'^("?)([0-9]{1,18})\1,', 2).try_cast("long")
    reason = F.when(
        _field_count(record) != len(EXPORT_SCHEMA), "wrong field count"
    ).when(speech_id.isNull(), "bad row number")
    checked_df = filter_data_records(records).withColumns(
        {"speech_id": speech_id, "reason": reason}
    )
    valid_df = checked_df.filter("reason IS NULL")
    malformed_df = checked_df.filter("reason IS NOT NULL")

    deduped_df = materialize(
        valid_df.select(
            "speech_id",
            F.from_csv(record, EXPORT_SCHEMA.toDDL(), CSV_OPTIONS).alias("fields"),
        )
        .withColumn("fields", F.col("fields").dropFields("row_label"))
        .withColumn("digest", F.sha2(F.to_json("fields"), 256))
        .groupBy("speech_id")
        .agg(
            F.any_value("fields").alias("fields"),
            (F.min("digest") == F.max("digest")).alias("agreed"),
            F.count("*").alias("records"),
        )
    )
    conflicting_ids = deduped_df.filter("NOT agreed").select(
        "speech_id", "records", F.lit("conflicting id").alias("reason")
    )
    conflicting_df = join_lookup(
        valid_df.drop("reason"), conflicting_ids, ["speech_id"], "records"
    )
    columns = ["file_name", "record_id", "reason", "record_text"]
    rejected_df = malformed_df.select(columns).union(conflicting_df.select(columns))
    return deduped_df.filter("agreed").select("speech_id", "fields.*"), rejected_df
