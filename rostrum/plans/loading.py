"""Jobs that ingest speeches from CSV exports and the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostrum.analyses import keywords
from rostrum.plans import sql_parts as sql
from rostrum.schema import EXPORT_SCHEMA, SPEECH_COLUMNS
from rostrum.sources import csv_export, speech_store
from rostrum.sources.tables import table_exists, read_table
from rostrum.workspace import new_folder_path

_FIELDS = ", ".join(SPEECH_COLUMNS)

_RECORDS = f"""split AS (
    SELECT list_transform(
        regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM speech_csv WHERE record_text <> '' AND NOT starts_with(record_text, ',member_name,')),
records AS (
    SELECT len(fields) AS field_count,
           {", ".join(f"fields[{index}] AS {name}" for index, name in enumerate(EXPORT_SCHEMA.names, start=1))}
    FROM split)"""


def read_speech_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV exports with a header row and all columns as strings.

    A CSV file or a directory of CSV files, compressed or not, is read directly. For a data directory, the files
    are first restored from the archived records in ``speech_csv``.
    """
    if not table_exists(spark, data_dir, "speech_csv"):
        return csv_export.read_csv(spark, data_dir)
    export_dir = new_folder_path(spark, "exports")
    csv_export.restore_files(read_table(spark, data_dir, "speech_csv"), export_dir)
    return csv_export.read_csv(spark, export_dir, EXPORT_SCHEMA)


READ_SPEECH_CSV_SQL = f"WITH {_RECORDS} SELECT row_label, {_FIELDS} FROM records"


def ingest_speech_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the CSV records into a typed table partitioned by year, and quarantine invalid records."""
    records = read_table(spark, data_dir, "speech_csv")
    speeches, _ = speech_store.ingest_records(
        records, work_dir or new_folder_path(spark, "ingest")
    )
    return speeches.read()


_ACCEPTED = f"""{_RECORDS},
valid AS (
    SELECT DISTINCT TRY_CAST(row_label AS BIGINT) AS speech_id, {_FIELDS} FROM records
    WHERE field_count = 13 AND regexp_full_match(row_label, '[0-9]{{1,18}}')),
accepted AS (SELECT * FROM valid QUALIFY count(*) OVER (PARTITION BY speech_id) = 1)"""

INGEST_SPEECH_CSV_SQL = f"WITH {_ACCEPTED} SELECT *, {sql.YEAR} AS year FROM accepted"


def merge_speech_feed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored speech table: upsert new and corrected speeches and delete withdrawn ones."""
    speeches = read_table(spark, data_dir, "speeches")
    feed = read_table(spark, data_dir, "speech_feed")
    return speech_store.merge_feed(
        speeches, feed, work_dir or new_folder_path(spark, "merged-speeches")
    )


MERGE_SPEECH_FEED_SQL = f"""
WITH {sql.LATEST_VERSIONS_CTE}
SELECT speech_id, {_FIELDS}, 'kept' AS origin FROM speeches ANTI JOIN latest USING (speech_id)
UNION ALL
SELECT speech_id, {_FIELDS},
       CASE WHEN speech_id IN (SELECT speech_id FROM speeches) THEN 'updated' ELSE 'inserted' END
FROM latest WHERE NOT withdrawn
"""


def _restore_mixed_exports(records: DataFrame, export_dir: str) -> None:
    """Restore archived records as files, compressing all but the last file by name with gzip."""
    is_last_file = (
        F.col("file_name")
        == csv_export.filter_data_records(records).agg(F.max("file_name")).first()[0]
    )
    csv_export.restore_files(records.filter(is_last_file), f"{export_dir}/plain")
    csv_export.restore_files(
        records.filter(~is_last_file), f"{export_dir}/compressed", compression="gzip"
    )


def exports_to_keywords(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Archive the speeches, new CSV exports and the feed, then extract keywords per slice from unnormalised tokens.

    ``exports`` is a CSV file or a directory of CSV files, compressed or not. If omitted, the files are restored from
    ``speech_csv``. The archive, partitioned by year, and the quarantined records are written to ``work_dir``.
    """
    output_dir = work_dir or new_folder_path(spark, "archive")
    if exports is None:
        exports = new_folder_path(spark, "exports", output_dir)
        _restore_mixed_exports(read_table(spark, data_dir, "speech_csv"), exports)
    speeches = read_table(spark, data_dir, "speeches")
    feed = read_table(spark, data_dir, "speech_feed")
    archive, _ = speech_store.build_archive(
        speeches, csv_export.read_records(spark, exports), feed, output_dir
    )
    return keywords.tfidf_keywords(
        keywords.slices(archive.read(), as_written=True), floor=True
    )


_ARCHIVED_SLICES = f"""{_ACCEPTED}, {sql.LATEST_VERSIONS_CTE},
exported AS (SELECT * FROM speeches UNION ALL SELECT * FROM accepted ANTI JOIN speeches USING (speech_id)),
archive AS (
    SELECT * FROM exported ANTI JOIN latest USING (speech_id)
    UNION ALL
    SELECT speech_id, {_FIELDS} FROM latest WHERE NOT withdrawn),
texts AS (SELECT *, {sql.YEAR} AS year, string_split(speech_processed, ' ') AS terms FROM archive),
{sql.ENTITY_LEVELS_CTE}, {sql.SLICES_CTE}"""

EXPORTS_TO_KEYWORDS_SQL = sql.tfidf_keywords(_ARCHIVED_SLICES, "(n + 1) // (df + 1)")
