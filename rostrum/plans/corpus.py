"""Jobs that profile, clean, slice and split the speeches."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.analyses import corpus
from rostrum.operators.documents import filter_dated, filter_not_null, with_year
from rostrum.operators.ranking import halve_rows
from rostrum.plans import sql_parts as sql
from rostrum.schema import SPEECH_COLUMNS
from rostrum.sources.csv_export import write_csv
from rostrum.sources.tables import read_corpus, read_table
from rostrum.workspace import new_folder_path


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and skew for every input column and the derived year."""
    return corpus.column_report(read_corpus(spark, data_dir))


COLUMN_REPORT_SQL = f"""
WITH cells AS (
    SELECT unnest({[*SPEECH_COLUMNS, "year"]}) AS column_name,
           unnest([{", ".join(SPEECH_COLUMNS)}, {sql.YEAR_DIGITS}]) AS value
    FROM speeches),
tallies AS (SELECT column_name, value, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows,
       CAST(coalesce(sum(n) FILTER (value IS NULL), 0) AS BIGINT) AS null_rows,
       CAST(coalesce(sum(n) FILTER (replace(value, ' ', '') = ''), 0) AS BIGINT) AS blank_rows,
       count(value) AS distinct_values,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows,
       CAST(coalesce(max(length(value)), 0) AS INTEGER) AS max_length
FROM (SELECT unnest({[*SPEECH_COLUMNS, "year"]}) AS column_name) LEFT JOIN tallies USING (column_name)
GROUP BY column_name
"""


def clean_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speeches that have a speaker and text, with their year and period (before 2009 or from 2009 on)."""
    valid_speeches = corpus.attributed_speeches(read_table(spark, data_dir, "speeches"))
    return valid_speeches.select(
        "speech_id",
        "member_name",
        "political_party",
        "year",
        "period",
        "speech_processed",
    )


CLEAN_SPEECHES_SQL = f"""
SELECT speech_id, member_name, political_party, {sql.YEAR} AS year, {sql.PERIOD} AS period, speech_processed
FROM speeches WHERE member_name IS NOT NULL AND speech_processed IS NOT NULL
"""


def remove_stop_words(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove stop words from the cleaned text, and export the speeches with at least one remaining term as CSV."""
    speeches = read_corpus(spark, data_dir)
    filtered = corpus.remove_stop_words(
        speeches, read_table(spark, data_dir, "stop_words")
    )
    write_csv(
        filtered.select(speeches.columns),
        f"{new_folder_path(spark, 'without-stop-words', work_dir)}/speeches.csv",
    )
    return filtered.select(
        "speech_id", "speech_processed", "kept_terms", "removed_terms"
    )


REMOVE_STOP_WORDS_SQL = f"""
WITH {sql.texts()},
words AS (
    SELECT speech_id, len(terms) AS total, unnest(terms) AS term, generate_subscripts(terms, 1) AS place
    FROM texts)
SELECT speech_id, string_agg(term, ' ' ORDER BY place) AS speech_processed,
       CAST(count(*) AS INTEGER) AS kept_terms, CAST(total - count(*) AS INTEGER) AS removed_terms
FROM words ANTI JOIN stop_words ON term = lower(word) GROUP BY speech_id, total
"""


def number_and_halve_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a consecutive row index to the sample, which has no primary key, and split it into two halves."""
    columns = ["sitting_date", "speech_processed"]
    indexed = halve_rows(read_table(spark, data_dir, "speech_sample"), columns)
    return indexed.select("row_index", "half", "half_index", *columns)


NUMBER_AND_HALVE_ROWS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY sitting_date NULLS FIRST, speech_processed NULLS FIRST) - 1 AS row_index,
           count(*) OVER () // 2 AS middle
    FROM speech_sample)
SELECT row_index, if(row_index < middle, 1, 2) AS half,
       if(row_index < middle, row_index, row_index - middle) AS half_index, sitting_date, speech_processed
FROM numbered
"""


def slice_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the speeches of each member and party per year, including empty slices."""
    return corpus.slice_counts(read_table(spark, data_dir, "speeches"))


SLICE_COUNTS_SQL = f"""
WITH {sql.texts()}, {sql.ENTITY_LEVELS_CTE},
grid AS (
    SELECT level, entity, unnest((SELECT list(DISTINCT year) FROM texts WHERE year IS NOT NULL)) AS year
    FROM (SELECT DISTINCT level, entity FROM leveled))
SELECT level, entity, year, count(speech_id) AS speeches, count(speech_processed) AS documents,
       count(DISTINCT sitting_date) AS sitting_days
FROM grid LEFT JOIN leveled USING (level, entity, year) GROUP BY ALL
"""


def member_year_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate speeches into one document per member and year."""
    speeches = filter_dated(
        filter_not_null(read_table(spark, data_dir, "speeches"), "member_name")
    )
    return corpus.group_documents(speeches, ["member_name", "year"])


MEMBER_YEAR_DOCUMENTS_SQL = f"""
SELECT member_name, {sql.YEAR} AS year, count(speech_processed) AS texts,
       coalesce(string_agg(speech_processed, ' ' ORDER BY speech_id), '') AS document
FROM speeches WHERE member_name IS NOT NULL AND year IS NOT NULL GROUP BY member_name, year
"""


def member_year_document_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate speeches per member and year into consecutive chunks of bounded size, to handle any group size."""
    speeches = filter_dated(
        filter_not_null(read_table(spark, data_dir, "speeches"), "member_name")
    )
    return corpus.document_parts(speeches, ["member_name", "year"])


MEMBER_YEAR_DOCUMENT_PARTS_SQL = f"""
WITH sized AS (SELECT *, {sql.YEAR} AS year, strlen(speech_processed) + 1 AS size FROM speeches),
placed AS (
    SELECT *, CAST(sum(size) OVER (PARTITION BY member_name, year ORDER BY speech_id) - size AS BIGINT) AS start
    FROM sized WHERE member_name IS NOT NULL AND year IS NOT NULL AND size IS NOT NULL)
SELECT member_name, year, start // {corpus.PART_BYTES} AS part, count(*) AS texts,
       string_agg(speech_processed, ' ' ORDER BY speech_id) AS document
FROM placed GROUP BY member_name, year, part
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically split the complete speeches 80/20 into training and test sets."""
    split = corpus.train_test_split(
        corpus.complete_speeches(read_table(spark, data_dir, "speeches"))
    )
    return split.select("speech_id", "political_party", "bucket", "split")


TRAIN_TEST_SPLIT_SQL = f"""
WITH {sql.COMPLETE_ROWS_CTE}
SELECT speech_id, political_party,
       CAST(CAST('0x' || md5('5043:' || speech_id)[:8] AS BIGINT) % 100 AS INTEGER) AS bucket,
       if(bucket < 80, 'train', 'test') AS split
FROM complete
"""


def speech_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speech length quantiles per party and year, since length drives unnormalised weights."""
    return corpus.length_quantiles(
        with_year(read_corpus(spark, data_dir)), ["political_party", "year"]
    )
