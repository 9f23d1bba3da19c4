"""Test CSV exports, stored tables and the CLI."""

import csv
import gzip
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rostrum import cli
from rostrum.operators.reports import create_small_dataframe
from rostrum.schema import EXPORT_SCHEMA, SPEECH_COLUMNS
from rostrum.sources import csv_export, speech_store
from rostrum.sources.stored_table import StoredTable
from rostrum.sources.tables import read_table
from tests import parliament
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.parliament import to_csv_record, to_dataframe


def write_export(path, header, records):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *records])
    return str(path)


def test_random_fields_round_trip_through_restore_read_and_validate(spark, tmp_path):
    rng = random.Random(8)

    def make_random_field():
        return "".join(rng.choices("ab ,\"\n\\\t#'é😀", k=rng.randrange(7))) or None

    expected = [
        (str(number), *(make_random_field() for _ in SPEECH_COLUMNS))
        for number in range(600)
    ]
    raw_records = [
        {"record_id": n, "file_name": "a.csv", "record_text": to_csv_record(row)}
        for n, row in enumerate(expected)
    ]
    records_df = to_dataframe(spark, raw_records, "speech_csv")

    csv_export.restore_files(records_df, str(tmp_path / "files"), part_bytes=10_000)
    assert len(list(tmp_path.glob("files/*/*/part-*"))) > 2
    for schema in (None, EXPORT_SCHEMA):
        restored_df = csv_export.read_csv(spark, str(tmp_path / "files"), schema)
        assert restored_df.columns == EXPORT_SCHEMA.names
        assert_same_rows(rows(restored_df), expected)

    valid_df, rejected_df = csv_export.validate_records(records_df)
    assert_same_rows(
        rows(valid_df), [(int(label), *fields) for label, *fields in expected]
    )
    assert rejected_df.isEmpty()


def test_ingestion_is_idempotent_and_partitions_by_year(spark, awkward_dir, tmp_path):
    records_df = read_table(spark, awkward_dir, "speech_csv")
    speech_store.ingest_records(records_df, str(tmp_path))
    speeches, quarantine = speech_store.ingest_records(
        records_df.repartition(3), str(tmp_path)
    )
    assert_matches_sql(speeches.read(), "ingest_speech_csv", awkward_dir)
    assert list(tmp_path.glob("speeches/*/year=2009/*.parquet"))
    assert sorted(
        rows(quarantine.read().filter("file_name = 'a.csv'").groupBy("reason").count())
    ) == [
        ("bad row number", 6),
        ("conflicting id", 2),
        ("wrong field count", 5),
    ]


def test_merge_handles_out_of_order_and_replayed_batches(
    spark, awkward_dir, awkward_speeches, tmp_path
):
    feed = parliament.make_edge_case_tables()["speech_feed"]
    for deliveries in (feed[90:], feed[:90], feed[40:140]):
        merged_df = speech_store.merge_feed(
            awkward_speeches,
            to_dataframe(spark, deliveries, "speech_feed"),
            str(tmp_path),
        )
    assert_matches_sql(merged_df, "merge_speech_feed", awkward_dir)


@pytest.fixture(params=[(), ("key",)], ids=["flat", "partitioned"])
def table(spark, tmp_path, request):
    schema = StructType.fromDDL("key int, value int")
    return StoredTable(
        spark,
        str(tmp_path),
        schema,
        ["key"],
        request.param,
        live="value > 0",
        compact_every=3,
    )


def test_stored_table_upserts_match_dict_across_compactions(spark, table):
    rng = random.Random(9)
    expected = {}
    for version in range(8):
        changes = {rng.randrange(12): rng.randrange(4) for _ in range(6)}
        table.upsert(
            create_small_dataframe(spark, changes.items(), "key int, value int"),
            version,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(rows(table.read())) == sorted(expected.items())
        assert dict(rows(table.upserted([version]))) == changes
    lookup_keys_df = spark.range(5).select(F.col("id").cast("int").alias("key"))
    assert dict(rows(table.read(only=lookup_keys_df))) == {
        key: value for key, value in expected.items() if key < 5
    }


def test_failed_and_replayed_writes_leave_table_unchanged(spark, table, tmp_path):
    def make_single_row_df(value):
        return spark.range(1).select(
            F.lit(1).alias("key"), value.cast("int").alias("value")
        )

    table.upsert(make_single_row_df(F.lit(1)), 0)
    table.upsert(make_single_row_df(F.lit(2)), 0)
    with pytest.raises(Exception, match="lost executor"):
        table.replace(make_single_row_df(F.raise_error("lost executor")), 1)
    table.upsert(make_single_row_df(F.lit(3)), 1)
    # Simulate a crash after the data files are written but before the _SUCCESS marker is created.
    next(tmp_path.glob("0000000001-changes-*/_SUCCESS")).unlink()
    assert rows(table.read()) == [(1, 1)] and table.next_version() == 1


@pytest.mark.parametrize("job", ["train_test_split"])
def test_cli_with_csv_input_matches_reference_sql(spark, tmp_path, job):
    speeches = parliament.make_synthetic_speeches(40)
    columns = sorted(SPEECH_COLUMNS)
    records = [
        [row["speech_id"], *(row[column] for column in columns)] for row in speeches
    ]
    export_path = write_export(tmp_path / "export.csv", ["", *columns], records)
    cli.main([job, export_path, "--output", str(tmp_path / "result")])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(
        result_df, job, parliament.write_tables(tmp_path, speeches=speeches)
    )


def test_invalid_row_labels_do_not_affect_other_ids(spark, tmp_path):
    def write_and_read(records):
        path = write_export(
            tmp_path / f"{len(records)}.csv", ["", "speech_processed"], records
        )
        return sorted(rows(read_table(spark, path, "speeches")))

    valid_records = [(number, f"text {number}") for number in range(30)]
    actual = write_and_read(
        [
            *valid_records,
            valid_records[3],
            valid_records[3],
            (4, "other"),
            ("x", "text"),
            ("", "text"),
        ]
    )
    assert (
        actual[5:] == valid_records
        and len({speech_id for speech_id, _ in actual}) == 35
    )
    assert set(write_and_read([("x", "text"), *valid_records])) < set(actual)


@pytest.fixture(scope="module")
def exported(tmp_path_factory):
    """Write the same speeches as Parquet and as CSV (one plain file, one gzipped); return both directories and the rows."""
    speeches, exports_dir = parliament.make_synthetic_speeches(
        60
    ), tmp_path_factory.mktemp("exports")
    speeches = [
        row for row in speeches if row["sitting_date"].endswith(("2008", "2009"))
    ]
    lines = [
        to_csv_record([row["speech_id"], *(row[column] for column in SPEECH_COLUMNS)])
        for row in speeches
    ]
    (exports_dir / "a.csv").write_text(
        "\n".join([csv_export.HEADER, *lines[:9]]), encoding="utf-8"
    )
    (exports_dir / "b.csv.gz").write_bytes(
        gzip.compress("\n".join([csv_export.HEADER, *lines[9:]]).encode())
    )
    return (
        parliament.write_tables(tmp_path_factory.mktemp("tables"), speeches=speeches),
        exports_dir,
        speeches,
    )


@pytest.mark.parametrize(
    "job",
    [
        "contrast_keywords_tfidf",
        "contrast_keywords_yake",
        "language_drift",
        "similar_members_euclidean",
        "similar_members_jaccard",
    ],
)
def test_exact_analyses_read_export_directory(spark, exported, job):
    tables_dir, exports_dir, _ = exported
    assert_matches_sql(cli.JOBS[job](spark, str(exports_dir)), job, tables_dir)


@pytest.mark.parametrize(
    ("job", "column", "values"),
    [
        ("corpus_topics", "topic", range(10)),
        ("topics_by_year", "year", [2008, 2009]),
        ("topics_overall_and_yearly", "scope", ["all", "2008", "2009"]),
        ("sample_topic_mixtures", "year", [2008, 2009]),
        ("topic_word_usage", "level", ["member", "party"]),
    ],
)
def test_models_read_export_directory(spark, exported, job, column, values):
    result_df = cli.JOBS[job](spark, str(exported[1]))
    assert {value for (value,) in rows(result_df.selectExpr(column))} == set(values)


def test_compressed_export_is_read_and_archived(spark, exported, tmp_path):
    _, exports_dir, speeches = exported
    gzip_path = str(exports_dir / "b.csv.gz")
    assert_same_rows(
        rows(read_table(spark, gzip_path, "speeches")),
        rows(to_dataframe(spark, speeches[9:])),
    )
    data_dir = parliament.write_tables(tmp_path, speeches=speeches[:12])
    cli.main(
        [
            "exports_to_keywords",
            data_dir,
            "--exports",
            gzip_path,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"), "exports_to_keywords", exported[0]
    )


def test_file_archiving_quarantine_matches_record_validation(
    spark, awkward_dir, tmp_path
):
    cli.JOBS["exports_to_keywords"](spark, awkward_dir, str(tmp_path))
    assert {path.suffix for path in tmp_path.glob("exports-*/*/*/*/part-*")} == {
        ".txt",
        ".gz",
    }
    assert list(tmp_path.glob("speeches/*/year=2009/*.parquet"))
    _, rejected_df = csv_export.validate_records(
        read_table(spark, awkward_dir, "speech_csv")
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*")
    assert sorted(rows(quarantined_df.select("reason"))) == sorted(
        rows(rejected_df.select("reason"))
    )


def test_repeated_headers_in_concatenated_exports_are_skipped(spark, tmp_path):
    header = ["", "member_name", "speech"]
    export_path = write_export(
        tmp_path / "joined.csv",
        header,
        [["1", "ann", "a"], header, ["", "bob"], ["", "", "c"]],
    )
    actual = rows(cli.JOBS["read_speech_csv"](spark, export_path))
    assert actual == [("1", "ann", "a"), (None, "bob", None), (None, None, "c")]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stop_words"):
        read_table(spark, str(tmp_path), "stop_words")
    with pytest.raises(ValueError, match="stop_words"):
        read_table(
            spark, write_export(tmp_path / "other.csv", ["speech"], []), "stop_words"
        )
