"""Write web pages to WARC archives and read archives back as complete captures.

I/O uses Spark's built-in text writer and reader, which pass bytes through unchanged. Archives can therefore use
any storage that Spark supports, and task retries leave no partially written files.
"""

import gzip
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rostrum.llm import warc_format
from rostrum.llm.skew import salted_join
from rostrum.session import changed_settings
from rostrum.sources.files import glob_paths, rename_file
from rostrum.workspace import STEP_SETTINGS, materialize_as_table

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CAPTURE_SCHEMA = """record_id string, record_type string, page_id string, url string, refers_to string,
    payload binary, payload_bytes long, payload_digest string, fault string"""
_CAPTURE_FIELDS = (
    "warc-record-id",
    "warc-type",
    "page-id",
    "warc-target-uri",
    "warc-refers-to",
)
_BATCH_BYTES = 1 << 22


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    segment_bytes: int = 1 << 20,
    chunk_bytes: int = 1 << 12,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write pages as chunked HTTP responses to ``.warc.gz`` files in a new directory, one gzip member per record.

    Responses longer than ``segment_bytes`` are split using continuation records. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as the response and the others
    as revisit records. The id is stored in the ``Page-ID`` header field.

    A null payload is written as empty and a missing URL as ``about:blank``. Spaces and control characters in URLs
    and ids are percent-encoded. Duplicate rows are written as identical records.
    """
    if segment_bytes < 1 or chunk_bytes < 1:
        raise ValueError("segment_bytes and chunk_bytes must be positive.")
    spark = pages.sparkSession
    page_id = pages[id_column]
    payload = F.coalesce(pages[payload_column].cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.where(page_id.isNotNull()).select(
        F.struct(
            page_id.alias("id"), pages[url_column].cast("string").alias("url")
        ).alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    writer = _RecordWriter(
        f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}", segment_bytes, chunk_bytes
    )
    members = (
        salted_join(
            hashed_pages,
            materialize_as_table(originals, "originals"),
            "content",
            "copies",
            F.col("page"),
            "left",
        )
        .select("page", "original", "payload")
        .mapInArrow(writer.members, "member binary")
    )
    with changed_settings(spark, STEP_SETTINGS):
        members.select(F.col("member").cast("string")).write.text(
            path, compression="none", lineSep="\0"
        )
    for part_file in glob_paths(spark, f"{path}/part-*.txt"):
        rename_file(spark, part_file, part_file.removesuffix(".txt") + ".warc.gz")


@dataclass(frozen=True)
class _RecordWriter:
    date: str
    segment_bytes: int
    chunk_bytes: int

    def members(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = [
                self._member(record)
                for row in batch.to_pylist()
                for record in self._records(**row)
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})

    @staticmethod
    def _member(record: bytes) -> bytes:
        """Return a gzip member without its trailing zero byte, which the text writer restores as the line separator.

        This is the most significant byte of the record length. It can be non-zero for records of 16 MB or more,
        in which case an empty member is appended.
        """
        member = gzip.compress(record, compresslevel=1, mtime=0)
        return (
            member if member.endswith(b"\0") else member + gzip.compress(b"", mtime=0)
        )[:-1]

    def _records(
        self, page: dict, original: dict | None, payload: bytes
    ) -> Iterator[bytes]:
        digest = warc_format.digest(payload)
        record_id = self._record_id(page, digest)
        common_fields = {
            "WARC-Date": self.date,
            "WARC-Target-URI": _escape_field_value(page["url"] or "about:blank"),
        }
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **common_fields,
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Page-ID": _escape_field_value(page["id"]),
            "Content-Type": "application/http; msgtype=response",
        }
        if original not in (None, page):
            revisit_fields = {
                "WARC-Profile": _REVISIT_PROFILE,
                "WARC-Refers-To": self._record_id(original, digest),
            }
            yield warc_format.format_record(
                fields | {"WARC-Type": "revisit"} | revisit_fields,
                warc_format.RESPONSE_HEAD,
            )
            return

        block = warc_format.RESPONSE_HEAD + warc_format.encode_chunks(
            payload, self.chunk_bytes
        )
        offsets = range(0, len(block), self.segment_bytes)
        for segment_number, offset in enumerate(offsets, 1):
            if segment_number > 1:
                fields = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": self._record_id(record_id, segment_number),
                    **common_fields,
                }
                fields["WARC-Segment-Origin-ID"] = record_id
            if len(offsets) > 1:
                fields["WARC-Segment-Number"] = segment_number
            if 1 < segment_number == len(offsets):
                fields["WARC-Segment-Total-Length"] = len(block)
            yield warc_format.format_record(
                fields, block[offset : offset + self.segment_bytes]
            )

    def _record_id(self, *parts: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((self.date, *parts))).urn}>"


def _escape_field_value(value: object) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", str(value))


def read_captures(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read a WARC file or directory into one row per complete record, decoding and verifying HTTP payloads.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id), ``payload``
    (null unless ``payloads`` is true), ``payload_bytes``, ``payload_digest`` and ``fault``. Revisits and corrupt
    records have no payload, and unparseable bytes are returned as rows with ``fault`` set.

    Archives are read once: ``.gz`` files of any size are streamed, while plain ``.warc`` files are loaded whole.
    Only segmented records are shuffled.
    """
    compressed = spark.read.text(
        path, lineSep=warc_format.BLANK_LINE.decode(), pathGlobFilter="*.gz"
    )
    uncompressed = spark.read.text(path, wholetext=True, pathGlobFilter="*.warc")
    columns = [
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("value").cast("binary"),
    ]

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for fields, block, error in _iter_records(batches):
            if "warc-segment-number" in fields:
                yield *_build_capture_row({}, None, error, False), fields, block
            else:
                yield *_build_capture_row(fields, block, error, payloads), None, None

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield _build_capture_row(
                dict(row["fields"]), row["block"], row["fault"], payloads
            )

    fragments = compressed.select(columns).unionByName(uncompressed.select(columns))
    records = materialize_as_table(
        _map_rows(
            fragments,
            parse,
            f"{_CAPTURE_SCHEMA}, fields map<string, string>, block binary",
        ),
        "records",
    )
    unsegmented = records.where("fields IS NULL").drop("fields", "block")
    return unsegmented.unionByName(
        _map_rows(
            reassemble(records.where("fields IS NOT NULL")), decode, _CAPTURE_SCHEMA
        )
    )


def _iter_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict[str, str], bytes, str | None]]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file"].to_pylist(), batch["value"].to_pylist())
    )
    for _, file_rows in groupby(rows, key=itemgetter(0)):
        fragments = (
            fragment
            for _, value in file_rows
            for fragment in value.split(warc_format.BLANK_LINE)
        )
        yield from warc_format.parse_records(fragments)


def _build_capture_row(
    fields: dict[str, str],
    block: bytes | None,
    error: str | None,
    include_payload: bool,
) -> tuple:
    payload = digest = None
    if block is not None and not error and fields.get("warc-type") != "revisit":
        payload, digest, error = warc_format.extract_verified_payload(fields, block)
    size = None if payload is None else len(payload)
    return (
        *map(fields.get, _CAPTURE_FIELDS),
        payload if include_payload else None,
        size,
        digest,
        error,
    )


def _map_rows(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields rows, buffering its output into size-limited batches."""
    schema = StructType.fromDDL(schema_ddl)

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(batches):
            buffer.append(row)
            buffer_bytes += 1024 + sum(
                [len(value) for value in row if type(value) is bytes]
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), to_arrow_schema(schema))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), to_arrow_schema(schema))

    return df.mapInArrow(map_batches, schema)


def reassemble(segments: DataFrame) -> DataFrame:
    """Reassemble segments across files into records. Input and output have ``fields``, ``block`` and ``fault``.

    ``fault`` is set if a record has a missing segment, conflicting segments with the same number, or a total length
    mismatch. Each record is returned once per copy of its first segment, or once if that segment is missing.
    """
    fields = F.col("fields")
    segment_number = fields["warc-segment-number"].try_cast("long")
    segment = F.struct(
        segment_number.alias("n"), F.col("block").cast("string").alias("block")
    )
    assembled = (
        segments.groupBy(
            F.coalesce(fields["warc-segment-origin-id"], fields["warc-record-id"])
        )
        .agg(
            F.min_by(fields, segment_number).alias("fields"),
            F.sort_array(F.collect_set(segment)).alias("segments"),
            F.max(fields["warc-segment-total-length"].try_cast("long")).alias("total"),
            F.min("fault").alias("fault"),
            F.count_if(segment_number == 1).alias("copies"),
        )
        .withColumn("block", F.array_join(F.col("segments.block"), "").cast("binary"))
    )
    segment_numbers = F.col("segments.n")
    error = (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < F.size(segment_numbers),
            "conflicting segments",
        )
        .when(
            F.col("total").isNull()
            | (segment_numbers != F.sequence(F.lit(1), F.size(segment_numbers))),
            "missing segment",
        )
        .when(F.length("block") != F.col("total"), "wrong total length")
    )
    replicated = assembled.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1))))
    )
    return replicated.select(
        "fields", "block", F.coalesce("fault", error).alias("fault")
    )


def resolve_revisits(captures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an ``original`` struct to each revisit with ``columns`` of the referenced record, or null if not found."""
    captures = materialize_as_table(captures, "captures")
    revisit_counts = captures.groupBy("refers_to").agg(F.count("*").alias("visits"))
    records = captures.select(
        F.col("record_id").alias("refers_to"), F.struct(*columns).alias("original")
    )
    originals = materialize_as_table(
        records.join(revisit_counts, "refers_to").dropDuplicates(["refers_to"]),
        "revisited",
    )
    has_reference = F.col("refers_to").isNotNull()
    revisits = salted_join(
        captures.where(has_reference),
        originals,
        "refers_to",
        "visits",
        F.col("record_id"),
        "left",
    )
    return captures.where(~has_reference).unionByName(
        revisits.drop("visits"), allowMissingColumns=True
    )
