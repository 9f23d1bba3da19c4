"""Exact substring deduplication with a distributed suffix array.

A *window* is the first ``length`` bytes of a suffix. It is repeated if an adjacent entry in the suffix array has the
same window. The array is too large for one machine, so it is partitioned into buckets that co-locate equal windows:

1. A window's *core* is its minimizer: the quarter-length substring with the smallest hash. Consecutive windows
   usually share a core, so each such *run* is shuffled as one text *fragment* (the ``piece`` column).
2. Core hashes are counted. A window whose core occurs once is alone in its bucket, so its text needs no sorting.
3. Fragments are deduplicated. A core that still has too many distinct fragments is widened, up to the whole window
   if necessary, which bounds the bucket size.
4. Each task sorts its buckets with :mod:`rostrum.llm.suffix_sort` and emits the unique windows. Each belongs to a
   single document, which avoids fanning results out to every document that contains a common passage.

Hashes are used only for partitioning. Suffix equality is checked on the actual bytes.

Repeated word sequences are found the same way, using words instead of bytes as the *symbols* of a text.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rostrum.llm.batches import (
    concat_ranges,
    rolling_powers,
    run_starts,
    rebatch_by_group,
)
from rostrum.llm.inputs import texts
from rostrum.llm.suffix_sort import deep_shallow_sort
from rostrum.workspace import materialize_as_table

# Rows with the same id are distinguished by a hash of their text.
_DOCUMENT_KEYS = ["id", "version"]
_FRAGMENT_COLUMNS = ["core", "lead", "piece"]
_WINDOW_BATCH_SIZE = 1 << 16
_SUFFIX_BATCH_SIZE = 1 << 16
_FRAGMENT_BATCH_SIZE = 1 << 12
_WIDENING_FACTOR = 8
_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def remove_repeats(
    documents: DataFrame,
    length: int = 400,
    *,
    passage_words: int | None = None,
    shallow_depth: int = 16,
    bucket_limit: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    Returns each row's id, ``n_bytes``, ``spans`` (the maximal removed ranges, as ``start`` and exclusive ``end``)
    and ``kept``, the remaining bytes. A span boundary may split a character, so ``kept`` is binary. All occurrences
    are removed, including overlapping ones, and matches never cross document boundaries.

    A passage of short words can repeat without reaching ``length`` bytes. Setting ``passage_words`` adds the column
    ``n_repeated_words``, which counts the words covered by a repeated sequence of that many words. Words are
    delimited by any run of ASCII whitespace. The count does not affect which bytes are removed.

    Nothing is removed from null, empty or short texts. Duplicate rows count as repeats, and each is returned.
    ``shallow_depth`` and ``bucket_limit`` (distinct fragments sorted together) only affect speed and memory.
    """
    if length < 1 or bucket_limit < 1:
        raise ValueError("length and bucket_limit must be positive.")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive.")
    texts_df = texts(documents, id_column, text_column).select(
        "id", F.xxhash64("text").alias("version"), F.col("text").cast("binary")
    )
    unique_runs = _find_unique_runs(
        texts_df, _Cores(length), shallow_depth, bucket_limit
    )
    if passage_words is not None:
        unique_word_runs = _find_unique_runs(
            texts_df, _WordCores(passage_words), shallow_depth, bucket_limit
        )
        texts_df = _count_repeated_words(texts_df, unique_word_runs, passage_words)
    return _remove_repeated_bytes(texts_df, unique_runs, length).withColumnRenamed(
        "id", id_column
    )


def _find_unique_runs(
    df: DataFrame, cores: "_Cores", shallow_depth: int, bucket_limit: int
) -> DataFrame:
    """Return the runs of unique windows for each document that has any."""
    base_schema = f"id {dict(df.dtypes)['id']}, version long, start int"
    eligible_df = df.filter(F.length("text") >= cores.length)
    runs = eligible_df.mapInArrow(
        partial(_list_runs, cores=cores), f"{base_schema}, end int, core long, size int"
    )
    singleton_runs = materialize_as_table(_find_singleton_runs(runs), "lone-runs")
    fragments = (
        eligible_df.join(singleton_runs, _DOCUMENT_KEYS, "left")
        .filter(
            F.isnull("windows") | (F.col("windows") <= F.col("size") - cores.length)
        )
        .select(*_DOCUMENT_KEYS, "text", F.col("runs.start").alias("lone"))
        .mapInArrow(
            partial(_extract_fragments, cores=cores),
            f"{base_schema}, core long, lead int, piece binary",
        )
    )
    unique_runs = (
        _bucket_fragments(fragments.withColumn("copies", F.lit(1)), cores, bucket_limit)
        .repartition("core")
        .sortWithinPartitions("core")
        .mapInArrow(
            partial(_find_unique_windows, cores=cores, shallow_depth=shallow_depth),
            f"{base_schema}, end int",
        )
        .unionByName(singleton_runs.select(*_DOCUMENT_KEYS, F.inline("runs")))
    )
    return materialize_as_table(_merge_runs(unique_runs), "unique-runs")


class _Cores:
    """Finds runs of consecutive windows that share a core (minimizer), using bytes as symbols."""

    def __init__(self, length: int):
        self.length = length
        self.size = max(length // 4, 1)
        self.leads = length - self.size + 1

    def normalized(self, text: bytes) -> bytes:
        """Normalize a text to the form the other methods expect."""
        return text

    def count(self, text: Column) -> Column:
        """Count the symbols in a text."""
        return F.length(text)

    def substring(self, text: Column, start: Column, count: Column) -> Column:
        """Return ``count`` symbols from the 1-based position ``start``."""
        return F.substring(text, start, count)

    def codes(self, fragments: list[bytes]) -> np.ndarray:
        """Encode the fragments' symbols as integers that are equal if and only if the symbols are."""
        return np.frombuffer(b"".join(fragments), np.uint8)

    def sizes(self, fragments: list[bytes]) -> np.ndarray:
        """Count the symbols in each fragment."""
        return np.array([len(fragment) for fragment in fragments])

    def runs(
        self, text: bytes, powers: tuple[np.ndarray, np.ndarray]
    ) -> Iterator[tuple[int, int, int, int, bytes]]:
        """Yield each run's start window, exclusive end window, core hash, core position and fragment."""
        digests, offsets = self._symbols(np.frombuffer(text, np.uint8))
        for base in range(0, len(digests) - self.length + 1, _WINDOW_BATCH_SIZE):
            positions = (
                self._places(
                    digests[base : base + _WINDOW_BATCH_SIZE + self.length - 1], *powers
                )
                + base
            )
            starts = run_starts(positions)
            bounds = [*(starts + base).tolist(), base + len(positions)]
            for start, end, position in zip(
                bounds, bounds[1:], positions[starts].tolist()
            ):
                core_hash = (
                    xxh3_64_intdigest(
                        text[offsets[position] : offsets[position + self.size]]
                    )
                    >> 1
                )
                yield start, end, core_hash, position, text[
                    offsets[start] : offsets[end + self.length - 1]
                ]

    def _symbols(self, text_bytes: np.ndarray) -> tuple[np.ndarray, Sequence[int]]:
        """Return a one-byte digest per symbol for core selection, and the symbol offsets plus the end offset."""
        return text_bytes, range(len(text_bytes) + 1)

    def _places(
        self, digests: np.ndarray, powers: np.ndarray, inverses: np.ndarray
    ) -> np.ndarray:
        sums = np.zeros(len(digests) + 1, np.uint64)
        np.cumsum(digests * powers[: len(digests)], out=sums[1:])
        count = len(digests) - self.size + 1
        # Replace the low bits of each hash with its position, so the sliding minimum also gives the argmin.
        index_mask = np.uint64((1 << len(powers).bit_length()) - 1)
        minima = (sums[self.size :] - sums[:count]) * inverses[
            :count
        ] & ~index_mask | np.arange(count, dtype=np.uint64)
        covered = 1
        while step := min(covered, self.leads - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        return (minima & index_mask).astype(np.int64)


class _WordCores(_Cores):
    """Variant of :class:`_Cores` whose symbols are words, each terminated by a single space."""

    def normalized(self, text: bytes) -> bytes:
        return _normalize_whitespace(text)

    def count(self, text: Column) -> Column:
        return F.length(text) - F.octet_length(
            F.replace(text.cast("string"), F.lit(" "))
        )

    def substring(self, text: Column, start: Column, count: Column) -> Column:
        words = F.slice(F.split(text.cast("string"), " "), start, count)
        return F.concat(F.array_join(words, " "), F.lit(" ")).cast("binary")

    def codes(self, fragments: list[bytes]) -> np.ndarray:
        words = pc.split_pattern(
            pa.array([fragment[:-1] for fragment in fragments], pa.large_binary()), " "
        ).flatten()
        return words.dictionary_encode().indices.to_numpy()

    def sizes(self, fragments: list[bytes]) -> np.ndarray:
        return np.array([fragment.count(b" ") for fragment in fragments])

    def _symbols(self, text_bytes: np.ndarray) -> tuple[np.ndarray, Sequence[int]]:
        offsets = np.append(0, np.flatnonzero(text_bytes == ord(" ")) + 1)
        return np.add.reduceat(text_bytes, offsets[:-1], dtype=np.uint8), offsets


def _normalize_whitespace(text: bytes) -> bytes:
    normalized = text.translate(_TO_SPACES) + b" "
    while len(collapsed := normalized.replace(b"  ", b" ")) < len(normalized):
        normalized = collapsed
    return normalized.lstrip()


def _batch_document_rows(
    batch: pa.RecordBatch, rows: Iterator[tuple], **types: pa.DataType
) -> Iterator[pa.RecordBatch]:
    """Yield ``rows`` in bounded batches, replacing each row's leading index into ``batch`` with the document keys."""
    while chunk := list(islice(rows, _FRAGMENT_BATCH_SIZE)):
        doc_indices, *columns = zip(*chunk)
        arrays = {
            name: pa.array(column, dtype)
            for (name, dtype), column in zip(types.items(), columns)
        }
        yield pa.record_batch(
            {name: batch[name].take(pa.array(doc_indices)) for name in _DOCUMENT_KEYS}
            | arrays
        )


def _list_runs(
    batches: Iterable[pa.RecordBatch], cores: _Cores
) -> Iterator[pa.RecordBatch]:
    powers = rolling_powers(_WINDOW_BATCH_SIZE + cores.length)
    for batch in batches:
        normalized = [cores.normalized(text) for text in batch["text"].to_pylist()]
        rows = (
            (doc_index, start, end, core_hash, size)
            for doc_index, (text, size) in enumerate(
                zip(normalized, cores.sizes(normalized).tolist())
            )
            for start, end, core_hash, _, _ in cores.runs(text, powers)
        )
        yield from _batch_document_rows(
            batch,
            rows,
            start=pa.int32(),
            end=pa.int32(),
            core=pa.int64(),
            size=pa.int32(),
        )


def _find_singleton_runs(runs: DataFrame) -> DataFrame:
    """Return each document's ``runs`` whose core occurs only once, their total ``windows``, and the text ``size``."""
    min_aggs = [
        F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "start", "end", "size")
    ]
    singleton_runs = (
        runs.groupBy("core")
        .agg(F.count("*").alias("uses"), *min_aggs)
        .filter("uses = 1")
    )
    return singleton_runs.groupBy(_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs"),
        F.sum(F.col("end") - F.col("start")).alias("windows"),
        F.min("size").alias("size"),
    )


def _extract_fragments(
    batches: Iterable[pa.RecordBatch], cores: _Cores
) -> Iterator[pa.RecordBatch]:
    """Yield the fragment of each non-singleton run. ``lead`` is the core's offset from the run's first window."""
    powers = rolling_powers(_WINDOW_BATCH_SIZE + cores.length)
    for batch in batches:
        singleton_starts = [set(starts or ()) for starts in batch["lone"].to_pylist()]
        rows = (
            (doc_index, start, core_hash, core_position - start, fragment)
            for doc_index, text in enumerate(batch["text"].to_pylist())
            for start, _, core_hash, core_position, fragment in cores.runs(
                cores.normalized(text), powers
            )
            if start not in singleton_starts[doc_index]
        )
        yield from _batch_document_rows(
            batch,
            rows,
            start=pa.int32(),
            core=pa.int64(),
            lead=pa.int32(),
            piece=pa.binary(),
        )


def _bucket_fragments(fragments: DataFrame, cores: _Cores, limit: int) -> DataFrame:
    """Deduplicate fragments and widen hot cores until none has more than ``limit`` distinct fragments."""
    bucketed_dfs, block_size = [], cores.leads
    # A fragment's source location is used only if the fragment occurs once.
    min_aggs = [F.min(name).alias(name) for name in (*_DOCUMENT_KEYS, "start")]
    while True:
        deduped = materialize_as_table(
            fragments.groupBy(_FRAGMENT_COLUMNS).agg(
                F.sum("copies").alias("copies"), *min_aggs
            ),
            "pieces",
        )
        hot_cores = materialize_as_table(
            deduped.groupBy("core")
            .count()
            .filter(F.col("count") > limit)
            .select("core"),
            "crowded",
        )
        if block_size == 1 or hot_cores.isEmpty():
            return reduce(DataFrame.unionByName, bucketed_dfs, deduped)
        bucketed_dfs.append(deduped.join(hot_cores, "core", "left_anti"))
        block_size = -(-block_size // _WIDENING_FACTOR)
        fragments = _widen_cores(
            deduped.join(hot_cores, "core", "left_semi"), cores, block_size
        )


def _widen_cores(fragments: DataFrame, cores: _Cores, block_size: int) -> DataFrame:
    """Split fragments into blocks of ``block_size`` windows. The new core is the overlap of a full block's windows.

    A window's block is determined by its distance to the old core, so equal windows still get equal cores.
    """
    fragment = F.col("piece")
    lead = F.col("lead")
    block = F.col("block")
    last_lead = lead - (cores.count(fragment) - cores.length)
    blocks = F.sequence(last_lead - last_lead % block_size, lead, F.lit(block_size))
    max_lead = F.least(lead, block + block_size - 1)
    min_lead = F.greatest(last_lead, block)
    return fragments.withColumn("block", F.explode(blocks)).select(
        *_DOCUMENT_KEYS,
        "copies",
        (F.col("start") + lead - max_lead).alias("start"),
        F.xxhash64(
            cores.substring(
                fragment, lead - block + 1, F.lit(cores.length - block_size + 1)
            )
        ).alias("core"),
        (max_lead - block).alias("lead"),
        cores.substring(
            fragment, lead - max_lead + 1, max_lead - min_lead + cores.length
        ).alias("piece"),
    )


def _find_unique_windows(
    batches: Iterable[pa.RecordBatch], cores: _Cores, shallow_depth: int
) -> Iterator[pa.RecordBatch]:
    """Sort fragment suffixes in chunks that never split a core, and yield the runs of unique windows."""
    for batch in rebatch_by_group(batches, "core"):
        sizes = cores.sizes(batch["piece"].to_pylist())
        core_starts = run_starts(batch["core"].to_numpy())
        chunk_ids = (
            np.cumsum(sizes - cores.length + 1)[core_starts] // _SUFFIX_BATCH_SIZE
        )
        bounds = [*core_starts[run_starts(chunk_ids)], batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            yield _sort_fragment_suffixes(
                batch.slice(start, end - start), sizes[start:end], cores, shallow_depth
            )


def _sort_fragment_suffixes(
    fragments: pa.RecordBatch, sizes: np.ndarray, cores: _Cores, shallow_depth: int
) -> pa.RecordBatch:
    codes = cores.codes(fragments["piece"].to_pylist())
    text = codes.view(np.uint8)
    width = codes.itemsize
    length = cores.length
    offsets = np.cumsum(sizes) - sizes
    fragment_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    suffixes = concat_ranges(offsets, sizes - length + 1)

    # Bucket the windows by core and by the core's offset within the window.
    core_ids = np.unique(fragments["core"].to_numpy(), return_inverse=True)[1]
    buckets = (core_ids * length + offsets + fragments["lead"].to_numpy())[
        fragment_ids[suffixes]
    ] - suffixes
    by_bucket = suffixes[np.argsort(buckets, kind="stable")]
    suffix_array, tied = deep_shallow_sort(
        text, by_bucket * width, np.bincount(buckets), length * width, shallow_depth
    )
    suffix_array //= width

    is_repeated = (
        tied
        | np.append(tied[1:], False)
        | (fragments["copies"].to_numpy() > 1)[fragment_ids[suffix_array]]
    )
    unique_positions = np.sort(suffix_array[~is_repeated])
    start_indices = run_starts(
        unique_positions - np.arange(len(unique_positions)),
        fragment_ids[unique_positions],
    )
    source_rows = fragment_ids[unique_positions[start_indices]]
    starts = (
        fragments["start"].to_numpy()[source_rows]
        + unique_positions[start_indices]
        - offsets[source_rows]
    )
    ends = starts + np.diff(start_indices, append=len(unique_positions))
    runs = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return pa.record_batch(
        {name: fragments[name].take(source_rows) for name in _DOCUMENT_KEYS} | runs
    )


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each document's adjacent runs of unique windows into sorted ``starts`` and ``ends`` arrays."""
    window_spec = Window.partitionBy(_DOCUMENT_KEYS).orderBy("start")
    is_start = ~F.lag("end").over(window_spec).eqNullSafe(F.col("start"))
    is_end = ~F.lead("start").over(window_spec).eqNullSafe(F.col("end"))
    boundaries = runs.withColumns(
        {"start": F.when(is_start, F.col("start")), "end": F.when(is_end, F.col("end"))}
    )
    return boundaries.groupBy(_DOCUMENT_KEYS).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )


def _spans(starts: Column, ends: Column) -> Column:
    """Zip starts and ends into spans, dropping empty ones."""
    spans = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(spans, lambda span: span["start"] < span["end"])


def _unrepeated_spans(size: Column, length: int) -> Column:
    """Return the spans of a ``size``-symbol text covered only by the unique windows in ``starts`` and ``ends``."""
    starts = F.transform(
        "starts", lambda start: F.when(start > 0, start + length - 1).otherwise(0)
    )
    ends = F.transform(
        "ends", lambda end: F.when(end > size - length, size).otherwise(end)
    )
    retained_spans = F.when(
        size < length, _spans(F.array(F.lit(0)), F.array(size))
    ).otherwise(_spans(starts, ends))
    return F.coalesce(retained_spans, F.array())


def _remove_repeated_bytes(
    df: DataFrame, unique_runs: DataFrame, length: int
) -> DataFrame:
    """Keep the bytes covered only by unique windows. Extra columns of ``df`` are appended to the output."""
    size, retained = F.length("text"), F.col("whole")
    parts = F.transform(
        retained,
        lambda s: F.substring("text", s["start"] + 1, s["end"] - s["start"]).cast(
            "string"
        ),
    )
    return (
        df.join(unique_runs, _DOCUMENT_KEYS, "left")
        .withColumn("whole", _unrepeated_spans(size, length))
        .select(
            "id",
            size.cast("long").alias("n_bytes"),
            _spans(
                F.array_prepend(retained["end"], 0),
                F.array_append(retained["start"], size),
            ).alias("spans"),
            F.array_join(parts, "").cast("binary").alias("kept"),
            *df.drop(*_DOCUMENT_KEYS, "text").columns,
        )
    )


def _word_counts(column: pa.Array) -> pa.Array:
    return pa.array(
        [_normalize_whitespace(text.as_py()).count(b" ") for text in column], pa.int32()
    )


def _count_repeated_words(
    df: DataFrame, unique_runs: DataFrame, length: int
) -> DataFrame:
    """Add ``n_repeated_words``, the number of words covered by a repeated window of ``length`` words."""
    size = F.col("n_words")
    unrepeated = F.aggregate(
        _unrepeated_spans(size, length),
        F.lit(0),
        lambda acc, s: acc + s["end"] - s["start"],
    )
    return (
        df.withColumn("n_words", F.arrow_udf(_word_counts, "int")("text"))
        .join(unique_runs, _DOCUMENT_KEYS, "left")
        .select(*df.columns, (size - unrepeated).cast("long").alias("n_repeated_words"))
    )
