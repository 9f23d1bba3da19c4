"""Detect benchmark items in documents, even if numbers, names or units differ. Uses only Spark built-in functions.

Texts are normalized to *templates*: "Tom walks 3 miles" and "Ana walks 12 km" both become
``<name> walks <number> <unit>``. Every sliding window of a document's template is hash-joined to the items' windows.
Matches at the same offset form an alignment, which is accepted if it fills the item's placeholder slots
consistently: equal values in the item map to equal values in the document, and distinct values to distinct ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.llm.inputs import texts
from rostrum.llm.skew import bloom_prefilter, salted_join
from rostrum.operators.joins import fits_broadcast
from rostrum.workspace import materialize_as_table

_TOKEN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion dozen""".split()

# Units of currency, percentage, length, mass, volume, time and speed.
UNITS = """$ € £ ¥ dollar dollars euro euros cent cents % percent ° degree degrees
    mm cm km metre metres meter meters kilometre kilometres kilometer kilometers inch inches foot feet yard yards
    mile miles mg kg gram grams kilogram kilograms ounce ounces pound pounds ton tons
    ml litre litres liter liters gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years mph kph""".split()

# Stop words that are often capitalized at the start of a sentence but must not be treated as names.
FUNCTION_WORDS = """a after an and are as at but by can do does each find for from he her his how if in is it its of on
    she so that the their then there these they this to was we what when where which who why with you""".split()


def detect_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_item_tokens: int = 4,
    min_overlap: float = 0.5,
    enough_tokens: int = 13,
    min_consistency: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
) -> DataFrame:
    """Flag each row as ``contaminated`` if it matches an item in ``benchmark``.

    A row matches if consistent alignments cover at least ``min_overlap`` of an item's tokens, or a single one covers
    at least ``enough_tokens``. An alignment's consistency is the smaller of the two sides' distinct slot value counts,
    divided by the number of distinct value pairs. ``n_items`` counts the leaked items; ``item_id``, ``overlap`` and
    ``reworded`` (any slot value differs) describe the leak with the highest overlap, with ties broken by smallest id.

    Matching ignores case and punctuation. Items shorter than ``window`` must match in full, and items with fewer than
    ``min_item_tokens`` tokens are skipped to avoid false positives. Null and empty texts are never flagged, and an
    empty benchmark flags nothing. Rows with duplicate ids are evaluated together, and all of them are returned.
    """
    if not 1 <= min_item_tokens <= window:
        raise ValueError("min_item_tokens must be from 1 to window.")
    benchmark_index = materialize_as_table(
        _build_benchmark_index(
            texts(benchmark, item_column, text_column), window, min_item_tokens
        ),
        "item-windows",
    )
    widths = benchmark_index.agg(F.collect_set("width")).first()[0] or [window]
    texts_df = texts(documents, id_column, text_column)
    document_windows = _hash_windows(
        _canonicalize(texts_df, names=F.lit(True)), F.array(*map(F.lit, widths))
    ).select(
        "id",
        "key",
        F.col("start").alias("found_at"),
        F.slice("words", "start", "width").alias("found"),
    )
    best_match = F.min(F.struct(-F.col("overlap"), "item_id", "overlap", "reworded"))
    leaks = (
        _compute_alignments(_match_windows(document_windows, benchmark_index))
        .filter(F.col("consistency") >= min_consistency)
        .groupBy("id", "item_id", "item_tokens")
        .agg(
            (F.size(_collect_array_union("covered")) / F.col("item_tokens")).alias(
                "overlap"
            ),
            F.max(F.size("covered")).alias("longest"),
            F.bool_or("reworded").alias("reworded"),
        )
        .filter((F.col("overlap") >= min_overlap) | (F.col("longest") >= enough_tokens))
        .groupBy("id")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return texts_df.join(materialize_as_table(leaks, "leaks"), "id", "left").select(
        F.col("id").alias(id_column),
        F.col("best").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "best.item_id",
        F.coalesce("best.overlap", F.lit(0.0)).alias("overlap"),
        F.coalesce("best.reworded", F.lit(False)).alias("reworded"),
    )


def _canonicalize(df: DataFrame, names: Column) -> DataFrame:
    """Return each text's lowercase ``words`` and ``template``. If ``names`` is true, mask mixed-case words as names."""

    def mask_token(token: Column, word: Column) -> Column:
        is_name = (
            names
            & (token != word)
            & ~word.isin(FUNCTION_WORDS)
            & (token != F.upper(token))
        )
        # ":" follows "9" in ASCII, so this range matches tokens that start with a digit.
        is_number = ((word >= "0") & (word < ":")) | word.isin(NUMBER_WORDS)
        return (
            F.when(is_number, "<number>")
            .when(word.isin(UNITS), "<unit>")
            .when(is_name, "<name>")
            .otherwise(word)
        )

    return (
        df.withColumn("tokens", F.regexp_extract_all("text", F.lit(_TOKEN), 0))
        .withColumn("words", F.transform("tokens", F.lower))
        .select(
            "id", "words", F.zip_with("tokens", "words", mask_token).alias("template")
        )
    )


def _hash_windows(canonical_df: DataFrame, widths: Column) -> DataFrame:
    """Return one row per sliding window of each width, with its hash ``key`` and 1-based ``start``.

    A window that is mostly placeholders would match too broadly, so its unmasked words are hashed instead.
    """
    # explode_outer stops Spark from inferring a filter that would evaluate the template a second time.
    windows = (
        canonical_df.withColumn(
            "is_slot", F.transform("template", lambda token: token.startswith("<"))
        )
        .withColumn(
            "start",
            F.explode_outer(
                F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)))
            ),
        )
        .withColumn("width", F.explode_outer(widths))
        .filter(F.col("start") + F.col("width") - 1 <= F.size("words"))
    )
    num_slots = F.size(F.array_remove(F.slice("is_slot", "start", "width"), False))
    template_hash, words_hash = (
        F.xxhash64(F.slice(name, "start", "width")) for name in ("template", "words")
    )
    return windows.withColumn(
        "key",
        F.when(2 * num_slots <= F.col("width"), template_hash).otherwise(words_hash),
    )


def _build_benchmark_index(items: DataFrame, window: int, min_tokens: int) -> DataFrame:
    """Index the items' windows with and without name masking, since names are undetectable in single-case text.

    ``slots`` has one space-separated field per window token: the slot's value, or empty if the token is not a slot.
    """
    canonical_df = _canonicalize(
        items.withColumn("names", F.explode(F.lit([True, False]))), F.col("names")
    )
    num_tokens = F.size("words")
    window_slices = [F.slice(name, "start", "width") for name in ("is_slot", "words")]
    slot_values = F.array_join(
        F.zip_with(
            *window_slices, lambda is_slot, word: F.when(is_slot, word).otherwise("")
        ),
        " ",
    )
    return (
        _hash_windows(
            canonical_df.filter(num_tokens >= min_tokens),
            F.array(F.least(num_tokens, F.lit(window))),
        )
        .withColumns({"item_tokens": num_tokens, "slots": slot_values})
        .select(
            "key",
            F.col("id").alias("item_id"),
            "item_tokens",
            "start",
            "width",
            "slots",
        )
        .distinct()
    )


def _match_windows(
    document_windows: DataFrame, benchmark_index: DataFrame
) -> DataFrame:
    """Join the document windows to the benchmark index.

    There is a window for every word in the corpus, so if the index is too large to broadcast, a Bloom filter prunes
    the windows before the shuffle. That join is salted to handle skew from passages shared by many documents.
    """
    if fits_broadcast(benchmark_index):
        return document_windows.join(F.broadcast(benchmark_index), "key")
    candidates = materialize_as_table(
        bloom_prefilter(document_windows, benchmark_index, "key"), "likely-windows"
    )
    matched_index = materialize_as_table(
        benchmark_index.join(
            candidates.groupBy("key").agg(F.count("*").alias("uses")), "key"
        ),
        "used-windows",
    )
    return salted_join(
        candidates, matched_index, "key", "uses", F.struct("id", "found_at")
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _compute_alignments(matches: DataFrame) -> DataFrame:
    """Group matches by document, item and offset, and compute the ``covered`` item tokens and slot consistency."""
    value_pairs = F.arrays_zip(F.split("slots", " ").alias("stated"), "found")
    slot_pairs = F.col("filled")
    min_distinct_count = F.least(
        *(F.size(F.array_distinct(slot_pairs[field])) for field in ("stated", "found"))
    )
    return (
        matches.groupBy(
            "id",
            "item_id",
            "item_tokens",
            (F.col("found_at") - F.col("start")).alias("shift"),
        )
        .agg(
            _collect_array_union(
                F.sequence("start", F.col("start") + F.col("width") - 1)
            ).alias("covered"),
            _collect_array_union(
                F.filter(value_pairs, lambda pair: pair["stated"] != "")
            ).alias("filled"),
        )
        .withColumn(
            "consistency",
            F.coalesce(
                F.try_divide(min_distinct_count, F.size(slot_pairs)), F.lit(1.0)
            ),
        )
        .withColumn(
            "reworded",
            F.exists(slot_pairs, lambda pair: pair["stated"] != pair["found"]),
        )
    )
