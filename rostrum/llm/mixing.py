"""Mix sources to target weights in fixed-size word blocks, using only built-in Spark functions.

Each source's documents are concatenated and split into numbered blocks. Every output shard samples its per-source
block counts from a multinomial distribution. A source's draws are numbered across shards, mapped to block indices
by a pseudorandom permutation that changes each epoch, and joined to the blocks. Blocks are therefore sampled
without replacement within an epoch, and the same seed produces the same mixture on any cluster.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostrum.functions.arrays import find_interval_index, array_literal
from rostrum.operators.offsets import with_offsets
from rostrum.workspace import materialize_as_table

_WORD = r"[^\x20\x09-\x0D]+"
_SHUFFLE_ROUNDS = 48
# A hash of the text (``version``) disambiguates rows with the same id.
_DOCUMENT_KEYS = ["id", "source", "version"]


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a mixture, computed without shuffling any text.

    ``pieces`` has one row per document span in a block: the block's ``shard``, ``slot`` and ``epoch``,
    the document keys, and the span's ``first_word`` (zero-based) and length in ``words``.
    """

    rows: DataFrame
    placed: DataFrame
    pieces: DataFrame
    id_column: str
    text_column: str

    def usage(self) -> DataFrame:
        """Return each row's id, ``size``, ``source_size``, ``target`` and words sampled over all epochs (``taken``)."""
        sampled_counts = self.pieces.groupBy("row_index").agg(
            F.sum("words").alias("taken")
        )
        report = self.placed.join(sampled_counts, "row_index", "left").fillna(
            0, ["taken"]
        )
        return report.select(
            F.col("id").alias(self.id_column), "size", "source_size", "target", "taken"
        )

    def blocks(self) -> DataFrame:
        """Return the ``words`` of the block at each ``shard`` and ``slot``."""
        spans = self._turns(split=F.lit(True)).withColumn(
            "piece", F.explode_outer("pieces")
        )
        part = F.struct("row_index", _slice_words(F.col("piece")).alias("words"))
        parts = spans.groupBy("piece.shard", "piece.slot").agg(
            F.sort_array(F.collect_list(part)).alias("parts")
        )
        return parts.select("shard", "slot", F.flatten("parts.words").alias("words"))

    def documents(self) -> DataFrame:
        """Return each input row once per epoch that samples it. Partially sampled texts keep only the sampled words."""
        is_partial = F.col("all_words").isNotNull()
        sampled_text = F.array_join(F.flatten(F.transform("pieces", _slice_words)), " ")
        columns = {
            name: F.col("row")[name] for name in self.rows.schema["row"].dataType.names
        }
        columns[self.text_column] = F.when(is_partial, sampled_text).otherwise(
            columns[self.text_column]
        )
        epoch_rows = self._turns(split=F.col("taken") < F.col("size"))
        return epoch_rows.select(
            [column.alias(name) for name, column in columns.items()]
        )

    def _turns(self, split: Column) -> DataFrame:
        """Join each input ``row`` to its ``pieces`` per epoch, populating ``all_words`` where ``split`` is true."""
        piece = F.struct("first_word", "words", "shard", "slot")
        epoch_pieces = self.pieces.groupBy(
            *_DOCUMENT_KEYS, "row_index", "size", "epoch"
        ).agg(
            F.sort_array(F.collect_list(piece)).alias("pieces"),
            F.sum("words").alias("taken"),
        )
        words = F.when(
            split, F.regexp_extract_all(F.col("row")[self.text_column], F.lit(_WORD), 0)
        )
        return (
            self.rows.drop("text")
            .dropDuplicates(_DOCUMENT_KEYS)
            .join(epoch_pieces, _DOCUMENT_KEYS)
            .withColumn("all_words", words)
        )


def _slice_words(piece: Column) -> Column:
    return F.slice(
        "all_words", (piece["first_word"] + 1).cast("int"), piece["words"].cast("int")
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | Sequence[float],
    total_share: float = 1.0,
    max_epochs: float = 2,
    *,
    block_words: int = 1024,
    shard_blocks: int = 1024,
    seed: int = 0,
    max_sources: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mixture:
    """Plan a mixture of ``total_share`` times the corpus word count, allocated across sources by weight.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence cycled over the sources in code
    point order, nulls last. Each source is capped at ``max_epochs`` times its size, and the excess is redistributed.
    Targets are met to the nearest word, so the last block of an epoch and of a source's allocation may be partial.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled. Duplicate rows are
    separate documents. Per-source values are embedded in the plan, so exceeding ``max_sources`` raises ``ValueError``.
    """
    doc_id = documents[id_column]
    text = F.coalesce(documents[text_column].cast("string"), F.lit(""))
    source = documents[source_column].cast("string")
    rows = documents.filter(doc_id.isNotNull()).select(
        doc_id.alias("id"),
        F.struct(source.isNull().alias("is_null"), source.alias("name")).alias(
            "source"
        ),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
        F.struct("*").alias("row"),
    )
    doc_sizes = materialize_as_table(
        rows.select(
            *_DOCUMENT_KEYS,
            F.regexp_count("text", F.lit(_WORD)).cast("long").alias("size"),
        ),
        "sizes",
    )
    source_stats = (
        doc_sizes.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .orderBy("source")
        .take(max_sources + 1)
    )
    if len(source_stats) > max_sources:
        raise ValueError(f"There are more than max_sources={max_sources} sources.")

    sizes = [size for _, size, _ in source_stats]
    if isinstance(weights, Mapping):
        weights = [
            weights.get(source_key["name"], 0) for source_key, _, _ in source_stats
        ]
    caps = [max_epochs * size for size in sizes]
    targets = capped_targets(
        [weight for weight, _ in zip(cycle(weights), sizes)],
        caps,
        total_share * sum(sizes),
    )

    source_index = find_interval_index(
        [0, *accumulate(count for _, _, count in source_stats)], F.col("row_index")
    )
    doc_offsets = (
        with_offsets(doc_sizes, "source", ["id", "version"], "size")
        .withColumn("number", source_index)
        .withColumns(
            {
                "source_size": _lookup_by_source(sizes),
                "target": _lookup_by_source(targets, "double"),
            }
        )
    )
    doc_offsets = materialize_as_table(doc_offsets, "placed")
    layout = _BlockLayout(
        sizes, [round(target) for target in targets], block_words, seed
    )
    pieces = layout.cut(doc_offsets, layout.draw(documents.sparkSession, shard_blocks))
    return Mixture(rows, doc_offsets, pieces, id_column, text_column)


def capped_targets(
    weights: Sequence[float], caps: Sequence[float], total: float
) -> list[float]:
    """Allocate ``total`` by weight, redistributing any excess until no target exceeds its cap (water-filling)."""
    if len(weights) != len(caps) or min([total, *weights, *caps]) < 0:
        raise ValueError(
            "Every source needs a weight, and no weight, share or number of epochs may be negative."
        )
    scale, remaining_weight = 0.0, sum(weights)
    for _, weight, cap in sorted(
        (cap / weight, weight, cap) for weight, cap in zip(weights, caps) if weight
    ):
        scale = total / max(remaining_weight, weight)
        if scale * weight <= cap:
            break
        total = total - cap
        remaining_weight = remaining_weight - weight
    return [float(min(cap, scale * weight)) for weight, cap in zip(weights, caps)]


def permute_index(index: Column, count: Column, key: Column) -> Column:
    """Apply a pseudorandom permutation of ``0 .. count - 1``: the swap-or-not shuffle of Hoang, Morris and Rogaway."""

    def swap_or_not(position: Column, round_index: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_index), count) - position, count)
        return F.when(
            F.xxhash64(key, round_index, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(array_literal(range(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _lookup_by_source(values: Sequence[float], data_type: str = "long") -> Column:
    return F.get(array_literal(values, data_type), "number")


@dataclass(frozen=True)
class _BlockLayout:
    """Block layout for sources with word counts ``sizes`` and targets ``wanted``, indexed by source ``number``."""

    sizes: list[int]
    wanted: list[int]
    length: int
    seed: int

    def _count(self, num_words: int) -> int:
        return -(-num_words // self.length)

    def draw(self, spark: SparkSession, shard_blocks: int) -> DataFrame:
        """Assign each ``shard`` and ``slot`` a source ``number`` and a ``draw`` index within that source."""
        epochs = [
            divmod(target, max(size, 1))
            for target, size in zip(self.wanted, self.sizes)
        ]
        quotas = [
            full_epochs * self._count(size) + self._count(remainder)
            for (full_epochs, remainder), size in zip(epochs, self.sizes)
        ]
        random_index = F.pmod(
            F.xxhash64(F.lit(self.seed), "id"), F.lit(max(sum(quotas), 1))
        )
        shard = F.expr(f"id div {shard_blocks}")
        source_index = find_interval_index([0, *accumulate(quotas)], random_index)
        counts = materialize_as_table(
            spark.range(sum(quotas))
            .groupBy(shard.alias("shard"), source_index.alias("number"))
            .count(),
            "counts",
        )
        draws = with_offsets(counts, "number", ["shard"], "count").select(
            "shard",
            "number",
            F.explode(
                F.sequence("group_offset", F.expr("group_offset + count - 1"))
            ).alias("draw"),
        )
        draw_counts = dict(counts.groupBy("number").sum("count").collect())
        rebalanced = _rebalance_draws(
            draws,
            quotas,
            [draw_counts.get(source_index, 0) for source_index in range(len(quotas))],
        )
        shuffle_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(F.lit(self.seed), "number", "draw"), "number", "draw"
        )
        return rebalanced.withColumn("slot", F.row_number().over(shuffle_window) - 1)

    def cut(self, doc_offsets: DataFrame, draws: DataFrame) -> DataFrame:
        """Map draws to block indices and join them to the document spans in each block."""
        size = _lookup_by_source(self.sizes)
        position = F.col("turn")
        full_blocks = F.col("full_blocks")
        # A source's trailing partial block stays last in each epoch, so the word count before any draw is known.
        key = F.xxhash64(F.lit(self.seed), "number", "epoch")
        block = F.when(
            position < full_blocks, permute_index(position, full_blocks, key)
        ).otherwise(position)
        words_left = (
            _lookup_by_source(self.wanted)
            - F.col("epoch") * size
            - position * self.length
        )
        sampled_blocks = (
            draws.withColumn(
                "blocks",
                _lookup_by_source([self._count(num_words) for num_words in self.sizes]),
            )
            .withColumn(
                "full_blocks",
                _lookup_by_source(
                    [num_words // self.length for num_words in self.sizes]
                ),
            )
            .withColumns(
                {"epoch": F.expr("draw div blocks"), "turn": F.expr("draw % blocks")}
            )
            .select(
                "shard",
                "slot",
                "epoch",
                "number",
                block.alias("block"),
                words_left.alias("words_left"),
            )
        )
        spanned_blocks = F.expr(
            f"sequence(group_offset div {self.length}, (group_offset + size - 1) div {self.length})"
        )
        block_start = F.col("block") * self.length - F.col("group_offset")
        start = F.greatest(block_start, F.lit(0))
        end = block_start + F.least("words_left", F.lit(self.length))
        # Force a sort-merge join: the draws are exploded from a small table of counts, so Spark would otherwise
        # underestimate their size and broadcast them.
        return (
            doc_offsets.filter("size > 0")
            .withColumn("block", F.explode_outer(spanned_blocks))
            .join(sampled_blocks.hint("merge"), ["number", "block"])
            .withColumns({"first_word": start, "words": F.least(end, "size") - start})
            .filter("words > 0")
            .select(
                "shard",
                "slot",
                "epoch",
                *_DOCUMENT_KEYS,
                "row_index",
                "size",
                "first_word",
                "words",
            )
        )


def _rebalance_draws(
    draws: DataFrame, quotas: list[int], draw_counts: list[int]
) -> DataFrame:
    """Reassign each source's over-quota draws, which fall in the last shards, to sources that are under quota."""
    surplus_starts = [
        0,
        *accumulate(max(count - quota, 0) for count, quota in zip(draw_counts, quotas)),
    ]
    shortfall_starts = [
        0,
        *accumulate(max(quota - count, 0) for count, quota in zip(draw_counts, quotas)),
    ]
    offset_past_quota = F.col("draw") - _lookup_by_source(quotas)
    surplus_index = F.col("spare")
    return (
        draws.withColumn(
            "spare",
            F.when(
                offset_past_quota >= 0,
                _lookup_by_source(surplus_starts) + offset_past_quota,
            ),
        )
        .withColumn(
            "number",
            F.when(surplus_index.isNull(), F.col("number")).otherwise(
                find_interval_index(shortfall_starts, surplus_index)
            ),
        )
        .withColumn(
            "draw",
            F.coalesce(
                _lookup_by_source(draw_counts)
                + surplus_index
                - _lookup_by_source(shortfall_starts),
                "draw",
            ),
        )
        .drop("spare")
    )
