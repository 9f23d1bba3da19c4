"""Test that mixtures meet their targets, respect epoch limits and contain exactly the words they report."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pytest import approx

from rostrum.llm.mixing import capped_targets, mix_sources, permute_index
from tests.comparing import rows
from tests.llm.corpora import documents

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def corpus():
    """Build test documents in which each word encodes its document ID and position."""
    rng = random.Random(10)
    sources = ["big"] * 60 + ["Z"] * 4 + ["é"] * 20 + [None] * 20
    lengths = [3000, *(rng.randrange(60) for _ in sources[1:])]
    texts = [
        "\t".join(f"{doc_id}:{pos}" for pos in range(length))
        for doc_id, length in enumerate(lengths)
    ]
    return [
        *zip(range(len(sources)), sources, texts),
        (200, "big", None),
        (201, "empty", " "),
        (None, "big", "no id"),
    ]


def run_mix_sources(spark, records, seed=0):
    df = documents(spark, records, DOCUMENTS_SCHEMA)
    return mix_sources(
        df, (3, 1, 2), 1.5, 2, block_words=16, shard_blocks=50, seed=seed
    )


@pytest.mark.parametrize(
    ("weights", "caps", "total", "targets"),
    [
        ([3, 1, 2], [100, 100, 100], 60, [30, 10, 20]),
        ([3, 1, 2], [6, 100, 30], 60, [6, 24, 30]),
        ([1, 0, 1], [5, 100, 7], 60, [5, 0, 7]),
    ],
)
def test_redistributes_excess_until_no_target_exceeds_its_cap(
    weights, caps, total, targets
):
    assert capped_targets(weights, caps, total) == approx(targets)


def test_index_permutations_are_bijective_and_differ_by_key(spark):
    indices = spark.sql(
        "SELECT n, key, explode(sequence(0L, n - 1)) i FROM VALUES (1, 0), (97, 0), (97, 1) t (n, key)"
    )
    actual = sorted(
        rows(
            indices.withColumn(
                "to", permute_index(F.col("i"), F.col("n"), F.col("key"))
            )
        )
    )
    singleton, first, second = (
        [row[3] for row in group] for group in (actual[:1], actual[1:98], actual[98:])
    )
    assert singleton == [0] and sorted(first) == sorted(second) == list(range(97))
    assert sum(a == b for a, b in zip(first, second)) < 10


@pytest.mark.usefixtures("as_if_large")
def test_usage_blocks_and_documents_are_consistent_and_meet_targets(spark):
    records = corpus()
    mixture = run_mix_sources(spark, records)
    usage = {doc_id: measures for doc_id, *measures in rows(mixture.usage())}
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc_id, source, text in records[:-1]:
        source_sizes[source] += len((text or "").split())
        sampled_sizes[source] += usage[doc_id][3]
    source_order = ["Z", "big", "empty", "é", None]
    targets = dict(
        zip(
            source_order,
            capped_targets(
                [3, 1, 2, 3, 1],
                [2 * source_sizes[s] for s in source_order],
                1.5 * source_sizes.total(),
            ),
        )
    )
    assert {doc_id: measures[:3] for doc_id, measures in usage.items()} == {
        doc_id: [len((text or "").split()), source_sizes[source], targets[source]]
        for doc_id, source, text in records[:-1]
    }
    assert sampled_sizes == Counter(
        {source: round(target) for source, target in targets.items()}
    )

    blocks = sorted(rows(mixture.blocks()))
    assert [block[:2] for block in blocks] == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert sum(len(words) != 16 for *_, words in blocks) <= 2 * len(source_order)
    word_counts = Counter(word for *_, words in blocks for word in words)
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert max(word_counts.values()) == 2 and words_per_doc == Counter(
        {doc_id: row[3] for doc_id, row in usage.items()}
    )
    assert all(
        len(
            {
                records[int(words[0].split(":")[0])][1]
                for shard, _, words in blocks
                if shard == i
            }
        )
        > 2
        for i in range(5)
    )

    document_rows = rows(mixture.documents().select("text", "size"))
    assert (
        Counter(word for text, _ in document_rows for word in text.split())
        == word_counts
    )
    assert Counter(document_rows)[records[60][2], "extra"] == 2


def test_mixture_is_deterministic_per_seed_and_preserves_duplicate_rows(spark):
    records = corpus() + corpus()[:2]
    baseline, reordered, reseeded = (
        run_mix_sources(spark, *args)
        for args in ((records, 0), (records[::-1], 0), (records, 1))
    )
    usage = sorted(rows(baseline.usage()))
    assert len(usage) == len(records) - 1 and sorted(
        rows(reordered.usage())
    ) == usage != sorted(rows(reseeded.usage()))
    assert sum(
        len(text.split()) for (text,) in rows(baseline.documents().select("text"))
    ) == sum(row[4] for row in usage)


def test_handles_named_weights_and_empty_input(spark):
    df = documents(
        spark,
        [(1, "a", "x y z"), (2, "b", "u v w"), (3, None, "p q")],
        DOCUMENTS_SCHEMA,
    )
    usage = mix_sources(df, {"a": 1, None: 1}, total_share=0.5).usage()
    assert sorted(rows(usage.select("doc_id", "taken"))) == [(1, 2), (2, 0), (3, 2)]
    assert rows(run_mix_sources(spark, []).usage()) == []
