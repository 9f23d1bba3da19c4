"""Toxic passage detection and document-level toxicity scoring.

1. Score words, and stems shared by rare words, by their toxic-versus-clean log-odds under Dirichlet priors
   (Monroe et al., "Fightin' words", 2008). Terms with no significant difference share one slightly negative score.
2. Find all maximal-scoring segments of a text in a single linear scan (Ruzzo and Tompa, 1999).
3. Flag statistically significant segments as toxic passages. Segment scores in clean text have an exponential tail,
   so their maximum follows an extreme-value distribution that depends on text length (Karlin and Altschul, 1990).
   Its two parameters are estimated from the clean training texts.
4. Combine the passages with the sum statistic (Karlin and Altschul, 1993), and convert this evidence to a
   probability with a logistic curve fitted to the labels.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostrum.llm.inputs import MAX_TRAINING_ROWS, labelled_texts, texts
from rostrum.llm.lexicon import STEM_LENGTHS, Lexicon, iter_word_batches
from rostrum.workspace import materialize_as_table

_SEGMENT = pa.struct({"start": pa.int32(), "end": pa.int32(), "score": pa.float64()})
_SCAN_RESULT_TYPE = pa.struct({"words": pa.int64(), "segments": pa.list_(_SEGMENT)})


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return the start, exclusive end and score of every maximal-scoring segment, in linear time."""
    positive_idx = np.flatnonzero(scores > 0)
    if not len(positive_idx):
        return []
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    # Each entry holds its bounds, their prefix sums, and the index of the nearest earlier entry with a lower start sum.
    stack: list[tuple[int, int, float, float, int]] = []
    for start, low, high in zip(
        positive_idx.tolist(),
        prefix_sums[positive_idx].tolist(),
        prefix_sums[positive_idx + 1].tolist(),
    ):
        end, prev_idx = start + 1, len(stack) - 1
        while True:
            while prev_idx >= 0 and stack[prev_idx][2] >= low:
                prev_idx = stack[prev_idx][4]
            if prev_idx < 0 or stack[prev_idx][3] >= high:
                break
            merge_idx = prev_idx
            start, _, low, _, prev_idx = stack[merge_idx]
            del stack[merge_idx:]
        stack.append((start, end, low, high, prev_idx))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


@dataclass(frozen=True)
class ToxicityModel:
    """Per-term ``log_odds`` (shortest term first; see :mod:`rostrum.llm.lexicon`) and calibration parameters.

    In ``n`` clean words, ``rate * n * exp(-decay * s)`` segments are expected to score ``s`` or more.
    """

    log_odds: dict[str, float]
    significance: float = 0.01
    rate: float = 1.0
    decay: float = 1.0
    intercept: float = 0.0
    slope: float = 0.0

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "toxic",
        *,
        prior: float = 1.0,
        significance: float = 0.01,
        max_terms: int = 100_000,
        max_training_rows: int = MAX_TRAINING_ROWS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> "ToxicityModel":
        """Fit on at most ``max_training_rows`` labelled ids; see :func:`rostrum.llm.inputs.labelled_texts`.

        ``prior`` is the per-term pseudo-count, and ``max_terms`` limits the vocabulary size. A passage is significant
        if clean text of the same length is expected to contain at most ``significance`` segments scoring as high.
        Unless both classes are present, no passages are detected and every text scores the smoothed fraction of
        toxic labels, which is near 0 if there are no labels.
        """
        training = labelled_texts(
            documents, labels, label_column, max_training_rows, id_column, text_column
        )
        training = materialize_as_table(
            training.withColumn("text", F.col("text").cast("binary")), "training-texts"
        )
        model = cls(
            _fit_log_odds(
                training, _select_discriminative_terms(training, max_terms), prior
            ),
            significance,
        )
        scanned = materialize_as_table(model._scan(training), "training-segments")

        clean_stats = scanned.filter("label = 0").agg(
            F.sum("words"),
            F.sum(F.size("segments")),
            F.sum(_array_sum(F.col("segments.score"))),
        )
        # Add-one smoothing keeps both parameters finite and defaults the decay to 1, its value for true log-odds.
        num_words, num_segments, total_score = (
            1 + (value or 0) for value in clean_stats.first()
        )
        model = replace(
            model, rate=num_segments / num_words, decay=num_segments / total_score
        )

        evidence_bins = (
            model._weigh(scanned)
            .groupBy(F.round("evidence", 2))
            .agg(F.sum("label"), F.count("*"))
        )
        intercept, slope = _fit_logistic_curve(
            *np.array(sorted(evidence_bins.collect()), float).reshape(-1, 3).T
        )
        return replace(model, intercept=intercept, slope=slope)

    def score(
        self,
        documents: DataFrame,
        *,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return each row's id, ``score`` from 0 to 1, and significant ``passages``. Does not shuffle.

        A passage has ``start`` and exclusive ``end`` character offsets, a ``score``, and the ``expected`` number of
        segments scoring at least as high in clean text. Null and empty texts get no passages and the minimum score.
        Duplicate rows are preserved.
        """
        with_evidence = self._weigh(
            self._scan(texts(documents, id_column, text_column))
        )
        probability = 1 / (1 + F.exp(-self.intercept - self.slope * F.col("evidence")))
        return with_evidence.select(
            F.col("id").alias(id_column), probability.alias("score"), "passages"
        )

    def _scan(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with its word count (``words``) and maximal-scoring ``segments``."""

        @F.arrow_udf(
            "words long, segments array<struct<start int, end int, score double>>"
        )
        def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            lexicon = Lexicon(list(self.log_odds))
            log_odds = np.array(list(self.log_odds.values()))

            def scan_text(text: str) -> tuple[int, list[tuple]]:
                starts, ends, term_ids = lexicon.match(text)
                return len(term_ids), [
                    (starts[i], ends[j - 1], score)
                    for i, j, score in maximal_segments(log_odds[term_ids])
                ]

            for batch in batches:
                yield pa.array(
                    list(map(scan_text, _decode_texts(batch))), _SCAN_RESULT_TYPE
                )

        return (
            df.withColumn("text", scan(F.col("text").cast("binary")))
            .select("*", "text.*")
            .drop("text")
        )

    def _weigh(self, scanned: DataFrame) -> DataFrame:
        """Add the significant ``passages`` and their ``evidence``, ``ln(1 - ln p)`` for the joint p-value ``p``."""

        def normalize_score(score: Column) -> Column:
            return self.decay * score - F.log(self.rate * F.col("words"))

        passages = F.transform(
            F.filter(
                "segments",
                lambda segment: normalize_score(segment["score"])
                >= -math.log(self.significance),
            ),
            lambda segment: segment.withField(
                "expected", F.exp(-normalize_score(segment["score"]))
            ),
        )
        # For r passages whose normalized scores sum to t, p is about exp(-t) * t^(r - 1) / (r! * (r - 1)!).
        total = _array_sum(F.transform("passages.score", normalize_score))
        count = F.size("passages")
        log_factorials = _array_sum(
            F.transform(
                "passages", lambda _, i: F.log1p(i) + F.log(F.greatest(i, F.lit(1)))
            )
        )
        joint_neg_log_p = total - (count - 1) * F.log(total) + log_factorials
        max_score = normalize_score(F.array_max("segments.score"))
        single_neg_log_p = F.coalesce(-F.log(-F.expm1(-F.exp(-max_score))), max_score)
        evidence = F.log1p(F.greatest(joint_neg_log_p, single_neg_log_p, F.lit(0.0)))
        return scanned.withColumn("passages", passages).withColumn("evidence", evidence)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _decode_texts(encoded_texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in encoded_texts)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per batch and label."""
    for batch in batches:
        for label in (0, 1):
            doc_freqs = Counter()
            for text in _decode_texts(
                batch["text"].filter(batch["label"].to_numpy() == label)
            ):
                doc_freqs.update(set(chain.from_iterable(iter_word_batches(text))))
            words = pa.array(list(doc_freqs), pa.string())
            counts = np.fromiter(doc_freqs.values(), np.int64)
            yield pa.record_batch(
                {"word": words, "texts": counts, "toxic": label * counts}
            )


def _select_discriminative_terms(training: DataFrame, max_terms: int) -> list[str]:
    """Return the empty term and the terms whose frequency differs significantly by class, shortest first."""
    sum_exprs = [F.sum(name).alias(name) for name in ("texts", "toxic")]
    partial_counts = training.mapInArrow(
        _count_document_frequencies, "word string, texts long, toxic long"
    )
    word_counts = materialize_as_table(
        partial_counts.groupBy("word").agg(*sum_exprs), "word-counts"
    )
    totals = word_counts.agg(F.count("*").alias("words"), *sum_exprs).first()
    if not totals.words or totals.toxic in (0, totals.texts):
        return [""]

    full_word = F.concat("word", F.lit(" "))
    toxic_rate = totals.toxic / totals.texts
    terms = F.array_distinct(
        F.array(
            full_word, *(F.left(full_word, F.lit(length)) for length in STEM_LENGTHS)
        )
    )
    outcomes = (
        (F.col("toxic"), toxic_rate),
        (F.col("texts") - F.col("toxic"), 1 - toxic_rate),
    )
    log_likelihood_ratio = sum(
        F.coalesce(n * F.log(n / (p * F.col("texts"))), F.lit(0.0)) for n, p in outcomes
    )
    # The log(vocabulary size) threshold corrects for multiple testing, so unrelated words rarely pass by chance.
    significant_terms = (
        word_counts.withColumn("term", F.explode_outer(terms))
        .groupBy("term")
        .agg(*sum_exprs)
        .select("term", log_likelihood_ratio.alias("ratio"))
        .filter(F.col("ratio") > math.log(totals.words))
        .orderBy(F.desc("ratio"), "term")
    )
    return [
        "",
        *sorted((row.term for row in significant_terms.take(max_terms)), key=len),
    ]


def _count_term_occurrences(
    batches: Iterable[pa.RecordBatch], terms: list[str]
) -> Iterator[pa.RecordBatch]:
    lexicon = Lexicon(terms)
    term_counts = np.zeros((2, len(terms)), np.int64)
    for batch in batches:
        for text, label in zip(
            _decode_texts(batch["text"]), batch["label"].to_pylist()
        ):
            np.add.at(term_counts[label], lexicon.match(text)[2], 1)
    yield pa.record_batch(
        {
            "term": np.arange(len(terms)),
            "clean": term_counts[0],
            "toxic": term_counts[1],
        }
    )


def _fit_log_odds(
    training: DataFrame, terms: list[str], prior: float
) -> dict[str, float]:
    """Estimate term log-odds, counting each word under its longest matching term. Priors scale with class size."""
    partial_counts = training.mapInArrow(
        partial(_count_term_occurrences, terms=terms),
        "term long, clean long, toxic long",
    )
    term_counts = np.zeros((len(terms), 2))
    for term_id, *counts in (
        partial_counts.groupBy("term").sum("clean", "toxic").collect()
    ):
        term_counts[term_id] = counts
    if not term_counts.sum(axis=0).all():
        return dict.fromkeys(terms, 0.0)
    clean, toxic = (term_counts * term_counts.sum() / term_counts.sum(axis=0) + prior).T
    return dict(zip(terms, np.log(toxic / clean).tolist()))


def _fit_logistic_curve(
    evidence: np.ndarray, toxic_counts: np.ndarray, row_counts: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope by Newton's method. A weak prior keeps them finite under perfect separation."""
    design = np.column_stack([np.ones_like(evidence), evidence])
    prior_mean = np.array([-3.0, 2.0])
    prior_precision = 0.1
    coefs = np.zeros(2)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-design @ coefs))
        gradient = design.T @ (toxic_counts - row_counts * probs) - prior_precision * (
            coefs - prior_mean
        )
        neg_hessian = design.T * (
            row_counts * probs * (1 - probs)
        ) @ design + prior_precision * np.eye(2)
        step = np.linalg.solve(neg_hessian, gradient)
        coefs += step / max(np.abs(step).max(), 1.0)
    return float(coefs[0]), max(float(coefs[1]), 0.0)
