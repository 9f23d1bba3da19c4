"""Plain Python reference implementations of the jobs, evaluated on the edge-case tables.

Each public function is named after a job and yields its expected rows. No code is shared with the jobs or their SQL.
"""

import math
import statistics
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from rostrum.schema import CATEGORY_COLUMNS, SPEECH_COLUMNS
from tests import brute_force, parliament
from tests.brute_force import terms

_TABLES = parliament.make_edge_case_tables()
_SPEECHES, _FEED = (
    [row | {"year": brute_force.year(row)} for row in _TABLES[t]]
    for t in ("speeches", "speech_feed")
)
_LATEST = {
    row["speech_id"]: row
    for row in sorted(_FEED, key=lambda row: (row["revised_at"], row["delivery_id"]))
}
_DELIVERED = list(
    {row["delivery_id"]: row for row in _FEED if not row["withdrawn"]}.values()
)
_MEMBER = "member_name"
_PARTY = "political_party"
_TEXT = "speech_processed"
_LEVELS = {"member": _MEMBER, "party": _PARTY}


def _drop_nulls(*columns, speeches=_SPEECHES):
    return [
        row for row in speeches if all(row[column] is not None for column in columns)
    ]


def _group_by(*columns, speeches=_SPEECHES):
    groups = defaultdict(list)
    for row in _drop_nulls(*columns, speeches=speeches):
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def _weights(*columns, speeches=_SPEECHES):
    return dict(
        sorted(
            brute_force.profiles(_drop_nulls(*columns, speeches=speeches), *columns)[
                0
            ].items()
        )
    )


def _ngrams(row, length=3):
    return [
        " ".join(terms(row)[i : i + length])
        for i in range(len(terms(row)) - length + 1)
    ]


def _term_frequencies(speeches, split=terms):
    return Counter(term for row in speeches for term in split(row))


def _document_frequencies(speeches, split=terms):
    return _term_frequencies(speeches, lambda row: set(split(row)))


def _cosine(a, b):
    return brute_force.cosine(a, b) if a and b else None


def _sum_vectors(vectors):
    return sum(map(Counter, vectors), Counter())


def _asc_nulls_last_key(cosine):
    return math.inf if cosine is None else round(cosine, 6)


def _rank_top_k(candidates, sort_key, k=10):
    """Return the first k candidates as (rank, candidate) pairs, breaking ties by candidate value."""
    return enumerate(
        sorted(candidates, key=lambda candidate: (sort_key(candidate), candidate))[:k],
        start=1,
    )


def _lexicon_terms_by_topic():
    entries_by_topic = _group_by(
        "topic_id", speeches=_drop_nulls("term", speeches=_TABLES["topic_lexicon"])
    )
    return {
        topic: {row["term"].lower() for row in entries}
        for (topic,), entries in entries_by_topic.items()
    }


def _vocabulary(speeches):
    term_freqs = _term_frequencies(speeches)
    doc_freqs = _document_frequencies(speeches)
    top_terms = _rank_top_k(
        [term for term in term_freqs if doc_freqs[term] >= 3],
        lambda term: -term_freqs[term],
        5000,
    )
    return {
        term: (rank - 1, math.log((len(speeches) + 1) / (doc_freqs[term] + 1)))
        for rank, term in top_terms
    }


def _yake(row):
    words, tf = terms(row), _term_frequencies([row])

    def word_score(word):
        contexts = [a for a, b in pairwise(words) if b == word], [
            b for a, b in pairwise(words) if a == word
        ]
        relatedness = 1 + sum(
            len(set(context)) / len(context) for context in contexts if context
        ) * tf[word] / max(tf.values())
        tf_normalizer = statistics.mean(tf.values()) + statistics.pstdev(tf.values())
        return math.log(math.log(3)) * relatedness**2 / (1 + tf[word] / tf_normalizer)

    ngram_counts = Counter(
        ngram for length in (1, 2, 3) for ngram in _ngrams(row, length)
    )
    word_scores = {
        ngram: [word_score(word) for word in ngram.split(" ")] for ngram in ngram_counts
    }
    scores = {
        ngram: math.prod(word_scores[ngram])
        / (ngram_counts[ngram] * (1 + sum(word_scores[ngram])))
        for ngram in ngram_counts
    }
    return {
        ngram: scores[ngram]
        for _, ngram in _rank_top_k(scores, lambda ngram: round(scores[ngram], 12))
        if scores[ngram] < 0.5
    }


def profile_columns():
    formatted_rows = [
        row | {"year": row["year"] and f"{row['year']:04d}"} for row in _SPEECHES
    ]
    for column in (*SPEECH_COLUMNS, "year"):
        counts = Counter(row[column] for row in formatted_rows)
        null_count = counts.pop(None, 0)
        blank_count = sum(n for value, n in counts.items() if not value.strip(" "))
        yield column, len(formatted_rows), null_count, blank_count, len(counts), max(
            counts.values()
        ), max(map(len, counts))


def clean_speeches():
    for row in _drop_nulls(_MEMBER, _TEXT):
        period = row["year"] and ("before" if row["year"] < 2009 else "after")
        yield row["speech_id"], row[_MEMBER], row[_PARTY], row["year"], period, row[
            _TEXT
        ]


def slice_counts():
    for level, column in _LEVELS.items():
        slices = _group_by(column, "year")
        for key in (
            entity + year for entity in _group_by(column) for year in _group_by("year")
        ):
            rows = slices[key]
            yield level, *key, len(rows), len(_drop_nulls(_TEXT, speeches=rows)), len(
                _group_by("sitting_date", speeches=rows)
            )


def speech_term_counts():
    doc_freqs = _document_frequencies(_SPEECHES)
    return [
        (row["speech_id"], term, tf, doc_freqs[term])
        for row in _SPEECHES
        for term, tf in _term_frequencies([row]).items()
    ]


def member_profiles():
    counts = defaultdict(Counter)
    for row in _drop_nulls(_MEMBER):
        counts[row[_MEMBER], row[_PARTY]].update(terms(row))
    for key, term, tf in (
        (key, *entry)
        for key, term_freqs in counts.items()
        for entry in term_freqs.items()
    ):
        if (doc_freq := sum(term in profile for profile in counts.values())) >= 3:
            yield *key, term, tf, tf * math.log((len(counts) + 1) / (doc_freq + 1))


def rising_terms():
    counts = defaultdict(
        Counter,
        {
            year: _term_frequencies(speeches)
            for (year,), speeches in _group_by("year").items()
        },
    )
    for year, current, previous in [
        (year, counts[year], counts[year - 1])
        for year in list(counts)
        if counts[year - 1]
    ]:
        ratios = {term: (current[term] + 1) / (previous[term] + 1) for term in current}
        for rank, term in _rank_top_k(current, lambda term: -ratios[term]):
            yield year, rank, term, current[term], previous[term], ratios[
                term
            ] * previous.total() / current.total()


def trigram_counts():
    counts = _term_frequencies(_SPEECHES, _ngrams)
    doc_freqs = _document_frequencies(_SPEECHES, _ngrams)
    return [
        (phrase, count, doc_freqs[phrase], count / counts.total())
        for phrase, count in counts.items()
    ]


def approx_frequent_phrases():
    counts = _term_frequencies(_SPEECHES, _ngrams)
    return [
        (phrase, count, counts.total())
        for phrase, count in counts.items()
        if count >= counts.total() / 5000
    ]


def party_signature_phrases():
    counts_by_party = {
        party: counts
        for (party,), speeches in _group_by(_PARTY).items()
        if (counts := _term_frequencies(speeches, _ngrams))
    }
    party_freqs = Counter(
        phrase for counts in counts_by_party.values() for phrase in counts
    )
    for party, counts in counts_by_party.items():
        scores = {
            phrase: counts[phrase]
            * math.log((len(counts_by_party) + 1) / (party_freqs[phrase] + 1))
            for phrase in counts
        }
        for rank, phrase in _rank_top_k(
            counts, lambda phrase: -round(scores[phrase], 6)
        ):
            yield party, rank, phrase, counts[phrase], party_freqs[phrase], scores[
                phrase
            ]


def phrase_spread():
    phrase_rows = [
        row | {"phrase": phrase}
        for row in _drop_nulls(_MEMBER, "year")
        for phrase in _ngrams(row)
    ]
    for (phrase,), occurrences in _group_by("phrase", speeches=phrase_rows).items():
        member_count, party_count = (
            len(_group_by(column, speeches=occurrences)) for column in (_MEMBER, _PARTY)
        )
        first_year, *first_use = min(
            (row["year"], row["speech_id"], row[_MEMBER]) for row in occurrences
        )
        if member_count >= 3:
            yield phrase, len(occurrences), member_count, party_count, first_year, max(
                row["year"] for row in occurrences
            ), *first_use


def lexicon_trend():
    counts_by_slice = {
        key: counts
        for key, speeches in _group_by(_PARTY, "year").items()
        if (counts := _term_frequencies(speeches))
    }
    for topic, words in _lexicon_terms_by_topic().items():
        hits = {
            key: sum(counts[word] for word in words)
            for key, counts in counts_by_slice.items()
        }
        rates = {
            key: 1000 * hits[key] / counts.total()
            for key, counts in counts_by_slice.items()
        }
        for key, counts in counts_by_slice.items():
            yield *key, topic, counts.total(), hits[key], rates[key], rates.get(
                (key[0], key[1] - 1)
            )


def lexicon_top_speeches():
    weights = _weights("speech_id", speeches=_drop_nulls(_TEXT))
    speeches = _group_by("speech_id")
    for topic, words in _lexicon_terms_by_topic().items():
        matches = {
            key: vector for key, vector in weights.items() if words & vector.keys()
        }
        scores = {
            key: sum(vector.get(w, 0) for w in words) / math.hypot(*vector.values())
            for key, vector in matches.items()
        }
        for rank, key in _rank_top_k(scores, lambda key: -round(scores[key], 6)):
            yield topic, rank, *key, speeches[key][0][_MEMBER], scores[key]


def positional_pairs():
    for level, column in _LEVELS.items():
        weights = _weights(column, "year")
        keys, midpoint = list(weights), len(weights) // 2
        for index, (a, b) in enumerate(zip(keys[:midpoint], keys[midpoint:])):
            yield level, index, *a, *b, _cosine(weights[a], weights[b])


def least_similar_pairs():
    for level, column in _LEVELS.items():
        weights = _weights(column, "year")
        cosines = {
            a + b: _cosine(weights[a], weights[b]) for a, b in combinations(weights, 2)
        }
        for rank, pair in _rank_top_k(
            cosines, lambda pair: _asc_nulls_last_key(cosines[pair]), 50
        ):
            yield level, rank, *pair, cosines[pair]


def contrast_slices():
    for level in _LEVELS:
        pairs = [pair for pair in positional_pairs() if pair[0] == level]
        slice_keys = [
            pair[i : i + 2]
            for _, pair in _rank_top_k(pairs, lambda p: _asc_nulls_last_key(p[-1]), 50)
            for i in (2, 4)
        ]
        yield from {
            (level, entity, year) for entity, _ in slice_keys for _, year in slice_keys
        }


def _contrast_slice_texts():
    slices = {
        level: _group_by(column, "year", speeches=_drop_nulls(_TEXT))
        for level, column in _LEVELS.items()
    }
    return [(key, slices[key[0]][key[1:]]) for key in contrast_slices()]


def contrast_keywords_tfidf():
    for key, texts in _contrast_slice_texts():
        term_freqs = _term_frequencies(texts)
        scores = {
            term: term_freqs[term] * math.log((len(texts) + 1) // (doc_freq + 1))
            for term, doc_freq in _document_frequencies(texts).items()
        }
        yield from (
            (*key, rank, term, scores[term])
            for rank, term in _rank_top_k(term_freqs, lambda t: -round(scores[t], 6))
        )


def contrast_keywords_yake():
    for key, texts in _contrast_slice_texts():
        scores = _sum_vectors(map(_yake, texts))
        yield from (
            (*key, rank, keyword, scores[keyword])
            for rank, keyword in _rank_top_k(scores, lambda kw: round(scores[kw], 12))
        )


def contrast_keywords():
    return [(*row, "tfidf") for row in contrast_keywords_tfidf()] + [
        (*row, "yake") for row in contrast_keywords_yake()
    ]


def party_similarity_by_year():
    for ((year_a, party_a), vector_a), ((year_b, party_b), vector_b) in combinations(
        _weights("year", _PARTY).items(), 2
    ):
        if year_a == year_b:
            yield year_a, party_a, party_b, _cosine(vector_a, vector_b), len(
                vector_a.keys() & vector_b.keys()
            )


def member_nearest_party():
    weights = _weights(_MEMBER, _PARTY)
    for key, member_vector in weights.items():
        party_vectors = {
            party: _sum_vectors(
                weights[k] for k in weights if k[1] == party and k != key
            )
            for _, party in weights
        }
        cosines = {
            party: _cosine(member_vector, vector)
            for party, vector in party_vectors.items()
            if member_vector and vector
        }
        nearest_party = min(
            cosines, key=lambda party: (-round(cosines[party], 6), party), default=None
        )
        yield *key, cosines.get(key[1]), nearest_party, cosines.get(nearest_party)


def drift_terms():
    for (party,), speeches in _group_by(
        _PARTY, speeches=_drop_nulls(_MEMBER, "year")
    ).items():
        before, after = (
            _term_frequencies(
                row for row in speeches if (row["year"] >= 2009) == is_after
            )
            for is_after in (False, True)
        )
        if before and after:
            shares = {
                term: (before[term] / before.total(), after[term] / after.total())
                for term in before + after
            }
            for direction, sign in (("up", 1), ("down", -1)):
                deltas = {
                    term: sign * round(share_after - share_before, 12)
                    for term, (share_before, share_after) in shares.items()
                }
                for rank, term in _rank_top_k(
                    [term for term in deltas if deltas[term] > 0],
                    lambda term: -deltas[term],
                ):
                    yield party, direction, rank, term, *shares[term]


def yearly_drift():
    for ((prev_member, prev_year), prev_vector), ((member, year), vector) in pairwise(
        _weights(_MEMBER, "year").items()
    ):
        if prev_member == member:
            yield prev_member, year, prev_year, _cosine(prev_vector, vector)


def drift_change_point_scan():
    weights = _weights(_PARTY, "year")
    for party in {party for party, _ in weights}:
        years, vectors = zip(
            *(
                (year, vector)
                for (name, year), vector in weights.items()
                if name == party
            )
        )
        cosines = {
            years[i]: _cosine(_sum_vectors(vectors[:i]), _sum_vectors(vectors[i:]))
            for i in range(1, len(years))
        }
        for rank, year in _rank_top_k(
            cosines, lambda year: _asc_nulls_last_key(cosines[year]), None
        ):
            yield party, year, cosines[year], rank == 1 and cosines[year] is not None


def party_switch_drift():
    weights = _weights(_MEMBER, _PARTY)
    speeches = _group_by(_MEMBER, _PARTY)
    for a, b in combinations(weights, 2):
        if a[0] == b[0]:
            yield *a, b[1], len(speeches[a]), len(speeches[b]), _cosine(
                weights[a], weights[b]
            )


def assembled_features():
    complete_rows = _drop_nulls(*SPEECH_COLUMNS)
    for position, column in enumerate(
        column for column in CATEGORY_COLUMNS if column != _PARTY
    ):
        counts = Counter(row[column] for row in complete_rows)
        codes = {
            value: rank - 1.0
            for rank, value in _rank_top_k(counts, lambda value: -counts[value], None)
        }
        yield from (
            (row["speech_id"], position, column, codes[row[column]])
            for row in complete_rows
            if codes[row[column]]
        )
    vocabulary = _vocabulary(complete_rows)
    for key, weights in _weights("speech_id", speeches=complete_rows).items():
        yield from (
            (*key, 9 + vocabulary[term][0], term, weight)
            for term, weight in weights.items()
        )


def _merged_speeches():
    current = {row["speech_id"]: row for row in _SPEECHES} | _LATEST
    return [row for row in current.values() if not row.get("withdrawn")]


def merge_speech_feed():
    existing_ids = {row["speech_id"] for row in _SPEECHES}
    for row in _merged_speeches():
        origin = (
            "kept"
            if row in _SPEECHES
            else "updated" if row["speech_id"] in existing_ids else "inserted"
        )
        yield row["speech_id"], *(row[column] for column in SPEECH_COLUMNS), origin


def refresh_vocabulary():
    old_vocab, new_vocab = (
        _vocabulary(_drop_nulls(_TEXT, speeches=speeches))
        for speeches in (_SPEECHES, _merged_speeches())
    )
    for term in old_vocab | new_vocab:
        term_ids, idfs = zip(
            old_vocab.get(term, (None, None)), new_vocab.get(term, (None, None))
        )
        yield term, *term_ids, *idfs


def stream_latest_speeches():
    for (speech_id,), versions in _group_by("speech_id", speeches=_FEED).items():
        latest_values = (
            _LATEST[speech_id][column]
            for column in ("delivery_id", "withdrawn", _MEMBER, _PARTY, "year", _TEXT)
        )
        yield speech_id, *latest_values, len(
            _group_by("delivery_id", speeches=versions)
        )


def stream_word_counts():
    for (party,), speeches in _group_by(
        _PARTY, speeches=[row for row in _DELIVERED if row in _LATEST.values()]
    ).items():
        yield from (
            (party, term, count, _document_frequencies(speeches)[term])
            for term, count in _term_frequencies(speeches).items()
        )


def stream_lexicon_daily():
    deliveries_by_day = _group_by(
        "day", speeches=[row | {"day": row["revised_at"].date()} for row in _DELIVERED]
    )
    for topic, words in _lexicon_terms_by_topic().items():
        for (day,), deliveries in deliveries_by_day.items():
            if hits := [
                n
                for row in deliveries
                if (n := sum(term in words for term in terms(row)))
            ]:
                yield day, topic, sum(hits), len(hits)


def stream_speaker_drift():
    member_documents = [
        {_TEXT: " ".join(_term_frequencies(speeches))}
        for speeches in _group_by(_MEMBER).values()
    ]
    idf = {term: idf for term, (_, idf) in _vocabulary(member_documents).items() if idf}
    profiles = _weights(_MEMBER)
    for row in _drop_nulls(_MEMBER, _TEXT, speeches=_DELIVERED):
        speech_vector = {
            term: tf * idf[term]
            for term, tf in _term_frequencies([row]).items()
            if term in idf
        }
        yield row["delivery_id"], row["speech_id"], row[_MEMBER], _cosine(
            speech_vector, profiles.get((row[_MEMBER],))
        )
