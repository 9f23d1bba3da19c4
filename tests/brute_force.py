"""Pure Python reference implementations for logic that has no reference SQL query."""

import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict


def terms(row):
    return [
        token for token in (row["speech_processed"] or "").lower().split(" ") if token
    ]


def year(row):
    fields = (row["sitting_date"] or "").split("/")
    return (
        int(fields[2][:4])
        if len(fields) > 2 and re.match("[0-9]{4}", fields[2])
        else None
    )


def word_rate(speeches, words):
    """Return the fraction of tokens in the speeches that match one of the space-separated ``words``."""
    return statistics.mean(
        term in words.split(" ") for row in speeches for term in terms(row)
    )


def profiles(speeches, *keys):
    """Return the positive TF-IDF weights of each profile whose first key is not null, and the vocabulary size."""
    counts = defaultdict(Counter)
    for row in speeches:
        if row[keys[0]] is not None:
            counts[tuple(row[key] for key in keys)].update(terms(row))
    doc_freqs = Counter(term for profile in counts.values() for term in profile)
    idf = {
        term: math.log((len(counts) + 1) / (doc_freq + 1))
        for term, doc_freq in doc_freqs.items()
        if doc_freq >= 3
    }
    weights = {
        key: {term: tf * idf[term] for term, tf in profile.items() if idf.get(term)}
        for key, profile in counts.items()
    }
    return weights, len(idf)


def euclidean(a, b):
    return math.hypot(
        *(a.get(term, 0) - b.get(term, 0) for term in a.keys() | b.keys())
    )


def cosine(a, b):
    return sum(weight * b.get(term, 0) for term, weight in a.items()) / (
        euclidean(a, {}) * euclidean(b, {})
    )


def jaccard(a, b):
    return len(a.keys() ^ b.keys()) / len(a.keys() | b.keys()) if a and b else math.inf


def components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    groups = []
    for edge in map(set, edges):
        overlapping = [group for group in groups if group & edge]
        groups = [group for group in groups if not group & edge] + [
            edge.union(*overlapping)
        ]
    return {frozenset(group) for group in groups}


def sentence_tokens(text):
    """Return the sentence index, position and text of each token."""
    sentences = [[]]
    for raw_token in re.findall("[^ \t\n\r]+", text):
        word = raw_token.strip("()?!.,")
        prefix, _, suffix = raw_token.partition(word) if word else (raw_token, "", "")
        sentences[-1] += filter(None, [*prefix, word, *suffix])
        if raw_token[-1] in ".?!":
            sentences.append([])
    return [
        (sentence_idx, *token)
        for sentence_idx, tokens in enumerate(sentences)
        for token in enumerate(tokens)
    ]


def _split_word_sequences(sentence):
    """Split a sentence into word sequences at punctuation and numbers."""
    sequences = [[]]
    for token in sentence.split():
        punctuation = "".join(
            character
            for character in token
            if unicodedata.category(character)[0] in "PS"
        )
        is_word = any(character.isalpha() for character in token)
        if not is_word or token[0] in punctuation:
            sequences.append([])
        if is_word:
            sequences[-1].append(token.strip(punctuation))
        if token[-1] in punctuation:
            sequences.append([])
    return [sequence for sequence in sequences if sequence]


def raw_yake(text, stop_words, k=10):
    """Return the top ``k`` YAKE keywords of a raw text with their scores (lower is better)."""
    sentences = [
        segment
        for segment in re.split(r"(?<=[.?!])[ \t\n\r]+", text.strip(" \t\n\r"))
        if segment
    ]
    ngram_counts = Counter()
    acronym_counts = Counter()
    capitalised_counts = Counter()
    sentences_by_word = defaultdict(set)
    left_context = defaultdict(list)
    right_context = defaultdict(list)
    for sentence_idx, sentence in enumerate(sentences):
        for sequence_idx, tokens in enumerate(_split_word_sequences(sentence)):
            words = [token.lower() for token in tokens]
            for pos, word in enumerate(words):
                sentences_by_word[word].add(sentence_idx)
                acronym_counts[word] += tokens[pos].isupper() and len(word) > 1
                capitalised_counts[word] += tokens[pos][0].isupper() and (
                    sequence_idx,
                    pos,
                ) != (0, 0)
                left_context[word] += words[max(pos - 1, 0) : pos]
                right_context[word] += words[pos + 1 : pos + 2]
                ngram_counts.update(
                    tuple(words[pos:end])
                    for end in range(pos + 1, min(pos + 3, len(words)) + 1)
                )

    content_word_freqs = [
        ngram_counts[word,] for word in sentences_by_word if word not in stop_words
    ]

    def score_word(word):
        tf = ngram_counts[word,]
        dispersion = sum(
            len(set(context[word])) / len(context[word])
            for context in (left_context, right_context)
            if context[word]
        )
        relatedness = 1 + dispersion * tf / max(
            ngram_counts[other,] for other in sentences_by_word
        )
        casing = max(acronym_counts[word], capitalised_counts[word]) / (
            1 + math.log(tf)
        )
        frequency = tf / (
            statistics.mean(content_word_freqs) + statistics.pstdev(content_word_freqs)
        )
        sentence_ratio = len(sentences_by_word[word]) / len(sentences)
        position_score = math.log(
            math.log(3 + statistics.median(sentences_by_word[word]))
        )
        return (
            relatedness
            * position_score
            / (casing + frequency / relatedness + sentence_ratio / relatedness)
        )

    candidates = []
    for ngram, occurrences in ngram_counts.items():
        if ngram[0] not in stop_words and ngram[-1] not in stop_words:
            scores = [score_word(word) for word in ngram if word not in stop_words]
            candidates.append(
                (" ".join(ngram), math.prod(scores) / (occurrences * (1 + sum(scores))))
            )
    return sorted(candidates, key=lambda keyword: (round(keyword[1], 12), keyword[0]))[
        :k
    ]
