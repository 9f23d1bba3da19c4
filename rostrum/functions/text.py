"""Split text into terms, phrases (n-grams), sentences and tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PHRASE_LENGTH = 3

# Character sets for raw text: word delimiters, sentence terminators, and punctuation that is tokenized separately.
WHITE_SPACE = " \t\n\r"
SENTENCE_ENDS = ".?!"
PUNCTUATION_MARKS = "()?!.,"


def raw_tokens(text: Column | str) -> Column:
    """Split on single spaces, preserving case and empty tokens."""
    return F.split(text, " ")


def terms(text: Column | str) -> Column:
    """Split on spaces into lowercase, non-empty terms. Other whitespace is not treated as a delimiter."""
    return F.array_remove(raw_tokens(F.lower(text)), "")


def phrase_starts(words: Column, length: int = PHRASE_LENGTH) -> Column:
    """Return the start index of every n-gram of ``length`` words, or null if there are too few words."""
    return F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))


def phrase_at(words: Column, start: Column, length: int = PHRASE_LENGTH) -> Column:
    """Return the space-separated n-gram of ``length`` words at index ``start``."""
    return F.concat_ws(" ", *(words[start + offset] for offset in range(length)))


def phrases(words: Column, length: int = PHRASE_LENGTH) -> Column:
    """Return all overlapping n-grams of ``length`` words, or null if there are too few words."""
    return F.transform(
        phrase_starts(words, length), lambda start: phrase_at(words, start, length)
    )


def sentences(text: Column | str) -> Column:
    """Split raw text into sentences wherever a sentence terminator is followed by whitespace."""
    boundary = f"(?<=[{SENTENCE_ENDS}])[{WHITE_SPACE}]+"
    return F.array_remove(F.split(F.btrim(text, F.lit(WHITE_SPACE)), boundary), "")


def tokens(
    text: Column | str, marks: str = PUNCTUATION_MARKS, spaces: str = WHITE_SPACE
) -> Column:
    """Tokenize raw text into words, with each leading or trailing punctuation mark as a separate token.

    ``marks`` and ``spaces`` are the contents of regular-expression character classes.
    """
    word_char = f"[^{spaces}{marks}]"
    return F.regexp_extract_all(
        text, F.lit(f"[{marks}]|{word_char}(?:[^{spaces}]*{word_char})?"), 0
    )
