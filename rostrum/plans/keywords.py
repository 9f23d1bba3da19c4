"""Jobs that tokenise raw text and extract keywords."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.analyses import keywords
from rostrum.analyses.corpus import stop_terms
from rostrum.operators import yake
from rostrum.plans import sql_parts as sql
from rostrum.sources.tables import read_corpus, read_table

_SENTENCES = r"""pieces AS (
    SELECT speech_id, unnest(found) AS piece, generate_subscripts(found, 1) AS place
    FROM (SELECT speech_id, regexp_extract_all(speech, '[^ \t\n\r]+[ \t\n\r]*') AS found FROM speeches)),
in_sentences AS (
    SELECT *, regexp_replace(piece, '[ \t\n\r]+$', '') AS word,
           CAST(count(*) FILTER (regexp_matches(piece, '[.?!][ \t\n\r]')) OVER (
               PARTITION BY speech_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS INTEGER) AS sentence_no
    FROM pieces)"""

_ALL_SLICES = f"{sql.texts()}, {sql.ENTITY_LEVELS_CTE}, {sql.SLICES_CTE}"

_CONTRASTING_SLICES = f"""{sql.CONTRAST_SLICES_CTE},
sliced AS (
    SELECT * FROM leveled SEMI JOIN contrast_slices USING (level, entity, year)
    WHERE speech_processed IS NOT NULL)"""

_SPEECH_KEYWORDS = f"""words AS (
    SELECT speech_id, place, term, lag(term) OVER in_text AS before, lead(term) OVER in_text AS after
    FROM (SELECT speech_id, unnest(terms) AS term, generate_subscripts(terms, 1) AS place FROM texts)
    WINDOW in_text AS (PARTITION BY speech_id ORDER BY place)),
features AS (
    SELECT speech_id, term, count(*) AS tf,
           count(DISTINCT before) / greatest(count(before), 1)
               + count(DISTINCT after) / greatest(count(after), 1) AS variety
    FROM words GROUP BY speech_id, term),
word_scores AS (
    SELECT speech_id, term,
           ln(ln(3)) * (1 + variety * tf / max(tf) OVER speech) ** 2
               / (1 + tf / (avg(tf) OVER speech + stddev_pop(tf) OVER speech)) AS s
    FROM features WINDOW speech AS (PARTITION BY speech_id)),
ahead AS (
    SELECT speech_id, list(term) OVER run AS run_terms, list(s) OVER run AS run_scores
    FROM words JOIN word_scores USING (speech_id, term)
    WINDOW run AS (PARTITION BY speech_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)),
runs AS (
    SELECT speech_id, array_to_string(run_terms[:n], ' ') AS keyword,
           any_value(list_product(run_scores[:n]) / (1 + list_sum(run_scores[:n]))) / count(*) AS score
    FROM (SELECT *, generate_subscripts(run_terms, 1) AS n FROM ahead) GROUP BY speech_id, keyword),
speech_keywords AS (
    SELECT speech_id, {sql.rank_column("speech_id", "round(score, 12), keyword")}, keyword, score
    FROM runs WHERE score < 0.5 QUALIFY rank <= 10)"""


def _yake_keywords_sql(slices_cte: str, score_expr: str) -> str:
    return f"""
WITH {slices_cte}, {_SPEECH_KEYWORDS},
combined AS (
    SELECT level, entity, year, keyword, {score_expr} AS score
    FROM sliced JOIN speech_keywords USING (speech_id) GROUP BY ALL)
SELECT level, entity, year, {sql.rank_column("level, entity, year", "round(score, 12), keyword")}, keyword, score
FROM combined QUALIFY rank <= 10
"""


def speech_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw speeches into sentences."""
    return keywords.sentences(read_corpus(spark, data_dir))


SPEECH_SENTENCES_SQL = rf"""
WITH {_SENTENCES}
SELECT speech_id, sentence_no, regexp_replace(string_agg(piece, '' ORDER BY place), '[ \t\n\r]+$', '') AS sentence
FROM in_sentences GROUP BY speech_id, sentence_no
"""


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each sentence of the raw speeches, separating punctuation from words."""
    return keywords.sentence_tokens(read_corpus(spark, data_dir))


SENTENCE_TOKENS_SQL = f"""
WITH {_SENTENCES},
parted AS (
    SELECT *, regexp_extract(word, '^([()?!.,]*)(.*?)([()?!.,]*)$', ['head', 'core', 'tail']) AS part,
           list_filter(string_split(part['head'], '') || [part['core']] || string_split(part['tail'], ''),
                       lambda token: token <> '') AS tokens
    FROM in_sentences)
SELECT speech_id, sentence_no,
       CAST(row_number() OVER (PARTITION BY speech_id, sentence_no ORDER BY place, n) - 1 AS INTEGER) AS position,
       token
FROM (SELECT *, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS n FROM parted)
"""


def slice_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten TF-IDF keywords for each member and party per year."""
    return keywords.tfidf_keywords(keywords.slices(read_corpus(spark, data_dir)))


SLICE_KEYWORDS_TFIDF_SQL = sql.tfidf_keywords(_ALL_SLICES, "(n + 1) / (df + 1)")


def contrast_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return TF-IDF keywords for the most dissimilar members and parties, in the years they differ most."""
    return keywords.tfidf_keywords(
        keywords.contrasting_slices(read_corpus(spark, data_dir)), floor=True
    )


CONTRAST_KEYWORDS_TFIDF_SQL = sql.tfidf_keywords(
    _CONTRASTING_SLICES, "(n + 1) // (df + 1)"
)


def speech_keywords_yake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract up to ten YAKE keywords from every cleaned speech."""
    return yake.cleaned_text_keywords(read_table(spark, data_dir, "speeches"))


SPEECH_KEYWORDS_YAKE_SQL = (
    f"WITH {sql.texts()}, {_SPEECH_KEYWORDS} SELECT * FROM speech_keywords"
)


def raw_speech_keywords_yake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ten YAKE keywords from every raw speech, using sentence boundaries, casing and stop words."""
    stop_words = stop_terms(read_table(spark, data_dir, "stop_words"))
    return yake.raw_text_keywords(read_table(spark, data_dir, "speeches"), stop_words)


def slice_keywords_yake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten YAKE keywords for each member and party per year, favouring recurring keywords."""
    return keywords.yake_keywords(
        keywords.slices(read_table(spark, data_dir, "speeches"))
    )


SLICE_KEYWORDS_YAKE_SQL = _yake_keywords_sql(_ALL_SLICES, "1 / sum(1 / score)")


def contrast_keywords_yake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return YAKE keywords for the most dissimilar members and parties, in the years they differ most."""
    slices = keywords.contrasting_slices(read_corpus(spark, data_dir))
    return keywords.yake_keywords(slices, reward_recurrence=False)


CONTRAST_KEYWORDS_YAKE_SQL = _yake_keywords_sql(_CONTRASTING_SLICES, "sum(score)")


def contrast_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both TF-IDF and YAKE keywords for the most dissimilar members and parties in one report."""
    return keywords.contrast_keywords(read_corpus(spark, data_dir))


CONTRAST_KEYWORDS_SQL = f"""
SELECT *, 'tfidf' AS method FROM ({CONTRAST_KEYWORDS_TFIDF_SQL})
UNION ALL
SELECT *, 'yake' FROM ({CONTRAST_KEYWORDS_YAKE_SQL})
"""
