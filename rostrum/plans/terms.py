"""Jobs that tokenise the cleaned text and compute term counts and TF-IDF weights."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.analyses import terms
from rostrum.operators.counting import term_occurrences
from rostrum.plans import sql_parts as sql
from rostrum.sources.tables import read_corpus


def speech_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each speech into lower-case terms with their positions."""
    return term_occurrences(
        terms.text_documents(read_corpus(spark, data_dir)), ["speech_id"]
    )


SPEECH_TOKENS_SQL = f"""
WITH {sql.texts()}
SELECT speech_id, CAST(generate_subscripts(terms, 1) - 1 AS INTEGER) AS position, unnest(terms) AS term
FROM texts
"""


def speech_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index: each term's frequency in each speech, with its document frequency."""
    return terms.inverted_index(read_corpus(spark, data_dir))


SPEECH_TERM_COUNTS_SQL = f"""
WITH {sql.texts()}
SELECT speech_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
FROM (SELECT speech_id, unnest(terms) AS term FROM texts) GROUP BY speech_id, term
"""


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per member and per party, without normalising them."""
    return terms.word_counts(read_corpus(spark, data_dir))


WORD_COUNTS_SQL = f"""
WITH {sql.texts()}, {sql.ENTITY_LEVELS_CTE}
SELECT level, entity, token, count(*) AS uses
FROM (SELECT level, entity, unnest(string_split(speech_processed, ' ')) AS token FROM leveled) GROUP BY ALL
"""


def vocabulary_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the corpus vocabulary with its inverse document frequencies."""
    return terms.vocabulary(read_corpus(spark, data_dir))


VOCABULARY_IDF_SQL = f"WITH {sql.SPEECH_WEIGHTS_CTE} SELECT term, term_id, occurrences, df, idf FROM vocabulary"


def speech_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each speech as a sparse vector of vocabulary term counts."""
    return terms.count_vectors(read_corpus(spark, data_dir))


SPEECH_COUNT_VECTORS_SQL = f"""
WITH {sql.SPEECH_WEIGHTS_CTE},
vectors AS (
    SELECT id, list(term_id ORDER BY term_id) AS term_ids, list(CAST(tf AS INTEGER) ORDER BY term_id) AS counts
    FROM weights GROUP BY id)
SELECT speech_id, (SELECT CAST(count(*) AS INTEGER) FROM vocabulary) AS vector_size,
       coalesce(term_ids, []) AS term_ids, coalesce(vectors.counts, []) AS counts
FROM profiles LEFT JOIN vectors USING (id)
"""


def speech_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights per speech, used as features by the topic models and the classifier."""
    return terms.tfidf(read_corpus(spark, data_dir)).drop("term_id")


SPEECH_TFIDF_SQL = f"""
WITH {sql.SPEECH_WEIGHTS_CTE} SELECT speech_id, term, tf, weight FROM profiles JOIN weights USING (id)
"""


def member_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a TF-IDF profile for each (member, party) pair."""
    weights = terms.member_party_profiles(read_corpus(spark, data_dir)).weights()
    return weights.select("member_name", "political_party", "term", "tf", "weight")


MEMBER_PROFILES_SQL = f"""
WITH {sql.MEMBER_PARTY_WEIGHTS_CTE}
SELECT member_name, political_party, term, tf, weight FROM profiles JOIN weights USING (id)
"""


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each year's top ten terms by year-over-year growth in frequency."""
    return terms.rising_terms(read_corpus(spark, data_dir))


RISING_TERMS_SQL = f"""
WITH {sql.texts()},
counts AS (SELECT year, term, count(*) AS uses FROM (SELECT year, unnest(terms) AS term FROM texts) GROUP BY ALL),
totals AS (SELECT year, sum(uses) AS total FROM counts GROUP BY year),
paired AS (
    SELECT counts.year, counts.term, counts.uses, coalesce(earlier.uses, 0) AS previous_uses,
           this_year.total, last_year.total AS previous_total
    FROM counts
    JOIN totals this_year ON this_year.year = counts.year
    JOIN totals last_year ON last_year.year = counts.year - 1
    LEFT JOIN counts earlier ON earlier.year = counts.year - 1 AND earlier.term = counts.term)
SELECT year, {sql.rank_column("year", "(uses + 1) / (previous_uses + 1) DESC, term")}, term, uses, previous_uses,
       ((uses + 1) / total) / ((previous_uses + 1) / previous_total) AS growth
FROM paired QUALIFY rank <= 10
"""
