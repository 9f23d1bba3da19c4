"""Jobs that match speeches against the manually curated topic lexicon."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.analyses import lexicon
from rostrum.plans import sql_parts as sql
from rostrum.sources.tables import read_corpus, read_table


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lexicon matches per topic for each member and party."""
    return lexicon.usage(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "topic_lexicon")
    )


LEXICON_USAGE_SQL = f"""
WITH {sql.texts()}, {sql.ENTITY_LEVELS_CTE}, {sql.LEXICON_CTE}
SELECT level, entity, topic_id, count(*) AS uses, count(*) FILTER (token = term) AS lower_case_uses
FROM (SELECT level, entity, unnest(string_split(speech_processed, ' ')) AS token FROM leveled)
JOIN lexicon ON term = lower(token) AND token <> '' GROUP BY ALL
"""


def lexicon_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each party's yearly lexicon matches per topic, normalised by its total term count that year."""
    return lexicon.trend(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "topic_lexicon")
    )


LEXICON_TREND_SQL = f"""
WITH {sql.texts("speeches WHERE political_party IS NOT NULL")}, {sql.LEXICON_CTE},
words AS (SELECT political_party, year, unnest(terms) AS term FROM texts WHERE year IS NOT NULL),
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT topic_id) FROM lexicon)) AS topic_id
    FROM (SELECT political_party, year, count(*) AS terms FROM words GROUP BY ALL)),
hits AS (SELECT political_party, year, topic_id, count(*) AS n FROM words JOIN lexicon USING (term) GROUP BY ALL),
rates AS (
    SELECT political_party, year, topic_id, terms, coalesce(n, 0) AS uses, 1000 * uses / terms AS per_thousand
    FROM grid LEFT JOIN hits USING (political_party, year, topic_id))
SELECT rates.*, earlier.per_thousand AS previous_per_thousand
FROM rates LEFT JOIN rates earlier ON earlier.political_party = rates.political_party
    AND earlier.topic_id = rates.topic_id AND earlier.year = rates.year - 1
"""


def lexicon_top_speeches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant speeches for each lexicon topic."""
    return lexicon.top_speeches(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "topic_lexicon")
    )


LEXICON_TOP_SPEECHES_SQL = f"""
WITH {sql.SPEECH_WEIGHTS_CTE}, {sql.LEXICON_CTE},
norms AS (SELECT id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY id),
scored AS (
    SELECT topic_id, id, sum(weight) / norm AS score
    FROM weights JOIN lexicon USING (term) JOIN norms USING (id) WHERE weight > 0 GROUP BY topic_id, id, norm)
SELECT topic_id, {sql.rank_column("topic_id", "round(score, 6) DESC, speech_id")}, speech_id, member_name, score
FROM scored JOIN profiles USING (id) JOIN speeches USING (speech_id) QUALIFY rank <= 10
"""
