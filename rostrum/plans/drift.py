"""Jobs that measure language drift."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.analyses import drift
from rostrum.plans import sql_parts as sql
from rostrum.sources.tables import read_corpus


def _language_drift_sql(scope: str) -> str:
    return f"""
WITH {sql.texts("speeches WHERE member_name IS NOT NULL")}, {sql.ENTITY_LEVELS_CTE},
periods AS (SELECT *, {sql.PERIOD} AS period FROM leveled WHERE year IS NOT NULL),
{sql.weights("periods", "level, entity, period", scope)},
{sql.pairwise_similarity_cte("a.level = b.level AND a.entity = b.entity AND a.period < b.period")}
SELECT a.level, {sql.rank_column("a.level", "round(cosine, 6) NULLS LAST, a.entity")}, a.entity, cosine
FROM compared QUALIFY rank <= 50
"""


def language_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the members and parties whose language changed most from 2009 on."""
    return drift.language_drift(read_corpus(spark, data_dir))


LANGUAGE_DRIFT_SQL = _language_drift_sql(scope="level")


def language_drift_by_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drift with a separate vocabulary per period, aligning weights by frequency rank instead of by term."""
    return drift.language_drift(read_corpus(spark, data_dir), by_rank=True)


LANGUAGE_DRIFT_BY_RANK_SQL = _language_drift_sql(scope="level || period")


def drift_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's terms with the largest increase and decrease in relative frequency from 2009 on."""
    return drift.drift_terms(read_corpus(spark, data_dir))


DRIFT_TERMS_SQL = f"""
WITH {sql.texts("speeches WHERE member_name IS NOT NULL AND political_party IS NOT NULL")},
counts AS (
    SELECT political_party, term, count(*) FILTER (year < 2009) AS early, count(*) FILTER (year >= 2009) AS late
    FROM (SELECT political_party, year, unnest(terms) AS term FROM texts) GROUP BY ALL),
shares AS (
    SELECT political_party, term, early / nullif(sum(early) OVER party, 0) AS share_before,
           late / nullif(sum(late) OVER party, 0) AS share_after
    FROM counts WINDOW party AS (PARTITION BY political_party)),
moves AS (
    SELECT *, round(share_after - share_before, 12) AS change, if(change > 0, 'up', 'down') AS direction
    FROM shares WHERE change <> 0)
SELECT political_party, direction, {sql.rank_column("political_party, direction", "abs(change) DESC, term")},
       term, share_before, share_after
FROM moves QUALIFY rank <= 10
"""


def yearly_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each member's language drift between consecutive active years."""
    return drift.yearly_drift(read_corpus(spark, data_dir))


YEARLY_DRIFT_SQL = f"""
WITH {sql.texts("speeches WHERE member_name IS NOT NULL")},
{sql.weights("texts WHERE year IS NOT NULL", "member_name, year")},
{sql.pairwise_similarity_cte("a.member_name = b.member_name AND a.year > b.year")}
SELECT a.member_name, a.year, b.year AS previous_year, cosine
FROM compared QUALIFY b.year = max(b.year) OVER (PARTITION BY a.id)
"""


def drift_change_point_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each year as a candidate change point to find when each party's language changed most."""
    return drift.cut_scan(read_corpus(spark, data_dir))


DRIFT_CUT_SCAN_SQL = f"""
WITH {sql.PARTY_YEAR_WEIGHTS_CTE},
cuts AS (
    SELECT political_party, year AS cut_year FROM profiles
    QUALIFY year > min(year) OVER (PARTITION BY political_party)),
sides AS (
    SELECT political_party, cut_year, term, sum(if(year < cut_year, weight, 0)) AS early,
           sum(if(year >= cut_year, weight, 0)) AS late
    FROM cuts JOIN profiles USING (political_party) LEFT JOIN weights USING (id) GROUP BY ALL),
cosines AS (
    SELECT political_party, cut_year,
           sum(early * late) / nullif(sqrt(sum(early * early) * sum(late * late)), 0) AS cosine
    FROM sides GROUP BY ALL)
SELECT *, cosine IS NOT NULL AND 1 = row_number() OVER (
           PARTITION BY political_party ORDER BY round(cosine, 6) NULLS LAST, cut_year) AS sharpest
FROM cosines
"""


def party_switch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure language drift across party affiliations for members who switched parties."""
    return drift.party_switch_drift(read_corpus(spark, data_dir))


PARTY_SWITCH_DRIFT_SQL = f"""
WITH {sql.AFFILIATED_WEIGHTS_CTE},
{sql.pairwise_similarity_cte("a.member_name = b.member_name AND a.political_party < b.political_party")}
SELECT a.member_name, a.political_party AS party_a, b.political_party AS party_b,
       a.speeches AS speeches_a, b.speeches AS speeches_b, cosine
FROM compared
"""
