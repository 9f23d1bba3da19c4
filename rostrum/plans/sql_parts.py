"""DuckDB SQL fragments used to build the jobs' queries. They favour readability over performance."""

YEAR_DIGITS = (
    "nullif(regexp_extract(split_part(sitting_date, '/', 3), '^[0-9]{4}'), '')"
)
YEAR = f"CAST({YEAR_DIGITS} AS INTEGER)"
PERIOD = "CASE WHEN year < 2009 THEN 'before' WHEN year >= 2009 THEN 'after' END"
TERMS = (
    "list_filter(string_split(lower(speech_processed), ' '), lambda piece: piece <> '')"
)
TRIGRAM = "unnest([run[1] || ' ' || run[2] || ' ' || run[3] FOR run IN list_zip(terms, terms[2:], terms[3:], true)])"

COMPLETE_ROWS_CTE = "complete AS (SELECT * FROM speeches WHERE COLUMNS(*) IS NOT NULL)"

ENTITY_LEVELS_CTE = """leveled AS (
    SELECT 'member' AS level, member_name AS entity, * FROM texts WHERE member_name IS NOT NULL
    UNION ALL
    SELECT 'party', political_party, * FROM texts WHERE political_party IS NOT NULL)"""

SLICES_CTE = "sliced AS (SELECT * FROM leveled WHERE year IS NOT NULL AND speech_processed IS NOT NULL)"

LEXICON_CTE = """lexicon AS (
    SELECT DISTINCT topic_id, lower(term) AS term FROM topic_lexicon
    WHERE topic_id IS NOT NULL AND term IS NOT NULL)"""

LATEST_VERSIONS_CTE = """latest AS (
    SELECT * FROM speech_feed
    QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY revised_at DESC, delivery_id DESC) = 1)"""


def texts(source: str = "speeches") -> str:
    """Build the ``texts`` CTE, which adds ``year`` and ``terms`` columns to ``source``."""
    return f"texts AS (SELECT *, {YEAR} AS year, {TERMS} AS terms FROM {source})"


def rank_column(partition_by: str, order_by: str) -> str:
    """Build the window expression for a 1-based ``rank`` column."""
    return f"CAST(row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS INTEGER) AS rank"


def weights(source: str, keys: str, scope: str = "0") -> str:
    """Build the TF-IDF CTEs ``profiles``, ``vocabulary`` and ``weights`` from ``source``, grouped by ``keys``."""
    return f"""pooled AS (
    SELECT *, {scope} AS scope, dense_rank() OVER (ORDER BY row({keys})) AS id FROM {source}),
profiles AS (SELECT id, scope, {keys}, count(*) AS speeches FROM pooled GROUP BY ALL),
counts AS (
    SELECT id, scope, term, count(*) AS tf FROM (SELECT id, scope, unnest(terms) AS term FROM pooled)
    GROUP BY ALL),
vocabulary AS (
    SELECT scope, term, CAST(sum(tf) AS BIGINT) AS occurrences, count(*) AS df,
           ln((any_value(n) + 1) / (count(*) + 1)) AS idf,
           CAST(row_number() OVER (PARTITION BY scope ORDER BY sum(tf) DESC, term) - 1 AS INTEGER) AS term_id
    FROM counts JOIN (SELECT scope, count(*) AS n FROM profiles GROUP BY scope) USING (scope)
    GROUP BY scope, term HAVING count(*) >= 3 QUALIFY term_id < 5000),
weights AS (SELECT id, term, term_id, tf, tf * idf AS weight FROM counts JOIN vocabulary USING (scope, term))"""


def tfidf_keywords(slices_cte: str, idf_ratio: str) -> str:
    """Build a query for the top ten TF-IDF keywords per slice in ``sliced``, with IDF ``ln(idf_ratio)``."""
    return f"""
WITH {slices_cte},
sizes AS (SELECT level, entity, year, count(*) AS n FROM sliced GROUP BY ALL),
tallies AS (
    SELECT level, entity, year, keyword, count(*) AS uses, count(DISTINCT speech_id) AS df
    FROM (SELECT level, entity, year, speech_id, unnest(terms) AS keyword FROM sliced) GROUP BY ALL),
scored AS (SELECT *, uses * ln({idf_ratio}) AS score FROM tallies JOIN sizes USING (level, entity, year))
SELECT level, entity, year, {rank_column("level, entity, year", "round(score, 6) DESC, keyword")}, keyword, score
FROM scored QUALIFY rank <= 10
"""


def pairwise_similarity_cte(join_condition: str) -> str:
    """Build the ``compared`` CTE: similarity metrics for profiles ``a`` and ``b`` matching ``join_condition``."""
    return f"""sized AS (
    SELECT profiles.*, coalesce(sqrt(sum(weight * weight)), 0) AS norm, count(*) FILTER (weight > 0) AS size
    FROM profiles LEFT JOIN weights USING (id) GROUP BY ALL),
pairs AS (SELECT a.id AS id_a, b.id AS id_b FROM sized a JOIN sized b ON {join_condition}),
products AS (
    SELECT id_a, id_b, sum(x.weight * y.weight) AS dot, count(*) AS shared
    FROM pairs JOIN weights x ON x.id = id_a JOIN weights y ON y.id = id_b AND y.term_id = x.term_id
    WHERE x.weight > 0 AND y.weight > 0 GROUP BY ALL),
compared AS (
    SELECT a, b, coalesce(dot, 0) AS dot, coalesce(shared, 0) AS shared,
           coalesce(dot, 0) / nullif(a.norm * b.norm, 0) AS cosine
    FROM pairs LEFT JOIN products USING (id_a, id_b) JOIN sized a ON a.id = id_a JOIN sized b ON b.id = id_b)"""


SPEECH_WEIGHTS_CTE = (
    f"{texts()}, {weights('texts WHERE speech_processed IS NOT NULL', 'speech_id')}"
)
MEMBER_WEIGHTS_CTE = (
    f"{texts()}, {weights('texts WHERE member_name IS NOT NULL', 'member_name')}"
)
MEMBER_PARTY_WEIGHTS_CTE = f"{texts()}, {weights('texts WHERE member_name IS NOT NULL', 'member_name, political_party')}"
AFFILIATED_WEIGHTS_CTE = f"""{texts("speeches WHERE member_name IS NOT NULL AND political_party IS NOT NULL")},
{weights("texts", "member_name, political_party")}"""
PARTY_YEAR_WEIGHTS_CTE = f"""{texts("speeches WHERE political_party IS NOT NULL")},
{weights("texts WHERE year IS NOT NULL", "political_party, year")}"""
ENTITY_YEAR_WEIGHTS_CTE = f"""{texts()}, {ENTITY_LEVELS_CTE},
{weights("leveled WHERE year IS NOT NULL", "level, entity, year", scope="level")}"""

POSITIONAL_PAIRS_CTE = f"""{ENTITY_YEAR_WEIGHTS_CTE},
halves AS (SELECT scope, min(id) AS first_id, count(*) // 2 AS half FROM profiles GROUP BY scope),
partners AS (
    SELECT id, id + half AS partner, id - first_id AS pair_index FROM profiles JOIN halves USING (scope)
    WHERE pair_index < half),
{pairwise_similarity_cte("b.id = (SELECT partner FROM partners WHERE partners.id = a.id)")},
positional_pairs AS (
    SELECT a.level, pair_index, a.entity AS entity_a, a.year AS year_a, b.entity AS entity_b,
           b.year AS year_b, cosine
    FROM compared JOIN partners ON partners.id = a.id)"""

CONTRAST_SLICES_CTE = f"""{POSITIONAL_PAIRS_CTE},
lowest AS (
    SELECT *, {rank_column("level", "round(cosine, 6) NULLS LAST, pair_index")}
    FROM positional_pairs QUALIFY rank <= 50),
contrast_slices AS (
    SELECT level, entity, year
    FROM (SELECT DISTINCT level, unnest([entity_a, entity_b]) AS entity FROM lowest)
    JOIN (SELECT DISTINCT level, unnest([year_a, year_b]) AS year FROM lowest) USING (level))"""
