"""Jobs that measure text similarity between members and between parties."""

from pyspark.sql import DataFrame, SparkSession

from rostrum.analyses import contrast, similarity
from rostrum.plans import sql_parts as sql
from rostrum.sources.tables import read_corpus


def _sort_key(alias: str) -> str:
    return f"[{alias}.member_name, coalesce('+' || {alias}.political_party, '')]"


_MEMBER_PAIRS = f"{sql.MEMBER_PARTY_WEIGHTS_CTE}, {sql.pairwise_similarity_cte(_sort_key('a') + ' < ' + _sort_key('b'))}"
_SIDES = """a.member_name AS member_a, a.political_party AS party_a,
       b.member_name AS member_b, b.political_party AS party_b"""
_NEARLY_SAME_SET = "10 * shared > 9 * (a.size + b.size - shared)"


def similar_members_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member pairs with near-identical term sets, ordered by ascending Jaccard distance."""
    return similarity.similar_members(read_corpus(spark, data_dir), "jaccard")


SIMILAR_MEMBERS_JACCARD_SQL = f"""
WITH {_MEMBER_PAIRS}
SELECT {_SIDES}, 1 - shared / (a.size + b.size - shared) AS distance
FROM compared WHERE {_NEARLY_SAME_SET}
"""


def similar_members_across_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Jaccard similarity join between the first and second halves of the sorted member profiles."""
    return similarity.similar_members(
        read_corpus(spark, data_dir), "jaccard", across_halves=True
    )


SIMILAR_MEMBERS_ACROSS_HALVES_SQL = f"""
WITH {_MEMBER_PAIRS},
first_half AS (
    SELECT id FROM profiles QUALIFY row_number() OVER (ORDER BY {_sort_key("profiles")}) <= count(*) OVER () // 2)
SELECT {_SIDES}, 1 - shared / (a.size + b.size - shared) AS distance
FROM compared WHERE {_NEARLY_SAME_SET} AND a.id IN (FROM first_half) AND b.id NOT IN (FROM first_half)
"""


def similar_members_euclidean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member pairs with near-identical TF-IDF vectors, ordered by ascending Euclidean distance."""
    return similarity.similar_members(read_corpus(spark, data_dir), "euclidean")


SIMILAR_MEMBERS_EUCLIDEAN_SQL = f"""
WITH {_MEMBER_PAIRS},
near AS (SELECT a, b, unnest([a.id, b.id]) AS id FROM compared WHERE a.norm ** 2 + b.norm ** 2 - 2 * dot < 2),
gaps AS (
    SELECT a, b, term, coalesce(sum(if(id = a.id, weight, -weight)), 0) AS gap
    FROM near LEFT JOIN weights USING (id) GROUP BY a, b, term)
SELECT {_SIDES}, distance
FROM (SELECT a, b, sqrt(sum(gap * gap)) AS distance FROM gaps GROUP BY a, b) WHERE distance < 1
"""


def similar_member_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group members into connected components, linking pairs with near-identical term sets."""
    return similarity.member_groups(read_corpus(spark, data_dir))


SIMILAR_MEMBER_GROUPS_SQL = f"""
WITH RECURSIVE {_MEMBER_PAIRS},
links AS (SELECT unnest([a.id, b.id]) AS id, unnest([b.id, a.id]) AS other FROM compared WHERE {_NEARLY_SAME_SET}),
reach AS (
    SELECT id, other FROM links
    UNION
    SELECT reach.id, links.other FROM reach JOIN links ON links.id = reach.other)
SELECT own.member_name, own.political_party,
       first(peer.member_name ORDER BY {_sort_key("peer")}) AS group_member,
       first(peer.political_party ORDER BY {_sort_key("peer")}) AS group_party, count(*) AS group_size
FROM reach JOIN profiles own USING (id) JOIN profiles peer ON peer.id = reach.other
GROUP BY own.member_name, own.political_party
"""


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a MinHash signature per member profile for estimating Jaccard similarity."""
    return similarity.minhash_signatures(read_corpus(spark, data_dir))


def projection_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member profile to random-projection LSH buckets, where similar profiles tend to collide."""
    return similarity.projection_buckets(read_corpus(spark, data_dir))


def nearest_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's five nearest neighbours by cosine similarity, which normalises for speech volume."""
    return similarity.nearest_members(read_corpus(spark, data_dir))


# Exact nearest neighbours (ground truth). The job is approximate and may miss a few of these rows.
TRUE_NEIGHBOURS_SQL = f"""
WITH {sql.MEMBER_WEIGHTS_CTE}, {sql.pairwise_similarity_cte("a.id <> b.id")}
SELECT a.member_name, b.member_name AS neighbour, {sql.rank_column("a.id", "round(cosine, 6) DESC, b.member_name")},
       cosine
FROM compared WHERE cosine > 0 QUALIFY rank <= 5
"""


def member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster members by term usage, regardless of party."""
    return similarity.member_clusters(read_corpus(spark, data_dir))


def party_similarity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise cosine similarity between parties for each year."""
    return similarity.party_similarity_by_year(read_corpus(spark, data_dir))


PARTY_SIMILARITY_BY_YEAR_SQL = f"""
WITH {sql.PARTY_YEAR_WEIGHTS_CTE}, {sql.pairwise_similarity_cte("a.year = b.year AND a.political_party < b.political_party")}
SELECT a.year, a.political_party AS party_a, b.political_party AS party_b, cosine,
       CAST(shared AS INTEGER) AS shared_terms
FROM compared
"""


def member_nearest_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each member's nearest party by cosine similarity, and their similarity to their own party."""
    return similarity.member_nearest_party(read_corpus(spark, data_dir))


MEMBER_NEAREST_PARTY_SQL = f"""
WITH {sql.AFFILIATED_WEIGHTS_CTE},
party_counts AS (
    SELECT political_party AS party, term, sum(tf) AS total FROM profiles JOIN weights USING (id) GROUP BY ALL),
norms AS (SELECT id, sqrt(sum(weight * weight)) AS norm FROM weights GROUP BY id),
against AS (
    SELECT id, party, coalesce(weight, 0) AS weight,
           (total - if(party = political_party, coalesce(tf, 0), 0)) * idf AS party_weight
    FROM profiles JOIN vocabulary USING (scope) JOIN party_counts USING (term) LEFT JOIN weights USING (id, term)),
cosines AS (
    SELECT id, party, sum(weight * party_weight) / nullif(norm * sqrt(sum(party_weight ** 2)), 0) AS cosine
    FROM against JOIN norms USING (id) GROUP BY id, party, norm HAVING cosine IS NOT NULL)
SELECT member_name, political_party, max(cosine) FILTER (party = political_party) AS own_cosine,
       first(party ORDER BY round(cosine, 6) DESC, party) AS nearest_party,
       first(cosine ORDER BY round(cosine, 6) DESC, party) AS nearest_cosine
FROM profiles LEFT JOIN cosines USING (id) GROUP BY member_name, political_party
"""


def positional_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare member-years and party-years at linear cost by zipping the two halves of each sorted list."""
    return contrast.positional_pairs(read_corpus(spark, data_dir))


POSITIONAL_PAIRS_SQL = f"WITH {sql.POSITIONAL_PAIRS_CTE} SELECT * FROM positional_pairs"


def least_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 50 least similar pairs among all member-years, and among all party-years."""
    return contrast.least_similar_pairs(read_corpus(spark, data_dir))


LEAST_SIMILAR_PAIRS_SQL = f"""
WITH {sql.ENTITY_YEAR_WEIGHTS_CTE}, {sql.pairwise_similarity_cte("a.level = b.level AND a.id < b.id")}
SELECT a.level, {sql.rank_column("a.level", "round(cosine, 6) NULLS LAST, a.id, b.id")},
       a.entity AS entity_a, a.year AS year_a, b.entity AS entity_b, b.year AS year_b, cosine
FROM compared QUALIFY rank <= 50
"""


def contrast_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members, parties and years that the contrast keyword reports cover."""
    return contrast.contrast_slices(read_corpus(spark, data_dir))


CONTRAST_SLICES_SQL = f"WITH {sql.CONTRAST_SLICES_CTE} SELECT * FROM contrast_slices"
