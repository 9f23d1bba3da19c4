"""Language similarity and clustering for members and parties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.analyses.terms import member_party_profiles
from rostrum.functions.numbers import round_for_ranking
from rostrum.functions.vectors import norm
from rostrum.models.clustering import cluster_directions
from rostrum.operators import cosine_search, hashing, near_pairs, neighbours
from rostrum.operators.documents import filter_dated, filter_not_null, with_terms
from rostrum.operators.joins import join_lookup
from rostrum.operators.profiles import Profiles
from rostrum.operators.ranking import halve_rows
from rostrum.operators.vocabulary import DEFAULT_LIMITS, VocabularyLimits
from rostrum.workspace import materialize

_PROFILE = ("member_name", "political_party")
_JOINS = {"jaccard": near_pairs.jaccard_pairs, "euclidean": near_pairs.euclidean_pairs}
THRESHOLDS = {"jaccard": 0.1, "euclidean": 1.0}


def similar_members(
    speeches: DataFrame,
    metric: str = "jaccard",
    threshold: float | None = None,
    across_halves: bool = False,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return pairs of member profiles with a ``distance`` below the threshold, closest first.

    The ``jaccard`` metric compares term sets; ``euclidean`` compares unnormalised TF-IDF weights. With
    ``across_halves``, only pairs with one profile from each half of the sorted profiles are returned.
    """
    if metric not in _JOINS:
        raise ValueError(f"The metric must be one of {sorted(_JOINS)}, not {metric!r}.")
    profiles = member_party_profiles(speeches, limits)
    is_first_half = None
    if across_halves:
        split_row = (
            halve_rows(profiles.sizes(), _PROFILE)
            .filter("half = 2 AND half_index = 0")
            .select(*_PROFILE)
            .first()
        )
        boundary_columns = (
            F.lit(split_row and split_row[key]).cast("string").alias(key)
            for key in _PROFILE
        )
        is_first_half = F.struct(*_PROFILE) < F.struct(*boundary_columns)
    pairs = _JOINS[metric](
        profiles, THRESHOLDS[metric] if threshold is None else threshold, is_first_half
    )
    pair_columns = ["member_a", "party_a", "member_b", "party_b"]
    return materialize(pairs.toDF(*pair_columns, "distance")).orderBy(
        "distance", *pair_columns
    )


def member_groups(
    speeches: DataFrame,
    threshold: float = THRESHOLDS["jaccard"],
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find connected components of Jaccard-similar member profiles, each labelled by its first profile in sort order."""
    components = near_pairs.jaccard_components(
        member_party_profiles(speeches, limits), threshold
    )
    first_profile = F.min(F.struct(*_PROFILE))
    groups = components.groupBy("component").agg(
        first_profile["member_name"].alias("group_member"),
        first_profile["political_party"].alias("group_party"),
        F.count("*").alias("group_size"),
    )
    return join_lookup(
        components, groups.filter("group_size > 1"), ["component"], "group_size"
    ).drop("component")


def minhash_signatures(
    speeches: DataFrame,
    num_hashes: int = hashing.MINHASH_VALUES,
    seed: int = 0,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the size and MinHash ``signature`` of each member profile's set of positively weighted terms."""
    signatures = member_party_profiles(speeches, limits).vectors(
        F.count("term_id").cast("int").alias("set_size"),
        hashing.minhash_signature(num_hashes, seed).alias("signature"),
    )
    return signatures.filter("set_size > 0").select(*_PROFILE, "set_size", "signature")


def projection_buckets(
    speeches: DataFrame,
    num_projections: int = hashing.PROJECTIONS,
    bucket_length: float = hashing.BUCKET_LENGTH,
    seed: int = 0,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the ``norm`` and random projection LSH ``buckets`` of each member profile."""
    profiles = member_party_profiles(speeches, limits).stored()
    buckets = hashing.projection_buckets(
        "vector", profiles.vocabulary.count(), num_projections, bucket_length, seed
    )
    return profiles.vectors().select(
        *_PROFILE, norm("vector").alias("norm"), buckets.alias("buckets")
    )


def member_profiles(
    speeches: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> Profiles:
    """Fit one profile per member, regardless of party."""
    return Profiles.fit(
        with_terms(filter_not_null(speeches, "member_name")), ["member_name"], limits
    )


def nearest_members(
    speeches: DataFrame,
    k: int = 5,
    recall: float = neighbours.RECALL,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Find each member's ``k`` nearest neighbours among those with positive ``cosine`` similarity.

    The search is approximate: ``recall`` is the expected fraction of true neighbours found.
    """
    neighbour_pairs = neighbours.find_nearest_neighbours(
        member_profiles(speeches, limits).vectors(), "member_name", k, recall
    )
    return neighbour_pairs.select(
        F.col("member_name_a").alias("member_name"),
        F.col("member_name_b").alias("neighbour"),
        "rank",
        "cosine",
    )


def member_clusters(
    speeches: DataFrame,
    num_clusters: int = 10,
    seed: int = 0,
    limits: VocabularyLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run k-means on member profiles, returning each member's ``cluster`` and ``distance`` to its centroid."""
    return cluster_directions(
        member_profiles(speeches, limits).vectors(),
        "member_name",
        limits.size,
        num_clusters,
        seed,
    )


def party_similarity_by_year(
    speeches: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the ``cosine`` similarity and ``shared_terms`` count for each pair of parties active in the same year."""
    documents = with_terms(
        filter_dated(filter_not_null(speeches, "political_party"))
    ).withColumnRenamed("political_party", "party")
    vectors = Profiles.fit(documents, ["party", "year"], limits).vectors()
    return cosine_search.similarity_matrix(vectors, ["year"], ["party"])


def member_nearest_party(
    speeches: DataFrame, limits: VocabularyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each member profile's cosine similarity to the rest of its own party, and find its nearest party."""
    profiles = Profiles.fit(
        with_terms(filter_not_null(speeches, *_PROFILE)), _PROFILE, limits
    )
    vectors = materialize(profiles.vectors())
    similarities = cosine_search.cosines_with_group_sums(
        vectors, "member_name", "political_party"
    )
    is_own_party = F.col("group") == F.col("political_party")
    cosine = F.col("cosine")
    nearest = F.min(
        F.when(
            cosine.isNotNull(), F.struct(-round_for_ranking(cosine), "group", cosine)
        )
    )
    return similarities.groupBy(*_PROFILE).agg(
        F.max(F.when(is_own_party, cosine)).alias("own_cosine"),
        nearest["group"].alias("nearest_party"),
        nearest["cosine"].alias("nearest_cosine"),
    )
