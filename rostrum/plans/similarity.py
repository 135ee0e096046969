"""Jobs that compute text similarity between members, parties and speeches."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, collect_set, desc, lag, sort_array, when

from rostrum.functions.matching import has_name_parts
from rostrum.functions.text import tokenize
from rostrum.operators.corpus import (
    drop_incomplete,
    filter_name_parts,
    with_era,
    with_year,
)
from rostrum.operators.cosine import TermVectors
from rostrum.operators.graph import connected_components, find_mutual_edges, pagerank
from rostrum.operators.keywords import yearly_weights
from rostrum.operators.neighbours import (
    find_exact_nearest_documents,
    find_approx_nearest_documents,
)
from rostrum.operators.pair_search import search_closest_pairs
from rostrum.operators.similarity import (
    find_closest_group,
    find_closest_pairs,
    cohesion,
    find_nearest_neighbours,
    compute_profile_similarity,
    compute_similarity_matrix,
    compute_successive_similarity,
)
from rostrum.operators.weights import max_pool, max_pooled_tfidf, pooled_tfidf, tfidf
from rostrum.sources.inputs import Inputs, Location
from rostrum.sources.reports import Reports
from rostrum.sources.scratch import stage
from rostrum.sources.small import create_small_table


def member_similarity(
    spark: SparkSession, source: Location, output: str | None = None, *, n: int = 100
) -> DataFrame:
    """Return the top ``n`` member pairs by cosine similarity.

    Writes the ``pairs`` table, a ``ranking`` CSV sorted by rank, and a ``summary`` CSV with the number of
    members compared.
    """
    reports = Reports(spark, output)
    member_vectors = _build_member_vectors(spark, source)
    pairs = reports.table(
        "pairs", _format_ranked_pairs(find_closest_pairs(member_vectors, n))
    )
    reports.csv("ranking", pairs, ["rank"])
    reports.csv(
        "summary",
        create_small_table(spark, [(member_vectors.count,)], "members_compared bigint"),
    )
    return pairs


def approx_member_similarity(
    spark: SparkSession,
    source: Location,
    output: str | None = None,
    *,
    n: int = 100,
    quality: float = 0.95
) -> DataFrame:
    """Approximate the ``n`` most similar member pairs when an all-pairs comparison is too expensive.

    The similarity at each rank is at least ``quality`` times the exact result at that rank. Writes the number
    of members, possible pairs and scored pairs to ``summary``.
    """
    member_vectors = _build_member_vectors(spark, source)
    result = search_closest_pairs(member_vectors, n, quality)
    stats = (member_vectors.count, math.comb(member_vectors.count, 2), result.scored)
    Reports(spark, output).csv(
        "summary",
        create_small_table(
            spark, [stats], "members bigint, pairs bigint, scored bigint"
        ),
    )
    return _format_ranked_pairs(result.pairs)


def member_nearest_peers(
    spark: SparkSession, source: Location, *, k: int = 5
) -> DataFrame:
    """Return each member's ``k`` nearest neighbours by cosine similarity."""
    neighbours = find_nearest_neighbours(_build_member_vectors(spark, source), k)
    return _rename_pair_columns(
        neighbours.select("entity", "rank", "partner", "similarity"),
        "member_name",
        "peer_name",
    )


def member_blocs(spark: SparkSession, source: Location, *, k: int = 5) -> DataFrame:
    """Group members into blocs, the connected components of the mutual k-nearest-neighbour graph."""
    nodes, edges = _build_peer_graph(spark, source, k)
    return connected_components(nodes, find_mutual_edges(edges)).toDF(
        "member_name", "bloc", "bloc_size"
    )


def member_centrality(
    spark: SparkSession, source: Location, *, k: int = 5
) -> DataFrame:
    """Compute each member's PageRank centrality in the k-nearest-neighbour graph."""
    return pagerank(*_build_peer_graph(spark, source, k)).toDF(
        "member_name", "centrality"
    )


def member_party_affinity(
    spark: SparkSession, source: Location, output: str | None = None
) -> DataFrame:
    """Compute the similarity between each member matching ``name_fragments`` and every party.

    Party profiles include the member's own speeches. Writes the ``pairs`` table and a ``ranking`` CSV sorted
    by member and descending similarity.
    """
    inputs = Inputs(spark, source)
    reports = Reports(spark, output)
    name_fragments = inputs.rows("name_fragments")
    # Group all other members under a null name, since they are only needed for the party profiles.
    selected_member = when(
        has_name_parts("member_name", name_fragments), col("member_name")
    )
    max_weights = stage(
        _compute_max_pooled_weights(
            inputs.speeches().withColumn("member_name", selected_member)
        ),
        "peaks",
    )
    member_profiles = max_pool(
        filter_name_parts(max_weights, "member_name", name_fragments), ["member_name"]
    )
    party_profiles = max_pool(max_weights, ["political_party"])
    pairs = reports.table(
        "pairs",
        compute_profile_similarity(
            member_profiles, "member_name", party_profiles, "political_party"
        ),
    )
    reports.csv(
        "ranking", pairs, ["member_name", desc("similarity"), "political_party"]
    )
    return pairs


def member_closest_party(spark: SparkSession, source: Location) -> DataFrame:
    """Find each member's most similar party, excluding the member's own speeches from the party profiles."""
    return find_closest_group(
        _compute_max_pooled_weights(Inputs(spark, source).speeches()),
        "member_name",
        "political_party",
    )


def party_similarity_by_year(spark: SparkSession, source: Location) -> DataFrame:
    """Compute pairwise cosine similarity between parties for each year."""
    speeches = drop_incomplete(Inputs(spark, source).speeches(), ["political_party"])
    party_vectors = TermVectors.pooled(
        with_year(speeches), "political_party", tokenize("clean_speech"), "sitting_year"
    )
    return _rename_pair_columns(
        compute_similarity_matrix(party_vectors), "party_a", "party_b"
    )


def party_cohesion_by_era(spark: SparkSession, source: Location) -> DataFrame:
    """Compute the mean pairwise similarity of each party's members per five-year era."""
    speeches = with_era(
        drop_incomplete(Inputs(spark, source).speeches(), ["political_party"])
    )
    weights = pooled_tfidf(
        speeches,
        ["political_party", "member_name"],
        tokenize("clean_speech"),
        "year_from",
    )
    return cohesion(weights, ["year_from", "political_party"], "member_name")


def member_vocabulary_drift(spark: SparkSession, source: Location) -> DataFrame:
    """Compare each member's yearly vocabulary with that of their previous active year and flag party changes."""
    speeches = Inputs(spark, source).speeches()
    keys = ["member_name", "sitting_year"]
    similarities = compute_successive_similarity(
        yearly_weights(speeches, "member_name", tokenize("clean_speech")), *keys
    )

    yearly_parties = (
        with_year(speeches)
        .groupBy(keys)
        .agg(sort_array(collect_set("political_party")).alias("parties"))
    )
    previous_parties = lag("parties").over(
        Window.partitionBy("member_name").orderBy("sitting_year")
    )
    party_changes = yearly_parties.select(
        *keys, (col("parties") != previous_parties).alias("party_changed")
    )
    return similarities.withColumnRenamed("previous", "previous_year").join(
        party_changes, keys
    )


def approx_related_speeches(
    spark: SparkSession,
    source: Location,
    *,
    min_terms: int = 20,
    quality: float = 0.93,
    exact: bool = False
) -> DataFrame:
    """Find each speech's approximate nearest neighbour among other members' speeches.

    Speeches with fewer than ``min_terms`` terms are skipped. The search runs until an audit shows that the
    similarities reach ``quality`` times the exact results. With ``exact``, all pairs are compared instead to
    find the true nearest neighbours.
    """
    weights = tfidf(
        Inputs(spark, source).speeches(),
        ["speech_id", "member_name"],
        tokenize("clean_speech"),
    )
    if exact:
        return find_exact_nearest_documents(
            weights, "speech_id", "member_name", min_terms
        )
    return find_approx_nearest_documents(
        weights, "speech_id", "member_name", min_terms, quality
    )


def _build_member_vectors(spark: SparkSession, source: Location) -> TermVectors:
    """Build TF-IDF vectors, treating each member's cleaned speeches as one document."""
    return TermVectors.pooled(
        Inputs(spark, source).speeches(), "member_name", tokenize("clean_speech")
    )


def _compute_max_pooled_weights(speeches: DataFrame) -> DataFrame:
    """Compute each term's maximum TF-IDF weight in the raw speeches, per member and party."""
    return max_pooled_tfidf(
        speeches, ["member_name", "political_party"], tokenize("speech")
    )


def _build_peer_graph(
    spark: SparkSession, source: Location, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes and edges of the directed k-nearest-neighbour graph over all members."""
    member_vectors = _build_member_vectors(spark, source)
    neighbours = find_nearest_neighbours(member_vectors, k).select(
        "entity", "partner", "similarity"
    )
    return member_vectors.entities.toDF("node"), neighbours.toDF(
        "source", "target", "weight"
    )


def _format_ranked_pairs(pairs: DataFrame) -> DataFrame:
    return _rename_pair_columns(
        pairs.select("rank", "entity", "partner", "similarity"), "member_a", "member_b"
    )


def _rename_pair_columns(pairs: DataFrame, entity: str, partner: str) -> DataFrame:
    return pairs.withColumnsRenamed({"entity": entity, "partner": partner})
