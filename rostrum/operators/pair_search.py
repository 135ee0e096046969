"""Top-N cosine similarity search over many vectors, computing exact scores for only a few pairs.

Common terms, which form each vector's prefix when the vocabulary is sorted by frequency, dominate the cost of an
all-pairs comparison. That prefix is replaced by its norms (Anastasiu and Karypis, "L2AP", 2014), here one for each of
a few hundred hash buckets. By the Cauchy-Schwarz inequality, the cosine of two bucketed vectors is an upper bound on
the exact cosine, and it is cheap to compute regardless of the size of the shared vocabulary.

A linear-time pass first shortlists the vectors and finds seed pairs. Each vector then selects the candidates with the
highest upper bounds. These are scored best first, and the n-th best cosine so far is the threshold for pruning the
rest. A vector is resolved, with all its pairs, once its candidate list extends below the threshold. Unresolved vectors
are searched again with more buckets, so capping the candidate lists never drops a pair.
"""

import math
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    pmod,
    size,
    sqrt,
    when,
    xxhash64,
)

from rostrum.functions.columns import same
from rostrum.functions.vectors import SCORE_SCALE, round_score
from rostrum.operators.cosine import TermVectors
from rostrum.operators.lookup import LookupTable
from rostrum.operators.ranking import top_n
from rostrum.operators.shortlist import build_shortlist
from rostrum.operators.similarity import find_closest_pairs, find_nearest_neighbours
from rostrum.operators.weights import DOC_MARKER, is_marker
from rostrum.sources.scratch import (
    IterationCheckpoint,
    scratch_block,
    stage,
    stage_with_metrics,
)
from rostrum.sources.small import create_small_table

_PAIR_COLUMNS = ["entity", "partner"]

# Size of a round's first batch as a multiple of n. Its scores are used to prune the second batch.
_INITIAL_BATCH_FACTOR = 2


@dataclass(frozen=True)
class BucketingConfig:
    """Settings for computing upper bounds. They affect performance but never the quality guarantee.

    A term is common if it occurs in more than ``common_share`` of the vectors. Common terms are hashed into
    ``buckets`` buckets, multiplied by ``growth`` each round. The highest-weighted terms, one per two buckets, are not
    bucketed because they would loosen the bounds most. Each vector selects ``partners`` candidates per round.
    """

    common_share: float = 1 / 32
    buckets: int = 512
    growth: int = 8
    partners: int = 8

    def __post_init__(self):
        if min(self.buckets, self.partners) < 1 or self.growth < 2:
            raise ValueError(
                "buckets and partners must be positive, and growth at least 2"
            )

    def buckets_for(self, round_index: int, num_common_terms: int) -> int:
        """Return a round's bucket count, capped at half the common terms, or 0 if the previous round hit the cap."""
        requested = self.buckets * self.growth**round_index
        max_buckets = num_common_terms // 2
        return (
            0
            if round_index and requested // self.growth >= max_buckets
            else min(requested, max_buckets)
        )


class PairSearchResult(NamedTuple):
    """The top ``pairs`` and the number of exact cosines computed to find them (``scored``)."""

    pairs: DataFrame
    scored: int


def search_closest_pairs(
    vectors: TermVectors,
    n: int = 100,
    quality: float = 0.95,
    config: BucketingConfig = BucketingConfig(),
) -> PairSearchResult:
    """Find the top ``n`` pairs with a positive cosine, each with its ``rank`` and ``entity`` > ``partner``.

    Every ``similarity`` is an exact cosine and at least ``quality`` times the optimal value at that rank. With a
    ``quality`` of 1, the result is exact except for tie-breaking at the last rank.
    """
    spark = vectors.table.sparkSession
    tracker = _TopPairsTracker(vectors, n, quality)
    round_counter = count()
    with scratch_block(spark):
        shortlist = build_shortlist(vectors, n, quality)
        _score_pairs(
            vectors, shortlist.pairs.withColumn("lister", col("entity")), tracker
        )
        unresolved = tracker.carry_over(shortlist.entities)
    while unresolved is not None:
        with scratch_block(spark):
            remaining = TermVectors.of(
                vectors.table.join(unresolved, vectors.entity, "left_semi"),
                vectors.entity,
            )
            unresolved = _run_search_round(
                remaining, tracker, next(round_counter), config
            )
    return PairSearchResult(tracker.pairs, tracker.scored)


class _TopPairsTracker:
    """Tracks the current top pairs, the pruning threshold and the unresolved entities."""

    def __init__(self, vectors: TermVectors, n: int, quality: float):
        spark = vectors.table.sparkSession
        self.n = n
        self.quality = quality
        self.scored = 0
        self.to_beat = 0.0
        self.pairs = create_small_table(
            spark, [], "entity string, partner string, similarity double, rank int"
        )
        self._pair_relay = IterationCheckpoint(spark, "best-pairs")
        self._entrant_relay = IterationCheckpoint(spark, "unsettled")

    def enter(self, cosines: DataFrame, num_scored: int) -> None:
        """Merge the best of ``num_scored`` newly scored pairs into the top pairs and update the threshold."""
        canonical_pairs = cosines.select(
            greatest(*_PAIR_COLUMNS), least(*_PAIR_COLUMNS), "similarity"
        )
        combined = self.pairs.drop("rank").union(
            canonical_pairs.filter(round_score("similarity") > 0)
        )
        deduplicated = combined.groupBy(_PAIR_COLUMNS).agg(
            F.max("similarity").alias("similarity")
        )
        top_pairs = top_n(
            deduplicated, [round_score("similarity"), *_PAIR_COLUMNS], self.n
        )
        self.pairs, metrics = self._pair_relay.advance(
            top_pairs, last=F.min("similarity")
        )
        self.scored += num_scored
        if metrics["rows"] == self.n:
            self.to_beat = metrics["last"] / self.quality + 1 / SCORE_SCALE

    def carry_over(self, unresolved: DataFrame) -> DataFrame | None:
        """Checkpoint the unresolved entities for the next round. Return None if fewer than two remain."""
        unresolved, metrics = self._entrant_relay.advance(unresolved)
        return unresolved if metrics["rows"] > 1 else None


def _run_search_round(
    vectors: TermVectors,
    tracker: _TopPairsTracker,
    round_index: int,
    config: BucketingConfig,
) -> DataFrame | None:
    """Score the candidate pairs of one bucketing round. Return the unresolved entities, or None when done."""
    num_pairs = math.comb(vectors.count, 2)
    bucketed = (
        _bucket_common_terms(vectors, config, round_index)
        if num_pairs > vectors.count * config.partners
        else None
    )
    if bucketed is None:
        tracker.enter(find_closest_pairs(vectors, tracker.n), num_pairs)
        return None

    bounds = find_nearest_neighbours(
        bucketed, config.partners, tracker.to_beat
    ).withColumnRenamed("similarity", "bound")
    # An entity's ``ceiling`` is an upper bound for all pairs outside its candidate list.
    ceiling = F.max(
        when(col("rank") == config.partners, col("bound")).otherwise(0.0)
    ).over(same("entity"))
    bounds = stage(bounds.withColumn("ceiling", ceiling), "bounds")
    first_batch = _score_pairs(
        vectors,
        top_n(
            _deduplicate_pairs(bounds),
            ["bound", *_PAIR_COLUMNS],
            _INITIAL_BATCH_FACTOR * tracker.n,
        ),
        tracker,
    )

    is_resolved = col("ceiling") <= tracker.to_beat
    candidates = _deduplicate_pairs(
        bounds.filter(is_resolved & (col("bound") > tracker.to_beat))
    )
    _score_pairs(
        vectors, candidates.join(first_batch, _PAIR_COLUMNS, "left_anti"), tracker
    )
    return tracker.carry_over(
        bounds.filter(~is_resolved & (col("rank") == 1))
        .select("entity")
        .toDF(vectors.entity)
    )


def _bucket_common_terms(
    vectors: TermVectors, config: BucketingConfig, round_index: int
) -> TermVectors | None:
    """Hash the vectors' common terms into buckets. Return None if further bucketing would not help."""
    entries = vectors.table.filter((col("weight") > 0) | is_marker())
    term_stats = entries.groupBy("term").agg(
        F.count("*").alias("holders"), F.sum("weight").alias("mass")
    )
    stats_lookup = LookupTable.of(term_stats, ["term"], "holders")
    is_common = ~is_marker() & (
        col("holders") > max(1, config.common_share * vectors.count)
    )
    common_terms = stats_lookup.table.filter(is_common)
    if not (num_buckets := config.buckets_for(round_index, common_terms.count())):
        return None
    max_bucketed_mass = (
        top_n(common_terms, ["mass"], num_buckets // 2 + 1)
        .agg(F.min("mass"))
        .first()[0]
    )
    is_bucketed = is_common & (col("mass") <= max_bucketed_mass)
    # The prefix prevents collisions between buckets and terms. All terms unique to a vector are merged into one entry.
    term_key = (
        when(is_marker(), DOC_MARKER)
        .when(is_bucketed, concat(lit("#"), pmod(xxhash64("term"), lit(num_buckets))))
        .when(col("holders") == 1, concat(lit("@"), vectors.entity))
        .otherwise(concat(lit("="), "term"))
    )
    grouped = stats_lookup.attach(entries).groupBy(
        vectors.entity, term_key.alias("term")
    )
    return TermVectors.of(
        grouped.agg(sqrt(F.sum(col("weight") ** 2)).alias("weight")), vectors.entity
    )


def _deduplicate_pairs(candidates: DataFrame) -> DataFrame:
    """Return each pair once, greater name first, with its ``bound`` and an entity that selected it (``lister``)."""
    grouped = candidates.withColumn("lister", col("entity")).groupBy(
        greatest(*_PAIR_COLUMNS), least(*_PAIR_COLUMNS)
    )
    return grouped.agg(F.max("bound"), F.max("lister")).toDF(
        *_PAIR_COLUMNS, "bound", "lister"
    )


def _score_pairs(
    vectors: TermVectors, pairs: DataFrame, tracker: _TopPairsTracker
) -> DataFrame:
    """Compute exact cosines for ``pairs``, add them to the tracker and return the staged pairs."""
    endpoints = pairs.select(
        *_PAIR_COLUMNS, "lister", explode(array(*_PAIR_COLUMNS)).alias("end")
    )
    other = when(col("end") == col("entity"), col("partner")).otherwise(col("entity"))
    adjacency = endpoints.groupBy("end").agg(
        collect_list(when(col("end") == col("lister"), other)).alias("others")
    )
    adjacency, metrics = stage_with_metrics(
        adjacency, "pairs-to-score", pairs=F.sum(size("others"))
    )
    if metrics["pairs"]:
        tracker.enter(_compute_candidate_cosines(vectors, adjacency), metrics["pairs"])
    exploded = adjacency.withColumn("other", explode("others"))
    return exploded.select(greatest("end", "other"), least("end", "other")).toDF(
        *_PAIR_COLUMNS
    )


def _compute_candidate_cosines(vectors: TermVectors, adjacency: DataFrame) -> DataFrame:
    """Compute the ``similarity`` between each ``end`` and those of its ``others`` that share a term with it.

    Every entity in ``others`` must also appear as an ``end``. The adjacency lists are short, so each entry is
    replicated only a few times. Joining on partner and term avoids skew by spreading a prolific speaker over all tasks.
    """
    weights = vectors.table.filter(col("weight") > 0).select(
        col(vectors.entity).alias("entity"), "term", "weight"
    )
    entries = stage(
        weights.join(adjacency.withColumnRenamed("end", "entity"), "entity"),
        "listed-entries",
    )
    norms = entries.groupBy("entity").agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))

    probes = entries.withColumn("partner", explode("others"))
    joined = probes.join(
        entries.drop("others").toDF("partner", "term", "other_weight"),
        ["partner", "term"],
    )
    dot_products = joined.groupBy(_PAIR_COLUMNS).agg(
        F.sum(col("weight") * col("other_weight")).alias("dot")
    )
    with_norms = dot_products.join(norms, "entity").join(
        norms.toDF("partner", "other_norm"), "partner"
    )
    return with_norms.withColumn(
        "similarity", least(col("dot") / col("norm") / col("other_norm"), lit(1.0))
    )
