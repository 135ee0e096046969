"""DuckDB reference queries for the jobs that use precomputed clusters."""

from rostrum.plans.shared_sql import rank_terms, tokens, weights


def _distances_sql(where: str = "true") -> str:
    return f"""
    WITH numbers AS (
        SELECT vec_id, label, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
        FROM embeddings
        WHERE label IS NOT NULL AND len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
          AND {where}),
    centres AS (SELECT label, place, avg(x) AS mean, count(*) AS cluster_size FROM numbers GROUP BY ALL)
    SELECT vec_id, label, cluster_size, sqrt(sum((x - mean) ** 2)) AS distance
    FROM numbers JOIN centres USING (label, place) GROUP BY ALL"""


CENTROID_DISTANCES = _distances_sql()

LABELLED_CLUSTER_KEYWORDS = f"""
WITH used AS MATERIALIZED (
    SELECT doc_id, label, distance, {tokens("text")} AS tokens
    FROM documents JOIN ({_distances_sql("vec_id IN (SELECT doc_id FROM documents)")}) ON doc_id = vec_id),
{weights("label, doc_id, distance", "label")},
nominations AS (SELECT *, {rank_terms("doc_id")} FROM weights QUALIFY rank = 1),
scores AS (SELECT label, term, max(weight / greatest(distance, 1e-12)) AS score FROM nominations GROUP BY ALL)
SELECT label, {rank_terms("label", "score")}, term, score FROM scores WHERE length(term) >= 4 QUALIFY rank <= 40"""
