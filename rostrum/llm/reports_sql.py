"""DuckDB reference queries that exactly reproduce some reports from the ``documents`` and ``embeddings`` tables."""

INFILLING = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[A-Za-z]+|[^A-Za-z]') AS units,
           len(units) AS n, sha256(concat('1:', doc_id)) AS digest,
           [('0x' || digest[1 + 8 * i : 8 + 8 * i])::BIGINT FOR i IN range(4)] AS draws
    FROM documents),
cut AS (
    SELECT doc_id, body, n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
           CASE WHEN body = '' OR regexp_matches(body, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
           concat('<P>', array_to_string(units[1 : cuts[1]], '')) AS head,
           concat('<M>', array_to_string(units[cuts[1] + 1 : cuts[2]], '')) AS middle,
           concat('<S>', array_to_string(units[cuts[2] + 1 : n], '')) AS tail
    FROM drawn)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head) - 3) AS prefix_chars,
       if(form = 'plain', NULL, length(middle) - 3) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle ELSE body END)
           AS output_sha256,
       sha256(body) AS restored_sha256
FROM cut"""


def _cluster_assignment_cte(iteration: int) -> str:
    return f"""
placed_{iteration} AS MATERIALIZED (
    SELECT vec_id, vector, cluster,
           list_sum([(vector[i] - centroid[i]) * (vector[i] - centroid[i]) FOR i IN range(1, 65)])::BIGINT AS distance
    FROM points, centroids_{iteration}
    QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY distance, cluster) = 1)"""


def _moved(iteration: int) -> str:
    return f"""
centroids_{iteration + 1} AS MATERIALIZED (
    SELECT cluster, coalesce(means, centroid) AS centroid
    FROM centroids_{iteration} LEFT JOIN (
        SELECT cluster, list(mean ORDER BY axis) AS means
        FROM (SELECT cluster, axis, floor(sum(vector[axis]) / count(*))::BIGINT AS mean
              FROM placed_{iteration}, range(1, 65) AS axes(axis) GROUP BY cluster, axis)
        GROUP BY cluster) USING (cluster))"""


CENTROID_CLUSTERS = f"""
WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(64 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64),
centroids_0 AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY sha256('1:' || vec_id) NULLS LAST, vector) - 1)::INTEGER AS cluster,
           vector AS centroid
    FROM points QUALIFY cluster < 16),
{",".join(f"{_cluster_assignment_cte(iteration)},{_moved(iteration)}" for iteration in range(3))},{_cluster_assignment_cte(3)}
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, sha256(array_to_string(centroid, ',')) AS centroid_sha256
FROM placed_3 JOIN centroids_3 USING (cluster)"""
