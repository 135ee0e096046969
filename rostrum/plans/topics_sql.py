"""DuckDB reference queries for the topic model preprocessing jobs."""

from rostrum.plans.shared_sql import TOPIC_OCCURRENCES

_VOCABULARY = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, term DESC) - 1)::INTEGER AS term_id, term,
       count(*) AS occurrences, count(DISTINCT speech_id) AS speeches
FROM topic_occurrences GROUP BY term QUALIFY term_id < 262144"""

TOPIC_TOKENS = f"""
WITH {TOPIC_OCCURRENCES}
SELECT speech_id, list(term ORDER BY place) AS tokens FROM topic_occurrences GROUP BY speech_id"""

TOPIC_VOCABULARY = f"WITH {TOPIC_OCCURRENCES} {_VOCABULARY}"

SPEECH_COUNT_VECTORS = f"""
WITH {TOPIC_OCCURRENCES},
cells AS (
    SELECT speech_id, term_id, count(*)::INTEGER AS n
    FROM topic_occurrences LEFT JOIN ({_VOCABULARY}) USING (term) GROUP BY ALL)
SELECT speech_id, coalesce(list(term_id ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS term_ids,
       coalesce(list(n ORDER BY term_id) FILTER (term_id IS NOT NULL), []) AS counts
FROM cells GROUP BY speech_id"""
