"""DuckDB SQL equivalents of the term-weight jobs."""

from rostrum.plans.shared_sql import corpus, rank_terms, weights

SPEECH_TERM_COUNTS = f"""
WITH {corpus()}
SELECT speech_id, term, count(*) AS tf, count(*) / count(*) OVER (PARTITION BY speech_id) AS normalized_tf
FROM occurrences GROUP BY speech_id, term"""

SPEECH_TFIDF = f"WITH {corpus('speech')}, {weights('speech_id')} SELECT * FROM weights"

SPEECH_WEIGHT_VECTORS = f"""
WITH {corpus("speech")}, {weights("speech_id")}
SELECT speech_id, coalesce(list(term ORDER BY term) FILTER (term IS NOT NULL), []) AS terms,
       coalesce(list(weight ORDER BY term) FILTER (term IS NOT NULL), []) AS weights
FROM used LEFT JOIN weights USING (speech_id) GROUP BY speech_id"""

SPEECH_TOP_TERMS = f"""
WITH {corpus()}, {weights("political_party, speech_id", "political_party")}
SELECT speech_id, {rank_terms("speech_id")}, term, weight FROM weights QUALIFY rank <= 20"""

PARTY_TERM_PROFILES = f"""
WITH {corpus("speech")}, {weights("political_party, speech_id")}
SELECT political_party, term, max(weight) AS weight FROM weights GROUP BY ALL"""
