"""DuckDB reference queries for the final results of the streaming jobs."""

from rostrum.plans.records_sql import LOAD_SPEECH_EXPORTS, WINNING_CORRECTIONS
from rostrum.plans.shared_sql import corpus, rank_terms, weights

EXPORT_TALLY = f"SELECT file_name, status, count(*) AS line_count FROM ({LOAD_SPEECH_EXPORTS}) GROUP BY ALL"

SITTING_THEMES = f"""
WITH {corpus("speech", "sitting_day IS NOT NULL")}
SELECT sitting_day, theme, count(DISTINCT speech_id) AS speeches, count(DISTINCT member_name) AS members
FROM occurrences JOIN theme_lexicon ON term = entry GROUP BY ALL"""

TERM_STATISTICS = f"""
WITH {corpus()}
SELECT term, count(*) AS occurrences, count(DISTINCT speech_id) AS doc_freq,
       ln((SELECT count(*) + 1 FROM used) / (doc_freq + 1)) AS idf
FROM occurrences GROUP BY term"""

PARTY_KEYWORDS = f"""
WITH {corpus()}, {weights("political_party")}
SELECT political_party, {rank_terms("political_party")}, term, weight FROM weights QUALIFY rank <= 50"""

CORRECTED_STATES = f"""
SELECT speech_id, correction_id, change_kind = 'withdraw' AS withdrawn, revisions,
       CASE WHEN NOT withdrawn THEN member_name END AS member_name,
       CASE WHEN NOT withdrawn THEN sitting_date END AS sitting_date,
       CASE WHEN NOT withdrawn THEN political_party END AS political_party,
       CASE WHEN NOT withdrawn THEN speech END AS speech,
       CASE WHEN NOT withdrawn THEN clean_speech END AS clean_speech
FROM ({WINNING_CORRECTIONS})"""
