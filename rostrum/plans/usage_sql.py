"""DuckDB reference queries for the exact term usage jobs."""

from rostrum.plans.shared_sql import (
    RULE_MATCHES,
    TOPIC_OCCURRENCES,
    corpus,
    stop_rule_filter_sql,
    rank,
    rank_terms,
)

CRISIS_TERM_SHIFT = f"""
WITH {corpus(where="period IS NOT NULL")},
counts AS (
    SELECT term, count(DISTINCT speech_id) FILTER (period = 'before') AS speeches_before,
           count(DISTINCT speech_id) FILTER (period = 'after') AS speeches_after
    FROM occurrences GROUP BY term)
SELECT *, ((speeches_after + 1) / (SELECT count(*) + 1 FROM used WHERE period = 'after'))
          / ((speeches_before + 1) / (SELECT count(*) + 1 FROM used WHERE period = 'before')) AS lift
FROM counts WHERE {stop_rule_filter_sql("keyword")}"""

RISING_TERMS = f"""
WITH {corpus(where="sitting_year IS NOT NULL")},
years AS (SELECT sitting_year, count(*) AS n FROM used GROUP BY ALL),
shares AS (
    SELECT sitting_year, term, count(DISTINCT speech_id) / min(n) AS share
    FROM occurrences JOIN years USING (sitting_year) GROUP BY ALL),
gains AS (
    SELECT s.*, s.share - coalesce(p.share, 0) AS gain
    FROM shares s LEFT JOIN shares p ON p.term = s.term AND p.sitting_year = s.sitting_year - 1
    WHERE s.sitting_year - 1 IN (SELECT sitting_year FROM years))
SELECT sitting_year, {rank_terms("sitting_year", "gain")}, term, share, gain
FROM gains WHERE round(gain, 9) > 0 AND {stop_rule_filter_sql("keyword")} QUALIFY rank <= 20"""

PARTY_EXCLUSIVE_TERMS = f"""
WITH {TOPIC_OCCURRENCES},
lists AS (
    SELECT term, political_party, {rank("political_party", "count(*)", "term")}, count(*) AS occurrences
    FROM topic_occurrences GROUP BY term, political_party QUALIFY rank <= 200)
SELECT * FROM lists WHERE term IN (SELECT term FROM lists GROUP BY term HAVING count(*) = 1)"""

PARTY_CORE_VOCABULARY = f"""
WITH {corpus()},
lists AS (
    SELECT political_party, {rank("political_party", "count(*)", "term")}, term, count(*) AS occurrences
    FROM occurrences GROUP BY political_party, term)
SELECT *, sum(occurrences) OVER (PARTITION BY political_party ORDER BY rank)
          / sum(occurrences) OVER (PARTITION BY political_party) AS coverage
FROM lists QUALIFY rank <= 5000"""

STOP_RULE_HITS = f"""
WITH {corpus()}, vocabulary AS (SELECT term, count(*) AS n FROM occurrences GROUP BY term)
SELECT rule_set, match_kind, fragment, coalesce(sum(n), 0)::BIGINT AS tokens, count(term) AS terms
FROM (SELECT DISTINCT * FROM stop_rules) LEFT JOIN vocabulary ON {RULE_MATCHES} GROUP BY ALL"""
