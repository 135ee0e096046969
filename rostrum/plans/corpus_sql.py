"""DuckDB reference queries for the corpus jobs."""

from rostrum.plans.shared_sql import (
    IN_HALF_SAMPLE,
    YEAR,
    cleaned,
    lowercase_sql,
    tokens,
)

_USABLE_FILTER = "member_name IS NOT NULL AND clean_speech IS NOT NULL"

CLEAN_SPEECH_TEXT = f"SELECT speech_id, {cleaned('speech')} AS cleaned FROM speeches"

SPEECH_TOKENS = rf"""
SELECT speech_id, {tokens("speech")} AS tokens,
       regexp_extract_all({lowercase_sql("speech")}, '\p{{L}}{{3,}}') AS letter_tokens
FROM speeches WHERE {_USABLE_FILTER}"""

SAMPLE_SPEECHES = f"""
SELECT speech_id, member_name, sitting_date, political_party FROM speeches WHERE {IN_HALF_SAMPLE}"""

CORPUS_PROFILE = f"""
SELECT sitting_year, floor((sitting_year - 1989) / 5)::INTEGER AS era,
       CASE WHEN sitting_year BETWEEN 2000 AND 2008 THEN 'before'
            WHEN sitting_year BETWEEN 2009 AND 2017 THEN 'after' END AS period,
       count(*) AS records, count(*) FILTER ({_USABLE_FILTER}) AS usable,
       count(DISTINCT member_name) FILTER ({_USABLE_FILTER}) AS members,
       count(DISTINCT political_party) FILTER ({_USABLE_FILTER}) AS parties
FROM (SELECT *, {YEAR} AS sitting_year FROM speeches) GROUP BY sitting_year"""

PARTY_PARTICIPATION = f"""
SELECT political_party, count(*) AS speeches, count(*) / sum(count(*)) OVER () AS participation,
       (rank() OVER (ORDER BY count(*) DESC))::INTEGER AS rank
FROM speeches WHERE {_USABLE_FILTER} GROUP BY political_party"""

TRACKED_SPEECHES = f"""
SELECT * FROM (
    SELECT speech_id,
        EXISTS (FROM tracked_parties t WHERE contains(s.political_party, t.political_party)) AS party_contains,
        EXISTS (FROM tracked_parties t WHERE s.political_party = t.political_party) AS party_equals,
        EXISTS (FROM tracked_leaders t WHERE s.member_name = t.member_name) AS is_leader,
        EXISTS (FROM name_fragments WHERE contains(s.member_name, given_fragment)
                                      AND contains(s.member_name, surname_fragment)) AS is_chosen
    FROM speeches s WHERE {_USABLE_FILTER})
WHERE party_contains OR party_equals OR is_leader OR is_chosen"""

_DOCUMENT_AGGREGATES = (
    "count(*) AS speeches, string_agg(clean_speech, ' ' ORDER BY speech_id) AS document"
)

MEMBER_YEAR_DOCUMENTS = f"""
SELECT member_name, {YEAR} AS sitting_year, {_DOCUMENT_AGGREGATES}
FROM speeches WHERE {_USABLE_FILTER} AND sitting_year IS NOT NULL GROUP BY ALL"""

MEMBER_YEAR_DOCUMENT_PARTS = f"""
SELECT member_name, {YEAR} AS sitting_year, speech_id - (speech_id % 10000 + 10000) % 10000 AS part, {_DOCUMENT_AGGREGATES}
FROM speeches WHERE {_USABLE_FILTER} AND sitting_year IS NOT NULL GROUP BY ALL"""

# Expected manifest for the text export, excluding file names.
MEMBER_YEAR_DIGESTS = f"""
SELECT * EXCLUDE (document), strlen(document) AS size_bytes, sha256(document) AS sha256
FROM ({MEMBER_YEAR_DOCUMENTS})"""
