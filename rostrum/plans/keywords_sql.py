"""DuckDB reference queries for the keyword jobs."""

from rostrum.plans.shared_sql import (
    corpus,
    stop_rule_filter_sql,
    rank,
    rank_terms,
    weights,
)


def _entity_keywords_sql(entity: str) -> str:
    return f"""
    WITH {corpus()}, {weights(f"{entity}, speech_id", entity)},
    best AS (SELECT {entity}, term, max(weight) AS weight FROM weights GROUP BY ALL)
    SELECT {entity}, {rank_terms(entity)}, term, weight FROM best QUALIFY rank <= 40"""


def _yearly_keywords_ctes(entity: str) -> str:
    doc_keys = f"{entity}, sitting_year"
    return f"""{corpus(where="sitting_year IS NOT NULL")}, {weights(doc_keys, "sitting_year")},
    keywords AS (SELECT {doc_keys}, {rank_terms(doc_keys)}, term, weight FROM weights QUALIFY rank <= 50)"""


def _keyword_drift_sql(entity: str) -> str:
    return f"""
    WITH {_yearly_keywords_ctes(entity)},
    lists AS (
        SELECT d.{entity}, d.sitting_year, coalesce(list(term) FILTER (term IS NOT NULL), []) AS terms
        FROM docs d LEFT JOIN keywords k
          ON d.{entity} IS NOT DISTINCT FROM k.{entity} AND d.sitting_year = k.sitting_year
        GROUP BY ALL)
    SELECT a.{entity}, a.sitting_year AS year_a, b.sitting_year AS year_b,
           len(list_intersect(a.terms, b.terms))::INTEGER AS overlap,
           (255 * overlap // greatest(len(a.terms), 1))::INTEGER AS intensity
    FROM lists a JOIN lists b ON a.{entity} IS NOT DISTINCT FROM b.{entity}"""


def _keyword_votes_sql(scope: str, where: str) -> str:
    return f"""
    WITH {corpus(where=where)}, {weights(f"{scope}, speech_id", scope)},
    ballots AS (SELECT {scope}, term, {rank_terms("speech_id")} FROM weights QUALIFY rank <= 20),
    tally AS (SELECT {scope}, term, count(*) AS votes FROM ballots GROUP BY ALL)
    SELECT {scope}, {rank(scope, "votes", "term")}, term, votes
    FROM tally WHERE {stop_rule_filter_sql("keyword")} QUALIFY rank <= 40"""


def _keyword_shift_sql(entity: str, where: str) -> str:
    return f"""
    SELECT {entity}, term, min(rank) FILTER (period = 'before') AS rank_before,
           min(rank) FILTER (period = 'after') AS rank_after,
           CASE WHEN count(*) = 2 THEN 'kept' WHEN min(period) = 'after' THEN 'new' ELSE 'dropped' END AS status
    FROM ({_keyword_votes_sql(f"{entity}, period", f"period IS NOT NULL AND {where}")}) GROUP BY {entity}, term"""


MEMBER_KEYWORDS = _entity_keywords_sql("member_name")
PARTY_KEYWORDS = _entity_keywords_sql("political_party")

MEMBER_YEARLY_KEYWORDS = (
    f"WITH {_yearly_keywords_ctes('member_name')} SELECT * FROM keywords"
)
PARTY_YEARLY_KEYWORDS = (
    f"WITH {_yearly_keywords_ctes('political_party')} SELECT * FROM keywords"
)

KEYWORD_STREAKS = f"""
WITH {_yearly_keywords_ctes("member_name")},
years AS (SELECT member_name, term, list(sitting_year ORDER BY sitting_year) AS years FROM keywords GROUP BY ALL),
runs AS (
    SELECT member_name, term, unnest([y FOR y IN years IF y - 1 NOT IN years]) AS first_year,
           unnest([y FOR y IN years IF y + 1 NOT IN years]) AS last_year
    FROM years)
SELECT * FROM runs WHERE last_year > first_year"""

MEMBER_KEYWORD_DRIFT = _keyword_drift_sql("member_name")
PARTY_KEYWORD_DRIFT = _keyword_drift_sql("political_party")

SITTING_KEYWORDS = f"""
WITH {corpus(where="sitting_day IS NOT NULL")}, {weights("sitting_day")}
SELECT sitting_day, {rank_terms("sitting_day")}, term, weight
FROM weights WHERE {stop_rule_filter_sql("keyword")} QUALIFY rank <= 20"""

ERA_KEYWORD_VOTES = _keyword_votes_sql("year_from", "year_from IS NOT NULL")

PARTY_KEYWORD_SHIFT = _keyword_shift_sql(
    "political_party", "political_party IN (FROM tracked_parties)"
)

LEADER_KEYWORD_SHIFT = _keyword_shift_sql(
    "member_name",
    """member_name IN (FROM tracked_leaders)
    AND EXISTS (FROM tracked_parties t WHERE contains(dated.political_party, t.political_party))""",
)
