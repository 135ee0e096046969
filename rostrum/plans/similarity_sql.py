"""DuckDB reference queries for the exact similarity jobs, using brute-force all-pairs comparison."""

from rostrum.plans.shared_sql import corpus, rank, units, weights


def _pair_similarity_ctes(entity_col: str, scope_cols: str = "") -> str:
    """Build the CTEs for ``pairs``: the cosine similarity of distinct ``docs`` ``a`` and ``b`` within a scope."""
    scope_prefix = f"{scope_cols}, " if scope_cols else ""
    join_clause = f"JOIN docs y USING ({scope_cols})" if scope_cols else ", docs y"
    return f"""
    units AS MATERIALIZED ({units("weights", scope_prefix + entity_col)}),
    dots AS (
        SELECT {scope_prefix}x.{entity_col} AS a, y.{entity_col} AS b, sum(x.unit * y.unit) AS dot
        FROM units x JOIN units y USING ({scope_prefix}term) GROUP BY ALL),
    pairs AS MATERIALIZED (
        SELECT {scope_prefix}a, b, coalesce(dot, 0) AS similarity
        FROM (SELECT {scope_prefix}x.{entity_col} AS a, y.{entity_col} AS b FROM docs x {join_clause})
        LEFT JOIN dots USING ({scope_prefix}a, b) WHERE a <> b)"""


_MEMBER_PAIRS_CTES = (
    f"{corpus()}, {weights('member_name')}, {_pair_similarity_ctes('member_name')}"
)

_PEERS_CTES = f"""{_MEMBER_PAIRS_CTES},
peers AS MATERIALIZED (
    SELECT a, {rank("a", "round(similarity, 9)", "b")}, b, similarity
    FROM pairs WHERE similarity > 0 QUALIFY rank <= 5)"""

_PROFILES_CTES = f"""{corpus("speech")}, {weights("speech_id, member_name, political_party")},
peaks AS MATERIALIZED (SELECT member_name, political_party, term, max(weight) AS weight FROM weights GROUP BY ALL),
member_profiles AS (SELECT member_name, term, max(weight) AS weight FROM peaks GROUP BY ALL)"""

_HAS_PARTY_AND_YEAR = "political_party IS NOT NULL AND sitting_year IS NOT NULL"

MEMBER_SIMILARITY = f"""
WITH {_MEMBER_PAIRS_CTES}
SELECT {rank("", "round(similarity, 9)", "a", "b")}, a AS member_a, b AS member_b, similarity
FROM pairs WHERE a > b QUALIFY rank <= 100"""

MEMBER_NEAREST_PEERS = f"WITH {_PEERS_CTES} SELECT a AS member_name, rank, b AS peer_name, similarity FROM peers"

MEMBER_BLOCS = f"""
WITH RECURSIVE {_PEERS_CTES},
links AS MATERIALIZED (SELECT * FROM (SELECT a, b FROM peers INTERSECT SELECT b, a FROM peers)),
reach(member_name, other) AS (
    SELECT member_name, member_name FROM docs UNION SELECT member_name, b FROM reach JOIN links ON other = a)
SELECT member_name, min(other) AS bloc, count(*) AS bloc_size FROM reach GROUP BY member_name"""

MEMBER_CENTRALITY = f"""
WITH RECURSIVE {_PEERS_CTES},
follows AS (SELECT a, b, similarity / sum(similarity) OVER (PARTITION BY a) AS chance FROM peers),
moves AS MATERIALIZED (
    SELECT x.member_name AS a, y.member_name AS b,
           CASE WHEN x.member_name IN (SELECT a FROM peers) THEN 0.15 / x.n + 0.85 * coalesce(chance, 0)
                ELSE 1 / x.n END AS chance
    FROM docs x CROSS JOIN docs y LEFT JOIN follows f ON f.a = x.member_name AND f.b = y.member_name),
walk(step, member_name, centrality) AS (
    SELECT 0, member_name, 1 / n FROM docs
    UNION ALL
    SELECT step + 1, b, sum(centrality * chance) FROM walk JOIN moves ON member_name = a
    WHERE step < 200 GROUP BY step, b)
SELECT member_name, centrality FROM walk WHERE step = 200"""

MEMBER_PARTY_AFFINITY = f"""
WITH {_PROFILES_CTES},
party_profiles AS (SELECT political_party, term, max(weight) AS weight FROM peaks GROUP BY ALL),
chosen AS (
    SELECT DISTINCT member_name FROM used JOIN name_fragments
      ON contains(member_name, given_fragment) AND contains(member_name, surname_fragment)),
dots AS (
    SELECT member_name AS who, political_party AS party, sum(m.unit * p.unit) AS dot
    FROM ({units("member_profiles", "member_name")}) m JOIN chosen USING (member_name)
    JOIN ({units("party_profiles", "political_party")}) p USING (term) GROUP BY ALL)
SELECT member_name, political_party, coalesce(dot, 0) AS similarity
FROM chosen CROSS JOIN (SELECT DISTINCT political_party FROM used)
LEFT JOIN dots ON who = member_name AND party IS NOT DISTINCT FROM political_party"""

MEMBER_CLOSEST_PARTY = f"""
WITH {_PROFILES_CTES},
others AS (
    SELECT m.member_name, political_party, term, max(weight) AS weight
    FROM (SELECT DISTINCT member_name FROM used) m JOIN peaks p ON p.member_name <> m.member_name
    WHERE political_party IS NOT NULL GROUP BY ALL),
cosines AS (
    SELECT member_name, political_party, sum(m.unit * p.unit) AS similarity
    FROM ({units("member_profiles", "member_name")}) m
    JOIN ({units("others", "member_name, political_party")}) p USING (member_name, term) GROUP BY ALL),
best AS (
    SELECT *, {rank("member_name", "round(similarity, 9)", "political_party")} FROM cosines QUALIFY rank = 1)
SELECT member_name, political_party, similarity,
       EXISTS (FROM used u WHERE u.member_name = b.member_name
                             AND u.political_party = b.political_party) AS spoke_for
FROM best b"""

PARTY_SIMILARITY_BY_YEAR = f"""
WITH {corpus(where=_HAS_PARTY_AND_YEAR)}, {weights("sitting_year, political_party", "sitting_year")},
{_pair_similarity_ctes("political_party", "sitting_year")}
SELECT sitting_year, a AS party_a, b AS party_b, similarity FROM pairs WHERE a > b"""

PARTY_COHESION_BY_ERA = f"""
WITH {corpus(where=_HAS_PARTY_AND_YEAR)}, {weights("year_from, political_party, member_name", "year_from")},
{_pair_similarity_ctes("member_name", "year_from, political_party")}
SELECT year_from, political_party, count(DISTINCT a) AS members,
       CASE WHEN avg(similarity) < 1e-12 THEN 0 ELSE avg(similarity) END AS cohesion
FROM pairs GROUP BY year_from, political_party"""

MEMBER_VOCABULARY_DRIFT = f"""
WITH {corpus(where="sitting_year IS NOT NULL")}, {weights("member_name, sitting_year", "sitting_year")},
units AS MATERIALIZED ({units("weights", "member_name, sitting_year")}),
dots AS (
    SELECT member_name, x.sitting_year, y.sitting_year AS previous_year, sum(x.unit * y.unit) AS dot
    FROM units x JOIN units y USING (member_name, term) GROUP BY ALL),
years AS (
    SELECT member_name, sitting_year, list_sort(list_distinct(list(political_party))) AS parties
    FROM used GROUP BY ALL),
steps AS (
    SELECT member_name, sitting_year, lag(sitting_year) OVER career AS previous_year,
           parties <> lag(parties) OVER career AS party_changed
    FROM years WINDOW career AS (PARTITION BY member_name ORDER BY sitting_year))
SELECT member_name, sitting_year, previous_year, coalesce(dot, 0) AS similarity, party_changed
FROM steps LEFT JOIN dots USING (member_name, sitting_year, previous_year) WHERE previous_year IS NOT NULL"""
