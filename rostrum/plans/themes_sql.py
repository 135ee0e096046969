"""DuckDB reference queries for the theme jobs."""

from rostrum.plans.records_sql import LOAD_SPEECH_EXPORTS
from rostrum.plans.shared_sql import (
    IN_HALF_SAMPLE,
    corpus,
    stop_rule_filter_sql,
    rank,
    units,
    weights,
)


def _tagged_speeches_ctes(
    where: str = "true", hits_col: str = "exact_hits", table: str = "speeches"
) -> str:
    """Build the CTEs for ``hits`` (match counts) and ``tagged`` (speeches), one row per speech and matched theme."""
    return f"""{corpus("speech", where, table)},
    markers AS (
        SELECT term, theme, bool_or(term = entry) AS is_exact
        FROM (SELECT DISTINCT term FROM occurrences) JOIN theme_lexicon ON starts_with(term, entry) GROUP BY ALL),
    hits AS (
        SELECT speech_id, theme, count(*) FILTER (is_exact) AS exact_hits, count(*) AS stem_hits
        FROM occurrences JOIN markers USING (term) GROUP BY ALL),
    tagged AS (SELECT * FROM used JOIN hits USING (speech_id) WHERE {hits_col} > 0)"""


def _theme_shares_sql(count_alias: str, where: str = "true") -> str:
    return f"""
    WITH {_tagged_speeches_ctes(where)}
    SELECT theme, political_party, count(*) AS {count_alias},
           count(*) / sum(count(*)) OVER (PARTITION BY theme) AS participation
    FROM tagged GROUP BY theme, political_party"""


def _theme_reports_sql(table: str) -> str:
    return f"""
    WITH {_tagged_speeches_ctes(table=table)},
    shares AS (
        SELECT theme, political_party, count(*) AS speeches,
               count(*) / sum(count(*)) OVER (PARTITION BY theme) AS participation
        FROM (SELECT theme, political_party FROM tagged UNION ALL SELECT NULL, political_party FROM used)
        GROUP BY theme, political_party)
    SELECT own.*, own.participation / whole.participation AS scaled_participation
    FROM shares own JOIN shares whole ON own.political_party IS NOT DISTINCT FROM whole.political_party
    WHERE whole.theme IS NULL"""


def _lift_ctes(group_col: str, scope_expr: str = "0") -> str:
    """Build the CTEs for ``lifts``, partitioned by ``scope_expr``, which is aliased as ``scope``."""
    return f"""
    overall AS (
        SELECT scope, {group_col} AS who, count(*) / sum(count(*)) OVER (PARTITION BY scope) AS baseline
        FROM (SELECT *, {scope_expr} AS scope FROM used) GROUP BY scope, {group_col}),
    themed AS (
        SELECT scope, theme, {group_col}, count(*) AS speeches,
               count(*) / sum(count(*)) OVER (PARTITION BY scope, theme) AS participation
        FROM (SELECT *, {scope_expr} AS scope FROM tagged) GROUP BY scope, theme, {group_col}),
    lifts AS (
        SELECT t.*, baseline, participation / baseline AS lift
        FROM themed t JOIN overall o ON t.scope = o.scope AND {group_col} IS NOT DISTINCT FROM who)"""


def _expansion_step_ctes(step: int) -> str:
    return f"""
    marked_{step} AS (
        SELECT DISTINCT theme, speech_id FROM held JOIN lexicon_{step - 1} USING (term)),
    candidates_{step} AS (
        SELECT theme, term, {step} AS round_no, count(*) AS marked_speeches, min(doc_freq) AS doc_freq
        FROM marked_{step} JOIN held USING (speech_id) GROUP BY theme, term),
    added_{step} AS MATERIALIZED (
        SELECT * FROM candidates_{step} ANTI JOIN lexicon_{step - 1} USING (theme, term)
        WHERE marked_speeches >= 3 AND 3 * marked_speeches >= 2 * doc_freq AND {stop_rule_filter_sql("keyword")}
        QUALIFY row_number() OVER (PARTITION BY theme ORDER BY marked_speeches DESC, term DESC) <= 5),
    lexicon_{step} AS MATERIALIZED (FROM lexicon_{step - 1} UNION SELECT theme, term FROM added_{step})"""


SPEECH_THEMES = f"WITH {_tagged_speeches_ctes()} SELECT * FROM hits"

THEME_PARTICIPATION = _theme_shares_sql("speeches")

SAMPLED_THEME_PARTICIPATION = _theme_shares_sql("sampled", IN_HALF_SAMPLE)

THEME_LIFT = f"""
WITH {_tagged_speeches_ctes()}, {_lift_ctes("political_party")}
SELECT theme, political_party, participation, baseline, lift AS scaled_participation FROM lifts"""

YEARLY_THEME_LIFT_BY_STEM = f"""
WITH {_tagged_speeches_ctes("sitting_year IS NOT NULL", "stem_hits")}, {_lift_ctes("political_party", "sitting_year")}
SELECT scope AS sitting_year, theme, political_party, speeches, participation, lift AS scaled_participation
FROM lifts"""

THEME_LEADING_MEMBERS = f"""
WITH {_tagged_speeches_ctes()}, {_lift_ctes("member_name")}
SELECT theme, {rank("theme", "round(lift, 9)", "member_name")}, member_name, speeches, lift
FROM lifts WHERE speeches >= 3 QUALIFY rank <= 20"""

THEME_COOCCURRENCE = f"""
WITH {_tagged_speeches_ctes("year_from IS NOT NULL")},
eras AS (SELECT year_from, count(*) AS n FROM used GROUP BY ALL),
themes AS (SELECT year_from, theme, list(speech_id) AS ids FROM tagged GROUP BY ALL)
SELECT year_from, a.theme AS theme_a, b.theme AS theme_b, len(list_intersect(a.ids, b.ids)) AS together,
       together * n / (len(a.ids) * len(b.ids)) AS lift
FROM themes a JOIN themes b USING (year_from) JOIN eras USING (year_from) WHERE a.theme > b.theme"""

THEME_ROLLING_SHARE = f"""
WITH {_tagged_speeches_ctes("sitting_day IS NOT NULL")},
grid AS (SELECT DISTINCT sitting_day AS last_day, theme AS subject FROM used, theme_lexicon),
counts AS (
    SELECT last_day AS sitting_day, subject AS theme,
        (SELECT count(*) FROM tagged WHERE theme = subject AND last_day - sitting_day BETWEEN 0 AND 364) AS themed,
        (SELECT count(*) FROM used WHERE last_day - sitting_day BETWEEN 0 AND 364) AS speeches
    FROM grid)
SELECT *, themed / speeches AS share FROM counts"""

THEME_TOP_SPEECHES = f"""
WITH {corpus("speech")}, {weights("speech_id")},
entries AS (SELECT DISTINCT theme, entry AS term, 1.0::DOUBLE AS weight FROM theme_lexicon),
cosines AS (
    SELECT theme, speech_id, sum(s.unit * t.unit) AS similarity
    FROM ({units("weights", "speech_id")}) s JOIN ({units("entries", "theme")}) t USING (term) GROUP BY ALL)
SELECT theme, {rank("theme", "round(similarity, 9)", "speech_id")}, speech_id, similarity
FROM cosines QUALIFY rank <= 100"""

DOMINANT_THEME_TRENDS = f"""
WITH {_tagged_speeches_ctes("sitting_day IS NOT NULL")},
dominant AS (
    SELECT speech_id, first(theme ORDER BY exact_hits DESC, theme) AS theme FROM tagged
    WHERE theme IN ('defence', 'economy', 'environment', 'health') GROUP BY speech_id)
SELECT sitting_day, (row_number() OVER (ORDER BY sitting_day))::INTEGER AS day_no,
       count(*) FILTER (theme = 'defence') AS defence, count(*) FILTER (theme = 'economy') AS economy,
       count(*) FILTER (theme = 'environment') AS environment, count(*) FILTER (theme = 'health') AS health,
       count(*) FILTER (theme IS NULL) AS unthemed
FROM used LEFT JOIN dominant USING (speech_id) GROUP BY sitting_day"""

LEXICON_EXPANSION = f"""
WITH {corpus()},
held AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY term) AS doc_freq
    FROM (SELECT DISTINCT speech_id, term FROM occurrences)),
lexicon_0 AS (SELECT DISTINCT theme, entry AS term FROM theme_lexicon),
{",".join(map(_expansion_step_ctes, range(1, 6)))}
{" UNION ALL ".join(f"SELECT * FROM added_{step}" for step in range(1, 6))}"""

THEME_REPORTS = _theme_reports_sql("speeches")

FULL_RUN_THEME_REPORTS = _theme_reports_sql(f"""(
    SELECT row_number() OVER () AS speech_id, * EXCLUDE (sitting_year) FROM ({LOAD_SPEECH_EXPORTS})
    WHERE status = 'accepted')""")
