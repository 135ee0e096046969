"""Shared SQL fragments for the DuckDB reference queries that define the jobs' exact expected results.

The queries expect every input table as a view of the same name. They favour readability over performance and
share no code with the Spark jobs, so the two implementations validate each other independently.
"""

_SPACE = r"[ \t\n\x0B\f\r]"
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}\x27.:\x{B7}\x{387}\x{2018}\x{2019}"

YEAR = r"TRY_CAST(regexp_extract(sitting_date, '[0-9]{4}\z') AS INTEGER)"

DAY = """CASE WHEN regexp_full_match(sitting_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND NOT ends_with(sitting_date, '0000') THEN try_strptime(sitting_date, '%d/%m/%Y')::DATE END"""

RULE_MATCHES = """CASE match_kind
    WHEN 'exact' THEN term = fragment WHEN 'prefix' THEN starts_with(term, fragment)
    WHEN 'suffix' THEN ends_with(term, fragment) WHEN 'substring' THEN contains(term, fragment)
    ELSE false END"""


def cleaned(text: str) -> str:
    """Return SQL that strips punctuation and short words. DuckDB lacks regex lookaround, so the text is split first."""
    segments = rf"regexp_extract_all({text}, '(?s)(?:[\p{{L}}\p{{Nd}}_]+|.){_SPACE}*')"
    is_noise = (
        rf"regexp_full_match(piece, '(?:[!-\-/:-@\[-`{{-~]|\p{{L}}{{1,2}}){_SPACE}*')"
    )
    cleaned_segment = f"regexp_replace(piece, '_{_SPACE}*', '', 'g')"
    return f"array_to_string([{cleaned_segment} FOR piece IN {segments} IF NOT {is_noise}], '')"


def lowercase_sql(text: str) -> str:
    """Return SQL for full Unicode lowercasing, treating null as an empty string.

    DuckDB's ``lower`` lacks the special casing rules for final sigma and dotted I.
    """
    before = f"[{_CASED}][{_CASE_IGNORABLE}]*"
    after = f"[{_CASE_IGNORABLE}]*(?:[^{_CASED}{_CASE_IGNORABLE}]|$)"
    final_sigmas = (
        rf"regexp_replace(coalesce({text}, ''), '({before})Σ({after})', '\1ς\2', 'g')"
    )
    return f"lower(replace({final_sigmas}, 'İ', 'i' || chr(775)))"


def corpus(
    text: str = "clean_speech", where: str = "true", table: str = "speeches"
) -> str:
    """Return CTEs defining ``used`` (usable speeches with their dates and ``tokens``) and ``occurrences``."""
    return f"""
    dated AS (
        SELECT *, {YEAR} AS sitting_year, {DAY} AS sitting_day,
               (1989 + 5 * floor((sitting_year - 1989) / 5))::INTEGER AS year_from,
               CASE WHEN sitting_year BETWEEN 2000 AND 2008 THEN 'before'
                    WHEN sitting_year BETWEEN 2009 AND 2017 THEN 'after' END AS period
        FROM {table} WHERE member_name IS NOT NULL AND clean_speech IS NOT NULL),
    used AS MATERIALIZED (
        SELECT * EXCLUDE (speech, clean_speech), {tokens(text)} AS tokens FROM dated WHERE {where}),
    occurrences AS (SELECT * EXCLUDE (tokens), unnest(tokens) AS term FROM used)"""


def tokens(text: str) -> str:
    """Return SQL that tokenises ``text`` into a list."""
    return rf"regexp_extract_all({lowercase_sql(cleaned(text))}, '[^ \t\n\x0B\f\r]+')"


def stop_rule_filter_sql(rule_set: str) -> str:
    """Return a predicate checking that ``term`` meets the minimum length and matches no stop rule in ``rule_set``."""
    matching_rules = (
        f"SELECT 1 FROM stop_rules WHERE rule_set = '{rule_set}' AND {RULE_MATCHES}"
    )
    return f"length(term) >= 4 AND NOT EXISTS ({matching_rules})"


TOPIC_OCCURRENCES = f"""{corpus("speech")},
    undotted AS (
        SELECT speech_id, political_party, generate_subscripts(tokens, 1) AS place,
               replace(unnest(tokens), '.', '') AS term
        FROM used),
    topic_occurrences AS (SELECT * FROM undotted WHERE {stop_rule_filter_sql("topic")})"""


def weights(doc_keys: str, scope: str = "") -> str:
    """Return CTEs defining ``docs`` and their TF-IDF ``weights``. ``doc_keys`` must include the scope keys."""
    partition_clause = f"PARTITION BY {scope}" if scope else ""
    return f"""
    docs AS (
        SELECT {doc_keys}, flatten(list(tokens)) AS tokens, count(*) OVER ({partition_clause}) AS n FROM used GROUP BY {doc_keys}),
    counts AS (
        SELECT {doc_keys}, n, term, count(*) AS tf FROM (SELECT {doc_keys}, n, unnest(tokens) AS term FROM docs)
        GROUP BY ALL),
    weights AS MATERIALIZED (
        SELECT {doc_keys}, term, tf, count(*) OVER (PARTITION BY term{scope and ", " + scope}) AS doc_freq,
               tf * ln((n + 1) / (doc_freq + 1)) AS weight
        FROM counts)"""


def units(table: str, doc_keys: str) -> str:
    """Return a query that L2-normalises a table's positive weights per document, as ``unit``."""
    l2_norm = f"sqrt(sum(weight * weight) OVER (PARTITION BY {doc_keys}))"
    return f"SELECT {doc_keys}, term, weight / {l2_norm} AS unit FROM {table} WHERE weight > 0"


def rank(scope: str, *sort_keys: str) -> str:
    """Return SQL for a ``rank`` column that numbers each scope's rows by ``sort_keys`` in descending order."""
    partition_clause = f"PARTITION BY {scope}" if scope else ""
    order_by = ", ".join(f"{key} DESC" for key in sort_keys)
    return (
        f"(row_number() OVER ({partition_clause} ORDER BY {order_by}))::INTEGER AS rank"
    )


def rank_terms(scope: str, score_col: str = "weight") -> str:
    """Return a :func:`rank` column ordered by score rounded to nine decimals, breaking ties by term."""
    return rank(scope, f"round({score_col}, 9)", "term")


IN_HALF_SAMPLE = "substr(md5('1234:' || speech_id), 1, 8) < '80000000'"
