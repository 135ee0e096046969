"""DuckDB reference queries for the jobs that load, export and correct records."""

from rostrum.plans.shared_sql import corpus

_TEXT_COLUMNS = (
    "member_name",
    "sitting_date",
    "political_party",
    "speech",
    "clean_speech",
)
_RECORD_PATTERN = (
    "(?s)^" + ",".join([r'("(?:[^"\\]|\\.)*"|[^,"]*)'] * len(_TEXT_COLUMNS)) + "$"
)


def _parse_field_sql(name: str) -> str:
    unquoted = rf"""regexp_replace(fields.{name}[2:-2], '\\(["\\])', '\1', 'g')"""
    return f"""nullif(CASE WHEN fields.{name}[1] = '"' THEN {unquoted} ELSE fields.{name} END, '') AS {name}"""


LOAD_SPEECH_EXPORTS = rf"""
WITH lines AS (
    SELECT file_name, regexp_matches(raw_line, '{_RECORD_PATTERN}') AS is_whole,
           regexp_extract(raw_line, '{_RECORD_PATTERN}', {list(_TEXT_COLUMNS)}) AS fields
    FROM export_lines WHERE raw_line NOT IN ('', '{",".join(_TEXT_COLUMNS)}')),
parsed AS (SELECT file_name, is_whole, {", ".join(map(_parse_field_sql, _TEXT_COLUMNS))} FROM lines)
SELECT file_name,
       CASE WHEN NOT is_whole THEN 'malformed'
            WHEN member_name IS NULL OR clean_speech IS NULL THEN 'incomplete' ELSE 'accepted' END AS status,
       {", ".join(_TEXT_COLUMNS)}, TRY_CAST(regexp_extract(sitting_date, '[0-9]{{4}}\z') AS INTEGER) AS sitting_year
FROM parsed"""

CORPUS_CSV_ROUND_TRIP = f"""
SELECT speech_id, {", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)} FROM speeches"""

WINNING_CORRECTIONS = """
SELECT *, count(*) OVER (PARTITION BY speech_id) AS revisions
FROM (SELECT DISTINCT * FROM speech_corrections WHERE issued_at IS NOT NULL AND change_kind IN ('put', 'withdraw'))
QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY issued_at DESC, correction_id DESC) = 1"""

APPLY_CORRECTIONS = f"""
WITH winners AS ({WINNING_CORRECTIONS})
SELECT speech_id, {", ".join(_TEXT_COLUMNS)}, correction_id FROM winners WHERE change_kind = 'put'
UNION ALL
SELECT speech_id, {", ".join(_TEXT_COLUMNS)}, NULL FROM speeches ANTI JOIN winners USING (speech_id)"""

REFRESH_TERM_STATISTICS = f"""
WITH both_states AS (
    SELECT *, false AS is_after FROM speeches
    UNION ALL BY NAME SELECT *, true AS is_after FROM ({APPLY_CORRECTIONS})),
{corpus(table="both_states")}
SELECT term, count(DISTINCT speech_id) FILTER (NOT is_after) AS df_before,
       count(DISTINCT speech_id) FILTER (is_after) AS df_after,
       ln((SELECT count(*) + 1 FROM used WHERE is_after) / (df_after + 1)) AS idf_after
FROM occurrences GROUP BY term"""
