"""Table schemas shared across modules."""

from pyspark.sql.types import LongType, StringType, StructField, StructType

# Record fields, in export header order.
TEXT_COLUMNS = (
    "member_name",
    "sitting_date",
    "political_party",
    "speech",
    "clean_speech",
)

# A speech is usable if none of these is null.
REQUIRED_COLUMNS = ("member_name", "clean_speech")

RECORD_SCHEMA = StructType([StructField(name, StringType()) for name in TEXT_COLUMNS])
SPEECH_SCHEMA = StructType([StructField("speech_id", LongType()), *RECORD_SCHEMA])

_TEXT_COLUMNS_DDL = ", ".join(f"{name} string" for name in TEXT_COLUMNS)

# Per-speech state. A withdrawn speech is kept as a tombstone so that an older put cannot restore it.
STATE_SCHEMA = f"speech_id bigint, {_TEXT_COLUMNS_DDL}, correction_id bigint, issued_at timestamp, withdrawn boolean"

# An invalid correction and its rejection reason.
QUARANTINE_SCHEMA = f"correction_id bigint, speech_id bigint, issued_at timestamp, change_kind string, {_TEXT_COLUMNS_DDL}, reason string"

# Reference lists maintained manually by analysts. All columns are strings.
LIST_COLUMNS = {
    "stop_rules": ("rule_set", "match_kind", "fragment"),
    "theme_lexicon": ("theme", "entry"),
    "tracked_parties": ("political_party",),
    "tracked_leaders": ("member_name",),
    "name_fragments": ("given_fragment", "surname_fragment"),
}
