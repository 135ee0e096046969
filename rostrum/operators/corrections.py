"""Validate the record office's corrections, resolve conflicts and compute the resulting changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from rostrum.operators.corpus import drop_incomplete, union_segments
from rostrum.operators.ranking import top_n
from rostrum.operators.weights import append_marker
from rostrum.schemas import TEXT_COLUMNS

# Sort key for corrections to the same speech. The greatest value takes precedence.
PRECEDENCE = ("issued_at", "correction_id")


def filter_valid_corrections(corrections: DataFrame) -> DataFrame:
    """Return the corrections that pass validation."""
    return corrections.filter(_rejection_reason().isNull())


def filter_invalid_corrections(corrections: DataFrame) -> DataFrame:
    """Return invalid corrections with their rejection ``reason``, deduplicated by ``correction_id``."""
    invalid = corrections.withColumn("reason", _rejection_reason()).filter(
        isnotnull("reason")
    )
    return invalid.dropDuplicates(["correction_id"])


def corrected_states(corrections: DataFrame) -> DataFrame:
    """Map each valid correction to the speech state that applying it would produce."""
    is_withdrawn = col("change_kind") == "withdraw"
    text_cols = (when(~is_withdrawn, col(name)).alias(name) for name in TEXT_COLUMNS)
    return corrections.select(
        "speech_id",
        *text_cols,
        "correction_id",
        "issued_at",
        is_withdrawn.alias("withdrawn")
    )


def get_latest_states(corrections: DataFrame) -> DataFrame:
    """Return each speech's state after the latest of its valid corrections."""
    return corrected_states(top_n(corrections, PRECEDENCE, 1, ["speech_id"]))


def filter_newer_states(states: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the states that supersede any stored version of their speech."""
    corrected = stored.filter(isnotnull("correction_id"))
    stored_versions = corrected.select(
        col("speech_id").alias("held_id"), struct(*PRECEDENCE).alias("held")
    )
    is_stale = (col("speech_id") == col("held_id")) & (
        struct(*PRECEDENCE) <= col("held")
    )
    return states.join(stored_versions, is_stale, "left_anti")


def compute_doc_freq_delta(
    old_speeches: DataFrame, new_speeches: DataFrame, tokens: Column
) -> DataFrame:
    """Compute the change in each term's ``doc_freq`` when ``new_speeches`` replace ``old_speeches``."""
    signed = drop_incomplete(
        union_segments({-1: old_speeches, 1: new_speeches}, "sign")
    )
    terms = signed.select(
        "sign", explode(append_marker(array_distinct(tokens))).alias("term")
    )
    return (
        terms.groupBy("term")
        .agg(F.sum("sign").alias("doc_freq"))
        .filter(col("doc_freq") != 0)
    )


def _rejection_reason() -> Column:
    return (
        when(isnull("issued_at"), "missing issued_at")
        .when(isnull("change_kind"), "missing change_kind")
        .when(~col("change_kind").isin("put", "withdraw"), "unknown change_kind")
    )
