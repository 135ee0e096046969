"""Jobs that run one operator over the ``documents`` or ``embeddings`` table and report per-row results.

Large outputs, such as texts and token ids, are reported as SHA-256 digests, so that runs are cheap to compare.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from rostrum.llm import piece_table
from rostrum.llm.bpe import Tokenizer, round_trip
from rostrum.llm.centroids import cluster_embeddings
from rostrum.llm.decontamination import find_contamination
from rostrum.llm.documents import text_or_empty, with_struct_fields, split_words
from rostrum.llm.infilling import (
    InfillingConfig,
    fill_in_middle,
    build_restore_piece_table,
)
from rostrum.llm.jaccard import group_near_duplicates
from rostrum.llm.language import LanguageModel, identify_languages
from rostrum.llm.license_scan import find_licenses
from rostrum.llm.line_templates import cut_template_lines
from rostrum.llm.repetition import measure_repetition
from rostrum.llm.secret_scan import find_secrets
from rostrum.llm.sharding import assign_shards
from rostrum.llm.substrings import cut_repeated_passages
from rostrum.llm.token_counts import TokenCounter, count_tokens
from rostrum.sources.inputs import Inputs, Location

BASIC_SECRET_KINDS = ("assign", "access", "hex")


def line_dedup(spark: SparkSession, source: Location) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return cut_template_lines(_load_texts(spark, source))


def quality_rules(spark: SparkSession, source: Location) -> DataFrame:
    """Report each document's repetition metrics and whether it passes the quality rules."""
    return measure_repetition(_load_texts(spark, source)).drop("text", "repeats")


def decontamination(spark: SparkSession, source: Location) -> DataFrame:
    """Report each document's overlap with the ``benchmark`` table, and which items it matches."""
    return find_contamination(
        _load_texts(spark, source), Inputs(spark, source).table("benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def jaccard_join(spark: SparkSession, source: Location) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return group_near_duplicates(_load_texts(spark, source)).drop("text")


def substring_dedup(spark: SparkSession, source: Location) -> DataFrame:
    """Report what remains of each document after removing passages of 50 or more words found in an earlier one."""
    kept_sha256 = sha2(array_join(split_words(text_or_empty()), " "), 256).alias(
        "kept_sha256"
    )
    return cut_repeated_passages(_load_texts(spark, source)).select(
        "doc_id", "n_words", "n_removed", kept_sha256
    )


def language_id(spark: SparkSession, source: Location) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = (
        Inputs(spark, source)
        .table("documents")
        .select("doc_id", "text", "lang", held_out.alias("held_out"))
    )
    model = LanguageModel.fit(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def bpe_round_trip(
    spark: SparkSession, source: Location, *, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""

    @arrow_udf("n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        field_names = ["n_tokens", "ids_sha256", "decoded_sha256"]
        for batch in batches:
            id_hashes = (
                hashlib.sha256(ids.values.to_numpy().astype("<u4"))
                for ids in batch.field("token_ids")
            )
            decoded_hashes = (
                hashlib.sha256(text.as_buffer()) for text in batch.field("decoded")
            )
            columns = [
                pa.array([digest.hexdigest() for digest in hashes], pa.string())
                for hashes in (id_hashes, decoded_hashes)
            ]
            yield pa.StructArray.from_arrays(
                [batch.field("n_tokens"), *columns], field_names
            )

    return with_struct_fields(
        _load_texts(spark, source),
        compute_digests(round_trip(Tokenizer.load(rank_file))),
    ).drop("text")


def sharding(spark: SparkSession, source: Location, *, shards: int = 24) -> DataFrame:
    """Build a manifest of shards balanced by byte size. These shards cannot grow, so ``grown_shard`` is null."""
    docs = _load_texts(spark, source).withColumn("text_crc32", crc32(text_or_empty()))
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    manifest = assign_shards(docs, shards, keep_text=False)
    return manifest.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def secret_scan(spark: SparkSession, source: Location) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of those matched by the basic patterns."""

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(_load_texts(spark, source)).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASIC_SECRET_KINDS
        ),
        sha2(_format_spans(filter_secrets(*BASIC_SECRET_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def license_scan(spark: SparkSession, source: Location) -> DataFrame:
    """Report the license that each document names or quotes, if any, and the spans of its notices."""
    return find_licenses(_load_texts(spark, source)).select(
        "doc_id",
        "license",
        "dice",
        size("notices").cast("bigint").alias("n_notices"),
        _format_spans(col("notices"), "license").alias("spans"),
    )


def infilling(
    spark: SparkSession,
    source: Location,
    *,
    settings: InfillingConfig = InfillingConfig(),
) -> DataFrame:
    """Report each document's fill-in-the-middle transformation, with digests of the output and the restored text."""
    return fill_in_middle(_load_texts(spark, source), settings).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        piece_table.sha256(col("pieces"), text_or_empty(), settings.buffer).alias(
            "output_sha256"
        ),
        piece_table.sha256(build_restore_piece_table(settings), col("output")).alias(
            "restored_sha256"
        ),
    )


def token_counts(
    spark: SparkSession, source: Location, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each document's size in bytes and tokens, and whether it exceeds a 512-token context window."""
    return count_tokens(
        _load_texts(spark, source), TokenCounter.load(tokenizer_file)
    ).drop("text")


def centroid_clusters(spark: SparkSession, source: Location) -> DataFrame:
    """Assign each valid embedding to one of 16 clusters, and report its distance to the centroid and the inertia."""
    clustered = cluster_embeddings(
        Inputs(spark, source).table("embeddings").select("vec_id", "embedding")
    )
    centroid_sha256 = sha2(
        array_join(col("centroid").cast("array<string>"), ","), 256
    ).alias("centroid_sha256")
    return clustered.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid_sha256
    )


def _load_texts(spark: SparkSession, source: Location) -> DataFrame:
    return Inputs(spark, source).table("documents").select("doc_id", "text")


def _format_spans(spans: Column, label_field: str) -> Column:
    return array_join(
        transform(
            spans,
            lambda span: concat_ws(":", span[label_field], span["start"], span["end"]),
        ),
        ",",
    )
