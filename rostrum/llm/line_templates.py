"""Line deduplication with a log-template tree, using only DataFrame operations.

The tree has a fixed depth, as in Drain (He et al., 2017): a line is routed to a leaf by its token count and
then by its leading tokens. Within a leaf, each line votes for its token at each position, and tokens with
few votes become wildcards. So "Last edited by Ann on 3 May" and "Last edited by Bob on 21 May" both have
the template "Last edited by <*> on <*> May". Voting makes the result independent of line order.
When a leaf yields a template, voting is repeated on its unmatched lines, so common templates do not mask rare ones.

In a large corpus, unrelated lines also share a few common words. A template therefore has to be far more
frequent than its constant tokens would co-occur by chance, and that threshold grows with the size of its leaf.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rostrum.functions.columns import bind_once
from rostrum.llm.documents import (
    WORD_PATTERN,
    digest,
    row_key,
    text_key,
    join_results,
    split_words,
)
from rostrum.operators.lookup import LookupTable
from rostrum.operators.ranking import top_n
from rostrum.sources.scratch import (
    IterationCheckpoint,
    scratch_block,
    stage,
    stage_with_metrics,
    stage_result,
)

WILDCARD = "<*>"

# Smoothing term added to the total token count, so that a few lines are not enough to make a word look common.
PRIOR_TOKENS = 1000

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"

# Output columns for a pattern matched to a template. A pattern groups lines that are equal after digit masking.
_RESULT_COLUMNS = ("pattern_key", "lines", "first_doc_id", "template")

LabelFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class TemplateTree:
    """Configuration for parsing lines and detecting recurring templates.

    Tokens containing a digit are masked up front, and the first ``depth`` tokens select the leaf. Within a leaf,
    a token is constant if at least ``min_documents`` lines, and ``min_share`` of the leaf's lines, have it at that
    position. At least a ``similarity`` fraction of a line's non-leading tokens must be constant. If too few
    are, the share threshold is lowered for that line until enough qualify, so a template may cover an arbitrarily
    small part of its leaf. A template is recurring if it appears in at least ``min_documents`` distinct texts.
    Duplicate texts count once throughout.

    These criteria suffice for lines that differ only in digits. A template that merges other lines must also pass a
    significance test based on the background frequency of its constants. They must carry ``bits_per_wildcard`` bits
    of information per wildcard. Also, even if they co-occurred ``lift`` times as often as independent words, the
    probability of an unrelated line matching a template this large must not exceed ``false_rate``.
    """

    depth: int = 2
    min_documents: int = 5
    min_share: float = 0.1
    similarity: float = 0.5
    bits_per_wildcard: float = 8
    lift: float = 10
    false_rate: float = 1e-5


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Return each recurring ``template`` with its ``texts`` and ``lines`` counts and lowest id, ``first_doc_id``."""
    by_template = _find_recurring_lines(docs, tree, lambda template: template).groupBy(
        "template"
    )
    return by_template.agg(
        count_distinct("text_key").alias("texts"),
        count("*").alias("lines"),
        F.min("doc_id").alias("first_doc_id"),
    )


def cut_template_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = True
) -> DataFrame:
    """Remove lines that match a recurring template from ``text``, and add their count as ``n_removed_lines``.

    With ``keep_first``, the document with the lowest id keeps a template's lines, so that no template is
    lost from the corpus. All rows tied for that id keep them; rows with a null id never do.

    Null texts, empty texts and blank lines are unchanged, and very long lines are not truncated. Duplicate
    rows get the same result. Other columns pass through unless an output column has the same name, and empty
    input gives empty output. Every count is pre-aggregated, and every join has one staged row per key.
    """

    def build_columns(removal: Column) -> dict[str, Column]:
        return {
            "text": _remove_lines(removal),
            "n_removed_lines": coalesce(array_size(removal["line_nos"]), lit(0)),
        }

    return join_results(docs, row_key(), _cuts(docs, tree, keep_first), build_columns)


def drop_template_lines(
    docs: DataFrame,
    tree: TemplateTree = TemplateTree(),
    keep_first: bool = True,
    min_words: int = 1,
) -> DataFrame:
    """Like :func:`cut_template_lines`, but omit the count column and drop documents reduced below ``min_words``."""
    return join_results(
        docs,
        row_key(),
        _cuts(docs, tree, keep_first),
        columns=lambda removal: {"text": _remove_lines(removal)},
        keep=lambda removal: removal.isNull()
        | (size(split_words(col("text"))) >= min_words),
    )


def _cuts(docs: DataFrame, tree: TemplateTree, keep_first: bool) -> DataFrame:
    """Stage the ``line_nos`` to remove for each affected row ``key``. All intermediate tables are released."""

    def find_removals() -> DataFrame:
        lines_to_remove = _find_recurring_lines(docs, tree, digest)
        if keep_first:
            lines_to_remove = lines_to_remove.filter(
                col("doc_id").isNull() | (col("doc_id") != col("first_doc_id"))
            )
        return lines_to_remove.groupBy(row_key(col("text_key")).alias("key")).agg(
            collect_set("line_no").alias("line_nos")
        )

    return stage_result(docs.sparkSession, find_removals, "line-cuts")


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTree, label: LabelFunction
) -> DataFrame:
    """Return the lines that match a recurring template, with the labeled ``template`` and its ``first_doc_id``."""
    lines = stage_result(
        docs.sparkSession, partial(_find_candidate_lines, docs, tree), "crowded-lines"
    )
    matches = _find_recurring_patterns(_aggregate_patterns(lines, tree), tree, label)
    first_docs = matches.groupBy("template").agg(
        F.min("first_doc_id").alias("first_doc_id"), count("*").alias("patterns")
    )
    matches = (
        LookupTable.of(first_docs, ["template"], "patterns")
        .attach(matches.drop("first_doc_id"))
        .drop("patterns")
    )
    return LookupTable.of(matches, ["pattern_key"], "lines").attach(
        lines.drop("pattern")
    )


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``pattern`` and ``leaf_size`` of each line whose leaf has enough lines to form a template."""
    lines = stage(_assign_leaves(docs, tree), "lines")
    leaf_counts = lines.groupBy("leaf").agg(
        _count_distinct_lines().alias("leaf_size"), count("*").alias("lines")
    )
    candidates = LookupTable.of(
        leaf_counts.filter(col("leaf_size") >= tree.min_documents), ["leaf"], "lines"
    ).attach(lines)
    with_patterns = candidates.withColumn("pattern", _line_pattern()).drop(
        "line", "lines"
    )
    return with_patterns.withColumn("pattern_key", digest(col("pattern")))


def _assign_leaves(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Explode documents into non-blank lines, and assign each a ``leaf`` by its token count and leading tokens."""
    keyed_docs = docs.select("doc_id", "text", text_key().alias("text_key"))
    lines = keyed_docs.select(
        "doc_id", "text_key", posexplode(split("text", "\n")).alias("line_no", "line")
    )

    def compute_leaf_key(tokens: Column) -> Column:
        return xxhash64(
            size(tokens),
            _mask_digit_tokens(array_join(F.slice(tokens, 1, tree.depth), " ")),
        )

    return lines.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "leaf", bind_once(split_words(col("line")), compute_leaf_key)
    )


def _mask_digit_tokens(text: Column) -> Column:
    return regexp_replace(text, _TOKEN_WITH_DIGIT, WILDCARD)


def _line_pattern() -> Column:
    """Normalize whitespace and mask digits. If no letter would remain, treat the line as data and leave it unmasked."""

    def mask_line(normalized: Column) -> Column:
        return bind_once(
            _mask_digit_tokens(normalized),
            lambda pattern: when(pattern.rlike(r"\p{L}"), pattern).otherwise(
                normalized
            ),
        )

    return bind_once(array_join(split_words(col("line")), " "), mask_line)


def _count_distinct_lines() -> Column:
    return count_distinct(xxhash64("text_key", "line_no"))


def _aggregate_patterns(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Aggregate by pattern. ``witnesses`` holds up to ``min_documents`` text hashes, enough to test for recurrence."""
    pattern_texts = lines.select(
        "pattern_key", xxhash64("text_key").alias("holder")
    ).distinct()
    sample_texts = top_n(
        pattern_texts, ["holder"], tree.min_documents, ["pattern_key"]
    ).groupBy("pattern_key")
    counts = lines.groupBy("pattern_key").agg(
        _count_distinct_lines().alias("voters"),
        count("*").alias("lines"),
        F.min("doc_id").alias("first_doc_id"),
    )
    patterns = lines.select(
        "pattern_key", "pattern", "leaf", "leaf_size"
    ).dropDuplicates(["pattern_key"])
    pattern_stats = patterns.join(counts, "pattern_key").withColumn(
        "leaf_voters", col("leaf_size")
    )
    return pattern_stats.join(
        sample_texts.agg(collect_list("holder").alias("witnesses")), "pattern_key"
    )


def _find_recurring_patterns(
    patterns: DataFrame, tree: TemplateTree, label: LabelFunction
) -> DataFrame:
    """Return ``_RESULT_COLUMNS`` for each pattern with a recurring template. Each pass retains only its results."""
    spark = patterns.sparkSession
    checkpoint = IterationCheckpoint(patterns.sparkSession, "line-patterns")
    patterns, _ = checkpoint.advance(patterns)
    background_counts = _background_token_counts(patterns)
    results = []
    while True:
        results.append(
            stage_result(
                spark,
                partial(_run_voting_pass, patterns, background_counts, tree, label),
                "template-findings",
            )
        )
        with scratch_block(spark):
            patterns, metrics = checkpoint.advance(
                _filter_remaining_patterns(patterns, results[-1], tree)
            )
        if not metrics["rows"]:
            return reduce(DataFrame.union, results)


def _tokens(patterns: DataFrame) -> DataFrame:
    tokens = posexplode_outer(split("pattern", " ")).alias("at", "token")
    return patterns.select("pattern_key", "leaf", "leaf_voters", "voters", tokens)


def _count_token_votes(patterns: DataFrame) -> DataFrame:
    """Count the ``votes`` and ``patterns`` per leaf, position and token."""
    grouped_tokens = _tokens(patterns).groupBy("leaf", "leaf_voters", "at", "token")
    return grouped_tokens.agg(
        F.sum("voters").alias("votes"), count("*").alias("patterns")
    )


def _background_token_counts(patterns: DataFrame) -> DataFrame:
    """Count ``uses`` per ``token`` and overall (``all_tokens``), except where a token has a majority in its leaf."""
    background_uses = when(
        2 * col("votes") <= col("leaf_voters"), col("patterns")
    ).otherwise(0)
    token_counts = (
        _count_token_votes(patterns)
        .groupBy("token")
        .agg(F.sum(background_uses).alias("uses"))
    )
    token_counts, metrics = stage_with_metrics(
        token_counts, "token-uses", uses=F.sum("uses")
    )
    return token_counts.withColumn("all_tokens", lit(metrics["uses"] + PRIOR_TOKENS))


def _run_voting_pass(
    patterns: DataFrame, rarities: DataFrame, tree: TemplateTree, label: LabelFunction
) -> DataFrame:
    """Run one pass of template matching. An unmerged pattern is its own template if it appears in enough texts."""
    parsed = stage(_with_templates(patterns, tree, label), "parsed-patterns")
    merged = LookupTable.of(
        _filter_valid_templates(parsed, rarities, tree), ["template"], "variants"
    ).attach(parsed)
    standalone = patterns.filter(size("witnesses") >= tree.min_documents).join(
        merged, "pattern_key", "left_anti"
    )
    return merged.select(*_RESULT_COLUMNS).union(
        standalone.withColumn("template", label(col("pattern"))).select(
            *_RESULT_COLUMNS
        )
    )


def _with_templates(
    patterns: DataFrame, tree: TemplateTree, label: LabelFunction
) -> DataFrame:
    """Add the ``template``, its ``width`` and its non-leading ``constants``. Drop patterns with too few constants."""
    frequent_tokens = (
        _count_token_votes(patterns)
        .filter(col("votes") >= tree.min_documents)
        .drop("leaf_voters")
    )
    token_votes = LookupTable.of(
        frequent_tokens, ["leaf", "at", "token"], "patterns"
    ).attach(_tokens(patterns))
    ranked_tokens = sort_array(
        collect_list(struct("votes", "at", "token")), asc=False
    ).alias("ballot")
    pattern_votes = token_votes.groupBy("pattern_key").agg(ranked_tokens)
    pattern_votes = pattern_votes.join(
        patterns.withColumn("width", size(split("pattern", " "))).drop("pattern"),
        "pattern_key",
    )

    min_constants = ceil(tree.similarity * (col("width") - tree.depth)) + tree.depth
    min_constants = greatest(lit(1), least("width", min_constants)).cast("int")
    min_votes = least(
        tree.min_share * col("leaf_voters"), get("ballot", min_constants - 1)["votes"]
    )
    selected_tokens = bind_once(
        min_votes,
        lambda threshold: F.filter("ballot", lambda entry: entry["votes"] >= threshold),
    )
    constants = sort_array(
        F.filter("elected", lambda entry: entry["at"] >= tree.depth)["token"]
    )
    parsed = pattern_votes.filter(size("ballot") >= min_constants).withColumn(
        "elected", selected_tokens
    )
    return parsed.withColumns(
        {"template": label(_build_template()), "constants": constants}
    ).drop("ballot", "elected")


def _build_template() -> Column:
    tokens = transform("elected", lambda entry: entry.dropFields("votes"))
    wildcard_positions = array_except(
        sequence(lit(0), col("width") - 1), col("elected.at")
    )
    wildcards = transform(
        wildcard_positions,
        lambda pos: struct(pos.alias("at"), lit(WILDCARD).alias("token")),
    )
    return array_join(sort_array(concat(tokens, wildcards))["token"], " ")


def _filter_valid_templates(
    parsed: DataFrame, rarities: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return each recurring, statistically significant ``template`` that merges multiple patterns (``variants``)."""
    text_counts = (
        parsed.select("template", explode("witnesses"))
        .distinct()
        .groupBy("template")
        .count()
    )
    template_stats = parsed.groupBy("template").agg(
        count("*").alias("variants"),
        *(F.min(name).alias(name) for name in ("leaf_size", "width", "constants"))
    )
    recurring = template_stats.filter(col("variants") > 1).join(
        text_counts.filter(col("count") >= tree.min_documents), "template"
    )
    constants = (
        recurring.withColumn("token", explode("constants"))
        .drop("constants")
        .join(rarities, "token")
    )
    background_count = greatest(col("uses") - col("variants"), lit(0)) + 1
    scored = constants.groupBy("template", "variants", "leaf_size", "width").agg(
        F.sum(log2(col("all_tokens") / background_count)).alias("bits"),
        count("*").alias("fixed"),
    )

    # By the Chernoff bound, the probability that a line matches k others when m are expected is below (e m / k) ** k.
    # Such a match can occur on any subset of its positions, so apply a union bound over the subsets.
    n_others = col("variants") - 1
    n_positions = col("width") - tree.depth
    surprisal = n_others * (
        col("bits") - log2(math.e * tree.lift * col("leaf_size") / n_others)
    )
    is_specific = col("bits") >= tree.bits_per_wildcard * (n_positions - col("fixed"))
    significant = scored.filter(
        is_specific & (surprisal >= n_positions - math.log2(tree.false_rate))
    )
    return significant.select("template", "variants")


def _filter_remaining_patterns(
    patterns: DataFrame, matches: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return the unmatched patterns in leaves that had a match in the last pass and still have enough lines."""
    flagged = patterns.join(
        matches.select("pattern_key", lit(True).alias("is_found")),
        "pattern_key",
        "left",
    )
    is_unmatched = col("is_found").isNull()
    leaf_stats = flagged.groupBy("leaf").agg(
        F.sum(when(is_unmatched, col("voters"))).alias("leaf_voters"),
        count_if(is_unmatched).alias("patterns"),
        F.max("is_found").alias("has_shrunk"),
    )
    active_leaves = leaf_stats.filter(
        col("has_shrunk") & (col("leaf_voters") >= tree.min_documents)
    ).drop("has_shrunk")
    unmatched = flagged.filter(is_unmatched).drop("is_found", "leaf_voters")
    return (
        LookupTable.of(active_leaves, ["leaf"], "patterns")
        .attach(unmatched)
        .drop("patterns")
    )


def _remove_lines(removal: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), removal["line_nos"]
        )
        return array_join(
            transform(remaining_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    return when(removal.isNull(), col("text")).otherwise(
        bind_once(split("text", "\n"), join_remaining_lines)
    )
