"""Test that operators pass unrelated columns through unchanged and overwrite columns named like their outputs."""

from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit

from rostrum.llm.bpe import Tokenizer, encode_documents
from rostrum.llm.decontamination import find_contamination
from rostrum.llm.infilling import fill_in_middle
from rostrum.llm.jaccard import group_near_duplicates
from rostrum.llm.language import LanguageModel, TrainingConfig, identify_languages
from rostrum.llm.license_scan import find_licenses
from rostrum.llm.line_templates import cut_template_lines
from rostrum.llm.repetition import measure_repetition
from rostrum.llm.secret_scan import find_secrets
from rostrum.llm.sharding import assign_shards
from rostrum.llm.substrings import cut_repeated_passages
from rostrum.llm.token_counts import TokenCounter, count_tokens
from tests.llm.corpora import CLASHING_COLUMNS

# Operators keyed by the name of one of their output columns.
OPERATORS = {
    "component_id": group_near_duplicates,
    "n_removed_lines": cut_template_lines,
    "n_hit": lambda docs: find_contamination(
        docs, docs.limit(3).withColumnRenamed("doc_id", "item_id")
    ),
    "slot": lambda docs: assign_shards(docs, 3),
    "score": lambda docs: identify_languages(
        docs, LanguageModel.fit(docs, TrainingConfig(updates=2))
    ),
    "n_removed": cut_repeated_passages,
    "n_tokens": lambda docs: encode_documents(docs, Tokenizer.load()),
    "kept": measure_repetition,
    "secrets": find_secrets,
    "dice": find_licenses,
    "form": fill_in_middle,
    "over_limit": lambda docs: count_tokens(docs, TokenCounter.load()),
}
PASSTHROUGH_COLUMNS = ["doc_id", "lang", "source", "n_chars", *CLASHING_COLUMNS]


@pytest.fixture(scope="module")
def docs(spark, awkward_corpus):
    return spark.read.parquet(f"{awkward_corpus}/documents.parquet").filter(
        ~expr("n_chars > 9999").eqNullSafe(True)
    )


@pytest.fixture(scope="module")
def started(pool, docs):
    def run_operator(name):
        return (
            OPERATORS[name](docs.withColumn(name, lit("stale")))
            .select(name, *PASSTHROUGH_COLUMNS)
            .collect()
        )

    return {name: pool.submit(run_operator, name) for name in OPERATORS}


@pytest.mark.parametrize("name", OPERATORS)
def test_overwrites_only_output_columns(started, docs, name):
    actual = started[name].result()
    assert Counter(row[1:] for row in actual) == Counter(
        map(tuple, docs.select(PASSTHROUGH_COLUMNS).collect())
    )
    assert not any(row[0] == "stale" for row in actual)
