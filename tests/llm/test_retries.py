"""Tests that cross-document operators return the same results when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext

from rostrum.llm.decontamination import find_contamination
from rostrum.llm.jaccard import group_near_duplicates
from rostrum.llm.line_templates import cut_template_lines
from rostrum.llm.sharding import assign_shards
from rostrum.llm.substrings import cut_repeated_passages
from rostrum.sources.small import create_small_table
from tests.llm.corpora import edge_case_documents, benchmark_items

OPERATORS = {
    "near duplicates": lambda docs, _: group_near_duplicates(docs),
    "template lines": lambda docs, _: cut_template_lines(docs),
    "contamination": find_contamination,
    "shards": lambda docs, _: assign_shards(docs, 3),
    "passages": lambda docs, _: cut_repeated_passages(docs),
}


def inject_task_failures(docs, failures):
    """Make each task's first attempt emit some rows, write a marker file and fail; retries reverse each batch."""

    def fail_first_attempt(batches):
        context = TaskContext.get()
        for batch in batches:
            if context.attemptNumber() == 0:
                yield batch[: len(batch) // 2]
                (failures / str(context.taskAttemptId())).touch()
                raise OSError("executor lost")
            yield batch[::-1]

    return docs.mapInArrow(fail_first_attempt, docs.schema)


@pytest.fixture(scope="module")
def failures(tmp_path_factory):
    return {name: tmp_path_factory.mktemp("failures") for name in OPERATORS}


@pytest.fixture(scope="module")
def started(spark, pool, failures):
    rows = [
        (doc_id, text)
        for doc_id, text in edge_case_documents()
        if len(text or "") < 10_000
    ]
    docs = create_small_table(spark, rows, "doc_id bigint, text string").coalesce(2)
    benchmark = create_small_table(
        spark, benchmark_items(), "item_id bigint, text string"
    )

    def run_operator(name, df):
        return sorted(map(repr, OPERATORS[name](df, benchmark).collect()))

    inputs = {
        name: (docs, inject_task_failures(docs, failures[name])) for name in OPERATORS
    }
    return {
        name: [pool.submit(run_operator, name, df) for df in dfs]
        for name, dfs in inputs.items()
    }


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(started, failures, name):
    baseline, retried = (future.result() for future in started[name])
    assert any(failures[name].iterdir())
    assert retried == baseline
