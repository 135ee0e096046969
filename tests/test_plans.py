"""Tests for physical plans: what is scanned, what is shuffled, and how often text is tokenised."""

import pickle
import re
import subprocess
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter

from rostrum.catalog import JOBS
from rostrum.operators.cosine import top_k_per_row
from tests.support.compare import get_physical_plan

# This fragment appears only in the text-cleaning regex.
CLEANING_REGEX_FRAGMENT = "{3,} *|"


@pytest.fixture
def all_plans(spark, small, monkeypatch, configure):
    """Return a function that captures the physical plans of a job's result and every table it writes."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    write_plans = []
    write_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        write_plans.append(get_physical_plan(writer._df))
        write_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return lambda job: "\n".join(
        [get_physical_plan(JOBS[job](spark, small)), *write_plans]
    )


@pytest.mark.parametrize(
    "job",
    [
        "member_yearly_keywords",
        "sitting_keywords",
        "party_term_profiles",
        "member_keywords",
        "member_party_affinity",
    ],
)
def test_corpus_is_scanned_once(all_plans, job):
    plan = all_plans(job)
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*clean_speech", plan)) == 1
        and "Arrow" not in plan
    )


def test_merge_does_not_shuffle_corpus(all_plans, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    merge_plan = all_plans("apply_corrections").rpartition("Union")[2]
    assert (
        "corpus-0" in merge_plan
        and "LeftAnti" in merge_plan
        and "Exchange hashpartitioning" not in merge_plan
    )


def test_member_similarity_writes_its_term_table_once(all_plans):
    plan = all_plans("member_similarity")
    assert (
        len(set(re.findall(r"vectors-\w+", plan))) == 1 and "pooled-terms" not in plan
    )


def test_export_lines_are_parsed_once(all_plans):
    assert all_plans("load_speech_exports").count("regexp_extract_all(") == 1


@pytest.mark.parametrize(
    "job",
    [
        "speech_term_counts",
        "speech_themes",
        "member_yearly_keywords",
        "party_keyword_drift",
        "party_term_profiles",
        "party_exclusive_terms",
        "sitting_keywords",
        "member_vocabulary_drift",
        "theme_cooccurrence",
        "theme_leading_members",
        "theme_rolling_share",
        "approx_vocabulary_sizes",
    ],
)
def test_texts_are_tokenised_once_and_stay_in_the_jvm(all_plans, job):
    plan = all_plans(job)
    assert plan.count(CLEANING_REGEX_FRAGMENT) == 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoopJoin", plan)


@pytest.mark.parametrize(
    "job", ["speech_term_counts", "speech_themes", "tracked_speeches"]
)
def test_per_speech_jobs_need_no_shuffle(spark, small, job):
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(JOBS[job](spark, small))


def test_scan_prunes_columns_and_pushes_down_null_filters(spark, small):
    plan = get_physical_plan(JOBS["speech_term_counts"](spark, small))
    assert (
        "ReadSchema: struct<speech_id:bigint,member_name:string,clean_speech:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(member_name), IsNotNull(clean_speech)]" in plan


@pytest.mark.parametrize(
    "job", ["party_yearly_keywords", "party_exclusive_terms", "sitting_keywords"]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small, job):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(JOBS[job](spark, small))
    )


@pytest.mark.parametrize(
    "job", ["member_yearly_keywords", "party_term_profiles", "theme_leading_members"]
)
def test_term_and_theme_counts_avoid_window_aggregates(all_plans, job):
    assert not re.search(r"Window \[(count|sum)\(", all_plans(job))


def test_documents_are_aggregated_in_one_shuffle(spark, small):
    assert (
        get_physical_plan(JOBS["member_year_documents"](spark, small)).count(
            "ENSURE_REQUIREMENTS"
        )
        == 1
    )


def test_task_functions_unpickle_without_package_installed(tmp_path):
    pickled_func = cloudpickle.dumps(top_k_per_row(1), pickle.HIGHEST_PROTOCOL)
    script = "import numpy, pickle, sys; print(pickle.load(sys.stdin.buffer)(numpy.array([[0.2, 0.9]])))"
    worker = subprocess.run(
        [sys.executable, "-c", script],
        input=pickled_func,
        cwd=tmp_path,
        capture_output=True,
    )
    assert worker.stdout.split() == [b"[[False", b"True]]"], worker.stderr
