"""Tests that the text sink writes complete files from multiple tasks, with a matching manifest."""

import hashlib
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from rostrum.plans import corpus, corpus_sql
from rostrum.sources import text_files
from rostrum.sources.small import create_small_table
from rostrum.sources.text_files import write_text_files
from tests.support import plain
from tests.support.compare import assert_matches_sql
from tests.support.tables import write_tables

# Skewed input: a third of the rows belong to one file, so it spans several tasks and Arrow batches.
ROWS = [
    (
        "hot" if i % 3 == 0 else f"f{i % 200}",
        500 - i,
        [f"é{i}", "", None, "a\nb"][i % 4],
    )
    for i in range(1200)
]


@pytest.fixture
def small_tasks(configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


def assert_complete_files(spark, output_dir: Path) -> None:
    df = create_small_table(spark, ROWS, "file_name string, place int, words string")
    manifest = write_text_files(
        df, str(output_dir), "words", "place", separator="; "
    ).collect()
    expected = []
    for file_name in {row[0] for row in ROWS}:
        texts = [
            text or ""
            for row_file_name, _, text in reversed(ROWS)
            if row_file_name == file_name
        ]
        content = "; ".join(texts).encode()
        assert (output_dir / file_name).read_bytes() == content
        expected.append(
            (file_name, len(texts), len(content), hashlib.sha256(content).hexdigest())
        )
    assert sorted(manifest) == sorted(expected) and len(
        list(output_dir.iterdir())
    ) == len(expected)


def test_skewed_file_is_sorted_across_multiple_tasks(
    spark, small_tasks, tmp_path, monkeypatch
):
    staged_dfs, original_stage = [], text_files.stage
    monkeypatch.setattr(
        text_files,
        "stage",
        lambda *args: staged_dfs.append(original_stage(*args)) or staged_dfs[-1],
    )
    assert_complete_files(spark, tmp_path / "a folder é")
    segments = staged_dfs[0].filter(col("file_name") == "hot").collect()
    assert len(segments) >= 3 and max(segment.texts for segment in segments) < 200


def test_task_retry_after_publish_is_idempotent(
    spark, small_tasks, tmp_path, monkeypatch
):
    original_publish = text_files._Sink._publish

    def publish_then_fail_first_attempt(sink, *args):
        original_publish(sink, *args)
        if TaskContext.get().attemptNumber() == 0:
            (tmp_path / "died").touch()
            raise OSError("executor lost")

    monkeypatch.setattr(
        text_files,
        "_Sink",
        type(
            "Unreliable",
            (text_files._Sink,),
            {"_publish": publish_then_fail_first_attempt},
        ),
    )
    assert_complete_files(spark, tmp_path / "out")
    assert (tmp_path / "died").exists()


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_manifest_matches_exported_member_year_files(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    manifest_df = corpus.export_member_year_texts(spark, input_dir, str(tmp_path))
    assert_matches_sql(
        manifest_df.drop("file_name"), input_dir, corpus_sql.MEMBER_YEAR_DIGESTS
    )
    for entry in plain.read_folder(tmp_path / "manifest"):
        content = (tmp_path / entry["file_name"]).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry["size_bytes"],
            entry["sha256"],
        )


def test_export_avoids_file_name_collisions_and_overwrites_on_rerun(spark, tmp_path):
    names = ["", " ", "kim", "Kim", "kim ", "a/b", "a_b", "../up", "x" * 300, "x" * 301]
    for text in ("first", ""):
        speeches = [
            (speech_id, name, "1/1/2000", None, None, text)
            for speech_id, name in enumerate(names)
        ]
        input_dir = write_tables(tmp_path / f"in-{text}", speeches=speeches)
        paths = [
            row.file_name
            for row in corpus.export_member_year_texts(
                spark, input_dir, str(tmp_path / "o")
            ).collect()
        ]
        assert [(tmp_path / "o" / path).read_text() for path in paths] == [text] * len(
            names
        )
    assert (
        len({path.lower() for path in paths})
        == len(list((tmp_path / "o" / "texts").iterdir()))
        == len(names)
    )
