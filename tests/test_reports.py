"""Tests for job output files and the command-line interface."""

import csv
from pathlib import Path

import pytest

from rostrum import cli
from rostrum.catalog import JOBS, get_job_description
from rostrum.plans import keywords, similarity, themes
from tests.support import plain
from tests.support.compare import read_output_lines


def records_of(folder) -> list[dict]:
    return list(csv.DictReader(read_output_lines(folder)))


def test_pairs_are_written_in_rank_order_with_member_count(spark, small, tmp_path):
    pairs = sorted(similarity.member_similarity(spark, small, str(tmp_path)).collect())
    records = records_of(tmp_path / "ranking")
    assert [
        (int(row["rank"]), row["member_a"], row["member_b"]) for row in records
    ] == [pair[:3] for pair in pairs]
    members = {speech["member_name"] for speech in plain.usable_speeches(small)}
    assert records_of(tmp_path / "summary") == [{"members_compared": str(len(members))}]


@pytest.mark.parametrize(
    ("job", "measure"),
    [
        (themes.theme_participation, "participation"),
        (themes.theme_lift, "scaled_participation"),
    ],
)
def test_each_theme_has_a_report_sorted_descending(
    spark, awkward, tmp_path, job, measure
):
    rows = job(spark, awkward, str(tmp_path)).collect()
    reports = {
        records[0]["theme"]: records
        for records in map(records_of, (tmp_path / "themes").glob("report=*"))
    }
    assert reports.keys() == {row.theme for row in rows}
    for theme, records in reports.items():
        expected = sorted(
            (row[measure] for row in rows if row.theme == theme), reverse=True
        )
        assert [float(row[measure]) for row in records] == expected


def test_each_member_has_a_matrix_with_years_ascending(spark, awkward, tmp_path):
    cells = (
        keywords.member_keyword_drift(spark, awkward, str(tmp_path))
        .drop("overlap")
        .collect()
    )
    written_cells = []
    for folder in (tmp_path / "matrices").glob("report=*"):
        (member, *years), *rows = csv.reader(read_output_lines(folder))
        assert years == sorted(years, key=int) == [row[0] for row in rows]
        for year_a, *levels in rows:
            written_cells += [
                (member, int(year_a), int(b), int(level))
                for b, level in zip(years, levels, strict=True)
            ]
    assert sorted(written_cells) == sorted(cells)


def test_keyword_shift_lists_dropped_terms_before_new_terms(spark, medium, tmp_path):
    rows = keywords.party_keyword_shift(spark, medium, str(tmp_path)).collect()
    records = records_of(tmp_path / "lists")
    assert len(records) == len({row.political_party for row in rows})
    for record in records:
        party_rows = [
            row for row in rows if row.political_party == record["political_party"]
        ]
        before = [
            term
            for _, term in sorted(
                (row.rank_before, row.term) for row in party_rows if row.rank_before
            )
        ]
        after = [
            term
            for _, term in sorted(
                (row.rank_after, row.term) for row in party_rows if row.rank_after
            )
        ]
        difference = [
            term for term in before + after if (term in before) != (term in after)
        ]
        assert list(record.values())[1:] == [
            ", ".join(terms) for terms in (before, after, difference)
        ]


def test_output_folder_with_unrelated_files_is_not_overwritten(spark, small, tmp_path):
    (tmp_path / "pairs").mkdir()
    (tmp_path / "pairs" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="new or empty folder"):
        similarity.member_similarity(spark, small, str(tmp_path))
    assert (tmp_path / "pairs" / "notes.txt").read_text() == "mine"


def test_cli_runs_job_with_parameters(spark, small, tmp_path):
    cli.main(
        [
            "member_similarity",
            "--input",
            small,
            "--output",
            str(tmp_path),
            "--set",
            "n=3",
        ]
    )
    assert (
        len(plain.read_folder(tmp_path / "result"))
        == len(records_of(tmp_path / "ranking"))
        == 3
    )


def test_cli_analyses_standalone_csv_with_built_in_word_lists(spark, tmp_path):
    # Two synthetic speeches.
    (tmp_path / "speeches.csv").write_text(
        "member_name,sitting_date,political_party,speech,clean_speech\n"
        "α,1/2/2010,πρώτο,Το χρέος μεγαλώνει,χρέος\n"
        "β,1/2/2010,δεύτερο,Καλημέρα σας,καλημέρα\n",
        encoding="utf-8",
    )
    cli.main(
        [
            "theme_lift",
            "--input",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
            "--greek-lists",
        ]
    )
    rows = plain.read_folder(tmp_path / "out" / "result")
    assert [tuple(row.values()) for row in rows] == [
        ("economy", "πρώτο", 1.0, 0.5, 2.0)
    ]


def test_cli_rejects_unknown_parameter_and_lists_valid_ones(capsys):
    with pytest.raises(SystemExit):
        cli.main(
            ["member_blocs", "--input", "in", "--output", "out", "--set", "depth=3"]
        )
    assert "no parameter depth; it takes: k" in capsys.readouterr().err


def test_cli_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_docs_list_every_job_with_its_description():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [
        name
        for name in JOBS
        if f"| `{name}` | {get_job_description(name)} |" not in docs
    ] == []
