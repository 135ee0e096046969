"""Tests that each report matches a brute-force reference on the sample, edge-case and empty corpora."""

import zlib
from collections import Counter, defaultdict

import pytest

from rostrum.llm import reports, reports_sql
from tests.llm import brute_force
from tests.llm.corpora import read_rows
from tests.support.compare import assert_same_rows, run_sql

JOBS = (
    reports.jaccard_join,
    reports.language_id,
    reports.line_dedup,
    reports.decontamination,
    reports.sharding,
    reports.substring_dedup,
    reports.bpe_round_trip,
    reports.quality_rules,
    reports.secret_scan,
    reports.license_scan,
    reports.infilling,
    reports.token_counts,
)


@pytest.fixture(scope="module")
def folders(medium, awkward_corpus, empty_corpus):
    return {"given": medium, "awkward": awkward_corpus, "empty": empty_corpus}


@pytest.fixture(scope="module")
def started(spark, pool, folders):
    def run_job(job, data_dir):
        return job(spark, data_dir).collect()

    return {
        (job, name): pool.submit(run_job, job, data_dir)
        for job in JOBS
        for name, data_dir in folders.items()
    }


@pytest.fixture(params=["given", "awkward", "empty"])
def corpus(request):
    return request.param


@pytest.fixture
def rows(folders, corpus):
    return read_rows(folders[corpus])


@pytest.fixture
def result(started, corpus):
    return lambda job: started[job, corpus].result()


@pytest.mark.parametrize("job", JOBS)
def test_returns_one_row_per_document(job, result, rows):
    assert Counter(row.doc_id for row in result(job)) == Counter(
        doc_id for doc_id, _ in rows
    )


def test_line_dedup(result, rows):
    assert_same_rows(result(reports.line_dedup), brute_force.strip_template_lines(rows))


def test_quality_rules(result, rows):
    actual = result(reports.quality_rules)
    assert_same_rows([row[:7] for row in actual], brute_force.quality(rows))
    assert not any(row.kept and row.base_failed for row in actual)
    assert sum(row.kept for row in actual) >= 0.98 * sum(
        not row.base_failed for row in actual
    )


def test_decontamination(result, rows, folders, corpus):
    items = read_rows(folders[corpus], "benchmark")
    assert_same_rows(
        result(reports.decontamination), brute_force.contamination(rows, items)
    )


def test_jaccard_join(result, rows):
    assert_same_rows(result(reports.jaccard_join), brute_force.components(rows))


def test_substring_dedup(result, rows):
    assert_same_rows(
        result(reports.substring_dedup), brute_force.find_duplicate_substrings(rows)
    )


def test_bpe_round_trip(result, rows):
    assert_same_rows(result(reports.bpe_round_trip), brute_force.encode_documents(rows))


def test_infilling(result, rows):
    expected = []
    for doc_id, text in rows:
        *metadata, output = brute_force.apply_infilling(doc_id, text)
        expected.append(
            (
                doc_id,
                *metadata,
                brute_force.sha256(output),
                brute_force.sha256(text or ""),
            )
        )
    assert_same_rows(result(reports.infilling), expected)


def test_infilling_matches_sql(result, folders, corpus):
    assert_same_rows(
        result(reports.infilling), run_sql(folders[corpus], reports_sql.INFILLING)[1]
    )


def test_token_counts(result, rows):
    counts = [
        (doc_id, len((text or "").encode()), brute_force.token_count(text))
        for doc_id, text in rows
    ]
    assert_same_rows(
        result(reports.token_counts), [(*row, row[2] > 512) for row in counts]
    )


def test_secret_scan(result, rows):
    assert_same_rows(
        [row[:5] for row in result(reports.secret_scan)], brute_force.scan_secrets(rows)
    )


def test_language_is_undetermined_only_for_texts_without_letters(result, rows):
    actual = result(reports.language_id)
    undetermined_ids = [
        doc_id for doc_id, text in rows if not any(map(str.isalpha, text or ""))
    ]
    assert Counter(row.doc_id for row in actual if row.lang_pred == "und") == Counter(
        undetermined_ids
    )
    assert all(0 <= row.score <= 1 for row in actual)
    rows_with_id = [row for row in actual if row.doc_id is not None]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in rows_with_id
    )


def test_shard_loads_match_sequential_greedy_scheduling(result, rows):
    actual = result(reports.sharding)
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes")
        for doc_id, text in encoded_rows
    ]
    assert_same_rows([row[:4] for row in actual], expected)

    weights, loads = Counter(), [0] * 24
    for (_, text), (_, size, _, _) in zip(rows, expected, strict=True):
        weights[text] += size
    for _, weight in weights.most_common():
        loads[loads.index(min(loads))] += weight
    assert [
        sum(row.size for row in actual if row.shard == shard) for shard in range(24)
    ] == loads

    slots_by_shard = defaultdict(list)
    shards_by_content = defaultdict(set)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_content[row.size, row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        len(shards) == 1 for (size, _), shards in shards_by_content.items() if size > 8
    )


def test_license_scan_agrees_with_keyword_search(result, rows):
    spdx_by_keyword = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "General Public License": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    texts = defaultdict(
        str,
        {doc_id: " ".join(brute_force.words(text)).lower() for doc_id, text in rows},
    )
    expected = {
        (doc_id, spdx)
        for doc_id in texts
        for keyword, spdx in spdx_by_keyword.items()
        if keyword.lower() in texts[doc_id]
    }
    actual = {
        (row.doc_id, row.license) for row in result(reports.license_scan) if row.license
    }
    assert len(actual & expected) >= 0.95 * len(actual | expected)
