"""Check the main exact jobs against pure-Python reference implementations that use no SQL."""

import math
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise, product

import pytest

from rostrum.catalog import JOBS
from tests.support import plain
from tests.support.background import started_together
from tests.support.compare import assert_same_rows


def group_speeches(speeches, key) -> dict:
    groups = defaultdict(list)
    for speech in speeches:
        groups[key(speech)].append(speech)
    return groups


def leaders(scores, n: int) -> list:
    return sorted(
        scores, key=lambda name: (round(scores[name], 9), name), reverse=True
    )[:n]


def holders(speeches) -> Counter:
    return Counter(term for speech in speeches for term in set(speech["tokens"]))


def compute_member_weights(speeches) -> dict:
    by_member = group_speeches(speeches, lambda speech: speech["member_name"])
    return plain.tfidf(
        {
            name: [term for speech in group for term in speech["tokens"]]
            for name, group in by_member.items()
        }
    )


def compute_speech_weights(speeches) -> dict:
    return plain.tfidf({speech["speech_id"]: speech["tokens"] for speech in speeches})


def build_profile(speeches, weights) -> dict:
    max_weights = Counter()
    for speech in speeches:
        max_weights |= weights[speech["speech_id"]]
    return plain.unit(max_weights)


def build_keyword_filter(folder):
    rules = [
        rule
        for rule in plain.read_rows(folder, "stop_rules")
        if rule["rule_set"] == "keyword"
    ]
    return lambda term: len(term) >= 4 and not any(
        plain.matches(term, rule) for rule in rules
    )


def lexicon(folder) -> dict[str, set]:
    by_theme = group_speeches(
        plain.read_rows(folder, "theme_lexicon"), lambda row: row["theme"]
    )
    return {theme: {row["entry"] for row in rows} for theme, rows in by_theme.items()}


def member_similarity(folder):
    unit_vectors = {
        name: plain.unit(vector)
        for name, vector in compute_member_weights(
            plain.usable_speeches(folder)
        ).items()
    }
    cosines = {
        (b, a): plain.dot(unit_vectors[a], unit_vectors[b])
        for a, b in combinations(sorted(unit_vectors), 2)
    }
    return [
        (rank, *pair, cosines[pair])
        for rank, pair in enumerate(leaders(cosines, 100), 1)
    ]


def member_keyword_drift(folder):
    for name, vectors in build_yearly_vectors(folder).items():
        keywords_by_year = {
            year: set(leaders(vector, 50)) for year, vector in vectors.items()
        }
        for a, b in product(keywords_by_year, keywords_by_year):
            overlap = len(keywords_by_year[a] & keywords_by_year[b])
            yield name, a, b, overlap, 255 * overlap // max(len(keywords_by_year[a]), 1)


def compute_keyword_drift(folder, name, speeches):
    is_keyword = build_keyword_filter(folder)

    def rank_keywords(years):
        weights = compute_speech_weights(
            [speech for speech in speeches if plain.year_of(speech) in years]
        )
        keyword_counts = Counter(
            term
            for vector in weights.values()
            for term in leaders(vector, 20)
            if is_keyword(term)
        )
        return {term: rank for rank, term in enumerate(leaders(keyword_counts, 40), 1)}

    before = rank_keywords(range(2000, 2009))
    after = rank_keywords(range(2009, 2018))
    for term in before | after:
        status = "new" if term not in before else "kept" if term in after else "dropped"
        yield name, term, before.get(term), after.get(term), status


def party_keyword_shift(folder):
    by_party = group_speeches(
        plain.usable_speeches(folder), lambda speech: speech["political_party"]
    )
    for party in {
        row["political_party"] for row in plain.read_rows(folder, "tracked_parties")
    }:
        yield from compute_keyword_drift(folder, party, by_party[party])


def leader_keyword_shift(folder):
    tracked_parties = [
        row["political_party"] for row in plain.read_rows(folder, "tracked_parties")
    ]
    labelled = [
        speech
        for speech in plain.usable_speeches(folder)
        if speech["political_party"] is not None
    ]
    tracked_speeches = [
        speech
        for speech in labelled
        if any(party in speech["political_party"] for party in tracked_parties)
    ]
    by_member = group_speeches(tracked_speeches, lambda speech: speech["member_name"])
    for leader in {
        row["member_name"] for row in plain.read_rows(folder, "tracked_leaders")
    }:
        yield from compute_keyword_drift(folder, leader, by_member[leader])


def sitting_keywords(folder):
    by_day = group_speeches(plain.usable_speeches(folder), plain.day_of)
    is_keyword = build_keyword_filter(folder)
    tokens_by_day = {
        day: [term for speech in group for term in speech["tokens"]]
        for day, group in by_day.items()
        if day
    }
    for day, vector in plain.tfidf(tokens_by_day).items():
        weights = {term: weight for term, weight in vector.items() if is_keyword(term)}
        yield from (
            (day, rank, term, weights[term])
            for rank, term in enumerate(leaders(weights, 20), 1)
        )


def build_yearly_vectors(folder) -> dict[str, dict[int, plain.Vector]]:
    vectors_by_member = defaultdict(dict)
    for year, speeches in group_speeches(
        plain.usable_speeches(folder), plain.year_of
    ).items():
        for name, vector in compute_member_weights(
            speeches if year is not None else []
        ).items():
            vectors_by_member[name][year] = vector
    return vectors_by_member


def keyword_streaks(folder):
    for name, vectors in build_yearly_vectors(folder).items():
        keyword_years = {
            (term, year)
            for year, vector in vectors.items()
            for term in leaders(vector, 50)
        }
        for term, start_year in keyword_years:
            end_year = next(
                year
                for year in count(start_year)
                if (term, year + 1) not in keyword_years
            )
            if end_year > start_year and (term, start_year - 1) not in keyword_years:
                yield name, term, start_year, end_year


def member_vocabulary_drift(folder):
    by_member_year = group_speeches(
        plain.usable_speeches(folder),
        lambda speech: (speech["member_name"], plain.year_of(speech)),
    )
    parties = {
        key: {speech["political_party"] for speech in group} - {None}
        for key, group in by_member_year.items()
    }
    for name, vectors in build_yearly_vectors(folder).items():
        for prev_year, year in pairwise(sorted(vectors)):
            cosine = plain.dot(
                plain.unit(vectors[prev_year]), plain.unit(vectors[year])
            )
            yield name, year, prev_year, cosine, parties[name, year] != parties[
                name, prev_year
            ]


def party_cohesion_by_era(folder):
    labelled = [
        speech
        for speech in plain.usable_speeches(folder)
        if speech["political_party"] is not None
    ]
    for era, speeches in group_speeches(labelled, plain.era_of).items():
        by_party_member = group_speeches(
            speeches, lambda speech: (speech["political_party"], speech["member_name"])
        )
        weights = plain.tfidf(
            {
                key: [term for row in group for term in row["tokens"]]
                for key, group in by_party_member.items()
            }
        )
        for party, keys in group_speeches(weights, lambda key: key[0]).items():
            cosines = [
                plain.dot(plain.unit(weights[a]), plain.unit(weights[b]))
                for a, b in combinations(keys, 2)
            ]
            if era is not None and cosines:
                yield era, party, len(keys), sum(cosines) / len(cosines)


def labelled_cluster_keywords(folder):
    tokens_by_doc = {
        row["doc_id"]: plain.tokens(row["text"])
        for row in plain.read_rows(folder, "documents")
    }
    full_length_rows = [
        row
        for row in plain.read_rows(folder, "embeddings")
        if len(row["embedding"] or ()) == 64
    ]
    valid_rows = [
        row
        for row in full_length_rows
        if all(x is not None and math.isfinite(x) for x in row["embedding"])
    ]
    labelled_rows = [
        row
        for row in valid_rows
        if row["label"] is not None and row["vec_id"] in tokens_by_doc
    ]
    for label, rows in group_speeches(labelled_rows, lambda row: row["label"]).items():
        centroid = [
            sum(axis) / len(rows)
            for axis in zip(*(row["embedding"] for row in rows), strict=True)
        ]
        weights, scores = (
            plain.tfidf({row["vec_id"]: tokens_by_doc[row["vec_id"]] for row in rows}),
            {},
        )
        for row in rows:
            for term in (
                term for term in leaders(weights[row["vec_id"]], 1) if len(term) >= 4
            ):
                score = weights[row["vec_id"]][term] / max(
                    math.dist(row["embedding"], centroid), 1e-12
                )
                scores[term] = max(score, scores.get(term, 0.0))
        yield from (
            (label, rank, term, scores[term])
            for rank, term in enumerate(leaders(scores, 40), 1)
        )


def full_run_theme_reports(folder):
    records = filter(
        None,
        (
            plain.parse_export_line(row["raw_line"])
            for row in plain.read_rows(folder, "export_lines")
        ),
    )
    speeches = [
        (party, set(plain.tokens(speech)))
        for name, _, party, speech, clean_speech in records
        if name and clean_speech
    ]
    party_totals = Counter(party for party, _ in speeches)
    for theme, entries in {None: None, **lexicon(folder)}.items():
        counts = Counter(
            party for party, terms in speeches if theme is None or entries & terms
        )
        for party, n in counts.items():
            yield theme, party, n, n / counts.total(), n / counts.total() * len(
                speeches
            ) / party_totals[party]


def theme_participation(folder):
    speeches = plain.usable_speeches(folder, "speech")
    for theme, entries in lexicon(folder).items():
        counts = Counter(
            speech["political_party"]
            for speech in speeches
            if entries & set(speech["tokens"])
        )
        yield from (
            (theme, party, count, count / counts.total())
            for party, count in counts.items()
        )


def theme_lift(folder):
    """Compute each party's lift per theme, using the same party baseline for every theme."""
    counts = Counter(
        speech["political_party"] for speech in plain.usable_speeches(folder)
    )
    baselines = {party: count / counts.total() for party, count in counts.items()}
    for theme, party, _, share in theme_participation(folder):
        yield theme, party, share, baselines[party], share / baselines[party]


def member_party_affinity(folder):
    speeches = plain.usable_speeches(folder, "speech")
    fragments = plain.read_rows(folder, "name_fragments")
    weights = compute_speech_weights(speeches)
    by_party = group_speeches(speeches, lambda speech: speech["political_party"])
    for name, member_speeches in group_speeches(
        speeches, lambda speech: speech["member_name"]
    ).items():
        if any(all(part in name for part in row.values()) for row in fragments):
            for party, party_speeches in by_party.items():
                yield name, party, plain.dot(
                    build_profile(member_speeches, weights),
                    build_profile(party_speeches, weights),
                )


def member_closest_party(folder):
    speeches = plain.usable_speeches(folder, "speech")
    weights = compute_speech_weights(speeches)
    for name, member_speeches in group_speeches(
        speeches, lambda speech: speech["member_name"]
    ).items():
        other_speeches = [
            speech for speech in speeches if speech["member_name"] != name
        ]
        by_party, member_profile = group_speeches(
            other_speeches, lambda speech: speech["political_party"]
        ), build_profile(member_speeches, weights)
        cosines = {
            party: plain.dot(member_profile, build_profile(by_party[party], weights))
            for party in by_party.keys() - {None}
        }
        for party in leaders(
            {party: cosine for party, cosine in cosines.items() if cosine > 0}, 1
        ):
            yield name, party, cosines[party], any(
                speech["political_party"] == party for speech in member_speeches
            )


def lexicon_expansion(folder):
    speeches = plain.usable_speeches(folder)
    is_keyword = build_keyword_filter(folder)
    corpus_doc_freq = holders(speeches)
    for (theme, entries), step in product(lexicon(folder).items(), range(1, 6)):
        theme_doc_freq = holders(
            speech for speech in speeches if entries & set(speech["tokens"])
        )
        candidates = [
            term
            for term, count in theme_doc_freq.items()
            if count >= 3 and 3 * count >= 2 * corpus_doc_freq[term]
        ]
        for term in leaders(
            {
                term: theme_doc_freq[term]
                for term in candidates
                if term not in entries and is_keyword(term)
            },
            5,
        ):
            entries.add(term)
            yield theme, term, step, theme_doc_freq[term], corpus_doc_freq[term]


def rising_terms(folder):
    by_year = group_speeches(plain.usable_speeches(folder), plain.year_of)
    is_keyword = build_keyword_filter(folder)
    shares = {
        year: {term: n / len(group) for term, n in holders(group).items()}
        for year, group in by_year.items()
    }
    for year in (year for year in by_year if year is not None and year - 1 in by_year):
        gains = {
            term: share - shares[year - 1].get(term, 0)
            for term, share in shares[year].items()
        }
        top_terms = leaders(
            {
                term: gain
                for term, gain in gains.items()
                if round(gain, 9) > 0 and is_keyword(term)
            },
            20,
        )
        yield from (
            (year, rank, term, shares[year][term], gains[term])
            for rank, term in enumerate(top_terms, 1)
        )


def refresh_term_statistics(folder):
    speeches_by_id = {
        speech["speech_id"]: speech for speech in plain.read_rows(folder, "speeches")
    }
    changes = [
        change
        for change in plain.read_rows(folder, "speech_corrections")
        if change["issued_at"]
    ]
    for change in sorted(
        changes, key=lambda change: (change["issued_at"], change["correction_id"])
    ):
        if change["change_kind"] == "put":
            speeches_by_id[change["speech_id"]] = change
        elif change["change_kind"] == "withdraw":
            speeches_by_id.pop(change["speech_id"], None)
    valid_rows = [
        row
        for row in speeches_by_id.values()
        if None not in (row["member_name"], row["clean_speech"])
    ]
    before = holders(plain.usable_speeches(folder))
    after = holders({"tokens": plain.tokens(row["clean_speech"])} for row in valid_rows)
    for term in before | after:
        yield term, before[term], after[term], math.log(
            (len(valid_rows) + 1) / (after[term] + 1)
        )


REFERENCE_IMPLEMENTATIONS = {
    reference_fn.__name__: reference_fn
    for reference_fn in (
        member_similarity,
        member_keyword_drift,
        party_keyword_shift,
        leader_keyword_shift,
        sitting_keywords,
        keyword_streaks,
        member_vocabulary_drift,
        party_cohesion_by_era,
        labelled_cluster_keywords,
        full_run_theme_reports,
        theme_participation,
        theme_lift,
        member_party_affinity,
        member_closest_party,
        lexicon_expansion,
        rising_terms,
        refresh_term_statistics,
    )
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    def assert_matches_reference(job: str, folder: str) -> None:
        assert_same_rows(
            JOBS[job](spark, folder).collect(), REFERENCE_IMPLEMENTATIONS[job](folder)
        )

    with started_together(request, assert_matches_reference) as futures:
        yield futures


@pytest.mark.parametrize("tables", ["small", "awkward"])
@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_reference_implementation(comparisons, job, tables):
    comparisons[job, tables].result()
