"""Tests that license detection tolerates reformatting and minor edits, and that pruning drops no matches."""

import random
import textwrap
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest

from rostrum.llm.license_scan import AMBIGUOUS, LicenseCatalog
from rostrum.llm.license_texts import builtin_templates, load_license_text
from tests.llm.corpora import prose

TEMPLATES = [template[:2] for template in builtin_templates()]
FULL_TEXTS = dict(reversed(TEMPLATES))


@pytest.fixture(scope="module")
def catalog():
    return LicenseCatalog()


def test_each_template_matches_its_own_license(catalog):
    result = catalog.scan(pa.array([text for _, text in TEMPLATES]))
    assert result["license"] == [name for name, _ in TEMPLATES] and set(
        result["dice"]
    ) == {1.0}


def test_detects_reworded_license_in_comments_of_long_file(catalog):
    reworded = FULL_TEXTS["BSD-3-Clause"].replace(
        "the copyright holder", "Example Widgets Ltd"
    )
    comment = textwrap.indent(textwrap.fill(reworded, 50), " * ")
    text = "\n".join(
        [
            " ".join(prose(1, 5000)),
            comment,
            " ".join(prose(2, 5000)),
            "Released under the MIT licence!",
        ]
    )
    result = catalog.scan(pa.array([text]))
    bsd, mit = result["notices"][0]
    assert result["license"] == ["BSD-3-Clause"] and 0.95 < bsd.dice < 1
    assert text[bsd.start : bsd.end] == comment.removeprefix(" * ").removesuffix(".")
    assert (mit.license, text[mit.start : mit.end]) == (
        "MIT",
        "Released under the MIT licence",
    )


@pytest.mark.parametrize(
    ("text", "notices"),
    [
        ("Copyright 2020 Acme Ltd, all rights reserved.", ["all rights reserved"]),
        (
            "The tool was released under the MIT License by its authors long ago.",
            ["released under the MIT License"],
        ),
        (
            "Licensed under the Apache License, Version 2.0, all rights reserved.",
            ["Licensed under the Apache License, Version 2.0", "all rights reserved"],
        ),
    ],
)
def test_detects_notice_inside_sentence(catalog, text, notices):
    (actual,) = catalog.scan(pa.array([text]))["notices"]
    assert [(text[notice.start : notice.end], notice.dice) for notice in actual] == [
        (span, 1.0) for span in notices
    ]


def test_ignores_incidental_license_mentions(catalog):
    texts = [
        "They argued about whether the MIT License suits a cookbook.",
        "Released under the bridge.",
        "",
    ]
    assert catalog.scan(pa.array(texts))["license"] == [None, None, None]


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("This project is licensed under the GPL.", None),
        ("This project is licensed under the GPLv3 License.", "GPL-3.0"),
        (
            "This project is licensed under the terms of a commercial agreement. Do not copy.",
            None,
        ),
        ("This project is licensed under the terms of the MIT License.", "MIT"),
        ("This work is licensed under the Server Side Public License.", None),
        ("Licensed under the Apache License, Version 1.1", None),
        (
            "This work is licensed under the GNU Library General Public License, version 2",
            None,
        ),
        (
            "This work is licensed under the GNU General Public License, version 2.1",
            None,
        ),
        (
            "This work is licensed under the GNU General Public License, version 2.0",
            "GPL-2.0",
        ),
        ("This work is licensed under CC BY-SA 2.5", None),
        ("SPDX-License-Identifier: GPL-1.0", None),
        ("Licensed under the GNU General Public License v3.0", "GPL-3.0"),
        ("This project is NOT licensed under the MIT License.", None),
        ("It isn't released under the terms of the MIT License.", None),
        (
            "This file may not be distributed under the Apache License, Version 2.0",
            None,
        ),
        (
            "It is no longer licensed under the MIT License, but released under the GPLv3.",
            "GPL-3.0",
        ),
        (
            "Do not remove this line. Licensed under the MIT License - see the file.",
            "MIT",
        ),
        ("SPDX-License-Identifier: BSD-3-Clause-No-Nuclear-License", None),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0"),
        ("SPDX-License-Identifier: MIT OR Apache-2.0", "MIT"),
        ("SPDX-License-Identifier: (MIT AND GPL-3.0-only)", AMBIGUOUS),
        ("SPDX-License-Identifier: GPL-2.0-only AND MIT", AMBIGUOUS),
        ("RELEASED UNDER THE MIT LICENSE AND PROVIDED AS IS", "MIT"),
    ],
)
def test_notice_matches_only_the_declared_license(catalog, text, name):
    assert catalog.scan(pa.array([text]))["license"] == [name]


@pytest.mark.parametrize(
    "name", ["GPL-2.0", "GPL-3.0", "LGPL-2.1", "Apache-2.0", "CC0-1.0"]
)
def test_detects_full_license_text_without_appendix(catalog, name):
    terms = textwrap.indent(
        load_license_text(name).partition("END OF TERMS AND CONDITIONS")[0], "# "
    )
    ((notice,),) = catalog.scan(pa.array([terms]))["notices"]
    assert notice.license == name and notice.dice > 0.9


def test_agpl_is_not_misclassified_as_gpl(catalog):
    agpl_text = (
        load_license_text("GPL-3.0")
        .partition("END OF TERMS")[0]
        .replace("GNU GENERAL", "GNU AFFERO GENERAL")
    )
    assert "GPL-3.0" not in catalog.scan(pa.array([agpl_text]))["license"]


@pytest.mark.parametrize(
    "name", ["MIT", "MIT-0", "JSON", "ISC", "0BSD", "BSD-3-Clause", "BSD-4-Clause"]
)
def test_distinguishes_similar_licenses_with_custom_copyright_holder(catalog, name):
    text = (
        FULL_TEXTS[name]
        .replace("THE AUTHOR", "EXAMPLE LTD")
        .replace("the organization", "Example Widgets Ltd")
    )
    assert catalog.scan(
        pa.array([text.replace("the copyright holder", "Example Ltd")])
    )["license"] == [name]


def test_tie_between_licenses_is_ambiguous():
    catalog = LicenseCatalog(
        [
            (name, f"you may copy and share this work under {name}")
            for name in ("A", "B")
        ]
    )
    texts = [
        "You may copy and share this work under C",
        "You may copy and share this work under B",
    ]
    assert catalog.scan(pa.array(texts))["license"] == [AMBIGUOUS, "B"]


def test_best_matches_agree_with_brute_force():
    rng = random.Random(6)
    templates = [
        (f"L{i}", " ".join(rng.choices("abcd", k=rng.randint(3, 14)))) for i in range(8)
    ]
    texts = [
        [" ".join(rng.choices("abcde", k=rng.randint(1, 5))) for _ in range(8)]
        for _ in range(150)
    ]

    def find_best_matches(lines):
        matches = defaultdict(dict)
        words = " ".join(lines).split()
        for first, end in combinations(range(len(words) + 1), 2):
            span_bigrams = Counter(pairwise(words[first:end]))
            for name, template in templates:
                template_bigrams = Counter(pairwise(template.split()))
                overlap = (template_bigrams & span_bigrams).total()
                total = template_bigrams.total() + span_bigrams.total()
                if 200 * overlap >= 60 * total:
                    matches[-overlap * (2 * overlap / total), 2 * first, 2 * end - 1][
                        name
                    ] = (2 * overlap / total)
        selected = []
        for (_, start, end), scores in sorted(matches.items()):
            if all(end <= other[2] or other[3] <= start for other in selected):
                selected.append(
                    (
                        AMBIGUOUS if len(scores) > 1 else min(scores),
                        scores[min(scores)],
                        start,
                        end,
                    )
                )
        return selected

    actual = LicenseCatalog(templates, percent=60).scan(
        pa.array(["\n".join(lines) for lines in texts])
    )
    expected = [find_best_matches(lines) for lines in texts]
    assert actual["license"] == [
        notices[0][0] if notices else None for notices in expected
    ]
    assert [set(notices) for notices in actual["notices"]] == [
        set(notices) for notices in expected
    ]
