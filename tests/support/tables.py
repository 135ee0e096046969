"""Small input tables for tests. All names and texts, including the malformed ones, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from itertools import takewhile
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rostrum.schemas import LIST_COLUMNS, TEXT_COLUMNS
from rostrum.sources.exports import HEADER

_TEXT_COLUMN_TYPES = dict.fromkeys(TEXT_COLUMNS, pa.string())

_SCHEMAS = {
    "speeches": {"speech_id": pa.int64(), **_TEXT_COLUMN_TYPES},
    "speech_corrections": {
        "correction_id": pa.int64(),
        "speech_id": pa.int64(),
        "issued_at": pa.timestamp("us", "UTC"),
        "change_kind": pa.string(),
        **_TEXT_COLUMN_TYPES,
    },
    "export_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_no": pa.int32(),
        "raw_line": pa.string(),
    },
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    **{
        name: dict.fromkeys(columns, pa.string())
        for name, columns in LIST_COLUMNS.items()
    },
}

_WORDS = [
    *"budget debts taxes army navy border river forest clinic nurse school bridge port rail farm grain".split(),
    *"quickly slowly therefore minister ministry taxation armies debts. u.s.a. 1999 abc ΟΔΟΣ χρέος «φύση»".split(),
    *[
        "𐐀𐐁𐐂𐐃",
        "ｚｅｂｒａ",
        "😀😀😀",
        "cafés",
        "no break",
        "�lost",
        "İstanbul",
        "....",
    ],
]
_SEPARATORS = [" "] * 12 + [
    ", ",
    ". ",
    " of ",
    "\t",
    "\n",
    "\r\n",
    ' "',
    "\\",
    "_",
    "-",
    "  ",
    " a ",
]
_MEMBERS = ["chair"] * 6 + [
    "anna vera",
    "Anna Vera",
    "anna vera ",
    "bo (jr) lind",
    "",
    "𐐨ra",
    "ｚed",
    "kim",
    None,
]
_PARTIES = ["blue"] * 4 + ["red", "red (new)", "red, blue and green", "Blue", "", None]
_DATES = [
    *(
        f"{day}/{year}"
        for day in ("01/02", "1/2", "30/11")
        for year in (1988, 1999, 2000, 2007, 2008, 2009, 2010)
    ),
    *[
        "29/02/2016",
        "28/02/2017",
        "01/01/2018",
        "31/02/2008",
        "29/02/2009",
        "2009",
        "1.2.2010",
        "01/02/0001",
    ],
    *[
        "31/12/9999",
        "01/02/0000",
        "1/2/12009",
        "2009-02-01",
        "01/02/09",
        "01/02/2009 ",
        "01/02/2009\n",
        "٢٠٠٩",
    ],
    *["", "--", None],
]

EXPORT_LINES = [
    HEADER,
    "kim,1/2/2009,blue,Plain text,plain text",
    "kim,1/2/2009,blue,Plain text,plain text",
    '"kim","01/02/2009","red, blue and green","Say \\"no\\" \\\\ \\n","ends in \\\\"',
    " kim , 2009 ,,back\\slash\\\\, kept\x85",
    'kim,"","",,"x"',
    ",1/2/2009,blue,No speaker,no speaker",
    'kim,1/2/2009,blue,No clean text,""',
    ",,,,",
    "",
    " ",
    HEADER,
    HEADER + " ",
    "kim,1/2/2009,blue,too few",
    "kim,1/2/2009,blue,too,many,fields",
    "kim,1/2/2009,blue,trailing,comma,",
    'kim,1/2/2009,blue,"left open,text',
    'closed here",text',
    'kim,1/2/2009,blue,text,"escaped end\\"',
    'kim,1/2/2009,blue,"doubled ""quote""",text',
    'kim,1/2/2009,blue,stray"quote,text',
    'kim,1/2/2009,blue, "space first",text',
    'kim,1/2/2009,blue,five,fields,"then open',
    'kim,1/2/2009,blue,"' + 'long \\" ' * 30_000 + '",long',
]


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write every input table to a folder. Tables not passed in ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in _SCHEMAS:
        write_table(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def write_table(file: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(_SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        file,
    )


def make_topic_speeches() -> list[tuple]:
    """Generate speeches that each use one of three topic vocabularies, with a topic shift between two eras.

    Also includes an empty speech and one that is the only speech in its era.
    """
    rng, speeches = random.Random(11), []
    for speech_id in range(300):
        year, topics = (
            (1995, ["army", "money"])
            if speech_id < 150
            else (2000, ["money", "health"])
        )
        topic = rng.choice(topics)
        text = " ".join(f"{topic}{rng.randrange(30)}" for _ in range(40))
        speeches.append(
            (
                speech_id,
                f"member {speech_id % 7}",
                f"{speech_id % 9 + 1}/3/{year}",
                "blue",
                text,
                text,
            )
        )
    return [
        *speeches,
        (300, "mute", "1/3/1995", None, "", ""),
        (301, "last", "1/3/2020", None, "army1", "army1"),
    ]


def get_topic(text: str) -> str:
    """Return the topic of a synthetic text, which is the alphabetic prefix of its first word."""
    return "".join(takewhile(str.isalpha, text))


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table. The vocabulary is kept small to produce many tied scores."""
    rng = random.Random(seed)

    def make_text() -> str | None:
        if rng.random() < 0.12:
            return rng.choice(
                [None, "", " ", "a, b!", '""', "\\", "hear hear", "hear hear"]
            )
        words = [
            rng.choice(_WORDS) if rng.random() < 0.7 else f"rare{rng.randrange(150)}"
            for _ in range(45)
        ]
        return "".join(
            word + rng.choice(_SEPARATORS)
            for word in words[: rng.choice([1, 2, 3, 5, 8, 45])]
        )

    def make_record() -> tuple:
        return (
            rng.choice(_MEMBERS),
            rng.choice(_DATES),
            rng.choice(_PARTIES),
            make_text(),
            make_text(),
        )

    speeches = [(i * 97 - 500, *make_record()) for i in range(300)]
    speeches += [
        (2**62, *speeches[5][1:]),
        (2**62 + 1, "mute", "01/02/2008", "silent party", "Ah!", "ah"),
        (2**62 + 2, "mute", "01/02/2010", "silent party", None, ""),
        (
            2**62 + 3,
            "loner",
            "01/02/2003",
            "one-seat party",
            "Unheard phrases",
            "unheard phrases",
        ),
        (
            2**62 + 4,
            "chair",
            "01/02/2009",
            "blue",
            "Budget, debts army " * 20_000,
            "budget debts army " * 20_000,
        ),
        *(
            (
                2**62 + 5 + n,
                "kim",
                "5/5/2000",
                "red",
                "Navy fleet",
                f"navy fleet dock{n % 2}",
            )
            for n in range(7)
        ),
    ]

    corrections = []
    for correction_id in range(120):
        speech_id = rng.choice(
            [speeches[0][0], rng.choice(speeches[:40])[0], 50_000 + rng.randrange(8)]
        )
        issued_at = datetime(2021, 1, 1, tzinfo=UTC) + timedelta(
            seconds=rng.randrange(4)
        )
        change_kind = rng.choice(
            ["put"] * 6 + ["withdraw"] * 3 + ["PUT", "amend", None]
        )
        corrections.append(
            (
                correction_id,
                speech_id,
                issued_at if correction_id % 17 else None,
                change_kind,
                *make_record(),
            )
        )
    corrections += corrections[::5]
    rng.shuffle(corrections)

    files = ["a.csv", "_b c+d%20=é.csv", "007"]
    lines = [
        (name, i + 1, line) for name in files for i, line in enumerate(EXPORT_LINES)
    ] + [("none.csv", 1, HEADER)]

    vectors = [[rng.gauss(i % 3, 1) for _ in range(64)] for i in range(60)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 63,
        [1.0] * 65,
        *([value] + [1.0] * 63 for value in (None, float("nan"), float("-inf"))),
    ]
    embeddings = [
        (vec_id, vector, vec_id % 3)
        for vec_id, vector in enumerate(vectors + vectors[:9] + invalid_vectors)
    ]
    embeddings += [
        (100, vectors[0], None),
        (101, vectors[1], -5),
        (102, vectors[2], 8),
        (103, vectors[2], 8),
    ]

    rules = [
        ("suffix", "ly"),
        ("suffix", "ly"),
        ("exact", "therefore"),
        ("prefix", "minist"),
        ("substring", "ool"),
    ]
    rules += [
        ("suffix", "𐐪𐐫"),
        ("exact", "a.my"),
        ("prefix", "(*["),
        ("suffix", "\\E"),
        ("regex", ".*"),
    ]
    return {
        "speeches": speeches,
        "speech_corrections": corrections,
        "export_lines": [(line_id, *line) for line_id, line in enumerate(lines)],
        "embeddings": embeddings,
        "documents": [(doc_id, make_text()) for doc_id in range(3, 110)],
        "stop_rules": [(name, *rule) for name in ("keyword", "topic") for rule in rules]
        + [("other", "prefix", "")],
        "theme_lexicon": [
            *(
                ("economy", entry)
                for entry in ("budget", "budget", "debts", "tax", "taxes", "port")
            ),
            *(
                ("defence", entry)
                for entry in ("army", "arm", "navy", "port", "Border")
            ),
            *(("environment", entry) for entry in ("river", "fores.", "«φύση»")),
            ("Rail & road", "rail"),
            ("anything", ""),
        ],
        "tracked_parties": [("blue",), ("blue",), ("red (new)",), ("nobody",)],
        "tracked_leaders": [("chair",), ("chair",), ("anna vera",), ("loner",)],
        "name_fragments": [
            ("vera", "anna"),
            ("(jr)", "bo"),
            ("mu", "te"),
            ("mu", "te"),
            ("k.m", "k"),
        ],
    }
