"""Synthetic test documents with injected duplicates, shared passages and edge cases."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Names that the operators use internally for temporary columns.
CLASHING_COLUMNS = tuple(
    "key _key _finding _result _turn _cut _cuts _place block rest row leaf words".split()
)

SHORT_ITEMS = (
    "solitary",
    "Two words",
    "just three words",
    "this one has six of them",
    "a b c d e f g h i j k l",
)


def prose(seed: int | str, num_words: int) -> list[str]:
    """Generate random words, varied enough that different seeds share no phrase."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiéklmnop", k=rng.randint(2, 6)))
        for _ in range(num_words)
    ]


def edited(words: list[str], seed: int | str, num_edits: int) -> list[str]:
    """Return a copy with ``num_edits`` randomly chosen words replaced."""
    result = list(words)
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    for i, word in zip(positions, prose(f"new{seed}", num_edits), strict=True):
        result[i] = word
    return result


def benchmark_items() -> list[tuple[int | None, str | None]]:
    """Return long, short, overlapping and duplicate benchmark items, plus some with a null id or no words."""
    long_items = [
        (item_id, " ".join(prose(f"item{item_id}", 30))) for item_id in (2, 10, 11)
    ]
    overlapping_item = (100, " ".join([*prose("item2", 30)[10:], *prose("tail", 9)]))
    edge_cases = [
        (None, " ".join(prose("nameless", 14))),
        (20, None),
        (21, " -- "),
        (22, "ho " * 20),
        long_items[0],
    ]
    return [*long_items, overlapping_item, *enumerate(SHORT_ITEMS, 30), *edge_cases]


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows with ids in random order."""
    base = prose("base", 120)
    passage = prose("passage", 70)
    item = prose("item2", 30)
    chain = prose("chain", 400)
    word_lists = [
        *(prose(seed, 19 + seed) for seed in range(12)),
        *[base] * 12,
        *(edited(base, seed, 1 + seed % 5) for seed in range(40)),
        *(chain[start : start + 100] for start in range(0, 300, 9)),
        *(
            [*prose(f"a{seed}", seed), *passage[seed:], *prose(f"b{seed}", 60)]
            for seed in (0, 5, 20, 21)
        ),
        [*passage[:55], "between", *passage[15:], *passage],
        prose("edge", 14),
        prose("edge", 12),
        prose("edge", 11),
        *(
            [*prose(f"c{size}", 7), *item[3 : 3 + size], *prose(f"d{size}", 40)]
            for size in (12, 13, 14, 27)
        ),
        *([*item[:13], *prose(f"e{size}", size)] for size in (247, 248)),
        [*prose("item10", 30), "and", *prose("item11", 30)[5:20], *item[17:]],
        prose("nameless", 14),
        ["ho"] * 60,
        prose("loop", 9) * 4,
        prose("very long", 150_000),
    ]
    texts = [
        *(" ".join(words) for words in word_lists),
        " ".join(base).upper(),
        "\t".join(base) + "\r\n",
        ", ".join(item).replace("a", "A"),
        "Solitary? No: two-words, JUST three words; this one has six of these. A b c d e f g h i j k l m",
        *(
            f"Posted by {name} on 3 May\n{' '.join(prose(name, 30))}\n\nShare this page"
            for name in prose("names", 8)
        ),
        "Share this page",
        *(
            None,
            None,
            "",
            "",
            " \n\t\v\f\r ",
            "one",
            "ONE",
            "one two",
            "12 34 !?",
            "x" * 200_000,
        ),
        "same\n \nsame\n \nsame \n#*$%&|<>",
        "no break \U0001f600\U0001f600 é Kelvin \x00 \x1c it's 'll <|endoftext|> 中文",
    ]
    ids = random.Random(1).sample(range(-50, 5000), len(texts))
    rows = list(zip(ids, texts, strict=True))
    duplicate_text = " ".join(prose("twin", 60))
    null_id_rows = [(None, duplicate_text), (None, "alone"), (None, None)]
    return [
        *rows,
        rows[3],
        rows[20],
        (ids[0], duplicate_text),
        (ids[0], f"{duplicate_text} more"),
        *null_id_rows,
    ]


def write_corpus(
    corpus_dir: Path, rows: list[tuple[int | None, str | None]], items: list[tuple]
) -> str:
    """Write ``documents`` and ``benchmark``. The documents include null values and extra columns with colliding names."""
    indices = range(len(rows))
    documents = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        "lang": pa.array([["en", "fr", None][i % 3] for i in indices], pa.string()),
        "source": pa.array([["web", None][i % 2] for i in indices], pa.string()),
        "n_chars": pa.array(
            [text and len(text) or None for _, text in rows], pa.int64()
        ),
        **{
            name: pa.array([name for _ in indices], pa.string())
            for name in CLASHING_COLUMNS
        },
    }
    pq.write_table(pa.table(documents), corpus_dir / "documents.parquet")
    ids, texts = ([item[column] for item in items] for column in range(2))
    benchmark = {
        "item_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    pq.write_table(pa.table(benchmark), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def read_rows(corpus_dir: str, table: str = "documents") -> list[tuple]:
    """Read a table as a list of ``(id, text)`` tuples."""
    columns = pq.read_table(Path(corpus_dir, f"{table}.parquet")).columns
    return list(zip(columns[0].to_pylist(), columns[1].to_pylist(), strict=True))
