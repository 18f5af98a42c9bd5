"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})

# Names that operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "_key",
    "_value",
    "count",
    "place",
    "piece",
    "first",
    "statistics",
    "a.b",
)

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po ra si tu ve wo zy".split()


def prose(seed: int, words: int = 120) -> str:
    """Generate synthetic text with English stop words and a few sentences per line."""
    rng, parts = random.Random(seed), []
    for _ in range(words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = (
            rng.choice(["the", "of", "and", "a", "is"])
            if rng.random() < 0.3
            else pseudoword
        )
        parts += [word, rng.choices([" ", ". ", ".\n"], [24, 2, 1])[0]]
    return "".join(parts[:-1])


def make_near_duplicate(text: str, seed: int, edits: int = 1) -> str:
    """Return a near duplicate of ``text`` with ``edits`` random words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (900, None, "odd"),
    (901, "", None),
    (902, " \t\n\x0b\x0c\r ", "odd"),
    (903, "One", "odd"),
    (904, "ÉCOLE İİ Straße \N{KELVIN SIGN}elvin 😀 \x00 ▁ 漢字\r\n\nlast", None),
    (905, prose(905, 30_000), "odd"),
    (906, "z" * 50_000, "odd"),
    (907, prose(907), "odd"),
    (907, prose(907), "odd"),
    (907, prose(908), "other"),
    (None, prose(907), "odd"),
    (None, prose(909), None),
    (-(2**63), "least id", "odd"),
]


def make_document_rows(
    texts: Iterable[str | None], source: str = "site"
) -> list[tuple]:
    return [(doc_id, text, source) for doc_id, text in enumerate(texts)]


def corpus(spark: SparkSession, input_rows: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text, source) DataFrame with extra columns to expose name collisions."""
    records = [dict(zip(SCHEMA.names, row)) for row in input_rows]
    documents_df = spark.createDataFrame(
        pa.Table.from_pylist(records, SCHEMA)
    ).coalesce(2)
    return documents_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_extra_columns_preserved(df: DataFrame) -> None:
    extra_columns_df = df.select(*(F.col(f"`{name}`") for name in CONFLICTING_COLUMNS))
    assert tuple(extra_columns_df.first()) == CONFLICTING_COLUMNS


def brute_force_components(
    ids: Sequence, values: Sequence, has_edge: Callable[..., bool]
) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    labels = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if labels[i] != labels[j] and has_edge(values[i], values[j]):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labelled_ids = [
        (label, doc_id) for label, doc_id in zip(labels, ids) if doc_id is not None
    ]
    min_id_by_label = dict(sorted(labelled_ids, key=lambda pair: -pair[1]))
    return [min_id_by_label.get(label) for label in labels]


def physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out
