"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Null, empty, blank and one-word texts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (9004, "word"),
    (9005, "a row that comes twice 🙂"),
    (9005, "a row that comes twice 🙂"),
    (9005, "another text under that id"),
    (None, "a text without any id"),
]
# Names that collide with the operators' intermediate columns.
COLLIDING_COLUMN_NAMES = [
    "id",
    "variant",
    "row",
    "guess",
    "spans",
    "key",
    "root",
    "copy",
    "a.b",
]


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Build a DataFrame from rows via Arrow, so that reading it needs no Python worker."""
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in names]
    return spark.createDataFrame(
        pa.table(dict(zip(names, map(pa.array, columns)))), schema
    )


def prose(rng: random.Random, n_words: int, letters: str = "aeinorstuéß") -> str:
    """Generate sentences of random words, with a few sentences per line."""
    words, is_sentence_start = [], True
    for _ in range(n_words):
        word = "".join(rng.choices(letters, k=rng.randint(2, 8)))
        separator = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        words.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = "." in separator
    return "".join(words).strip()


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        new_word = f"w{rng.randrange(10**6)}"
        words[index : index + 1] = rng.choice(
            [[new_word], [words[index], new_word], []]
        )
    return " ".join(words)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate low-quality text: a navigation menu, all-caps exclamations or symbol noise."""
    text = prose(rng, n_words)
    return rng.choice(
        [
            text.replace(" ", " | "),
            text.upper().replace(" ", "!! "),
            text.replace(" ", "$$$ "),
        ]
    )
