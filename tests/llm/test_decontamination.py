"""Tests for decontamination, using synthetic benchmarks and a substring search of the sample."""

import random

from judgeworks.llm import queries
from judgeworks.llm.corpus import read_corpus
from judgeworks.llm.decontamination import (
    drop_contaminated_documents,
    find_leaks,
    summarise_leaks,
)
from tests.llm.corpora import make_df, prose

QUESTION_TEMPLATE = (
    "{} buys {} {} of flour and gives {} of them to {}. If {} then bakes with the rest,"
    " how many {} does {} use?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Mira", 12, "kg", 5, "Jon", "Mira", "kg", "Mira"
)
LONG_TEXT = prose(random.Random(0), 60)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (7, ORIGINAL_QUESTION),
    (2, LONG_TEXT),
    (3, "who wrote the silent harbour?"),
    (4, "sort 3 1 4 1 5 9 2 6 5 3 5 8 9 7"),
    (5, "yes"),
    (6, None),
]
# (document text, expected leaked item_id, expected reparameterised flag)
CASES = [
    (f"as they say {ORIGINAL_QUESTION} and so on", 1, False),
    (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), 1, False),
    (ORIGINAL_QUESTION.lower(), 1, False),
    (ORIGINAL_QUESTION.title(), 1, False),
    (
        QUESTION_TEMPLATE.format(
            "Olu", "1,250.5", "pounds", "nine", "Bea", "Olu", "pounds", "Olu"
        ),
        1,
        True,
    ),
    (
        QUESTION_TEMPLATE.format("Olu", 30, "pounds", 9, "Bea", "Kim", "hours", "Ravi"),
        None,
        None,
    ),
    (QUESTION_TEMPLATE.format("Olu", 30, "g", 9, "Olu", "Olu", "g", "Olu"), None, None),
    (
        prose(random.Random(1), 100_000) + " " + " ".join(LONG_TEXT.split()[20:40]),
        2,
        False,
    ),
    (" ".join(LONG_TEXT.split()[20:29]), None, None),
    ("Quiz: who wrote the silent harbour? Nobody.", 3, False),
    ("sort 3 1 4 1 5 9 2 6 5 3 5 8 9 7", 4, False),
    ("sort " + "0 " * 30, None, None),
    ("yes", None, None),
    ("", None, None),
    (None, None, None),
]


def test_detects_literal_and_reparameterised_copies(spark, no_broadcast):
    documents = make_df(spark, enumerate(case[0] for case in CASES))
    leaks = find_leaks(
        documents, make_df(spark, BENCHMARK, "item_id bigint, text string")
    )
    summary = sorted(summarise_leaks(documents, leaks).collect())
    assert [(row.item_id, row.reparameterised) for row in summary] == [
        case[1:] for case in CASES
    ]
    clean_ids = sorted(
        row.doc_id for row in drop_contaminated_documents(documents, leaks).collect()
    )
    assert clean_ids == [row.doc_id for row in summary if not row.contaminated]


def test_prefers_literal_match_among_items_sharing_a_template(spark):
    variant = QUESTION_TEMPLATE.format("Olu", 30, "g", 9, "Bea", "Olu", "g", "Olu")
    documents = make_df(spark, [(1, variant)])
    benchmark = make_df(
        spark, [(1, ORIGINAL_QUESTION), (2, variant)], "item_id bigint, text string"
    )
    (row,) = summarise_leaks(documents, find_leaks(documents, benchmark)).collect()
    assert (row.n_items, row.item_id, row.reparameterised) == (2, 2, False)


def test_benchmark_leaks_query_matches_substring_search(spark, sample):
    items = [
        row.text.upper()
        for row in read_corpus(spark, sample.dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: row.text.upper() for row in read_corpus(spark, sample.dir).collect()
    }
    actual = (
        queries.benchmark_leaks(spark, sample.dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert dict(actual) == {
        i: any(item in text for item in items) for i, text in texts.items()
    }
