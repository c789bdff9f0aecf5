"""Tests for line labelling: text statistics, Viterbi decoding and held-out predictions."""

import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from judgeworks.llm import queries
from judgeworks.llm.chain_crf import ChainCrf, fit_chain_crf
from judgeworks.llm.corpus import read_corpus
from judgeworks.llm.line_quality import (
    fit_line_model,
    label_lines,
    build_spliced_examples,
    strip_boilerplate,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_df, junk, prose

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    text = text or ""
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeats = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols, failed = sum(map(text.count, "#*$%&|<>")), len(words) < max(
        50, 2 * len(repeats)
    )
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeats),
        failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "é🙂", "#|", " ", " ", "\n", "\r\n", "\x0b", "\xa0", "\x00"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    rows = [
        *enumerate([*texts, "x x x x", "x y", "x y", prose(rng, 250_000)]),
        *EDGE_CASE_ROWS,
    ]
    actual = (
        label_lines(make_df(spark, rows), None)
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == Counter(
        (i, *reference_counts(text)) for i, text in rows
    )


def test_query_matches_reference_counts_and_quality_labels(spark, sample):
    result = queries.line_quality(spark, sample.dir).join(
        read_corpus(spark, sample.dir), "doc_id"
    )
    rows = result.join(
        read_corpus(spark, sample.dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        tuple(row[name] for name in COUNT_COLUMNS) == reference_counts(row.text)
        for row in rows
    )
    assert not any(row.kept and row.base_failed for row in rows)
    rated = [row for row in rows if row.quality is not None and not row.base_failed]
    assert np.mean([row.kept == row.quality for row in rated]) > 0.98


def test_labels_boilerplate_in_unseen_mixed_documents(spark):
    rng = random.Random(1)
    train_df = make_df(spark, [(i, (junk, prose)[i % 2](rng, 400)) for i in range(60)])
    ratings = make_df(
        spark, [(i, i % 2) for i in range(60)], "doc_id bigint, quality int"
    )
    model = fit_line_model(build_spliced_examples(train_df, ratings))

    def make_document(layout):
        generators = {"c": prose, "b": junk, " ": lambda *_: ""}
        return "\n".join(
            generators[kind](rng, 40).replace("\n", " ") for kind in layout
        )

    test_df = make_df(
        spark, [(1, make_document("bcccc cccbb")), (2, make_document("cbbbbbc"))]
    )
    article, menu = sorted(label_lines(test_df, model).collect())
    assert (article.boilerplate_lines, article.kept) == ([0, 9, 10], True)
    assert (menu.boilerplate_lines, menu.kept, menu.base_failed) == (
        [1, 2, 3, 4, 5],
        False,
        False,
    )


def test_strip_boilerplate_removes_exactly_the_labelled_lines(spark):
    rng = random.Random(2)
    line_labels = [rng.choices([True, False], k=8) for _ in range(20)]
    texts = [
        "\n".join(
            (prose if is_content else junk)(rng, 30).replace("\n", " ")
            for is_content in layout
        )
        for layout in line_labels
    ]
    examples = make_df(
        spark, zip(texts, line_labels), "text string, is_content array<boolean>"
    )
    model = fit_line_model(examples)
    texts += [
        f"\n{texts[0]}\r\n\n \n{texts[1]}\n",
        *(text for _, text in EDGE_CASE_ROWS),
    ]
    documents = make_df(spark, enumerate(texts)).selectExpr("*", "-doc_id AS content")
    boilerplate = dict(
        label_lines(documents, model).select("doc_id", "boilerplate_lines").collect()
    )

    def strip_lines(i, text):
        return "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in boilerplate[i]
        )

    expected = [(i, text and strip_lines(i, text), -i) for i, text in enumerate(texts)]
    assert sum(map(len, boilerplate.values())) > 50
    assert sorted(map(tuple, strip_boilerplate(documents, model).collect())) == expected


def test_training_examples_are_deduplicated_by_doc_id(spark):
    documents = make_df(spark, [(1, "first\nsecond"), (1, "other"), (1, None)] * 500)
    ratings = make_df(spark, [(1, 1)] * 3, "doc_id bigint, quality int")
    assert build_spliced_examples(documents, ratings).collect() == [
        ("first\nsecond", [True, True])
    ]


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(0)
    model = ChainCrf(rng.normal(size=3), 0.2, 2 * rng.normal(size=(2, 2)))
    bounds = np.cumsum([0, *rng.integers(0, 8, 40)])
    features = rng.normal(size=(bounds[-1], 3))
    emissions = model.emissions(features)
    labels = model.decode(features, bounds)

    def score_path(start, path):
        transition_score = sum(model.moves[step] for step in pairwise(path))
        return transition_score + sum(
            emissions[row, label] for row, label in enumerate(path, start)
        )

    for start, end in pairwise(bounds):
        best_score = max(
            score_path(start, path) for path in product((0, 1), repeat=end - start)
        )
        assert score_path(start, labels[start:end]) == pytest.approx(best_score)


def test_crf_outperforms_independent_row_classification():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 200).repeat(10)
    bounds = np.arange(0, 2001, 40)
    x_train, x_test = (labels[:, None] + rng.normal(size=(2000, 1)) for _ in range(2))
    decoded = fit_chain_crf(x_train, labels, bounds).decode(x_test, bounds)
    assert np.mean(decoded == labels) > np.mean((x_test[:, 0] > 0.5) == labels) + 0.1
