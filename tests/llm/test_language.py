"""Tests for language identification: code lengths vs. a reference coder, and held-out accuracy."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from judgeworks.llm import queries
from judgeworks.llm.context_tree import ContextTree, extract_ngrams
from judgeworks.llm.corpus import balanced_sample, read_corpus
from judgeworks.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from judgeworks.llm.texts import Texts
from tests.llm.corpora import make_df, prose

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"


def iter_byte_contexts(texts, order):
    for text in texts:
        padded = b"\xff" * order + text.encode()
        for pos in range(order, len(padded)):
            yield padded[pos], [
                padded[pos - depth : pos] for depth in range(order, -1, -1)
            ]


def reference_code_lengths(train_texts, texts, order):
    context_counts = defaultdict(Counter)
    for byte, contexts in iter_byte_contexts(train_texts, order):
        for context in contexts:
            context_counts[context][byte] += 1
    for byte, contexts in iter_byte_contexts(texts, order):
        probability, excluded = 1.0, set()
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            probability *= (counts[byte] or len(counts)) / total
            if counts[byte]:
                break
            excluded |= counts.keys()
        else:
            probability /= 256 - len(excluded)
        yield -math.log2(probability)


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference(order):
    rng = random.Random(order)
    train_texts = [prose(rng, 200), "", "a"]
    texts = [prose(rng, 60), "", "é", "zz🙂 ae"]
    ngram_counts = np.unique(
        extract_ngrams(Texts.of(pa.array(train_texts)), order), return_counts=True
    )
    tree = ContextTree(*ngram_counts, order)
    ngrams = extract_ngrams(Texts.of(pa.array(texts)), order)
    assert tree.bits(ngrams) == pytest.approx(
        list(reference_code_lengths(train_texts, texts, order))
    )
    for ngram in ngrams[:20]:
        assert np.exp2(
            -tree.bits((ngram >> 8 << 8) + np.arange(256))
        ).sum() == pytest.approx(1)


def test_held_out_accuracy(spark, sample):
    predictions = queries.language_id(spark, sample.dir)
    rows = predictions.join(read_corpus(spark, sample.dir), "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_classifies_on_full_text_and_filters_out_unknown_languages(spark):
    rng = random.Random(0)
    alphabets = {"aa": "aeinst", "bb": "aouklm", None: "xyz"}
    train_rows = [
        (i, prose(rng, 300, alphabets[lang]), lang)
        for i, lang in enumerate([*alphabets] * 5)
    ]
    model = fit_language_model(
        make_df(spark, [*train_rows, (99, None, "cc")], LABELLED_SCHEMA)
    )
    assert list(model.trees) == ["aa", "bb"]
    mixed_text = prose(rng, 100_000, alphabets["aa"]) + prose(
        rng, 150_000, alphabets["bb"]
    )
    texts = [
        prose(rng, 50, alphabets["aa"]).upper(),
        mixed_text,
        None,
        "",
        "12 ?! 🙂",
        "καλημέρα",
    ]
    documents = make_df(spark, enumerate([*texts, prose(rng, 50, alphabets["bb"])]))
    predictions = sorted(identify_language(documents, model).collect())
    assert [row.lang_pred for row in predictions[:5]] == [
        "aa",
        "bb",
        "und",
        "und",
        "und",
    ]
    # The mixed-language and Greek texts are filtered out because neither model compresses them.
    assert [row.doc_id for row in filter_by_language(documents, model).collect()] == [
        0,
        6,
    ]
    assert [
        row.doc_id for row in filter_by_language(documents, model, ["bb"]).collect()
    ] == [6]


def test_balanced_sample_retains_rare_language(spark):
    rows = [(i, "", "rare" if i < 20 else "common") for i in range(5000)]
    sampled = balanced_sample(
        make_df(spark, rows, LABELLED_SCHEMA), "lang", 100
    ).collect()
    assert Counter(row.lang for row in sampled) == {"rare": 20, "common": 80}
