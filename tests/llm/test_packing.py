"""Tests for sequence packing: lossless token round trips and sum-of-squares bin packing."""

import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from judgeworks.llm import queries
from judgeworks.llm.packing import assemble_sequences, pack_documents
from judgeworks.llm.sum_of_squares import Piece, SumOfSquaresPacker, pack_stream
from judgeworks.llm.tokenising import Encoder
from tests.llm.corpora import make_df, prose


def tokenizer_path(name=queries.TOKENIZER_NAME):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(texts, name=queries.TOKENIZER_NAME):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [*"aeΣİß12.'\t\n\r\x0b\x1c\x00\x85\xa0\u0301\u2003🙂漢"]
    fragments += ["  ", " ", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1000)]
    texts.append("a \x01 b\x01")
    encoded = Encoder(Path(tokenizer_path(name)).read_text(encoding="utf-8")).encode(
        pa.array(texts)
    )
    assert [ids.tolist() for ids in encoded] == reference_token_ids(texts, name)


def test_tokens_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    texts = [None, "", "a " * 2047, "a " * 4096]
    texts += [prose(rng, rng.randrange(900)) for _ in range(60)]
    pieces = queries.pack_with_checksums(make_df(spark, enumerate(texts)))
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces, pad_id=7).collect()
    }
    restored = defaultdict(list)
    expected = [[*ids, 1] for ids in reference_token_ids(texts)]
    for piece in sorted(pieces.collect()):
        ids = sequences[piece.sequence_id].ids[
            4 * piece.offset : 4 * (piece.offset + piece.length)
        ]
        assert (piece.start, piece.ids_crc32) == (
            len(restored[piece.doc_id]),
            zlib.crc32(ids),
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        restored[piece.doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(restored.values()) == expected
    assert len(sequences) == -(-sum(map(len, expected)) // 2048)
    assert {len(row.ids) for row in sequences.values()} == {4 * 2048}


def test_packing_is_independent_of_row_order(spark):
    rng = random.Random(2)
    rows = [(i % 90, prose(rng, rng.randrange(40))) for i in range(100)]

    def pack_and_collect(documents):
        packed_df = pack_documents(
            documents, tokenizer_path(), 1, 64, documents_per_stream=40
        )
        return sorted(packed_df.collect())

    pieces = pack_and_collect(make_df(spark, rows))
    assert pieces == pack_and_collect(make_df(spark, rows[::-1]).repartition(3))
    assert len({(piece.sequence_id, piece.offset) for piece in pieces}) == len(pieces)


def test_placement_minimises_sum_of_squares():
    rng = random.Random(3)
    packer = SumOfSquaresPacker(30)

    def placement_cost(level, size):
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + size] += 1
        return (counts[1:-1] ** 2).sum()

    for size in rng.choices(range(1, 31), k=1000):
        levels = [
            level
            for level in range(30 - size, -1, -1)
            if packer.counts[level] or not level
        ]
        assert packer.best_level(size) == min(
            levels, key=lambda level: placement_cost(level, size)
        )
        packer.place(Piece(0, size, 0, np.zeros(size)))


def test_short_documents_are_not_split_when_top_up_is_disabled():
    sizes = random.Random(4).choices(range(1, 60), k=5000)
    documents = [Piece(i, size, 0, np.zeros(size)) for i, size in enumerate(sizes)]
    windows = list(pack_stream(documents, 100, max_open=1000, top_up=False))
    assert Counter(len(piece.ids) for window in windows for piece in window) == Counter(
        sizes
    )
    assert sum(sizes) / (100 * len(windows)) > 0.99


def test_open_windows_stay_bounded_when_no_documents_fit_together():
    documents = iter([Piece(i, 60, 0, np.zeros(60)) for i in range(1000)])
    next(pack_stream(documents, 100, max_open=50, top_up=True))
    assert next(documents).doc_id == 50
