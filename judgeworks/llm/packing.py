"""Sequence packing: tokenise documents and pack them into fixed-length training sequences.

Documents are hash-partitioned into *streams* of bounded size, and one task packs each stream with
the online sum-of-squares bin packing algorithm. The result is independent of input row order and
partitioning, so a retried task produces the same sequences.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from judgeworks.llm.corpus import document_key
from judgeworks.llm.sum_of_squares import Piece, Window, pack_stream
from judgeworks.llm.texts import (
    Batches,
    split_into_blocks,
    map_arrow_columns,
    sanitised_text,
)
from judgeworks.llm.tokenising import TOKEN_DTYPE, Encoder, encoder_for

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint, ids binary"
)
_PIECES_PER_BATCH = 1024


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    capacity: int = 2048,
    top_up: bool = True,
    documents_per_stream: int = 8192,
    max_open: int = 8192,
) -> DataFrame:
    """Pack ``(doc_id, text)``, each followed by ``eos_id``, into sequences of ``capacity`` tokens.

    A document is split only if it exceeds ``capacity`` or, with ``top_up``, to fill the windows
    still open at the end of its stream. With ``top_up``, each stream has at most one padded
    sequence. A task holds at most ``max_open`` open windows.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id`` (unique but not consecutive), its ``offset`` in that
    sequence, and the token ``ids`` as little-endian 32-bit integers. A null or empty text yields
    only ``eos_id``. Every input row is packed, including rows with null or duplicate ids.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def pack_partition(batches: Batches) -> Iterator[Sequence]:
        tokenised = _tokenise_batches(
            batches, encoder_for(tokenizer_broadcast.value), eos_id
        )
        windows = pack_stream(tokenised, capacity, max_open, top_up)
        rows = _iter_piece_rows(windows, first_id=TaskContext.get().partitionId() << 32)
        while batch := list(islice(rows, _PIECES_PER_BATCH)):
            yield [pa.array(column) for column in zip(*batch)]

    n_streams = max(1, math.ceil(documents.count() / documents_per_stream))
    doc_hash = xxhash64(*document_key())
    streams = (
        documents.select("doc_id", sanitised_text(), doc_hash.alias("turn"))
        .repartitionById(n_streams, pmod("turn", lit(n_streams)).cast("int"))
        .sortWithinPartitions("turn", "doc_id")
    )
    return map_arrow_columns(streams, pack_partition, _PIECE_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, offsets, ids)``, padded to ``capacity``.

    ``offsets`` holds the start position of each piece, which is needed to build attention masks.
    """
    padding_hex = repeat(
        lit(np.array(pad_id, TOKEN_DTYPE).tobytes().hex()), col("n_padding")
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        )
        .withColumn("n_padding", (capacity - col("n_tokens")).cast("int"))
        .select(
            "sequence_id",
            "n_tokens",
            col("pieces.offset").alias("offsets"),
            concat(concatenated_ids, unhex(padding_hex)).alias("ids"),
        )
    )


def _tokenise_batches(
    batches: Batches, encoder: Encoder, eos_id: int
) -> Iterator[Piece]:
    eos_token = np.array([eos_id], TOKEN_DTYPE)
    for block in split_into_blocks(batches, 4 << 20):
        for doc_id, ids in zip(
            block["doc_id"].to_pylist(), encoder.encode(block["text"])
        ):
            yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, eos_token]))


def _iter_piece_rows(windows: Iterable[Window], first_id: int) -> Iterator[tuple]:
    for sequence_id, window in enumerate(windows, first_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
