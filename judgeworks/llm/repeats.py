"""Suffix-array deduplication: remove every substring that already occurs earlier in the corpus.

A *window* is a substring of ``length`` bytes within one document. The search is exact and global:

1. Each window is assigned an anchor that depends only on its bytes. Anchors are counted without
   shuffling the text, and a window with a unique anchor cannot be a duplicate.
2. The remaining windows are extracted as pieces and partitioned by anchor, so equal windows land
   in the same shard. Identical pieces are deduplicated both before and after the shuffle: only the
   earliest keeps its bytes, so a passage costs one piece however many copies it has.
3. Each shard's suffixes are sorted by external induced sorting. Adjacent suffixes with a common
   prefix of ``length`` bytes are equal windows, and all but the earliest are duplicates.

A row's target partition can depend on its batch, so documents are sorted within partitions first.
This keeps the shuffle deterministic when a task is retried.
"""

import math
from collections.abc import Iterator, Sequence
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    get,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    rank,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)

from judgeworks.llm.anchors import Anchoring
from judgeworks.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_key,
    to_keyed_rows,
    store,
)
from judgeworks.llm.external_memory import Workspace
from judgeworks.llm.suffix_shard import ORIGIN_COLUMNS, SuffixShard, get_origin_matrix
from judgeworks.llm.texts import Batches, Texts, split_into_blocks, map_arrow_columns
from judgeworks.runtime.filesystem import resolve_existing_uri
from judgeworks.runtime.scratch import create_app_temp_dir

_WINDOW_SCHEMA = f"{KEY_SCHEMA}, start int, n_windows int"
_SEGMENT_SCHEMA = f"{_WINDOW_SCHEMA}, anchor bigint, recurring boolean"
_SAMPLE_PAGES, _PAGE_BYTES = 2048, 2048
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_ANCHOR_BLOCK_BYTES = 1 << 17


def find_repeats(
    documents: DataFrame,
    length: int = 100,
    shard_bytes: int = 2 << 20,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Find the byte spans in ``(doc_id, text)`` covered by windows that also occur earlier.

    Texts are compared as UTF-8 bytes, with null treated as empty. "Earlier" means in a document
    with lower ``KEY_COLUMNS`` values, or at a lower offset in the same document. Identical rows
    count as one document and are not duplicates of each other. Returns ``KEY_COLUMNS`` and the
    maximal ``spans`` ``(start, end)`` for each document that has any.

    A shard is closed at the first anchor change after it reaches ``shard_bytes``, so its size is
    unbounded. By default, large shards spill to ``spark.checkpoint.dir`` if it is a mounted
    directory. Otherwise they stay in memory unless a ``workspace`` with a directory is passed.
    """
    if length < 1:
        raise ValueError("A window must have at least one byte.")
    workspace = workspace or Workspace(_get_local_mount_path(documents.sparkSession))
    texts = documents.select(*document_key(), col("text").cast("binary").alias("text"))
    segment = struct("start", "n_windows", "anchor", "recurring")
    shared_segments = (
        _find_shared_segments(texts, length)
        .groupBy(KEY_COLUMNS)
        .agg(collect_set(segment).alias("cuts"))
    )
    piece = substring("text", col("start") + 1, col("n_windows") + length - 1)
    pieces = (
        texts.join(store(shared_segments, "shared-segments"), KEY_COLUMNS)
        .sortWithinPartitions(KEY_COLUMNS)
        .select(*KEY_COLUMNS, "text", inline("cuts"))
        .withColumn("piece", piece)
        .drop("text")
    )

    def search_partition(batches: Batches) -> Iterator[Sequence]:
        return _find_repeats_in_shards(batches, length, shard_bytes, workspace)

    windows = map_arrow_columns(
        _partition_by_anchor(pieces), search_partition, _WINDOW_SCHEMA
    )
    span = struct("start", (col("start") + col("n_windows") + length - 1).alias("end"))
    repeats = windows.groupBy(KEY_COLUMNS).agg(
        sort_array(collect_set(span)).alias("spans")
    )
    return store(repeats, "repeats").withColumn("spans", _merged(col("spans")))


def cut_repeated_bytes(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the exact byte spans reported by ``find_repeats`` from every input row.

    Returns ``doc_id``, the original size ``n_bytes``, the removed ``spans`` and the remaining
    bytes as ``kept``, which may contain partial UTF-8 characters.
    """
    parts_df = _with_retained_parts(documents.select("doc_id", "text"), repeats)
    retained_bytes = array_join("parts", "").cast("binary").alias("kept")
    n_bytes = F.length("bytes").cast("bigint").alias("n_bytes")
    return parts_df.select("row.doc_id", n_bytes, "spans", retained_bytes)


def remove_repeats(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Remove the repeated spans from ``text``, preserving all other columns.

    A character that partly overlaps a span is removed entirely. Rows that lose all their text are
    dropped; null and empty texts pass through unchanged.
    """

    def trim_partial_chars(part: Column) -> Column:
        trimmed = btrim(make_valid_utf8(part), lit(_REPLACEMENT_CHAR))
        return coalesce(try_validate_utf8(part), trimmed)

    is_unchanged = size("spans") == 0
    retained_text = array_join(transform("parts", trim_partial_chars), "")
    text = when(is_unchanged, col("row.text")).otherwise(retained_text)
    return (
        _with_retained_parts(documents, repeats)
        .filter(
            is_unchanged | exists("parts", lambda part: trim_partial_chars(part) != "")
        )
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _get_local_mount_path(spark: SparkSession) -> str | None:
    spill_uri = urlparse(
        resolve_existing_uri(spark, create_app_temp_dir(spark, "spill"))
    )
    return unquote(spill_uri.path) if spill_uri.scheme == "file" else None


def _sample_pages(texts: DataFrame) -> Texts:
    """Sample at most 4 MB of text from across the corpus."""
    sample_modulus = math.ceil(texts.count() / _SAMPLE_PAGES) or 1
    starts = sequence(lit(1), greatest(F.length("text"), lit(1)), lit(_PAGE_BYTES))
    pages = (
        texts.filter(pmod(xxhash64(*KEY_COLUMNS), lit(sample_modulus)) == 0)
        .withColumn("start", explode(starts))
        .select(
            *ORIGIN_COLUMNS,
            substring("text", col("start"), lit(_PAGE_BYTES)).alias("page"),
        )
        .orderBy(F.hash(*ORIGIN_COLUMNS))
        .limit(_SAMPLE_PAGES)
    )
    return Texts.of(pages.toArrow()["page"].combine_chunks())


def _find_shared_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor occurs at least twice in the corpus."""
    sc = texts.sparkSession.sparkContext
    anchoring = sc.broadcast(Anchoring.from_sample(_sample_pages(texts), length))

    def segment_block(block: pa.RecordBatch) -> list[np.ndarray]:
        text_indices, *segments = anchoring.value.segments(Texts.of(block["text"]))
        return [
            *(block[name].to_numpy()[text_indices] for name in KEY_COLUMNS),
            *segments,
        ]

    def anchor_batches(batches: Batches) -> Iterator[Sequence]:
        for batch in split_into_blocks(batches, 8 << 20):
            block_segments = map(
                segment_block, split_into_blocks([batch], _ANCHOR_BLOCK_BYTES)
            )
            *window_columns, anchor, recurring = map(
                np.concatenate, zip(*block_segments)
            )
            _, first_indices, counts = np.unique(
                anchor, return_index=True, return_counts=True
            )
            weight = np.zeros(len(anchor), np.int8)
            weight[first_indices] = np.minimum(counts, 2)
            yield [*window_columns, anchor, recurring, weight]

    # Counts are pre-aggregated per batch onto each anchor's first segment. The rest have weight 0:
    # they are already known to be shared and need not be co-located, so salt them to avoid skew.
    is_known_shared = col("weight") == 0
    anchor_window = Window.partitionBy(
        "anchor", when(is_known_shared, F.hash(*ORIGIN_COLUMNS))
    )
    return (
        map_arrow_columns(
            texts.sortWithinPartitions(KEY_COLUMNS),
            anchor_batches,
            f"{_SEGMENT_SCHEMA}, weight tinyint",
        )
        .withColumn("seen", F.sum("weight").over(anchor_window))
        .filter(is_known_shared | col("recurring") | (col("seen") > 1))
    )


def _partition_by_anchor(pieces: DataFrame) -> DataFrame:
    """Partition and sort pieces by anchor, nulling the bytes of duplicates of an earlier piece.

    A distinct piece that holds the only occurrence of its anchor has no other match and is dropped.
    """

    def nullify_duplicates(batches: Batches) -> Iterator[Sequence]:
        return map(_nullify_duplicate_pieces, batches)

    piece_window = Window.partitionBy("anchor", "piece").orderBy(ORIGIN_COLUMNS)
    anchor_window = Window.partitionBy("anchor")
    is_earliest = col("piece").isNotNull() & (col("place") == 1)
    is_duplicate = col("piece").isNull() | (col("rank") > 1)
    occurrences = F.sum(when(is_earliest, 1 + col("recurring").cast("int"))).over(
        anchor_window
    )
    return (
        map_arrow_columns(
            pieces, nullify_duplicates, f"{_SEGMENT_SCHEMA}, piece binary"
        )
        .repartition("anchor")
        .withColumns(
            {
                "rank": rank().over(piece_window),
                "place": row_number().over(piece_window),
            }
        )
        .withColumn("occurrences", occurrences)
        .filter(is_duplicate | (is_earliest & (col("occurrences") > 1)))
        .select(
            *ORIGIN_COLUMNS,
            "n_windows",
            "anchor",
            when(is_earliest, col("piece")).alias("piece"),
        )
        .sortWithinPartitions("anchor")
    )


def _nullify_duplicate_pieces(pieces: pa.RecordBatch) -> Sequence:
    """Null the bytes and salt the anchor of each later duplicate of a piece within a batch."""
    codes = pieces["piece"].dictionary_encode().indices.to_numpy()
    origins = get_origin_matrix(pieces)
    order = np.lexsort([*origins.T[::-1], codes])
    earliest_indices = order[np.diff(codes[order], prepend=-1) != 0][codes]
    is_duplicate = (origins != origins[earliest_indices]).any(axis=1)
    return [
        *pieces.select([*ORIGIN_COLUMNS, "n_windows"]).columns,
        np.where(is_duplicate, origins.sum(axis=1), pieces["anchor"].to_numpy()),
        pieces["recurring"],
        pieces["piece"].take(pa.array(np.arange(len(pieces)), mask=is_duplicate)),
    ]


def _find_repeats_in_shards(
    batches: Batches, length: int, shard_bytes: int, workspace: Workspace
) -> Iterator[Sequence]:
    shard = SuffixShard(length, workspace)
    last_anchor = None
    for batch in batches:
        yield batch.filter(batch["piece"].is_null()).select(
            [*ORIGIN_COLUMNS, "n_windows"]
        ).columns
        pieces = batch.drop_null()
        anchors = pieces["anchor"].to_numpy()
        n_same_anchor = np.count_nonzero(anchors == last_anchor)
        shard.add(pieces[:n_same_anchor])
        if n_same_anchor < len(pieces):
            if shard.n_bytes >= shard_bytes:
                yield from shard.repeats()
                shard = SuffixShard(length, workspace)
            shard.add(pieces[n_same_anchor:])
            last_anchor = anchors[-1]
    yield from shard.repeats()


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The array must be ascending in both start and end."""

    def has_gap_before(index: Column) -> Column:
        has_gap = get(spans, index - 1)["end"] < get(spans, index)["start"]
        return coalesce(has_gap, lit(True))

    first_spans = F.filter(spans, lambda _, index: has_gap_before(index))
    last_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
    return zip_with(
        first_spans,
        last_spans,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _with_retained_parts(documents: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return each ``row`` with its ``bytes``, repeated ``spans`` and the ``parts`` outside them."""
    starts = array_prepend("spans.end", 0)
    ends = array_append("spans.start", F.length("bytes"))
    parts = zip_with(
        starts, ends, lambda a, b: substring("bytes", a + 1, b - a).cast("string")
    )
    return (
        to_keyed_rows(documents)
        .join(repeats, KEY_COLUMNS, "left")
        .select(
            "row",
            coalesce("row.text", lit("")).cast("binary").alias("bytes"),
            coalesce("spans", array()).alias("spans"),
        )
        .withColumn("parts", parts)
    )
