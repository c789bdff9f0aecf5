"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

Exact duplicates collapse into one graph node. Texts that share an LSH band key form a *bucket*, and
clusters are the connected components of all similar pairs within buckets. Buckets are not capped
and candidate pairs are never materialised: a task processes a *cell*, a bounded-size group of
candidates, and returns only its spanning edges.

A large bucket is hash-partitioned into several cells, which finds most of its connectivity. A
second, exact pass finds the rest. It prunes texts that share too few shingles with other clusters,
then compares the members outside the bucket's largest cluster with all other members, one pair of
blocks at a time.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from judgeworks.llm.alignment import AlignmentCandidate, find_spanning_edges
from judgeworks.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    to_edge_batches,
    iter_nodes,
)
from judgeworks.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    NarrowTables,
    document_key,
    to_keyed_rows,
    store,
)
from judgeworks.llm.order_minhash import OrderMinHash, Shingles
from judgeworks.llm.texts import (
    Batches,
    split_into_blocks,
    matrix_to_list_column,
    map_blocks,
    map_arrow_columns,
    bounds_to_group_ids,
    sanitised_text,
)


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold, sketch parameters and target average block size."""

    threshold: float = 0.8
    sketch: OrderMinHash = OrderMinHash()
    block_texts: int = 1024
    block_shingles: int = 1 << 19


def cluster_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Group ``(doc_id, text)`` rows into clusters of near duplicates.

    Returns one row per input row with ``doc_id``, ``class_id`` (the lowest id in the cluster),
    ``is_first`` (whether the row is that document) and ``KEY_COLUMNS``, which disambiguate null and
    duplicate ids. Case and whitespace are ignored, so null, empty and blank texts form one cluster.
    """
    if not 0 < config.threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    keyed_docs = documents.select("doc_id", *document_key(), sanitised_text())
    sketches = store(_compute_sketches(keyed_docs, config.sketch), "sketches")
    tables = NarrowTables.for_rows(
        documents.sparkSession, sketches.count() * config.sketch.n_bands
    )
    duplicate_groups = sketches.groupBy("variant", "n_shingles", "bands")
    distinct_sketches = tables.store(
        duplicate_groups.agg(F.min("id").alias("id")), "distinct-texts"
    )
    members = _find_bucket_members(distinct_sketches, config, tables)
    texts = store(_fetch_member_texts(keyed_docs, members), "candidate-texts")

    block_id = pmod(xxhash64("bucket", "node"), col("n_blocks"))
    # Near duplicates collide in many bands, so deduplicate cells with identical members.
    cells = (
        members.groupBy("bucket", block_id)
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .select(xxhash64("nodes").alias("cell"), "nodes")
        .select("cell", explode("nodes").alias("node"))
        .distinct()
        .withColumn("root", col("node"))
    )
    roots = connected_components(_find_similarity_edges(cells, texts, config), tables)
    text_key = ["variant", col("bands")[0].alias("band")]
    clusters = _attach_roots(
        distinct_sketches.select(*text_key, struct(*KEY_COLUMNS).alias("node")), roots
    )

    split_members = members.filter(col("n_blocks") > 1).drop("n_blocks")
    if not split_members.isEmpty():
        candidates = _prune_candidates(
            _attach_roots(split_members, roots), texts, config, tables
        )
        edges = _find_similarity_edges(
            _build_remaining_block_pairs(candidates, config, tables), texts, config
        )
        by_old_root = clusters.drop("node").withColumnRenamed("root", "node")
        clusters = _attach_roots(by_old_root, connected_components(edges, tables))
    return (
        sketches.select("doc_id", "id", *text_key)
        .join(clusters, ["variant", "band"])
        .select(
            "doc_id",
            col("root.id").alias("class_id"),
            (col("root") == struct(*KEY_COLUMNS)).alias("is_first"),
            *KEY_COLUMNS,
        )
    )


def deduplicate_by_cluster(documents: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row, with all its columns, per cluster from ``cluster_near_duplicates``."""
    representative_keys = clusters.filter("is_first").select(KEY_COLUMNS)
    row_number = F.row_number().over(
        Window.partitionBy(KEY_COLUMNS).orderBy(xxhash64(to_json("row")))
    )
    unique_rows = (
        to_keyed_rows(documents).withColumn("copy", row_number).filter(col("copy") == 1)
    )
    return unique_rows.join(representative_keys, KEY_COLUMNS, "left_semi").select(
        "row.*"
    )


def _compute_sketches(keyed_docs: DataFrame, sketch: OrderMinHash) -> DataFrame:
    def sketch_block(block: pa.RecordBatch) -> Sequence:
        shingles = Shingles.of(block["text"], sketch.shingle_words)
        bands = matrix_to_list_column(sketch.band_keys(shingles))
        return [*block.drop_columns("text").columns, np.diff(shingles.bounds), bands]

    schema = f"doc_id bigint, {KEY_SCHEMA}, n_shingles bigint, bands array<bigint>"
    return map_blocks(keyed_docs, sketch_block, schema)


def _shingle_cost(config: NearDuplicateConfig) -> Column:
    """Return the block capacity that a text consumes, measured in shingles."""
    return greatest("n_shingles", lit(config.block_shingles // config.block_texts))


def _required_blocks(load: Column, config: NearDuplicateConfig) -> Column:
    return ceil(load / config.block_shingles)


def _find_bucket_members(
    distinct_sketches: DataFrame, config: NearDuplicateConfig, tables: NarrowTables
) -> DataFrame:
    """Return ``(bucket, node, n_shingles, n_blocks)`` for buckets with at least two texts."""
    node = struct(*KEY_COLUMNS).alias("node")
    members = distinct_sketches.select(
        explode("bands").alias("bucket"), *KEY_COLUMNS, "n_shingles"
    )
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), F.sum(_shingle_cost(config)).alias("load"))
        .filter(col("size") > 1)
        .select("bucket", _required_blocks(col("load"), config).alias("n_blocks"))
    )
    joined = members.join(tables.store(candidate_buckets, "bucket-sizes"), "bucket")
    return tables.store(
        joined.select("bucket", node, "n_shingles", "n_blocks"), "buckets"
    )


def _fetch_member_texts(keyed_docs: DataFrame, members: DataFrame) -> DataFrame:
    member_docs = keyed_docs.join(
        members.select("node.*").distinct(), KEY_COLUMNS, "left_semi"
    )
    return (
        member_docs.drop("doc_id")
        .distinct()
        .select(struct(*KEY_COLUMNS).alias("node"), "text")
    )


def _attach_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_similarity_edges(
    cells: DataFrame, texts: DataFrame, config: NearDuplicateConfig
) -> DataFrame:
    """Compare ``(cell, node, root)`` rows per cell and return edges between similar texts' roots."""

    def iter_candidates(batches: Batches) -> Iterator[tuple[int, AlignmentCandidate]]:
        for block in split_into_blocks(batches):
            shingles = Shingles.of(block["text"], config.sketch.shingle_words)
            fields = (
                iter_nodes(block["root"]),
                shingles.by_text(),
                shingles.labelled().by_text(),
            )
            yield from zip(block["cell"].to_numpy(), map(AlignmentCandidate, *fields))

    def find_partition_edges(batches: Batches) -> Iterator[Sequence]:
        return to_edge_batches(
            edge
            for _, cell in groupby(iter_candidates(batches), itemgetter(0))
            for edge in find_spanning_edges(
                [candidate for _, candidate in cell], config.threshold
            )
        )

    # Row order determines which edges are chosen, so it must be deterministic across task retries.
    sorted_cells = (
        cells.join(texts, "node")
        .repartition("cell")
        .sortWithinPartitions("cell", "node")
    )
    return map_arrow_columns(
        sorted_cells.select("cell", "root", "text"), find_partition_edges, EDGE_SCHEMA
    )


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    tables: NarrowTables,
) -> DataFrame:
    """Keep members that share enough shingles with other clusters to possibly reach the threshold.

    Runs in linear time and eliminates buckets whose members share only a common passage.
    """

    def explode_shingles(block: pa.RecordBatch) -> Sequence:
        shingles = Shingles.of(block["text"], config.sketch.shingle_words).labelled()
        row_indices = bounds_to_group_ids(shingles.bounds)
        return [
            block["node"].take(row_indices),
            block["class"].take(row_indices),
            shingles.hashes.view(np.int64),
        ]

    members = tables.store(members, "split-buckets")
    nodes = members.select(
        "node", "n_shingles", xxhash64("root").alias("class")
    ).distinct()
    schema = f"node struct<{KEY_SCHEMA}>, class bigint, shingle bigint"
    (n_shingles,) = nodes.agg(F.sum("n_shingles")).first()
    shingle_tables = NarrowTables.for_rows(nodes.sparkSession, n_shingles)
    exploded = map_blocks(nodes.join(texts, "node"), explode_shingles, schema)
    shingles = shingle_tables.store(exploded, "shingles")
    cross_cluster_shingles = (
        shingles.groupBy("shingle")
        .agg((F.min("class") != F.max("class")).alias("crosses"))
        .filter("crosses")
    )
    shared_shingles = shingles.join(
        shingle_tables.store(cross_cluster_shingles, "crossing"), "shingle"
    )
    overlap_counts = tables.store(
        members.join(shared_shingles.groupBy("node").count(), "node"), "sharing"
    )
    min_lengths = overlap_counts.groupBy("bucket").agg(
        F.min("n_shingles").alias("shortest")
    )
    # Upper bound on similarity: the best match has every shared shingle and the minimum length.
    alignment_length = col("n_shingles") + greatest(
        col("shortest") - col("count"), lit(0)
    )
    can_match = col("count") >= config.threshold * alignment_length - 1e-6
    candidates = overlap_counts.join(
        tables.store(min_lengths, "shortest"), "bucket"
    ).filter(can_match)
    return tables.store(candidates.select(members.columns), "linkable")


def _build_remaining_block_pairs(
    members: DataFrame, config: NearDuplicateConfig, tables: NarrowTables
) -> DataFrame:
    """Build one cell per pair of blocks that still needs to be compared.

    Every two members of a bucket share a cell unless both are in its main (largest) cluster.
    Members of the other clusters are assigned to the bucket's first ``n_minor`` blocks.
    """
    main_load = F.max("load")
    layout = (
        members.groupBy("bucket", "root")
        .agg(F.sum(_shingle_cost(config)).alias("load"))
        .groupBy("bucket")
        .agg(
            F.max(struct("load", "root"))["root"].alias("main"),
            _required_blocks(main_load, config).alias("n_main"),
            _required_blocks(F.sum("load") - main_load, config).alias("n_minor"),
        )
        .filter(col("n_minor") > 0)
    )
    in_main = col("root") == col("main")
    n_main = col("n_main")
    n_minor = col("n_minor")
    node_hash = xxhash64("node")
    block_id = when(in_main, n_minor + pmod(node_hash, n_main)).otherwise(
        pmod(node_hash, n_minor)
    )
    n_paired_blocks = when(in_main, n_minor).otherwise(n_minor + n_main)
    cell_id = xxhash64(
        "bucket", least(block_id, "partner"), greatest(block_id, "partner")
    )
    return (
        members.join(tables.store(layout, "layout"), "bucket")
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .select(cell_id.alias("cell"), "node", "root")
    )
