"""Benchmark decontamination that also detects questions with altered numbers, names or units.

Documents and benchmark items are split into windows of template tokens and matched in a hash join.
Windows that match at the same relative offset form a *passage*. A passage counts only if its
placeholders are bound consistently: each item value always maps to the same document value, and
distinct names stay distinct. Everything runs in the JVM.

The join is sparse: nearly all document windows are filtered out during the scan, the benchmark may
be any size, and a leaked window may be a hot key that occurs in a large share of the documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    initcap,
    inline,
    least,
    lit,
    lower,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from judgeworks.llm.corpus import KEY_COLUMNS, document_key, to_keyed_rows, store
from judgeworks.llm.sparse_join import join_sparse
from judgeworks.llm.templates import (
    NAME,
    is_placeholder,
    explode_template_windows,
    tokenise_text,
)


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window_size: int = 8,
    min_coverage: float = 0.7,
    min_covered_tokens: int = 13,
    min_item_tokens: int = 4,
) -> DataFrame:
    """Find the items of ``benchmark (item_id, text)`` in ``documents (doc_id, text)``.

    An item has leaked if consistent passages cover at least the fraction ``min_coverage`` of its
    tokens, or at least ``min_covered_tokens`` tokens. Punctuation is ignored, and upper, lower and
    title case copies are detected. Items shorter than ``window_size`` must match in full. Items
    shorter than ``min_item_tokens``, including null and empty ones, are skipped as too common to
    indicate a leak. Duplicate items are reported under their lowest id.

    Returns one row per document and item: ``KEY_COLUMNS``, ``item_id``, ``n_covered``, ``coverage``
    and ``reparameterised``, which is true if any placeholder has a different value.
    """
    item_windows = store(
        _build_item_windows(benchmark, window_size, min_item_tokens),
        "benchmark-windows",
    )
    widths = sorted(item_windows.agg(collect_set(size("codes"))).first()[0]) or [
        window_size
    ]
    tokenised = documents.select(
        *document_key(), tokenise_text(col("text")).alias("tokens")
    )
    document_windows = explode_template_windows(tokenised, KEY_COLUMNS, widths).drop(
        "codes"
    )
    matches = join_sparse(
        document_windows, item_windows, "key", struct(*KEY_COLUMNS, "start")
    )

    coverage = col("n_covered") / col("item.n_tokens")
    return (
        _find_consistent_passages(matches)
        .select(*KEY_COLUMNS, "item", "changed", explode("covered").alias("place"))
        .groupBy(*KEY_COLUMNS, "item")
        .agg(
            size(collect_set("place")).alias("n_covered"),
            F.max("changed").alias("changed"),
        )
        .filter((coverage >= min_coverage) | (col("n_covered") >= min_covered_tokens))
        .groupBy(*KEY_COLUMNS, "item.item_id")
        .agg(
            F.max("n_covered").alias("n_covered"),
            F.max(coverage).alias("coverage"),
            F.max("changed").alias("reparameterised"),
        )
    )


def summarise_leaks(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarise ``find_leaks`` output for every input row, including null and duplicate ids.

    Returns ``doc_id``, ``contaminated``, ``n_items``, and the ``item_id``, ``coverage`` and
    ``reparameterised`` of the item with the highest coverage. Ties prefer a literal copy, then the
    lowest id. Those three columns are null for clean documents. Null and empty texts are clean.
    """
    sort_key = struct(-col("coverage"), "reparameterised", "item_id", "coverage")
    leak_stats = leaks.groupBy(KEY_COLUMNS).agg(
        count("*").alias("n_items"), F.min(sort_key).alias("best")
    )
    return (
        documents.select("doc_id", *document_key())
        .join(leak_stats, KEY_COLUMNS, "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.item_id",
            "best.coverage",
            "best.reparameterised",
        )
    )


def drop_contaminated_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_leaks``, preserving all input columns."""
    contaminated_keys = store(leaks.select(KEY_COLUMNS).distinct(), "leaked")
    return (
        to_keyed_rows(documents)
        .join(contaminated_keys, KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _build_item_windows(
    benchmark: DataFrame, window_size: int, min_item_tokens: int
) -> DataFrame:
    """Build each item's windows in original case, lower case (no names) and title case (all names)."""
    case_variants = array_distinct(array("text", lower("text"), initcap("text")))
    version = xxhash64("text").alias("version")
    item = struct("item_id", version, size("tokens").alias("n_tokens"))
    items = (
        benchmark.groupBy("text")
        .agg(F.min("item_id").alias("item_id"))
        .select("item_id", "text", explode(case_variants).alias("spelling"))
        .withColumn("tokens", tokenise_text(col("spelling")))
        .select(item.alias("item"), "tokens")
    )
    widths = range(min(min_item_tokens, window_size), window_size + 1)
    return (
        explode_template_windows(items, ["item"], widths)
        .filter(size("codes") == least("item.n_tokens", lit(window_size)))
        .withColumnsRenamed({"start": "item_start", "words": "item_words"})
        .distinct()
    )


def _find_consistent_passages(matches: DataFrame) -> DataFrame:
    """Group matching windows into passages and keep those with consistent placeholder bindings.

    A passage is never longer than its item.
    """
    aligned_tokens = arrays_zip(
        sequence("item_start", col("item_start") + size("codes") - 1).alias("place"),
        col("codes").alias("code"),
        col("item_words").alias("old"),
        col("words").alias("new"),
    )
    shift = (col("start") - col("item_start")).alias("shift")
    binding = struct("old", "new")
    passages = (
        matches.select(*KEY_COLUMNS, "item", shift, inline(aligned_tokens))
        .groupBy(*KEY_COLUMNS, "item", "shift")
        .agg(
            collect_set("place").alias("covered"),
            collect_set(when(is_placeholder(col("code")), binding)).alias("slots"),
            collect_set(when(col("code") == NAME, binding)).alias("names"),
            F.max(col("old") != col("new")).alias("changed"),
        )
    )
    return passages.filter(
        _all_distinct(col("slots.old")) & _all_distinct(col("names.new"))
    )


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)
