"""Read question records from JSON Lines files.

The input is a single file or a directory. Each directory entry is one dataset: either a file or a
directory of part files concatenated in name order. Large files are read in parallel by byte range.
"""

import io
import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, substring_index, when

from judgeworks.functions.paths import percent_decoded
from judgeworks.functions.record_lines import DECODED_RECORD_SCHEMA, record_fields
from judgeworks.functions.text import substring_after, substring_before
from judgeworks.operators.joins import join_lookup
from judgeworks.operators.ordering import sum_preceding
from judgeworks.runtime.scratch import materialize
from judgeworks.runtime.tasks import expand_rows
from judgeworks.sources.file_tree import FileTree, in_ranges, list_tree

# Compression codec by file extension. Compressed files are not splittable.
_CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd"}
# Spark's placeholder for an empty value in a partition directory name.
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class BadRecordError(ValueError):
    """Raised in strict mode when a line is not a valid record."""


def resolve_input_path(source: str | None, local_path: str | None = None) -> str:
    """Return ``local_path`` as a file URI if given, otherwise the configured path or URI."""
    if local_path:
        return f"file://{os.path.abspath(local_path)}"
    if not source:
        raise ValueError("No input: give a path, a URI or a local path.")
    return source


def read_record_files(
    spark: SparkSession, path: str, strict: bool = False, range_bytes: int = 32 << 20
) -> DataFrame:
    """Read all non-blank lines, numbered by ``record_index`` within each ``file_name``.

    Valid lines have ``status`` set to ``ok``, the declared record fields and ``extra``. Malformed
    lines have ``raw_line`` instead, and fail the load if ``strict`` is set. A byte order mark is
    treated as invalid JSON.

    Indexes are assigned without sorting the text: a row's index is its row number within its
    byte range (of size ``range_bytes``) plus the row count of the preceding ranges.
    """
    tree = FileTree.at(spark, path)
    listing = list_tree(spark, tree)
    is_compressed = substring_index("name", ".", -1).isin(*_CODECS)
    files = listing.entries.filter(col("size") > 0).withColumn(
        "name", when(col("path") == "", tree.name).otherwise(col("path"))
    )
    ranges = in_ranges(files, range_bytes).filter(~is_compressed | (col("start") == 0))

    def decode_range(path: str, name: str, start: int, end: int) -> Iterator[dict]:
        with tree.open(path) as file:
            lines = _read_lines(file, _CODECS.get(name.rpartition(".")[2]), start, end)
            for row_no, line in enumerate(
                line for line in lines if line.strip(b" \t\r")
            ):
                yield {
                    "path": path,
                    "start": start,
                    "row_no": row_no,
                    **_decode_line(line),
                }

    splits = listing.spread(ranges.select("path", "name", "start", "end"), range_bytes)
    schema = f"path string, start bigint, row_no bigint, {DECODED_RECORD_SCHEMA}, raw_line string"
    decoded = materialize(expand_rows(splits, decode_range, schema), "lines")
    row_offsets = (
        decoded.groupBy("path", "start")
        .count()
        .withColumn("file_name", _dataset_name(col("path"), tree))
        .withColumn("shift", sum_preceding("count", ["file_name"], "path", "start"))
    )
    records = join_lookup(decoded, row_offsets, ["path", "start"], "row_no").select(
        "file_name",
        (col("row_no") + col("shift")).alias("record_index"),
        *decoded.drop("path", "start", "row_no").columns,
    )
    if strict and not decoded.filter(col("status") != "ok").isEmpty():
        raise BadRecordError(_describe_bad_lines(records))
    return records


def _read_lines(
    file: pa.NativeFile, codec: str | None, start: int, end: float
) -> Iterator[bytes]:
    """Yield the lines that start in a byte range, with line endings stripped.

    Compressed files are read in full.
    """
    if codec:
        file = pa.CompressedInputStream(file, codec)
        end = math.inf
    elif start:
        file.seek(start - 1)
    with io.BufferedReader(file, 1 << 20) as reader:
        position = start and start - 1 + len(reader.readline())
        while position < end and (line := reader.readline()):
            position += len(line)
            yield line.removesuffix(b"\n").removesuffix(b"\r")


def _decode_line(line: bytes) -> dict:
    text = line.decode(errors="replace")
    fields = record_fields(text)
    return fields if fields["status"] == "ok" else fields | {"raw_line": text}


def _dataset_name(path: Column, tree: FileTree) -> Column:
    """Derive the dataset name from the first component of a file's relative path.

    A partition directory ``key=value`` maps to ``value``.
    """
    entry = substring_before(path, "/")
    partition_value = percent_decoded(substring_after(entry, "="))
    return (
        when(path == "", tree.name)
        .when((entry == path) | ~entry.contains("="), entry)
        .when(partition_value == _EMPTY_PARTITION, "")
        .otherwise(partition_value)
    )


def _describe_bad_lines(records: DataFrame) -> str:
    bad_records = records.filter(col("status") != "ok")
    n, first = bad_records.agg(
        count("*"), F.min(struct("file_name", "record_index", "status"))
    ).first()
    return (
        f"{n} bad line(s); the first is record {first.record_index} of {first.file_name} "
        f"({first.status})"
    )
