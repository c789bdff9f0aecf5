"""Join helpers that handle skewed keys.

A table is broadcast only after its size has been checked against
``spark.sql.autoBroadcastJoinThreshold``. Each join has a fallback plan for larger tables.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence, struct

from judgeworks.runtime.scratch import materialize

_NUM_SALT_BUCKETS = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to get its actual size if its estimate exceeds the broadcast threshold.

    Spark estimates an aggregate's size from its input. By the time it learns the actual size at run
    time, it has already shuffled the other side of the join unnecessarily.
    """
    return df if fits_broadcast(df) else materialize(df, "lookup")


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns, treating nulls as equal as ``groupBy`` does."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a large ``df`` to a ``lookup`` table with few rows per key, such as one per run.

    The lookup is broadcast if it is small enough. Otherwise the join key is salted with a hash of
    ``salt_by``, a column of ``df`` that varies within a key. ``how`` must be an inner or left join.
    With no join keys, all rows form one group.
    """
    lookup = materialize_if_large(lookup)
    if on and fits_broadcast(lookup):
        return join_null_safe(df, broadcast(lookup), on, how)
    salted = df.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALT_BUCKETS)))
    replicated = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(_NUM_SALT_BUCKETS - 1)))
    )
    return join_null_safe(salted, replicated, [*on, "_salt"], how).drop("_salt")


def attach_details(
    selected: DataFrame, details: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left-join the ``selected`` rows to a wide table that has one row per key.

    Spark cannot broadcast the preserved side of a left join and would shuffle all of ``details``.
    If the selected keys are small enough, a broadcast semi join filters it during the scan instead.
    """
    if not fits_broadcast(details):
        selected = materialize_if_large(selected)
        keys = selected.select(*on)
        if fits_broadcast(keys):
            details = details.join(broadcast(keys), list(on), "left_semi")
    return selected.join(details, list(on), "left")


def row_salt_key(df: DataFrame) -> Column:
    """Return the column to salt verdicts or records by.

    Scores are unsuitable because they can all be equal within a run.
    """
    id_columns = [
        name for name in ("verdict_id", "row_no", "record_index") if name in df.columns
    ]
    return col(id_columns[0]) if id_columns else struct(*df.columns)


def with_run_columns(df: DataFrame, runs: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from ``runs`` to verdicts or records, dropping rows with no matching run."""
    return join_lookup(
        df, runs.select("run_id", *columns), ["run_id"], row_salt_key(df)
    )
