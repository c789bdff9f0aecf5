"""Load record files into a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from judgeworks.functions.sections import first_content
from judgeworks.sources.record_files import resolve_input_path, read_record_files


def load_records(
    spark: SparkSession,
    source: str | None,
    output_dir: str,
    local_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write valid lines to the ``records`` table and invalid lines to ``quarantine``.

    Returns an overview of every line for manual inspection. With ``strict``, an invalid line fails
    the load before anything is written. An existing load in ``output_dir`` is never overwritten.
    """
    lines = read_record_files(spark, resolve_input_path(source, local_path), strict)
    position_columns = ("file_name", "record_index")
    is_valid = col("status") == "ok"
    lines.filter(is_valid).drop("status", "raw_line").write.parquet(
        f"{output_dir}/records"
    )
    invalid_lines = lines.filter(~is_valid).select(
        *position_columns, "status", "raw_line"
    )
    invalid_lines.write.json(f"{output_dir}/quarantine")
    return lines.select(
        *position_columns,
        "status",
        array_size("messages").alias("n_messages"),
        first_content(col("messages")).alias("first_content"),
        col("reference_answer.answer").alias("ckp_answer"),
        "topic",
    )
