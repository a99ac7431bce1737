"""Split CSV files into records in parallel, even when quoted values contain line breaks.

A line break ends a record if and only if an even number of quotes precedes it in the file. Files are read
as lines, with the number of tasks scaling with file size. If any lines have an odd quote count, they are
counted across input splits, and each pair is merged with the lines between them into a single record.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.sources.scratch import materialize

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\n]*+)'
_VALID_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\r?\z"


def read_records(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read the raw text of each `record` without its trailing LF or CRLF. Headers and empty lines are skipped.

    Raises `ValueError` if a file does not start with a header matching `columns`, or has an unclosed quote.
    """
    header_pattern = ",".join(
        '"?\\Q{}\\E"?'.format(name.replace('"', '""')) for name in columns
    )
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("number"),
        F.col("value").alias("record"),
        (quote_count % 2).alias("toggles"),
        F.col("value").rlike(rf"(?i)\A{header_pattern}\r?\z").alias("like_header"),
    )
    records = (
        lines.filter(~F.col("like_header"))
        if _lines_are_records(lines)
        else _merge_multiline_records(lines)
    )
    text = F.col("record")
    text = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return records.select(text.alias("record")).filter(F.col("record") != "")


def _lines_are_records(lines: DataFrame) -> bool:
    """Validate the files and return whether each has only single-line records and one line matching the header."""
    split_stats = lines.groupBy("file", "split").agg(
        (F.min("number") == F.min(F.when(F.col("like_header"), F.col("number")))).alias(
            "opens_like_header"
        ),
        F.count_if("like_header").alias("headers"),
        F.sum("toggles").alias("toggles"),
    )
    has_header = F.bool_or(
        (F.col("split") == 0) & F.col("opens_like_header").eqNullSafe(True)
    )
    error = F.when(~has_header, "lacks the expected header").when(
        F.sum("toggles") % 2 == 1, "has an unclosed quote"
    )
    is_simple = (F.sum("toggles") == 0) & (F.sum("headers") == 1)
    file_checks = split_stats.groupBy("file").agg(
        F.concat("file", F.lit(" "), error).alias("fault"), is_simple.alias("simple")
    )
    first_error, all_simple = file_checks.agg(
        F.min("fault"), F.count_if(~F.col("simple")) == 0
    ).first()
    if first_error:
        raise ValueError(f"{first_error}.")
    return all_simple


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records. Only their lines are shuffled; single-line records stay in their partition."""
    lines = _pin_input_partitions(lines.drop("like_header"))
    by_split = lines.withColumn("task", F.spark_partition_id()).groupBy(
        "file", "split", "task"
    )
    split_stats = by_split.agg(
        F.sum("toggles").alias("own"), F.min("number").alias("first")
    )
    # A task may read splits from several files. A per-split offset converts the task's running sum to the file's.
    file_cumsum = F.sum("own").over(Window.partitionBy("file").orderBy("split"))
    task_cumsum = F.sum("own").over(Window.partitionBy("task").orderBy("first"))
    offsets = materialize(
        split_stats.select(
            "file", "split", "first", (file_cumsum - task_cumsum).alias("shift")
        ),
        "csv-splits",
    )
    lines_with_offsets = _with_partition_toggle_sum(lines).join(
        F.broadcast(offsets), ["file", "split"]
    )
    toggles_in_file = F.col("toggles_in_task") + F.col("shift")
    data_lines = lines_with_offsets.withColumn("so_far", toggles_in_file).filter(
        (F.col("split") > 0) | (F.col("number") > F.col("first"))
    )

    is_single_line = (F.col("toggles") == 0) & (F.col("so_far") % 2 == 0)
    sorted_lines = F.sort_array(F.collect_list(F.struct("split", "number", "record")))
    by_record = data_lines.filter(~is_single_line).groupBy(
        "file", F.ceil(F.col("so_far") / 2)
    )
    merged_records = by_record.agg(
        F.array_join(sorted_lines["record"], "\n").alias("record")
    )
    quote_error = F.raise_error(
        F.concat("file", F.lit(" has a quote inside an unquoted value."))
    )
    validated_record = F.when(
        F.col("record").rlike(_VALID_RECORD_PATTERN), F.col("record")
    ).otherwise(quote_error)
    return (
        data_lines.filter(is_single_line)
        .select("record")
        .union(merged_records.select(validated_record))
    )


def _pin_input_partitions(lines: DataFrame) -> DataFrame:
    """Pin input splits via the RDD, since a DataFrame replans them on each scan from the current cores and config."""
    spark = lines.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )


def _with_partition_toggle_sum(lines: DataFrame) -> DataFrame:
    """Add a per-partition running sum of `toggles`, avoiding the full shuffle and sort of a window function."""

    def add_running_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_sum = 0
        for batch in batches:
            toggles = batch["toggles"].to_numpy()
            yield batch.append_column(
                "toggles_in_task", pa.array(running_sum + toggles.cumsum(), pa.int64())
            )
            running_sum += int(toggles.sum())

    return lines.mapInArrow(
        add_running_sum, f"{lines.schema.toNullable().toDDL()}, toggles_in_task bigint"
    )
