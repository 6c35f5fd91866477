"""Parallel reader for large CSV files whose quoted fields may contain line breaks.

Spark's multi-line reader uses one task per file, so large files are read as splittable text instead. Quotes
come in pairs, so a line starts inside a quoted field if an odd number of quotes precede it in its file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    first,
    from_csv,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    repeat,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)

from shoptrail.sources.scratch import materialize

LARGEST_UNSPLIT_BYTES = 128 * 2**20
# Matches an RFC 4180 record. U+FFFF is excluded because from_csv treats it as end of input.
_FIELD = r'(?:"(?:[^"\uFFFF]++|"")*+"|[^",\r\uFFFF]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def read_multiline_csv(
    spark: SparkSession, path: str, schema: str, options: Mapping[str, str | bool]
) -> DataFrame:
    """Read CSV files with a header row and doubled quotes, returning the same rows as Spark's multi-line reader.

    Small files, and files with a stray quote or an unexpected header, fall back to Spark's reader.
    """
    unsplit_df = spark.read.schema(schema).options(**options, multiLine=True).csv(path)
    is_large = col("_metadata.file_size") > LARGEST_UNSPLIT_BYTES
    text = spark.read.text(path, lineSep="\n").filter(is_large)
    if text.isEmpty():
        return unsplit_df
    partition_cols = text.drop("value").columns
    data_cols = unsplit_df.drop(*partition_cols).columns
    lines = _annotate_quote_parity(text)
    malformed_files = [
        row._file
        for row in lines.filter(~_is_well_formed_line(data_cols))
        .select("_file")
        .distinct()
        .collect()
    ]
    records = _assemble_records(
        lines.filter(~col("_is_header") & ~col("_file").isin(malformed_files)),
        partition_cols,
    )
    parsed = from_csv(
        "value", lit(schema), {name: str(value) for name, value in options.items()}
    )
    fallback_df = unsplit_df.filter(
        ~is_large | col("_metadata.file_path").isin(malformed_files)
    )
    return records.select(inline(array(parsed)), *partition_cols).union(fallback_df)


def _annotate_quote_parity(text: DataFrame) -> DataFrame:
    """Strip line endings and add each line's quote parity (``_odd``) and count of preceding odd lines (``_before``)."""
    lines = text.select(
        "*",
        col("_metadata.file_path").alias("_file"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_line"),
        ((octet_length("value") - octet_length(replace("value", lit('"')))) % 2).alias(
            "_odd"
        ),
    )
    splits = lines.groupBy("_file", "_split").agg(
        F.sum("_odd").alias("_odd_lines"),
        min_by(col("value").endswith("\r"), "_line").alias("_crlf"),
    )
    file_window = Window.partitionBy("_file").orderBy("_split")
    preceding_odd_lines = F.sum("_odd_lines").over(file_window) - col("_odd_lines")
    splits = materialize(
        splits.withColumns(
            {"_before": preceding_odd_lines, "_crlf": first("_crlf").over(file_window)}
        )
    )
    lines = lines.join(broadcast(splits), ["_file", "_split"]).withColumn(
        "value",
        when(col("_crlf"), regexp_replace("value", r"\r\z", "")).otherwise(
            col("value")
        ),
    )
    # Line order matters only in splits that contain a header or a line break inside a quoted field.
    needs_order = (col("_split") == 0) | (col("_odd_lines") > 0)
    split_window = (
        Window.partitionBy("_file", "_split")
        .orderBy("_line")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position_cols = {
        "_before": col("_before") + F.sum("_odd").over(split_window) - col("_odd"),
        "_is_header": (col("_split") == 0) & (row_number().over(split_window) == 1),
    }
    ordered_lines = (
        lines.filter(needs_order)
        .repartition(splits.count(), "_file", "_split")
        .withColumns(position_cols)
    )
    return ordered_lines.unionByName(
        lines.filter(~needs_order).withColumn("_is_header", lit(False))
    )


def _is_well_formed_line(column_names: list[str]) -> Column:
    """Check that a line is the expected header, or a valid record after balancing quotes that span lines."""
    opening_quote, closing_quote = (
        repeat(lit('"'), expr(f"int({count} % 2)"))
        for count in ("_before", "(_before + _odd)")
    )
    line = concat(opening_quote, "value", closing_quote)
    header_pattern = (
        r"\A\uFEFF?" + ",".join(f'(?:{name}|"{name}")' for name in column_names) + r"\z"
    )
    return when(col("_is_header"), line.rlike(header_pattern)).otherwise(
        line.rlike(_RECORD)
    )


def _assemble_records(lines: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Combine lines into one ``value`` per record. A multi-line record spans from one odd-parity line to the next."""
    is_single_line = (col("_before") % 2 == 0) & (col("_odd") == 0)
    fragments = sort_array(collect_list(struct("_split", "_line", "value")))["value"]
    multiline_groups = lines.filter(~is_single_line).groupBy(
        "_file", expr("_before DIV 2"), *partition_cols
    )
    multiline_records = multiline_groups.agg(
        array_join(fragments, "\n").alias("value")
    ).select("value", *partition_cols)
    return (
        lines.filter(is_single_line & (col("value") != ""))
        .select("value", *partition_cols)
        .union(multiline_records)
    )
