"""Read RFC 4180 CSV files with a header row, such as spreadsheet exports and public datasets."""

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veragauge.files import HadoopFileSystem
from veragauge.operators.ordering import with_position
from veragauge.sources.schemas import conform_to_schema

# Quotes are escaped by doubling, with no other escape character. Headers must match across files.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}
_FIRST_LINE_ENDING_PATTERN = re.compile(rb'(?:[^"\r\n]|"[^"]*")*+(\r\n|\r|\n)')
_HEADER_BYTES = 256 * 1024


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    *,
    renames: Mapping[str, str] | None = None,
    order_column: str | None = None,
    multi_line: bool | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files. Empty fields are read as null.

    Args:
        schema: Columns to select and their types, matched by header name. A value that cannot be
            cast fails the job. Without a schema, all columns are read as strings.
        renames: Mapping from header names to new column names.
        order_column: Column that holds the row order. If the files lack it, rows are numbered
            from 1 by file name and position within the file.
        multi_line: Whether quoted fields contain line breaks, which are preserved. Multiline files
            are not splittable, so large inputs should be supplied as several files. By default
            this is detected in an initial pass.
        infer_types: Infer column types in an extra pass over the files, for exploring new data.
    """
    options = {**_CSV_OPTIONS, "inferSchema": infer_types}
    if _has_unbalanced_quotes(spark, path) if multi_line is None else multi_line:
        # Without an explicit lineSep, the parser also normalizes line endings inside fields.
        file_groups = _group_files_by_line_ending(spark, path).items()
        dfs = [
            spark.read.csv(files, multiLine=True, lineSep=line_sep, **options)
            for line_sep, files in file_groups
        ]
    else:
        dfs = [spark.read.csv(path, **options)]
    dfs = [df.withColumnsRenamed(dict(renames or {})) for df in dfs]
    combined_df = reduce(DataFrame.unionByName, dfs)
    if order_column in combined_df.columns:
        combined_df = combined_df.withColumn(
            order_column, F.col(order_column).cast("bigint")
        )
    elif order_column:
        combined_df = _add_line_numbers(dfs, order_column)
    return conform_to_schema(combined_df, schema) if schema else combined_df


def read_price_sheet(
    spark: SparkSession, path: str, month_column: str = "mon_yr"
) -> DataFrame:
    """Read a sheet of actual prices as ``line_no``, ``mon_yr`` and one string column per area."""
    return read_csv(
        spark, path, renames={month_column: "mon_yr"}, order_column="line_no"
    )


def _has_unbalanced_quotes(spark: SparkSession, path: str) -> bool:
    quote_count = F.regexp_count("value", F.lit('"'))
    return not spark.read.text(path).filter(quote_count % 2 == 1).isEmpty()


def _group_files_by_line_ending(spark: SparkSession, path: str) -> dict[str, list[str]]:
    fs = HadoopFileSystem(spark, path)
    file_groups = defaultdict(list)
    for file in map(unquote, spark.read.text(path).inputFiles()):
        header_match = _FIRST_LINE_ENDING_PATTERN.match(fs.head(file, _HEADER_BYTES))
        file_groups[header_match[1].decode() if header_match else "\n"].append(file)
    return file_groups


def _add_line_numbers(dfs: list[DataFrame], order_column: str) -> DataFrame:
    sort_columns = {
        "_file": F.input_file_name(),
        "_block": F.input_file_block_start(),
        "_line": F.monotonically_increasing_id(),
    }
    combined_df = reduce(
        DataFrame.unionByName, (df.withColumns(sort_columns) for df in dfs)
    )
    return with_position(combined_df, list(sort_columns), name=order_column).drop(
        *sort_columns
    )
