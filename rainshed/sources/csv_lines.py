"""Read CSV files whose columns differ from file to file.

Spark's CSV reader applies one column order to all files, so lines are read as text and each is
matched to the header of its own file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainshed.functions.values import with_sql_columns
from rainshed.operators.skew import lookup_join
from rainshed.sources.storage import stage

_CSV_FIELD_PATTERN = r'((?:"[^"]*+"|[^",]++)*+),'


def read_csv_lines(
    spark: SparkSession,
    folder: str,
    column_mapping: Mapping[str, str],
    **file_columns: Column,
) -> tuple[DataFrame, DataFrame]:
    """Return the non-empty `*.csv` files under a folder, and their non-empty data lines for `with_parsed_fields`.

    Both DataFrames have `file_id`, `file_name` and the `file_columns`, which may reference `file_path`.
    Large files are split across tasks, so headers are extracted first and joined to the lines.
    """
    text_df = spark.read.text(
        str(folder), lineSep="\n", pathGlobFilter="*.csv", recursiveFileLookup=True
    ).select(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("order"),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line"
        ),
    )
    # A usable header must contain a requested column name; a file's other lines collapse into one row.
    is_header_candidate = F.greatest(
        F.lit(False),
        *(F.col("line").contains(name) for name in column_mapping.values()),
    )
    headers_df = (
        text_df.filter("file_block_start = 0")
        .groupBy(
            "file_path",
            "file_name",
            F.when(is_header_candidate, F.col("line")).alias("line"),
        )
        .agg(F.min("order").alias("order"))
        .groupBy("file_path", "file_name")
        .agg(
            F.min_by("line", "order").alias("header"),
            F.min("order").alias("header_order"),
        )
        .withColumns(
            {
                "file_id": F.xxhash64("file_path"),
                "layout": parse_header_layout("header", column_mapping),
                **file_columns,
            }
        )
    )
    files_df = stage(
        headers_df.select(
            "file_id", "file_name", *file_columns, "layout", "header_order"
        ),
        "csv-headers",
    )
    raw_lines_df = text_df.select(
        F.xxhash64("file_path").alias("file_id"), "order", "line"
    )
    lines_df = lookup_join(
        raw_lines_df, files_df, ["file_id"], spread_by="order"
    ).filter("order != header_order AND line != ''")
    return files_df.drop("layout", "header_order"), lines_df.drop(
        "order", "header_order"
    )


def parse_header_layout(header_col: str, column_mapping: Mapping[str, str]) -> Column:
    """Return a struct with the header's field count and, per mapping key, its column index (-1 if missing)."""
    stripped_header_sql = rf"regexp_replace({header_col}, r'^\x{{FEFF}}|\r\z', '')"
    header_names = F.expr(
        f"transform({_split_fields_sql(stripped_header_sql)}, field -> {_unquote_sql('field')})"
    )
    indexes = (
        (F.array_position(header_names, name) - 1).cast("int").alias(key)
        for key, name in column_mapping.items()
    )
    return F.struct(F.array_size(header_names).alias("n_fields"), *indexes)


def with_parsed_fields(
    lines_df: DataFrame, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Parse each `line` into the requested string columns, set `reason` if it is malformed, and drop `layout`."""
    reason_sql = "CASE WHEN fields IS NULL THEN 'open_quote' WHEN size(fields) != layout.n_fields THEN 'field_count' END"
    field_exprs = {
        key: _unquote_sql(f"get(fields, layout.{key})") for key in column_mapping
    }
    return with_sql_columns(
        with_sql_columns(lines_df, fields=_split_fields_sql("line")),
        **field_exprs,
        reason=reason_sql,
    ).drop("fields", "layout")


def _split_fields_sql(line: str) -> str:
    """Return SQL that splits a line into fields, keeping quotes. It yields null if a quote is unclosed."""
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                    WHEN (octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 0
                    THEN regexp_extract_all({line} || ',', r'{_CSV_FIELD_PATTERN}') END"""


def _unquote_sql(field: str) -> str:
    unquoted_sql = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""if({field} LIKE '"%"', {unquoted_sql}, {field})"""
