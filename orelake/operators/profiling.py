"""Data profiling: column statistics, type inference, and frequent values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.functions.parsing import is_integer, is_number, parse_date
from orelake.functions.text import quoted, trim_to_null
from orelake.operators.frames import from_records


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `id_columns`, column_name, and the value cast to string."""
    string_columns = [
        F.col(quoted(name)).cast("string").alias(name) for name in columns
    ]
    return df.unpivot(list(id_columns), string_columns, "column_name", "value")


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return table size and each column's null, blank and distinct counts, range and max length.

    All columns are profiled in one scan. Grouping by value first gives an exact distinct count
    and lets the other statistics aggregate over one row per distinct value.
    """

    def count_where(condition: str):
        return F.expr(f"sum(if({condition}, copies, 0))")

    value_counts_df = (
        _unpivot_columns(df, columns)
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("copies"))
    )
    placeholders = [{"column_name": name, "copies": 0} for name in columns]
    placeholders_df = from_records(
        df.sparkSession, placeholders, dict(value_counts_df.dtypes)
    )
    return (
        value_counts_df.union(placeholders_df)
        .groupBy("column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
            count_where("value IS NULL").alias("null_count"),
            count_where("trim(value) = ''").alias("blank_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max(F.length("value")).alias("max_length"),
        )
    )


def infer_types(df: DataFrame, columns: Sequence[str], per: str) -> DataFrame:
    """Infer the narrowest type that fits each string column's non-blank values, grouped by `per`."""
    type_counts_df = (
        _unpivot_columns(df, columns, [per])
        .groupBy(per, "column_name")
        .agg(
            F.count_if(F.trim("value") != "").alias("value_count"),
            F.count_if(is_integer("value")).alias("integer_count"),
            F.count_if(is_number("value")).alias("number_count"),
            F.count(parse_date("value")).alias("date_count"),
        )
    )
    inferred_type_sql = """CASE value_count
        WHEN 0 THEN 'string'
        WHEN integer_count THEN 'bigint'
        WHEN number_count THEN 'double'
        WHEN date_count THEN 'date'
        ELSE 'string' END"""
    return type_counts_df.withColumn("inferred_type", F.expr(inferred_type_sql))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], one_in_n: int = 200
) -> DataFrame:
    """Return each column's trimmed, non-blank values with a frequency of at least 1 / `one_in_n`.

    A frequent-items sketch finds at most 2 * `one_in_n` candidates per column, with no false
    negatives. A second scan counts only the candidates, so other values are never shuffled.
    """
    trimmed_df = df.select(*[trim_to_null(name).alias(name) for name in columns])
    frequent_items_df = trimmed_df.freqItems(list(columns), 0.5 / one_in_n).toDF(
        *columns
    )
    candidates_df = frequent_items_df.unpivot(
        [], list(columns), "column_name", "values"
    ).select("column_name", F.explode("values").alias("value"))
    total_rows = F.lit(df.count()).cast("bigint")
    return (
        _unpivot_columns(trimmed_df, columns)
        .join(F.broadcast(candidates_df), ["column_name", "value"], "left_semi")
        .groupBy("column_name", F.col("value").alias("key_value"))
        .agg(F.count("*").alias("approx_rows"), total_rows.alias("table_rows"))
        .filter(F.col("approx_rows") * one_in_n >= total_rows)
    )
