"""String cleaning. Trimming removes only U+0020; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column | str) -> Column:
    return empty_to_null(F.trim(text))


def upper_trimmed(text: Column | str) -> Column:
    return F.upper(F.trim(text))


def lower_trimmed_to_null(text: Column | str) -> Column:
    return F.lower(trim_to_null(text))


def without_spaces(text: Column | str) -> Column:
    return F.replace(text, F.lit(" "), F.lit(""))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
