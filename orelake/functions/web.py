"""Extract reporting dimensions from web event URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orelake.functions.text import empty_to_null


def url_path(url: Column | str) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def page_of(url: Column | str) -> Column:
    """Return the URL without its query string and fragment, or null if the result is empty."""
    return empty_to_null(url_path(url))


def campaign_of(url: Column | str) -> Column:
    """Return the first utm_campaign value without URL-decoding it, or null if missing or empty."""
    return empty_to_null(F.regexp_extract(url, "[?&]utm_campaign=([^&#]*)", 1))
