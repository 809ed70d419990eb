"""URL filtering with allow and block rules, falling back to host reputation if no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.functions.text import quoted
from orelake.llm.link_graph import (
    DAMPING,
    NUM_ITERATIONS,
    ascii_lower,
    extract_host_links,
    extract_host,
    extract_path,
    compute_trust_scores,
)
from orelake.llm.lookups import add_lookup_columns
from orelake.llm.workers import columns_except
from orelake.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MIN_DISTRUST = 0.05
# Keywords for gambling, adult, pharmacy and spam sites, matched as whole words in the hostname.
UNWANTED_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict", "trust", "distrust")


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    trusted_hosts: DataFrame | None = None,
    blocked_hosts: DataFrame | None = None,
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
    min_distrust: float = MIN_DISTRUST,
    damping: float = DAMPING,
    num_iterations: int = NUM_ITERATIONS,
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Add each page's `host`, `path`, `rule`, `verdict`, and its host's `trust` and `distrust`.

    The longest matching rule applies, and block rules take precedence on ties. An unmatched page
    is blocked if its host's distrust is at least `min_distrust` and exceeds its trust; see
    `link_graph.compute_trust_scores`.

    Distrust is seeded from `blocked_hosts`, hostnames containing one of the `unwanted_words`, and
    hosts where rules block most pages. Trust is seeded from `trusted_hosts` and the remaining hosts
    where rules allow most pages. Both host lists are DataFrames of any size with a `host` column.

    A URL that is null or lacks `://` gets an empty host and path, zero scores, and is allowed.
    Null HTML contributes no links.
    Duplicate rows get identical results, output columns overwrite existing columns of the same
    name, and empty input returns an empty DataFrame.
    """
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"Rules must {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}"
        )
    url = F.col(quoted(url_column))
    other_columns = columns_except(pages, _OUTPUT_COLUMNS)
    parsed_pages = pages.select(
        *other_columns, extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    pages_with_rules = parsed_pages.withColumns(_match_rules(rules))
    links = materialize(extract_host_links(pages, url, quoted(html_column)))

    host_verdicts = pages_with_rules.select("host", "verdict").union(
        links.selectExpr("target", "'linked'")
    )
    majority_sql = (
        "2 * count_if(verdict = '{}') > count_if(verdict IS DISTINCT FROM 'linked')"
    )
    keywords = F.lit(list(unwanted_words)).cast("array<string>")
    has_unwanted_word = F.arrays_overlap(F.split("host", "[^a-z]+"), keywords)
    hosts = materialize(
        host_verdicts.filter("host != ''")
        .groupBy("host")
        .agg(
            F.expr(majority_sql.format(ALLOW)).alias("is_allowed"),
            (F.expr(majority_sql.format(BLOCK)) | has_unwanted_word).alias(
                "is_blocked"
            ),
        )
    )

    def select_seeds(condition: str, explicit_hosts: DataFrame | None) -> DataFrame:
        matched_hosts = hosts.filter(condition).select("host")
        if explicit_hosts is None:
            return matched_hosts
        return matched_hosts.union(
            explicit_hosts.filter("host != ''").select(ascii_lower("host"))
        )

    trust_seeds = select_seeds("is_allowed AND NOT is_blocked", trusted_hosts)
    scores = compute_trust_scores(
        links,
        trust_seeds,
        select_seeds("is_blocked", blocked_hosts),
        damping,
        num_iterations,
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    return (
        add_lookup_columns(pages_with_rules, F.col("host"), scores)
        .withColumns(
            {score: F.coalesce(score, F.lit(0.0)) for score in ("trust", "distrust")}
        )
        .withColumn(
            "verdict",
            F.coalesce("verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)),
        )
        .select(*other_columns, *_OUTPUT_COLUMNS)
    )


def _match_rules(rules: Sequence[Rule]) -> dict[str, Column]:
    """Build `rule` and `verdict` columns from the highest-priority match, or null if none."""
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    conditions = [rule.fits(F.col("host"), F.col("path")) for rule in sorted_rules]

    def select_first_match(values: list[str]) -> Column:
        return F.coalesce(*map(F.when, conditions, values), F.lit(None).cast("string"))

    return {
        "rule": select_first_match([rule.name for rule in sorted_rules]),
        "verdict": select_first_match([rule.verdict for rule in sorted_rules]),
    }
