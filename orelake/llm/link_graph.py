"""Host-level link graph extraction and trust score propagation."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orelake.llm.lookups import join_lookup_table
from orelake.operators.frames import union_by_name
from orelake.operators.joins import ROWS_PER_SALT
from orelake.scratch import cached, materialize

DAMPING = 0.85
NUM_ITERATIONS = 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Match comments and scripts only to skip the anchor tags inside them.
_ANCHOR_TAG = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|(a\s[^<>]*))"
_LINKED_HOST = r"""(?i)\shref\s*=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_REL = r"""(?i)\srel\s*=\s*+(?:["'][^"']*?)?\b(?:nofollow|ugc|sponsored)\b"""


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first `://` up to `/`, `?` or `#`, or "" if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path after the host up to `?` or `#`, or "" if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host_links(
    pages: DataFrame, url: Column | str, html: Column | str
) -> DataFrame:
    """Extract `source` to `target` host edges from page links, excluding self-loops.

    Edges are deduplicated across pages. Links marked nofollow, ugc or sponsored are excluded
    because they do not imply endorsement.
    """
    tags = F.explode(F.regexp_extract_all(html, F.lit(_ANCHOR_TAG), 1)).alias("tag")
    target = ascii_lower(F.regexp_extract("tag", _LINKED_HOST, 1)).alias("target")
    return (
        pages.select(extract_host(url).alias("source"), tags)
        .filter(F.col("tag").contains("//") & ~F.col("tag").rlike(_NOFOLLOW_REL))
        .select("source", target)
        .filter("source != '' AND target != '' AND source != target")
        .distinct()
    )


def compute_trust_scores(
    links: DataFrame,
    trusted: DataFrame,
    blocked: DataFrame,
    damping: float = DAMPING,
    num_iterations: int = NUM_ITERATIONS,
    links_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Compute `trust` and `distrust` for each `host` within `num_iterations` hops of a seed host.

    Trust is PageRank personalised to the `trusted` hosts (TrustRank, Gyongyi et al. 2004).
    Distrust is computed the same way from the `blocked` hosts on the reversed graph, so it
    penalises hosts that link to them. Both are scaled so that each seed starts at 1:

        score(host) = is_seed(host) + damping * sum(score(source) / out_degree(source))

    Each iteration propagates only the mass received in the previous one, with map-side aggregation.
    Edges of high-degree hosts are salted, and that partitioning is reused across iterations.
    """
    edges_expr = "stack(2, true, source, target, false, target, source) AS (is_trust, host, next)"
    join_keys = ["is_trust", "host"]
    edges = materialize(links.selectExpr(edges_expr))
    num_salts = F.ceil(F.count("*") / links_per_salt).alias("salts")
    degrees = materialize(
        edges.groupBy(*join_keys).agg(F.count("*").alias("degree"), num_salts)
    )
    salted_edges = join_lookup_table(edges, degrees, join_keys).selectExpr(
        *join_keys, "pmod(xxhash64(next), salts) AS salt", "next"
    )
    salted_edges = salted_edges.repartition(*join_keys, "salt").sortWithinPartitions(
        *join_keys, "salt"
    )

    seeds = trusted.selectExpr("true", "host").union(
        blocked.selectExpr("false", "host")
    )
    deltas = [
        materialize(seeds.toDF(*join_keys).distinct().withColumn("mass", F.lit(1.0)))
    ]
    with cached(salted_edges):
        while len(deltas) <= num_iterations and deltas[-1].count():
            contributions = (
                deltas[-1]
                .join(degrees, join_keys)
                .withColumn("mass", damping * F.col("mass") / F.col("degree"))
                .withColumn("salt", F.expr("explode(sequence(0, salts - 1))"))
            )
            messages = salted_edges.join(
                contributions, [*join_keys, "salt"]
            ).withColumn("host", F.col("next"))
            deltas.append(
                materialize(
                    messages.groupBy(*join_keys).agg(F.sum("mass").alias("mass"))
                )
            )
    return (
        union_by_name(deltas)
        .groupBy("host")
        .agg(
            F.expr("sum(if(is_trust, mass, 0)) AS trust"),
            F.expr("sum(if(is_trust, 0, mass)) AS distrust"),
        )
    )


def _extract_url_part(url: Column | str, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))
