"""Exact co-occurrence counts via block matrix multiplication, without exploding basket pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.operators.joins import lookup_join
from orelake.operators.ordered import with_running_sums
from orelake.operators.ranking import top_per_group
from orelake.scratch import materialize

BLOCK_ITEMS = 1024

_ENTRIES_PER_SHARD = 1_000_000


def top_cooccurring_items(
    df: DataFrame, k: int, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the `k` other items that share the most baskets with each item, breaking ties by item.

    `df` must contain distinct (basket, item) rows and is scanned several times. The output columns
    are item, place, partner, shared, item_baskets and partner_baskets.
    """
    item_counts = materialize(df.groupBy("item").agg((-F.count("*")).alias("rarity")))
    # Assigning ids by popularity keeps most of each basket's items in the first block.
    ranked_items = with_running_sums(
        item_counts, [], ["rarity", "item"], {"items": F.lit(1)}
    )
    items = ranked_items.selectExpr(
        "item", "running_items - 1 AS id", "-rarity AS baskets"
    )
    items = materialize(items)
    basket_items = materialize(lookup_join(df, items, "item", "inner").drop("item"))

    pair_counts = _count_cooccurrences(
        basket_items, _prune_candidates(basket_items, k), block_items
    )
    partners = items.toDF("partner", "partner_id", "partner_baskets")
    joined_df = lookup_join(pair_counts, partners, "partner_id")
    top_pairs = top_per_group(joined_df, ["id"], k, F.desc("shared"), "partner")
    return top_pairs.join(items.toDF("item", "id", "item_baskets"), "id").select(
        "item", "place", "partner", "shared", "item_baskets", "partner_baskets"
    )


def _prune_candidates(basket_items: DataFrame, k: int) -> DataFrame:
    """Drop rows that cannot be among any item's top `k` partners.

    Items that occur only in the same single basket always tie, so only the first `k` of them can
    be selected. One extra is kept because an item cannot be its own partner.
    """
    singletons = top_per_group(
        basket_items.filter("baskets = 1"), ["basket"], k + 1, "id"
    )
    return basket_items.filter("baskets > 1").unionByName(singletons.drop("place"))


def _count_cooccurrences(
    basket_items: DataFrame, partners: DataFrame, block_items: int
) -> DataFrame:
    """Return the non-zero cells of the co-occurrence matrix as id, partner_id and shared.

    The matrix is split into `block_items` x `block_items` tiles and the baskets into shards of
    bounded size. Each task multiplies one shard's indicator matrices for one tile and emits only
    the aggregated counts.
    """

    def group_into_blocks(df: DataFrame, prefix: str) -> DataFrame:
        block_start = F.expr(f"id - id % {block_items}").alias(f"{prefix}_start")
        offsets = F.collect_list((F.col("id") % block_items).cast("int")).alias(
            f"{prefix}_offsets"
        )
        return df.groupBy("basket", block_start).agg(offsets)

    def multiply_blocks(key, baskets):
        import numpy as np
        import pyarrow as pa

        def build_indicator_matrix(lists):
            unique_offsets, col_indices = np.unique(
                lists.flatten().to_numpy(), return_inverse=True
            )
            matrix = np.zeros((len(lists), len(unique_offsets)), np.float32)
            matrix[
                np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
                col_indices,
            ] = 1
            return unique_offsets, matrix

        tile = np.zeros((block_items, block_items), np.int64)
        for batch in baskets.to_batches(max_chunksize=4096):
            rows, left = build_indicator_matrix(batch["item_offsets"])
            columns, right = build_indicator_matrix(batch["partner_offsets"])
            tile[np.ix_(rows, columns)] += (left.T @ right).astype(np.int64)
        rows, columns = np.nonzero(tile)
        ids = {"id": rows + key[0].as_py(), "partner_id": columns + key[1].as_py()}
        return pa.table({**ids, "shared": tile[rows, columns]})

    parallelism = basket_items.sparkSession.sparkContext.defaultParallelism
    num_shards = max(parallelism, basket_items.count() // _ENTRIES_PER_SHARD)
    return (
        group_into_blocks(basket_items, "item")
        .join(group_into_blocks(partners, "partner"), "basket")
        .withColumn("shard", F.pmod(F.xxhash64("basket"), num_shards))
        .drop("basket")
        .groupBy("item_start", "partner_start", "shard")
        .applyInArrow(multiply_blocks, "id bigint, partner_id bigint, shared bigint")
        .filter("id != partner_id")
        .groupBy("id", "partner_id")
        .agg(F.sum("shared").alias("shared"))
    )
