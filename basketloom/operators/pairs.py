"""Exact co-occurrence counts of item pairs, for baskets of any size.

Three optimizations limit the number of pairs and avoid skew, without affecting counts that meet the minimum support:

- Items below the minimum support are pruned first (Agrawal and Srikant, 1994).
- A pair with support of at least m occurs in some basket outside any m - 1 baskets. So the m - 1 largest baskets are
  never exploded into pairs. A bitmask per item records which of them contain it, and completes the counts afterwards.
- Every other large basket is split into blocks, and its block pairs are distributed across all tasks.

Items are encoded as integer IDs, and each task pre-aggregates its pairs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketloom.operators.ranking import add_row_number
from basketloom.sources.storage import StagedTable, stage

# A basket with more items than this counts as large, and is split into blocks of about this size.
BLOCK_ITEMS = 512
# Target number of block pairs per task.
TASK_BLOCK_PAIRS = 16
MASK_BITS = 63


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return `item`, `partner`, `together`, `item_baskets` and `partner_baskets` for each frequent item pair.

    A frequent pair occurs in at least `min_support` baskets and is returned in both directions. `basket_items` must
    have distinct rows of `basket` and `item`, without nulls. It is read twice, so it is best materialized first.
    """
    if min_support < 1:
        raise ValueError("a pair has to be in at least one basket")
    counts = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    items = stage(
        add_row_number(stage(counts, "item-counts"), ["item"], "number"), "items"
    ).rows
    encoded = stage(
        basket_items.join(items, "item").select("basket", "number"), "basket-items"
    ).rows
    basket_sizes = encoded.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = stage(
        basket_sizes.filter(F.col("size") > block_size), "large-baskets"
    )

    pairs = _explode_pairs(
        _collect_sorted_lists(
            encoded.join(large_baskets.rows, "basket", "left_anti"), "basket"
        )
    )
    items, num_masked = items.withColumn("mask", F.lit(0)), min(
        min_support - 1, MASK_BITS, large_baskets.count
    )
    if large_baskets.count:
        ranked = stage(
            add_row_number(large_baskets, [F.desc("size"), "basket"], "rank"),
            "basket-ranks",
        )
        pairs = pairs.union(_pairs_by_blocks(encoded, ranked, num_masked, block_size))
        masked_items = encoded.join(
            ranked.rows.filter(F.col("rank") <= num_masked), "basket"
        )
        masks = masked_items.groupBy("number").agg(
            F.expr("bit_or(shiftleft(1L, int(rank) - 1)) AS mask")
        )
        items = stage(
            items.drop("mask").join(masks, "number", "left").fillna({"mask": 0}),
            "items",
        ).rows

    def build_lookup(id_col: str, struct_col: str) -> DataFrame:
        return items.select(
            F.col("number").alias(id_col),
            F.struct("item", "baskets", "mask").alias(struct_col),
        )

    candidates = (
        pairs.groupBy("low", "high")
        .count()
        .filter(F.col("count") + num_masked >= min_support)
    )
    enriched = candidates.join(build_lookup("low", "one"), "low").join(
        build_lookup("high", "other"), "high"
    )
    both_directions = "inline(array(named_struct('a', one, 'b', other), named_struct('a', other, 'b', one)))"
    pair_counts = enriched.selectExpr(
        both_directions, "count + bit_count(one.mask & other.mask) AS together"
    )
    return pair_counts.filter(F.col("together") >= min_support).selectExpr(
        "a.item AS item",
        "b.item AS partner",
        "together",
        "a.baskets AS item_baskets",
        "b.baskets AS partner_baskets",
    )


def _collect_sorted_lists(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )


def _explode_pairs(item_lists: DataFrame) -> DataFrame:
    exploded = item_lists.selectExpr("numbers", "posexplode(numbers) AS (place, low)")
    return exploded.selectExpr(
        "low", "explode(slice(numbers, place + 2, size(numbers))) AS high"
    )


def _pairs_by_blocks(
    encoded: DataFrame, ranked: StagedTable, num_masked: int, block_size: int
) -> DataFrame:
    """Generate the item pairs of the large baskets block by block, skipping the `num_masked` largest."""
    baskets = ranked.rows.filter(F.col("rank") > num_masked).selectExpr(
        "basket", f"ceil(size / {block_size}) AS blocks"
    )
    (num_block_pairs,) = baskets.selectExpr(
        "coalesce(sum(blocks * (blocks + 1) DIV 2), 0)"
    ).first()
    num_tasks = max(
        num_block_pairs // TASK_BLOCK_PAIRS,
        encoded.sparkSession.sparkContext.defaultParallelism,
    )

    block_items = encoded.join(baskets, "basket").withColumn(
        "block", F.pmod(F.xxhash64("number"), "blocks")
    )
    blocks = _collect_sorted_lists(block_items, "basket", "blocks", "block")
    blocks = blocks.withColumn("mate", F.expr("explode(sequence(0, blocks - 1))"))
    keyed = blocks.selectExpr(
        "basket",
        "least(block, mate) AS first",
        "greatest(block, mate) AS second",
        "numbers",
    )
    keys = ["basket", "first", "second"]
    block_pairs = (
        keyed.repartition(num_tasks, *keys)
        .groupBy(*keys)
        .agg(F.collect_list("numbers").alias("sides"))
    )

    # A block paired with itself appears once in `sides`, and each of its item pairs must be emitted only once.
    left_items = block_pairs.filter("first = second OR size(sides) = 2").selectExpr(
        "*", "explode(sides[0]) AS one"
    )
    item_pairs = left_items.selectExpr(
        "first = second AS is_alone", "one", "explode(element_at(sides, -1)) AS other"
    )
    deduplicated = item_pairs.filter("one < other OR NOT is_alone")
    return deduplicated.selectExpr(
        "least(one, other) AS low", "greatest(one, other) AS high"
    )
