"""Exact co-occurrence counts for item pairs that share a minimum number of baskets.

Pair generation is quadratic in basket size, so three optimizations limit its cost:

* Items below the minimum support cannot be part of a frequent pair and are pruned.
* A frequent pair shares at least ``min_baskets`` baskets, and the smallest is enough to find it.
  Each item is therefore excluded from its ``min_baskets - 1`` largest oversized baskets, which
  are only checked later to verify candidate pairs. This is prefix filtering, as in set similarity
  joins. A huge basket, such as a placeholder order number, is never expanded into pairs.
* The remaining items of oversized baskets are split into chunks and paired across tasks.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.dedup import top_n_per_key
from starhouse.operators.joins import join_aggregate
from starhouse.operators.reshape import filter_not_null
from starhouse.scratch import scratch_scope, stage
from starhouse.session import run_concurrently, get_shuffle_partitions

# Target number of items per chunk. Baskets with more items than this are oversized.
CHUNK_SIZE = 200


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Find frequent item pairs from the non-null ``basket`` and ``item`` columns of ``items``.

    Returns item_a (the smaller), item_b, the number of baskets containing both (``together``) and
    each (``baskets_a``, ``baskets_b``), and the total (``all_baskets``). Duplicates are ignored.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    with scratch_scope(items.sparkSession) as stage_result:
        return stage_result(_compute_frequent_pairs(items, min_baskets, chunk_size))


def _compute_frequent_pairs(
    items: DataFrame, min_baskets: int, chunk_size: int
) -> DataFrame:
    items = stage(items.select("basket", "item").distinct())
    item_support = items.groupBy("item").agg(F.count("*").alias("baskets"))
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    # One row per oversized basket, plus one row with a null basket that aggregates all others.
    basket_stats = basket_sizes.groupBy(
        F.when(F.col("size") > chunk_size, F.col("basket")).alias("basket")
    ).agg(F.max("size").alias("size"), F.count("*").alias("stands_for"))
    frequent_items, basket_stats = run_concurrently(
        items.sparkSession,
        [
            partial(stage, item_support.filter(F.col("baskets") >= min_baskets)),
            partial(stage, basket_stats),
        ],
    )
    basket_count, oversized_count = basket_stats.agg(
        F.sum("stands_for"), F.count("basket")
    ).first()
    oversized_baskets = filter_not_null(basket_stats, "basket").drop("stands_for")

    candidate_items = items.join(frequent_items, "item", "left_semi")
    small_basket_items = candidate_items.join(oversized_baskets, "basket", "left_anti")
    occurrences = _explode_pairs(
        small_basket_items.groupBy("basket").agg(_collect_sorted_items())
    )
    if not oversized_count:
        pair_counts = _count_pairs(occurrences)
    else:
        large_basket_items = stage(candidate_items.join(oversized_baskets, "basket"))
        pair_counts = _count_pairs_with_large_baskets(
            occurrences, large_basket_items, min_baskets, chunk_size
        )

    return (
        pair_counts.filter(F.col("together") >= min_baskets)
        .join(frequent_items.toDF("item_a", "baskets_a"), "item_a")
        .join(frequent_items.toDF("item_b", "baskets_b"), "item_b")
        .select("item_a", "item_b", "together", "baskets_a", "baskets_b")
        .withColumn("all_baskets", F.lit(basket_count).cast("bigint"))
    )


def _collect_sorted_items() -> Column:
    return F.sort_array(F.collect_list("item")).alias("items")


def _explode_pairs(chunks: DataFrame) -> DataFrame:
    exploded_df = chunks.select("items", F.posexplode("items").alias("index", "item_a"))
    following_items = F.slice("items", F.col("index") + 2, F.size("items"))
    return exploded_df.select("item_a", F.explode(following_items).alias("item_b"))


def _count_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("item_a", "item_b").agg(F.count("*").alias("together"))


def _count_pairs_with_large_baskets(
    occurrences: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    chunk_size: int,
) -> DataFrame:
    """Count the pairs in ``occurrences`` together with those from oversized baskets."""
    deferred_items = stage(
        top_n_per_key(
            large_basket_items,
            ["item"],
            [F.desc("size"), "basket"],
            min_baskets - 1,
            "rank",
        )
    )
    prefix_items = stage(
        large_basket_items.join(deferred_items, ["basket", "item"], "left_anti")
    )
    candidate_pairs = _count_pairs(
        occurrences.unionByName(_generate_chunked_pairs(prefix_items, chunk_size))
    )

    deferred_baskets = deferred_items.groupBy("item").agg(F.collect_list("basket"))
    for side in "ab":
        candidate_pairs = join_aggregate(
            candidate_pairs,
            deferred_baskets.toDF(f"item_{side}", side),
            f"item_{side}",
            "left",
        )
    unchecked_baskets = F.array_union(
        F.coalesce("a", F.array()), F.coalesce("b", F.array())
    )
    lookups = candidate_pairs.filter(
        F.col("together") + F.size(unchecked_baskets) >= min_baskets
    ).withColumn("basket", F.explode_outer(unchecked_baskets))
    other_item = F.when(F.array_contains("a", F.col("basket")), F.col("item_b"))
    return (
        lookups.withColumn("item", other_item.otherwise(F.col("item_a")))
        .join(large_basket_items, ["basket", "item"], "left")
        .groupBy("item_a", "item_b")
        .agg((F.max("together") + F.count("size")).alias("together"))
    )


def _generate_chunked_pairs(items: DataFrame, chunk_size: int) -> DataFrame:
    """Generate all item pairs per basket, using chunks of about ``chunk_size`` items."""
    chunk_counts = items.groupBy("basket").agg(
        F.ceil(F.count("*") / chunk_size).alias("chunks")
    )
    chunks = (
        join_aggregate(items, chunk_counts, "basket")
        .groupBy("basket", F.pmod(F.xxhash64("item"), "chunks").alias("chunk"))
        .agg(_collect_sorted_items())
    )
    preceding_chunk_ids = F.sequence(F.lit(0), F.col("chunk") - 1)
    cross_chunk_pairs = (
        chunks.filter(F.col("chunk") > 0)
        .select(
            "basket",
            F.explode(preceding_chunk_ids).alias("chunk"),
            F.col("items").alias("others"),
        )
        .repartition(get_shuffle_partitions(items.sparkSession), "basket", "chunk")
        .join(chunks, ["basket", "chunk"])
        .select("others", F.explode("items").alias("one"))
        .select("one", F.explode("others").alias("other"))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )
    return _explode_pairs(chunks).unionByName(cross_chunk_pairs)
