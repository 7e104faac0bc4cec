"""Next-purchase product recommendations for each customer.

A product's score is the probability that the customer's next purchase is from its family, times the
product's recent share of that family. A customer's affinity for a family is its share of their
purchase history, smoothed towards its share across all customers.

Products within a family therefore rank the same for all customers. The best offers are among the
top unpurchased products of a few ranked lists, which avoids a cross join of customers with the
whole catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.operators.dedup import top_n_per_key
from starhouse.operators.joins import fits_broadcast, join_aggregate
from starhouse.operators.reshape import filter_not_null
from starhouse.operators.running import with_running_totals
from starhouse.scratch import scratch_scope, stage
from starhouse.session import get_shuffle_partitions
from starhouse.silver.cleaning import filter_current_versions

# Half-life of a purchase's contribution to a product's popularity.
HALF_LIFE_DAYS = 365
# Prior weight of global popularity, equivalent to this many products in a customer's own history.
GLOBAL_POPULARITY_WEIGHT = 6

# Key of the global list, which ranks all products. Family lists use "/<family>/".
_GLOBAL_LIST_KEY = "/"
# Number of positions at the head of each list that are searched in an array. Few customers need more.
_HEAD_SIZE = 40


def recommend(
    sales: DataFrame, product_versions: DataFrame, cutoff: date, num_offers: int = 10
) -> DataFrame:
    """Return the top ``num_offers`` products for every customer with purchases up to ``cutoff``.

    ``sales`` and ``product_versions`` are silver tables. Candidates are current products that others
    have bought and the customer hasn't. If there are fewer than ``num_offers``, all are returned.
    """
    if num_offers < 1:
        raise ValueError("offers must be at least 1")
    with scratch_scope(sales.sparkSession) as stage_result:
        return stage_result(
            _select_top_offers(sales, product_versions, cutoff, num_offers)
        )


def _select_top_offers(
    sales: DataFrame, product_versions: DataFrame, cutoff: date, num_offers: int
) -> DataFrame:
    purchases = stage(_get_weighted_purchases(sales, cutoff))
    rankings = stage(_rank_products_by_popularity(purchases, product_versions))
    positions = rankings.select("product_number", "list", "place")
    if fits_broadcast(positions):
        positions = F.broadcast(positions)
    owned = stage(
        purchases.join(positions, "product_number").select(
            "customer_id", "list", "place"
        )
    )

    head_size = max(_HEAD_SIZE, num_offers)
    ownership = stage(_summarise_ownership(owned, head_size, num_offers))
    tail_offers = (
        _find_tail_positions(
            ownership.filter(F.size("free") < num_offers), owned, head_size, num_offers
        )
        .join(rankings, ["list", "place"])
        .select("customer_id", _score_offer().alias("offer"))
    )
    # Repartition by customer before exploding the unpurchased positions. The list heads are small
    # enough for Spark to broadcast, so the candidates are scored and ranked without being shuffled.
    list_heads = stage(rankings.filter(F.col("place") <= head_size).hint("rebalance"))
    scored_offers = (
        ownership.unionByName(tail_offers, allowMissingColumns=True)
        .repartition(get_shuffle_partitions(sales.sparkSession), "customer_id")
        .withColumn("place", F.explode_outer("free"))
        .join(list_heads, ["list", "place"], "left")
        .select("customer_id", F.inline(F.array(F.coalesce("offer", _score_offer()))))
        .filter(F.col("score").isNotNull())
    )
    order_by = [F.desc("score"), "product_number"]
    top_offers = top_n_per_key(
        scored_offers, ["customer_id"], order_by, num_offers, "offer_rank"
    )
    return top_offers.select("customer_id", "offer_rank", "product_number", "score")


def _score_offer() -> Column:
    """Return a (product_number, score) struct for an unpurchased position in a customer's list.

    The global list is scored on global popularity alone. Products from a family that the customer
    has bought from score null there, as they get their full score from the family list.
    """
    is_family_list = F.col("list") != _GLOBAL_LIST_KEY
    affinity = F.when(
        is_family_list, F.col("owned") * F.col("share_of_list")
    ).otherwise(0)
    score = (affinity + GLOBAL_POPULARITY_WEIGHT * F.col("share_of_all")) / (
        F.col("all_owned") + GLOBAL_POPULARITY_WEIGHT
    )
    is_eligible = is_family_list | ~F.array_contains(
        "known_lists", F.col("family_list")
    )
    return F.struct("product_number", F.when(is_eligible, score).alias("score"))


def _get_weighted_purchases(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per customer and purchased product, with a time-decayed integer weight."""
    age_days = F.datediff(F.lit(cutoff), F.max("sls_order_dt"))
    return (
        filter_not_null(sales, "sls_cust_id", "sls_prd_key")
        .filter(F.col("sls_order_dt") <= cutoff)
        .groupBy(
            F.col("sls_cust_id").alias("customer_id"),
            F.col("sls_prd_key").alias("product_number"),
        )
        .agg(F.ceil(F.pow(0.5, age_days / HALF_LIFE_DAYS) * 1000).alias("weight"))
    )


def _rank_products_by_popularity(
    purchases: DataFrame, product_versions: DataFrame
) -> DataFrame:
    """Rank every current product with sales by popularity, within its family and globally.

    A product's family is the first part of its category id.
    """
    families = (
        filter_current_versions(product_versions)
        .groupBy(F.col("prd_key").alias("product_number"))
        .agg(F.min(F.substring_index("cat_id", "_", 1)).alias("family"))
    )
    entries = stage(
        purchases.groupBy("product_number")
        .agg(F.sum("weight").alias("weight"))
        .join(families, "product_number")
        .withColumn("family_list", F.format_string("/%s/", "family"))
        .withColumn("list", F.explode(F.array(F.lit(_GLOBAL_LIST_KEY), "family_list")))
    )
    ranked = with_running_totals(
        entries.withColumn("descending", -F.col("weight")),
        group=["list"],
        order=["descending", "product_number"],
        totals={"place": F.lit(1)},
    )
    list_weights = entries.groupBy("list").agg(F.sum("weight").alias("list_weight"))
    total_weight = (
        list_weights.filter(F.col("list") == _GLOBAL_LIST_KEY)
        .select("list_weight")
        .scalar()
    )
    return join_aggregate(ranked, list_weights, "list").select(
        "list",
        "place",
        "product_number",
        "family_list",
        (F.col("weight") / F.col("list_weight")).alias("share_of_list"),
        (F.col("weight") / total_weight).alias("share_of_all"),
    )


def _summarise_ownership(
    owned: DataFrame, head_size: int, num_offers: int
) -> DataFrame:
    """Return the owned count and first unpurchased (``free``) head positions per customer and list.

    The global list's row also holds ``known_lists``, the lists that the customer has bought from.
    """
    owned_positions = F.collect_list(
        F.when(F.col("place") <= head_size, F.col("place"))
    )
    head_positions = F.sequence(F.lit(1), F.lit(head_size).cast("bigint"))
    candidate_positions = F.slice(
        F.array_except(head_positions, owned_positions), 1, num_offers
    )
    customer_window = Window.partitionBy("customer_id")
    known_lists = F.when(
        F.col("list") == _GLOBAL_LIST_KEY, F.collect_list("list").over(customer_window)
    )
    return (
        owned.groupBy("customer_id", "list")
        .agg(F.count("*").alias("owned"), candidate_positions.alias("free"))
        .withColumn("all_owned", F.max("owned").over(customer_window))
        .withColumn("known_lists", known_lists)
    )


def _find_tail_positions(
    ownership: DataFrame, owned: DataFrame, head_size: int, num_offers: int
) -> DataFrame:
    """Find unpurchased positions beyond the list head for customers who own nearly all of the head.

    If a customer owns n products in a list, its first n + ``num_offers`` positions are sufficient.
    These are generated in chunks and rebalanced, as a walk-in account may own every product.
    """
    max_position = F.col("owned") + num_offers
    chunks = ownership.withColumn(
        "run", F.explode(F.sequence(F.lit(head_size + 1), max_position, F.lit(1000)))
    )
    positions = chunks.hint("rebalance").withColumn(
        "place", F.explode(F.sequence("run", F.least(F.col("run") + 999, max_position)))
    )
    return positions.drop("run").join(
        owned.filter(F.col("place") > head_size),
        ["customer_id", "list", "place"],
        "left_anti",
    )
