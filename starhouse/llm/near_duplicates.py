"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact set verification.

1. Collapse documents with identical shingle sets into one node, so exact duplicates add no work.
2. Select nodes that share an LSH bucket as candidates. Only their texts are read again.
3. Compare each candidate with the hub of each of its buckets, the member with the most bucket
   collisions. This connects a near-duplicate group of any size in a linear number of comparisons.
4. Prune buckets that still span multiple groups. A member's overlap with another group is bounded
   by its shareable shingles, those that also occur outside its own group. Members with too few are
   removed. This is lossless and clears buckets caused by common passages or templates in linear
   time.
5. Compare the remaining members outside each bucket's largest group with members of other groups,
   in bounded-size tiles so that no bucket is capped. Shareable shingles are XORed into a second
   parity bitmap. Each differing bit implies a shingle missing from one text, so even near misses
   between variants of a template are filtered out within the tile.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.columns import with_struct_fields
from starhouse.llm.lookups import broadcast_if_small
from starhouse.llm.odd_sketches import SimilarityConfig
from starhouse.operators.components import connected_components
from starhouse.operators.dedup import deduplicate_by_key
from starhouse.operators.joins import join_aggregate
from starhouse.scratch import scratch_scope, stage

# Approximate number of bucket members on each side of a self-join tile.
TILE_SIDE = 512

# The 64-bit words of the shareable shingle bitmap. Separate columns are fastest to compare.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(16)]


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the row's connected component of near-duplicates, and
    ``kept`` is true if it equals the row's key. Texts that are null or have no words never match.
    Matching uses only the text, even for duplicate keys. Null keys sort last. Texts are never
    truncated, and the similarity threshold is inclusive. Other columns are ignored, and empty input
    produces empty output.
    """
    return _assign_representatives(docs, similarity, key, text).select(
        F.col("document.key").alias(key),
        F.col("size").alias("n_shingles"),
        F.col("leader.key").alias("component_id"),
        F.col("document.key").eqNullSafe(F.col("leader.key")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The retained row has the group's smallest key. Rows with the same key and text are deduplicated.
    Only those rows are shuffled for that step; the rest just need an anti join on the keys to drop.
    """
    with scratch_scope(docs.sparkSession) as stage_result:
        is_representative = F.expr("document = leader").alias("leads")
        counts = (
            _assign_representatives(docs, similarity, key, text)
            .groupBy("document", is_representative)
            .count()
        )
        duplicates = stage_result(counts.filter("count > 1 OR NOT leads"))
    packed = docs.select(_document_identity(key, text), F.struct("*").alias("row"))

    def filter_by_keys(keys: DataFrame, how: str) -> DataFrame:
        return packed.join(broadcast_if_small(keys.select("document")), "document", how)

    deduplicated = filter_by_keys(duplicates, "anti")
    repeated_keys = duplicates.filter("leads")
    # Skip the union if there are no keys, as Spark would still scan the texts a second time.
    if not repeated_keys.isEmpty():
        deduplicated = deduplicated.union(
            deduplicate_by_key(
                filter_by_keys(repeated_keys, "semi"), ["document"], ["document"]
            )
        )
    return deduplicated.select("row.*")


def _document_identity(key: str, text: str) -> Column:
    """Build an id that disambiguates duplicate keys by text hash and sorts by key, nulls last."""
    key_fields = F.col(key).isNull().alias("unnamed"), F.col(key).alias("key")
    return F.struct(*key_fields, F.xxhash64(text).alias("hash")).alias("document")


def _assign_representatives(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    """Return each row's ``document`` id, shingle set ``size`` and representative (``leader``)."""
    texts = docs.select(_document_identity(key, text), F.col(text).alias("text"))
    with scratch_scope(docs.sparkSession) as stage_result:
        sketches = stage(
            with_struct_fields(texts, similarity.sketch("text")).drop("text")
        )
        distinct_sketches = deduplicate_by_key(
            sketches.filter("size > 0"), ["digest"], ["document"]
        )
        nodes = stage(
            distinct_sketches.withColumn("node", F.monotonically_increasing_id())
        )
        candidates = stage(_find_candidate_nodes(nodes))
        shingle_sets = stage(_build_shingle_sets(texts, candidates, similarity))

        hub_edges = _verify_pairs(
            _generate_hub_pairs(candidates, similarity), shingle_sets, similarity
        )
        hub_groups = _merge_linked_groups(
            candidates.withColumn("group", F.col("node")), hub_edges
        )
        remaining_candidates = stage(
            _prune_candidates(
                stage(_find_unresolved_nodes(hub_groups).join(shingle_sets, "node")),
                similarity,
            )
        )
        cross_group_pairs = _generate_cross_group_pairs(
            remaining_candidates, similarity
        )
        cross_group_edges = _verify_pairs(
            cross_group_pairs, remaining_candidates, similarity
        )
        final_groups = _merge_linked_groups(
            hub_groups.select("node", "group", "document"), cross_group_edges
        )

        group_representatives = final_groups.groupBy("group").agg(
            F.min("document").alias("leader")
        )
        assignments = join_aggregate(
            final_groups, group_representatives, "group"
        ).select("node", "leader")
        representatives = nodes.join(assignments, "node", "left").select(
            "digest", _representative_or_self()
        )
        return stage_result(
            sketches.join(representatives, "digest", "left").select(
                "document", "size", _representative_or_self()
            )
        )


def _representative_or_self() -> Column:
    return F.coalesce("leader", "document").alias("leader")


def _find_candidate_nodes(nodes: DataFrame) -> DataFrame:
    """Return colliding nodes with their sorted shared ``buckets`` and collision count (``mates``)."""
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    return (
        join_aggregate(members, shared_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("bucket")).alias("buckets"),
            F.sum(F.col("count") - 1).alias("mates"),
        )
        .join(
            nodes.select(
                "node", "document", F.struct("size", "sketch").alias("summary")
            ),
            "node",
        )
    )


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    candidate_keys = broadcast_if_small(candidates.select("document", "node"))
    candidate_texts = deduplicate_by_key(
        texts.join(candidate_keys, "document").drop("document"), ["node"], ["node"]
    )
    return candidate_texts.select("node", similarity.shingles("text").alias("shingles"))


def _generate_hub_pairs(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair each candidate with its bucket hubs, keeping pairs that pass the sketch filter."""
    members = candidates.select("node", "mates", F.explode("buckets").alias("bucket"))
    hubs = members.groupBy("bucket").agg(
        F.max(F.struct("mates", "node"))["node"].alias("other")
    )
    pairs = (
        join_aggregate(members, hubs, "bucket")
        .filter("node != other")
        .select("node", "other")
    )
    return (
        _join_pair_values(pairs.distinct(), candidates, "summary")
        .filter(similarity.is_plausible(F.col("summary"), F.col("other_summary")))
        .selectExpr("node", "other", "node AS group", "other AS other_group")
    )


def _aggregate_multi_group_keys(
    rows: DataFrame, column: str, *agg_exprs: Column
) -> DataFrame:
    is_shared = (F.min("group") < F.max("group")).alias("is_shared")
    return (
        rows.groupBy(column)
        .agg(is_shared, *agg_exprs)
        .filter("is_shared")
        .drop("is_shared")
    )


def _find_unresolved_nodes(grouped_nodes: DataFrame) -> DataFrame:
    """Return nodes in multi-group ``buckets``, with each bucket's ``smallest`` shingle set size."""
    members = grouped_nodes.select(
        "node", "group", "summary.size", F.explode("buckets").alias("bucket")
    )
    multi_group_buckets = _aggregate_multi_group_keys(
        members, "bucket", F.min("size").alias("smallest")
    )
    return (
        join_aggregate(members, multi_group_buckets, "bucket")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "smallest"))).alias(
                "buckets"
            )
        )
        .join(grouped_nodes.select("node", "group", "summary"), "node")
    )


def _prune_candidates(
    unresolved_nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``shareable`` shingle counts and parity bitmaps; prune buckets with no possible match."""
    shingles = unresolved_nodes.select(
        "node", "group", F.explode("shingles").alias("shingle")
    )
    word_index = F.pmod(F.shiftright("shingle", 6), len(_PARITY_COLUMNS))
    bit_mask = F.expr("shiftleft(1L, int(shingle & 63))")
    parity = (
        F.bit_xor(F.when(word_index == i, bit_mask).otherwise(0))
        for i in range(len(_PARITY_COLUMNS))
    )
    shareable_stats = (
        join_aggregate(
            shingles, _aggregate_multi_group_keys(shingles, "shingle"), "shingle"
        )
        .groupBy("node")
        .agg(F.count("*"), *parity)
        .toDF("node", "shareable", *_PARITY_COLUMNS)
    )

    def can_meet_threshold(bucket: Column) -> Column:
        best_case_size = F.greatest(bucket["smallest"], "shareable")
        return similarity.suffices(
            F.col("shareable"), F.col("summary.size") + best_case_size
        )

    return (
        unresolved_nodes.join(shareable_stats, "node")
        .withColumn("buckets", F.filter("buckets", can_meet_threshold)["bucket"])
        .filter(F.size("buckets") > 0)
    )


def _generate_cross_group_pairs(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return distinct same-bucket, cross-group pairs that pass the overlap and sketch filters."""
    members = candidates.select("*", F.posexplode("buckets").alias("place", "bucket"))
    tile_grids = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "group"))["group"].alias("largest"),
            F.ceil((F.sum("count") - F.max("count")) / TILE_SIDE).alias("rows"),
            F.ceil(F.sum("count") / TILE_SIDE).alias("columns"),
        )
        .filter("rows > 0")
    )
    member_cols = ["node", "group", "summary", "shareable", "earlier", *_PARITY_COLUMNS]
    with_prior_buckets = members.withColumn(
        "earlier", F.slice("buckets", 1, F.col("place"))
    )
    tiled = stage(
        join_aggregate(
            with_prior_buckets.select("bucket", *member_cols), tile_grids, "bucket"
        )
    )

    def hash_to_tile(axis: str) -> Column:
        return F.pmod(F.xxhash64("node"), axis).alias(f"among_{axis}")

    def replicate_across(axis: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(axis) - 1)).alias(f"among_{axis}")

    smaller_groups = tiled.filter("`group` != largest")
    left = smaller_groups.select(
        "bucket",
        hash_to_tile("rows"),
        replicate_across("columns"),
        *member_cols,
        "largest",
    )
    right = tiled.select(
        "bucket", replicate_across("rows"), hash_to_tile("columns"), *member_cols
    )
    hamming_distance = " + ".join(
        f"bit_count(one.{word} ^ mate.{word})" for word in _PARITY_COLUMNS
    )
    parity_bound = F.expr(
        f"(one.shareable + mate.shareable - ({hamming_distance})) div 2"
    )
    max_overlap = F.least("one.shareable", "mate.shareable", parity_bound)
    return (
        left.alias("one")
        .join(right.alias("mate"), ["bucket", "among_rows", "among_columns"])
        .filter("mate.group = largest OR one.group < mate.group")
        .filter(
            similarity.suffices(
                max_overlap, F.col("one.summary.size") + F.col("mate.summary.size")
            )
        )
        .filter(similarity.is_plausible(F.col("one.summary"), F.col("mate.summary")))
        .filter(~F.arrays_overlap("one.earlier", "mate.earlier"))
        .select("one.node", "mate.node", "one.group", "mate.group")
        .toDF("node", "other", "group", "other_group")
    )


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the group ids of pairs whose full shingle sets meet the similarity threshold."""
    return (
        _join_pair_values(pairs, shingle_sets, "shingles")
        .filter(similarity.holds(F.col("shingles"), F.col("other_shingles")))
        .select("group", "other_group")
    )


def _join_pair_values(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    values = nodes.select("node", column)
    return pairs.join(values, "node").join(
        values.toDF("other", f"other_{column}"), "other"
    )


def _merge_linked_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the groups in ``members`` connected by ``edges`` and stage the result for reuse."""
    components = connected_components(edges).withColumnRenamed("node", "group")
    joined = members.join(components, "group", "left")
    return stage(joined.withColumn("group", F.coalesce("root", "group")).drop("root"))
