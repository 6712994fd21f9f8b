"""Market basket analysis: product pair affinity, frequent itemsets and co-purchase PageRank."""

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.baskets import Baskets
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize, scratch_space

DAMPING_FACTOR = 0.85


def compute_pair_affinity(baskets: Baskets, min_carts: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_carts`` baskets, with their lift and confidence in both directions."""
    products = baskets.products_in_at_least(min_carts)
    pair_carts = F.col("pair_carts")
    lift = (
        pair_carts.cast("double")
        * baskets.count()
        / (F.col("carts_a").cast("double") * F.col("carts_b"))
    )
    with baskets.sized_for_pairs():
        counts = _count_candidate_pairs(
            baskets, products.select("product_id"), min_carts
        )
        pairs = materialize(
            counts.withColumnRenamed("carts", "pair_carts").filter(
                pair_carts >= min_carts
            )
        )
        for side in "ab":
            pairs = lookup(
                pairs,
                products.toDF(f"product_{side}", f"carts_{side}"),
                f"product_{side}",
            )
        pairs = materialize(pairs)
    return pairs.select(
        "product_a",
        "product_b",
        "pair_carts",
        "carts_a",
        "carts_b",
        (pair_carts / F.col("carts_a")).alias("confidence_ab"),
        (pair_carts / F.col("carts_b")).alias("confidence_ba"),
        lift.alias("lift"),
    )


def find_frequent_itemsets(
    baskets: Baskets, max_size: int = 4, min_carts: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Return the frequent itemsets of 2 to ``max_size`` products.

    An itemset must occur in at least ``min_carts`` baskets and have a support of at least ``1 / support_divisor``.
    Itemsets are extended one product at a time. Each row represents baskets that contain a frequent ``prefix``, and
    its ``tail`` is pruned to the later products that can still extend it. The number of frequent products is at most
    ``support_divisor`` times the mean basket size, which bounds every array regardless of table or cart size.
    """
    basket_count = baskets.count()
    min_support_count = max(min_carts, math.ceil(basket_count / support_divisor))
    members = baskets.by_product.join(
        baskets.members, baskets.products_in_at_least(min_support_count), "left_semi"
    )
    projected = members.groupBy("cart_id").agg(
        F.array().cast("array<bigint>").alias("prefix"),
        F.sort_array(F.collect_list("product_id")).alias("tail"),
        F.lit(1).alias("carts"),
    )

    frequent_itemsets = []
    for _ in range(2, max_size + 1):
        merged = (
            projected.filter(F.size("tail") > 1)
            .groupBy("prefix", "tail")
            .agg(F.sum("carts").alias("carts"))
        )
        extended = _extend_prefixes(materialize(merged))
        candidates = extended.withColumn("last", F.explode("tail"))
        counts = candidates.groupBy("prefix", "last").agg(F.sum("carts").alias("carts"))
        frequent_itemsets.append(
            materialize(counts.filter(F.col("carts") >= min_support_count))
        )
        extensions = (
            frequent_itemsets[-1]
            .groupBy("prefix")
            .agg(F.collect_list("last").alias("extensions"))
        )
        pruned_tail = F.filter(
            "tail", lambda product: F.array_contains("extensions", product)
        )
        projected = lookup(extended, extensions, "prefix", "inner").withColumn(
            "tail", pruned_tail
        )

    product_ids = F.array_append("prefix", F.col("last"))
    return reduce(DataFrame.unionByName, frequent_itemsets).select(
        F.array_join(product_ids.cast("array<string>"), ",").alias("product_ids"),
        F.size(product_ids).alias("set_size"),
        "carts",
        (F.col("carts") / basket_count).alias("support"),
    )


def compute_copurchase_pagerank(baskets: Baskets, iterations: int = 10) -> DataFrame:
    """Compute PageRank over co-purchased products, weighting each edge by the number of carts containing both."""
    with scratch_space(
        baskets.members.sparkSession
    ) as scratch, baskets.sized_for_members():
        ones = scratch.materialize(
            baskets.members.select("product_id")
            .distinct()
            .withColumn("value", F.lit(1))
        )
        with baskets.neighbour_sums(like=ones, times=iterations + 1) as compute_inflows:
            weights = scratch.materialize(
                compute_inflows(ones).withColumnRenamed("inflow", "weight")
            )
            uniform_score = 1 / max(weights.count(), 1)
            ranks = weights.withColumn("score", F.lit(uniform_score))
            score = (
                (1 - DAMPING_FACTOR) * uniform_score + DAMPING_FACTOR * F.col("inflow")
            ).alias("score")
            for _ in range(iterations):
                inflows = compute_inflows(
                    ranks.withColumn("value", F.col("score") / F.col("weight"))
                )
                weighted = inflows.join(weights.hint("merge"), "product_id")
                ranks = scratch.materialize(weighted.select(*weights.columns, score))
        scores = ranks.select("product_id", "score").hint("merge")
        return materialize(count_neighbours(baskets).join(scores, "product_id"))


def count_neighbours(baskets: Baskets) -> DataFrame:
    """Count the distinct products each product shares a basket with, omitting products that have none.

    Products in exactly the same wide baskets are grouped, since they co-occur with the same products there. For wide
    baskets, however many there are, only pairs of groups are therefore enumerated.
    """
    with baskets.sized_for_pairs():
        return materialize(_count_basket_neighbours(baskets))


def _count_basket_neighbours(baskets: Baskets) -> DataFrame:
    narrow, wide = baskets.members_by_width
    pairs = baskets.pair_counts(narrow)
    if wide is None:
        return (
            _symmetrize_pairs(pairs)
            .groupBy("product_id")
            .agg(F.count("*").alias("neighbours"))
        )

    # Group products by a 128-bit hash of their wide baskets. The minimum product_id is the group ID.
    hash_parts = (
        F.bit_xor(F.xxhash64(F.lit(part), "cart_id")).alias(part)
        for part in ("high", "low")
    )
    hashed = materialize(
        wide.groupBy("product_id").agg(F.struct(*hash_parts).alias("baskets"))
    )
    groups = materialize(
        hashed.groupBy("baskets").agg(
            F.min("product_id").alias("group"), F.count("*").alias("met")
        )
    )
    product_groups = materialize(
        lookup(hashed, groups, "baskets").select("product_id", "group")
    )
    representatives = baskets.by_product.join(
        wide, groups.select(F.col("group").alias("product_id")), "left_semi"
    )
    group_pairs = materialize(
        _symmetrize_pairs(baskets.pair_counts(representatives)).union(
            groups.select("group", "group")
        )
    )
    neighbour_sizes = lookup(
        group_pairs, groups.select(F.col("group").alias("other"), "met"), "other"
    )
    wide_degrees = neighbour_sizes.groupBy(F.col("product_id").alias("group")).agg(
        (F.sum("met") - 1).alias("met")
    )

    pairs = materialize(pairs)
    for side in "ab":
        pairs = lookup(
            pairs,
            product_groups.toDF(f"product_{side}", f"group_{side}"),
            f"product_{side}",
        )
    narrow_only_pairs = lookup(
        pairs,
        group_pairs.toDF("group_a", "group_b"),
        ["group_a", "group_b"],
        "left_anti",
    )
    partial_degrees = (
        lookup(product_groups, wide_degrees, "group")
        .drop("group")
        .union(_symmetrize_pairs(narrow_only_pairs).select("product_id", F.lit(1)))
    )
    return partial_degrees.groupBy("product_id").agg(F.sum("met").alias("neighbours"))


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    endpoints = [F.col("product_a"), F.col("product_b")]
    edges = (
        F.struct(src.alias("product_id"), dst.alias("other"))
        for src, dst in (endpoints, endpoints[::-1])
    )
    return pairs.select(F.inline(F.array(*edges)))


def _count_candidate_pairs(
    baskets: Baskets, products: DataFrame, min_carts: int
) -> DataFrame:
    """Return the exact ``carts`` count for every pair of ``products`` that could reach ``min_carts``.

    Uses prefix filtering: each product is excluded from up to ``min_carts - 1`` of its largest wide baskets. If a
    pair reaches ``min_carts``, neither product is excluded from their smallest shared basket, so the pair is still
    generated there. Candidates are then checked against the few excluded baskets to complete their counts.
    """
    narrow, wide = baskets.members_by_width
    narrow = baskets.by_product.join(narrow, products, "left_semi")
    if wide is None:
        return baskets.pair_counts(narrow)

    wide = baskets.by_product.join(wide, products, "left_semi")
    size_rank = F.row_number().over(
        Window.partitionBy("product_id").orderBy(F.desc("size"), "cart_id")
    )
    ranked = baskets.by_cart.join(wide, baskets.wide_carts, "inner").withColumn(
        "place", size_rank
    )
    excluded = materialize(
        ranked.filter(F.col("place") < min_carts).select("cart_id", "product_id")
    )
    pairs = materialize(
        baskets.pair_counts(
            narrow.unionByName(wide.join(excluded, excluded.columns, "left_anti"))
        )
    )
    excluded_carts = excluded.groupBy("product_id").agg(F.collect_list("cart_id"))
    for side in "ab":
        pairs = lookup(
            pairs,
            excluded_carts.toDF(f"product_{side}", f"unlisted_{side}"),
            f"product_{side}",
        )
    unchecked_carts = F.array_union(
        *(F.coalesce(f"unlisted_{side}", F.array()) for side in "ab")
    )
    candidates = materialize(
        pairs.filter(F.col("carts") + F.size(unchecked_carts) >= min_carts)
    )

    shared_carts = candidates.withColumn("cart_id", F.explode(unchecked_carts))
    for side in ("product_a", "product_b"):
        shared_carts = lookup(
            shared_carts,
            wide.withColumnRenamed("product_id", side),
            ["cart_id", side],
            "left_semi",
        )
    partial_counts = candidates.unionByName(
        shared_carts.drop("cart_id").withColumn("carts", F.lit(1))
    )
    return partial_counts.groupBy("product_a", "product_b").agg(
        F.sum("carts").alias("carts")
    )


def _extend_prefixes(df: DataFrame) -> DataFrame:
    """Emit a row per product in ``tail``, appending it to ``prefix`` and keeping later products as the new tail."""
    return df.select("*", F.posexplode("tail").alias("index", "product")).select(
        F.array_append("prefix", F.col("product")).alias("prefix"),
        F.slice("tail", F.col("index") + 2, F.size("tail")).alias("tail"),
        "carts",
    )
