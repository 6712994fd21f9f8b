"""Recommend the products most popular among similar customers, excluding those already purchased.

Customers are clustered by spherical k-means over IDF-weighted purchases, and the full catalogue is ranked
once per cluster. For a customer who has bought n products, the top k unpurchased ones fall within the first
n + k ranks. The result is therefore exact without scoring every customer-product pair, and the cost is
linear in the size of the history.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import HotKeys
from tillhouse.operators.ordering import add_running_totals
from tillhouse.session import bounded_tasks, create_literal_df, shuffle_partitions
from tillhouse.storage.scratch import materialize

NUM_USER_CLUSTERS = 32
# All products are hashed into a vector of this length, so every purchase contributes and the model stays small.
NUM_FEATURES = 1 << 14
# Keep a nonzero weight for products that everyone buys, since cosine distance is undefined for a zero vector.
MIN_WEIGHT = 0.01
RANKS_PER_ROW = 1000


def recommend_products(history: DataFrame, per_user: int = 10) -> DataFrame:
    """Return user_id, position, product_id and score (the approximate purchase rate in the user's cluster)."""
    spark = history.sparkSession
    with bounded_tasks(spark, history.count()):
        purchases = materialize(history.select("user_id", "product_id").distinct())
        catalogue = materialize(
            purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
        )
        catalogue_size = catalogue.count()
        if not catalogue_size:
            return create_literal_df(
                spark,
                [],
                "user_id bigint, position int, product_id bigint, score double",
            )
        customers = materialize(_cluster_customers(purchases))

    with bounded_tasks(
        spark,
        purchases.count()
        + per_user * customers.count()
        + NUM_USER_CLUSTERS * catalogue_size,
    ):
        rankings = materialize(
            _rank_products_by_cluster(purchases, customers, catalogue, catalogue_size)
        )
        candidate_ranks = _generate_candidate_ranks(
            customers.withColumn(
                "depth", F.least(F.col("bought") + per_user, F.lit(catalogue_size))
            )
        )
        candidates = HotKeys(candidate_ranks, "taste", "place").shuffled_join(
            candidate_ranks, rankings, "inner"
        )
        position = F.row_number().over(Window.partitionBy("user_id").orderBy("place"))
        return materialize(
            candidates.join(
                purchases.hint("merge"), ["user_id", "product_id"], "left_anti"
            )
            .select("user_id", position.alias("position"), "product_id", "score")
            .filter(F.col("position") <= per_user)
        )


def _cluster_customers(purchases: DataFrame) -> DataFrame:
    """Return each customer's cluster id (``taste``) and number of products purchased (``bought``)."""
    # Hash into buckets before collecting to bound the set size, even for a customer who has bought everything.
    tokens = F.collect_set(F.pmod(F.xxhash64("product_id"), F.lit(16 * NUM_FEATURES)))
    customers = materialize(
        purchases.groupBy("user_id").agg(
            F.count("*").alias("bought"), tokens.alias("tokens")
        )
    )
    tf_df = HashingTF(
        numFeatures=NUM_FEATURES, inputCol="tokens", outputCol="counts"
    ).transform(customers)
    idf_weights = Vectors.dense(
        IDF(inputCol="counts").fit(tf_df).idf.toArray() + MIN_WEIGHT
    )
    features_df = ElementwiseProduct(
        scalingVec=idf_weights, inputCol="counts", outputCol="features"
    ).transform(tf_df)
    kmeans = KMeans(
        k=NUM_USER_CLUSTERS,
        distanceMeasure="cosine",
        initMode="random",
        maxIter=12,
        solver="row",
        seed=0,
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select("user_id", F.col("prediction").alias("taste"), "bought")
    )


def _rank_products_by_cluster(
    purchases: DataFrame,
    customers: DataFrame,
    catalogue: DataFrame,
    catalogue_size: int,
) -> DataFrame:
    """Return every product's rank (``place``) and ``score`` in each cluster.

    Scores are smoothed with one average pseudo-customer, so products a cluster never bought rank by global popularity.
    """
    cluster_sizes = dict(customers.groupBy("taste").count().collect())
    smoothed_size = F.lit(
        [cluster_sizes.get(cluster, 0) + 1 for cluster in range(NUM_USER_CLUSTERS)]
    )[F.col("taste")]
    cluster_purchases = HotKeys(purchases, "user_id").shuffled_join(
        purchases, customers.drop("bought"), "left"
    )
    global_counts = catalogue.withColumn(
        "taste", F.explode(F.lit(list(range(NUM_USER_CLUSTERS))))
    )
    score = (
        F.count("user_id") + F.max("buyers") / sum(cluster_sizes.values())
    ) / smoothed_size
    combined = cluster_purchases.unionByName(global_counts, allowMissingColumns=True)
    scores = combined.groupBy("taste", "product_id").agg(score.alias("score"))
    ranked = add_running_totals(
        scores, ["taste", F.desc("score"), "product_id"], {"place": F.lit(1)}
    )
    rank_in_cluster = F.col("place") - F.col("taste").cast("bigint") * catalogue_size
    return ranked.select("taste", rank_in_cluster.alias("place"), "product_id", "score")


def _generate_candidate_ranks(customers: DataFrame) -> DataFrame:
    """Generate ranks 1 to ``depth`` per customer, in chunks so that a large depth is distributed across tasks."""
    chunks = customers.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("depth"), F.lit(RANKS_PER_ROW)))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(customers.sparkSession), "user_id", "start"
    )
    ranks = F.sequence(
        "start", F.least(F.col("start") + RANKS_PER_ROW - 1, F.col("depth"))
    )
    return repartitioned.select("user_id", "taste", F.explode(ranks).alias("place"))
