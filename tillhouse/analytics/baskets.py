"""Carts modelled as baskets (sets of products), with exact co-occurrence counts.

A basket of n products has O(n^2) pairs, so one huge cart can dominate the workload. Such carts are never dropped.
The analyses enumerate the pairs of *wide* baskets only when they cannot be counted another way, and distribute
that work across tasks.
"""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import HotKeys, cached_by, fits_broadcast
from tillhouse.session import bounded_tasks, session_setting, shuffle_partitions
from tillhouse.storage.scratch import materialize

# A basket with more products than this is wide. Pairs are counted between blocks of about this size.
BLOCK_SIZE = 512
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type OfValues = Callable[[DataFrame], DataFrame]


class Baskets:
    """Distinct (cart_id, product_id) rows from cart lines, materialized once for reuse across multiple passes."""

    def __init__(self, lines: DataFrame, block_size: int = BLOCK_SIZE):
        with bounded_tasks(lines.sparkSession, lines.count()):
            self.members = materialize(lines.select("cart_id", "product_id").distinct())
        self.by_cart = HotKeys(self.members, "cart_id")
        self.by_product = HotKeys(self.members, "product_id")
        self._block_size = block_size

    def count(self) -> int:
        """Return the number of baskets."""
        return self._totals["baskets"]

    def sized_for_members(self) -> AbstractContextManager[None]:
        """Return a :func:`bounded_tasks` context for jobs that scan ``members``."""
        return bounded_tasks(self.members.sparkSession, self.members.count())

    def sized_for_pairs(self) -> AbstractContextManager[None]:
        """Return a :func:`bounded_tasks` context for jobs that enumerate pairs, which far outnumber the members."""
        return bounded_tasks(self.members.sparkSession, self._totals["pairs"])

    def products_in_at_least(self, min_carts: int) -> DataFrame:
        """Return the products in at least ``min_carts`` baskets, with their ``carts`` count.

        Only these products can appear in a frequent itemset.
        """
        counts = self.members.groupBy("product_id").agg(F.count("*").alias("carts"))
        with self.sized_for_members():
            return materialize(counts.filter(F.col("carts") >= min_carts))

    def pair_counts(self, members: DataFrame) -> DataFrame:
        """Count the ``carts`` containing each pair product_a < product_b in ``members``.

        Pairs are aggregated map-side, so only their counts are shuffled. The baskets are repartitioned into a
        fixed number of partitions, because Spark would otherwise size partitions by bytes rather than pair count.
        """
        left_product = F.col("one")
        right_product = F.col("other")
        return (
            self._meetings(members)
            .repartition(shuffle_partitions(members.sparkSession), "ones", "others")
            .withColumn("one", F.explode("ones"))
            .withColumn("other", F.explode("others"))
            .filter(F.col("two_blocks") | (left_product < right_product))
            .groupBy(
                F.least(left_product, right_product).alias("product_a"),
                F.greatest(left_product, right_product).alias("product_b"),
            )
            .agg(F.sum("carts").alias("carts"))
        )

    @contextmanager
    def neighbour_sums(self, like: DataFrame, times: int = 1) -> Iterator[OfValues]:
        """Yield a function that sums neighbours' ``value`` into each product's ``inflow``, once per shared basket.

        It multiplies the co-purchase matrix by a vector in time linear in the number of lines, without building the
        matrix. Single-product baskets are excluded, and the rest are partitioned once for repeated joins with
        DataFrames the size of ``like``. Every broadcast passes through the driver, so these DataFrames are
        broadcast only if ``times`` of them combined fit in a single broadcast.
        """
        use_broadcast = fits_broadcast(like, times)
        narrow, wide = self.members_by_width
        cart_window = Window.partitionBy("cart_id")
        multi_product_members = (
            narrow.withColumn("size", F.count("*").over(cart_window))
            .filter("size > 1")
            .drop("size")
        )
        wide_context = (
            nullcontext()
            if wide is None
            else self.by_product.repeated_join(wide, "left")
        )
        with (
            self._with_values(multi_product_members, use_broadcast) as join_narrow,
            wide_context as join_wide,
        ):

            def compute_inflows(values: DataFrame) -> DataFrame:
                values = (values if use_broadcast else values.hint("merge")).select(
                    "product_id", "value"
                )
                summed = join_narrow(values).withColumn(
                    "total", F.sum("value").over(cart_window)
                )
                if join_wide:
                    # A window would put a whole wide basket in one task, so aggregate separately and join back.
                    totals = (
                        join_wide(values)
                        .groupBy("cart_id")
                        .agg(F.sum("value").alias("total"))
                    )
                    join = (
                        self.by_cart.join
                        if fits_broadcast(self.wide_carts, times)
                        else self.by_cart.shuffled_join
                    )
                    summed = summed.unionByName(join(join_wide(values), totals, "left"))
                return summed.groupBy("product_id").agg(
                    F.sum(F.col("total") - F.col("value")).alias("inflow")
                )

            yield compute_inflows

    @contextmanager
    def _with_values(
        self, narrow: DataFrame, use_broadcast: bool
    ) -> Iterator[OfValues]:
        """Yield a function joining values to members, partitioned by cart if broadcasting and by product otherwise."""
        if use_broadcast:
            with cached_by(narrow, "cart_id") as members:
                yield lambda values: self.by_product.join(members, values, "left")
        else:
            # Every use shuffles all members by cart, and the shuffle files would accumulate until garbage collection.
            shuffle_cleanup = session_setting(
                narrow.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"
            )
            with self.by_product.repeated_join(narrow, "left") as join, shuffle_cleanup:
                yield join

    def _meetings(self, members: DataFrame) -> DataFrame:
        """Return pairs of product blocks, ``ones`` and ``others``, with the number of ``carts`` they co-occur in.

        Identical baskets are aggregated together. A narrow basket is one block paired with itself. A wide basket is
        split into blocks, with one row per block pair, so no row holds more than two blocks.
        """
        num_blocks = F.ceil(F.coalesce("size", F.lit(1)) / self._block_size)
        replicated = self.by_cart.join(members, self.wide_carts, "left").select(
            "cart_id",
            F.col("product_id").alias("member"),
            F.pmod(F.xxhash64("product_id"), num_blocks).alias("block"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other_block"),
        )
        first_block = F.least("block", "other_block")
        second_block = F.greatest("block", "other_block")

        def collect_members(block: Column) -> Column:
            return F.sort_array(
                F.collect_list(F.when(F.col("block") == block, F.col("member")))
            )

        return (
            replicated.groupBy(
                "cart_id", first_block.alias("first"), second_block.alias("second")
            )
            .agg(
                collect_members(first_block).alias("ones"),
                collect_members(second_block).alias("others"),
            )
            .groupBy(
                "ones", "others", (F.col("first") < F.col("second")).alias("two_blocks")
            )
            .agg(F.count("*").alias("carts"))
        )

    @cached_property
    def _sizes(self) -> DataFrame:
        with self.sized_for_members():
            return materialize(
                self.members.groupBy("cart_id").agg(F.count("*").alias("size"))
            )

    @cached_property
    def _totals(self) -> Row:
        """The number of ``baskets`` and the estimated number of ``pairs`` within their blocks."""
        pairs = F.ceil(F.col("size") * F.least("size", F.lit(self._block_size)) / 2)
        return self._sizes.agg(
            F.count("*").alias("baskets"), F.zeroifnull(F.sum(pairs)).alias("pairs")
        ).first()

    @cached_property
    def wide_carts(self) -> DataFrame:
        return materialize(self._sizes.filter(F.col("size") > self._block_size))

    @cached_property
    def members_by_width(self) -> tuple[DataFrame, DataFrame | None]:
        """The members of narrow baskets and of wide baskets. The latter is None if no basket is wide."""
        if self.wide_carts.isEmpty():
            return self.members, None
        with_size = materialize(
            self.by_cart.join(self.members, self.wide_carts, "left")
        )
        is_wide = F.col("size").isNotNull()
        return with_size.filter(~is_wide).drop("size"), with_size.filter(is_wide).drop(
            "size"
        )
