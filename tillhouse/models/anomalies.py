"""Anomaly scoring for carts against a baseline of historical carts.

Each cart has a few features for which larger values are more anomalous. For each feature, the model stores the
tail quantiles exceeded by 1/2, 1/4, 1/8 and so on of the historical carts. Each threshold a cart exceeds adds one
bit of surprisal, so 10 bits on one feature means that about one historical cart in a thousand is as extreme.
"""

from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import line_revenue, money_sum
from tillhouse.operators.joins import lookup
from tillhouse.session import bounded_tasks
from tillhouse.storage.scratch import materialize

ANOMALY_THRESHOLD_BITS = 10
# Features are quantised into levels one percent apart. The full range of a double spans fewer than 72,000
# levels, which bounds the size of the histograms collected to the driver.
LEVELS_PER_UNIT = 100


@dataclass(frozen=True)
class CartBaseline:
    """Baseline statistics for normal carts: the typical price per product and the tail thresholds per feature."""

    usual_prices: DataFrame
    ladders: dict[str, list[int]]

    @classmethod
    def fit(cls, lines: DataFrame) -> Self:
        with bounded_tasks(lines.sparkSession, lines.count()):
            usual_prices = materialize(
                lines.groupBy("product_id").agg(
                    F.avg(_signed_log("price")).alias("usual_price")
                )
            )
            levels = _compute_cart_features(lines, usual_prices).select(
                F.posexplode("levels").alias("trait", "level")
            )
            histogram = levels.groupBy("trait", "level").count().collect()
        thresholds_by_feature = {
            name: _compute_tail_thresholds(
                {
                    level: count
                    for feature, level, count in histogram
                    if feature == index
                }
            )
            for index, name in enumerate(_build_feature_aggregates())
        }
        return cls(usual_prices, thresholds_by_feature)

    def score(self, lines: DataFrame) -> DataFrame:
        """Score each cart against the baseline.

        ``score`` is the total surprisal in bits, ``main_reason`` is the top contributing feature, and ``is_unusual``
        flags whether that feature alone reaches the anomaly threshold.
        """
        surprisals = [
            F.struct(
                _count_exceeded_thresholds(F.col("levels")[index], thresholds).alias(
                    "bits"
                ),
                F.lit(name).alias("trait"),
            )
            for index, (name, thresholds) in enumerate(self.ladders.items())
        ]
        with bounded_tasks(
            lines.sparkSession, lines.count() + self.usual_prices.count()
        ):
            cart_features = materialize(
                _compute_cart_features(lines, self.usual_prices)
            )
        carts = cart_features.withColumn("surprises", F.array(*surprisals))
        top_feature = F.array_max("surprises")
        return carts.select(
            "cart_id",
            F.aggregate(
                "surprises.bits", F.lit(0.0), lambda total, bits: total + bits
            ).alias("score"),
            F.when(top_feature["bits"] > 0, top_feature["trait"]).alias("main_reason"),
            (top_feature["bits"] >= ANOMALY_THRESHOLD_BITS).alias("is_unusual"),
        )


def _signed_log(amount: Column | str) -> Column:
    """Apply a signed ``log1p`` transform, which makes differences relative and handles zero and negative amounts."""
    return F.signum(amount) * F.log1p(F.abs(amount))


def _build_feature_aggregates() -> dict[str, Column]:
    """Return the log-scaled aggregate expressions over a cart's lines, keyed by feature name."""
    stated_total = _signed_log(F.max("total_cart_value"))
    computed_total = _signed_log(money_sum(line_revenue()))
    return {
        "many_lines": _signed_log(F.count("*")),
        "large_quantity": _signed_log(F.max(F.abs("quantity"))),
        "lines_without_items": _signed_log(F.count_if(F.col("quantity") <= 0)),
        "high_value": F.abs(stated_total),
        "price_off_usual": F.zeroifnull(
            F.max(F.abs(_signed_log("price") - F.col("usual_price")))
        ),
        "total_off_lines": F.abs(stated_total - computed_total),
    }


def _compute_cart_features(lines: DataFrame, usual_prices: DataFrame) -> DataFrame:
    levels = F.array(
        *(
            F.floor(feature * LEVELS_PER_UNIT)
            for feature in _build_feature_aggregates().values()
        )
    )
    return (
        lookup(lines, usual_prices, "product_id")
        .groupBy("cart_id")
        .agg(levels.alias("levels"))
    )


def _compute_tail_thresholds(counts_by_level: dict[int, int]) -> list[int]:
    """Return one threshold per halving of the tail probability. Small samples yield fewer thresholds, capping scores."""
    levels = sorted(counts_by_level)
    total = sum(counts_by_level.values())
    cumulative_counts = list(accumulate(counts_by_level[level] for level in levels))
    return [
        levels[bisect_left(cumulative_counts, total - (total >> bits))]
        for bits in range(1, total.bit_length())
    ]


def _count_exceeded_thresholds(level: Column, thresholds: list[int]) -> Column:
    return F.size(
        F.filter(
            F.lit(thresholds).cast("array<bigint>"), lambda threshold: level > threshold
        )
    )
