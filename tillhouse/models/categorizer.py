"""Predict a product's category from its name tokens and brand.

Each feature contributes a weighted vote to the categories it co-occurs with. The model is stored as a DataFrame
of feature weights, so the vocabulary scales with the catalogue and never has to fit on one machine.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import normalize_text, words
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize

# Labelled products whose id is divisible by this value are held out to measure accuracy.
TEST_SPLIT_MODULUS = 5


@dataclass(frozen=True)
class Categorizer:
    """Classifier with weights (``votes``) per feature and label, and a fallback label (None without training data)."""

    votes: DataFrame
    commonest_label: str | None

    @classmethod
    def fit(cls, train_df: DataFrame) -> Self:
        """Train on products with a name, brand and label.

        Each weight is the squared fraction of a feature's products that have the label, so one discriminative
        feature outweighs several ambiguous ones. Adding one to the denominator down-weights rare features.
        """
        counts = materialize(
            train_df.select("label", _extract_features())
            .groupBy("clue", "label")
            .count()
        )
        feature_totals = counts.groupBy("clue").agg(F.sum("count").alias("seen"))
        label_fraction = F.col("count") / (F.col("seen") + 1)
        votes = counts.join(feature_totals, "clue").select(
            "clue", "label", (label_fraction**2).alias("vote")
        )
        most_frequent = (
            train_df.groupBy("label").count().orderBy(F.desc("count"), "label").first()
        )
        return cls(materialize(votes), most_frequent and most_frequent.label)

    def predict(self, products: DataFrame) -> DataFrame:
        """Add predicted_category to distinct products, using the most frequent label if no feature is known."""
        matched_votes = lookup(
            products.select("product_id", _extract_features()),
            self.votes,
            "clue",
            "inner",
        )
        scores = matched_votes.groupBy("product_id", "label").agg(
            F.round(F.sum("vote"), 9).alias("votes")
        )
        top_labels = scores.groupBy("product_id").agg(
            F.max(F.struct("votes", "label"))["label"].alias("winner")
        )
        predicted = F.coalesce("winner", F.lit(self.commonest_label))
        return (
            products.join(top_labels, "product_id", "left")
            .withColumn("predicted_category", predicted)
            .drop("winner")
        )


def impute_categories(products: DataFrame) -> DataFrame:
    """Return every product with its ``label``, ``role`` (train, test or unlabelled) and predicted_category."""
    role = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(F.col("product_id") % TEST_SPLIT_MODULUS == 0, "test")
        .otherwise("train")
    )
    deduplicated = products.select(
        "product_id", "name", "brand", normalize_text("category").alias("label")
    ).distinct()
    catalogue = materialize(deduplicated.withColumn("role", role))
    return (
        Categorizer.fit(catalogue.filter(F.col("role") == "train"))
        .predict(catalogue)
        .drop("name", "brand")
    )


def _extract_features() -> Column:
    """Explode a product into one row per distinct name token, plus one for the full brand."""
    brand = F.concat(F.lit("brand:"), normalize_text("brand"))
    return F.explode(
        F.array_compact(F.array_distinct(F.array_append(words("name"), brand)))
    ).alias("clue")
