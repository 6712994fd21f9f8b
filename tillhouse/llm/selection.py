"""Select documents by id: draw bounded training samples and filter by id lists of any size."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.text import sanitize_text
from tillhouse.operators.joins import lookup

# Broadcast id lists up to this size to avoid shuffling the texts.
BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class SampleLimits:
    """Upper limits on the size of a training sample, independent of corpus size."""

    documents: int
    text_bytes: int


def sample_texts(
    docs: DataFrame, ids: DataFrame, limits: SampleLimits, seed: int
) -> pa.Array:
    """Return the full texts of a deterministic random sample of the documents whose ``doc_id`` is in ``ids``.

    Documents are deduplicated by id, and any text larger than a quarter of the byte limit is skipped.
    """
    sort_key = F.xxhash64("doc_id", F.lit(seed))
    sampled_ids = (
        ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(sort_key, "doc_id")
        .limit(limits.documents)
    )
    matched = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    texts = matched.groupBy("doc_id").agg(F.min("text").alias("text"))
    size = F.octet_length("text")
    cumulative_bytes = F.sum(size).over(Window.orderBy(sort_key, "doc_id"))
    sample = texts.filter(size <= limits.text_bytes // 4).select(
        "text", cumulative_bytes.alias("bytes")
    )
    return (
        sample.filter(F.col("bytes") <= limits.text_bytes)
        .toArrow()["text"]
        .combine_chunks()
    )


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring values other than 0 and 1 and documents with conflicting labels."""
    valid = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .filter(F.col("label").isin(0, 1))
    )
    consistent_label = F.when(F.min("label") == F.max("label"), F.min("label"))
    return valid.groupBy("doc_id").agg(consistent_label.alias("label")).dropna()


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the documents whose ``doc_id`` is in ``ids``.

    ``ids`` should be materialized and free of duplicates.
    """
    if ids.count() <= BROADCAST_IDS:
        return docs.join(
            F.broadcast(ids.select(F.col("doc_id"))), "doc_id", how
        ).select(docs["*"])
    packed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup(packed_docs, ids.select("doc_id"), "doc_id", how).select("row.*")
