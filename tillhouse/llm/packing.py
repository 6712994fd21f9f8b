"""Pack documents into training sequences so that related documents share a context window.

Implements structured packing (Staniszewski et al., 2023) over a sharded index. Documents are tokenised once and
routed by a MinHash of their words, so those with similar vocabulary tend to share a shard of bounded size.
Within a shard, each window starts with a seed document and is filled with its top unused BM25 neighbours. The
document that overflows is split and seeds the next window. Only the last window of a shard can be partially filled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    from_binary,
    mix64,
    counts_to_offsets,
    reduce_lists,
    to_binary,
    to_struct,
)
from tillhouse.llm.bm25 import (
    Bm25Index,
    CorpusStatistics,
    Terms,
    compute_corpus_statistics,
)
from tillhouse.llm.text import map_texts, iter_slices
from tillhouse.llm.tokenizer import BpeTokenizer, TokenMetadata
from tillhouse.storage.scratch import materialize

NUM_ROUTING_BUCKETS = 1 << 16
# Added to each document's token count when sizing shards, which also bounds the number of documents per shard.
DOCUMENT_OVERHEAD_TOKENS = 256
_TOKENIZE_BATCH_BYTES = 8 << 20
_SEQUENCE_BITS = 28
_PIECE_SCHEMA = "row_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length (``window``), end-of-document id (``separator``) and approximate shard size (``shard_tokens``)."""

    window: int = 1024
    separator: int = 0
    shard_tokens: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.window <= self.shard_tokens <= 100_000_000:
            raise ValueError("a shard holds from one window to 100 million tokens")


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Split each row's token ids into pieces and assign each piece to a sequence.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens`` tokens, a
    ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian unsigned 32-bit integers.

    A null or empty text yields only the separator, and a long text spans as many windows as needed.
    Duplicate rows and null ids are all packed and are distinguished by ``row_id``. Rows with the same id share a window
    only if no others remain in their shard. Ties go to the earlier row. Only ``doc_id`` and ``text`` are read.
    """
    tokenizer = BpeTokenizer(tokenizer_path)
    token_metadata = tokenizer.spelling
    encode = partial(_encode, tokenizer, config.separator)
    encoding = map_texts(
        encode, "text", "ids binary, weight bigint, route bigint", _TOKENIZE_BATCH_BYTES
    )
    with_row_ids = docs.select("doc_id", encoding.alias("encoding")).withColumn(
        "row_id", F.monotonically_increasing_id()
    )
    encoded = materialize(with_row_ids.select("doc_id", "row_id", "encoding.*"))

    statistics = compute_corpus_statistics(
        encoded.select("ids"),
        lambda batch: _extract_terms(token_metadata, batch["ids"]),
    )
    shards = _with_shards(encoded, config.shard_tokens).groupBy("shard")
    schema = f"{encoded.select('doc_id').schema.toDDL()}, {_PIECE_SCHEMA}"
    return shards.applyInArrow(
        lambda shard: _pack_shard(shard, token_metadata, statistics, config), schema
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its unpadded ``ids`` and the piece ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def _encode(tokenizer: BpeTokenizer, separator: int, texts: pa.Array) -> pa.Array:
    ids, offsets = tokenizer.encode(texts)
    encoded = to_binary(
        np.insert(ids, offsets[1:], separator), offsets + np.arange(len(offsets))
    )
    min_hashes = np.concatenate(
        [
            reduce_lists(np.minimum, *terms)
            for terms in _extract_terms(tokenizer.spelling, encoded)
        ]
    )
    routing_buckets = (mix64(min_hashes) % NUM_ROUTING_BUCKETS).view(np.int64)
    return to_struct(
        ids=encoded,
        weight=np.diff(offsets) + DOCUMENT_OVERHEAD_TOKENS,
        route=routing_buckets,
    )


def _extract_terms(token_metadata: TokenMetadata, encoded: pa.Array) -> Iterator[Terms]:
    return (
        token_metadata.words(*from_binary(chunk, token_metadata.id_type))
        for chunk in iter_slices(encoded)
    )


def _with_shards(encoded: DataFrame, shard_tokens: int) -> DataFrame:
    """Range-partition routing buckets into shards by cumulative weight. A skewed bucket spans multiple shards.

    There are at most ``NUM_ROUTING_BUCKETS`` buckets, which bounds both the unpartitioned window and the broadcast.
    """
    bucket_weights = encoded.groupBy("route").agg(F.sum("weight").alias("span"))
    bucket_ranges = bucket_weights.withColumn(
        "origin", F.sum("span").over(Window.orderBy("route")) - F.col("span")
    )
    position = F.col("origin") + F.pmod(F.xxhash64("row_id"), "span")
    shard = F.floor(position / shard_tokens).alias("shard")
    return encoded.join(F.broadcast(bucket_ranges), "route").select(
        shard, "doc_id", "row_id", "ids"
    )


def _pack_shard(
    shard: pa.Table,
    token_metadata: TokenMetadata,
    statistics: CorpusStatistics,
    config: PackingConfig,
) -> pa.Table:
    shard = shard.sort_by("row_id")
    encoded = shard["ids"].combine_chunks()
    hashes, word_offsets = zip(*_extract_terms(token_metadata, encoded), strict=True)
    terms = np.concatenate(hashes), counts_to_offsets(
        np.concatenate([np.diff(offsets) for offsets in word_offsets])
    )
    token_counts = np.diff(from_binary(encoded, token_metadata.id_type)[1])
    doc_id_codes = (
        shard["doc_id"].combine_chunks().dictionary_encode("encode").indices.to_numpy()
    )
    order = _compute_packing_order(
        Bm25Index(terms, statistics), token_counts.tolist(), doc_id_codes, config.window
    )

    doc_offsets = counts_to_offsets(token_counts[order])
    split_points = np.union1d(doc_offsets, np.arange(0, doc_offsets[-1], config.window))
    doc_positions = np.searchsorted(doc_offsets, split_points[:-1], side="right") - 1
    window_indices, offsets = np.divmod(split_points[:-1], config.window)
    rows = order[doc_positions]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(rows),
            "row_id": shard["row_id"].take(rows),
            "start": split_points[:-1] - doc_offsets[doc_positions],
            "length": np.diff(split_points),
            "doc_tokens": token_counts[rows],
            "sequence_id": (shard["shard"][0].as_py() << _SEQUENCE_BITS)
            + window_indices,
            "offset": offsets,
            "ids": to_binary(
                from_binary(encoded.take(order), token_metadata.id_type)[0].astype(
                    "<u4"
                ),
                split_points,
            ),
        }
    )


def _compute_packing_order(
    index: Bm25Index,
    token_counts: list[int],
    doc_id_codes: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return document indices in packing order, greedily filling each window by BM25 score."""
    order, packed_tokens = [0], token_counts[0]
    used_mask = np.zeros(len(token_counts))
    used_mask[0] = -np.inf
    while len(order) < len(token_counts):
        scores = index.scores(order[-1]) + used_mask
        window_end = (packed_tokens // window_size + 1) * window_size
        while packed_tokens < window_end and len(order) < len(token_counts):
            np.minimum(
                scores, -1, out=scores, where=doc_id_codes == doc_id_codes[order[-1]]
            )
            order.append(int(scores.argmax()))
            scores[order[-1]] = used_mask[order[-1]] = -np.inf
            packed_tokens += token_counts[order[-1]]
    return np.array(order)
