import math
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.arrays import from_lists, mix64
from tillhouse.llm.bm25 import SLOT_BITS, Bm25Index, compute_corpus_statistics
from tillhouse.llm.packing import (
    DOCUMENT_OVERHEAD_TOKENS,
    PackingConfig,
    assemble_sequences,
    pack_documents,
)
from tillhouse.llm.tokenizer import BpeTokenizer

SPACES = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\u3000", "\x1c"]
FRAGMENTS = [*SPACES, "'s", "'", "the", "é", "日本", "12", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(str(queries.get_tokenizer_path()))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def tokenizer():
    return BpeTokenizer(queries.get_tokenizer_path())


@settings(max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, plain_ids, texts):
    ids, offsets = tokenizer.encode(pa.array(texts))
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        plain_ids(text) for text in texts
    ]


def test_encodes_very_long_whitespace_run(tokenizer, plain_ids):
    text = "a" + "\n" * 1_100_000 + "b"
    assert tokenizer.encode(pa.array([text]))[0].tolist() == plain_ids(text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BpeTokenizer(queries.get_tokenizer_path().with_name("word_bpe_49k.json"))


@pytest.mark.parametrize(
    ("vocabulary", "longest", "shard"), [(40, 30, 20), (3000, 400, 50)]
)
def test_shard_bm25_scores_use_all_terms_and_global_statistics(
    spark, vocabulary, longest, shard
):
    rng = Random(1)
    corpus = [
        rng.choices(range(vocabulary), k=rng.randrange(longest)) for _ in range(60)
    ]

    def hash_terms(column):
        words, offsets = from_lists(column)
        return mix64(words), offsets

    corpus_df = table(spark, [(words,) for words in corpus], "words array<bigint>")
    index = Bm25Index(
        hash_terms(pa.array(corpus[:shard])),
        compute_corpus_statistics(
            corpus_df, lambda batch: [hash_terms(batch["words"])]
        ),
    )
    mean_length = np.mean([len(words) for words in corpus])
    # Terms that hash to the same slot share a document frequency.
    slots = (mix64(np.arange(vocabulary)) >> (64 - SLOT_BITS)).tolist()
    doc_freqs = Counter(slots[term] for words in corpus for term in set(words))

    def compute_bm25_weight(term, words):
        doc_freq = doc_freqs[slots[term]]
        term_freq = words.count(term)
        idf = math.log(1 + (60 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / mean_length))
        )

    for query_idx in range(shard):
        expected = [
            sum(
                compute_bm25_weight(term, words)
                for term in set(corpus[query_idx]) & set(words)
            )
            for words in corpus[:shard]
        ]
        assert np.delete(index.scores(query_idx), query_idx) == pytest.approx(
            np.delete(expected, query_idx), rel=2e-3
        )


def test_packs_every_token_exactly_once_without_gaps(spark_at_scale, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(prose(n, n) for n in range(100)),
        *["the same again"] * 200,
    ]
    doc_ids = [None, *range(7), None, *range(7), *range(100, 200), *[7] * 200]
    docs = with_conflicting_columns(documents(spark_at_scale, texts, doc_ids))
    pieces = pack_documents(
        docs,
        queries.get_tokenizer_path(),
        PackingConfig(window=64, shard_tokens=20_000),
    )
    assembled = assemble_sequences(pieces).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in assembled
    }
    reconstructed = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        token_buffer = reconstructed[piece.doc_id, piece.doc_tokens, piece.row_id]
        assert piece.start == len(token_buffer)
        token_buffer += sequences[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    expected = [
        (doc_id, len(token_ids) + 1, *token_ids, 0)
        for doc_id, token_ids in zip(doc_ids, map(plain_ids, texts), strict=True)
    ]
    assert Counter(
        (*key[:2], *tokens) for key, tokens in reconstructed.items()
    ) == Counter(expected)
    lengths = [len(sequence) for sequence in sequences.values()]
    num_shards = math.ceil(
        (sum(lengths) + DOCUMENT_OVERHEAD_TOKENS * len(texts)) / 20_000
    )
    assert (
        max(lengths) == 64 and 1 < sum(length < 64 for length in lengths) <= num_shards
    )
    assert pack_documents(docs.limit(0), queries.get_tokenizer_path()).count() == 0


def test_packing_groups_by_topic_and_separates_duplicates(spark):
    topics = [prose(topic, 25).split() for topic in range(8)]
    docs = documents(
        spark, [" ".join(Random(n).choices(topics[n % 8], k=20)) for n in range(240)]
    )
    windows = defaultdict(list)
    for piece in pack_documents(
        docs.union(docs), queries.get_tokenizer_path(), PackingConfig(window=256)
    ).collect():
        windows[piece.sequence_id].append(piece.doc_id)
    assert (
        np.mean(
            [
                len({doc_id % 8 for doc_id in doc_ids}) == 1
                for doc_ids in windows.values()
            ]
        )
        > 0.85
    )
    assert (
        np.mean([len(set(doc_ids)) == len(doc_ids) for doc_ids in windows.values()])
        > 0.98
    )


def test_packed_pieces_checksums_match_token_ids(spark, corpus, plain_ids):
    texts = (
        queries.read_corpus_table(spark, corpus, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_ids = {
        doc_id: np.array([*plain_ids(text), 0], "<u4") for doc_id, text in texts
    }
    pieces = queries.packed_pieces(spark, corpus).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        for row in pieces
    )
    assert len({row.sequence_id for row in pieces}) == math.ceil(
        sum(map(len, token_ids.values())) / 1024
    )
