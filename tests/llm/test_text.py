import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import table, split_words
from tillhouse.llm.clusters import clusters
from tillhouse.llm.selection import SampleLimits, get_binary_labels, sample_texts
from tillhouse.llm.text import WORD_BYTES, TextBuffer, iter_slices
from tillhouse.storage.scratch import scratch_space


@settings(max_examples=200)
@given(st.lists(st.text("ab\x00é \n\t", max_size=60), min_size=2, max_size=6))
def test_word_hashes_are_equal_iff_words_are_equal(strings):
    buffer = TextBuffer(pa.array(strings)[1:])
    spans = buffer.runs(WORD_BYTES)
    words = [word for text in strings[1:] for word in split_words(text)]
    assert np.diff(spans.offsets).tolist() == [
        len(split_words(text)) for text in strings[1:]
    ]
    hashes = buffer.hashes(spans).tolist()
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )


def test_slices_preserve_order_without_splitting_texts():
    texts = ["a" * size for size in (0, 500, 3, 0, 2000, 7)]
    chunks = [chunk.to_pylist() for chunk in iter_slices(pa.array(texts), 400)]
    assert len(chunks) > 2 and sum(chunks, []) == texts


def test_sampling_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = table(
        spark,
        [(n, f"{n:010}") for n in range(200)] + [(200, "x" * 900)],
        "doc_id bigint, text string",
    )
    assert len(sample_texts(docs, docs, SampleLimits(30, 10_000), 1)) == 30
    byte_limited_sample = sample_texts(docs, docs, SampleLimits(500, 1000), 1)
    assert len(byte_limited_sample) == 100
    assert byte_limited_sample == sample_texts(
        docs.repartition(5), docs, SampleLimits(500, 1000), 1
    )


def test_binary_labels_exclude_conflicting_and_invalid_values(spark):
    labels = table(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 7), (5, 0)],
        "doc_id long, a int",
    )
    assert dict(get_binary_labels(labels, "a").collect()) == {1: 1, 5: 0}


def test_clusters_are_merged_across_blocks(spark):
    edges = table(
        spark,
        [(n, n + 1) for n in range(-5, 40)] + [(100, 101), (7, 7)],
        "a bigint, b bigint",
    )
    with scratch_space(spark) as scratch:
        for edges_per_block in (10, 1000):
            cluster_ids = dict(clusters(edges, scratch, edges_per_block).collect())
            assert cluster_ids == dict.fromkeys(range(-4, 41), -5) | {101: 100}
