"""Predefined jobs over a corpus directory of ``<table>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text).
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.embedding_duplicates import find_embedding_duplicates
from tillhouse.llm.html_text import extract_main_text
from tillhouse.llm.measures import MEASURE_COLUMNS, with_measures
from tillhouse.llm.mixing import MixConfig, plan_mix
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.odd_sketch import MinHash
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality_classifier import fit_quality_model, score_quality
from tillhouse.llm.quality_rules import apply_rules, calibrate_rules
from tillhouse.llm.quotations import link_quotations
from tillhouse.llm.secret_scan import LEARNED, PATTERNS, find_secrets, fit_secret_tagger
from tillhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tillhouse.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
MIX_CONFIG = MixConfig(weights=(5, 2, 1), total=1.5, max_copies=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(directory: str | None = None) -> Path:
    """Return the byte-level BPE vocabulary path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a recurrent network run over all its windows."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    return _select_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, rule violations under its language's calibrated cutoffs, and ``kept`` flag."""
    measured = _materialize_measures(spark, data_dir)
    evaluated = apply_rules(
        measured,
        calibrate_rules(measured, read_corpus_table(spark, data_dir, "labels")),
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        F.array_join("broken_rules", ",").alias("broken"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words a balanced source mix takes from each document, with its source's target."""
    plan = plan_mix(read_corpus_table(spark, data_dir, "documents"), MIX_CONFIG)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind, and a digest of the fixed-pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def count_secrets(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")

    pattern_kinds = [pattern.kind for pattern in PATTERNS]
    return find_secrets(docs, fit_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *map(count_secrets, pattern_kinds),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(LEARNED),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share 80% of their word bigrams and flag the one to keep in each cluster."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=2)
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    articles = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good using quadratic discriminant analysis of its measures."""
    measured = _materialize_measures(spark, data_dir)
    model = fit_quality_model(measured, _read_training_labels(spark, data_dir))
    return _select_predictions(score_quality(measured, model), QUALITY_THRESHOLD)


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster vectors that have the same label and a cosine similarity of at least 0.98."""
    return find_embedding_duplicates(read_corpus_table(spark, data_dir, "embeddings"))


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with quotes stripped, along with its parent and its position in reading order."""
    threads = link_quotations(read_corpus_table(spark, data_dir, "conversations"))
    return threads.withColumn("quoted_turns", F.to_json("quoted_turns"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's location and token ID checksum."""
    chunks = pack_documents(
        read_corpus_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def _materialize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the document measures so that fitting and scoring share a single scan of the texts."""
    return materialize(
        with_measures(read_corpus_table(spark, data_dir, "documents")).select(
            "doc_id", "lang", *MEASURE_COLUMNS
        )
    )


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
