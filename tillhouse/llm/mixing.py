"""Mix sources to target weights using balanced sampling of whole documents.

All documents in a source have the same expected copy count. The integer part is always included, and the
fractional part is sampled with the cube method, so each source meets both its word and document count targets.
The flight phase runs on bounded blocks; each leaves at most two undecided documents, which are pooled in the next pass.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import cube
from tillhouse.llm.text import WORD_PATTERN, sanitize_text
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordering import add_running_totals
from tillhouse.storage.scratch import ScratchSpace, materialize, scratch_space


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a corpus mix.

    ``weights`` maps each source to its weight; unlisted sources are excluded. If it is a sequence, the weights are
    assigned round-robin to the sources in code point order, nulls last. The target word count is ``total`` times
    that of the corpus, and each document appears at most ``max_copies`` times. Any shortfall caused by this cap is
    redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total: float = 1.0
    max_copies: int = 2
    seed: int = 0
    block_documents: int = 2048

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or not all(
            0 <= value < math.inf for value in (*weights, self.total, self.max_copies)
        ):
            raise ValueError(
                "weights, total and max_copies must be given, finite and not negative"
            )
        if self.block_documents < 4:
            raise ValueError("a block must hold four documents or more")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    For each input row, return ``doc_id``, ``source``, ``text_hash``, ``size`` (word count), ``source_size``,
    ``target`` (the source's target word count), ``copies`` and ``taken`` (sampled word count). Each source is within
    half a document of its target. The result depends on the rows and the seed, not on row order or partitioning.

    A null source is treated as its own source. Null and empty texts have zero words but are sampled normally,
    unless their entire source has zero words. Null ids are allowed, and duplicate rows are sampled separately.
    """
    size = (
        F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    with scratch_space(docs.sparkSession) as scratch:
        units = scratch.materialize(
            docs.select(
                *_document_key_columns(), size, F.struct("source").alias("origin")
            )
        )
        sources = units.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.count("*").alias("open")
        )
        targets = scratch.materialize(_with_targets(sources, config))
        expected = F.least(
            F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)),
            F.lit(config.max_copies),
        )
        max_undecided = targets.agg(F.max("open")).first()[0] or 0
        sampled = _sample_copies(
            lookup(units, targets, "origin").withColumn("copies", expected),
            max_undecided,
            config,
            scratch,
        )
        copies = F.col("copies").cast("int")
        plan = sampled.select(
            "doc_id", "source", "text_hash", "size", "source_size", "target", copies
        )
        return materialize(plan.withColumn("taken", F.col("copies") * F.col("size")))


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus, replicating rows according to :func:`plan_mix` and preserving all columns and ids.

    Rows with the same id, source and text are treated as copies of one representative row.
    """
    plan = plan_mix(docs, config).filter("copies > 0")
    copy_counts = plan.select(
        F.struct("doc_id", "source", "text_hash").alias("key"), "copies"
    )
    rows = docs.select(
        F.struct(*_document_key_columns()).alias("key"), F.struct("*").alias("row")
    ).dropDuplicates(["key"])
    replicated = lookup(copy_counts, rows, "key", "inner").select(
        "row", F.explode(F.sequence(F.lit(1), "copies"))
    )
    return replicated.select("row.*")


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("text_hash")]


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts in proportion to weight, subject to each source's cap (water-filling).

    Sources are sorted in saturation order. Each yields a candidate words-per-weight ratio that assumes all earlier
    sources are capped. The correct ratio is the maximum candidate, so no iteration is needed.
    """
    weighted = _with_weights(sources, config.weights)
    weight = F.col("weight")
    cap = config.max_copies * F.col("source_size")
    order = [F.try_divide(cap, weight).asc_nulls_last(), "origin"]
    totals = add_running_totals(
        weighted, order, {"sizes": F.col("source_size"), "weights": weight}
    )
    remaining_words = config.total * F.col("sizes_overall") - (
        config.max_copies * F.col("sizes") - cap
    )
    remaining_weight = (
        F.greatest(F.col("weights_overall") - F.col("weights"), F.lit(0.0)) + weight
    )
    words_per_weight = (
        totals.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return totals.select(
        "origin",
        "source_size",
        "open",
        F.least(cap, words_per_weight * weight).alias("target"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        named = {
            name: float(weight) for name, weight in weights.items() if name is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named)).cast("array<string>"), F.lit(list(named.values()))
        )
        weight = F.when(source.isNull(), float(weights.get(None, 0))).otherwise(
            F.try_element_at(weight_map, source)
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    ranked = add_running_totals(sources, [source.asc_nulls_last()], {"rank": F.lit(1)})
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        *sources.columns,
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight")
    )


def _sample_copies(
    units: DataFrame, max_undecided: int, config: MixConfig, scratch: ScratchSpace
) -> DataFrame:
    """Sample integer ``copies``. ``open`` bounds a source's undecided documents; ``max_undecided`` is its maximum."""
    sampling_key = F.xxhash64(F.lit(config.seed), "doc_id", "text_hash")
    # Duplicate rows share a sampling key. Salt it with the input position only when they could overflow a block.
    hot_keys = (
        units.groupBy(sampling_key.alias("lot"))
        .count()
        .filter(F.col("count") > config.block_documents)
    )
    salted_key = F.when(F.col("count").isNull(), sampling_key).otherwise(
        F.xxhash64(sampling_key, F.monotonically_increasing_id())
    )
    hot_keys = scratch.materialize(hot_keys)
    units = units.withColumn("lot", sampling_key)
    if not hot_keys.isEmpty():
        units = scratch.materialize(
            lookup(units, hot_keys, "lot").withColumn("lot", salted_key).drop("count")
        )

    is_integer = F.col("copies") == F.floor("copies")
    decided_dfs = []
    while True:
        num_blocks = F.ceil(F.col("open") / config.block_documents)
        bucketed = units.withColumns(
            {"block": F.pmod("lot", num_blocks), "open": 2 * num_blocks}
        )
        sampled = bucketed.groupBy("origin", "block").applyInArrow(
            _sample_block, bucketed.schema.toNullable()
        )
        if max_undecided <= config.block_documents:
            return reduce(DataFrame.union, decided_dfs, sampled)
        sampled = scratch.materialize(sampled)
        decided_dfs.append(sampled.filter(is_integer))
        units = sampled.filter(~is_integer)
        max_undecided = 2 * math.ceil(max_undecided / config.block_documents)


def _sample_block(block: pa.Table) -> pa.Table:
    """Run the cube method's flight phase on a block, then the landing phase if it is the source's only block."""
    block = block.sort_by("lot")
    max_undecided = block["open"][0].as_py()
    rng = np.random.default_rng([max_undecided, block["lot"][0].as_py() % 2**64])
    sizes = block["size"].to_numpy()
    probabilities, base_copies = np.modf(block["copies"].to_numpy())
    probabilities = cube.run_flight_phase(probabilities, sizes, rng)
    if max_undecided == 2:
        probabilities = cube.land(probabilities, sizes, rng)
    return block.set_column(
        block.schema.get_field_index("copies"),
        "copies",
        pa.array(base_copies + probabilities),
    )
