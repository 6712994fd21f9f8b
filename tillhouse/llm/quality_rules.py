"""Quality rules with per-stratum cutoffs calibrated to bound the false rejection rate.

This follows Angelopoulos et al., "Learn then Test" (2021). One split of the labelled documents defines a grid
of increasingly permissive threshold levels, each setting a cutoff for every rule. The holdout split gives an
exact binomial bound on each level's false rejection rate. Fixed-sequence testing starts at the most permissive
level and stops at the first failure, with a Bonferroni correction across strata so that all bounds hold
simultaneously. Any certified level can then be selected without invalidating the guarantee.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.measures import MEASURE_COLUMNS, share, with_measures
from tillhouse.llm.selection import BROADCAST_IDS, get_binary_labels, filter_by_ids
from tillhouse.operators.joins import lookup
from tillhouse.storage.scratch import materialize, scratch_space

# Each rule caps the ratio of two measures: (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "doubled_words": ("n_doubled_words", "n_words"),
}
# The fixed limits that every document must meet first.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# A rule's cutoff at level k is its median over good documents plus k steps. 32 steps cover the 99.9th percentile.
NUM_THRESHOLD_LEVELS = 4000
_STEPS_TO_TAIL = 32
_MIN_STEP = 1 / NUM_THRESHOLD_LEVELS
# One in this many labelled documents is used to fit the threshold grid and is excluded from the holdout.
_GRID_SPLIT_MODULUS = 4
_SELECTED_LEVEL_SCHEMA = (
    "rung int, holdout bigint, false_rejections bigint, risk_bound double"
)


@dataclass(frozen=True)
class RiskConfig:
    """With probability ``confidence``, no stratum's false rejection rate exceeds ``false_rejection``."""

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                "false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )


def calibrate_rules(
    measured: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    label: str = "quality",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Calibrate per-stratum cutoffs on all labelled documents (1 good, 0 bad) that meet the fixed limits.

    ``measured`` comes from ``with_measures``. The result has one row per ``stratum``, including null: the
    ``cutoffs`` by rule, their threshold level (``rung``), the number of good ``holdout`` documents, the
    ``false_rejections`` among those, and the certified ``risk_bound``. The certified level with the fewest
    misclassifications is selected, with ties going to the middle level. Strata with too few labels to certify any
    level are omitted. Duplicate documents count once. The guarantee assumes that labelled documents are
    independent samples from their stratum.
    """
    rows = measured.select("doc_id", F.col(stratum).alias("stratum"), *MEASURE_COLUMNS)
    with scratch_space(measured.sparkSession) as scratch:
        labelled = scratch.materialize(
            rows.join(get_binary_labels(labels, label), "doc_id").distinct()
        )
        labelled = labelled.filter(~_fails_fixed_limits())
        in_grid_split = F.pmod(F.xxhash64("doc_id"), F.lit(_GRID_SPLIT_MODULUS)) == 0
        grid = _ThresholdGrid(labelled.filter(in_grid_split & (F.col("label") == 1)))
        holdout = labelled.filter(~in_grid_split).groupBy(
            "stratum", "label", grid.lowest_rung_passed().alias("rung")
        )
        counts = scratch.materialize(holdout.count())
        alpha = (1 - risk.confidence) / max(
            counts.select("stratum").distinct().count(), 1
        )
        selected_levels = counts.groupBy("stratum").applyInArrow(
            lambda stratum_counts: _select_threshold_level(
                stratum_counts, risk.false_rejection, alpha
            ),
            f"{counts.select('stratum').schema.toDDL()}, {_SELECTED_LEVEL_SCHEMA}",
        )
        return materialize(
            selected_levels.withColumn("cutoffs", grid.cutoffs(F.col("rung")))
        )


def apply_rules(
    measured: DataFrame, calibration: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``base_failed``, the list of ``broken_rules`` and ``kept``, replacing columns of those names.

    ``base_failed`` flags texts with fewer than ten words (including null and empty texts) or more than 20%
    repeated content. A ratio equal to its cutoff passes. In a stratum without cutoffs only the fixed limits apply.
    Rows are evaluated independently, so duplicates are preserved.
    """
    join_key = F.struct(F.col(stratum).alias("stratum")).alias("key")
    rows = measured.select(join_key, F.struct("*").alias("row"))
    stratum_cutoffs = calibration.select(F.struct("stratum").alias("key"), "cutoffs")
    joined = lookup(rows, stratum_cutoffs, "key")
    with_cutoffs = joined.select(
        F.col("row").withField("broken_rules", F.col("cutoffs")).alias("row")
    ).select("row.*")
    rule_checks = [
        F.when(share(*RULES[name]) > F.col("broken_rules")[name], name)
        for name in RULES
    ]
    violations = F.array_compact(
        F.array(F.when(_fails_fixed_limits(), "fixed_limits"), *rule_checks)
    )
    evaluated = with_cutoffs.withColumns(
        {"base_failed": _fails_fixed_limits(), "broken_rules": violations}
    )
    return evaluated.withColumn("kept", F.size("broken_rules") == 0)


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConfig = RiskConfig(),
) -> DataFrame:
    """Calibrate on the labelled documents and return the rows that pass, with only their original columns."""
    with scratch_space(docs.sparkSession) as scratch:
        ids = scratch.materialize(labels.select("doc_id").distinct())
        # Filter only when the IDs can be broadcast; skipping measures for unlabelled texts is not worth a shuffle.
        labelled = (
            filter_by_ids(docs, ids, "left_semi")
            if ids.count() <= BROADCAST_IDS
            else docs
        )
        calibration = calibrate_rules(
            with_measures(labelled), labels, stratum, risk=risk
        )
    rows = docs.select(
        "text", F.col(stratum).alias("stratum"), F.struct("*").alias("document")
    )
    return (
        apply_rules(with_measures(rows), calibration, "stratum")
        .filter("kept")
        .select("document.*")
    )


def binomial_upper_bound(failures: int, trials: int, alpha: float) -> float:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= ``failures``) = ``alpha``, for alpha < 0.5."""
    if failures >= trials:
        return 1.0
    low, high = failures / trials, 1.0
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _binomial_cdf(failures, trials, middle) > alpha
            else (low, middle)
        )
    return high


def _binomial_cdf(failures: int, trials: int, rate: float) -> float:
    """Return the binomial P(X <= ``failures``). Assumes ``failures`` is below the mean, so terms decay quickly."""
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(failures + 1)
        - math.lgamma(trials - failures + 1)
    )
    total = term = math.exp(
        log_coefficient
        + failures * math.log(rate)
        + (trials - failures) * math.log1p(-rate)
    )
    for count in range(failures, 0, -1):
        term *= count * (1 - rate) / ((trials - count + 1) * rate)
        if total + term == total:
            break
        total += term
    return total


def _fails_fixed_limits() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


class _ThresholdGrid:
    """Increasingly permissive sets of cutoffs, indexed by level. The highest level rejects nothing."""

    def __init__(self, good_docs: DataFrame):
        # Rounding leaves at most 1,001 distinct values, so exact percentiles need little memory.
        percentiles = good_docs.agg(
            *(
                F.percentile(F.round(share(*rule), 3), [0.5, 0.999])
                for rule in RULES.values()
            )
        ).first()
        self._scales = {
            name: (median, max((tail - median) / _STEPS_TO_TAIL, _MIN_STEP))
            for name, (median, tail) in zip(
                RULES, (pair or (0.0, 0.0) for pair in percentiles), strict=True
            )
        }

    def cutoffs(self, level: Column) -> Column:
        return F.struct(
            *(
                (median + level * step).alias(name)
                for name, (median, step) in self._scales.items()
            )
        )

    def lowest_rung_passed(self) -> Column:
        min_levels = []
        for name, (median, step) in self._scales.items():
            ratio = share(*RULES[name])
            nearest_level = F.round((ratio - median) / step).cast("int")
            min_levels.append(
                nearest_level + (ratio > median + nearest_level * step).cast("int")
            )
        return F.greatest(*min_levels, F.lit(0))


def _select_threshold_level(
    counts: pa.Table, max_risk: float, alpha: float
) -> pa.Table:
    """Select one stratum's threshold level from its holdout counts by label and lowest passing level."""
    histogram = np.zeros((2, NUM_THRESHOLD_LEVELS + 1), np.int64)
    histogram[counts["label"].to_numpy(), counts["rung"].to_numpy()] = counts[
        "count"
    ].to_numpy()
    false_accepts, true_accepts = histogram.cumsum(axis=1)
    n_good = int(true_accepts[-1])
    false_rejects = (n_good - true_accepts).tolist()

    certified_levels = []
    for level in range(NUM_THRESHOLD_LEVELS, -1, -1):
        if (
            false_rejects[level] >= max_risk * n_good
            or _binomial_cdf(false_rejects[level], n_good, max_risk) > alpha
        ):
            break
        certified_levels.append(level)
    error_counts = {
        level: false_accepts[level] + false_rejects[level] for level in certified_levels
    }
    min_errors = min(error_counts.values(), default=0)
    best_levels = [
        level for level in certified_levels if error_counts[level] == min_errors
    ]
    selected = best_levels[len(best_levels) // 2 :][:1]
    return pa.table(
        {
            "stratum": counts["stratum"][: len(selected)],
            "rung": pa.array(selected, pa.int32()),
            "holdout": pa.array([n_good] * len(selected), pa.int64()),
            "false_rejections": pa.array(
                [false_rejects[level] for level in selected], pa.int64()
            ),
            "risk_bound": pa.array(
                [
                    binomial_upper_bound(false_rejects[level], n_good, alpha)
                    for level in selected
                ],
                "f8",
            ),
        }
    )
