"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule rejects a document if a ratio, such as symbols to characters, exceeds a cutoff. The
cutoffs are chosen with the Learn then Test procedure (Angelopoulos et al., 2021):

1. A third of the labelled documents is used to propose the best-separating cutoff for each rule. A
   sequence of increasingly strict *levels* runs from rejecting nothing to that proposal.
2. The other two thirds are the holdout. In each stratum the levels are tested in order, using an
   exact binomial bound on the fraction of good documents rejected by any rule. The stratum is
   assigned the last level whose bound does not exceed the target risk.

Fixed-sequence testing needs no correction across levels or rules, and a Bonferroni correction
covers the strata. The risk bound therefore holds for all strata simultaneously at the given
confidence. A stratum with too few good labels to establish the bound stays at level 0, where only
the base rule applies.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from rillwatch.llm.batches import map_texts
from rillwatch.llm.binomial import clopper_pearson_upper_bound
from rillwatch.llm.corpus import clean_binary_labels, broadcast_if_small, select_texts
from rillwatch.llm.text_statistics import STATISTICS, text_statistics
from rillwatch.sources.files import materialize

# The (numerator, denominator) statistics of each rule's ratio.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "stutter": ("n_stutters", "n_words"),
}
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
CUTOFF_GRID_SIZE = 400
# Per-level interpolation factor between the proposed cutoff (0.0) and a cutoff of 1 (1.0).
LENIENCY_LEVELS = (
    1.0,
    0.7,
    0.5,
    0.35,
    0.25,
    0.17,
    0.12,
    0.08,
    0.05,
    0.03,
    0.02,
    0.01,
    0.0,
)


@dataclass(frozen=True)
class Calibration:
    """The ``proposed`` cutoff for each rule and the level selected for each stratum.

    ``strata`` has the columns ``stratum``, ``level``, ``cutoffs`` (per rule, at that level),
    ``n_good`` (good holdout documents), ``n_rejected`` (how many of those were rejected) and
    ``risk_bound`` (the resulting upper bound on the false rejection rate).
    """

    proposed: dict[str, float]
    strata: DataFrame


def apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute text statistics, calibrate the rules on ``labels (doc_id, quality)``, and apply them."""
    stats_df = materialize(measure(docs, stratum_col))
    return apply_calibration(stats_df, calibrate(stats_df, labels, risk, confidence))


def measure(docs: DataFrame, stratum_col: str = "lang") -> DataFrame:
    """Return ``doc_id``, ``stratum``, the text statistics and ``base_failed`` for each document.

    The base rule fails for texts with fewer than 20 words (including null texts) or more than 30%
    repeated words. A null stratum is treated as a stratum of its own.
    """
    texts_df = select_texts(docs, F.col(stratum_col).cast("string").alias("stratum"))
    stats_df = map_texts(
        texts_df, text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return stats_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def calibrate(
    stats_df: DataFrame, labels: DataFrame, risk: float = 0.05, confidence: float = 0.95
) -> Calibration:
    """Select cutoffs that reject at most ``risk`` of each stratum's good documents, using all labels.

    The risk applies to documents that pass the base rule. The bound assumes that the labelled
    documents are independent samples from their stratum.
    """
    passed_df = stats_df.filter(~F.col("base_failed"))
    labelled_df = materialize(
        passed_df.join(clean_binary_labels(labels, "quality"), "doc_id").distinct()
    )
    is_train = pmod(xxhash64("doc_id"), 3) == 0
    proposed_cutoffs = _propose_cutoffs(labelled_df.filter(is_train))

    rejections_df = materialize(
        _count_false_rejections(
            labelled_df.filter(~is_train & (F.col("label") == 1)), proposed_cutoffs
        )
    )
    alpha = (1 - confidence) / max(rejections_df.filter("level = 0").count(), 1)

    @arrow_udf("double")
    def compute_risk_bound(n_rejected: pa.Array, n_good: pa.Array) -> pa.Array:
        counts = zip(n_rejected.to_pylist(), n_good.to_pylist())
        return pa.array(
            [clopper_pearson_upper_bound(k, n, alpha) for k, n in counts], pa.float64()
        )

    # Levels are nested, so bounds never decrease and testing stops at the highest passing level.
    strata_df = (
        rejections_df.withColumn(
            "risk_bound", compute_risk_bound("n_rejected", "n_good")
        )
        .filter(F.col("risk_bound") <= risk)
        .groupBy("stratum")
        .agg(F.max(struct("level", "n_good", "n_rejected", "risk_bound")).alias("best"))
        .select("stratum", "best.*")
    )
    cutoff_map_args = [
        col
        for rule in RULES
        for col in (lit(rule), _cutoff_for_level(proposed_cutoffs[rule]))
    ]
    return Calibration(
        proposed_cutoffs, strata_df.withColumn("cutoffs", create_map(*cutoff_map_args))
    )


def apply_calibration(stats_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Add the stratum's ``level``, the ``failed_rules`` at that level, and the ``kept`` flag."""
    join_key = xxhash64("stratum", isnull("stratum")).alias("stratum_key")
    levels_df = broadcast_if_small(calibration.strata.select(join_key, "level"))
    return (
        stats_df.select("*", join_key)
        .join(levels_df, "stratum_key", "left")
        .drop("stratum_key")
        .fillna({"level": 0})
        .withColumn("failed_rules", _failed_rules(calibration.proposed))
        .withColumn("kept", ~F.col("base_failed") & (size("failed_rules") == 0))
    )


def _rule_ratio(rule: str) -> Column:
    numerator, denominator = RULES[rule]
    return F.col(numerator) / greatest(F.col(denominator), lit(1))


def _cutoff_for_level(proposed_cutoff: float) -> Column:
    level_cutoffs = [
        1 - (1 - proposed_cutoff) * (1 - leniency) for leniency in LENIENCY_LEVELS
    ]
    return lit(level_cutoffs)[F.col("level")]


def _failed_rules(proposed_cutoffs: dict[str, float]) -> Column:
    failures = [
        when(_rule_ratio(rule) > _cutoff_for_level(proposed_cutoffs[rule]), rule)
        for rule in RULES
    ]
    return array_compact(array(*failures))


def _propose_cutoffs(labelled_df: DataFrame) -> dict[str, float]:
    """Return each rule's cutoff that maximises bad minus good rejections, taking the median of ties."""
    bin_indices = array(*(ceil(_rule_ratio(rule) * CUTOFF_GRID_SIZE) for rule in RULES))
    histogram_df = (
        labelled_df.select("label", posexplode(bin_indices).alias("rule", "step"))
        .groupBy("rule", "step")
        .agg(F.sum(1 - 2 * F.col("label")))
    )
    net_counts = np.zeros((len(RULES), CUTOFF_GRID_SIZE + 1))
    for rule, bin_index, bad_minus_good in histogram_df.collect():
        net_counts[rule, bin_index] = bad_minus_good
    gains = net_counts.sum(axis=1, keepdims=True) - net_counts.cumsum(axis=1)
    return {
        rule: (
            float(np.median(np.flatnonzero(gain == gain.max()))) / CUTOFF_GRID_SIZE
            if gain.max() > 0
            else 1.0
        )
        for rule, gain in zip(RULES, gains)
    }


def _count_false_rejections(
    good_df: DataFrame, proposed_cutoffs: dict[str, float]
) -> DataFrame:
    """Count the good documents that the rules reject, per stratum and level."""
    return (
        good_df.withColumn("level", explode(lit(list(range(len(LENIENCY_LEVELS))))))
        .groupBy("stratum", "level")
        .agg(
            count("*").alias("n_good"),
            count_if(size(_failed_rules(proposed_cutoffs)) > 0).alias("n_rejected"),
        )
    )
