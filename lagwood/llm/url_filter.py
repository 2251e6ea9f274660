"""URL filtering by the likelihood ratio of two character language models, in pure Spark SQL.

Rules label the URLs they match, and those URLs train two Markov models: one for allowed and one
for blocked URLs. Each model interpolates all context lengths up to its order with Witten-Bell
smoothing, so it relies on long contexts only where it has enough data. Unmatched URLs are
classified by the per-character log-likelihood ratio, calibrated on held-out labelled URLs.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagwood.llm.frames import (
    run_with_staging,
    stage_lookup_table,
    pack_row,
    unpack_row,
)
from lagwood.workspace import materialize

ALLOW, BLOCK = VERDICTS = "allow", "block"

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_START, _END = "\x02", "\x03"
# Uniform base probability of each character when a model has no observations.
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and its subdomains, with ``path`` as the path prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and path. The matching rule with the longest name takes precedence."""
        return self.host + self.path


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[Rule],
    *,
    order: int = 4,
    max_block_probability: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and model scores for each ``url``.

    The scores are ``log_ratio`` (per character, positive if the URL resembles blocked ones) and
    the calibrated ``block_probability``, which sets the verdict when no rule matches. Without
    labelled URLs the probability is 0.5. A probability equal to ``max_block_probability`` is
    allowed. Among matching rules of equal length, the first takes precedence.

    A URL that is null or lacks ``://`` has an empty host and path and no score, and is blocked.
    Long URLs are not truncated. URLs are deduplicated for training, and all duplicates get the
    same result. Empty input produces empty output.
    """
    url = F.coalesce("url", F.lit(""))
    host, path, suffix = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host = F.translate(host, ascii_uppercase, ascii_lowercase)
    parsed_df = pack_row(
        pages_df, host=host, path=path, address=F.concat(host, path, suffix)
    )
    parsed_df = parsed_df.withColumn("rule", _longest_matching_rule(rules))
    labelled_df = parsed_df.select("address", F.col("rule.verdict").alias("label"))
    scores_df = run_with_staging(
        pages_df.sparkSession, lambda: score_addresses(labelled_df, order)
    )

    scored_df = parsed_df.join(scores_df, "address", "left")
    model_verdict = F.when(
        F.col("block_probability") <= max_block_probability, ALLOW
    ).otherwise(BLOCK)
    return unpack_row(
        scored_df,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("rule.name"),
        verdict=F.coalesce("rule.verdict", model_verdict),
        log_ratio=F.col("log_ratio"),
        block_probability=F.col("block_probability"),
    )


def score_addresses(labelled_df: DataFrame, order: int) -> DataFrame:
    """Train on the verdicts in ``label`` and score each distinct, non-empty ``address``."""
    is_held_out = F.pmod(F.xxhash64("address"), F.lit(_HOLDOUT_MODULUS)) == 0
    addresses_df = materialize(
        labelled_df.where(F.col("address") != "")
        .groupBy("address")
        .agg(F.max("label").alias("label"))
        .withColumn("held_out", is_held_out)
    )
    padded = F.concat(F.lit(_START * order), "address", F.lit(_END))
    ngrams = F.regexp_extract_all(padded, F.lit(rf"(?s)(?=(.{{{order + 1}}}))."), 1)
    ngrams_df = addresses_df.withColumn("gram", F.explode(ngrams))
    train_filters = {
        verdict: (F.col("label") == verdict) & ~F.col("held_out")
        for verdict in VERDICTS
    }
    counts_df = materialize(
        ngrams_df.groupBy("gram").agg(
            *(F.count_if(train_filters[v]).alias(v) for v in VERDICTS)
        )
    )

    # Average as decimals so the result does not depend on summation order.
    mean_ratio = F.avg(F.col("log_ratio").cast("decimal(12, 9)")).cast("double")
    scored_df = materialize(
        ngrams_df.join(stage_lookup_table(_log_ratios(counts_df, order)), "gram")
        .groupBy("address", "label", "held_out")
        .agg(mean_ratio.alias("log_ratio"))
    )
    slope, intercept = _calibrate(scored_df.where("held_out"))
    probability = 1 / (1 + F.exp(-(slope * F.col("log_ratio") + intercept)))
    return scored_df.select(
        "address", "log_ratio", probability.alias("block_probability")
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        if rule.verdict not in VERDICTS:
            raise ValueError(f"A rule must allow or block, not {rule.verdict!r}.")
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(in_domain & F.col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    null_rule = F.lit(None).cast("struct<name string, verdict string>")
    return F.coalesce(*map(match_rule, longest_first), null_rule)


def _log_ratios(counts_df: DataFrame, order: int) -> DataFrame:
    """Compute the block-to-allow log-likelihood ratio of each n-gram's last character."""
    suffixes = F.array(
        *(F.substring("gram", -length, length) for length in range(1, order + 2))
    )
    suffixes_df = counts_df.select(
        "*", F.posexplode(suffixes).alias("context_length", "ending")
    )
    context_window = Window.partitionBy(
        F.substring("ending", 1, F.length("ending") - 1)
    )

    def compute_witten_bell_weights(verdict: str) -> Column:
        """Return the discounted probability and backoff weight.

        The backoff weight grows with the number of distinct characters that follow the context.
        """
        n_distinct = F.count_if(F.col(verdict) > 0).over(context_window)
        denominator = F.sum(verdict).over(context_window) + n_distinct
        discounted = F.try_divide(verdict, denominator)
        backoff = F.try_divide(n_distinct, denominator)
        return F.array(
            F.coalesce(discounted, F.lit(0.0)), F.coalesce(backoff, F.lit(1.0))
        ).alias(verdict)

    def compute_log_prob(verdict: str) -> Column:
        interpolated = F.aggregate(
            f"levels.{verdict}",
            F.lit(_UNSEEN_CHAR_PROBABILITY),
            lambda acc, x: x[0] + x[1] * acc,
        )
        return F.log(interpolated)

    suffix_counts_df = suffixes_df.groupBy("ending").agg(
        *(F.sum(v).alias(v) for v in VERDICTS)
    )
    return (
        suffixes_df.drop(*VERDICTS)
        .join(
            stage_lookup_table(
                suffix_counts_df.select(
                    "ending", *map(compute_witten_bell_weights, VERDICTS)
                )
            ),
            "ending",
        )
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("context_length", *VERDICTS))).alias(
                "levels"
            )
        )
        .select(
            "gram",
            (compute_log_prob(BLOCK) - compute_log_prob(ALLOW)).alias("log_ratio"),
        )
    )


def _calibrate(holdout_df: DataFrame) -> tuple[float, float]:
    """Fit log odds as a linear function of the ratio, assuming equal-variance Gaussian classes.

    Falls back to the identity mapping if the holdout set cannot separate the classes.
    """
    ratio = F.col("log_ratio")
    moments = F.count(ratio), F.avg(ratio), F.var_pop(ratio)
    stats_by_label = {
        label: stats
        for label, *stats in holdout_df.groupBy("label").agg(*moments).collect()
    }
    (n_allow, allow_mean, allow_variance), (n_block, block_mean, block_variance) = (
        stats_by_label.get(verdict, (0, 0.0, 0.0)) for verdict in VERDICTS
    )
    scatter = n_allow * allow_variance + n_block * block_variance
    if min(n_allow, n_block) < 2 or block_mean <= allow_mean or scatter <= 0:
        return 1.0, 0.0
    slope = (block_mean - allow_mean) * (n_allow + n_block - 2) / scatter
    return slope, math.log(n_block / n_allow) - slope * (allow_mean + block_mean) / 2
