"""Quality rules whose cutoffs come with a bound on wrongly rejected documents.

Every document gets a severity: how many cutoffs, from lax to strict, its
worst measure exceeds. For each stratum (a language, say) labelled good
documents then decide from which severity on documents are rejected. The
levels are tried from the laxest to the strictest, and a level is taken
while an exact binomial test shows, at the given confidence, that at most
``max_false_rejection`` of the good documents would go. Trying the levels
in this fixed order needs no correction within a stratum; across strata the
error probability is divided by their number, so all the bounds hold
together. A stratum with too few labels to prove anything rejects nothing.

Nulls: a null text is an empty one and fails the base rules; a null stratum
counts as the empty string; rows without a label take no part in the
calibration. Repeated rows are judged alike.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aviary.llm.measures import text_measures
from aviary.llm.storage import free_name
from aviary.operators.dimensions import join_dimension

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MAX_FALSE_REJECTION = 0.01
ERROR_PROBABILITY = 0.05

#: Numerator and denominator of each judged share, and its cutoffs from lax to strict.
SHARES = (
    ("n_symbols", "n_words", (2.0, 1.0, 0.7, 0.5, 0.35, 0.2)),
    ("n_exclaims", "n_words", (1.8, 1.0, 0.7, 0.5, 0.35, 0.2)),
    ("n_repeat_words", "n_words", (0.95, 0.8, 0.6, 0.5, 0.4, 0.3)),
    ("n_dup_lines", "n_lines", (0.9, 0.75, 0.6, 0.5, 0.4, 0.3)),
    ("n_top_word", "n_words", (0.9, 0.7, 0.5, 0.4, 0.3, 0.25)),
    ("n_upper", "n_letters", (0.98, 0.9, 0.8, 0.6, 0.45, 0.3)),
)
LEVELS = len(SHARES[0][2])


def base_failed(measures: Column) -> Column:
    """Too short, or mostly repeated three-word windows."""
    return (measures["n_words"] < MIN_WORDS) | (
        100 * measures["n_repeat_words"] > MAX_REPEATED_PERCENT * measures["n_words"]
    )


def severity(measures: Column) -> Column:
    """0 (no cutoff exceeded) to ``LEVELS`` (the laxest cutoff of some share exceeded)."""

    def part(name: str) -> Column:
        return measures["n_upper"] + measures["n_lower"] if name == "n_letters" else measures[name]

    exceeded = [
        sum((part(above) > cutoff * part(below)).cast("int") for cutoff in cutoffs)
        for above, below, cutoffs in SHARES
    ]
    return F.greatest(*exceeded)


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most ``k`` successes in ``n`` trials of probability ``p``."""
    log_choose = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) for i in range(k + 1)]
    terms = (math.exp(c + i * math.log(p) + (n - i) * math.log1p(-p)) for i, c in enumerate(log_choose))
    return min(1.0, math.fsum(terms))


def strictest_level(good: dict[int, int], max_false_rejection: float, error: float) -> int:
    """Lowest severity that may be rejected; ``LEVELS + 1`` when none may.

    ``good`` counts the labelled good documents by severity.
    """
    total, rejected, taken = sum(good.values()), 0, LEVELS + 1
    for level in range(LEVELS, 0, -1):
        rejected += good.get(level, 0)
        # Past this share the test can't succeed any more, and the sum would be long.
        if rejected > max_false_rejection * total or binomial_tail(rejected, total, max_false_rejection) > error:
            break
        taken = level
    return taken


def calibrate(
    judged: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = MAX_FALSE_REJECTION,
    error: float = ERROR_PROBABILITY,
) -> DataFrame:
    """Per stratum, the severity from which documents are rejected.

    ``judged`` has doc_id, stratum and severity; ``labels`` has doc_id and
    quality (1: good). Only counts per stratum and severity are gathered. Rows
    that share an id are one piece of evidence, that of the highest severity.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    proof = judged.join(good, "doc_id").groupBy("doc_id").agg(F.max(F.struct("severity", "stratum")).alias("proof"))
    counts = proof.groupBy("proof.stratum", "proof.severity").agg(F.count("*").alias("n"))
    counts = counts.checkpoint()
    strata = max(1, counts.select("stratum").distinct().count())

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        by_severity = dict(zip(rows["severity"].tolist(), rows["n"].tolist()))
        level = strictest_level(by_severity, max_false_rejection, error / strata)
        return pd.DataFrame({"stratum": rows["stratum"][:1], "reject_from": [level]})

    return counts.groupBy("stratum").applyInPandas(choose, "stratum string, reject_from int")


def judge(docs: DataFrame, thresholds: DataFrame, measures: str, stratum: str, flag: str = "kept") -> DataFrame:
    """``docs`` with a new boolean column ``flag``: passes the base rules and its stratum's cutoffs."""
    own, limit = free_name(docs, "stratum_key"), free_name(docs, "reject_from")
    limits = thresholds.select(F.col("stratum").alias(own), F.col("reject_from").alias(limit))
    joined = join_dimension(docs.withColumn(own, F.coalesce(F.col(stratum), F.lit(""))), limits, own)
    passes = severity(F.col(measures)) < F.coalesce(F.col(limit), F.lit(LEVELS + 1))
    return joined.withColumn(flag, ~base_failed(F.col(measures)) & passes).drop(own, limit)


def measured(docs: DataFrame) -> DataFrame:
    """Narrow table for calibration and reports: doc_id, stratum and the measures of each text."""
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text_measures("text").alias("measures")
    )


def with_severity(table: DataFrame) -> DataFrame:
    return table.select("doc_id", "stratum", severity(F.col("measures")).alias("severity"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of ``docs``.

    The texts are measured twice, once for the calibration and once for the
    verdict: that costs less than sending every text through a shuffle.
    """
    thresholds = calibrate(with_severity(measured(docs)), labels).checkpoint()
    measures, flag = free_name(docs, "measures"), free_name(docs, "kept")
    judged = judge(docs.withColumn(measures, text_measures("text")), thresholds, measures, "lang", flag)
    return judged.where(flag).select(*docs.columns)
