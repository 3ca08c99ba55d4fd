"""Text quality learned from trusted positives and unlabelled text.

A linear model over surface statistics of a text minimises the non-negative unbiased risk
of positive-unlabelled learning: the risk on unlabelled text, less what its positives
contribute, is kept from going below zero. The class prior is estimated from the same two
sets, so no row labelled bad is learned from at all.

A null text counts as empty. Every input row gets a score, also empty ones. Statistics
are column expressions; only a bounded sample of them comes to the driver for fitting.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlekit.llm.labels import MAX_TRAINING_DOCS, held_out, training_rows


def statistics(text: Column) -> dict[str, Column]:
    """Lengths and shares that tell prose from markup, shouting, tables and repetition."""
    t = F.coalesce(text, F.lit(""))
    n = F.greatest(F.length(t), F.lit(1))
    words = F.filter(F.split(t, r"\s+"), lambda w: w != "")
    size = F.greatest(F.size(words), F.lit(1))
    lines = F.split(t, "\n")
    count = lambda pattern: F.regexp_count(t, F.lit(pattern))
    return {
        "log_words": F.log1p(F.size(words)),
        "word_length": F.length(t) / size / 10,
        "distinct_words": F.size(F.array_distinct(words)) / F.sqrt(size) / 10,
        "repeated_words": 1 - F.size(F.array_distinct(words)) / size,
        "upper": count(r"\p{Lu}") / n,
        "digits": count(r"\p{N}") / n,
        "marks": count(r"[#*$%&|<>@^~=+/\\_{}\[\]]") / size,
        "exclaimed": count("!") / size,
        "stops": count("[.,;:?]") / size,
        "lines": F.size(lines) / size,
        "repeated_lines": 1 - F.size(F.array_distinct(lines)) / F.size(lines),
        "doubled_words": count(r"(?<!\S)(\S+)\s\1(?!\S)") / size,
    }


def _features(x: np.ndarray) -> np.ndarray:
    """Each statistic, its square root (steep near zero) and a constant."""
    return np.hstack([x, np.sqrt(np.maximum(x, 0)), np.ones((len(x), 1))])


def fit_pu(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02, decay: float = 1e-5) -> np.ndarray:
    """Weights that minimise the non-negative risk with the logistic loss (Adam steps).

    Where the estimated risk of negatives falls below zero, the step instead goes up that
    part alone, which undoes the overfitting that caused it."""
    w, m, v = np.zeros(positive.shape[1]), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))
    for step in range(1, steps + 1):
        gp, gu = positive @ w, unlabelled @ w
        sp, su = 1 / (1 + np.exp(-np.clip(gp, -30, 30))), 1 / (1 + np.exp(-np.clip(gu, -30, 30)))
        negative_risk = np.logaddexp(0, gu).mean() - prior * np.logaddexp(0, gp).mean()
        grad_negative = unlabelled.T @ su / len(gu) - prior * (positive.T @ sp) / len(gp)
        grad = grad_negative + prior * (positive.T @ (sp - 1)) / len(gp) if negative_risk >= 0 else -grad_negative
        grad = grad + decay * w
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w = w - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among unlabelled rows.

    A region that holds a share p of the positives and u of the unlabelled rows allows a
    prior of at most u / p. The regions are the top scores of a first model that separates
    the two sets; each holds half of the positives at least, so that the ratio is steady."""
    w = fit_pu(positive, unlabelled, 0.5)
    of_positive, of_all = positive @ w, unlabelled @ w
    limits = np.quantile(of_positive, np.linspace(0.01, 0.5, 50))
    ratios = [(of_all >= t).mean() / (of_positive >= t).mean() for t in limits]
    return float(np.clip(min(ratios), 0.01, 0.99))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, max_training_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (probability of good quality) and ``predicted``.

    Without a trusted positive or an unlabelled text every score is 0.5."""
    docs, stats = docs.select("doc_id", "text"), statistics(F.col("text"))
    names = list(stats)
    measured = lambda d, *more: d.select(*[c.cast("double").alias(k) for k, c in stats.items()], *more)
    good = labels.filter("quality = 1")
    positive = measured(training_rows(docs, good, "quality", max_training_docs)).toPandas()[names].to_numpy(dtype=float)
    some = docs.orderBy(F.xxhash64("doc_id"), "doc_id").select("doc_id").limit(max_training_docs).select(F.col("doc_id").alias("some_id")).distinct()
    unlabelled = measured(docs.join(F.broadcast(some), F.col("doc_id") == F.col("some_id"))).limit(2 * max_training_docs).toPandas()
    everything = unlabelled[names].to_numpy(dtype=float)
    intercept, weights = 0.0, np.zeros(2 * len(names))
    if len(positive) and len(everything):
        both = _features(everything)
        mid, scale = both.mean(axis=0), both.std(axis=0) + 1e-6
        mid[-1], scale[-1] = 0, 1
        trusted, both = (_features(positive) - mid) / scale, (both - mid) / scale
        w = fit_pu(trusted, both, class_prior(trusted, both)) / scale
        weights, intercept = w[:-1], w[-1] - float(mid[:-1] @ w[:-1])
    d = measured(docs, "doc_id")
    g = F.lit(float(intercept))
    for i, k in enumerate(names):
        g = g + float(weights[i]) * F.col(k) + float(weights[i + len(names)]) * F.sqrt(F.greatest(F.col(k), F.lit(0.0)))
    out = d.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), (1 / (1 + F.exp(-g))).alias("score"))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
