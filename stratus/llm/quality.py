"""Score documents for quality with a linear model over hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.sampling import labelled_sample
from stratus.llm.words import SMALL_SLICE_BYTES, mix, slices, text_tokens, utf8

#: log2 of the number of hashed features.
FEATURE_BITS = 18


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed single words and word pairs of all texts, one after another, and their number per text.

    Runs of punctuation count as words of their own; case matters. All pairs of a word with
    itself are one feature, so that stuttering text shows whatever word it repeats.
    """
    words, counts = text_tokens(*utf8(texts))
    ends = np.cumsum(counts)
    pairs = mix(words[:-1] * np.uint64(3) ^ words[1:]) if len(words) else words
    pairs[words[:-1] == words[1:]] = np.uint64(1 << 63)
    inside = np.ones(len(pairs), bool)
    inside[ends[(ends > 0) & (ends <= len(pairs))] - 1] = False
    both = np.empty(2 * len(words), np.uint64)
    both[0::2], both[1::2] = words, 0
    both[1:2 * len(pairs):2][:len(pairs)] = pairs
    keep = np.ones(len(both), bool)
    keep[1::2] = np.r_[inside, np.zeros(len(words) - len(pairs), bool)]
    sizes = np.add.reduceat(np.r_[keep, False], np.minimum(2 * (ends - counts), len(both))) * (counts > 0) if len(counts) else counts
    return (both[keep] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), sizes.astype(np.int64)


def fit(texts: pa.Array, labels: np.ndarray, positives: float, passes: int = 3, rate: float = 0.5,
        smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.1, seed: int = 5) -> np.ndarray:
    """Weights of a logistic regression, learnt with follow-the-regularised-leader updates per feature.

    The last weight is the intercept, moved so that scores suit the given share of positives.
    """
    batch = pa.record_batch([texts], ["text"])
    parts = [features(part["text"]) for part in slices(batch)] or [features(texts)]
    found, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    ends = np.cumsum(sizes)
    n_weights = (1 << FEATURE_BITS) + 1
    z, n, total = np.zeros(n_weights), np.zeros(n_weights), np.zeros(n_weights)
    order = np.random.default_rng(seed)
    steps = 0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((smoothing + np.sqrt(n)) / rate + l2))

    for turn in range(passes):
        for k in order.permutation(len(sizes)):
            at, times = np.unique(found[ends[k] - sizes[k]:ends[k]], return_counts=True)
            x = np.r_[times / np.sqrt(max(sizes[k], 1)), 1.0]
            at = np.r_[at, n_weights - 1]
            w = weights(z[at], n[at])
            slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - labels[k]) * x
            z[at] += slope - (np.sqrt(n[at] + slope ** 2) - np.sqrt(n[at])) / rate * w
            n[at] += slope ** 2
    total = weights(z, n)
    seen = float(np.clip(np.mean(labels), 1e-3, 1 - 1e-3)) if len(labels) else 0.5
    given = min(max(positives, 1e-3), 1 - 1e-3)
    total[-1] += np.log(given / (1 - given)) - np.log(seen / (1 - seen))
    return total.astype(np.float32)


def score(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Probability of the positive label for each text."""
    found, sizes = features(texts)
    sums = np.r_[0.0, np.cumsum(weights[found], dtype=np.float64)]
    ends = np.cumsum(sizes)
    margin = (sums[ends] - sums[ends - sizes]) / np.sqrt(np.maximum(sizes, 1)) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit_quality(documents: DataFrame, labels: DataFrame, learn_from: Column, per_label: int = 4000) -> np.ndarray:
    """Weights learnt from about per_label documents of each quality label, or all if there are fewer.

    labels has doc_id and quality (0 or 1; others and nulls are ignored); learn_from is a condition on
    doc_id that says which documents may be learnt from. Without any label all scores are one half.
    Of a text over 200,000 bytes, 50,000 characters in a row are learnt from.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & learn_from)
    sample, counts = labelled_sample(documents, usable.select("doc_id", F.col("quality").alias("label")), per_label)
    marks = sample["label"].to_numpy().astype(float)
    return fit(sample["text"].combine_chunks(), marks, counts.get(1, 0) / max(sum(counts.values()), 1) or 0.5)


def score_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """The documents with a column quality_score: the probability, from 0 to 1, that their text is of good quality.

    Only the text is used, all of it. A null or empty text gets the score of the intercept alone.
    Other columns and repeated rows are kept as they are; an earlier column quality_score is replaced.
    """
    kept = documents.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SMALL_SLICE_BYTES):
                yield part.append_column("quality_score", pa.array(score(part["text"], weights)))

    return kept.mapInArrow(run, kept.withColumn("quality_score", F.lit(0.0)).schema)
