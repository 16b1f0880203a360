"""Score documents for toxicity with a bidirectional recurrent network over words that pools by attention.

A word comes in as a whole and by its first characters, so that new forms of a known insult count too. Texts are
read in overlapping windows; a document is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.recurrent import Adam, learn, read
from stratus.llm.sampling import labelled_sample
from stratus.llm.words import slices, substring_hashes, utf8

#: Words of a window, and from one window's start to the next.
WINDOW, STRIDE = 64, 48
#: Beginnings of a word that are read beside the whole word, in bytes.
BEGINNINGS = (3, 4, 5, 6, 7, 8)
#: Most words and beginnings that are known, and documents of the sample that must hold one.
MOST_KNOWN, LEAST_DOCUMENTS = 30_000, 5

#: Lower-cased bytes of words; 0 for all others. Everything beyond ASCII belongs to words.
_LETTERS = np.array([b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 0 for b in range(256)], np.uint8)


@dataclass
class Words:
    """The words of some texts: the number of each distinct one in order of the texts, and the words per text."""

    numbers: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray  # of each distinct word, and of each of its beginnings


def split_words(texts: pa.Array) -> Words:
    data, edges = utf8(texts)
    data = _LETTERS[data]
    first = data > 0
    last = first.copy()
    first[1:] &= data[:-1] == 0
    last[:-1] &= data[1:] == 0
    inner = edges[1:-1][(edges[1:-1] > 0) & (edges[1:-1] < len(data))]
    first[inner], last[inner - 1] = data[inner] > 0, data[inner - 1] > 0
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    counts = np.diff(np.searchsorted(starts, edges))
    if not len(starts):
        return Words(np.zeros(0, np.int64), counts, np.zeros((0, 1 + len(BEGINNINGS)), np.uint64))
    hashed = substring_hashes(data)
    hashes, at, numbers = np.unique(hashed(starts, ends), return_index=True, return_inverse=True)
    # A beginning is told apart from a whole word by one bit.
    parts = [hashed(starts[at], np.minimum(starts[at] + n, ends[at])) ^ np.uint64(1) for n in BEGINNINGS]
    return Words(numbers, counts, np.column_stack([hashes, *parts]))


def join_words(parts: list[Words]) -> Words:
    """The words of several batches of texts as those of one."""
    hashes = np.concatenate([w.hashes for w in parts])
    before = np.cumsum([0, *(len(w.hashes) for w in parts)])
    _, first, number = np.unique(hashes[:, 0], return_index=True, return_inverse=True)
    return Words(number[np.concatenate([w.numbers + n for w, n in zip(parts, before, strict=False)])],
                 np.concatenate([w.counts for w in parts]), hashes[first])


@dataclass
class Network:
    """Weights of two gated recurrent layers, one reading forwards and one backwards, and of the pooling."""

    known: np.ndarray  # hashes of known words and beginnings, ascending
    traits: np.ndarray  # known word or beginning, trait; the last row is for all others and stays zero
    inputs: np.ndarray  # direction, trait, 3 * units: update gate, reset gate, candidate
    update: np.ndarray  # direction, units, 2 * units
    candidate: np.ndarray  # direction, units, units
    attention: np.ndarray  # direction, units
    output: np.ndarray  # direction, units
    scale: tuple[float, float]  # turns the highest margin of a document's windows into that of the document
    base: float  # score of a text without words

    def parts(self) -> list[np.ndarray]:
        return [self.traits, self.inputs, self.update, self.candidate, self.attention, self.output]

    def rows(self, hashes: np.ndarray) -> np.ndarray:
        """The row of traits of each word or beginning."""
        if not len(self.known):
            return np.zeros(hashes.shape, np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, at, len(self.known))

    def word_traits(self, rows: np.ndarray) -> np.ndarray:
        """The summed traits of words given by their rows, and a last row of zeros for places without a word."""
        made = np.zeros((len(rows) + 1, self.traits.shape[1]), np.float32)
        for column in rows.T:
            made[:-1] += self.traits[column]
        return made


def margins(net: Network, inputs: np.ndarray, steps: np.ndarray, kept: tuple[list, list] | None = None) -> tuple:
    """The margin of each window for being toxic, and what learning needs. steps: position by window.

    inputs has, by direction, what each distinct word adds to the gates; its last word stands for no word.
    """
    states = [read(inputs[0], net.update[0], net.candidate[0], steps, kept=kept and kept[0]),
              read(inputs[1], net.update[1], net.candidate[1], steps[::-1], kept=kept and kept[1])[::-1]]
    weights = states[0] @ net.attention[0] + states[1] @ net.attention[1]
    weights[steps == inputs.shape[1] - 1] = -30
    np.exp(weights - weights.max(axis=0), out=weights)
    weights /= weights.sum(axis=0)
    found = states[0] @ net.output[0] + states[1] @ net.output[1]
    return (weights * found).sum(axis=0), states, weights, found


def windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Place of the first word of every window, and the text it belongs to."""
    made = np.where(words.counts > 0, 1 + np.maximum(-(-(words.counts - WINDOW) // STRIDE), 0), 0)
    text = np.repeat(np.arange(len(made)), made)
    number = np.arange(len(text)) - np.repeat(np.cumsum(made) - made, made)
    return (np.cumsum(words.counts) - words.counts)[text] + number * STRIDE, text


def _steps(words: Words, first: np.ndarray, text: np.ndarray) -> np.ndarray:
    at = first + np.arange(WINDOW)[:, None]
    return np.where(at < np.cumsum(words.counts)[text], words.numbers[np.minimum(at, len(words.numbers) - 1)], len(words.hashes))


def highest_margins(net: Network, texts: pa.Array) -> np.ndarray:
    """The highest margin among each text's windows; -inf for a text without words."""
    words = split_words(texts)
    inputs = net.word_traits(net.rows(words.hashes)) @ net.inputs
    first, text = windows(words)
    highest = np.full(len(texts), -np.inf)
    for k in range(0, len(first), 2048):
        own = text[k:k + 2048]
        np.maximum.at(highest, own, margins(net, inputs, _steps(words, first[k:k + 2048], own))[0])
    return highest


def score(net: Network, texts: pa.Array) -> np.ndarray:
    """The probability that each text is toxic."""
    highest = highest_margins(net, texts)
    margin = np.clip(net.scale[0] * np.where(np.isinf(highest), 0, highest) + net.scale[1], -30, 30)
    return np.where(np.isinf(highest), net.base, 1 / (1 + np.exp(-margin)))


def _calibrate(found: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression of the labels on the margins found."""
    x = np.c_[found, np.ones(len(found))]
    w = np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (weights * np.maximum(p * (1 - p), 1e-4))[:, None]).T @ x + 0.1 * np.eye(2)
        w += 0.5 * np.clip(np.linalg.solve(curve, x.T @ (weights * (labels - p)) - 0.1 * w), -1, 1)
    return float(w[0]), float(w[1])


def fit(texts: pa.Array, labels: np.ndarray, share: float, units: int = 6, traits: int = 4, rows: int = 128,
        updates: int = 400, rate: float = 0.02, seed: int = 12) -> Network:
    """Train on windows drawn from texts of both labels in turn, each labelled as its text is.

    A fifth of the texts is kept back. From their scores and share, that of toxic texts among all, comes the scale
    that makes margins of windows probabilities of documents.
    """
    rng = np.random.default_rng(seed)
    batches = [part["text"] for part in slices(pa.record_batch([texts], ["text"]))]
    words = join_words([split_words(batch) for batch in batches or [texts]])
    ends = np.cumsum(words.counts)
    # In how many texts each word and beginning occurs.
    text_of = np.repeat(np.arange(len(words.counts)), words.counts)
    pairs = np.unique(words.numbers * np.int64(len(words.counts) + 1) + text_of) // (len(words.counts) + 1)
    held = np.bincount(pairs, minlength=len(words.hashes))
    known, at = np.unique(words.hashes, return_inverse=True)
    often = np.bincount(at.ravel(), np.repeat(held, words.hashes.shape[1]), minlength=len(known))
    chosen = np.flatnonzero(often >= LEAST_DOCUMENTS)
    known = known[np.sort(chosen[np.argsort(-often[chosen], kind="stable")][:MOST_KNOWN])]

    def draw(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    net = Network(known, draw(len(known) + 1, traits, scale=0.05), draw(2, traits, 3 * units, scale=0.5), draw(2, units, 2 * units, scale=units ** -0.5),
                  draw(2, units, units, scale=units ** -0.5), draw(2, units, scale=0.1), draw(2, units, scale=0.5), (0.0, 0.0), share)
    net.traits[-1] = 0
    back = rng.random(len(labels)) < 0.2
    groups = [np.flatnonzero((labels == k) & (words.counts > 0) & ~back) for k in (0, 1)]
    if not len(groups[0]) or not len(groups[1]):
        odds = max(share, 1e-3) / max(1 - share, 1e-3)
        return replace(net, scale=(0.0, float(np.log(odds))))
    row = net.rows(words.hashes)
    optimiser = Adam(net.parts(), rate, updates)
    mark = np.arange(rows) % 2
    for _ in range(updates):
        text = np.array([groups[k][rng.integers(len(groups[k]))] for k in mark])
        first = ends[text] - words.counts[text] + (rng.random(rows) * np.maximum(words.counts[text] - WINDOW + 1, 1)).astype(np.int64)
        used, steps = np.unique(np.r_[_steps(words, first, text).ravel(), len(words.hashes)], return_inverse=True)
        steps, own = steps[:-1].reshape(WINDOW, rows), row[used[:-1]]
        # Some of what is known of a word is left out at random, so that no single trait has to carry a text.
        own = np.where(rng.random(own.shape) < 0.3, len(known), own)
        summed = net.word_traits(own)
        inputs = summed @ net.inputs
        kept: tuple[list, list] = ([], [])
        margin, states, weights, found = margins(net, inputs, steps, kept)
        slope = ((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - mark) / rows).astype(np.float32)
        by_found = weights * slope
        by_weight = by_found * (found - margin)
        grads = [np.zeros_like(p) for p in net.parts()]
        by_traits = np.zeros_like(summed)
        for k, turned in enumerate((steps, steps[::-1])):
            grads[4][k], grads[5][k] = np.tensordot(by_weight, states[k], 2), np.tensordot(by_found, states[k], 2)
            by_state = by_found[:, :, None] * net.output[k] + by_weight[:, :, None] * net.attention[k]
            by_input = np.zeros_like(inputs[k])
            learn(net.update[k], net.candidate[k], turned, kept[k], by_state[::-1] if k else by_state, (by_input, grads[2][k], grads[3][k]))
            grads[1][k] = summed.T @ by_input
            by_traits += by_input @ net.inputs[k].T
        for column in own.T:
            for trait in range(traits):
                grads[0][:, trait] += np.bincount(column, by_traits[:-1, trait], minlength=len(known) + 1)
        grads[0] += 1e-5 * net.traits
        grads[0][-1] = 0
        optimiser.step(grads)
    found = np.concatenate([highest_margins(net, batch) for batch in batches])
    unseen = np.isfinite(found) & (back if len(np.unique(labels[back & (words.counts > 0)])) == 2 else True)
    seen = float(np.mean(labels[unseen]))
    weights = np.where(labels[unseen] == 1, share / seen, (1 - share) / (1 - seen))
    return replace(net, scale=_calibrate(found[unseen], labels[unseen], weights))


def fit_toxicity(documents: DataFrame, labels: DataFrame, learn_from: Column, per_label: int = 3000) -> Network:
    """A network learnt from about per_label documents of each toxicity label, or all if there are fewer.

    labels has doc_id and toxic (0 or 1; others and nulls are ignored); learn_from is a condition on doc_id that
    says which documents may be learnt from. If either label is missing, all texts get the same score. Of a text
    over 200,000 bytes, 50,000 characters in a row are learnt from.
    """
    usable = labels.filter(F.col("toxic").isin(0, 1) & learn_from)
    sample, counts = labelled_sample(documents, usable.select("doc_id", F.col("toxic").alias("label")), per_label)
    share = counts.get(1, 0) / sum(counts.values()) if counts else 0.5
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy().astype(int), share)


def score_toxicity(documents: DataFrame, net: Network) -> DataFrame:
    """The documents with a column toxicity: the probability, from 0 to 1, that their text is toxic.

    All windows of a text are read, and the highest counts. A text without words gets the share of toxic documents.
    Other columns and repeated rows are kept as they are; an earlier column toxicity is replaced.
    """
    kept = documents.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.append_column("toxicity", pa.array(score(net, part["text"])))

    return kept.mapInArrow(run, kept.withColumn("toxicity", F.lit(0.0)).schema)
