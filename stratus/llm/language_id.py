"""Recognise the language of documents with a bidirectional recurrent network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.recurrent import Adam, learn, read
from stratus.llm.sampling import labelled_sample
from stratus.llm.words import SMALL_SLICE_BYTES, slices, utf8

#: Bytes labelled at a time, and further bytes read before and after them for context.
SPAN, CONTEXT = 224, 16
#: What documents without a letter are labelled.
UNDETERMINED = "und"


@dataclass
class Network:
    """Weights of two gated recurrent layers, one reading forwards and one backwards, and a softmax."""

    inputs: np.ndarray  # direction, byte, 3 * units: update gate, reset gate, candidate
    update: np.ndarray  # direction, units, 2 * units
    candidate: np.ndarray  # direction, units, units
    output: np.ndarray  # 2 * units, languages
    bias: np.ndarray
    languages: list[str]

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.update, self.candidate, self.output, self.bias]


def new_network(languages: list[str], units: int, rng: np.random.Generator) -> Network:
    def draw(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    return Network(draw(2, 256, 3 * units, scale=0.3), draw(2, units, 2 * units, scale=units ** -0.5),
                   draw(2, units, units, scale=units ** -0.5), draw(2 * units, len(languages), scale=0.1),
                   np.zeros(len(languages), np.float32), languages)


def position_probabilities(net: Network, steps: np.ndarray, kept: tuple[list, list] | None = None) -> tuple:
    """Probability of each language at each position, and both layers' states there. steps: position by row."""
    ahead = read(net.inputs[0], net.update[0], net.candidate[0], steps, kept=kept and kept[0])
    back = read(net.inputs[1], net.update[1], net.candidate[1], steps[::-1], kept=kept and kept[1])[::-1]
    units = ahead.shape[2]
    scores = ahead.reshape(-1, units) @ net.output[:units]
    scores += np.ascontiguousarray(back).reshape(-1, units) @ net.output[units:] + net.bias
    np.exp(np.minimum(scores, 60, out=scores), out=scores)
    scores /= scores @ np.ones((scores.shape[1], 1), np.float32)
    return scores.reshape(*steps.shape, -1), ahead, back


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str], units: int = 8, length: int = 48,
        rows: int = 96, updates: int = 200, rate: float = 0.02, seed: int = 3) -> Network:
    """Train on pieces of length bytes drawn from the texts, each position labelled with its text's language."""
    rng = np.random.default_rng(seed)
    net = new_network(languages, units, rng)
    data, starts = utf8(texts)
    sizes = np.diff(starts)
    groups = [g for k in range(len(languages)) if len(g := np.flatnonzero((labels == k) & (sizes > 0)))]
    if len(groups) < 2:
        return net
    optimiser = Adam(net.parts(), rate, updates)
    for _ in range(updates):
        picked = np.array([rng.choice(groups[k]) for k in rng.integers(0, len(groups), rows)])
        at = starts[picked] + (rng.random(rows) * np.maximum(sizes[picked] - length + 1, 1)).astype(np.int64)
        where = at + np.arange(length)[:, None]
        inside = where < starts[picked + 1]
        steps = np.where(inside, data[np.minimum(where, len(data) - 1)], 32)
        kept: tuple[list, list] = ([], [])
        slopes, ahead, back = position_probabilities(net, steps, kept)
        slopes[:, np.arange(rows), labels[picked]] -= 1
        slopes *= inside[:, :, None] / inside.sum()
        grads = [np.zeros_like(p) for p in net.parts()]
        grads[3] += np.concatenate([np.tensordot(x, slopes, ([0, 1], [0, 1])) for x in (ahead, back)])
        grads[4] += slopes.sum(axis=(0, 1))
        by_state = slopes @ net.output.T
        learn(net.update[0], net.candidate[0], steps, kept[0], by_state[:, :, :units], tuple(g[0] for g in grads[:3]))
        learn(net.update[1], net.candidate[1], steps[::-1], kept[1], by_state[::-1, :, units:], tuple(g[1] for g in grads[:3]))
        optimiser.step(grads)
    return net


def document_probabilities(net: Network, texts: pa.Array) -> np.ndarray:
    """Mean probability of each language over all bytes of each text; zeros for an empty text.

    Texts are cut into spans of equal length that are read side by side, each with some bytes of context.
    """
    data, starts = utf8(texts)
    sizes = np.diff(starts)
    spans = -(-sizes // SPAN)
    owner = np.repeat(np.arange(len(sizes)), spans)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans)
    first = starts[owner] + number * SPAN
    pooled = np.zeros((len(sizes), len(net.languages)))
    for k in range(0, len(owner), 2048):
        own, at = owner[k:k + 2048], first[k:k + 2048]
        where = at + np.arange(-CONTEXT, SPAN + CONTEXT)[:, None]
        inside = (where >= starts[own]) & (where < starts[own + 1])
        steps = np.where(inside, data[np.clip(where, 0, len(data) - 1)], 32)
        found = position_probabilities(net, steps)[0][CONTEXT:-CONTEXT]
        np.add.at(pooled, own, np.einsum("trl,tr->rl", found, inside[CONTEXT:-CONTEXT].astype(np.float32)))
    return pooled / np.maximum(sizes, 1)[:, None]


def fit_language_id(documents: DataFrame, learn_from: Column, per_language: int = 500) -> Network:
    """A network for the values of column lang, learnt from about per_language documents of each.

    learn_from is a condition on doc_id that says which documents may be learnt from; rows with a null
    lang, and those without text, teach nothing. Of a text over 200,000 bytes, 50,000 characters in a row
    are learnt from.
    """
    known = documents.filter(F.col("lang").isNotNull() & learn_from)
    sample, counts = labelled_sample(documents, known.select("doc_id", F.col("lang").alias("label")), per_language)
    languages = sorted(counts)
    index = {name: k for k, name in enumerate(languages)}
    return fit(sample["text"].combine_chunks(), np.array([index[x] for x in sample["label"].to_pylist()], int), languages)


def identify_languages(documents: DataFrame, net: Network) -> DataFrame:
    """The documents with columns lang_pred, the language of the text, and lang_score, its mean probability.

    Every byte of a text is labelled, and the text's language is the one of the largest mean. A text
    that is null or has no letter is UNDETERMINED with score 0; so is all, if no language was learnt.
    Other columns and repeated rows are kept as they are; earlier columns of these names are replaced.
    """
    kept = documents.drop("lang_pred", "lang_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SMALL_SLICE_BYTES):
                found = document_probabilities(net, part["text"]) if net.languages else np.zeros((part.num_rows, 1))
                names = pa.array(net.languages or [UNDETERMINED], pa.string()).take(pa.array(found.argmax(axis=1)))
                letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False)
                yield (part.append_column("lang_pred", pc.if_else(letters, names, UNDETERMINED))
                       .append_column("lang_score", pc.if_else(letters, pa.array(found.max(axis=1)), 0.0)))

    return kept.mapInArrow(run, kept.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema)
