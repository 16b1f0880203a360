"""Score documents with a recurrent language model whose rare words follow the corpus' own counts.

The model predicts each word in two steps: its class, then the word within it. Frequent words are in
classes of equal size and the network predicts both steps. Every other word is in a class named by its
first letters, and within it has the share that its count in all training text gives it. So the network
stays small, while every word counted anywhere has its own probability.

The network starts from the counts of all training text and a few passes over a small sample. Then it reads
all training text once, in turns: in each turn, every task learns from its own texts, and what they learnt
is averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import stored
from stratus.llm.recurrent import Adam, learn, read
from stratus.llm.sampling import labelled_sample
from stratus.llm.words import SMALL_SLICE_BYTES, first_letters, slices, utf8, word_hashes, word_spans

#: Classes of frequent words, words in each, and classes of rare words.
CLASSES, CLASS_WORDS, KINDS = 32, 64, 64
FREQUENT = CLASSES * CLASS_WORDS
#: Words whose counts every task gets; the rest are joined.
SHARED_WORDS = 250_000
#: Tokens whose states are held at a time.
WINDOW_TOKENS = 32_768
#: Tokens whose class probabilities are worked out at once.
BLOCK_TOKENS = 4096
#: Leading bits of a word's hash by which it is looked up.
LOOKUP_BITS = 18
#: Turns in which all training text is read, and the learning rate of the first; it falls evenly.
TURNS, TURN_RATE = 4, 0.004
#: Parts in which the weights of all tasks are averaged, and tasks whose weights are added up first.
WEIGHT_PARTS, SUMMED_TASKS = 64, 64
END = np.uint64(1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and kinds of all texts, each text followed by an end token, and their number per text."""
    data, starts = utf8(texts)
    words, counts = word_spans(data, starts)
    at = np.cumsum(counts)
    kinds = first_letters(data, starts, words) % KINDS
    return np.insert(word_hashes(data, words), at, END), np.insert(kinds, at, 0), counts + 1


def count_words(documents: DataFrame) -> DataFrame:
    """How often each word, and the end, occurs in all texts: word (a hash), kind and n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(part["text"])[:2] for part in slices(batch, limit=SMALL_SLICE_BYTES)]
            if found:
                words, kinds = (np.concatenate(x) for x in zip(*found, strict=True))
                words, first, n = np.unique(words, return_index=True, return_counts=True)
                yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(kinds[first].astype(np.int32)), pa.array(n)],
                                      ["word", "kind", "n"])

    parts = documents.select("text").mapInArrow(run, "word long, kind int, n long")
    return parts.groupBy("word").agg(F.first("kind").alias("kind"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Counts of the most frequent words, by ascending hash, and totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # below FREQUENT for words that the network knows, else FREQUENT + kind
    total: int
    distinct: int
    log_kind_totals: np.ndarray  # of what divides a rare word's count, by kind
    symbol_counts: np.ndarray  # in all text, by symbol

    @cached_property
    def first(self) -> np.ndarray:
        """Where in words those start whose hashes begin with each LOOKUP_BITS bits."""
        return np.searchsorted(self.words, np.arange(1 << LOOKUP_BITS, dtype=np.uint64) << np.uint64(64 - LOOKUP_BITS))

    def look_up(self, words: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of words, and their counts, or -1 where the count isn't shared."""
        last = len(self.words) - 1
        at = np.minimum(self.first[words >> np.uint64(64 - LOOKUP_BITS)], last)
        behind = np.flatnonzero((self.words[at] < words) & (at < last))
        while len(behind):
            at[behind] += 1
            behind = behind[(self.words[at[behind]] < words[behind]) & (at[behind] < last)]
        known = self.words[at] == words
        return np.where(known, self.symbols[at], FREQUENT + kinds), np.where(known, self.counts[at], -1)


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    """Collect the shared part of the counts: at most SHARED_WORDS words and one row per kind and per small count.

    If more words than that are in the topmost group of counts, the most frequent of them are shared.
    """
    by_count = sorted(((r["n"], r["count"]) for r in counts.groupBy(F.least("n", F.lit(100_000)).alias("n")).count().collect()), reverse=True)
    least, taken = by_count[0][0] if by_count else 0, 0
    for n, words in by_count:
        if taken + words > SHARED_WORDS:
            break
        least, taken = n, taken + words
    shared = counts.filter(F.col("n") >= least)
    if not taken:
        shared = shared.orderBy(F.desc("n"), "word").limit(SHARED_WORDS)
    shared = shared.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    words, n = shared["word"].to_numpy().view(np.uint64), shared["n"].to_numpy()
    symbols = np.where(np.arange(len(words)) < FREQUENT, np.arange(len(words)), FREQUENT + shared["kind"].to_numpy())
    totals = np.zeros((KINDS, 2))
    for r in counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[r["kind"]] = r["n"], r["words"]
    all_words, distinct = (int(x) for x in totals.sum(axis=0))
    np.subtract.at(totals, shared["kind"].to_numpy()[:FREQUENT], np.c_[n, np.ones(len(n))][:FREQUENT])
    order = np.argsort(words)
    by_symbol = np.r_[n[:FREQUENT], np.zeros(max(0, FREQUENT - len(n))), totals[:, 0]]
    return Vocabulary(words[order], n[order], symbols[order], all_words, distinct, np.log(totals[:, 0] + 0.5 * (totals[:, 1] + 1)), by_symbol)


@dataclass
class Network:
    """A gated recurrent layer over symbols, and the softmaxes over classes and over the words of each class."""

    inputs: np.ndarray
    update: np.ndarray
    candidate: np.ndarray
    by_class: np.ndarray  # units + 1 (bias), classes
    by_word: np.ndarray  # class, units + 1, words of the class

    def parts(self) -> list[np.ndarray]:
        return [self.inputs, self.update, self.candidate, self.by_class, self.by_word]


def new_network(units: int, rng: np.random.Generator) -> Network:
    def draw(*shape: int, scale: float) -> np.ndarray:
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    return Network(draw(FREQUENT + KINDS, 3 * units, scale=0.2), draw(units, 2 * units, scale=units ** -0.5),
                   draw(units, units, scale=units ** -0.5), draw(units + 1, CLASSES + KINDS, scale=0.02),
                   draw(CLASSES, units + 1, CLASS_WORDS, scale=0.02))


def _softmax(states: np.ndarray, weights: np.ndarray, wanted: np.ndarray, grad: np.ndarray | None, share: float) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each wanted column.

    With grad, also adds the gradients of the loss there, each row counting by share, and returns that by state.
    """
    scores = states @ weights[:-1]
    scores += weights[-1]
    rows = np.arange(len(wanted))
    np.clip(scores, -60, 60, out=scores)
    chosen = scores[rows, wanted]
    np.exp(scores, out=scores)
    totals = scores @ np.ones(scores.shape[1], np.float32)
    slopes = None
    if grad is not None:
        scores *= (share / totals)[:, None]
        scores[rows, wanted] -= share
        grad[:-1] += states.T @ scores
        grad[-1] += scores.sum(axis=0)
        slopes = scores @ weights[:-1].T
    return chosen - np.log(totals), slopes


def log_probabilities(net: Network, states: np.ndarray, symbols: np.ndarray, grads: list | None = None,
                      share: float = 0.0) -> tuple[np.ndarray, np.ndarray | None]:
    """Of each symbol given its state: a frequent word's probability, or that of a rare word's class.

    With grads, also adds the gradients of the loss, each row counting by share, and returns that by state.
    """
    classes = np.where(symbols < FREQUENT, symbols // CLASS_WORDS, symbols - FREQUENT + CLASSES).astype(np.uint8)
    order = np.argsort(classes, kind="stable")
    states, classes, words = states[order], classes[order], symbols[order] % CLASS_WORDS
    found, by_state = np.empty(len(symbols), np.float32), None if grads is None else np.empty_like(states)
    for k in range(0, len(symbols), BLOCK_TOKENS):
        rows = slice(k, k + BLOCK_TOKENS)
        found[rows], slopes = _softmax(states[rows], net.by_class, classes[rows], grads and grads[3], share)
        if by_state is not None:
            by_state[rows] = slopes
    ends = np.searchsorted(classes, np.arange(CLASSES + 1))
    for k in np.flatnonzero(np.diff(ends)):
        rows = slice(ends[k], ends[k + 1])
        more, slopes = _softmax(states[rows], net.by_word[k], words[rows], grads and grads[4][k], share)
        found[rows] += more
        if by_state is not None:
            by_state[rows] += slopes
    result = np.empty_like(found)
    result[order] = found
    if by_state is None:
        return result, None
    slopes = np.empty_like(by_state)
    slopes[order] = by_state
    return result, slopes


def _update(net: Network, optimiser: Adam, steps: np.ndarray, wanted: np.ndarray, state: np.ndarray | None) -> np.ndarray:
    """Learn to tell the wanted symbols after the steps; returns the states after the last one."""
    kept: list = []
    states = read(net.inputs, net.update, net.candidate, steps, state, kept)
    grads = [np.zeros_like(p) for p in net.parts()]
    _, slopes = log_probabilities(net, states.reshape(-1, states.shape[2]), wanted.ravel(), grads, 1 / wanted.size)
    learn(net.update, net.candidate, steps, kept, slopes.reshape(states.shape), tuple(grads[:3]))
    optimiser.step(grads)
    return states[-1].copy()


def _side_by_side(symbols: np.ndarray, end: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """A run of symbols cut into rows, which become columns, and the symbol before each.

    The last row is filled up from the start of the run, so that no symbol is left out.
    """
    ahead = np.resize(symbols, (rows, -(-len(symbols) // rows))).T
    return np.concatenate([np.full((1, rows), end), ahead[:-1]]), ahead


def fit(symbols: np.ndarray, end: int, symbol_counts: np.ndarray, units: int = 16, rows: int = 64, length: int = 24, updates: int = 500,
        rate: float = 0.01, seed: int = 6) -> Network:
    """A network whose classes and words start with the shares that symbol_counts gives them, trained on one run of symbols.

    Gradients reach back length steps; the states themselves are carried on from window to window.
    """
    net = new_network(units, np.random.default_rng(seed))
    shares = symbol_counts + 0.5
    by_class = np.r_[shares[:FREQUENT].reshape(CLASSES, -1).sum(axis=1), shares[FREQUENT:]]
    net.by_class[-1] = np.log(by_class / by_class.sum())
    net.by_word[:, -1] = np.log(shares[:FREQUENT].reshape(CLASSES, -1) / by_class[:CLASSES, None])
    if len(symbols) < 2 * rows:
        return net
    behind, ahead = _side_by_side(symbols, end, rows)
    optimiser = Adam(net.parts(), rate, updates)
    at, state = 0, None
    for _ in range(updates):
        if at >= len(ahead):
            at, state = 0, None
        state = _update(net, optimiser, behind[at:at + length], ahead[at:at + length], state)
        at += length
    return net


def read_symbols(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The symbols of all texts, each text in one of the turns: turn and symbols (16-bit numbers)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, kinds, sizes = tokens(part["text"])
                symbols = vocabulary.look_up(words, kinds)[0].astype(np.int16)
                turn = np.repeat(np.arange(len(sizes)) % TURNS, sizes)
                runs = [symbols[turn == k].tobytes() for k in range(min(TURNS, len(sizes)))]
                yield pa.record_batch([pa.array(np.arange(len(runs), dtype=np.int32)), pa.array(runs, pa.binary())], ["turn", "symbols"])

    return documents.select("text").mapInArrow(run, "turn int, symbols binary")


def learn_turn(net: Network, symbols: DataFrame, end: int, rate: float, rows: int = 256, length: int = 24) -> Network:
    """The network after each task has trained it on all of its symbols, and the tasks' weights were averaged.

    A task counts by how often it met what a weight is for, so that words and classes found in few tasks are
    learnt as well as others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*(p.copy() for p in net.parts()))
        optimiser = Adam(own.parts(), rate, 1 << 60)
        met = np.zeros(FREQUENT + KINDS)
        for batch in batches:
            for found in batch["symbols"]:
                found = np.frombuffer(found.as_buffer(), np.int16).astype(np.int64)
                met += np.bincount(found, minlength=len(met))
                behind, ahead = _side_by_side(found, end, rows)
                state = None
                for at in range(0, len(ahead), length):
                    state = _update(own, optimiser, behind[at:at + length], ahead[at:at + length], state)
        if met.any():
            by_class = met[:FREQUENT].reshape(CLASSES, -1).sum(axis=1)
            times = [met[:, None], met.sum(), met.sum(), met.sum(), by_class[:, None, None]]
            counts = np.concatenate([np.broadcast_to(n, p.shape).ravel() for n, p in zip(times, own.parts(), strict=True)])
            weights = counts * np.concatenate([p.ravel() for p in own.parts()])
            group = np.full(WEIGHT_PARTS, TaskContext.get().partitionId() // SUMMED_TASKS, np.int32)
            yield pa.record_batch([pa.array(group), pa.array(np.arange(WEIGHT_PARTS, dtype=np.int32))] + [
                pa.array([x.tobytes() for x in np.array_split(values, WEIGHT_PARTS)], pa.binary()) for values in (counts, weights)],
                ["tasks", "part", "counts", "weights"])

    def add(group: pa.Table) -> pa.Table:
        sums = [sum(np.frombuffer(x.as_buffer()) for x in group[name]).tobytes() for name in ("counts", "weights")]
        return pa.table({"tasks": group["tasks"][:1], "part": group["part"][:1], "counts": pa.array(sums[:1], pa.binary()), "weights": pa.array(sums[1:], pa.binary())})

    schema = "tasks int, part int, counts binary, weights binary"
    of_groups = symbols.select("symbols").mapInArrow(run, schema).groupBy("tasks", "part").applyInArrow(add, schema)
    learnt = sorted(of_groups.groupBy("part").applyInArrow(add, schema).collect(), key=lambda r: r.part)
    if not learnt:
        return net
    counts, weights = (np.frombuffer(b"".join(r[name] for r in learnt)) for name in ("counts", "weights"))
    before = np.concatenate([p.ravel() for p in net.parts()])
    after = np.where(counts > 0, weights / np.maximum(counts, 1), before).astype(np.float32)
    edges = np.cumsum([p.size for p in net.parts()])[:-1]
    return Network(*(x.reshape(p.shape) for x, p in zip(np.split(after, edges), net.parts(), strict=True)))


def score_symbols(net: Network, symbols: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """Log-probability of each text's symbols, read from first to last; counts is their number per text.

    Texts are read side by side, the longest first, in windows; each text's state goes on from one to the next.
    """
    before = np.r_[end, symbols[:-1]]
    starts = np.cumsum(counts) - counts
    before[starts[counts > 0]] = end
    order = np.argsort(-counts, kind="stable")
    sums, at, state = np.zeros(len(counts)), 0, None
    falling = -counts[order]
    while active := int(np.searchsorted(falling, -at, "left")):
        own = order[:active]
        steps = at + np.arange(max(1, min(64, WINDOW_TOKENS // active)))[:, None]
        inside = steps < counts[own]
        where = np.minimum(starts[own] + steps, len(symbols) - 1)
        states = read(net.inputs, net.update, net.candidate, before[where], None if state is None else state[:active])
        flat = inside.ravel()
        found = np.zeros(flat.shape)
        found[flat] = log_probabilities(net, states.reshape(len(flat), -1)[flat], symbols[where].ravel()[flat])[0]
        sums[own] += found.reshape(inside.shape).sum(axis=0)
        at, state = at + len(steps), states[-1]
    return sums


def score_documents(spark: SparkSession, documents: DataFrame, learn_from: Column, sample: int = 1500) -> DataFrame:
    """Log10-probability of every whole text under the model (score) and under word counts alone (base_score).

    Word counts are taken over all documents for which learn_from, a condition on doc_id, holds, and the network
    is trained on all of them, after a start on about sample of them. A text's tokens are its words, with A-Z lower-cased, and one end.
    base_score adds log10((c + 0.5) / (N + 0.5 (V + 1))) per token, for c occurrences of it among the N tokens,
    V of them distinct, learnt from. Also returns n_tokens, n_known (tokens with c > 0) and train_tokens (N).

    A null or empty text is its end alone. Repeated rows are scored each. If nothing is learnt from, all
    words are unknown. Columns other than doc_id and text are ignored.
    """
    counts = stored(spark, count_words(documents.filter(learn_from)), "word-counts")
    vocabulary = read_vocabulary(counts)
    texts, _ = labelled_sample(documents, documents.filter(learn_from).select("doc_id", F.lit(1).alias("label")), sample)
    if not len(vocabulary.words):
        vocabulary = Vocabulary(np.array([END]), np.zeros(1, np.int64), np.zeros(1, np.int64), 0, 0,
                                vocabulary.log_kind_totals, vocabulary.symbol_counts)
    end = int(vocabulary.look_up(np.array([END]), np.zeros(1, np.int64))[0][0])
    found = [vocabulary.look_up(*tokens(part["text"])[:2])[0] for b in texts.to_batches() for part in slices(b)]
    net = fit(np.concatenate([*found, np.zeros(0, np.int64)]).astype(np.int64), end, vocabulary.symbol_counts)
    symbols = stored(spark, read_symbols(documents.filter(learn_from), vocabulary), "symbols")
    for turn in range(TURNS):
        net = learn_turn(net, symbols.filter(F.col("turn") == turn), end, TURN_RATE * (1 - turn / TURNS))
    log_total = np.log(vocabulary.total + 0.5 * (vocabulary.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            parts = []
            for part in slices(batch, limit=SMALL_SLICE_BYTES):
                words, kinds, sizes = tokens(part["text"])
                symbols, n = vocabulary.look_up(words, kinds)
                shared, rare = n >= 0, symbols >= FREQUENT
                logs = np.where(shared, np.log(np.maximum(n, 0) + 0.5), 0)
                at = np.cumsum(sizes) - sizes
                parts.append((symbols.astype(np.int32), sizes, np.add.reduceat(n > 0, at, dtype=np.int64), np.add.reduceat(logs, at),
                              np.add.reduceat(np.where(rare, logs - vocabulary.log_kind_totals[kinds], 0), at),
                              words[~shared], np.add.reduceat(~shared, at, dtype=np.int64)))
            if parts:
                symbols, sizes, known, base, within, others, n_others = (np.concatenate(x) for x in zip(*parts, strict=True))
                score = within + score_symbols(net, symbols, sizes, end)
                ends = np.r_[0, np.cumsum(n_others)].astype(np.int32)
                yield pa.record_batch(
                    [pa.array(row + np.arange(len(sizes))), batch["doc_id"], pa.array(sizes), pa.array(known),
                     pa.array(base - sizes * log_total), pa.array(score), pa.ListArray.from_arrays(ends, others.view(np.int64))],
                    ["row", "doc_id", "n_tokens", "known", "base", "score", "others"])
                row += len(sizes)

    scored = stored(spark, documents.select("doc_id", "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, known long, base double, score double, others array<long>"), "scores")
    others = (scored.select("row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word", "left")
              .groupBy("row").agg(F.sum(F.log(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.count("n").alias("more_known")))
    log10 = float(np.log(10))
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"), ((F.col("base") + more) / log10).alias("base_score"),
        ((F.col("score") + more) / log10).alias("score"))
