"""Encode text as the pieces of a SentencePiece vocabulary with a relational lattice, and decode it.

For all new words of a batch at once: explode their substrings up to the longest piece, join those to the
piece table, and group the matches (edges of a lattice) by word. A vocabulary with probabilities is then
folded over each word's characters to the path with the best sum. One trained by merging instead joins
neighbours in the order of the pieces they make, which is what its library does. The tables are numpy
columns inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tokens import ChunkTokens
from stratus.llm.words import blank_led_chunks, slices, substring_hashes, utf8

#: What a byte of a character without a piece costs more than any piece.
BYTE_SCORE = -100.0
#: Characters of a word beyond which merging one pair at a time is left to the library.
LONG_WORD = 256


def _best_path(scores: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last characters of the pieces on each word's path with the best sum; longer last pieces win ties.

    scores has, by length less one and last character, the score of the piece there. The fold goes over the
    k-th characters of all words at a time.
    """
    longest, size = scores.shape
    best, taken = np.zeros(size), np.zeros(size, np.int64)
    order = np.argsort(-counts, kind="stable")
    falling = -counts[order]
    for k in range(int(counts.max())):
        ends = first[order[:np.searchsorted(falling, -k, "left")]] + k
        lengths = np.arange(1, min(longest, k + 1) + 1)[:, None]
        before = np.where(lengths <= k, best[np.maximum(ends - lengths, 0)], 0)
        paths = before + scores[lengths - 1, ends]
        taken[ends] = chosen = len(lengths) - 1 - np.argmax(paths[::-1], axis=0)
        best[ends] = paths[chosen, np.arange(len(ends))]
    used = np.zeros(size, bool)
    full = counts > 0
    ends, start = (first + counts - 1)[full], first[full]
    while len(ends):
        used[ends] = True
        ends = ends - taken[ends] - 1
        ends, start = ends[ends >= start], start[ends >= start]
    ends = np.flatnonzero(used)
    return ends - taken[ends], ends


def _merge(scores: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last characters of the pieces left when, in each word, the best neighbours are joined again and again.

    Of equally good neighbours the leftmost are joined. Each turn joins one pair per word, and words
    without a pair to join leave.
    """
    longest, size = scores.shape
    starts = np.arange(size)
    ends, word = starts.copy(), np.repeat(np.arange(len(counts)), counts)
    done = []
    while len(starts):
        lengths = ends[1:] - starts[:-1]
        joined = np.where((word[1:] == word[:-1]) & (lengths < longest), scores[np.minimum(lengths, longest - 1), ends[1:]], -np.inf)
        joined = np.r_[joined, -np.inf]
        heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[heads, len(word)])
        best = np.repeat(np.maximum.reduceat(joined, heads), sizes)
        rest = np.isinf(best)
        done.append((starts[rest], ends[rest]))
        at = np.flatnonzero((joined == best) & ~rest)
        at = at[np.r_[True, word[at[1:]] != word[at[:-1]]]] if len(at) else at
        ends[at] = ends[at + 1]
        rest[at + 1] = True
        starts, ends, word = starts[~rest], ends[~rest], word[~rest]
    starts, ends = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(starts)
    return starts[order], ends[order]


class PieceTable:
    """The pieces of a SentencePiece model file: hashes of their text, ids, scores and bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        found = SentencePieceProcessor(model_proto=model)
        ids = np.arange(found.get_piece_size())
        special = np.array([found.is_control(i) or found.is_unknown(i) or found.is_byte(i) or found.is_unused(i) for i in ids.tolist()])
        texts = [found.id_to_piece(i).replace("▁", " ") for i in ids.tolist()]
        scores = np.array([found.get_score(i) for i in ids.tolist()])
        self.library, self.merges = found, False
        self.bytes = np.full(256, found.unk_id())
        spelt = [t.encode() for t in texts]
        for i in np.flatnonzero(special).tolist():
            spelt[i] = b""
            if found.is_byte(i):
                value = int(texts[i][3:5], 16)
                self.bytes[value], spelt[i] = i, bytes([value])
        self.spelt = pa.array(spelt, pa.large_binary())
        usable = ids[~special]
        if (scores[usable] == np.round(scores[usable])).all():
            self.merges = True  # such vocabularies number their pieces in the order of merging
        data, starts = utf8(pa.array([texts[i] for i in usable.tolist()], pa.large_string()))
        hashes = substring_hashes(data)(starts[:-1], starts[1:])
        order = np.argsort(hashes)
        self.hashes, self.ids, self.scores = hashes[order], usable[order], scores[usable][order]
        self.longest = max(len(texts[i]) for i in usable.tolist())

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of pieces of each word, and the ids of all; no word may be empty or null."""
        if self.merges and len(long := np.flatnonzero(pc.utf8_length(words).to_numpy() > LONG_WORD)):
            apart = self.library.encode([w[1:] for w in words.take(pa.array(long)).to_pylist()], num_threads=1)
            sizes, ids = self.encode(pc.replace_with_mask(words, pa.array(np.isin(np.arange(len(words)), long)), pa.scalar("", words.type)))
            at = np.repeat(np.cumsum(sizes)[long], [len(a) for a in apart])
            sizes[long] = [len(a) for a in apart]
            return sizes, np.insert(ids, at, np.concatenate(apart).astype(np.uint32))
        data, texts = utf8(words)
        if not len(data):
            return np.zeros(len(words), np.int64), np.zeros(0, np.uint32)
        at = np.r_[np.flatnonzero((data & 0xC0) != 0x80), len(data)]
        first = np.searchsorted(at, texts)
        counts = np.diff(first)
        first = first[:-1]
        place = np.arange(len(at) - 1) - np.repeat(first, counts)
        hashed = substring_hashes(data)
        scores = np.full((self.longest, len(place)), -np.inf, np.float32)
        ids = np.full((self.longest, len(place)), -1, np.int32)
        scores[0] = BYTE_SCORE * np.diff(at)
        for length in range(1, self.longest + 1):
            ends = np.flatnonzero(place >= length - 1)
            found = hashed(at[ends - length + 1], at[ends + 1])
            row = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            match = self.hashes[row] == found
            scores[length - 1, ends[match]], ids[length - 1, ends[match]] = self.scores[row[match]], self.ids[row[match]]
        starts, ends = (_merge if self.merges else _best_path)(scores, first, counts)
        chosen = ids[ends - starts, ends]
        sizes = np.where(chosen >= 0, 1, at[ends + 1] - at[starts])
        result = np.repeat(chosen, sizes)
        missing = result < 0
        spelt = np.repeat(at[starts], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        result[missing] = self.bytes[data[spelt[missing]]]
        word = np.repeat(np.arange(len(counts)), counts)[ends]
        return np.bincount(word, sizes, len(counts)).astype(np.int64), result.astype(np.uint32)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the blank that encoding puts first."""
        spelt = self.spelt.take(ids.flatten())
        sizes = pc.binary_length(spelt).to_numpy()
        ends = np.r_[0, np.cumsum(sizes)]
        edges = ends[np.r_[0, np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy())]]
        joined = (spelt.buffers()[2] if len(spelt) else None) or pa.py_buffer(b"")
        texts = pa.LargeStringArray.from_buffers(len(ids), pa.py_buffer(edges.astype(np.int64)), joined)
        return pc.utf8_slice_codeunits(texts, 1)


@lru_cache(maxsize=1)
def _kept(model: bytes) -> tuple[PieceTable, ChunkTokens]:
    table = PieceTable(model)
    return table, ChunkTokens(table.encode, blank_led_chunks)


def read_model(path: str) -> bytes:
    """The bytes of a SentencePiece model file, to be sent to tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document, its piece ids, their number, and whether they decode to its text: doc_id, ids, n_ids, restored.

    A text gets a blank in front, and pieces never reach over the start of a run of blanks. Characters
    without a piece are spelt in bytes. A null or empty text has no ids. Repeated rows are encoded each;
    columns other than doc_id and text are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, tokens = _kept(model)
        for batch in batches:
            for part in slices(batch, limit=4 << 20):
                texts = pc.fill_null(part["text"], "")
                found = tokens.encode(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
                sizes = np.array([len(x) for x in found], np.int64)
                ids = np.concatenate(found).astype(np.int32)
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), ids)
                restored = pc.equal(table.decode(lists), texts.cast(pa.large_string()))
                yield pa.record_batch([part["doc_id"], lists, pa.array(sizes), restored], ["doc_id", "ids", "n_ids", "restored"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, n_ids long, restored boolean")


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """The encoded documents with column text: exactly the text their ids were made from."""
    kept = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _kept(model)[0]
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                yield part.append_column("text", table.decode(part["ids"]).cast(pa.string()))

    return kept.mapInArrow(run, kept.withColumn("text", F.lit("")).schema)
