"""Align the tokens of two tokenizers over a corpus, and weigh each link by how often it occurs.

Wherever a token of A and one of B end at the same byte, the two are linked, and the tokens since the last such
place form a group. Most groups are one token on each side with the same bytes. For these an array gives the B
id of each A id, and a vector as long as A's vocabulary counts them; only links of other groups are shuffled as
pairs. In a linked pair one token's bytes end the other's, so the vocabularies alone bound the number of
different pairs, at the sum of their tokens' lengths: some hundred thousand, whatever the corpus. Their counts
are therefore sent to all tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.components import stored
from stratus.llm.tokens import ChunkTokens
from stratus.llm.words import blank_led_chunks, slices


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself if visible, else one from U+0100 on."""
    visible = [b for b in range(256) if chr(b).isprintable() and b != 32]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


#: Distinct chunks whose tokens a worker keeps for each tokenizer, and bytes of text that it aligns at a time.
KEPT_CHUNKS, SLICE_BYTES = 200_000, 1 << 20


class Aligner:
    """Two tokenizers, their tokens' bytes, and the B id with the same bytes as each A id (-1 if there is none)."""

    def __init__(self, tokenizer: str, model: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        a, b = Tokenizer.from_str(tokenizer), SentencePieceProcessor(model_proto=model)
        a.no_truncation()
        a.no_padding()
        a.encode_special_tokens = True
        byte_of = _byte_characters()
        spelt_a = [bytes(byte_of[c] for c in a.id_to_token(i) or "") for i in range(a.get_vocab_size())]
        spelt_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]
        self.spelt = (pa.array(spelt_a, pa.large_binary()), pa.array(spelt_b, pa.large_binary()))
        self.sizes = tuple(pc.binary_length(s).to_numpy() for s in self.spelt)
        # Of several B ids with the same bytes, encoded text holds the piece, which comes after the byte.
        id_of = {s: i for i, s in enumerate(spelt_b)}
        self.same = np.array([id_of.get(s, -1) for s in spelt_a])
        # Every id in decimal, followed by each of the three separators.
        most = max(len(spelt_a), len(spelt_b))
        self.decimal, self.ids = pa.array([f"{i}{c}" for c in ",|;" for i in range(most)], pa.large_string()), most

        def flat(found: list) -> tuple[np.ndarray, np.ndarray]:
            lengths = np.fromiter(map(len, found), np.int64, len(found))
            return lengths, np.concatenate([np.asarray(x, np.uint32) for x in found] or [np.zeros(0, np.uint32)])

        def pieces(chunks: pa.Array) -> list:
            # The library puts a blank before each text, but not before an empty one.
            return [ids or [b.piece_to_id("▁")] for ids in b.encode([c[1:] for c in chunks.to_pylist()], num_threads=1)]

        self.encoders = (ChunkTokens(lambda chunks: flat([e.ids for e in a.encode_batch_fast(chunks.to_pylist(), add_special_tokens=False)]), most=KEPT_CHUNKS),
                         ChunkTokens(lambda chunks: flat(pieces(chunks)), blank_led_chunks, KEPT_CHUNKS))

    def encode(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For A and for B, the ids of all texts and their number per text; none where the bytes don't give the text back."""
        found = [encoder.encode(texts) for encoder in self.encoders]
        counts = [np.array([len(x) for x in ids], np.int64) for ids in found]
        ids = [np.concatenate([*x, np.zeros(0, np.uint32)]).astype(np.int64) for x in found]
        right = np.ones(len(texts), bool)
        want = texts.cast(pa.large_binary())
        for own, count, spelt, size in zip(ids, counts, self.spelt, self.sizes, strict=True):
            edges = np.r_[0, np.cumsum(size[own])][np.r_[0, np.cumsum(count)]]
            made = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [
                None, pa.py_buffer(edges.astype(np.int64)), spelt.take(pa.array(own)).buffers()[2] or pa.py_buffer(b"")])
            right &= pc.equal(made, want).to_numpy(zero_copy_only=False)
        ids = [own[np.repeat(right, count)] for own, count in zip(ids, counts, strict=True)]
        return ids, [count * right for count in counts]

    def align(self, texts: pa.Array) -> pa.RecordBatch:
        """Per text: n_a, n_b, n_groups, groups_sha256, the A ids of groups of equal tokens, and the other links as A id * B ids + B id."""
        (a, b), (n_a, n_b) = self.encode(texts)
        end_a, end_b = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        # Both sides of all texts add up to the same bytes, so offsets over all texts can be compared.
        cut_a, cut_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)
        text = np.repeat(np.arange(len(texts)), n_a)[last_a]
        n_groups = np.bincount(text, minlength=len(texts))
        alone = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1) & (self.same[a[last_a]] == b[last_b])
        links = a[last_a] * len(self.sizes[1]) + b[last_b]

        # The tokens in the order of their groups, A's before B's, each with what follows it.
        before_b = np.r_[0, last_b + 1][np.cumsum(cut_a) - cut_a]
        before_a = last_a[np.cumsum(cut_b) - cut_b] + 1
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b] = a + self.ids * cut_a
        order[np.arange(len(b)) + before_a] = b + 2 * self.ids * cut_b
        described = self.decimal.take(pa.array(order))
        edges = np.frombuffer(described.buffers()[1], np.int64)[np.r_[0, np.cumsum(n_a + n_b)]] if len(order) else np.zeros(len(texts) + 1, np.int64)
        letters = memoryview(described.buffers()[2] or b"")
        digests = [hashlib.sha256(letters[x:y - 1]).hexdigest() if y > x else "" for x, y in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]

        def lists(values: np.ndarray, chosen: np.ndarray) -> pa.ListArray:
            sizes = np.bincount(text[chosen], minlength=len(texts))
            return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values[chosen])

        return pa.record_batch([pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(digests, pa.string()),
                                lists(a[last_a].astype(np.int32), alone), lists(links, ~alone)],
                               ["n_a", "n_b", "n_groups", "groups_sha256", "equal", "links"])


@lru_cache(maxsize=1)
def _aligner(tokenizer: str, model: bytes) -> Aligner:
    return Aligner(tokenizer, model)


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All members of the lists, and where each list starts among them, with the end as last entry."""
    return lists.flatten().to_numpy(), np.r_[0, np.cumsum(lists.value_lengths().to_numpy())]


def count_links(aligned: DataFrame, same: np.ndarray, ids_b: int) -> DataFrame:
    """How often each pair of ids is linked in all documents: a, b and n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal = np.zeros(len(same), np.int64)
        for batch in batches:
            equal += np.bincount(_flat(batch["equal"])[0], minlength=len(same))
            pairs, n = np.unique(_flat(batch["links"])[0], return_counts=True)
            yield pa.record_batch([pairs // ids_b, pairs % ids_b, n], ["a", "b", "n"])
        a = np.flatnonzero(equal)
        yield pa.record_batch([a, same[a], equal[a]], ["a", "b", "n"])

    return aligned.select("equal", "links").mapInArrow(run, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def align_tokens(spark: SparkSession, documents: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Per document, how the tokens of tokenizer (A) and of model (B) line up, and how usual its links are.

    tokenizer is the JSON text of a byte-level tokenizer, which reads each text with a blank in front; model holds
    a SentencePiece model, which puts it there itself. Special strings in a text are plain text. Columns: doc_id,
    n_a and n_b (tokens), n_groups, n_links, n_best (links that are the most frequent of their B id in the corpus,
    ties included), count_sum (how often each of its links occurs in the corpus, added up), and groups_sha256, the
    hash of all groups written as ``a1,a2|b1;a3|b2,b3``.

    A text that is null or empty, or that either tokenizer does not give back byte for byte, has no tokens: zeros,
    and an empty groups_sha256. Repeated rows are aligned and counted each; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(tokenizer, model)
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                texts = pc.fill_null(part["text"], "")
                found = aligner.align(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, "")))
                yield pa.record_batch([part["doc_id"], *found.columns], ["doc_id", *found.schema.names])

    aligned = stored(spark, documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, equal array<int>, links array<long>"), "aligned")
    aligner = _aligner(tokenizer, model)
    same, ids_b = aligner.same, len(aligner.sizes[1])
    counts = stored(spark, count_links(aligned, same, ids_b), "links")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    table = counts.join(highest, "b").select((F.col("a") * ids_b + F.col("b")).alias("pair"), "n", (F.col("n") == F.col("highest")).alias("best")).toArrow()
    table = table.sort_by("pair")
    pairs, n, best = (table[c].to_numpy() for c in ("pair", "n", "best"))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_equal = np.searchsorted(pairs, np.arange(len(same)) * ids_b + same)
        for batch in batches:
            best_links, count_sum, n_links = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for column in ("equal", "links"):
                values, edges = _flat(batch[column])
                rows = of_equal[values] if column == "equal" else np.searchsorted(pairs, values)
                n_links += np.diff(edges)
                best_links += np.diff(np.r_[0, np.cumsum(best[rows])][edges])
                count_sum += np.diff(np.r_[0, np.cumsum(n[rows])][edges])
            kept = [batch[c] for c in ("doc_id", "n_a", "n_b", "n_groups")]
            yield pa.record_batch([*kept, n_links, best_links, count_sum, batch["groups_sha256"]],
                                  ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
