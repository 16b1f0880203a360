"""Pack token sequences for training under several limits at once."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tokens import chunk_tokens, read_tokenizer
from stratus.llm.words import slices


@dataclass(frozen=True)
class Limits:
    """What one packed sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


class _Pool:
    """Examples waiting for a place. Slots are reused, so memory is bounded by the number of slots."""

    def __init__(self, examples: Iterator[tuple[int, np.ndarray, int]], slots: int):
        self.examples = examples
        self.items: list = [None] * slots
        self.free = list(range(slots))
        self.needs = np.zeros((slots, 3))  # tokens, segments, loss-bearing tokens still to place
        self.fill()

    def fill(self) -> None:
        while self.free and (new := next(self.examples, None)) is not None:
            key, ids, prompt = new
            self.put(self.free.pop(), key, ids, prompt, 0)

    def put(self, slot: int, key: int, ids: np.ndarray, prompt: int, start: int) -> None:
        self.items[slot] = (key, ids, prompt, start)
        self.needs[slot] = len(ids) - start, 1, len(ids) - max(start, prompt)

    def take(self, slot: int, tokens: int) -> tuple[int, np.ndarray, int, int]:
        """Remove the next tokens of an example; what remains of it keeps the slot."""
        key, ids, prompt, start = self.items[slot]
        if start + tokens < len(ids):
            self.put(slot, key, ids, prompt, start + tokens)
        else:
            self.items[slot], self.needs[slot] = None, 0
            self.free.append(slot)
        return key, ids, start, tokens


def pack(examples: Iterator[tuple[int, np.ndarray, int]], limits: Limits, cut: bool,
         slots: int = 1024) -> Iterator[list[tuple[int, np.ndarray, int, int]]]:
    """Sequences of pieces (key, ids, start, length) from examples (key, ids, prompt length).

    Each sequence takes, again and again, the waiting example that fits and whose needs have the
    largest dot product with the room left, all measured as shares of the limits. If none fits,
    cut lets the largest one fill the rest. An example over a limit by itself is always cut.
    """
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    if most.min() < 1:
        raise ValueError("each limit must be at least 1")
    pool = _Pool(examples, slots)
    while len(pool.free) < slots:
        room, sequence = most.copy(), []
        while room[0] > 0 and room[1] > 0:
            waiting = pool.needs[:, 1] > 0
            fits = waiting & (pool.needs <= room).all(axis=1)
            if fits.any():
                slot = int(np.argmax(np.where(fits, pool.needs @ (room / most ** 2), -1)))
                length = int(pool.needs[slot, 0])
            elif waiting.any() and (cut or not sequence):
                slot = int(np.argmax(pool.needs[:, 0]))
                _, ids, prompt, start = pool.items[slot]
                length = int(min(room[0], max(prompt - start, 0) + room[2], len(ids) - start))
                if not length:
                    break
            else:
                break
            _, _, prompt, start = pool.items[slot]
            room -= length, 1, max(start + length - max(start, prompt), 0)
            sequence.append(pool.take(slot, length))
        yield sequence
        pool.fill()


def pack_documents(documents: DataFrame, tokenizer_path: str, end_id: int, limits: Limits = Limits(),
                   cut: bool = True, prompt: str | None = None, with_ids: bool = False) -> DataFrame:
    """Place every token of every document in exactly one packed sequence.

    A document is its token ids and end_id. With prompt, the name of a text column, the prompt's
    ids come first and bear no loss; all other ids do. Per piece: doc_id, start (ids of its document
    before it), length, ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (its place in the sequence); with_ids adds the ids themselves.

    Each task packs the documents it reads, holding at most 1,024 at a time, so nothing is shuffled
    and only a task's last sequences can be part empty. Rerunning a task gives the same pieces.
    Input columns doc_id, text and prompt; others are ignored. A null or empty text is just end_id.
    Repeated rows are packed each.
    """
    tokenizer = read_tokenizer(tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = chunk_tokens(tokenizer, keep_ids=True)
        end = np.array([end_id], np.uint32)

        def examples() -> Iterator[tuple[int, np.ndarray, int]]:
            for batch in batches:
                for part in slices(batch, limit=4 << 20):
                    texts = tokens.encode(part["text"])
                    first = tokens.encode(part["prompt"]) if prompt else [end[:0]] * len(texts)
                    for key, a, b in zip(part["doc_id"].to_pylist(), first, texts, strict=True):
                        yield key, np.concatenate([a, b, end]), len(a)
                    # Else the worker keeps what looking up chunks took, also while later stages run.
                    pa.default_memory_pool().release_unused()

        base = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        for number, sequence in enumerate(pack(examples(), limits, cut)):
            offset = 0
            for key, ids, start, length in sequence:
                piece = ids[start:start + length]
                rows.append((key, start, length, zlib.crc32(piece.astype("<u4").tobytes()), len(ids),
                             base + number, offset, *([piece.astype(np.int32)] if with_ids else [])))
                offset += length
            if len(rows) >= 4096:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)
                rows = []
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types, strict=True)], names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    types = [pa.int64()] * 7 + [pa.list_(pa.int32())] * with_ids
    schema = ", ".join(f"{n} {'array<int>' if n == 'ids' else 'long'}" for n in names)
    columns = ["doc_id", "text"] + ([F.col(prompt).alias("prompt")] if prompt else [])
    return documents.select(*columns).mapInArrow(run, schema)
