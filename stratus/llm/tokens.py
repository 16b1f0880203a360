"""Token ids of whole text columns, encoding each distinct chunk of text once."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stratus.llm.words import space_led_chunks, utf8

#: Distinct chunks whose tokens a worker keeps; beyond that it starts anew. About 60 MB.
KEPT_CHUNKS = 1_000_000
#: Chunks encoded at a time: what the encoder returns is many times larger than the ids.
ENCODED_CHUNKS = 16_384


def read_tokenizer(path: str) -> str:
    """The JSON text of a tokenizer file, to be sent to tasks, which then need no file of their own."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class ChunkTokens:
    """Tokens of chunks seen so far. Texts are cut where the encoder always cuts, so chunks can be encoded alone."""

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], cut: Callable = space_led_chunks,
                 most: int = KEPT_CHUNKS):
        self.encode_chunks, self.cut, self.most = encode, cut, most
        self._clear()

    def _clear(self) -> None:
        self.chunks = pa.array([], pa.large_string())
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _rows(self, chunks: pa.Array) -> np.ndarray:
        """For each chunk its row in the kept tables; new chunks are encoded and added."""
        coded = chunks.dictionary_encode()
        if len(self.chunks) > self.most:
            self._clear()
        known = pc.index_in(coded.dictionary, value_set=self.chunks)
        new = coded.dictionary.filter(pc.is_null(known))
        rows = pc.fill_null(known, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        rows[rows < 0] = len(self.chunks) + np.arange(len(new))
        lengths, ids = self.encode_chunks(new)
        self.starts = np.r_[self.starts, len(self.ids) + np.cumsum(lengths) - lengths]
        self.ids = np.r_[self.ids, ids]
        self.lengths = np.r_[self.lengths, lengths]
        self.chunks = pa.concat_arrays([self.chunks, new])
        return rows[coded.indices.to_numpy()]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text."""
        chunks, per_text = self.cut(*utf8(texts))
        rows = self._rows(chunks)
        sums = np.r_[0, np.cumsum(self.lengths[rows])]
        return np.diff(sums[np.r_[0, np.cumsum(per_text)]])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text."""
        chunks, per_text = self.cut(*utf8(texts))
        rows = self._rows(chunks)
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[rows] - ends + lengths, lengths)
        at += np.arange(len(at))
        return np.split(self.ids[at], np.r_[0, ends][np.cumsum(per_text)][:-1]) if len(texts) else []


@lru_cache(maxsize=2)
def chunk_tokens(tokenizer: str, keep_ids: bool = False) -> ChunkTokens:
    """One table of tokens per worker process, shared by the tasks it runs one after another."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(tokenizer)
    made.no_truncation()
    made.no_padding()

    def encode(chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.uint32)]
        for k in range(0, len(chunks), ENCODED_CHUNKS):
            encoded = made.encode_batch_fast(chunks.slice(k, ENCODED_CHUNKS).to_pylist(), add_special_tokens=False)
            lengths.append(np.fromiter(map(len, encoded), np.int64, len(encoded)))
            if keep_ids:
                ids.append(np.fromiter(chain.from_iterable(e.ids for e in encoded), np.uint32))
        return np.concatenate(lengths), np.concatenate(ids)

    return ChunkTokens(encode)
