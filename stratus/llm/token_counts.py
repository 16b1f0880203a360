"""Count the tokens of documents without making their ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.components import stored
from stratus.llm.tokens import chunk_tokens, read_tokenizer
from stratus.llm.words import slices, space_led_chunks, substring_hashes, utf8

#: Distinct pre-tokens whose token counts are sent to every task (6 MB), the most frequent ones.
COMMON = 1 << 19


def _keys(chunks: pa.Array) -> np.ndarray:
    """A 64-bit hash of each pre-token."""
    data, offsets = utf8(chunks)
    return substring_hashes(data)(offsets[:-1], offsets[1:]).view(np.int64)


def _pre_token_counts(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Every distinct pre-token of the corpus as key, with its occurrences (n) and its number of tokens."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=4 << 20):
                found = space_led_chunks(*utf8(part["text"]))[0].value_counts()
                yield pa.record_batch([found.field("values").cast(pa.string()), found.field("counts")], ["chunk", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = chunk_tokens(tokenizer).encode_chunks
        for batch in batches:
            for part in slices(batch, "chunk"):
                yield pa.record_batch([_keys(part["chunk"]), part["n"], encode(part["chunk"])[0]], ["key", "n", "tokens"])

    distinct = documents.select("text").mapInArrow(split, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(count, "key long, n long, tokens long")


def _most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys (ascending) and token numbers of the most frequent pre-tokens, at most so many."""
    level = F.floor(8 * F.log2("n"))
    levels = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    fit = [r.level for r, total in zip(levels, np.cumsum([r["count"] for r in levels]), strict=True) if total <= most]
    rows = counts.filter(level >= fit[-1] if fit else F.lit(False)).select("key", "tokens").toArrow()
    keys = rows["key"].to_numpy()
    order = np.argsort(keys)
    return keys[order], rows["tokens"].to_numpy()[order]


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Per document: its UTF-8 bytes, its tokens as the tokenizer file gives them, and whether they exceed limit.

    Texts are split into pre-tokens (with their leading white space), and the tokens of each distinct one in
    the corpus are counted once. These counts are joined to the pre-tokens of every document and summed: those of
    the most frequent inside the tasks that read the texts, all others by a join on each document's rarer
    pre-tokens and their frequencies.

    Input columns doc_id and text; others are ignored. A null or empty text has 0 bytes and
    0 tokens. Repeated rows are counted each. Special strings in a text count as the tokenizer
    has them by default; none are added.
    """
    spark = documents.sparkSession
    counts = stored(spark, _pre_token_counts(documents, read_tokenizer(tokenizer_path)), "pre-tokens")
    common, tokens = _most_frequent(counts, COMMON)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document with what its common pre-tokens add up to, and one per rarer pre-token in it."""
        for batch in batches:
            for part in slices(batch, limit=4 << 20):
                data, starts = utf8(part["text"])
                chunks, per_text = space_led_chunks(data, starts)
                keys = _keys(chunks)
                at = np.searchsorted(common, keys)
                at[at == len(common)] = 0
                known = common[at] == keys if len(common) else np.zeros(len(keys), bool)
                sums = np.r_[0, np.cumsum(np.where(known, tokens[at], 0) if len(common) else np.zeros(len(keys), np.int64))]
                owner, rare = np.repeat(np.arange(len(per_text)), per_text)[~known], keys[~known]
                order = np.lexsort((rare, owner))
                owner, rare = owner[order], rare[order]
                first = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (rare[1:] != rare[:-1])][:len(rare)])
                none = pa.nulls(len(per_text), pa.int64())
                row = part["row"].to_numpy()
                yield pa.record_batch([part["row"], part["doc_id"], np.diff(starts), np.diff(sums[np.r_[0, np.cumsum(per_text)]]), none],
                                      ["row", "doc_id", "n_bytes", "n", "key"])
                none = pa.nulls(len(first), pa.int64())
                yield pa.record_batch([row[owner[first]], none, none, np.diff(np.r_[first, len(rare)]), rare[first]],
                                      ["row", "doc_id", "n_bytes", "n", "key"])

    numbered = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    found = stored(spark, numbered.mapInArrow(look_up, "row long, doc_id long, n_bytes long, n long, key long"), "frequencies")
    rarer = (found.filter("key is not null").select("row", "key", F.col("n").alias("times")).join(counts.select("key", "tokens"), "key")
             .groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("more")))
    n_tokens = F.col("n") + F.coalesce("more", F.lit(0))
    return found.filter("key is null").join(rarer, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
