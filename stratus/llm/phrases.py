"""Mine collocations with stripes: every prefix keys a counter of the words that follow it.

Tasks count stripes side by side and Spark adds them up word by word. The stripe of the empty prefix counts
single words, those of one to three words the phrases of two to four. Everything else comes from the merged
stripes: how often a prefix occurs is its own entry in a shorter stripe, its extensions are its stripe, and the
most frequent extension on either side says whether a phrase is only a part of a longer one.

A stripe is held as rows (prefix, next, n), so that a frequent prefix fills no single row or task. Phrases are
told apart by 64-bit hashes until they are named. A phrase is only as frequent as its parts, so each length
counts just what begins and ends with frequent phrases one word shorter; a bitmap of fixed size tells tasks
which may be. It lets a few others through, whose counts are then known to be too low.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.llm.bitmaps import bitmap, held
from stratus.llm.components import stored
from stratus.llm.words import mix, slices, substring_hashes, utf8

#: Words of the longest phrases.
LONGEST = 4

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: 0 inside words, 1 between words, 2 between pieces that no phrase reaches over.
_BREAK = np.zeros(256, np.uint8)
_BREAK[[9, 32]] = 1
_BREAK[[ord(c) for c in ".,;:!?\n\v\f\r"]] = 2


def _extended(prefix: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of its prefix and its last word; _extended_column is the same for columns."""
    return (prefix << np.uint64(17) | prefix >> np.uint64(47)) ^ word


def _extended_column(prefix: Column, word: Column) -> Column:
    return F.shiftleft(prefix, 17).bitwiseOR(F.shiftrightunsigned(prefix, 47)).bitwiseXOR(word)


def split_words(texts: pa.Array, languages: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per word of all texts: its hash within its text's language, start, end and piece; and the bytes, A-Z lower-cased."""
    data, edges = utf8(texts)
    data = _LOWER[data]
    breaks = _BREAK[data]
    inside = np.r_[False, breaks == 0, False]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    # Texts follow one another without a break: a word ends where its text does.
    cut = edges[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    joined = cut[inside[cut] & inside[cut + 1]]
    first[joined], last[joined - 1] = True, True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    text = np.searchsorted(edges, starts, "right") - 1
    pieces = np.cumsum(breaks == 2)[starts] + text if len(starts) else starts
    hashes = mix(substring_hashes(data)(starts, ends) ^ languages[text]) if len(starts) else np.zeros(0, np.uint64)
    return hashes, starts, ends, pieces, data


def _word_counts(documents: DataFrame) -> DataFrame:
    """The stripe of the empty prefix for each language: lang, word, key (its hash) and n."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                languages = part["seed"].to_numpy().view(np.uint64)
                hashes, starts, ends, _, data = split_words(part["text"], languages)
                keys, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                text = np.searchsorted(utf8(part["text"])[1], starts[first], "right") - 1
                sizes = ends[first] - starts[first]
                at = np.repeat(starts[first] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                spelt = pa.StringArray.from_buffers(
                    len(keys), pa.py_buffer(np.r_[0, np.cumsum(sizes)].astype(np.int32)), pa.py_buffer(data[at]))
                yield pa.record_batch([part["lang"].take(pa.array(text)), spelt, pa.array(keys.view(np.int64)), pa.array(counts)],
                                      ["lang", "word", "key", "n"])

    found = documents.mapInArrow(run, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word").agg(F.first("key").alias("key"), F.sum("n").alias("n"))


def _stripes(documents: DataFrame, length: int, frequent: np.ndarray) -> DataFrame:
    """How often each word follows each prefix of length words, for phrases whose parts may be frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, _, _, pieces, _ = split_words(part["text"], part["seed"].to_numpy().view(np.uint64))
                if len(words) <= length:
                    continue
                prefixes = words
                for k in range(1, length):
                    prefixes = _extended(prefixes[:-1], words[k:])
                may = held(frequent, prefixes)
                at = np.flatnonzero(may[:-1] & may[1:] & (pieces[length:] == pieces[:-length]))
                _, first, counts = np.unique(_extended(prefixes[at], words[at + length]), return_index=True, return_counts=True)
                at = at[first]
                yield pa.record_batch([prefixes[at].view(np.int64), words[at + length].view(np.int64), counts], ["prefix", "next", "n"])

    return documents.select("text", "seed").mapInArrow(run, "prefix long, next long, n long").groupBy("prefix", "next").agg(
        F.sum("n").alias("n"))


def frequent_phrases(spark: SparkSession, documents: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to LONGEST words that occur at least so often, and the number of words per language.

    The first has lang, words (list of text), keys (their hashes), key (the phrase's) and n; the second lang and n.
    """
    lang = F.coalesce("lang", F.lit("und"))
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), lang.alias("lang"), F.xxhash64(lang).alias("seed"))
    counts = stored(spark, _word_counts(texts), "words")
    words = counts.filter(F.col("n") >= least)
    spelt = words.select(F.col("key").alias("next"), "word")
    found = words.select("lang", F.array("word").alias("words"), F.array("key").alias("keys"), "key", "n")
    every = found
    for length in range(1, LONGEST):
        merged = _stripes(texts, length, bitmap(found)).filter(F.col("n") >= least)
        prefixes = found.select("lang", "words", "keys", F.col("key").alias("prefix"))
        found = stored(spark, merged.join(prefixes, "prefix").join(spelt, "next").select(
            "lang", F.array_append("words", F.col("word")).alias("words"), F.array_append("keys", F.col("next")).alias("keys"),
            _extended_column(F.col("prefix"), F.col("next")).alias("key"), "n"), "phrases")
        every = every.unionByName(found)
    return every, counts.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(spark: SparkSession, documents: DataFrame, least: int = 30, share: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of two to four words of each language that most belong together.

    Columns: lang, rank (from 1), phrase, a (its occurrences), l and r (those of its two parts where it holds
    together least), n (words of the language) and score, which is 2,000,000 * a / (l + r) rounded down. Phrases
    that occur fewer than least times are left out, and so are those for which a longer phrase has at least
    share percent of their occurrences.

    A-Z are lower-cased; words are separated by blanks and tabs, and no phrase reaches over a line break or one
    of . , ; : ! ? Null texts are empty, and a null lang is und. Repeated rows count each; columns other than text
    and lang are ignored. All occurrences are counted, overlapping ones too.
    """
    phrases, totals = frequent_phrases(spark, documents.select("text", "lang"), least)
    size = F.size("keys")

    def hashed(keys: Column) -> Column:
        return F.aggregate(F.slice(keys, 2, LONGEST), F.get(keys, F.lit(0)), _extended_column)

    inner = phrases.filter(size > 2).select(F.explode(F.array(
        hashed(F.slice("keys", F.lit(1), size - 1)), hashed(F.slice("keys", F.lit(2), size - 1)))).alias("key"), "n")
    longer = inner.groupBy("key").agg(F.max("n").alias("longer"))
    candidates = phrases.filter(size > 1).withColumnRenamed("n", "a").join(longer, "key", "left").filter(
        F.coalesce(100 * F.col("longer") < share * F.col("a"), F.lit(True)))
    cuts = candidates.select("key", "a", "keys", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "key", "a", "k", hashed(F.slice("keys", F.lit(1), F.col("k"))).alias("left"),
        hashed(F.slice("keys", F.col("k") + 1, size - F.col("k"))).alias("right"))
    single = phrases.select(F.col("key").alias("part"), F.col("n").alias("part_n"))
    for side in ("left", "right"):
        cuts = cuts.join(single.withColumnsRenamed({"part": side, "part_n": f"{side}_n"}), side)
    score = F.expr("(CAST(a AS DECIMAL(20)) * 2000000) div (CAST(left_n AS DECIMAL(20)) + right_n)")
    weakest = cuts.groupBy("key").agg(F.min(F.struct(score.alias("score"), "k", "left_n", "right_n")).alias("cut"))
    ranked = candidates.join(weakest, "key").join(totals, "lang").select(
        "lang", F.array_join("words", " ").alias("phrase"), "a", F.col("cut.left_n").alias("l"), F.col("cut.right_n").alias("r"),
        "n", F.col("cut.score").alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
