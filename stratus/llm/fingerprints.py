"""Compact document fingerprints whose likeness estimates how many word shingles two texts share.

One-permutation MinHash: every shingle is hashed once and falls into one of 256 bins by its highest
bits; each bin keeps its smallest hash. An empty bin copies a bin chosen at random among the filled
ones, by a choice that depends only on the two bins' numbers (optimal densification). Four low bits of
each bin are stored, so a fingerprint takes 128 bytes; equal bits by chance are corrected for.
Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS, BITS, WIDTH = 256, 4, 5
_REST = (1 << 56) - 1  # of a hash, what is left beside the bin's eight bits; all ones mark an empty bin
_WHITE = " \t\n\x0b\f\r"
_TRIES = 12
#: Documents in one range of neighbours, unless there would be more than MOST_RANGES.
RANGE_ROWS, MOST_RANGES = 10_000, 2_000


def _filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_REST)) != _REST


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body of value, which is worked out once however often body uses it, also inside loops over arrays."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of WIDTH word hashes, or of all of them if there are fewer."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - WIDTH, F.lit(0))),
                       lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WIDTH))))


def _smallest_by_bin(hashes: Column) -> Column:
    """The smallest hash of each bin; an empty bin has all ones but for its number."""
    empty = np.array([((b - BINS // 2) << 56) | _REST for b in range(BINS)], np.int64)
    return _let(F.sort_array(F.concat(hashes, F.lit(empty))), lambda all_: F.filter(all_, lambda x, i: (i == 0) | (
        F.shiftright(x, 56) != F.shiftright(F.get(all_, i - 1), 56))))


def _densified(bins: Column) -> Column:
    """The bins, each empty one replaced by a filled one: the first of a few drawn by hash, else that of the smallest hash."""
    def drawn(i: Column) -> Column:
        return F.aggregate(F.lit(np.arange(_TRIES)), F.lit(_REST).cast("long"), lambda found, k: F.when(_filled(found), found).otherwise(
            F.get(bins, F.xxhash64(i, k).bitwiseAND(F.lit(BINS - 1)).cast("int"))))

    def chosen(i: Column, filled: Column) -> Column:
        return F.array_min(F.transform(filled, lambda y: F.struct(F.xxhash64(i, F.shiftright(y, 56)), y.alias("value"))))["value"]

    tried = F.transform(bins, lambda x, i: F.when(_filled(x), x).otherwise(drawn(i)))
    return _let(F.filter(bins, _filled), lambda filled: F.transform(
        tried, lambda x, i: F.when(_filled(x), x).otherwise(chosen(i, filled))))


def _packed(bins: Column) -> Column:
    per_word = 64 // BITS
    return F.transform(F.sequence(F.lit(0), F.lit(BINS // per_word - 1)), lambda w: F.aggregate(
        F.slice(bins, w * per_word + 1, F.lit(per_word)), F.lit(0).cast("long"),
        lambda bits, x: F.shiftleft(bits, BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << BITS) - 1)))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as 16 packed 64-bit numbers.

    Shingles are runs of five words of the lower-cased text; a shorter text is one shingle. A text
    without words, or null, has an empty array.
    """
    trimmed = F.btrim(F.lower(F.coalesce(text, F.lit(""))), F.lit(_WHITE))
    words = F.transform(F.split(trimmed, f"[{_WHITE}]+"), lambda w: F.xxhash64(w))
    made = _let(_let(_let(words, lambda w: _smallest_by_bin(_shingles(w))), _densified), _packed)
    return F.when(F.length(trimmed) > 0, made).otherwise(F.array().cast("array<long>"))


def as_text(codes: str) -> Column:
    """A fingerprint as hexadecimal text; empty for a text without words."""
    return F.concat_ws("", F.transform(codes, lambda w: F.lpad(F.hex(w), 16, "0")))


def likeness(one: str, other: str) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1; equal fingerprints give 1."""
    def equal_bins(x: Column) -> Column:
        differs = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        differs = differs.bitwiseOR(F.shiftrightunsigned(differs, 2)).bitwiseAND(F.lit(0x1111111111111111))
        return F.lit(64 // BITS) - F.bit_count(differs)

    equal = F.aggregate(F.zip_with(one, other, lambda x, y: x.bitwiseXOR(y)), F.lit(0), lambda n, x: n + equal_bins(x))
    by_chance = 2.0 ** -BITS
    estimate = (equal / F.lit(float(BINS)) - by_chance) / (1 - by_chance)
    return (F.when(F.col(one) == F.col(other), 1.0)
            .when((F.size(one) == 0) | (F.size(other) == 0), 0.0)
            .otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), estimate))))


def with_next_row(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add next_<column> for each of columns: its value in the row of the next larger key; the last row gets the first's.

    Rows are dealt into ranges of keys with about equal numbers of rows. The first row of a range also
    goes to the range before it, so one shuffle is enough and no task sees more than a range. Rows of
    equal keys follow each other in any order.
    """
    described = rows.agg(F.count("*").alias("n"), F.min(key).alias("least")).first()
    ranges = max(1, min(MOST_RANGES, described["n"] // RANGE_ROWS))
    cuts = rows.agg(F.percentile_approx(key, [k / ranges for k in range(1, ranges)] or [0.0], 100_000)).first()[0] or []
    cuts = sorted({c for c in cuts if c > described["least"]}) if ranges > 1 else []
    place = F.size(F.filter(F.lit(np.array(cuts, np.int64)), lambda c: c <= F.col(key))) if cuts else F.lit(0)

    def entry(where: Column, added: int) -> Column:
        return F.struct(where.alias("range"), F.lit(added).alias("added"))

    placed = rows.withColumn("_place", place)
    starts = F.col(key).isin(cuts) if len(cuts) < 10 else F.array_contains(F.lit(np.array(cuts, np.int64)), F.col(key))
    placed = placed.withColumn("_at", F.explode(F.filter(F.array(
        entry(F.col("_place"), 0),
        F.when(starts & (F.lit(len(cuts)) > 0), entry(F.col("_place") - 1, 1)),
        F.when(F.col(key).eqNullSafe(F.lit(described["least"])), entry(F.lit(len(cuts)), 2))), lambda x: x.isNotNull())))
    window = Window.partitionBy("_at.range").orderBy("_at.added", key)
    found = placed.withColumns({f"next_{c}": F.lead(c).over(window) for c in columns})
    return found.filter("_at.added = 0").drop("_at", "_place")
