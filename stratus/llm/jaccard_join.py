"""Link documents that share most of their word shingles, and group what is linked.

Equal shingle sets are one node. Nodes are dealt into clusters so that similar nodes share one, and
within a cluster a signature tree finds the links: tree nodes hold the OR of their sets' bitmaps and the
range of their sizes, and pairs of tree nodes are left out when their overlap cannot suffice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.bitmaps import bitmap, held
from stratus.llm.components import clusters_of_keys, connected_components, stored
from stratus.llm.words import SMALL_SLICE_BYTES, mix, shingle_hashes, slices, utf8, word_hashes, word_spans

#: Bands of min-hashes that choose clusters. Two sets with three quarters in common agree in no band with
#: a probability below 5e-10, and with less the more they share.
BANDS, BAND_HASHES = 80, 5
#: Sets and shingles that one task compares with as many others. Larger clusters are split first.
BLOCK_SETS, BLOCK_SHINGLES = 500, 500_000
#: Shingles that so many sets of a large cluster have are the last to bring two of them together.
COMMON = 8
#: Width of a set's bitmap in 64-bit numbers, and children of a tree node.
BITMAP_WORDS, FANOUT = 64, 16

_draw = np.random.default_rng(8)
_FACTORS = _draw.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _draw.integers(0, 1 << 32, BANDS * BAND_HASHES, dtype=np.uint32)


def row_key() -> Column:
    """Tells rows apart that differ in id or text, whether or not ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, ascending, one text after another, and their number per text."""
    data, starts = utf8(texts)
    words, counts = word_spans(data, starts)
    hashes, made = shingle_hashes(word_hashes(data, words), counts, width)
    owner = np.repeat(np.arange(len(made)), made)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(made)).astype(np.int64)


def band_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Per set, a key for each band; all sets must have members."""
    starts = np.cumsum(sizes) - sizes
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((BANDS, len(sizes)), np.uint64)
    work = np.empty_like(low)
    for k, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
        np.multiply(low, factor, out=work)
        work += shift
        band = keys[k // BAND_HASHES]
        band += np.minimum.reduceat(work, starts)
        band *= np.uint64(0x9E3779B97F4A7C15)
        band ^= band >> np.uint64(32)
    return mix(keys + np.arange(1, BANDS + 1, dtype=np.uint64)[:, None]).T


def describe_sets(documents: DataFrame, width: int) -> DataFrame:
    """Per document: its row key, its number of distinct shingles, a node id that equal sets share, and its band keys.

    A text without words has a node of its own and no keys.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SMALL_SLICE_BYTES):
                hashes, sizes = shingle_sets(part["text"], width)
                full = np.flatnonzero(sizes)
                ids = part["doc_id"].fill_null(-1).to_numpy()
                nodes = mix(ids.astype(np.uint64) ^ np.uint64(0x5851F42D4C957F2D))
                keys, lengths = np.zeros(0, np.uint64), np.where(sizes > 0, BANDS, 0)
                if len(full):
                    starts = (np.cumsum(sizes) - sizes)[full]
                    nodes[full] = mix(np.add.reduceat(mix(hashes), starts) ^ sizes[full].astype(np.uint64))
                    keys = band_keys(hashes, sizes[full]).ravel()
                yield pa.record_batch([
                    part["doc_id"], part["row_key"], pa.array(sizes), pa.array(nodes.view(np.int64)),
                    pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), keys.view(np.int64))],
                    ["doc_id", "row_key", "n_shingles", "node", "keys"])

    return documents.select("doc_id", "text", row_key().alias("row_key")).mapInArrow(
        run, "doc_id long, row_key long, n_shingles long, node long, keys array<long>")


class SignatureTree:
    """Sets in the order given, with levels of tree nodes above them. Level 0 holds the sets themselves."""

    def __init__(self, hashes: np.ndarray, sizes: np.ndarray):
        self.hashes, self.ends, self.sizes = hashes, np.cumsum(sizes), sizes
        bits = np.zeros((len(sizes), BITMAP_WORDS), np.uint64)
        place = hashes % np.uint64(64 * BITMAP_WORDS)
        np.bitwise_or.at(bits, (np.repeat(np.arange(len(sizes)), sizes), (place >> np.uint64(6)).astype(np.int64)),
                         np.uint64(1) << (place & np.uint64(63)))
        spare = sizes - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, sizes, sizes, spare)]
        while len(self.levels[-1][1]) > FANOUT:
            bits, least, most, spare = self.levels[-1]
            at = np.arange(0, len(least), FANOUT)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(least, at),
                                np.maximum.reduceat(most, at), np.maximum.reduceat(spare, at)))

    def may_link(self, level: int, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether sets below the tree nodes a and b can have enough in common.

        Common members share bits, and no set has more members than bits but for its spare ones.
        """
        bits, least, most, spare = self.levels[level]
        most_common = np.minimum(np.minimum(most[a], most[b]), np.minimum(spare[a], spare[b]) + np.concatenate(
            [np.bitwise_count(bits[a[k:k + 4096]] & bits[b[k:k + 4096]]).sum(axis=1, dtype=np.int64) for k in range(0, len(a), 4096)]
            or [np.zeros(0, np.int64)]))
        return (100 + percent) * most_common >= percent * (least[a] + least[b])

    def linked(self, one: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of the other sets have at least percent of their union with this one in common."""
        own = self.hashes[self.ends[one] - self.sizes[one]:self.ends[one]]
        sizes = self.sizes[others]
        at = np.repeat(self.ends[others] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        members = self.hashes[at]
        found = own[np.minimum(np.searchsorted(own, members), len(own) - 1)] == members
        common = np.add.reduceat(found, np.cumsum(sizes) - sizes, dtype=np.int64)
        return 100 * common >= percent * (len(own) + sizes - common)


def link_sets(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Per set, the first set of those it is linked with, directly or through others.

    Two copies of the tree are walked against each other from the top. Pairs that earlier links have joined
    already are not compared, so a group of near copies costs little more than one comparison each.
    """
    tree = SignatureTree(hashes, sizes)
    roots = np.arange(len(sizes))

    def joined(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = np.arange(0, len(roots), FANOUT ** level)
        low, high = np.minimum.reduceat(roots, at), np.maximum.reduceat(roots, at)
        return (low[a] == high[a]) & (low[b] == high[b]) & (low[a] == low[b]) & ((a != b) | (level == 0))

    def walk(level: int, a: np.ndarray, b: np.ndarray) -> None:
        open_pairs = ~joined(level, a, b) | ((a == b) & (level > 0))
        a, b = a[open_pairs], b[open_pairs]
        near = tree.may_link(level, a, b, percent)
        a, b = a[near], b[near]
        if level:
            count = len(tree.levels[level - 1][1])
            children = np.arange(FANOUT)
            step = 64
            for k in range(0, len(a), step):
                below_a = (a[k:k + step, None, None] * FANOUT + children[:, None] + 0 * children).ravel()
                below_b = (b[k:k + step, None, None] * FANOUT + 0 * children[:, None] + children).ravel()
                real = (below_a < count) & (below_b < count) & ((below_a <= below_b) if level > 1 else (below_a < below_b))
                walk(level - 1, below_a[real], below_b[real])
            return
        order = np.argsort(a, kind="stable")
        a, b = a[order], b[order]
        for one, others in zip(a[np.r_[True, a[1:] != a[:-1]]] if len(a) else a, np.split(b, np.flatnonzero(a[1:] != a[:-1]) + 1), strict=False):
            others = others[roots[others] != roots[one]]
            if len(others):
                for root in np.unique(roots[others[tree.linked(one, others, percent)]]):
                    low, high = sorted((root, roots[one]))
                    roots[roots == high] = low

    top = len(tree.levels) - 1
    a, b = np.triu_indices(len(tree.levels[top][1]), 0 if top else 1)
    walk(top, a, b)
    return roots


def _linked_nodes(sets: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links that join the similar sets of each group; sets has node, n_shingles and shingles."""
    def run(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        _, first = np.unique(nodes, return_index=True)
        group, nodes = group.take(pa.array(first)), nodes[first]
        shingles = group["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        order = np.argsort(sizes, kind="stable")
        hashes = shingles.take(pa.array(order)).flatten().to_numpy().view(np.uint64)
        nodes = nodes[order]
        roots = link_sets(hashes, sizes[order], percent)
        other = roots != np.arange(len(roots))
        return pa.table({"a": nodes[other], "b": nodes[roots[other]]})

    return sets.groupBy(*keys).applyInArrow(run, "a long, b long")


def split_clusters(spark: SparkSession, sets: DataFrame, percent: int) -> DataFrame:
    """Cluster sets anew by a stricter rule that no link escapes: node and component, for sets that can have a link.

    sets has node, cluster and shingles. A set of n shingles shares at least percent of n with each set it is
    linked with. So however all shingles are ordered, two linked sets have one in common among the first
    n - ceil(percent * n / 100) + 1 of each. Here those that COMMON sets of the cluster have come last. Hence a
    passage that many otherwise different texts hold brings no two of them together.
    """
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows that hold about BLOCK_SHINGLES together, so that long texts in one batch don't add up."""
        for batch in batches:
            ends, start = np.cumsum(batch["shingles"].value_lengths().to_numpy(), dtype=np.int64), 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_SHINGLES, "right")))
                yield batch.slice(start, stop - start)
                start = stop

    def keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        sizes = batch["shingles"].value_lengths().to_numpy()
        clusters = np.repeat(mix(batch["cluster"].to_numpy().view(np.uint64)), sizes)
        return mix(batch["shingles"].flatten().to_numpy().view(np.uint64) ^ clusters), sizes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found, n = np.unique(keys(batch)[0], return_counts=True)
            yield pa.record_batch([found.view(np.int64), n], ["key", "n"])

    columns = sets.select("node", "cluster", "shingles")
    common = bitmap(columns.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter(F.col("n") >= COMMON))

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            found, sizes = keys(batch)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            order = np.lexsort((found, held(common, found), owner))
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            chosen = order[place < np.repeat(sizes + (-percent * sizes) // 100 + 1, sizes)]
            yield pa.record_batch([batch["node"].take(pa.array(owner[chosen])), found[chosen].view(np.int64)], ["node", "key"])

    return clusters_of_keys(spark, columns.mapInArrow(first, "node long, key long"))


def _with_blocks(members: DataFrame) -> DataFrame:
    """Members of clusters, with the number of blocks that their cluster is searched in."""
    blocks = members.groupBy("cluster").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    return members.join(blocks, "cluster")


def _grouped_nodes(spark: SparkSession, documents: DataFrame, percent: int, width: int) -> tuple[DataFrame, DataFrame]:
    """The described documents; and per node its group and the first row that has it, as (no doc_id, doc_id, row_key)."""
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    described = stored(spark, describe_sets(documents, width), "sets")
    nodes = described.groupBy("node").agg(F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")).alias("first"),
                                          F.first("n_shingles").alias("n_shingles"))
    clusters = clusters_of_keys(spark, described.select("node", F.explode("keys").alias("key")))
    members = nodes.join(clusters.withColumnRenamed("component", "cluster"), "node").select("node", "cluster", "n_shingles", "first.row_key")
    members = stored(spark, _with_blocks(members).drop("n_shingles"), "members")
    # Tasks leave out nearly all texts that are in no cluster, so that those are not shuffled.
    wanted = bitmap(members.select(F.col("row_key").alias("key")))

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(pa.array(held(wanted, batch["row_key"].to_numpy()))), limit=SMALL_SLICE_BYTES):
                hashes, sizes = shingle_sets(part["text"], width)
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), hashes.view(np.int64))
                yield pa.record_batch([part["row_key"], lists], ["row_key", "shingles"])

    sets = documents.select("text", row_key().alias("row_key")).mapInArrow(read_sets, "row_key long, shingles array<long>")
    sets = stored(spark, sets.join(members.hint("merge"), "row_key").dropDuplicates(["row_key"]).drop("row_key"), "shingles")
    large = sets.filter("blocks > 1")
    if large.limit(1).count():
        split = large.select("node", F.size("shingles").alias("n_shingles")).join(
            split_clusters(spark, large, percent).withColumnRenamed("component", "cluster"), "node")
        split = stored(spark, _with_blocks(split).drop("n_shingles"), "split")
        sets = sets.filter("blocks = 1").unionByName(large.drop("cluster", "blocks").join(split, "node"))
    sets = sets.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def every(count: str) -> Column:
        return F.sequence(F.lit(0), F.col(count) - 1)

    first = sets.withColumn("at", F.explode(F.when(F.col("block") == 0, every("blocks")).otherwise(F.array("block"))))
    links = stored(spark, _linked_nodes(first, ["cluster", "at"], percent), "links")
    several = sets.filter("blocks > 1")
    if several.limit(1).count():
        links = links.union(_remaining_links(spark, several, links, percent))
    groups = connected_components(spark, links)
    grouped = nodes.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), "first")
    return described, stored(spark, grouped, "groups")


def jaccard_groups(spark: SparkSession, documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """Per document its number of distinct shingles, and the smallest doc_id it is linked with, directly or not.

    Words are runs without white space, with A-Z lower-cased; shingles are runs of width words. A text with
    fewer words is one shingle; an empty or null one has none and is linked with nothing. Two documents are
    linked when the shingles they share are at least percent (75 or more) of all they have. Repeated rows, and
    rows with a null or repeated doc_id, are linked by their own texts and returned each; a group without any
    doc_id has a null component_id. Columns other than doc_id and text are ignored.

    Candidate clusters hold all documents that agree in a band of min-hashes, directly or through others. Those
    too large for one task are split by their rarer shingles, which loses no link. What is still large is
    searched in blocks: each set meets the cluster's first block, which joins nearly all of a group of near
    copies, and then what is still outside the largest group meets all of the cluster.
    """
    described, nodes = _grouped_nodes(spark, documents, percent, width)
    named = nodes.groupBy("component").agg(F.min("first").alias("least"))
    return described.join(nodes.join(named, "component").select("node", F.col("least.doc_id").alias("component_id")), "node").select(
        "doc_id", "n_shingles", "component_id")


def drop_near_copies(spark: SparkSession, documents: DataFrame, percent: int = 75, width: int = 5) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id, with all its columns.

    Groups are those of jaccard_groups, but a null or repeated doc_id makes no difference: a row goes only if
    another one with a near copy of its text stays. Rows without words all stay.
    """
    nodes = _grouped_nodes(spark, documents, percent, width)[1]
    first = nodes.groupBy("component").agg(F.min("first").alias("least")).select(F.col("least.row_key").alias("_row_key"))
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = documents.filter(worded).withColumn("_row_key", row_key()).join(first, "_row_key", "left_semi").dropDuplicates(["_row_key"])
    return kept.drop("_row_key").unionByName(documents.filter(~worded))


def _remaining_links(spark: SparkSession, sets: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links of clusters of several blocks that the first block could not show.

    Within the largest group of a cluster all is joined already, so each missing link has an end outside
    it. Those sets, in blocks, meet every block of their cluster.
    """
    groups = connected_components(spark, links)
    joined = sets.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    largest = (joined.groupBy("cluster", "component").count().groupBy("cluster")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest")))
    joined = joined.join(largest, "cluster")
    outside = joined.filter("component != largest")
    parts = outside.groupBy("cluster").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES)).cast("int").alias("parts"))
    columns = ["node", "cluster", "shingles", "part", "at"]
    every = {c: F.explode(F.sequence(F.lit(0), F.col(c) - 1)) for c in ("parts", "blocks")}
    asked = (outside.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int"))
             .withColumn("at", every["blocks"]).select(columns))
    met = joined.join(parts, "cluster").withColumn("part", every["parts"]).withColumn("at", F.col("block")).select(columns)
    return _linked_nodes(asked.union(met), ["cluster", "part", "at"], percent)
