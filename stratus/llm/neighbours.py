"""Nearest neighbours by cosine through one-bit codes of randomly rotated vectors."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.components import stored

#: Bits of a code at least. Shorter vectors are rotated several times, as few bits tell little.
CODE_BITS = 256
#: Codes and queries that meet in one task, and codes whose estimates a task holds at a time.
BLOCK_CODES, BLOCK_QUERIES, TILE = 32_768, 2_048, 4_096


def rotations(dimension: int, seed: int = 11) -> np.ndarray:
    """Random orthogonal matrices side by side, enough for CODE_BITS columns."""
    draw = np.random.default_rng(seed)
    turned = []
    for _ in range(ceil(CODE_BITS / dimension)):
        q, r = np.linalg.qr(draw.standard_normal((dimension, dimension)))
        turned.append(q * np.sign(np.diag(r)))
    return np.concatenate(turned, axis=1)


def encode(units: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of rotated unit vectors, and the cosine of each code with its own rotated vector."""
    dimension, bits = turned.shape
    rotated = units @ turned
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(axis=1) * np.sqrt(dimension) / bits


def estimate(codes: np.ndarray, own: np.ndarray, queries: np.ndarray, dimension: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of coded vectors (rows) with rotated unit queries, and one standard error per vector."""
    bits = queries.shape[1]
    signs = np.unpackbits(codes, axis=1, count=bits).astype(np.float32) * 2 - 1
    products = signs @ queries.T.astype(np.float32) * (np.sqrt(dimension) / bits / own)[:, None].astype(np.float32)
    return products, np.sqrt(np.maximum(1 - own ** 2, 0) / own ** 2 / max(bits - bits // dimension, 1))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists of equal length as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _codes(rows: DataFrame, dimension: int) -> DataFrame:
    """One code per id: vec_id, mark (equal for equal vectors), code and own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = rotations(dimension)
        for batch in batches:
            vectors = _matrix(batch["vector"])
            codes, own = encode(vectors / _lengths(vectors)[:, None], turned)
            packed = pa.array([c.tobytes() for c in codes], pa.binary())
            yield pa.record_batch([batch["vec_id"], batch["mark"], packed, own], ["vec_id", "mark", "code", "own"])

    coded = rows.select("vec_id", "mark", "vector").mapInArrow(run, "vec_id long, mark long, code binary, own double")
    return coded.groupBy("vec_id").agg(F.min(F.struct("mark", "code", "own")).alias("least")).select("vec_id", "least.*")


def _candidates(codes: DataFrame, queries: DataFrame, blocks: int, query_blocks: int, most: int, errors: float) -> DataFrame:
    """Pairs query_id, vec_id with their estimate, found by codes alone.

    Queries without a bound (least) get the most vectors of highest estimate in each block of codes; the others
    all vectors whose estimate plus errors standard errors reaches the bound.
    """
    def dealt(column: str, n: int) -> Column:
        return F.pmod(F.xxhash64(column, F.lit("block")), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if held.num_rows and asked.num_rows:
            ids, own, query_ids = held["vec_id"].to_numpy(), held["own"].to_numpy(), asked["query_id"].to_numpy()
            codes = np.frombuffer(b"".join(held["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            queries = _matrix(asked["vector"])
            turned = rotations(queries.shape[1])
            rotated = queries / _lengths(queries)[:, None] @ turned
            least = asked["least"].to_numpy().astype(np.float64)
            open_, bound = np.flatnonzero(np.isnan(least)), np.flatnonzero(~np.isnan(least))
            for k in range(0, len(ids), TILE):
                part = slice(k, k + TILE)
                products, spread = estimate(codes[part], own[part], rotated, queries.shape[1])
                products[ids[part, None] == query_ids] = -np.inf
                reach = products[:, bound] + (errors * spread)[:, None].astype(np.float32)
                at, q = np.nonzero(reach >= least[bound] - 1e-6)
                found.append((query_ids[bound[q]], ids[part][at], products[at, bound[q]]))
                if len(open_):
                    few = min(most, len(products))
                    at = np.argpartition(-products[:, open_], few - 1, axis=0)[:few]
                    q = np.broadcast_to(open_, at.shape)
                    real = products[at, q] > -np.inf
                    found.append((query_ids[q[real]], ids[part][at[real]], products[at, q][real]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float32()), strict=True)],
                        ["query_id", "vec_id", "estimate"])

    keys = ["block", "query_block"]
    held = codes.select("vec_id", "code", "own", dealt("vec_id", blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = queries.select("query_id", "vector", F.coalesce("least", F.lit(float("nan"))).alias("least"),
                           dealt("query_id", query_blocks).alias("query_block"), every(blocks).alias("block"))
    return held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, estimate float")


def _measured(pairs: DataFrame, vectors: DataFrame, queries: DataFrame) -> DataFrame:
    """Exact cosines (score) of pairs query_id, vec_id, whose vectors are fetched for this alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = _matrix(batch["vector"]), _matrix(batch["asked"])
            score = (a * b).sum(axis=1) / (_lengths(a) * _lengths(b)) if len(a) else np.zeros(0)
            yield pa.record_batch([batch["query_id"], batch["vec_id"], score], ["query_id", "vec_id", "score"])

    asked = queries.select("query_id", F.col("vector").alias("asked"))
    both = pairs.join(vectors, "vec_id").join(asked, "query_id").select("query_id", "vec_id", "vector", "asked")
    return both.mapInArrow(run, "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, is_query: Column, nearest: int = 5, errors: float = 2.5) -> DataFrame:
    """The nearest vectors by cosine of every row for which is_query holds: query_id, rank, vec_id, score.

    vectors has vec_id and embedding; is_query is a condition on vec_id. Rows take part if their id is not null
    and their vector has the most frequent length, no null or non-finite component, and is not zero; rows of
    one id count once, with the same one of their vectors everywhere. Scores are exact; ties go to the smaller
    vec_id. errors is how many standard errors an estimate may be too low by before a neighbour can be missed.

    Only codes with their correction scalars meet the queries, in blocks of even size. The vectors of highest
    estimate are fetched and measured first. Then every vector whose estimate plus its error bound reaches the
    last of these is measured too. Of equal vectors only the smallest ids can be among the nearest, so no more
    of them are searched, however many copies a vector has.
    """
    spark = vectors.sparkSession
    sizes = vectors.filter("embedding is not null").groupBy(F.size("embedding").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    dimension = usual["size"] if usual else 0
    value = F.col("embedding").cast("array<double>")
    sound = (F.col("vec_id").isNotNull() & (F.size("embedding") == dimension) & F.exists(value, lambda x: x != 0)
             & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)))
    rows = vectors.filter(sound).select(F.col("vec_id").cast("long"), value.alias("vector"), F.xxhash64(value).alias("mark"),
                                        F.coalesce(is_query, F.lit(False)).alias("asks"))
    copy = F.row_number().over(Window.partitionBy("mark").orderBy("vec_id"))
    codes = stored(spark, _codes(rows, max(dimension, 1)).withColumn("copy", copy).filter(F.col("copy") <= nearest + 1).drop("copy"), "codes")
    queries = stored(spark, rows.filter("asks").groupBy(F.col("vec_id").alias("query_id")).agg(
        F.min(F.struct("mark", "vector")).alias("least")).select("query_id", "least.vector"), "queries")
    blocks, query_blocks = ceil(codes.count() / BLOCK_CODES) or 1, ceil(queries.count() / BLOCK_QUERIES) or 1
    fetched = rows.select("vec_id", "mark", "vector").join(codes.select("vec_id", "mark"), ["vec_id", "mark"]).dropDuplicates(["vec_id"]).drop("mark")

    def best(rows: DataFrame, by: str, most: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc(by), "vec_id"))
        return rows.withColumn("rank", rank).filter(F.col("rank") <= most)

    few = 4 * nearest
    likely = _candidates(codes, queries.withColumn("least", F.lit(None).cast("double")), blocks, query_blocks, few, errors)
    likely = stored(spark, best(likely, "estimate", few).select("query_id", "vec_id"), "likely")
    least = best(_measured(likely, fetched, queries), "score", nearest).groupBy("query_id").agg(
        F.when(F.count("*") == nearest, F.min("score")).otherwise(-1.0).alias("least"))
    bounded = stored(spark, queries.join(least, "query_id"), "bounds")
    near = _candidates(codes, bounded, blocks, query_blocks, few, errors).select("query_id", "vec_id")
    return best(_measured(near.union(likely).distinct(), fetched, queries), "score", nearest).select("query_id", "rank", "vec_id", "score")
