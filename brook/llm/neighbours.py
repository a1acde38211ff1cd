"""Nearest vectors by cosine, found through cross-polytope hashing.

A vector is rotated by three rounds of random signs and a Hadamard transform and goes to the bucket of its
largest coordinate, with its sign: the nearest of the 2 * d signed axes. Each table has a rotation of its
own. A query looks into the buckets of its largest coordinates in every table, and what lies there is ranked
by the exact cosine. How many buckets it takes is measured on a sample; vectors without close neighbours
need many, clustered ones few.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brook.llm.frames import as_matrix, freeze

#: Rows that the number of probes is measured on at most, and the share of true neighbours to be found there.
SAMPLE_ROWS = 4000
RECALL = 0.96

#: Rows of one bucket that are searched together, about; larger buckets are searched in parts.
PART_ROWS = 1_000_000


def rotate(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """The rows of ``x`` after a round of sign flips and a Hadamard transform for each row of ``signs``."""
    n, d = x.shape
    for flip in signs:
        x, half = x * flip, 1
        while half < d:
            pairs = x.reshape(n, d // (2 * half), 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
            half *= 2
    return x


def nearest_axes(x: np.ndarray, signs: np.ndarray, count: int) -> np.ndarray:
    """For each row of ``x`` the ``count`` nearest signed axes, nearest first: i, or d + i for the negative one."""
    turned = rotate(x, signs)
    turned = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-turned, axis=1, kind="stable")[:, :count]


def _probes(sample: np.ndarray, signs: np.ndarray, k: int) -> int:
    """How many buckets a query looks into in each table to find ``RECALL`` of its ``k`` nearest."""
    axes = 2 * sample.shape[1]
    if len(sample) <= k + 1:
        return axes
    unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    some = np.arange(0, len(unit), max(1, len(unit) // 200))
    near = unit[some] @ unit.T
    near[np.arange(len(some)), some] = -2
    true = np.argsort(-near, axis=1)[:, :k]
    found_at = np.full(true.shape, axes)
    for table in signs:
        home = nearest_axes(unit, table, 1)[:, 0]
        rank = np.argsort(nearest_axes(unit[some], table, axes), axis=1)
        found_at = np.minimum(found_at, np.take_along_axis(rank, home[true], axis=1))
    return int(np.quantile(found_at, RECALL, method="higher")) + 1


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    vector: str = "embedding",
    vector_id: str = "vec_id",
    tables: int = 4,
    seed: int = 0,
) -> DataFrame:
    """The ``k`` nearest vectors found for each row of ``vectors`` where ``is_query`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the cosine of the original vectors in
    double precision; ties go to the smaller identifier. A query isn't its own neighbour: rows with its
    identifier are passed over. Queries that the tables give fewer than ``k`` neighbours are compared with
    all rows.

    Vectors that are null, zero, or hold nulls or non-finite numbers take no part, nor do rows without an
    identifier. Shorter vectors count as ending in zeros. An identifier that several rows have appears once,
    with the nearest of them.
    """
    numbers = F.col(vector)
    fine = numbers.isNotNull() & F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(fine & F.exists(numbers, lambda x: x != 0) & F.col(vector_id).isNotNull()).select(
        F.col(vector_id).alias("id"), numbers.cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query")
    )
    count, longest = rows.agg(F.count("id"), F.max(F.size("vector"))).first()
    kind = vectors.schema[vector_id].dataType.simpleString()
    if not count:
        return vectors.sparkSession.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    width = 1 << (longest - 1).bit_length()
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], size=(tables, 3, width))
    chosen = F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_ROWS / count) * (1 << 30))
    sample = rows.where(chosen).select("vector").toArrow()["vector"].combine_chunks()
    probes = _probes(as_matrix(sample, width), signs, k)
    parts = -(-count // PART_ROWS)

    def hashed(frame: DataFrame, signs: np.ndarray, probes: int) -> DataFrame:
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = as_matrix(batch.column(1), width)
                for table, own in enumerate(signs):
                    axes = nearest_axes(x, own, probes)
                    for near in range(probes):
                        bucket = pa.array(axes[:, near] + 2 * width * table, pa.int64())
                        yield pa.RecordBatch.from_arrays([bucket, batch.column(0), batch.column(1)], names=["bucket", "id", "vector"])

        return frame.select("id", "vector").mapInArrow(assign, f"bucket long, id {kind}, vector array<double>")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(asked) and len(held):
            q, x = (as_matrix(t["vector"].combine_chunks(), width) for t in (asked, held))
            q_ids, x_ids = (t["id"].to_numpy() for t in (asked, held))
            q_norms, x_norms = np.linalg.norm(q, axis=1), np.linalg.norm(x, axis=1)
            # Where identifiers repeat, each has one place among the k best, that of its nearest row.
            known, owner = np.unique(x_ids, return_inverse=True)
            for i in range(len(q)):
                near = (x @ q[i]) / (x_norms * q_norms[i])
                near[x_ids == q_ids[i]] = -2
                best_of = near
                if len(known) < len(near):
                    best_of = np.full(len(known), -2.0)
                    np.maximum.at(best_of, owner, near)
                edge = np.partition(best_of, -k)[-k] if len(best_of) > k else -1.5
                best = np.flatnonzero((near >= edge - 1e-12) & (near > -1.5))
                # Row by row, so that equal vectors score alike wherever they stand.
                exact = (x[best] * q[i]).sum(axis=1) / (x_norms[best] * q_norms[i])
                order = np.lexsort((x_ids[best], -exact))
                order = order[np.sort(np.unique(x_ids[best][order], return_index=True)[1])][:k]
                out["query_id"] += [q_ids[i]] * len(order)
                out["vec_id"] += x_ids[best][order].tolist()
                out["score"] += exact[order].tolist()
        ids = asked["id"].type
        return pa.table([pa.array(out["query_id"], ids), pa.array(out["vec_id"], ids), pa.array(out["score"], pa.float64())], names=list(out))

    def found(queries: DataFrame, signs: np.ndarray, probes: int) -> DataFrame:
        held = hashed(rows, signs, 1).withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)))
        asked = hashed(queries, signs, probes).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
        near = asked.groupBy("bucket", "part").cogroup(held.groupBy("bucket", "part")).applyInArrow(
            search, f"query_id {kind}, vec_id {kind}, score double"
        )
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        near = near.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    queries = rows.where("query").dropDuplicates(["id"])
    first = freeze(found(queries, signs, probes), "neighbours")
    served = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    rest = freeze(queries.join(served, "id", "left_anti"), "neighbours")
    if not rest.isEmpty():
        first = first.join(served, F.col("query_id") == F.col("id"), "left_semi").unionByName(found(rest, signs[:1], 2 * width))
    return first.select("query_id", "rank", "vec_id", "score")
