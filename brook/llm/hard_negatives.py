"""Hard negatives: rows of another label that score nearly as high as an anchor's nearest rows of its own.

Scores are inner products, found by threshold joins. For a threshold t, a row can reach t with an anchor only
if it does so in its last dimensions: as long as the norm of a row's first ones times the longest anchor stays
below t, these dimensions are left out of the inverted index. Anchors add up partial scores over the index; what
the dimensions left out could still add is bounded by their norms, and only pairs that may reach t are finished
exactly. Thresholds start high and are lowered for those anchors whose results aren't complete.

Rows are dealt to parts by their identifier, and so are anchors, so that no task holds more than one part of each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brook.llm.frames import as_matrix, freeze

#: Rows and anchors that one task searches together, about.
PART_ROWS = 1 << 14
PART_ANCHORS = 1 << 12

#: Anchors whose partial scores are held at a time, and dimensions that are indexed or left out together.
BLOCK = 128
DIMENSIONS = 8

#: Thresholds for positives, as shares of the longest row's norm times the anchor's, before all rows are taken.
SHARES = (0.8, 0.4, 0.2, 0.1)
#: Steps in which the thresholds for negatives are lowered.
STEPS = 4


@dataclass
class Part:
    """Rows of one part: identifiers, labels and vectors of whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> Part:
        ids, labels = (table[c].to_numpy() for c in ("id", "label"))
        vectors = as_matrix(table["vector"].combine_chunks(), width)
        if len(np.unique(ids)) < len(ids):
            order = np.lexsort((*vectors.T[::-1], labels, ids))
            order = order[np.append(True, ids[order][1:] != ids[order][:-1])]
            ids, labels, vectors = ids[order], labels[order], vectors[order]
        return cls(ids, labels, vectors)

    def __getitem__(self, rows: np.ndarray) -> Part:
        return Part(self.ids[rows], self.labels[rows], self.vectors[rows])


class SuffixIndex:
    """An index of vectors that finds all with an inner product of ``least`` or more with vectors no longer than ``reach``."""

    def __init__(self, vectors: np.ndarray, reach: float, least: float) -> None:
        #: Dimensions with small numbers come first, so that many can be left out.
        self.order = np.argsort((vectors**2).sum(axis=0), kind="stable")
        vectors = vectors[:, self.order]
        edges = np.arange(0, vectors.shape[1] + DIMENSIONS, DIMENSIONS).clip(max=vectors.shape[1])
        norms = np.sqrt(np.pad((vectors**2).cumsum(axis=1), ((0, 0), (1, 0)))[:, edges])
        #: For each vector the number of groups of dimensions that are left out; vectors with few come first.
        left_out = (norms * reach * (1 + 1e-9) < least).sum(axis=1) - 1 if least > 0 else np.zeros(len(vectors), np.int64)
        self.rows = np.argsort(left_out, kind="stable")
        self.left_out, self.edges = left_out[self.rows].clip(min=0), edges
        self.vectors = vectors[self.rows]
        self.norms = norms[self.rows, self.left_out]

    def search(self, asked: np.ndarray, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each vector of ``asked`` its place, the rows that score its ``least`` or more, and their scores."""
        asked = asked[:, self.order]
        norms = np.sqrt(np.pad((asked**2).cumsum(axis=1), ((0, 0), (1, 0)))[:, self.edges])
        for start in range(0, len(asked), BLOCK):
            some = asked[start : start + BLOCK]
            scores = np.zeros((len(some), len(self.rows)))
            for group in range(len(self.edges) - 2, -1, -1):
                listed = np.searchsorted(self.left_out, group, side="right")
                dims = slice(self.edges[group], self.edges[group + 1])
                scores[:, :listed] += some[:, dims] @ self.vectors[:listed, dims].T
            rest = norms[start : start + BLOCK][:, self.left_out] * self.norms
            for i in range(len(some)):
                found = np.flatnonzero(scores[i] + rest[i] * (1 + 1e-9) >= least[start + i])
                missing = np.arange(len(self.order)) < self.edges[self.left_out[found]][:, None]
                exact = scores[i, found] + (self.vectors[found] * missing) @ some[i]
                kept = exact >= least[start + i]
                yield start + i, self.rows[found[kept]], exact[kept]


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest scores stand, ties by smaller identifier."""
    return np.lexsort((ids, -scores))[:k]


def _positives(asked: Part, held: Part, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each anchor its place, and the identifiers and scores of the ``k`` best other rows of its label."""
    for label in np.intersect1d(asked.labels, held.labels):
        rows, open_ = held[held.labels == label], np.flatnonzero(asked.labels == label)
        reach, longest = (np.linalg.norm(x, axis=1) for x in (asked.vectors, rows.vectors))
        for share in (*SHARES, None):
            least = reach[open_] * longest.max() * share if share else np.full(len(open_), -np.inf)
            index, left = SuffixIndex(rows.vectors, reach[open_].max(), least.min()), []
            for i, found, scores in index.search(asked.vectors[open_], least):
                other = rows.ids[found] != asked.ids[open_[i]]
                found, scores = found[other], scores[other]
                if len(found) < k and share:
                    left.append(open_[i])
                    continue
                best = _best(rows.ids[found], scores, k)
                yield open_[i], rows.ids[found[best]], scores[best]
            open_ = np.array(left, dtype=np.int64)
            if not len(open_):
                break


def _negatives(
    asked: Part, windows: list[np.ndarray], held: Part, k: int, share: tuple[int, int]
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each anchor's place and each number in its window of positive scores, the ``k`` best rows of other labels in reach."""
    low = share[0] / share[1]
    open_ = {i: [s for s in np.unique(scores) if s >= 0] for i, scores in enumerate(windows)}
    for step in range(1, STEPS + 1):
        places = np.array([i for i, scores in open_.items() if scores], dtype=np.int64)
        if not len(places) or not len(held.ids):
            return
        least = np.array([min(open_[i]) for i in places.tolist()]) * (1 - (1 - low) * step / STEPS) - 0.5
        index = SuffixIndex(held.vectors, np.linalg.norm(asked.vectors[places], axis=1).max(), least.min())
        for at, found, scores in index.search(asked.vectors[places], least):
            i = int(places[at])
            other = held.labels[found] != asked.labels[i]
            found, scores, left = found[other], scores[other], []
            for positive in open_[i]:
                within = (scores <= positive) & (scores * share[1] >= positive * share[0])
                if within.sum() < k and step < STEPS:
                    left.append(positive)
                    continue
                best = _best(held.ids[found[within]], scores[within], k)
                yield i, int(positive), held.ids[found[within][best]], scores[within][best]
            open_[i] = left


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    share: tuple[int, int] = (80, 100),
    scale: int = 256,
    vector: str = "embedding",
    vector_id: str = "vec_id",
    label: str = "label",
) -> DataFrame:
    """Hard negatives for each row of ``vectors`` where ``is_anchor`` holds.

    A vector's numbers count as ``floor(scale * x)``; a score is the inner product of two vectors of such whole
    numbers. An anchor's positives are the ``positives`` best other rows of its label. For each of them, its hard
    negatives are the ``negatives`` best rows of other labels that score at least ``share`` of what the positive
    scores, and not more. Ties go to the smaller identifier; where there are fewer rows, fewer are returned.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an identifier, label or vector take no part, nor do those whose vector holds nulls or numbers that
    aren't finite. Short vectors count as ending in zeros. Of rows that repeat an identifier, the one with the
    smallest label and then the smallest vector counts. Identifiers are whole numbers, and scores are exact below 2 ** 53.
    """
    numbers = F.col(vector)
    fine = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(fine & numbers.isNotNull() & F.col(label).isNotNull() & F.col(vector_id).isNotNull()).select(
        F.col(vector_id).alias("id"),
        F.col(label).alias("label"),
        F.transform(numbers, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    count, anchors, width = rows.agg(F.count("id"), F.count_if("anchor"), F.max(F.size("vector"))).first()
    kind = vectors.schema[vector_id].dataType.simpleString()
    width, parts, anchor_parts = max(1, width or 0), max(1, -(-count // PART_ROWS)), max(1, -(-anchors // PART_ANCHORS))

    def dealt(frame: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        """Each row in its own part, once for each part of the other side."""
        with_own = frame.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_parts)))
        return with_own.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1)).cast("array<long>")))

    held = dealt(rows.select("id", "label", "vector"), "part", parts, "anchor_part", anchor_parts)
    asked = freeze(
        rows.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"), "anchors"
    )

    def find_positives(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            anchors = Part.of(asked, width)
            for i, ids, scores in _positives(anchors, Part.of(held, width), positives):
                out += [(anchors.ids[i], other, int(score)) for other, score in zip(ids, scores, strict=True)]
        return _table(out, [asked["id"].type, asked["id"].type, pa.int64()], ["anchor_id", "positive_id", "positive_score"])

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = freeze(
        dealt(asked, "anchor_part", anchor_parts, "part", parts)
        .groupBy("anchor_part", "part")
        .cogroup(held.groupBy("anchor_part", "part"))
        .applyInArrow(find_positives, f"anchor_id {kind}, positive_id {kind}, positive_score long")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= positives)
        .drop("rank"),
        "positives",
    )

    def find_negatives(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = []
        if len(asked) and len(held):
            anchors = Part.of(asked, width)
            windows = dict(zip(asked["id"].to_pylist(), asked["scores"].to_pylist(), strict=True))
            scores = [np.array(windows[i], dtype=np.float64) for i in anchors.ids.tolist()]
            for i, positive, ids, found in _negatives(anchors, scores, Part.of(held, width), negatives, share):
                out += [(anchors.ids[i], positive, other, int(score)) for other, score in zip(ids, found, strict=True)]
        own = asked["id"].type
        return _table(out, [own, pa.int64(), own, pa.int64()], ["anchor_id", "positive_score", "negative_id", "negative_score"])

    # At most ``positives`` scores for each anchor.
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("scores"))
    hard = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    found = (
        dealt(asked.join(windows, "id"), "anchor_part", anchor_parts, "part", parts)
        .groupBy("anchor_part", "part")
        .cogroup(held.groupBy("anchor_part", "part"))
        .applyInArrow(find_negatives, f"anchor_id {kind}, positive_score long, negative_id {kind}, negative_score long")
        .withColumn("rank", F.row_number().over(hard))
        .where(F.col("rank") <= negatives)
    )
    return near.join(found, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _table(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[]] * len(names)
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, kinds, strict=True)], names=names)
