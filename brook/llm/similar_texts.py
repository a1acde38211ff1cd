"""Documents that share most of their word n-grams: a Jaccard join.

Two sets that are similar enough share at least one of their first few n-grams, whatever the order in
which n-grams are taken. Taking rare ones first makes such a meeting telling:

1. One pass counts words, and n-grams by document, in tables of cells of fixed size. N-grams of rare words
   are rare; those that more documents share than chance explains, such as licence texts, come last.
2. A second pass keeps of each document its prefix (its rarest n-grams, as many as the threshold needs),
   the size of its set and 256 parity bits. Documents with equal sets become one class from here on.
3. Classes meet on the n-grams of their prefixes. Length, position and suffix filters drop pairs that
   can't reach the threshold; the suffix filter compares the parities of hash ranges of both sets, which
   differ in no more bits than the sets differ in n-grams.
4. Pairs that are left are verified once, on the sets themselves.

Thousands of near copies of one text would make millions of pairs. Every n-gram therefore first presents
its holders to one of them only, the one whose n-grams are most widely held, as the original of a group
of copies is. What that links needs no further pairs; holders that are still apart are then all compared.

That finds the groups, and all links lie within them. To count the links of each document, every two classes
of a group are compared once. A group is cut into parts of bounded size, and a task compares two parts at a
time by a matrix product, so that links are counted where they are found and never become rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from brook.llm.components import connected_components
from brook.llm.frames import freeze, small_batches, tidy
from brook.llm.words import shingle_sets, word_hashes

#: Cells in which words and n-grams are counted; a power of two.
CELLS = 1 << 22
PIECE = 1 << 16

#: Bits of the filter that tells which documents' sets are needed; a power of two.
FILTER_BITS = 1 << 25

#: Classes in a part of a group, and n-grams in a slice of the matrix that two parts are compared with.
PART_CLASSES = 256
SLICE = 4096


def _commonness(docs: DataFrame, text: str, size: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """How common words are (0 to 127) and how widely held n-grams are (0 to 15), by cell.

    For words it is the logarithm of their number. An n-gram counts by how far its cell exceeds what cells
    hold by chance, so that it is 0 but for n-grams that many documents share.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = np.zeros(cells, dtype=np.uint32), np.zeros(cells, dtype=np.uint32)
        mask, one = np.uint64(cells - 1), np.uint32(1)
        for batch in batches:
            for _, hashes, _ in word_hashes(batch.column(0)):
                np.add.at(words, (hashes & mask).view(np.int64), one)
            for found in shingle_sets(batch.column(0), size):
                np.add.at(grams, (found & mask).view(np.int64), one)
        pack = zstandard.ZstdCompressor(level=1)
        for base, total in ((0, words), (cells, grams)):
            for i in range(0, cells, PIECE):
                if total[i : i + PIECE].any():
                    yield pa.RecordBatch.from_pydict({"piece": [base + i], "counts": [pack.compress(total[i : i + PIECE].tobytes())]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                part = np.frombuffer(zstandard.ZstdDecompressor().decompress(counts), dtype=np.uint32)
                sums[piece] = sums.get(piece, 0) + part.astype(np.uint64)
        for piece, part in sums.items():
            if piece < cells:
                steps = np.minimum(127, 3 * np.log2(1.0 + part))
            else:
                chance = np.median(part)
                steps = np.minimum(15, np.log2(1 + np.maximum(0, part - chance - 5 * np.sqrt(chance) - 1)) / 2)
            yield pa.RecordBatch.from_pydict({"piece": [piece], "steps": [np.ceil(steps).astype(np.uint8).tobytes()]})

    parts = (
        docs.select(text)
        .mapInArrow(tidy(count), "piece long, counts binary")
        .repartition(-(-cells // PIECE), "piece")
        .mapInArrow(tidy(merge), "piece long, steps binary")
        .collect()
    )
    out = np.zeros(2 * cells, dtype=np.uint8)
    for part in parts:
        steps = np.frombuffer(bytes(part["steps"]), dtype=np.uint8)
        out[part["piece"] : part["piece"] + len(steps)] = steps
    return out[:cells], out[cells:]


def _described(docs: DataFrame, text: str, doc_id: str, size: int, least: tuple[int, int], common: Broadcast) -> DataFrame:
    """For each document the size, digest, prefix and parities of its set, and how widely its n-grams are held."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, grams = common.value
        mask = np.uint64(len(grams) - 1)
        for batch in batches:
            sizes, digests, prefixes, ends, parities, spread = [], [], [], [0], [], []
            for found in shingle_sets(batch.column(1), size, words):
                n = len(found)
                steps = grams[found & mask]
                order = (steps.astype(np.uint64) << np.uint64(59)) | (found >> np.uint64(5))
                length = n - -(-least[0] * n // least[1]) + 1 if n else 0
                prefix = np.sort(np.partition(order, length - 1)[:length] if 0 < length < n else order)
                sizes.append(n)
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                prefixes.append(prefix)
                ends.append(ends[-1] + len(prefix))
                bits = np.bincount((found & np.uint64(255)).astype(np.int64), minlength=256) & 1
                parities.append(np.packbits(bits.astype(np.uint8)).view(np.int64))
                spread.append(float(steps.mean()) if n else 0.0)
            parity = np.stack(parities) if parities else np.empty((0, 4), np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(2),
                    pa.array(sizes, pa.int32()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.uint64), *prefixes]).view(np.int64))),
                    *[pa.array(parity[:, i]) for i in range(4)],
                    pa.array(spread, pa.float32()),
                ],
                names=["doc_id", "text_hash", "n", "digest", "prefix", "p0", "p1", "p2", "p3", "spread"],
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, text_hash long, n int, digest binary, prefix array<long>, p0 long, p1 long, p2 long, p3 long, spread float"
    return docs.select(doc_id, text, F.xxhash64(text)).mapInArrow(tidy(describe), schema)


def _can_reach(a: str, b: str, least: tuple[int, int]) -> Column:
    """Whether the sizes and parities of two classes allow the threshold."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    overlap = F.ceil((n + m) * least[0] / (least[0] + least[1]) - 1e-9)
    differing = sum((F.bit_count(F.col(f"{a}.p{i}").bitwiseXOR(F.col(f"{b}.p{i}"))) for i in range(4)), F.lit(0))
    return (F.least(n, m) * least[1] >= F.greatest(n, m) * least[0]) & (differing <= n + m - 2 * overlap)


def _linked(pairs: DataFrame, classes: DataFrame, docs: DataFrame, text: str, doc_id: str, size: int, least: tuple[int, int], common: Broadcast) -> tuple[DataFrame, DataFrame]:
    """The pairs of classes ``a`` and ``b`` whose sets are similar enough, and the sets of all classes in ``pairs``."""
    needed = pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "doc_id", "digest"), "class")
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = needed.groupBy(F.shiftright(bit, 5).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(31).cast("int"))).alias("bits")).toPandas()
    bits = np.zeros(FILTER_BITS // 32, dtype=np.int64)
    bits[words["word"].to_numpy(dtype=np.int64)] = words["bits"].to_numpy(dtype=np.int64)
    wanted = docs.sparkSession.sparkContext.broadcast(bits)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(0).to_numpy(zero_copy_only=False)
            batch = batch.filter(pa.array((wanted.value[place >> 5] >> (place & 31)) & 1 == 1))
            found = list(shingle_sets(batch.column(1), size, common.value[0]))
            ends = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.uint64), *found]).view(np.int64)
            digests = [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in found]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))], names=["digest", "members"]
            )

    placed = docs.select(F.pmod(F.xxhash64(doc_id), F.lit(FILTER_BITS)).alias("place"), text)
    members = freeze(
        placed.mapInArrow(tidy(sets), "digest binary, members array<long>").join(needed, "digest").dropDuplicates(["class"]).select("class", "members"),
        "sets",
    )
    shared = F.size(F.array_intersect("x.members", "y.members"))
    union = F.size("x.members") + F.size("y.members") - shared
    similar = (
        pairs.join(members.alias("x"), F.col("a") == F.col("x.class"))
        .join(members.alias("y"), F.col("b") == F.col("y.class"))
        .where(shared * least[1] >= union * least[0])
        .select("a", "b")
    )
    return similar, members


def _linked_rows(part: np.ndarray, copies: np.ndarray, members: pa.ListArray, least: tuple[int, int]) -> np.ndarray:
    """For each set the number of rows (``copies`` for each other set) that it is linked with.

    Sets of two parts are compared across parts only, those of a single part with each other.
    """
    sizes = np.diff(members.offsets.to_numpy())
    known, grams = np.unique(members.flatten().to_numpy(), return_inverse=True)
    order = np.argsort(grams, kind="stable")
    owner, grams = np.repeat(np.arange(len(sizes)), sizes)[order], grams[order]
    shared = np.zeros((len(sizes), len(sizes)))
    for start in range(0, len(known), SLICE):
        low, high = np.searchsorted(grams, [start, start + SLICE])
        held = np.zeros((len(sizes), min(SLICE, len(known) - start)), dtype=np.float32)
        held[owner[low:high], grams[low:high] - start] = 1
        shared += held @ held.T
    linked = shared * least[1] >= (sizes[:, None] + sizes - shared) * least[0]
    linked &= part[:, None] != part if part.min() != part.max() else ~np.eye(len(part), dtype=bool)
    return linked @ copies


def _count_links(grouped: DataFrame, sets: DataFrame, least: tuple[int, int]) -> DataFrame:
    """``class`` and ``others``: how many rows with other sets each class of ``grouped`` is linked with, if any."""
    parts = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("classes")).where("classes > 1")
    part = F.pmod(F.xxhash64("class"), F.col("parts")).cast("int")
    cells = (
        grouped.join(parts.select("group", F.ceil(F.col("classes") / PART_CLASSES).cast("int").alias("parts")), "group")
        .withColumn("part", part)
        .join(sets, "class")
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("group", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"), "part", "class", "copies", "members")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, held = None, []

        def counted() -> pa.RecordBatch:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            others = _linked_rows(rows["part"].to_numpy(), rows["copies"].to_numpy(), rows["members"], least)
            return pa.RecordBatch.from_arrays([rows["class"], pa.array(others, pa.int64())], names=["class", "others"])

        for batch in batches:
            keys = np.stack([batch[name].to_numpy() for name in ("group", "low", "high")], axis=1)
            edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            done = []
            for start, end in zip(edges, edges[1:]):
                if end > start:
                    key = tuple(keys[start].tolist())
                    if held and key != cell:
                        done.append(counted())
                        held = []
                    cell = key
                    held.append(batch.slice(start, end - start))
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if held:
            yield counted()

    key = ("group", "low", "high")
    found = cells.repartition(*key).sortWithinPartitions(*key).mapInArrow(tidy(count), "class long, others long")
    return found.groupBy("class").agg(F.sum("others").alias("others"))


def similar_groups(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    size: int = 5,
    least: tuple[int, int] = (8, 10),
    cells: int = CELLS,
    count_links: bool = True,
) -> DataFrame:
    """For each row of ``docs`` the group of documents that links lead to.

    A document's set holds its distinct runs of ``size`` words (:func:`brook.llm.words.shingle_sets`);
    two documents are linked when the shared part of their sets is at least ``least`` (a fraction) of
    both together. Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the smallest
    ``doc_id`` that links lead to, its own included), ``text_hash`` (xxhash64 of the text), ``kept``, which is
    true for the document that has the smallest identifier of its group, and with ``count_links`` also ``n_links``,
    the number of other rows that the document is linked with.

    Texts that are null or without words are linked with nothing. Rows with equal sets are linked.
    Repeated rows each get a result. Null identifiers are never the smallest unless all are null.
    """
    small_batches(docs)
    common = docs.sparkSession.sparkContext.broadcast(_commonness(docs, text, size, cells))
    described = freeze(_described(docs, text, doc_id, size, least, common), "described")
    rest = ("n", "prefix", "p0", "p1", "p2", "p3", "spread")
    classes = freeze(
        described.where("n > 0")
        .groupBy("digest")
        .agg(
            F.min(F.struct(F.col("doc_id").isNull().alias("absent"), "doc_id", "text_hash")).alias("least"),
            F.count(F.lit(1)).alias("copies"),
            *[F.first(c).alias(c) for c in rest],
        )
        .withColumn("doc_id", F.col("least.doc_id"))
        .withColumn("class", F.monotonically_increasing_id()),
        "classes",
    )
    postings = classes.select("class", "n", "spread", F.posexplode("prefix").alias("place", "gram"))
    holders = (
        postings.groupBy("gram")
        .agg(F.count(F.lit(1)).alias("holders"), F.max(F.struct("spread", "class")).alias("lead"))
        .where("holders > 1")
        .select("gram", F.col("lead.class").alias("lead"))
    )
    met = freeze(postings.select("gram", "class", "place").join(holders, "gram"), "met")
    traits = classes.select("class", "n", "p0", "p1", "p2", "p3")

    first = (
        met.where(F.col("class") != F.col("lead"))
        .select(F.col("class").alias("a"), F.col("lead").alias("b"))
        .distinct()
        .join(traits.alias("x"), F.col("a") == F.col("x.class"))
        .join(traits.alias("y"), (F.col("b") == F.col("y.class")) & _can_reach("x", "y", least))
        .select("a", "b")
    )
    links, sets = _linked(freeze(first, "pairs"), classes, docs, text, doc_id, size, least, common)
    groups = connected_components(freeze(links, "links"))

    sides = freeze(
        met.drop("lead")
        .join(traits, "class")
        .join(groups, F.col("class") == F.col("node"), "left")
        .select("gram", "class", "place", "n", "p0", "p1", "p2", "p3", F.coalesce("component", "class").alias("group")),
        "sides",
    )
    x, y = sides.alias("x"), sides.alias("y")
    behind = 1 + F.least(F.col("x.n") - F.col("x.place"), F.col("y.n") - F.col("y.place")) - 1
    position = behind * (least[0] + least[1]) >= (F.col("x.n") + F.col("y.n")) * least[0]
    apart = (F.col("x.gram") == F.col("y.gram")) & (F.col("x.group") < F.col("y.group"))
    second = freeze(
        x.join(y, apart & position & _can_reach("x", "y", least)).select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct(),
        "pairs",
    )
    if not second.isEmpty():
        more, more_sets = _linked(second, classes, docs, text, doc_id, size, least, common)
        groups = connected_components(groups.toDF("a", "b").union(more))
        sets = sets.union(more_sets.join(sets.select("class"), "class", "left_anti"))

    named = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        "digest", "least", "class", "copies", F.coalesce("component", "class").alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("least").alias("stays"))
    by_digest = named.join(smallest, "group").select("digest", "stays", "class", "copies")
    n_links = []
    if count_links:
        by_digest = by_digest.join(_count_links(named.select("group", "class", "copies"), sets, least), "class", "left")
        n_links = [(F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links")]
    stays = F.col("doc_id").eqNullSafe(F.col("stays.doc_id")) & (F.col("text_hash") == F.col("stays.text_hash"))
    return described.select("doc_id", "text_hash", "n", "digest").join(by_digest, "digest", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("stays.doc_id")).otherwise(F.col("doc_id")).alias("component_id"),
        "text_hash",
        (F.col("stays").isNull() | stays).alias("kept"),
        *n_links,
    )


def drop_similar(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", **options) -> DataFrame:
    """``docs`` with one document of each group that :func:`similar_groups` finds, that with the smallest identifier.

    Texts without words all stay. Repeated rows stay or go together.
    """
    groups = similar_groups(docs, text=text, doc_id=doc_id, count_links=False, **options)
    gone = groups.where("not kept").select(F.col("doc_id").alias("_gone"), F.col("text_hash").alias("_hash")).distinct()
    same = F.col(doc_id).eqNullSafe(F.col("_gone")) & (F.xxhash64(text) == F.col("_hash"))
    return docs.join(gone, same, "left_anti")
