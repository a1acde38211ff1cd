"""Mixing sources to target weights.

The documents of a source are laid out as one line of words in a seeded random order, and the line
is repeated as often as the mix needs. A source with a target of T words gives the first T words of
its line, cut into blocks. How many of its blocks go to each output shard is drawn exactly, by a
splitting tree: the blocks of all sources are divided between the two halves of the shards by a
multivariate hypergeometric draw, then each half between its halves, down to single shards. Every
shard takes that many blocks from a random permutation of the source's blocks, so blocks are
disjoint and none is left over, and orders its documents anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from math import gcd

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brook.llm.frames import freeze, tucked, untucked, word_count

ADDED = ("size", "source_size", "target", "taken", "draws")

#: Random parts that a source's documents are numbered in, so that no task sees a whole source.
SLOTS = 4096

#: Shards that even a small mix is dealt to, and blocks that each of them gets at least.
LEAST_SHARDS = 16
LEAST_BLOCKS = 16


def mix_targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int) -> list[float]:
    """Words that each source gives: all words shared by weight, none above ``max_repeats`` times its size.

    What a source can't give is shared among the others by weight until none is above its limit.
    """
    targets = [0.0] * len(sizes)
    open_ = [i for i, size in enumerate(sizes) if size > 0]
    left = float(sum(sizes))
    while open_:
        total = sum(weights[i] for i in open_)
        full = [i for i in open_ if left * weights[i] / total >= max_repeats * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = left * weights[i] / total
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in set(full)]
    return targets


@lru_cache(maxsize=4)
def shard_blocks(blocks: tuple[int, ...], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) that go to each shard (rows), by the splitting tree."""
    out = np.zeros((shards, len(blocks)), dtype=np.int64)
    nodes = [(0, shards, np.array(blocks, dtype=np.int64))]
    while nodes:
        low, high, have = nodes.pop()
        if high - low == 1:
            out[low] = have
            continue
        middle = (low + high) // 2
        draw = int(have.sum()) * (middle - low) // (high - low)
        rng = np.random.default_rng([seed, low, high])
        left = rng.multivariate_hypergeometric(have, draw, method="marginals") if draw else np.zeros_like(have)
        nodes += [(low, middle, left), (middle, high, have - left)]
    return out


def _permuted(block: np.ndarray, blocks: int, seed: int) -> np.ndarray:
    """Where each of ``blocks`` block numbers stands in a seeded permutation."""
    rng = np.random.default_rng([seed, blocks])
    factor = int(rng.integers(1, blocks + 1))
    while gcd(factor, blocks) != 1:
        factor += 1
    return (block * factor + int(rng.integers(0, blocks))) % blocks


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    shard_words: int = 1 << 27,
    block_words: int = 1 << 14,
    seed: int = 0,
) -> DataFrame:
    """All rows of ``docs`` with the part that each plays in the mix.

    The sources, ordered by code point with null last, weigh ``weights`` in turn. The mix has as many
    words as ``docs``. Adds (replacing input columns of those names):

    - ``size``: words of the text, 0 for null; ``source_size``: words of its source;
    - ``target``: words the mix takes from its source, at most ``max_repeats`` times ``source_size``;
    - ``taken``: words it takes from this document, repeats counted. Per source these add up to the
      target, rounded: documents are taken whole but for the last one of each source;
    - ``draws``: an array with an entry for each copy in the mix: ``copy``, ``words``, and its ``shard``.

    A shard has about ``shard_words`` words, made of blocks of ``block_words``. Both are smaller where the mix
    would otherwise have fewer than ``LEAST_SHARDS`` shards, or a shard fewer than ``LEAST_BLOCKS`` blocks.

    The result depends on ``seed`` and the rows only, not on how they are partitioned. Documents
    without words take no part. One row per source passes through the driver.
    """
    # Both parts of a source's key are never null, so that one shuffle serves the join and the window below.
    key = ["name", "absent", "slot"]
    order = F.xxhash64(F.lit(seed), F.col("id"))
    sized = (
        tucked(docs, text, doc_id, source=source)
        .withColumn("size", word_count(F.col("text")))
        .withColumn("order", order)
        .withColumn("text_hash", F.xxhash64("text"))
        .withColumn("name", F.coalesce(F.col("source").cast("string"), F.lit("")))
        .withColumn("absent", F.col("source").isNull())
        .withColumn("slot", F.pmod("order", F.lit(SLOTS)))
    )
    slots = freeze(sized.groupBy(*key).agg(F.sum("size").alias("slot_size")), "mix")
    totals = slots.groupBy("absent", "name").agg(F.sum("slot_size")).orderBy("absent", "name").collect()
    sizes = [row[2] for row in totals]
    targets = mix_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], max_repeats)
    quotas = [round(t) for t in targets]
    shards = max(LEAST_SHARDS, -(-sum(quotas) // shard_words))
    block_words = max(1, min(block_words, sum(quotas) // (shards * LEAST_BLOCKS)))
    blocks = tuple(-(-q // block_words) for q in quotas)
    sources = docs.sparkSession.createDataFrame(
        [(*row[:2], i, size, target, quota) for i, (row, size, target, quota) in enumerate(zip(totals, sizes, targets, quotas, strict=True))],
        "absent boolean, name string, index int, source_size long, target double, quota long",
    )
    before = Window.partitionBy("name", "absent").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slots.withColumn("slot_start", F.coalesce(F.sum("slot_size").over(before), F.lit(0))).join(sources, ["name", "absent"])

    @F.pandas_udf("array<int>")
    def shards_of(index: pd.Series, numbers: pd.Series) -> pd.Series:
        ends = shard_blocks(blocks, shards, seed).cumsum(axis=0)
        counts = numbers.map(len).to_numpy()
        flat = np.concatenate([np.empty(0, np.int64), *numbers]).astype(np.int64)
        owner = np.repeat(index.to_numpy(), counts)
        found = np.zeros(len(flat), np.int32)
        for i in np.unique(owner):
            mine = owner == i
            place = _permuted(flat[mine], blocks[i], seed)
            found[mine] = np.searchsorted(ends[:, i], place, side="right")
        return pd.Series(np.split(found, counts.cumsum()[:-1]) if len(counts) else [], dtype=object)

    earlier = Window.partitionBy(*key).orderBy("order", "id", "size", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.join(starts, key).withColumn("start", F.col("slot_start") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    copies = F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(max_repeats - 1)),
            lambda copy: F.struct(
                copy.alias("copy"),
                F.least(F.col("size"), F.col("quota") - copy * F.col("source_size") - F.col("start")).alias("words"),
                F.floor((copy * F.col("source_size") + F.col("start")) / block_words).alias("block"),
            ),
        ),
        lambda c: c["words"] > 0,
    )
    return (
        placed.withColumn("copies", copies)
        .withColumn("shards", shards_of("index", F.col("copies.block")))
        .select(
            *untucked([c for c in docs.columns if c.lower() not in ADDED], text),
            "size",
            "source_size",
            "target",
            F.aggregate("copies", F.lit(0).cast("long"), lambda sum_, c: sum_ + c["words"]).alias("taken"),
            F.zip_with(
                "copies",
                "shards",
                lambda c, shard: F.struct(c["copy"].alias("copy"), c["words"].alias("words"), shard.alias("shard")),
            ).alias("draws"),
        )
    )


def mixed_documents(plan: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 0, whole: bool = False) -> DataFrame:
    """The documents of the mix: a row for each copy that ``plan`` (from :func:`plan_mix`) draws.

    Has the planned documents' own columns, ``shard`` and ``position`` (sort a shard by it to read it
    in random order). A copy of which the mix takes only a part keeps its first words. With ``whole`` no text is cut:
    such a copy is taken whole or left out, whichever ends nearer to the target of its source.
    """
    own = [c for c in plan.columns if c not in ADDED]
    between = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    part = F.array_join(F.slice(F.split(text, between), F.lit(1), F.col("_draw.words").cast("int")), "")
    drawn = plan.withColumn("_draw", F.explode("draws"))
    if whole:
        drawn, part = drawn.where(2 * F.col("_draw.words") >= F.col("size")), F.col(text)
    return drawn.select(
        *[F.when(F.col("_draw.words") < F.col("size"), part).otherwise(F.col(c)).alias(c) if c == text else F.col(f"`{c}`") for c in own if c not in ("shard", "position")],
        F.col("_draw.shard").alias("shard"),
        F.xxhash64(F.lit(seed), "_draw.shard", "_draw.copy", doc_id, text).alias("position"),
    )


def in_mixed_order(mixed: DataFrame) -> DataFrame:
    """The rows of :func:`mixed_documents` in the order to read them in: shard by shard, each in random order.

    Every shard is dealt out in 256 ranges of ``position``, so that no task holds a whole one.
    """
    return mixed.repartition("shard", F.shiftright("position", 56)).sortWithinPartitions("shard", "position")
