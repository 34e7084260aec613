"""Mixing sources of text to target weights.

Every source is cut into blocks of documents in a pseudo-random order.  A source's
target is met by whole passes over its blocks and a last, partial pass over some of
them.  A splitting tree deals the block draws among the output shards: at each node
the draws of every source are split in two by a multivariate hypergeometric draw, so
all quotas stay exact and every shard gets its own mixture.  Each shard then takes
its disjoint blocks and shuffles their documents.

What reaches the driver are block totals: at most `BLOCKS` for each source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import WORD, read, whole_text

# Blocks per source.  A source is taken to within its smallest block left over.
BLOCKS = 512


def fill_targets(sizes: list[int], weights: list[float], total: float, most: float) -> list[float]:
    """Share ``total`` by weight, no share above ``most`` times its size.

    What a capped source leaves is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    open_ = set(range(len(sizes)))
    rest = total
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] >= most * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = most * sizes[i]
            rest -= targets[i]
            open_.remove(i)
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal ``quotas`` (draws by source) among ``shards``: one row per shard.

    Each half of the tree gets draws in proportion to its shards, their sources by a
    multivariate hypergeometric draw without replacement.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    n = int(quotas.sum()) * left // shards
    taken = rng.multivariate_hypergeometric(quotas, n, method="marginals")
    return np.vstack([split_quotas(taken, left, rng),
                      split_quotas(quotas - taken, shards - left, rng)])


def choose_blocks(blocks: list[tuple[int, int]], target: float) -> list[int]:
    """Blocks to draw, in order, from (block, size) so that their sizes come near ``target``.

    Whole passes first; the last pass takes each block that still fits, then one more
    if that comes nearer.
    """
    size = sum(s for _, s in blocks)
    if not size:
        return []
    passes = int(target // size)
    drawn = [b for _ in range(passes) for b, _ in blocks]
    rest, left = target - passes * size, []
    for b, s in blocks:
        if s <= rest:
            drawn.append(b)
            rest -= s
        else:
            left.append((s, b))
    if left and min(left)[0] < 2 * rest:
        drawn.append(min(left)[1])
    return drawn


def _place(id_col: str, source_col: str, seed: int) -> list:
    """A document's source and its block there; rows that repeat an id share them."""
    block = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(BLOCKS)).cast("int")
    return [F.col(source_col).alias("source"), block.alias("block")]


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows``, which have ``source`` and ``block``, with what `plan_mixture` says of them."""
    # One row per block of each source: bounded, so safe to broadcast.
    return rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("from_source"))
                     & (F.col("block") == F.col("from_block")))


def plan_mixture(rows: DataFrame, weigh: Callable[[int], float], share: float = 1.5,
                 most: float = 2.0, shards: int = 64, seed: int = 0) -> DataFrame:
    """How often and for which output shards each block is drawn.

    ``rows`` has ``source``, ``block`` and ``size``; see `mix_sources` for the rest.
    """
    totals: dict[str | None, list[tuple[int, int]]] = {}
    for source, block, size in sorted(
            rows.groupBy("source", "block").agg(F.sum("size")).collect(),
            key=lambda r: (r[0] is None, r[0] or "", r[1])):
        totals.setdefault(source, []).append((block, size))
    sources = list(totals)
    sizes = [sum(s for _, s in totals[x]) for x in sources]
    targets = fill_targets(sizes, [weigh(i) for i in range(len(sources))],
                           share * sum(sizes), most)

    rng = np.random.default_rng(seed)
    drawn = []
    for source, target in zip(sources, targets):
        order = [totals[source][i] for i in rng.permutation(len(totals[source]))]
        drawn.append(choose_blocks(order, target))
    quotas = split_quotas(np.array([len(d) for d in drawn], dtype=np.int64), shards, rng) \
        if sources else np.zeros((shards, 0), dtype=np.int64)
    plan = []
    for k, source in enumerate(sources):
        shard_of: dict[int, list[int]] = {b: [] for b, _ in totals[source]}
        for block, shard in zip(drawn[k], np.repeat(np.arange(shards), quotas[:, k]).tolist()):
            shard_of[block].append(shard)
        plan += [(source, b, sizes[k], targets[k], s) for b, s in shard_of.items()]
    return rows.sparkSession.createDataFrame(
        plan, "from_source string, from_block int, source_size long, target double, draws array<int>")


def _sizes(docs: DataFrame, seed: int, id_col: str, text_col: str, source_col: str) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"), *_place(id_col, source_col, seed),
        F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size")).checkpoint()


def mix_sources(docs: DataFrame, weigh: Callable[[int], float], share: float = 1.5,
                most: float = 2.0, shards: int = 64, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Which documents a mixture takes, how often and for which output shard.

    ``weigh(i)`` is the weight of the i-th source by code point, null last; the mixture
    has ``share`` times the words of all documents and no source above ``most`` (a whole
    number) times its own.  Returns one row per input row: ``id_col``, ``size`` (words;
    null text: 0), ``source_size``, ``target``, ``taken`` (words taken, repeats counted)
    and ``draws``, an array with the output shard of each copy, empty if none is taken.
    The same rows and seed give the same mixture, however they are partitioned.  Rows
    that repeat an id fall into one block.  An empty table gives an empty result.
    """
    rows = _sizes(docs, seed, id_col, text_col, source_col)
    return _with_plan(rows, plan_mixture(rows, weigh, share, most, shards, seed)).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * F.size("draws")).alias("taken"), "draws")


def write_order(docs: DataFrame, weigh: Callable[[int], float], share: float = 1.5,
                most: float = 2.0, shards: int = 64, seed: int = 0, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The rows of the mixture of `mix_sources`: ``docs`` repeated as drawn, shuffled in each shard.

    Every row is drawn for itself, also where rows repeat an id or have none.
    """
    plan = plan_mixture(_sizes(docs, seed, id_col, text_col, source_col), weigh, share, most, shards, seed)
    whole = docs.select(F.struct(*docs.columns).alias("doc"), F.col(id_col).alias("id"),
                        *_place(id_col, source_col, seed))
    return (_with_plan(whole, plan).select("doc", "id", F.posexplode("draws").alias("copy", "shard"))
            .repartition("shard")
            .sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "id", "copy"), "id")
            .select("doc.*"))


def weight_three_one_two(i: int) -> float:
    """Weights 3, 1, 2, repeating."""
    return (3, 1, 2)[i % 3]


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed to 150 % of their words, sources weighing 3, 1, 2 in turn."""
    docs = read(spark, root, "documents", ["doc_id", "text", "source"])
    return mix_sources(docs, weight_three_one_two)
