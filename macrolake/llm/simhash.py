"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

A fingerprint has 64 bits, each the majority over a text's word shingles.  Fingerprints
that differ in at most a few bits are found with vantage-point trees: a node holds a
fingerprint and a radius, and parts the others into those within the radius and those
outside.  By the triangle inequality, only fingerprints near the boundary can have a
partner on its other side; they visit it as well.

Distances between unrelated fingerprints crowd around 32 bits, where bounds on whole
fingerprints prune little.  So there is a tree for each of several parts of the bits: if
there are more than half as many parts as bits may differ, some part of a linked pair
differs in one bit at most, and only the fingerprints right at a boundary cross it.

The upper levels of a tree, made from a sample, cut the table into shards of some 16,000
fingerprints that are searched apart; the lower levels are made within a shard.  The
sample only decides how even the shards are: every link is found in any case.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import read, whole_text
from macrolake.llm.components import connected_components, least_connected

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42
BITS = 64
# Bytes of a text hashed at once.
BLOCK_BYTES = 1 << 20
# One fingerprint in so many is sampled for the upper levels, and at most so many in all
# (8 MB); a shard holds about so many of the sample.
SAMPLE_ONE_IN, MOST_SAMPLED, SHARD_SAMPLE = 256, 1_000_000, 64
# Fingerprints that are compared pair by pair at the end of a branch.
BUCKET = 256

_SPACE = re.compile(rb"[\x20\x09-\x0d]")


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in blocks of bounded size, cut between words."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + BLOCK_BYTES)
        end = cut.start() if cut else len(text)
        yield text[start:end].lower().split()
        start = end


def fingerprint(text: bytes, words: int) -> int:
    """The SimHash of a UTF-8 text over its ``words``-word shingles, repeats included.

    ASCII letters are lowered.  A text of fewer words is one shingle; one without, zero.
    """
    from xxhash import xxh64_intdigest

    counts, n, kept = np.zeros(BITS, np.int64), 0, []
    for block in _word_blocks(text):
        kept += block
        ends = np.cumsum([len(w) + 1 for w in kept]).tolist()
        joined = b" ".join(kept)
        hashes = [xxh64_intdigest(joined[a:b - 1], SEED)
                  for a, b in zip([0, *ends], ends[words - 1:])]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little")
            counts += bits.sum(axis=0, dtype=np.int64)
            n += len(hashes)
            kept = kept[len(hashes):]
    if not n:
        return xxh64_intdigest(b" ".join(kept), SEED) if kept else 0
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def document_fingerprints(docs: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``id`` and ``fingerprint``, a signed 64-bit number, of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [fingerprint(t.as_py(), words) for t in rows.column(1).cast(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.array(found, np.uint64).view(np.int64))],
                ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col)).mapInArrow(
        sign, "id bigint, fingerprint bigint")


def bit_parts(most: int) -> list[int]:
    """Masks that part the bits so that ``most`` errors leave a part with one at most."""
    edges = np.linspace(0, BITS, most // 2 + 2).astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


class VantageTree:
    """Parts fingerprints by their distance, on the bits of ``mask``, to vantage points.

    Partners may differ in one bit of the mask.  A leaf holds about ``size`` of the
    ``points`` that the tree was made from, or more if they are too close to be parted.
    """

    def __init__(self, points: np.ndarray, mask: int, size: int) -> None:
        self.mask, self.size = np.uint64(mask), size
        self.leaves = 0
        self.root = self._grow(points)

    def _distance(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)

    def _grow(self, points: np.ndarray) -> tuple | int:
        if len(points) > self.size:
            vantage = points[len(points) // 2]
            distance = self._distance(points, vantage)
            radius = int(np.median(distance))
            if radius == distance.max():
                radius -= 1
            inside = distance <= radius
            crossing = np.count_nonzero(distance == radius)
            # A dense group would cross every boundary; it stays together instead.
            if inside.any() and crossing < 0.7 * len(points):
                return vantage, radius, self._grow(points[inside]), self._grow(points[~inside])
        self.leaves += 1
        return self.leaves - 1

    def route(self, points: np.ndarray, visiting: np.ndarray
              ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Leaf, indexes of ``points`` that belong into or visit it, and which of them visit.

        Of two partners at least one visits the leaf that the other belongs to, unless
        both are ``visiting`` from elsewhere.
        """
        stack = [(self.root, np.arange(len(points)), visiting)]
        while stack:
            node, at, visits = stack.pop()
            if not len(at):
                continue
            if isinstance(node, int):
                yield node, at, visits
                continue
            vantage, radius, inner, outer = node
            distance = self._distance(points[at], vantage)
            inside = distance <= radius
            # From inside, all at the boundary look for partners outside; from outside,
            # only visitors do, as the others are found by those that come to them.
            leaving = distance == radius
            entering = visits & (distance == radius + 1)
            stack.append((inner, at[inside | entering], visits[inside | entering]))
            stack.append((outer, at[~inside | leaving], (visits | inside)[~inside | leaving]))


def links_within(points: np.ndarray, visiting: np.ndarray, most: int) -> np.ndarray:
    """Index pairs that connect all points at most ``most`` bits apart.

    Points that both visit are not compared.  Links are thinned after every block, so a
    dense group takes no more memory than others.
    """
    found = [np.zeros((0, 2), np.int64)]
    home = np.flatnonzero(~visiting)
    for first in range(0, len(home), BUCKET):
        block = home[first:first + BUCKET]
        pairs = np.argwhere(np.bitwise_count(points[block, None] ^ points) <= most)
        pairs[:, 0] = block[pairs[:, 0]]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
        if len(pairs):
            to = least_connected(pairs, len(points))
            apart = np.flatnonzero(to != np.arange(len(points)))
            found.append(np.stack([apart, to[apart]], axis=1))
    return np.concatenate(found)


def fingerprint_links(classes: DataFrame, most: int) -> DataFrame:
    """Pairs ``a, b`` of ids that connect all fingerprints at most ``most`` bits apart.

    ``classes`` has an ``id`` for each distinct ``fingerprint``.
    """
    one_in = max(SAMPLE_ONE_IN, classes.count() // MOST_SAMPLED)
    sample = np.array([r[0] for r in classes.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(one_in)) == 0)
                       .select("fingerprint").limit(2 * MOST_SAMPLED).collect()], np.int64)
    masks = bit_parts(most)
    trees = [VantageTree(np.sort(sample).view(np.uint64), mask, SHARD_SAMPLE) for mask in masks]

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            points = rows.column(1).to_numpy().view(np.uint64)
            for part, tree in enumerate(trees):
                for leaf, at, visits in tree.route(points, np.zeros(len(points), bool)):
                    found = rows.take(pa.array(at))
                    yield pa.RecordBatch.from_arrays(
                        [*found.columns, pa.array(visits), pa.array(np.full(len(at), part, np.int32)),
                         pa.array(np.full(len(at), leaf, np.int32))],
                        ["id", "fingerprint", "visits", "part", "leaf"])

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        ids, visits = rows["id"].to_numpy(), rows["visits"].to_numpy()
        points = rows["fingerprint"].to_numpy().view(np.uint64)
        tree = VantageTree(points[~visits], masks[rows["part"].iloc[0]], BUCKET)
        links = [np.zeros((0, 2), np.int64)]
        for _, at, visiting in tree.route(points, visits):
            links.append(ids[at[links_within(points[at], visiting, most)]])
        return pd.DataFrame(np.unique(np.concatenate(links), axis=0), columns=["a", "b"])

    shards = classes.select("id", "fingerprint").mapInArrow(
        shard, "id bigint, fingerprint bigint, visits boolean, part int, leaf int")
    return shards.groupBy("part", "leaf").applyInPandas(search, "a bigint, b bigint")


def near_fingerprints(docs: DataFrame, words: int = 4, most: int = 4, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Each document's SimHash and the component of documents with near ones.

    Documents are linked if their fingerprints over ``words``-word shingles differ in at
    most ``most`` bits.  Returns per row: ``id_col`` (a whole number), ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest id reachable over links.  A
    text that is null or without words has the fingerprint zero, which links like any
    other.  Rows that repeat an id are kept; a row without an id gets the component of
    its fingerprint, if a row with an id has one.  Other columns are ignored; an empty
    table gives an empty result.
    """
    signed = document_fingerprints(docs, words, id_col, text_col).checkpoint()
    classes = (signed.filter("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id"))
               .select("id", "fingerprint").checkpoint())
    components = connected_components(fingerprint_links(classes, most).checkpoint())
    classes = classes.join(components, classes["id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id"))
    return signed.join(classes, "fingerprint", "left").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def document_fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the component of those within four bits."""
    return near_fingerprints(read(spark, root, "documents", ["doc_id", "text"]))
