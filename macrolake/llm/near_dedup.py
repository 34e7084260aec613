"""Near-duplicate documents by word shingles.

1. Every document gets its set of shingles and a signature of 40 minhash bytes.
2. Signatures are compared by a multi-index join.  They are split into 8 chunks of 5
   bytes.  If some chunk differs in at most one place, both signatures have the same key
   when that place is left out: there are 5 keys for each chunk.  A pair exactly at the
   similarity threshold shares no key with a probability of 1 in 44,000 at 80 % and 1 in
   1.8 million at 85 %; closer pairs are missed less often, and a much lower threshold
   needs more chunks.  Pairs whose signatures differ in more places than a pair at the
   threshold would in a million cases are not looked at further.
3. Documents connected by such pairs form a family.  A family's full shingle sets are
   brought together in blocks of bounded size, and links are confirmed on them: first with
   one block, then between documents that this has not connected.
4. Confirmed links give the components.

Documents with equal sets are represented by one of them from the second step on.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrolake.llm.common import drop_worker_cache, read, release_memory, whole_text
from macrolake.llm.components import connected_components

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNKS, PLACES = 8, 5
# Documents of a family's block; a task compares two blocks.
BLOCK = 100

_rng = np.random.default_rng(20)
_BYTES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_HASHES = _rng.integers(1, 1 << 63, CHUNKS * PLACES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = [np.uint64(pow(_BASE, k, 1 << 64)) for k in range(64)]


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Each text's sorted set of 64-bit shingle hashes, ASCII letters lowered.

    A text of fewer words has its whole sequence as one shingle; one without words, none.
    """
    ends = np.cumsum([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts).lower(), np.uint8)
    if not len(data):
        return [np.zeros(0, np.uint64)] * len(texts)
    letter = (data != 32) & ((data < 9) | (data > 13))
    apart = np.zeros(len(data) + 1, bool)
    apart[ends] = apart[0] = True
    first = np.flatnonzero(letter & (apart[:-1] | ~np.concatenate([[False], letter[:-1]])))
    last = np.flatnonzero(letter & (apart[1:] | ~np.concatenate([letter[1:], [False]]))) + 1
    # A word's hash is a polynomial over its bytes: a difference of running sums, moved to
    # the same power wherever the word stands.
    powers = np.full(len(data), _BASE, np.uint64).cumprod()
    back = np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64).cumprod()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers)])
    word = _mix((sums[last] - sums[first]) * back[first])
    count = max(len(word) - words + 1, 0)
    runs = _mix(reduce(np.add, [word[k:k + count] * _POWERS[k] for k in range(words)]))
    bounds = np.searchsorted(first, np.concatenate([[0], ends]))
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            whole = sum(int(w) * pow(_BASE, k, 1 << 64) for k, w in enumerate(word[a:b]))
            sets.append(_mix(np.array([(whole + b - a) % (1 << 64)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """`PLACES` 64-bit numbers; byte ``c`` of number ``j`` is place ``j`` of chunk ``c``."""
    least = (shingles[:, None] * _HASHES).min(axis=0)
    return (_mix(least) >> np.uint64(56)).astype(np.uint8).reshape(PLACES, CHUNKS).view(np.int64).ravel()


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    drop_worker_cache()
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            yield part, part.column(part.num_columns - 1).to_pylist()
    release_memory()


def document_signatures(texts: DataFrame, words: int) -> DataFrame:
    """``id``, ``n_shingles``, ``set_hash`` and the signature ``s0`` to ``s4`` of ``id, text``."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _batches(batches):
            sets = shingle_sets(found, words)
            signed = np.array([signature(s) if len(s) else np.zeros(PLACES, np.int64) for s in sets])
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 *[pa.array(signed[:, j]) for j in range(PLACES)]],
                ["id", "n_shingles", "set_hash", *[f"s{j}" for j in range(PLACES)]])

    return texts.mapInArrow(sign, "id bigint, n_shingles bigint, set_hash binary, "
                            + ", ".join(f"s{j} bigint" for j in range(PLACES)))


def _places(chunk: int) -> list[Column]:
    """The bytes of one chunk of a signature."""
    return [F.shiftrightunsigned(F.col(f"s{j}"), 8 * chunk).bitwiseAND(255) for j in range(PLACES)]


def chunk_keys(signed: DataFrame, left_out: range) -> DataFrame:
    """``signed`` with a row for each chunk and each place of ``left_out``.

    ``bucket`` is a hash of the chunk's other places.
    """
    keys = F.array(*[
        F.xxhash64(F.lit(c), F.lit(j), *[p for k, p in enumerate(_places(c)) if k != j])
        for c in range(CHUNKS) for j in left_out])
    return signed.select("*", F.explode(keys).alias("bucket"))


def most_errors(percent: int) -> int:
    """The places in which signatures of sets that are ``percent`` similar differ at most.

    Such a pair differs in more with a probability below one in a million.
    """
    n, same = CHUNKS * PLACES, percent / 100
    chance = [comb(n, k) * (1 - same) ** k * same ** (n - k) for k in range(n + 1)]
    return next(k for k in range(n + 1) if sum(chance[k + 1:]) < 1e-6)


def _errors() -> Column:
    """In how many places the signatures ``x`` and ``y`` differ, by the low six bits of each.

    Adding 63 to a byte below 64 sets its seventh bit unless it is zero.
    """
    return reduce(Column.__add__, [
        F.bit_count((F.col(f"x.s{j}").bitwiseXOR(F.col(f"y.s{j}")).bitwiseAND(0x3F3F3F3F3F3F3F3F)
                     + 0x3F3F3F3F3F3F3F3F).bitwiseAND(0x4040404040404040)) for j in range(PLACES)])


def candidate_families(signed: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``component`` of all ids that any pair of near signatures connects."""
    near = ((F.col("x.n_shingles") * 100 >= F.col("y.n_shingles") * percent)
            & (F.col("y.n_shingles") * 100 >= F.col("x.n_shingles") * percent)
            & (_errors() <= most_errors(percent)))

    # First each bucket's documents with its smallest id alone: this joins most of a large
    # group of near copies at a cost in proportion to its size.
    some = chunk_keys(signed, range(1))
    hubs = (some.groupBy("bucket").agg(F.min("id").alias("hub"), F.count("*").alias("n"))
            .filter("n > 1").select("bucket", "hub").checkpoint())
    stars = some.join(hubs, "bucket").filter("id <> hub").select("id", "hub").distinct()
    pairs = (stars.join(signed.alias("x"), "id")
             .join(signed.select("id", "n_shingles", *[f"s{j}" for j in range(PLACES)]).alias("y"),
                   F.col("hub") == F.col("y.id"))
             .filter(near)
             .select(F.col("x.id").alias("a"), F.col("hub").alias("b")))
    families = connected_components(pairs)

    # Then every pair that shares a key and is not yet connected.
    labelled = signed.join(families, signed["id"] == families["node"], "left").select(
        *signed.columns, F.coalesce("component", "id").alias("family"))
    keyed = chunk_keys(labelled, range(PLACES)).drop("id", "set_hash")
    more = keyed.alias("x").join(
        keyed.alias("y"), (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.family") < F.col("y.family")) & near).select(
            F.col("x.family").alias("a"), F.col("y.family").alias("b"))
    joined = connected_components(more)
    grown = families.join(joined.select(F.col("node").alias("component"), F.col("component").alias("into")),
                          "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    return grown.union(joined).distinct().checkpoint()


def _links(first: list[np.ndarray], second: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Index pairs of sets with 100 * intersection >= percent * union, by exact counting."""
    sets = first + (second or [])
    values, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1
    _, column = np.unique(column[shared], return_inverse=True)
    row, n = row[shared], len(first)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((n, len(second or first)), np.float64)
    width = 8192
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        present = np.zeros((len(sets), width), np.float32)
        present[row[a:b], column[a:b] - start] = 1
        both += present[:n] @ (present[n:] if second else present).T
    union = sizes[:n, None] + sizes[n if second else 0:][None, :] - both
    found = np.argwhere(100 * both >= percent * union)
    return found if second else found[found[:, 0] < found[:, 1]]


def _forest(pairs: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Of ``pairs`` among ``n`` items, as many as connect the same items."""
    root = list(range(n))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    kept = []
    for a, b in pairs.tolist():
        x, y = find(a), find(b)
        if x != y:
            root[max(x, y)] = min(x, y)
            kept.append((a, b))
    return kept


def _links_of_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of parts with linked documents, as many as connect them in two blocks.

    ``sets`` has each document's ``id``, ``family``, ``part``, ``block`` and ``shingles``, and
    in ``others`` the blocks of its family that its own is compared with.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "id"])
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
        n = int((rows["block"] == rows["low"]).sum())
        across = bool((rows["low"] != rows["high"]).iloc[0])
        if across and n in (0, len(sets)):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        pairs = _links(sets[:n], sets[n:] if across else None, percent)
        parts, part = np.unique(rows["part"].to_numpy(), return_inverse=True)
        kept = _forest(part[pairs + [0, n if across else 0]], len(parts))
        return pd.DataFrame(parts[np.array(kept, np.int64).reshape(-1, 2)], columns=["a", "b"])

    return (sets.withColumn("other", F.explode("others"))
            .select("id", "family", "part", "block", F.least("block", "other").alias("low"),
                    F.greatest("block", "other").alias("high"), "shingles")
            .groupBy("family", "low", "high").applyInPandas(compare, "a bigint, b bigint"))


def _spread(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def _range(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def confirmed_links(texts: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs ``a, b`` that connect all documents of a family linked on their full sets.

    Each block of a family is compared with itself and with the first block, which connects
    most of a large group of near copies.  Then the documents outside the family's largest
    part are compared with all others.  So neither the pairs nor the copies of sets grow with
    the square of such a group.
    """
    sizes = (families.groupBy("component").count().filter(F.col("count") > BLOCK)
             .select("component", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).checkpoint())
    members = families.join(sizes, "component", "left").select(
        F.col("node").alias("id"), F.col("component").alias("family"),
        F.coalesce("blocks", F.lit(1)).alias("blocks"))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, found in _batches(batches):
            sets = pa.array([s.tobytes() for s in shingle_sets(found, words)], pa.binary())
            yield pa.RecordBatch.from_arrays([*rows.columns[:-1], sets], ["id", "family", "blocks", "shingles"])

    sets = (texts.join(members, "id").select("id", "family", "blocks", "text")
            .mapInArrow(gather, "id bigint, family bigint, blocks int, shingles binary").checkpoint())
    first = sets.withColumn("part", F.col("id")).withColumn("block", _spread(F.col("blocks"))).withColumn(
        "others", F.when(F.col("block") == 0, _range(F.col("blocks"))).otherwise(F.array(F.lit(0), "block")))
    found = connected_components(_links_of_blocks(first, percent).checkpoint())

    large = (members.filter("blocks > 1").join(found, F.col("id") == F.col("node"), "left")
             .select("id", "family", F.coalesce("component", "id").alias("part")).checkpoint())
    # Blocks of the documents outside the largest part come first, then those of that part.
    outside = (large.groupBy("family", "part").count().groupBy("family")
               .agg(F.max(F.struct("count", "part")).alias("most"), F.sum("count").alias("n"))
               .filter("n > most.count")
               .select("family", F.col("most.part").alias("largest"),
                       F.ceil((F.col("n") - F.col("most.count")) / BLOCK).cast("int").alias("outer"),
                       F.ceil(F.col("most.count") / BLOCK).cast("int").alias("inner")))
    outer, inner, within = F.col("outer"), F.col("inner"), F.col("part") == F.col("largest")
    placed = large.join(outside, "family").select(
        "id", "part", F.when(within, outer + _spread(inner)).otherwise(_spread(outer)).alias("block"),
        F.when(within, _range(outer)).otherwise(_range(outer + inner)).alias("others"))
    rest = _links_of_blocks(sets.select("id", "family", "shingles").join(placed, "id"), percent)
    return found.filter("node <> component").select(
        F.col("node").alias("a"), F.col("component").alias("b")).union(rest)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """The near-duplicate component of each document.

    Documents are linked if ``100 * intersection >= percent * union`` of their sets of
    ``words``-word shingles.  Returns per row: ``id_col`` (a whole number), ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (it is that id).
    Texts that are null, empty or without words are linked with nothing.  Rows that repeat
    an id are treated as one document with the texts of both.  Other columns are ignored;
    an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.encode(whole_text(text_col), "utf-8").alias("text"))
    signed = document_signatures(texts, words).checkpoint()
    places = [f"s{j}" for j in range(PLACES)]
    # Equal sets have equal signatures, so any row's will do.
    classes = (signed.filter("n_shingles > 0").groupBy("set_hash", "n_shingles", *places)
               .agg(F.min("id").alias("id")).checkpoint())
    families = candidate_families(classes, percent)
    components = connected_components(confirmed_links(texts, families, words, percent).checkpoint())
    classes = classes.join(components, classes["id"] == components["node"], "left").select(
        "set_hash", F.coalesce("component", "id").alias("component_id")).checkpoint()
    return signed.join(classes, "set_hash", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.coalesce("component_id", "id").alias("component_id")).withColumn(
            "kept", F.col(id_col) == F.col("component_id"))


def document_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its component of texts that share 85 % of their shingles."""
    return near_duplicates(read(spark, root, "documents", ["doc_id", "text"]), percent=85)
