"""The trie of all conversations' beginnings, with totals over every subtree.

The trie is built by halving depths instead of walking down turn by turn.  A block of
depths is cut in the middle.  Conversations with the same upper half meet in one node
there, which takes the smallest conversation id among them as its name.  One of them goes
on in the upper block for all of them, and the lower halves go on in a block of their own
below the named node.  All blocks of one height are halved by the same job, so a corpus
whose longest conversation has 400 turns takes nine of them.

Totals are put together the same way: each lower block's sum is grafted onto the node that
it hangs from and handed to all nodes above it within the upper block, again by halves.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrolake.llm.common import WORD

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE = ["conv_id", "depth"]


def conversation_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, an array of (role, text).

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows are kept.
    A null role or text counts as empty.
    """
    turn = F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.transform(
                "turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")))


def _step(turn: Column) -> Column:
    """A turn's digest and number of words, which stand for it in the trie."""
    mark = F.concat(F.length(turn["role"]).cast("string"), F.lit(" "), turn["role"], turn["text"])
    return F.struct(F.unhex(F.md5(mark)).alias("digest"),
                    F.regexp_count(turn["text"], F.lit(WORD)).cast("long").alias("words"))


def _halve(blocks: DataFrame, half: int) -> tuple[DataFrame, DataFrame]:
    """Cut blocks of twice ``half`` depths; also say in which nodes whole sequences end.

    A block's row has ``steps`` below the last node of ``above``, which lists the nodes at
    the top of this and all higher blocks around it.  No two rows of a block are equal.
    """
    size, top = F.size("steps"), F.element_at("above", -1)
    place = ["start", "top", "head"]
    headed = blocks.select("*", top.alias("top"), F.slice("steps", 1, half).alias("head"))
    cuts = headed.filter(size >= half).groupBy(*place).agg(
        F.min("conv_id").alias("name"), F.sum("n_convs").alias("n"), F.first("above").alias("above")
        ).checkpoint()
    upper = cuts.select(F.col("name").alias("conv_id"), F.col("n").alias("n_convs"), "start",
                        F.col("head").alias("steps"), F.array_append("above", F.col("top")).alias("above"),
                        F.lit(None).cast("binary").alias("sequence"))
    short = blocks.filter(size < half).withColumn("above", F.array_append("above", top))
    named = headed.filter(size >= half).join(cuts.select(*place, "name"), place)
    lower = named.filter(size > half).select(
        "conv_id", "n_convs", (F.col("start") + half).alias("start"),
        F.slice("steps", F.lit(half + 1), size).alias("steps"),
        F.array_append("above", F.col("name")).alias("above"), "sequence")
    ends = named.filter((size == half) & F.col("sequence").isNotNull()).select(
        "sequence", F.col("name").alias("conv_id"), (F.col("start") + half).alias("depth"))
    return upper.unionByName(short.select(*upper.columns)).unionByName(lower).checkpoint(), ends


def _subtree_sums(nodes: DataFrame, levels: int, values: list[str]) -> DataFrame:
    """``nodes`` with each of ``values`` summed over the node and all below it."""
    if not levels:
        return nodes
    sums = [F.sum(v).alias(v) for v in values]
    at = F.col("depth") - 1

    def top_of(level: int) -> Column:
        """The node at the top of the surrounding block of ``2 ** level`` depths."""
        return F.col("above")[levels - level]

    # Every node counts towards the top of each lower half that it lies in.
    halves = F.array_compact(F.array(*[
        F.when(F.shiftright(at, level).bitwiseAND(1) == 1, F.struct(
            F.lit(level).alias("level"), top_of(level).alias("conv_id"),
            F.shiftleft(F.shiftright(at, level), level).alias("depth")))
        for level in range(levels)]))
    grafts = (nodes.select(F.explode(halves).alias("to"), *values).select("to.*", *values)
              .groupBy("level", *NODE).agg(*sums).checkpoint())
    # A sum that stands at the foot of a block is due to the nodes on its way up through the
    # block: that is the foot's own way through the lower half, and from its top on upwards.
    handed = None
    for level in reversed(range(levels)):
        here = grafts.filter(F.col("level") == level).select(*NODE, *values)
        if handed is not None:
            higher = handed.join(nodes.select(*NODE, "above"), NODE).select(
                top_of(level).alias("conv_id"), (F.col("depth") - (1 << level)).alias("depth"), *values)
            here = here.union(handed).union(higher)
        handed = here.groupBy(*NODE).agg(*sums).checkpoint()
    return nodes.union(handed.select(*[
        F.col(c) if c in handed.columns else F.lit(None).cast(nodes.schema[c].dataType).alias(c)
        for c in nodes.columns])).groupBy(*NODE).agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in nodes.columns if c not in [*NODE, *values]], *sums)


def id_list_digests(members: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: the SHA-256 of its members' ids in ascending order.

    ``members`` has ``conv_id``, ``depth`` and ``member``.  A node's ids pass through one
    task in sorted order and are never held together.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([node[0]], pa.int64()), pa.array([node[1]], pa.int32()),
                 pa.array([digest.hexdigest()])], [*NODE, "ends_sha256"])

        for batch in batches:
            for *at, member in zip(*[c.to_pylist() for c in batch.columns]):
                if at == node:
                    digest.update(b",%d" % member)
                    continue
                if node is not None:
                    yield row()
                node, digest = at, hashlib.sha256(b"%d" % member)
        if node is not None:
            yield row()

    return (members.select(*NODE, "member").repartition(*NODE).sortWithinPartitions(*NODE, "member")
            .mapInArrow(digests, "conv_id bigint, depth int, ends_sha256 string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the ``turns`` of ``conversations``.

    ``conversations`` has a row for each conversation with ``conv_id``, a whole number, and
    ``turns``, an array of (role, text), as `conversation_turns` gives; other columns are
    ignored.  A node stands for ``depth`` first turns and the conversations that begin with
    them, its members.  Returns:

    - ``conv_id``, the smallest member, which names the node together with ``depth``
    - ``parent_conv_id``: the smallest member of the node one turn shorter, null at the root
    - ``n_convs``: members; ``n_children``: nodes one turn longer
    - ``n_leaves``: nodes without children in the subtree, its top included
    - ``saved_tokens``: words that need no second reading if shared beginnings are read once,
      summed over the subtree: members but one, times the words of the node's last text
    - ``ends_sha256``: SHA-256 of the ids, in ascending order and joined by commas, of the
      members that have no further turn

    A conversation without turns (or null ones) is a member of the root.  Rows that repeat
    an id count one by one; rows without an id are left out.  An empty table has no nodes.
    """
    steps = F.transform(F.coalesce("turns", F.array()), _step)
    found = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), steps.alias("steps"))
    found = found.withColumn("sequence", F.unhex(F.md5(F.array_join(
        F.transform("steps", lambda s: F.hex(s["digest"])), "")))).checkpoint()
    # Equal conversations go through the trie as one.
    distinct = found.groupBy("sequence").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("steps").alias("steps")
        ).checkpoint()
    top, n_convs, longest = distinct.agg(
        F.min("conv_id"), F.sum("n_convs"), F.max(F.size("steps"))).first()
    longest = longest or 0
    levels = max(longest - 1, 0).bit_length()

    blocks = distinct.filter(F.size("steps") > 0).select(
        "conv_id", "n_convs", F.lit(0).alias("start"), "steps",
        F.array(F.lit(top).cast("long")).alias("above"), "sequence")
    ends = distinct.filter(F.size("steps") == 0).select("sequence", "conv_id", F.lit(0).alias("depth"))
    ends = ends.withColumn("conv_id", F.lit(top).cast("long"))
    for level in reversed(range(levels)):
        blocks, ended = _halve(blocks, 1 << level)
        ends = ends.unionByName(ended)
    depth = F.col("start") + 1
    ends = ends.unionByName(blocks.filter("sequence is not null").select(
        "sequence", "conv_id", depth.alias("depth")))

    nodes = blocks.select("conv_id", depth.alias("depth"), F.element_at("above", -1).alias("parent_conv_id"),
                          "n_convs", ((F.col("n_convs") - 1) * F.col("steps")[0]["words"]).alias("saved_tokens"),
                          "above")
    children = nodes.groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")
                             ).agg(F.count("*").alias("n_children")).checkpoint()
    nodes = nodes.join(children, NODE, "left").withColumns({
        "n_leaves": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long"),
        "n_children": F.coalesce("n_children", F.lit(0))}).checkpoint()
    root = (nodes.agg(F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"),
                      F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                      F.count_if(F.col("depth") == 1).alias("n_children"))
            .filter(F.lit(top is not None))
            .withColumns({"conv_id": F.lit(top).cast("long"), "depth": F.lit(0),
                          "parent_conv_id": F.lit(None).cast("long"), "n_convs": F.lit(n_convs).cast("long")}))
    summed = _subtree_sums(nodes, levels, ["saved_tokens", "n_leaves"]).drop("above")
    members = found.select("sequence", F.col("conv_id").alias("member")).join(ends, "sequence")
    return (summed.unionByName(root).join(id_list_digests(members), NODE, "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                    "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
