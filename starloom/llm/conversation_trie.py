"""The trie of conversation prefixes: which conversations begin alike, and what sharing saves.

A burst trie: conversations are kept as suffixes in containers under the heads of the trie, and a
container that grows too large bursts by the next turn.  The containers that remain are sorted and
swept into nodes, each in one task; the few heads above them add up what hangs below.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import run_dir
from .prefixes import beginning, burst

#: Bytes of a turn in a path: 16 tell its role and text from others, 4 hold its number of words.
STEP = 20
#: Most bytes of paths in a container.
CONTAINER_BYTES = 1 << 18
#: Conversation ids that are listed together.
LISTED_IDS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"

_SWEPT = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, ends_sha256 string, head binary, ends boolean")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id`` and ``path`` of every conversation: its turns in order, in ``STEP`` bytes each."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps a role that ends like a text begins apart from it.
    same = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.concat(same, F.lpad(F.hex(F.regexp_count(text, F.lit(WORD)).cast("long")), 8, "0"))
    steps = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("placed"), "turn", step.alias("step")).alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    path = F.array_join(F.transform(F.array_sort(F.collect_list("step")), lambda s: s["step"]), "")
    return steps.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.unhex(path).alias("path"))


class _Node:
    """A node whose subtree is being swept."""

    __slots__ = ("first", "members", "children", "leaves", "saved", "words", "ends", "waiting")

    def __init__(self, words: int):
        self.first, self.members, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.words, self.ends, self.waiting = words, None, []

    def join(self, first: int, members: int) -> None:
        self.first = first if self.first is None else min(first, self.first)
        self.members += members


def sweep(rows: Iterator[tuple[bytes, int, int, int, str]]) -> Iterator[tuple]:
    """Nodes of the containers whose rows ``(path, top, members, first, ids)`` come sorted by path.

    A node waits for its parent's smallest member, so what is held is bounded by the container.
    """
    open_nodes: list[_Node] = []
    container, base, last = None, 0, b""
    nobody = hashlib.sha256().hexdigest()

    def close(depth: int) -> Iterator[tuple]:
        while open_nodes and base + len(open_nodes) - 1 > depth:
            node = open_nodes.pop()
            at, above = base + len(open_nodes), open_nodes[-1] if open_nodes else None
            leaves, saved = node.leaves or 1, node.saved + (node.members - 1) * node.words
            ends = node.ends.hexdigest() if node.ends else nobody
            for row in node.waiting:
                yield (*row[:2], node.first, *row[2:], None, False)
            row = (node.first, at, node.members, node.children, leaves, saved, ends)
            if above:
                above.join(node.first, node.members)
                above.children += 1
                above.leaves += leaves
                above.saved += saved
                above.waiting.append(row)
            elif len(last) < top * STEP:  # it only ends at a head, which has the node
                yield (*row[:2], None, node.members, 0, 0, 0, ends, last, True)
            else:
                yield (*row[:2], None, *row[2:], last[: (top - 1) * STEP] if top else None, False)

    top = 0
    for path, own_top, members, first, ids in rows:
        depth = len(path) // STEP
        if path[: own_top * STEP] != container or own_top != top:
            yield from close(-1)
            container, top = path[: own_top * STEP], own_top
            base = shared = min(top, depth)
            open_nodes.append(_Node(int.from_bytes(path[base * STEP - 4 : base * STEP]) if base else 0))
        else:
            shared = base
            while shared < depth and path[shared * STEP : (shared + 1) * STEP] == last[shared * STEP : (shared + 1) * STEP]:
                shared += 1
            yield from close(shared)
        for k in range(shared + 1, depth + 1):
            open_nodes.append(_Node(int.from_bytes(path[k * STEP - 4 : k * STEP])))
        node, last = open_nodes[-1], path
        node.join(first, members)
        if node.ends:
            node.ends.update(b",")
        else:
            node.ends = hashlib.sha256()
        node.ends.update(ids.encode())
    yield from close(-1)


def _sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _SWEPT.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_()}[part.split()[1]] for part in _SWEPT.split(", ")]
    made: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*made, strict=True) if made else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = (row for b in batches for row in zip(*[c.to_pylist() for c in b.columns], strict=True))
    for row in sweep(rows):
        made.append(row)
        if len(made) == 10_000:
            yield batch()
            made.clear()
    yield batch()


def _head_sums(heads: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes above the containers: each head passes on what hangs directly on it to all above it."""
    below = swept.where("head IS NOT NULL").groupBy("head").agg(
        F.sum("n_convs").alias("n"), F.min("conv_id").alias("first"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"),
        F.count_if(~F.col("ends")).alias("children"), F.max(F.when(F.col("ends"), F.col("ends_sha256"))).alias("own_ends"))
    none = F.lit(0).cast("long")
    own = heads.join(below, F.col("prefix") == F.col("head"), "left").withColumns(
        {c: F.coalesce(c, none) for c in ("n", "leaves", "saved", "children")})
    words = F.transform(F.sequence(F.lit(0), "depth"), lambda k: F.when(k == 0, none).otherwise(
        F.conv(F.hex(F.substring("prefix", k * STEP - 3, F.lit(4))), 16, 10).cast("long")))
    # A member saves the words of every head from the upper one down to its own, but for one member of each head.
    spread = own.withColumn("words", words).select("*", F.explode(F.sequence(F.lit(0), "depth")).alias("up")).select(
        beginning("prefix", F.col("up"), STEP).alias("prefix"), F.col("up").alias("depth"), "n", "first", "leaves",
        (F.col("saved") - F.element_at("words", -1) + F.col("n") * F.aggregate(
            F.slice("words", F.col("up") + 1, F.col("depth") - F.col("up") + 1), none, lambda a, b: a + b)).alias("saved"),
        F.when(F.col("up") == F.col("depth"), F.col("children")).when(F.col("up") == F.col("depth") - 1, 1).otherwise(0).alias("children"),
        F.when(F.col("up") == F.col("depth"), F.col("own_ends")).alias("own_ends"))
    return spread.groupBy("prefix", "depth").agg(
        F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saved").alias("saved_tokens"), F.coalesce(F.max("own_ends"), F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, container_bytes: int = CONTAINER_BYTES) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns go by ``turn``, null first, and
    those with an equal one in a fixed order of their content.  A null role or text is an empty one, a
    turn without a conversation is left out, and repeated rows are turns of their own.
    ``conversations`` may name conversations that have no turns; these end at the root.  Other
    columns are ignored, and without any conversation there is no node.

    A node has its ``depth`` (0 for the root), ``conv_id`` and ``parent_conv_id`` (the smallest member
    of the node and of its parent), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without
    children in its subtree), ``saved_tokens`` (words that its subtree needs not hold again for
    further members) and ``ends_sha256``, a digest of the ids of the members that end there.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "conversation-trie")
    # Conversations that are equal throughout become one row for each range of ids.
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    listed = conversation_paths(turns, conversations).groupBy("path", F.floor(F.col("conv_id") / LISTED_IDS).alias("range")).agg(
        F.count("*").alias("members"), F.min("conv_id").alias("first"), ids.alias("ids"))
    rows, heads = burst(listed, "path", STEP, F.length("path") + F.lit(STEP), container_bytes)
    (rows.repartition(beginning("path", F.col("top"), STEP)).sortWithinPartitions("path", "range")
     .select("path", "top", "members", "first", "ids").mapInArrow(_sweep_batches, _SWEPT).write.parquet(folder))
    swept = spark.read.parquet(folder)
    above = _head_sums(heads, swept)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # The tops of the containers and the heads find their parents among the heads.
    tops = swept.where("head IS NOT NULL AND NOT ends").drop("ends").unionByName(above.where("depth > 0").withColumns(
        {"head": beginning("prefix", F.col("depth") - 1, STEP), "parent_conv_id": F.lit(None).cast("long")}).drop("prefix"))
    parents = above.select(F.col("prefix").alias("head"), F.col("conv_id").alias("parent"))
    placed = tops.join(parents, "head").withColumn("parent_conv_id", F.col("parent"))
    root = above.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = swept.where("head IS NULL").select(*columns)
    return nodes.unionByName(placed.select(*columns)).unionByName(root.select(*columns))
