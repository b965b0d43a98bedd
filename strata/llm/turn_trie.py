"""A trie of conversations: which openings they share and what storing those once would save.

A node is a distinct sequence of first turns (role and text), from the root
with none.  The conversations that start with it are its members.

Conversations are held in containers under the heads of a burst trie.  At first
there is one, under the root.  A container with more than ``CONTAINER_TURNS``
turns bursts: its head becomes a node and the conversations move to one
container per next turn.  Conversations that many others copy burst their way
down to their own end, so no container stays large.  Each remaining container
is sorted and swept once, which yields its nodes with all their totals.  The
few nodes above the containers are summed up from what lies below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strata.llm.components import stored
from strata.operators.joins import lookup_join

CONTAINER_TURNS = 4096

_NODE = "struct<a: long, b: long>"
_TOTALS = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def _root() -> Column:
    return F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``(conv_id, path)``: for each first turn, first two turns, and so on, its node and the length of its last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"), F.length(text).cast("long").alias("chars")
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    numbered = hashed.withColumn("depth", F.row_number().over(in_order).cast("long"))
    # Each turn is hashed with its place, so the combined hashes of the first turns name their sequence.
    node = F.struct(*[F.bit_xor(F.xxhash64(F.lit(k), "depth", "a", "b")).over(in_order.rowsBetween(Window.unboundedPreceding, 0)).alias(k) for k in "ab"])
    steps = numbered.select("conv_id", F.struct("depth", node.alias("node"), "chars").alias("step"))
    found = steps.groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("path"))
    everyone = conversations.where("conv_id is not null").select(F.col("conv_id").alias("member")).distinct()
    return everyone.join(found, F.col("member") == F.col("conv_id"), "left").select(F.col("member").alias("conv_id"), F.coalesce("path", F.array()).alias("path"))


def _burst(paths: DataFrame) -> DataFrame:
    """``paths`` with ``heads``, how many first steps of each lie above its container."""
    open_, settled, width = paths.withColumn("heads", F.lit(0)), [], 1
    while True:
        steps = open_.select("conv_id", F.size("path").alias("size"), F.explode(F.slice("path", F.col("heads") + 1, width)).alias("step"))
        steps = steps.select("conv_id", "step.node", (F.col("size") - F.col("step.depth") + 1).alias("left"))
        crowded = stored(steps.groupBy(F.col("node").alias("crowded")).agg(F.sum("left").alias("turns")).where(F.col("turns") > CONTAINER_TURNS), "crowded-containers")
        if crowded.isEmpty():
            break
        passed = lookup_join(steps, crowded.select("crowded"), "node", "crowded", how="inner").groupBy(F.col("conv_id").alias("mover")).agg(F.count(F.lit(1)).cast("int").alias("passed"))
        moved = open_.join(passed, F.col("conv_id") == F.col("mover"), "left").withColumn("passed", F.coalesce("passed", F.lit(0)))
        moved = stored(moved.select("conv_id", "path", (F.col("heads") + F.col("passed")).alias("heads"), (F.col("passed") == width).alias("moving")), "burst-containers")
        settled.append(moved.where("not moving").drop("moving"))
        open_, width = moved.where("moving").drop("moving"), 2 * width
    for part in settled:
        open_ = open_.union(part)
    return stored(open_, "containers")


class _Open:
    """A node whose members are still being read."""

    def __init__(self, depth: int, chars: int):
        self.depth, self.chars, self.ends, self.below = depth, chars, [], []

    def close(self) -> tuple[list, list[list]]:
        """Its own row, and the rows of its children, which now know their parent."""
        conv_id = min(self.ends[:1] + [c[0] for c in self.below])
        n = len(self.ends) + sum(c[3] for c in self.below)
        for child in self.below:
            child[2] = conv_id
        leaves = sum(c[5] for c in self.below) or 1
        saved = (n - 1) * self.chars + sum(c[6] for c in self.below)
        digest = hashlib.sha256(",".join(map(str, self.ends)).encode()).hexdigest()
        return [conv_id, self.depth, None, n, len(self.below), leaves, saved, digest], self.below


def _sweep(contents: DataFrame) -> DataFrame:
    """All nodes of the containers; ``head`` is the node above, given for the top of each container only."""
    kinds = pa.schema([*((f.split()[0], pa.string() if "sha" in f else pa.int64()) for f in _TOTALS.split(", ")), ("head", pa.struct([("a", pa.int64()), ("b", pa.int64())]))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Open] = []
        before: list[tuple] = []
        head, out = None, []

        def close(depth: int) -> None:
            while len(stack) > depth:
                own, children = stack.pop().close()
                out.extend([*c, None] for c in children)
                if stack:
                    stack[-1].below.append(own)
                else:
                    out.append([*own, head])

        def flush() -> pa.RecordBatch:
            made = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), kinds)], schema=kinds)
            out.clear()
            return made

        for batch in batches:
            for row in batch.to_pylist():
                path = [(s["node"]["a"], s["node"]["b"]) for s in row["path"]]
                same = 0
                while same < min(len(path), len(before)) and path[same] == before[same]:
                    same += 1
                close(same)
                head = row["head"]
                stack.extend(_Open(s["depth"], s["chars"]) for s in row["path"][same:])
                stack[-1].ends.append(row["conv_id"])
                before = path
            if out:
                yield flush()
        close(0)
        if out:
            yield flush()

    container = F.col("path")[0]["node"]
    by_container = contents.repartition(container).sortWithinPartitions("path", "conv_id")
    return by_container.mapInArrow(rows, f"{_TOTALS}, head {_NODE}")


def _ends(members: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: digest of each node's ``conv_id`` values in order, however many there are.

    The ids are sorted over all tasks and joined to long pieces, so the one
    task that must read a node's list from start to end reads few rows.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple, list[int]] = {}
            for node, conv_id in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found.setdefault((node["a"], node["b"]), []).append(conv_id)
            nodes = pa.array([{"a": a, "b": b} for a, b in found], pa.struct([("a", pa.int64()), ("b", pa.int64())]))
            yield pa.RecordBatch.from_arrays([nodes, pa.array([v[0] for v in found.values()], pa.int64()), pa.array([",".join(map(str, v)) for v in found.values()])], ["node", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None

        def made() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([node], pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])

        for batch in batches:
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if now == node:
                    digest.update(b",")
                else:
                    if digest:
                        yield made()
                    node, digest = now, hashlib.sha256()
                digest.update(ids.encode())
        if digest:
            yield made()

    ordered = members.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    joined = ordered.mapInArrow(pieces, f"node {_NODE}, first long, ids string")
    return joined.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digests, f"node {_NODE}, ends_sha256 string")


def _head_nodes(burst: DataFrame, swept: DataFrame) -> DataFrame:
    """The nodes above the containers, from the conversations through them and the totals of the containers."""
    top = F.struct(F.lit(0).cast("long").alias("depth"), _root().alias("node"), F.lit(0).cast("long").alias("chars"))
    above = F.concat(F.array(top), F.slice("path", 1, F.col("heads")))
    through = burst.select("conv_id", F.size("path").alias("size"), F.posexplode(above).alias("i", "step"), above.alias("above"))
    through = stored(through.select("conv_id", "step.*", F.when(F.col("i") > 0, F.get("above", F.col("i") - 1)["node"]).alias("parent"), (F.col("size") == F.col("i")).alias("is_end")), "head-members")
    heads = stored(through.groupBy("node", "parent", "depth", "chars").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")), "heads")

    children = heads.where("parent is not null").select("parent").union(swept.where("head is not null").select("head"))
    children = children.groupBy(F.col("parent").alias("of")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = heads.join(children, F.col("node") == F.col("of"), "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))

    # Every node's own share is booked on its smallest member.  A head's total is what its members have at its depth or below.
    own = counted.select("conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    tops = swept.where("head is not null").select("conv_id", "depth", "n_leaves", "saved_tokens")
    booked = own.union(tops).select("*", F.lit(None).cast(_NODE).alias("at"))
    members = through.select("conv_id", "depth", F.lit(0).cast("long"), F.lit(0).cast("long"), "node")
    downward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    sums = booked.union(members).select("at", F.sum("leaves").over(downward).alias("leaves"), F.sum("saved").over(downward).alias("saved"))
    totals = sums.where("at is not null").groupBy("at").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = _ends(through.where("is_end")).withColumnRenamed("node", "ended")
    nodes = counted.join(totals, F.col("node") == F.col("at")).join(ends, F.col("node") == F.col("ended"), "left")
    nothing = hashlib.sha256(b"").hexdigest()
    return stored(nodes.select("node", "parent", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")), "head-nodes")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns``, which has ``conv_id``, ``turn``, ``role`` and ``text``.

    ``conv_id`` is the smallest member and ``depth`` the number of turns; the two
    identify a node.  ``n_leaves`` and ``saved_tokens`` (characters of shared
    turns beyond their first copy) cover the whole subtree, and ``ends_sha256``
    is the digest of the members that end at the node.

    Turns are ordered by ``turn``, nulls first, and by a hash of their content
    where that ties.  A null role or text counts as empty.  Rows without a
    ``conv_id`` belong to no conversation and are left out.  ``conversations``
    lists all ids if some have no turns.  No conversations give no nodes.
    Other columns play no part.
    """
    burst = _burst(stored(_paths(turns, turns if conversations is None else conversations), "turn-paths"))
    inside = burst.where(F.size("path") > F.col("heads"))
    head = F.when(F.col("heads") == 0, _root()).otherwise(F.get("path", F.col("heads") - 1)["node"])
    contents = inside.select("conv_id", head.alias("head"), F.slice("path", F.col("heads") + 1, F.size("path")).alias("path"))
    swept = stored(_sweep(contents), "swept-nodes")
    heads = _head_nodes(burst, swept)

    parents = heads.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_id"))
    columns = [f.split()[0] for f in _TOTALS.split(", ")]
    tops = swept.where("head is not null").drop("parent_conv_id").union(heads.select(*[c for c in columns if c != "parent_conv_id"], "parent"))
    placed = lookup_join(tops, parents, "head", "above").withColumnRenamed("parent_id", "parent_conv_id")
    return swept.where("head is null").select(*columns).union(placed.select(*columns))
