"""The trie of conversation prefixes, with totals over subtrees.

Conversations that begin with the same turns can share the work spent on them.
Each distinct sequence of first turns is a node below the sequence that is one
turn shorter; the root is the empty sequence.  A node's totals cover its whole
subtree.

Totals are rolled up by centroid decomposition of the forest of parent edges.
Each component is split at its centroid, the lowest node with at least half of
the component's weight below it.  The total below the centroid is added to the
nodes on the path from it to the component's top, and the parts are split in
turn, so the number of rounds grows with the logarithm of the size whatever the
depth of the trie.  Spark splits components until each fits a task, and tasks go
on in the same way.

Turns are ordered by ``turn``, nulls first, then by role and text.  Null roles and
texts are empty.  Repeated rows are turns of their own; rows without a
conversation's id are left out.  Conversations without turns end at the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubewright.llm.common import SPACE, numbered, written
from cubewright.session import pickle_by_value

pickle_by_value(__name__)

#: Turns behind the nodes of a component that one task splits further, at most.
LIMIT = 1 << 16
#: Conversation ids whose list is made at once, as a power of two.
IDS = 12


def ordered_turns(turns: DataFrame, name: str = "turns") -> DataFrame:
    """``conv_id, role, text`` with ``nth``, the place of each turn in its conversation from 1."""
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    rows = turns.filter("conv_id IS NOT NULL").select("conv_id", "turn", text("role"), text("text"))
    return numbered(rows, "conv_id", ["turn", "role", "text"], name)


def prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """A row for each conversation and each of its prefixes, from the empty one to the whole.

    A prefix is named by two longs that mix the hashes of its turns and their
    places; leaving out the last turn gives its parent's name.
    """
    placed = ordered_turns(turns).drop("turn").withColumnRenamed("nth", "depth")
    mixed = placed.select("conv_id", "depth", F.regexp_count("text", F.lit(rf"[^{SPACE[1:]}+")).cast("long").alias("words"),
                          F.xxhash64("depth", "role", "text").alias("x"), F.xxhash64("text", F.lit("-"), "role", "depth").alias("y"))
    named = numbered(mixed, "conv_id", ["depth"], "mixed-turns", {"a": "x", "b": "y"})
    length = placed.groupBy("conv_id").agg(F.max("depth").alias("length"))
    every = conversations.select("conv_id").filter("conv_id IS NOT NULL").distinct().join(length, "conv_id", "left").select(
        "conv_id", F.coalesce("length", F.lit(0)).cast("long").alias("length"))
    below = named.join(every, "conv_id").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "length", "words", F.struct("a", "b").alias("node"),
        F.struct(F.col("a").bitwiseXOR(F.col("x")).alias("a"), F.col("b").bitwiseXOR(F.col("y")).alias("b")).alias("parent"))
    zero = F.lit(0).cast("long")
    root = every.select("conv_id", zero.alias("depth"), "length", zero.alias("words"),
                        F.struct(zero.alias("a"), zero.alias("b")).alias("node"), F.lit(None).cast("struct<a:long,b:long>").alias("parent"))
    return written(root.unionByName(below), "prefixes")


def centroid_totals(parent: np.ndarray, weight: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Totals of ``values`` over the subtree of each node of a forest.

    ``parent`` is a node's place or -1; ``weight`` counts what its subtree holds
    and is strictly larger for a parent than for each child.
    """
    n = len(parent)
    totals, weight, up = np.zeros_like(values), weight.copy(), parent.copy()
    left = np.ones(n, bool)  # nodes that no round has taken out

    def tops() -> np.ndarray:
        top = np.where(up < 0, np.arange(n), up)
        while len(top) and (top != top[top]).any():
            top = top[top]
        return top

    while left.any():
        top = tops()
        heavy = np.flatnonzero(left & (2 * weight >= weight[top]))
        order = heavy[np.lexsort((weight[heavy], top[heavy]))]
        centroids = order[np.r_[True, top[order][1:] != top[order][:-1]]]
        above, up[centroids] = up[centroids].copy(), -1
        below = tops()
        sums = np.stack([np.bincount(below, values[:, j], n) for j in range(values.shape[1])], axis=1)[centroids]
        held, at = weight[centroids], above
        totals[centroids] += sums.astype(values.dtype)
        while (on := at >= 0).any():
            at, sums, held = at[on], sums[on], held[on]
            totals[at] += sums.astype(values.dtype)  # paths of different components, so no node stands here twice
            weight[at] -= held
            at = up[at]
        left[centroids] = False
        up[np.isin(up, centroids)] = -1
        weight[centroids] = 0
    return totals


def _split(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Split each component in ``nodes`` at its centroid.  The centroid leaves its ``component`` null."""
    total = nodes.groupBy("component").agg(F.max("weight").alias("whole"))
    heavy = nodes.join(total, "component").filter("2 * weight >= whole")
    at = written(heavy.groupBy("component").agg(F.min_by(F.struct("node", "conv_id", "depth", "weight"), "weight").alias("c")),
                 "centroids")
    # the prefix of a node that is one turn longer than the centroid tells whether it stands below, and in which part
    marked = nodes.join(at, "component").withColumn("_next", F.col("c.depth") + 1)
    child = paths.select(F.col("conv_id").alias("_conv"), F.col("depth").alias("_next"), F.col("node").alias("_part"),
                         F.col("parent").alias("_above"))
    marked = marked.join(child, (F.col("conv_id") == F.col("_conv")) & (marked["_next"] == child["_next"])
                         & (F.col("depth") >= child["_next"]), "left").drop("_next", "_conv")
    below, own = F.coalesce(F.col("_above") == F.col("c.node"), F.lit(False)), F.col("node") == F.col("c.node")
    marked = written(marked.withColumns({"below": below, "own": own}), "marked-nodes")
    sums = marked.filter("below OR own").groupBy("component").agg(F.sum("leaf").alias("_leaves"), F.sum("saved").alias("_saved"))
    added = at.join(sums, "component").select(F.col("c.conv_id").alias("conv_id"), F.col("c.depth").alias("_until"),
                                              F.col("c.weight").alias("_held"), F.col("component").alias("_component"), "_leaves", "_saved")
    path = paths.join(added, "conv_id").filter("depth <= _until").select("node", "_component", "_held", "_leaves", "_saved")
    path = path.withColumnsRenamed({"node": "_node"})
    moved = marked.join(path, (F.col("node") == F.col("_node")) & (F.col("component") == F.col("_component")), "left")
    plus = lambda c, more: F.col(c) + F.coalesce(F.col(more), F.lit(0))
    part = F.when(F.col("own"), None).when(F.col("below"), F.col("_part")).otherwise(F.col("component"))
    return moved.withColumns({"leaves": plus("leaves", "_leaves"), "total": plus("total", "_saved"), "component": part,
                              "weight": F.col("weight") - F.coalesce("_held", F.lit(0))}).select(*nodes.columns)


def roll_up(nodes: DataFrame, paths: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``node, leaves, total``: sums of ``leaf`` and ``saved`` over each node's subtree.

    ``nodes`` has ``node, parent, conv_id, depth, weight, leaf, saved``, where
    ``conv_id`` is any conversation through the node; ``paths`` are the prefixes.
    """
    zero = F.lit(0).cast("long")
    root = F.struct(zero.alias("a"), zero.alias("b"))
    open_ = written(nodes.withColumns({"leaves": zero, "total": zero, "component": root}), "open-nodes")
    done = []
    while True:
        large = open_.groupBy("component").agg(F.max("weight").alias("_most")).filter(F.col("_most") > limit)
        large = written(large.select(F.col("component").alias("_large")), "large-components")
        fits = open_.join(large, F.col("component") == F.col("_large"), "left_anti")
        done.append(fits)
        if large.isEmpty():
            break
        split = written(_split(open_.join(large, F.col("component") == F.col("_large"), "left_semi"), paths), "split-nodes")
        done.append(split.filter("component IS NULL"))
        open_ = split.filter("component IS NOT NULL")
    rest = done[0]
    for part in done[1:]:
        rest = rest.unionByName(part)
    taken_out = rest.filter("component IS NULL").select("node", "leaves", "total")
    # small components share tasks; how many there are follows from the weight of all
    tasks = rest.filter("component IS NOT NULL").agg(F.coalesce(F.ceil(F.count(F.lit(1)) / limit), F.lit(1)).alias("_tasks"))

    def local(rows: pd.DataFrame) -> pd.DataFrame:
        names = pd.MultiIndex.from_arrays([rows["a"], rows["b"]])
        parent = names.get_indexer(pd.MultiIndex.from_arrays([rows["pa"], rows["pb"]]))
        part = rows[["ca", "cb"]].to_numpy()
        parent[(parent >= 0) & (part[parent] != part).any(axis=1) | rows["top"].to_numpy()] = -1
        sums = centroid_totals(parent, rows["weight"].to_numpy(), rows[["leaf", "saved"]].to_numpy())
        return pd.DataFrame({"a": rows["a"], "b": rows["b"], "leaves": rows["leaves"] + sums[:, 0], "total": rows["total"] + sums[:, 1]})

    small = rest.filter("component IS NOT NULL").crossJoin(F.broadcast(tasks)).select(
        F.pmod(F.xxhash64("component"), "_tasks").alias("_task"), "node.a", "node.b",
        F.coalesce("parent.a", zero).alias("pa"), F.coalesce("parent.b", zero).alias("pb"),
        F.col("component.a").alias("ca"), F.col("component.b").alias("cb"), (F.col("node") == F.col("component")).alias("top"),
        "weight", "leaf", "saved", "leaves", "total")
    summed = small.groupBy("_task").applyInPandas(local, "a long, b long, leaves long, total long")
    return taken_out.union(summed.select(F.struct("a", "b").alias("node"), "leaves", "total"))


def _ends(paths: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the digest of the ids of the conversations that end at each node, ascending.

    Ids are listed in runs first.  A digest can't be put together from parts, so
    the runs of a node are read in order, one at a time.
    """
    ids = paths.filter("depth = length").groupBy("node", F.shiftright("conv_id", IDS).alias("run")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ordered = ids.select("node.a", "node.b", "run", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "run")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, digest = None, None
        for batch in batches:
            found = []
            for a, b, listed in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
                if (a, b) == last:
                    digest.update(f",{listed}".encode())
                    continue
                if last:
                    found.append((*last, digest.hexdigest()))
                last, digest = (a, b), sha256(listed.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends"), x)) for x in found], schema)
        if last:
            yield pa.RecordBatch.from_pylist([{"a": last[0], "b": last[1], "ends": digest.hexdigest()}], schema)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends", pa.string())])
    return ordered.mapInArrow(digests, "a long, b long, ends string").select(F.struct("a", "b").alias("node"), "ends")


def prefix_trie(turns: DataFrame, conversations: DataFrame, limit: int = LIMIT) -> DataFrame:
    """A row for each node of the trie over ``turns`` (``conv_id, turn, role, text``).

    ``conversations`` lists all ``conv_id``, also of those without turns.  Returns
    ``conv_id`` (the least that begins so), ``depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens`` (words that need no second reading, over
    the subtree) and ``ends_sha256``.
    """
    paths = prefixes(turns, conversations)
    nodes = paths.groupBy("node", "depth").agg(
        F.first("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        F.max("words").alias("words"), F.sum(F.col("length") - F.col("depth") + 1).alias("weight"))
    nodes = written(nodes, "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children")).filter("node IS NOT NULL")
    nodes = written(nodes.join(children, "node", "left").withColumns({
        "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
        "saved": (F.col("n_convs") - 1) * F.col("words"),
        "leaf": F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long")}), "counted-nodes")
    totals = roll_up(nodes.select("node", "parent", "conv_id", "depth", "weight", "leaf", "saved"), paths, limit)
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(totals, "node").join(_ends(paths), "node", "left").join(above, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("total").alias("saved_tokens"), F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
