"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and every vector is assigned to a leaf.
A query walks the tree best bin first: a priority queue yields leaves by the
nearness of their branch.  It searches its first few leaves, and then goes on
until the next branch is further away than its neighbours found so far by more
than a margin, so a query with close neighbours stops early.  The margin is
calibrated: some queries are compared with all vectors, and it widens until the
wanted share of their true neighbours lies in leaves that they visit.

Equal vectors are searched once and stand for their smallest ids, so a vector
that many rows share costs no more than another.  Adjoining small leaves share
a task, large ones are dealt out in blocks of bounded size.  Repeated rows count
once, and other columns are ignored.  Vectors that are null, zero, of another
length than most, or hold null or non-finite components take no part; nor do
rows without id.  Empty tables give no rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cubewright.llm.common import paired_blocks, written
from cubewright.session import pickle_by_value, table_path

pickle_by_value(__name__)

#: Vectors that the tree is fitted on at most, branches of a node, and sample vectors in a leaf at most.
SAMPLE, BRANCHES, LEAF = 20_000, 8, 40
#: Queries that are compared with all vectors, and the share of true neighbours to reach among them.
CALIBRATION, RECALL = 200, 0.95
#: Vectors that a query meets at least before it judges how far to go on.
FIRST = 64
#: Vectors, and queries, that one task compares at once.
BLOCK = 1024


class Tree:
    """Unit vectors in nested k-means cells; ``children`` and ``leaf`` describe each node."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self._random = np.random.default_rng(seed)
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaf: list[int] = []
        self.leaves = 0
        self._grow(vectors)

    def _grow(self, vectors: np.ndarray) -> int:
        node = len(self.leaf)
        self.centres.append(np.empty((0, vectors.shape[1])))
        self.children.append([])
        self.leaf.append(-1)
        centres, own = self._cells(vectors) if len(vectors) > LEAF else (None, None)
        if centres is None or len(centres) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
            return node
        self.centres[node] = centres
        self.children[node] = [self._grow(vectors[own == i]) for i in range(len(centres))]
        return node

    def _cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        picked = self._random.choice(len(vectors), min(BRANCHES, len(vectors)), replace=False)
        centres = np.unique(vectors[picked], axis=0)
        for _ in range(10):
            own = np.argmax(vectors @ centres.T, axis=1)
            used = np.unique(own)
            centres = np.stack([vectors[own == i].mean(axis=0) for i in used])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        own = np.argmax(vectors @ centres.T, axis=1)
        used, own = np.unique(own, return_inverse=True)
        return centres[used], own

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each unit vector."""
        found = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf[node] >= 0:
                found[rows] = self.leaf[node]
            elif len(rows):
                own = np.argmax(vectors[rows] @ self.centres[node].T, axis=1)
                waiting += [(child, rows[own == i]) for i, child in enumerate(self.children[node])]
        return found

    def walk(self, vector: np.ndarray) -> Iterator[tuple[int, float]]:
        """All leaves for a unit vector, each with the nearness of the branch that led to it.

        Each branch is followed to its nearest leaf, and what is passed by waits
        in the queue.  So the first leaf is the one that the vector belongs to.
        """
        queue = [(-1.0, 0)]
        while queue:
            away, node = heapq.heappop(queue)
            while self.leaf[node] < 0:
                near = self.centres[node] @ vector
                best = int(np.argmax(near))
                for i, child in enumerate(self.children[node]):
                    if i != best:
                        heapq.heappush(queue, (max(away, -float(near[i])), child))
                node = self.children[node][best]
            yield self.leaf[node], -away


def _matrix(arrays) -> np.ndarray:
    return np.stack([np.asarray(a, np.float64) for a in arrays]) if len(arrays) else np.empty((0, 1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, vector row and cosine of at least the ``k`` nearest vectors of each query."""
    rough = _unit(queries) @ _unit(vectors).T
    least = np.partition(rough, -min(k, len(vectors)), axis=1)[:, -min(k, len(vectors))]
    q, v = np.nonzero(rough >= least[:, None] - 1e-12)
    # one pair at a time, so that equal vectors get equal scores
    a, b = queries[q], vectors[v]
    score = (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    return q, v, score


def usable(rows: DataFrame, vector: str) -> DataFrame:
    """``vec_id`` and ``v`` of the rows that can be compared."""
    v = F.transform(vector, lambda x: x.cast("double"))
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.select("vec_id", v.alias("v")).filter(
        F.col("vec_id").isNotNull() & good & F.exists("v", lambda x: x != 0))
    return rows.join(rows.agg(F.mode(F.size("v"), True).alias("_n")), F.size("v") == F.col("_n"), "left_semi")


def neighbours(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` nearest rows to each query, itself excluded.

    Both tables have ``vec_id`` and ``v``; the queries are some of the rows.
    ``compared`` tells with how many different vectors the query was compared.
    """
    spark = rows.sparkSession
    first = Window.partitionBy("v").orderBy("vec_id")
    some = rows.distinct().withColumn("_nth", F.row_number().over(first)).filter(F.col("_nth") <= k + 1)
    vectors = written(some.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    sample = vectors.orderBy(F.xxhash64(F.col("ids")[0])).limit(SAMPLE).select("v").toArrow().column("v").to_pylist()
    if not sample:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double, compared long")
    tree = Tree(_unit(_matrix(sample)))

    @pandas_udf("int")
    def leaf(v: pd.Series) -> pd.Series:
        return pd.Series(tree.assign(_unit(_matrix(v))), dtype="int32")

    indexed = written(vectors.withColumn("leaf", leaf("v")), "indexed-vectors")
    sizes = np.zeros(tree.leaves, np.int64)
    for row in indexed.groupBy("leaf").count().collect():  # a row for each leaf of the tree
        sizes[row["leaf"]] = row["count"]

    @pandas_udf("array<int>")
    def nearest_leaves(v: pd.Series) -> pd.Series:
        return pd.Series([_until_met(tree, q, sizes) for q in _unit(_matrix(v))], dtype=object)

    asked = queries.groupBy("v").agg(F.min("vec_id").alias("key"))
    asked = written(asked.withColumn("leaves", nearest_leaves("v")), "queries")
    begun = written(_search(indexed, asked, sizes, k), "first-neighbours")
    others = begun.filter(F.col("vec_id") != F.col("key"))
    nth = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    reached = others.withColumn("nth", nth).filter(F.col("nth") == k).select("key", F.col("score").alias("reached"))
    asked = written(asked.join(reached, "key", "left"), "begun-queries")
    margin = _margin(tree, indexed, asked, k)

    @pandas_udf("array<int>")
    def further_leaves(v: pd.Series, leaves: pd.Series, reached: pd.Series) -> pd.Series:
        least = reached.fillna(-np.inf).to_numpy() - margin
        return pd.Series([_as_near(tree, q, near, set(known))
                          for q, near, known in zip(_unit(_matrix(v)), least, leaves)], dtype=object)

    @pandas_udf("long")
    def vectors_in(leaves: pd.Series) -> pd.Series:
        return pd.Series([int(sizes[x].sum()) for x in leaves], dtype="int64")

    further = written(asked.select("key", "v", further_leaves("v", "leaves", "reached").alias("leaves"),
                                   vectors_in("leaves").alias("met")), "further-visits")
    found = begun.unionByName(_search(indexed, further, sizes, k))
    best = found.withColumn("nth", nth).filter(F.col("nth") <= k + 1)
    lists = best.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("nth", "vec_id", "score"))).alias("near"))
    compared = further.select("v", "key", (F.col("met") + vectors_in("leaves")).alias("compared"))
    own = queries.join(compared, "v").select(F.col("vec_id").alias("query_id"), "key", "compared").distinct()
    near = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return own.join(lists, "key").select("query_id", "compared", F.posexplode(near).alias("rank", "x")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "x.vec_id", "x.score", "compared")


def _until_met(tree: Tree, query: np.ndarray, sizes: np.ndarray) -> list[int]:
    """The nearest leaves that hold ``FIRST`` vectors together."""
    leaves, met = [], 0
    for leaf, _ in tree.walk(query):
        leaves.append(leaf)
        met += sizes[leaf]
        if met >= FIRST:
            break
    return leaves


def _as_near(tree: Tree, query: np.ndarray, least: float, known: set[int]) -> list[int]:
    """The leaves whose branches are at least as near as ``least``, without the known ones."""
    return [leaf for leaf, _ in takewhile(lambda x: x[1] >= least, tree.walk(query)) if leaf not in known]


def _margin(tree: Tree, indexed: DataFrame, asked: DataFrame, k: int) -> float:
    """How much further than a query's ``reached`` score branches may be, to meet ``RECALL`` of true neighbours."""
    trial = asked.orderBy(F.xxhash64("key")).limit(CALIBRATION).toPandas()
    if not len(trial):
        return 0.0
    queries, keys = _matrix(trial["v"]), trial["key"].to_numpy()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                q, v, score = _nearest(queries, _matrix(batch.column(0).to_pylist()), k + 1)
                ids, leaves = batch.column(1).to_pylist(), batch.column(2).to_numpy()
                rows = [(i, x, leaves[j], s) for i, j, s in zip(q, v, score) for x in ids[j] if x != keys[i]]
                yield pa.RecordBatch.from_pydict(dict(zip(("q", "id", "leaf", "score"), zip(*rows))) if rows else
                                                 {"q": [], "id": [], "leaf": [], "score": []}, schema=layout)

    layout = pa.schema([("q", pa.int64()), ("id", pa.int64()), ("leaf", pa.int32()), ("score", pa.float64())])
    every = indexed.select("v", "ids", "leaf").mapInArrow(compare, "q long, id long, leaf int, score double")
    nth = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score"), "id"))
    truth = every.withColumn("nth", nth).filter(F.col("nth") <= k).collect()  # k for each trial query
    near = [dict(tree.walk(q)) for q in _unit(queries)]
    known = [set(leaves) for leaves in trial["leaves"]]
    reached = trial["reached"].fillna(-np.inf)
    none = -2.0  # no two cosines differ by more
    needed = sorted(none if row["leaf"] in known[row["q"]] else max(none, reached[row["q"]] - near[row["q"]][row["leaf"]])
                    for row in truth)
    return float(needed[min(len(needed) - 1, int(RECALL * len(needed)))]) if needed else 0.0


def _search(indexed: DataFrame, asked: DataFrame, sizes: np.ndarray, k: int) -> DataFrame:
    """``key, vec_id, score``: the nearest vectors to each query in its ``leaves``, some for each task it meets."""
    bins = (np.cumsum(sizes) - sizes) // BLOCK  # adjoining leaves that are searched in one task

    @pandas_udf("int")
    def bin_of(leaf: pd.Series) -> pd.Series:
        return pd.Series(bins[leaf.to_numpy()], dtype="int32")

    @pandas_udf("array<array<int>>")
    def by_bin(leaves: pd.Series) -> pd.Series:
        parts = []
        for own in leaves:
            own = np.sort(np.asarray(own, np.int32))
            cuts = np.flatnonzero(np.diff(bins[own])) + 1
            parts.append([x.tolist() for x in np.split(own, cuts)] if len(own) else [])
        return pd.Series(parts, dtype=object)

    visits = asked.select("key", "v", F.explode(by_bin("leaves")).alias("leaves"))
    visits = visits.withColumn("bin", bin_of(F.col("leaves")[0]))
    held = indexed.select("ids", F.col("v").alias("vector"), "leaf", bin_of("leaf").alias("bin"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"key": [], "vec_id": [], "score": []})]
        if len(asked) and len(held):
            queries, vectors, leaf = _matrix(asked["v"]), _matrix(held["vector"]), held["leaf"].to_numpy()
            who, visited = np.repeat(np.arange(len(asked)), asked["leaves"].map(len)), np.concatenate(asked["leaves"])
            for one in np.intersect1d(leaf, visited):
                rows, own = who[visited == one], np.flatnonzero(leaf == one)
                q, v, score = _nearest(queries[rows], vectors[own], k + 1)
                ids = held["ids"].to_numpy()[own[v]]
                each = np.array([len(x) for x in ids])
                found.append(pd.DataFrame({"key": np.repeat(asked["key"].to_numpy()[rows[q]], each),
                                           "vec_id": np.concatenate(ids), "score": np.repeat(score, each)}))
        best = pd.concat(found[1:] or found).sort_values(["key", "score", "vec_id"], ascending=[True, False, True])
        return best.groupby("key").head(k + 1)

    return paired_blocks(visits, held, "bin", "key", "ids", BLOCK).applyInPandas(
        compare, "key long, vec_id long, score double")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings to each one whose id is divisible by 50."""
    rows = usable(spark.read.parquet(table_path(root, "embeddings")), "embedding")
    return neighbours(rows, rows.filter(F.col("vec_id") % 50 == 0))
