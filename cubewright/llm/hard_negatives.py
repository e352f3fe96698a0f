"""Hard negatives for contrastive training, found by the threshold algorithm.

An anchor's positives are the rows of its own label that score highest with it.
For each positive, the hard negatives are the best rows of other labels whose
score lies in a window below the positive's, so that they are hard but not
mislabelled positives.  A score is the inner product of whole numbers, so it is
exact and the same on every machine.

Candidates are dealt out in blocks.  Each block keeps a list of its rows sorted
by each dimension.  An anchor reads every list from the end that suits the sign
of its own component, and rows met this way are scored in full.  What stands at
the lists' heads bounds the score of all rows not yet met; reading ends once
that bound is strictly below the last score that each window still needs.
Blocks return a few rows for each anchor, and the best of these are the result.

Rows without id or label, and vectors that are null, hold null or non-finite
components or have another length than most, take no part.  Of rows that share
an id the least counts.  Equal scores go by the smaller id.  Scores beyond 64
bits count as the largest that fit.  Empty tables give no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cubewright.llm import common
from cubewright.llm.common import paired_blocks, written
from cubewright.session import pickle_by_value

pickle_by_value(__name__)
pickle_by_value(common.__name__)

#: A component becomes the whole part of this many times its value.
SCALE = 256
#: Positives of an anchor and negatives of each, at most.
POSITIVES, NEGATIVES = 5, 3
#: The window of a negative's score, in hundredths of the positive's.
WINDOW = (50, 95)
#: Rows in a block, and how far each list is read at first.
BLOCK, FIRST = 8192, 64
_LARGEST = 2**63 - 1


class SortedLists:
    """Rows of whole numbers with a sorted list for each dimension."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self._lists = np.ascontiguousarray(np.argsort(rows, axis=0, kind="stable").T)
        self._widest = np.abs(rows).max(initial=0)

    def access(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        """Rows met for the first time, their scores, and a bound on the score of all others; deeper at each step."""
        n, used = len(self.rows), np.flatnonzero(anchor)
        if self._widest * np.abs(anchor).max(initial=0) * len(anchor) >= 2**53:  # too large for exact doubles
            whole = [int(x) for x in anchor]
            sums = (sum(int(x) * a for x, a in zip(row, whole)) for row in self.rows)
            yield np.arange(n), np.array([max(-_LARGEST, min(_LARGEST, s)) for s in sums], object), -np.inf
            return
        if not len(used):
            yield np.arange(n), np.zeros(n), -np.inf
            return
        lists, rising = self._lists[used], anchor[used] < 0
        unmet, depth, step = np.ones(n, bool), 0, FIRST
        while depth < n:
            end = min(n, depth + step)
            met = np.zeros(n, bool)
            met[lists[rising, depth:end]] = True
            met[lists[~rising, n - end:n - depth]] = True
            rows = np.flatnonzero(met & unmet)
            unmet[rows] = False
            heads = np.where(rising, lists[:, end - 1], lists[:, n - end])
            bound = float(self.rows[heads, used] @ anchor[used]) if end < n else -np.inf
            yield rows, self.rows[rows] @ anchor, bound
            depth, step = end, 4 * step


def best_in_windows(lists: SortedLists, ids: np.ndarray, anchor: np.ndarray, allowed: np.ndarray,
                    windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of the first ``k`` allowed rows in each window ``(least, most)`` of scores."""
    rows, scores = np.empty(0, np.int64), np.empty(0)
    floor = min(least for least, _ in windows)
    for new, score, bound in lists.access(anchor):
        fits = allowed[new] & (score >= floor)
        rows, scores = np.concatenate([rows, new[fits]]), np.concatenate([scores, score[fits]])
        above = scores > bound
        if all(bound < least or np.count_nonzero(above & (scores >= least) & (scores <= most)) >= k
               for least, most in windows):
            break
    found = []
    for least, most in windows:
        inside = np.flatnonzero((scores >= least) & (scores <= most))
        if len(inside) > 4 * k:  # leave few to sort, with all ties of the last
            inside = inside[scores[inside] >= np.partition(scores[inside], -k)[-k]]
        first = inside[np.lexsort((ids[rows[inside]], -scores[inside]))][:k]
        found.append((ids[rows[first]], scores[first]))
    return found


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id, label, v`` of the rows that take part, ``v`` holding whole numbers."""
    v = F.transform(vector, lambda x: x.cast("double"))
    good = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.select("vec_id", "label", v.alias("v")).filter("vec_id IS NOT NULL AND label IS NOT NULL").filter(good)
    rows = rows.join(rows.agg(F.mode(F.size("v"), True).alias("_n")), F.size("v") == F.col("_n"), "left_semi")
    return rows.groupBy("vec_id").agg(F.min(F.struct("label", "v")).alias("row")).select("vec_id", "row.*")


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.floor(SCALE * np.stack([np.asarray(v, np.float64) for v in vectors]))


def _search(asked: DataFrame, held: DataFrame, part: str, k: int, columns: str,
            wanted: Callable[[tuple, np.ndarray], tuple[np.ndarray, list[tuple[float, float]]]]) -> DataFrame:
    """The first rows in each window of each anchor, from every block: ``anchor_id, window, vec_id, score``."""

    def compare(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            lists, ids, labels = SortedLists(_matrix(rows["v"])), rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for anchor, vector in zip(anchors.itertuples(), _matrix(anchors["v"])):
                allowed, windows = wanted(anchor, labels)
                allowed = allowed & (ids != anchor.anchor_id)
                for i, (near, scores) in enumerate(best_in_windows(lists, ids, vector, allowed, windows, k)):
                    found += [(anchor.anchor_id, i, int(r), int(s)) for r, s in zip(near, scores)]
        return pd.DataFrame(found, columns=["anchor_id", "window", "vec_id", "score"])

    best = paired_blocks(asked, held, part, "anchor_id", "vec_id", BLOCK).applyInPandas(
        compare, "anchor_id long, window int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).selectExpr(*columns.split(", "))


def mine(rows: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         window: tuple[int, int] = WINDOW) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the rows marked as anchors.

    ``rows`` has ``vec_id, label, v`` as :func:`whole_vectors` returns them.
    """
    held = written(rows.withColumn("all", F.lit(0)), "labelled-vectors")
    asked = held.filter(anchors).withColumnRenamed("vec_id", "anchor_id")
    every = [(-np.inf, np.inf)]
    near = written(_search(asked, held, "label", positives, "anchor_id, vec_id AS positive_id, score AS positive_score",
                           lambda anchor, labels: (labels == anchor.label, every)), "positives")
    scores = near.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score")).alias("scores"))

    def below(anchor, labels: np.ndarray) -> tuple[np.ndarray, list[tuple[float, float]]]:
        limits = [(-(-window[0] * int(s) // 100), window[1] * int(s) // 100) for s in anchor.scores]
        return labels != anchor.label, limits

    hard = _search(asked.join(scores, "anchor_id"), held, "all", negatives,
                   "anchor_id, window, rank, vec_id AS negative_id, score AS negative_score", below)
    numbered = scores.select("anchor_id", F.posexplode("scores").alias("window", "positive_score"))
    return near.join(numbered, ["anchor_id", "positive_score"]).join(hard, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
