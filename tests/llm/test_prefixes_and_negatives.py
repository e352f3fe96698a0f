"""The prefix trie and hard-negative mining on small odd tables, against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cubewright.llm import hard_negatives, prefix_trie

TURNS = "conv_id long, turn int, role string, text string, node string"


def conversations():
    """Made-up turns: shared beginnings, one long conversation, copies, nulls and repeated rows."""
    draw = random.Random(3)
    rows = []
    for c in range(-5, 60):
        for t in range(draw.randint(0, 5)):
            rows.append((c, t, "user", draw.choice(["a b", "c", "", None]) if t else "hello there", "x"))
    rows += [(70, t, "user", f"word {t % 3}", "x") for t in range(60)] + [(71, t, "user", f"word {t % 3}", "x") for t in range(40)]
    return rows + [(72, None, None, "first", "x"), (72, 0, "user", "then", "x"), (72, 0, "user", "then", "x"), (None, 1, "a", "b", "x")]


@pytest.mark.parametrize("limit", [8, 1 << 16])
def test_trie_equals_brute_force(spark, limit):
    rows = conversations()
    texts = {c: [] for c in range(-5, 73)}
    for c, turn, role, text, _ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        if c is not None:
            texts[c].append((role or "", text or ""))
    nodes = {}
    for c in sorted(texts):
        for d in range(len(texts[c]) + 1):
            nodes.setdefault(tuple(texts[c][:d]), []).append(c)
    below = lambda p: [q for q in nodes if q[:len(p)] == p]
    leaf = {p: not any(len(q) == len(p) + 1 for q in below(p)) for p in nodes}
    saved = {p: (len(m) - 1) * len(p[-1][1].split()) if p else 0 for p, m in nodes.items()}
    expected = sorted((m[0], len(p), len(m), sum(leaf[q] for q in below(p)), sum(saved[q] for q in below(p))) for p, m in nodes.items())
    ids = spark.createDataFrame([(c,) for c in texts] + [(None,), (3,)], "conv_id long")
    found = prefix_trie.prefix_trie(spark.createDataFrame(rows, TURNS), ids, limit)
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_tokens) for r in found.collect()) == expected


def test_trie_of_nothing(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], TURNS), spark.createDataFrame([], "conv_id long")).count() == 0


def test_centroids_on_deep_and_wide_forests():
    draw = np.random.default_rng(5)
    for shape in (lambda i: i - 1, lambda i: 0, lambda i: int(draw.integers(0, i)), lambda i: int(draw.integers(-1, i))):
        parent = np.array([-1] + [shape(i) for i in range(1, 300)])
        values = draw.integers(0, 9, (300, 2))
        size, expected = np.ones(300, np.int64), values.copy()
        for i in range(299, 0, -1):
            if parent[i] >= 0:
                size[parent[i]] += size[i]
                expected[parent[i]] += expected[i]
        assert (prefix_trie.centroid_totals(parent, size, values) == expected).all()


def test_sorted_lists_stop_early_and_miss_nothing():
    draw = np.random.default_rng(2)
    rows = np.floor(draw.normal(size=(5000, 3)) * 50)
    rows[:50] = rows[0]
    lists, ids, met = hard_negatives.SortedLists(rows), draw.permutation(5000), 0
    for anchor in [*rows[::500], np.zeros(3)]:
        scores = rows @ anchor
        allowed, windows = ids % 3 != 0, [(-np.inf, np.inf), (scores.max() // 4, scores.max() // 2)]
        found = hard_negatives.best_in_windows(lists, ids, anchor, allowed, windows, 3)
        for (near, score), (least, most) in zip(found, windows):
            order = sorted((-s, i) for s, i, a in zip(scores, ids, allowed) if a and least <= s <= most)[:3]
            assert [(-s, i) for s, i in zip(score, near)] == order
        for new, _, bound in lists.access(anchor):
            met += len(new) / 5000
            if bound < np.sort(scores)[-3]:
                break
    assert met < 6  # of 11 full readings


def test_odd_vectors(spark):
    """Nulls, other lengths, repeated ids, equal vectors and huge components; all made up."""
    rows = [(i, i % 2, [float(i % 4), 1.0]) for i in range(12)] + [(3, 1, [3.0, 1.0]), (20, None, [1.0, 1.0]), (21, 0, None),
            (22, 1, [None, 1.0]), (23, 0, [float("nan"), 1.0]), (24, 1, [1.0]), (None, 1, [1.0, 1.0]), (25, 1, [1e300, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("v", F.lit(1))
    found = hard_negatives.mine(hard_negatives.whole_vectors(table), F.col("vec_id") == 3).collect()
    assert {r.positive_id for r in found} == {7, 11}  # no row lies in the windows of 25, 1 and 5
    assert [r.negative_id for r in sorted(found, key=lambda r: r["rank"]) if r.positive_id == 7] == [2, 6, 10]
    assert hard_negatives.mine(hard_negatives.whole_vectors(table.limit(0)), F.col("vec_id") == 3).count() == 0
