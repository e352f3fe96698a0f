"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Fingerprints within ``max_bits`` of each other are found by the generalised
pigeonhole principle.  The 64 bits are grouped into parts of correlated bits.
Each part i has a threshold t[i], and the thresholds add up to
``max_bits - parts + 1``; two fingerprints within ``max_bits`` are then within
t[i] in at least one part i.  Dynamic programming picks the thresholds that need
the fewest probes and candidates, as estimated from bit frequencies of the whole
table.  Every candidate is verified, so the links are exact.

Copies share one fingerprint and enter the search once, so the size of a group
of copies does not matter.  Null and empty texts have fingerprint zero, which
links like any other.  Null ids take part but never name a component unless it
has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cubewright.llm.common import written
from cubewright.llm.components import components
from cubewright.session import pickle_by_value, table_path

pickle_by_value(__name__)

#: Words in a shingle, and the largest distance in bits of two linked fingerprints.
SHINGLE, MAX_BITS = 3, 3
#: Hashes whose bits are counted at once; bounds the memory that a long text takes.
BLOCK = 1 << 16
#: Work of verifying one candidate, in units of one probe.
CANDIDATE_COST = 0.2


def _fingerprint(text: str, shingle: int) -> int:
    import xxhash

    digest = xxhash.xxh64_intdigest
    words = text.encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter((digest(b" ".join(run), 42) for run in runs), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BLOCK):
        octets = hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """The 64-bit SimHash of a text's word shingles, as a signed long."""

    @pandas_udf("long")
    def prints(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([_fingerprint(x or "", shingle) for x in batch], dtype="int64")

    return prints(text)


def _bit_counts(prints: DataFrame) -> np.ndarray:
    """How often each pair of the 64 bits is set together: a 64 x 64 table."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64), np.int64)
        for batch in batches:
            octets = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(octets, axis=1, bitorder="little").astype(np.float32)
            total += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"pair": np.arange(4096), "n": total.ravel()})

    rows = prints.select("fp").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    table = np.zeros(4096)
    for row in rows.collect():
        table[row["pair"]] = row["n"]
    return table.reshape(64, 64)


def _correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the 64 bits into parts of nearly equal size, correlated bits together."""
    p = together.diagonal() / n
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    strength = np.abs((together / n - np.outer(p, p)) / np.outer(spread, spread))
    free, found = set(range(64)), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [max(free, key=lambda b: strength[b, list(free)].sum())]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(free, key=lambda b: strength[b, group].sum()))
            free.discard(group[-1])
        found.append(sorted(group))
    return found


def plan_parts(together: np.ndarray, n: int, max_bits: int = MAX_BITS) -> list[tuple[list[int], int]]:
    """``(bits, threshold)`` of each part that is probed, at the least estimated work."""
    p = together.diagonal() / max(n, 1)
    differ = 2 * p * (1 - p)
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for count in range(1, max_bits + 2):
        groups = _correlated_parts(together, max(n, 1), count)
        # plans[s]: least work of the parts so far whose thresholds + 1 add up to s
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            near = np.array([1.0])  # probabilities of 0, 1, ... differing bits in the part
            for bit in group:
                near = np.convolve(near, [1 - differ[bit], differ[bit]])
            probes = np.cumsum([len(list(combinations(range(len(group)), e))) for e in range(min(2, max_bits) + 1)])
            longer: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for spent, (work, chosen) in plans.items():
                for t in range(-1, min(len(probes), max_bits + 1 - spent)):
                    own = 0.0 if t < 0 else n * probes[t] + CANDIDATE_COST * n * n * near[:t + 1].sum()
                    option = (work + own, chosen + [(group, t)] * (t >= 0))
                    if spent + t + 1 not in longer or option[0] < longer[spent + t + 1][0]:
                        longer[spent + t + 1] = option
            plans = longer
        if max_bits + 1 in plans and plans[max_bits + 1][0] < best[0]:
            best = plans[max_bits + 1]
    return best[1]


def _signed(bits: tuple[int, ...] | list[int]) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Every pair ``a < b`` of distinct fingerprints in ``fp`` at most ``max_bits`` apart."""
    parts = plan_parts(_bit_counts(prints), prints.count(), max_bits)
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values))
    index, probes, first = [], [], F.lit(False)
    apart = F.col("a").bitwiseXOR(F.col("b"))
    for i, (bits, threshold) in enumerate(parts):
        mask = F.lit(_signed(bits)).cast("long")
        changes = [_signed(c) for e in range(threshold + 1) for c in combinations(bits, e)]
        part = F.col("fp").bitwiseAND(mask)
        index.append(F.struct(F.lit(i).alias("part"), part.alias("value")))
        probes.append(F.transform(longs(changes), lambda c: F.struct(
            F.lit(i).alias("part"), part.bitwiseXOR(c).alias("value"))))
        # a pair that several parts find counts in the first of them
        earlier = [F.bit_count(apart.bitwiseAND(F.lit(_signed(b)).cast("long"))) > t for b, t in parts[:i]]
        fresh = F.col("part") == i
        for condition in earlier:
            fresh = fresh & condition
        first = first | fresh
    left = prints.select(F.col("fp").alias("a"), F.explode(F.flatten(F.array(*probes))).alias("k")).select("a", "k.*")
    right = prints.select(F.col("fp").alias("b"), F.explode(F.array(*index)).alias("k")).select("b", "k.*")
    return left.join(right, ["part", "value"]).filter(
        (F.col("a") < F.col("b")) & (F.bit_count(apart) <= max_bits) & first).select("a", "b")


def groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``fp, component_id, leader`` for every fingerprint in ``rows`` (``row, doc_id, fp``).

    ``component_id`` is the least id reachable over links and ``leader`` the least
    ``row`` that bears it.
    """
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    prints = written(rows.groupBy("fp").agg(first), "distinct-fingerprints")
    root = components(near_pairs(prints, max_bits))
    linked = prints.join(root, prints["fp"] == root["node"], "left").select(
        "fp", F.coalesce("root", "fp").alias("root"), "first")
    least = linked.groupBy("root").agg(F.min("first").alias("first"))
    return linked.select("fp", "root").join(least, "root").select(
        "fp", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("leader"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                               fingerprint(F.col("text")).alias("fp")), "fingerprints")
    return rows.join(groups(rows), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates: the one with the least id."""
    own = written(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
                              fingerprint(F.col("text")).alias("fp")), "fingerprinted-documents")
    leaders = groups(own.select("row", "doc.doc_id", "fp")).select("leader")
    return own.join(leaders, F.col("row") == F.col("leader"), "left_semi").select("doc.*")
