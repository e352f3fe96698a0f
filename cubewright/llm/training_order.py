"""Token sequences in training order, cut into shards of fixed-size records.

Documents are encoded, joined end to end and cut into sequences of equal length.
A keyed Feistel network, walked until it falls into the range, permutes the
sequence numbers: each sequence gets its own slot in the training order without
a sort by random numbers and without a table of the order.  Slots are dealt to
shards by range, so a reader finds any slot by arithmetic, reads forward from
there, and resumes where it stopped.

Ids are stored as little-endian unsigned 16-bit numbers.  The last sequence of
each task is filled up with end marks; ``n_tokens`` tells how many ids are real.
Null texts count as empty; an empty text still has its end mark.  An empty table
gives no sequences.  A sequence number depends on how the input is split among
tasks, so the written table, not a second run, is what a training job resumes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cubewright.llm import word_tokens
from cubewright.llm.common import written
from cubewright.llm.word_tokens import WordEncoder, encoder_input, tokenizer_file
from cubewright.session import fresh_dir, pickle_by_value, table_path

pickle_by_value(__name__)
pickle_by_value(word_tokens.__name__)

#: Tokens in a sequence, sequences in a shard, the id that ends a document, and the key of the order.
SEQUENCE, SHARD, END, KEY = 2048, 4096, 1, 20_240_601


def permute(numbers: np.ndarray, n: int, key: int = KEY) -> np.ndarray:
    """Map ``0 .. n - 1`` onto itself; every key gives another order."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(0, 1 << 63, 6, dtype=np.uint64)

    def network(x: np.ndarray) -> np.ndarray:
        left, right = x >> np.uint64(half), x & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(64 - half) & mask)
        return left << np.uint64(half) | right

    slots = network(numbers.astype(np.uint64))
    while (outside := slots >= n).any():
        slots[outside] = network(slots[outside])
    return slots.astype(np.int64)


def sequences(docs: DataFrame, definition: str, length: int = SEQUENCE) -> DataFrame:
    """``task, nth, n_tokens, tokens``: the documents' ids end to end, in runs of ``length``."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, rest, nth = WordEncoder(definition), TaskContext.get().partitionId(), np.empty(0, "<u2"), 0
        names, end = ["task", "nth", "n_tokens", "tokens"], np.array([END], "<u2")

        def rows(ids: np.ndarray, n_tokens: int) -> pa.RecordBatch:
            tokens = [run.tobytes() for run in ids.reshape(-1, length)]
            return pa.RecordBatch.from_arrays([
                pa.array([task] * len(tokens), pa.int32()), pa.array(range(nth, nth + len(tokens)), pa.int64()),
                pa.array([n_tokens] * len(tokens), pa.int32()), pa.array(tokens, pa.binary())], names=names)

        for batch in batches:
            parts = [rest]
            for spaced, text in zip(batch.column(0), batch.column(1)):
                parts += [encoder.encode(spaced.as_py(), text.as_py()).astype("<u2"), end]
            ids = np.concatenate(parts)
            whole = len(ids) // length
            rest = ids[whole * length:]
            yield rows(ids[:whole * length], length)
            nth += whole
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), END, "<u2")]), len(rest))

    schema = "task int, nth long, n_tokens int, tokens binary"
    return docs.select(*encoder_input(F.col("text"))).mapInArrow(runs, schema)


def training_order(docs: DataFrame, definition: str, length: int = SEQUENCE, shard: int = SHARD,
                   key: int = KEY) -> DataFrame:
    """``shard, record, slot, n_tokens, tokens``: each partition holds one shard, in order."""
    cut = written(sequences(docs, definition, length), "sequences")
    counts = cut.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # a row for each task
    # once written, its size is known, and Spark can join it without dealing out the sequences
    offsets = written(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"), "offsets")
    total = cut.count()

    @pandas_udf("long")
    def slot_of(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, key))

    slot = slot_of(F.col("before") + F.col("nth"))
    placed = cut.join(offsets, "task").select(slot.alias("slot"), "n_tokens", "tokens")
    placed = placed.select(
        F.floor(F.col("slot") / shard).cast("int").alias("shard"), (F.col("slot") % shard).cast("int").alias("record"),
        "slot", "n_tokens", "tokens")
    return placed.repartitionById(max(1, -(-total // shard)), "shard").sortWithinPartitions("shard", "slot")


def write_shards(ordered: DataFrame, path: str) -> DataFrame:
    """Write the result of ``training_order`` to ``path`` and read it back: a folder with one file for each shard.

    The rows must be sorted by shard first, or else Spark sorts them again and loses the order of the slots.
    """
    ordered.write.partitionBy("shard").parquet(path)
    return ordered.sparkSession.read.schema(ordered.schema).parquet(path).select(ordered.columns)


def read_from(spark: SparkSession, path: str, slot: int, shard: int = SHARD) -> DataFrame:
    """The sequences from ``slot`` on; earlier shards are not opened."""
    rows = spark.read.parquet(path)
    return rows.filter((F.col("shard") >= slot // shard) & (F.col("slot") >= slot)).orderBy("slot")


def ordered_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as token sequences in training order, from the shards written for them."""
    ordered = training_order(spark.read.parquet(table_path(root, "documents")), tokenizer_file())
    return write_shards(ordered, fresh_dir(spark, "work", "shards"))
