"""Best-fit packing of tokenized documents into sequences of bounded length.

How documents are packed depends on their lengths alone, and there are only as
many lengths as a sequence has places.  Spark counts the pieces of each length;
the plan is made from those counts, whatever the number of documents, and Spark
then gives each piece its place.

The plan first applies dominance reduction: a long piece and the set that fills
its sequence are fixed for good when no other filling can do better.  That holds
if the set is one piece that fills the sequence exactly, or if one piece is at
least as long as any set that could stand in its place.  What remains is packed
by best fit, longest pieces first.

Null texts count as empty; an empty text still has its end mark.  Repeated rows
and null ids are packed like any other row.  An empty table gives no sequences.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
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
from cubewright.session import pickle_by_value, table_path

pickle_by_value(__name__)
pickle_by_value(word_tokens.__name__)

#: Tokens in a sequence, and the id that ends each document.
SEQUENCE, END = 4096, 1
#: Bytes of ids from which a task hands its pieces on to Spark, so that few are held at a time.
TOGETHER = 1 << 22

#: Pieces number ``first`` and up of ``length`` lie ``each`` to a sequence, from
#: sequence ``sequence`` and place ``offset`` on.
Slot = tuple[int, int, int, int, int]


class _Plan:
    """Slots for counted pieces; sequences that are alike are handled as one."""

    def __init__(self, counts: dict[int, int], size: int):
        self.size, self.left = size, dict(counts)
        self.done = dict.fromkeys(counts, 0)
        self.slots: list[Slot] = []
        self.sequences = 0

    def place(self, length: int, n: int, each: int, sequence: int, offset: int) -> None:
        self.slots.append((length, self.done[length], each, sequence, offset))
        self.done[length] += n
        self.left[length] -= n

    def fix(self, length: int, partner: int | None, n: int) -> None:
        """Close ``n`` new sequences that hold ``length`` and ``partner``."""
        self.place(length, n, 1, self.sequences, 0)
        if partner:
            self.place(partner, n, 1, self.sequences, length)
        self.sequences += n

    def reduce(self) -> None:
        """Fix the pieces whose best company is certain."""
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                partner = self._dominating(length)
                if partner is None:
                    break
                n = self.left[length] // 2 if partner == length else self.left[length]
                self.fix(length, partner or None, min(n, self.left[partner]) if partner else n)

    def _dominating(self, length: int) -> int | None:
        """The piece that fills up ``length`` best; 0 if none fits, None if that isn't certain."""
        room = self.size - length
        self.left[length] -= 1
        fits = np.array(sorted(x for x, n in self.left.items() if n and x <= room), np.int64)
        smallest = [x for x in fits[:3].tolist() for _ in range(min(3, self.left[x]))][:3]
        single = np.array([self.left[int(x)] == 1 for x in fits])
        self.left[length] += 1
        if not len(fits):
            return 0
        best = int(fits[-1])
        if best == room or sum(smallest[:2]) > room or len(smallest) == 1:
            return best
        if len(smallest) == 3 and sum(smallest) <= room:
            return None
        other = np.searchsorted(fits, room - fits, "right") - 1
        other -= (other == np.arange(len(fits))) & single  # a lone piece can't join itself
        pairs = np.where(other >= 0, fits + fits[np.maximum(other, 0)], 0)
        return best if best >= pairs.max() else None

    def best_fit(self) -> None:
        """Put each piece, longest first, where it leaves the least room."""
        rooms: list[int] = []  # sorted; open[room] has runs of sequences with that room
        open_: dict[int, list[tuple[int, int]]] = {}

        def keep(room: int, sequence: int, n: int) -> None:
            if n and room:
                if not open_.get(room):
                    insort(rooms, room)
                open_.setdefault(room, []).append((sequence, n))

        for length in sorted(self.left, reverse=True):
            while n := self.left[length]:
                at = bisect_left(rooms, length)
                if at < len(rooms):
                    room = rooms[at]
                    sequence, alike = open_[room].pop()
                    if not open_[room]:
                        rooms.pop(at)
                else:
                    room, sequence, alike = self.size, self.sequences, -(-n // (self.size // length))
                    self.sequences += alike
                each = min(n, room // length)
                used = min(alike, n // each)
                self.place(length, used * each, each, sequence, self.size - room)
                keep(room - each * length, sequence, used)
                keep(room, sequence + used, alike - used)


def plan(counts: dict[int, int], size: int = SEQUENCE) -> tuple[list[Slot], int]:
    """Slots for ``counts[length]`` pieces of each length, and the number of sequences."""
    made = _Plan({k: n for k, n in counts.items() if n}, size)
    made.reduce()
    made.best_fit()
    return made.slots, made.sequences


def cut(docs: DataFrame, definition: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Encode the documents and cut them into pieces of at most ``size`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` (and ``ids``), with
    ``task`` and ``rank``, which number the pieces of each length.
    """
    ids = [("ids", "array<int>")] if with_ids else []
    layout = [("piece", "int"), ("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("task", "int"),
              ("rank", "long"), *ids]
    source = docs.select("doc_id", *encoder_input(F.col("text")))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, " + ", ".join(map(" ".join, layout))

    def table(doc_ids: pa.Array, taken: list[int], rows: list[tuple], parts: list[bytes]) -> pa.RecordBatch:
        columns = [doc_ids.take(pa.array(taken, pa.int64()))]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
        numbers = np.array(rows, np.int64).reshape(-1, len(types))
        columns += [pa.array(numbers[:, j]).cast(kind) for j, kind in enumerate(types)]
        if with_ids:
            ends = np.cumsum([0, *(len(x) // 4 for x in parts)]).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), "<i4")))
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", *(name for name, _ in layout)])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = WordEncoder(definition), TaskContext.get().partitionId(), {}
        for batch in batches:
            taken, rows, parts, held = [], [], [], 0
            for i, (spaced, text) in enumerate(zip(batch.column(1), batch.column(2))):
                data = encoder.encode(spaced.as_py(), text.as_py()).tobytes() + END.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(data), 4 * size)):
                    part = data[at:at + 4 * size]
                    length = len(part) // 4
                    rank = seen.get(length, 0)
                    seen[length] = rank + 1
                    taken.append(i)
                    rows.append((k, at // 4, length, zlib.crc32(part), task, rank))
                    if with_ids:
                        parts.append(part)
                held += len(data)
                if held >= TOGETHER:
                    yield table(batch.column(0), taken, rows, parts)
                    taken, rows, parts, held = [], [], [], 0
            if rows:
                yield table(batch.column(0), taken, rows, parts)

    return source.mapInArrow(pieces, schema)


def pack(docs: DataFrame, definition: str, size: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Give every piece of every document a ``sequence_id`` and an ``offset`` in that sequence."""
    pieces = written(cut(docs, definition, size, with_ids), "pieces")
    counts = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = written(counts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece-counts")
    totals = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()  # at most `size` rows
    slots, _ = plan({row["length"]: row["n"] for row in totals}, size)
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    keys = (table[:, 0] << 48) + table[:, 1]

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        slot = table[np.searchsorted(keys, (length.to_numpy() << 48) + number.to_numpy(), "right") - 1]
        nth = number.to_numpy() - slot[:, 1]
        return pd.DataFrame({"sequence_id": slot[:, 3] + nth // slot[:, 2],
                             "offset": slot[:, 4] + nth % slot[:, 2] * length.to_numpy()})

    placed = pieces.join(counts.drop("n"), ["task", "length"]).withColumn(
        "place", place(F.col("length"), F.col("before") + F.col("rank")))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    return placed.select(*columns, "place.sequence_id", "place.offset")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The place of every piece of every document."""
    return pack(spark.read.parquet(table_path(root, "documents")), tokenizer_file())


def pack_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids, each piece with its place in the packed sequences."""
    return pack(docs, tokenizer_file(), with_ids=True)
