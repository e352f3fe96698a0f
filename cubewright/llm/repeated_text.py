"""Repeated passages across documents, found with suffix arrays and removed.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts in
a document with a smaller id.  The first document to hold a passage keeps it.

1. Documents are gathered into shards.  Within every string of ``LENGTH`` bytes
   the smallest hash of ``ANCHOR`` bytes is its anchor; equal strings have equal
   anchors.  Text whose anchor stands in one document only can't be repeated and
   is left out from here on.
2. The other strings go, with their neighbours that share the anchor, to a
   bucket that the anchor names.  A bucket leaves out surroundings from a single
   document that have no hash of ``LENGTH`` bytes in common with others.  It cuts
   the rest into parts and builds a suffix array of each by Larsson and Sadakane's
   refinement.  The common prefixes of neighbours tell which strings are equal, and
   the parts are merged by binary search for the heads of one in those before.
3. Each shard learns the first document of its strings and removes what a
   smaller document has.

Anchors with very many surroundings send each string to a bucket of its own, so
none fills one bucket.  Null texts are empty.  Documents with equal ids don't
take from each other, and rows without id count as later than all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.llm.common import written
from cubewright.session import pickle_by_value, table_path

pickle_by_value(__name__)

#: Bytes of a string that counts as repeated, and of the anchors within it.
LENGTH, ANCHOR = 50, 16
#: Bytes of text in a shard, behind each bucket of anchors and of strings, and in one suffix array.
SHARD, ANCHORS_OF, STRINGS_OF, PART = 1 << 22, 1 << 24, 1 << 23, 2_000_000
#: Strings with one anchor above which they go to buckets of their own; starts in one stretch of text at most.
MANY, STRETCH = 100_000, 1024
#: Bytes by which suffixes are sorted, and bits that hold a place in a part.
DEPTH, _PLACE = 80, 21
_BLOCK = 1 << 16
_NO_ID = 2**63 - 1


def _words(text: np.ndarray, kind: str = "<u8") -> np.ndarray:
    """The eight bytes from each place on, as whole numbers; ``text`` has at least seven bytes more than places."""
    return np.ndarray(len(text) - 7, kind, text, strides=(1,))


def anchors(text: np.ndarray) -> np.ndarray:
    """The smallest hash of ``ANCHOR`` bytes within the ``LENGTH`` bytes from each place on."""
    n, window = len(text) - LENGTH + 1, LENGTH - ANCHOR + 1
    found = np.empty(max(n, 0), np.uint64)
    for at in range(0, len(found), _BLOCK):
        word = _words(text[at:at + _BLOCK + LENGTH - 1])
        mixed = word[:-8] * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= word[8:] * np.uint64(0xC2B2AE3D27D4EB4F) + (mixed >> np.uint64(29))
        mixed *= np.uint64(0x165667B19E3779F9)
        mixed ^= mixed >> np.uint64(32)
        span = 1
        while 2 * span <= window:
            mixed = np.minimum(mixed[:-span], mixed[span:])
            span *= 2
        if span < window:
            mixed = np.minimum(mixed[:span - window], mixed[window - span:])
        found[at:at + len(mixed)] = mixed
    return found


def stretches(text: np.ndarray, ends: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings with one anchor: first place, number of strings, document, and bucket and name of the anchor."""
    least = anchors(text)
    room = np.repeat(ends, np.diff(ends, prepend=0))[:len(least)] - np.arange(len(least))
    places = np.flatnonzero(room >= LENGTH)
    least = least[places]
    new = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (np.diff(places) > 1)]) if len(places) else places
    counts = np.diff(np.r_[new, len(places)])
    pieces = -(-counts // STRETCH)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts, left = np.repeat(places[new], pieces) + nth * STRETCH, np.repeat(counts, pieces) - nth * STRETCH
    name = np.repeat(least[new], pieces) * np.uint64(0xD6E8FEB86659FD93)
    bucket = (name >> np.uint64(32)) % np.uint64(buckets)
    return (starts, np.minimum(left, STRETCH), np.searchsorted(ends, starts, "right"),
            (bucket << np.uint64(32)) | (name & np.uint64(0xFFFFFFFF)))


def alike(strings: list[bytes]) -> np.ndarray:
    """Whether each string has a hash of ``LENGTH`` bytes in common with another; if not, they share no ``LENGTH`` bytes."""
    text, sizes = np.frombuffer(b"".join(strings), np.uint8), np.array([len(s) for s in strings])
    hashes = np.empty(len(text) - LENGTH + 1, np.uint64)
    for at in range(0, len(hashes), _BLOCK):
        mixed = _words(text[at:at + _BLOCK + LENGTH - 1]) * np.uint64(0x9E3779B97F4A7C15)
        for step in (8, 16, LENGTH - 32):  # from 8 bytes to 16, 32 and all
            mixed ^= mixed >> np.uint64(31)
            mixed = mixed[:-step] * np.uint64(0xC2B2AE3D27D4EB4F) + mixed[step:]
        hashes[at:at + len(mixed)] = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0x165667B19E3779F9)
    # the last bits of a hash make room for the string's number
    string, bits = np.repeat(np.arange(len(strings)), sizes - LENGTH + 1), len(strings).bit_length()
    keys = np.sort(hashes[np.arange(len(string)) + string * (LENGTH - 1)] >> np.uint64(bits) << np.uint64(bits) | string.astype(np.uint64))
    head, string = keys >> np.uint64(bits), (keys & np.uint64((1 << bits) - 1)).astype(np.int64)
    pair = np.flatnonzero((head[1:] == head[:-1]) & (string[1:] != string[:-1]))
    found = np.zeros(len(strings), bool)
    found[string[pair]] = found[string[pair + 1]] = True
    return found


def suffix_array(text: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
    """Places in the order of the first ``DEPTH`` bytes from there on; the last ``DEPTH`` bytes are padding.

    With ``wanted``, a flag for each place, only these places are sure to be in order among themselves.
    Sort keys hold the place itself in their last bits, as sorting numbers is much faster than sorting places.
    """
    n = len(text) - DEPTH
    places, mask = np.arange(n), (1 << _PLACE) - 1
    keys = np.sort((_words(text, ">u8")[:n] >> np.uint64(24)).astype(np.int64) << _PLACE | places)
    order, head = keys & mask, keys >> _PLACE
    rank = np.full(n + DEPTH, -1, np.int32)
    new = np.r_[True, head[1:] != head[:-1]][:n]
    known = 5
    while known < DEPTH:
        first = np.flatnonzero(new)
        size = np.diff(np.r_[first, n])
        open_ = np.flatnonzero(np.repeat(size > 1, size))
        if not len(open_):
            break
        rank[order] = np.repeat(first, size)
        if wanted is not None and 2 * known >= DEPTH:  # no later round needs the ranks of the others
            open_ = open_[wanted[order[open_]]]
        # groups that are equal so far are sorted by the rank of what follows
        places = order[open_]
        keys = np.sort((rank[places].astype(np.int64) << _PLACE | rank[places + known] + 1) << _PLACE | places)
        order[open_], head = keys & mask, keys >> _PLACE
        new[open_] = np.r_[True, head[1:] != head[:-1]][:len(open_)]
        known *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Bytes that each place in ``order`` shares with the one before it, counted to ``LENGTH``."""
    word, shared, on = _words(text, ">u8"), np.zeros(len(order), np.int64), np.arange(1, len(order))
    while len(on):
        differ = word[order[on] + shared[on]] ^ word[order[on - 1] + shared[on]]
        equal = sum((differ < np.uint64(1 << bits)).astype(np.int64) for bits in range(0, 64, 8))
        shared[on] += equal
        on = on[(equal == 8) & (shared[on] < LENGTH)]
    return np.minimum(shared, LENGTH)


def first_documents(strings: list[bytes], documents: np.ndarray) -> list[np.ndarray]:
    """For each place in each string where ``LENGTH`` bytes follow: the least document that holds these bytes."""
    sizes = np.array([len(s) for s in strings])
    part = np.cumsum(sizes) // PART
    # sorted heads of all parts so far with their numbers, and the least document of each number
    heads, numbers, least, parts = np.empty(0, f"S{LENGTH}"), np.empty(0, np.int64), np.empty(0, np.int64), []
    for own in np.split(np.arange(len(strings)), np.flatnonzero(np.diff(part)) + 1):
        text = np.frombuffer(b"".join([strings[i] for i in own]) + bytes(DEPTH + 8), np.uint8)
        ends = np.cumsum(sizes[own])
        whole = np.repeat(ends, sizes[own]) - np.arange(ends[-1]) >= LENGTH
        order = suffix_array(text[:-8], whole)
        order = order[whole[order]]
        new = np.flatnonzero(common_prefixes(text, order) < LENGTH)
        lowest = np.minimum.reduceat(np.repeat(documents[own], sizes[own])[order], new)
        mine = np.ndarray(len(text) - LENGTH + 1, f"S{LENGTH}", text, strides=(1,))[order[new]]
        at = np.searchsorted(heads, mine)
        known = np.zeros(len(mine), bool)
        inside = at < len(heads)
        known[inside] = heads[at[inside]] == mine[inside]
        number = np.empty(len(mine), np.int64)
        number[known], number[~known] = numbers[at[known]], len(least) + np.arange(np.sum(~known))
        least = np.r_[least, lowest[~known]]
        least[number] = np.minimum(least[number], lowest)
        heads, numbers = np.insert(heads, at[~known], mine[~known]), np.insert(numbers, at[~known], number[~known])
        parts.append((order, np.repeat(number, np.diff(np.r_[new, len(order)])), ends, sizes[own]))
    found = []
    for order, number, ends, size in parts:
        first = np.empty(int(ends[-1]), np.int64)
        first[order] = least[number]
        found += [first[end - n:end - LENGTH + 1] for end, n in zip(ends, size)]
    return found


def _shards(docs: DataFrame) -> DataFrame:
    """``shard, ids, ends, text``: documents side by side, compressed."""
    schema = pa.schema([("shard", pa.int64()), ("ids", pa.binary()), ("ends", pa.binary()), ("size", pa.int64()), ("text", pa.binary())])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        pack, task, made = zstandard.ZstdCompressor(level=3).compress, TaskContext.get().partitionId(), 0
        ids, texts, size = [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in texts])
            return pa.RecordBatch.from_pylist([{
                "shard": (task << 32) + made, "ids": np.array(ids, np.int64).tobytes(), "ends": ends.astype(np.int64).tobytes(),
                "size": size, "text": pack(b"".join(texts))}], schema)

        for batch in batches:
            for id_, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(_NO_ID if id_ is None else id_)
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= SHARD:
                    yield row()
                    ids, texts, size, made = [], [], 0, made + 1
        if ids:
            yield row()

    text = F.coalesce("text", F.lit("")).cast("binary")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        gather, "shard long, ids binary, ends binary, size long, text binary")


def _opened(text: bytes, ends: bytes) -> tuple[np.ndarray, np.ndarray]:
    import zstandard

    return np.frombuffer(zstandard.ZstdDecompressor().decompress(text), np.uint8), np.frombuffer(ends, np.int64)


def _shared_anchors(shards: DataFrame, buckets: int) -> DataFrame:
    """``shard, bucket, names, many``: the anchors of each shard that stand in several documents."""
    schema = pa.schema([("bucket", pa.int64()), ("shard", pa.int64()), ("names", pa.binary()), ("marks", pa.binary())])

    def list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ends, data in zip(*(batch.column(i).to_pylist() for i in range(3))):
                _, _, document, name = stretches(*_opened(data, ends), buckets)
                if not len(name):
                    continue
                order = np.argsort(name, kind="stable")
                name, document = name[order], document[order]
                new = np.flatnonzero(np.r_[True, name[1:] != name[:-1]])
                times = np.diff(np.r_[new, len(name)])
                several = np.maximum.reduceat(document, new) > np.minimum.reduceat(document, new)
                # how often, as a power of two, and whether in several documents
                marks, name = (np.ceil(np.log2(times)).astype(np.uint8) << 1) | several, name[new]
                cut = np.flatnonzero(np.diff(name >> np.uint64(32))) + 1
                yield pa.RecordBatch.from_pylist([
                    {"bucket": int(n[0] >> np.uint64(32)), "shard": shard, "names": n.astype(np.uint32).tobytes(), "marks": m.tobytes()}
                    for n, m in zip(np.split(name, cut), np.split(marks, cut))], schema)

    def common(rows: pd.DataFrame) -> pd.DataFrame:
        names = [np.frombuffer(x, np.uint32) for x in rows["names"]]
        marks = np.frombuffer(b"".join(rows["marks"]), np.uint8)
        every, own, times = np.unique(np.concatenate(names), return_inverse=True, return_counts=True)
        several = (times > 1) | (np.bincount(own, marks & 1) > 0)
        many = np.bincount(own, 2.0 ** (marks >> 1)) > MANY
        ends = np.cumsum([len(x) for x in names])[:-1]
        kept = [(n[several[o]].tobytes(), many[o][several[o]].tobytes()) for n, o in zip(names, np.split(own, ends))]
        found = pd.DataFrame(kept, columns=["names", "many"])
        return found.assign(shard=rows["shard"], bucket=rows["bucket"])[found["names"].str.len() > 0]

    listed = shards.select("shard", "ends", "text").mapInArrow(list_anchors, "bucket long, shard long, names binary, marks binary")
    return listed.groupBy("bucket").applyInPandas(common, "shard long, bucket long, names binary, many binary")


def _strings(shard: pd.Series, shared: pd.DataFrame, anchor_buckets: int, buckets: int):
    """The text of a shard that others may hold too.

    Returns text, ids, ends; first place, number of strings, document and string
    number of each stretch; and the distinct strings with their buckets.
    """
    text, ends = _opened(shard["text"], shard["ends"])
    ids = np.frombuffer(shard["ids"], np.int64)
    starts, counts, document, name = stretches(text, ends, anchor_buckets)
    known = [np.frombuffer(n, np.uint32).astype(np.uint64) | np.uint64(int(b) << 32) for n, b in zip(shared["names"], shared["bucket"])]
    known = np.concatenate(known) if known else np.empty(0, np.uint64)
    many = np.frombuffer(b"".join(shared["many"]), bool)
    order = np.argsort(known)
    known, many = known[order], many[order]
    at = np.minimum(np.searchsorted(known, name), max(len(known) - 1, 0))
    taken = np.flatnonzero(known[at] == name) if len(known) else np.empty(0, np.int64)
    alone = many[at[taken]] if len(known) else np.empty(0, bool)
    each = np.where(alone, counts[taken], 1)  # strings of a very common anchor go one by one
    nth = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
    starts, document = np.repeat(starts[taken], each) + nth, np.repeat(document[taken], each)
    counts = np.where(np.repeat(alone, each), 1, np.repeat(counts[taken], each))
    bucket = (np.repeat(name[taken], each) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(buckets)
    whole, distinct, numbers, home = text.tobytes(), {}, np.empty(len(starts), np.int64), []
    for i, (a, b, own, lone) in enumerate(zip(starts.tolist(), (starts + counts + LENGTH - 1).tolist(), bucket.tolist(),
                                              np.repeat(alone, each).tolist())):
        string = whole[a:b]
        numbers[i] = number = distinct.setdefault(string, len(distinct))
        if number == len(home):
            home.append(crc32(string) % buckets if lone else own)
    return text, ids, ends, starts, counts, document, numbers, list(distinct), np.array(home, np.int64)


def remove_repeated(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for documents with ``doc_id`` and ``text``; ``kept`` is binary."""
    shards = written(_shards(docs), "text-shards")
    size = shards.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    anchor_buckets, buckets = 1 + size // ANCHORS_OF, 1 + size // STRINGS_OF
    shared = written(_shared_anchors(shards, anchor_buckets), "shared-anchors")

    def send(shard: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        columns = ["bucket", "shard", "numbers", "sizes", "first", "last", "text"]
        if not len(shared):
            return pd.DataFrame([], columns=columns)
        _, ids, _, _, _, document, numbers, strings, home = _strings(shard.iloc[0], shared, anchor_buckets, buckets)
        first, last = np.full(len(strings), _NO_ID), np.full(len(strings), -_NO_ID - 1)
        np.minimum.at(first, numbers, ids[document])
        np.maximum.at(last, numbers, ids[document])
        order = np.argsort(home, kind="stable")
        rows = []
        for own in np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(order) else []:
            texts = [strings[i] for i in own]
            rows.append((home[own[0]], shard["shard"][0], own.astype(np.uint32).tobytes(),
                         np.array([len(t) for t in texts], np.uint32).tobytes(), first[own].tobytes(), last[own].tobytes(),
                         _packed(b"".join(texts))))
        return pd.DataFrame(rows, columns=columns)

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        distinct: dict[bytes, int] = {}
        number, firsts, lasts = [], [], []
        for row in rows.itertuples():
            text, sizes = _unpacked(row.text), np.frombuffer(row.sizes, np.uint32)
            ends = np.cumsum(sizes).tolist()
            number.append(np.array([distinct.setdefault(text[a:b], len(distinct)) for a, b in zip([0, *ends], ends)], np.int64))
            firsts.append(np.frombuffer(row.first, np.int64))
            lasts.append(np.frombuffer(row.last, np.int64))
        documents, last = np.full(len(distinct), _NO_ID), np.full(len(distinct), -_NO_ID - 1)
        np.minimum.at(documents, np.concatenate(number), np.concatenate(firsts))
        np.maximum.at(last, np.concatenate(number), np.concatenate(lasts))
        strings = list(distinct)
        sought = np.flatnonzero(alike(strings) | (documents < last))
        if not len(sought):
            return pd.DataFrame([], columns=["shard", "runs"])
        least, sizes = first_documents([strings[i] for i in sought], documents[sought]), np.zeros(len(strings), np.int64)
        sizes[sought] = [len(x) for x in least]
        flat, string = np.concatenate(least), np.repeat(np.arange(len(strings)), sizes)
        new = np.flatnonzero(np.r_[True, (flat[1:] != flat[:-1]) | (string[1:] != string[:-1])])
        start = new - (np.cumsum(sizes) - sizes)[string[new]]
        length, run_of = np.diff(np.r_[new, len(flat)]), np.searchsorted(string[new], np.arange(len(strings) + 1))
        found = []
        for row, own in zip(rows.itertuples(), number):
            times = run_of[own + 1] - run_of[own]
            runs = np.repeat(run_of[own], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            told = flat[new[runs]] < np.repeat(np.frombuffer(row.last, np.int64), times)
            if told.any():
                runs, named = runs[told], np.repeat(np.frombuffer(row.numbers, np.uint32), times)[told]
                found.append((row.shard, np.stack([named.astype(np.int64), start[runs], length[runs], flat[new[runs]]]).tobytes()))
        return pd.DataFrame(found, columns=["shard", "runs"])

    def remove(shard: pd.DataFrame, told: pd.DataFrame) -> pd.DataFrame:
        row, known = shard.iloc[0], told[told["runs"].isna()]
        text, ends = _opened(row["text"], row["ends"])
        ids, change = np.frombuffer(row["ids"], np.int64), np.zeros(len(text) + 1, np.int32)
        runs = [np.frombuffer(x, np.int64).reshape(4, -1) for x in told["runs"].dropna()]
        if runs:
            _, _, _, starts, _, document, numbers, strings, _ = _strings(row, known, anchor_buckets, buckets)
            string, start, length, first = np.concatenate(runs, axis=1)
            order = np.argsort(string, kind="stable")
            string, start, length, first = string[order], start[order], length[order], first[order]
            at = np.searchsorted(string, numbers)
            times = np.searchsorted(string, numbers, "right") - at
            run = np.repeat(at, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            later = first[run] < np.repeat(ids[document], times)
            begin = (np.repeat(starts, times) + start[run])[later]
            np.add.at(change, begin, 1)
            np.add.at(change, begin + length[run][later] + LENGTH - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        begins = np.r_[0, ends[:-1]]
        fresh = gone & ~np.r_[False, gone[:-1]]
        fresh[begins[begins < ends]] = gone[begins[begins < ends]]
        total, spans = np.r_[0, np.cumsum(gone)], np.r_[0, np.cumsum(fresh)]
        left = text[~gone].tobytes()
        kept = ends - total[ends]
        return pd.DataFrame({
            "doc_id": pd.Series([None if i == _NO_ID else i for i in ids.tolist()], dtype="Int64"), "n_bytes": ends - begins,
            "n_removed": total[ends] - total[begins], "n_spans": spans[ends] - spans[begins],
            "kept": [left[a:b] for a, b in zip(np.r_[0, kept[:-1]].tolist(), kept.tolist())]})

    groups = lambda rows: rows.toDF(*rows.columns).groupBy("shard")
    sent = groups(shards).cogroup(groups(shared)).applyInPandas(
        send, "bucket long, shard long, numbers binary, sizes binary, first binary, last binary, text binary")
    runs = written(sent.groupBy("bucket").applyInPandas(compare, "shard long, runs binary"), "first-documents")
    told = shared.withColumn("runs", F.lit(None).cast("binary")).unionByName(runs, allowMissingColumns=True)
    return groups(shards).cogroup(groups(told)).applyInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _packed(data: bytes) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=3).compress(data)


def _unpacked(data: bytes) -> bytes:
    import zstandard

    return zstandard.ZstdDecompressor().decompress(data)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document when passages of smaller documents are removed, as counts and a digest."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return remove_repeated(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
