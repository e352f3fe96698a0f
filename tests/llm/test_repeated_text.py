"""Removal of repeated passages, against brute force."""

import os
import random
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from cubewright.llm import repeated_text


def without_repeats(rows, length=repeated_text.LENGTH):
    """Every string of ``length`` bytes with its least document, then each document in turn."""
    first = {}
    later = lambda i: (i is None, i or 0)
    for i, text in sorted(rows, key=lambda r: later(r[0])):
        data = (text or "").encode()
        for at in range(len(data) - length + 1):
            first.setdefault(data[at:at + length], i)
    for i, text in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - length + 1):
            if later(first[data[at:at + length]]) < later(i):
                gone[at:at + length] = True
        kept = bytes(np.frombuffer(data, np.uint8)[~gone[:-1]])
        yield i, len(data), int(gone.sum()), int((gone[:-1] & ~np.r_[False, gone[:-2]]).sum()) if data else 0, sha256(kept).hexdigest()


def found(spark, tmp_path, rows):
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS shard", "2 AS kept").write.parquet(f"{tmp_path}/documents.parquet")
    return sorted(map(str, map(tuple, repeated_text.documents_without_repeats(spark, str(tmp_path)).collect())))


@pytest.mark.parametrize("many", [100_000, 2])
def test_odd_texts(spark, tmp_path, monkeypatch, many):
    """Made-up passages: copies, overlaps, periodic text, equal and missing ids, bytes beyond ASCII."""
    monkeypatch.setattr(repeated_text, "MANY", many)
    monkeypatch.setattr(repeated_text, "PART", 3000)
    draw = random.Random(4)
    passage = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    parts = [passage(n) for n in (49, 50, 51, 70, 120, 400)] + ["x" * 300, "ab" * 90, "\0" * 60, "the same words again "]
    rows = [(i, "".join(draw.choice(parts) if draw.random() < 0.6 else passage(draw.randint(0, 90)) for _ in range(draw.randint(0, 6))))
            for i in range(-20, 60)]
    rows += [(100, None), (101, ""), (5, parts[5]), (None, parts[5] + parts[4]), (None, parts[4]), (102, "y" * 5000), (103, "y" * 4000)]
    assert found(spark, tmp_path, rows) == sorted(map(str, without_repeats(rows)))


def test_no_documents(spark, tmp_path):
    assert found(spark, tmp_path, []) == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows = duckdb.sql(f"SELECT doc_id, text FROM '{root}/documents.parquet'").fetchall()
    result = repeated_text.documents_without_repeats(spark, root).collect()
    assert sorted(map(str, map(tuple, result))) == sorted(map(str, without_repeats(rows)))


def test_suffix_arrays():
    draw = np.random.default_rng(1)
    for letters in (2, 4, 200):
        text = np.r_[np.tile(draw.integers(1, 1 + letters, 300), 3), draw.integers(1, 1 + letters, 500), np.zeros(88, int)].astype(np.uint8)
        data, order = text.tobytes(), repeated_text.suffix_array(text[:-8])
        heads = [data[i:i + 80] for i in order]
        assert heads == sorted(heads) and sorted(order) == list(range(len(text) - 88))
        shared = [0] + [len(os.path.commonprefix([a, b])) for a, b in zip(heads, heads[1:])]
        assert repeated_text.common_prefixes(text, order).tolist() == [min(x, 50) for x in shared]


def test_strings_with_common_bytes():
    """Made-up strings over few letters, some of them cut from others."""
    draw = random.Random(7)
    strings = ["".join(draw.choice("abcd") for _ in range(draw.randint(50, 150))).encode() for _ in range(60)]
    strings += [s[-50:] + b"x" * i for i, s in enumerate(strings[:20])] + [b"y" + s[:49] for s in strings[20:40]] + [b"z" * 200]
    parts = [{s[i:i + 50] for i in range(len(s) - 49)} for s in strings]
    assert repeated_text.alike(strings).tolist() == [
        any(a & b for j, b in enumerate(parts) if j != i) for i, a in enumerate(parts)]


def test_no_suffix_array_without_repeats(spark, tmp_path, monkeypatch):
    """Documents that share a phrase, but no passage long enough to be removed."""
    def unexpected(strings, documents):
        raise AssertionError(strings)

    monkeypatch.setattr(repeated_text, "first_documents", unexpected)
    draw = random.Random(8)
    words = lambda: "".join(draw.choice("abcdefgh ") for _ in range(60))
    rows = [(i, f"{words()} a phrase that all of them hold {words()}") for i in range(30)]
    assert found(spark, tmp_path, rows) == sorted(map(str, without_repeats(rows)))
