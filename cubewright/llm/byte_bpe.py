"""Byte-level BPE encoding and decoding as a tree of joins.

A text is halved until its parts are short, the parts are encoded, and
neighbours are joined on the way up.  A cut may fall inside a word, so a join
encodes a window around it again.  The window grows until both of its ends lie
where the split pattern always ends a match; no token beyond can then depend on
the cut.  The join is associative, so the ids equal those of the whole text.
Decoding joins the bytes of the parts in the same way.

Null and empty texts have no tokens.  Special tokens in a text are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cubewright.session import pickle_by_value, table_path

pickle_by_value(__name__)

#: How a text splits into pieces that are merged one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of a part that is encoded at once, and tokens of one that is decoded at once.
PART = 1 << 10
#: Characters on each side of a cut that the first window spans.
WINDOW = 32
#: White space so long that the pattern could run out of memory on it.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def rank_file(folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> bytes:
    """Contents of a rank file, read once and shipped to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class ByteBpe:
    """Encodes and decodes whole texts with the ranks of a ``.tiktoken`` file."""

    def __init__(self, ranks: bytes, part: int = PART):
        import tiktoken

        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self._base = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self._piece = tiktoken.Encoding("piece", pat_str=r"[\s\S]+", mergeable_ranks=table, special_tokens={})
        self._part = part

    @staticmethod
    def _ends_match(text: str, at: int) -> bool:
        """Whether a match always ends before ``at``: no match holds white space behind another character.

        Python counts four separators as white space that the pattern does not; they never qualify.
        """
        return text[at].isspace() and text[at] not in "\x1c\x1d\x1e\x1f" and not text[at - 1].isspace()

    def encode(self, text: str) -> list[int]:
        return self._encode(text, 0, len(text))

    def _at_once(self, text: str) -> list[int]:
        """Ids of a text without halving it.

        Long white space is one match, less its last character if more text follows.
        """
        ids, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._base.encode_ordinary(text[at:run.start()])
            ids += self._piece.encode_ordinary(text[run.start():end])
            at = end
        return ids + self._base.encode_ordinary(text[at:])

    def _encode(self, text: str, start: int, end: int) -> list[int]:
        if end - start <= self._part:
            return self._at_once(text[start:end])
        middle = (start + end) // 2
        return self._join(text, start, middle, end, self._encode(text, start, middle), self._encode(text, middle, end))

    def _join(self, text: str, start: int, cut: int, end: int, left: list[int], right: list[int]) -> list[int]:
        """Ids of ``text[start:end]`` from those of its parts before and behind ``cut``."""
        first, last, reach = cut, cut, WINDOW
        while True:
            first, last = max(start, cut - reach), min(end, cut + reach)
            while first > start and first < cut and not self._ends_match(text, first):
                first += 1
            while last < end and last > cut and not self._ends_match(text, last):
                last -= 1
            if first < cut < last:
                break
            reach *= 2
        encode = self._at_once
        before, behind = len(encode(text[first:cut])), len(encode(text[cut:last]))
        return left[:len(left) - before] + encode(text[first:last]) + right[behind:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self._part:
            return self._base.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_text(text: Column, ranks: bytes) -> Column:
    """The token ids of a text column."""

    @pandas_udf("array<int>")
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = ByteBpe(ranks)
        for batch in texts:
            yield pd.Series([coder.encode(t or "") for t in batch], dtype=object)

    return encoded(text)


def decode_ids(ids: Column, ranks: bytes) -> Column:
    """The bytes that an array of token ids stands for."""

    @pandas_udf("binary")
    def decoded(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = ByteBpe(ranks)
        for batch in arrays:
            yield pd.Series([coder.decode([] if a is None else list(a)) for a in batch], dtype=object)

    return decoded(ids)


def document_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document, and digests of its ids and of their decoded bytes."""
    ranks = rank_file()

    @pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder, shown = ByteBpe(ranks), [str(i) for i in range(1 << 16)]
        for batch in texts:
            rows = []
            for text in batch:
                ids = coder.encode(text or "")
                listed = ",".join(map(shown.__getitem__, ids))
                rows.append((len(ids), sha256(listed.encode()).hexdigest(), sha256(coder.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(table_path(root, "documents"))
    return docs.select("doc_id", digests(F.col("text")).alias("d")).select("doc_id", "d.*")
