"""Secrets in texts: known forms, and strings that compression finds novel.

Assignments to password-like names, access keys and long hexadecimal strings
are always reported.  Beyond them, a string near a sensitive word, or near a
secret found so, is reported if it adds many compressed bytes to its
surroundings, not counting its own copies there.  The compressor is primed with
common identifiers and words, so names and prose compress well and random keys
do not.  Links, paths and other strings made of words and numbers are read part
by part, and only parts that are neither can be secret.

Null and empty texts have no secrets.  Each row is searched by itself, so
repeated rows and extra columns do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cubewright.llm.common import span_text, touching
from cubewright.session import pickle_by_value, table_path

pickle_by_value(__name__)

#: Kinds that their form decides alone, in the order of reports.
BASE = ("assign", "access", "hex")
#: Compressed bytes per character from which a string counts as novel.
NOVEL = 0.6
#: Characters around a string that the compressor sees before it.
AROUND = 200
#: Characters between a string and the sensitive word or secret that makes it suspect, at most.
NEAR = 100
#: Characters of a string that may be novel, at least.
LEAST = 16

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Parts of all sensitive words; a text without them needs no closer look.
_HINTS = ("passw", "secret", "token", "api", "credential", "bearer", "private", "auth")
_HEX_BYTES = bytes(120 if chr(b) in "0123456789abcdef" else 32 for b in range(256))
#: Whole words only, also within names such as ``accessToken`` and ``ACCESS_TOKEN``.
_SENSITIVE = re.compile(
    r"(?:(?<![A-Za-z])|(?<=[a-z])(?=[A-Z]))"
    r"(?i:(?:password|passwd|secret|token|api.?key|credential|bearer|private.key)s?|auth(?:entication|orization)?)"
    r"(?!(?<=[a-z])[a-z]|(?<=[A-Z])[A-Za-z])")
#: A word or a number, as links, paths and names are made of.
_PLAIN = re.compile(r"[A-Z]?[a-z]+[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]{1,8}|")
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}")
#: Sensitive words that name the value beside them in the same string, such as ``private_key=...``.
_NAME = re.compile(rf"(?:(?<![A-Za-z0-9+/_=-]){_SENSITIVE.pattern}|{_SENSITIVE.pattern}(?=[_=-]))")
#: The short last line of a key block.
_LAST_LINE = re.compile(r"(?:\s|\\[nr])+([A-Za-z0-9+/]{1,15}={0,2})(?=(?:\s|\\[nr])*-----END)")

#: Words and identifiers that the compressor knows from the start.
DICTIONARY = b"""
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 aaaaaaaaaaaaaaaa xxxxxxxxxxxxxxxx 0000000000000000
access_token refresh_token client_secret client_id private_key public_key api_key secret_key session_id user_name
username password passwd authorization authentication credential certificate bearer token header request response
configuration environment variable default placeholder example_value your_api_key_here change_me insert_key_here
get_value set_value create_user delete_user update_user is_valid to_string from_string parse_json read_file write_file
function return import class const string number object array boolean null undefined true false public static void
information international organization government development management university community application
January February March April May June July August September October November December
https http www index html version description identifier reference parameter required optional enabled disabled
"""


def _plain(value: str) -> bool:
    return all(_PLAIN.fullmatch(part) for part in re.split("[_=+-]", value))


def _parts(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The string, or the parts of a link or path that are not made of words and numbers."""
    parts, at = [], start
    for part in text[start:end].split("/"):
        parts.append((at, at + len(part), _plain(part)))
        at += len(part) + 1
    words = [b - a for a, b, plain in parts if plain]
    if 2 * sum(words) < end - start and sum(n >= 4 for n in words) < 2:  # keys hold slashes too
        yield start, end
        return
    for a, b, plain in parts:
        if not plain and b - a >= LEAST:
            yield a, b


def _strings(text: str) -> Iterator[tuple[int, int]]:
    """Long strings without spaces that may be secret."""
    for start, end in _named(text):
        yield from _parts(text, start, end)


def _named(text: str) -> Iterator[tuple[int, int]]:
    """Long strings without spaces, cut at the names in them."""
    for found in _STRING.finditer(text):
        start = found.start()
        for name in _NAME.finditer(text, start, found.end()):
            if name.start() - start >= LEAST:
                yield start, name.start()
            start = name.end()
        if found.end() - start >= LEAST:
            yield start, found.end()


def _novel(text: str, taken: Callable[[int, int], bool]) -> Iterator[tuple[str, int, int, int]]:
    """Novel strings near sensitive words or near other secrets found so, outside the spans that are taken.

    Keys are often written in several lines or parts, so each secret leads to the next one.
    """
    import zstandard

    known = zstandard.ZstdCompressionDict(DICTIONARY, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    pack = zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False).compress

    def novel(start: int, end: int) -> bool:
        value = text[start:end]
        if not (any(c.isdigit() for c in value) and any(c.isalpha() for c in value)):
            return False
        bare = value.strip("=_-") or value
        wide = AROUND + len(value)  # so that no copy is cut where the surroundings end
        before = text[max(0, start - wide):start].replace(bare, " " * len(bare))[-AROUND:]
        around = (before + text[end:end + wide].replace(bare, " " * len(bare))[:AROUND]).encode()
        return len(pack(around + value.encode())) - len(pack(around)) >= NOVEL * len(value)

    def secret(start: int, end: int) -> tuple[int, int] | None:
        """The part of a string that is secret: all of it, or what follows the last sensitive word in it."""
        if taken(start, end) or novel(start, end):
            return start, end
        behind = max((word.end() for word in _SENSITIVE.finditer(text, start, end)), default=end)
        return (behind, end) if end - behind >= LEAST and novel(behind, end) else None

    words = [word.span() for word in _SENSITIVE.finditer(text)]
    strings = list(_strings(text)) if words else []
    found: dict[tuple[int, int], tuple[int, int] | None] = {}
    nth, reach = 0, -1
    for start, end in strings:  # behind a word or a secret
        while nth < len(words) and words[nth][0] < end:
            reach = max(reach, words[nth][1] + NEAR)
            nth += 1
        if start <= reach:
            found[start, end] = secret(start, end)
            if found[start, end]:
                reach = max(reach, end + NEAR)
    nth, reach = len(words) - 1, len(text) + 1
    for start, end in reversed(strings):  # before one
        while nth >= 0 and words[nth][1] > start:
            reach = min(reach, words[nth][0] - NEAR)
            nth -= 1
        if end >= reach and (start, end) not in found:
            found[start, end] = secret(start, end)
        if found.get((start, end)):
            reach = min(reach, start - NEAR)
    for start, end in filter(None, found.values()):
        if not taken(start, end):
            yield "novel", start, end, start
        if last := _LAST_LINE.match(text, end):
            yield "novel", *last.span(1), last.start(1)


def find_secrets(text: str) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, value_start)`` of every secret, by start and then kind."""
    lower = text.lower()
    hinted = any(hint in lower for hint in _HINTS)
    spans = []
    if hinted:
        spans += [("assign", *m.span(), m.start(1)) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [("access", *m.span(), m.start()) for m in _ACCESS.finditer(text)]
    if b"x" * 24 in text.encode().translate(_HEX_BYTES):
        spans += [("hex", *m.span(), m.start()) for m in _HEX.finditer(text)]
    if hinted:
        spans += _novel(text, touching((start, end) for _, start, end, _ in spans))
    return sorted(spans, key=lambda s: (s[1], (*BASE, "novel").index(s[0])))


def secrets(text: Column) -> Column:
    """The secrets in a text column: kind, start, end, and where the secret value starts."""

    @pandas_udf("array<struct<kind: string, start: int, end: int, value_start: int>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "value_start")
        for batch in texts:
            yield pd.Series([[dict(zip(names, s)) for s in find_secrets(t or "")] for t in batch], dtype=object)

    return spans(text)


def masked(text: str, spans: Iterable[dict]) -> str:
    """The text with every secret value replaced by ``[secret]``; values that overlap are replaced together."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: s["value_start"]):
        if span["end"] > done:
            parts += [text[done:max(done, span["value_start"])], "[secret]"]
            done = span["end"]
    return "".join([*parts, text[done:]])


def mask(text: Column, found: Column) -> Column:
    """The text column with its secrets masked; only texts with secrets are sent to Python."""

    @pandas_udf("string")
    def cover(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else masked(t, s) for t, s in zip(texts, spans)], dtype=object)

    some = F.size(found) > 0
    return F.when(some, cover(F.when(some, text), found)).otherwise(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of secrets in every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = docs.select("doc_id", secrets(F.col("text")).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(of, BASE), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("found")).alias("spans"))


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets masked in ``text`` and ``n_chars`` counted anew where one was."""
    marked = docs.select(F.struct("*").alias("doc"), secrets(F.col("text")).alias("found"))
    masked = marked.withColumn("masked", mask(F.col("doc.text"), F.col("found")))
    changed = {"text": F.col("masked")}
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = F.when(F.size("found") == 0, F.col("doc.n_chars")).otherwise(length)
    return masked.select(*(changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns))
