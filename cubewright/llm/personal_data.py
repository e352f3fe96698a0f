"""Personal data in texts: patterns propose, checksums confirm, context scores.

Email addresses, IP addresses, card numbers and international phone numbers are
reported wherever their pattern and checks hold.  Weaker patterns (bank account
numbers, short cards, national phone numbers, social security numbers) must also
reach ``LEAST_SCORE``, which takes a checksum or a telling word shortly before.

Null and empty texts have no spans.  Each row is searched by itself, so repeated
rows and extra columns do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from cubewright.llm.common import span_text, touching
from cubewright.session import pickle_by_value, table_path

pickle_by_value(__name__)

#: Kinds that a pattern and its checks decide alone, in the order of reports.
BASE = ("email", "ip", "card", "phone")
LEAST_SCORE = 0.7
#: Characters before a match in which words change its score.
NEARBY = 40

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Weaker kinds: pattern, score of a bare match, and words that raise it by 0.4.
WEAK = {
    "iban": (re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"), 0.8, r"iban|account|konto"),
    "national_phone": (re.compile(r"(?<![\w+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"), 0.4,
                       r"phone|call|tel|fax|mobile"),
    "short_card": (re.compile(r"(?<![\w-])[0-9](?:[ -]?[0-9]){12,14}(?![\w-])"), 0.4, r"card|visa|amex|credit"),
    "social_security": (re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"), 0.4, r"ssn|social security"),
}
#: Characters of an account number by country.
IBAN_LENGTH = {country: int(length) for length, countries in (part.split(":") for part in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG 25:LY,PT,ST "
    "26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,EG,GT,HN,HU,LB,NI,PL,SV 29:BR,PS,QA,UA "
    "30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}
#: Scores of the base kinds and words that raise them, for readers that rank spans.
STRONG = {"email": (0.9, "mail|contact"), "ip": (0.7, "address|host|server"), "card": (0.8, "card|visa|credit"),
          "phone": (0.8, "phone|call|tel|fax|mobile")}


def _digits(text: str) -> list[int]:
    return [int(c) for c in text if "0" <= c <= "9"]


def luhn(text: str) -> bool:
    """Whether the digits of ``text`` pass the Luhn check of card numbers."""
    digits = _digits(text)[::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def mod_97(text: str) -> bool:
    """Whether ``text`` passes the check of international bank account numbers."""
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers, each as long as its country prescribes, whatever follows."""
    at = 0
    while found := WEAK["iban"][0].search(text, at):
        start, end = found.span()
        length = IBAN_LENGTH.get(text[start:start + 2])
        if length:
            places = [i for i in range(start, end) if text[i] != " "]
            end = places[length - 1] + 1 if len(places) >= length else start
        if end > start and not text[end:end + 1].isalnum() and mod_97(text[start:end]):
            yield start, end
            at = end
        else:
            at = start + 4


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right: each ``@`` with a domain, and all that may stand before it."""
    end = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < found.start():
            end = found.end()
            yield start, end


def _base(text: str) -> Iterator[tuple[str, int, int]]:
    if "@" in text:
        for start, end in _emails(text):
            yield "email", start, end
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) < 256 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if 16 <= len(_digits(m[0])) <= 19 and luhn(m[0]):
            yield "card", *m.span()
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()


def find_personal_data(text: str) -> list[tuple[str, int, int, str, float]]:
    """``(kind, start, end, value, score)`` of every span, base kinds first, then by start."""

    def score(start: int, bare: float, words: str, gain: float) -> float:
        near = re.search(rf"\b(?:{words})", text[max(0, start - NEARBY):start], re.IGNORECASE)
        return min(1.0, bare + gain * bool(near))

    spans = [(kind, start, end, text[start:end], score(start, *STRONG[kind], 0.1)) for kind, start, end in _base(text)]
    if not _DIGIT.search(text):  # every weaker kind has digits
        return spans
    taken = touching((start, end) for _, start, end, _, _ in spans)
    for kind, (pattern, bare, words) in WEAK.items():
        for start, end in _ibans(text) if kind == "iban" else (m.span() for m in pattern.finditer(text)):
            if kind == "short_card" and not luhn(text[start:end]):
                continue
            sure = score(start, bare, words, 0.4)
            if sure >= LEAST_SCORE and not taken(start, end):
                spans.append((kind, start, end, text[start:end], sure))
    return spans


SPANS = "array<struct<kind: string, start: int, end: int, value: string, score: double>>"


def personal_data(text: Column) -> Column:
    """The spans of personal data in a text column, with their values and scores."""

    @pandas_udf(SPANS)
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        names = ("kind", "start", "end", "value", "score")
        for batch in texts:
            yield pd.Series([[dict(zip(names, s)) for s in find_personal_data(t or "")] for t in batch], dtype=object)

    return spans(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    found = docs.select("doc_id", personal_data(F.col("text")).alias("found"))
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE))
    return found.select("doc_id", *map(of, BASE), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("found")).alias("spans"))
