"""Fast encoding of whole documents with a word-level BPE tokenizer.

The tokenizer lower-cases, drops white space and merges each word by itself up
to an end-of-word mark.  For texts of common Latin characters Spark puts a
space behind every word; the space then serves as the mark, and the vocabulary
becomes one of plain byte ranks, which encodes several times faster.  All other
texts go through the tokenizer itself.  Both ways give the same ids.
"""

from __future__ import annotations

import json
import os
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters of the fast way: white space and the printable ones of Latin-1.  Listed one by one, a
#: class of them is a table look-up in Java; as ranges it takes ten times as long.
_COMMON = [9, 10, 13, *range(0x20, 0x7F), *range(0xA1, 0x100)]


def _listed(kinds: str) -> str:
    """The common characters of some Unicode categories, for a class in a pattern."""
    return "".join(f"\\x{c:02X}" for c in _COMMON if unicodedata.category(chr(c))[0] in kinds)


#: Any character that the fast way does not take.
UNCOMMON = f"[^{_listed('LMNPSZC')}]"
#: Words that are not plain letters: contractions, single digits, runs of signs.
SIGNS = f"'(?:s|t|re|ve|m|ll|d)|[{_listed('N')}]|[{_listed('MPS')}\\xAD]+"


def tokenizer_file(folder: str | None = None) -> str:
    """Contents of the word tokenizer's file, read once and shipped to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def encoder_input(text: Column) -> tuple[Column, Column]:
    """The two columns that ``WordEncoder.encode`` takes: spaced words, or the text as it is."""
    text = F.coalesce(text, F.lit(""))
    common = ~text.rlike(UNCOMMON)
    return F.when(common, F.regexp_replace(F.lower(text), SIGNS, " $0 ")), F.when(~common, text)


def _bytes_of_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Encodes texts to arrays of 32-bit ids; special tokens in a text are ordinary text."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import numpy as np
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        model, byte = json.loads(definition)["model"], _bytes_of_characters()
        end = model["end_of_word_suffix"]

        def plain(token: str) -> bytes:
            return bytes(byte[c] for c in token.removesuffix(end)) + b" " * token.endswith(end)

        # a word's last byte joins its mark before any merge
        tokens = [*(bytes([b]) for b in range(256)), *(bytes([b, 32]) for b in range(256))]
        tokens += [plain(a + b) for a, b in model["merges"]]
        special = {x["content"] for x in json.loads(definition)["added_tokens"]}
        ids = {plain(t): i for t, i in model["vocab"].items() if t not in special}
        self._ids = np.array([ids[t] for t in tokens], "<u4")
        self._ranks = tiktoken.Encoding("words", pat_str="[^ ]+ ", special_tokens={},
                                        mergeable_ranks={t: i for i, t in enumerate(tokens)})

    def encode(self, spaced: str | None, text: str | None):
        if spaced is None:
            import numpy as np

            return np.array(self._tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4")
        words = spaced.replace("\n", " ").replace("\t", " ").replace("\r", " ") + " "
        return self._ids[self._ranks.encode_to_numpy(words)]
