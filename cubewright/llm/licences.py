"""Licence notices in texts, by a positional index of licence words.

Every text is reduced to its licence words and their positions.  The corpus
gives each licence word a weight: the rarer, the higher (inverse document
frequency).  A phrase that names a licence is looked up by its rarest word, and
the positions of all its words, taken relative to the start of the phrase, are
intersected; what is left are the places where the whole phrase stands.

Whole notices are templates.  The index keeps the places of each template's
rarest words.  Where enough of them stand in a text at about the same distances,
names, years and rewrapped lines set aside, the notice is there, provided that
its key phrases stand within it word for word.  So a notice is found that never
names its licence.  Everything is built from Spark's own functions.

Null and empty texts have no words and no licences.  Each row is read by itself,
so repeated rows and extra columns do not matter.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.llm.common import let, written
from cubewright.session import table_path

#: Phrases that name a licence family.
FAMILIES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
#: Key phrases of single licences and versions.
LICENCES = {
    "gpl-2.0": ("gnu general public license version 2",), "gpl-3.0": ("gnu general public license version 3",),
    "lgpl": ("gnu lesser general public license",), "agpl": ("gnu affero general public license",),
    "apache-2.0": ("apache license version 2 0",), "mpl": ("mozilla public license",),
    "cc-by-nc": ("cc by nc",), "cc-by-sa": ("cc by sa",), "cc-by-nd": ("cc by nd",),
    "cc0": ("cc0 1 0 universal",), "isc": ("isc license",),
    "bsd": ("bsd license", "redistribution and use in source and binary forms"),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
}
#: Notices by label: key phrases that must stand in them, and the wording.
NOTICES = {
    "gpl-2.0": (("version 2 of the license",), """This program is free software; you can redistribute it and/or modify it under
        the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the
        License, or (at your option) any later version."""),
    "gpl-3.0": (("version 3 of the license",), """This program is free software: you can redistribute it and/or modify it under
        the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version."""),
    "lgpl": (("gnu lesser general public license",), """This library is free software; you can redistribute it and/or modify it
        under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either
        version 2.1 of the License, or (at your option) any later version."""),
    "apache-2.0": (("apache license version 2 0",), """Licensed under the Apache License, Version 2.0 (the "License"); you may not
        use this file except in compliance with the License. You may obtain a copy of the License at"""),
    "mpl": (("mozilla public license",), """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at"""),
    "mit": (("without restriction",), """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so"""),
    "isc": (("with or without fee is hereby granted",), """Permission to use, copy, modify, and/or distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
        appear in all copies."""),
    "zlib": (("must not be misrepresented",), """This software is provided 'as-is', without any express or implied warranty. In no
        event will the authors be held liable for any damages arising from the use of this software. Permission is granted to
        anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it
        freely, subject to the following restrictions: The origin of this software must not be misrepresented"""),
    "bsd": (("redistribution and use in source and binary forms",), """Redistribution and use in source and binary forms, with or
        without modification, are permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following disclaimer."""),
}
#: Rare words kept of each notice, how many of them must agree, and by how many words their distances may differ.
RARE, AGREE, GAP = 8, 6, 12
_SPLIT = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TEMPLATES = {label: [w for w in re.split(_SPLIT, text.lower()) if w] for label, (_, text) in NOTICES.items()}
_PHRASES = [(label, text.split(), True) for label, text in FAMILIES.items()]
_PHRASES += [(label, text.split(), False) for label, texts in LICENCES.items() for text in texts]
_KEYS = [phrase.split() for phrases, _ in NOTICES.values() for phrase in phrases]
WORDS = sorted({word for words in [*(words for _, words, _ in _PHRASES), *_KEYS, *_TEMPLATES.values()] for word in words})


def index(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``hits``: the licence words of a text and their positions."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), _SPLIT), "")
    placed = lambda w: F.filter(F.transform(w, lambda x, i: F.struct(x.alias("word"), i.alias("at"))),
                                lambda h: h["word"].isin(WORDS))
    both = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), placed(w).alias("hits")))
    return docs.select("doc_id", both.alias("_both")).select("doc_id", "_both.*")


def weights(indexed: DataFrame) -> dict[str, float]:
    """Weight of each licence word by the number of documents without it."""
    used = indexed.select(F.explode(F.concat(F.array_distinct("hits.word"), F.array(F.lit("")))).alias("word"))
    counts = {row["word"]: row["count"] for row in used.groupBy("word").count().collect()}  # at most len(WORDS) + 1
    return {word: math.log((counts.get("", 0) + 1) / (counts.get(word, 0) + 0.5)) for word in WORDS}


def _places(word: str, before: int = 0) -> Column:
    """Where a text would start so that the word stands at place ``before``."""
    return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - before)


def _phrase(words: list[str], weight: dict[str, float]) -> Column:
    """Starts of the places where a phrase stands, its rarest words looked up first."""
    return reduce(F.array_intersect, [_places(word, k) for k, word in sorted(enumerate(words), key=lambda x: -weight[x[1]])])


def rare_words(label: str, weight: dict[str, float]) -> list[tuple[str, int]]:
    """The rarest words that stand once in a notice, rarest first, and their places."""
    words = _TEMPLATES[label]
    once = [(word, at) for at, word in enumerate(words) if words.count(word) == 1]
    return sorted(once, key=lambda x: -weight[x[0]])[:RARE]


def _notice(label: str, present: Column, weight: dict[str, float]) -> Column:
    """Places of one notice, found by its rare words and confirmed by its key phrases."""
    rare, length = rare_words(label, weight), len(_TEMPLATES[label])
    near = lambda places, start: F.exists(places, lambda p: F.abs(p - start) <= GAP)
    agree = lambda start: sum((near(_places(word, at), start).cast("int") for word, at in rare), F.lit(0)) >= AGREE
    # as all but a few words must agree, one of the first stands in every notice
    starts = F.array_distinct(F.flatten(F.array(*(_places(word, at) for word, at in rare[:RARE - AGREE + 1]))))
    found = F.filter(starts, agree)
    for phrase in NOTICES[label][0]:
        keys = _phrase(phrase.split(), weight)
        found = F.filter(found, lambda s: F.exists(keys, lambda p: (p >= s - GAP) & (p <= s + length + GAP)))
    rows = F.transform(found, lambda s: F.struct(
        F.lit(label).alias("label"), s.alias("start"), F.lit(False).alias("family"),
        F.lit(sum(weight[word] for word, _ in rare)).alias("weight")))
    enough = F.size(F.array_intersect(present, F.array(*(F.lit(word) for word, _ in rare)))) >= AGREE
    return F.when(enough, rows)


def find(indexed: DataFrame, weight: dict[str, float]) -> DataFrame:
    """Add ``places``: label, start, whether it names a family, and the weight of each phrase and notice found."""

    def places(present: Column) -> Column:
        found = []
        for label, words, family in _PHRASES:
            total = sum(weight[word] for word in words)
            rows = F.transform(_phrase(words, weight), lambda s: F.struct(
                F.lit(label).alias("label"), s.alias("start"), F.lit(family).alias("family"),
                F.lit(total).alias("weight")))
            found.append(F.when(F.array_contains(present, max(words, key=weight.__getitem__)), rows))
        found += [_notice(label, present, weight) for label in NOTICES]
        return F.flatten(F.filter(F.array(*found), lambda rows: rows.isNotNull()))

    return indexed.withColumn("places", let(F.array_distinct("hits.word"), places))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences of every document, where they are named, and how telling the words are."""
    docs = spark.read.parquet(table_path(root, "documents"))
    indexed = written(index(docs), "licence-words")
    weight = weights(indexed)
    most = max([sum(weight[word] for word in words) for _, words, _ in _PHRASES]
               + [sum(weight[word] for word, _ in rare_words(label, weight)) for label in NOTICES])
    named = F.filter("places", lambda p: p["family"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    best = F.coalesce(F.array_max(F.col("places.weight")), F.lit(0.0)) / most
    return find(indexed, weight).select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(named["start"]).cast("long").alias("first_word"),
        F.array_max(named["start"]).cast("long").alias("last_word"), labels(named).alias("base_labels"),
        labels(F.col("places")).alias("labels"), F.greatest(F.lit(0.0), F.least(F.lit(1.0), best)).alias("score"))
