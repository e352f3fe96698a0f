"""Quality rules whose thresholds adapt to each language and source.

``measure`` computes text statistics per document, ``limits`` summarises them
in mergeable quantile sketches per language and source and derives a fence for
each statistic, and ``judge`` joins the fences to the documents.  Everything is
built from Spark's own functions.

Null and empty texts have no words and fail the basic rule.  Rows are judged
one by one, so repeated rows get the same verdict each.  Null languages and
sources form groups of their own.  ``measure`` and ``judge`` replace columns that
are named like one of theirs; ``keep_good`` returns every column as it was.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cubewright.llm.common import SPACE, let, written
from cubewright.session import table_path

#: Words in a window that counts as repeated if it occurs twice.
WINDOW = 8
#: A document fails with fewer words, or with a larger share of repeated words in percent.
LEAST_WORDS, MOST_REPEATED = 20, 30
#: With so many documents, a source counts as much as its language for its fences; with more, it counts more.
EVEN = 5

#: Statistics that have a fence, and the smallest distance of the fence from the median.
#: The distance keeps ordinary variation inside where nearly all values are equal.
FENCED = {"symbol_share": 0.05, "duplicate_line_share": 0.4, "repeat_share": 0.15, "mean_word_chars": 4.0}
#: The fence lies this many times the distance from median to upper quartile above the median.
REACH = 8.0


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a window occurring at least twice in the text."""
    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                         lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(starts: Column) -> Column:
        state = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(starts, state, lambda a, s: F.struct(
            (s + WINDOW).alias("end"), (a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n")), lambda a: a["n"])

    def starts(ordered: Column) -> Column:
        same = lambda e, i: (F.get(ordered, i - 1)["h"] == e["h"]) | (F.get(ordered, i + 1)["h"] == e["h"])
        return F.sort_array(F.transform(F.filter(ordered, lambda e, i: F.coalesce(same(e, i), F.lit(False))),
                                        lambda e: e["at"]))

    def count(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(let(ordered, starts)))

    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(let(hashes, count))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of each text, and ``base_failed`` for the basic rule."""
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.array_remove(F.split(body, SPACE + "+"), "")
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    stats = let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    repeated_lines = let(lines, lambda x: F.struct(
        F.size(x).alias("lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again")))
    symbols = F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))
    n, again = F.col("_stats.n_words"), F.col("_lines.again")
    share = lambda part, whole: F.coalesce(F.try_divide(part.cast("double"), whole.cast("double")), F.lit(0.0))
    return (docs.withColumns({"_stats": stats, "_lines": repeated_lines, "n_symbols": symbols.cast("long")})
            .withColumns({
                "n_words": n, "word_chars": F.col("_stats.word_chars"), "n_dup_lines": again,
                "n_repeat_words": F.col("_stats.n_repeat_words"),
                "symbol_share": share(F.col("n_symbols"), F.col("_stats.word_chars")),
                "duplicate_line_share": share(again, F.col("_lines.lines")),
                "repeat_share": share(F.col("_stats.n_repeat_words"), n),
                "mean_word_chars": share(F.col("_stats.word_chars"), n),
                "base_failed": (n < LEAST_WORDS) | (100 * F.col("_stats.n_repeat_words") > MOST_REPEATED * n)})
            .drop("_stats", "_lines"))


def limits(measured: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Upper fences per group: ``lang, source, most_<statistic>``.

    One sketch per language and source is built next to the data and merged.
    The sketches are merged again into one per language.  A source's quantiles
    are mixed with those of its language, and its own weigh the more, the more
    documents it has.  Documents that fail the basic rule do not shape the fences.
    """
    lang, source = groups
    own = (measured.filter(~F.col("base_failed")).groupBy(F.col(lang).alias("lang"), F.col(source).alias("source"))
           .agg(F.count(F.lit(1)).alias("n"), *(F.kll_sketch_agg_double(c).alias(c) for c in FENCED)))
    own = written(own, "quality-sketches")
    whole = own.groupBy("lang").agg(*(F.kll_merge_agg_double(c).alias(f"all_{c}") for c in FENCED))

    def fence(c: str) -> Column:
        quantile = lambda sketch, q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        own_weight = F.col("n") / (F.col("n") + EVEN)
        at = lambda q: own_weight * quantile(c, q) + (1 - own_weight) * quantile(f"all_{c}", q)
        return at(0.5) + F.greatest(F.lit(FENCED[c]), REACH * (at(0.75) - at(0.5)))

    joined = own.join(whole.withColumnRenamed("lang", "_lang"), F.col("lang").eqNullSafe(F.col("_lang")))
    # once written, its size is known, and Spark can join it without dealing out the documents
    return written(joined.select("lang", "source", *(fence(c).alias(f"most_{c}") for c in FENCED)), "quality-fences")


def judge(measured: DataFrame, fences: DataFrame, groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Add ``kept``: false for documents that fail the basic rule or lie beyond a fence.

    A group without a fence has no document that passes the basic rule.
    """
    lang, source = groups
    fences = fences.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measured.join(fences, measured[lang].eqNullSafe(F.col("_lang"))
                           & measured[source].eqNullSafe(F.col("_source")), "left")
    inside = reduce(Column.__and__, (F.coalesce(F.col(c) <= F.col(f"most_{c}"), F.lit(True)) for c in FENCED))
    return joined.withColumn("kept", ~F.col("base_failed") & inside).drop(*fences.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(table_path(root, "documents"))
    measured = written(measure(docs.select("doc_id", "lang", "source", "text")).drop("text"), "quality-measures")
    return judge(measured, limits(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that pass the quality rules, with their own columns."""
    measured = written(measure(docs.select(F.struct("*").alias("doc")), "doc.text"), "quality-documents")
    groups = ("doc.lang", "doc.source")
    return judge(measured, limits(measured, groups), groups).filter("kept").select("doc.*")
