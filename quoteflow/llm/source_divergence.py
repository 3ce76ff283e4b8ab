"""How far each source's choice of words is from the other sources of its language.

Texts become words by a translation table: one pass over the bytes lowers A to Z and blanks
everything that is not a letter, and splitting at blanks gives the words. Each task counts
them per document and adds the counts up by language and source, so that only totals are
shuffled. Counts stay sparse: two sources are first compared as if neither used any word, and
then corrected for the words that either or both of them use.

All arithmetic is in whole numbers. The share of a word is in billionths, smoothed so that an
absent word has a share too.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved

#: Lower case for letters, themselves for bytes beyond ASCII, a blank for all others.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Bytes of text split at a time, so that a very long text never is one list of words.
PIECE_BYTES = 1 << 20

_COUNTS = "lang string, source string, term string, count bigint, documents bigint"


def count_words(text: bytes) -> Counter:
    """How often each word occurs in a UTF-8 text."""
    text, counts, start = text.translate(LETTERS), Counter(), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        counts.update(text[start:end].split())
        start = end
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Totals of each batch, one row per language, source and word."""
    for batch in batches:
        counts, documents = defaultdict(Counter), defaultdict(Counter)
        for group, text in zip(zip(*(batch.column(i).to_pylist() for i in (0, 1)), strict=True), batch.column(2), strict=True):
            words = count_words(text.as_py())
            counts[group].update(words)
            documents[group].update(words.keys())
        for (lang, source), words in counts.items():
            of = documents[lang, source]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(words), pa.string()),
                    pa.array([source] * len(words), pa.string()),
                    pa.array(list(words), pa.binary()).cast(pa.string()),
                    pa.array(list(words.values()), pa.int64()),
                    pa.array([of[w] for w in words], pa.int64()),
                ],
                ["lang", "source", "term", "count", "documents"],
            )


def _quotient(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share in billionths. A billion times a count may not fit a long."""
    parts = (count + 2).cast("decimal(19,0)") * F.lit(10**9).cast("decimal(10,0)")
    return 1 + _quotient(parts, F.greatest(total + 2 * terms, F.lit(1)).cast("decimal(19,0)"))


def _distance(p: Column, q: Column) -> Column:
    return _quotient((p - q) * (p - q), p + q)


def _pair_distances(groups: DataFrame, used: DataFrame) -> DataFrame:
    """(lang, a, b, value) for every two sources ``a`` before ``b`` of a language."""
    one, other = groups.alias("x"), groups.select("lang", F.col("source").alias("b"), F.col("absent").alias("b_absent"))
    neither = _distance(F.col("absent"), F.col("b_absent"))
    both_absent = one.join(other, "lang").filter("source < b").select("lang", F.col("source").alias("a"), "b", (F.col("terms") * neither).alias("value"))
    # What one source uses and the other is taken not to use; equal shares are counted first.
    shares = used.groupBy("lang", "source", "absent", "share").agg(F.count("*").alias("n"))
    one_absent = shares.join(other, "lang").filter("source <> b").select(
        "lang", F.least("source", "b").alias("a"), F.greatest("source", "b").alias("b"), (F.col("n") * (_distance(F.col("share"), F.col("b_absent")) - neither)).alias("value")
    )
    second = used.select("lang", "term", F.col("source").alias("b"), F.col("absent").alias("b_absent"), F.col("share").alias("b_share"))
    p, q, p0, q0 = (F.col(c) for c in ("share", "b_share", "absent", "b_absent"))
    both_used = used.join(second, ["lang", "term"]).filter("source < b").select(
        "lang", F.col("source").alias("a"), "b", (_distance(p, q) - _distance(p, q0) - _distance(p0, q) + _distance(p0, q0)).alias("value")
    )
    parts = [x.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")) for x in (one_absent, both_used)]
    return both_absent.unionByName(parts[0]).unionByName(parts[1]).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(documents: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Distances between sources, and the words that set a source apart.

    Columns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. With part ``pair``,
    ``item`` is each other source of the language and ``value`` their distance over all words
    that at least ``min_documents`` documents of the language have; farthest first. With part
    ``term``, ``item`` is one of the ``top_terms`` words that the source uses more than its
    language does, by ``value``. Ties go by the item.

    Null texts have no words; a null language or source counts as the empty string. A language
    without common words has distances of 0. Rows that are repeated count as documents of
    their own. An empty table gives no rows.
    """
    rows = documents.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(_count_batches, _COUNTS)
    counts = saved(found.groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")))
    common = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
    common = saved(common.filter(F.col("documents") >= min_documents).drop("documents"))
    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_count").alias("lang_total"))
    kept = counts.drop("documents").join(common, ["lang", "term"])
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = rows.select("lang", "source").distinct().join(langs, "lang", "left").join(totals, ["lang", "source"], "left").fillna(0)
    groups = saved(groups.withColumn("absent", _share(F.lit(0), F.col("total"), F.col("terms"))))
    used = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "absent",
        _share(F.col("count"), F.col("total"), F.col("terms")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("lang_share"),
    )
    used = saved(used)

    pairs = _pair_distances(groups, used)
    both_ways = F.inline(F.array(*(F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in (("a", "b"), ("b", "a")))))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", both_ways, "value").withColumn("rank", F.row_number().over(best))
    terms = used.filter("share > lang_share").select("lang", "source", F.col("term").alias("item"), _distance(F.col("share"), F.col("lang_share")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top_terms)
    parts = [x.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, x in (("pair", pairs), ("term", terms))]
    return parts[0].unionByName(parts[1])
