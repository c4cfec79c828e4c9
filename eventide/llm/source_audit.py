"""How much the vocabulary of each source departs from that of the others.

Identical texts are collapsed per language with their multiplicity in each
source and tokenized once.  Weighted counts and document frequencies are added
up, and sources are compared term by term over the terms they have.  A share is
a whole number of billionths, so every result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import stored
from eventide.llm.wordscan import ALNUM, find_words, slices

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
SLICE_BYTES = 4 << 20
PAIR_BLOCK = 500_000

# Terms are runs of ASCII letters and of every character outside ASCII.
LETTERS = ALNUM.copy()
LETTERS[0x30:0x3A] = False


def distinct_texts(docs: DataFrame, lang_col: str, source_col: str, text_col: str) -> DataFrame:
    """``lang, text, sources``: each text of a language once, with its sources and their number of copies."""
    plain = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    rows = docs.select(plain(lang_col, "lang"), plain(source_col, "source"), plain(text_col, "text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count("*").alias("n"))
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("sources"))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    return texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources")


def _sums(key: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and the exact sums of their values."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], *(np.add.reduceat(v[order], first) if len(key) else v for v in values)


def _repeated(first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs ``first[i] ... first[i] + sizes[i] - 1``: which run, and which place, each element is."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, first[run] + np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _codes(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = values.combine_chunks().dictionary_encode() if isinstance(values, pa.ChunkedArray) else values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def term_counts(texts: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences and documents of each term, copies included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, at in slices(batch.column("text"), SLICE_BYTES):
                words = find_words(data, at, LETTERS)
                cuts = np.append(np.stack([words.start, words.end], axis=1).ravel(), len(words.data)).astype(np.int32)
                parts = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(words.data)])
                term, terms = _codes(parts.take(pa.array(np.arange(0, len(cuts) - 1, 2))))
                lists = batch.column("sources").slice(low, high - low)
                lang, langs = _codes(batch.column("lang").slice(low, high - low))
                owner = lists.flatten()
                source, sources = _codes(owner.field("source"))
                copies = owner.field("n").to_numpy()
                sizes = lists.value_lengths().to_numpy()

                pair, times = np.unique(words.row * len(terms) + term, return_counts=True)
                row, term = np.divmod(pair, max(1, len(terms)))
                entry, place = _repeated((np.cumsum(sizes) - sizes)[row], sizes[row])
                key = (lang[row[entry]] * len(sources) + source[place]) * max(1, len(terms)) + term[entry]
                key, n, found = _sums(key, times[entry] * copies[place], copies[place])
                group, term = np.divmod(key, max(1, len(terms)))
                columns = [langs.take(pa.array(group // len(sources))), sources.take(pa.array(group % len(sources))), terms.take(pa.array(term)).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(n, pa.int64()), pa.array(found, pa.int64())], names=["lang", "source", "term", "n", "docs"])

    counted = texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column, total: Column) -> Column:
    """``1 + floor(SCALE * (n + 1) / total)``, exact for any count."""
    return F.lit(1) + F.call_function("div", (n + 1).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)"), F.greatest(total, F.lit(1)).cast("decimal(28,0)"))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _shared_terms(entries: DataFrame) -> DataFrame:
    """``lang, source, item, value``: what terms that both sources have add to, or take from, the value of their absence."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gap = lambda p, q: (p - q) ** 2 // q
        for batch in batches:
            lists = batch.column("sources")
            lang, langs = _codes(batch.column("lang"))
            owner = lists.flatten()
            source, sources = _codes(owner.field("source"))
            p, zero = (owner.field(c).to_numpy() for c in ("p", "zero"))
            sizes = lists.value_lengths().to_numpy()
            row = np.repeat(np.arange(len(sizes)), sizes)
            first, partners = (np.cumsum(sizes) - sizes)[row], sizes[row]
            ends = np.cumsum(partners)
            low = 0
            while low < len(row):
                high = max(low + 1, int(np.searchsorted(ends, ends[low] + PAIR_BLOCK)))
                a, b = _repeated(first[low:high], partners[low:high])
                a += low
                a, b = a[a != b], b[a != b]
                value = gap(p[a], p[b]) - gap(p[a], zero[b]) - gap(zero[a], p[b]) + gap(zero[a], zero[b])
                key, value = _sums((lang[row[a]] * len(sources) + source[a]) * len(sources) + source[b], value)
                group, item = np.divmod(key, len(sources))
                columns = [langs.take(pa.array(group // len(sources))), sources.take(pa.array(group % len(sources))), sources.take(pa.array(item))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(value, pa.int64())], names=["lang", "source", "item", "value"])
                low = high

    lists = entries.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "zero")).alias("sources"))
    return lists.select("lang", "sources").mapInArrow(compare, "lang string, source string, item string, value long")


def source_divergence(
    docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Each language keeps the terms found in at least ``min_docs`` of its
    documents.  A term's share ``p`` in a source is smoothed by one, and two
    shares differ by ``(p - q)^2 / q``.  Part ``pair`` compares a source with
    every other one of its language over all kept terms; part ``term`` lists the
    ``top_terms`` terms that the source uses more than its language does.  Null
    texts, languages and sources count as empty ones; an empty table gives no
    rows.
    """
    counts = stored(term_counts(distinct_texts(docs, lang_col, source_col, text_col)), "source-terms")
    # A term has one row per source, so its window is short.
    term = Window.partitionBy("lang", "term")
    entries = counts.select("*", F.sum("docs").over(term).alias("lang_docs"), F.sum("n").over(term).alias("lang_n"), F.min("source").over(term).alias("first"))
    entries = entries.filter(F.col("lang_docs") >= min_docs).select("lang", "source", "term", "n", "lang_n", (F.col("source") == F.col("first")).alias("first"))
    entries = stored(entries, "kept-terms")

    # Sources have many terms of the same count, and a count decides the share.
    same = entries.groupBy("lang", "source", "n").agg(F.count("*").alias("terms"))
    same = same.groupBy("lang", "source").agg(F.sum(F.col("n") * F.col("terms")).alias("total"), F.collect_list(F.struct("n", "terms")).alias("same"))
    langs = entries.groupBy("lang").agg(F.count_if("first").alias("kept"), F.sum("n").alias("lang_total"))
    plain = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    groups = docs.select(plain(lang_col, "lang"), plain(source_col, "source")).distinct().join(langs, "lang", "left").join(same, ["lang", "source"], "left")
    groups = groups.na.fill(0, ["kept", "lang_total", "total"]).withColumn("all", F.col("total") + F.col("kept"))
    groups = groups.withColumn("zero", _share(F.lit(0), F.col("all")))
    shares = F.transform(F.coalesce("same", F.array().cast("array<struct<n:bigint,terms:bigint>>")), lambda s: F.struct(_share(s["n"], F.col("all")).alias("p"), s["terms"].alias("terms")))
    groups = stored(groups.withColumn("same", shares), "source-totals")

    totals = groups.select("lang", "source", "all", "zero", (F.col("lang_total") + F.col("kept")).alias("lang_all"))
    rated = entries.join(totals, ["lang", "source"]).select("lang", "source", "term", _share(F.col("n"), F.col("all")).alias("p"), "zero", _share(F.col("lang_n"), F.col("lang_all")).alias("q"))
    top = rated.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap(F.col("p"), F.col("q")).alias("value"))

    wide = lambda c: c.cast("decimal(38,0)")
    one = groups.select("lang", "source", "zero", "same", "kept")
    two = groups.select("lang", F.col("source").alias("item"), F.col("zero").alias("item_zero"), F.col("same").alias("item_same"))
    absent = _gap(F.col("zero"), F.col("item_zero"))
    add = lambda same, gap: F.aggregate(same, wide(F.lit(0)), lambda total, s: wide(total + wide(s["terms"]) * wide(gap(s["p"]) - absent)))
    alone = add(F.col("same"), lambda p: _gap(p, F.col("item_zero"))) + add(F.col("item_same"), lambda p: _gap(F.col("zero"), p))
    apart = one.join(two, "lang").filter("source != item").select("lang", "source", "item", wide(wide(F.col("kept")) * wide(absent) + alone).alias("value"))
    both = _shared_terms(rated).withColumn("value", wide(F.col("value")))
    pairs = apart.unionByName(both).groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda df: df.withColumn("rank", F.row_number().over(order))
    pairs = ranked(pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value"))
    return pairs.unionByName(ranked(top).filter(F.col("rank") <= top_terms))
