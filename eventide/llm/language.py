"""Language identification with bit-sliced Bloom filters of character n-grams.

All languages share one filter: a slot holds a bit per language, and the slots
of an n-gram, combined by AND, give every language whose filter contains it.
A text's n-grams vote for all their languages at once; each language's count
is corrected for the false positives its filter fill predicts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.wordscan import ALNUM, LOWER, mix, slices

# Longest first; the shorter ones judge texts in which no longer one is known.
NGRAM_BYTES = (5, 3)
SLOTS = 1 << 21
PROBES = 2
SAMPLE_DOCS = 4_000
UNKNOWN = "und"

_LETTER = ALNUM.copy()
_LETTER[0x30:0x3A] = False


def _ngrams(data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram around every letter byte of consecutive texts as an integer, and the row it belongs to.

    Bytes that are no letters count as separators, and separators stand around
    each text, so a text of one letter has an n-gram too.
    """
    half = size // 2
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    spaced = np.full(len(data) + half * len(at), 0x20, np.uint8)
    spaced[np.arange(len(data)) + half * (row + 1)] = np.where(_LETTER[data], LOWER[data], np.uint8(0x20))
    middle = np.flatnonzero(spaced != 0x20)
    grams = np.zeros(len(middle), np.uint64)
    for k in range(-half, half + 1):
        grams = grams << np.uint64(8) | spaced[middle + k]
    return grams, row[_LETTER[data]]


def _spots(grams: np.ndarray, slots: int) -> list[np.ndarray]:
    hashed = mix(grams, 41)
    return [((hashed >> np.uint64(32 * k)) & np.uint64(slots - 1)).astype(np.int64) for k in range(PROBES)]


@dataclass
class LanguageFilters:
    """Fitted filters: language names, the shared slot table and each filter's false-positive rate."""

    languages: list[str]
    table: np.ndarray
    false_rate: np.ndarray

    def votes(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Corrected counts, one row per text and one column per language, and n-grams per text.

        Texts that share no n-gram with any language are judged by shorter ones.
        """
        votes, total = self._votes(data, at, NGRAM_BYTES[0])
        for size in NGRAM_BYTES[1:]:
            open_rows = np.flatnonzero((total > 0) & ~votes.any(axis=1))
            if len(open_rows):
                texts = [data[at[k] : at[k + 1]] for k in open_rows]
                votes[open_rows], total[open_rows] = self._votes(np.concatenate(texts), np.cumsum([0, *map(len, texts)]), size)
        return votes, total

    def _votes(self, data: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        grams, row = _ngrams(data, at, size)
        spots = _spots(grams, len(self.table))
        masks = self.table[spots[0]]
        for spot in spots[1:]:
            masks &= self.table[spot]
        rows = len(at) - 1
        total = np.bincount(row, minlength=rows)
        seen = np.empty((rows, len(self.languages)))
        for k in range(len(self.languages)):
            bits = masks[:, k // 8] >> np.uint8(k % 8) & np.uint8(1)
            seen[:, k] = np.bincount(row, weights=bits, minlength=rows)
        return np.maximum(seen - total[:, None] * self.false_rate, 0) / (1 - self.false_rate), total


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS, slots: int = SLOTS
) -> LanguageFilters:
    """Fit the filters on labelled rows, about ``sample_docs`` of each language.

    Rows are chosen by a hash of their id, so reruns agree; a language with
    fewer rows gives all of them.  An n-gram enters a language's filter when it
    makes up at least a tenth of the share it has in the language that uses it
    most, which keeps quoted foreign passages out.
    """
    rows = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"), F.xxhash64(F.col(id_col)).alias("pick"))
    rows = rows.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], np.zeros((slots, 1), np.uint8), np.zeros(0))
    limit = F.element_at(F.create_map(*(F.lit(x) for k in languages for x in (k, min(1.0, sample_docs / sizes[k]) * 2**31))), F.col("lang"))
    sample = rows.filter(F.pmod("pick", F.lit(2**31)) < limit).select("lang", "text")
    number = {name: k for k, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array([number[x] for x in batch.column(0).to_pylist()], np.uint64)
            for low, _, data, at in slices(batch.column(1)):
                for size in NGRAM_BYTES:
                    grams, row = _ngrams(data, at, size)
                    keys, n = np.unique(grams | names[low + row] << np.uint64(8 * NGRAM_BYTES[0]), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    grams = sample.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    code, gram = F.shiftright("key", 8 * NGRAM_BYTES[0]), F.col("key").bitwiseAND(F.lit(2 ** (8 * NGRAM_BYTES[0]) - 1))
    totals = grams.groupBy(code.alias("code")).agg(F.sum("n").alias("total"))
    shares = grams.select(code.alias("code"), gram.alias("gram"), "n").join(F.broadcast(totals), "code").withColumn("share", F.col("n") / F.col("total"))
    best = shares.groupBy("gram").agg(F.max("share").alias("best"))
    own = shares.join(best, "gram").filter("n > 1 and share >= best * 0.1").select("code", "gram").toPandas()
    table = np.zeros((slots, -(-len(languages) // 8)), np.uint8)
    false_rate = np.zeros(len(languages))
    for k in range(len(languages)):
        spots = _spots(own.gram[own.code == k].to_numpy(np.uint64), slots)
        for spot in spots:
            table[spot, k // 8] |= np.uint8(1 << k % 8)
        false_rate[k] = ((table[:, k // 8] >> np.uint8(k % 8) & 1).mean()) ** PROBES
    return LanguageFilters(languages, table, false_rate)


def language_of(text: str | Column, filters: LanguageFilters) -> Column:
    """``struct(lang, score)`` of a text column, computed over whole texts.

    ``lang`` is the language with the most corrected votes, ``und`` when the
    text is null or has no letter; ``score`` is its lead over the runner-up as
    a share of the text's n-grams.  Equal votes go to the first language by
    name, and so do, with score 0, texts whose n-grams are all unknown.
    """

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            names: list[str] = []
            scores: list[np.ndarray] = []
            for low, high, data, at in slices(texts):
                if not filters.languages:
                    names += [UNKNOWN] * (high - low)
                    scores.append(np.zeros(high - low))
                    continue
                votes, total = filters.votes(data, at)
                order = np.sort(votes, axis=1)
                lead = order[:, -1] - (order[:, -2] if votes.shape[1] > 1 else 0)
                score = np.clip(lead / np.maximum(total, 1), 0, 1)
                # Few bytes settle it for most texts: an ASCII letter anywhere is a letter.
                ascii_letters = np.concatenate([[0], np.cumsum(_LETTER[data] & (data < 0x80))])
                lettered = ascii_letters[at[1:]] > ascii_letters[at[:-1]]
                for i in np.flatnonzero(~lettered):
                    lettered[i] = any(map(str.isalpha, texts[low + int(i)].as_py() or ""))
                names += [filters.languages[k] if ok else UNKNOWN for k, ok in zip(votes.argmax(axis=1), lettered)]
                scores.append(np.where(lettered, score, 0.0))
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.concatenate(scores or [np.zeros(0)]))], names=["lang", "score"])

    return identify(text)
