"""Mixing sources to target token weights by entropy balancing.

Every document gets a rate, the expected number of its copies.  Among all
rates that give each source its target of words, the chosen ones are closest
to 1 in relative entropy, where changing a document costs a fixed part and a
part in proportion to its words.  They have the form ``exp(tilt * x)`` with one
tilt per source, which Newton's method finds; each of its iterations is one
grouped sum.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import stored
from eventide.llm.wordscan import SPACED, find_words, slices

MAX_COPIES = 3
SLOTS = 1024


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""

    @F.arrow_udf("bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.diff(find_words(data, at, SPACED, lower=False).first) for _, _, data, at in slices(texts)]
            yield pa.array(np.concatenate(parts or [np.zeros(0, np.int64)]), pa.int64())

    return count(text)


def shared_targets(sizes: list[int], weights: list[float], most: float = MAX_COPIES) -> list[float]:
    """Share the total size by weight; a source stops at ``most`` times its size and the rest is shared again."""
    left, open_ = float(sum(sizes)), [k for k, n in enumerate(sizes) if n]
    targets = [0.0] * len(sizes)
    while open_:
        total = sum(weights[k] for k in open_)
        full = [k for k in open_ if left * weights[k] / total > most * sizes[k]]
        for k in full or open_:
            targets[k] = float(most * sizes[k]) if full else left * weights[k] / total
        left -= sum(targets[k] for k in full)
        open_ = [k for k in open_ if k not in full] if full else []
    return targets


def _tilts(table: DataFrame, targets: pd.DataFrame, most: int, rounds: int = 60, near: float = 1e-6) -> pd.DataFrame:
    """The tilt of every source: Newton steps on the dual, kept inside a shrinking bracket."""
    spark = table.sparkSession
    now = targets.assign(tilt=0.0, low=-math.inf, high=math.inf)
    # Nothing but the full rate reaches the upper limit, and nothing but none a target of 0.
    full = now.target >= most * now["size"] * (1 - near)
    now.loc[full, "tilt"], now.loc[~full & (now.target <= 0), "tilt"] = 1e9, -1e9
    going = ~full & (now.target > 0)
    for _ in range(rounds):
        if not going.any():
            break
        sent = spark.createDataFrame(now.loc[going, ["code", "tilt"]])
        rate = F.exp(F.least(F.col("tilt") * F.col("x"), F.lit(50.0)))
        words = F.col("size") * F.col("n")
        sums = (
            table.join(F.broadcast(sent), "code")
            .groupBy("code")
            .agg(F.sum(words * F.least(rate, F.lit(float(most)))).alias("got"), F.sum(F.when(rate < most, words * rate * F.col("x")).otherwise(0.0)).alias("slope"))
        )
        got = now[["code"]].merge(pd.DataFrame(sums.collect(), columns=["code", "got", "slope"]), on="code", how="left")
        miss = (got.got - now.target).where(going, 0.0)
        going = going & (miss.abs() > near * now.target)
        now.loc[going & (miss > 0), "high"] = now.tilt
        now.loc[going & (miss < 0), "low"] = now.tilt
        step = now.tilt - miss / got.slope.where(got.slope > 0, math.nan)
        middle = np.where(np.isinf(now.high), 2 * now.tilt.abs() + 1, np.where(np.isinf(now.low), -2 * now.tilt.abs() - 1, (now.low + now.high) / 2))
        inside = (step > now.low) & (step < now.high) & ((step - now.tilt).abs() < 8)
        now["tilt"] = np.where(going, np.where(inside, step, middle), now.tilt)
    # Sums may differ in their last digits between runs; the tilts must not.
    now["tilt"] = now.tilt.round(5)
    return now[["code", "tilt"]]


def _cuts(group: pd.DataFrame) -> pd.DataFrame:
    """For one source, how many slots of each size class get another copy.

    Classes go from long to short documents and each passes on what it misses
    of its share, so the shortest documents settle the sum.
    """
    out, carry = [], 0.0
    for scale, part in sorted(group.groupby("scale"), key=lambda x: -x[0]):
        part = part.sort_values("slot")
        want = part.due.sum() / 1000 + carry
        reached = np.concatenate([[0], np.cumsum(part.words.to_numpy())])
        best = int(np.abs(reached - want).argmin())
        carry = want - reached[best]
        out.append((group.code.iloc[0], scale, int(part.slot.iloc[best - 1]) if best else -1))
    return pd.DataFrame(out, columns=["code", "scale", "cut"])


def mix_sources(
    docs: DataFrame, weights: list[float], id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", max_copies: int = MAX_COPIES
) -> DataFrame:
    """How many copies of each document a mix takes so that sources meet their target words.

    Sources, ordered by code point with null last, take ``weights`` in turn and
    share the words of all documents; see ``shared_targets``.  Returns one row
    per input row: the id, ``size`` (words), ``source_size``, ``target`` (both of
    its source), ``rate`` and ``copies`` (0 to ``max_copies``).

    * Null and empty texts have size 0, rate 1 and one copy.
    * Rows with equal ids and sizes get equal copies; null ids are allowed.
    * Results depend only on the rows, not on their order or partitions.

    One row per source is held on the driver; documents never are.
    """
    spark = docs.sparkSession
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col).cast("string")).alias("size")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [int(r["size"]) for r in totals]
    goal = shared_targets(sizes, [weights[k % len(weights)] for k in range(len(sizes))], max_copies)
    names = [(k, r["source"], sizes[k], goal[k], max(1.0, sizes[k] / r["n"])) for k, r in enumerate(totals)]
    sources = spark.createDataFrame(names, "code int, name string, source_size long, target double, mean double")
    numbered = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).withColumn("x", F.col("size") / (F.col("size") + F.col("mean")))
    lengths = stored(numbered.filter("size > 0").groupBy("code", "size", "x").agg(F.count("*").alias("n")), "mix-lengths")
    targets = pd.DataFrame({"code": range(len(sizes)), "size": sizes, "target": goal})
    tilts = _tilts(lengths, targets, max_copies)

    tilted = numbered.join(F.broadcast(spark.createDataFrame(list(tilts.itertuples(index=False, name=None)), "code int, tilt double")), "code")
    rate = F.when(F.col("size") > 0, F.least(F.exp(F.greatest(F.least(F.col("tilt") * F.col("x"), F.lit(50.0)), F.lit(-700.0))), F.lit(float(max_copies)))).otherwise(1.0)
    rated = tilted.withColumn("rate", F.round(rate, 9)).withColumn("whole", F.floor("rate")).withColumn("part", F.col("rate") - F.col("whole"))
    # A document comes earlier in line for one more copy, the larger its remaining rate.
    chance = (F.pmod(F.xxhash64(F.lit("copies"), F.col("id")), F.lit(2**30)) + 1) / 2.0**30
    slot = F.when(F.col("part") > 0, F.least(F.floor(chance / F.col("part") * (SLOTS // 2)), F.lit(SLOTS - 1)))
    rated = rated.withColumn("slot", slot).withColumn("scale", F.floor(F.log2(F.greatest("size", F.lit(1)))))
    due = F.sum(F.round(F.col("part") * F.col("size") * 1000).cast("long"))
    line = rated.filter("slot is not null").groupBy("code", "scale", "slot").agg(F.sum("size").alias("words"), due.alias("due"))
    cuts = line.groupBy("code").applyInPandas(_cuts, "code int, scale long, cut long")
    extra = F.coalesce((F.col("slot") <= F.col("cut")).cast("long"), F.lit(0))
    return rated.join(cuts, ["code", "scale"], "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target", "rate", (F.col("whole") + extra).alias("copies")
    )
