"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document is the set of its distinct five-word shingles.  Each set is sketched
by rounds of hashed bin placement (Dahlgaard, Knudsen and Thorup, 2017): in a
round every shingle falls into one bin, a bin keeps its smallest value of the
earliest round that reached it, and the last rounds aim at one bin each, so
every coordinate fills.  Documents that agree on a band of coordinates are
candidates, and candidates are linked only after their full sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, stored
from eventide.llm.wordscan import SPACED, find_words, mix, slices

SHINGLE_WORDS = 5
BINS = 125
BAND = 5
BLOCK_SHINGLES = 500_000

_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def shingle_sets(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of consecutive texts, and where each text's begin.

    A text with one to four words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = find_words(data, at, SPACED)
    hashes = words.hashes()
    counts = np.diff(words.first)
    width = np.minimum(counts, SHINGLE_WORDS)
    last = words.first[1:] - width
    position = np.arange(len(hashes))
    starts = position[position <= last[words.row]] if len(hashes) else position
    row = words.row[starts]
    shingle = np.zeros(len(starts), np.uint64)
    for k in range(SHINGLE_WORDS):
        inside = k < width[row]
        shingle[inside] += mix(hashes[starts[inside] + k], k + 1) * _PLACES[k]
    shingle = mix(shingle)
    per_row = np.bincount(row, minlength=len(at) - 1)
    ends = np.cumsum(per_row)
    sets = [np.unique(shingle[e - n : e]) for n, e in zip(per_row, ends)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    return (np.concatenate(sets) if sets else shingle), first


def sketch(shingles: np.ndarray, first: np.ndarray, bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` 64-bit coordinates per set; rows of empty sets keep the fill value."""
    n = len(first) - 1
    full = np.uint64(2**64 - 1)
    out = np.full(n * bins, full, np.uint64)
    row = np.repeat(np.arange(n), np.diff(first))
    for turn in range(2 * bins):
        if not len(shingles):
            break
        value = mix(shingles, 100 + turn)
        if turn < bins:
            spot = row * bins + (value % np.uint64(bins)).astype(np.int64)
        else:
            spot = row * bins + (turn - bins)
        # Bins reached in an earlier round keep their value.
        free = out[spot] == full
        found = np.full(0, full) if not free.any() else mix(value[free], 7)
        np.minimum.at(out, spot[free], found)
        open_rows = (out.reshape(n, bins) == full).any(axis=1)
        keep = open_rows[row]
        if not keep.all():
            shingles, row = shingles[keep], row[keep]
    return out.reshape(n, bins)


def band_values(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit value per band of coordinates; equal values of different bands differ."""
    bands = np.zeros((len(coordinates), BINS // BAND), np.uint64)
    for k in range(BAND):
        bands = mix(bands * np.uint64(0x9E3779B97F4A7C15) + coordinates[:, k::BAND], k)
    return mix(bands + np.arange(bands.shape[1], dtype=np.uint64))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, at in slices(batch.column(1)):
            sets, first = shingle_sets(data, at)
            counts = np.diff(first)
            bands = band_values(sketch(sets, first))
            sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets, s))]) for s in (11, 12)]
            whole = [(s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums]
            offsets = pa.array(np.arange(high - low + 1) * bands.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(low, high - low),
                    pa.array(counts, pa.int64()),
                    pa.array(whole[0]),
                    pa.array(whole[1]),
                    pa.ListArray.from_arrays(offsets, pa.array(bands.ravel().view(np.int64))),
                ],
                names=["id", "n_shingles", "set_a", "set_b", "bands"],
            )


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, at in slices(batch.column(1)):
            sets, first = shingle_sets(data, at)
            coordinates = sketch(sets, first)
            rows = [
                [sets[a:b].tobytes() for a, b in zip(first[:-1], first[1:])],
                [row.tobytes() for row in coordinates.astype(np.uint8)],
                [row.tobytes() for row in band_values(coordinates)],
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(low, high - low), *(pa.array(x, pa.binary()) for x in rows)], names=["id", "shingles", "marks", "bands"]
            )


def _alike(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have a Jaccard similarity of ``percent`` or more."""
    short, long = (a, b) if len(a) < len(b) else (b, a)
    spot = np.searchsorted(long, short)
    shared = int((long[np.minimum(spot, len(long) - 1)] == short).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _similar(percent: int):
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                keep.append(_alike(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), percent))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return check


def _bridges(percent: int):
    """For a block of one bucket: links that join members of different components.

    Rows with ``seeks`` are compared with the others.  Of a pair that shares
    several buckets, only the first one looks at it.  Sketch coordinates five
    standard deviations short of the wanted similarity rule a pair out before
    its sets are compared, and so does a link that has already joined the two
    components.
    """
    wanted = percent / 100
    least = int(BINS * (wanted - 5 * (wanted * (1 - wanted) / BINS) ** 0.5))

    def search(block: pa.Table) -> pa.Table:
        columns = {name: block.column(name).to_numpy() for name in ("bucket", "id", "part", "apart", "seeks")}
        table = lambda name, kind: np.frombuffer(b"".join(block.column(name).to_pylist()), kind).reshape(block.num_rows, -1)
        marks, bands = table("marks", np.uint8), table("bands", np.int64)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in block.column("shingles")]
        sizes = np.array([len(x) for x in sets])
        ids, parts, apart = columns["id"], columns["part"], columns["apart"]
        seekers, others = np.flatnonzero(columns["seeks"]), np.flatnonzero(~columns["seeks"])
        joined: dict[int, int] = {}

        def top(part: int) -> int:
            while part in joined:
                part = joined[part]
            return part

        links = []
        for x in seekers if len(others) else ():
            near = (marks[others] == marks[x]).sum(axis=1)
            possible = (near >= least) & (parts[others] != parts[x]) & (~apart[others] | (ids[x] < ids[others]))
            possible &= 100 * np.minimum(sizes[others], sizes[x]) >= percent * np.maximum(sizes[others], sizes[x])
            chosen = np.flatnonzero(possible)
            shared = bands[others[chosen]] == bands[x]
            chosen = chosen[bands[x][shared.argmax(axis=1)] == columns["bucket"][x]]
            for y in others[chosen[np.argsort(-near[chosen], kind="stable")]]:
                a, b = top(int(parts[x])), top(int(parts[y]))
                if a != b and _alike(sets[x], sets[y], percent):
                    joined[max(a, b)] = min(a, b)
                    links.append((int(ids[x]), int(ids[y])))
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return search


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: the id under its own name, ``n_shingles``
    (set size), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (the id is its component's smallest).

    * Words are separated by ASCII white space; A-Z are lower-cased.
    * Null, empty and white-space texts have an empty set and link with nothing.
    * Rows with a null id link with nothing, have a null component and are kept.
    * Repeated rows with one id are one node; each row is returned.
    * Other columns of ``docs`` are ignored, whatever their names.

    Documents with equal sets are first merged into one representative, so a
    group of copies costs one grouped minimum however large it is.  Only
    representatives are banded.  In each band bucket every member is compared
    with the smallest one; members that stay outside that one's component are
    then compared with all members of other components, so the shortcut loses
    no link that the bands find.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = stored(
        base.mapInArrow(_sketched, "id long, n_shingles long, set_a long, set_b long, bands array<long>"), "near-sketches"
    )
    same_set = ["n_shingles", "set_a", "set_b"]
    filled = sketches.filter((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    classes = filled.groupBy(*same_set).agg(F.min("id").alias("leader"))
    members = filled.select("id", *same_set).join(classes, same_set).select("id", "leader").distinct()
    heads = filled.join(classes.select("leader").distinct(), F.col("id") == F.col("leader"), "left_semi")
    # Bands of one representative; a bucket is a band value that two representatives share.
    in_bucket = heads.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = in_bucket.groupBy("bucket").agg(F.min("id").alias("lead"), F.max("id").alias("most")).filter("lead < most")
    crowded = stored(in_bucket.join(buckets.select("bucket", "lead"), "bucket"), "near-buckets")

    ids = crowded.select("id").distinct()
    sets = stored(base.join(ids.hint("shuffle_hash"), "id", "left_semi").mapInArrow(_with_sets, "id long, shingles binary, marks binary, bands binary"), "near-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the distinct pairs ``a, b`` whose full sets are similar enough."""
        both = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_of_b")), "b").join(
            sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_of_a")), "a"
        )
        return both.select("a", "b", "set_of_a", "set_of_b").mapInArrow(_similar(percent), "a long, b long")

    first = stored(linked(crowded.filter("id != lead").select(F.col("lead").alias("a"), F.col("id").alias("b")).distinct()), "near-links")
    known = connected_components(first)
    placed = stored(
        crowded.join(known, "id", "left").select("bucket", "id", "n_shingles", "lead", F.coalesce("component", "id").alias("part")),
        "near-parts",
    )
    # Members outside the component of the bucket's smallest id, against the whole bucket in blocks.
    lead_part = placed.filter("id = lead").select("bucket", F.col("part").alias("main")).distinct()
    marked = placed.join(lead_part, "bucket").select("bucket", "id", "part", "n_shingles", (F.col("part") != F.col("main")).alias("apart"))
    outside = F.when(F.col("apart"), F.col("n_shingles"))
    sizes = marked.groupBy("bucket").agg(F.ceil(F.sum(outside) / BLOCK_SHINGLES).alias("outside"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("whole"))
    mixed = marked.join(sizes.filter("outside > 0"), "bucket")
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    seekers = mixed.filter("apart").select("bucket", deal("outside").alias("i"), every("whole").alias("j"), "id", "part", "apart", F.lit(True).alias("seeks"))
    others = mixed.select("bucket", every("outside").alias("i"), deal("whole").alias("j"), "id", "part", "apart", F.lit(False).alias("seeks"))
    more = seekers.unionByName(others).join(sets, "id").groupBy("bucket", "i", "j").applyInArrow(_bridges(percent), "a long, b long")
    parts = connected_components(
        first.unionByName(stored(more, "near-bridges")).unionByName(members.filter("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")))
    )
    joined = sketches.select("id", "n_shingles").join(parts, "id", "left")
    component = F.coalesce("component", "id")
    return joined.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        (F.col("id").isNull() | (component == F.col("id"))).alias("kept"),
    )
