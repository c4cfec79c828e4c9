"""What the vector operators share: valid rows, sampled centroids and cell assignment."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_VECTORS = 20_000


def valid_vectors(df: DataFrame, id_col: str, vec_col: str, *more: Column) -> DataFrame:
    """``id, vec`` (double) of usable rows, and more columns.

    Rows with a null id or vector, null or non-finite components, or only
    zeros take no part.  Vectors may differ in length; only those of equal
    length can be compared.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vec_col).cast("array<double>").alias("vec"), *more)
    finite = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("id").isNotNull() & finite & F.exists("vec", lambda x: x != 0))


def matrix(lists: pa.Array) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else flat.reshape(0, 0)


def by_length(lists: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length in a column of arrays, the places of its arrays and their matrix."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, matrix(lists if len(at) == len(lists) else lists.take(pa.array(at)))


def sample_matrices(vectors: DataFrame, total: int, size: int = SAMPLE_VECTORS) -> dict[int, np.ndarray]:
    """About ``size`` vectors by their length, chosen by a hash of their id and in a fixed order."""
    pick = F.pmod(F.xxhash64("id"), F.lit(2**31)) < int(min(1.0, size / max(total, 1)) * 2**31)
    return {x.shape[1]: x for _, x in by_length(vectors.filter(pick).select("id", "vec").toArrow().sort_by("id").column("vec"))}


def share_of_cells(sample: np.ndarray, samples: dict[int, np.ndarray], total: int, rows: int, most: int) -> int:
    """How many cells of about ``rows`` vectors one length gets, by its share of the samples."""
    return min(most, max(1, total * len(sample) // sum(map(len, samples.values())) // rows))


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def k_means(x: np.ndarray, cells: int, spherical: bool, rounds: int = 12, seed: int = 11) -> np.ndarray:
    """Centroids of Lloyd's method; unit centroids for unit rows if ``spherical``."""
    distinct = np.unique(x, axis=0)
    rng = np.random.default_rng(seed)
    centres = distinct[rng.permutation(len(distinct))[: max(1, cells)]]
    for _ in range(rounds if len(centres) > 1 else 0):
        home = nearest(x, centres)
        counts = np.bincount(home, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, home, x)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
        centres = unit(centres) if spherical else centres
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Index of each row's nearest centre."""
    return ((centres**2).sum(axis=1) - 2 * (x @ centres.T)).argmin(axis=1)
