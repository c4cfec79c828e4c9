"""Approximate nearest neighbours by adaptive dimension scans of probed lists.

Vectors are dealt to lists by k-means.  A query probes the lists nearest to it;
in each, randomly rotated vectors are read in blocks of columns, and a
candidate is abandoned as soon as its partial distance shows, by a hypothesis
test, that its full distance would exceed the query's tenth best so far
(Gao and Long, 2023).  Survivors are measured exactly on the original vectors.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from eventide.llm.components import stored
from eventide.llm.vectors import by_length, k_means, matrix, nearest, sample_matrices, share_of_cells, valid_vectors

LIST_ROWS = 1_000
MAX_LISTS = 1_024
BLOCK_ROWS = 4_000
BLOCK_QUERIES = 8_000
COLUMNS = 16
CAUTION = 2.1
ROUNDING = 1e-12
PROBED_SHARE = 0.98


@lru_cache(maxsize=4)
def rotation(width: int, seed: int = 5) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def scan(query: np.ndarray, turned_query: np.ndarray, rows: np.ndarray, turned: np.ndarray, norms: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and exact distances of a query's ``k`` nearest rows, ties to the smaller id.

    ``norms`` are the squared lengths of ``rows``.
    """
    width = rows.shape[1]
    # Rotation rounds in proportion to the vectors' lengths, so copies of the query are not exactly 0 away.
    slack = ROUNDING * (norms + query @ query)
    distance = lambda at: np.sqrt(((rows[at] - query) ** 2).sum(axis=1))
    live = np.arange(len(rows))
    # The first rows set a limit that the others are tested against.
    limit = np.partition(distance(live[: 8 * k]), k - 1)[k - 1] ** 2 if len(rows) > 8 * k else np.inf
    partial = np.zeros(len(rows))
    for low in range(0, width, COLUMNS):
        high = min(low + COLUMNS, width)
        partial = partial + ((turned[live, low:high] - turned_query[low:high]) ** 2).sum(axis=1)
        if high < width:
            stay = partial * width / high <= limit * (1 + CAUTION / np.sqrt(high)) ** 2 + slack[live]
        else:
            stay = partial <= limit * (1 + 1e-9) + slack[live]
        live, partial = live[stay], partial[stay]
    exact = distance(live)
    order = np.lexsort((ids[live], exact))[:k]
    return ids[live][order], exact[order]


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int, share: float = PROBED_SHARE, queries: int = 200) -> int:
    """How many nearest lists hold ``share`` of the sampled queries' true neighbours, found by brute force."""
    if len(sample) <= k + 1 or len(centres) == 1:
        return len(centres)
    home = nearest(sample, centres)
    ranks = []
    for i in np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int):
        order = np.argsort(((centres - sample[i]) ** 2).sum(axis=1), kind="stable")
        near = np.argsort(((sample - sample[i]) ** 2).sum(axis=1), kind="stable")[1 : k + 1]
        place = np.empty(len(centres), int)
        place[order] = np.arange(len(centres))
        ranks.append(place[home[near]])
    return int(np.quantile(np.concatenate(ranks), share, method="higher")) + 1


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each query by Euclidean distance.

    ``queries`` has the columns ``id_col`` and ``vec_col``, too; a query never
    finds rows with its own id.  Returns ``query_id, rank`` (from 1)``, vec_id,
    score`` (the exact distance), nearest first, ties to the smaller id; fewer
    rows where there are fewer candidates.  Unusable vectors (see
    ``valid_vectors``) neither ask nor answer; repeated rows answer once.  A
    query's neighbours have its length.

    Lists and the number of probed ones are fitted on a bounded sample, with
    probing deep enough for nearly all neighbours in the sample; every vector
    is indexed.  Long lists and the queries that probe them are split into blocks,
    so no task holds all of either.
    """
    spark = vectors.sparkSession
    usable = valid_vectors(vectors, id_col, vec_col)
    total = usable.count()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return spark.createDataFrame([], schema)
    samples = sample_matrices(usable, total)
    centres = {width: k_means(x, share_of_cells(x, samples, total, LIST_ROWS, MAX_LISTS), spherical=False) for width, x in samples.items()}
    probes = {width: probes_needed(x, centres[width], k) for width, x in samples.items()}

    # Lengths too rare for the sample have one list.
    @F.arrow_udf("int")
    def home(vec: pa.Array) -> pa.Array:
        found = np.zeros(len(vec), np.int32)
        for at, x in by_length(vec):
            if x.shape[1] in centres:
                found[at] = nearest(x, centres[x.shape[1]])
        return pa.array(found)

    @F.arrow_udf("array<int>")
    def probed(vec: pa.Array) -> pa.Array:
        found = [np.zeros(1, np.int32)] * len(vec)
        for at, x in by_length(vec):
            if x.shape[1] in centres:
                middle = centres[x.shape[1]]
                order = np.argsort((middle**2).sum(axis=1) - 2 * (x @ middle.T), axis=1)
                for row, lists in zip(at, order[:, : probes[x.shape[1]]].astype(np.int32)):
                    found[row] = lists
        return pa.array(found, pa.list_(pa.int32()))

    indexed = stored(usable.select("id", "vec", F.size("vec").alias("width"), home("vec").alias("list")), "neighbour-lists")
    blocks = indexed.groupBy("width", "list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    asking = valid_vectors(queries, id_col, vec_col).dropDuplicates(["id"])
    asked = stored(asking.select("id", "vec", F.size("vec").alias("width"), F.explode(probed("vec")).alias("list")), "neighbour-queries")
    # Both sides of a list are dealt into blocks, and each pair of blocks is one group.
    turns = asked.groupBy("width", "list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("turns"))
    sizes = F.broadcast(blocks.join(turns, ["width", "list"]))
    deal = lambda n: F.pmod(F.hash("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    candidates = indexed.join(sizes, ["width", "list"]).select("width", "list", deal("blocks").alias("block"), every("turns").alias("turn"), "id", "vec")
    asked = asked.join(sizes, ["width", "list"]).select("width", "list", every("blocks").alias("block"), deal("turns").alias("turn"), "id", "vec")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            rows, ids = matrix(left.column("vec")), left.column("id").to_numpy()
            turn = rotation(rows.shape[1])
            turned, norms = rows @ turn, (rows**2).sum(axis=1)
            wanted = matrix(right.column("vec"))
            for q, vec, turned_vec in zip(right.column("id").to_pylist(), wanted, wanted @ turn):
                # One more than asked for: the query itself may be among them.
                near, far = scan(vec, turned_vec, rows, turned, norms, ids, k + 1)
                found.append((np.full(len(near), q), near, far))
        a, b, c = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": pa.array(a, pa.int64()), "vec_id": pa.array(b, pa.int64()), "score": pa.array(c, pa.float64())})

    group = ["width", "list", "block", "turn"]
    found = candidates.groupBy(*group).cogroup(asked.groupBy(*group)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    distinct = found.filter("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    return distinct.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
