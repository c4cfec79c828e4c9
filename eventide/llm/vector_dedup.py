"""Near-duplicate vectors: spherical k-means cells and blocked cosine products.

Every vector lives in the cell of its nearest centroid and visits each other
cell that could hold a vector similar enough to link with, by a bound on
angles; so comparing within cells misses no link.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, stored
from eventide.llm.vectors import by_length, k_means, matrix, sample_matrices, share_of_cells, unit, valid_vectors

CELL_ROWS = 20_000
MAX_CELLS = 1_024
BLOCK_ROWS = 2_000


def cells_of(x: np.ndarray, centres: np.ndarray, least: float) -> list[np.ndarray]:
    """For each unit row the cells to be in, its own first.

    If a similar vector y lives in cell c and x in cell h, then y is no closer to
    h than to c, and x is at most the sine of the linking angle away from y
    along h - c: x.h - x.c <= sin * |h - c|.
    """
    near = x @ centres.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    sine = np.sqrt(max(0.0, 1 - least**2)) if least > 0 else 2.0
    visits = near[np.arange(len(x)), own][:, None] - near <= sine * apart[own] + 1e-9
    visits[np.arange(len(x)), own] = False
    return [np.concatenate([[h], np.flatnonzero(v)]).astype(np.int32) for h, v in zip(own, visits)]


def link_block(seekers: np.ndarray, ids: np.ndarray, homes: np.ndarray, home_ids: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between two blocks: nodes, how many vectors each seeker links with, and a smaller linked node.

    The pairs themselves never leave the block: nodes are joined to the
    smallest id of their local component instead.
    """
    linked = (seekers @ homes.T >= least) & (ids[:, None] != home_ids[None, :])
    count = linked @ copies
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    part = linked[np.ix_(rows, columns)]
    low, home_low = ids[rows].copy(), home_ids[columns].copy()
    top = np.iinfo(np.int64).max
    while len(rows):
        new = np.minimum(low, np.where(part, home_low, top).min(axis=1))
        new_home = np.minimum(home_low, np.where(part, new[:, None], top).min(axis=0))
        if (new == low).all() and (new_home == home_low).all():
            break
        low, home_low = new, new_home
    return np.concatenate([ids[rows], home_ids[columns]]), np.concatenate([count[rows], np.zeros(len(columns), np.int64)]), np.concatenate([low, home_low])


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vec_col: str = "embedding", label_col: str = "label", least: float = 0.93) -> DataFrame:
    """Group vectors of one label whose cosine is ``least`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (the id is its component's smallest).

    * Vectors link only with others of their length.
    * Unusable vectors (see ``valid_vectors``) and rows with a null label link
      with nothing; rows with a null id have a null component and are kept.
    * Ids are expected once; repeated rows of one id are one node and link as copies.

    Equal vectors are merged before anything is compared, and pairs are counted
    inside blocks of bounded size, so a large group costs products, not rows.
    """
    all_rows = vectors.select(F.col(id_col).cast("long").alias("id"))
    usable = valid_vectors(vectors, id_col, vec_col, F.col(label_col).cast("string").alias("label")).filter("label is not null")
    usable = stored(usable.select("id", "label", "vec"), "similar-vectors")
    classes = stored(usable.groupBy("label", "vec").agg(F.min("id").alias("head"), F.count("*").alias("copies")), "similar-classes")
    heads = classes.select(F.col("head").alias("id"), "label", "vec", "copies")
    total = heads.count()
    samples = sample_matrices(heads, total)
    centres = {width: k_means(unit(x), share_of_cells(x, samples, total, CELL_ROWS, MAX_CELLS), spherical=True) for width, x in samples.items()}

    @F.arrow_udf("array<int>")
    def cells(vec: pa.Array) -> pa.Array:
        # Lengths too rare for the sample have one cell.
        found = [[0]] * len(vec)
        for at, x in by_length(vec):
            if len(centres.get(x.shape[1], ())) > 1:
                for row, visits in zip(at, cells_of(unit(x), centres[x.shape[1]], least)):
                    found[row] = visits
        return pa.array(found, pa.list_(pa.int32()))

    placed = stored(heads.select("id", "label", F.size("vec").alias("width"), "vec", "copies", F.posexplode(cells("vec")).alias("visit", "cell")), "similar-cells")
    sizes = placed.groupBy("label", "width", "cell").agg(
        F.ceil(F.count_if(F.col("visit") == 0) / BLOCK_ROWS).cast("int").alias("home_blocks"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("seek_blocks")
    )
    sized = placed.join(sizes, ["label", "width", "cell"]).filter("home_blocks > 0")
    turns = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    seekers = sized.select("label", "width", "cell", deal("seek_blocks").alias("i"), turns("home_blocks").alias("j"), "id", "vec", F.lit(None).cast("long").alias("copies"))
    homes = sized.filter("visit = 0").select("label", "width", "cell", turns("seek_blocks").alias("i"), deal("home_blocks").alias("j"), "id", "vec", "copies")

    def compare(block: pa.Table) -> pa.Table:
        """Rows without a number of copies seek links among those that have one."""
        home = block.column("copies").is_valid()
        left, right = block.filter(pc.invert(home)), block.filter(home)
        found = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            ids, home_ids, copies = left.column("id").to_numpy(), right.column("id").to_numpy(), right.column("copies").to_numpy()
            found = link_block(unit(matrix(left.column("vec"))), ids, unit(matrix(right.column("vec"))), home_ids, copies, least)
        return pa.table(dict(zip(("id", "links", "low"), (pa.array(x, pa.int64()) for x in found))))

    blocks = seekers.unionByName(homes).groupBy("label", "width", "cell", "i", "j")
    linked = stored(blocks.applyInArrow(compare, "id long, links long, low long"), "similar-links")
    counts = linked.groupBy("id").agg(F.sum("links").alias("links"))
    parts = connected_components(linked.filter("id != low"), "id", "low")
    by_class = (
        classes.join(counts.withColumnRenamed("id", "head"), "head", "left")
        .join(parts.withColumnRenamed("id", "head"), "head", "left")
        .select("label", "vec", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "head").alias("component"))
    )
    found = usable.join(by_class, ["label", "vec"]).groupBy("id").agg(F.max("n_links").alias("n_links"), F.min("component").alias("component"))
    component = F.coalesce("component", "id")
    return all_rows.join(found, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id").isNull() | (component == F.col("id"))).alias("kept")
    )
