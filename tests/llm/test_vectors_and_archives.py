"""Vector search and grouping against all pairs, and archives read back, on small rows."""

import base64
import hashlib

import numpy as np
import pytest

from eventide.llm import neighbours, vector_dedup, warc
from eventide.session import run_folder


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(6, 12))
    rows = [(k, (centre[k % 6] + rng.normal(size=12) * (0.1 if k % 4 else 1)).tolist(), k % 3) for k in range(600)]
    rows += [(k, rows[5][1], 2) for k in range(600, 640)]
    odd = [(700, None, 1), (701, [0.0] * 12, 1), (702, [float("nan")] * 12, 1), (703, [None] * 12, 1), (704, rows[0][1], None)]
    return spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")


@pytest.mark.parametrize("list_rows, block_rows, block_queries", [(1_000, 4_000, 8_000), (60, 40, 3)])
def test_neighbours_recall_and_order(vectors, monkeypatch, list_rows, block_rows, block_queries):
    monkeypatch.setattr(neighbours, "LIST_ROWS", list_rows)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", block_queries)
    table = {r.vec_id: np.array(r.embedding) for r in vectors.filter("vec_id < 700 or vec_id = 704").collect()}
    got = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.score, r.vec_id))
    hits = 0
    for q, found in got.items():
        want = sorted((float(np.sqrt(((v - table[q]) ** 2).sum())), k) for k, v in table.items() if k != q)[:10]
        assert found == sorted(found) and len(found) == 10
        hits += len({k for _, k in want} & {k for _, k in found})
    assert len(got) == 32 and hits >= 0.95 * 10 * len(got)
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors).count() == 0


def test_lone_query_finds_its_copies(spark):
    rng = np.random.default_rng(4)
    copied = (1000 * rng.normal(size=64)).tolist()
    rows = [(k, copied if k % 5 == 0 else rng.normal(size=64).tolist()) for k in range(150)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id = 0")).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(5 * k, 0.0) for k in range(1, 11)]


def test_other_lengths_leave_vectors_alone(vectors, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 100)
    longer = vectors.sparkSession.createDataFrame([(k, [1.0] * 13, 1) for k in (800, 801)], vectors.schema)
    both = vectors.unionByName(longer)
    near = lambda t: {(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest_neighbours(t, t.filter("vec_id % 100 = 0")).collect()}
    assert near(both) == near(vectors) | {(800, 1, 801)} and len(near(vectors)) >= 60
    groups = lambda t: {tuple(r) for r in vector_dedup.similar_vectors(t).collect()}
    assert groups(both) == groups(vectors) | {(800, 1, 800, True), (801, 1, 800, False)}


@pytest.mark.parametrize("cell_rows, block_rows", [(20_000, 2_000), (50, 30)])
def test_similar_vectors_equal_all_pairs(vectors, monkeypatch, cell_rows, block_rows):
    monkeypatch.setattr(vector_dedup, "CELL_ROWS", cell_rows)
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", block_rows)
    rows = vectors.collect()
    good = [r for r in rows if r.vec_id < 700]
    x = np.array([r.embedding for r in good])
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r.label for r in good])
    linked = (x @ x.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    low = np.arange(len(good))
    for _ in good:
        low = np.minimum(low, np.where(linked, low, 10**6).min(axis=1))
    want = {r.vec_id: (int(n), int(k), r.vec_id == k) for r, n, k in zip(good, linked.sum(axis=1), low)}
    want |= {r.vec_id: (0, r.vec_id, True) for r in rows if r.vec_id >= 700}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dedup.similar_vectors(vectors).collect()} == want


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_read_back(spark, compression):
    pages = [(1, "http://a.example/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "\r\n\r\nWARC/1.1\r\n")]
    path = run_folder(spark, "archive-test")
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    if compression == "gzip":
        packed = path + "-gz"
        spark.read.format("warc").load(path).write.format("warc").option("compression", "gzip").mode("append").save(packed)
        path = packed
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    got = {r.page_id: (r.payload_digest, r.record_type, r.refers_to) for r in warc.page_records(spark, path).collect()}
    refers = {1: 2, 3: 4}
    assert got == {k: (digest(t), "revisit" if k in refers else "response", refers.get(k)) for k, _, t in pages}
    revisits = spark.read.format("warc").option("payload", "false").load(path).filter("record_type = 'revisit'")
    assert revisits.count() == 2
