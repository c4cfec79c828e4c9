"""Stream equals batch, also across a restart from the checkpoint."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.operators import normalize as N
from eventide.plans import ingest as I
from eventide.sources import read_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def ordered(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def landing(spark, sf0001, tmp_path_factory):
    """Landed messages split into an early and a late file (late rows included)."""
    root = tmp_path_factory.mktemp("landing")
    raw = read_table(spark, sf0001, "raw_events")
    cut = raw.approxQuantile("seq", [0.5], 0.0)[0]
    raw.filter(F.col("seq") <= cut).coalesce(1).write.parquet(str(root / "incoming" / "part=a"))
    raw.filter(F.col("seq") > cut).coalesce(1).write.parquet(str(root / "later"))
    return root, raw


def test_ingest_quarantine_equals_split(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "raw_events")
    run = I.ingest_batch(spark, raw, str(tmp_path / "run"), N.FEEDS)
    quarantined = spark.read.parquet(run.quarantine)
    _, rejected = N.split_malformed(raw)
    assert rows(quarantined) == rows(rejected)
