"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, source string, n_chars long"


def test_documents_four_fifths_alike_are_near_duplicates(spark):
    words = [f"word{k}" for k in range(54)]
    # One other word changes 5 of 50 shingles: 45 of 55 are shared, 82 percent.
    edited = [*words[:27], "other", *words[28:]]
    # Two other words far apart leave 40 of 60.
    distant = [*words[:15], "first", *words[16:38], "second", *words[39:]]
    rows = [(k, " ".join(text), "s", 0) for k, text in enumerate((words, edited, distant))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [0, 2]


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents with nulls, repeated rows and ids, and extra columns named like those that stages use."""
    prose = "amber birch cedar delta ember fjord grove heath islet juniper knoll larch maple north olive"
    rows = [
        (1, prose, "en", "a", 90), (1, prose, "en", "a", 90), (None, prose, "en", None, None), (None, prose + " pine", None, "a", 95), (2, None, None, None, None),
        (3, "", "en", "b", 0), (4, "token = 'abcdef123456' " + prose[:40], "en", "b", 63), (4, "another text with the id of the last one", "en", "b", 40), (None, None, None, None, None),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.selectExpr("*", "'x' as kept", "1 as row", "2 as spans", "3 as copies", "text as found", "4 as size", "5 as id", "6 as component_id")


@pytest.mark.parametrize("stage", [f for _, f in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, odd, sf0001, stage):
    result = stage(spark, odd, sf0001)
    rows = result.collect()
    assert stage(spark, odd.limit(0), sf0001).count() == 0
    if stage is corpus_pipeline.encode:
        assert result.columns == ["doc_id", "n_tokens", "ids"] and len(rows) == odd.count()
        assert all(r.n_tokens == len(r.ids) for r in rows)
        return
    assert result.dtypes == odd.dtypes
    texts = [r.text for r in rows]
    if stage is corpus_pipeline.drop_toxic:
        # A model may misjudge words it never saw, but not the lack of any.
        assert sum(not t for t in texts) == 3
    if stage is corpus_pipeline.drop_near_duplicates:
        assert sorted(len(t or "") for t in texts)[:3] == [0, 0, 0] and len(rows) == 6 and sum((t or "").startswith("amber") for t in texts) == 1
    if stage is corpus_pipeline.redact_secrets:
        assert len(rows) == odd.count() and not any("abcdef123456" in (t or "") for t in texts)
    if stage is corpus_pipeline.mix:
        assert {r.text for r in rows} <= {r.text for r in odd.collect()}
