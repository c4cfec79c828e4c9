"""Source audit, exact duplicates and conversation repair against plain versions on small made-up rows."""

import collections
import functools
import hashlib
import random
import re

import pytest

from eventide.llm import conversations, exact_dedup, source_audit

WHITE = "\x20\x09-\x0D"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts that repeat within and across sources and languages, and odd rows."""
    rng = random.Random(11)
    words = "Amber birch ÉTÉ été cedar delta x1y ember fjord don't 語 grove".split()
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice([1, 4, 12]))) for _ in range(30)] + [None, "", "12 34", "birch " * 20_000]
    rows = [(k, rng.choice(texts), rng.choice(["aa", "aa", "bb", None]), rng.choice(["s1", "s1", "s2", "é", None])) for k in range(150)]
    rows += [(900, "amber", "cc", "only"), (901, "5", "dd", "s1"), (902, "6", "dd", "s2")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def plain_audit(rows, top):
    docs, counts = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for r in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), r.text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        docs[r.lang or ""].update(set(terms))
        counts[r.lang or "", r.source or ""].update(terms)
    out = set()
    gap = lambda p, q: (p - q) * (p - q) // q
    for (lang, source), found in counts.items():
        kept = sorted(t for t, n in docs[lang].items() if n >= 3)
        sources = {s: c for (l, s), c in counts.items() if l == lang}

        def shares(counter):
            total = sum(counter[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (counter[t] + 1) // total for t in kept}

        mine, whole = shares(found), shares(sum(sources.values(), collections.Counter()))
        pairs = [(sum(gap(mine[t], other[t]) for t in kept), s) for s, c in sources.items() if s != source for other in [shares(c)]]
        terms = [(gap(mine[t], whole[t]), t) for t in kept if found[t] and mine[t] > whole[t]]
        for part, items in (("pair", pairs), ("term", terms)):
            ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, k) for k, (value, item) in enumerate(ranked, 1) if part == "pair" or k <= top}
    return out


@pytest.mark.parametrize("top", [200, 3])
def test_source_audit_equals_plain_counts(docs, top):
    got = [tuple(r) for r in source_audit.source_divergence(docs.repartition(5), top_terms=top).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_audit(docs.collect(), top)


def test_source_audit_of_no_rows_and_other_names(docs):
    assert source_audit.source_divergence(docs.limit(0)).count() == 0
    named = docs.selectExpr("text body", "lang term", "source n", "doc_id source", "doc_id value", "doc_id lang")
    got = source_audit.source_divergence(named, lang_col="term", source_col="n", text_col="body").collect()
    assert {tuple(r) for r in got} == plain_audit(docs.collect(), 200)


def plain_groups(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    return {(r.doc_id, max(g), len(g), r.doc_id == max(g), hashlib.sha256((r.text or "").encode()).hexdigest()) for r in rows for g in [groups[r.text or ""]]}


def test_exact_duplicates_equal_plain_groups(spark, docs, tmp_path):
    index = exact_dedup.DigestIndex.open(spark, f"{tmp_path}/it's", buckets=4)
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, index, batch="one").collect()} == plain_groups(docs.collect())
    size = index.table().count()
    again = exact_dedup.exact_duplicates(docs, exact_dedup.DigestIndex.open(spark, f"{tmp_path}/it's", buckets=9), batch="one")
    assert {tuple(r) for r in again.collect()} == plain_groups(docs.collect()) and index.table().count() == size


def test_exact_duplicates_of_later_batches(spark, docs, tmp_path):
    index = exact_dedup.DigestIndex.open(spark, str(tmp_path), buckets=4)
    kept = {r.text or "": r.doc_id for r in docs.orderBy("doc_id").collect()}
    exact_dedup.exact_duplicates(docs, index).count()
    more = spark.createDataFrame([(5000, "birch " * 20_000, 1), (5001, "new", 2), (None, "new", 3), (5001, "new", 4), (None, "null id", 5)], "doc_id long, text string, row long")
    got = exact_dedup.exact_duplicates(more, index).collect()
    assert [(r.keep_id, r.kept) for r in got if r.doc_id == 5000] == [(kept["birch " * 20_000], False)]
    assert sorted(r.kept for r in got if r.keep_id == 5001) == [False, False, True] and [r.kept for r in got if r.keep_id is None] == [True]
    assert exact_dedup.exact_duplicates(more.limit(0), index).count() == 0
    joined = index.table().join(index.table().withColumnRenamed("keep_id", "k"), "digest")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in joined


def cheapest(rows):
    """Least cost, letters and turns of a repair, by trying every edit from the end of the conversation."""

    @functools.lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "", ())] if i == len(rows) and last in ("", "a") else []
        targets = {"": "su", "s": "u", "a": "u", "u": "a"}[last]

        def add(cost, letter, said, rest):
            options.append((cost + rest[0], letter + rest[1], said + rest[2]))

        if i < len(rows):
            role, text, fault = rows[i]
            add(3, "D", (), best(i + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                for t in targets:
                    if role[:1] == t:
                        add(fault == "truncated", "K", (f"{role}:{text}",), best(i + 1, t, 0))
                    if t != "s":
                        name = {"u": "user", "a": "assistant"}[t]
                        add(2 + (fault == "truncated"), "R", (f"{name}:{text}",), best(i + 1, t, 0))
        if inserted < 3:
            t = "a" if last == "u" else "u"
            add(2, "I", ({"u": "user:", "a": "assistant:"}[t],), best(i, t, inserted + 1))
        return min(options) if options else (10**9, "", ())

    return best(0, "", 0)


def plain_repairs(rows):
    out = set()
    for conv in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == conv and (r[2] is not None or r[3] is not None)]
        own = sorted(((t is not None, t or 0), role or "", text or "") for _, t, role, text in own)
        judged, seen = [], set()
        for _, role, text in own:
            said = text.strip(" \t\n\x0b\x0c\r")
            judged.append((role, text, "blank" if not said else "duplicate" if (role, text) in seen else None if said[-1] in ".!?" else "truncated"))
            seen.add((role, text))
        numbers = [t for (known, t), *_ in own if known]
        gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
        faults = [sum(j[2] == f for j in judged) for f in ("blank", "duplicate", "truncated")]
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(judged, judged[1:]))
        cost, audit, said = cheapest(judged)
        out.add((conv, gaps, *faults, illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest()))
    return out


def test_repairs_equal_all_edits(spark):
    # Invented chat turns, many of them broken on purpose.
    rng = random.Random(4)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?\n", "cut of", " \t\n", "", None, "É.", "More. "]
    rows = [(conv, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for conv in range(150) for _ in range(rng.randrange(1, 10))]
    rows += [(1000, k, "ua"[k % 2 if k % 7 else 0], f"{k}.") for k in range(300)] + [(1001, None, None, None), (1002, 5, None, None)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = conversations.audited_repairs(table.repartition(7)).collect()
    assert len(got) == len({r.conv_id for r in got}) and {tuple(r) for r in got} == plain_repairs(rows)
    assert conversations.audited_repairs(table.limit(0)).count() == 0


def test_settled_edits_change_nothing(monkeypatch):
    rng = random.Random(9)
    rows = [(rng.choice(["user", "assistant", "system"]), f"{k}", rng.choice([None, None, "truncated", "blank"])) for k in range(250)]
    for limit in (10, 60, 10**9):
        monkeypatch.setattr(conversations, "SETTLE", limit)
        repair = conversations.Repair()
        for role, _, fault in rows:
            repair.row(role[0], fault)
        assert repair.result() == cheapest(rows)[:2]


def test_sequences_compare_like_text_even_if_hashes_collide(monkeypatch):
    rng = random.Random(2)
    for prime in (2**61 - 1, 5):
        monkeypatch.setattr(conversations, "_PRIME", prime)
        edits, texts = conversations.Edits(), [""]
        for _ in range(300):
            node = max(0, len(texts) - 1 - int(rng.expovariate(0.3)))
            letter = rng.choice("DDK")
            texts.append(texts[node] + letter)
            assert edits.text(edits.add(node, letter)) == texts[-1]
        for _ in range(3000):
            a, b = rng.randrange(len(texts)), rng.randrange(len(texts))
            assert edits.less(a, b) == (texts[a] < texts[b])
