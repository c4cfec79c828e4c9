"""Finding secrets in texts: fixed patterns, and random-looking strings by Markov models.

Two first-order character models, one of random strings and one of ordinary
text, are trained from labelled samples.  A long run of key characters is a
secret when the random model explains some stretch of it better by a clear
log-likelihood margin.  Everything is a Spark SQL expression.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pattern kinds in reporting order, each with the characters (in group) that a match needs.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]
# Shorter hex runs are everywhere in prose; this finds the same runs of 24 and more.
_SEARCHED = {"hex": r"[0-9a-f]{24,}", "access": r"AKIA[A-Z0-9]{16,}"}
STRETCH = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{STRETCH},}}"
# Long words that mix letters and digits may be keys, so nothing ordinary is learned from them.
_KEY_LIKE = r"(?=[A-Za-z]*[0-9])(?=[0-9]*[A-Za-z])[A-Za-z0-9]{16,}"
RANDOM = "random"
MIN_MARGIN = 8.0
BY_KIND = 0.25
SAMPLE_DOCS = 2_000

_SPAN = "struct<start: bigint, kind_no: int, end: bigint, kind: string, value: string>"


def _running(values: Column, combine: Callable[[Column, Column], Column], neutral: Column) -> Column:
    """Every element combined with all before it.

    Each pass combines elements twice as far apart, so n elements take n log n
    steps; appending results one by one would copy the array for each of them.
    """

    def double(so_far: Column, k: Column) -> Column:
        earlier = F.slice(F.concat(F.array_repeat(neutral, F.pow(F.lit(2), k).cast("int")), so_far), F.lit(1), F.size(so_far))
        return F.zip_with(so_far, earlier, combine)

    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int"))
    return F.aggregate(passes, values, double)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _larger(x: Column, y: Column) -> Column:
    return F.greatest(x, y)


def _before(running: Column, neutral: Column) -> Column:
    """Running results of the elements before each one."""
    return F.slice(F.concat(F.array(neutral), running), F.lit(1), F.size(running))


def _matches(text: Column, kind: str, number: int, pattern: str, group: int, least: int) -> Column:
    """Spans of one pattern, leftmost and non-overlapping, in code points.

    The pieces between matches and the matches themselves add up to the
    positions.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast(f"array<{_SPAN}>")

    def measured(piece: Column) -> Column:
        return F.struct(F.char_length(piece["gap"]).cast("long").alias("gap"), F.char_length(piece["hit"]).cast("long").alias("hit"), piece["value"].alias("value"))

    def spans(pieces: Column) -> Column:
        ends = _running(F.transform(pieces, lambda p: p["gap"] + p["hit"]), lambda x, y: x + y, F.lit(0).cast("long"))
        found = F.zip_with(
            pieces,
            ends,
            lambda p, end: F.struct((end - p["hit"]).alias("start"), F.lit(number).alias("kind_no"), end.alias("end"), F.lit(kind).alias("kind"), p["value"].alias("value")),
        )
        return F.filter(found, lambda s: F.char_length(s["value"]) >= least).cast(f"array<{_SPAN}>")

    # The text after the last match has no match of its own.
    pieces = F.filter(F.transform(F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), values.alias("value")), measured), lambda p: p["hit"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(pattern)), _with(pieces, spans)).otherwise(none)


def base_spans(text: Column) -> Column:
    """Spans of the fixed patterns as an array of structs, by start and kind."""
    found = [_matches(text, kind, k, _SEARCHED.get(kind, pattern), group, least) for k, (kind, pattern, group, least) in enumerate(PATTERNS)]
    return F.array_sort(F.concat(*found))


def labelled_samples(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """``value, is_random``: strings to train on, from about ``sample_docs`` documents.

    Ordinary strings are the runs of key characters in documents without a
    secret, and their words joined and numbered as names, paths and versions
    are, since few texts hold enough of those.  Random strings are hashes of
    the ids in the spellings that keys have: hex, base 64 and upper-case.
    """
    total = docs.count()
    pick = F.pmod(F.xxhash64(F.col(id_col)), F.lit(2**31)) < int(min(1.0, sample_docs / max(total, 1)) * 2**31)
    chosen = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).cast("string").alias("text")).filter(pick & F.col("text").isNotNull() & F.col("id").isNotNull())
    clean = chosen.filter(~F.regexp_like("text", F.lit("|".join(f"(?:{_SEARCHED.get(k, p)})" for k, p, _, _ in PATTERNS))))
    found = lambda pattern: F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    runs = F.filter(found("[A-Za-z0-9+/_=-]{2,}"), lambda r: ~F.regexp_like(r, F.lit(_KEY_LIKE)))
    words = clean.select(runs.alias("runs"), found("[A-Za-z_]{4,}").alias("w"))

    def spellings(a: Column, b: Column) -> Column:
        number = F.crc32(a)
        short = (number % 100).cast("string")
        joined = [F.concat_ws(mark, a, b) for mark in "_/-"]
        return F.array(*joined, F.concat(a, F.initcap(F.coalesce(b, a))), F.upper(joined[0]), number.cast("string"), F.concat_ws("/", F.concat(a, short), b), F.concat_ws("-", a, short, short, b))

    joined = F.flatten(F.zip_with("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), spellings))
    ordinary = words.select(F.explode(F.concat("runs", joined)).alias("value"), F.lit(False).alias("is_random"))
    digest = F.sha2("id", 256)
    code = F.base64(F.unhex(digest))
    random = chosen.select(F.explode(F.array(digest, code, F.upper(F.regexp_replace(code, "[+/=]", "")))).alias("value"), F.lit(True).alias("is_random"))
    return ordinary.unionByName(random)


def train_margin(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of every ASCII character pair, at ``128 * first + second``.

    Pairs are counted over all samples; the table has 16,384 entries whatever
    their number.  Part of each chance is that of the characters' kinds (small
    and capital letters, digits, single marks), so that a pair no sample holds is
    judged by pairs like it; without samples every ratio is 0.
    """
    chars = F.split("value", "")
    codes = samples.filter("value is not null and is_random is not null").select("is_random", F.transform(chars, F.ascii).alias("c"))
    pairs = codes.select("is_random", F.explode(F.zip_with("c", F.slice("c", 2, F.greatest(F.size("c"), F.lit(1))), lambda a, b: F.struct(a.alias("a"), b.alias("b")))).alias("p"))
    counted = pairs.select("is_random", "p.*").filter("a between 1 and 127 and b between 1 and 127").groupBy("a", "b").agg(F.count_if("is_random").alias("r"), F.count_if(~F.col("is_random")).alias("o"))
    seen = {(x["a"], x["b"]): (x["r"], x["o"]) for x in counted.collect()}

    def kind(c: int) -> str:
        return next((name for name, low, high in (("lower", "a", "z"), ("upper", "A", "Z"), ("digit", "0", "9")) if low <= chr(c) <= high), chr(c))

    kinds = [kind(c) for c in range(128)]
    members = {"lower": 26, "upper": 26, "digit": 10}
    letters = sum(members.values()) + len("+/_=-")

    def chances(k: int) -> Callable[[int, int], float]:
        rows, between, leaving = Counter(), Counter(), Counter()
        for (a, b), counts in seen.items():
            rows[a] += counts[k]
            between[kinds[a], kinds[b]] += counts[k]
            leaving[kinds[a]] += counts[k]

        def chance(a: int, b: int) -> float:
            like = members.get(kinds[b], 1)
            by_kind = (between[kinds[a], kinds[b]] + 0.5 * like) / (leaving[kinds[a]] + 0.5 * letters) / like
            own = seen.get((a, b), (0, 0))[k] / rows[a] if rows[a] else by_kind
            return (1 - BY_KIND) * own + BY_KIND * by_kind

        return chance

    random, ordinary = chances(0), chances(1)

    def ratio(a: int, b: int) -> float:
        found = math.log(random(a, b)) - math.log(ordinary(a, b))
        # Repeated marks draw lines in texts; they never speak for a key.
        return min(found, 0.0) if a == b and not chr(a).isalnum() else found

    return [round(ratio(a, b), 4) if seen else 0.0 for a in range(128) for b in range(128)]


def random_spans(text: Column, margin: list[float], least: float = MIN_MARGIN) -> Column:
    """Runs of key characters with a stretch that the random model explains better by ``least`` and more.

    A stretch has ``STRETCH`` characters or more; the whole run is reported, as
    a key's exact ends are not known.
    """
    table = F.from_json(F.lit(json.dumps(margin)), "array<double>")
    pairs = STRETCH - 1

    def best_stretch(steps: Column) -> Column:
        """The largest sum of ``pairs`` or more consecutive steps: a running total less the lowest one that far back."""
        more = F.size(steps) - pairs + 1
        ends = F.zip_with(F.slice(steps, pairs, more), F.slice(F.concat(F.array(F.lit(0.0)), steps), 1, more), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
        head = F.aggregate(F.slice(steps, 1, pairs - 1), F.lit(0.0), lambda total, x: total + x)
        begin = F.struct(head.alias("total"), F.lit(0.0).alias("back"), F.lit(0.0).alias("low"), F.lit(float("-inf")).alias("best"))

        def step(so_far: Column, end: Column) -> Column:
            total, back = so_far["total"] + end["x"], so_far["back"] + end["y"]
            low = F.least(so_far["low"], back)
            return F.struct(total.alias("total"), back.alias("back"), low.alias("low"), F.greatest(so_far["best"], total - low).alias("best"))

        return F.aggregate(ends, begin, step, lambda s: s["best"])

    def surplus(value: Column) -> Column:
        codes = F.transform(F.split(value, ""), F.ascii)
        last = F.char_length(value) - 1
        steps = F.zip_with(F.slice(codes, 1, last), F.slice(codes, 2, last), lambda a, b: F.coalesce(F.get(table, a * 128 + b), F.lit(0.0)))
        return _with(steps, best_stretch)

    found = _matches(text, RANDOM, len(PATTERNS), CANDIDATE, 0, STRETCH)
    return F.filter(found, lambda s: surplus(s["value"]) >= least)


def find_secrets(docs: DataFrame, margin: list[float], text_col: str = "text", base: str = "base_spans", spans: str = "spans") -> DataFrame:
    """``docs`` with two more columns: the fixed patterns' spans and all spans.

    Spans are structs with ``start`` and ``end`` (code points, end exclusive),
    ``kind`` and ``value``, ordered by start and kind.  A random-looking string
    that overlaps a pattern's span is not reported again.  Null and empty texts
    have none.  Existing columns with the two names are replaced.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.withColumn(base, base_spans(text)).withColumn(spans, random_spans(text, margin))
    both = _with(F.array_sort(F.concat(F.col(base), F.col(spans))), _without_repeats)
    return found.withColumn(spans, F.when(F.size(spans) > 0, both).otherwise(F.col(base)))


def _without_repeats(ordered: Column) -> Column:
    """Ordered spans without the random-looking ones that overlap a pattern's span."""
    none, far = F.lit(-1).cast("long"), F.lit(2**62).cast("long")
    fixed = lambda s: s["kind_no"] < len(PATTERNS)
    ends = F.transform(ordered, lambda s: F.when(fixed(s), s["end"]).otherwise(none))
    starts = F.reverse(F.transform(ordered, lambda s: F.when(fixed(s), s["start"]).otherwise(far)))
    last_end, next_start = _running(ends, _larger, none), F.reverse(_running(starts, lambda x, y: F.least(x, y), far))
    around = F.arrays_zip(ordered.alias("span"), last_end.alias("last_end"), next_start.alias("next_start"))
    kept = F.filter(around, lambda a: fixed(a["span"]) | ((a["last_end"] <= a["span"]["start"]) & (a["next_start"] >= a["span"]["end"])))
    return F.transform(kept, lambda a: a["span"])


def span_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans become one.

    Pieces are cut from an encoding of four bytes a character, where a position
    is found without counting characters from the start.
    """
    zero = F.lit(0).cast("long")

    def cut(wide: Column, start: Column, end: Column) -> Column:
        return F.decode(F.substring(wide, (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")), "UTF-32")

    def rebuilt(known: Column) -> Column:
        wide, ends = known["wide"], known["ends"]
        pieces = F.zip_with(spans, _before(ends, zero), lambda s, at: F.when(s["start"] >= at, F.concat(cut(wide, at, s["start"]), F.lit(mark))).otherwise(F.lit("")))
        tail = cut(wide, F.element_at(ends, -1), (F.octet_length(wide) / 4).cast("long"))
        return F.concat(F.array_join(pieces, ""), tail)

    ends = _running(F.transform(spans, lambda s: s["end"]), _larger, zero)
    known = F.struct(F.encode(F.col(text), "UTF-32").alias("wide"), ends.alias("ends"))
    return F.when(F.size(spans) > 0, _with(known, rebuilt)).otherwise(F.col(text))
