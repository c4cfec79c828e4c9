"""Encoding texts to BPE token ids and back, with a compiled lexicon of frequent words.

The tokenizer file's merges decide every id.  Merging is the slow part, so the
corpus' most frequent words are merged once and compiled into a minimal acyclic
transducer: words share prefixes and suffixes, and the outputs along a word's
path add up to its place in a table of id sequences.  The automaton is a file
that every executor memory-maps.  Words outside it are merged exactly.
"""

from __future__ import annotations

import hashlib
import heapq
import io
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from eventide.llm.components import stored
from eventide.llm.wordscan import SPACED, find_words, slices
from eventide.session import run_folder

LEXICON_WORDS = 100_000
MEMO_BYTES = 48 << 20
GROUP_BYTES = 2 << 20
LONG_WORD = 48
NO_MERGE = 2**31 - 1

_LAST = "</w>"


def _byte_names() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _newer_characters() -> list[int]:
    """Letters and digits of the regex module that the tokenizers library does not know yet, in order.

    The two follow different Unicode versions.
    """
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = []
    for kind in (r"\p{L}", r"\p{N}"):
        known = "".join(regex.findall(kind, every))
        found += [ord(c) for run, _ in pre_tokenizers.Split(Regex(f"{kind}+"), "removed").pre_tokenize_str(known) for c in run]
    return sorted(found)


@dataclass
class WordBpe:
    """A word-level BPE vocabulary as arrays, small enough to travel with a task."""

    pattern: str
    newer: list[int]
    specials: dict[str, int]
    names: list[str]
    plain: np.ndarray
    final: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def load(cls, path: str) -> WordBpe:
        """Read a tokenizer JSON file whose words end in ``</w>`` and whose texts are lower-cased."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        kinds = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if model.get("end_of_word_suffix") != _LAST or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError(f"{path} is not a lower-casing word BPE file")
        vocab = model["vocab"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        names = [""] * (1 + max([*vocab.values(), *specials.values()]))
        for name, i in [*vocab.items(), *specials.items()]:
            names[i] = name
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        return cls(
            pattern=spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"],
            newer=_newer_characters(),
            specials=specials,
            names=names,
            plain=np.array([vocab[c] for c in _byte_names()], np.int32),
            final=np.array([vocab[c + _LAST] for c in _byte_names()], np.int32),
            pairs=pairs[order],
            ranks=order.astype(np.int32),
            merged=np.array([vocab[a + b] for a, b in merges], np.int32),
        )

    def chunker(self):
        """A function from a text to its normalized pieces between white space.

        No word of the tokenizer holds white space, so pieces can be split and
        merged one by one, and each distinct piece only once.  Special tokens
        are pieces with a leading space.
        """
        special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None
        # str.split also cuts at four control characters that the tokenizer takes for symbols.
        controls = regex.compile("[\x1c-\x1f]")

        def plain(text: str) -> list[str]:
            if text.isascii():
                text = text.lower()
            else:
                # Lower-casing is per character: a final capital sigma is no exception.
                text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
            return regex.split(r"\s+", text) if controls.search(text) else text.split()

        def chunks(text: str) -> list[str]:
            if special is None or not special.search(text):
                return plain(text)
            out = []
            for k, part in enumerate(special.split(text)):
                out += [f" {part}"] if k % 2 else plain(part)
            return out

        return chunks

    def splitter(self):
        """A function from a piece to its words."""
        plain = regex.compile(self.pattern).findall
        if not self.newer:
            return plain
        codes = np.array(self.newer)
        cuts = np.flatnonzero(np.diff(codes) > 1)
        ranges = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(codes[[0, *(cuts + 1)]], codes[[*cuts, -1]]))
        classes = {rf"\p{{{kind}}}": rf"[\p{{{kind}}}--[{ranges}]]" for kind in "LN"}
        exact = regex.compile("(?V1)" + regex.sub(r"\\p\{[LN]\}", lambda m: classes[m[0]], self.pattern)).findall
        unknown = frozenset(map(chr, self.newer)).isdisjoint
        # The exact pattern is slow, and few pieces need it.
        return lambda piece: plain(piece) if piece.isascii() or unknown(piece) else exact(piece)

    def _look_up(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of neighbouring symbols; ``NO_MERGE`` if they don't merge."""
        key = a.astype(np.int64) << 32 | b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (a >= 0) & (b >= 0), self.ranks[at], NO_MERGE)

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """Merge one word of any length with a queue of its pairs."""
        symbols = list(symbols)
        n = len(symbols)
        after, before = [*range(1, n), -1], [*range(-1, n - 1)]
        ranks = self._look_up(np.array(symbols[:-1]), np.array(symbols[1:])).tolist()
        heap = [(r, i, symbols[i], symbols[i + 1]) for i, r in enumerate(ranks) if r < NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j < 0 or symbols[j] != right:
                continue
            symbols[i], symbols[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    r = int(self._look_up(np.array([symbols[x]]), np.array([symbols[y]]))[0])
                    if r < NO_MERGE:
                        heapq.heappush(heap, (r, x, symbols[x], symbols[y]))
        return [s for s in symbols if s >= 0]

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Token ids of each word, as little-endian 32-bit integers."""
        out: list[bytes] = [b""] * len(words)
        order = sorted(range(len(words)), key=lambda i: len(words[i]))
        low = 0
        while low < len(order):
            width = len(words[order[low]])
            if width > LONG_WORD:
                raw = np.frombuffer(words[order[low]], np.uint8)
                symbols = self.plain[raw]
                symbols[-1] = self.final[raw[-1]]
                out[order[low]] = np.array(self._merge_long(symbols.tolist()), "<u4").tobytes()
                low += 1
                continue
            high = low
            while high < len(order) and high < low + 20_000 and len(words[order[high]]) <= min(width + 1, LONG_WORD):
                high += 1
            picked = order[low:high]
            for i, ids in zip(picked, self._merge_rows([words[i] for i in picked])):
                out[i] = ids
            low = high
        return out

    def _merge_rows(self, words: list[bytes]) -> list[bytes]:
        """Merge many words of like length at once: per step, each word's best leftmost pair."""
        sizes = np.array([len(w) for w in words])
        width = int(sizes.max()) + 1
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
        symbols = np.where(np.arange(width) < sizes[:, None], self.plain[raw], -1)
        rows = np.arange(len(words))
        symbols[rows, sizes - 1] = self.final[raw[rows, sizes - 1]]
        ranks = np.full(symbols.shape, NO_MERGE, np.int32)
        ranks[:, :-1] = self._look_up(symbols[:, :-1], symbols[:, 1:])
        live, done = rows, symbols.copy()
        columns = np.arange(width - 1)
        while len(live):
            best = ranks.argmin(axis=1)
            rank = ranks[np.arange(len(live)), best]
            going = rank < NO_MERGE
            if not going.all():
                done[live[~going]] = symbols[~going]
                live, symbols, ranks, best, rank = live[going], symbols[going], ranks[going], best[going], rank[going]
            here = np.arange(len(live))
            symbols[here, best] = self.merged[rank]
            # Close the gap that the merged right neighbour leaves.
            right = columns > best[:, None]
            np.copyto(symbols[:, :-1], symbols[:, 1:].copy(), where=right)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=right)
            symbols[:, -1] = -1
            ranks[here, best] = self._look_up(symbols[here, best], symbols[here, best + 1])
            inner = here[best > 0]
            at = best[inner] - 1
            ranks[inner, at] = self._look_up(symbols[inner, at], symbols[inner, at + 1])
        sizes = (done >= 0).sum(axis=1) * 4
        flat = done[done >= 0].astype("<u4").tobytes()
        ends = np.cumsum(sizes).tolist()
        return [flat[b - n : b] for n, b in zip(sizes.tolist(), ends)]


def piece_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``piece, n``: how often each piece between white space occurs in all texts, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, at in slices(batch.column(0)):
                words = find_words(data, at, SPACED)
                _, place, n = np.unique(words.hashes(), return_index=True, return_counts=True)
                # As one binary column, the text alternates between words and what separates them.
                cuts = np.append(np.stack([words.start, words.end], axis=1).ravel(), len(words.data)).astype(np.int32)
                parts = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(words.data)])
                yield pa.RecordBatch.from_arrays([parts.take(pa.array(2 * place)), pa.array(n, pa.int64())], names=["piece", "n"])

    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(count, "piece binary, n long")
    return counted.groupBy("piece").agg(F.sum("n").alias("n"))


def compile_words(words: list[bytes], outputs: list[bytes]) -> bytes:
    """The minimal acyclic transducer of sorted distinct ``words`` as one file image."""
    register: dict[tuple, int] = {}
    sizes: list[int] = []
    frozen: list[tuple] = []

    def freeze(node: list) -> int:
        key = (node[0], *((b, t) for b, t in node[1]))
        if key not in register:
            register[key] = len(frozen)
            frozen.append(key)
            sizes.append(node[0] + sum(sizes[t] for _, t in node[1]))
        return register[key]

    path: list[list] = [[0, []]]
    previous = b""
    for word in words:
        shared = len(os.path.commonprefix([previous, word]))
        while len(path) > shared + 1:
            node = path.pop()
            path[-1][1].append((previous[len(path) - 1], freeze(node)))
        path += [[0, []] for _ in range(len(word) - shared)]
        path[-1][0] = 1
        previous = word
    while len(path) > 1:
        node = path.pop()
        path[-1][1].append((previous[len(path) - 1], freeze(node)))
    root = freeze(path[0])
    keys, targets, adds = [], [], []
    for state, (accepts, *arcs) in enumerate(frozen):
        passed = accepts
        for byte, target in arcs:
            keys.append(state << 8 | byte)
            targets.append(target)
            adds.append(passed)
            passed += sizes[target]
    ends = np.cumsum([0, *(len(o) for o in outputs)])
    image = io.BytesIO()
    parts = [
        np.array(keys, "<i8"),
        np.array(targets, "<i8"),
        np.array(adds, "<i8"),
        np.array([s[0] for s in frozen], "<i8"),
        ends.astype("<i8"),
    ]
    image.write(np.array([root, *(len(p) for p in parts)], "<i8").tobytes())
    for part in parts:
        image.write(part.tobytes())
    image.write(b"".join(outputs))
    return image.getvalue()


class Lexicon:
    """A memory-mapped transducer file; looks up many words at a time."""

    def __init__(self, path: str):
        flat = np.asarray(np.memmap(path, np.uint8, "r"))
        self.root, *lengths = flat[:48].view("<i8").tolist()
        cuts = 48 + 8 * np.cumsum([0, *lengths])
        self.keys, self.targets, self.adds, self.accepts, self.ends = (flat[a:b].view("<i8") for a, b in zip(cuts, cuts[1:]))
        self.ids = memoryview(flat[cuts[-1] :])

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """The stored id sequence of each word; None for a word that is not in the lexicon."""
        sizes = np.array([len(w) for w in words])
        starts = np.cumsum(sizes) - sizes
        flat = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), self.root)
        place = np.zeros(len(words), np.int64)
        live = np.arange(len(words)) if len(self.keys) else np.zeros(0, np.int64)
        found: list[bytes | None] = [None] * len(words)
        step = 0
        while len(live):
            over = sizes[live] == step
            whole = live[over & (self.accepts[state[live]] == 1)]
            spots = place[whole]
            for i, a, b in zip(whole.tolist(), self.ends[spots].tolist(), self.ends[spots + 1].tolist()):
                found[i] = self.ids[a:b].tobytes()
            live = live[~over]
            key = state[live] << 8 | flat[starts[live] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[at] == key
            live, at = live[known], at[known]
            state[live] = self.targets[at]
            place[live] += self.adds[at]
            step += 1
        return found


def build_lexicon(docs: DataFrame, bpe: WordBpe, text_col: str = "text", size: int = LEXICON_WORDS) -> str:
    """Compile the words of the corpus' ``size`` most frequent pieces (at most); returns the name that tasks open.

    Counts cover every text.  One task compiles the chosen pieces, and only the
    finished file image reaches the driver.  It is written to the session's shared folder and handed to every
    executor, also to those that join later.
    """
    spark = docs.sparkSession
    counts = stored(piece_counts(docs, text_col).filter("n > 1"), "piece-counts")
    # The count that a piece needs, so that no task sends more than its share of the chosen ones.
    least, chosen = 2**62, 0
    for r in counts.groupBy("n").agg(F.count("*").alias("pieces")).orderBy(F.desc("n")).toLocalIterator():
        chosen += r["pieces"]
        if chosen > size:
            break
        least = r["n"]

    def compiled(top: pa.Table) -> pa.Table:
        chunks, split = bpe.chunker(), bpe.splitter()
        pieces = (piece.decode("utf-8", "replace") for piece in top.column("piece").to_pylist())
        found = {w for piece in pieces for c in chunks(piece) if c[:1] != " " for w in split(c)}
        words = sorted(w.encode() for w in found)
        return pa.table({"image": pa.array([compile_words(words, bpe.merge(words))], pa.binary())})

    top = counts.filter(F.col("n") >= least).select(F.lit(0).alias("lexicon"), "piece")
    built = top.groupBy("lexicon").applyInArrow(compiled, "image binary").first()
    image = bytes(built["image"]) if built else compile_words([], [])
    path = f"{run_folder(spark, 'lexicon')}.words"
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    stream.write(image)
    stream.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[1]


def encoder(bpe: WordBpe, lexicon: str) -> Callable[[pa.Array], Iterator[bytes]]:
    """A function for use in a task: the ids of each text, as little-endian 32-bit integers."""
    chunks, words, known = bpe.chunker(), bpe.splitter(), Lexicon(SparkFiles.get(lexicon))
    special = {f" {name}": np.array([i], "<u4").tobytes() for name, i in bpe.specials.items()}
    memo: dict[str, bytes] = dict(special)
    held = 0

    def resolve(groups: list[list[str]]) -> Iterator[bytes]:
        nonlocal held
        if held > MEMO_BYTES:
            memo.clear()
            memo.update(special)
            held = 0
        new = list(set().union(*groups).difference(memo))
        parts = [(c,) if c.isascii() and c.isalpha() else words(c) for c in new]
        distinct = list(set().union(*parts))
        spelled = [w.encode() for w in distinct]
        ids = known.find(spelled)
        missing = [i for i, x in enumerate(ids) if x is None]
        for i, merged in zip(missing, bpe.merge([spelled[i] for i in missing])):
            ids[i] = merged
        of = dict(zip(distinct, ids)).__getitem__
        memo.update((c, b"".join(map(of, p))) for c, p in zip(new, parts))
        # A piece and its ids take about this much beside their own bytes.
        held += sum(len(c) + len(memo[c]) + 150 for c in new)
        for group in groups:
            yield b"".join(map(memo.__getitem__, group))

    def encode(texts: pa.Array) -> Iterator[bytes]:
        # A few megabytes at a time: ids take more room than their texts.
        for low, high, *_ in slices(texts, GROUP_BYTES):
            yield from resolve([chunks(x or "") for x in texts[low:high].to_pylist()])

    return encode


def encoded(text: str | Column, bpe: WordBpe, lexicon: str) -> Column:
    """Token ids (array of int) of a text column; a null text has none."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = encoder(bpe, lexicon)
        for texts in batches:
            out = list(ids_of(texts))
            ends = np.cumsum([0, *(len(x) // 4 for x in out)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(out), np.int32)))

    return encode(text)


def token_digests(text: str | Column, bpe: WordBpe, lexicon: str) -> Column:
    """``n_tokens, ids_sha256, decoded_sha256`` of each text, encoded and decoded again in one go.

    For checking a corpus without storing its ids: only the digests leave the
    task.  Ids are hashed as little-endian unsigned 32-bit integers, the decoded
    text as UTF-8.  A null text counts as empty.
    """

    @F.arrow_udf("struct<n_tokens:bigint,ids_sha256:string,decoded_sha256:string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of, name = encoder(bpe, lexicon), [n.encode() for n in bpe.names].__getitem__
        for texts in batches:
            sizes, ids_sha, text_sha = [], [], []
            for ids in ids_of(texts):
                sizes.append(len(ids) // 4)
                ids_sha.append(hashlib.sha256(ids).hexdigest())
                text_sha.append(hashlib.sha256(b" ".join(map(name, np.frombuffer(ids, "<u4").tolist()))).hexdigest())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())], ["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)


def decoded(ids: str | Column, bpe: WordBpe) -> Column:
    """The tokens of an id column as text, joined by spaces; a null list gives an empty text."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        name = bpe.names.__getitem__
        for lists in batches:
            for low in range(0, len(lists), 500):
                yield pa.array([" ".join(map(name, x.values.to_numpy().tolist())) if x.is_valid else "" for x in lists[low : low + 500]], pa.string())

    return decode(ids)


def ids_digest(ids: str | Column) -> Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers, in lower-case hex."""

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.array([x.values.to_numpy().astype("<u4").tobytes() if x.is_valid else b"" for x in lists], pa.binary())

    return F.sha2(packed(ids), 256)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``id, ids, decoded``.

    Null and empty texts have no ids and an empty decoded text.  Repeated rows
    and null ids are returned as they come; other columns are ignored.
    """
    bpe = WordBpe.load(tokenizer)
    lexicon = build_lexicon(docs, bpe, text_col)
    ids = docs.select(F.col(id_col), encoded(F.col(text_col).cast("string"), bpe, lexicon).alias("ids"))
    return ids.select(id_col, "ids", decoded("ids", bpe).alias("decoded"), ids_digest("ids").alias("ids_sha256"))


def encoding_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256`` of every whole text; rows are treated as in ``encode_documents``."""
    bpe = WordBpe.load(tokenizer)
    digests = token_digests(F.col(text_col).cast("string"), bpe, build_lexicon(docs, bpe, text_col))
    return docs.select(F.col(id_col), digests.alias("digests")).select(id_col, "digests.*")
