"""Repairing the turn structure of conversations at the least cost, with an audit of every edit.

A repaired conversation starts with at most one system turn and then alternates
between user and assistant, who has the last word.  Rows are kept, given another
role or deleted, and empty turns are inserted.  Conversations are read as
sorted streams, so none has to fit into memory as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.components import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
ROLES = {"u": "user", "a": "assistant"}
# Which turns may come before one of a given role; "" is the start.
BEFORE = {"s": ("",), "u": ("", "s", "a"), "a": ("u",)}
WHITE = " \t\n\x0b\x0c\r"
SETTLE = 20_000

_BASE, _PRIME = 1_000_003, 2**61 - 1


class Edits:
    """Sequences of edits that share their beginnings: each node adds a letter to an earlier one.

    Ancestors at distances of powers of two and a rolling hash of each sequence
    find where two sequences part in logarithmic time.
    """

    def __init__(self):
        self.letter, self.hash, self.depth = [""], [0], [0]
        self.up: list[list[int]] = [[]]
        self.twin = [0]

    def add(self, node: int, letter: str) -> int:
        up = [node]
        while len(self.up[up[-1]]) >= len(up):
            up.append(self.up[up[-1]][len(up) - 1])
        self.letter.append(letter)
        self.hash.append((self.hash[node] * _BASE + ord(letter)) % _PRIME)
        self.depth.append(self.depth[node] + 1)
        self.up.append(up)
        self.twin.append(len(self.twin))
        return len(self.letter) - 1

    def ancestor(self, node: int, depth: int) -> int:
        while self.depth[node] > depth:
            node = self.up[node][(self.depth[node] - depth).bit_length() - 1]
        return node

    def _same(self, node: int) -> int:
        """The node that stands for all nodes known to spell the same sequence."""
        while self.twin[node] != node:
            node = self.twin[node]
        return node

    def _verified(self, a: int, b: int) -> bool:
        """Whether two sequences of equal hash and length are equal, read back to where they are known to be."""
        start = self._same(a), self._same(b)
        while self._same(a) != self._same(b):
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.up[a][0], self.up[b][0]
        self.twin[start[0]] = start[1]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether sequence ``a`` comes before ``b`` in ASCII order."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.ancestor(a, depth), self.ancestor(b, depth)
        if self.hash[x] == self.hash[y] and self._verified(x, y):
            return self.depth[a] < self.depth[b]
        for k in range(len(self.up[x]) - 1, -1, -1):
            if k < len(self.up[x]) and self.hash[self.up[x][k]] != self.hash[self.up[y][k]]:
                x, y = self.up[x][k], self.up[y][k]
        if self.depth[x] and self._verified(self.up[x][0], self.up[y][0]) and self.letter[x] != self.letter[y]:
            return self.letter[x] < self.letter[y]
        return self.text(a) < self.text(b)

    def text(self, node: int, root: int = 0) -> str:
        """The letters that lead from ``root`` to ``node``."""
        letters = []
        while node != root:
            letters.append(self.letter[node])
            node = self.up[node][0]
        return "".join(reversed(letters))

    def shared(self, nodes: list[int]) -> int:
        """The last node that all given ones descend from."""
        depth = min(self.depth[n] for n in nodes)
        level = [self.ancestor(n, depth) for n in nodes]
        while len(set(level)) > 1:
            jump = max((k for k in range(len(self.up[level[0]])) if len({self.up[n][k] for n in level}) > 1), default=0)
            level = [self.up[n][jump] for n in level]
        return level[0]


class Repair:
    """The cheapest edits of one conversation, row by row, for every role the last turn may have."""

    def __init__(self):
        self.done: list[str] = []
        self.edits = Edits()
        self.best = {"": (0, 0)}
        self._insert()

    def _take(self, options: list[tuple[int, int, str]]) -> tuple[int, int]:
        """The cheapest of ``(cost, node, letter)``, of equal ones the first in ASCII order, as a new node."""
        least = min(cost for cost, *_ in options)
        nodes = [self.edits.add(node, letter) if letter else node for cost, node, letter in options if cost == least]
        first = nodes[0]
        for node in nodes[1:]:
            first = node if self.edits.less(node, first) else first
        return least, first

    def _insert(self) -> None:
        for role in ROLES:
            options = [(cost + COST[INSERT], node, INSERT) for last in BEFORE[role] if last in self.best for cost, node in [self.best[last]]]
            own = [(*self.best[role], "")] if role in self.best else []
            if own or options:
                self.best[role] = self._take(own + options)

    def row(self, role: str, fault: str | None) -> None:
        """Read the next row, given the initial of its role."""
        options = {last: [(cost + COST[DELETE], node, DELETE)] for last, (cost, node) in self.best.items()}
        if fault not in ("blank", "duplicate"):
            for last, (cost, node) in self.best.items():
                for new in BEFORE:
                    if last in BEFORE[new] and (new == role or new in ROLES):
                        letter = KEEP if new == role else REROLE
                        options.setdefault(new, []).append((cost + COST[letter] + (fault == "truncated"), node, letter))
        self.best = {last: self._take(found) for last, found in options.items()}
        self._insert()
        if len(self.edits.letter) > SETTLE:
            self._settle()

    def _settle(self) -> None:
        """Set aside the edits that all candidates share and forget the abandoned ones."""
        old, root = self.edits, self.edits.shared([node for _, node in self.best.values()])
        self.done.append(old.text(root))
        self.edits, moved = Edits(), {}
        for last, (cost, node) in self.best.items():
            new, at = 0, ""
            for letter in old.text(node, root):
                at += letter
                new = moved.setdefault(at, None) or self.edits.add(new, letter)
                moved[at] = new
            self.best[last] = cost, new

    def result(self) -> tuple[int, str]:
        """Cost and letters of the best complete conversation."""
        cost, node = self._take([(*self.best[last], "") for last in ("", "a") if last in self.best])
        return cost, "".join(self.done) + self.edits.text(node)


def _messages(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = F.col(role_col).cast("string"), F.col(text_col).cast("string")
    found = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    present = F.col("role").isNotNull() | F.col("text").isNotNull()
    return found.select("conv", "turn", *(F.when(present, F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")))


def conversation_faults(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit``.

    A row's first fault counts: a text without a visible character is blank, one
    whose role and text came earlier is a duplicate, and one that does not end
    with a full stop, exclamation or question mark is truncated.  ``gaps`` are
    turn numbers missing between the first and the last, ``illegal`` the
    neighbours that may not follow each other.  ``audit`` has a letter for every
    edit (keep, rerole, delete, insert) of the cheapest repair; of equally cheap
    ones the first in ASCII order.  Rows without both role and text hold no
    message; a conversation of such rows only has no faults and no edits.  Null
    turns come first, and rows of one turn are ordered by role and text.
    """
    rows = _messages(turns, conv_col, turn_col, role_col, text_col).repartition("conv")
    said = F.rtrim("text", F.lit(WHITE))
    # Conversations already share a partition, so this only sorts.
    again = F.row_number().over(Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(said == "", "blank").when(again, "duplicate").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated")
    judged = rows.withColumn("fault", fault).sortWithinPartitions("conv", F.asc_nulls_first("turn"), "role", "text")
    judged = judged.select("conv", "turn", F.substring("role", 1, 1).alias("role"), "fault")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        now, state, out = None, None, []

        def close() -> None:
            (low, high, distinct), counts, _, repair = state
            gaps = high - low + 1 - distinct if distinct else 0
            out.append((now[0], gaps, *counts.values(), *repair.result()))

        for batch in batches:
            for conv, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if now != (conv,):
                    if now:
                        close()
                    now, state = (conv,), ([0, 0, 0], dict.fromkeys(names[2:6], 0), [None], Repair())
                turns, counts, last, repair = state
                if role is None:
                    continue
                if turn is not None and (not turns[2] or turn != turns[1]):
                    turns[:] = [turns[0] if turns[2] else turn, turn, turns[2] + 1]
                if fault:
                    counts[fault] += 1
                counts["illegal"] += last[0] is not None and last[0] + role not in ("su", "ua", "au")
                last[0] = role
                repair.row(role, fault)
            if out:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=pa_schema)
                out.clear()
        if now:
            close()
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in out], schema=pa_schema)

    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    pa_schema = pa.schema([("conv", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
    found = judged.mapInArrow(report, "conv long, " + "".join(f"{c} long, " for c in counts) + "audit string")
    return found.withColumnRenamed("conv", conv_col)


def repaired_turns(turns: DataFrame, faults: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: ``conv_id, position, role, text``, in order within a partition.

    ``faults`` is what ``conversation_faults`` returned for the same rows.  Kept
    rows keep their role as written.
    """
    rows = _messages(turns, conv_col, turn_col, role_col, text_col).filter("role is not null").withColumn("audit", F.lit(None).cast("string"))
    audits = faults.select(F.col(conv_col).alias("conv"), *(F.lit(None).cast(t).alias(c) for c, t in (("turn", "long"), ("role", "string"), ("text", "string"))), "audit")
    # A conversation's audit comes before its rows.
    merged = rows.unionByName(audits).repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, position, last = None, "", 0, 0, ""
        for batch in batches:
            out: list[tuple] = []

            def say(role: str | None, text: str) -> None:
                nonlocal position, last
                role = ROLES["a" if last == "u" else "u"] if role is None else role
                out.append((conv, position, role, text))
                position, last = position + 1, role[:1]

            for next_conv, _, role, text, next_audit in zip(*(c.to_pylist() for c in batch.columns)):
                if next_audit is not None:
                    conv, audit, at, position, last = next_conv, next_audit, 0, 0, ""
                else:
                    edit = audit[at]
                    at += 1
                    if edit != DELETE:
                        say(role if edit == KEEP else None, text)
                while at < len(audit) and audit[at] == INSERT:
                    say(None, "")
                    at += 1
            columns = list(zip(*out)) or [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))], names=["conv", "position", "role", "text"])

    return merged.mapInArrow(repair, "conv long, position long, role string, text string").withColumnRenamed("conv", conv_col)


def turn_digests(turns: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``conv_id, repaired_sha256`` of the lines ``role:text`` of each conversation.

    ``turns`` must be ordered within partitions, as ``repaired_turns`` returns them.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen = None, None
        for batch in batches:
            out = []
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if now == (conv,):
                    seen.update(b"\n")
                else:
                    if now:
                        out.append((now[0], seen.hexdigest()))
                    now, seen = (conv,), hashlib.sha256()
                seen.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate((pa.int64(), pa.string()))], names=["conv", "repaired_sha256"])
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([now[0]], pa.int64()), pa.array([seen.hexdigest()])], names=["conv", "repaired_sha256"])

    return turns.select(conv_col, "role", "text").mapInArrow(digest, "conv long, repaired_sha256 string").withColumnRenamed("conv", conv_col)


def audited_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The faults and edits of each conversation with a digest of its repaired form (of no text if it is empty)."""
    names = (conv_col, turn_col, role_col, text_col)
    faults = stored(conversation_faults(turns, *names), "conversation-faults")
    digests = turn_digests(repaired_turns(turns, faults, *names), conv_col).withColumnRenamed(conv_col, "digest_conv")
    joined = faults.join(digests, F.col(conv_col).eqNullSafe(F.col("digest_conv")), "left")
    return joined.select(*faults.columns, F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
