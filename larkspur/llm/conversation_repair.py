"""Repair of damaged conversations: the cheapest edits that restore the order of roles.

A repaired conversation is empty or has the roles ``system? (user assistant)+``. Rows are kept, given another
role or deleted, and empty rows can be inserted. Edits are found by a shortest path over (row, last role) nodes whose
weight is one integer: its high digits are the cost, and below them every row owns a fixed number of digits that spell
its edits' letters, with zeros at the end. The smallest integer is therefore the cheapest repair and, of equally cheap
ones, that with the smallest letters.

Rows are read in order and leave memory once all paths still open agree on their edits. Very long
conversations therefore need no more memory than short ones, unless a single role fills them throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

LETTERS = "DIKR"  # Delete, Insert, Keep, Rerole; digit 0 is no letter
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
TRUNCATED_COST = 5
REPORT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
TURNS = "conv_id {id}, place long, role string, text string, edit string"

_DIGIT = 3              # bits of a letter
_FIELD = 3 * _DIGIT     # a row's digits: up to two inserts before it and its own letter
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_NEXT = {state: _ASSISTANT if state == _USER else _USER for state in range(4)}
_ROLE = {_USER: "user", _ASSISTANT: "assistant"}
_HOPELESS = 12          # any state reaches one that accepts as much for less than this
_BLOCK_ROWS = 256


def _field(letters: str) -> int:
    return sum(LETTERS.index(c) + 1 << _FIELD - _DIGIT * (i + 1) for i, c in enumerate(letters))


def _edges(initial: str, fault: str) -> dict[int, list[tuple[int, int, int]]]:
    """Per state, all ways past a row: (next state, cost, digits). The initial ``end`` stands for the end of the conversation."""
    edges = {}
    for start in range(4):
        ways, state = [], start
        for inserts in ("", "I", "II"):
            cost = len(inserts) * COSTS["I"]
            if initial == "end":
                if state in (_START, _ASSISTANT):
                    ways.append((state, cost, _field(inserts)))
            else:
                ways.append((state, cost + COSTS["D"], _field(inserts + "D")))
                extra = TRUNCATED_COST if fault == "truncated" else 0
                if fault not in ("blank", "duplicate"):
                    ways.append((_NEXT[state], cost + COSTS["R"] + extra, _field(inserts + "R")))
                    if state in _AFTER.get(initial, {}):
                        ways.append((_AFTER[initial][state], cost + COSTS["K"] + extra, _field(inserts + "K")))
            state = _NEXT[state]
        edges[start] = ways
    return edges


_EDGES = {(i, f): _edges(i, f) for i in ("s", "u", "a", "") for f in ("", "blank", "duplicate", "truncated")}
_END = _edges("end", "")


class _Conversation:
    """One conversation while its rows go by."""

    def __init__(self, conv_id, keep_turns: bool):
        self.conv_id, self.turns = conv_id, [] if keep_turns else None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct = self.cost = self.place = 0
        self.first_turn = self.last_turn = self.initial = None
        self.audit, self.digest = [], hashlib.sha256()
        self.weights, self.pending, self.state, self.look_at = {_START: 0}, [], _START, _BLOCK_ROWS

    def add(self, turn, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.distinct += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if fault:
            self.faults[fault] += 1
        initial = role[:1]
        if self.initial is not None and self.initial + initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        self.pending.append((role, text))
        self._step(_EDGES[initial if initial in _AFTER else "", fault])
        if len(self.pending) >= self.look_at:
            self._settle()

    def _step(self, edges: dict) -> None:
        cost_at, best = self._bits() if edges is not _END else self._bits() + _FIELD, {}
        for state, weight in self.weights.items():
            for after, cost, digits in edges[state]:
                found = (weight << _FIELD) + (cost << cost_at) + digits
                if after not in best or found < best[after]:
                    best[after] = found
        self.weights = best

    def _bits(self) -> int:
        return len(self.pending) * _FIELD

    def _settle(self) -> None:
        """Write out the edits on which all open paths agree, and take them off the weights."""
        bits = self._bits()
        costs = {state: weight >> bits for state, weight in self.weights.items()}
        least = min(costs.values())
        open_paths = {s: w & (1 << bits) - 1 for s, w in self.weights.items() if costs[s] <= least + _HOPELESS}
        first, differing = next(iter(open_paths.values())), 0
        for letters in open_paths.values():
            differing |= letters ^ first
        rest = -(-differing.bit_length() // _FIELD)
        self._write(first >> rest * _FIELD, len(self.pending) - rest)
        self.pending = self.pending[len(self.pending) - rest:]
        self.cost += least
        self.weights = {s: (costs[s] - least << rest * _FIELD) + (letters & (1 << rest * _FIELD) - 1) for s, letters in open_paths.items()}
        self.look_at = max(_BLOCK_ROWS, 2 * rest)

    def _write(self, digits: int, rows: int) -> None:
        spelled = f"{digits:0{rows * 3}o}" if rows else ""
        row = 0
        for digit in spelled:
            if digit == "0":
                continue
            letter = LETTERS[int(digit) - 1]
            role, text = ("", "") if letter == "I" else self.pending[row]
            row += letter != "I"
            self.audit.append(letter)
            if letter == "D":
                continue
            if letter == "K":
                self.state = _AFTER[role[0]][self.state]
            else:
                self.state = _NEXT[self.state]
                role = _ROLE[self.state]
            self.digest.update(f"{chr(10) if self.place else ''}{role}:{text}".encode())
            if self.turns is not None:
                self.turns.append((self.conv_id, self.place, role, text, letter))
            self.place += 1

    def report(self) -> tuple:
        self._step(_END)
        bits, weight = self._bits() + _FIELD, min(self.weights.values())
        self.cost += weight >> bits
        self._write(weight & (1 << bits) - 1, len(self.pending) + 1)
        gaps = self.last_turn - self.first_turn + 1 - self.distinct if self.distinct else 0
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+$", "")


def _repaired(conversations: DataFrame, form: str, keep_turns: bool) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")).repartition("conv_id")
    repeats = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.right(_trimmed(F.col("text")), F.lit(1))
    fault = F.when(last == "", "blank").when(repeats, "duplicate").when(~last.isin(".", "!", "?"), "truncated").otherwise("")
    rows = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
    form = form.format(id=rows.schema["conv_id"].dataType.simpleString())
    fields = [f.split()[0] for f in form.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, id_type = None, None

        def finished(rows: list[tuple]) -> pa.RecordBatch:
            kinds = [id_type] + [pa.string() if f in ("role", "text", "edit", "audit", "repaired_sha256") else pa.int64() for f in fields[1:]]
            columns = list(zip(*rows)) or [[]] * len(fields)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], fields)

        for batch in batches:
            id_type, out = batch.column(0).type, []
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation is None or conv_id != conversation.conv_id:
                    if conversation is not None:
                        report = conversation.report()
                        out += conversation.turns if keep_turns else [report]
                    conversation = _Conversation(conv_id, keep_turns)
                conversation.add(*row)
            if keep_turns and conversation is not None:
                out += conversation.turns
                conversation.turns = []
            yield finished(out)
        if conversation is not None:
            report = conversation.report()
            yield finished(conversation.turns if keep_turns else [report])

    return rows.mapInArrow(run, form)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The repaired conversations, one row per turn: ``(conv_id, place, role, text, edit)``, edit being K, R or I.

    ``conversations`` has ``conv_id, turn, role, text``; rows are taken by turn, nulls first, and rows of one turn
    by role and text. Blank rows and rows whose role and text came before in the conversation always go. A
    null role or text counts as one space. Rows without a conv_id form one conversation. Other columns are ignored.
    """
    return _repaired(conversations, TURNS, keep_turns=True)


def report_conversations(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and cost and letters of the edits that ``repair_conversations`` makes.

    gaps counts missing turn numbers, illegal the neighbouring rows whose roles can't follow each other. A row counts as
    blank, duplicate or truncated (no closing mark at its end), whichever applies first. repaired_sha256
    is the checksum of the repaired ``role:text`` lines.
    """
    return _repaired(conversations, REPORT, keep_turns=False)
