"""Repair the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of user and
assistant turns. Rows can be kept, given the role that is due, or deleted, and empty turns
can be inserted; the cheapest edits are a shortest path through four states: nothing yet,
after the system turn, after a user turn, and after an assistant turn.

All rows are numbered in order and cut into chunks, whatever conversation they belong to.
Each chunk works out, from its end backwards, what the rest of a conversation costs from
each state. Where a conversation goes on in the next chunk the costs at the end are a
guess at first. Costs that differ by a constant lead to the same edits, so a chunk runs
again only if its true end costs differ from the guess by more than that; few rows later they
mostly agree again. With all costs known, each chunk traces the edits forward.

Defined results: a null role or text counts as one space. Rows are in the order of their
turns, null first; rows with the same turn are in the order of their roles, of how their texts
begin, then of a hash, so that equal rows are next to each other. Rows without a conversation id are one conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.operators.row_index import with_row_index
from tabulon.session import ship_package

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: Added for a truncated row that stays.
TRUNCATED_COST = 5
ROLES = {"u": "user", "a": "assistant"}
CHUNK_ROWS = 1 << 20

WHITE_SPACE = " \t\n\x0b\f\r"
SOUND_PAIRS = ("su", "ua", "au")

_COMPARED = 100
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: The turn that is due in each state, and the state after it.
_DUE = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
#: What it costs to end in each state, with the turns that are then inserted.
_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)


def repair(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
           chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Every row with its ``fault`` and ``edit``.

    ``fault`` is ``blank``, ``duplicate``, ``truncated`` or null. ``illegal`` says that the role does
    not go with that of the row before. ``new_role`` is set for edit ``R``; ``before`` and ``after`` hold
    the initials of turns to insert around the row. ``place`` numbers the rows in order.
    """
    ship_package(conversations.sparkSession)
    rows = conversations.select(
        F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
        *[F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(to) for name, to in ((role, "role"), (text, "text"))])
    ordered, _ = with_row_index(rows, ["conv_id", "turn", "role", F.left("text", F.lit(_COMPARED))], name="place")
    return ordered.join(_edits(ordered, chunk_rows), "place")


def _edits(ordered: DataFrame, chunk_rows: int) -> DataFrame:
    first = ordered.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    marks = ordered.select("place", "conv_id", F.left("role", F.lit(1)).alias("initial"), ending.alias("ending")).join(first, "place", "left")
    fault = F.when(F.col("ending") == "", "blank").when(F.col("new").isNull(), "duplicate").when(
        ~F.col("ending").isin(".", "!", "?"), "truncated")
    marks = marks.select(F.floor(F.col("place") / chunk_rows).alias("chunk"), "place", "conv_id", "initial", fault.alias("fault"))
    chunks = marks.repartition("chunk").sortWithinPartitions("place").checkpoint()

    found: dict[int, dict] = {}
    ends: dict[int, tuple] = {}
    open_chunks = None  # all of them
    while open_chunks is None or open_chunks:
        summary = chunks.mapInArrow(_summarise(ends, open_chunks), _SUMMARY)
        found |= {row["chunk"]: row for row in summary.collect()}
        true_ends = {}
        for number, row in found.items():
            following = found.get(number + 1)
            if following and following["first_id"] == row["last_id"]:
                true_ends[number] = tuple(following["costs"])
        open_chunks = {number for number, end in true_ends.items() if end != ends.get(number, _END)}
        ends = true_ends

    starts: dict[int, tuple[int, str]] = {}
    for number in sorted(ends):
        state, _ = starts.get(number, (_START, ""))
        starts[number + 1] = found[number]["end_states"][state], found[number]["last_initial"]
    schema = "place bigint, fault string, illegal boolean, edit string, new_role string, before string, after string"
    return chunks.mapInArrow(_trace(ends, starts), schema)


_SUMMARY = "chunk bigint, first_id string, last_id string, last_initial string, costs array<int>, end_states array<int>"


class _Steps:
    """Costs before each kind of row from the costs after it, less their smallest, and the edits that attain them.

    Few different costs occur, so each step is worked out once.
    """

    def __init__(self):
        self._known: dict[tuple, tuple] = {}

    def __call__(self, after: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple]:
        key = after, initial, fault
        if key not in self._known:
            self._known[key] = self._step(*key)
        return self._known[key]

    def _step(self, after: tuple, initial: str, fault: str | None) -> tuple[tuple, tuple]:
        options: list[dict[str, tuple[int, int]]] = []
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (due, then) in _DUE.items():
            edits = {DELETE: (COSTS[DELETE] + after[state], state)}
            if fault not in ("blank", "duplicate"):
                edits[REROLE] = COSTS[REROLE] + extra + after[then], then
                if initial == due:
                    edits[KEEP] = COSTS[KEEP] + extra + after[then], then
                elif initial == "s" and state == _START:
                    edits[KEEP] = COSTS[KEEP] + extra + after[_SYSTEM], _SYSTEM
            options.append(edits)
        costs = [min(cost for cost, _ in edits.values()) for edits in options]
        for _ in options:
            costs = [min(cost, COSTS[INSERT] + costs[_DUE[state][1]]) for state, cost in enumerate(costs)]
        best = []
        for state in range(4):
            inserted, at = "", state
            while True:
                # Of equally cheap edits the first by letter is taken; the letters sort as D, I, K, R.
                letters = [letter for letter, (cost, _) in options[at].items() if cost == costs[at]]
                due, then = _DUE[at]
                if COSTS[INSERT] + costs[then] == costs[at]:
                    letters.append(INSERT)
                letter = min(letters)
                if letter != INSERT:
                    break
                inserted, at = inserted + due, then
            best.append((inserted, letter, _DUE[at][0] if letter == REROLE else None, options[at][letter][1]))
        least = min(costs)
        return tuple(cost - least for cost in costs), tuple(best)


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[list]]]:
    """Each chunk's number and its columns (place, conversation, initial, fault)."""
    number, held = None, [[], [], [], []]
    for batch in batches:
        names = batch["conv_id"].cast(pa.string()).to_pylist()
        columns = [batch["place"].to_pylist(), names, batch["initial"].to_pylist(), batch["fault"].to_pylist()]
        numbers = batch["chunk"].to_pylist()
        at = 0
        while at < len(numbers):
            if numbers[at] != number:
                if held[0]:
                    yield number, held
                number, held = numbers[at], [[], [], [], []]
            end = at + 1 if numbers[-1] != number else len(numbers)
            while end < len(numbers) and numbers[end] == number:
                end += 1
            for column, more in zip(held, columns):
                column += more[at:end]
            at = end
    if held[0]:
        yield number, held


def _backwards(steps: _Steps, columns: list[list], end: tuple) -> tuple[tuple, list[tuple]]:
    """The costs before the chunk's first row, and for each row the best edit from each state."""
    _, names, initials, faults = columns
    costs, best = end, [()] * len(names)
    following = names[-1]
    for i in range(len(names) - 1, -1, -1):
        if names[i] != following:
            costs, following = _END, names[i]
        costs, best[i] = steps(costs, initials[i], faults[i])
    return costs, best


def _summarise(ends: dict[int, tuple], wanted: set[int] | None):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _Steps()
        for number, columns in _segments(batches):
            if wanted is not None and number not in wanted:
                continue
            names = columns[1]
            costs, best = _backwards(steps, columns, ends.get(number, _END))
            last = len(names) - 1
            while last and names[last - 1] == names[-1]:
                last -= 1
            # A conversation that began earlier can come in any state; others begin at the start.
            states = list(range(4)) if last == 0 else [_START] * 4
            for edits in best[last:]:
                states = [edits[state][3] for state in states]
            yield pa.RecordBatch.from_pydict({
                "chunk": [number], "first_id": pa.array([names[0]], pa.string()), "last_id": pa.array([names[-1]], pa.string()),
                "last_initial": [columns[2][-1]], "costs": pa.array([costs], pa.list_(pa.int32())),
                "end_states": pa.array([states], pa.list_(pa.int32()))})
    return summarise


def _trace(ends: dict[int, tuple], starts: dict[int, tuple[int, str]]):
    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = _Steps()
        for number, columns in _segments(batches):
            places, names, initials, faults = columns
            _, best = _backwards(steps, columns, ends.get(number, _END))
            state, before = starts.get(number, (_START, None))
            rows = []
            for i, name in enumerate(names):
                if i and name != names[i - 1]:
                    state, before = _START, None
                inserted, letter, due, state = best[i][state]
                after = ""
                if i + 1 == len(names) and number not in ends or i + 1 < len(names) and names[i + 1] != name:
                    while _END[state]:
                        initial, state = _DUE[state]
                        after += initial
                rows.append((places[i], faults[i], before is not None and before + initials[i] not in SOUND_PAIRS, letter,
                             ROLES.get(due), inserted, after))
                before = initials[i]
            types = (pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), types)],
                names=["place", "fault", "illegal", "edit", "new_role", "before", "after"])
    return trace


def repaired(edited: DataFrame) -> DataFrame:
    """The repaired conversations from the rows of ``repair``: ``conv_id``, ``place``, ``part``, ``role`` and ``text`` in this order."""
    def inserted(initials: str):
        letters = F.filter(F.split(initials, ""), lambda x: x != "")
        return F.transform(letters, lambda x: F.struct(F.when(x == "u", ROLES["u"]).otherwise(ROLES["a"]).alias("role"), F.lit("").alias("text")))

    own = F.when(F.col("edit") == DELETE, F.array()).otherwise(
        F.array(F.struct(F.coalesce("new_role", "role").alias("role"), F.col("text").alias("text"))))
    turns = F.posexplode(F.concat(inserted("before"), own, inserted("after"))).alias("part", "row")
    return edited.select("conv_id", "place", turns).select("conv_id", "place", "part", "row.role", "row.text")


def report(edited: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost and a digest of each repaired conversation, for every ``conv_id`` of ``conversations``.

    ``audit`` has the letters of all edits in order. ``repaired_sha256`` is the digest of the repaired
    ``role:text`` lines. A digest needs its lines in order, so one task reads each conversation, row by
    row. A conversation of which no row is left has zeros and the digest of nothing.
    """
    id_type = edited.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} bigint" for name in _COUNTS)
    lines = edited.repartition("conv_id").sortWithinPartitions("conv_id", "place").select(
        "conv_id", "turn", "role", "text", "fault", "illegal", "edit", "new_role", "before", "after")
    found = lines.mapInArrow(_digest, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in _COUNTS],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = None
    for batch in batches:
        done = []
        for row in zip(*[column.to_pylist() for column in batch.columns]):
            if held is None or held.conv_id != row[0]:
                if held:
                    done.append(held.row())
                held = _Report(row[0])
            held.add(*row[1:])
        if done:
            yield _report_rows(done, batch.schema.field("conv_id").type)
    if held:
        yield _report_rows([held.row()], batch.schema.field("conv_id").type)


def _report_rows(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    types = [id_type, *[pa.int64()] * len(_COUNTS), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      names=["conv_id", *_COUNTS, "audit", "repaired_sha256"])


class _Report:
    """The report on one conversation while its rows pass by in order."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self._counts = dict.fromkeys(_COUNTS, 0)
        self._last_turn, self._gaps = None, 0
        self._audit: list[str] = []
        self._digest = hashlib.sha256()
        self._lines = 0

    def add(self, turn, role, text, fault, illegal, edit, new_role, before, after) -> None:
        counts = self._counts
        if turn is not None:
            if self._last_turn is not None and turn != self._last_turn:
                counts["gaps"] += turn - self._last_turn - 1
            self._last_turn = turn
        if fault:
            counts[fault] += 1
        counts["illegal"] += illegal
        counts["cost"] += COSTS[edit] + COSTS[INSERT] * len(before + after)
        counts["cost"] += TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0
        self._audit.append(INSERT * len(before) + edit + INSERT * len(after))
        for initial in before:
            self._line(ROLES[initial], "")
        if edit != DELETE:
            self._line(new_role or role, text)
        for initial in after:
            self._line(ROLES[initial], "")

    def _line(self, role: str, text: str) -> None:
        self._digest.update(f"{chr(10) if self._lines else ''}{role}:{text}".encode())
        self._lines += 1

    def row(self) -> tuple:
        return self.conv_id, *self._counts.values(), "".join(self._audit), self._digest.hexdigest()
