"""Conversation repairs against a search over all edits, on chat turns made up for the tests."""

import functools
import hashlib
import random

import pytest

from tabulon.llm import conversation_repair

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int, fault string"
NAMES = {"u": "user", "a": "assistant"}


def made_up_conversations():
    rng = random.Random(8)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 14)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why? ", "cut off", "", " \n", None, f"Turn {turn}.", f"Turn {turn}"])
            rows += [(conv, rng.choice([turn * 2, turn * 2 + 1, turn * 2 + 1]), role, text, 0, "")]
    rows += [(70, i, "user", "and so on", 0, "") for i in range(40)]  # a long run of copies
    rows += [(71, i, "user", f"cut off {i}", 0, "") for i in range(40)]
    return rows + [(None, 1, "user", "Hello.", 0, ""), (None, None, "system", "First.", 0, ""), (72, None, "assistant", "Alone.", 0, "")]


def cheapest(rows):
    """Counts, cost, edits and digest of one conversation, by trying every edit of every row."""
    rows = sorted(((turn, role or " ", " " if text is None else text) for _, turn, role, text, *_ in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        faults.append("blank" if not text.strip() else "duplicate" if (role, text) in seen else
                      "truncated" if text.strip()[-1] not in ".!?" else None)
        seen.add((role, text))

    @functools.cache
    def best(i, last, inserted):
        due = "a" if last == "u" else "u"
        found = [(5 + cost, "I" + edits, (f"{NAMES[due]}:", *lines)) for cost, edits, lines in [best(i, due, inserted + 1)]] \
            if inserted < 3 else []
        if i == len(rows):
            return min(found + [(0, "", ())] * (last in ("", "a")), default=(10 ** 6, "", ()))
        _, role, text = rows[i]
        cost, edits, lines = best(i + 1, last, 0)
        found.append((2 + cost, "D" + edits, lines))
        if faults[i] not in ("blank", "duplicate"):
            extra = 5 * (faults[i] == "truncated")
            cost, edits, lines = best(i + 1, due, 0)
            found.append((1 + extra + cost, "R" + edits, (f"{NAMES[due]}:{text}", *lines)))
            if role[0] == due or role[0] == "s" and last == "":
                cost, edits, lines = best(i + 1, role[0], 0)
                found.append((extra + cost, "K" + edits, (f"{role}:{text}", *lines)))
        return min(found)

    cost, edits, lines = best(0, "", 0)
    turns = {turn for turn, *_ in rows if turn is not None}
    pairs = [a[1][0] + b[1][0] for a, b in zip(rows, rows[1:])]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            sum(pair not in ("su", "ua", "au") for pair in pairs), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest())


@pytest.mark.parametrize("chunk_rows", [conversation_repair.CHUNK_ROWS, 5])
def test_repairs_are_the_cheapest(spark, chunk_rows):
    rows = made_up_conversations()
    df = spark.createDataFrame(rows, SCHEMA)
    edited = conversation_repair.repair(df, chunk_rows=chunk_rows)
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.report(edited, df).collect()}
    assert got == {conv: cheapest([r for r in rows if r[0] == conv]) for conv in {r[0] for r in rows}}
    if chunk_rows == 5:
        lines = {}
        for r in sorted(conversation_repair.repaired(edited).collect(), key=lambda r: (r["place"], r["part"])):
            lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
        assert {conv: hashlib.sha256("\n".join(lines.get(conv, [])).encode()).hexdigest() for conv in got} == \
            {conv: row[-1] for conv, row in got.items()}


def test_conversations_without_rows(spark):
    ids = spark.createDataFrame([(1, 1, "user", "Hi.", 0, ""), (2, 1, "user", "Hi.", 0, "")], SCHEMA)
    edited = conversation_repair.repair(ids.where("conv_id = 1"))
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair.report(edited, ids).collect()}
    assert got[2] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest()) and got[1][5:7] == (2, "D")
    assert conversation_repair.report(conversation_repair.repair(ids.limit(0)), ids.limit(0)).collect() == []
