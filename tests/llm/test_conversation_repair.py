"""Audits against a search over all edits; every conversation here is made up for the tests."""

import random
import re
from collections import defaultdict
from functools import cache
from hashlib import sha256

from tapestry.llm import conversation_repair as cr
from tapestry.llm.edit_audits import Audit, joined, ways

FORM = re.compile(r"(s?(ua)+)?\Z")


def cheapest(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Least cost, then least audit, by trying every edit at every place."""

    @cache
    def after(i: int, roles: str, inserts: int) -> tuple[float, str]:
        # Of the roles so far only the end matters, and whether they are any.
        found = [(0, "")] if i == len(turns) and FORM.match({"": "", "s": "s", "u": "u", "a": "ua"}[roles]) else []
        follow = {"": "u", "s": "u", "u": "a", "a": "u"}[roles]
        steps = [(5, "I", follow, i, inserts + 1)] if inserts < 3 else []
        if i < len(turns):
            role, must_go, truncated = turns[i]
            steps.append((2, "D", roles, i + 1, 0))
            if not must_go:
                steps.append((1 + 5 * truncated, "R", follow, i + 1, 0))
                if role == follow or role == "s" and not roles:
                    steps.append((5 * truncated, "K", role, i + 1, 0))
        for cost, letter, now, at, many in steps:
            rest = after(at, now, many)
            found.append((cost + rest[0], letter + rest[1]))
        return min(found, default=(float("inf"), ""))

    return after(0, "", 0)


def test_audits_match_a_search_over_all_edits():
    draw = random.Random(2)
    for _ in range(3_000):
        turns = [(draw.choice("sssuuuuaaaat "), draw.random() < 0.2, draw.random() < 0.3) for _ in range(draw.randint(0, 9))]
        cuts = sorted(draw.choices(range(len(turns) + 1), k=2))
        parts = [turns[: cuts[0]], turns[cuts[0] : cuts[1]], turns[cuts[1] :]]
        for pieces in ([turns], parts):
            found = joined([(b, e, c, a) for b in range(4) for e, c, a in ways(part, b)] for part in pieces)
            assert found == cheapest(turns), turns


def test_audits_are_ordered_as_their_letters():
    draw = random.Random(4)
    nodes = [Audit(None, "")]
    for _ in range(400):
        nodes.append(Audit(draw.choice(nodes[-9:]), draw.choice("DIKR")))
    for a in nodes[::7]:
        for b in nodes:
            assert (a < b) == (a.text() < b.text())
            assert a.same(b) == (a.text() == b.text())


def plainly(rows: list[tuple]) -> dict:
    """Counts, cost, audit and edited turns of every conversation, one at a time."""
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn, " " if role is None else role, " " if text is None else text))
    out = {}
    for conv, turns in groups.items():
        turns.sort(key=lambda x: (x[0] is not None, x[0], x[1]))
        seen, faults = set(), []
        for _, role, text in turns:
            bare = text.rstrip(" \t\n\v\f\r")
            faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else None)
            seen.add((role, text))
        cost, audit = cheapest([(r[:1], f in ("blank", "duplicate"), f == "truncated") for (_, r, _), f in zip(turns, faults)])
        kept, left = [], iter(turns)
        for letter in audit:
            _, role, text = next(left) if letter != "I" else (None, "", "")
            if letter != "D":
                kept.append((role if letter == "K" else "assistant" if kept and kept[-1][0][:1] == "u" else "user", text))
        numbers = {t for t, _, _ in turns if t is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv] = (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit), kept
    return out


def invented(draw: random.Random, convs: int) -> list[tuple]:
    """Turns with distinct numbers but for repeated rows, so that their order is certain."""
    rows = []
    for conv in range(convs):
        for turn in range(draw.randint(1, 12)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            row = (conv or None, turn * draw.choice([1, 1, 1, 3]) or None, role, draw.choice(["Yes.", "Why? ", "so\n", "", None, "\t", f"Line {turn}!", "…"]))
            if row[1] not in {r[1] for r in rows if r[0] == row[0]}:
                rows += [row] * draw.choice([1, 1, 1, 2])
    return rows


def test_conversations_match_plain_python(spark):
    draw = random.Random(6)
    # One conversation holds a third of all turns.
    rows = invented(draw, 60) + [(99, t, draw.choice(["user", "assistant"]), draw.choice(["Same.", f"No {t}.", f"cut {t}"])) for t in range(200)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string").repartition(5)
    expected = plainly(rows)
    ids = table.select("conv_id").union(spark.createDataFrame([(500,)], "conv_id long"))
    found = {r.conv_id: r for r in cr.audited(table, ids, piece=4).collect()}
    empty = found.pop(500)
    assert tuple(empty)[1:] == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())
    assert set(found) == set(expected)
    for conv, (counts, kept) in expected.items():
        text = "\n".join(f"{role}:{text}" for role, text in kept)
        assert tuple(found[conv])[1:] == (*counts, sha256(text.encode()).hexdigest()), conv
    turns = defaultdict(list)
    for r in sorted(cr.repaired(table).collect(), key=lambda r: r.turn):
        turns[r.conv_id].append((r.role, r.text))
    assert turns == {conv: kept for conv, (_, kept) in expected.items() if kept}


def test_long_texts_text_ids_and_empty_tables(spark):
    table = spark.createDataFrame([("c", 1, "user", "word " * 200_000 + "?"), ("c", 2, "assistant", "é" * 300_000 + ".")], "conv_id string, turn int, role string, text string")
    assert cr.audits(table).first().audit == "KK"
    assert cr.repaired(table).count() == 2
    assert cr.audits(table.limit(0)).count() == cr.repaired(table.limit(0)).count() == 0
