"""The cheapest edits that give a conversation the order user, assistant, user, ...

A conversation may begin with a system turn and then alternates between user and
assistant, ending with the assistant; it may also be empty.  Each edit is one letter of
an audit: Delete, Insert an empty turn, Keep, or Rerole.  Among audits of equal cost the
first in ASCII order wins.

The search walks over the turns and keeps the best audit for each state that the edited
turns can end in.  Audits share their beginnings as linked nodes.  A node knows its
ancestors 1, 2, 4, ... letters back and a rolling hash of its letters, so the first letter
in which two audits of equal cost differ is found in logarithmic time.  Equal hashes are
confirmed letter by letter, up to the node that both share.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a kept turn, by the state before it and the role's first letter.
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: State after an inserted or reroled turn.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Adjacent first letters that a conversation may have.
LEGAL = {"su", "ua", "au"}
MODULUS, BASE = (1 << 61) - 1, 1_000_003


class Audit:
    """One letter of an audit, linked to the letters before it."""

    __slots__ = ("letter", "depth", "hash", "back")

    def __init__(self, before: Audit | None, letter: str) -> None:
        self.letter = letter
        if before is None:
            self.depth, self.hash, self.back = 0, 0, ()
            return
        self.depth = before.depth + 1
        self.hash = (before.hash * BASE + ord(letter)) % MODULUS
        back, k = [before], 0
        while k < len(back[k].back):
            back.append(back[k].back[k])
            k += 1
        self.back = tuple(back)

    def at(self, depth: int) -> Audit:
        """The ancestor of that depth."""
        node, up = self, self.depth - depth
        while up:
            k = up.bit_length() - 1
            node, up = node.back[k], up - (1 << k)
        return node

    def same(self, other: Audit) -> bool:
        """Whether both spell the same letters."""
        if self.depth != other.depth or self.hash != other.hash:
            return False
        a, b = self, other
        while a is not b:
            if a.letter != b.letter:
                return False
            a, b = a.back[0], b.back[0]
        return True

    def __lt__(self, other: Audit) -> bool:
        depth = min(self.depth, other.depth)
        a, b = self.at(depth), other.at(depth)
        if a.same(b):
            return self.depth < other.depth
        for k in reversed(range(len(a.back))):
            if k < len(a.back) and not a.back[k].same(b.back[k]):
                a, b = a.back[k], b.back[k]
        return a.letter < b.letter

    def text(self) -> str:
        letters, node = [], self
        while node.depth:
            letters.append(node.letter)
            node = node.back[0]
        return "".join(reversed(letters))


Best = dict[int, tuple[int, Audit]]


def _offer(best: Best, state: int, cost: int, before: Audit, letter: str) -> None:
    known = best.get(state)
    if known is None or cost <= known[0]:
        audit = Audit(before, letter)
        if known is None or cost < known[0] or audit < known[1]:
            best[state] = (cost, audit)


def _with_inserts(best: Best) -> Best:
    """Also the states that inserted turns lead to; more than two in a row never pay."""
    for state in (START, SYSTEM, ASSISTANT, USER):
        if state in best:
            _offer(best, NEXT[state], best[state][0] + INSERT, best[state][1], "I")
    return best


def ways(turns: Iterable[tuple[str, bool, bool]], begin: int) -> list[tuple[int, int, str]]:
    """(end state, cost, audit) of the cheapest edits from state `begin`, for each end state.

    A turn is its role's first letter, whether it must go, and whether it is truncated.
    """
    best: Best = _with_inserts({begin: (0, Audit(None, ""))})
    for role, must_go, truncated in turns:
        after: Best = {}
        for state, (cost, audit) in best.items():
            _offer(after, state, cost + DELETE, audit, "D")
            if not must_go:
                cost += TRUNCATED * truncated
                if (state, role) in KEPT:
                    _offer(after, KEPT[state, role], cost, audit, "K")
                _offer(after, NEXT[state], cost + REROLE, audit, "R")
        best = _with_inserts(after)
    return [(state, cost, audit.text()) for state, (cost, audit) in best.items()]


def joined(parts: Iterable[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and audit of a whole conversation from the ways (begin, end, cost, audit) of its parts."""
    best = {START: (0, "")}
    for part in parts:
        after: dict[int, tuple[int, str]] = {}
        for begin, end, cost, audit in part:
            if begin in best:
                way = (best[begin][0] + cost, best[begin][1] + audit)
                after[end] = min(after.get(end, way), way)
        best = after
    return min(best[state] for state in (START, ASSISTANT) if state in best)


def edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str]]:
    """The turns (role, text) after the edits of an audit."""
    state = START
    for letter in audit:
        role, text = ("", "") if letter == "I" else next(turns)
        if letter == "K":
            state = KEPT[state, role[:1]]
        elif letter != "D":
            state = NEXT[state]
            role = ROLES[state]
        if letter != "D":
            yield role, text
