"""Cheapest repairs of role sequences, worked out once for all sequences that share parts.

A chat reads well when its roles are nothing at all, or an optional system turn and then
user and assistant in turn, ending with the assistant. Each turn is a symbol: the first
letter of its role and its fault. A symbol's transfer matrix holds, for every
two states of the finished chat, the least cost of the edits that lead from one to the other
over this turn, and those edits. Sequences are compressed with Re-Pair: the pairs that occur
most become rules, until one symbol is left of each sequence. A rule's matrix is the
min-plus product of its two parts, so a run of turns that many chats share is solved once.

Edits are written as letters: K keeps a turn, R gives it the role that fits, D deletes it
and I inserts an empty turn before it. Of equally cheap edits the first in alphabetical order count.
A matrix holds no text: it ranks the edits of each row and notes the state between its two parts,
which is enough to compare longer ones and to spell out those that are asked for.
"""

from __future__ import annotations

import numpy as np

# The finished chat so far: empty, or ending with a system, user or assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {EMPTY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER},
        "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERT, REROLE, DELETE, TRUNCATED = 2, 2, 3, 1
# What to insert after the last turn so that the chat ends well, and its cost.
ENDINGS = {EMPTY: ("", 0), SYSTEM: ("II", 2 * INSERT), USER: ("I", INSERT), ASSISTANT: ("", 0)}

# Symbols of single turns: the role's first letter (x for any other), in upper case when the text
# is cut off; d for a turn that has to go.
TURNS = "suaxSUAXd"
NEVER = 1 << 40


def _turn_edits(symbol: str) -> dict[tuple[int, int], tuple[int, str]]:
    """The cheapest edits over one turn, for each pair of states."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, cost, audit = start, 0, ""
        for _ in range(3):
            options = [(state, DELETE, "D")]
            if symbol != "d":
                cut = TRUNCATED if symbol.isupper() else 0
                options.append((NEXT[state], REROLE + cut, "R"))
                if state in KEPT.get(symbol.lower(), {}):
                    options.append((KEPT[symbol.lower()][state], cut, "K"))
            for end, price, letter in options:
                found = (cost + price, audit + letter)
                best[start, end] = min(best.get((start, end), found), found)
            state, cost, audit = NEXT[state], cost + INSERT, audit + "I"
    return best


class Grammar:
    """Rules over turn symbols, each with its transfer matrix."""

    def __init__(self) -> None:
        edits = [_turn_edits(symbol) for symbol in TURNS]
        self.audits = {(n, i, j): audit for n, found in enumerate(edits)
                       for (i, j), (_, audit) in found.items()}
        self.cost = np.full((len(TURNS), 4, 4), NEVER)
        for n, found in enumerate(edits):
            for (i, j), (cost, _) in found.items():
                self.cost[n, i, j] = cost
        # How the edits of a row compare as text; those of no use come last.
        self.rank = np.array([[np.argsort(np.argsort(
            [found.get((i, j), (0, "~"))[1] for j in range(4)], kind="stable")) for i in range(4)]
            for found in edits])
        self.between = np.zeros((len(TURNS), 4, 4), dtype=np.int64)
        self.parts = np.full((len(TURNS), 2), -1)

    def add(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """New rules, one for each pair of symbols."""
        first, second = self.cost[left], self.cost[right]
        total = np.minimum(first[:, :, :, None] + second[:, None, :, :], NEVER)
        # The edits over the left part differ, and none begins another: they decide ties.
        between = (total * 4 + self.rank[left][:, :, :, None]).argmin(axis=2)
        cost = np.take_along_axis(total, between[:, :, None, :], 2)[:, :, 0]
        n = np.arange(len(left))[:, None, None]
        i, j = np.arange(4)[None, :, None], np.arange(4)[None, None, :]
        order = self.rank[left][n, i, between] * 4 + self.rank[right][n, between, j]
        order = np.where(cost < NEVER, order, 99)
        ids = np.arange(len(self.cost), len(self.cost) + len(left))
        self.cost = np.concatenate([self.cost, cost])
        self.rank = np.concatenate([self.rank, order.argsort(axis=2).argsort(axis=2)])
        self.between = np.concatenate([self.between, between])
        self.parts = np.concatenate([self.parts, np.stack([left, right], axis=1)])
        return ids

    def audit(self, rule: int, start: int, end: int) -> str:
        """The edits of one entry of a rule's matrix, spelled out."""
        known = self.audits.get((rule, start, end))
        if known is None:
            middle = int(self.between[rule, start, end])
            left, right = self.parts[rule].tolist()
            known = self.audit(left, start, middle) + self.audit(right, middle, end)
            self.audits[rule, start, end] = known
        return known

    def compress(self, sequences: list[str]) -> np.ndarray:
        """One rule for each (non-empty) sequence of turn symbols."""
        code = np.zeros(128, dtype=np.int64)
        code[[ord(c) for c in TURNS]] = np.arange(len(TURNS))
        symbols = code[np.frombuffer("".join(sequences).encode(), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), [len(s) for s in sequences])
        repeats = True
        while len(symbols) > len(sequences):
            together = np.flatnonzero(owner[:-1] == owner[1:])
            pairs = symbols[together] * len(self.cost) + symbols[together + 1]
            distinct, uses = np.unique(pairs, return_counts=True)
            chosen = self._frequent(distinct, uses) if repeats else distinct
            if not len(chosen):
                repeats = False
                continue
            if repeats:
                at = together[np.isin(pairs, chosen)]
            else:
                # Nothing repeats any more: join neighbours, so that rules stay shallow.
                starts = np.searchsorted(owner, owner[together])
                at = together[(together - starts) % 2 == 0]
            # In a run of one symbol only every second pair can be replaced.
            opens = np.flatnonzero(np.diff(at, prepend=-2) != 1)
            run = np.repeat(opens, np.diff(np.append(opens, len(at))))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            used, which = np.unique(symbols[at] * len(self.cost) + symbols[at + 1],
                                    return_inverse=True)
            rules = self.add(*np.divmod(used, len(self.cost)))
            symbols[at] = rules[which]
            symbols, owner = np.delete(symbols, at + 1), np.delete(owner, at + 1)
        return symbols

    def _frequent(self, distinct: np.ndarray, uses: np.ndarray) -> np.ndarray:
        """The most frequent pairs that occur twice or more and share no symbol."""
        taken: set[int] = set()
        chosen = []
        for n in np.argsort(-uses, kind="stable"):
            if uses[n] < 2:
                break
            pair = set(divmod(int(distinct[n]), len(self.cost)))
            if not pair & taken:
                taken |= pair
                chosen.append(distinct[n])
        return np.array(chosen, dtype=np.int64)


def cheapest_path(costs: np.ndarray, ranks: np.ndarray) -> tuple[int, list[int], str]:
    """The cheapest way through a chat whose turns were solved in several blocks.

    ``costs`` and ``ranks`` hold each block's matrix (4 x 4). Returns the total cost, for
    each block its first state times four plus its last, and the edits after the last turn.
    """
    cost, order = [0, NEVER, NEVER, NEVER], [0, 1, 2, 3]
    steps = []
    for block, rank in zip(costs.reshape(-1, 4, 4).tolist(), ranks.reshape(-1, 4, 4).tolist()):
        came = [min(range(4), key=lambda i: (cost[i] + block[i][j], order[i])) for j in range(4)]
        total = [min(cost[came[j]] + block[came[j]][j], NEVER) for j in range(4)]
        by_text = sorted(range(4), key=lambda j: (total[j] == NEVER, order[came[j]],
                                                  rank[came[j]][j]))
        cost, order = total, [by_text.index(j) for j in range(4)]
        steps.append(came)
    end = min(range(4), key=lambda j: (cost[j] + ENDINGS[j][1], order[j]))
    total, tail, path = cost[end] + ENDINGS[end][1], ENDINGS[end][0], []
    for came in reversed(steps):
        path.append(came[end] * 4 + end)
        end = came[end]
    return total, path[::-1], tail
