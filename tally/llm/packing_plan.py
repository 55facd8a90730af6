"""Choosing how to fill sequences of a fixed capacity with pieces, from the counts of their lengths alone.

The configuration linear program asks how often to use each possible filling, so that
all pieces find room in as few sequences as possible. It has far too many fillings to
list; multiplicative weights solve it with a price for each length class, where the most
valuable filling at the current prices comes from a knapsack dynamic program. Rounding
then turns the fractional answer into fillings with exact lengths and whole numbers of
copies. Work and result are bounded by the capacity, however many pieces there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

CLASSES = 64
ROUNDS = 1500
STEP = 0.05
SHARES = (1, 0.75, 0.5, 0.25, 0)


@dataclass
class Filling:
    """``copies`` sequences that each hold ``pieces[length]`` pieces of every length named."""

    pieces: dict[int, int]
    copies: int


def _most_valuable(values: np.ndarray) -> np.ndarray:
    """How many pieces of each class make the most valuable filling; class k takes k + 1 of ``len(values)`` units."""
    units = len(values)
    best, choice = np.zeros(units + 1), np.zeros(units + 1, np.int64)
    for room in range(1, units + 1):
        worth = values[:room] + best[room - 1 :: -1]
        choice[room] = worth.argmax()
        best[room] = worth[choice[room]]
    filling, room = np.zeros(units, np.int64), units
    while room and best[room] > 0:
        filling[choice[room]] += values[choice[room]] > 0
        room -= choice[room] + 1
    return filling


def solve_configurations(counts: np.ndarray) -> dict[tuple[int, ...], float]:
    """Nearly least fractional copies of fillings that hold ``counts[k]`` pieces of each class k.

    Each round buys some of the most valuable filling and cuts the price of what it
    holds, exponentially in the share already bought, so that prices stay high where
    room is still missing. Scaled until every class is held, the purchases approach
    the program's optimum.
    """
    present = counts > 0
    if not present.any():
        return {}
    held, bought = np.zeros(len(counts)), {}
    need = np.where(present, counts, 1)
    for _ in range(ROUNDS):
        share = held / need
        values = np.where(present, np.exp(np.minimum(share[present].min() - share, 0) / STEP) / need, 0)
        filling = _most_valuable(values)
        copies = STEP / (filling / need).max()
        held += copies * filling
        key = tuple(filling)
        bought[key] = bought.get(key, 0) + copies
    scale = (held / need)[present].min()
    return {filling: copies / scale for filling, copies in bought.items()}


class _Shelf:
    """The pieces not yet planned, by length, and the fillings planned so far."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left = np.array(counts[: capacity + 1], np.int64)
        self.capacity = capacity
        self.plan: list[Filling] = []

    def with_partner(self, begin: int, width: int, used: int) -> int:
        """Of ``width`` lengths from ``begin``, the one that most pieces have of which another length fills the rest."""
        lengths = np.arange(begin, min(begin + width, self.capacity + 1))
        rest = self.capacity - used - lengths
        partners = np.where(rest > 0, self.left[np.maximum(rest, 0)], 0)
        pairs = np.minimum(self.left[lengths], partners)
        return int(lengths[(pairs if pairs.any() else self.left[lengths]).argmax()])

    def add(self, chosen: list[int], most: int) -> int:
        """Plan up to ``most`` copies of a filling that begins with ``chosen``; return how many it were.

        What room the chosen pieces leave goes to one piece or two that fill it exactly,
        else to the longest that fit.
        """
        pieces: dict[int, int] = {}
        for length in chosen:
            pieces[length] = pieces.get(length, 0) + 1
        most = min(most, *(int(self.left[length]) // times for length, times in pieces.items()))
        room = self.capacity - sum(chosen)
        while room > 0:
            spare = self.left[: room + 1].copy()
            for length, times in pieces.items():
                if length <= room:
                    spare[length] -= times * most
            plenty = spare >= max(1, most // 2)
            pairs = np.flatnonzero(plenty[1:room] & plenty[room - 1 : 0 : -1]) + 1
            if plenty[room]:
                more = [room]
            elif len(pairs):
                more = [int(pairs[len(pairs) // 2])]
            elif plenty.any():
                more = [int(np.flatnonzero(plenty)[-1])]
            else:
                break
            for length in more:
                pieces[length] = pieces.get(length, 0) + 1
                most = min(most, int(self.left[length]) // pieces[length])
                room -= length
        for length, times in pieces.items():
            self.left[length] -= times * most
        self.plan.append(Filling(pieces, most))
        return most


def plan_sequences(counts: np.ndarray, capacity: int) -> list[Filling]:
    """Fillings that together hold exactly ``counts[length]`` pieces of each length from 1 to ``capacity``.

    Classes round lengths up, so the program's answer leaves a little too much room. It
    is therefore followed in full, to three quarters, to half and so on, with the rest
    packed longest first; the plan with the fewest sequences is taken.
    """
    unit = -(-capacity // CLASSES)
    lengths = np.arange(capacity + 1)
    shorter = np.where(lengths < capacity, counts[: capacity + 1], 0)
    answer = solve_configurations(np.bincount((lengths + unit - 1) // unit, shorter, CLASSES + 1)[1:])
    plans = [_rounded(counts, capacity, {filling: copies * share for filling, copies in answer.items()}) for share in SHARES]
    return min(plans, key=lambda plan: sum(filling.copies for filling in plan))


def _rounded(counts: np.ndarray, capacity: int, answer: dict[tuple[int, ...], float]) -> list[Filling]:
    """Whole copies of fillings with exact lengths, close to the fractional ``answer`` over length classes."""
    shelf = _Shelf(counts, capacity)
    if shelf.left[capacity]:
        shelf.add([capacity], int(shelf.left[capacity]))
    unit = -(-capacity // CLASSES)
    for filling, copies in sorted(answer.items(), key=lambda item: -item[1]):
        wanted, classes = int(copies), np.repeat(np.arange(CLASSES), filling)[::-1]
        while wanted > 0:
            chosen: list[int] = []
            for k in classes[:-2]:
                begin = int(k) * unit + 1
                chosen.append(begin + int(shelf.left[begin : begin + unit].argmax()))
            chosen.append(shelf.with_partner(int(classes[-min(2, len(classes))]) * unit + 1, unit, sum(chosen)))
            if min(int(shelf.left[length]) // chosen.count(length) for length in chosen) < 1:
                break
            wanted -= shelf.add(chosen, wanted)
    while shelf.left.any():
        longest = int(np.flatnonzero(shelf.left)[-1])
        shelf.add([longest], int(shelf.left[longest]))
    return shelf.plan
