"""Fewest sequences for a multiset of lengths, by bin completion.

The search knows only how often each length occurs, so its input has at most
``capacity`` entries whatever the number of documents. A solution is a list of
fillings, each with the number of sequences that are filled that way.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np

#: A filling: (length, how many) pairs, longest first.
Filling = tuple[tuple[int, int], ...]
#: Steps of the search in all, for each distinct length, and to find a full sequence around one piece.
STEPS, STEPS_EACH, SOON = 200_000, 1_000, 2_000
#: What it costs in steps to check one filling.
CHECK = 10
#: Pieces that best fit places at every node.
FEW = 30


def lower_bound(counts: dict[int, int], capacity: int) -> int:
    """A number of sequences below which no packing can fall.

    For each limit, pieces over half a sequence stand alone, and what they leave
    can hold only pieces of at least the limit.
    """
    pieces = np.zeros(capacity + 1, np.int64)
    pieces[list(counts)] = list(counts.values())
    number, volume = np.cumsum(pieces), np.cumsum(pieces * np.arange(capacity + 1))
    small, half = np.arange(capacity // 2 + 1), capacity // 2
    middle = capacity - small
    pairs, held = number[middle] - number[half], volume[middle] - volume[half]
    rest = volume[half] - np.where(small > 0, volume[np.maximum(small, 1) - 1], 0)
    more = np.maximum(0, -(-(rest - (pairs * capacity - held)) // capacity))
    return int(max(-(-volume[-1] // capacity), (number[-1] - number[half] + more).max()))


def best_fit(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Best-fit decreasing over counts: each length goes where the least room is left."""
    by_room: dict[int, Counter[Filling]] = {capacity: Counter()}
    rooms: list[int] = []  # in use, ascending; a full capacity is always at hand

    def put(room: int, filling: Filling, times: int) -> None:
        if room not in by_room or room != capacity and room not in rooms:
            by_room[room] = Counter()
            insort(rooms, room)
        by_room[room][filling] += times

    done: Counter[Filling] = Counter()
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            i = bisect_left(rooms, length)
            room = rooms[i] if i < len(rooms) else capacity
            each = min(room // length, left)
            if room == capacity:
                filling, times = (), left // each
            else:
                filling, there = next(iter(by_room[room].items()))
                times = min(there, left // each)
                by_room[room][filling] -= times
                if not by_room[room][filling]:
                    del by_room[room][filling]
                if not by_room[room]:
                    del by_room[room], rooms[i]
            left -= each * times
            new, rest = (*filling, (length, each)), room - each * length
            if rest:
                put(rest, new, times)
            else:
                done[new] += times
    for room in rooms:
        done.update(by_room[room])
    return done


def _dominated(filling: Filling, room: int, counts: dict[int, int], there: int) -> bool:
    """True if some of the filling, or none, could give way to one longer piece that is still there.

    Sums and lengths are bits of one number; ``there`` has the bits of the lengths at hand.
    """
    sums = 1
    for length, each in filling:
        for _ in range(each):
            sums |= sums << length
        if each == counts[length]:
            there &= ~(1 << length)
    reach, width = sums << 1, 1
    while width < room:
        step = min(width, room - width)
        reach, width = reach | reach << step, width + step
    return bool(room and reach & there)


class Search:
    """Branch and bound around the longest piece left, on one set of counts.

    A choice changes the counts on the way down and is undone on the way back, so
    what a branch has not tried yet can be listed when it is returned to.
    """

    def __init__(self, counts: dict[int, int], capacity: int, best: Counter[Filling], bound: int):
        self._counts, self._capacity = dict(counts), capacity
        self._lengths = sorted(counts)
        self._there = sum(1 << n for n in counts)
        self._total = sum(n * k for n, k in counts.items())
        self._pieces = sum(counts.values())
        self._best, self._number, self._bound = best, best.total(), bound
        self._steps = STEPS + STEPS_EACH * len(counts)
        self._chosen: list[tuple[Filling, int]] = []
        self._used, self._wasted = 0, 0

    def _allowed(self) -> int:
        """What may still be wasted if one sequence less is to do."""
        return (self._number - 1) * self._capacity - self._total - self._wasted

    def _take(self, length: int, number: int) -> None:
        """Remove pieces, or put them back if ``number`` is negative."""
        before = self._counts[length]
        self._counts[length] = before - number
        self._pieces -= number
        if not before or before == number:
            self._there ^= 1 << length
            at = bisect_left(self._lengths, length)
            if before:
                del self._lengths[at]
            else:
                self._lengths.insert(at, length)

    def _completions(self, room: int, until: int = 0, better: bool = False) -> Iterator[tuple[int, Filling]]:
        """Undominated fillings of ``room`` that waste no more than allowed, long pieces first: (wasted, filling).

        With ``better`` each wastes less than the one before. The search ends when
        only ``until`` of its steps are left.
        """
        lengths, counts = self._lengths, self._counts
        most_waste = room
        open_: list[tuple[int, int, Filling]] = [(len(lengths), room, ())]
        while open_ and self._steps > until:
            self._steps -= 1
            i, left, filling = open_.pop()
            i = bisect_right(lengths, left, hi=i) - 1
            if i < 0 or not left:
                if left <= min(most_waste, self._allowed()):
                    self._steps -= CHECK
                    if not _dominated(filling, left, counts, self._there):
                        yield left, filling
                        if better and not left:
                            return
                        most_waste = left - 1 if better else room
                continue
            length = lengths[i]
            most = min(left // length, counts[length])
            for each in range(most + 1):  # the last one pushed, with most pieces, is tried first
                open_.append((i, left - each * length, (*filling, (length, each)) if each else filling))

    def _choices(self) -> Iterator[tuple[int, Filling, int]]:
        """Fillings around the longest piece, each as often as it goes and once: a full one, then all in turn."""
        longest = self._lengths[-1]
        room = self._capacity - longest
        self._take(longest, 1)
        full = list(self._completions(room, max(0, self._steps - SOON), better=True))[-1:]
        self._take(longest, -1)
        for choice in full:
            yield from self._repeated(*choice, longest)
        found = self._completions(room)
        while True:
            self._take(longest, 1)
            choice = next(found, None)
            self._take(longest, -1)
            if choice is None:
                return
            if choice not in full:
                yield from self._repeated(*choice, longest)

    def _repeated(self, waste: int, filling: Filling, longest: int) -> Iterator[tuple[int, Filling, int]]:
        same = filling and filling[0][0] == longest
        filling = ((longest, filling[0][1] + 1), *filling[1:]) if same else ((longest, 1), *filling)
        times = min(self._counts[n] // k for n, k in filling)
        if waste:
            times = min(times, max(1, self._allowed() // waste))
        for number in (times, 1) if times > 1 else (1,):
            yield waste, filling, number

    def _choose(self, waste: int, filling: Filling, times: int) -> None:
        for length, each in filling:
            self._take(length, each * times)
        self._used += times
        self._wasted += waste * times
        self._chosen.append((filling, times))

    def _undo(self) -> None:
        filling, times = self._chosen.pop()
        for length, each in filling:
            self._take(length, -each * times)
        self._used -= times
        self._wasted -= (self._capacity - sum(n * k for n, k in filling)) * times

    def run(self) -> Counter[Filling]:
        """The best solution found: whenever half of the pieces are placed, best fit places the others."""
        branches, half = [self._choices()], self._pieces // 2
        while branches and self._number > self._bound and self._steps > 0:
            choice = next(branches[-1], None)
            if choice is None:
                branches.pop()
                if branches:
                    self._undo()
                continue
            self._choose(*choice)
            if self._pieces <= half or self._pieces <= FEW:
                half = self._pieces // 2
                rest = best_fit({n: self._counts[n] for n in self._lengths}, self._capacity)
                if self._used + rest.total() < self._number:
                    for filling, times in self._chosen:
                        rest[filling] += times
                    self._best, self._number = rest, rest.total()
            if self._lengths and self._allowed() >= 0:
                branches.append(self._choices())
            else:
                self._undo()
        return self._best


def pack(counts: dict[int, int], capacity: int) -> Counter[Filling]:
    """Fillings that hold every piece, in as few sequences as the search finds.

    Its effort grows with the number of distinct lengths, not with that of the
    pieces. Best fit alone mostly reaches the lower bound, and no search follows.
    """
    if not counts:
        return Counter()
    best, bound = best_fit(counts, capacity), lower_bound(counts, capacity)
    return best if best.total() == bound else Search(counts, capacity, best, bound).run()
