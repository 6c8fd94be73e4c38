"""Plans that pack items of whole-number lengths into as few bins as possible.

Items of equal length are interchangeable, so a plan works on how many items
there are of each length. It is a list of fillings with the number of bins
that get each one, and its size depends on the lengths that occur, not on the
number of items.

Bin completion takes the largest length left and branches over the fillings
that complete its bin: first those that leave the least room, then those of
large items. A filling is left out if another one dominates it: if an item
that is left fits into the wasted room, alone or in place of one or two smaller
items. A branch ends when the room already wasted makes a better plan
impossible. The best-fit plan is the first one to beat, and the search stops at
a plan that has no more bins than any plan must have.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

#: A filling is the lengths in one bin, largest first, with how often each occurs.
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[Filling, int]]

#: Partial fillings that a search looks at before it settles for the best plan so far,
#: and how many of them may go to one bin and amount of waste.
EFFORT, TRIES = 1_000_000, 1_000


def bins(plan: Plan) -> int:
    return sum(n for _, n in plan)


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Place items, largest first, into the fullest bins that have room for them."""
    open_bins: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []

    def put(filling: Filling, room: int, n: int) -> None:
        if n:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append((filling, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                filling, n = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room], rooms[at]
            else:
                filling, n, room = (), left, capacity
            each = min(room // length, left)
            used = min(n, left // each)
            put((*filling, (length, each)), room - each * length, used)
            if filling:
                put(filling, room, n - used)
            left -= used * each
    return [group for room in rooms for group in open_bins[room]]


def fewest(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that no plan can go below.

    Items of more than half a bin need one each. For every size ``k``, items
    above ``capacity - k`` share theirs with none of size ``k`` or more.
    """
    total = sum(length * n for length, n in counts.items())
    best = -(-total // capacity)
    items = [0] * (capacity + 2)
    volume = [0] * (capacity + 2)  # of the items of at least this length
    for length in range(capacity, 0, -1):
        n = counts.get(length, 0)
        items[length] = items[length + 1] + n
        volume[length] = volume[length + 1] + n * length
    half = capacity // 2 + 1
    for k in range(1, capacity // 2 + 1):
        above = capacity - k + 1
        large = items[half]
        free = (large - items[above]) * capacity - (volume[half] - volume[above])
        rest = volume[k] - volume[half] - free
        best = max(best, large + max(0, -(-rest // capacity)))
    return best


class Completion:
    """Branch and bound over the fillings of one bin after another."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.effort = capacity, EFFORT
        self.left = [0] * (capacity + 1)
        self.here = 0  # bit i is set while items of length i are left
        self.volume = 0  # of all items that are left
        self.take(tuple(counts.items()), -1)

    def take(self, filling: Filling, times: int) -> None:
        """Use up the items of ``times`` bins; a negative number gives them back."""
        for length, n in filling:
            self.left[length] -= n * times
            self.volume -= length * n * times
            self.here = self.here | 1 << length if self.left[length] else self.here & ~(1 << length)

    def exact(self, room: int, below: int, tries: list[int]) -> Iterator[Filling]:
        """Items shorter than ``below`` that fill ``room`` exactly, large ones first."""
        if not room:
            yield ()
            return
        sizes = self.here & ((1 << min(below, room + 1)) - 1)
        while sizes and tries[0] > 0:
            length = sizes.bit_length() - 1
            sizes ^= 1 << length
            for n in range(min(self.left[length], room // length), 0, -1):
                tries[0] -= 1
                self.effort -= 1
                for rest in self.exact(room - n * length, length, tries):
                    yield ((length, n), *rest)

    def dominated(self, filling: Filling, waste: int) -> bool:
        """Whether an item that this filling leaves fits in place of up to two of its items."""
        own = [length for length, n in filling for _ in range(min(n, 2))]
        spans = [(1, waste), *((a + 1, a + waste) for a in own)]
        spans += [(a + b, a + b + waste) for i, a in enumerate(own) for b in own[i + 1 :]]
        return any(low <= high and self.here >> low & ((1 << high - low + 1) - 1) for low, high in spans)

    def fillings(self, spare: int) -> Iterator[tuple[Filling, int]]:
        """Undominated fillings around the largest item that waste at most ``spare``, and their waste."""
        largest = self.here.bit_length() - 1
        first = ((largest, 1),)
        self.take(first, 1)
        room, volume = self.capacity - largest, self.volume
        self.take(first, -1)
        for waste in range(max(0, room - volume), min(room, spare) + 1):
            self.take(first, 1)
            for rest in self.exact(room - waste, largest + 1, [TRIES]):
                self.take(rest, 1)
                keep = not self.dominated(rest, waste)
                self.take(rest, -1)
                if keep:
                    same = rest[0][1] if rest and rest[0][0] == largest else 0
                    self.take(first, -1)
                    yield ((largest, 1 + same), *rest[same > 0 :]), waste
                    self.take(first, 1)
            self.take(first, -1)

    def branches(self, spare: int) -> Iterator[tuple[Filling, int, int]]:
        """Each filling for as many bins as its items allow, then for one bin only."""
        for filling, waste in self.fillings(spare):
            most = min(self.left[length] // n for length, n in filling)
            most = min(most, spare // waste) if waste else most
            for times in {most: 0, 1: 0}:
                yield filling, times, waste * times

    def improve(self, best: Plan, goal: int) -> Plan:
        """The plan with the fewest bins found, ``best`` if none has fewer."""
        volume, wasted = self.volume, 0
        spare = (bins(best) - 1) * self.capacity - volume
        path: list[tuple[Filling, int, int]] = []
        open_nodes = [self.branches(spare)] if spare >= 0 and self.here else []
        while open_nodes and self.effort > 0 and bins(best) > goal:
            step = next(open_nodes[-1], None)
            if step is None:
                open_nodes.pop()
            elif wasted + step[2] <= spare:
                self.take(*step[:2])
                path.append(step)
                wasted += step[2]
                if self.here:
                    open_nodes.append(self.branches(spare - wasted))
                    continue
                best = [(filling, times) for filling, times, _ in path]
                spare = (bins(best) - 1) * self.capacity - volume
            else:
                continue
            if path:
                filling, times, waste = path.pop()
                self.take(filling, -times)
                wasted -= waste
        return best


def pack(counts: dict[int, int], capacity: int) -> Plan:
    """Fillings and their numbers of bins for ``counts`` items of each length up to ``capacity``."""
    counts = {length: n for length, n in counts.items() if n}
    first, goal = best_fit(counts, capacity), fewest(counts, capacity)
    return first if bins(first) == goal else Completion(counts, capacity).improve(first, goal)
