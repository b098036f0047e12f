"""The cheapest edits that give a stretch of a conversation legal roles, by an auction for shortest paths.

Roles are legal if their initials read `(s?(ua)+)?`: nothing, or an optional system turn and then
pairs of user and assistant. The lattice has a node for each turn and each STATE that the roles before it
can leave; its arcs are the edits, with whole costs:

    D delete 4, I insert an empty turn 3, K keep 0, R rewrite the role 3; K and R of a cut-off turn 3 more.

A path grows from the origin towards the goal. Its last node bids: its price rises to that of its cheapest
way on, and the path contracts by that node; if the price already equals it, the path extends along that way.
Prices never exceed the true distance, so once a path arrives, the prices along it are the distances.
From there the edits are traced: of the arcs whose price difference equals their cost, and stays so when an
auction has settled their end, the one with the first letter is taken.
"""

from __future__ import annotations

from functools import lru_cache

#: Where roles stand: at the beginning, after the system turn, before an assistant turn, after a pair.
BEGIN, SYSTEM, HALF, PAIR = STATES = range(4)
#: The only state after an inserted or rewritten role, and after a kept one by its initial.
NEXT = {BEGIN: HALF, SYSTEM: HALF, HALF: PAIR, PAIR: HALF}
KEPT = {(BEGIN, "s"): SYSTEM, (BEGIN, "u"): HALF, (SYSTEM, "u"): HALF, (HALF, "a"): PAIR, (PAIR, "u"): HALF}
NEVER = 1 << 60
#: Turns between the origins of auctions.
STRIDE = 8

Node = tuple[int, int]


class Auction:
    """Prices over the lattice of some turns, for one goal.

    roles: an initial for each turn, s, u, a or x for others. faults: for each turn, b or d if it must go, t if it is cut
    off, or a space. goal: the state to reach after the last turn, or None for the end of the conversation.
    """

    def __init__(self, roles: str, faults: str, goal: int | None):
        self.roles, self.faults, self.goal = roles, faults, goal
        last = len(roles)
        self.end = (last, goal) if goal is not None else (last + 1, BEGIN)
        self.settled, self.price, system = {self.end}, {self.end: 0}, False
        for i in range(last, -1, -1):
            # every way on meets a node of the next turn and pays what this turn costs at least, which is a safe first price
            least = 0
            if i < last:
                least = {"b": 4, "d": 4, "t": 3}.get(faults[i], 0) + min(self.price[i + 1, state] for state in STATES)
                system = system or (roles[i] == "s" and faults[i] in " t")
            for state in STATES:
                if goal is None:
                    able = True
                elif i == last:
                    able = state == goal
                else:
                    able = {BEGIN: state == BEGIN, SYSTEM: state == SYSTEM or (state == BEGIN and system)}.get(goal, True)
                self.price[i, state] = least if able else NEVER
            # auctions from later turns come first, so that no path climbs far
            if 0 < i < last and (last - i) % STRIDE == 0:
                for state in STATES:
                    if self.price[i, state] < NEVER:
                        self.settle((i, state))

    def edits(self, node: Node) -> list[tuple[str, int, Node]]:
        """(letter, cost, next node) of each edit, by letter."""
        i, state = node
        insert = ("I", 3, (i, NEXT[state]))
        if i == len(self.roles):
            stop = [("", 0, self.end)] if state in (BEGIN, PAIR) else []
            return [*stop, insert] if self.goal is None else []
        arcs = [("D", 4, (i + 1, state)), insert]
        if self.faults[i] in " t":
            more = 3 if self.faults[i] == "t" else 0
            if (state, self.roles[i]) in KEPT:
                arcs.append(("K", more, (i + 1, KEPT[state, self.roles[i]])))
            arcs.append(("R", 3 + more, (i + 1, NEXT[state])))
        return arcs

    def settle(self, origin: Node) -> int:
        """Raise prices until a path from the origin arrives; return its cost."""
        price, path = self.price, [origin]
        while path[-1] not in self.settled:
            bid, way = min((cost + price[to], to) for _, cost, to in self.edits(path[-1]))
            if price[path[-1]] < bid:
                price[path[-1]] = bid
                if len(path) > 1:
                    path.pop()
            else:
                path.append(way)
        self.settled.update(path)
        return price[origin]

    def trace(self, state: int) -> tuple[int, str] | None:
        """Cost and letters of the cheapest edits from a state before the first turn; None if there are none."""
        node, letters = (0, state), []
        if self.price[node] >= NEVER:
            return None
        total = self.settle(node)
        while node != self.end:
            for letter, cost, to in self.edits(node):
                if cost + self.price[to] == self.price[node] and cost + self.settle(to) == self.price[node]:
                    letters.append(letter)
                    node = to
                    break
        return total, "".join(letters)


@lru_cache(maxsize=20_000)
def crossings(roles: str, faults: str, first: bool, last: bool) -> list[tuple[int, int, int, str]]:
    """(state before, state after, cost, letters) of the cheapest way through a stretch of turns, for each pair of states.

    The first stretch of a conversation only begins at BEGIN; the last one ends with the conversation, whose state is given as BEGIN.
    """
    found = []
    for goal in [None] if last else STATES:
        auction = Auction(roles, faults, goal)
        found += [(state, goal or BEGIN, *way) for state in ([BEGIN] if first else STATES) if (way := auction.trace(state))]
    return found


def joined(stretches: list[list[tuple[int, int, int, str]]]) -> tuple[int, list[tuple[int, str]]]:
    """The cheapest chain of crossings through all stretches: its cost, and the state before and letters of each.

    Letters name the way from a given state, so two ways to different states differ within their
    stretch, and the first letters of the whole chain are found stretch by stretch.
    """
    after = {BEGIN: (0, None)}
    for ways in reversed(stretches):
        best: dict[int, tuple] = {}
        for state, to, cost, letters in ways:
            if to in after:
                option = (cost + after[to][0], letters, after[to][1])
                if state not in best or option[:2] < best[state][:2]:
                    best[state] = option
        after = {state: (cost, (state, letters, rest)) for state, (cost, letters, rest) in best.items()}
    total, chain = after[BEGIN]
    steps = []
    while chain:
        steps.append(chain[:2])
        chain = chain[2]
    return total, steps
