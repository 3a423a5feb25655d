"""Double-array tries that all places of a text walk at once.

A trie's edges lie in one array: from state s, byte b leads to slot `base[s] + b`, and the edge exists
if `check` names s there. One step for a million places is thus two array look-ups.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trie:
    """`base` and `check` of each state (a slot), and the number of the phrase that ends there, or -1."""

    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray

    def step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The states after one more byte each; -1 where the trie has no such edge."""
        after = self.base[states] + letters
        return np.where(self.check[after] == states, after, -1)


def _edges(phrases: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent node and byte of every node but the root (node 0), and the node at which each phrase ends.

    Sorted phrases with a common beginning are neighbours, so each letter of all phrases is one array step.
    """
    sizes = np.fromiter(map(len, phrases), np.int64, len(phrases))
    data = np.frombuffer(b"".join(phrases), np.uint8)
    first = np.cumsum(sizes) - sizes
    node = np.zeros(len(phrases), np.int64)
    alive = np.flatnonzero(sizes)
    parents, letters, count, depth = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 1, 0
    while len(alive):
        letter = data[first[alive] + depth].astype(np.int64)
        new = np.ones(len(alive), bool)
        new[1:] = (node[alive[1:]] != node[alive[:-1]]) | (letter[1:] != letter[:-1])
        parents.append(node[alive[new]])
        letters.append(letter[new])
        node[alive] = count + np.cumsum(new) - 1
        count += int(new.sum())
        depth += 1
        alive = alive[sizes[alive] > depth]
    return np.concatenate(parents), np.concatenate(letters), node


def build_trie(phrases: list[bytes]) -> Trie:
    """The trie of sorted, distinct phrases; phrase i has the number i. The root is state 0.

    Nodes with several edges go first and try random places, all at once, until no two of them
    clash; nodes with one edge then fill the slots that are left.
    """
    parent, letter, ends = _edges(phrases)
    nodes, edges = len(parent) + 1, len(parent)
    fan = np.bincount(parent, minlength=nodes)
    order = np.argsort(parent, kind="stable")  # edges by parent; edge e leads to node e + 1
    first = np.cumsum(fan) - fan
    size = 2 * edges + 1024
    taken = np.zeros(size, bool)
    taken[:256] = True  # room for the root, and for bases that are never negative
    base, slot = np.zeros(nodes, np.int64), np.zeros(nodes, np.int64)
    draw = np.random.default_rng(7)
    # the widest nodes first, while there is most room
    for low, high in ((32, 257), (8, 32), (3, 8), (2, 3)):
        waiting = np.flatnonzero((fan >= low) & (fan < high))
        while len(waiting):
            tried = draw.integers(0, size - 255, len(waiting))
            times = fan[waiting]
            which = np.repeat(np.arange(len(waiting)), times)
            edge = order[np.arange(times.sum()) + np.repeat(first[waiting] - (np.cumsum(times) - times), times)]
            place = tried[which] + letter[edge]
            owner = np.full(size, len(waiting))
            np.minimum.at(owner, place, which)
            good = np.bincount(which, taken[place] | (owner[place] != which), len(waiting)) == 0
            placed = good[which]
            taken[place[placed]] = True
            slot[edge[placed] + 1] = place[placed]
            base[waiting[good]] = tried[good]
            waiting = waiting[~good]
    single = np.flatnonzero(fan == 1)
    edge = order[first[single]]
    place = np.flatnonzero(~taken)[: len(single)]
    slot[edge + 1] = place
    base[single] = place - letter[edge]

    states = Trie(np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32))
    states.base[slot] = base
    states.check[slot[1:]] = slot[parent]
    states.phrase[slot[ends]] = np.arange(len(phrases))
    return states
