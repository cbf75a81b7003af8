"""One automaton for many search patterns.

Patterns are written as regular expressions over ASCII. All of them go into one
non-deterministic automaton; subset construction makes it deterministic, and
merging states that behave alike makes it small. The result is a transition
array that reads each byte of a text once, whatever the number of patterns.

Read backwards, a text shows where matches begin. An automaton that starts
there and reads forwards shows where they end.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate
from re import _constants as ops
from re import _parser

import numpy as np

#: Pieces of text from which on reading them side by side is faster than one after another.
SIDE_BY_SIDE = 64


@dataclass(frozen=True)
class Automaton:
    """``step[state, byte_class[b]]`` is the next state; ``found[state]`` has a bit per pattern that ends there.

    State 0 is the start. ``able[state]`` has a bit per pattern that can still
    end. ``resets`` marks bytes after which every state is the start again: no
    match spans them.
    """

    step: np.ndarray
    byte_class: np.ndarray
    found: np.ndarray
    able: np.ndarray
    resets: np.ndarray


class _Nfa:
    """States with byte-set edges and empty edges; ``backward`` turns the patterns round."""

    def __init__(self, backward: bool):
        self.backward = backward
        self.edges: list[list[tuple[frozenset, int]]] = []
        self.empty: list[list[int]] = []

    def state(self) -> int:
        self.edges.append([])
        self.empty.append([])
        return len(self.edges) - 1

    def add(self, tree, at: int, any_case: bool) -> int:
        """Append a parsed pattern behind ``at``; returns its last state."""
        for op, value in reversed(tree) if self.backward else tree:
            if op in (ops.LITERAL, ops.IN):
                chars = _chars([(op, value)] if op is ops.LITERAL else value, any_case)
                self.edges[at].append((chars, end := self.state()))
                at = end
            elif op is ops.SUBPATTERN:
                at = self.add(value[3], at, any_case)
            elif op is ops.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.empty[self.add(branch, self._after(at), any_case)].append(end)
                at = end
            elif op is ops.MAX_REPEAT:
                least, most, body = value
                for _ in range(least):
                    at = self.add(body, at, any_case)
                if most is ops.MAXREPEAT:
                    loop = self._after(at)
                    self.empty[self.add(body, loop, any_case)].append(loop)
                    at = self._after(loop)
                else:
                    end = self.state()
                    self.empty[at].append(end)
                    for _ in range(most - least):
                        at = self.add(body, at, any_case)
                        self.empty[at].append(end)
                    at = end
            else:
                raise ValueError(f"{op} is not supported in a search pattern")
        return at

    def _after(self, at: int) -> int:
        self.empty[at].append(new := self.state())
        return new

    def closure(self, start: int) -> int:
        """All states reached without a byte, as bits."""
        seen, todo = {start}, [start]
        while todo:
            for x in self.empty[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return sum(1 << x for x in seen)


def _chars(items, any_case: bool) -> frozenset:
    chars: set[int] = set()
    for op, value in items:
        if op is ops.LITERAL:
            chars.add(value)
        elif op is ops.RANGE:
            chars.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"{op} is not supported in a character set")
    if any_case:
        chars |= {ord(chr(c).swapcase()) for c in chars if chr(c).isascii() and chr(c).isalpha()}
    return frozenset(chars)


def compile_patterns(patterns: list[tuple[str, bool]], backward: bool = False) -> Automaton:
    """The automaton for ``patterns``, each with whether letters match in either case.

    Read ``backward``, it finds matches anywhere; else only those that begin
    with the first byte read.
    """
    nfa = _Nfa(backward)
    start = nfa.state()
    ends = []
    for pattern, any_case in patterns:
        nfa.empty[start].append(own := nfa.state())
        ends.append(nfa.add(_parser.parse(pattern), own, any_case))

    sets = sorted({chars for edges in nfa.edges for chars, _ in edges}, key=sorted)
    kinds = {}
    byte_class = np.array([kinds.setdefault(tuple(b in chars for chars in sets), len(kinds)) for b in range(256)], "u1")
    closures = [nfa.closure(i) for i in range(len(nfa.edges))]
    moves = [[(kind, closures[to]) for chars, to in edges for member, kind in kinds.items() if member[sets.index(chars)]]
             for edges in nfa.edges]

    states, step = {closures[start]: 0}, []
    todo = [closures[start]]
    for now in todo:  # grows while new states are found
        following = [closures[start] if backward else 0] * len(kinds)
        rest = now
        while rest:
            bit = rest & -rest
            for kind, to in moves[bit.bit_length() - 1]:
                following[kind] |= to
            rest ^= bit
        row = []
        for x in following:
            if x not in states:
                states[x] = len(states)
                todo.append(x)
            row.append(states[x])
        step.append(row)
    table = np.array(step, "i4")
    found = np.array([sum(1 << k for k, end in enumerate(ends) if x >> end & 1) for x in states], "i8")

    # States stay together while they find the same patterns and step to states that stay together.
    group, n = np.unique(found, return_inverse=True)[1], 0
    while n != (n := group.max() + 1):
        group = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
    first = np.unique(group, return_index=True)[1]
    order = np.argsort(first, kind="stable")  # the start's group comes first
    name = np.empty(len(order), "i4")
    name[order] = np.arange(len(order))
    small, found = name[group[table[first[order]]]], found[first[order]]
    able, before = found, None
    while before is None or (able != before).any():
        before, able = able, able | np.bitwise_or.reduce(able[small], axis=1)
    return Automaton(small, byte_class, found, able, (small == 0).all(axis=0)[byte_class])


def match_starts(automaton: Automaton, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every byte, the patterns with a match that begins there, as bits; text i is ``data[offsets[i]:offsets[i + 1]]``.

    ``automaton`` reads backwards. Texts are cut where no match can pass, and
    the pieces are read side by side, one byte of each at a time. When few are
    left, these are read one after another.
    """
    starts = np.zeros(len(data), np.min_scalar_type(int(automaton.found.max())))
    if not len(data):
        return starts
    classes = automaton.byte_class[data]
    ends = np.unique(np.concatenate([offsets[1:], np.flatnonzero(automaton.resets[data]) + 1]))
    ends = ends[ends > 0]
    lengths = np.diff(ends, prepend=0)
    order = np.argsort(-lengths, kind="stable")
    last, lengths = ends[order].astype("i8") - 1, lengths[order]
    active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=lengths[0] + 1))
    width = automaton.step.shape[1]
    step = (automaton.step * width).ravel().astype("i4")
    found = np.repeat(automaton.found, width).astype(starts.dtype)
    state, done = np.zeros(len(last), "i4"), 0
    while (n := active[done]) >= SIDE_BY_SIDE:
        now = step[state[:n] + classes[last[:n] - done]]
        state[:n] = now
        hit = np.flatnonzero(found[now])
        starts[last[hit] - done] = found[now[hit]]
        done += 1
    following = step.tolist()
    for i in range(active[done]):
        first, behind = last[i] + 1 - lengths[i], last[i] + 1 - done
        states = accumulate(classes[first:behind][::-1].tobytes(), lambda now, kind: following[now + kind], initial=int(state[i]))
        starts[first:behind] = found[np.fromiter(states, "i4", behind - first + 1)[:0:-1]]
    return starts


def longest_matches(automaton: Automaton, number: int, data: np.ndarray, offsets: np.ndarray,
                    starts: np.ndarray) -> list[tuple[int, int, int]]:
    """Leftmost longest matches of one pattern that do not overlap: first byte, end of the shortest match there, end.

    ``automaton`` reads forwards, from ``starts`` (ascending) only.
    """
    width, bit = automaton.step.shape[1], 1 << number
    step = (automaton.step * width).ravel().tolist()
    found, able = ((np.repeat(x, width) & bit > 0).tolist() for x in (automaton.found, automaton.able))
    classes = memoryview(automaton.byte_class[data])
    text_ends = offsets[np.searchsorted(offsets, starts, side="right")].tolist()
    matches, free = [], 0
    for start, text_end in zip(starts.tolist(), text_ends):
        if start < free:
            continue
        now, shortest, end = 0, 0, 0
        for at, kind in enumerate(classes[start:text_end], start + 1):
            now = step[now + kind]
            if found[now]:
                shortest, end = shortest or at, at
            elif not able[now]:
                break
        if end:
            matches.append((start, shortest, end))
            free = end
    return matches
