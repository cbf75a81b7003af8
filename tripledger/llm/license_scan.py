"""Find licence notices by templates.

A template is the wording of a notice with two kinds of markup: ``[...]`` holds
words that may be missing, and ``<n>`` stands for up to n words of any kind,
such as a name. All templates are compiled into one automaton over words. A
notice is found where the text has every mandatory word of a template in order,
with nothing between them but what the markup allows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.words import PUNCTUATION, document_of, text_parts, word_hashes

#: Names of licences, wherever they stand.
NAMES = (
    ("gpl", "GNU General Public License"),
    ("apache", "Apache License"),
    ("cc-by", "CC BY"),
    ("mit", "MIT License"),
)

#: Notices that put a text under one version of a licence, and short licences in full.
NOTICES = (
    ("gpl-2.0", """licensed under the [terms of the] GNU General Public License [as published by the Free Software
        Foundation] [either] version 2 [of the License] [or at your option any later version]"""),
    ("gpl-3.0", """licensed under the [terms of the] GNU General Public License [as published by the Free Software
        Foundation] [either] version 3 [of the License] [or at your option any later version]"""),
    ("apache-2.0", """licensed under the Apache License Version 2.0 [the License you may not use this file except in
        compliance with the License] [you may obtain a copy of the License at <12>]"""),
    ("cc-by-4.0", "licensed under [a] [the] [Creative Commons] [Attribution] CC BY 4.0 [International] [License]"),
    ("cc-by-sa-4.0", "licensed under [a] [the] [Creative Commons] CC BY-SA 4.0 [International] [License]"),
    ("cc-by-nc-4.0", "licensed under [a] [the] [Creative Commons] CC BY-NC 4.0 [International] [License]"),
    ("mit-notice", "under the [terms of the] MIT License"),
    ("mit-text", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
        PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <12> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
        IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE
        OR OTHER DEALINGS IN THE SOFTWARE"""),
    ("isc-text", """Permission to use, copy, modify, and[/or] distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies"""),
)

_ANY = object()
_PART = re.compile(r"(\[)|(\])|<(\d+)>|([^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+)")


@dataclass(frozen=True)
class WordAutomaton:
    """``step[state, code]`` is the next state, where a word's code is its place in ``words`` (sorted hashes), or the last.

    State 0 is where a template may begin and state 1 the one that leads nowhere.
    ``found[state]`` has a bit for each template that may end there.
    """

    words: np.ndarray
    step: np.ndarray
    found: np.ndarray


def _chain(template: str) -> tuple[list, list[tuple[int, int]]]:
    """A template as one word after the other, and the places between which it may jump ahead."""
    steps, jumps, begun = [], [], []
    for opens, closes, free, word in _PART.findall(template):
        if opens:
            begun.append(len(steps))
        elif closes:
            jumps.append((begun.pop(), len(steps)))
        elif free:
            end = len(steps) + int(free)
            jumps += [(at, end) for at in range(len(steps), end)]
            steps += [_ANY] * int(free)
        else:
            steps.append("".join(c.lower() if c.isascii() else c for c in word))
    return steps, jumps


def compile_templates(templates: list[str]) -> WordAutomaton:
    """One automaton that follows all ``templates`` at once."""
    steps, ahead, starts, ends = [], {}, [], {}
    for i, template in enumerate(templates):
        own, jumps = _chain(template)
        first = len(steps)
        starts.append(first)
        for a, b in jumps:
            ahead.setdefault(first + a, []).append(first + b)
        steps += [*own, None]
        ends[len(steps) - 1] = 1 << i

    def reached(places) -> frozenset:
        seen, todo = set(places), list(places)
        while todo:
            for x in ahead.get(todo.pop(), ()):
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(seen)

    words = sorted({x for x in steps if isinstance(x, str)})
    hashes = word_hashes(pa.array(words, pa.string()))[0]
    code = {words[i]: k for k, i in enumerate(np.argsort(hashes).tolist())}
    states = {reached(starts): 0, frozenset(): 1}
    table, todo = [], list(states)
    for now in todo:  # grows while new states are found
        free = {p + 1 for p in now if steps[p] is _ANY}
        following = {word: free | {p + 1 for p in now if steps[p] == word}
                     for word in {steps[p] for p in now} if isinstance(word, str)}
        named = {None: reached(free)} | {word: reached(to) for word, to in following.items()}
        for to in named.values():
            if to not in states:
                states[to] = len(states)
                todo.append(to)
        row = np.full(len(words) + 1, states[named.pop(None)], "i4")
        for word, to in named.items():
            row[code[word]] = states[to]
        table.append(row)
    found = [sum(ends.get(p, 0) for p in state) for state in states]
    return WordAutomaton(np.sort(hashes), np.array(table), np.array(found, "i8"))


def match(automaton: WordAutomaton, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The templates found in the texts whose words are ``words[bounds[i]:bounds[i + 1]]``.

    Returns first word, end and number of each match, in the order of the
    words. A template that may end at several words from one start ends at the last.
    """
    place = np.minimum(np.searchsorted(automaton.words, words), len(automaton.words) - 1)
    code = np.where(automaton.words[place] == words, place, len(automaton.words))
    start = np.flatnonzero(automaton.step[0][code] != 1)
    stop = bounds[1:][document_of(bounds)[start]]
    state, at, events = np.zeros(len(start), "i4"), start, []
    while len(start):
        state = automaton.step[state, code[at]]
        at = at + 1
        hit = np.flatnonzero(automaton.found[state])
        bits = automaton.found[state[hit]]
        for i in range(int(bits.max(initial=0)).bit_length()):
            own = hit[(bits >> i & 1) > 0]
            events.append((start[own], at[own], np.full(len(own), i)))
        going = (state != 1) & (at < stop)
        start, stop, state, at = start[going], stop[going], state[going], at[going]
    first, end, number = (np.concatenate(x) for x in zip(*events)) if events else [np.zeros(0, "i8")] * 3
    order = np.lexsort((end, number, first))
    first, end, number = first[order], end[order], number[order]
    last = np.append((first[1:] != first[:-1]) | (number[1:] != number[:-1]), True)[:len(first)]
    return first[last], end[last], number[last]


def find_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  templates: tuple[tuple[str, str], ...] = NAMES + NOTICES) -> DataFrame:
    """Every document's ``n_words``, ``matches`` and ``n_covered``, the words that lie in a match.

    ``templates`` are pairs of a label and a template; a match has the label,
    its first word and its end (exclusive), counted from 0. Words are runs of
    letters, digits and characters outside ASCII, and A to Z compare in lower
    case. Matches may overlap. A null or empty text has no words; repeated rows
    and rows without an id are scanned like any other; texts of any length are
    scanned whole; other columns are not read. An empty table gives an empty one.
    """
    automaton = compile_templates([template for _, template in templates])
    labels = pa.array([label for label, _ in templates])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_parts(batch):
                words, bounds = word_hashes(part["text"], lower=True, gaps=PUNCTUATION)
                first, end, number = match(automaton, words, bounds)
                change = np.zeros(len(words) + 1, "i8")
                np.add.at(change, first, 1)
                np.add.at(change, end, -1)
                covered = np.concatenate([[0], np.cumsum(np.cumsum(change[:-1]) > 0)])[bounds]
                own = bounds[:-1][document_of(bounds)[first]]
                found = pa.StructArray.from_arrays(
                    [labels.take(pa.array(number)), pa.array(first - own), pa.array(end - own)], ["label", "start", "end"])
                matches = pa.ListArray.from_arrays(pa.array(np.searchsorted(first, bounds).astype("i4")), found)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(bounds)), matches, pa.array(np.diff(covered))],
                    ["doc_id", "n_words", "matches", "n_covered"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        scan, "doc_id long, n_words long, matches array<struct<label:string,start:long,end:long>>, n_covered long")
