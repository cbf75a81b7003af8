"""Find credentials in texts.

All rules are compiled into one automaton, which reads every text once, from
its end, and marks where a match of any rule begins. From there the rules are
read forwards to find where the match ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.automaton import compile_patterns, longest_matches, match_starts
from tripledger.llm.words import utf8_buffers


@dataclass(frozen=True)
class Rule:
    """A kind of secret: ``pattern`` gives its spans.

    A span counts if the run of characters that ends it has ``least`` of them:
    those from the end of the shortest match on. Every match of ``pattern``
    begins with one of ``trigger``.
    """

    kind: str
    pattern: str
    trigger: str
    least: int = 1
    any_case: bool = False


_NAMED = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""

#: Assigned secrets, cloud access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", _NAMED + r"[A-Za-z0-9+/_.=-]+", _NAMED + r"[A-Za-z0-9+/_.=-]", 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]", 14),
    Rule("hex", r"[0-9a-f]{16,}", r"[0-9a-f]{16}"),
)

#: Credentials with a format of their own.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repo_token", r"gh[opsu]_[A-Za-z0-9]{36,}", r"gh[opsu]_[A-Za-z0-9]"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", r"xox[abprs]-[A-Za-z0-9-]"),
)

SPAN = "struct<kind:string,start:long,end:long>"
SCAN_BYTES = 2_000_000


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """Every document's ``spans``: kind, start and end (exclusive) in code points.

    Spans are ordered by start, then by the order of the rules; those of one
    rule do not overlap. A null or empty text has none. Repeated rows and rows
    without an id are scanned like any other, an empty table gives an empty one,
    and other columns are not read. Time grows with the length of a text.
    """
    backward = compile_patterns([(rule.trigger, rule.any_case) for rule in rules], backward=True)
    forward = compile_patterns([(rule.pattern, rule.any_case) for rule in rules])

    def spans_of(data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        starts = match_starts(backward, data, offsets)
        found = []
        for i, rule in enumerate(rules):
            if len(at := np.flatnonzero(starts >> i & 1)):
                found += [(start, i, end) for start, shortest, end in longest_matches(forward, i, data, offsets, at)
                          if end - shortest + 1 >= rule.least]
        spans: list[list[dict]] = [[] for _ in offsets[1:]]
        if found:
            first, number, end = np.array(sorted(found)).T
            points = np.cumsum(np.append(0, data & 0xC0 != 0x80), dtype="i8")
            text = np.searchsorted(offsets, first, side="right") - 1
            for i, rule, a, b in zip(text.tolist(), number.tolist(), (points[first] - points[offsets[text]]).tolist(),
                                     (points[end] - points[offsets[text]]).tolist()):
                spans[i].append({"kind": rules[rule].kind, "start": a, "end": b})
        return spans

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            data, offsets = utf8_buffers(batch["text"])
            spans, first = [], 0
            while first < len(batch):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SCAN_BYTES, side="right")) - 1)
                spans += spans_of(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
                first = last
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(
        search, f"doc_id long, spans array<{SPAN}>")
