"""Month-range arguments of the monthly jobs, such as ``'1-3'``."""

from __future__ import annotations

import re
from dataclasses import dataclass

_RANGE = re.compile(r"^\s*(\d+)\s*-\s*(\d+)\s*$")


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months within one year."""

    start: int
    end: int

    @property
    def months(self) -> list[int]:
        return list(range(self.start, self.end + 1))


def parse_month_range(text: str) -> MonthRange:
    """Validate ``'start-end'`` and return the inclusive range.

    Raises ``ValueError`` for a malformed text, for months outside 1 to 12
    (checked before order), and for a start after the end. Jobs call this
    before they write anything.
    """
    m = _RANGE.match(text or "")
    if m is None:
        raise ValueError(
            f"invalid month range {text!r}: expected the form 'start-end', such as '1-3'"
        )
    start, end = int(m.group(1)), int(m.group(2))
    if not (1 <= start <= 12 and 1 <= end <= 12):
        raise ValueError(f"invalid month range {text!r}: months must lie between 1 and 12")
    if end < start:
        raise ValueError(f"invalid month range {text!r}: the start month is after the end month")
    return MonthRange(start, end)
