"""Paging arguments as loosely given by callers.

``limit`` and ``offset`` may arrive as text. Each uses its leading integer
(optional white space and sign, then ASCII digits), so ``'10abc'`` is 10 and
``'1e3'`` is 1. An unparseable limit is 50, otherwise it is clamped to 1..500;
an unparseable offset is 0, otherwise it is at least 0.
"""

from __future__ import annotations

import re

DEFAULT_LIMIT = 50
MAX_LIMIT = 500

_LEADING_INT = re.compile(r"[ \t\n\r\f\v]*([+-]?[0-9]+)")


def leading_int(value) -> int | None:
    """The integer a text starts with, or None when it starts with none."""
    if value is None or isinstance(value, bool):
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, float):
        return int(value) if value == value and abs(value) != float("inf") else None
    m = _LEADING_INT.match(str(value))
    return int(m.group(1)) if m else None


def page_bounds(limit=None, offset=None) -> tuple[int, int]:
    """Clamp loosely given paging arguments to (limit, offset)."""
    n = leading_int(limit)
    o = leading_int(offset)
    n = DEFAULT_LIMIT if n is None else min(MAX_LIMIT, max(1, n))
    o = 0 if o is None else max(0, o)
    return n, o
