"""Vectorised lower-case code points of Arrow text columns, for character n-grams."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

from ledgerlake.llm.words import text_bytes

#: Stands for any run between words; no letter has this code point.
EDGE = np.uint32(1)
_LAST_CODE_POINT = 0x110000


@cache
def lower_letters() -> np.ndarray:
    """For every code point, the lower-case letter it stands for, or EDGE if it is no letter."""
    table = np.full(_LAST_CODE_POINT, EDGE, dtype=np.uint32)
    for code in range(_LAST_CODE_POINT):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def code_points(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and where each starts (one more than texts)."""
    data, offsets = text_bytes(column)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return points, heads[offsets]


def letters(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, with an EDGE before each text and one at the very end.

    Every character that is no letter becomes an EDGE.  The second array holds the
    place of each text's leading EDGE, and the place of the last one.
    """
    points, starts = code_points(column)
    texts = len(starts) - 1
    places = starts + np.arange(texts + 1)
    out = np.full(len(points) + texts + 1, EDGE, dtype=np.uint32)
    inside = np.ones(len(out), dtype=bool)
    inside[places] = False
    out[inside] = lower_letters()[points]
    return out, places
