"""Unicode property lookup tables indexed by code point, built from Arrow's Unicode data."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.batches import Texts, cut

# Python and Arrow treat these four separators as whitespace; Unicode does not.
_NOT_WHITE_SPACE = slice(0x1C, 0x20)
_SURROGATES = slice(0xD800, 0xE000)


def _all_characters() -> pa.Array:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = 0xFFFD
    raw = code_points.tobytes().decode("utf-32-le").encode()
    _, starts = Texts(raw, np.array([0, len(raw)])).code_points()
    return cut(raw, np.append(starts, len(raw))).cast(pa.large_string())


def letters() -> np.ndarray:
    """Return a boolean mask of the code points in general category L."""
    return pc.utf8_is_alpha(_all_characters()).to_numpy(zero_copy_only=False)


def numbers() -> np.ndarray:
    """Return a boolean mask of the code points in general category N."""
    return pc.utf8_is_numeric(_all_characters()).to_numpy(zero_copy_only=False)


def white_space() -> np.ndarray:
    """Return a boolean mask of the code points with the White_Space property."""
    is_whitespace = (
        pc.utf8_is_space(_all_characters()).to_numpy(zero_copy_only=False).copy()
    )
    is_whitespace[_NOT_WHITE_SPACE] = False
    return is_whitespace


def lower_case() -> np.ndarray:
    """Return the simple lowercase mapping of each code point."""
    return Texts.of(pc.utf8_lower(_all_characters())).code_points()[0]
