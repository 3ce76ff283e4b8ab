"""Substring matching of exchange codes inside unit IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mentions(text: Column | str, code: Column | str) -> Column:
    """Whether ``text`` contains ``code`` as a literal substring, ignoring case.

    The code is taken literally: ``%`` and ``_`` are ordinary characters. A code that
    lies inside a longer one matches it too (``NYSE`` is inside ``NYSEX``).
    """
    code_col = F.lit(code) if isinstance(code, str) else code
    return F.lower(_col(text)).contains(F.lower(code_col))
