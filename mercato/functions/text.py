"""Text normalisation for keys that people typed: cities, states, statuses.

Accents are removed as Unicode decomposition does it (decompose, drop the
combining marks).  Spark has no Unicode normaliser, so the mapping is derived
once from Python's ``unicodedata`` for every character whose decomposition
leaves exactly one base character, and applied JVM-side with ``translate``;
stray combining marks are deleted by the same call.  Characters whose
decomposition leaves several base characters (a few dozen ligature-like
compatibility letters, none used in Portuguese) are left as they are.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters covered by the accent folding: Latin, Greek, Cyrillic and the
# Latin Extended Additional block, plus all combining marks below U+3000.
_FOLD_RANGES = ((0x00C0, 0x0590), (0x1E00, 0x2000))
_MARK_RANGE = (0x0300, 0x3000)


@lru_cache(maxsize=1)
def accent_fold_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``: accented letters map to their
    base letter, combining marks (beyond the target's length) are deleted."""
    sources, targets = [], []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi):
            ch = chr(cp)
            if unicodedata.combining(ch):
                continue
            base = "".join(c for c in unicodedata.normalize("NFD", ch) if not unicodedata.combining(c))
            if base != ch and len(base) == 1:
                sources.append(ch)
                targets.append(base)
    marks = [chr(cp) for cp in range(*_MARK_RANGE) if unicodedata.combining(chr(cp))]
    return "".join(sources) + "".join(marks), "".join(targets)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_accents(text: Column | str) -> Column:
    src, dst = accent_fold_table()
    return F.translate(_col(text), src, dst)


def squash_spaces(text: Column | str) -> Column:
    """Trim and collapse every run of (Unicode) white space to one space."""
    return F.trim(F.regexp_replace(_col(text), r"(?U)\s+", " "))


def empty_as_null(text: Column) -> Column:
    return F.when(text != "", text)


def clean_city(text: Column | str) -> Column:
    """City key: trimmed, white-space runs as one space, lower-cased, accents
    removed; empty text becomes NULL."""
    return empty_as_null(strip_accents(F.lower(squash_spaces(text))))


def clean_state(text: Column | str) -> Column:
    """State key: trimmed and upper-cased; empty text becomes NULL."""
    return empty_as_null(F.upper(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", "")))


def clean_status(text: Column | str) -> Column:
    """Order status trimmed of white space and lower-cased (NULL stays NULL)."""
    return F.lower(F.regexp_replace(_col(text), r"(?U)^\s+|\s+$", ""))


def is_blank(text: Column | str) -> Column:
    """Non-NULL text that is empty or white space only."""
    return _col(text).rlike(r"^(?U)\s*$")
