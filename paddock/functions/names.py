"""Name handling.

A *name key* is how the warehouse compares hand-typed and delivered names: the
text with blanks trimmed at both ends and case ignored.  Accents and Unicode
normal forms count as written.  This mirrors a case-insensitive collation that
ignores trailing blanks, extended to leading blanks typed by hand.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def name_key(col: str | Column) -> Column:
    """Trimmed of blanks at both ends, lower case."""
    return F.lower(F.trim(_c(col)))


def full_name(forename: str | Column, surname: str | Column) -> Column:
    """Forename, one blank, surname; a NULL part counts as empty text, so the result is never NULL."""
    return F.concat(F.coalesce(_c(forename), F.lit("")), F.lit(" "), F.coalesce(_c(surname), F.lit("")))


def is_blank(col: str | Column) -> Column:
    """NULL, or empty once trimmed."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == "")


def is_team_placeholder(col: str | Column) -> Column:
    """Placeholders typed for "no team": NULL, empty text, or the text 'Null' in any case."""
    c = _c(col)
    return c.isNull() | (F.trim(c) == "") | (name_key(c) == "null")


def replace_text(col: str | Column, old: str, new: str) -> Column:
    """``new`` wherever ``old`` stands in the text, case ignored. Both are plain text, not patterns; an empty ``old`` stands nowhere."""
    if not old:
        return _c(col)
    return F.regexp_replace(_c(col), F.lit("(?iu)" + re.escape(old)), F.lit(new.replace("\\", "\\\\").replace("$", "\\$")))
