"""Text expressions shared by the jobs.

Two kinds of trimming exist in the data. ERP text is trimmed of ASCII spaces
only (``sql_trim``), the way the database does it. Text that arrives in JSON
payloads is trimmed of every Unicode white-space character, including the
no-break space and U+FEFF (``js_trim``), the way the intake service does it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as the intake service sees it: Java's \s (ASCII space,
# tab, line breaks, vertical tab, form feed), every Unicode separator (\p{Z},
# which covers the no-break spaces, U+2000..U+200A, U+2028, U+2029, U+3000)
# and the byte-order mark U+FEFF.
_WS = r"[\s\p{Z}\x{FEFF}]"


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sql_trim(c: Column | str) -> Column:
    """Trim leading and trailing U+0020 spaces only."""
    return F.trim(col_(c))


def js_trim(c: Column | str) -> Column:
    """Trim leading and trailing Unicode white space."""
    return F.regexp_replace(col_(c), rf"^{_WS}+|{_WS}+$", "")


def clean_text(c: Column | str) -> Column:
    """Unicode-trimmed text, with blank turned into null."""
    t = js_trim(c)
    return F.when(t != "", t)


def normalize_code(c: Column | str) -> Column:
    """Trim, upper-case and turn each run of white space or hyphens into '_'."""
    t = clean_text(c)
    return F.regexp_replace(F.upper(t), rf"(?:{_WS}|-)+", "_")


def match_key(c: Column | str) -> Column:
    """Comparison form of ERP text: upper-cased, trailing spaces removed."""
    return F.upper(F.rtrim(col_(c)))


def dup_part(c: Column | str) -> Column:
    """One part of the duplicate-invoice key: Unicode-trimmed, upper-cased, blank as null."""
    return F.upper(clean_text(c))


def left(c: Column | str, n: int) -> Column:
    """First ``n`` characters, null stays null."""
    return F.substring(col_(c), 1, n)
