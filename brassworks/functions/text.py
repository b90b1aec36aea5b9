"""Text comparison rules.

User text (codes, names, e-mails, class names) is compared the way the shop's
database compares it: ignoring case and trailing spaces, while leading spaces
count. Form input is trimmed like a browser's ``String.trim``, which removes
all white space, tabs included (Spark's ``trim`` only removes spaces).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by a browser's String.trim: ASCII white space, no-break
# space, the Unicode space separators, line and paragraph separators, BOM.
_WS = "[\\s\\u00a0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000\\ufeff]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: Column | str) -> Column:
    """Compared form of user text: lower case without trailing spaces."""
    return F.lower(F.rtrim(col_of(c)))


def js_trim(c: Column | str) -> Column:
    """Remove white space at both ends, as a browser's ``trim`` does."""
    return F.regexp_replace(col_of(c), f"^{_WS}+|{_WS}+$", "")


def is_blank(c: Column | str) -> Column:
    """True when the text is null, empty or only white space."""
    return col_of(c).isNull() | (js_trim(c) == "")


def like_pattern(search: str) -> str:
    """Turn search text into a LIKE pattern for a substring match.

    ``%`` and ``_`` keep their pattern meaning; backslashes are literal, and
    brackets have no special meaning in Spark's LIKE.
    """
    return "%" + search.replace("\\", "\\\\") + "%"
