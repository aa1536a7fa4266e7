"""Text rules used by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by ``strip``: ASCII and Unicode spaces, tabs, line breaks and the
# information separators that Python's str.strip also removes.
_EDGE_SPACE = r"^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$"

# Symbols accepted by the password strength rule, as written in the rule:
# ! @ # $ % ^ & * ( ) _ + - = [ ] { } ; : " \ | , . < > / ?
PASSWORD_SYMBOLS = '!@#$%^&*()_+-=[]{};:"\\|,.<>/?'


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip(col) -> Column:
    """Trim leading and trailing white space, tabs and Unicode spaces included.

    Spark's ``trim`` removes only the space character.
    """
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def _regex_class(chars: str) -> str:
    escaped = "".join("\\" + ch if ch in "\\[]^-" else ch for ch in chars)
    return f"[{escaped}]"


def password_strength(col) -> Column:
    """TRUE when a value has 8+ characters, a decimal digit, an ASCII lower-case letter and
    one listed symbol; NULL and empty values are FALSE. Upper case is not required."""
    c = _c(col)
    rule = (
        (F.length(c) >= 8)
        & c.rlike(r"\p{Nd}")
        & c.rlike("[a-z]")
        & c.rlike(_regex_class(PASSWORD_SYMBOLS))
    )
    return F.coalesce(rule, F.lit(False))


def email_like(col) -> Column:
    """The address rule ``%@%.%``: an ``@`` followed later by a dot."""
    return _c(col).like("%@%.%")
