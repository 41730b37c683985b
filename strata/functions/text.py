"""Text cleaning that matches what a spreadsheet user means by "empty".

Spark's ``trim`` removes only ASCII spaces, while hand-typed sheets carry
tabs, no-break spaces and other Unicode blanks. These helpers use an
explicit character class so that the JVM regex engine and other engines
(for example DuckDB in tests) agree on every character.
"""

from __future__ import annotations

import hashlib
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when stripping a cell: the characters for
# which Python's str.isspace() is true (ASCII controls \t \n \v \f \r, the
# file/group/record/unit separators \x1c-\x1f, space, NEL, no-break space,
# Ogham space mark, the U+2000..U+200A spaces, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space).
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)

# Characters up to U+0020 (controls and the space), which number and date
# conversions ignore around a value.
CONTROL_CLASS = "[\\x00-\\x20]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim(c: Column, chars: str) -> Column:
    """Remove a class of characters at both ends. Few cells have any there, and a search costs a fraction of a replacement."""
    return F.when(c.rlike(rf"^{chars}|{chars}\z"), F.regexp_replace(c, rf"^{chars}+|{chars}+\z", "")).otherwise(c)


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; NULL stays NULL."""
    return _trim(_col(c), WHITESPACE_CLASS)


def blank(c: Column | str) -> Column:
    """True when a value is NULL, empty, or only Unicode whitespace.

    Most values begin with a visible ASCII character. Two comparisons tell, at
    a fraction of the cost of a search.
    """
    c, other = _col(c), WHITESPACE_CLASS.replace("[", "[^", 1)
    visible = (c >= F.lit("!")) & (c < F.lit("\x7f"))
    return F.coalesce(~(visible | c.rlike(other)), F.lit(True))


def trim_controls(c: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020."""
    return _trim(_col(c), CONTROL_CLASS)


def ascii_digits(c: Column | str) -> Column:
    """Write decimal digits of any script as 0 to 9."""
    digits = [d for d in map(chr, range(128, sys.maxunicode + 1)) if unicodedata.category(d) == "Nd"]
    plain = F.translate(_col(c), "".join(digits), "".join(str(unicodedata.digit(d)) for d in digits))
    return F.when(_col(c).rlike(r"[^\x00-\x7F]"), plain).otherwise(_col(c))


def pseudonym(c: Column | str, secret: str) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hex; NULL stays NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(_col(c), "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)
