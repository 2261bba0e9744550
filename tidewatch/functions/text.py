"""String expressions that stay inside Spark's code generation.

Spark's ``trim`` only removes ASCII spaces, and Java's ``\\s`` is ASCII-only unless
Unicode classes are switched on, so white space is spelled out here once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space plus the four ASCII information separators (U+001C..U+001F),
# which Python's str.strip() also removes. U+FEFF (byte-order mark) is not white space.
WHITESPACE_CLASS = r"[\s\x{1C}-\x{1F}]"
_UNICODE = "(?U)"


def strip_unicode(col: Column) -> Column:
    """Remove Unicode white space from both ends of a string."""
    return F.regexp_replace(
        col, _UNICODE + r"^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+\z", ""
    )


def regex_literal(text: str) -> str:
    """Quote a literal for a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
