"""Column expressions for text: line splitting, word tokens and visibility of file paths.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at "\r\n", "\n" or a lone "\r"; "\r\n" is tried first so it counts once.
ANY_LINE_BREAK = r"\r\n|\n|\r"
# Tick files end their lines with "\n" or "\r\n" only; a lone "\r" is data there.
NEWLINE_BREAK = r"\r?\n"
# After lower-casing, a word is a run of ASCII letters, digits and underscores.
NON_WORD = "[^a-z0-9_]+"
# A path component starting with "." or "_" marks a hidden, in-progress or staging file.
HIDDEN_COMPONENT = r"(^|/)[._]"


def lines_of(text: Column | str, breaks: str = ANY_LINE_BREAK) -> Column:
    """Array of the lines of `text`.

    A final line ending adds no line, so "a\\n" is one line and "" is none, while "\\n" is one
    empty line. A null text gives null, which explodes to no rows.
    """
    parts = F.split(text, breaks, -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def word_pieces(text: Column | str) -> Column:
    """Lower-cased text cut at every character outside ASCII a-z, 0-9 and "_".

    Spark lower-cases by locale-free Unicode rules, so "İ" becomes "i" plus a combining dot and the
    Kelvin sign becomes "k". The array may hold one empty piece at each end; callers drop them.
    """
    return F.split(F.lower(text), NON_WORD, -1)


def is_visible(rel_path: Column | str) -> Column:
    """True when no component of a relative path starts with "." or "_"."""
    path = F.col(rel_path) if isinstance(rel_path, str) else rel_path
    return ~path.rlike(HIDDEN_COMPONENT)


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made of spaces and tabs only."""
    value = F.col(line) if isinstance(line, str) else line
    return value.rlike(r"^[ \t]*\z")
