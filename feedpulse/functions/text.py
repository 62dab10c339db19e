"""Text expressions for the edit feed: character filtering, the edit-line
pattern and the comment predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One edit line after filtering. Groups 1, 3, 4 and 5 are page, diff url,
# username and comment; group 2 (flags) and the size are checked only.
EDIT_PATTERN = r"^14\[\[07(.*?)14\]\]4 (\S*)10 02(\S+) 5\* 03(.*?) 5\* \([+-]?\d+\) 10(.*)$"

# The same with the size as a group of its own, the fifth.
SIZED_EDIT_PATTERN = EDIT_PATTERN.replace(r"\([+-]?\d+\)", r"\(([+-]?\d+)\)")

# A log action after filtering: type, action, username and details.
LOG_PATTERN = r"^14\[\[07Special:Log/([^ ]+?)14\]\]4 ([^ ]*)10 02 5\* 03(.*?) 5\* +10(.*)$"

# Characters deleted before matching: everything outside U+0020..U+007F, or,
# when non-ASCII text is kept, only the control characters.
ASCII_ONLY_DELETE = r"[^\x20-\x7F]"
CONTROL_DELETE = r"[\x00-\x1F\x7F]"

# Separator used to carry the matched groups in one string. Both filters
# delete it, so it can never occur inside a group.
_SEP = "\u0001"


def filter_characters(message, ascii_only: bool = True) -> Column:
    c = F.col(message) if isinstance(message, str) else message
    return F.regexp_replace(c, ASCII_ONLY_DELETE if ascii_only else CONTROL_DELETE, "")


def edit_fields(message, ascii_only: bool = True) -> Column:
    """Array ``["", page, diff, username, comment]`` when the filtered line
    matches the whole edit pattern, else the filtered line without separators.

    One regex pass captures all groups at once (a replace whose template joins
    the groups with a separator), instead of one extract per field.
    """
    return _matched_groups(message, ascii_only, EDIT_PATTERN, [1, 3, 4, 5])


def detailed_edit_fields(message, ascii_only: bool = True) -> Column:
    """Like :func:`edit_fields`, followed by the flags and the signed size."""
    return _matched_groups(message, ascii_only, SIZED_EDIT_PATTERN, [1, 3, 4, 6, 2, 5])


def log_fields(message) -> Column:
    """Array ``["", log type, action, username, details]`` of a log action, non-ASCII
    letters kept; of any other line an array of another size."""
    return _matched_groups(message, False, LOG_PATTERN, [1, 2, 3, 4])


def _matched_groups(message, ascii_only: bool, pattern: str, groups: list[int]) -> Column:
    cleaned = filter_characters(message, ascii_only)
    template = _SEP + _SEP.join(f"${g}" for g in groups)
    # DOTALL: `.` must also cross U+0085/U+2028/U+2029 kept in non-ASCII mode.
    return F.split(F.regexp_replace(cleaned, "(?s)" + pattern, template), _SEP)


def is_edit(fields: Column) -> Column:
    """True when ``edit_fields`` matched (its first element is the empty
    string before the leading separator, and it has all five parts)."""
    return F.size(fields) == 5


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only, leaving other characters as they are."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def is_english_channel(channel) -> Column:
    """English-language channels and the shared data channel, case-sensitive."""
    c = F.col(channel) if isinstance(channel, str) else channel
    return c.startswith("en.") | (c == F.lit("wikidata.wikipedia"))


def is_vandalism_revert_comment(comment) -> Column:
    """The trimmed, lower-cased comment announces a vandalism revert."""
    c = F.col(comment) if isinstance(comment, str) else comment
    norm = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    return norm.startswith("reverting possible vandalism") | (
        norm.startswith("undid revision") & norm.contains("vandalism")
    )


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF, FF, VT)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")
