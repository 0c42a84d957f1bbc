"""Text cleaning of keys and decoded values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that stand for a missing value in decoded responses.
NULL_TOKENS: tuple[str, ...] = ("", "NULL", "null")

# White space as Python's str.isspace() sees it: Unicode White_Space plus the
# information separators U+001C to U+001F, which Java's \s leaves out.
_SPACE_CLASS = r"[\s\x{1c}-\x{1f}]"
_BLANK = r"(?U)^" + _SPACE_CLASS + r"*$"
_EDGE_SPACE = r"(?U)^" + _SPACE_CLASS + r"+|" + _SPACE_CLASS + r"+$"


def is_blank(c: Column) -> Column:
    """True for empty or white-space-only text (spaces, tabs, line breaks, Unicode spaces)."""
    return c.rlike(_BLANK)


def is_null_token(c: Column) -> Column:
    """True for exactly '', 'NULL' or 'null'."""
    return c.isin(*NULL_TOKENS)


def null_token_to_null(c: Column) -> Column:
    """'', 'NULL' and 'null' become NULL; 'Null', ' NULL ' and blanks are kept."""
    return F.when(~is_null_token(c), c)


def blank_to_null(c: Column) -> Column:
    """Empty or white-space-only text becomes NULL; other text is kept exactly."""
    return F.when(~is_blank(c), c)


def clean_key(c: Column) -> Column:
    """Key cleaning before a write: null tokens and blank text become NULL."""
    return F.when(~(is_null_token(c) | is_blank(c)), c)


def strip_space(c: Column) -> Column:
    """Strip white space (as Python's str.strip() does) from both ends."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


# The same rules in DuckDB SQL (RE2 has no Unicode \s), for reference queries.
SQL_SPACE_CLASS = r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SQL_BLANK = "regexp_full_match(COL, '" + SQL_SPACE_CLASS + "*')"


def sql_clean_key(col: str) -> str:
    """DuckDB expression: NULL for null tokens and blank text, else ``col``."""
    blank = SQL_BLANK.replace("COL", col)
    return f"CASE WHEN {col} IN ('', 'NULL', 'null') OR {blank} THEN NULL ELSE {col} END"


def sql_strip(col: str) -> str:
    """DuckDB expression stripping white space from both ends of ``col``."""
    return f"regexp_replace({col}, '^{SQL_SPACE_CLASS}+|{SQL_SPACE_CLASS}+$', '', 'g')"
