"""Text cleaning expressions.  All are native ``Column`` expressions, so they
run inside whole-stage code generation with no Python on the hot path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carryover.functions._util import col_of

# C0 control characters except tab (U+0009), line feed (U+000A) and carriage
# return (U+000D).  DEL (U+007F) is not removed.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"

# Characters a Windows-874 (TIS-620 superset) column can hold:
# U+0000-U+007F, U+00A0, U+0E01-U+0E3A, U+0E3F-U+0E5B, U+2013, U+2014,
# U+2018, U+2019, U+201C, U+201D, U+2022, U+2026 and U+20AC.
WINDOWS_874_CLASS = (
    r"\x{0000}-\x{007F}\x{00A0}\x{0E01}-\x{0E3A}\x{0E3F}-\x{0E5B}"
    r"\x{2013}\x{2014}\x{2018}\x{2019}\x{201C}\x{201D}\x{2022}\x{2026}\x{20AC}"
)

CHARSET_CLASSES = {
    "windows-874": WINDOWS_874_CLASS,
    "tis-620": WINDOWS_874_CLASS,
}

# Java pattern for "empty or only white space", with Unicode white space.
BLANK = r"(?U)\A\s*\z"


def strip_control(c) -> Column:
    """Remove U+0000-U+001F except tab, LF and CR; NULL stays NULL."""
    return F.regexp_replace(col_of(c), CONTROL_CHARS, "")


def restrict_charset(c, charset: str = "windows-874") -> Column:
    """Drop every character the target character set cannot hold."""
    allowed = CHARSET_CLASSES.get(charset.lower())
    if allowed is None:
        return col_of(c)
    return F.regexp_replace(col_of(c), f"[^{allowed}]", "")


def fit_length(c, n: int) -> Column:
    """Keep the first ``n`` code points."""
    return F.substring(col_of(c), 1, n)


def clean_text(c, length: int | None = None, charset: str | None = None) -> Column:
    """The per-column cleaning of a load: control characters, charset, length."""
    out = strip_control(c)
    if charset:
        out = restrict_charset(out, charset)
    if length:
        out = fit_length(out, length)
    return out


def is_blank(c) -> Column:
    """True for NULL, '' or only (Unicode) white space."""
    x = col_of(c)
    return x.isNull() | x.rlike(BLANK)


def trim_white_space(c) -> Column:
    """Without (Unicode) white space at either end."""
    return F.regexp_replace(col_of(c), r"(?U)\A\s+|\s+\z", "")


def default_if_empty(c, default: str) -> Column:
    """Replace NULL or whitespace-only values by ``default``."""
    x = col_of(c)
    return F.when(is_blank(x), F.lit(default)).otherwise(x)


def first_non_empty(*cols) -> Column:
    """The first value that is neither NULL nor ''; spaces count as present."""
    return F.coalesce(*[F.nullif(col_of(c), F.lit("")) for c in cols])


def concat_key(*cols) -> Column:
    """Concatenate with no separator, leaving NULL parts out ('' if all NULL)."""
    return F.concat_ws("", *[col_of(c) for c in cols])


def escape_free_text(c) -> Column:
    """Quotes to a space, '&' to ' and ', '<' and '>' to Thai words."""
    out = F.regexp_replace(col_of(c), "['\"]", " ")
    out = F.replace(out, F.lit("&"), F.lit(" and "))
    # "less than" and "more than" in Thai.
    out = F.replace(out, F.lit("<"), F.lit("น้อยกว่า"))
    return F.replace(out, F.lit(">"), F.lit("มากกว่า"))


def normalize_icd10(c) -> Column:
    """Spaces trimmed at both ends, every '.' removed; case kept."""
    return F.replace(F.trim(col_of(c)), F.lit("."), F.lit(""))


def pad_code(c, width: int = 2) -> Column:
    """Status codes: trimmed, left-padded with '0', blank as NULL."""
    t = F.trim(col_of(c))
    return F.when(t == "", F.lit(None)).otherwise(F.lpad(t, width, "0"))


def strip_leading_zeros(c) -> Column:
    return F.regexp_replace(col_of(c), "^0+", "")
