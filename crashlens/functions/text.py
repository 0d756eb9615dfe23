"""Text expressions built from Spark's JVM string functions.

Python's ``str.strip()`` removes every Unicode white-space character, while
Spark's ``trim`` removes only the ASCII space, so stripping is written as an
anchored regular expression over an explicit character class.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: tab, line feed, vertical tab, form
# feed, carriage return, the four ASCII separators 0x1C-0x1F, space, next line,
# no-break space, ogham space, the en quad .. hair space block, line and
# paragraph separators, narrow no-break space, medium mathematical space and
# ideographic space.
UNICODE_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_EDGE_SPACE = f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"
_INNER_SPACE = f"{UNICODE_SPACE_CLASS}+"

# Text values that count as missing when landed data is read; these are the
# tokens a pandas CSV reader turns into NaN by default.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def squeeze_space(c: Column | str) -> Column:
    """Strip both ends and collapse inner runs of white space to one space."""
    return F.regexp_replace(strip_space(c), _INNER_SPACE, " ")


def normalize_text(c: Column | str) -> Column:
    """Strip Unicode white space and lower-case."""
    return F.lower(strip_space(c))


def fold_street(c: Column | str) -> Column:
    """Street key: squeezed white space, upper case, empty text as null."""
    s = F.upper(squeeze_space(c))
    return F.when(s != "", s)


def fold_vehicle(c: Column | str) -> Column:
    """Vehicle type key: squeezed white space, lower case, empty text as null."""
    s = F.lower(squeeze_space(c))
    return F.when(s != "", s)


def null_tokens(c: Column | str, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Exact, case-sensitive match against the missing-value tokens gives null."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


# Cause-text corrections applied after normalizing: a misspelling and two
# stray numeric codes that stand for no cause.
FACTOR_CORRECTIONS = {"illnes": "illness", "1": None, "80": None}


def clean_factor(
    c: Column | str,
    unspecified: str = "Unspecified",
    corrections: dict[str, str | None] | None = None,
) -> Column:
    """Cause-text rule, in order: exact ``Unspecified`` to null, strip and
    lower-case, then whole-value corrections (a correction to None blanks it)."""
    corrections = FACTOR_CORRECTIONS if corrections is None else corrections
    c = _col(c)
    norm = normalize_text(F.when(c != unspecified, c))
    out = norm
    for raw, fixed in corrections.items():
        out = F.when(norm == raw, F.lit(fixed).cast("string")).otherwise(out)
    return out
