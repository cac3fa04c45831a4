"""Text column functions.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.  Only Unicode composition, which Spark lacks,
calls Python, and only with the few values that need it.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cupstats.functions._util import ColumnOrName, col

# Characters that ICU word segmentation keeps inside a word when they sit
# between two letters or digits (its MidLetter, MidNumLet, MidNum and
# ExtendNumLet classes, minus the apostrophes U+0027 and U+2019, which should
# stay inside a word).  Title casing treats each of them as a word separator.
WORD_JOINERS = (
    "\u003a\u00b7\u0387\u055f\u05f4\u2027\ufe13\ufe55\uff1a"  # MidLetter
    "\u002e\u2018\u2024\ufe52\uff07\uff0e"  # MidNumLet
    "\u002c\u003b\u037e\u0589\u060c\u060d\u066c\u07f8\u2044"
    "\ufe10\ufe14\ufe50\ufe54\uff0c\uff1b"  # MidNum
    "\u005f\u202f\u203f\u2040\u2054\ufe33\ufe34\ufe4d\ufe4e\ufe4f\uff3f"  # ExtendNumLet
)

# A noncharacter that ICU never joins to a neighbour; inserted before each
# word joiner so the joiner starts a new segment, then removed again.
_BREAK = "\uffff"

# Trailing parenthesised suffix of a coach name, from the leftmost white space
# followed by "(" to a ")" that ends the value: "VAN DAM Kim (ZED)".
PAREN_SUFFIX = r"(?sU)\s\(.+\)\z"

# Longest prefix followed by one white-space character and "win".
BEFORE_WIN = r"(?sU)^(.+)\swin"


def blank_to_null(c: ColumnOrName) -> Column:
    """Trim leading and trailing spaces; an empty result becomes NULL.

    This is how a spreadsheet reader presents typed cells: ``' A '`` is ``A``
    and ``''`` or ``'  '`` is a missing value.
    """
    return F.nullif(F.trim(col(c)), F.lit(""))


def single_spaced(c: ColumnOrName) -> Column:
    """Make each run of white space, no-break spaces included, one space; trim; an empty result becomes NULL."""
    return F.nullif(F.trim(F.regexp_replace(col(c), r"(?U)\s+", " ")), F.lit(""))


@F.pandas_udf(T.StringType())
def _compose(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v), na_action="ignore")


def composed(c: ColumnOrName) -> Column:
    """Composed Unicode (NFC), so that an accented letter is one character however it was typed.

    Text below U+0300, the first combining mark, is composed as it is and is not
    sent to Python.
    """
    value = col(c)
    return F.coalesce(_compose(F.when(value.rlike(r"[^\x{0000}-\x{02FF}]"), value)), value)


def title_case(c: ColumnOrName) -> Column:
    """Title-case text on Unicode word boundaries.

    A word is a run of letters, digits and combining marks; an apostrophe
    between two letters stays inside the word, every other character separates
    words.  ``JEAN-LUC MOREL`` gives ``Jean-Luc Morel``, ``O'HARA`` gives
    ``O'hara`` and ``émile de SOUZA`` gives ``Émile De Souza``.  Case mapping
    is Unicode's (ICU), evaluated on the JVM.
    """
    value = col(c)
    # Text without word joiners (nothing to delete) goes straight to ICU.
    no_joiners = F.translate(value, WORD_JOINERS, "") == value
    guarded = F.regexp_replace(value, "([" + WORD_JOINERS + "])", _BREAK + "$1")
    return F.when(no_joiners, _icu_initcap(value)).otherwise(
        F.regexp_replace(_icu_initcap(guarded), _BREAK, ""))


def _icu_initcap(c: Column) -> Column:
    return F.collate(F.initcap(F.collate(c, "UNICODE")), "UTF8_BINARY")


def remove_paren_suffix(c: ColumnOrName) -> Column:
    """Drop a trailing ``" (...)"`` suffix: ``A (x) B (y)`` becomes ``A``."""
    return F.regexp_replace(col(c), PAREN_SUFFIX, "")


def regex_capture(c: ColumnOrName, pattern: str, group: int = 1) -> Column:
    """Capture group ``group`` of the first match, or NULL when nothing matches.

    ``regexp_extract`` alone returns an empty string without a match, which
    would be indistinguishable from an empty capture.
    """
    value = col(c)
    return F.when(value.rlike(pattern), F.regexp_extract(value, pattern, group))


def text_before_win(c: ColumnOrName) -> Column:
    """The team named in a win-conditions text: ``A win on penalties`` gives ``A``."""
    return regex_capture(c, BEFORE_WIN)


def concat_strict(sep: str, *cols: ColumnOrName) -> Column:
    """Join values with ``sep``; any NULL part makes the result NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_as_text(col(c)))
    return F.concat(*parts)


def concat_na(sep: str, *cols: ColumnOrName) -> Column:
    """Join values with ``sep``, writing a NULL part as ``NA``; never NULL."""
    return F.concat_ws(sep, *[F.coalesce(_as_text(col(c)), F.lit("NA")) for c in cols])


def format_template(template: str, c: ColumnOrName) -> Column:
    """Insert a value into a ``%s`` template, writing NULL as ``NA``."""
    prefix, _, suffix = template.partition("%s")
    return F.concat(F.lit(prefix), F.coalesce(_as_text(col(c)), F.lit("NA")), F.lit(suffix))


def starts_with(c: ColumnOrName, prefix: str) -> Column:
    """Case-sensitive prefix test; NULL input gives NULL."""
    return col(c).startswith(prefix)


# A decimal number: optional sign, digits with at most one decimal point,
# optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def to_number(c: ColumnOrName) -> Column:
    """Read trimmed text as a double; anything that is not a decimal number is NULL.

    The dot is a decimal point, so ``845.120`` gives 845.12 and ``1.045.246``
    gives NULL.
    """
    text = F.trim(col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def _as_text(c: Column) -> Column:
    """Text form of a value; whole numbers keep no decimal point."""
    return c.cast("string")
