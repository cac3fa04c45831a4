"""Column-level table operators: naming, dropping, deriving, projecting."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Mapping, Sequence

import regex
from pyspark.sql import Column, DataFrame

_NOT_ALNUM = regex.compile(r"[^\p{L}\p{N}]+")
# Case boundaries inside a run of letters and digits: "roundID" -> "round ID",
# "HTMLFile" -> "HTML File".
_LOWER_UPPER = regex.compile(r"([\p{Ll}\p{N}])(\p{Lu})")
_UPPER_RUN = regex.compile(r"(\p{Lu}+)(\p{Lu}\p{Ll})")

# Latin letters without a decomposition into base letter and accent, written
# the way an ASCII transliteration spells them.
LATIN_LETTERS = {
    "ß": "ss", "ẞ": "SS", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "ð": "d", "Ð": "D", "þ": "th", "Þ": "TH",
    "ı": "i", "ħ": "h", "Ħ": "H",
}


def clean_name(raw: str | None) -> str:
    """One header as lower snake_case: ``RoundID`` -> ``round_id``.

    Accents are removed, the text is split at runs of characters other than
    letters and digits and at case boundaries, and the lower-cased pieces are
    joined by single underscores.  An empty result becomes ``x``.
    """
    text = unicodedata.normalize("NFKD", raw or "")
    text = "".join(LATIN_LETTERS.get(ch, ch) for ch in text if not unicodedata.combining(ch))
    text = _UPPER_RUN.sub(r"\1 \2", text)
    text = _LOWER_UPPER.sub(r"\1 \2", text)
    pieces = [p for p in _NOT_ALNUM.split(text) if p]
    return "_".join(p.lower() for p in pieces) or "x"


def clean_names(raw: Iterable[str | None]) -> list[str]:
    """Clean a header row; a name already used gets ``_2``, then ``_3``, ..."""
    out: list[str] = []
    seen: dict[str, int] = {}
    for header in raw:
        base = clean_name(header)
        name = base
        n = seen.get(base, 0)
        while name in seen:
            n += 1
            name = f"{base}_{n}"
        seen[base] = max(n, 1)
        seen.setdefault(name, 1)
        out.append(name)
    return out


def with_clean_names(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` with :func:`clean_names`."""
    return df.toDF(*clean_names(df.columns))


def drop_column_ranges(df: DataFrame, ranges: Sequence[tuple[str, str]]) -> DataFrame:
    """Drop inclusive positional ranges of columns, each given by its end names.

    ``("home_team_name", "away_team_name")`` drops both columns and every
    column between them in the table's order.
    """
    cols = df.columns
    drop: set[str] = set()
    for first, last in ranges:
        i, j = cols.index(first), cols.index(last)
        if i > j:
            i, j = j, i
        drop.update(cols[i:j + 1])
    return df.select(*[c for c in cols if c not in drop])


def derive_columns(df: DataFrame, steps: Sequence[Mapping[str, Column]]) -> DataFrame:
    """Add or replace columns in dependency levels.

    Each mapping is applied with one ``withColumns`` call, so expressions in a
    later mapping can refer to columns made by an earlier one.
    """
    for step in steps:
        df = df.withColumns(dict(step))
    return df


def project_derived(df: DataFrame, exprs: Mapping[str, Column],
                    keep: Sequence[str] = ()) -> DataFrame:
    """Keep only ``keep`` and the computed columns ``exprs``."""
    return df.select(*keep, *[e.alias(name) for name, e in exprs.items()])


def pull_column(df: DataFrame, column: str | None = None,
                keep: Sequence[str] = ()) -> DataFrame:
    """One column as its own table (the last column by default), without collecting."""
    name = column if column is not None else df.columns[-1]
    return df.select(*keep, name)
