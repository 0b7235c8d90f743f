"""Text cleaning: decimal commas, strict number parsing, header names, delimited lines."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, ASCII digits, optional '.' and more digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# The same, with optional surrounding spaces.
SPACED_DECIMAL = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def replace_decimal_comma(c: Column) -> Column:
    """Replace every ',' with '.'."""
    return F.replace(c, F.lit(","), F.lit("."))


def is_plain_decimal(c: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """True when the text matches ``pattern`` (a plain decimal number by default)."""
    return c.rlike(pattern)


def parse_decimal(c: Column, precision: int = 18, scale: int = 2, comma: bool = True) -> Column:
    """Text to DECIMAL(precision, scale), rounding half away from zero.

    Null when the text (after the comma fix) is not a plain decimal number or does not fit.
    """
    t = replace_decimal_comma(c) if comma else c
    return F.when(is_plain_decimal(t), t.try_cast(f"decimal({precision},{scale})"))


def parse_grouped_decimal(c: Column, group: str = ",", decimal: str = ".", precision: int = 18, scale: int = 2) -> Column:
    """Opt-in reading of numbers written with digit grouping, such as '12,345' or
    '1,234,567' (group ',') or the Brazilian '1.033,06' (group '.', decimal ',').

    Groups must be three digits after a leading one to three; anything else is null,
    as is text that is not such a number. Rounds half away from zero.
    """
    g, d = re.escape(group), re.escape(decimal)
    shape = rf"^[+-]?[0-9]{{1,3}}({g}[0-9]{{3}})*({d}[0-9]+)?\z|^[+-]?[0-9]+({d}[0-9]+)?\z"
    plain = F.replace(F.replace(c, F.lit(group), F.lit("")), F.lit(decimal), F.lit("."))
    return F.when(c.rlike(shape), plain.try_cast(f"decimal({precision},{scale})"))


def parse_float(c: Column, comma: bool = False) -> Column:
    """Text to the nearest 32-bit float, null unless it is a plain decimal number."""
    t = replace_decimal_comma(c) if comma else c
    return F.when(is_plain_decimal(t), t.try_cast("float"))


def parse_double(c: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """Text to the nearest double, null unless it matches ``pattern``."""
    return F.when(c.rlike(pattern), F.trim(c).try_cast("double"))


def normalize_header_text(name: str | None, position: int) -> str:
    """Column name from an awkward header field.

    Lower-case, space to '_', drop '.', drop '/', then one left-to-right pass turning
    each '__' into '_'. Parentheses stay. An empty field becomes ``_c<position>``.
    """
    if not name:
        return f"_c{position}"
    return name.lower().replace(" ", "_").replace(".", "").replace("/", "").replace("__", "_")


def normalize_header(c: Column, position: Column) -> Column:
    """Column form of :func:`normalize_header_text`."""
    cleaned = F.replace(
        F.replace(F.replace(F.replace(F.lower(c), F.lit(" "), F.lit("_")), F.lit("."), F.lit("")), F.lit("/"), F.lit("")),
        F.lit("__"),
        F.lit("_"),
    )
    return F.when(c.isNull() | (c == ""), F.concat(F.lit("_c"), position.cast("string"))).otherwise(cleaned)


def unique_names(names: Sequence[str]) -> list[str]:
    """Raise when two header fields normalise to the same name."""
    seen: set[str] = set()
    for n in names:
        if n in seen:
            raise ValueError(f"header names collide after normalisation: {n!r}")
        seen.add(n)
    return list(names)


def csv_options(sep: str = ";", quote: str = '"') -> dict[str, str]:
    """Options that read one delimited line: quoted fields, doubled quotes, empty is null."""
    return {"sep": sep, "quote": quote, "escape": quote, "mode": "PERMISSIVE"}


def split_fields(line: Column, names: Sequence[str], sep: str = ";", quote: str = '"') -> Column:
    """Parse one delimited line into a struct of string fields named ``names``.

    Missing trailing fields are null and surplus fields are dropped. No trimming.
    """
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, ddl, csv_options(sep, quote))


def split_quoted(line: Column, sep: str = ";", quote: str = '"') -> Column:
    """Array of every field of a delimited line, trailing empty fields included.

    Splits on separators outside quoted sections; a quoted field loses its quotes and
    doubled quotes inside become one; an empty field is null. For short lines such as
    headers, whose width is not known in advance.
    """
    q = quote
    raw = F.split(line, f"{sep}(?=(?:[^{q}]*{q}[^{q}]*{q})*[^{q}]*$)", -1)

    def unquote(x: Column) -> Column:
        inner = F.replace(F.substring(x, 2, F.length(x) - 2), F.lit(q + q), F.lit(q))
        cleaned = F.when(x.rlike(f"^{q}.*{q}$") & (F.length(x) >= 2), inner).otherwise(x)
        return F.nullif(cleaned, F.lit(""))

    return F.transform(raw, unquote)
