"""String operations applied to one column, as configured by transform properties.

Each operation maps a source column to a new column with built-in Spark
expressions only, so the whole transform stays inside generated code.
Trimming removes the space character U+0020 only; padding cuts values that
are longer than the target width; ``substring`` takes a zero-based start.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_literal(text: str) -> str:
    """A Java regular expression that matches ``text`` literally."""
    if "\\E" not in text:
        return "\\Q" + text + "\\E"
    out, start = ["\\Q"], 0
    while True:
        end = text.find("\\E", start)
        if end < 0:
            break
        out.append(text[start:end] + "\\E\\\\E\\Q")
        start = end + 2
    out.append(text[start:] + "\\E")
    return "".join(out)


def op_trim(c: Column) -> Column:
    return F.trim(c)


def op_ltrim(c: Column) -> Column:
    return F.ltrim(c)


def op_rtrim(c: Column) -> Column:
    return F.rtrim(c)


def op_left(c: Column, length: int = 0) -> Column:
    """The first ``length`` characters, or all of a shorter value."""
    return F.substring(c, 1, max(length, 0))


def op_right(c: Column, length: int = 0) -> Column:
    """The last ``length`` characters, or all of a shorter value."""
    return F.right(c, F.lit(max(length, 0)))


def op_substring(c: Column, start: int = 0, length: int = 0) -> Column:
    """Characters from the zero-based ``start`` for ``length``; empty beyond the end."""
    return F.substring(c, start + 1, max(length, 0))


def op_upper(c: Column) -> Column:
    return F.upper(c)


def op_lower(c: Column) -> Column:
    return F.lower(c)


def op_replace(c: Column, target: str = "", replacement: str = "") -> Column:
    """Replace every literal ``target``; in ``replacement`` ``$0`` is the match and ``\\`` escapes."""
    return F.regexp_replace(c, F.lit(quote_literal(target)), F.lit(replacement))


def op_regex_replace(c: Column, regex: str = "", replacement: str = "") -> Column:
    """Replace every match of a Java regular expression; ``$n`` names a group."""
    return F.regexp_replace(c, F.lit(regex), F.lit(replacement))


def op_pad_left(c: Column, total_length: int = 0, pad_char: str = " ") -> Column:
    return F.lpad(c, total_length, pad_char)


def op_pad_right(c: Column, total_length: int = 0, pad_char: str = " ") -> Column:
    return F.rpad(c, total_length, pad_char)
