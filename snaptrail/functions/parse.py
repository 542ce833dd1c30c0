"""Lenient parsing of landed text cells into typed values.

Landed cells are text exactly as a spreadsheet shows them.  These helpers read
numbers and dates the way the register is written, returning null (never an
error, ANSI mode notwithstanding) for anything else.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal numeral: ASCII digits, optionally a point and more digits.
NUMERAL = r"^[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The Unicode White_Space characters, as trimmed from both ends of a cell.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip_ws(c) -> Column:
    """Remove Unicode white space from both ends (Spark's one-argument trim only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def decimal_numeral(c, drop_commas: bool = False) -> Column:
    """Trimmed text of ``c`` if it is a decimal numeral, else null."""
    s = strip_ws(_col(c))
    if drop_commas:
        s = F.replace(s, F.lit(","), F.lit(""))
    return F.when(s.rlike(NUMERAL), s)


def integer_part(c, to: T.DataType = T.LongType(), drop_commas: bool = False) -> Column:
    """Integer part of a decimal numeral as ``to``; null for anything else or overflow."""
    s = decimal_numeral(c, drop_commas)
    return F.substring_index(s, ".", 1).try_cast(to)


def parse_money(c, to: T.DataType = T.DecimalType(18, 2)) -> Column:
    """A numeral with optional thousands commas as a decimal; null otherwise."""
    return decimal_numeral(c, drop_commas=True).try_cast(to)


def parse_number(c) -> Column:
    """Remove every comma, trim, and read a decimal numeral as double; null otherwise."""
    s = strip_ws(F.regexp_replace(_col(c), ",", ""))
    return F.when(s.rlike(NUMERAL), s).try_cast(T.DoubleType())


def _ymd(y: Column, m: Column, d: Column) -> Column:
    """A real calendar date from year, month and day numbers; null if impossible."""
    text = F.format_string("%04d-%02d-%02d", y.cast("int"), m.cast("int"), d.cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
_ISO_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"
_DMY4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_DMY2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"


def _iso(s: Column, pattern: str) -> Column:
    # The shape is checked first; try_to_date then rejects impossible dates.
    return F.when(s.rlike(pattern), F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd"))


def _dmy4(s: Column) -> Column:
    return F.when(s.rlike(_DMY4), F.try_to_date(s, "d/M/yyyy"))


def _dmy2(s: Column) -> Column:
    yy = F.regexp_extract(s, _DMY2, 3).cast("int")
    # Two-digit years: 00-68 are 20yy, 69-99 are 19yy.
    year = F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)
    return F.when(
        s.rlike(_DMY2),
        _ymd(year, F.regexp_extract(s, _DMY2, 2), F.regexp_extract(s, _DMY2, 1)),
    )


def parse_register_date(c) -> Column:
    """Registration date: yyyy-mm-dd, yyyy-mm-dd hh:mm:ss or d/m/yyyy; else null."""
    s = strip_ws(_col(c))
    return F.coalesce(_iso(s, _ISO), _iso(s, _ISO_TIME), _dmy4(s))


def parse_run_date(c) -> Column:
    """Run date: yyyy-mm-dd, d/m/yyyy, yyyy-mm-dd hh:mm:ss, then d/m/yy; else null."""
    s = strip_ws(_col(c))
    return F.coalesce(_iso(s, _ISO), _dmy4(s), _iso(s, _ISO_TIME), _dmy2(s))
