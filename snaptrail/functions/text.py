"""Text rendering of typed values for descriptions, displays and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snaptrail.functions.parse import strip_ws


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plain_numeral(c) -> Column:
    """A decimal as a plain numeral without grouping or trailing fraction zeros.

    ``4200000.00`` gives ``4200000`` and ``4200000.50`` gives ``4200000.5``.
    """
    return _strip_fraction_zeros(_col(c).cast("string"))


def _strip_fraction_zeros(s: Column) -> Column:
    s = F.regexp_replace(s, r"(\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(s, r"\.$", "")


def plain_double(c: Column) -> Column:
    """The shortest decimal text that stands for a double, every decimal kept, without an exponent."""
    text = c.cast("string")
    sign = F.when(text.startswith("-"), "-").otherwise("")
    digits = F.regexp_replace(F.substring_index(text, "E", 1), "[-.]", "")
    exponent = F.substring_index(text, "E", -1).try_cast("int")
    whole = exponent + 1  # an exponent always follows a single digit before the point
    large = F.concat(F.rpad(F.left(digits, whole), whole, "0"), F.lit("."), F.substring(digits, whole + 1, F.length(digits)))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -whole), digits)
    moved = F.concat(sign, F.when(exponent >= 0, large).otherwise(small))
    return _strip_fraction_zeros(F.when(F.contains(text, F.lit("E")), moved).otherwise(text))


def display_string(c, kind: str = "auto") -> Column:
    """Display text: null is '', whole doubles drop '.0', dates are yyyy-mm-dd.

    ``kind`` is the value's type family: 'double', 'date' or anything else for
    ordinary text (strings and integers).
    """
    c = _col(c)
    if kind == "double":
        text = F.when(~F.isnan(c), plain_double(c))
    elif kind == "date":
        text = F.date_format(c, "yyyy-MM-dd")
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def format_amount(c) -> Column:
    """es-CO amount: '.' thousands, ',' decimals, at most three decimals, '—' if null."""
    c = _col(c)
    return F.coalesce(F.translate(F.call_function("format_number", c, F.lit("#,##0.###")), ",.", ".,"), F.lit("—"))


def format_date(c, pattern: str) -> Column:
    """A date rendered with a Spark datetime pattern (null stays null)."""
    return F.date_format(_col(c), pattern)


def first_changed_field(c, empty_label: str = "Otro", null_label: str = "nan") -> Column:
    """Text of a change description before its first ':', trimmed."""
    c = _col(c)
    head = strip_ws(F.substring_index(c, ":", 1))
    return F.when(c.isNull(), F.lit(null_label)).when(head == "", F.lit(empty_label)).otherwise(head)


def composite_key(*cols, sep: str = "-") -> Column:
    """Fingerprint of several columns joined by ``sep`` (e.g. code-credits)."""
    return F.concat_ws(sep, *[_col(c).cast("string") for c in cols])


def map_category(c, mapping: dict[str, str], default: str | None, null_value=None, empty_value: str = "") -> Column:
    """Exact-match mapping of text to a class, with defaults for other, empty and null."""
    c = _col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    mapped = F.coalesce(F.try_element_at(lookup, c), F.lit(default))
    return F.when(c.isNull(), F.lit(null_value)).when(c == "", F.lit(empty_value)).otherwise(mapped)
