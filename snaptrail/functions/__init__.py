"""Column expressions (all JVM-side, codegen-friendly) used by the operators."""

from snaptrail.functions.parse import (
    decimal_numeral,
    integer_part,
    parse_money,
    parse_number,
    parse_register_date,
    parse_run_date,
    strip_ws,
)
from snaptrail.functions.text import (
    composite_key,
    display_string,
    first_changed_field,
    format_amount,
    format_date,
    map_category,
    plain_numeral,
)

__all__ = [
    "composite_key",
    "decimal_numeral",
    "display_string",
    "first_changed_field",
    "format_amount",
    "format_date",
    "integer_part",
    "map_category",
    "parse_money",
    "parse_number",
    "parse_register_date",
    "parse_run_date",
    "plain_numeral",
    "strip_ws",
]
