"""Column expressions: surrogate keys, invoice-date parsing, calendar parts and
file-name parts. Every function returns a Spark ``Column`` built from
built-in functions, so it runs inside whole-stage code generation."""

from tillroll.functions.dates import (
    calendar_parts,
    date_rule,
    line_total,
    parse_invoice_datetime,
    weekday_sunday_zero,
)
from tillroll.functions.keys import NULL_KEY_TOKEN, double_text, surrogate_key

__all__ = [
    "NULL_KEY_TOKEN",
    "calendar_parts",
    "date_rule",
    "double_text",
    "line_total",
    "parse_invoice_datetime",
    "surrogate_key",
    "weekday_sunday_zero",
]
