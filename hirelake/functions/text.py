"""Text expressions: CSV fields, missing-value tokens, integer text and chart labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values a CSV load reads as missing, quoted or not (the empty field is missing too).
# Case matters: "Null" is ordinary text.
MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# How a CSV line is split: commas between fields, double quotes around a field, and a doubled
# quote inside quotes standing for one quote. Whitespace is kept.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Fills a field put after a line's last one, to see where the parser finds it.
_FILLER = "\u0001"

# Integer text a CSV load accepts: optional sign, digits, and an all-zero fraction (12.0 is 12).
INTEGER_TEXT_PATTERN = r"^[+-]?[0-9]+(\.0+)?$"

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1


def floor_div(a: Column, b: Column) -> Column:
    """Exact integer division rounding toward minus infinity."""
    return F.call_function("div", a - F.pmod(a, b), b)


def csv_fields(line: Column, names: list[str]) -> Column:
    """A struct of the line's fields as text; missing trailing fields are null, extras dropped."""
    schema = ", ".join(f"`{n}` STRING" for n in names)
    return F.from_csv(line, schema, CSV_OPTIONS)


def _end_field(line: Column) -> Column:
    """A field that the line itself doesn't hold: one filler, or more than it has characters."""
    return F.when(F.contains(line, F.lit(_FILLER)), F.repeat(F.lit(_FILLER), F.char_length(line) + 1)).otherwise(_FILLER)


def marked_csv_fields(line: Column, width: int) -> Column:
    """The line's fields with one more at its end, as a struct of ``width`` + 2 texts."""
    return csv_fields(F.concat(line, F.lit(","), _end_field(line)), [f"f{i}" for i in range(width + 2)])


def csv_field_count(line: Column, marked: Column, width: int) -> Column:
    """Number of fields that the CSV parser finds on a line, ``width`` + 1 standing for any more.

    The place of the field added by :func:`marked_csv_fields` tells the count. A quote left open
    takes that field into its own, which is then the last.
    """
    fields = F.array(*[marked[f"f{i}"] for i in range(width + 2)])
    inside = F.transform(fields, lambda f: F.coalesce(f.endswith(F.concat(F.lit(","), _end_field(line))), F.lit(False)))
    place = F.coalesce(F.array_position(fields, _end_field(line)), F.lit(0))
    return (F.when(place > 1, place - 1)
            .when(F.array_position(inside, True) > 0, F.least(F.array_position(inside, True), F.lit(width + 1)))
            .otherwise(F.lit(width + 1)).cast("int"))


def missing_to_null(value: Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Null for an empty field or a missing-value token, else the text unchanged."""
    return F.when(value.isNull() | (value == "") | value.isin(*tokens), F.lit(None)) \
        .otherwise(value)


def integer_text_value(text: Column) -> Column:
    """The integer that ``text`` spells as a decimal(38,0), or null when it is not integer text.

    One regular expression checks the form; the digits before the point are then cast, which
    is exact because the fraction can only be zeros.
    """
    digits = F.substring_index(text, ".", 1)
    return F.when(text.rlike(INTEGER_TEXT_PATTERN), digits.try_cast("decimal(38,0)"))


def integer_text_problem(text: Column) -> Column:
    """not_integer, out_of_range (beyond 64 bits) or null for a valid integer field."""
    form_ok = text.rlike(INTEGER_TEXT_PATTERN)
    value = F.substring_index(text, ".", 1).try_cast("decimal(38,0)")
    in_range = (value >= F.lit(LONG_MIN).cast("decimal(38,0)")) & (
        value <= F.lit(LONG_MAX).cast("decimal(38,0)"))
    return (F.when(~form_ok, F.lit("not_integer"))
            .when(value.isNull() | ~in_range, F.lit("out_of_range")))


def code_points(text: Column) -> Column:
    """Length in Unicode code points."""
    return F.char_length(text)


def two_decimal_label(prefix: str, numerator: Column, denominator: Column) -> Column:
    """``prefix`` plus numerator/denominator rounded to two decimals, ties to even.

    Uses exact integer arithmetic on the hundredths, so 2.125 gives 2.12 and 2.375 gives 2.38,
    always with two digits after the point and no grouping.
    """
    scaled = numerator.cast("long") * 100
    den = denominator.cast("long")
    q = floor_div(scaled, den)
    r = scaled - q * den
    up = (r * 2 > den) | ((r * 2 == den) & (F.pmod(q, F.lit(2)) == 1))
    hundredths = q + F.when(up, F.lit(1)).otherwise(F.lit(0))
    whole = floor_div(hundredths, F.lit(100))
    cents = F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0")
    return F.when(den > 0, F.concat(F.lit(prefix), whole.cast("string"), F.lit("."), cents))
