"""Parse, validate and format comma-separated station readings.

Example: ``104242:70707,2008,03,19,07,6.4,1.2,1009.8,230,3.1,5,0.0,0.0``. Quoting is not supported,
value ranges are not checked, and fields after the thirteenth are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line schema: field names and types, in order.
FIELDS = (
    ("wsid", "STRING"),
    ("year", "INT"),
    ("month", "INT"),
    ("day", "INT"),
    ("hour", "INT"),
    ("temperature", "DOUBLE"),
    ("dewpoint", "DOUBLE"),
    ("pressure", "DOUBLE"),
    ("wind_direction", "INT"),
    ("wind_speed", "DOUBLE"),
    ("sky_condition", "INT"),
    ("one_hour_precip", "DOUBLE"),
    ("six_hour_precip", "DOUBLE"),
)
TEMPERATURE_FIELD = 5
PRESSURE_FIELD = 7
PRECIPITATION_FIELD = 12
# The raw text of this field is stored as sky_condition_text, in addition to its numeric value.
SKY_TEXT_FIELD = 11


def _int_range_pattern(max_value: int) -> str:
    """Build a regex matching the integers from 0 to max_value."""
    digits = str(max_value)
    below_max_patterns = [
        rf"{digits[:index]}[0-{int(digit) - 1}]\d{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return "|".join([rf"\d{{1,{len(digits) - 1}}}", *below_max_patterns, digits])


_WHITESPACE = r"[\x00-\x20]*+"
_DECIMAL = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_HEXADECIMAL = r"0[xX](?:\p{XDigit}++\.?+\p{XDigit}*+|\.\p{XDigit}++)[pP][+-]?\d++"

# Spark's casts alone are too lenient: they accept ' 5' as an integer and 'inf' as a double.
_FULL_TYPE_PATTERNS = {
    "INT": rf"[+-]?0*(?:{_int_range_pattern(2**31 - 1)})|-0*{2**31}",
    "DOUBLE": rf"{_WHITESPACE}[+-]?(?:(?:{_DECIMAL}|{_HEXADECIMAL})[dDfF]?|NaN|Infinity){_WHITESPACE}",
}
# Fast path: nearly all lines use these formats, which validate in less than half the time.
_COMMON_TYPE_PATTERNS = {"INT": "[0-9]{1,9}+", "DOUBLE": r"-?+[0-9]+\.[0-9]+"}

_FULL_LINE_PATTERN = "^[^,]*+" + "".join(
    rf",(?>(?:{_FULL_TYPE_PATTERNS[dtype]})(?=,|\z))" for _, dtype in FIELDS[1:]
)
_COMMON_LINE_PATTERN = (
    "^[^,]*+"
    + "".join(f",{_COMMON_TYPE_PATTERNS[dtype]}" for _, dtype in FIELDS[1:])
    + r"\z"
)


def require_numeric_field(position: int) -> None:
    """Raise ValueError unless the position refers to a numeric field."""
    if not 0 < position < len(FIELDS):
        raise ValueError(
            f"field {position} is not one of the numeric fields 1-{len(FIELDS) - 1}"
        )


def is_well_formed(line: str) -> Column:
    """Check that every field is present and valid for its type. False for a null line."""
    text = F.col(line)
    return text.isNotNull() & (
        text.rlike(_COMMON_LINE_PATTERN) | text.rlike(_FULL_LINE_PATTERN)
    )


def is_valid_literal(text: Column, dtype: str) -> Column:
    """Check whether a string is a valid "INT" (32-bit, no whitespace) or "DOUBLE" literal."""
    return text.rlike(rf"^(?:{_FULL_TYPE_PATTERNS[dtype]})\z")


def split_fields(line: str) -> Column:
    """Split a line into an array of fields. Any extra fields remain unsplit in one trailing element."""
    return F.expr(f"split({line}, ',', {len(FIELDS) + 1})")


def first_invalid_field(fields: str) -> Column:
    """Return the array position of the first field that fails type validation, or null if all pass."""
    return F.coalesce(
        *[
            F.when(~is_valid_literal(F.get(fields, position), dtype), position)
            for position, (_, dtype) in enumerate(FIELDS)
            if dtype != "STRING"
        ]
    )


def field_text(line: str, position: int) -> Column:
    """Extract a field's raw text without splitting the whole line. The field must be present."""
    prefix = F.substring_index(line, ",", position + 1)
    return F.substring_index(prefix, ",", -1) if position else prefix


def field_number(line: str, position: int) -> Column:
    """Extract a numeric field from a well-formed line as a double."""
    require_numeric_field(position)
    return field_text(line, position).try_cast("double")


def reading_columns(fields: str) -> list[str]:
    """Build SQL expressions for a reading's fifteen columns from the split fields of a well-formed line."""
    field_exprs = [f"get({fields}, {position})" for position in range(len(FIELDS))]
    return [
        *[
            f"try_cast({expr} AS {dtype}) AS {name}"
            for expr, (name, dtype) in zip(field_exprs, FIELDS)
        ],
        f"concat_ws('-', {', '.join(field_exprs[1:4])}) AS date",
        f"{field_exprs[SKY_TEXT_FIELD]} AS sky_condition_text",
    ]


def mended(line: str) -> Column:
    """Fix formatting errors introduced by spreadsheets or manual entry. No values are imputed.

    Handles semicolon delimiters and quoted fields. In numeric fields, also handles padding, a degrees
    Celsius suffix, a Unicode minus sign and a trailing ".0" on integers.
    """
    int_positions = tuple(
        position for position, (_, dtype) in enumerate(FIELDS) if dtype == "INT"
    )
    fields = f"split(IF(contains({line}, ','), {line}, replace({line}, ';', ',')), ',')"
    unquoted = r"""regexp_replace(field, r'(?s)\A"(.*)"\z', '$1')"""
    number = rf"replace(regexp_replace(trim(BOTH ' ' FROM {unquoted}), r'°C\z', ''), '\u2212', '-')"
    repaired_field = rf"""
        CASE WHEN position IN {int_positions} THEN regexp_replace({number}, r'\.0\z', '')
             WHEN position > 0 AND position < {len(FIELDS)} THEN {number}
             ELSE {unquoted} END"""
    return F.expr(
        f"array_join(transform({fields}, (field, position) -> {repaired_field}), ',')"
    )


def format_line() -> Column:
    """Serialize a reading to a line that parses back to the same values. All fields must be non-null."""
    padded_fields = ("month", "day", "hour")
    field_exprs = [
        f"lpad({name}, 2, '0')" if name in padded_fields else f"string({name})"
        for name, _ in FIELDS
    ]
    return F.expr(f"concat_ws(',', {', '.join(field_exprs)})")
