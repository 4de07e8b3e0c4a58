"""Expressions for the transaction JSON wire format. Malformed input yields null instead of raising an error."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.functions.clock import SECOND, to_micros, period
from ledgerloom.schema import MONEY

_CORRUPT_RECORD_COLUMN = "_broken"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})?\s*+\z"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_SECOND_PATTERN = r":\d\d(?:\.\d++)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"

# Matches the start of a string field that may hold a number, scalar or nested, reformatted via a double.
_REFORMATTED_VALUE_PATTERN = r'\n(?:-?\d++\.\d++(?:E-?\d++)?\n|0\n|"?-?Infinity|[\[{])'
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)([\d.eE+-]++)'
# Two Unicode noncharacters, which are reserved for internal use by applications.
_NUMBER_MARKER = "\ufdd0\ufdd1"


def parse_leading_object(payload: Column, field_names: Sequence[str]) -> Column:
    """Parse `field_names` as strings from the JSON object at the start of the payload; see `is_single_json_object`."""
    schema = StructType(
        [
            StructField(name, StringType())
            for name in (*field_names, _CORRUPT_RECORD_COLUMN)
        ]
    )
    return F.from_json(payload, schema, _STRICT_JSON_OPTIONS)


def with_exact_numbers(
    payload: Column,
    parsed: Column,
    field_names: Sequence[str],
    string_fields: Sequence[str],
) -> Column:
    """Restore the original numeric literals in `string_fields` of a well-formed `parse_leading_object` result.

    The parser reformats numbers via a double, which can make distinct IDs collide. Messages that may be affected
    are re-parsed with every number quoted and prefixed with a marker, and the markers are then stripped.
    """
    field_prefixes = F.concat_ws(
        "\n",
        F.lit(""),
        *(F.substring(parsed[name], 1, 32) for name in string_fields),
        F.lit(""),
    )
    marked_json = F.to_json(
        parse_leading_object(
            F.regexp_replace(payload, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'),
            field_names,
        )
    )
    exact_json = F.regexp_replace(
        marked_json,
        rf'\\"{_NUMBER_MARKER}([\d.eE+-]++)\\"|(?<="){_NUMBER_MARKER}',
        "$1",
    )
    return F.when(
        field_prefixes.rlike(_REFORMATTED_VALUE_PATTERN),
        parse_leading_object(exact_json, field_names),
    ).otherwise(parsed)


def is_single_json_object(payload: Column, parsed: Column) -> Column:
    """Check that the `parse_leading_object` result is well-formed with no trailing content, which `from_json` ignores.

    There is no trailing content if the only closing brace is the last character. Other payloads are re-parsed
    wrapped in an array and in an object: trailing content can close one of the wrappers, but not both.
    """

    def wrap_payload(prefix: str, suffix: str) -> Column:
        return F.concat(F.lit(prefix), payload, F.lit(suffix))

    ends_at_first_brace = (
        F.octet_length(F.substring_index(payload, "}", 1))
        == F.octet_length(payload) - 1
    )
    valid_in_both_wrappers = (F.json_array_length(wrap_payload("[", "]")) == 1) & (
        F.size(F.json_object_keys(wrap_payload('{"":', "}"))) == 1
    )
    return (
        parsed.isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & (ends_at_first_brace | valid_in_both_wrappers)
    )


def parse_money(text: Column, payload: Column, field_name: str) -> Column:
    """Parse `text`, the value of `field_name`, rounding half away from zero to cents; null if invalid or out of range.

    JSON numbers are converted to strings via a double, which can round a high-precision value to exactly half a cent.
    Only half-cent values are re-parsed from the payload at full precision.
    """
    is_half_cent = text.endswith("5E7") | (
        text.endswith("5") & (F.substring(text, -4, 1) == ".")
    )
    exact_amount = F.try_variant_get(
        F.try_parse_json(payload), f"$.{field_name}", MONEY.simpleString()
    )
    return F.when(
        text.rlike(_NUMBER_PATTERN),
        F.coalesce(F.when(is_half_cent, exact_amount), text.try_cast(MONEY)),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Date-only values are parsed as midnight."""
    normalized = (
        F.when(
            text.rlike(rf"\A{_MINUTE_PATTERN}{_SECOND_PATTERN}\z"),
            F.concat(text, F.lit("Z")),
        )
        .when(
            text.rlike(rf"\A{_MINUTE_PATTERN}{_SECOND_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            text,
        )
        .when(text.rlike(rf"\A{_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"\A{_MINUTE_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            F.regexp_replace(text, rf"\A{_MINUTE_PATTERN}", "$0:00"),
        )
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    return normalized.try_cast("timestamp")


def format_timestamp(timestamp: Column | str) -> Column:
    """UTC text such as 2024-03-01T09:05:00, with six more digits only when there is a fraction.

    `date_format` would pass through the session's time zone, and lose the hour that daylight saving skips.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    datetime_text = F.timestamp_add("SECOND", period(timestamp, SECOND), epoch).cast(
        "string"
    )
    micros = F.pmod(F.unix_micros(timestamp), F.lit(to_micros(SECOND)))
    micros_text = F.when(micros > 0, F.lpad(micros.cast("string"), 6, "0"))
    return F.when(
        F.isnotnull(timestamp),
        F.concat_ws(".", F.replace(datetime_text, F.lit(" "), F.lit("T")), micros_text),
    )
