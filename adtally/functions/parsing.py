"""Parse numbers from text and JSON without losing precision to an intermediate double."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    StringType,
    StructField,
    StructType,
)

from adtally.functions.numbers import AMOUNT_TYPE

_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_STRING_OR_BARE_VALUE = (
    rf'(?s)"((?:[^"\\]++|\\.?)*+)(?:"|\z)|(?<![0-9])({_JSON_NUMBER}|null)(?=\s*+[,}}])'
)
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _to_decimal(text: Column, target_type: DecimalType) -> Column:
    """Cast or null. Vanishingly small values are settled first: 1e-999999999 takes minutes to rescale."""
    has_exponent = text.contains("e") | text.contains("E")
    is_negligible = has_exponent & (
        F.abs(text.try_cast("double")) < 10.0 ** -(target_type.scale + 1)
    )
    return F.when(is_negligible, F.lit(0).cast(target_type)).otherwise(
        text.try_cast(target_type)
    )


def parse_amount(text: Column) -> Column:
    """Parse an amount, rounding half away from zero to four places. Return null on invalid input or overflow."""
    return _to_decimal(text, AMOUNT_TYPE)


def parse_count(text: Column) -> Column:
    """Parse a count, truncating the unrounded value toward zero. Return null wherever `parse_amount` does.

    If rounding carries into the amount's integer part, its magnitude is one too large. The carry is detected from
    the text's significant digits, regardless of the decimal point's position: they start with that magnitude minus
    one, followed by four nines.
    """
    integer_part = parse_amount(text).cast("long")
    carry_prefix = ((F.abs(integer_part) * 10**AMOUNT_TYPE.scale) - 1).cast("string")
    has_carry = F.regexp_replace(text, r"\A[^1-9]*+|\.", "").startswith(carry_prefix)
    return F.when(
        has_carry, integer_part - F.signum(integer_part).cast("long")
    ).otherwise(integer_part)


def json_number(text: Column) -> Column:
    """Return the text if it is a valid JSON number, ignoring surrounding spaces, otherwise null."""
    return F.when(text.rlike(rf"\A *+{_JSON_NUMBER} *+\z"), text)


def decimal_number(text: Column) -> Column:
    """Return the text if it is a decimal number, including forms such as '+5', '.5' or '007', otherwise null."""
    return F.when(text.rlike(rf"\A *+{_DECIMAL_NUMBER} *+\z"), text)


def json_fields(text: Column, field_names: Sequence[str]) -> Column:
    """Extract the named JSON fields into a struct of strings, or null if `text` is not a well-formed object.

    A missing field is null, and an explicit null is the string 'null'. This works around two `from_json` behaviours.
    It rounds numbers to doubles, so they are quoted first. It also ignores content after the first value, so the
    text is wrapped in an array with a sentinel second element that must parse intact.
    """
    quoted = F.regexp_replace(text, _STRING_OR_BARE_VALUE, '"$1$2"')
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit("["), quoted, F.lit(f',{{"{field_names[0]}":"'), sentinel, F.lit('"}]')
    )
    schema = ArrayType(
        StructType([StructField(name, StringType()) for name in field_names])
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return F.when(
            (F.size(parsed) == 2) & (F.get(parsed, 1)[field_names[0]] == sentinel),
            F.get(parsed, 0),
        )

    # `transform` binds the parsed array to a lambda variable, so the text is parsed only once.
    return F.transform(
        F.array(F.from_json(wrapped, schema, _STRICT_JSON)), unwrap_if_valid
    )[0]
