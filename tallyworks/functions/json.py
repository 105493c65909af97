"""Strict JSON parsing.

By default, ``from_json`` accepts single quotes and trailing text, returns partial results for
truncated documents and coerces between strings and numbers. These helpers reject such input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyworks.functions.numeric import as_column, let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column | str, fields: str) -> Column:
    """Parse exactly one well-formed JSON object into a struct, returning null for any other input.

    The text is wrapped in a JSON array, followed by a sentinel object containing a checksum of the text.
    The sentinel is parsed as the second element only if the object is complete and has no trailing content.
    """
    text = as_column(text)
    checksum = xxhash64(text)
    wrapped_json = concat(
        lit("["), text, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    parsed = from_json(
        wrapped_json, f"array<struct<{fields}, _seal bigint>>", _STRICT_JSON_OPTIONS
    )

    def validate_and_unwrap(elements: Column) -> Column:
        is_valid = (size(elements) == 2) & (get(elements, 1)["_seal"] == checksum)
        return when(is_valid, get(elements, 0).dropFields("_seal"))

    return let(parsed, validate_and_unwrap)


def integer_value(variant: Column, data_type: str) -> Column:
    """Extract a JSON integer from a variant, or null if it is not an integer that fits `data_type`."""
    return when(
        schema_of_variant(variant) == "BIGINT", try_variant_get(variant, "$", data_type)
    )


def number_value(variant: Column) -> Column:
    """Extract a JSON number from a variant, or null otherwise. Quoted numbers keep their quotes and fail the cast."""
    return to_json(variant).try_cast("double")


def string_value(variant: Column) -> Column:
    """Extract a JSON string from a variant, or null if it is not a string."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
