"""Column expressions over landed API responses (JSON bodies kept as text).

Bodies are parsed once into a variant. A field counts as present when its path
exists in the object, even if its value is JSON null, so an absent counter can be
told from an empty or NULL one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions import timecols

_OBJECT_START = r"^[ \t\n\r]*\{"
_DIGITS = r"^[0-9]+\z"
# ISO-8601 instants as the API writes them, with an optional fraction and 'Z'.
_ISO_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z?\z"


def parse_object(text: Column) -> Column:
    """Variant of text that is one JSON object and nothing else; otherwise NULL.

    The parser stops after the first value. So the text is read as the first element of an
    array whose second one is the text's own hash, which no text can contain: text that
    ends the object, or even the array, early doesn't have it in that place.
    """
    mark = F.xxhash64(text)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    # Within the function the parsed value has a name, so it is computed once.
    whole = F.transform(F.array(listed), lambda both: F.when(
        F.try_variant_get(both, "$[1]", "bigint") == mark, F.variant_get(both, "$[0]", "variant")))
    return F.when(text.rlike(_OBJECT_START), F.get(whole, 0))


def parse_body(body: Column) -> Column:
    """Variant of a JSON object body; NULL when the body is not a JSON object."""
    return parse_object(body)


def json_type(variant: Column, path: str) -> Column:
    """Type name of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID'
    for JSON null); SQL NULL when the path is absent."""
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def is_present(variant: Column, path: str) -> Column:
    return F.variant_get(variant, path, "variant").isNotNull()


def json_string(variant: Column, path: str) -> Column:
    return F.when(json_type(variant, path) == F.lit("STRING"),
                  F.try_variant_get(variant, path, "string"))


def json_bigint(variant: Column, path: str) -> Column:
    return F.when(json_type(variant, path) == F.lit("BIGINT"),
                  F.try_variant_get(variant, path, "bigint"))


def is_object(variant: Column, path: str = "$") -> Column:
    return F.coalesce(json_type(variant, path).startswith("OBJECT"), F.lit(False))


def json_array(variant: Column, path: str) -> Column:
    """The array at ``path`` as ``array<variant>``; NULL when it is not an array."""
    return F.when(json_type(variant, path).startswith("ARRAY"),
                  F.try_variant_get(variant, path, "array<variant>"))


def counter_text(variant: Column, path: str) -> Column:
    """A counter the API writes as a decimal string.

    Absent gives 0; a string of decimal digits gives its value (NULL beyond 64
    bits); anything else, an empty string included, gives NULL.
    """
    text = json_string(variant, path)
    return (F.when(~is_present(variant, path), F.lit(0).cast("bigint"))
            .when(text.rlike(_DIGITS), text.try_cast("bigint")))


def iso_instant(text: Column) -> Column:
    """UTC instant of an ISO-8601 time such as ``2025-01-25T00:00:00Z``."""
    wall = F.regexp_replace(F.regexp_replace(text, "Z$", ""), "T", " ").try_cast("timestamp_ntz")
    return F.when(text.rlike(_ISO_INSTANT), timecols.instant_from_utc_wall_clock(wall))
