"""Reading forum records out of JSON text.

Two readings are offered.  ``decode_record`` types each declared field
(``from_json`` with the declared schema): a value of the wrong JSON kind
becomes null in that column only, and a non-text value read into a text
column keeps its JSON text.  ``trim_record`` keeps each declared field's JSON
value exactly as sent, whatever its kind, and drops every other field.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumlake.schemas import struct_of

# How a JSON value that is an object begins; a pattern for the whole text would take far longer than parsing it.
_OBJECT_START = r"^\s*\{"


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let objects that name a key twice be parsed; the last value counts, as in most JSON readers."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_variant(text: Column) -> Column:
    """The text as a VARIANT, or null when it is not valid JSON.

    The parser ignores what follows a whole value, so the text is parsed as the one field of an object.
    """
    return F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")


def is_json_object(text: Column, parsed: Column | None = None) -> Column:
    """True when the text is exactly one JSON object; false otherwise (also for null).

    Text after the object is valid neither inside another object nor as part of a list of one element.
    """
    parsed = parse_variant(text) if parsed is None else parsed
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(text.rlike(_OBJECT_START) & parsed.isNotNull() & alone, F.lit(False))


def decode_record(text: Column, fields: list[tuple[str, T.DataType]], parsed: Column | None = None) -> Column:
    """A struct of the declared fields typed from the JSON text.

    Text that is null or not one JSON object gives a struct of nulls.
    """
    schema = struct_of(fields)
    typed = F.from_json(text, schema)
    nulls = F.struct(*[F.lit(None).cast(dtype).alias(name) for name, dtype in fields])
    return F.when(is_json_object(text, parsed), typed).otherwise(nulls)


def raw_field(parsed: Column, name: str) -> Column:
    """The field's JSON value as a VARIANT; SQL null when the field is absent."""
    return F.try_variant_get(parsed, f"$.{name}", "variant")


def trim_record(parsed: Column, names: list[str]) -> Column:
    """JSON text of an object holding exactly the named fields, values unchanged.

    A missing field is written as null.
    """
    fields = []
    for name in names:
        value = raw_field(parsed, name)
        text = F.to_json(value)
        # A fraction such as 1.0 would be written as an integer; integers too large for BIGINT are as they were.
        whole = F.schema_of_variant(value).startswith("DECIMAL") & ~text.contains(".") & text.try_cast("bigint").isNotNull()
        fields.append(F.concat(F.lit(f'"{name}":'), F.coalesce(F.when(whole, F.concat(text, F.lit(".0"))), text, F.lit("null"))))
    return F.when(parsed.isNotNull(), F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")))


def first_mistyped_field(text: Column, fields: list[tuple[str, T.DataType]], parsed: Column) -> Column:
    """Name of the first declared field, in schema order, that holds a non-null
    JSON value its column cannot take; null when there is none.

    Text columns take any value.  Numeric columns take only integers in range
    and boolean columns only true or false, exactly what ``decode_record`` keeps.
    """
    typed = F.from_json(text, struct_of(fields))
    checks = []
    for name, dtype in fields:
        if isinstance(dtype, T.StringType):
            continue
        value = raw_field(parsed, name)
        present = value.isNotNull() & ~F.is_variant_null(value)
        checks.append((present & typed[name].isNull(), name))
    result = F.lit(None).cast("string")
    for condition, name in reversed(checks):
        result = F.when(condition, F.lit(name)).otherwise(result)
    return result
