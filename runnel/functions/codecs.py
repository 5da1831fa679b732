"""Lenient payload decoding as JVM-side column expressions.

JSON values are parsed once into Spark's VARIANT type and each declared field is
read with a type check, so a field that is missing, null or of another type
becomes null while the rest of the message still decodes. Whole numbers written
as digit strings count as numbers. Nothing here leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_VARIANT_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
WHOLE_NUMBER = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"


def utf8_text(col: Column | str) -> Column:
    """Binary message bytes as UTF-8 text; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def parse_json_value(text: Column) -> Column:
    """Parse JSON text into a VARIANT; malformed text gives null."""
    return F.try_parse_json(text)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text is well-formed JSON whose top level is an object."""
    return F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))


def _path(name: str) -> str:
    return f"$.{name}" if name.replace("_", "").isalnum() else "$['" + name.replace("'", "\\'") + "']"


def json_field(parsed: Column, name: str, data_type: str) -> Column:
    """Read one top-level field of a parsed object with the declared type.

    ``data_type`` is one of string, int, bigint, double, boolean or a
    ``decimal(p,s)``. A value of another JSON type gives null; a digit string
    counts as a whole number, and a numeric string as a decimal.
    """
    path = _path(name)
    kind = F.schema_of_variant(F.variant_get(parsed, path, "variant"))
    as_text = F.try_variant_get(parsed, path, "string")
    dt = data_type.lower().replace(" ", "")
    if dt == "string":
        return F.when(kind == F.lit("STRING"), as_text)
    if dt in ("int", "bigint", "smallint", "tinyint"):
        return (F.when(kind.isin(INTEGRAL_VARIANT_TYPES), F.try_variant_get(parsed, path, dt))
                 .when((kind == F.lit("STRING")) & as_text.rlike(WHOLE_NUMBER), as_text.try_cast(dt)))
    if dt.startswith("decimal") or dt in ("double", "float"):
        numeric = kind.isin(INTEGRAL_VARIANT_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
        return (F.when(numeric, F.try_variant_get(parsed, path, dt))
                 .when((kind == F.lit("STRING")) & as_text.rlike(DECIMAL_TEXT), as_text.try_cast(dt)))
    if dt == "boolean":
        return F.when(kind == F.lit("BOOLEAN"), F.try_variant_get(parsed, path, "boolean"))
    raise ValueError(f"unsupported JSON field type: {data_type}")


def csv_field(field: Column) -> Column:
    """One CSV field with surrounding spaces and a wrapping pair of double quotes removed."""
    return F.trim(F.regexp_replace(F.trim(field), r'^"(.*)"$', "$1"))


def first_two_fields(text: Column) -> tuple[Column, Column]:
    """Text before the first comma (or the whole line), and the text after it up
    to the next comma (null when the line has no comma)."""
    parts = F.split(text, ",", 3)
    first = F.get(parts, 0)
    second = F.when(F.size(parts) >= 2, F.get(parts, 1))
    return first, second
