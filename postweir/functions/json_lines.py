"""Strict JSON Lines parsing: exactly one object per line.

``from_json`` stops after the first value, so it reads two concatenated records as one and ignores
trailing content. Each line is therefore wrapped in an envelope with a final sentinel key, which
the parser reaches only if the line ends cleanly.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import getitem

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    expr,
    from_json,
    json_array_length,
    lit,
    regexp_extract,
    schema_of_variant,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from postweir.schema import FLAG, TEXT, struct_of

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_line(line: Column | str, schema: DataType) -> Column:
    """Parse a line into a struct with the fields ``value``, ``sealed`` and ``misfit``.

    The ``sealed`` sentinel is true if the parser read past the end of the line. ``misfit`` is the
    corrupt-record column, which is null if all parsed values matched the schema.
    """
    envelope = concat(lit('{"value":'), line, lit(',"sealed":true}'))
    return from_json(
        envelope,
        struct_of(value=schema, sealed=FLAG, misfit=TEXT),
        _STRICT_JSON_OPTIONS,
    )


def is_valid_record(line: Column | str, parsed: Column) -> Column:
    """Check whether a line parsed by ``parse_json_line`` is exactly one schema-conforming object.

    A line like ``{...}, "key": 1`` passes the envelope check, so the line must also parse as a
    single array element.
    """
    is_single_value = json_array_length(concat(lit("["), line, lit("]"))) == 1
    matches_schema = (
        parsed["sealed"] & parsed["misfit"].isNull() & parsed["value"].isNotNull()
    )
    return coalesce(matches_schema & is_single_value, lit(False))


def is_single_json_object(line: Column | str) -> Column:
    """Check whether the line is exactly one valid JSON object, regardless of its schema."""
    return is_valid_record(line, parse_json_line(line, struct_of(any_key=TEXT)))


def has_nested_json_in_string_field(
    line_col: str,
    record_col: str,
    schema: StructType,
    ignored_fields: Collection[str] = (),
) -> Column:
    """Check whether a string field holds a JSON object or array, which ``from_json`` allows.

    ``record_col`` holds the parsed line. The line is reparsed only if a string value starts with
    a bracket, to distinguish real strings from nested JSON. ``ignored_fields`` are not checked.
    """
    string_paths: list[str] = []

    def to_variant_schema(path: str, data_type: DataType) -> DataType | None:
        if isinstance(data_type, ArrayType):
            element_type = to_variant_schema(path, data_type.elementType)
            return element_type and ArrayType(element_type)
        if isinstance(data_type, StructType):
            fields = (field for field in data_type if field.name not in ignored_fields)
            dtypes = {
                f.name: to_variant_schema(f"{path}.{f.name}", f.dataType)
                for f in fields
            }
            return (
                struct_of(**{name: dtype for name, dtype in dtypes.items() if dtype})
                or None
            )
        if data_type != TEXT:
            return None
        string_paths.append(path)
        return VariantType()

    string_fields_json = to_json(
        from_json(line_col, to_variant_schema(record_col, schema))
    )
    name_pattern = "|".join(sorted({path.rpartition(".")[2] for path in string_paths}))
    joined_values = expr(rf"concat_ws('\n', '', {', '.join(string_paths)})")
    has_leading_bracket = joined_values.contains("\n{") | joined_values.contains("\n[")
    return has_leading_bracket & string_fields_json.rlike(rf'"({name_pattern})":[\[{{]')


def extract_raw_json(value: Column, line_col: str, path: str) -> Column:
    """Return ``value``, extracted from ``path`` in the line, as JSON with string quotes restored.

    The line is reparsed only for ambiguous values such as ``123``, which may have been a string.
    """
    quoted = regexp_extract(to_json(array(value)), r"(?s)^\[(.*)\]\z", 1)
    is_json = json_array_length(concat(lit("["), value, lit("]"))) == 1
    schema = VariantType()
    for name in reversed(path.split(".")):
        schema = struct_of(**{name: schema})
    variant = reduce(getitem, path.split("."), from_json(line_col, schema))
    was_string = schema_of_variant(variant).eqNullSafe("STRING")
    return when(value.isNull() | (is_json & ~was_string), value).otherwise(quoted)
