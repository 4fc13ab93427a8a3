"""Strict JSON parsing that returns null for malformed input instead of raising."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from newslens.functions.columns import ColumnOrName, as_column, bind_once
from newslens.schemas import STRING, struct_schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"
_SENTINEL_KEY = "#seal"
# Captures the next number outside a string (unless in key position) and the text preceding it.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)"
)
# Detects possible numeric literals that Spark would reformat. Plain integers round-trip unchanged.
_LOSSY_NUMBER_PATTERN = r"[:\[,]\s*+(?:-0|-?\d++[.eE])"


def decode_utf8(value: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(as_column(value).cast("string"))


def parse_json_object(text: ColumnOrName, schema: StructType | MapType) -> Column:
    """Parse `text` if it is exactly one valid JSON object matching `schema`, else return null.

    Plain `from_json` ignores content after the first value and returns partial results for
    malformed input. To detect both, the text is parsed as the middle element of an array, between
    two sentinels containing its hash. Input that closes the array or opens another cannot forge
    the sentinels.

    Numbers read as strings keep their original literal, which `from_json` would lose by converting
    to double. During parsing, such numbers are quoted and tagged with the same hash.
    """
    is_struct = isinstance(schema, StructType)
    element_schema = (
        StructType([*schema]).add(_SENTINEL_KEY, STRING) if is_struct else schema
    )
    wrapper_schema = struct_schema(values=ArrayType(element_schema), unreadable=STRING)

    def add_metadata(source: Column) -> Column:
        text_hash = F.xxhash64(source).cast("string").alias("stamp")
        has_lossy_number = source.rlike(_LOSSY_NUMBER_PATTERN).alias("delicate")
        return F.struct(source.alias("text"), text_hash, has_lossy_number)

    def parse(source: Column) -> Column:
        text_hash = source["stamp"]
        replacement = F.concat(F.lit('$1"#'), text_hash, F.lit('#$2"'))
        quoted = F.regexp_replace(source["text"], _NEXT_NUMBER_PATTERN, replacement)
        body = F.when(source["delicate"], quoted).otherwise(source["text"])
        sentinel = F.concat(F.lit(f'{{"{_SENTINEL_KEY}":"'), text_hash, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"values":['),
            sentinel,
            F.lit(","),
            body,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )
        tag_pattern = F.concat(F.lit('"?#'), text_hash, F.lit(r'#([-+.\deE]+)"?'))

        def extract_value(parsed: Column) -> Column:
            first, value, last = (F.get(parsed["values"], index) for index in range(3))
            sentinels_match = (first[_SENTINEL_KEY] == text_hash) & (
                last[_SENTINEL_KEY] == text_hash
            )
            restored = _transform_strings(
                value, schema, lambda s: F.regexp_replace(s, tag_pattern, "$1")
            )
            plain = value.dropFields(f"`{_SENTINEL_KEY}`") if is_struct else value
            result = F.when(source["delicate"], restored).otherwise(plain)
            return F.when(sentinels_match & parsed["unreadable"].isNull(), result)

        return bind_once(
            F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS), extract_value
        )

    return bind_once(bind_once(as_column(text), add_metadata), parse)


def _transform_strings(
    value: Column, data_type: DataType, func: Callable[[Column], Column]
) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _transform_strings(value[f.name], f.dataType, func).alias(f.name)
            for f in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value,
            lambda element: _transform_strings(element, data_type.elementType, func),
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, v: _transform_strings(v, data_type.valueType, func)
        )
    return func(value)


def _add_string_markers(text: ColumnOrName) -> Column:
    """Prefix every JSON string and key with a marker.

    Values read as strings lose their quotes, so the marker is needed to distinguish "12" from 12.
    """
    return F.regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')


def _strip_string_markers(text: Column) -> Column:
    return F.regexp_replace(text, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1')


def parse_json_array_field(text: Column, key: str, schema: StructType) -> Column:
    """Parse the array under `key` in a JSON object; non-object elements become null.

    Returns an empty array if `key` holds no array, and null if `text` is not a valid JSON object.
    """
    empty_array = F.array().cast(ArrayType(schema))

    def extract_array(parsed: Column) -> Column:
        return F.when(parsed.isNotNull(), F.coalesce(parsed[key], empty_array))

    def parse_elements(parsed: Column) -> Column:
        array_json = parsed[_STRING_MARKER + key]
        wrapped = F.concat(
            F.lit('{"elements":'),
            F.when(array_json.startswith("["), array_json),
            F.lit("}"),
        )
        elements = parse_json_object(
            wrapped, struct_schema(elements=ArrayType(STRING))
        )["elements"]
        objects = F.transform(
            elements,
            lambda element: parse_json_object(_strip_string_markers(element), schema),
        )
        return F.when(parsed.isNotNull(), F.coalesce(objects, empty_array))

    # Input matching the schema is parsed in one pass. The rest falls back to per-element parsing.
    return F.coalesce(
        bind_once(
            parse_json_object(text, struct_schema(**{key: ArrayType(schema)})),
            extract_array,
        ),
        bind_once(
            parse_json_object(
                _add_string_markers(text),
                struct_schema(**{_STRING_MARKER + key: STRING}),
            ),
            parse_elements,
        ),
    )


def parse_json_map(text: ColumnOrName) -> Column:
    """Parse a JSON object as a string-to-string map, keeping the last value of a duplicate key."""

    def deduplicate_keys(parsed: Column) -> Column:
        keys = F.map_keys(parsed)
        last_entries = F.filter(
            F.map_entries(parsed),
            lambda entry, index: ~F.array_contains(
                F.slice(keys, index + 2, F.size(keys)), entry["key"]
            ),
        )
        has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
        return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(
            parsed
        )

    return bind_once(parse_json_object(text, MapType(STRING, STRING)), deduplicate_keys)


def json_field_types(text: ColumnOrName) -> Column:
    """Return an array of (field, json_type) for the top-level keys of a JSON object."""

    def infer_field_type(entry: Column) -> Column:
        first_char = F.substring(entry["value"], 1, 1)
        json_type = (
            F.when(first_char.isNull(), "null")
            .when(first_char == _STRING_MARKER, "string")
            .when(first_char == "{", "object")
            .when(first_char == "[", "array")
            .when(first_char.isin("t", "f"), "boolean")
            .otherwise("number")
        )
        field = F.substr(entry["key"], F.lit(2))
        return F.struct(field.alias("field"), json_type.alias("json_type"))

    return F.transform(
        F.map_entries(parse_json_map(_add_string_markers(text))), infer_field_type
    )
