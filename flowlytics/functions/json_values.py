"""Strict JSON parsing and lenient type casting using Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

from flowlytics.functions.arrays import evaluate_once
from flowlytics.functions.dates import parse_server_time

_END_SENTINEL = "end of the document"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "rejected",
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the session to accept duplicate keys, which are valid JSON, keeping the last."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse a string as a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores trailing content. Wrapping the input
    in an array that ends with a sentinel forces the parser to consume all of it.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    )
    return evaluate_once(
        array_elements(wrapped),
        lambda items: F.when(
            (F.size(items) == 2)
            & (_try_cast(F.get(items, 1), "string") == _END_SENTINEL),
            F.get(items, 0),
        ),
    )


def parse_object(text: Column, schema: StructType) -> Column:
    """Parse a string as a ``schema`` struct, returning null unless it is exactly one JSON object.

    Also returns null if any value doesn't match its field's type, or if the input exceeds Spark's
    parser limits: 1,000 levels of nesting, 1,000 digits in a number or 50,000 characters in a key.
    """
    wrapped = F.concat(
        F.lit('{"objects":['), text, F.lit(f'],"end":"{_END_SENTINEL}"}}')
    )
    wrapper_schema = StructType().add("objects", ArrayType(schema)).add("end", "string")

    def extract_object(parsed: Column) -> Column:
        is_valid = F.isnull(parsed["rejected"]) & (parsed["end"] == _END_SENTINEL)
        return F.when(
            is_valid & (F.size(parsed["objects"]) == 1), F.get(parsed["objects"], 0)
        )

    return evaluate_once(
        from_json_strict(wrapped, wrapper_schema.add("rejected", "string")),
        extract_object,
    )


def from_json_strict(text: Column, schema: StructType | str) -> Column:
    """Call ``from_json`` with non-standard JSON extensions disabled and no string length limit."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def array_elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return _try_cast(value, "array<variant>")


def members(value: Column) -> Column:
    """Return the members of a JSON object as a map, or null for any other value."""
    return _try_cast(value, "map<string,variant>")


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object. Only objects cast to structs, regardless of keys."""
    return _try_cast(value, "struct<any_key:string>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'boolean', 'null' or 'number'."""
    scalar_type = F.schema_of_variant(value)
    return (
        F.when(is_object(value), "object")
        .when(array_elements(value).isNotNull(), "array")
        .when(value.isNull() | F.is_variant_null(value), "null")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def localized_text(message: Column, language: str) -> Column:
    """Extract the ``language`` translation from a JSON object, falling back to the raw message."""
    translation = F.try_element_at(members(parse_document(message)), F.lit(language))
    return F.coalesce(
        evaluate_once(translation, lambda value: _cast_if_exact_type(value, "STRING")),
        message,
    )


def to_variant_schema(schema: StructType) -> StructType:
    """Convert the schema's fields to variants so that they accept values of any type.

    Variants sort their keys, so map fields become maps of variants to preserve the input key order.
    """
    variant_type = VariantType()
    variant_schema = StructType()
    map_type = MapType(StringType(), variant_type)
    for field in schema:
        variant_schema.add(
            field.name,
            map_type if isinstance(field.dataType, MapType) else variant_type,
        )
    return variant_schema


def cast_record(record: Column, schema: StructType) -> Column:
    """Cast a record parsed with ``to_variant_schema`` to a ``schema`` struct.

    A value of the wrong type becomes null without affecting the other fields.
    """

    def cast_field(field: StructField) -> Column:
        cast_fn = _cast_map if isinstance(field.dataType, MapType) else _cast_variant
        return cast_fn(record[field.name], field.dataType).alias(field.name)

    return F.struct(*map(cast_field, schema))


def _cast_variant(value: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            fields = (
                _cast_variant(
                    F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType
                ).alias(f.name)
                for f in data_type
            )
            return F.when(is_object(value), F.struct(*fields))
        case ArrayType():
            return F.transform(
                array_elements(value),
                lambda item: _cast_variant(item, data_type.elementType),
            )
        case MapType():
            return _cast_map(members(value), data_type)
        case TimestampType():
            return parse_server_time(_try_cast(value, "string"))
        case BooleanType():
            return _cast_if_exact_type(value, "BOOLEAN")
        case IntegralType():
            return _cast_if_exact_type(value, "BIGINT").try_cast(data_type)
        case _:
            return evaluate_once(value, _scalar_text).try_cast(data_type)


def _cast_map(entries: Column, data_type: MapType) -> Column:
    keys = F.map_keys(entries)

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    last_entries = F.map_from_entries(
        F.filter(F.map_entries(entries), is_last_occurrence)
    )
    has_duplicate_keys = F.size(F.array_distinct(keys)) < F.size(keys)
    deduplicated = F.when(has_duplicate_keys, last_entries).otherwise(entries)
    return F.transform_values(
        deduplicated, lambda _, item: _cast_variant(item, data_type.valueType)
    )


def _scalar_text(value: Column) -> Column:
    return F.when(
        array_elements(value).isNull() & ~is_object(value), _try_cast(value, "string")
    )


def _depth_change(chunk: Column) -> Column:
    bracket = F.right(chunk, F.lit(1))
    return (
        F.when(bracket.isin("[", "{"), 1).when(bracket.isin("]", "}"), -1).otherwise(0)
    )


def _quote_deep_values(text: Column, chunks: Column) -> Column:
    """Reassemble JSON from ``chunks``, quoting values nested too deeply for Spark to parse.

    Returns null if a nested layer is invalid or the brackets are unbalanced.
    """

    def make_state(*values: Column | int | str) -> Column:
        fields = zip(
            ("depth", "taken", "deep_start", "layer", "enclosing"), values, strict=True
        )
        return F.struct(*(F.lit(value).alias(name) for name, value in fields))

    def update_state(acc: Column, chunk: Column) -> Column:
        depth = acc.depth + _depth_change(chunk)
        offset = acc.taken + F.length(chunk)
        layer = F.concat(acc.layer, chunk)
        min_depth = F.least(depth, acc.depth)
        is_boundary = (
            (depth != acc.depth) & (min_depth > 0) & (min_depth % _LEVELS_AT_ONCE == 0)
        )
        is_outermost = min_depth == _LEVELS_AT_ONCE

        pushed_stack = F.array_prepend(
            acc.enclosing, F.left(layer, F.length(layer) - 1)
        )
        deep_start = F.when(is_outermost, offset).otherwise(acc.deep_start)
        enter_state = make_state(
            depth, offset, deep_start, F.right(chunk, F.lit(1)), pushed_stack
        )

        deep_text = F.when(
            is_outermost, text.substr(acc.deep_start, offset - acc.deep_start + 1)
        )
        placeholder = F.when(
            F.try_parse_json(layer).isNotNull(), F.to_json(F.array(deep_text))
        )
        parent = F.get(acc.enclosing, 0)
        popped_stack = F.slice(acc.enclosing, 2, F.size(acc.enclosing))
        exit_state = make_state(
            depth, offset, acc.deep_start, F.concat(parent, placeholder), popped_stack
        )

        same_layer_state = make_state(
            depth, offset, acc.deep_start, layer, acc.enclosing
        )
        return (
            F.when(~is_boundary, same_layer_state)
            .when(depth > acc.depth, enter_state)
            .otherwise(exit_state)
        )

    initial_state = make_state(0, 0, 0, "", F.array().cast("array<string>"))
    return F.aggregate(
        chunks,
        initial_state,
        update_state,
        lambda acc: F.when(acc.depth == 0, acc.layer),
    )


def _cast_if_exact_type(value: Column, type_name: str) -> Column:
    """Cast a value only if its parsed type matches exactly: "7" and 7.0 are not integers."""
    return F.when(F.schema_of_variant(value) == type_name, _try_cast(value, type_name))


def _try_cast(value: Column, type_name: str) -> Column:
    return F.try_variant_get(value, "$", type_name)
