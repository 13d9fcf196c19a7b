"""Python fallback parser for JSON of any depth or size that Spark would reject or alter.

Objects are parsed as tuples of key-value pairs to preserve duplicate keys and their order. Numbers
keep their original text representation.
"""

import json
import re
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_PARSE_DEPTH = 200
_JSON_TOKEN_PATTERN = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|NaN|Infinity', re.DOTALL
)

# Maximum nesting depth and key/number length, both well within the limits of Spark's parser.
_PLAIN_DEPTH, _PLAIN_LENGTH = 100, 900

_TEXT = pa.string()
_RECORDS = pa.list_(
    pa.struct({"content": _TEXT, "plain": _TEXT, "types": pa.map_(_TEXT, _TEXT)})
)


class _RawToken(str):
    """A number or punctuation token that is serialized without quotes."""


_TYPES = {
    tuple: "object",
    list: "array",
    str: "string",
    _RawToken: "number",
    bool: "boolean",
}


def page_results(body: str, number: type = str) -> list | None:
    """Return a page's ``results`` array, or None unless the body is a JSON object that has one."""
    page = _try_parse_document(body, number)
    results = dict(page).get("results") if isinstance(page, tuple) else None
    return results if isinstance(results, list) else None


def line_record(line: str, number: type = str) -> list | None:
    """Parse a line into a single-record list, or return None if it is not one JSON object."""
    record = _try_parse_document(line, number)
    return [record] if isinstance(record, tuple) else None


def parse_records_fallback(
    text: Column, extract_records: Callable[[str, type], list | None]
) -> Column:
    """Parse records from text that Spark's parser rejected, returning null if it is malformed.

    Each record has its full ``content`` as compact JSON. Objects also have the JSON ``types`` of
    their members and a simplified ``plain`` version that Spark can parse, with deeply nested
    containers emptied, oversized keys dropped and oversized numbers converted to strings.
    """

    def parse_payload(payload: bytes | None) -> list[dict] | None:
        records = (
            extract_records(payload.decode(errors="replace"), _RawToken)
            if payload
            else None
        )
        return records and [_describe_record(record) for record in records]

    @F.arrow_udf(from_arrow_type(_RECORDS))
    def parse_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [parse_payload(payload.as_py()) for payload in payloads], _RECORDS
        )

    return parse_batch(text.cast("binary"))


def _describe_record(record: object) -> dict:
    if not isinstance(record, tuple):
        return {"content": _serialize_json(record, is_plain=False)}
    types = {
        key.encode(errors="replace"): _TYPES.get(type(value), "null")
        for key, value in record
    }
    content, plain = (_serialize_json(record, is_plain) for is_plain in (False, True))
    return {"content": content, "plain": plain, "types": list(types.items())}


def _serialize_json(record: object, is_plain: bool) -> str:
    """Serialize a parsed value to JSON, using an explicit stack to avoid the recursion limit."""
    chunks, stack = [], [(record, 0)]
    while stack:
        value, depth = stack.pop()
        if isinstance(value, tuple | list):
            container = value[:0] if is_plain and depth >= _PLAIN_DEPTH else value
            stack += [
                (token, depth + 1)
                for token in reversed(_container_tokens(container, is_plain))
            ]
        elif isinstance(value, _RawToken) and not (
            is_plain and len(value) > _PLAIN_LENGTH
        ):
            chunks.append(value)
        else:
            chunks.append(json.dumps(value, ensure_ascii=False))
    return "".join(chunks).encode(errors="backslashreplace").decode()


def _container_tokens(container: tuple | list, is_plain: bool) -> list:
    """Return the keys, values and punctuation of an object or array, in order."""
    comma, colon = _RawToken(","), _RawToken(":")
    if isinstance(container, list):
        brackets = "[]"
        tokens = [token for item in container for token in (comma, item)]
    else:
        pairs = (
            pair
            for pair in container
            if not (is_plain and len(pair[0]) > _PLAIN_LENGTH)
        )
        brackets = "{}"
        tokens = [token for key, item in pairs for token in (comma, key, colon, item)]
    return [_RawToken(brackets[0]), *tokens[1:], _RawToken(brackets[1])]


def _try_parse_document(text: str, number: type) -> object:
    """Parse a JSON document, returning None if it is invalid."""
    try:
        try:
            return _parse(text, number, _reject_constant)
        except RecursionError:
            return _parse_deeply_nested(text, number)
    except ValueError:
        return None


def _parse(text: str, number: type, constant: Callable[[str], object]) -> object:
    return json.loads(
        text,
        object_pairs_hook=tuple,
        parse_int=number,
        parse_float=number,
        parse_constant=constant,
    )


def _parse_deeply_nested(body: str, number: type) -> object:
    """Parse 200 levels at a time, innermost first, with NaN as a placeholder for parsed values."""

    def parse_layer(fragments: list[str], values: list) -> object:
        value_iter = iter(values)
        return _parse("NaN".join(fragments), number, lambda _: next(value_iter))

    layers, depth, offset = [([], [])], 0, 0
    for token in _JSON_TOKEN_PATTERN.finditer(body):
        if token[0] in ("[", "{"):
            depth += 1
            if depth % _MAX_PARSE_DEPTH == 0 and depth > 0:
                layers[-1][0].append(body[offset : token.start()])
                layers.append(([], []))
                offset = token.start()
        elif token[0] in ("]", "}"):
            if depth % _MAX_PARSE_DEPTH == 0 and depth > 0:
                fragments, values = layers.pop()
                layers[-1][1].append(
                    parse_layer([*fragments, body[offset : token.end()]], values)
                )
                offset = token.end()
            depth -= 1
        elif not token[0].startswith('"'):
            _reject_constant(token[0])
    if depth:
        raise ValueError("The brackets don't match")
    [(fragments, values)] = layers
    return parse_layer([*fragments, body[offset:]], values)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
