"""Validate JSON documents and split arrays into objects before Spark parses them.

Spark's parser ignores trailing content, rejects duplicate keys unless the session allows them, and
does not distinguish malformed input from input that exceeds its depth and length limits. This step
has no such limits and handles these cases, so Spark parses one small, well-formed object at a time.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tripyard.functions import ColumnOrName, as_column
from tripyard.operators.pieces import split_into_chunks

_RESULTS_PER_BATCH = 256
_OBJECT_SCHEMA = (
    "struct<position int, id string, num_fields int, source string, without_repeats string, "
    "key_order array<array<string>>>"
)
_LIST_START = re.compile(r"[ \t\r\n]*+\[[ \t\r\n]*+")
_LIST_END = re.compile(r"[ \t\r\n]*+\][ \t\r\n]*+\Z")
_COMMA = re.compile(r"[ \t\r\n]*+,[ \t\r\n]*+(?!\])")
_TOKEN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[^][{}"]++|.', re.DOTALL)
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def list_objects(text: ColumnOrName, is_last: Column | bool = True) -> Column:
    """Return the objects in ``text`` if it is exactly one JSON array, else null. Each struct has:

    - ``position`` in the array, ``num_fields``, and the top-level ``id`` if that is a string;
    - ``source``: the object's raw JSON;
    - ``key_order``: the key paths of its leaves in source order. Spark sorts keys, so this is set
      when keys containing dots or brackets could make two flattened paths collide.

    If ``is_last`` is false, the text continues in the next row; see :func:`with_parsed_json`.
    """
    return _map_texts(text, is_last, _parse_object_list, f"array<{_OBJECT_SCHEMA}>")


def sole_object(text: ColumnOrName, is_last: Column | bool = True) -> Column:
    """Return a :func:`list_objects` struct if ``text`` is exactly one JSON object, else null."""
    return _map_texts(text, is_last, _parse_single_object, _OBJECT_SCHEMA)


def with_parsed_json(
    df: DataFrame,
    output_column: str,
    parser: Callable[[str, Column], Column],
    text: ColumnOrName,
) -> DataFrame:
    """Parse ``text`` into ``output_column`` using :func:`list_objects` or :func:`sole_object`.

    Documents are sent in chunks, so a task holds only a small batch and one document in memory.
    """
    is_last = F.isnotnull("row")
    parsed_df = split_into_chunks(df.drop(output_column), text).select(
        "row", parser("piece", is_last).alias(output_column)
    )
    return parsed_df.where(is_last).select("row.*", output_column)


def as_variant(parsed: Column) -> Column:
    """Convert a parsed object to a variant, keeping the last value of each duplicate key.

    Returns null if the object exceeds Spark's limits.
    """
    return F.try_parse_json(F.coalesce(parsed["without_repeats"], parsed["source"]))


def _map_texts(
    text: ColumnOrName,
    is_last: Column | bool,
    parser: Callable[[str], object],
    data_type: str,
) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def try_parse(content: bytes | None) -> object:
        try:
            return parser(content.decode()) if content else None
        except ValueError:
            return None

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        results = map(try_parse, _reassemble_texts(batches))
        while result_batch := list(islice(results, _RESULTS_PER_BATCH)):
            yield pa.array(result_batch, arrow_type)

    # Each result depends on preceding rows, so Spark must not push filters below this UDF.
    parse_udf = F.arrow_udf(parse_batches, data_type).asNondeterministic()
    return parse_udf(as_column(text).cast("binary"), F.lit(is_last))


def _reassemble_texts(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[bytes | None]:
    """Yield the full document for each final chunk, else None. Documents may span batches."""
    buffer = []
    for chunks, is_last_flags in batches:
        for chunk, is_last in zip(chunks, is_last_flags.to_pylist()):
            buffer.append(chunk.as_py() or b"")
            document = None
            if is_last:
                document, buffer = b"".join(buffer), []
            yield document


def _parse_object_list(text: str) -> list[dict]:
    decoder = _RawNumberDecoder()
    objects = []
    index = 0
    offset = _consume_pattern(_LIST_START, text, 0)
    while not _LIST_END.match(text, offset):
        parsed, offset = decoder.read(
            text, _consume_pattern(_COMMA, text, offset) if index else offset
        )
        if parsed:
            objects.append(parsed | {"position": index})
        index += 1
    return objects


def _parse_single_object(text: str) -> dict | None:
    text = text.strip(" \t\r\n")
    parsed, end = _RawNumberDecoder().read(text, 0)
    return parsed if end == len(text) else None


def _consume_pattern(pattern: re.Pattern, text: str, offset: int) -> int:
    if match := pattern.match(text, offset):
        return match.end()
    raise ValueError(f"Unexpected character at {offset}")


class _RawNumberDecoder:
    """A JSON decoder that preserves numeric literals as raw bytes."""

    def __init__(self) -> None:
        self._has_repeats = self._has_odd_keys = False
        self._decoder = json.JSONDecoder(
            object_pairs_hook=self._object,
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=self._refuse,
        )

    def read(self, text: str, start: int) -> tuple[dict | None, int]:
        """Return the parsed object at ``start`` (None for other JSON types) and its end offset."""
        self._has_repeats = self._has_odd_keys = False
        parsed = {}
        try:
            value, end = self._decoder.raw_decode(text, start)
            parsed["without_repeats"] = _encode(value) if self._has_repeats else None
            parsed["key_order"] = (
                [*dict.fromkeys(_iter_key_paths(value))] if self._has_odd_keys else None
            )
        except RecursionError:
            value, end = self._read_deep(text, start)
        if not isinstance(value, dict):
            return None, end
        parsed["id"] = (
            _replace_lone_surrogates(value["id"])
            if isinstance(value.get("id"), str)
            else None
        )
        return parsed | {"num_fields": len(value), "source": text[start:end]}, end

    def _read_deep(self, text: str, start: int) -> tuple[object, int]:
        """Validate containers iteratively, innermost first. Nested ones are returned as ``[]``."""
        stack = [[]]
        for token in _TOKEN.finditer(text, start):
            if token[0] in ("[", "{"):
                stack.append([])
            stack[-1].append(token[0])
            if token[0] in ("]", "}"):
                value = self._decoder.decode("".join(stack.pop()))
                if len(stack) == 1:
                    return value, token.end()
                stack[-1].append("[]")
        raise ValueError("A container is not closed")

    def _object(self, pairs: list[tuple]) -> dict:
        members = dict(pairs)
        keys = "".join(members)
        self._has_repeats |= len(members) < len(pairs)
        self._has_odd_keys |= "." in keys or "[" in keys
        return members

    def _refuse(self, constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")


def _encode(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join([f"{json.dumps(k)}:{_encode(v)}" for k, v in value.items()])
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join([_encode(item) for item in value]) + "]"
    return value.decode() if isinstance(value, bytes) else json.dumps(value)


def _iter_key_paths(value: object, keys: tuple = ()) -> Iterator[tuple]:
    if isinstance(value, dict):
        for key, member in value.items():
            yield from _iter_key_paths(member, (*keys, _replace_lone_surrogates(key)))
    elif isinstance(value, list):
        for item in value:
            yield from _iter_key_paths(item, (*keys, None))
    else:
        yield keys


def _replace_lone_surrogates(text: str) -> str:
    """Replace lone surrogates with ``?`` as Spark does, since UTF-8 cannot encode them."""
    return _LONE_SURROGATE.sub("?", text)
