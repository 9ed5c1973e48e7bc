"""Decode raw Avro binary records, as carried by message broker topics, into typed columns.

Spark's optional Avro connector accepts trailing bytes and invalid UTF-8, so it cannot reliably detect
corrupt messages. Here each task decodes its Arrow batches one field at a time, vectorized across all
payloads in the batch with a NumPy array of read offsets. Large collections are first scanned
sequentially for item offsets, and their items are then decoded together as a batch of their own.
"""

import copy
import json
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}
_FIXED_BYTES = {"null": 0, "boolean": 1, "float": 4, "double": 8}

# Collections are decoded in one vectorized pass per item up to this limit; larger ones take one extra pass.
_MAX_VECTORIZED_ITEMS = 32

# Matches well-formed UTF-8 byte sequences as defined by RFC 3629.
_UTF8 = (
    r"\A(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
    r"|\xed[\x80-\x9f][\x80-\xbf]|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}"
    r"|\xf4[\x80-\x8f][\x80-\xbf]{2})*\z"
)


def _resolve_schema(schema: str | list | Mapping, named_types: dict[str, dict]) -> dict:
    """Normalize an Avro schema to nested dictionaries, resolving references to named types."""
    if isinstance(schema, str):
        if schema in _PRIMITIVES:
            return {"type": schema}
        if schema.rpartition(".")[2] not in named_types:
            raise ValueError(f"unknown or recursive Avro type {schema!r}")
        return named_types[schema.rpartition(".")[2]]
    if isinstance(schema, list):
        branches = [_resolve_schema(branch, named_types) for branch in schema]
        non_null_indices = [
            index for index, branch in enumerate(branches) if branch["type"] != "null"
        ]
        if len(branches) != 2 or len(non_null_indices) != 1:
            raise ValueError(
                f"only unions of null and one other type are supported, not {schema!r}"
            )
        return {
            "type": "optional",
            "branch": non_null_indices[0],
            "of": branches[non_null_indices[0]],
        }
    resolved = dict(schema)
    if schema["type"] == "record":
        resolved["fields"] = {
            field["name"]: _resolve_schema(field["type"], named_types)
            for field in schema["fields"]
        }
    elif schema["type"] in ("array", "map"):
        resolved["of"] = _resolve_schema(
            schema["items" if schema["type"] == "array" else "values"], named_types
        )
    elif schema["type"] not in ("enum", "fixed"):
        return _resolve_schema(schema["type"], named_types)
    if "name" in schema:
        named_types[schema["name"].rpartition(".")[2]] = resolved
    return resolved


def _map_entry(value_schema: dict) -> dict:
    return {
        "type": "record",
        "fields": {"key": {"type": "string"}, "value": value_schema},
    }


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


class _PayloadSkipper:
    """Skips values in a single payload without decoding them. Reading past the end raises IndexError."""

    def __init__(self, data: bytes):
        self.data, self.position = data, 0

    def advance(self, size: int) -> None:
        if not 0 <= size <= len(self.data) - self.position:
            raise IndexError("the value does not fit the payload")
        self.position += size

    def integer(self) -> int:
        bits = 0
        for shift in range(0, 64, 7):
            byte = self.data[self.position]
            self.position += 1
            bits |= (byte & 0x7F) << shift
            if byte <= (1 if shift == 63 else 0x7F):
                return (bits >> 1) ^ -(bits & 1)
        raise IndexError("the number does not fit 64 bits")

    def item_starts(self, schema: dict) -> list[int]:
        """Skip a collection and return the start offset of each item."""
        starts = []
        while count := self.integer():
            block_size = self.integer() if count < 0 else None
            block_start = self.position
            if abs(count) > len(self.data) - block_start:
                raise IndexError("the items do not fit the payload")
            for _ in range(abs(count)):
                starts.append(self.position)
                self.skip(schema)
            if block_size not in (None, self.position - block_start):
                raise IndexError("the items do not fill their block")
        return starts

    def skip(self, schema: dict) -> None:
        match schema["type"]:
            case "bytes" | "string":
                self.advance(self.integer())
            case "int" | "long" | "enum":
                self.integer()
            case "optional":
                if self.integer() == schema["branch"]:
                    self.skip(schema["of"])
            case "record":
                for field in schema["fields"].values():
                    self.skip(field)
            case "array":
                self.item_starts(schema["of"])
            case "map":
                self.item_starts(_map_entry(schema["of"]))
            case avro_type:
                self.advance(
                    schema["size"] if avro_type == "fixed" else _FIXED_BYTES[avro_type]
                )


class _BatchDecoder:
    """Vectorized decoder that tracks one read offset per payload. ``rows`` arguments index into the batch."""

    def __init__(self, payloads: pa.Array):
        array = payloads.cast(pa.large_binary())
        offsets = np.frombuffer(array.buffers()[1], np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        self.data = np.append(
            np.frombuffer(array.buffers()[2] or b"", np.uint8), np.zeros(8, np.uint8)
        )
        self.position = offsets[:-1].copy()
        self.end = offsets[1:]
        self.good = array.is_valid().to_numpy(zero_copy_only=False)

    def require(self, rows: np.ndarray, condition: np.ndarray) -> None:
        self.good[rows[~condition]] = False

    def advance(self, rows: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Advance by ``sizes`` bytes and return the previous offsets. Corrupt payloads do not advance."""
        starts = self.position[rows]
        self.require(rows, (sizes >= 0) & (sizes <= self.end[rows] - starts))
        self.position[rows] += sizes * self.good[rows]
        return starts

    def integers(self, rows: np.ndarray) -> np.ndarray:
        """Decode one zigzag varint per row, returning 0 for corrupt payloads."""
        bits = np.zeros(len(rows), np.uint64)
        pending = np.arange(len(rows))
        for shift in range(0, 64, 7):
            byte = self.data[self.advance(rows[pending], 1)]
            bits[pending] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            pending = pending[byte > (1 if shift == 63 else 0x7F)]
            if not len(pending):
                break
        self.good[rows[pending]] = False
        return (
            (bits >> np.uint64(1)).astype(np.int64)
            ^ -(bits & np.uint64(1)).astype(np.int64)
        ) * self.good[rows]

    def binary(self, rows: np.ndarray, sizes: np.ndarray | int) -> pa.Array:
        starts = self.advance(rows, sizes)
        sizes = self.position[rows] - starts
        offsets = _offsets(sizes)
        content = self.data[
            np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(content)]
        )

    def long_items(
        self, rows: np.ndarray, starts: np.ndarray, schema: dict
    ) -> tuple[np.ndarray, pa.Array]:
        """Like :meth:`items`, but decode all items of the collections at ``starts`` in a single pass."""
        item_offsets = []
        for row, start in zip(rows, starts):
            skipper = _PayloadSkipper(self.data[start : self.end[row]].tobytes())
            try:
                item_offsets.append(
                    start + np.array(skipper.item_starts(schema), np.int64)
                )
                self.position[row] = start + skipper.position
            except IndexError:
                item_offsets.append(np.zeros(0, np.int64))
                self.good[row] = False
        parents = np.repeat(np.arange(len(rows)), list(map(len, item_offsets)))
        decoder = copy.copy(self)
        decoder.position, decoder.end, decoder.good = (
            np.concatenate(item_offsets),
            self.end[rows[parents]],
            np.ones(len(parents), bool),
        )
        values = decoder.read(np.arange(len(parents)), schema)
        self.require(rows[parents], decoder.good)
        return parents, values

    def items(self, rows: np.ndarray, schema: dict) -> tuple[np.ndarray, pa.Array]:
        """Decode one collection per row; return parent indices into ``rows`` and the flattened items, in order."""
        remaining = np.zeros(len(rows), np.int64)
        block_end = np.full(len(rows), -1)
        active = np.arange(len(rows))
        starts = self.position[rows]
        parent_chunks = []
        value_chunks = []
        while not value_chunks or (
            len(active) and len(value_chunks) < _MAX_VECTORIZED_ITEMS
        ):
            at_header = active[remaining[active] == 0]
            self.require(
                rows[at_header],
                (block_end[at_header] == -1)
                | (block_end[at_header] == self.position[rows[at_header]]),
            )
            counts = self.integers(rows[at_header])
            remaining[at_header], block_end[at_header] = np.abs(counts), -1
            size_prefixed = at_header[counts < 0]
            block_sizes = self.integers(rows[size_prefixed])
            self.require(rows[size_prefixed], block_sizes >= 0)
            block_end[size_prefixed] = self.position[rows[size_prefixed]] + block_sizes
            bytes_left = self.end[rows[at_header]] - self.position[rows[at_header]]
            self.require(
                rows[at_header],
                (remaining[at_header] >= 0) & (remaining[at_header] <= bytes_left),
            )
            active = active[(remaining[active] > 0) & self.good[rows[active]]]
            parent_chunks.append(active)
            value_chunks.append(self.read(rows[active], schema))
            remaining[active] -= 1
        parents = np.concatenate(parent_chunks)
        values = pa.concat_arrays(value_chunks)
        if len(active):
            is_complete = ~np.isin(parents, active)
            long_parents, long_values = self.long_items(
                rows[active], starts[active], schema
            )
            parents = np.concatenate([parents[is_complete], active[long_parents]])
            values = pa.concat_arrays([values.filter(is_complete), long_values])
        order = np.argsort(parents, kind="stable")
        return parents[order], values.take(order)

    def read(self, rows: np.ndarray, schema: dict) -> pa.Array:
        """Decode one value of ``schema`` per row. The result is undefined for corrupt payloads."""
        match schema["type"]:
            case "null":
                return pa.nulls(len(rows), pa.string())
            case "boolean":
                byte = self.data[self.advance(rows, 1)]
                self.require(rows, byte < 2)
                return pa.array(byte == 1)
            case "int":
                numbers = self.integers(rows)
                self.require(rows, numbers == numbers.astype(np.int32))
                return pa.array(numbers.astype(np.int32))
            case "long":
                return pa.array(self.integers(rows))
            case "float" | "double" as avro_type:
                size = _FIXED_BYTES[avro_type]
                return pa.array(
                    self.data[self.advance(rows, size)[:, None] + np.arange(size)]
                    .view(f"<f{size}")
                    .ravel()
                )
            case "fixed":
                return self.binary(rows, schema["size"])
            case "bytes":
                return self.binary(rows, self.integers(rows))
            case "string":
                raw = self.binary(rows, self.integers(rows))
                is_utf8 = pc.match_substring_regex(raw, _UTF8)
                self.require(rows, is_utf8.to_numpy(zero_copy_only=False))
                return pc.if_else(is_utf8, raw, b"").cast(pa.string())
            case "enum":
                index = self.integers(rows)
                self.require(rows, (index >= 0) & (index < len(schema["symbols"])))
                return pa.array(schema["symbols"]).take(index * self.good[rows])
            case "optional":
                branch = self.integers(rows)
                self.require(rows, (branch == 0) | (branch == 1))
                non_null = branch == schema["branch"]
                return self.read(rows[non_null], schema["of"]).take(
                    pa.array(np.cumsum(non_null) - 1, mask=~non_null)
                )
            case "record":
                columns = [
                    self.read(rows, field) for field in schema["fields"].values()
                ]
                return pa.StructArray.from_arrays(columns, list(schema["fields"]))
            case "array":
                parents, values = self.items(rows, schema["of"])
                return pa.ListArray.from_arrays(
                    _offsets(np.bincount(parents, minlength=len(rows))), values
                )
            case _:
                return self.maps(rows, schema["of"])

    def maps(self, rows: np.ndarray, value_schema: dict) -> pa.Array:
        """Decode one map per row, keeping the last value for duplicate keys."""
        parents, entries = self.items(rows, _map_entry(value_schema))
        key_positions = pa.table(
            {
                "owner": parents,
                "key": entries.field("key"),
                "place": np.arange(len(parents)),
            }
        )
        last_positions = key_positions.group_by(
            ["owner", "key"], use_threads=False
        ).aggregate([("place", "max")])
        indices = np.sort(last_positions["place_max"].to_numpy())
        offsets = _offsets(np.bincount(parents[indices], minlength=len(rows)))
        return pa.MapArray.from_arrays(
            offsets,
            entries.field("key").take(indices),
            entries.field("value").take(indices),
        )


def _decode(payloads: pa.Array, schema: dict) -> pa.Array:
    decoder = _BatchDecoder(payloads)
    rows = np.arange(len(payloads))
    values = decoder.read(rows, schema)
    return values.take(
        pa.array(rows, mask=~decoder.good | (decoder.position != decoder.end))
    )


def decode_avro(
    df: DataFrame, column: str, schema: str | Mapping, output_col: str = "record"
) -> DataFrame:
    """Decode the Avro payloads in ``column`` into ``output_col``, for a batch or streaming DataFrame.

    ``schema`` is an Avro schema, either a JSON string or already parsed. Enums map to strings,
    ``fixed`` to binary, and a union of null and one other type to a nullable value; other unions are
    rejected. The result is null if the payload is null, is truncated, has trailing bytes or
    otherwise violates the schema.
    """
    resolved = _resolve_schema(
        json.loads(schema) if isinstance(schema, str) else schema, {}
    )
    value_type = from_arrow_type(_decode(pa.array([None], pa.binary()), resolved).type)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for payloads in batches:
            yield pa.StructArray.from_arrays([_decode(payloads, resolved)], ["value"])

    decode_udf = F.arrow_udf(
        decode_batches, StructType([StructField("value", value_type)])
    )
    # Mark the UDF non-deterministic so that a downstream filter on the result does not evaluate it twice.
    return df.withColumn(output_col, decode_udf.asNondeterministic()(column)["value"])
