"""Decoding Arrow batches of framed Avro messages, a field of all messages at a time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

if TYPE_CHECKING:
    from tributary.functions.avro import RecordSchema

HEADER_BYTES = 5
# Longest varint per type; a string length is an int, as in the Avro reader.
MAX_VARINT_BYTES = {"int": 5, "long": 10, "string": 5}
ARROW_TYPES = {"string": pa.string(), "int": pa.int32(), "long": pa.int64()}

# Why a message cannot be decoded, in the order the checks apply.
SHORT_HEADER = "short_header"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"
MISSING_FIELD = "missing_field"


def resolvable(writer_type: str, reader_type: str) -> bool:
    return writer_type == reader_type or (writer_type == "int" and reader_type == "long")


def _numbers(data: np.ndarray, at: np.ndarray, end: np.ndarray, ok: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The zigzag varints at ``at``, and where each ends; ``ok`` becomes false where none ends within ``most`` bytes."""
    raw, after, going = np.zeros(len(at), np.uint64), at.copy(), ok.copy()
    ended = np.zeros(len(at), bool)
    for k in range(most):
        going &= after < end
        if not going.any():
            break
        byte = np.where(going, data[np.where(going, after, 0)], 0).astype(np.uint64)
        raw |= (byte & np.uint64(127)) << np.uint64(7 * k)
        after += going
        ended |= going & (byte < 128)
        going &= byte >= 128
    ok &= ended
    return (raw >> np.uint64(1)).view(np.int64) ^ -(raw & np.uint64(1)).view(np.int64), after


def _texts(data: np.ndarray, start: np.ndarray, size: np.ndarray, filled: np.ndarray) -> pa.Array:
    """The bytes of ``data`` from ``start`` on, ``size`` of them, as strings; null where not ``filled``."""
    size = np.where(filled, size, 0)
    ends = np.cumsum(size)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - size), size)
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    mask = np.packbits(filled, bitorder="little")
    return pa.Array.from_buffers(pa.string(), len(size), [pa.py_buffer(b) for b in (mask, offsets, data[places])])


def decode_batch(
    values: pa.Array, writers: Mapping[int, RecordSchema], reader: Sequence[tuple[str, str, str]]
) -> pa.StructArray:
    """``header_id``, ``schema_id``, ``reason`` and the reader's columns for each message of ``values``."""
    values = values.cast(pa.large_binary())
    count = len(values)
    filled = values.is_valid().to_numpy(zero_copy_only=False)
    edges = np.frombuffer(values.buffers()[1], np.int64, count + 1, values.offset * 8) if count else np.zeros(1, np.int64)
    # A spare byte in front lets positions of absent bytes point somewhere.
    body = values.buffers()[2] if count else None
    data = np.concatenate([np.zeros(1, np.uint8), np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8)])
    start, end = edges[:-1] + 1, edges[1:] + 1
    framed = filled & (end - start >= HEADER_BYTES)
    header = np.zeros(count, np.int64)
    for k in range(1, HEADER_BYTES):
        header = header << 8 | np.where(framed, data[np.where(framed, start + k, 0)], 0)
    header = header.astype(np.uint32).view(np.int32)
    magic = framed & (data[np.where(framed, start, 0)] == 0)

    reasons = np.array([None, SHORT_HEADER, BAD_MAGIC, UNKNOWN_SCHEMA, BAD_BODY, MISSING_FIELD], object)
    why = np.where(~filled, 0, np.where(~framed, 1, np.where(~magic, 2, 3)))
    found = {name: (np.zeros(count, np.int64), np.zeros(count, np.int64)) for name, _, _ in reader}
    wanted = {name: t for name, t, _ in reader}
    for schema_id, schema in writers.items():
        rows = np.flatnonzero(magic & (header == schema_id))
        if not len(rows):
            continue
        at, last, ok = start[rows] + HEADER_BYTES, end[rows], np.ones(len(rows), bool)
        seen, resolved = set(), set()
        for name, t in schema.fields:
            number, at = _numbers(data, at, last, ok, MAX_VARINT_BYTES[t])
            begin = at
            if t == "string":
                ok &= (number >= 0) & (number <= last - at)
                at = at + np.where(ok, number, 0)
            elif t == "int":
                ok &= (number >= -(2**31)) & (number < 2**31)
            if name in wanted and name not in seen and resolvable(t, wanted[name]):
                resolved.add(name)
                found[name][0][rows], found[name][1][rows] = number, begin
            seen.add(name)
        ok &= at == last
        why[rows] = np.where(ok, 0 if len(resolved) == len(wanted) else 5, 4)

    good = filled & (why == 0)
    columns = []
    for name, t, _ in reader:
        number, begin = found[name]
        columns.append(_texts(data, begin, number, good) if t == "string"
                       else pa.array(number, mask=~good).cast(ARROW_TYPES[t]))
    return pa.StructArray.from_arrays(
        [pa.array(header, mask=~framed), pa.array(header, mask=~magic), pa.array(reasons[why], pa.string()), *columns],
        ["header_id", "schema_id", "reason", *[target for _, _, target in reader]])
