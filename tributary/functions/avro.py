"""Schema-tagged Avro messages as Spark column expressions.

A framed message is byte ``0x00``, the writer schema id as a 4-byte
big-endian integer, then the record body: its fields in the writer schema's
order, an ``int`` or ``long`` as a zigzag varint and a ``string`` as the
zigzag varint of its UTF-8 byte length followed by those bytes.

Encoding is built from shifts and bitwise operators, so it runs inside
whole-stage codegen. Decoding follows positions that depend on the bytes
before, which column expressions can only express at length; it runs over
Arrow batches instead. Only records of ``string``, ``int`` and ``long``
fields are supported; anything else is rejected when the plan is built.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.avro_batches import HEADER_BYTES, decode_batch

MAGIC_HEX = "00"
SPARK_TYPES = {"string": "string", "int": "int", "long": "long"}
SUPPORTED_TYPES = tuple(SPARK_TYPES)


class UnsupportedSchema(ValueError):
    """A writer or reader schema uses a type the column codec does not handle."""


@dataclass(frozen=True)
class RecordSchema:
    """A flat Avro record: ordered ``(field name, primitive type)`` pairs."""

    name: str
    fields: tuple[tuple[str, str], ...]

    @staticmethod
    def parse(schema_json: str) -> "RecordSchema":
        doc = json.loads(schema_json)
        if doc.get("type") != "record":
            raise UnsupportedSchema(f"not a record schema: {schema_json[:80]}")
        fields = []
        for f in doc["fields"]:
            t = f["type"]
            if isinstance(t, dict):
                t = t.get("type")
            if t not in SUPPORTED_TYPES:
                raise UnsupportedSchema(f"field {f['name']!r} has unsupported type {f['type']!r}")
            fields.append((f["name"], t))
        return RecordSchema(doc.get("name", ""), tuple(fields))


# ---------------------------------------------------------------- encoding


def _zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def _varint_hex(z: Column) -> Column:
    """Hex text of the base-128 varint of a zigzag-encoded long (1 to 10 bytes)."""
    parts = []
    for i in range(10):
        rest = F.shiftrightunsigned(z, 7 * i)
        # Shifts wrap at 64 bits, so the tenth byte never continues.
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0 if 7 * (i + 1) < 64 else F.lit(False)
        byte = rest.bitwiseAND(F.lit(127)).bitwiseOR(F.when(more, F.lit(128)).otherwise(F.lit(0)))
        digits = F.lpad(F.hex(byte), 2, "0")
        parts.append(digits if i == 0 else F.when(rest != 0, digits))
    return F.concat_ws("", *parts)


def encode_field_hex(value: Column, avro_type: str) -> Column:
    """Hex text of one field's encoding."""
    if avro_type in ("int", "long"):
        return _varint_hex(_zigzag(value))
    if avro_type == "string":
        s = value.cast("string")
        return F.concat(_varint_hex(_zigzag(F.octet_length(s))), F.hex(s))
    raise UnsupportedSchema(f"cannot encode type {avro_type!r}")


def encode_body(columns: Mapping[str, Column], schema: RecordSchema) -> Column:
    """The Avro binary body of a record whose fields come from ``columns`` (by field name)."""
    missing = [n for n, _ in schema.fields if n not in columns]
    if missing:
        raise UnsupportedSchema(f"no column for fields {missing} of {schema.name}")
    return F.unhex(F.concat(*[encode_field_hex(columns[n], t) for n, t in schema.fields]))


def encode_framed(columns: Mapping[str, Column], schema: RecordSchema, schema_id: int) -> Column:
    """A framed message: ``0x00``, the 4-byte big-endian schema id, then the body."""
    header = MAGIC_HEX + f"{schema_id & 0xFFFFFFFF:08X}"
    body = [encode_field_hex(columns[n], t) for n, t in schema.fields]
    return F.unhex(F.concat(F.lit(header), *body))


# ---------------------------------------------------------------- decoding


def header_id(value: Column) -> Column:
    """The 4-byte big-endian id after the first byte, as a signed int; null if shorter than 5 bytes."""
    unsigned = F.conv(F.hex(value.substr(F.lit(2), F.lit(4))), 16, 10).cast("long")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned)
    return F.when(F.length(value) >= HEADER_BYTES, signed.cast("int"))


def decode_frames(
    df: DataFrame,
    value: str,
    writers: Mapping[int, RecordSchema],
    reader: Sequence[tuple[str, str, str]],
) -> DataFrame:
    """Decode framed messages in ``value`` against their writer schemas, resolved to a reader.

    ``writers`` maps schema id to writer schema. ``reader`` lists ``(field
    name, type, output column)``. Resolution is by field name: extra writer
    fields are skipped, an ``int`` widens to ``long``, and a reader field the
    writer lacks makes the message undecodable.

    Adds ``header_id`` (id when at least 5 bytes), ``schema_id`` (id when the
    frame is well formed), ``reason`` (null when decoded, or why not; null
    for a null value too) and one column per reader field.
    """
    targets = ["header_id", "schema_id", "reason", *[target for _, _, target in reader]]
    types = ["int", "int", "string", *[SPARK_TYPES[t] for _, t, _ in reader]]
    writers = dict(writers)

    @F.arrow_udf(f"struct<{','.join(f'`{n}`:{t}' for n, t in zip(targets, types))}>")
    def decode(values: pa.Array) -> pa.Array:
        return decode_batch(values, writers, reader)

    name = "decoded"
    while name in df.columns:
        name = f"_{name}"
    # Marked as it is so that filters on its fields do not decode a second time.
    decoded = df.withColumn(name, decode.asNondeterministic()(F.col(value)))
    return decoded.select(*[F.col(f"`{c}`") for c in df.columns if c not in targets],
                          *[F.col(name).getField(t).alias(t) for t in targets])
