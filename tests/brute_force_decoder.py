"""A slow, obviously-correct decoder of framed messages, used to check the Spark plans."""

import json

MASK64 = (1 << 64) - 1


def _varint(b, i, max_bytes):
    n, shift = 0, 0
    for k in range(max_bytes):
        if i + k >= len(b):
            return None
        x = b[i + k]
        n |= (x & 0x7F) << shift
        shift += 7
        if x < 128:
            return i + k + 1, n & MASK64
    return None


def _zz(raw):
    return (raw >> 1) ^ -(raw & 1)


def decode(value, writers):
    """(header_id, schema_id, reason, event_id, event_ts) of one framed message."""
    if value is None:
        return None, None, None, None, None
    b = bytes(value)
    if len(b) < 5:
        return None, None, "short_header", None, None
    hid = int.from_bytes(b[1:5], "big", signed=True)
    if b[0] != 0:
        return hid, None, "bad_magic", None, None
    if hid not in writers:
        return hid, hid, "unknown_schema", None, None
    pos, got = 5, {}
    for name, t in writers[hid]:
        r = _varint(b, pos, 10 if t == "long" else 5)
        if r is None:
            return hid, hid, "bad_body", None, None
        pos, raw = r
        v = _zz(raw)
        if t == "string":
            if v < 0 or pos + v > len(b):
                return hid, hid, "bad_body", None, None
            got.setdefault(name, (t, b[pos:pos + v].decode("utf-8", errors="replace")))
            pos += v
        else:
            if t == "int" and not (-(2**31) <= v < 2**31):
                return hid, hid, "bad_body", None, None
            got.setdefault(name, (t, v))
    if pos != len(b):
        return hid, hid, "bad_body", None, None
    eid, ets = got.get("eventId"), got.get("eventTimestamp")
    if eid is None or ets is None or eid[0] != "string" or ets[0] not in ("int", "long"):
        return hid, hid, "missing_field", None, None
    return hid, hid, None, eid[1], ets[1]


def registry_writers(con):
    out = {}
    for sid, js in con.execute("select schema_id, schema_json from schema_registry").fetchall():
        out[sid] = [(f["name"], f["type"]) for f in json.loads(js)["fields"]]
    return out


def decoded_table(con, writers):
    """One row per distinct message position: position, publish_time, decode result, value length."""
    rows = con.execute(
        'select distinct topic, partition, "offset", publish_time, value from biz_messages'
    ).fetchall()
    out = []
    for topic, part, off, pub, value in rows:
        hid, sid, reason, eid, ets = decode(value, writers)
        out.append((topic, part, off, pub, hid, sid, reason, eid, ets,
                    None if value is None else len(value), value is None))
    return out
