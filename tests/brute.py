"""Brute-force references: the same results computed row by row in plain Python.

They read the Parquet dumps with pyarrow and follow the rules literally, so
they share no code with the Spark jobs.
"""

from __future__ import annotations

import hashlib
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

FIELDS = ["system_id", "model_number", "battery_level", "ambient_temperature", "humidity", "pressure", "light"]
MEAS = ["ambient_temperature", "humidity", "pressure", "light"]
UNITS = {"battery_level": "%", "ambient_temperature": "deg", "humidity": "%rH", "pressure": "mbar", "light": "Lux"}


def rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def utf8(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def _no_constants(name):
    raise ValueError(name)


def parse_object(text):
    """(is_object, pairs) using Python's strict JSON reader."""
    if text is None:
        return False, None
    try:
        pairs = json.loads(text, object_pairs_hook=lambda p: ("obj", p), parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return False, None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return False, None
    return True, pairs[1]


def _unwrap(v):
    if isinstance(v, tuple) and v and v[0] == "obj":
        return {k: _unwrap(x) for k, x in v[1]}
    if isinstance(v, list):
        return [_unwrap(x) for x in v]
    return v


def field_text(v):
    """A field value as the jobs store it: strings as is, other values as JSON text."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(_unwrap(v), separators=(",", ":"))


def judge(value):
    """(parsed, fields or None, reason)."""
    ok, pairs = parse_object(utf8(value))
    if not ok:
        return False, None, "malformed"
    last = {}
    for k, v in pairs:
        last[k] = v
    fields = {f: field_text(last.get(f)) for f in FIELDS}
    if any(last.get(f) is None for f in FIELDS):
        return True, fields, "missing_field"
    if any(k not in FIELDS for k in last):
        return True, fields, "extra_field"
    return True, fields, None


def positions(log):
    """One row per (topic, partition, offset)."""
    seen = {}
    for r in log:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def same_value(a, b):
    """Equal as text, or as numbers when both read as numbers, or as equal JSON."""
    if a == b:
        return True
    if a is None or b is None:
        return False
    try:
        return float(a) == float(b)
    except ValueError:
        pass
    try:
        return json.loads(a) == json.loads(b)
    except ValueError:
        return False


def latest_valid(log, require=("valid",)):
    best = {}
    for r in positions(log):
        parsed, fields, reason = judge(r["value"])
        if reason is not None:
            continue
        key = (r["offset"], r["partition"], r["topic"])
        sid = fields["system_id"]
        if sid not in best or key > best[sid][0]:
            best[sid] = (key, fields)
    return {sid: dict(f, seq=k[0]) for sid, (k, f) in best.items()}


def lenient_int(s):
    if s is None:
        return None
    m = re.fullmatch(r"[\x00-\x20\x7f]*([+-]?)([0-9]*)(\.[0-9]*)?[\x00-\x20\x7f]*", s, flags=re.S)
    if not m or (m.group(2) == "" and m.group(3) is None):
        return None
    n = int(m.group(1) + "0" + m.group(2))
    return n if -(2 ** 31) <= n < 2 ** 31 else None


def metric_line(value):
    msg = utf8(value)
    if msg is None:
        return None, None, None
    parts = msg.split(",")
    return msg, parts[0], lenient_int(parts[1]) if len(parts) > 1 else None


def topic_average(log):
    sums = {}
    for r in log:
        _, topic, v = metric_line(r["value"])
        acc = sums.setdefault(topic, [0, 0])
        if v is not None:
            acc[0] += v
            acc[1] += 1
    return {t: (s / n if n else None) for t, (s, n) in sums.items()}


def measurement(text, field):
    if text is None:
        return None
    m = re.fullmatch(r"(-?[0-9]+(?:\.[0-9]+)?)(?: " + re.escape(UNITS[field]) + r")?", text)
    return float(m.group(1)) if m else None


def battery(text):
    if text is None:
        return None
    m = re.fullmatch(r"(-?[0-9]+)(?:\.0+)?(?: %)?", text)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2 ** 31) <= n < 2 ** 31 else None


def typed(log):
    out = []
    for r in positions(log):
        parsed, fields, reason = judge(r["value"])
        if reason is not None:
            continue
        row = {"topic": r["topic"], "partition": r["partition"], "seq": r["offset"],
               "system_id": fields["system_id"], "model_number": fields["model_number"],
               "battery_level": battery(fields["battery_level"])}
        row.update({m: measurement(fields[m], m) for m in MEAS})
        out.append(row)
    return out


def series(typed_rows, alpha=0.2, rate=Decimal("0.017")):
    """Smoothed measurements and expected battery per row, keyed by position."""
    by_dev = {}
    for r in typed_rows:
        by_dev.setdefault(r["system_id"], []).append(r)
    out = {}
    for dev, rs in by_dev.items():
        rs.sort(key=lambda r: (r["seq"], r["partition"], r["topic"]))
        state = {m: None for m in MEAS}
        b0 = k0 = None
        for k, r in enumerate(rs, start=1):
            for m in MEAS:
                x = r[m]
                if x is not None:
                    state[m] = x if state[m] is None else (1 - alpha) * state[m] + alpha * x
            if b0 is None and r["battery_level"] is not None:
                b0, k0 = r["battery_level"], k
            exp = None if b0 is None else (Decimal(b0) - rate * (k - k0)).quantize(Decimal("0.001"))
            out[(r["topic"], r["partition"], r["seq"])] = dict({m: state[m] for m in MEAS}, expected_battery=exp,
                                                                system_id=dev, battery_level=r["battery_level"])
    return out


BASE = "-0000-1000-8000-00805f9b34fb"


def norm_uuid(u):
    if u is None:
        return None
    s = u[1:-1] if len(u) >= 2 and u[0] == "{" and u[-1] == "}" else u
    s = s.replace("-", "").lower()
    if re.fullmatch(r"[0-9a-f]{4}", s):
        return "0000" + s + BASE
    if re.fullmatch(r"[0-9a-f]{8}", s):
        return s + BASE
    if re.fullmatch(r"[0-9a-f]{32}", s):
        return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"
    return None


def catalog_fields(catalog):
    return {c["uuid"]: c["field"] for c in catalog if c["field"] is not None}


def polls(reads, catalog):
    """poll_id -> {address, fields: {field: raw}, time}."""
    cat = catalog_fields(catalog)
    out = {}
    for r in reads:
        f = cat.get(norm_uuid(r["uuid"]))
        p = out.setdefault(r["poll_id"], {"address": r["address"], "fields": {}, "time": r["read_at"], "known": False})
        p["address"] = max(p["address"], r["address"])
        p["time"] = min(p["time"], r["read_at"])
        if f is None:
            continue
        p["known"] = True
        if r["raw"] is not None:
            p["fields"].setdefault(f, bytes(r["raw"]))
    return out


def decode(field, raw):
    if raw is None:
        return None
    if field == "system_id":
        return ":".join(f"{b:02x}" for b in reversed(raw))
    if field == "model_number":
        return raw.decode("latin-1")
    if field == "battery_level":
        return raw[0] if raw else None
    if len(raw) > 8:
        return None
    n = int.from_bytes(raw, "big") if raw else 0
    return n if n < 2 ** 63 else None


def selected(scans, name="Demo Tag"):
    return {s["address"] for s in scans if s["name"] == name}


def poll_readings(scans, reads, catalog, name="Demo Tag"):
    chosen = selected(scans, name)
    out = {}
    for pid, p in polls([r for r in reads if r["address"] in chosen], catalog).items():
        vals = {f: decode(f, p["fields"].get(f)) for f in FIELDS}
        if any(v is None for v in vals.values()):
            continue
        row = {"poll_id": pid, "address": p["address"], "system_id": vals["system_id"],
               "model_number": vals["model_number"], "battery_level": f"{vals['battery_level']} %"}
        row.update({m: f"{vals[m]} {UNITS[m]}" for m in MEAS})
        row["time"] = p["time"]
        out[pid] = row
    return out


def doc_id(topic, partition, offset):
    return hashlib.md5(f"{topic}:{partition}:{offset}".encode("utf-8")).hexdigest()
