"""Plain-Python re-implementations used to check the Spark jobs row by row."""

from __future__ import annotations

import datetime as dt
import json
import re

UTC = dt.timezone.utc


def parse_body(raw):
    if raw is None:
        return None, "invalid_json"
    try:
        body = json.loads(raw.strip())
    except ValueError:
        return None, "invalid_json"
    if not isinstance(body, dict):
        return None, "invalid_json"
    data = body.get("data")
    if not isinstance(data, dict) or not isinstance(data.get("data"), list):
        return None, "missing_rows"
    return body, None


def gate_label(gate):
    m = re.search(r"_(car|bike)_(in|out)$", gate.lower())
    return f"{m.group(1).capitalize()} {m.group(2).capitalize()}" if m else gate


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else json.dumps(v)


def named_cells(header, row):
    k = min(len(header), len(row))
    out = {}
    for i in range(k):
        out[header[i]] = _text(row[i])
    return out


def sightings(messages):
    """(gate, id) -> event fields, for every row of every valid message, in ingest order."""
    out = []
    for m in sorted(messages, key=lambda r: (r["received_at"], r["payload_id"])):
        body, reason = parse_body(m["raw_json"])
        if reason:
            continue
        header = body["data"].get("header") or []
        cid = body.get("cube_id")
        if cid is None:
            zone = "N/A"
        elif isinstance(cid, (int, float)) and not isinstance(cid, bool):
            zone = str(int(cid))
        else:
            zone = _text(cid)
        desc = body.get("name") if body.get("name") is not None else gate_label(m["gate"])
        for pos, row in enumerate(body["data"]["data"]):
            cells = named_cells(header, row)
            out.append({
                "payload_id": m["payload_id"], "row_pos": pos, "gate": m["gate"],
                "insertion_id": cells.get("ID", "N/A"), "license_plate": cells.get("License plate", "-"),
                "category": cells.get("Category", "N/A"), "color": cells.get("Color", "N/A"),
                "timestamp": m["received_at"], "zone": zone, "description": desc,
                "trajectory_end": cells.get("Trajectory end"), "has_trajectory_end": "Trajectory end" in cells,
                "data_end_timestamp": _text(body.get("data_end_timestamp")),
            })
    return out


def ingest(messages, stored_keys):
    first = {}
    for s in sightings(messages):
        key = (s["gate"], s["insertion_id"])
        if key not in first:
            first[key] = s
    return {k: v for k, v in first.items() if k not in stored_keys}


def epoch_millis(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[0-9]+", t):
        return None
    ms = int(t)
    if ms > 253402300799999:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=ms)


_MONTHS = {m: i + 1 for i, m in enumerate(
    ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"])}


def parse_timestamp(text):
    if text is None:
        return None
    t = text.strip()
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?", t)
    if m:
        y, mo, d, h, mi, s = (int(x) for x in m.groups()[:6])
        frac = int((m.group(7) or ".0")[1:].ljust(6, "0"))
        try:
            value = dt.datetime(y, mo, d, h, mi, s, frac, tzinfo=UTC)
        except ValueError:
            return None
        off = m.group(8)
        if off and off != "Z":
            sign = 1 if off[0] == "+" else -1
            value -= sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6]))
        return value
    m = re.fullmatch(r"[A-Za-z]+, (\d{2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}):(\d{2}) (GMT|UTC)", t)
    if m:
        if m.group(2) not in _MONTHS:
            return None
        try:
            return dt.datetime(int(m.group(3)), _MONTHS[m.group(2)], int(m.group(1)), int(m.group(4)),
                               int(m.group(5)), int(m.group(6)), tzinfo=UTC)
        except ValueError:
            return None
    return epoch_millis(t)
