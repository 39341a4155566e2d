"""Plain-Python statements of the feed rules, used as the expected side of tests."""

import json

PLAY_FIELDS = ["message", "version", "user_id", "media_id", "timestamp", "length_min", "device_type", "os"]
MEDIA_FIELDS = ["media_id", "primaryTitle", "runtimeMinutes", "startYear", "genres", "titleType"]
USER_FIELDS = ["user_id", "country", "gender", "birth_year", "access"]


class Num(str):
    pass


def _bad_constant(name):
    raise ValueError(name)


def parse(line):
    """('ok', dict of last values) or (reason, None)."""
    try:
        value = json.loads(line, object_pairs_hook=lambda pairs: ("obj", pairs), parse_float=Num, parse_int=Num, parse_constant=_bad_constant)
    except (ValueError, RecursionError):
        return "not_json", None
    if not (isinstance(value, tuple) and value[0] == "obj"):
        return "not_object", None
    return "ok", dict(value[1])


def field_text(v):
    if isinstance(v, tuple):
        return None
    if isinstance(v, list):
        return field_text(v[0]) if len(v) == 1 else None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str.__str__(v)
    return None


def check(line, fields):
    """(reason, first bad field) or (None, None) for an accepted line."""
    status, rec = parse(line)
    if status != "ok":
        return status, None
    for f in fields:
        if f in rec and field_text(rec[f]) is None:
            return "bad_value", f
    return None, None


def prepare(rows, fields):
    """rows: iterable of (line_id, line). Returns {line_id: tuple of field texts} for accepted lines."""
    out = {}
    for line_id, line in rows:
        reason, _ = check(line, fields)
        if reason is None:
            rec = parse(line)[1]
            out[line_id] = tuple(field_text(rec[f]) if f in rec else "" for f in fields)
    return out
