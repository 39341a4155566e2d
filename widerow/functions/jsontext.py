"""Reading JSON lines into their top-level members, keeping number text as written.

Spark's built-in JSON functions rewrite numbers (``1.50`` becomes ``1.5``), accept text after the
first object, and silently keep either copy of a repeated name depending on the function. The
feeds need the exact field text, RFC 8259 strictness and "the last copy of a name wins", so the one
parse step per line is a vectorized (Arrow-batched) UDF around Python's standard ``json``
decoder. Everything after this step is built-in Spark expressions over the parsed struct.

Parsed form of one line (column type :data:`PARSED_TYPE`)::

    status   'ok', 'not_json' or 'not_object'
    members  one entry per distinct top-level name, in order of first appearance:
               name    the name, exact
               kind    'string', 'number', 'boolean', 'null', 'array' or 'object'
               text    decoded string, number source text, 'true'/'false'; NULL otherwise
               ftext   field text: ``text`` for scalars, the element's field text for a
                       one-element array whose element has one; NULL when not acceptable
               count   how many times the name appears in the line (last one wins)
               json    the member as compact JSON text, NULL for null; only in :func:`whole_record`
"""

from __future__ import annotations

import json
import re
import sys
from collections import Counter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

# The parse helpers travel with the UDF, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_TYPE = StructType(
    [
        StructField("name", StringType()),
        StructField("kind", StringType()),
        StructField("text", StringType()),
        StructField("ftext", StringType()),
        StructField("count", IntegerType()),
    ]
)

PARSED_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField("members", ArrayType(MEMBER_TYPE)),
    ]
)

RECORD_TYPE = StructType(
    [
        StructField("status", StringType()),
        StructField("members", ArrayType(StructType([*MEMBER_TYPE, StructField("json", StringType())]))),
    ]
)


class _Number(str):
    """A JSON number kept as its source text."""


class _Object(list):
    """A JSON object as its ordered (name, value) pairs, repeats included."""


def _reject_constant(name: str):
    raise ValueError(f"not a JSON value: {name}")


def make_decoder() -> json.JSONDecoder:
    """A strict RFC 8259 decoder that keeps number text and every (name, value) pair of an object."""
    return json.JSONDecoder(
        object_pairs_hook=_Object,
        parse_float=_Number,
        parse_int=_Number,
        parse_constant=_reject_constant,
        strict=True,
    )

_SURROGATE = re.compile("[\ud800-\udfff]")


def _clean(text: str) -> str:
    # A lone surrogate escape is valid JSON syntax but not encodable as UTF-8.
    return text if text.isascii() or not _SURROGATE.search(text) else _SURROGATE.sub("�", text)


_KINDS = {_Object: "object", list: "array", _Number: "number", str: "string", bool: "boolean", type(None): "null"}


def scalar_text(value):
    """Text of a string, number or boolean; None for null, arrays and objects."""
    if isinstance(value, str):
        return _clean(str.__str__(value))
    if isinstance(value, bool):
        return "true" if value else "false"
    return None


def field_text(value):
    """Field text: a scalar's text, or a one-element array's element text; None if not acceptable."""
    while isinstance(value, list) and not isinstance(value, _Object):
        if len(value) != 1:
            return None
        value = value[0]
    return scalar_text(value)


_ESCAPES = str.maketrans({'"': '\\"', "\\": "\\\\"} | {chr(code): f"\\u{code:04x}" for code in range(32)})


def _quoted(text: str) -> str:
    if text.isascii() and text.isprintable() and '"' not in text and "\\" not in text:
        return f'"{text}"'
    return '"' + _clean(text).translate(_ESCAPES) + '"'


class _Written(str):
    """A finished piece of JSON text."""


def compact_json(value) -> str:
    """A decoded value as JSON text without white space, of any depth.

    Members of objects stand in code-point order of their names. Of a repeated name the last value counts, and null members are left out.
    Numbers keep their source text.
    """
    if type(value) is str:
        return _quoted(value)
    if type(value) is _Number:
        return value
    done: list[str] = []
    left = [value]
    while left:
        item = left.pop()
        if isinstance(item, _Written | _Number):
            done.append(item)
        elif isinstance(item, str):
            done.append(_quoted(item))
        elif isinstance(item, list):
            named = isinstance(item, _Object)
            inner: list = []
            for part in sorted((m for m in dict(item).items() if m[1] is not None), key=lambda m: m[0]) if named else item:
                inner.append(_Written(","))
                inner += [_Written(_quoted(part[0]) + ":"), part[1]] if named else [part]
            left += [_Written("}" if named else "]"), *reversed(inner[1:])]
            done.append("{" if named else "[")
        else:
            done.append("null" if item is None else scalar_text(item))
    return "".join(done)


_TOKEN = re.compile(
    r'[ \t\n\r]*(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r"|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)|(true|false|null)|([\[\]{},:]))"
)
_WORDS = {"true": True, "false": False, "null": None}


def decode_nested(line: str):
    """The value of a JSON text of any nesting depth, as the decoder gives it; ValueError if it is not JSON.

    Open arrays and objects are kept in a list, so depth costs memory only. ``want`` is what may come next.
    """
    stack: list[list] = [[]]
    names: list[str] = []
    want, at = "value", 0
    while token := _TOKEN.match(line, at):
        at = token.end()
        string, number, word, mark = token.groups()
        parent = stack[-1]
        named = isinstance(parent, _Object)
        if mark == "," and want == "more" and len(stack) > 1:
            want = "name" if named else "value"
            continue
        if mark == ":" and want == "colon":
            want = "value"
            continue
        if string and (want == "name" or (want == "first" and named)):
            names.append(json.loads(string))
            want = "colon"
            continue
        if mark in ("]", "}") and want in ("first", "more") and len(stack) > 1 and named == (mark == "}"):
            value = stack.pop()
        elif want == "value" or (want == "first" and not named):
            if mark in ("[", "{"):
                stack.append(_Object() if mark == "{" else [])
                want = "first"
                continue
            if mark:
                raise ValueError(f"unexpected {mark}")
            value = json.loads(string) if string else _Number(number) if number else _WORDS[word]
        else:
            raise ValueError(f"unexpected {token.group().strip()}")
        parent = stack[-1]
        parent.append((names.pop(), value) if isinstance(parent, _Object) else value)
        want = "more"
    if len(stack) > 1 or want != "more" or line[at:].strip(" \t\n\r"):
        raise ValueError("not one JSON value")
    return stack[0][0]


def decode(line: str, decoder: json.JSONDecoder):
    """The value of a JSON text; ValueError if it is not JSON."""
    try:
        return decoder.decode(line)
    except RecursionError:
        return decode_nested(line)


def decode_pairs(line, decoder: json.JSONDecoder):
    """``(status, pairs)``: all (name, value) pairs of a line, repeats included; None unless the line is one JSON object."""
    if line is None:
        return "not_json", None
    try:
        value = decode(line, decoder)
    except ValueError:
        return "not_json", None
    if not isinstance(value, _Object):
        return "not_object", None
    return "ok", value


def _text_columns(rows: list, schema: StructType) -> pa.StructArray:
    """Rows of texts as a struct of string columns."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.StructArray.from_arrays([pa.array(c, pa.string()) for c in columns], schema.fieldNames())


def pick_fields(line: Column | str, fields: list[str], extra: list[str] | None = None) -> Column:
    """Parse a JSON-lines column straight to the field texts of ``fields``, flat, one string per field.

    The struct has ``status`` ('ok', 'not_json', 'not_object'), ``bad_field`` (the first of
    ``fields`` in list order whose value has no field text, else NULL) and ``f0``, ``f1``, ... the
    field texts of ``fields`` then ``extra`` ('' when absent). ``extra`` fields never make a line
    bad; a value of theirs without a field text gives ''. This is the fast path of the prepare
    stages: flat string columns cross the Arrow boundary far more cheaply than member arrays.
    """
    names = list(fields) + list(extra or [])
    n_checked = len(fields)
    schema = StructType(
        [StructField("status", StringType()), StructField("bad_field", StringType())]
        + [StructField(f"f{i}", StringType()) for i in range(len(names))]
    )

    @arrow_udf(schema)
    def pick(lines: pa.Array) -> pa.Array:
        decoder = make_decoder()
        rows = []
        for line in lines.to_pylist():
            status, pairs = decode_pairs(line, decoder)
            if pairs is None:
                rows.append((status, None, *[None] * len(names)))
                continue
            record = dict(pairs)
            bad_field = None
            texts = [record.get(name, "") for name in names]
            # Most values are plain strings, already their own field text; only an escape can hold a lone surrogate.
            escaped = "\\u" in line
            for i, value in enumerate(texts):
                if escaped or type(value) is not str:
                    text = field_text(value)
                    if text is None and i < n_checked and bad_field is None:
                        bad_field = names[i]
                    texts[i] = text or ""
            rows.append((status, bad_field, *texts))
        return _text_columns(rows, schema)

    # Marked nondeterministic so the optimizer evaluates the parse once, where it is written (after
    # any spreading repartition), instead of copying it into filters pushed below the repartition.
    return pick.asNondeterministic()(F.col(line) if isinstance(line, str) else line)


def _parse_lines(lines: pa.Array, whole: bool) -> pa.StructArray:
    """The parsed structs of many lines as described in the module docstring; ``whole`` adds ``json``.

    Every field of all members is collected in one list, so that a batch needs no object for each member.
    """
    decoder = make_decoder()
    statuses, starts, labels = [], [], {}
    names, kinds, texts, ftexts, counts, jsons = [], [], [], [], [], []
    for line in lines.to_pylist():
        status, pairs = decode_pairs(line, decoder)
        statuses.append(status)
        if pairs is None:
            starts.append(None)
            continue
        starts.append(len(names))
        record = dict(pairs)
        if len(record) == len(pairs):
            counts += [1] * len(record)
        else:
            times = Counter(name for name, _ in pairs)
            counts += [times[name] for name in record]
        values = record.values()
        found = [_KINDS[type(v)] for v in values]
        kinds += found
        # Only an escape can hold a lone surrogate; without one, strings and numbers are their own text.
        escaped = "\\u" in line
        names += map(_clean, record) if escaped else record
        text = [v if isinstance(v, str) and not escaped else scalar_text(v) for v in values]
        texts += text
        ftexts += map(field_text, values) if "array" in found else text
        if whole:
            for name, value in record.items():
                label = labels.get(name) or labels.setdefault(name, _quoted(name) + ":")
                jsons.append(None if value is None else label + compact_json(value))
    starts.append(len(names))
    columns = [pa.array(c, pa.string()) for c in (names, kinds, texts, ftexts)] + [pa.array(counts, pa.int32())]
    if whole:
        columns.append(pa.array(jsons, pa.string()))
    members = pa.StructArray.from_arrays(columns, [*MEMBER_TYPE.fieldNames(), "json"][: len(columns)])
    return pa.StructArray.from_arrays([pa.array(statuses, pa.string()), pa.ListArray.from_arrays(pa.array(starts, pa.int32()), members)], PARSED_TYPE.fieldNames())


def exact_strings(line: Column | str, fields: list[str]) -> Column:
    """Parse a JSON-lines column to a struct of the texts ``f0``, ``f1``, ... of ``fields``.

    Every text is NULL unless the line is one object that has exactly these names, each once and with a string.
    """
    schema = StructType([StructField(f"f{i}", StringType()) for i in range(len(fields))])

    @arrow_udf(schema)
    def read(lines: pa.Array) -> pa.Array:
        decoder = make_decoder()
        rows = []
        for line in lines.to_pylist():
            pairs = decode_pairs(line, decoder)[1] or []
            record = dict(pairs)
            texts = [record.get(name) for name in fields]
            right = len(pairs) == len(fields) and all(type(text) is str for text in texts)
            rows.append(map(_clean, texts) if right else [None] * len(fields))
        return _text_columns(rows, schema)

    return read.asNondeterministic()(F.col(line) if isinstance(line, str) else line)


@arrow_udf(PARSED_TYPE)
def parse_json_lines(lines: pa.Array) -> pa.Array:
    """Vectorized parse of a string column into :data:`PARSED_TYPE`."""
    return _parse_lines(lines, whole=False)


@arrow_udf(RECORD_TYPE)
def parse_json_records(lines: pa.Array) -> pa.Array:
    """Vectorized parse of a string column into :data:`RECORD_TYPE`."""
    return _parse_lines(lines, whole=True)


def parsed(line: Column | str) -> Column:
    """The parsed struct of a JSON-lines text column, evaluated once where it is written (see :func:`pick_fields`)."""
    return parse_json_lines.asNondeterministic()(F.col(line) if isinstance(line, str) else line)


def whole_record(line: Column | str) -> Column:
    """Like :func:`parsed`, but every member also has its JSON text, nested values included."""
    return parse_json_records.asNondeterministic()(F.col(line) if isinstance(line, str) else line)


def member(doc: Column, name: str) -> Column:
    """The member struct named exactly ``name`` (NULL when absent or the line is not an object)."""
    return F.get(F.filter(doc["members"], lambda m: m["name"] == F.lit(name)), 0)


def has_member(doc: Column, name: str) -> Column:
    """True when the line is an object with a top-level member named exactly ``name``."""
    return F.coalesce(F.exists(doc["members"], lambda m: m["name"] == F.lit(name)), F.lit(False))


def is_object(doc: Column) -> Column:
    return doc["status"] == F.lit("ok")


def acceptable(doc: Column, name: str) -> Column:
    """True when ``name`` is absent or holds a value with a field text."""
    m = member(doc, name)
    return m.isNull() | m["ftext"].isNotNull()


def text_or_empty(doc: Column, name: str) -> Column:
    """Field text of ``name``; '' when absent or not acceptable."""
    return F.coalesce(member(doc, name)["ftext"], F.lit(""))
