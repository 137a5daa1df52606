"""Secrets in texts, found by their form or by the parts that stand beside them.

Some secrets show by themselves: long values assigned to a name such as
``password``, access keys, long hexadecimal numbers. Others are too plain for
that: a short password, a user name, an address, a run of mixed letters and
digits. Such a weak part is only reported with a part that completes it:

1. Each part is an interval of the text and has a role: identifier, secret or
   endpoint. Texts fall into scopes, the stretches between blank lines.
2. A part reaches ``REACH`` bytes to both sides, within its scope.
3. An interval join tells which parts have one of another role in reach. It
   counts interval ends on sorted arrays, so it emits no pairs, however many
   parts a scope holds.
4. A weak secret is reported if an identifier or an endpoint is in reach. A weak
   identifier or an endpoint is reported if a secret is, strong or reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from .buffers import slices, text_bytes

#: How far apart, in bytes, the parts of one credential may stand.
REACH = 200
#: The kinds of spans: three that show by themselves, then the linked ones.
KINDS = ("assign", "access", "hex", "secret", "identifier", "endpoint")
SPANS = "array<struct<kind:string,start:int,end:int>>"

_ASSIGN, _ACCESS, _HEX, _SECRET, _IDENTIFIER, _ENDPOINT = range(6)
_LEAST_VALUE, _LEAST_ACCESS, _LEAST_HEX = 12, 18, 16
#: A shorter value is a word of the text, no password.
_LEAST_WEAK_VALUE = 6

_VALUE = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""")
_ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
_NAME = re.compile(rb"""(?<![a-z0-9])(?:user(?:_?name|_?id)?|login|account|client_?id|key_?id)["']?\x20*[:=]\x20*["']?[a-z0-9+/_.@-]{3,}""")
_ADDRESS = re.compile(rb"""[a-z][a-z0-9+.-]*://[^\s"'<>]+|(?<![a-z0-9])(?:host(?:_?name)?|endpoint|server)["']?\x20*[:=]\x20*["']?[a-z0-9.:-]{3,}""")
_MIXED = re.compile(rb"[A-Za-z0-9+/_=-]{20,}")
_DIGITS = np.zeros(256, bool)
_DIGITS[[*b"0123456789abcdef"]] = True


def _spans(found: Iterator[re.Match]) -> np.ndarray:
    return np.array([m.span() for m in found], np.int64).reshape(-1, 2)


def _runs(inside: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))).reshape(-1, 2)


def _meets(reach: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each interval of ``reach`` meets one of ``others``: more of them
    start before its end than end before its start."""
    starts, ends = np.sort(others[:, 0]), np.sort(others[:, 1])
    return np.searchsorted(starts, reach[:, 1]) > np.searchsorted(ends, reach[:, 0], "right")


def find(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The spans (start, end) in a buffer of texts, each of which ends with a
    blank line, and their kinds; by start, then by kind."""
    lower, raw = data.lower(), np.frombuffer(data, np.uint8)
    values = np.array([(*m.span(), m.end(1) - m.start(1)) for m in _VALUE.finditer(lower)], np.int64).reshape(-1, 3)
    assigned = values[values[:, 2] >= _LEAST_VALUE, :2]
    access = _spans(_ACCESS_KEY.finditer(data))
    access = access[access[:, 1] - access[:, 0] >= _LEAST_ACCESS]
    numbers = _runs(_DIGITS[raw])
    numbers = numbers[numbers[:, 1] - numbers[:, 0] >= _LEAST_HEX]

    names, addresses = _spans(_NAME.finditer(lower)), _spans(_ADDRESS.finditer(lower))
    short = values[(values[:, 2] >= _LEAST_WEAK_VALUE) & (values[:, 2] < _LEAST_VALUE), :2]
    mixed = _spans(m for m in _MIXED.finditer(data) if re.search(rb"[A-Z]", m[0]) and re.search(rb"[a-z]", m[0]) and re.search(rb"[0-9]", m[0]))
    for known in (assigned, access, numbers, short, names, addresses):
        mixed = mixed[~_meets(mixed, known)]
    weak = np.concatenate([short, mixed])

    breaks = np.array([m.start() for m in re.finditer(rb"\n[\x20\t\r]*(?=\n)", data)], np.int64)
    edges = np.concatenate([[0], breaks, [len(data)]])

    def reach(spans: np.ndarray) -> np.ndarray:
        scope = np.searchsorted(breaks, spans[:, 0], "right")
        return np.column_stack([np.maximum(spans[:, 0] - REACH, edges[scope]), np.minimum(spans[:, 1] + REACH, edges[scope + 1])])

    weak = weak[_meets(reach(weak), np.concatenate([names, addresses, access]))]
    secrets = np.concatenate([assigned, numbers, weak])
    found = [assigned, access, numbers, weak, names[_meets(reach(names), secrets)], addresses[_meets(reach(addresses), secrets)]]
    spans, kinds = np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found])
    order = np.lexsort((kinds, spans[:, 0]))
    return spans[order], kinds[order]


def _find_all(texts: pa.Array) -> pa.Array:
    """The spans of each text, in code points."""
    out = []
    for batch in slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
        data, offsets = text_bytes(batch.column("text"))
        spans, kinds = find(data.tobytes())
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        at = np.searchsorted(spans[:, 0], offsets)
        first = np.repeat(characters[offsets[:-1]], np.diff(at))
        values = pa.StructArray.from_arrays([pa.array(KINDS).take(pa.array(kinds)), *[pa.array(characters[spans[:, i]] - first, pa.int32()) for i in (0, 1)]],
                                            ["kind", "start", "end"])
        out.append(pa.ListArray.from_arrays(pa.array(at, pa.int32()), values))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.concat_arrays(out) if out else pa.array([], kind)


def secret_spans(text: Column) -> Column:
    """The secrets in a text: kind, start and end (exclusive) in code points, by
    start, then in the order of ``KINDS``.

    ``assign``, ``access`` and ``hex`` show by themselves; ``secret``,
    ``identifier`` and ``endpoint`` are weak parts beside one that completes them.
    Spans of different kinds may overlap. A null or empty text has none; equal
    texts have equal ones, whatever else the rows hold.
    """
    return F.arrow_udf(_find_all, SPANS)(F.concat(F.coalesce(text, F.lit("")), F.lit("\n\n")))
