"""Secrets in texts, with weak candidates confirmed by the other parts of a credential.

A credential has parts: an identifier, a secret and often an endpoint.  Some parts
are telling by themselves, such as a long value assigned to ``password``.  Others
are weak: a login name, a random string, a value of a few characters or a web
address mean nothing alone.  They are reported only where complementary parts stand
within reach in the same scope, which is a paragraph.

An interval join finds these: a part's interval is widened by the reach, cut to its
scope, and meets the intervals of another role.  Intervals of one role are sorted and
do not overlap, so only the neighbours of a place need a look.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polarmine.llm.tables import map_batches

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
LEAST_VALUE = 6
# Weak parts: names of accounts, random strings of 40 characters, addresses, and a login inside an address.
LOGIN = re.compile(r"""\b(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?([\w.@+-]{2,})""", re.I | re.A)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*\d)[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])")
ADDRESS = re.compile(r"\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+", re.I | re.A)
INSIDE = re.compile(r"://([^\s/:@]+):([^\s/@]+)@")
SCOPE_END = re.compile(r"\n[ \t\r]*\n")

STRONG = ("assign", "access", "hex")
KINDS = (*STRONG, "login", "random", "value", "endpoint")
ROLES = {"access": "identifier", "login": "identifier", "endpoint": "endpoint"}  # all others are secrets
NEEDED = {"login": ("secret",), "random": ("identifier",), "value": ("identifier",), "endpoint": ("identifier", "secret")}


class Part(NamedTuple):
    """A span of characters, the end exclusive, and what it was taken for."""

    start: int
    end: int
    kind: str


def parts_of(text: str) -> list[Part]:
    """All strong and weak parts of a text."""
    found = [Part(*m.span(), "assign" if len(m[2]) >= LEAST_VALUE else "value") for m in ASSIGN.finditer(text)]
    found += [Part(*m.span(), "access") for m in ACCESS.finditer(text)]
    found += [Part(*m.span(), "hex") for m in HEX.finditer(text)]
    if "://" in text:
        for address in ADDRESS.finditer(text):
            found.append(Part(*address.span(), "endpoint"))
            for login in INSIDE.finditer(text, *address.span()):
                found += [Part(*login.span(1), "login"), Part(*login.span(2), "value")]
    found += [Part(*m.span(), "login") for m in LOGIN.finditer(text)]
    if found:  # else no other part could complement a random string
        found += [Part(*m.span(), "random") for m in RANDOM.finditer(text)]
    return found


class Role:
    """The parts of one role by place."""

    def __init__(self, parts: list[Part]):
        self.parts = []
        for part in sorted(parts):
            if not self.parts or part.start >= self.parts[-1].end:
                self.parts.append(part)
        self.starts = list(map(attrgetter("start"), self.parts))

    def nearest(self, part: Part, low: int, high: int) -> Part | None:
        """The closest part of this role that overlaps ``low`` to ``high``."""
        at = bisect_right(self.starts, part.start)
        near = [p for p in self.parts[max(at - 1, 0):at + 1] if p.end > low and p.start < high and p != part]
        return min(near, key=lambda p: max(part.start - p.end, p.start - part.end), default=None)


def find_spans(text: str, reach: int = 200) -> tuple[list[Part], list[tuple[int, int, int | None]]]:
    """The spans to report, and linked credentials as the starts of identifier, secret and endpoint."""
    parts = parts_of(text)
    if all(part.kind in STRONG and part.kind != "access" for part in parts):
        return ordered(parts), []
    roles = {role: Role([p for p in parts if ROLES.get(p.kind, "secret") == role])
             for role in ("identifier", "secret", "endpoint")}
    scopes = [0, *(m.end() for m in SCOPE_END.finditer(text)), len(text)]
    spans, credentials = [], []
    for part in parts:
        at = bisect_right(scopes, part.start, hi=len(scopes) - 1)
        low, high = max(scopes[at - 1], part.start - reach), min(scopes[at], part.end + reach)
        partners = {role: owners.nearest(part, low, high) for role, owners in roles.items()}
        if part.kind in STRONG or all(partners[role] for role in NEEDED[part.kind]):
            spans.append(part)
        if ROLES.get(part.kind) == "identifier" and partners["secret"]:
            endpoint = partners["endpoint"]
            credentials.append((part.start, partners["secret"].start, endpoint.start if endpoint else None))
    return ordered(spans), sorted(credentials, key=lambda c: c[:2])


def ordered(parts: list[Part]) -> list[Part]:
    return sorted(set(parts), key=lambda part: (part.start, KINDS.index(part.kind), part.end))


def _find(reach: int):
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    link = pa.list_(pa.struct([(name, pa.int64()) for name in ("identifier", "secret", "endpoint")]))

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [find_spans(text.as_py() or "", reach) for text in batch.column("text")]
        spans = [[part._asdict() for part in parts] for parts, _ in found]
        links = [[dict(zip(("identifier", "secret", "endpoint"), link)) for link in links] for _, links in found]
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, span), pa.array(links, link)],
                                          ["doc_id", "spans", "credentials"])

    return convert


def find_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """``doc_id, spans, credentials`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  ``spans`` lists
    ``kind, start, end`` in characters by start.  Kinds ``assign``, ``access`` and ``hex``
    are always reported, ``login``, ``random``, ``value`` and ``endpoint`` only with their
    complementary parts at most ``reach`` characters away.  ``credentials`` has the
    starts of the parts that belong together.  A null text counts as empty and has no
    spans.  Every row gives a row.
    """
    return map_batches(docs.select("doc_id", "text"), partial(_find, reach),
                       "doc_id long, spans array<struct<kind: string, start: long, end: long>>, "
                       "credentials array<struct<identifier: long, secret: long, endpoint: long>>")


def secret_digests(found: DataFrame) -> DataFrame:
    """Numbers of the strong spans of each kind, their digest, and all spans as ``kind:start:end``."""
    def written_out(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    strong = ", ".join(f"'{kind}'" for kind in STRONG)
    return found.select(
        "doc_id", *(F.expr(f"CAST(size(filter(spans, s -> s.kind = '{kind}')) AS LONG) AS n_{kind}") for kind in STRONG),
        F.sha2(F.expr(written_out(f"filter(spans, s -> s.kind IN ({strong}))")).cast("binary"), 256).alias("base_sha256"),
        F.expr(written_out("spans")).alias("spans"), F.size("credentials").cast("long").alias("n_credentials"))
