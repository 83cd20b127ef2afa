"""Finds credentials in texts, and weak signs of them where complementary parts stand together.

Three strong patterns are reported wherever they match. A bare 40-character
token, a user name or an endpoint says little alone: it is reported only if,
within one scope, the parts that complete it to a credential are there too.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.words import chunks

#: Characters between the parts of one credential, at most.
REACH = 200

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
BARE_KEY = re.compile(r"(?<![A-Za-z0-9/+=])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])")
USER = re.compile(r"""(?<![A-Za-z])(?:user(?:_?name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[^\s"',;]+""", re.ASCII | re.IGNORECASE)
#: An endpoint is a scheme (a letter, then letters and these), ``://`` and what follows up to white space, a quote or an angle bracket.
SCHEME_SIGNS = "0123456789+.-"
ADDRESS = re.compile(r"[^\s\"'<>]+")

#: Kinds in the order in which spans with one start are listed, and the part of a credential that each is.
PARTS = {"assign": "secret", "access": "identifier", "hex": "secret", "bare_key": "secret", "user": "identifier", "endpoint": "endpoint"}
#: What must stand near a weak kind.
NEEDS = {"bare_key": {"identifier"}, "user": {"secret"}, "endpoint": {"identifier", "secret"}}

Span = tuple[int, int, str]


def strong_spans(text: str) -> list[Span]:
    """Non-overlapping matches of each strong pattern, as (start, end, kind)."""
    found = [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def endpoints(text: str) -> list[Span]:
    """Endpoints, found from their ``://`` backwards, so that long runs of letters cost no more than other text."""
    found, at = [], 0
    while (colon := text.find("://", at)) >= 0:
        before = text[at:colon]
        scheme = before[len(before.rstrip(ascii_lowercase + SCHEME_SIGNS)) :].lstrip(SCHEME_SIGNS)
        address = ADDRESS.match(text, colon + 3) if scheme else None
        at = colon + 3
        if address:
            at = address.end()
            found.append((colon - len(scheme), at, "endpoint"))
    return found


def linked_spans(text: str, strong: list[Span], reach: int = REACH) -> list[Span]:
    """Weak candidates outside ``strong`` spans that have their complementary parts in scope.

    A candidate's scope reaches ``reach`` characters to either side but not
    over an empty line.
    """
    weak = [(*m.span(), "bare_key") for m in BARE_KEY.finditer(text)]
    if "=" in text or ":" in text:
        weak += [(*m.span(), "user") for m in USER.finditer(text)]
    if not weak and not strong:
        return []
    weak += endpoints(text)
    taken = sorted(strong)
    weak = [w for w in weak if not any(s[0] < w[1] and w[0] < s[1] for s in taken[max(0, bisect_left(taken, (w[0],)) - 3) : bisect_left(taken, (w[1],))])]
    parts: dict[str, tuple[list[int], list[int]]] = {}
    for part in ("identifier", "secret"):
        own = sorted((a, b) for a, b, kind in strong + weak if PARTS[kind] == part)
        parts[part] = [a for a, _ in own], [b for _, b in own]
    out = []
    for start, end, kind in weak:
        low = max(start - reach, text.rfind("\n\n", max(0, start - reach), start) + 1)
        stop = text.find("\n\n", end, end + reach)
        high = end + reach if stop < 0 else stop
        near = lambda part: (k := bisect_left(parts[part][0], low)) < len(parts[part][0]) and parts[part][0][k] < high
        if all(near(part) for part in NEEDS[kind]):
            out.append((start, end, kind))
    return out


def _listed(spans: list[Span]) -> str:
    order = list(PARTS)
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in sorted(spans, key=lambda s: (s[0], order.index(s[2]))))


def scan_secrets(documents: DataFrame, reach: int = REACH) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, strong, spans)``: what every whole text holds.

    ``strong`` and ``spans`` list ``kind:start:end`` in code points, the end
    exclusive; ``spans`` adds the linked weak candidates. A null or empty text has none.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text"):
            out = []
            for text in part.column("text").to_pylist():
                strong = strong_spans(text or "")
                kinds = [s[2] for s in strong]
                linked = linked_spans(text or "", strong, reach)
                out.append((*(kinds.count(k) for k in ("assign", "access", "hex")), _listed(strong), _listed(strong + linked)))
            columns = list(zip(*out))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), *(pa.array(c, pa.string()) for c in columns[3:])],
                ["doc_id", "n_assign", "n_access", "n_hex", "strong", "spans"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, strong string, spans string"
    return documents.select("doc_id", "text").mapInArrow(scan, schema)


def digest(found: DataFrame) -> DataFrame:
    """Replaces the list of strong spans by its SHA-256."""
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("strong", 256).alias("base_sha256"), "spans")
