"""Find credentials in texts, weak ones only where their other parts stand near.

Assignments to secret names, cloud access identifiers and long hexadecimal
keys are reported by themselves.  A bare mixed string could be anything, so
it is a *weak* candidate if it looks random, unlike names and paths.  Credentials come in parts: an identifier, a secret
and often an endpoint.  The scan collects these parts as intervals and joins
those of one scope, a paragraph, by position.  A weak candidate is reported
only if an identifier stands in its scope, together with the nearest
identifier and the nearest endpoint.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.workers import prepare_workers

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Parts that count only together.
ACCOUNT = re.compile(r"""\b(?:user(?:name)?|login|client_id|account|access_key_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@+-]{3,})""", re.I | re.A)
ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]{1,15}://[^\s"'<>]{3,}""", re.A)
WEAK = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}(?![A-Za-z0-9+/_=-])")
#: Words and numbers in a candidate.  Names and paths have longer ones than random characters, 99 in 100 of which stay below the limit.
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
RANDOM_PART = 2.7
SCOPE_END = re.compile(r"\n[ \t\r]*\n")
KINDS = ("assign", "access", "hex", "weak", "account", "endpoint")

Span = tuple[str, int, int]


def base_spans(text: str) -> list[Span]:
    """Credentials that need no other part."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def looks_random(value: str) -> bool:
    """Whether a string mixes capitals, small letters and digits as random characters do."""
    parts = PARTS.findall(value)
    mixed = re.search("[A-Z]", value) and re.search("[a-z]", value)
    return bool(mixed) and sum(map(len, parts)) <= RANDOM_PART * len(parts)


def _nearest(spans: list[Span], starts: list[int], at: Span, lo: int, hi: int) -> Span | None:
    """The span nearest to ``at`` that lies in the scope."""
    k = bisect_left(starts, at[1])
    near = (s for s in spans[max(0, k - 1) : k + 1] if s[1] >= lo and s[2] <= hi)
    return min(near, key=lambda s: max(s[1] - at[2], at[1] - s[2]), default=None)


def linked_spans(text: str, base: list[Span]) -> list[Span]:
    """Weak candidates confirmed by an identifier in their scope, and the parts that confirm them."""
    ids = [s for s in base if s[0] == "access"]
    if "=" in text or ":" in text:
        ids += [("account", *m.span()) for m in ACCOUNT.finditer(text)]
    if not ids:
        return []
    taken = sorted((s, e) for _, s, e in [*base, *ids])
    taken_starts, taken_to = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    ids.sort(key=lambda s: s[1])
    ends = [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)] if "://" in text else []
    breaks = [0, *(m.start() for m in SCOPE_END.finditer(text)), len(text)]
    id_starts, end_starts, out = [s[1] for s in ids], [s[1] for s in ends], set()
    for m in WEAK.finditer(text):
        k, value = bisect_left(taken_starts, m.end()), m.group()
        if k and taken_to[k - 1] > m.start() or not looks_random(value):
            continue
        weak = ("weak", *m.span())
        k = max(1, bisect_left(breaks, m.end()))
        lo, hi = breaks[k - 1], breaks[min(k, len(breaks) - 1)]
        owner, place = _nearest(ids, id_starts, weak, lo, hi), _nearest(ends, end_starts, weak, lo, hi)
        if owner and not (place and place[1] <= weak[1] < place[2]):  # part of an address
            out |= {weak, owner, *([place] if place else [])}
    return sorted(out - set(base))


def ordered(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by start, then kind."""
    return ",".join(f"{k}:{s}:{e}" for k, s, e in sorted(spans, key=lambda x: (x[1], KINDS.index(x[0]), x[2])))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with every secret span replaced by its kind; endpoints and account names stay."""
    out, at = [], 0
    for kind, start, end in sorted((s for s in spans if s[0] not in ("account", "endpoint")), key=lambda x: (x[1], -x[2])):
        if start >= at:
            out += [text[at:start], f"[{kind} removed]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            text = text or ""
            base = base_spans(text)
            kinds = [k for k, _, _ in base]
            digest = hashlib.sha256(ordered(base).encode()).hexdigest()
            rows.append((*(kinds.count(k) for k in KINDS[:3]), digest, ordered(base + linked_spans(text, base))))
        out = pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])
        out.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield out


def find_secrets(docs: DataFrame) -> DataFrame:
    """Scan every whole text of ``doc_id, text`` for credentials.

    Returns per row ``doc_id``, the counts ``n_assign, n_access, n_hex`` of
    credentials that stand by themselves, ``base_sha256`` over those spans,
    and ``spans``: all spans as ``kind:start:end`` in code points, confirmed
    weak ones and their parts included.  A null text counts as empty;
    repeated rows are scanned each.  Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(_scan, schema)


def _clean(texts: pd.Series) -> pd.Series:
    def one(text: str | None) -> str | None:
        if not text:
            return text
        base = base_spans(text)
        return redacted(text, base + linked_spans(text, base))

    return texts.map(one)


def remove_secrets(docs: DataFrame) -> DataFrame:
    """Cut credentials out of the texts of ``docs`` and bring ``n_chars``, if present, in line.

    Texts without credentials and null texts stay as they are, and so do all
    other columns.
    """
    prepare_workers(docs.sparkSession)
    clean = F.pandas_udf(_clean, "string")(F.col("text"))
    changes = {"text": clean}
    if "n_chars" in docs.columns:
        changes["n_chars"] = F.when(clean.eqNullSafe(F.col("text")), F.col("n_chars")).otherwise(F.length(clean))
    return docs.select(*(changes[c].cast(docs.schema[c].dataType).alias(c) if c in changes else F.col(f"`{c}`") for c in docs.columns))
