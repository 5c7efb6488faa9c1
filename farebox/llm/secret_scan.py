"""Secrets in texts: known patterns, and strings whose characters look random.

Candidate strings are scanned with a window that slides over them. For each class of characters
the Shannon entropy of the window is kept up to date from the counts of the character that enters
and the one that leaves. What is on the allow list is passed over, but not what stands beside it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from math import log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import map_rows

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Character classes, and the bits per character from which a window of one looks random. About 95%
#: of the random windows of hexadecimal digits, of base32, and of digits with letters of one case
#: have as many.
CLASSES = ((re.compile(r"[0-9a-f]{20,}|[0-9A-F]{20,}"), 3.0),
           (re.compile(r"[a-z2-7]{20,}|[A-Z2-7]{20,}"), 3.48),
           (re.compile(r"[a-z0-9]{20,}|[A-Z0-9]{20,}"), 3.54), (CANDIDATE, 3.9))
SEPARATORS = "=/_-"
#: Strings that look random but are no secrets: identifiers, alphabets, paths and placeholders.
ALLOWED = (r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", r"(?i)abcdefgh|12345678|qwertyui",
           r"(?i)example|sample|dummy|placeholder|changeme|your[_-]", r"^[A-Za-z/_+=-]*$", r"^\d+$",
           r"^/?([a-z0-9_-]+/)+[a-z0-9_-]*$")
WEIGHT = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def random_runs(text: str, threshold: float) -> list[tuple[int, int]]:
    """``(start, end)`` of the stretches covered by windows of at least ``threshold`` bits."""
    counts: dict[str, int] = {}
    total, runs = 0.0, []  # total: the sum of n * log2(n) over the counts n in the window
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        total += WEIGHT[n + 1] - WEIGHT[n]
        counts[char] = n + 1
        start = i - WINDOW + 1
        if start < 0:
            continue
        if log2(WINDOW) - total / WINDOW >= threshold:
            if runs and start <= runs[-1][1]:
                runs[-1] = (runs[-1][0], i + 1)
            else:
                runs.append((start, i + 1))
        n = counts[text[start]]
        total += WEIGHT[n - 1] - WEIGHT[n]
        counts[text[start]] = n - 1
    return runs


def open_parts(text: str, allowed: tuple[str, ...]) -> list[tuple[int, str]]:
    """``(start, part)`` of what remains of a string without what ``allowed`` matches.

    A match takes the whole of the parts between separators that it touches.
    """
    parts = [(0, text)]
    for pattern in allowed:
        rest = []
        for start, part in parts:
            at = 0
            for match in re.finditer(pattern, part):
                if match.end() <= at:
                    continue
                first = max(match.start(), at)
                while first > at and part[first - 1] not in SEPARATORS:
                    first -= 1
                rest.append((start + at, part[at:first]))
                at = match.end()
                while at < len(part) and part[at] not in SEPARATORS:
                    at += 1
            rest.append((start + at, part[at:]))
        parts = [(start, part) for start, part in rest if len(part) >= WINDOW]
    return parts


def secret_spans(text: str, allowed: tuple[str, ...] = ALLOWED) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and then in the order of ``KINDS``.

    Spans found by entropy alone are left out where they touch one that a pattern found.
    """
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known: list[tuple[int, int]] = []
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if known and start <= known[-1][1]:
            known[-1] = (known[-1][0], max(end, known[-1][1]))
        else:
            known.append((start, end))
    added = set()
    for candidate in CANDIDATE.finditer(text):
        for characters, threshold in CLASSES:
            for string in characters.finditer(text, *candidate.span()):
                for at, part in open_parts(string[0], allowed):
                    at += string.start()
                    added |= {(at + a, at + b) for a, b in random_runs(part, threshold)}
    found: list[tuple[int, int]] = []
    for start, end in sorted(added):
        before = bisect_left(known, (end,)) - 1
        if before >= 0 and known[before][1] > start:
            continue
        if found and start < found[-1][1]:  # classes overlap
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    spans += [("entropy", *s) for s in found]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """``(doc_id, spans)`` for every row; ``spans`` is an array of ``(kind, start, end)``.

    Null and empty texts have an empty array. ``allowed`` lists patterns of random-looking strings
    to pass over; what the fixed patterns find is reported in any case.
    """
    def rows(batch):
        return {"doc_id": batch["doc_id"],
                "spans": [[dict(zip(("kind", "start", "end"), s)) for s in
                           secret_spans(text or "", allowed)] for text in batch["text"]]}

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                F.col(text_col).alias("text")), rows,
                    "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
