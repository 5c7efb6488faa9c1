"""Fill-in-the-middle training texts, cut and reordered as compressed frames.

A text is stored as independent zstandard frames with the number of characters up to the end of
each. Only the frames that hold a cut are decompressed to make a training text; the others change
their place as they are. The frames of a result in order are one zstandard stream of its text.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import map_rows

#: What introduces the prefix, the suffix and the middle.
MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
FRAME_CHARS = 1 << 14
LEVEL = 3
FRAMED = "doc_id long, marked boolean, ends array<long>, frames array<binary>"
FILLED = ("doc_id long, n_chars long, form string, prefix_chars long, middle_chars long, "
          "frames array<binary>")


def framed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 markers: tuple[str, str, str] = MARKERS, frame_chars: int = FRAME_CHARS
                 ) -> DataFrame:
    """``(doc_id, marked, ends, frames)`` for every row: its text as zstandard frames.

    A frame holds ``frame_chars`` code points, the last one what remains; ``ends`` counts them up
    to the end of each frame. ``marked`` tells whether the text contains one of ``markers``. Null
    and empty texts have no frames.
    """
    def rows(batch):
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        texts = [text or "" for text in batch["text"]]
        starts = [range(0, len(text), frame_chars) for text in texts]
        return {"doc_id": batch["doc_id"], "marked": [any(m in t for m in markers) for t in texts],
                "ends": [[min(at + frame_chars, len(t)) for at in s] for t, s in zip(texts, starts)],
                "frames": [[compress(t[at:at + frame_chars].encode()) for at in s]
                           for t, s in zip(texts, starts)]}

    return map_rows(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                F.col(text_col).alias("text")), rows, FRAMED)


def _frame(text: str) -> bytes:
    return zstandard.compress(text.encode(), LEVEL)


def split_at(frames: list[bytes], ends: list[int], cut: int) -> tuple[list[bytes], list[bytes]]:
    """The frames before and after code point ``cut``; only a frame that holds it is decompressed."""
    whole = bisect_right(ends, cut)
    start = ends[whole - 1] if whole else 0
    if start == cut:
        return frames[:whole], frames[whole:]
    text = zstandard.decompress(frames[whole]).decode()
    return ([*frames[:whole], _frame(text[:cut - start])],
            [_frame(text[cut - start:]), *frames[whole + 1:]])


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the document's id and the seed alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[at:at + 4]) for at in range(0, 16, 4)]


def filled_in(texts: DataFrame, markers: tuple[str, str, str] = MARKERS, seed: int = 1,
              percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """``(doc_id, n_chars, form, prefix_chars, middle_chars, frames)`` for every framed text.

    Two cuts, each at any character with the same chance, divide a text into prefix, middle and
    suffix. ``psm`` puts them in the order prefix, suffix, middle, and ``spm`` starts with the
    suffix; each part follows its marker. About ``percent`` of the texts are reordered, and
    ``suffix_first_percent`` of those begin with the suffix. The others are ``plain``, as are empty
    texts and those that contain a marker; their lengths of prefix and middle are null. Rows that
    repeat an id get the same draws, and those without one draw as one id.
    """
    signs = [_frame(marker) for marker in markers]

    def fill(doc_id, marked, ends, frames):
        n = ends[-1] if ends else 0
        first, second, chance, order = draws(doc_id, seed)
        if marked or not n or chance % 100 >= percent:
            return doc_id, n, PLAIN, None, None, frames
        start, end = sorted((first % (n + 1), second % (n + 1)))
        head, suffix = split_at(frames, ends, end)
        prefix, middle = split_at(head, [*ends[:len(head) - 1], end], start)
        parts = [[signs[0], *prefix], [signs[1], *suffix], [signs[2], *middle]]
        form = SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST
        if form == SUFFIX_FIRST:
            parts[:2] = parts[1::-1]
        return doc_id, n, form, start, end - start, sum(parts, [])

    def rows(batch):
        return dict(zip(("doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "frames"),
                        zip(*map(fill, *batch.values()))))

    return map_rows(texts.select("doc_id", "marked", "ends", "frames"), rows, FILLED)


def restored(output: bytes, form: str, markers: tuple[str, str, str] = MARKERS) -> list[bytes]:
    """The parts of the original text in order, from a training text (in UTF-8) and its form."""
    if form == PLAIN:
        return [output]
    prefix, suffix, middle = (marker.encode() for marker in markers)
    lead, follow = (prefix, suffix) if form == PREFIX_FIRST else (suffix, prefix)
    one, _, rest = output[len(lead):].partition(follow)
    other, _, between = rest.partition(middle)
    return [one, between, other] if form == PREFIX_FIRST else [other, between, one]


def with_digests(filled: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``filled`` with ``output_sha256`` and ``restored_sha256`` in place of its frames.

    The first is the SHA-256 of the training text, read frame by frame. The second is that of the
    text restored from it, which equals the original's.
    """
    def digests(form, frames):
        output, parts = hashlib.sha256(), []
        for frame in frames:
            parts.append(zstandard.decompress(frame))
            output.update(parts[-1])
        original = hashlib.sha256()
        for part in restored(b"".join(parts), form, markers):
            original.update(part)
        return output.hexdigest(), original.hexdigest()

    def rows(batch):
        output, original = zip(*map(digests, batch["form"], batch.pop("frames")))
        return batch | {"output_sha256": output, "restored_sha256": original}

    return map_rows(filled, rows, FILLED.replace("frames array<binary>", "output_sha256 string, "
                                                 "restored_sha256 string"))
