"""Fill-in-the-middle texts, token alignment and shards, against plain versions of each."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import groupby
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm import fill_in_middle, queries, sharding, token_alignment
from tests.llm.conftest import DOCS

WORDS = "the boat lay äöü under 中文 bridge, and nobody\tcame\n 12 times 🚕 <s> <|endoftext|> x".split(" ")


def made_up_texts(seed=5, number=120):
    rng = random.Random(seed)
    texts = {i: " ".join(rng.choices(WORDS, k=rng.randrange(40))) for i in range(number)}
    return texts | {500: None, 501: "", 502: " ", 503: "a", 504: "has a <P> in it", 505: "<<S>",
                    506: "word " * 30_000, 507: "é" * 5000, 508: texts[7], 509: "tail <", 510: "\n\n"}


def cut_and_reordered(doc_id, text):
    """The expected form, cut lengths and training text of a document."""
    text = text or ""
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[at:at + 8], 16) for at in range(0, 32, 8))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return "plain", None, None, text
    first, last = sorted((h1 % (len(text) + 1), h2 % (len(text) + 1)))
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if h4 % 100 < 20:
        return "spm", first, last - first, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", first, last - first, f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_chars", [1, 7, 1 << 14])
def test_texts_are_cut_at_their_draws_and_restored(documents, frame_chars):
    texts = made_up_texts() if frame_chars > 1 else {1: "abcdef", 2: "", 3: "é中🚕", 4: None}
    framed = fill_in_middle.framed_texts(documents(list(texts.items())), frame_chars=frame_chars)
    filled = fill_in_middle.filled_in(framed)
    outputs = {r.doc_id: r for r in filled.collect()}
    digests = {r.doc_id: r for r in fill_in_middle.with_digests(filled).collect()}
    assert set(outputs) == set(digests) == set(texts)
    for doc_id, text in texts.items():
        r, d = outputs[doc_id], digests[doc_id]
        output = b"".join(map(zstandard.decompress, r.frames)).decode()
        assert (r.form, r.prefix_chars, r.middle_chars, output) == cut_and_reordered(doc_id, text)
        assert r.n_chars == len(text or "")
        assert d.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
        assert d.restored_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    if frame_chars > 1:
        assert {r.form for r in outputs.values()} == {"plain", "psm", "spm"}


def test_only_frames_with_a_cut_are_opened(monkeypatch):
    text = "".join(map(chr, range(97, 117)))
    frames = [zstandard.compress(text[at:at + 4].encode()) for at in range(0, 20, 4)]
    opened = []
    whole = zstandard.decompress
    monkeypatch.setattr(fill_in_middle.zstandard, "decompress",
                        lambda frame: opened.append(frame) or whole(frame))
    for cut in range(21):
        opened.clear()
        before, after = fill_in_middle.split_at(frames, [4, 8, 12, 16, 20], cut)
        assert len(opened) == (cut % 4 > 0)
        assert b"".join(map(whole, before)).decode() == text[:cut]
        assert b"".join(map(whole, after)).decode() == text[cut:]


def tokens_by_plain_search(texts):
    """Groups and linked token pairs of each text, from every pair of byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}

    def piece_bytes(i):
        piece = pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def spans(ids, as_bytes):
        at, out = 0, []
        for i in ids:
            out.append((i, at, at := at + len(as_bytes(i))))
        return out

    found = {}
    for key, text in texts.items():
        a = tokenizer.encode(f" {text or ''}", add_special_tokens=False).ids
        b = pieces.encode(text or "")
        if not text or b"".join(map(piece_bytes, b)) != f" {text}".encode():
            found[key] = None
            continue
        a = spans(a, lambda i: bytes(byte_of[c] for c in tokenizer.id_to_token(i)))
        b = spans(b, piece_bytes)
        links = []
        for i, start, end in a:
            links += [(i, j) for j, low, high in b if low < end and high > start]
        stops = sorted({s[2] for s in a} & {s[2] for s in b})
        groups = ";".join(
            "|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in (a, b))
            for low, high in zip([0, *stops], stops))
        found[key] = (len(a), len(b), len(stops), links, groups)
    return found


@pytest.mark.parametrize("texts_at_once", [10_000, 9])
def test_overlapping_tokens_match_a_plain_search(spark, documents, monkeypatch, texts_at_once):
    monkeypatch.setattr(token_alignment, "BLOCK_TEXTS", texts_at_once)
    texts = made_up_texts() | {506: "word " * 200, 507: "é" * 50}
    expected = tokens_by_plain_search(texts)
    counts = Counter(pair for e in expected.values() if e for pair in set(e[3]))
    highest = defaultdict(int)
    for (a, _), count in counts.items():
        highest[a] = max(highest[a], count)
    rows = token_alignment.aligned_documents(documents(list(texts.items()))).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        if expected[r.doc_id] is None:
            assert tuple(r)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, n_groups, links, groups = expected[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups) == (n_a, n_b, n_groups, len(links), groups)
        assert r.n_best == sum(counts[link] == highest[link[0]] for link in links)
        assert r.count_sum == sum(counts[link] for link in links)
    assert any(e is None for e in expected.values())


def test_galloping_finds_the_first_end_that_is_not_below():
    rng = np.random.default_rng(3)
    for _ in range(50):
        ends = np.unique(rng.integers(0, 400, rng.integers(1, 200)))
        values = np.sort(rng.integers(0, ends[-1] + 1, 30))
        first, last = np.zeros(30, np.int64), np.full(30, len(ends) - 1)
        assert (token_alignment.gallop(values, ends, first, last)
                == np.searchsorted(ends, values)).all()


def shard_sizes(rows):
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    return sizes


def test_shards_hold_near_equal_bytes_and_number_their_records(spark, documents, tmp_path):
    rng = random.Random(4)
    texts = [(i, "x" * rng.randrange(300)) for i in range(6000)]
    texts += [(7001, None), (7002, ""), (7003, "é中"), (7004, "x" * 20_000), (3, "again")]
    texts += [(None, f"no id {i}") for i in range(50)]
    records = sharding.sized_records(documents(texts, partitions=5))
    shard_map = sharding.rebalanced(records, str(tmp_path / "map"), shards=7)
    rows = sharding.sharded(records, shard_map).collect()
    assert (sorted((r.doc_id or 0, r.size, r.text_crc32) for r in rows)
            == sorted((i or 0, len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in texts))
    sizes = shard_sizes(rows)
    assert set(sizes) == set(range(7)) and max(sizes.values()) < 1.01 * min(sizes.values())
    for _, members in groupby(sorted((r.shard, r.place) for r in rows), key=lambda p: p[0]):
        places = [place for _, place in members]
        assert places == list(range(len(places)))


def test_a_new_version_moves_few_slots():
    rng = random.Random(6)
    sizes = [rng.randrange(1000, 1100) for _ in range(sharding.SLOTS)]
    before = sharding.balanced(sizes, 16)
    grown = sharding.balanced(sizes, 17, before)
    moved = [slot for slot in range(sharding.SLOTS) if before[slot] != grown[slot]]
    assert len(moved) < 1.2 * sharding.SLOTS / 17
    load = Counter()
    for slot, shard in enumerate(grown):
        load[shard] += sizes[slot]
    assert len(load) == 17 and max(load.values()) < 1.01 * min(load.values())
    assert sharding.balanced(sizes, 16, before) == before


def test_a_version_of_the_shard_map_is_written_once(spark, tmp_path):
    path = str(tmp_path / "map")
    sharding.write_shard_map(spark, path, 3, [1, 0])
    assert sorted(map(tuple, sharding.read_shard_map(spark, path, 3).collect())) == [(0, 1, 3), (1, 0, 3)]
    with pytest.raises(Exception, match="exists"):
        sharding.write_shard_map(spark, path, 3, [0, 0])


@pytest.mark.parametrize("job", [queries.fill_in_middle_texts, queries.token_overlaps,
                                 queries.balanced_shards])
def test_jobs_take_odd_and_missing_rows(spark, odd_dir, tmp_path, job):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    assert job(spark, odd_dir).count() == docs.count()
    docs.limit(0).withColumn("block", F.lit(1)).write.parquet(str(tmp_path / "documents.parquet"))
    assert job(spark, str(tmp_path)).count() == 0
