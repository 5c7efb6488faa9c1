"""Near, exact, line and passage duplicates against brute-force versions on small tables."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from farebox.llm import exact_dedup, line_dedup, simhash, substring_dedup
from farebox.llm.components import connected_components
from tests.llm.conftest import DOCS

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron".split()


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed"]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Copies, near copies, shared lines and passages, and odd texts, made up for the tests."""
    rng = random.Random(7)
    base = [prose(rng, rng.randrange(5, 120)) for _ in range(40)]
    line, passage = "A Line that Many Documents share", prose(rng, 30)
    rows = list(enumerate(base))
    for i in range(60):
        text = rng.choice(base)
        kind = i % 6
        if kind == 1:
            text = text.replace("alpha", "omega", 1)
        elif kind == 2:
            text = f"{text}\n  {line if i % 4 else line.upper()}\t\n{prose(rng, 6)}\n{line}"
        elif kind == 3:
            text = f"{prose(rng, 9)} {passage} {prose(rng, 9)}"
        elif kind == 4:
            text = f"é {text[7:]} ß"
        rows.append((100 + i, text))
    odd = ["", None, " ", "\n", "\n\n", "a", "é" * 60, "z" * 300, "z" * 140, "z" * 300, "x\n" * 90]
    rows += [(200 + i, t) for i, t in enumerate(odd)]
    rng.shuffle(rows)
    return rows


def slow_simhash(text, n=3):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, links):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return {n: root(n) for n in nodes}


def test_near_duplicates_match_all_pairs(documents, corpus):
    prints = {i: slow_simhash(t) for i, t in corpus}
    links = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components(prints, links)
    got = {r.doc_id: (r.fingerprint % 2 ** 64, r.component_id)
           for r in simhash.near_duplicates(documents(corpus)).collect()}
    assert got == {i: (prints[i], expected[i]) for i in prints}
    assert len(set(expected.values())) < len(expected) - 20


def test_fingerprints_link_up_to_two_bits(spark):
    rng = random.Random(3)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for p in list(prints):
        prints |= {p ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(3)}
        prints.add(p ^ 7 << rng.randrange(60))
    signed = [(p - 2 ** 64 if p >> 63 else p,) for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long")).collect()
    pairs = [(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 2]
    found = [(r.a % 2 ** 64, r.b % 2 ** 64) for r in links]
    assert all((a ^ b).bit_count() <= 2 for a, b in found)
    assert components(sorted(prints), found) == components(sorted(prints), pairs)


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 500), (7, 7), (None, 3)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = defaultdict(set)
    for r in got:
        groups[r.component].add(r.node)
    assert sorted(map(len, groups.values())) == [2, 201]


def test_identical_texts(documents, corpus):
    groups = defaultdict(list)
    for i, t in corpus:
        groups[t or ""].append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for i in g}
    found = exact_dedup.identical_texts(documents(corpus), capacity=10)
    assert {tuple(r) for r in found.collect()} == expected


def test_directory_splits_overfull_buckets_only():
    slots = {0: 50, 1: 2, 6: 3, 7: 3}
    found = dict(exact_dedup.directory(slots, capacity=5, bits=3))
    assert found == {0: 0, 1: 1, 2: 2, 3: 2, 4: 3, 5: 3, 6: 4, 7: 5}


def slow_lines(corpus):
    strip = " \t\n\x0b\f\r"
    lower = str.maketrans(line_dedup.UPPER, line_dedup.LOWER)
    lines = {i: (t or "").split("\n") for i, t in corpus}
    holders = defaultdict(set)
    for i, own in lines.items():
        for line in own:
            holders[line.strip(strip).translate(lower)].add(i)
    kept = {}
    for i, own in lines.items():
        kept[i] = [x for x in own if len(k := x.strip(strip).translate(lower)) < 20
                   or len(holders[k]) < 3 or max(holders[k]) == i]
    return {i: ("\n".join(kept[i]), len(lines[i]) - len(kept[i])) for i in lines}


def test_shared_lines_stay_in_the_last_document(documents, corpus):
    docs = documents(corpus).withColumn("dropped_lines", F.lit("clash")).withColumn("word", F.lit(1))
    out = line_dedup.without_lines(docs, line_dedup.dropped_lines(docs))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "word", "dropped_lines"]
    got = {r.doc_id: (r.text or "", r.dropped_lines) for r in out.collect()}
    assert got == slow_lines(corpus)
    assert sum(n for _, n in got.values()) > 10


def test_lines_far_down_a_long_text(documents):
    long = "\n".join(f"row number {n} of a long text" if n % 3 else "the same line again and again"
                     for n in range(1000))
    corpus = [(1, long), (2, long), (3, "the same line again and again"), (4, long)]
    docs = documents(corpus)
    got = line_dedup.without_lines(docs, line_dedup.dropped_lines(docs)).collect()
    assert {r.doc_id: (r.text, r.dropped_lines) for r in got} == slow_lines(corpus)


def test_rows_that_repeat_an_id_lose_their_shared_lines_only(documents):
    shared, own = "a line that many documents share", "a line of this document alone, "
    docs = documents([(5, f"{shared}\n{own}first"), (5, f"{own}second\n{shared}"), (9, shared)])
    got = line_dedup.without_lines(docs, line_dedup.dropped_lines(docs)).collect()
    assert sorted((r.doc_id, r.text) for r in got) == [(5, f"{own}first"), (5, f"{own}second"), (9, shared)]


def slow_passages(corpus, length=50):
    texts = {i: (t or "").encode() for i, t in corpus}
    first = {}
    for i in sorted(texts):
        for at in range(len(texts[i]) - length + 1):
            first.setdefault(texts[i][at:at + length], i)
    out = {}
    for i, t in texts.items():
        gone = bytearray(len(t))
        for at in range(len(t) - length + 1):
            if first[t[at:at + length]] < i:
                gone[at:at + length] = b"\1" * length
        runs = len(re.findall(b"\1+", bytes(gone)))
        out[i] = (len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone) if not g))
    return out


@pytest.mark.parametrize("partitions", [1, 5])
def test_repeated_passages(documents, corpus, partitions):
    out = substring_dedup.without_repeats(documents(corpus, partitions=partitions)).collect()
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out}
    assert got == slow_passages(corpus)
    assert sum(r.n_removed > 0 for r in out) > 40


def test_common_passage_in_different_surroundings(documents):
    rng = random.Random(4)
    passage = prose(rng, 25)
    corpus = [(i, f"{rng.getrandbits(300):x} {passage} {rng.getrandbits(300):x}{'=-' * (i % 150)}")
              for i in range(450)]
    docs = documents(corpus)
    out = substring_dedup.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in out
            } == slow_passages(corpus)
    texts = docs.select("doc_id", F.encode("text", "utf-8").alias("text"))
    parts = substring_dedup.marked_stretches(
        texts.join(substring_dedup.shared_marks(texts, 50), "doc_id"), 50)
    largest = parts.where("bytes is not null").groupBy("key").count().agg(F.max("count")).first()[0]
    assert largest <= substring_dedup.COMMON
    asked = [len(r["keys"]) // 4 for r in substring_dedup.packed_stretches(
        texts.coalesce(1), 50, 1).where("doc_id is null").collect()]
    found = [substring_dedup.stretches(t.encode(), 50).content for _, t in corpus]
    assert sum(asked) < len({m for marks in found for m in marks.tolist()})


def test_larger_corpora_compare_common_passages_by_stretches(documents):
    rng = random.Random(4)
    passage = prose(rng, 25)
    texts = documents([(i, f"{rng.getrandbits(300):x} {passage} {rng.getrandbits(300):x}")
                       for i in range(300)]).select("doc_id", F.encode("text", "utf-8").alias("text"))
    marks = substring_dedup.shared_marks(texts, 50, bucket_bytes=1000)
    parts = substring_dedup.marked_stretches(texts.join(marks, "doc_id"), 50)
    sizes = [r[0] for r in parts.where("bytes is not null").select(F.length("bytes")).collect()]
    assert len(sizes) > 300 and min(sizes) >= 50


def test_rows_that_repeat_an_id_keep_a_shared_passage(spark):
    passage = prose(random.Random(8), 20)
    texts = [f"{word} {passage} {word}" for word in WORDS[:8]]
    docs = spark.createDataFrame([(5, t) for t in texts], "doc_id long, text string").repartition(8)
    out = substring_dedup.without_repeats(docs).collect()
    assert sorted(bytes(r.kept).decode() for r in out) == sorted(texts)


OPERATORS = {
    "near": simhash.near_duplicates, "exact": exact_dedup.identical_texts,
    "lines": lambda d: line_dedup.without_lines(d, line_dedup.dropped_lines(d)),
    "passages": substring_dedup.without_repeats,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_rows_without_values(spark, name):
    empty = spark.createDataFrame([], DOCS)
    assert OPERATORS[name](empty).count() == 0
    text = "one text that is long enough to count as a passage of fifty bytes"
    odd = spark.createDataFrame([(None, text, None, None, None), (None, None, None, None, None),
                                 (5, text, None, None, None), (5, text, None, None, None),
                                 (4, None, None, None, None)], DOCS)
    out = OPERATORS[name](odd).collect()
    assert sorted(str(r.doc_id) for r in out) == ["4", "5", "5", "None", "None"]


def test_texts_around_a_common_string_keep_their_bytes(documents):
    # Made-up texts that share 20 bytes, and whose windows have hashes with equal upper halves.
    texts = ["3vy9hnw9dr6niiz3km6kg7znk98mh3l5f2ghttu8u7pmavoi9f4xg0v2y0f4uqycfsrz2mskcvcmlmxh",
             "qdi04514m65kco0lrfrjj7yi39mu77l5f2ghttu8u7pmavoi9fswswht0ji3jp842xkioxp3l0pc38uq"]
    kept = substring_dedup.without_repeats(documents(list(enumerate(texts)))).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in kept) == list(enumerate(texts))


def test_refined_buckets_hold_equal_strings():
    rng = np.random.default_rng(1)
    for size, letters in ((60, 2), (200, 2), (3000, 2), (5000, 1), (5000, 3)):
        data = rng.integers(97, 97 + letters, size).astype(np.uint8)
        data[size // 2:size // 2 + 400] = data[:len(data[size // 2:size // 2 + 400])]
        for length in (36, 50, 60):
            text, numbers = data.tobytes(), substring_dedup.refine_buckets(data, length).tolist()
            strings = [text[at:at + length] for at in range(size - length + 1)]
            assert len(strings) == len(numbers)
            assert len(set(strings)) == len(set(numbers)) == len(set(zip(strings, numbers)))
