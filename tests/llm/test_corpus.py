"""Benchmark leaks, packing and the pipeline as a whole, on texts made up for the tests."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from farebox.llm import decontamination, packing
from farebox.llm.tokens import byte_bpe_ids
from tests.llm.conftest import DOCS

ITEM = ("Anna walks 12 km to school in 3 hours and then Anna rests for 12 minutes near the old "
        "bridge before she walks home again. How fast does Anna walk?")
ASKED_ANEW = (ITEM.replace("Anna", "Boris").replace("12", "45").replace("km", "miles")
              .replace("3 ", "9 "))
PROSE = ("the river was high that spring and people who lived along it moved their boats up to the "
         "meadow where the grass had not been cut since the year before. ")


def leaks(spark, docs, items):
    bench = spark.createDataFrame(items, "item_id long, text string")
    return {(r.doc_id, r.item_id): r.changed_values
            for r in decontamination.contaminated(docs, bench).collect()}


def test_items_are_found_with_other_values(spark, documents):
    mixed = ASKED_ANEW.replace("then Boris", "then Carla").replace("does Boris", "does Doris")
    docs = documents([
        (1, PROSE + ITEM + PROSE), (2, PROSE + ASKED_ANEW), (3, mixed), (4, PROSE), (5, ITEM[:60]),
        (6, None), (7, ""), (8, PROSE * 2000 + ITEM), (None, ITEM), (9, "12 km 13 km " * 50),
        (10, ITEM + " " + ASKED_ANEW), (1, PROSE + ITEM + PROSE)])
    found = leaks(spark, docs, [(1, ITEM), (2, "How fast?"), (3, None), (4, ""), (1, ITEM)])
    assert set(found) == {(1, 1), (2, 1), (8, 1), (10, 1), (None, 1)}
    assert found[1, 1] == 0 and found[2, 1] > 0


def test_equal_numbers_of_an_item_may_change_apart(spark, documents):
    apart = ITEM.replace("12 km", "45 km").replace("12 minutes", "20 minutes")
    assert leaks(spark, documents([(1, PROSE + apart), (2, PROSE)]), [(1, ITEM)]) == {(1, 1): 2}


def test_items_in_capitals_or_small_letters_are_found(spark, documents):
    docs = documents([(1, (PROSE + ITEM).upper()), (2, PROSE + ITEM.lower()), (3, PROSE.upper())])
    assert leaks(spark, docs, [(1, ITEM)]) == {(1, 1): 0, (2, 1): 0}


def test_names_that_start_sentences_are_placeholders(spark, documents):
    item = ("Tom has 5 apples. Tom buys 3 more at the market. Tom gives 2 of them to his sister. "
            "How many apples does Tom have left?")
    docs = documents([(1, PROSE + item.replace("Tom", "Anna")), (2, item), (3, PROSE)])
    assert leaks(spark, docs, [(1, item)]) == {(1, 1): 1, (2, 1): 0}


def test_items_of_mostly_numbers_are_found_as_written(spark, documents):
    item = "Evaluate 345 * 27 - 18 / 3"
    docs = documents([(1, PROSE + item), (2, item.replace("27", "28")), (3, PROSE)])
    assert leaks(spark, docs, [(1, item)]) == {(1, 1): 0}


def test_no_documents_or_no_items(spark, documents):
    assert leaks(spark, spark.createDataFrame([], DOCS), [(1, ITEM)]) == {}
    assert leaks(spark, documents([(1, ITEM)]), []) == {}


def test_every_item_in_the_sample_tables_is_found(spark, medium_dir):
    docs, bench = (spark.read.parquet(f"{medium_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    items = {r.item_id: " ".join(r.text.split()) for r in bench.collect()}
    held = {(r.doc_id, i) for r in docs.collect() for i, t in items.items()
            if t in " ".join(r.text.split())}
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()}
    assert held <= found and len(found) <= len(held) + 2


def test_best_fit_and_its_bound():
    rng = random.Random(11)
    for capacity in (10, 64, 100):
        for _ in range(60):
            lengths = np.array([rng.randrange(1, capacity + 1) for _ in range(rng.randrange(1, 80))])
            at, offset, used = packing.best_fit(lengths, capacity)
            bound = packing.fewest_sequences(lengths, capacity)
            assert -(-lengths.sum() // capacity) <= bound <= used <= 1.3 * bound + 1
            check_gapless(zip(at, offset, lengths), capacity)
    assert packing.fewest_sequences(np.array([6] * 9 + [5]), 10) == 10
    assert packing.fewest_sequences(np.array([34] * 9), 100) == 5


def check_gapless(placed, capacity):
    ends = {}
    for sequence, offset, length in sorted(placed):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
        assert ends[sequence] <= capacity
    return len(ends)


@pytest.mark.parametrize("group_pieces", [20_000, 25])
def test_packed_pieces_hold_all_tokens(documents, group_pieces):
    rng = random.Random(2)
    texts = {i: " ".join(PROSE.split()[:rng.randrange(30)]) * rng.randrange(4) for i in range(150)}
    texts |= {900: None, 901: "", 902: PROSE * 300, 903: "<|endoftext|> é中 \U0001f600", 904: " " * 9000}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.token_pieces(documents(list(texts.items())), capacity=256)
    packed = packing.pack(pieces, capacity=256, group_pieces=group_pieces).collect()
    by_doc = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        ids = by_doc.setdefault(r.doc_id, [*tokenizer.encode(
            texts[r.doc_id] or "", add_special_tokens=False).ids, 0])
        part = np.array(ids[r.start:r.start + r.length], "<u4")
        assert len(part) == r.length and zlib.crc32(part.tobytes()) == r.ids_crc32
        assert r.piece == 0 or r.length == 256
    assert set(by_doc) == set(texts)
    assert sum(r.length for r in packed) == sum(map(len, by_doc.values()))
    used = check_gapless([(r.sequence_id, r.offset, r.length) for r in packed], 256)
    assert used <= 1.1 * sum(r.length for r in packed) / 256 + 1


@pytest.mark.parametrize("space", [" ", "\n", " \t"])
def test_very_long_white_space_has_the_same_tokens(space):
    folder = os.environ["TOKENIZER_DIR"]
    text = f"before{space * 1_000_000}after"
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert (byte_bpe_ids(text, folder, special=True).tolist()
            == whole.encode(text, add_special_tokens=False).ids)


def test_packing_nothing(spark):
    assert packing.pack(packing.token_pieces(spark.createDataFrame([], DOCS))).count() == 0


def test_pipeline_stages(spark, medium_dir, odd_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, medium_dir).persist()
        assert docs.columns == columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert len(kept["language"]) == len(kept["lines"]) == 1000
    assert kept["lines"] > kept["near_duplicates"] > kept["benchmark"]
    assert docs.where("n_chars <> char_length(text)").isEmpty()
    packed = corpus_pipeline.run(spark, odd_dir)
    assert packed.select("doc_id").distinct().count() > 500


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_take_odd_rows(spark, medium_dir, stage):
    wide = spark.createDataFrame(
        [(None, "words of some text", "en", None, None, 1, "x"), (1, None, None, None, 3, 2, "x"),
         (2, "", "en", "a", 0, None, None), (3, "the same text", "en", "a", 13, 4, "y"),
         (3, "the same text", "en", "a", 13, 4, "y"), (4, "the same text", None, None, None, 4, "y")],
        f"{DOCS}, component_id int, spans string")
    assert stage(spark, wide, medium_dir).count() >= 3
    assert stage(spark, wide.limit(0), medium_dir).count() == 0
