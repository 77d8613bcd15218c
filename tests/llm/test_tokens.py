"""Word-by-word ids, token files and packing: exact round trips against whole-text encoding."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridweek.llm.packing import LEAST_CUT, Windows, filled, pack_documents
from gridweek.llm.token_files import decode_ids, encode_ids, read_token_files, with_starts, write_token_files
from gridweek.llm.tokens import WordEncoder, tokenizer_file, word_encoder
from gridweek.session import new_work_dir

FILE = tokenizer_file("word_bpe_49k.json")
#: Made up for the test: scripts, marks and blanks that tokenizers treat in special ways.
ODD = "İ! Aİ, ßß? It's  WE'll don't! É é ΑΣ Σ x y 東京123 <|endoftext|> a<|startoftext|>b \x1c'S' DON'T. x--- É!! …,, <> ab<|endoftext|>!! 'ſ İI ​ #$%& 😀!!"


def whole(text, end):
    return [*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, end]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(ODD.split(" "), k=rng.choice([1, 5, 40, 300]))) for _ in range(120)]
    texts += [None, "", " \n", ODD, ODD, "word " * 9000]
    rows = [(i * 3 % 1000, t, "clash") for i, t in enumerate(texts)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5)


def test_words_give_the_ids_of_the_whole_text(documents):
    encoder = word_encoder(FILE)
    for _, text, _ in documents[0]:
        assert np.frombuffer(encoder.encode(text and text.encode()), "<u4").tolist() == whole(text, 1)[:-1]


def test_accented_words_skip_the_slow_way(monkeypatch):
    encoder, text = WordEncoder(FILE), "Élève niño, ÇA ß! ñandú"
    slow = []
    monkeypatch.setattr(encoder, "_encode", lambda word: slow.append(word) or WordEncoder._encode(encoder, word))
    assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == whole(text, 1)[:-1]
    assert slow == [",", "!"]


@pytest.mark.parametrize("size", [0, 1, 127, 128, 129, 5000])
def test_blocks_round_trip(size):
    rng = np.random.default_rng(size)
    ids = rng.integers(0, 50_000, size, dtype=np.uint32)
    ids[::50] = rng.choice([0, 2**32 - 1, 7])
    payload = encode_ids(ids)
    assert (decode_ids(payload) == ids).all()
    for start, stop in [(0, 1), (100, 300), (size // 2, size), (size, size + 5)]:
        assert (decode_ids(payload, start, stop) == ids[start:stop]).all()
    assert (decode_ids(encode_ids(np.full(size, 9, np.uint32))) == 9).all()


def test_small_ids_take_few_bits():
    assert len(encode_ids(np.arange(12_800, dtype=np.uint32) % 100 + 40_000)) < 12_800 * 1.1


def test_token_files_give_back_every_document(spark, documents):
    rows, frame = documents
    path = new_work_dir(spark, "token-files-test")
    write_token_files(frame, path, FILE, end_id=2)
    start = 0
    found = {r["doc_id"]: r for r in with_starts(read_token_files(spark, path), path).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in sorted(rows):
        ids = whole(text, 2)
        assert (found[doc_id]["start"], np.frombuffer(found[doc_id]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)
    path = new_work_dir(spark, "token-files-test")
    write_token_files(frame.limit(0), path, FILE, end_id=2)
    assert read_token_files(spark, path).count() == 0


def test_packing_places_each_id_once_with_little_padding(spark, documents):
    rows, frame = documents
    pieces = pack_documents(frame, FILE, end_id=1, length=256, open_windows=4).collect()
    texts = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(texts.setdefault(p["doc_id"], []))
        texts[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    assert texts == {i: whole(t, 1) for i, t, _ in rows}
    assert all(p["doc_tokens"] == len(texts[p["doc_id"]]) for p in pieces)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + len(p["ids"]) // 4
    assert max(ends.values()) <= 256
    assert sum(ends.values()) > 0.95 * 256 * len(ends)
    assert pack_documents(frame.limit(0), FILE, end_id=1).count() == 0


def test_repeated_rows_and_null_ids_are_packed_too(spark):
    frame = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sum(len(p["ids"]) for p in pack_documents(frame, FILE, end_id=1).collect()) == 4 * (3 + 3 + 2)


def test_windows_are_bounded_and_best_fit():
    windows = Windows(10, limit=2)
    piece = lambda n: (n, 0, n, bytes(4 * n))
    assert [windows.add(piece(n)) for n in (6, 7)] == [[], []]
    assert windows.add(piece(3)) == [[piece(7), piece(3)]]
    assert windows.add(piece(5)) == []
    assert windows.add(piece(8)) == [[piece(6)]]


def test_leftovers_fill_all_windows_but_one():
    sizes = [70, 60, 60, 55, 51, 40, 30, 9, 3]
    out = filled([(i, 0, n, bytes(4 * n)) for i, n in enumerate(sizes)], 100)
    fills = [sum(len(p[3]) // 4 for p in window) for window in out]
    assert sum(fills) == sum(sizes)
    assert all(100 - LEAST_CUT < f <= 100 for f in fills[:-1])
