"""Aligned tokens against a plain version that encodes whole texts."""

import hashlib
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridweek.llm.token_alignment import align_tokenizers, byte_letters
from gridweek.llm.tokens import tokenizer_file

A, B = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")

#: Made up for the test, special tokens and odd white space included.
TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a",
    "The quick brown fox, the lazy dog.",
    "The quick brown fox, the lazy dog.",
    "two  blanks\n\nlines \n and\ttabs \r\n end ",
    " leading blank and trailing  ",
    "<|endoftext|> </s><s> it's <unk>",
    "Îles-de-la-Société œuvre 漢字 🙂👩‍👩‍👧 café noir x",
    "a▁b loses its mark",
    "\x1c odd\x1c control \x00 \x85 x",
    "x" * 3000 + " " + "unbelievably" * 200,
    "don't can't we'll I'd 12345 67,89 );\r\n }\r",
]


def plain(texts):
    a_model, b_model = Tokenizer.from_file(A), SentencePieceProcessor(model_file=B)
    a_model.encode_special_tokens = True
    letters = byte_letters()
    rows = []
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_model.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_model.encode(text or "")
        bytes_a = [bytes(letters[c] for c in a_model.id_to_token(i)) for i in a]
        bytes_b = [
            bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in ((i, b_model.id_to_piece(i)) for i in b)
        ]
        if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = ([sum(map(len, bs[: n + 1])) for n in range(len(bs))] for bs in (bytes_a, bytes_b))
        links = [(a[m], b[ends_b.index(e)]) for m, e in enumerate(ends_a) if e in set(ends_b)]
        cuts = sorted(set(ends_a) & set(ends_b))
        groups = [
            ([i for i, e in zip(a, ends_a) if low < e <= high], [i for i, e in zip(b, ends_b) if low < e <= high])
            for low, high in zip([0, *cuts], cuts)
        ]
        rows.append((a, b, links, groups))
    counts = Counter(link for _, _, links, _ in rows for link in links)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for a, b, links, groups in rows:
        shown = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        yield (
            len(a),
            len(b),
            len(groups),
            len(links),
            sum(counts[link] == most[link[1]] for link in links),
            sum(counts[link] for link in links),
            hashlib.sha256(shown.encode()).hexdigest() if groups else "",
        )


def test_matches_plain_version(spark):
    rows = [(n, t, "clash") for n, t in enumerate(TEXTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3)
    found = sorted(map(tuple, align_tokenizers(documents, A, B).collect()))
    assert found == [(n, *row) for n, row in enumerate(plain(TEXTS))]
    assert [row[1] == 0 for row in found].count(True) == 3


def test_text_that_is_not_utf8_has_no_tokens(spark):
    documents = spark.sql("SELECT 1L AS doc_id, cast(X'61FF62' AS string) AS text")
    assert [tuple(r) for r in align_tokenizers(documents, A, B).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_tables_without_text(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert align_tokenizers(documents, A, B).count() == len(rows)
