"""Links between the tokens of two tokenizers over the same texts.

A byte-level BPE (A) and a SentencePiece model (B) cut a text's bytes at places
of their own. Places where both cut split it into groups. Most groups hold one
token of each side, whose bytes are then the same, and an array from A's ids to
the B ids of equal bytes knows these pairs beforehand: they are counted in one
vector as long as A's vocabulary per task. Only the links of other groups are
counted, shuffled and added up as pairs of ids.

Linked tokens end at the same byte, so the shorter one is an ending of the
longer one. There are thus fewer different pairs than the two vocabularies have
bytes, however large the corpus is, and their counts can be sent to every task.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridweek.llm.staging import staged

#: Pieces of text that a worker process remembers before it starts anew, and their greatest length.
PIECE_LIMIT = 400_000
PIECE_LENGTH = 64
#: Texts whose new pieces are encoded at once; the tokenizers' own results take much memory.
TEXTS = 256
CODE = np.dtype("<u4")

ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


class TokenPair:
    """Both tokenizers, the bytes of their tokens, and aligned tokens of pieces of text.

    Neither tokenizer forms a token across a blank that follows a character
    other than white space, so a text's tokens are those of the pieces between
    such blanks. Pieces repeat, and each is encoded once per worker process.
    """

    def __init__(self, path_a: str, path_b: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self._a = Tokenizer.from_file(path_a)
        self._a.encode_special_tokens = True
        self._b = SentencePieceProcessor(model_file=path_b)
        letters = byte_letters()
        words = [self._a.id_to_token(i) or "" for i in range(self._a.get_vocab_size())]
        self.bytes_a = [bytes(letters[c] for c in w) if letters.keys() >= set(w) else w.encode() for w in words]
        self.bytes_b = [
            bytes([int(self._b.id_to_piece(i)[3:5], 16)])
            if self._b.is_byte(i)
            else self._b.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self._b.vocab_size())
        ]
        if len(self.bytes_a) * len(self.bytes_b) > np.iinfo(CODE).max:
            raise ValueError("the vocabularies are too large for pair codes of 32 bits")
        # Where a byte also has a piece of its own, the piece comes later and counts.
        by_bytes = {b: i for i, b in enumerate(self.bytes_b)}
        self.same_bytes = np.array([by_bytes.get(a, -1) for a in self.bytes_a], np.int64)
        self._blank = self._b.piece_to_id("▁")
        self._known: dict[str, tuple | None] = {}

    def _aligned(self, piece: str, ids_a: list[int], ids_b: list[int]) -> tuple | None:
        """Groups as text, pair codes of links and token counts; None if bytes got lost."""
        whole = (" " + piece).encode()
        if b"".join([self.bytes_a[i] for i in ids_a]) != whole or b"".join([self.bytes_b[i] for i in ids_b]) != whole:
            return None
        groups, codes = [], []
        a = b = first_a = first_b = 0
        end_a = end_b = 0
        while a < len(ids_a):
            if end_a <= end_b:
                end_a += len(self.bytes_a[ids_a[a]])
                a += 1
            while end_b < end_a:
                end_b += len(self.bytes_b[ids_b[b]])
                b += 1
            if end_a == end_b:
                groups.append(f"{','.join(map(str, ids_a[first_a:a]))}|{','.join(map(str, ids_b[first_b:b]))}")
                codes.append(ids_a[a - 1] * len(self.bytes_b) + ids_b[b - 1])
                first_a, first_b = a, b
        return ";".join(groups), np.array(codes, CODE).tobytes(), len(ids_a), len(ids_b)

    def _align(self, pieces: list[str]) -> dict[str, tuple | None]:
        found_a = self._a.encode_batch_fast([" " + p for p in pieces], add_special_tokens=False)
        found_b = self._b.encode(pieces, num_threads=1)
        return {
            p: self._aligned(p, a.ids, b if p else [self._blank])
            for p, a, b in zip(pieces, found_a, found_b, strict=True)
        }

    def align(self, texts: list[str | None]) -> Iterator[list[tuple]]:
        """Aligned pieces of each text; none where it is null, empty or not kept byte by byte."""
        cut = [_pieces(t) if t else [] for t in texts]
        if len(self._known) > PIECE_LIMIT:
            self._known.clear()
        new = self._align(list({p for pieces in cut for p in pieces if p not in self._known}))
        self._known |= {p: found for p, found in new.items() if len(p) <= PIECE_LENGTH}
        for pieces in cut:
            found = [self._known[p] if p in self._known else new[p] for p in pieces]
            yield [] if None in found else found


def _pieces(text: str) -> list[str]:
    """What stands between blanks that follow a character other than white space."""
    if text[0] == " " or re.search(r"\s ", text):
        return [p[1:] for p in re.split(r"(?<=\S)(?= )", " " + text)]
    return text.split(" ")


@cache
def token_pair(path_a: str, path_b: str) -> TokenPair:
    """The process's pair of tokenizers."""
    return TokenPair(path_a, path_b)


def _text(value: bytes | None) -> str | None:
    try:
        return value and value.decode()
    except UnicodeDecodeError:
        return None


def aligned_tokens(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Token and group counts of every text, a digest of its groups and its links.

    ``links`` holds, per group, the pair of ids that end it, as ``a * size of
    B's vocabulary + b`` in little-endian unsigned 32-bit numbers. Every token
    pair that ends at the same byte is such a pair.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(path_a, path_b)
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, b.num_rows, TEXTS)):
            texts = [_text(t.as_py()) for t in batch.column(1).cast(pa.large_binary())]
            rows = []
            for found in pair.align(texts):
                groups, links, n_a, n_b = zip(*found, strict=True) if found else ((), (), (), ())
                joined, digest = b"".join(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if found else ""
                rows.append((sum(n_a), sum(n_b), len(joined) // CODE.itemsize, digest, joined))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.record_batch([batch.column(0), *columns], ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ALIGNED)


def pair_counts(aligned: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How often each pair of ids is linked in the corpus: ``code``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = token_pair(path_a, path_b)
        same, size = pair.same_bytes, len(pair.bytes_b)
        equal = np.zeros(len(same), np.int64)

        def rows(codes: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            return pa.record_batch([pa.array(codes.astype(np.int64)), pa.array(counts.astype(np.int64))], ["code", "n"])

        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column(0).to_pylist()), CODE)
            a, b = np.divmod(codes, CODE.type(size))
            direct = same[a] == b
            equal += np.bincount(a[direct], minlength=len(same))
            yield rows(*np.unique(codes[~direct], return_counts=True))
        seen = np.flatnonzero(equal)
        yield rows(seen * size + same[seen], equal[seen])

    return aligned.select("links").mapInArrow(run, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def align_tokenizers(documents: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every text.

    ``path_a`` names a byte-level BPE file of the tokenizers library, ``path_b``
    a SentencePiece model that puts a blank before a text; A gets the same
    blank. Returns ``doc_id``, the token counts ``n_a`` and ``n_b``,
    ``n_groups``, ``n_links``, ``n_best`` (links to an A token that no other A
    token beats in the whole corpus for that B token), ``count_sum`` (corpus-wide
    counts of all links) and ``groups_sha256``, a digest of the groups' ids.

    Null and empty texts, texts that are not UTF-8 and texts of which a
    tokenizer changes bytes have no tokens: zeros and an empty digest. Repeated
    rows count each time. Only ``doc_id`` and ``text`` are read.
    """
    aligned = staged(aligned_tokens(documents, path_a, path_b), "aligned-tokens")
    counts = pair_counts(aligned, path_a, path_b).toArrow()
    codes, totals = counts["code"].to_numpy(), counts["n"].to_numpy()
    order = np.argsort(codes)
    codes, totals = codes[order].astype(CODE), totals[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(token_pair(path_a, path_b).bytes_b)
        most = np.zeros(size, np.int64)
        np.maximum.at(most, codes % size, totals)
        best = totals == most[codes % size]
        for batch in batches:
            at = [np.searchsorted(codes, np.frombuffer(x, CODE)) for x in batch.column("links").to_pylist()]
            sums = [pa.array([int(values[i].sum()) for i in at], pa.int64()) for values in (best, totals)]
            kept = [batch.column(n) for n in ("doc_id", "n_a", "n_b", "n_groups")]
            columns = [*kept, batch.column("n_groups"), *sums, batch.column("groups_sha256")]
            yield pa.record_batch(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(
        run,
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
    )
