"""Token ids of whole texts, looked up word by word.

Meant for tokenizers that drop white space and never merge across it, so that
a text's ids are its words' ids in a row. Each distinct word is encoded once
per worker process and then looked up, which is many times faster than
encoding running text.
"""

from __future__ import annotations

import os
import struct

import numpy as np

ID_TYPE = np.dtype("<u4")
#: Words that a worker process remembers (about 200 bytes each) before it starts anew.
WORD_LIMIT = 1_000_000
#: ASCII marks that end many words. Apostrophes may belong to a contraction.
MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{|}~<>"
#: Letters that never change with their neighbours in a word: those of ASCII and Latin-1.
LETTERS = [c for c in map(chr, range(256)) if c.isalpha()]


def is_plain(word: str) -> bool:
    """Whether a word consists of ``LETTERS`` alone."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0100")


class WordEncoder(dict):
    """Maps a UTF-8 word to its ids as little-endian unsigned 32-bit numbers.

    Words are many and mostly rare, so a new one is put together from known
    parts where the tokenizer allows it: letters without regard to case, and the
    marks behind them. Whether it does is tried out on examples first.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._specials = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._seen_as = str.maketrans({c: self._seen(c) for c in LETTERS})
        self._by_parts = all(
            self._encode(a.upper() + b) == self._letters(a) + self._encode(b)
            for a, b in [("word", ",!"), ("tokenizers", "***"), ("a", "-"), ("don", "."), ("élève", "!"), ("niño", ",")]
        )

    def _encode(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def _seen(self, letter: str) -> str:
        """A letter as the tokenizer's model sees it, after normalising and splitting."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer else letter
        return "".join(part for part, _ in splitter.pre_tokenize_str(text)) if splitter else text

    def _letters(self, text: str) -> bytes:
        """Ids of a plain word, whose letters are normalised one by one."""
        found = self._tokenizer.model.tokenize(text if text.isascii() else text.translate(self._seen_as))
        return struct.pack(f"<{len(found)}I", *[t.id for t in found])

    def _new(self, text: str) -> bytes:
        if not self._by_parts or any(s in text for s in self._specials):
            return self._encode(text)
        letters = text.rstrip(MARKS)
        if not is_plain(letters):
            return self._encode(text)
        if letters != text:
            return self[letters.encode()] + self[text[len(letters) :].encode()]
        if text.isascii():
            return self._letters(text) if text.islower() else self[text.lower().encode()]
        return self._letters(text)

    def __missing__(self, word: bytes) -> bytes:
        ids = self[word] = self._new(word.decode())
        return ids

    def encode(self, text: bytes | None) -> bytes:
        """Ids of a whole text; none for null."""
        if len(self) > WORD_LIMIT:
            self.clear()
        return b"".join(map(self.__getitem__, (text or b"").split()))


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
