"""Fast encoding of long texts with a byte-level BPE tokenizer.

Such a tokenizer never joins a space or line feed to what stands before it, so
a text can be cut there and each word encoded once. The ids equal those of the
whole text; a text with runs of white space, where cuts would matter, or with
one of the tokenizer's added tokens, such as an end mark, is encoded whole.
"""

from __future__ import annotations

import gc
import os
import struct
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer

from meterbook.llm.text_arrays import ENCODERS

#: Words remembered per task; at about 200 bytes each.
REMEMBERED = 1 << 20
_LINE, _FIRST = "\x00", "\x01"
#: Marks that a tokenizer splits off when they follow letters, as one run.
_MARKS = ".,;:!?#*$%&|<>()[]{}/+=-_\""


def tokenizer_json(path: str | None = None) -> str:
    """The definition in a tokenizer file; without a path, byte_bpe_50k.json in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, int]:
    """The letter that byte-level tokenizers write for each byte: itself if printable, else one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: b for b in printable} | {b: 0x100 + k for k, b in enumerate(others)}


class _Uncuttable(Exception):
    """The text has white space where cutting it may change its ids."""


class _Words(dict):
    """Ids of words as packed bytes, filled as words are met."""

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        super().__init__()
        self._tokenizer, self._model, self._dtype = tokenizer, tokenizer.model, dtype
        self._letters = _byte_letters()
        self._space = chr(self._letters[0x20])
        self._line_feed = self.pack(tokenizer.encode("\n", add_special_tokens=False).ids)

    def __missing__(self, piece: str) -> bytes:
        lead = {_FIRST: "", _LINE: "\n"}.get(piece[:1])
        word = piece if lead is None else piece[1:]
        lead = " " if lead is None else lead
        if not word and lead or word[-1:].isspace():
            raise _Uncuttable
        letters = word.rstrip(_MARKS)
        if lead == "\n" and not word[0].isspace():
            found = self._line_feed + self[_FIRST + word]
        elif letters != word and letters.isalpha():
            found = self[piece[: len(letters) - len(word)]] + self[_FIRST + word[len(letters) :]]
        elif word.isalpha():
            if word.isascii():
                letters = self._space + word if lead else word
            else:
                letters = (lead + word).encode().decode("latin-1").translate(self._letters)
            found = self.pack([t.id for t in self._model.tokenize(letters)])
        else:
            found = self.pack(self._tokenizer.encode(lead + word, add_special_tokens=False).ids)
        self[piece] = found
        return found

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self._dtype.char}", *ids)


@contextmanager
def shared_encoder(definition: str) -> Iterator[Encoder]:
    """The encoder of this process: Spark reuses its workers, so words stay known from task to task.

    The first task that works on ``text_arrays.Texts`` instead frees it.
    Encoding makes no reference cycles, and each search for them goes through all
    words, so there is one search, for what earlier tasks left, and then none until
    this task is done.
    """
    state = sys.modules.setdefault(ENCODERS, ModuleType(ENCODERS))
    if getattr(state, "definition", None) != definition:
        state.definition, state.encoder = definition, Encoder(definition)
    gc.collect()
    gc.disable()
    try:
        yield state.encoder
    finally:
        gc.enable()


class Encoder:
    """Texts to ids, packed as little-endian integers of 2 bytes, or 4 for large vocabularies."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._words = _Words(self._tokenizer, self.dtype)

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a text, none for null; no special token is put around it."""
        if not text:
            return b""
        if len(self._words) > REMEMBERED:
            self._words.clear()
        if _LINE not in text and _FIRST not in text and not any(token in text for token in self._added):
            pieces = text.replace("\n", " " + _LINE).split(" ")
            pieces[0] = _FIRST + pieces[0]
            try:
                return b"".join(map(self._words.__getitem__, pieces))
            except _Uncuttable:
                pass
        return self._words.pack(self._tokenizer.encode(text, add_special_tokens=False).ids)
