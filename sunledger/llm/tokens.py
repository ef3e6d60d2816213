"""Fast token ids for vocabularies that drop white space and mark word ends."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from pathlib import Path

from tokenizers import Tokenizer, pre_tokenizers

ID_BYTES = 4
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD = re.compile(f"([{_LATIN}]+)([.,;:!?]?)")


class WordEncoder(dict):
    """Token ids of texts as little-endian unsigned 32-bit integers, word by word.

    A vocabulary that drops white space encodes each blank-separated word on
    its own, so a word is encoded once and then looked up.  Plain Latin words
    go straight to the vocabulary's merges in lower case, since normalising
    and splitting would leave them as they are; all others take the
    tokenizer's full path.  At most 2 * ``capacity`` words are remembered: a
    full generation of words is put aside, and those met again move over.
    """

    def __init__(self, tokenizer: Tokenizer, capacity: int = 400_000):
        super().__init__({"": b""})
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._capacity = capacity
        self._older: dict[str, bytes] = {}
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}

    def __missing__(self, word: str) -> bytes:
        ids = self._older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= self._capacity:
            self._older = dict(self)
            self.clear()
            self[""] = b""
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        plain = _PLAIN_WORD.fullmatch(word)
        if plain is None:
            return _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
        letters, mark = plain.groups()
        if mark:
            return self[letters] + _packed([t.id for t in self._merge(mark)])
        return _packed([t.id for t in self._merge(letters.lower().translate(self._letters))])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text without special tokens; none for a null text."""
        if not text:
            return b""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def vocabulary(path: str) -> str:
    """The content of a tokenizer file, to be sent to the tasks."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """The encoder of a tokenizer file's content, kept by a worker between its tasks."""
    return WordEncoder(Tokenizer.from_str(definition))
