"""Whole-text tokenisation that remembers the ids of words.

Both vocabularies used here split a text before they merge anything, and no
piece they make reaches from a non-space character into the white space after
it. So the ids of a text are the ids of its parts, cut wherever white space
begins, and a part that was seen before need not be encoded again.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

#: Unicode's White_Space characters, as the vocabularies' own patterns see them.
_SPACE = "\t-\r \x85\xa0  -     　"

#: Letters whose words can go straight to the vocabulary's merges.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
_PARTS = re.compile(f"\n(?=[{_LATIN}])| ?[{_LATIN}]+(?=[ .,\n]|$)|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_WORD = re.compile(f" ?[{_LATIN}]+")

#: Parts longer than this are encoded each time, so that the memory is bounded.
_LONGEST_KEPT = 48


class WordEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit bytes.

    Equal to ``Tokenizer.encode(text, add_special_tokens=False)``: the string of a
    special token in a text gives that token. With ``ordinary`` it is text like any
    other. At most ``kept`` parts are remembered; then the memory starts afresh.
    """

    def __init__(self, path: str, ordinary: bool = False, kept: int = 1_000_000):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = ordinary
        self.kept = kept
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._special = None if ordinary or not special else re.compile("|".join(special), re.IGNORECASE)
        self._merge = self.tokenizer.model.tokenize
        # A word of letters is one unit for the merges, so it can go to them
        # directly, written the way that the vocabulary writes it.
        written = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._written = {}
        for c in filter(re.compile(f"[ {_LATIN}]").match, map(chr, range(256))):
            plain = self.tokenizer.normalizer.normalize_str(c) if self.tokenizer.normalizer else c
            self._written[ord(c)] = written(plain)[0][0]
        if not self.tokenizer.encode(" ", add_special_tokens=False).ids:
            self._written[ord(" ")] = ""  # white space is dropped
        self._space = self._written[ord(" ")]
        #: Whether the letters A-Z and a-z are written as they are.
        self._plain = all(chr(c) == w for c, w in self._written.items() if 64 < c < 128)

    def __missing__(self, part: str) -> bytes:
        if len(part) > _LONGEST_KEPT:
            return self._whole(part)
        ids = self._merged(part) if _WORD.fullmatch(part) else self._whole(part)
        if len(self) >= self.kept:
            self.clear()
        self[part] = ids
        return ids

    def _whole(self, part: str) -> bytes:
        return array("I", self.tokenizer.encode(part, add_special_tokens=False).ids).tobytes()

    def _merged(self, word: str) -> bytes:
        written = self._space + word[1:] if self._plain and word[0] == " " and word.isascii() else word.translate(self._written)
        return array("I", [t.id for t in self._merge(written)]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; null is an empty text."""
        if self._special and text and self._special.search(text):
            return self._whole(text)
        return b"".join(map(self.__getitem__, _PARTS.findall(text or "")))


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.cache
def word_encoder(path: str, ordinary: bool = False) -> WordEncoder:
    """The encoder of a vocabulary file; each Python worker keeps one."""
    return WordEncoder(path, ordinary)
