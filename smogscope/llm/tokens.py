"""Token ids of whole documents by a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The id put after every document.
END_OF_TEXT = 2
# White space (by Unicode) too long for the pattern engine, which would need a step back for each character.
_LONG_GAP = 100_000
_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % _LONG_GAP)


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary file: printable
    Latin-1 letters for themselves, the others by letters from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = sorted(set(range(256)) - set(shown))
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts as the tokenizer described by ``vocabulary`` (the text of
    its JSON file) does, marks of special tokens included."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(letters[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
        self._marks = list(special)
        self.size = max([*ranks.values(), *special.values()]) + 1
        self._bpe = tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str | None) -> array:
        """Ids as unsigned 32-bit numbers; none for a null text."""
        text = text or ""
        if len(text) >= _LONG_GAP and (gap := _GAP.search(text)):
            return self._encode_around(text, gap)
        if any(mark in text for mark in self._marks):
            return array("I", self._bpe.encode(text, allowed_special="all"))
        return array("I", self._bpe.encode_ordinary(text))

    def _encode_around(self, text: str, gap: re.Match) -> array:
        """Encode a text with long white space: by the pattern, all of it is one
        piece but for its last character, which goes with the word behind it."""
        ids, low = array("I"), 0
        while gap:
            high = gap.end() - (gap.end() < len(text))
            ids += self.encode(text[low : gap.start()])
            ids += array("I", self._bpe._encode_single_piece(text[gap.start() : high]))
            low = high
            gap = _GAP.search(text, gap.end())
        return ids + self.encode(text[low:])


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()
