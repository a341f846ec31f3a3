"""Whole-text encoding with a byte-level BPE file of the ``tokenizers`` library.

Such a tokenizer cuts a text before each space that a non-space follows, whatever
stands around it, so a text's ids are those of its space-separated words in a row. Words
are cut further, as the tokenizer does it, into letters, digits and marks. Each worker
keeps the ids of words and of such parts; the library sees each part once. Texts that hold
one of the file's added tokens go to the library whole.
"""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import numpy as np
import regex
from tokenizers import Tokenizer

# The parts that a byte-level tokenizer tells apart.
PART = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
MARKS = set(".,;:!?")
# Words and parts that a worker keeps before it starts anew: about 130 MB.
KEPT_WORDS = 800_000
# A space before white space or the end isn't the start of a word.
LONE_SPACE = re.compile(r" (?=\s|$)")


def byte_lengths(spec: str) -> np.ndarray:
    """The number of bytes that each id stands for: such a vocabulary writes a byte as one character."""
    content = json.loads(spec)
    vocabulary = content["model"]["vocab"] | {t["content"]: t["id"] for t in content["added_tokens"]}
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for piece, n in vocabulary.items():
        lengths[n] = len(piece)
    return lengths


def byte_characters() -> dict[int, str]:
    """How such a vocabulary writes bytes: printable ones as themselves, the others from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [n for n in range(256) if n not in printable]
    return {n: chr(256 + k) for k, n in enumerate(others)}


class _Words(dict):
    """The ids, as raw bytes, of words with the space before them; the library's model is asked for new parts."""
    def __init__(self, tokenizer: Tokenizer, kind: str):
        self.tokenize, self.kind, self.characters = tokenizer.model.tokenize, kind, byte_characters()
        self.space, self.parts = self.characters[ord(" ")], {}

    def __missing__(self, word: str) -> bytes:
        # Plain words and words with a mark behind are the most.
        if word.isalpha():
            found = self.ids(self.space + word) if word.isascii() else self.ids(self.written(" " + word))
        elif word[-1:] in MARKS and word[:-1].isalpha():
            found = self[word[:-1]] + self.part(word[-1])
        else:
            found = self.cut(" " + word)
        self[word] = found
        return found

    def written(self, part: str) -> str:
        return part.encode().decode("latin-1").translate(self.characters)

    def ids(self, written: str) -> bytes:
        return array(self.kind, [t.id for t in self.tokenize(written)]).tobytes()

    def part(self, part: str) -> bytes:
        found = self.parts.get(part)
        if found is None:
            found = self.parts[part] = self.ids(self.written(part))
        return found

    def cut(self, text: str) -> bytes:
        """The ids of any text, part by part."""
        return b"".join([self[p[1:]] if p[0] == " " and p[1:].isalpha() else self.part(p) for p in PART.findall(text)])


class Encoder:
    def __init__(self, spec: str):
        self.tokenizer = Tokenizer.from_str(spec)
        self.kind = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.words = _Words(self.tokenizer, self.kind)
        self.added = [t["content"] for t in json.loads(spec)["added_tokens"]]

    def _ids(self, text: str) -> bytes:
        if any(t in text for t in self.added):
            return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if LONE_SPACE.search(text):
            return self.words.cut(text)
        first, *rest = text.split(" ")
        # The first word has no space before it.
        return self.words.cut(first) + b"".join(map(self.words.__getitem__, rest))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, as the library gives them; as 16-bit numbers where the vocabulary allows."""
        found = []
        for text in texts:
            if len(self.words) + len(self.words.parts) > KEPT_WORDS:
                self.words.clear()
                self.words.parts.clear()
            found.append(np.frombuffer(self._ids(text), self.kind))
        return found


@lru_cache(1)
def encoder(spec: str) -> Encoder:
    """The worker's own encoder, which outlives a task."""
    return Encoder(spec)
