"""Token ids of whole texts, with the tokenizers library and a memory of words seen before."""

from __future__ import annotations

import functools
import re
import string
from array import array

import numpy as np
from tokenizers import Tokenizer

#: A single space between two other characters: no token crosses it.
CUT = re.compile(r"(?<=\S) (?=\S)")


class TextEncoder(dict):
    """Ids (little-endian 32-bit) of words that follow a space, by a tokenizer file.

    Works for byte-level BPE files, where a text's ids are those of its parts
    between single spaces, each with the space before it.
    """

    LIMIT = 1_000_000

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        #: Bytes that hold any id.
        self.width = 4 if self.tokenizer.get_vocab_size() > 1 << 16 else 2
        normalizer = self.tokenizer.normalizer
        self.normal = normalizer.normalize_str if normalizer else str
        letters = string.ascii_letters
        self.ascii = next((f for f in (str, str.lower) if f(letters) == self.normal(letters)), self.normal)
        # What the pre-tokenizer makes of the space before a word, and of letters.
        self.space = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.normal(" a"))[0][0][:-1]
        self.letters: dict[str, str] = {}
        self.others: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def known(self, text: str) -> bytes:
        """Ids of a short text that comes often, such as the marks after a word."""
        if text not in self.others:
            self.others[text] = self.encode(text)
        return self.others[text]

    def word(self, part: str, space: str) -> bytes:
        """Ids of a part after ``space``; a word of letters goes straight to the model."""
        core = part.rstrip(".,")
        plain = self.ascii(core) if core.isascii() else self.normal(core)
        if not (core.isalpha() and plain.isalpha()):
            return self.encode(" " + part if space else part)
        if not plain.isascii():
            for c in set(plain) - self.letters.keys():
                self.letters[c] = self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0]
            plain = "".join(map(self.letters.__getitem__, plain))
        ids = array("I", [t.id for t in self.tokenizer.model.tokenize(space + plain)]).tobytes()
        return ids + self.known(part[len(core) :]) if len(core) < len(part) else ids

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace() or part[-1].isspace():
            raise ValueError("white space beside a space")
        first, *lines = part.split("\n")
        if lines and not any(not x or x[0].isspace() or x[-1].isspace() for x in (first, *lines)):
            # Words around a line break seldom meet again; each is remembered by itself.
            return self[first] + b"".join(self.line(x) for x in lines)
        self[part] = ids = self.encode(" " + part) if lines else self.word(part, self.space)
        return ids

    def line(self, part: str) -> bytes:
        """Ids of a line break and the part after it."""
        key = "\n" + part
        if key not in self.others:
            self.others[key] = self.known("\n") + self.word(part, "")
        return self.others[key]

    def ids(self, text: str | None) -> bytes:
        """Ids of a text, without special tokens; none for a null."""
        if not text:
            return b""
        if len(self) > self.LIMIT:
            self.clear()
            self.others.clear()
        first, *rest = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise ValueError("white space beside a space")
            found = b"".join(map(self.__getitem__, rest))
        except ValueError:
            first, *rest = CUT.split(text)
            found = b"".join(self[p] if not (p[0].isspace() or p[-1].isspace()) else self.encode(" " + p) for p in rest)
        return self.encode(first) + found


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept by each Python worker."""
    return TextEncoder(path)
