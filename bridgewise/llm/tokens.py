"""Token ids of whole texts from a ``tokenizers`` file, with repeated words looked up.

The library tokenizes about a megabyte a second.  Most words of a corpus repeat,
and its tokenizers never merge across the pieces that their split pattern makes,
so the ids of a piece are kept and a text becomes a series of look-ups.  The
result equals the library's own ``encode``; characters that could be normalized
across pieces send the whole text through it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from struct import pack

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

from bridgewise.llm.storage import open_folder

#: Letters and signs below this point are the same under every Unicode version and composed form.
PLAIN_END = 0x250
#: The dotted capital I is the one among them whose lower case is two characters.
FOREIGN = re.compile(f"[^\x00-{chr(PLAIN_END - 1)}]|\u0130")
#: A space between white space (or at the end after some) belongs to a longer run.
RUN = re.compile(r"\s \s|\s $|^ $")
#: One of these begins every such run in a text without two spaces in a row; looking for them first is faster.
RUN_STARTS = [c + " " for c in map(chr, range(PLAIN_END)) if c.isspace()]
#: The split pattern of byte-level tokenizers whose file leaves it to the library.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Entries of each look-up; about 150 bytes each.
KEPT = 700_000


def plain_pattern(pattern: str) -> re.Pattern:
    r"""A split pattern with ``\p{L}``, ``\p{N}`` and ``\s`` spelled out for the plain characters."""
    kinds: dict[str, str] = {r"\s": "\t-\r \x85\xa0"}
    for kind in "LN":
        kinds[rf"\p{{{kind}}}"] = "".join(chr(c) for c in range(PLAIN_END) if unicodedata.category(chr(c))[0] == kind)

    def spelled(found: re.Match) -> str:
        part = found[0]
        if part == r"\S":
            return f"[^{kinds[chr(92) + 's']}]"
        inner = part if part[0] == "[" else f"[{part}]"
        for name, letters in kinds.items():
            inner = inner.replace(name, letters)
        return inner

    return re.compile(re.sub(r"\[[^]]*\]|\\p\{.\}|\\[sS]", spelled, pattern))


class Kept(dict):
    """Remembers ``make(key)`` for the keys seen lately."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        if len(self) >= KEPT:
            self.clear()
        value = self[key] = self.make(key)
        return value


class TokenEncoder:
    """Encodes texts to packed little-endian unsigned 32-bit ids.

    As in the library, the name of a special token inside a text becomes that token's id.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [token["content"] for token in parts["added_tokens"]]
        split = parts["pre_tokenizer"]
        steps = split.get("pretokenizers", [split])
        patterns = [x["pattern"]["Regex"] for x in steps if x["type"] == "Split"]
        #: Such tokenizers drop white space, so that every blank separates pieces.
        self.drops_blanks = bool(patterns)
        self.lower = "Lowercase" in str(parts["normalizer"])
        self.pieces_of = plain_pattern(patterns[0] if patterns else BYTE_LEVEL).findall
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: level.pre_tokenize_str(chr(c))[0][0] for c in range(PLAIN_END)}
        self.piece = Kept(self._piece)
        self.first = Kept(self._word)
        self.later = self.first if self.drops_blanks else Kept(lambda word: self._word(word, " "))

    def _piece(self, piece: str) -> bytes:
        found = self.whole.model.tokenize(piece.translate(self.letters))
        return pack(f"<{len(found)}I", *[x.id for x in found])

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.piece.__getitem__, self.pieces_of(text.lower() if self.lower else text)))

    def _word(self, word: str, before: str = "") -> bytes:
        if word.isalpha():  # one piece
            return self.piece[before + (word.lower() if self.lower else word)]
        return self._pieces(before + word)

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text; none for a null or empty one."""
        if not text:
            return b""
        if not text.isascii() and FOREIGN.search(text) or any(token in text for token in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if self.drops_blanks:
            return b"".join(map(self.first.__getitem__, text.replace("\n", " ").split(" ")))
        if text == " " or any(start in text for start in RUN_STARTS) and ("  " in text or RUN.search(text)):
            return self._pieces(text)
        first, *rest = text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, rest))


@lru_cache(maxsize=2)
def encoder(definition: str) -> TokenEncoder:
    """One encoder for each worker process, which keeps its pieces between tasks."""
    return TokenEncoder(definition)


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the tasks that use it."""
    store, at = open_folder(path)
    with store.open_input_stream(at) as file:
        return file.read().decode()
