"""Token ids of whole texts, with a cache of the ids of recurring words.

Byte-pair tokenizers first split a text and then merge inside each piece only.
Where no piece can cross a white-space border, a text's ids are those of its
words in a row, so each distinct word is merged once per worker.
"""

from __future__ import annotations

import functools
import gc
import json
import os
import re
import sys
from array import array
from collections.abc import Callable
from typing import Any

import numpy as np
import numpy.typing as npt

# Unicode White_Space, as a character class.
SPACE = "\t-\r \x85\xa0  -     　"
_UNITS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
_WORDS = re.compile(f"[^{SPACE}]+")
_SPACE_RUN = re.compile(f" (?:[{SPACE}]|$)")

# Punctuation that often ends a word; a run of it is a piece of its own.
_STOPS = ".,;:!?"
# Byte-level tokenizers write each byte as a letter: printable Latin-1 as it is, the rest from U+0100 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = dict(zip((b for b in range(256) if b not in _PRINTABLE), range(256, 512)))
_SPACE_LETTER = chr(_BYTE_LETTERS[ord(" ")])

# About 170 bytes each; the cache starts afresh when it is full.
CACHED_WORDS = 1_500_000


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spaced_units(text: str) -> list[str]:
    """Split a text where a byte-level tokenizer always splits: a space leads its word."""
    if _SPACE_RUN.search(text):
        return _UNITS.findall(text)
    first, *rest = text.split(" ")
    return [first, *(" " + x for x in rest)]


class TextEncoder:
    """Ids of texts as little-endian unsigned 32-bit integers, equal to encoding each text whole."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._special = [x["content"] for x in config["added_tokens"]]
        self._split = _splitter(config)
        self._normalizer = self.tokenizer.normalizer
        self._cut = self.tokenizer.pre_tokenizer and self.tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = self.tokenizer.model.tokenize
        self._cache, self._lengths = _Cache(self._unit), _Cache(self._unit_lengths)
        gc.freeze()  # a million cached words have no cycles: spare the collector walking them

    def _pieces(self, unit: str) -> list[str]:
        plain = unit.isascii()
        if self._normalizer:
            unit = unit.lower() if plain else self._normalizer.normalize_str(unit)
        if plain and unit.isalpha():
            return [unit]
        word = unit.rstrip(_STOPS)
        if word.lstrip(" ").isalpha():
            parts = [word, unit[len(word) :]] if len(word) < len(unit) else [unit]
            if plain:
                return [x.replace(" ", _SPACE_LETTER) for x in parts]
            return [x.encode().decode("latin-1").translate(_BYTE_LETTERS) for x in parts]
        return [x for x, _ in self._cut(unit)]

    def _unit(self, unit: str) -> bytes:
        return pack([x.id for piece in self._pieces(unit) for x in self._merge(piece)])

    def _unit_lengths(self, unit: str) -> bytes:
        return pack([len(x.value) for piece in self._pieces(unit) for x in self._merge(piece)])

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, without special tokens around it."""
        if self._split is None or any(x in text for x in self._special):
            return pack(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        return b"".join(map(self._cache.__getitem__, self._split(text)))

    def lengths(self, text: str) -> npt.NDArray[np.uint32]:
        """How many bytes of the text each of its tokens covers, for byte-level tokenizers that keep white space."""
        if self._split is not spaced_units:
            raise ValueError("tokens of this tokenizer do not cover the whole text")
        if len(self._lengths) > CACHED_WORDS:
            self._lengths.clear()
        parts = [text]
        for special in self._special:
            parts = [x for part in parts for x in re.split(f"({re.escape(special)})", part)]
        found = [
            pack([len(part.encode())]) if part in self._special else b"".join(map(self._lengths.__getitem__, self._split(part)))
            for part in parts
        ]
        return np.frombuffer(b"".join(found), "<u4")


class _Cache(dict[str, Any]):
    def __init__(self, make: Callable[[str], Any]) -> None:
        super().__init__()
        self._make = make

    def __missing__(self, key: str) -> Any:
        value = self[key] = self._make(key)
        return value


def _splitter(config: dict[str, Any]) -> Callable[[str], list[str]] | None:
    """How a tokenizer's texts may be cut without changing ids; None: not at all."""
    before, normalizer = config["pre_tokenizer"] or {}, config["normalizer"]
    if config["model"]["type"] != "BPE" or any(x["lstrip"] or x["rstrip"] for x in config["added_tokens"]):
        return None
    if before.get("type") == "ByteLevel" and before["use_regex"] and not before["add_prefix_space"] and normalizer is None:
        return spaced_units
    steps = before.get("pretokenizers", [])
    drops_space = steps and steps[0]["type"] == "Split" and steps[0]["behavior"] == "Removed" and steps[0]["invert"]
    if drops_space and "\\s" in steps[0]["pattern"].get("Regex", ""):
        return _WORDS.findall
    return None


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept with its cache between tasks."""
    return TextEncoder(path)
