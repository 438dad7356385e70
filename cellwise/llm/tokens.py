"""Token ids of whole texts through a cache of word-sized pieces.

A byte-level BPE tokenizer never merges across a single space between two
words, so a text can be cut there and each piece encoded once.  Texts are
zipfian, so a bounded cache in each worker answers most lookups.  The ids are
exactly those of encoding the whole text at once.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"

#: How byte-level BPE splits a text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_DOUBLE_SPACE = re.compile(r"\s\s")
_LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Longer pieces are encoded each time; they hardly ever repeat.
_LONGEST_CACHED = 64


def default_tokenizer() -> str:
    """Path of the tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _printable_bytes() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def pieces(text: str) -> list[str]:
    """Cut a text at each single space between words; the cut-off space belongs to the next piece."""
    return _LONE_SPACE.split(text) if _DOUBLE_SPACE.search(text) else text.split(" ")


class PieceEncoder(dict):
    """Maps a piece (without its leading space) to the bytes of its ids, little-endian unsigned 32-bit.

    Pieces are encoded on first use and kept until ``capacity`` entries are
    held, when the cache starts anew.
    """

    def __init__(self, path: str, capacity: int = 400_000):
        super().__init__()
        self._capacity = capacity
        self._plain = Tokenizer.from_file(path)
        self._fast = _merge_encoder(path)
        added = [t.content for t in self._plain.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(map(re.escape, added))) if added else None

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` taken as it is, without cutting it."""
        if self._fast is None or self._special and self._special.search(text):
            return _packed(self._plain.encode(text, add_special_tokens=False).ids)
        return _packed(self._fast.encode_ordinary(text))

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(" " + piece)
        if len(piece) <= _LONGEST_CACHED:
            if len(self) >= self._capacity:
                self.clear()
            self[piece] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        if not text:
            return b""
        first, *rest = pieces(text)
        return (self.encode(first) if first else b"") + b"".join(map(self.__getitem__, rest))


def _packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit numbers."""
    words = array("I", ids)
    if sys.byteorder == "big":
        words.byteswap()
    return words.tobytes()


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """One encoder for each file and process, so that its cache outlives a task."""
    return PieceEncoder(path)


def _merge_encoder(path: str) -> tiktoken.Encoding | None:
    """A faster encoder with the same ids, where the file is plain byte-level BPE; else None.

    Ids must rise in the order of the merges, so that the id of a token is
    also its rank.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
            or not split.get("use_regex", True) or spec.get("normalizer") or model.get("ignore_merges")):
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    as_byte, special = _printable_bytes(), {t["content"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(as_byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
