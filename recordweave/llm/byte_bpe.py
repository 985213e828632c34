"""Token ids of whole texts, piece by piece.

A byte-level BPE tokenizer never joins characters across a space that is followed by something visible, so a
text can be cut there and each piece looked up in a cache: most pieces of a corpus repeat. The merges run in
``tiktoken``, which gives the same ids as the tokenizer file; texts that hold one of the tokenizer's added
tokens or a very long run of white space, and tokenizers of another build, go through the ``tokenizers`` library whole.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import cached_property, lru_cache
from typing import Any

import tiktoken
from tokenizers import Tokenizer

# Between two pieces stands one space, which belongs to the second.
CUT = re.compile(r" (?=\S)").split

# The split pattern of byte-level BPE.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# ``tiktoken`` steps back over a run of white space character by character and ends in an error on very long ones.
LONG_SPACE = 10_000
_long_space = re.compile(rf"\s{{{LONG_SPACE}}}").search

# Pieces that a worker remembers; longer pieces are rare and not kept.
CACHED_PIECES = 100_000
CACHED_LENGTH = 64


def id_bytes(ids: list[int]) -> bytes:
    """Ids as native unsigned 32-bit numbers, which take less room in a cache than a list."""
    return array("I", ids).tobytes()


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: visible Latin-1 characters stand for
    themselves, the other bytes for the characters from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Token bytes with their merge order, or None when the tokenizer is not plain byte-level BPE."""
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space")
             and spec.get("normalizer") is None and model.get("type") == "BPE" and not model.get("dropout")
             and not model.get("ignore_merges") and not model.get("continuing_subword_prefix")
             and not model.get("end_of_word_suffix"))
    if not plain:
        return None
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    order = [model["vocab"][a + b] for a, b in merges]
    if order != sorted(order):
        return None
    added = {t["content"] for t in spec["added_tokens"]}
    byte = _byte_characters()
    return {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in added}


class TextEncoder:
    """Encodes whole texts with a tokenizer given as the content of its JSON file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        self.content = content
        self.added = [t["content"] for t in spec["added_tokens"]]
        ranks = _merge_ranks(spec)
        self.merges = ranks and tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def library(self) -> Tokenizer:
        """Built when a text first needs it, because most workers never do."""
        tokenizer = Tokenizer.from_str(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def bytes_of(self) -> list[bytes]:
        """The bytes of every token of a byte-level vocabulary, by id."""
        spec, byte = json.loads(self.content), _byte_characters()
        tokens = {i: bytes(byte[c] for c in token) for token, i in spec["model"]["vocab"].items() if token not in self.added}
        tokens |= {t["id"]: t["content"].encode() for t in spec["added_tokens"]}
        return [tokens.get(i, b"") for i in range(max(tokens) + 1)]

    def whole(self, text: str, added_as_text: bool = False) -> list[int]:
        """Ids of a text in one go; ``added_as_text`` reads the strings of added tokens like any others."""
        self.library.encode_special_tokens = added_as_text
        return self.library.encode(text, add_special_tokens=False).ids

    def in_pieces(self, text: str, added_as_text: bool = False) -> bool:
        """Whether the text can be cut into pieces that give the same ids."""
        return (self.merges is not None and (added_as_text or not any(token in text for token in self.added))
                and not (len(text) >= LONG_SPACE and _long_space(text)))

    def after_space(self, piece: str) -> list[int]:
        return self.merges.encode_ordinary(" " + piece)


class PieceCache(dict):
    """``piece -> value(encode(piece))``, filled as pieces turn up."""

    def __init__(self, encode: Callable[[str], list[int]], value: Callable[[list[int]], Any], known: dict | None = None) -> None:
        super().__init__(known or {})
        self.encode, self.value = encode, value
        self.room = CACHED_PIECES

    def __missing__(self, piece: str) -> Any:
        value = self.value(self.encode(piece))
        if self.room and len(piece) <= CACHED_LENGTH:
            self.room -= 1
            self[piece] = value
        return value


@lru_cache(maxsize=2)
def text_encoder(content: str) -> TextEncoder:
    """One encoder per worker process and tokenizer."""
    return TextEncoder(content)
