"""Byte-level BPE vocabularies in the `tokenizers` JSON format."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

# The split pattern of byte-level BPE; \s is Unicode's White_Space, spelled out because
# Python's own \s also takes the control characters U+001C to U+001F.
_WHITE = r"\x09-\x0D\x20\x85\xA0  -     　"
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
                rf"| ?[^{_WHITE}\p{{L}}\p{{N}}]+|[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
_RUST_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_path() -> str:
    """The vocabulary that the environment names: `byte_bpe_50k.json` in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encodes with the exact merges of a vocabulary file, several times faster than its own library.

    Special tokens in a text become their ids, as the `tokenizers` library does by default.
    Texts whose white-space runs are too long for the fast path go through that library.
    """

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.path = path
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.pieces = {i: piece for piece, i in ranks.items()} | {
            i: token.encode() for token, i in self.special.items()}
        self._fast = tiktoken.Encoding(os.path.basename(path), pat_str=_RUST_PATTERN,
                                       mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text as unsigned 32-bit integers."""
        if not text:
            return np.empty(0, dtype=np.uint32)
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            from tokenizers import Tokenizer
            ids = Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype=np.uint32)


@lru_cache(maxsize=4)
def load(path: str) -> ByteBpe:
    """The vocabulary at `path`, read once per process."""
    return ByteBpe(path)
