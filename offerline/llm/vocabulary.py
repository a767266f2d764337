"""Public vocabulary files. They are read on the driver and shipped to the executors with the tasks."""

from __future__ import annotations

import base64
import os
from functools import cache
from pathlib import Path

import regex
import tiktoken

# Pre-tokenisation pattern for byte-level vocabularies. Tokens never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_TIKTOKEN_FILE = "byte_bpe_50k.tiktoken"
DEFAULT_SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def resolve_vocabulary_path(path: str | None, default_name: str) -> Path:
    """Return ``path`` if given, otherwise the path of ``default_name`` under ``TOKENIZER_DIR``."""
    if path is not None:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of a vocabulary, or set TOKENIZER_DIR to a folder with {default_name}."
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token to rank. Ranks are also the token ids."""
    lines = (
        resolve_vocabulary_path(path, DEFAULT_TIKTOKEN_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def build_text_encoder(
    ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Build a tiktoken encoder for individual texts, without special tokens."""
    return tiktoken.Encoding(
        "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


class PreTokeniser:
    """Splits text into the same pre-tokens as tiktoken.

    tiktoken and ``regex`` bundle different Unicode versions and disagree on whether thousands of recently
    added characters are letters or digits. Those characters are replaced with placeholders before matching.
    """

    def __init__(self) -> None:
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._disputed = frozenset(_build_char_substitutions())
        self._replacements = str.maketrans(_build_char_substitutions())

    def masked(self, text: str) -> str:
        """Substitute placeholders so that ``regex`` sees the same character classes as tiktoken, preserving length."""
        return (
            text
            if text.isascii() or self._disputed.isdisjoint(text)
            else text.translate(self._replacements)
        )

    def split(self, text: str) -> list[str]:
        """Split the text into pre-tokens."""
        if (masked := self.masked(text)) is text:
            return self._pattern.findall(text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


@cache
def _build_char_substitutions() -> dict[str, str]:
    """Map each character the two libraries classify differently to an ASCII placeholder of its tiktoken class."""
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    placeholders, mismatched = {}, set()
    for pattern, placeholder in ((r"\p{L}", "x"), (r"\p{N}", "0"), (r"\s", "\t")):
        # The encoder drops characters that its pattern does not match.
        matched = set(
            bytes(
                build_text_encoder(byte_ranks, pattern).encode_ordinary(characters)
            ).decode()
        )
        placeholders |= dict.fromkeys(matched, placeholder)
        mismatched |= matched.symmetric_difference(regex.findall(pattern, characters))
    return {character: placeholders.get(character, "+") for character in mismatched}
