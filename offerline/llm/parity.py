"""Parity sketches of shingle sets, and the distance bounds that make a similarity join on them lossless.

A sketch is an array of 64-bit blocks. Each shingle is hashed to a block and XORed into it. Shingles shared by
two sets cancel out between their sketches, and every other shingle changes just one block. The Hamming
distance between two sketches, counted in blocks, is therefore at most the size of the symmetric difference.
The same bound holds in bits for the compact sketch, where each shingle flips one bit.

Similar sets have a small symmetric difference. By the pigeonhole principle, if it has at most ``d`` elements, they
agree on at least one of any ``d + 1`` blocks. The bound depends on set size, so each size band has its own width.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from offerline.llm.documents import factorize_words

# The odd number nearest to 2^64 divided by the golden ratio, a common multiplier for mixing bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and minimum Jaccard similarity for two texts to match. The threshold must exceed 1/2."""

    threshold: Fraction = Fraction(4, 5)
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not Fraction(1, 2) < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 1/2 and at most 1, and a shingle needs a word."
            )

    @property
    def difference_share(self) -> Fraction:
        """The maximum symmetric difference of two similar sets, as a fraction of the sum of their sizes."""
        return (1 - self.threshold) / (1 + self.threshold)

    def shingles(self, text: str) -> set[tuple[bytes, ...]]:
        """Return the ASCII-lowercased shingles of a text. Words too few to fill a shingle form one shorter shingle."""
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[start:]
                    for start in range(min(self.shingle_words, len(words)))
                ),
                strict=False,
            )
        )

    def hashed_shingles(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's :meth:`shingles` as sorted, distinct 64-bit hashes."""
        distinct_words, encoded_texts = factorize_words(pc.ascii_lower(texts))
        word_hashes = np.fromiter(
            (xxhash.xxh3_64_intdigest(word.encode()) for word in distinct_words),
            np.uint64,
        )
        for word_ids in encoded_texts:
            words = word_hashes[word_ids]
            window_size = min(self.shingle_words, len(word_ids))
            hashes = np.zeros(
                len(words) - window_size + 1 if window_size else 0, np.uint64
            )
            for start in range(window_size):
                hashes = (
                    hashes ^ words[start : start + len(hashes)]
                ) * _HASH_MULTIPLIER
                hashes ^= hashes >> np.uint64(32)
            hashes.sort()
            yield np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def bands(self, size: int) -> Iterator[tuple[int, int]]:
        """Yield each band a set is sketched in, with the maximum block distance to a similar set in that band.

        Band ``b`` covers sizes in ``[2^b, 2^(b+1))``. Two sets are compared in the band of the smaller one, so a
        set near the lower bound of its band is also sketched in the band below.
        """
        if size:
            band = size.bit_length() - 1
            yield band, math.floor(
                self.difference_share * (size + size // self.threshold)
            )
            if self.threshold * size <= 2**band - 1:
                yield band - 1, math.floor(self.difference_share * (size + 2**band - 1))

    def blocks(self, hashes: np.ndarray, band: int, max_distance: int) -> np.ndarray:
        """Return the non-empty blocks of a set's sketch, each as an integer that also encodes its band.

        Empty blocks are dropped because they would match unrelated sets. Similar sets can agree solely on empty
        blocks only if neither has more than ``max_distance`` non-empty ones. These rare sets share a sentinel block.
        """
        # The extra width lets a set avoid joining on blocks that contain only common phrases.
        width = math.ceil(1.2 * next(self.bands(2 ** (band + 1) - 1))[1]) + 32
        sketch = np.zeros(width, np.uint64)
        np.bitwise_xor.at(sketch, (hashes % np.uint64(width)).astype(np.int64), hashes)
        non_empty = sketch[sketch != 0]
        if len(non_empty) <= max_distance:
            non_empty = np.append(non_empty, np.uint64(0))
        return (non_empty + np.uint64(band)).view(np.int64)


def build_compact_sketch(hashes: np.ndarray, band: int) -> np.ndarray:
    """Build a sketch of about ten bits per shingle, packed into 64-bit words. Each shingle flips one bit."""
    width = max(16 << band, 64)
    flip_counts = np.bincount(
        (hashes % np.uint64(width)).astype(np.int64), minlength=width
    )
    return np.packbits(flip_counts & 1).view(np.int64)


def find_similar_sketches(
    left: pa.Table, right: pa.Table, config: SimilarityConfig
) -> pa.Table:
    """Return candidate ``node`` pairs, with ``a < b``, by comparing their compact sketches in ``bits``.

    All sketches must belong to the same ``band``. Pairs with the same ``group_id`` are skipped, as are pairs in
    which both sets come from the band above, since they are compared there.
    """
    pair_chunks = [np.empty((0, 2), np.int64)]
    if left.num_rows and right.num_rows:
        col_names = ("node", "group_id", "n_shingles")
        max_diff_ratio = config.difference_share
        nodes, groups, sizes = (right[name].to_numpy() for name in col_names)
        sketches = np.stack(right["bits"].to_numpy())
        band_end = 2 << right["band"][0].as_py()
        for node, group, size, sketch in zip(
            *(left[name].to_numpy() for name in (*col_names, "bits")), strict=True
        ):
            distances = np.bitwise_count((sketches ^ sketch).view(np.uint64)).sum(
                axis=1, dtype=np.int64
            )
            is_close = (
                distances * max_diff_ratio.denominator
                <= (sizes + size) * max_diff_ratio.numerator
            )
            matches = nodes[
                is_close & (groups != group) & (np.minimum(sizes, size) < band_end)
            ]
            pair_chunks.append(
                np.column_stack([np.minimum(matches, node), np.maximum(matches, node)])
            )
    return pa.table(list(np.concatenate(pair_chunks).T), ["a", "b"])
