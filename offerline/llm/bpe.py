"""Byte-level BPE encoding by replaying merges over a corpus, and the matching decoder.

A standard encoder repeatedly scans every word for its best-ranked pair. Here the distinct words of
a corpus shard are stored in one array-backed linked list of symbols, and an inverted index maps each
mergeable pair to its positions. Each merge is applied once, in rank order, to all of its positions, and
only the adjacent pairs are reindexed. Shards are independent, so no shuffle is needed.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.llm.batches import map_batches
from offerline.llm.documents import document_id, sanitize_text
from offerline.llm.vocabulary import PreTokeniser, read_ranks

SHARD_BYTES = 12 * 2**20
# Sentinel for word boundaries and for symbols that were merged into their predecessor.
_GAP = -1


def encode(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    with_decoded: bool = False,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenise each row's full text, returning ``doc_id``, the token ``ids`` and their count ``n_tokens``.

    ``vocabulary_path`` points to a rank file. ``with_decoded`` adds the bytes that :func:`decode` would return,
    without a second round trip to Python. A task holds one shard of about ``shard_bytes`` of text at a time.

    Null or empty text produces no ids. Special tokens are not recognised and are encoded as ordinary
    text. Among identical pairs, the leftmost merges first. Every input row produces one output row, even if
    its id is null or duplicated. Other columns are ignored.
    """
    merges = MergeTable(read_ranks(vocabulary_path))
    pre_tokenise = PreTokeniser().split

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for words, shard_batches in _iter_shards(batches, pre_tokenise, shard_bytes):
            encoded_words = MergeReplay(merges, words).run()
            for doc_ids, word_ids in shard_batches:
                word_tokens = encoded_words.take(word_ids.values)
                ids = pa.ListArray.from_arrays(
                    word_tokens.offsets.take(word_ids.offsets), word_tokens.values
                )
                columns = {
                    "doc_id": doc_ids,
                    "ids": ids,
                    "n_tokens": ids.value_lengths(),
                }
                yield (
                    {**columns, "decoded": _decode_tokens(ids, merges.spellings)}
                    if with_decoded
                    else columns
                )

    schema = "doc_id bigint, ids array<int>, n_tokens bigint" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_batches(
        docs.select(document_id(), sanitize_text()), encode_partition, schema
    )


def decode(encoded_df: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Decode each row's token ``ids``, returning ``doc_id`` and the ``decoded`` bytes.

    The output is binary because a slice of a text's ids may end mid-character. The result is null if the
    list is null, or contains a null or an out-of-vocabulary id.
    """
    decode_table = _build_decode_table(read_ranks(vocabulary_path))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return (
            {
                "doc_id": batch["doc_id"],
                "decoded": _decode_tokens(batch["ids"], decode_table),
            }
            for batch in batches
        )

    ids_df = encoded_df.select(document_id(), F.col("ids").cast("array<bigint>"))
    return map_batches(ids_df, decode_partition, "doc_id bigint, decoded binary")


class MergeTable:
    """BPE merge rules derived from a rank file, mapping each token to the pair that forms it."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.spellings = _build_decode_table(ranks)
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.parts = np.full((len(self.spellings), 2), _GAP, np.int32)
        # Tokens that are unreachable through merges. They are emitted only on an exact whole-word match.
        self.whole_words: dict[bytes, int] = {}
        for token, rank in ranks.items():
            parts = _get_final_merge_parts(token, ranks)
            if len(parts) > 2:
                self.whole_words[token] = rank
            elif len(parts) == 2:
                if any(len(part) > 1 and ranks[part] > rank for part in parts):
                    raise ValueError(
                        f"The ranks are no order of merges: {token!r} comes before one of its parts."
                    )
                self.parts[rank] = [ranks[part] for part in parts]
        merge_ranks = np.flatnonzero(self.parts[:, 0] != _GAP)
        codes = self._codes(*self.parts[merge_ranks].T)
        order = np.argsort(codes)
        # A trailing sentinel keeps searchsorted results in bounds.
        self._pair_codes = np.append(codes[order], np.iinfo(np.int64).max)
        self._pair_ranks = np.append(merge_ranks[order], _GAP).astype(np.int32)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or a negative number if the pair is not mergeable."""
        codes = self._codes(left, right)
        indices = np.searchsorted(self._pair_codes, codes)
        return np.where(
            self._pair_codes[indices] == codes, self._pair_ranks[indices], _GAP
        )

    @staticmethod
    def _codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) << 32) | right


class MergeReplay:
    """The words of one shard as an array-backed linked list of symbols, with the positions of each pending merge."""

    _INDEXED_AT_ONCE = 2**19

    def __init__(self, merges: MergeTable, words: Sequence[bytes]) -> None:
        self.merges = merges
        # Word i lies between gaps[i] and gaps[i + 1].
        self.gaps = np.cumsum([0, *(len(word) + 1 for word in words)])
        self.symbols = merges.byte_ids[
            np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        ]
        self.symbols[self.gaps] = _GAP
        if merges.whole_words:
            for start, word in zip(self.gaps[:-1] + 1, words, strict=True):
                if word in merges.whole_words:
                    self.symbols[start : start + len(word)] = _GAP
                    self.symbols[start] = merges.whole_words[word]
        positions = np.arange(len(self.symbols), dtype=np.int32)
        self.following = positions + 1
        self.preceding = positions - 1
        self.positions: dict[int, list[np.ndarray]] = defaultdict(list)
        self.pending: list[int] = []
        for start in range(0, len(positions), self._INDEXED_AT_ONCE):
            self._index(positions[:-1][start : start + self._INDEXED_AT_ONCE])

    def run(self) -> pa.ListArray:
        """Apply all matching merges in rank order and return the token ids of each word."""
        while self.pending:
            self._merge(heapq.heappop(self.pending))
        token_positions = np.flatnonzero(self.symbols != _GAP)
        return pa.ListArray.from_arrays(
            np.searchsorted(token_positions, self.gaps).astype(np.int32),
            self.symbols[token_positions],
        )

    def _merge(self, rank: int) -> None:
        left, right = self.merges.parts[rank]
        positions = np.concatenate(self.positions.pop(rank))
        # Drop stale positions: an earlier merge may have consumed either symbol since the pair was indexed.
        positions = positions[
            (self.symbols[positions] == left)
            & (self.symbols[self.following[positions]] == right)
        ]
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self.following[positions]
        next_positions = self.following[right_positions]
        self.symbols[positions], self.symbols[right_positions] = rank, _GAP
        self.following[positions], self.preceding[next_positions] = (
            next_positions,
            positions,
        )
        prev_positions = self.preceding[positions]
        self._index(
            np.concatenate(
                [positions, prev_positions[self.symbols[prev_positions] != rank]]
            )
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other position in each run of a repeated symbol, starting with the first."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self.following[positions[:-1]] == positions[1:]
        )
        run_start = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_start) % 2 == 0]

    def _index(self, positions: np.ndarray) -> None:
        ranks = self.merges.rank_of(
            self.symbols[positions], self.symbols[self.following[positions]]
        )
        mergeable = np.flatnonzero(ranks >= 0)
        if not len(mergeable):
            return
        order = mergeable[np.argsort(ranks[mergeable])]
        positions, ranks = positions[order], ranks[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(positions)]), strict=True
        ):
            if rank not in self.positions:
                heapq.heappush(self.pending, rank)
            self.positions[rank].append(positions[start:end])


def _get_final_merge_parts(token: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """Merge a token's bytes until only the final pair remains or no merge applies, and return the parts.

    Bytes that end up in one token merge the same way in isolation, so no other pair can produce the token.
    """
    parts = [token[index : index + 1] for index in range(len(token))]
    while len(parts) > 2:
        candidates = [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not candidates:
            break
        index = min(candidates)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts


def _iter_shards(
    batches: Iterator[pa.RecordBatch],
    pre_tokenise: Callable[[str], list[str]],
    shard_bytes: int,
) -> Iterator[tuple[list[bytes], list[tuple[pa.Array, pa.ListArray]]]]:
    """Yield each shard's distinct pre-tokens, and its batches as (document ids, pre-token indices) pairs."""
    while True:
        word_to_id, shard_batches, total_bytes = defaultdict(count().__next__), [], 0
        for batch in batches:
            word_ids = [
                np.fromiter(map(word_to_id.__getitem__, pre_tokenise(text)), np.int32)
                for text in batch["text"].to_pylist()
            ]
            shard_batches.append(
                (
                    pa.concat_arrays([batch["doc_id"]]),
                    pa.array(word_ids, pa.list_(pa.int32())),
                )
            )
            total_bytes += batch.nbytes
            if total_bytes >= shard_bytes:
                break
        if not shard_batches:
            return
        words = [word.encode() for word in word_to_id]
        word_to_id.clear()
        yield words, shard_batches


def _build_decode_table(ranks: dict[bytes, int]) -> pa.BinaryArray:
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
    )


def _decode_tokens(ids: pa.ListArray, decode_table: pa.BinaryArray) -> pa.BinaryArray:
    flat_ids = ids.flatten()
    valid_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(decode_table))),
        flat_ids,
        None,
    )
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0))).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(
            offsets, decode_table.take(valid_ids), mask=ids.is_null()
        ),
        b"",
    )
