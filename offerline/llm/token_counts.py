"""Update token counts incrementally after edits, without re-encoding whole documents.

Each text is split into segments at pre-token boundaries, so its token count is the sum of the segment counts. A
segment tree of character and token counts locates the segments an edit affects. Only those are re-encoded, and
their ancestors' sums are updated. The trees are plain columns, so they can be persisted between edit batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, zip_longest
from operator import itemgetter

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerline.llm.batches import MAX_BATCH_BYTES, map_rows, materialize_low_resource
from offerline.llm.documents import document_id, sanitize_text
from offerline.llm.vocabulary import PreTokeniser, read_ranks, build_text_encoder

SEGMENT_CHARS = 256
# Context-independent pre-token boundaries: at the start of whitespace, and between a letter and punctuation.
_BOUNDARY_PATTERN = regex.compile(r"(?<=\S)\s|(?<=\p{L})\p{P}")
_INDEX_SCHEMA = "doc_id bigint, text string, n_tokens bigint, tree_chars array<int>, tree_tokens array<int>"
_EDITED_SCHEMA = (
    f"{_INDEX_SCHEMA}, n_tokens_before bigint, n_edits bigint, reencoded_chars bigint"
)
_EDIT_SORT_KEYS = ("edit_seq", "start", "removed", "inserted")
# Per-edit overhead in a collected list, excluding the inserted text.
_EDIT_BYTES = 48

# (character count, token count) of a span of text.
Segment = tuple[int, int]
Segmenter = Callable[[str], list[Segment]]


def index_documents(
    docs_df: DataFrame,
    vocabulary: str | None = None,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text``, ``n_tokens`` and segment tree (``tree_chars`` and ``tree_tokens``).

    A null text becomes an empty string with zero tokens. Every input row produces one output row, even if its
    id is null or duplicated. Other columns are ignored.
    """
    ranks = read_ranks(vocabulary)

    def build_trees(rows: Iterator[dict]) -> Iterator[dict]:
        segmenter = make_segmenter(ranks, segment_chars)
        for row in rows:
            yield {
                **row,
                **SegmentTree.build(row["text"], segmenter(row["text"])).columns(),
            }

    return map_rows(
        docs_df.select(document_id(), sanitize_text()), build_trees, _INDEX_SCHEMA
    )


def apply_edits(
    index_df: DataFrame,
    edits_df: DataFrame,
    vocabulary: str | None = None,
    segment_chars: int = SEGMENT_CHARS,
    list_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Apply edits to the index, adding each document's ``n_tokens_before``, ``n_edits`` and ``reencoded_chars``.

    An edit has ``doc_id``, ``edit_seq``, ``start``, ``removed`` and ``inserted``. It replaces ``removed`` code
    points with ``inserted`` at ``start``, a zero-based offset into the text after all earlier edits.
    ``vocabulary`` must match the one used to build the index.

    A document's edits are joined to it as one list, which avoids shuffling the index when the batch fits within
    Spark's broadcast threshold. If a list would exceed ``list_bytes``, its edits are sorted and streamed instead.

    Edits are applied in ``edit_seq`` order, nulls first, with ties broken by the other columns; duplicates are each
    applied. Offsets are clamped to the text. A null ``start`` appends, a null ``removed`` is 0, and a null ``inserted``
    is empty. Index rows that share an id all receive its edits; edits with a null or unknown id are ignored.
    """
    ranks = read_ranks(vocabulary)

    def apply_grouped_edits(
        df: DataFrame, group_rows: Callable[[Iterator[dict]], Iterator[Iterable[dict]]]
    ) -> DataFrame:
        def update_trees(rows: Iterator[dict]) -> Iterator[dict]:
            segmenter = make_segmenter(ranks, segment_chars)
            for group in group_rows(rows):
                yield from _apply_document_edits(group, segmenter)

        return map_rows(df, update_trees, _EDITED_SCHEMA)

    numeric_columns = (
        F.col(name).cast("bigint") for name in ("edit_seq", "start", "removed")
    )
    valid_edits_df = edits_df.select(
        document_id(), *numeric_columns, sanitize_text("inserted")
    ).filter("doc_id IS NOT NULL")
    sizes_df = valid_edits_df.groupBy("doc_id").agg(
        F.sum(F.octet_length("inserted") + _EDIT_BYTES).alias("bytes")
    )
    hot_keys_df = materialize_low_resource(
        sizes_df.filter(F.col("bytes") > list_bytes).select("doc_id")
    )
    sorted_edits = F.sort_array(F.collect_list(F.struct(*_EDIT_SORT_KEYS))).alias(
        "edits"
    )
    edit_lists_df = materialize_low_resource(
        valid_edits_df.join(hot_keys_df, "doc_id", "left_anti")
        .groupBy("doc_id")
        .agg(sorted_edits)
    )

    trees_df = index_df.select(
        "doc_id", "text", "n_tokens", "tree_chars", "tree_tokens"
    )
    regular_result_df = apply_grouped_edits(
        trees_df.join(hot_keys_df, "doc_id", "left_anti").join(
            edit_lists_df, "doc_id", "left"
        ),
        _unpack_nested_edits,
    )
    if hot_keys_df.isEmpty():
        return regular_result_df
    hot_rows_df = trees_df.unionByName(valid_edits_df, allowMissingColumns=True).join(
        hot_keys_df, "doc_id", "left_semi"
    )
    sorted_df = hot_rows_df.repartition("doc_id").sortWithinPartitions(
        "doc_id", F.isnull("text"), *_EDIT_SORT_KEYS
    )
    return regular_result_df.union(apply_grouped_edits(sorted_df, _group_sorted_edits))


def _unpack_nested_edits(rows: Iterator[dict]) -> Iterator[Iterable[dict]]:
    return ([row, *(row["edits"] or [])] for row in rows)


def _group_sorted_edits(rows: Iterator[dict]) -> Iterator[Iterable[dict]]:
    return (group for _, group in groupby(rows, itemgetter("doc_id")))


def _apply_document_edits(rows: Iterable[dict], segmenter: Segmenter) -> Iterator[dict]:
    """Yield the updated documents for one id. ``rows`` must contain the documents first, followed by their edits."""
    documents, n_edits = [], 0
    for row in rows:
        if row.get("text") is not None:
            documents.append(
                (row, SegmentTree(row["text"], row["tree_chars"], row["tree_tokens"]))
            )
            continue
        n_edits += 1
        for _, tree in documents:
            start = len(tree.text) if row["start"] is None else row["start"]
            tree.edit(start, row["removed"] or 0, row["inserted"], segmenter)
    for row, tree in documents:
        metrics = {
            "n_tokens_before": row["n_tokens"],
            "n_edits": n_edits,
            "reencoded_chars": tree.reencoded_chars,
        }
        yield {"doc_id": row["doc_id"], **tree.columns(), **metrics}


def make_segmenter(ranks: dict[bytes, int], segment_chars: int) -> Segmenter:
    """Build a segmenter that splits at the first boundary after each ``segment_chars`` characters and counts tokens."""
    if segment_chars < 1:
        raise ValueError("A segment needs at least one character.")
    encode = build_text_encoder(ranks).encode_ordinary
    mask = PreTokeniser().masked

    def segment_text(text: str) -> list[Segment]:
        segments, start, masked_text = [], 0, mask(text)
        while start < len(text):
            boundary = _BOUNDARY_PATTERN.search(masked_text, start + segment_chars)
            end = boundary.start() if boundary else len(text)
            # Merge a short remainder into the last segment so that small insertions do not need a new leaf.
            if len(text) - end < segment_chars // 2:
                end = len(text)
            segments.append((end - start, len(encode(text[start:end]))))
            start = end
        return segments

    return segment_text


class SegmentTree:
    """Segment tree of a text's character and token counts. Node ``i`` has children ``2i`` and ``2i + 1``."""

    def __init__(self, text: str, chars: list[int], tokens: list[int]) -> None:
        self.text = text
        self.chars = chars
        self.tokens = tokens
        self.reencoded_chars = 0

    @classmethod
    def build(cls, text: str, segments: Sequence[Segment]) -> SegmentTree:
        """Build a tree from a text and its segments."""
        tree = cls(text, [], [])
        tree._plant(segments)
        return tree

    def columns(self) -> dict:
        """Return the text, token count and tree arrays as index column values."""
        return {
            "text": self.text,
            "n_tokens": self.tokens[1],
            "tree_chars": self.chars,
            "tree_tokens": self.tokens,
        }

    def edit(
        self, start: int, removed: int, inserted: str, segmenter: Segmenter
    ) -> None:
        """Replace a span of the text and re-encode only the affected segments."""
        start = min(max(start, 0), len(self.text))
        end = min(start + max(removed, 0), len(self.text))
        # Include one unchanged character on each side so that the region's ends remain valid boundaries.
        first_leaf, first_offset = self._leaf_at(max(start - 1, 0))
        last_leaf, last_offset = self._leaf_at(max(min(end, len(self.text) - 1), 0))
        region = (
            self.text[first_offset:start]
            + inserted
            + self.text[end : last_offset + self.chars[last_leaf]]
        )
        self.text = self.text[:start] + inserted + self.text[end:]
        self.reencoded_chars += len(region)

        segments = segmenter(region)
        if len(segments) <= last_leaf - first_leaf + 1:
            self._fill(first_leaf, last_leaf, segments)
        else:
            nodes = list(zip(self.chars, self.tokens, strict=True))
            new_leaves = [
                *nodes[len(nodes) // 2 : first_leaf],
                *segments,
                *nodes[last_leaf + 1 :],
            ]
            self._plant([segment for segment in new_leaves if segment[0]])

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing the character at ``position`` and that leaf's start offset in the text."""
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position >= offset + self.chars[node]:
                offset += self.chars[node]
                node += 1
        return node, offset

    def _plant(self, segments: Sequence[Segment]) -> None:
        n_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        self.chars, self.tokens = [0] * (2 * n_leaves), [0] * (2 * n_leaves)
        self._fill(n_leaves, 2 * n_leaves - 1, segments)

    def _fill(self, first: int, last: int, segments: Sequence[Segment]) -> None:
        """Write the segments to a range of leaves, zero the rest of the range, and recompute the ancestors' sums."""
        for leaf, segment in zip_longest(
            range(first, last + 1), segments, fillvalue=(0, 0)
        ):
            self.chars[leaf], self.tokens[leaf] = segment
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]
