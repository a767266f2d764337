"""Build preference pairs for training: a shared prompt plus chosen and rejected completions with loss masks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.llm.batches import map_rows, materialize_low_resource
from offerline.llm.documents import sanitize_text
from offerline.llm.vocabulary import read_ranks, build_text_encoder
from offerline.operators.joins import lookup_join
from offerline.operators.ordered import sum_before, with_running_aggregates

_SIDES = ("chosen", "rejected")
_TURN_SORT_KEYS = ("turn", "role", "text")
_SCHEMA = (
    "conv_id bigint, part bigint, usable boolean, prompt_turns int, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders each turn as opening marker, role, newline, text, closing marker and newline.

    The markers are special tokens that use the first two ids after the vocabulary. Marker strings inside a
    role or text are encoded as ordinary text, so content cannot inject a turn boundary.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(
        self,
        turns: Iterable[dict],
        encode: Callable[[str], list[int]],
        first_special_id: int,
    ) -> tuple[str, list[int], list[bool]]:
        """Return the text, token ids and loss mask. The mask is true for a trained role's text and closing marker."""
        texts = []
        ids = []
        mask = []
        newline_ids = encode("\n")
        for turn in turns:
            header = [first_special_id, *encode(turn["role"] + "\n")]
            body = [*encode(turn["text"]), first_special_id + 1]
            texts.append(
                f"{self.opening}{turn['role']}\n{turn['text']}{self.closing}\n"
            )
            ids += header + body + newline_ids
            mask += (
                [False] * len(header)
                + [turn["role"] in self.trained_roles] * len(body)
                + [False] * len(newline_ids)
            )
        return "".join(texts), ids, mask


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    vocabulary: str | None = None,
    turns_per_part: int = 512,
) -> DataFrame:
    """Pair chosen and rejected conversations by id. Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``.

    The common prefix of turns, compared by role and text, is rendered once as ``prompt`` and ``prompt_ids``.
    Each side's remaining turns become ``chosen`` or ``rejected``, with token ``_ids`` and a loss ``_mask``.
    A pair is ``usable`` if both completions contain a trained turn, which excludes identical and one-sided
    pairs. Turn numbers are only used for sorting within a side, so they need not match across sides.

    Each pair produces one row with ``part`` 0. Pairs longer than ``turns_per_part`` turns are split into more
    parts to bound task memory. Concatenating the parts' columns reconstructs the full pair.

    Rows with a null ``conv_id`` are dropped. A null turn number becomes -1, and a null role or text becomes empty.
    Rows are deduplicated, and turns with the same number are sorted by role and text. Other columns are
    ignored, and empty inputs produce no pairs.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs room for at least one turn.")
    ranks = read_ranks(vocabulary)

    def render_parts(parts: Iterator[dict]) -> Iterator[dict]:
        encoder = build_text_encoder(ranks)
        for part in parts:
            yield _render_part(
                part,
                lambda turns: template.render(
                    turns, encoder.encode_ordinary, encoder.n_vocab
                ),
            )

    turns_df = _normalize_turns(chosen, "chosen").unionByName(
        _normalize_turns(rejected, "rejected")
    )
    long_ids_df = materialize_low_resource(
        turns_df.groupBy("conv_id")
        .count()
        .filter(F.col("count") > turns_per_part)
        .select("conv_id")
    )
    parts_df = _group_turns_into_parts(
        lookup_join(turns_df, long_ids_df, ["conv_id"], "left_anti"), F.lit(0), template
    )
    if not long_ids_df.isEmpty():
        parts_df = parts_df.unionByName(
            _split_long_conversations(
                lookup_join(turns_df, long_ids_df, ["conv_id"], "left_semi"),
                turns_per_part,
                template,
            )
        )

    prefix_length = F.when(
        F.isnotnull("fork"), F.greatest(F.col("fork") - F.col("start"), F.lit(0))
    )
    is_usable = (F.col("last_chosen") >= F.col("fork")) & (
        F.col("last_rejected") >= F.col("fork")
    )
    derived_columns = {
        "part": F.floor(F.col("start") / turns_per_part),
        "prompt_turns": F.least(F.size("chosen"), prefix_length),
        "usable": is_usable.eqNullSafe(True),
    }
    return map_rows(parts_df.withColumns(derived_columns), render_parts, _SCHEMA)


def _normalize_turns(df: DataFrame, side: str) -> DataFrame:
    return df.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint"),
        F.coalesce(F.col("turn").cast("bigint"), F.lit(-1)).alias("turn"),
        sanitize_text("role"),
        sanitize_text(),
        F.lit(side).alias("side"),
    )


def _group_turns_into_parts(
    turns_df: DataFrame, part_start: Column, template: ChatTemplate
) -> DataFrame:
    """Collect both sides' turns, grouped by conversation and the start position of their part.

    ``fork`` is the first position in the part where the sides diverge. ``last_chosen`` and ``last_rejected`` are
    the positions of each side's last trained turn in the part. Each is null if there is no such position.
    """

    def collect_turns(side: str) -> Column:
        side_turns = F.collect_set(
            F.when(F.col("side") == side, F.struct(*_TURN_SORT_KEYS))
        )
        return F.transform(
            F.sort_array(side_turns), lambda turn: turn.dropFields("turn")
        ).alias(side)

    def last_trained_index(side: str) -> Column:
        trained_indices = F.transform(
            side,
            lambda turn, index: F.when(
                turn["role"].isin(*template.trained_roles), index
            ),
        )
        return F.array_max(trained_indices)

    turn_matches = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    indices = {f"last_{side}": last_trained_index(side) for side in _SIDES}
    indices["fork"] = F.nullifzero(F.array_position(turn_matches, False)) - 1
    parts_df = turns_df.groupBy(
        "conv_id", part_start.cast("bigint").alias("start")
    ).agg(*map(collect_turns, _SIDES))
    return parts_df.withColumns(
        {name: F.col("start") + index for name, index in indices.items()}
    )


def _split_long_conversations(
    turns_df: DataFrame, turns_per_part: int, template: ChatTemplate
) -> DataFrame:
    """Split long pairs with :func:`_group_turns_into_parts`, replacing part-level positions with pair-level ones."""
    indexed_df = with_running_aggregates(
        materialize_low_resource(turns_df.distinct()),
        ["conv_id", "side"],
        _TURN_SORT_KEYS,
        place=sum_before(F.lit(1)),
    )
    parts_df = materialize_low_resource(
        _group_turns_into_parts(
            indexed_df, F.col("place") - F.col("place") % turns_per_part, template
        )
    )
    last_columns = [f"last_{side}" for side in _SIDES]
    pairs_df = parts_df.groupBy("conv_id").agg(
        F.min("fork").alias("fork"), *(F.max(name).alias(name) for name in last_columns)
    )
    return lookup_join(
        parts_df.drop("fork", *last_columns),
        materialize_low_resource(pairs_df),
        ["conv_id"],
    )


def _render_part(
    part: dict, render: Callable[[list[dict]], tuple[str, list[int], list[bool]]]
) -> dict:
    prefix_length = part["prompt_turns"]
    prompt, prompt_ids, _ = render(part["chosen"][:prefix_length])
    row = {**part, "prompt": prompt, "prompt_ids": prompt_ids}
    for side in _SIDES:
        row[side], row[f"{side}_ids"], row[f"{side}_mask"] = render(
            part[side][prefix_length:]
        )
    return row
