"""Render conversations as training strings with loss masks, using vectorized byte operations."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapemill.llm.arrays import (
    build_binary_array,
    bounded,
    build_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    get_binary_buffers,
    concat_ranges,
)
from tapemill.llm.columns import sanitize_text
from tapemill.operators.joins import fits_broadcast
from tapemill.session import materialize

# The opening and closing turn delimiters for each role.
ROLE_DELIMITERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}

_FORMATTED_CHAT_SCHEMA = "n_turns BIGINT, formatted STRING, loss_spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class ChatTemplate:
    """The control tokens of a chat format, and the `trained` roles included in the loss.

    Each turn's text is wrapped in its role's delimiters from `frames`. An unknown role's name is
    written between the first two tokens of `other`. Control tokens inside text are escaped by
    inserting a backslash after the first character, even if backslashes are already there. This is
    reversible, leaves other text unchanged, and prevents turn injection. `closing_in_loss` extends
    the loss mask over a trained turn's closing delimiter.
    """

    begin: str = "<s>"
    frames: Mapping[str, tuple[str, str]] = field(default_factory=ROLE_DELIMITERS.copy)
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    trained: tuple[str, ...] = ("assistant",)
    closing_in_loss: bool = False

    def __post_init__(self):
        openings = [self.other[0], *(opening for opening, _ in self.frames.values())]
        if len(set(openings)) < len(openings):
            raise ValueError("every role needs an opening marker of its own")
        for token in self.controls:
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"{token!r} must be two or more characters, none a backslash"
                )
            for other in self.controls:
                overlaps = any(
                    other.startswith(token[start:]) for start in range(1, len(token))
                )
                if overlaps or (token != other and token in other):
                    raise ValueError(
                        f"{token!r} overlaps {other!r}, so turns would be ambiguous"
                    )

    @property
    def controls(self) -> list[str]:
        delimiters = (delimiter for pair in self.frames.values() for delimiter in pair)
        return sorted({self.begin, *self.other, *delimiters})

    def escape(self, texts: pa.Array) -> pa.Array:
        for prefix, suffix in self._disguises():
            texts = pc.replace_substring_regex(
                texts, rf"({prefix})(\\*(?:{suffix}))", r"\1\\\2"
            )
        return texts

    def unescape(self, text: str) -> str:
        for prefix, suffix in self._disguises() if "\\" in text else ():
            text = re.sub(rf"({prefix})\\(\\*(?:{suffix}))", r"\1\2", text)
        return text

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted string back into its (role, text) turns."""
        roles = {opening: role for role, (opening, _) in self.frames.items()}
        token_pattern = "|".join(map(re.escape, self.controls))
        parts = iter(
            re.split(f"({token_pattern})", formatted.removeprefix(self.begin))[1:]
        )
        token_text_pairs, turns = zip(parts, parts), []
        for opening, text in token_text_pairs:
            role = roles.get(opening)
            if role is None:
                role, (_, text) = self.unescape(text), next(token_text_pairs)
            turns.append((role, self.unescape(text)))
            next(token_text_pairs)
        return turns

    def _disguises(self) -> Iterator[tuple[str, str]]:
        """Yield (prefix, suffix) regexes for the control tokens, grouped by first character."""
        for prefix in sorted({token[0] for token in self.controls}):
            suffixes = (token[1:] for token in self.controls if token[0] == prefix)
            yield re.escape(prefix), "|".join(map(re.escape, suffixes))


def format_chats(
    turns: DataFrame, template: ChatTemplate | None = None, turns_per_part: int = 1024
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, part, n_turns, formatted, loss_spans).

    `loss_spans` lists the (start, end) of every trained text in `formatted`, in code points with
    the end exclusive. A conversation of up to `turns_per_part` turns produces one row, regardless
    of turn numbering; a longer one is split every `turns_per_part` turns. Turns are counted eagerly
    to find the long conversations. Every row is a complete string, and `part` is its zero-based
    index within the conversation.

    Turns are ordered by `turn`, then by role and text, nulls last. Duplicate rows are kept. A null
    text or role is treated as empty, and rows with a null `conv_id` form one conversation. Long
    texts are not truncated. Empty input produces empty output. Other columns are ignored.
    """
    template = template or ChatTemplate()
    turn = F.struct(
        "place", sanitize_text("role").alias("role"), sanitize_text().alias("text")
    )
    parts = (
        _add_turn_positions(
            turns.select("conv_id", "turn", "role", "text"), turns_per_part
        )
        .groupBy("conv_id", F.expr(f"place DIV {turns_per_part:d}").alias("part"))
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, sizes=_estimate_chat_bytes):
            keys = {name: batch[name] for name in ("conv_id", "part")}
            yield pa.record_batch(keys | _render_chats(batch["turns"], template))

    return parts.mapInArrow(
        render_batches,
        f"{parts.drop('turns').schema.toDDL()}, {_FORMATTED_CHAT_SCHEMA}",
    )


def _add_turn_positions(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add a `place` column with each turn's zero-based position in its conversation.

    Long conversations are bucketed by turn number to distribute the sort across tasks.
    Positions within a bucket are offset by the number of turns in the preceding buckets.
    """
    turn_counts = turns.groupBy(F.col("conv_id").alias("owner")).count()
    long_convs = materialize(
        turn_counts.where(F.col("count") > turns_per_part).select("owner")
    )
    if long_convs.isEmpty():
        return turns.withColumn("place", _turn_position_within("conv_id"))

    long_convs = _broadcast_if_small(long_convs)
    same_conv = F.col("conv_id").eqNullSafe(F.col("owner"))
    short_df = turns.join(long_convs, same_conv, "left_anti").withColumn(
        "place", _turn_position_within("conv_id")
    )
    bucket = F.expr(f"turn DIV {turns_per_part:d}")
    bucketed_df = turns.join(long_convs, same_conv, "left_semi").withColumn(
        "stretch", bucket
    )

    window = Window.partitionBy("owner").orderBy(F.asc_nulls_last("number"))
    bucket_sizes = (
        bucketed_df.groupBy("conv_id", "stretch")
        .count()
        .toDF("owner", "number", "size")
    )
    bucket_offsets = bucket_sizes.withColumn(
        "start", F.sum("size").over(window) - F.col("size")
    )
    same_bucket = same_conv & F.col("stretch").eqNullSafe(F.col("number"))
    joined_df = bucketed_df.join(
        _broadcast_if_small(materialize(bucket_offsets)), same_bucket
    )
    position = F.col("start") + _turn_position_within("conv_id", "stretch")
    return short_df.unionByName(
        joined_df.select(*turns.columns, position.alias("place"))
    )


def _turn_position_within(*keys: str) -> Column:
    order_by = [F.asc_nulls_last(name) for name in ("turn", "role", "text")]
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1


def _broadcast_if_small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if fits_broadcast(df) else df


def _estimate_chat_bytes(batch: pa.RecordBatch) -> np.ndarray:
    sizes = pc.binary_length(batch["turns"].flatten().field("text")).to_numpy()
    return np.diff(
        lengths_to_offsets(sizes + 16)[
            lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
        ]
    )


def _render_chats(chats: pa.ListArray, template: ChatTemplate) -> dict[str, pa.Array]:
    """Compute the offsets of all turn segments and scatter their bytes into one buffer."""
    chat_offsets = lengths_to_offsets(chats.value_lengths().to_numpy())
    turns = chats.flatten()
    segments = _build_turn_segments(
        turns.field("role"), turns.field("text"), chat_offsets[:-1], template
    )
    byte_offsets, char_offsets = (
        lengths_to_offsets(
            np.column_stack(
                [length_fn(values).to_numpy()[indices] for values, indices in segments]
            ).ravel()
        )
        for length_fn in (pc.binary_length, pc.utf8_length)
    )

    buffer = pa.allocate_buffer(byte_offsets[-1])
    output = np.frombuffer(buffer, np.uint8)
    stride = len(segments)
    for i, (values, indices) in enumerate(segments):
        data, offsets = get_binary_buffers(values)
        lengths = np.diff(offsets)[indices]
        output[concat_ranges(byte_offsets[i:-1:stride], lengths)] = data[
            concat_ranges(offsets[indices], lengths)
        ]

    is_trained = pc.is_in(turns.field("role"), pa.array(template.trained, pa.string()))
    is_trained = is_trained.to_numpy(zero_copy_only=False)
    text_indices = np.flatnonzero(is_trained) * stride + stride - 2
    base_offsets = char_offsets[chat_offsets * stride][
        offsets_to_parent_indices(chat_offsets)[is_trained]
    ]
    spans = [
        char_offsets[text_indices + step] - base_offsets
        for step in (0, 1 + template.closing_in_loss)
    ]
    return {
        "n_turns": pa.array(np.diff(chat_offsets)),
        "formatted": build_binary_array(
            byte_offsets[chat_offsets * stride], buffer
        ).cast(pa.string()),
        "loss_spans": build_list_array(
            lengths_to_offsets(is_trained)[chat_offsets],
            pa.StructArray.from_arrays(spans, ["start", "end"]),
        ),
    }


def _build_turn_segments(
    roles: pa.Array, texts: pa.Array, chat_starts: np.ndarray, template: ChatTemplate
) -> list[tuple[pa.Array, np.ndarray]]:
    """Return the turn segments in order, each dictionary-encoded as (values, per-turn indices)."""
    delimiters = [*template.frames.values(), (template.other[0], template.other[2])]
    role_indices = pc.index_in(roles, pa.array(template.frames, pa.string()))
    role_indices = role_indices.fill_null(len(delimiters) - 1).to_numpy()
    is_unknown_role = role_indices == len(delimiters) - 1
    is_first_turn = np.zeros(len(roles), np.intp)
    is_first_turn[chat_starts] = 1
    turn_indices = np.arange(len(roles))
    return [
        (pa.array(["", template.begin]), is_first_turn),
        (pa.array([opening for opening, _ in delimiters]), role_indices),
        (template.escape(pc.if_else(is_unknown_role, roles, "")), turn_indices),
        (pa.array(["", template.other[1]]), is_unknown_role.astype(np.intp)),
        (template.escape(texts), turn_indices),
        (pa.array([closing for _, closing in delimiters]), role_indices),
    ]
