"""Format conversations for training, with a loss flag on every text segment.

A template defines the delimiters and a finite-state machine over roles. The state machine
processes turns in order and flags invalid transitions without dropping any turn. Its only state
is the previous role, so a very long conversation can be sliced and formatted in parallel.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tallyhaul.llm.corpus import sanitize_text
from tallyhaul.llm.tasks import (
    Batches,
    BatchOutput,
    batch_by_size,
    map_batches,
    split_batches,
    tuples,
)
from tallyhaul.operators.grouping import split_hot_keys, union_by_name
from tallyhaul.sources.scratch import materialize

# The state before the first turn.
START_STATE = None

_ESCAPE = "\\"
_ESCAPE_PATTERN = re.compile(r"\\([0-9])")
_CONVERSATIONS_PER_BATCH = 4096
_CHARS_PER_BATCH = 2**20

_DIGEST_SCHEMA = (
    "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, faults long"
)

_ROLE_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


class Segment(NamedTuple):
    """A span of formatted text and whether it contributes to the training loss."""

    text: str
    loss: bool


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as opening, role, separator, text and closing.

    In roles and texts, each backslash or control string is escaped as a backslash followed by its
    index. The escaping is reversible and leaves no control strings in the content.

    Attributes:
        reserved: additional control strings, such as the tokenizer's special tokens.
        transitions: the roles allowed next in each state.
        final_states: the states in which a conversation is complete.
        learned_roles: the roles whose texts, excluding delimiters, contribute to the loss.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|startoftext|>", "<|endoftext|>")
    transitions: Mapping[str | None, tuple[str, ...]] = field(
        default_factory=_ROLE_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("assistant",)
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        controls = self._controls[1:]
        if len(controls) > 9 or not all(
            re.fullmatch(r"[^\\0-9]+", control) for control in controls
        ):
            raise ValueError(
                "give up to nine control strings, without digits or backslashes"
            )
        for delimiter in self.separator, self.closing:
            if any(
                delimiter.startswith(delimiter[offset:])
                for offset in range(1, len(delimiter))
            ):
                raise ValueError(
                    f"{delimiter!r} ends as it begins, so a text could run into it"
                )

    def step(self, state: str | None, role: str) -> tuple[str, str | None]:
        """Return the next state and an error message, which is None for a valid transition."""
        if role in self.transitions.get(state, ()):
            return role, None
        return role, f"{role!r} cannot " + (
            "begin" if state is START_STATE else f"follow {state!r}"
        )

    def segments(self, role: str, text: str) -> list[Segment]:
        """Render a turn as header, body and closing segments."""
        header = self.opening + self._escape(role, self._controls) + self.separator
        body = Segment(
            self._escape(text, self._controls[:-1]), role in self.learned_roles
        )
        return [Segment(header, False), body, Segment(self.closing, False)]

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse formatted text consisting of complete turns into (role, text) pairs."""
        *turns, remainder = formatted.split(self.closing)
        if remainder or not all(turn.startswith(self.opening) for turn in turns):
            raise ValueError("the text does not consist of whole turns")
        parts = (
            turn.removeprefix(self.opening).partition(self.separator) for turn in turns
        )
        return [(self.unescape(role), self.unescape(text)) for role, _, text in parts]

    def unescape(self, text: str) -> str:
        """Restore an escaped role or text to its original value."""
        return _ESCAPE_PATTERN.sub(lambda match: self._controls[int(match[1])], text)

    @cached_property
    def _controls(self) -> tuple[str, ...]:
        """The strings to escape. The separator is last because it is only escaped in roles."""
        return (_ESCAPE, self.opening, self.closing, *self.reserved, self.separator)

    @staticmethod
    def _escape(text: str, controls: tuple[str, ...]) -> str:
        for index, control in enumerate(controls):
            text = text.replace(control, f"{_ESCAPE}{index}")
        return text


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_slice: int = 4096,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, with one output row per input row.

    Returns `conv_id`, the zero-based `position`, `is_last`, `role`, `segments` and `fault`, which
    holds the state machine's validation error or null. Concatenating the segments in `position`
    order gives the conversation's text.

    A null role or text is treated as empty. Ties on `turn` are broken by role and text, null turns
    sort last, and duplicate rows are kept. Rows with a null `conv_id` form a single conversation.
    Texts are never truncated, other columns are ignored, and empty input gives empty output.
    `turns_per_slice` does not affect the results.
    """
    turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
    normalized = turns.select(
        col("conv_id").cast("long"),
        turn.alias("turn"),
        sanitize_text("role"),
        sanitize_text("text"),
    )
    sliced = _assign_slices(normalized, turns_per_slice)
    # A context row has a null `turn`, so it sorts first in its slice.
    ordered = (
        union_by_name(sliced, _compute_slice_context(sliced))
        .repartition("conv_id", "slice")
        .sortWithinPartitions("conv_id", "slice", "turn", "role", "text")
        .select("conv_id", "slice", "role", "text", "hand_over")
    )
    return map_batches(
        ordered,
        partial(_run_state_machine, template),
        "conv_id long, position long, is_last boolean, role string, "
        "segments array<struct<text: string, loss: boolean>>, fault string",
    )


def validate_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return `first_fault` (or null) and `complete` (ends in a final state) for each `conv_id`."""
    error_position = when(col("fault").isNotNull(), col("position"))
    return formatted.groupBy("conv_id").agg(
        min_by("fault", error_position).alias("first_fault"),
        max_by(col("role").isin(*template.final_states), "position").alias("complete"),
    )


def compute_round_trip_digests(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute digests per `conv_id` from the segments alone, for comparison with the source.

    `n_turns` and `turns_sha256` cover the parsed turns, each as role, newline, text, newline.
    `loss_chars` and `loss_sha256` cover the unescaped text that contributes to the loss.
    `formatted_chars` is the total segment length, and `faults` counts the invalid transitions.

    Input rows may be in any order. A conversation that is complete and ordered within one batch,
    as nearly all from `format_turns` are, is hashed map-side, and only the remaining turns are
    shuffled. Hashing is sequential, so one task reads each such conversation, batch by batch.
    """
    partial_results = map_batches(
        formatted.select(
            "conv_id", "position", "is_last", "segments.text", "segments.loss", "fault"
        ),
        partial(_digest_complete_conversations, template),
        f"conv_id long, position long, digests struct<{_DIGEST_SCHEMA}>, "
        "texts array<string>, losses array<boolean>, fault string",
    )
    ordered = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return map_batches(
        ordered,
        partial(_digest_remaining_conversations, template),
        f"conv_id long, {_DIGEST_SCHEMA}",
    )


def _assign_slices(turns: DataFrame, turns_per_slice: int) -> DataFrame:
    """Add a `slice` key that splits each conversation into ordered slices of bounded size.

    Rows are bucketed by turn number. Buckets skewed by duplicate turn numbers are split further by
    range partitioning, which uses the source partition id to separate even identical rows.
    """
    turn_bucket = call_function("div", "turn", lit(turns_per_slice))
    hot_rows, other_rows, has_hot_keys = split_hot_keys(
        turns, xxhash64("conv_id", turn_bucket), turns_per_slice
    )

    def with_slice(df: DataFrame, partition_id: Column) -> DataFrame:
        return df.withColumn(
            "slice", struct(turn_bucket.alias("stretch"), partition_id.alias("part"))
        )

    unsplit = with_slice(other_rows, lit(0))
    if not has_hot_keys:
        return unsplit
    tagged = hot_rows.withColumn("origin", spark_partition_id())
    repartitioned = tagged.repartitionByRange(*tagged.columns)
    # Range bounds are resampled on every action, so the partition ids must be materialized.
    return union_by_name(
        unsplit,
        materialize(with_slice(repartitioned.drop("origin"), spark_partition_id())),
    )


def _compute_slice_context(sliced: DataFrame) -> DataFrame:
    """Return a context row for each slice of a multi-slice conversation.

    `hand_over` holds the slice's initial state, its start position and whether more slices follow.
    """
    slices = sliced.groupBy("conv_id", "slice").agg(
        count("*").alias("turns"), F.max(struct("turn", "role"))["role"].alias("role")
    )
    window = Window.partitionBy("conv_id").orderBy("slice")
    context = struct(
        lag("role").over(window).alias("state"),
        (F.sum("turns").over(window) - col("turns")).alias("position"),
        lead("turns").over(window).isNotNull().alias("continues"),
    )
    is_multi_slice = (col("hand_over.position") > 0) | col("hand_over.continues")
    return slices.select("conv_id", "slice", context.alias("hand_over")).where(
        is_multi_slice
    )


def _run_state_machine(
    template: ChatTemplate, batches: Batches
) -> Iterator[BatchOutput]:
    rows = chain.from_iterable(map(tuples, split_batches(batches, "text")))
    slices = (
        _format_slice(template, group) for _, group in groupby(rows, itemgetter(0, 1))
    )

    def count_chars(turn: tuple) -> int:
        *_, segments, _ = turn
        return sum(len(segment.text) for segment in segments)

    return batch_by_size(chain.from_iterable(slices), _CHARS_PER_BATCH, count_chars)


def _format_slice(template: ChatTemplate, rows: Iterable[tuple]) -> Iterator[tuple]:
    state = START_STATE
    position = 0
    has_next_slice = False
    for (conv_id, _, role, text, context), next_row in pairwise(chain(rows, [None])):
        if context:
            state, position, has_next_slice = context.values()
            continue
        state, error = template.step(state, role)
        is_last = next_row is None and not has_next_slice
        yield conv_id, position, is_last, role, template.segments(role, text), error
        position += 1


def _digest_complete_conversations(
    template: ChatTemplate, batches: Batches
) -> Iterator[BatchOutput]:
    """Replace each conversation that is complete and ordered within a batch with its digests."""
    for batch in batches:
        results = []
        for conv_id, group in groupby(tuples(batch), itemgetter(0)):
            _, positions, is_last_flags, *_ = zip(*(rows := list(group)))
            if is_last_flags[-1] and positions == tuple(range(len(rows))):
                results.append(
                    (conv_id, None, _compute_digests(template, rows), None, None, None)
                )
            else:
                results += [
                    (conv_id, position, None, *turn) for _, position, _, *turn in rows
                ]
        yield results


def _digest_remaining_conversations(
    template: ChatTemplate, batches: Batches
) -> Iterator[BatchOutput]:
    def get_or_compute_digests(rows: Iterator[tuple]) -> Iterable:
        _, _, precomputed, *_ = first_row = next(rows)
        return (
            precomputed.values()
            if precomputed
            else _compute_digests(template, chain([first_row], rows))
        )

    conversations = groupby(chain.from_iterable(map(tuples, batches)), itemgetter(0))
    digests = (
        (conv_id, *get_or_compute_digests(rows)) for conv_id, rows in conversations
    )
    while output_batch := list(islice(digests, _CONVERSATIONS_PER_BATCH)):
        yield output_batch


def _compute_digests(template: ChatTemplate, rows: Iterable[tuple]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    num_turns = loss_chars = total_chars = num_errors = 0
    for *_, texts, loss_mask, error in rows:
        for role, text in template.parse(formatted := "".join(texts)):
            turns_hash.update(f"{role}\n{text}\n".encode())
            num_turns += 1
        loss_text = template.unescape(
            "".join(text for text, loss in zip(texts, loss_mask) if loss)
        )
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        total_chars += len(formatted)
        num_errors += error is not None
    return (
        num_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        total_chars,
        num_errors,
    )
