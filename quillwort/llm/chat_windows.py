"""Format conversations as training windows that fit a token budget.

Prefix sums of per-turn token counts give the longest run of whole turns that fits. Each subsequent
window repeats the system turn and a few history turns as loss-masked context, so each assistant
message is trained on exactly once.

Turns are grouped into bounded-size blocks with a single shuffle. Most conversations fit in one
block. Longer ones are first numbered with a distributed sort. Each of their blocks then computes a
transition table mapping every possible entry state to an exit state, and a sequential scan of these
small tables aligns each block boundary with a window start. The windows are therefore independent
of the block layout, and even a conversation with millions of turns is distributed across tasks.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quillwort.llm.chat_template import (
    MARKER_TOKENS,
    TURN_END,
    TURN_START,
    parse_turns,
    format_turn_body,
    unescape,
)
from quillwort.llm.columns import text_or_empty
from quillwort.plans.numbering import add_row_numbers
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import materialize_and_count, make_unique_path, store

BLOCK_TURNS = 256
BATCH_ROWS = 512

_WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_context int, n_new int, n_tokens long, text string, "
    "loss_spans array<struct<start: long, stop: long>>, n_turns long"
)
_TRANSITION_SCHEMA = (
    "conv_id long, block_start long, through array<long>, left array<long>"
)
_BOUNDARY_SCHEMA = "block array<long>, open_start long, own_start long"
_DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long, n_windows long"
)
_DIGEST_OR_WINDOW_SCHEMA = (
    f"conv_id long, digest struct<{_DIGEST_SCHEMA}>, window struct<{_WINDOW_SCHEMA}>"
)


def format_windows(
    turns: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: int = 1024,
    history_turns: int = 2,
) -> DataFrame:
    """Split the conversations in ``turns (conv_id, turn, role, text)`` into one row per window.

    A window's ``text`` contains ``n_context`` repeated turns followed by ``n_new`` new turns, which
    start at zero-based index ``first_turn`` of the conversation's ``n_turns``. ``loss_spans`` are
    the half-open code point ranges of the new assistant messages. ``n_tokens`` is the sum of
    ``count_tokens`` over the turn bodies, plus the marker tokens. History is dropped to fit new
    turns, and turns are never truncated: a window exceeds ``budget`` only if its single new turn
    does not fit alongside the system turn.

    The system turn is the first turn, if it has that role. A null role or text is treated as empty,
    and all null ids form one conversation. Duplicate rows are kept as separate turns. Null turn
    numbers sort last, and ties are broken by role, then the first 64 characters of the text, then
    the text's hash.
    """
    if not 0 <= history_turns <= BLOCK_TURNS:
        raise ValueError(f"history is limited to between 0 and {BLOCK_TURNS} turns")
    normalized_df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conv"),
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    turn_counts = normalized_df.groupBy("conv").count()
    long_convs, n_long_convs = materialize_and_count(
        turn_counts.where(F.col("count") > BLOCK_TURNS),
        make_unique_path(turns.sparkSession, "conversations"),
    )
    assigned_df = lookup_join(normalized_df, long_convs, "conv", "left_anti")
    assigned_df = assigned_df.selectExpr(
        "*", "0L block_start", "bigint(NULL) at", "bigint(NULL) n_turns"
    )
    if n_long_convs:
        blocks = _assign_blocks(
            lookup_join(normalized_df, long_convs, "conv"), history_turns
        )
        compute_transitions = partial(_compute_block_transitions, budget, history_turns)
        transitions = _map_rows(
            _add_token_counts(blocks, count_tokens),
            compute_transitions,
            _TRANSITION_SCHEMA,
        )
        assigned_df = assigned_df.unionByName(
            _align_blocks_to_windows(blocks, transitions, history_turns)
        )
    build_windows = partial(_build_windows, budget, history_turns)
    return _map_rows(
        _add_token_counts(assigned_df, count_tokens), build_windows, _WINDOW_SCHEMA
    )


def compute_conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse windows and compute per-conversation digests to verify that formatting is lossless.

    ``turns_sha256`` hashes the role, ``\\n``, text and ``\\n`` of each of the ``n_turns`` turns.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text in the loss spans.
    ``formatted_chars`` is the total length of all ``n_windows`` windows.

    Windows may be in any order. A short conversation whose windows are contiguous in a partition is
    hashed before the shuffle. SHA-256 is sequential, so any other conversation is shuffled and
    streamed through a single task.
    """
    projected_df = windows.select(*StructType.fromDDL(_WINDOW_SCHEMA).names)
    partial_df = _map_rows(
        projected_df,
        partial(_digest_local_conversations, BLOCK_TURNS),
        _DIGEST_OR_WINDOW_SCHEMA,
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "window.first_turn"
    )
    return _map_rows(sorted_df, _digest_remaining_conversations, _DIGEST_SCHEMA)


def plan_window_spans(
    token_counts: list[int], first_new: int, capacity: int, history_turns: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(history start, first new turn, stop)`` for each window from ``first_new`` on."""
    prefix_sums = [0, *accumulate(token_counts)]
    while first_new < len(token_counts):
        min_start = bisect_left(prefix_sums, prefix_sums[first_new + 1] - capacity)
        start = min(max(min_start, first_new - history_turns), first_new)
        stop = max(
            bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1, first_new + 1
        )
        yield start, first_new, stop
        first_new = stop


def _turn_sort_keys() -> list[Column | str]:
    return [
        F.asc_nulls_last("turn"),
        "role",
        F.left("text", F.lit(64)),
        F.xxhash64("text"),
    ]


def _assign_blocks(turns: DataFrame, history_turns: int) -> DataFrame:
    """Add the turn index ``at`` to long conversations and emit one row per turn and target block."""
    numbered_df = add_row_numbers(
        turns.withColumnRenamed("count", "n_turns"), ["conv.id", *_turn_sort_keys()]
    )
    conv_offsets = store(numbered_df.groupBy("conv").agg(F.min("pos").alias("first")))
    turn_idx = F.col("pos") - F.col("first")
    last_block = F.expr(f"(n_turns - 1) div {BLOCK_TURNS}")
    # Replicate turns to blocks that may need them as context: the next, or all for the system turn.
    max_block = F.when((turn_idx == 0) & (F.col("role") == "system"), last_block)
    max_block = max_block.otherwise(
        F.least(F.floor((turn_idx + history_turns) / BLOCK_TURNS), last_block)
    )
    block_starts = F.sequence(
        turn_idx - turn_idx % BLOCK_TURNS, max_block * BLOCK_TURNS, F.lit(BLOCK_TURNS)
    )
    block_cols = {"at": turn_idx, "block_start": F.explode(block_starts)}
    return (
        lookup_join(numbered_df, conv_offsets, "conv")
        .withColumns(block_cols)
        .drop("pos", "first")
    )


def _add_token_counts(
    assigned_df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Partition turns by block, sort them, and add the ``body`` and ``tokens`` columns."""
    block_keys = [F.col("conv.id"), "block_start"]
    sorted_df = assigned_df.repartition(*block_keys).sortWithinPartitions(
        *block_keys, "at", *_turn_sort_keys()
    )
    return sorted_df.withColumn(
        "body", format_turn_body(F.col("role"), F.col("text"))
    ).select(
        F.col("conv.id").alias("conv_id"),
        *("block_start", "at", "n_turns", "role", "body"),
        (count_tokens(F.col("body")) + MARKER_TOKENS).cast("long").alias("tokens"),
    )


def _align_blocks_to_windows(
    blocks: DataFrame, passages: DataFrame, history_turns: int
) -> DataFrame:
    """Start each block at its first window and reassign preceding turns to an earlier block."""
    sorted_transitions = passages.repartition("conv_id").sortWithinPartitions(
        "conv_id", "block_start"
    )
    keyed_df = blocks.withColumn("block", F.array("conv.id", "block_start"))
    joined_df = lookup_join(
        keyed_df,
        store(
            _map_rows(sorted_transitions, _resolve_block_boundaries, _BOUNDARY_SCHEMA)
        ),
        "block",
    )
    in_current_block = (
        f"at >= own_start - {history_turns} OR (at = 0 AND role = 'system')"
    )
    in_earlier_block = "at >= block_start AND (own_start IS NULL OR at < own_start)"
    block_starts = F.expr(
        f"array(if({in_current_block}, own_start, NULL), if({in_earlier_block}, open_start, NULL))"
    )
    aligned_df = joined_df.withColumn(
        "block_start", F.explode(F.array_compact(block_starts))
    )
    return aligned_df.select(*blocks.columns)


class _Block(NamedTuple):
    """A block's optional ``system`` turn and other ``turns``; the first ``n_earlier`` are history."""

    conv_id: int | None
    start: int
    system: list[dict]
    turns: list[dict]
    n_earlier: int
    room: int

    def spans(self, first_new: int, history_turns: int) -> list[tuple[int, int, int]]:
        token_counts = [turn["tokens"] for turn in self.turns]
        return list(
            plan_window_spans(token_counts, first_new, self.room, history_turns)
        )


def _blocks(budget: int, ordered: Iterator[dict]) -> Iterator[_Block]:
    for (conv_id, start), group in groupby(
        ordered, itemgetter("conv_id", "block_start")
    ):
        turns = [
            turn if turn["n_turns"] else {**turn, "at": idx}
            for idx, turn in enumerate(group)
        ]
        system = (
            [turns.pop(0)]
            if (turns[0]["at"], turns[0]["role"]) == (0, "system")
            else []
        )
        capacity = budget - sum(turn["tokens"] for turn in system)
        yield _Block(
            conv_id,
            start,
            system,
            turns,
            sum(turn["at"] < start for turn in turns),
            capacity,
        )


def _compute_block_transitions(
    budget: int, history_turns: int, ordered: Iterator[dict]
) -> Iterator[dict]:
    """Yield each block's transition table.

    For each turn that could start the block's first window, ``through`` is the cumulative token
    count including that turn, and ``left`` is the budget remaining in the block's last window.
    """
    for block in _blocks(budget, ordered):
        token_counts = [turn["tokens"] for turn in block.turns]
        prefix_sums = list(accumulate(token_counts[block.n_earlier :]))
        prefix_sums = prefix_sums[: bisect_right(prefix_sums, block.room) + 1]
        last_spans = (
            block.spans(block.n_earlier + n, history_turns)[-1]
            for n in range(len(prefix_sums))
        )
        remaining = [
            block.room - sum(token_counts[start:]) for start, _, _ in last_spans
        ]
        yield dict(
            conv_id=block.conv_id,
            block_start=block.start,
            through=prefix_sums,
            left=remaining,
        )


def _resolve_block_boundaries(passages: Iterator[dict]) -> Iterator[dict]:
    """Scan the transition tables in order and yield each block's aligned boundaries.

    ``own_start`` is the start of the block's first window, or null if no window starts in it.
    ``open_start`` is the most recent non-null ``own_start`` among the preceding blocks.
    """
    for conv_id, transitions in groupby(passages, itemgetter("conv_id")):
        open_start, remaining = 0, None
        for transition in transitions:
            start = transition["block_start"]
            prefix_sums = transition["through"]
            boundary = {"block": [conv_id, start], "open_start": open_start}
            if remaining is None:
                remaining = next(iter(transition["left"]), None)
            elif (n_fitting := bisect_right(prefix_sums, remaining)) == len(
                prefix_sums
            ):
                remaining -= prefix_sums[-1]
            else:
                open_start = start + n_fitting
                remaining = transition["left"][n_fitting]
            yield boundary | {"own_start": open_start if open_start >= start else None}


def _build_windows(
    budget: int, history_turns: int, ordered: Iterator[dict]
) -> Iterator[dict]:
    for block in _blocks(budget, ordered):
        all_turns = block.system + block.turns
        conv_fields = {
            "conv_id": block.conv_id,
            "n_turns": all_turns[0]["n_turns"] or len(all_turns),
        }
        for start, first_new, stop in block.spans(block.n_earlier, history_turns) or [
            (0, 0, 0)
        ]:
            n_context = (
                0
                if block.start == first_new == 0
                else len(block.system) + first_new - start
            )
            yield conv_fields | _render_window(
                block.system + block.turns[start:stop], n_context
            )


def _render_window(turns: list[dict], n_context: int) -> dict:
    formatted_turns = [TURN_START + turn["body"] + TURN_END for turn in turns]
    offsets = [0, *accumulate(map(len, formatted_turns))]
    header_len = len(f"{TURN_START}assistant\n")
    return {
        "first_turn": turns[n_context]["at"],
        "n_context": n_context,
        "n_new": len(turns) - n_context,
        "n_tokens": sum(turn["tokens"] for turn in turns),
        "text": "".join(formatted_turns),
        "loss_spans": [
            {
                "start": offsets[idx] + header_len,
                "stop": offsets[idx + 1] - len(TURN_END),
            }
            for idx in range(n_context, len(turns))
            if turns[idx]["role"] == "assistant"
        ],
    }


def _digest_local_conversations(
    max_turns: int, windows: Iterator[dict]
) -> Iterator[dict]:
    for (conv_id, n_turns), group in groupby(windows, itemgetter("conv_id", "n_turns")):
        if n_turns <= max_turns:
            group = sorted(group, key=itemgetter("first_turn"))
            if sum(window["n_new"] for window in group) == n_turns:
                yield {"conv_id": conv_id, "digest": _digest(conv_id, group)}
                continue
        yield from ({"conv_id": conv_id, "window": window} for window in group)


def _digest_remaining_conversations(rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, digest), group in groupby(rows, itemgetter("conv_id", "digest")):
        yield digest or _digest(conv_id, map(itemgetter("window"), group))


def _digest(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(["n_turns", "loss_chars", "formatted_chars", "n_windows"], 0)
    for window in windows:
        counts["n_windows"] += 1
        counts["formatted_chars"] += len(window["text"])
        for role, text in parse_turns(window["text"])[window["n_context"] :]:
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in window["loss_spans"]:
            target = unescape(window["text"][span["start"] : span["stop"]])
            counts["loss_chars"] += len(target)
            loss_hash.update(target.encode())
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **digests, **counts}


def _map_rows(
    rows: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], ddl: str
) -> DataFrame:
    """Stream each partition through ``func`` as dicts, converting ``BATCH_ROWS`` rows at a time."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    batch_size = BATCH_ROWS

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[offset : offset + batch_size]
            for batch in batches
            for offset in range(0, len(batch), batch_size)
        )
        results = func(row for chunk in chunks for row in chunk.to_pylist())
        while output_rows := list(islice(results, batch_size)):
            yield pa.RecordBatch.from_pylist(output_rows, schema)

    return rows.mapInArrow(process_partition, ddl)
