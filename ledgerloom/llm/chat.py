"""Conversation formatting with any chat template, with template-agnostic detection of each turn's span in the output.

A template is a function from a list of ``(role, text)`` to a string. Successive prefixes of a conversation are
rendered, and a turn's span is whatever its rendering appends to the previous one. If the previous rendering is not a
prefix of the new one, the template has rewritten history, for example by dropping earlier reasoning or marking the last
turn. A turn's text is located within its span by substituting two different probe strings and diffing the results.

Rendering prefixes takes quadratic time, so a long conversation is distributed across tasks. Each renders the full
prefixes for a range of turns, which is correct for any template. A template declared *stateless* does not need the whole
conversation, which is then split into segments, each rendered with the two preceding turns as context, in linear time.
"""

import hashlib
from collections.abc import Callable, Collection, Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.llm import chat_markup
from ledgerloom.llm.batches import (
    Columns,
    map_batches,
    map_partitions,
    chunk_slices,
    text_chunk_slices,
)
from ledgerloom.llm.chat_markup import Turn
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.running import add_exclusive_prefix_sums
from ledgerloom.plans.concurrency import repartition_for_parallelism
from ledgerloom.plans.scratch import ScratchSpace

Template = Callable[[Sequence[Turn]], str]

SEGMENT_TURNS = 64
# Must be even, to preserve role alternation for templates that validate it.
CONTEXT_TURNS = 2
_PROBE_TEXTS = ("a", "z")
_TURNS_PER_CHUNK = 1024
_ORDERED_TURNS = "sort_array(collect_list(struct(turn IS NULL AS unnumbered, turn, role, text))) AS input"
_RANGE_SPANS_SCHEMA = (
    "first BIGINT, appended ARRAY<ARRAY<INT>>, texts ARRAY<ARRAY<INT>>"
)
_RESULT_SCHEMA = """formatted STRING, rewrites_history BOOLEAN,
    turns ARRAY<STRUCT<role: STRING, loss: BOOLEAN, start: INT, stop: INT, text_start: INT, text_stop: INT>>"""


class TurnSpan(NamedTuple):
    """Code point offsets of a turn and of its text in the rendered conversation."""

    start: int
    stop: int
    text_start: int
    text_stop: int


def locate_turns(
    template: Template, turns: Sequence[Turn]
) -> tuple[str, list[TurnSpan], bool]:
    """Return the rendered conversation, the span of each turn, and whether the template rewrites history.

    Any preamble is included in the first turn's span. If history is rewritten, prefix offsets do not apply to the final
    rendering, so each text is located by probing the whole conversation, and a turn extends from the end of the previous
    text to the end of its own. A text that the template omits has an empty span.
    """
    formatted = template(turns)
    indexes = range(len(turns))
    if (spans := _appended_spans(template, turns, indexes)) is not None:
        return formatted, spans, False
    return (
        formatted,
        _text_spans_to_turn_spans(
            _locate_final_texts(template, turns, indexes), len(formatted)
        ),
        True,
    )


def format_conversations(
    conversations: DataFrame,
    template: Template = chat_markup.render,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
    stateless: bool | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    The result has ``conv_id``, ``segment``, ``is_split``, the ``formatted`` text, ``rewrites_history``, and the ``turns`` with
    their role, their ``TurnSpan`` and whether their text is included in the ``loss`` mask. Texts are never truncated or split.

    A template is a black box, so it receives whole conversations, each of which must fit in one task and produces one row.
    ``stateless`` declares that a turn's rendering depends on at most the two preceding turns, and is assumed only for
    the default template. A conversation of any length then produces one row per ``segment_turns`` turns, numbered from
    segment 0, which concatenate to the full text. A conversation whose history is rewritten anyway is rendered whole.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and text, and duplicate
    rows are kept as repeated turns. Rows with a null ``conv_id`` form one conversation. Empty input produces no rows.
    """
    if segment_turns < CONTEXT_TURNS:
        raise ValueError(f"a segment needs at least {CONTEXT_TURNS} turns")
    turns_df = conversations.selectExpr(
        "CAST(conv_id AS BIGINT) AS conv_id",
        "CAST(turn AS BIGINT) AS turn",
        *(
            f"make_valid_utf8(coalesce(CAST({name} AS STRING), '')) AS {name}"
            for name in ("role", "text")
        ),
    )
    result_type = StructType.fromDDL(_RESULT_SCHEMA)
    render = partial(
        _render, template, frozenset(loss_roles), to_arrow_type(result_type)
    )
    render_udf = F.arrow_udf(render, result_type, F.ArrowUDFType.SCALAR)
    if stateless or stateless is None and template is chat_markup.render:
        rendered_df = _format_by_segments(turns_df, render_udf, segment_turns)
    else:
        rendered_df = _format_by_ranges(turns_df, template, render_udf, segment_turns)
    return rendered_df.select("conv_id", "segment", "is_split", "result.*")


def digest_formatted_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute digests of default-template ``format_conversations`` output, to audit it against its source.

    Each ``conv_id`` gets ``n_turns`` and ``turns_sha256`` (of each role and text, both newline-terminated) from parsing
    the formatted text, ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss mask, and ``formatted_chars``.
    Hashing is sequential, so a split conversation's segments stream through one task, but are never all held in memory.
    """
    sorted_segments_df = (
        formatted_df.where("is_split")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "segment")
    )
    schema = """conv_id BIGINT, n_turns BIGINT, turns_sha256 STRING, loss_chars BIGINT, loss_sha256 STRING,
        formatted_chars BIGINT"""
    return map_partitions(
        formatted_df.where("NOT is_split"), _digest_batches, schema
    ).union(map_partitions(sorted_segments_df, _digest_batches, schema))


def compute_round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations with the default template, and run ``digest_formatted_conversations`` on the output."""
    return digest_formatted_conversations(format_conversations(conversations))


def _format_by_ranges(
    turns_df: DataFrame,
    template: Template,
    render_udf: Callable[..., Column],
    range_turns: int,
) -> DataFrame:
    """Render conversations whole. The turn spans of a long one are precomputed in parallel, by at most one task per core."""
    conversations_df = turns_df.groupBy("conv_id").agg(F.expr(_ORDERED_TURNS))
    step_expr = f"greatest({range_turns}, ceil(size(input) / {turns_df.sparkSession.sparkContext.defaultParallelism}))"
    ranges_df = conversations_df.where(f"size(input) > {range_turns}").selectExpr(
        "*",
        f"{step_expr} AS step",
        f"explode(sequence(0, size(input) - 1, {step_expr})) AS first",
    )
    range_spans_df = (
        map_batches(
            repartition_for_parallelism(ranges_df, "conv_id", "first"),
            partial(_locate_range_spans, template),
            f"conv_id BIGINT, {_RANGE_SPANS_SCHEMA}",
        )
        .groupBy("conv_id")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first, appended, texts))) AS surveys"
            )
        )
    )
    return (
        lookup(conversations_df, range_spans_df, ["conv_id"], "left")
        .selectExpr("*", "0L AS segment", "false AS is_split")
        .withColumn("result", render_udf("input", "segment", "surveys"))
    )


def _format_by_segments(
    turns_df: DataFrame, render_udf: Callable[..., Column], segment_turns: int
) -> DataFrame:
    """Render short conversations whole, and long ones in segments unless the template rewrites history in any segment."""
    scratch = ScratchSpace(turns_df.sparkSession, "conversations")
    long_ids_df = scratch.save(
        turns_df.groupBy("conv_id")
        .count()
        .where(f"count > {segment_turns}")
        .select("conv_id")
    )
    numbered_df = add_exclusive_prefix_sums(
        lookup(turns_df, long_ids_df, ["conv_id"], "left_semi").selectExpr(
            "*", "struct(conv_id) AS conversation"
        ),
        keys=["conversation"],
        order="turn NULLS LAST, role, text",
        chunk=f"coalesce(shiftright(turn, 10), {2**62})",
        sums={"position": "1"},
    )
    segment_ids_expr = f"sequence(position DIV {segment_turns}, (position + {CONTEXT_TURNS}) DIV {segment_turns})"
    segments_df = (
        numbered_df.selectExpr("*", f"explode({segment_ids_expr}) AS segment")
        .groupBy("conv_id", "segment")
        .agg(F.expr(_ORDERED_TURNS))
        .where(f"segment = 0 OR size(input) > {CONTEXT_TURNS}")
    )
    result_col = render_udf(
        "input", "segment", F.lit(None).cast(f"ARRAY<STRUCT<{_RANGE_SPANS_SCHEMA}>>")
    ).alias("result")
    rendered_df = scratch.save(
        segments_df.select("conv_id", "segment", result_col), replacing=long_ids_df
    )
    split_ids_df = scratch.save(
        rendered_df.groupBy("conv_id")
        .agg(F.expr("any(result.rewrites_history) AS rewrites"))
        .where("NOT rewrites")
        .drop("rewrites")
    )
    unsplit_df = (
        lookup(turns_df, split_ids_df, ["conv_id"], "left_anti")
        .groupBy("conv_id")
        .agg(F.expr(_ORDERED_TURNS))
        .selectExpr("conv_id", "0L AS segment", "input")
        .select("conv_id", "segment", result_col, F.lit(False).alias("is_split"))
    )
    split_df = lookup(rendered_df, split_ids_df, ["conv_id"], "left_semi").withColumn(
        "is_split", F.lit(True)
    )
    return unsplit_df.unionByName(split_df)


def _appended_spans(
    template: Template, turns: Sequence[Turn], indexes: range
) -> list[TurnSpan] | None:
    """Return the span that each turn in ``indexes`` appends to the previous rendering, or None if any rewrites history."""
    previous = template(turns[: indexes.start]) if indexes.start else ""
    spans = []
    for index in indexes:
        current = template(turns[: index + 1])
        if not current.startswith(previous):
            return None
        text_span = _probe_text_span(
            template, turns[: index + 1], index, len(current)
        ) or (len(current), len(current))
        spans.append(TurnSpan(len(previous), len(current), *text_span))
        previous = current
    return spans


def _locate_final_texts(
    template: Template, turns: Sequence[Turn], indexes: range
) -> list[tuple[int, int] | None]:
    length = len(template(turns))
    return [_probe_text_span(template, turns, index, length) for index in indexes]


def _text_spans_to_turn_spans(
    text_spans: Sequence[Sequence[int] | None], length: int
) -> list[TurnSpan]:
    spans, start = [], 0
    for text_span in text_spans:
        text_start, text_stop = text_span or (start, start)
        spans.append(TurnSpan(min(start, text_start), text_stop, text_start, text_stop))
        start = text_stop
    return [*spans[:-1], spans[-1]._replace(stop=length)]


def _locate_range_spans(template: Template, batch: pa.RecordBatch) -> Iterator[Columns]:
    """Compute both appended spans and final text spans for each range, since any other range may rewrite history."""
    for row_index in range(len(batch)):
        (row,) = batch[row_index : row_index + 1].to_pylist()
        turns = [(turn["role"], turn["text"]) for turn in row["input"]]
        indexes = range(row["first"], min(row["first"] + row["step"], len(turns)))
        candidate_spans = _appended_spans(
            template, turns, indexes
        ), _locate_final_texts(template, turns, indexes)
        yield [[value] for value in (row["conv_id"], row["first"], *candidate_spans)]


def _merge_range_spans(
    formatted: str, range_spans: list[dict]
) -> tuple[str, list[TurnSpan], bool]:
    """Merge the spans of all ranges into the result that ``locate_turns`` would return."""
    if all(entry["appended"] is not None for entry in range_spans):
        return (
            formatted,
            [TurnSpan(*span) for entry in range_spans for span in entry["appended"]],
            False,
        )
    return (
        formatted,
        _text_spans_to_turn_spans(
            [span for entry in range_spans for span in entry["texts"]], len(formatted)
        ),
        True,
    )


def _probe_text_span(
    template: Template, turns: Sequence[Turn], index: int, length: int
) -> tuple[int, int] | None:
    """Find the span of one turn's text in the rendering of ``turns``, which has ``length`` code points."""
    first, second = (
        template([*turns[:index], (turns[index][0], probe), *turns[index + 1 :]])
        for probe in _PROBE_TEXTS
    )
    if first == second:
        return None
    first, second = (
        np.frombuffer(rendering.encode("utf-32-le"), "<u4")
        for rendering in (first, second)
    )
    min_len = min(len(first), len(second))
    prefix_len = int((first[:min_len] != second[:min_len]).argmax())
    suffix_len = int((first[::-1][:min_len] != second[::-1][:min_len]).argmax())
    return min(prefix_len, length), max(length - suffix_len, min(prefix_len, length))


def _render(
    template: Template,
    loss_roles: Collection[str],
    result_type: pa.DataType,
    *columns: pa.Array,
) -> pa.Array:
    def render_segment(
        rows: list[dict], segment: int, range_spans: list[dict] | None
    ) -> tuple:
        turns = [(row["role"], row["text"]) for row in rows]
        formatted, spans, rewrites_history = (
            _merge_range_spans(template(turns), range_spans)
            if range_spans
            else locate_turns(template, turns)
        )
        context_turns = CONTEXT_TURNS if segment else 0
        segment_start = spans[context_turns].start
        turn_records = [
            (role, role in loss_roles, *(offset - segment_start for offset in span))
            for (role, _), span in zip(turns, spans)
        ]
        return formatted[segment_start:], rewrites_history, turn_records[context_turns:]

    results = (
        pa.array(
            map(render_segment, *(column[chunk].to_pylist() for column in columns)),
            result_type,
        )
        for chunk in chunk_slices(
            columns[0].value_lengths().to_numpy(), _TURNS_PER_CHUNK
        )
    )
    return pa.chunked_array(results, result_type).combine_chunks()


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    segments = (
        row
        for batch in batches
        for chunk in text_chunk_slices(batch["formatted"])
        for row in batch[chunk].to_pylist()
    )
    digests = (
        (conv_id, *_digest_conversation(group))
        for conv_id, group in groupby(segments, itemgetter("conv_id"))
    )
    return (list(zip(*rows)) for rows in batched(digests, _TURNS_PER_CHUNK))


def _digest_conversation(segments: Iterator[dict]) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        formatted = segment["formatted"]
        turns = chat_markup.parse(formatted)
        escaped_loss_texts = (
            formatted[turn["text_start"] : turn["text_stop"]]
            for turn in segment["turns"]
            if turn["loss"]
        )
        loss_text = "".join(map(chat_markup.unescape, escaped_loss_texts))
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(formatted)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
