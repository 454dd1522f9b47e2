"""Format preference pairs for training as a prompt with a chosen and a rejected completion.

Formatting is a projection that uses only built-in Spark functions. Long conversations are split into
parts with a bounded number of turns, so no single row or task has to hold an entire conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_position,
    bool_or,
    call_function,
    char_length,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    exists,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tripcast.llm.frames import broadcast_if_small
from tripcast.sources.storage import materialize, scratch_folder

LOSS_MASK_TYPE = "array<struct<start: long, end: long>>"
SIDES = ("chosen", "rejected")
_VALIDATION_FLAGS = (
    "differs",
    "has_prompt",
    "chosen_responds",
    "rejected_responds",
    "is_forged",
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders each turn as ``opening``, role, ``after_role``, text, ``closing`` and ``separator``.

    Defaults to the ChatML markers. The loss mask covers the text and closing marker of each
    ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>"
    separator: str = "\n"
    trained_role: str = "assistant"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.closing))

    def render(self, turns: Column) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(self.header(turn), self.body(turn), lit(self.separator))

        return concat_ws("", transform(turns, render_turn))

    def mask(self, turns: Column) -> Column:
        """Return the loss mask as half-open code point ranges in ``render(turns)``."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + char_length(self.header(turn))
            end = start + char_length(self.body(turn))
            appended = array_append(
                acc["spans"], struct(start.alias("start"), end.alias("end"))
            )
            spans = when(turn["role"] == self.trained_role, appended).otherwise(
                acc["spans"]
            )
            return struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = struct(lit(0), array()).cast(
            f"struct<length: long, spans: {LOSS_MASK_TYPE}>"
        )
        return aggregate(turns, initial, accumulate_spans, lambda acc: acc["spans"])

    def is_forged_in(self, turns: Column) -> Column:
        """Return whether any turn contains a template marker, which could inject extra turns."""

        def has_marker(turn: Column) -> Column:
            content = concat_ws(" ", turn["role"], turn["text"])
            markers = [
                marker for marker in (self.opening, self.closing) if marker.strip()
            ]
            return exists(
                lit(markers).cast("array<string>"), lambda m: content.contains(m)
            )

        return exists(turns, has_marker)


def group_turns_into_parts(turns: DataFrame, turns_per_part: int = 1024) -> DataFrame:
    """Group (``conv_id``, ``turn``, ``role``, ``text``) rows into (``conv_id``, ``part``, ``turns``).

    Each part covers ``turns_per_part`` consecutive turn numbers, so most conversations have only
    part 0. Rows with a null ``conv_id`` or ``turn`` are dropped. Turns are deduplicated by taking
    the maximum (role, text), which allows partial aggregation before the shuffle.
    """
    sorted_turns = sort_array(collect_list(struct("turn", "message")))
    turn = col("turn").cast("long")
    part = call_function("div", turn - pmod(turn, turns_per_part), lit(turns_per_part))
    return (
        turns.filter(col("conv_id").isNotNull() & col("turn").isNotNull())
        .groupBy("conv_id", "turn")
        .agg(F.max(struct("role", "text")).alias("message"))
        .groupBy("conv_id", part.alias("part"))
        .agg(sorted_turns["message"].alias("turns"))
    )


def _fill_null_turns(side: str) -> Column:
    def fill_nulls(turn: Column) -> Column:
        fields = (
            coalesce(turn[field], lit("")).alias(field) for field in ("role", "text")
        )
        return struct(*fields)

    return transform(coalesce(side, array()), fill_nulls).alias(side)


def _common_prefix_length(chosen: Column, rejected: Column) -> Column:
    matches = zip_with(chosen, rejected, lambda left, right: left.eqNullSafe(right))
    return (array_position(array_append(matches, False), False) - 1).cast("int")


def _with_prompt_turns(pairs: DataFrame, *keys: str) -> DataFrame:
    filled = pairs.select(*keys, *map(_fill_null_turns, SIDES))
    return filled.withColumn("prompt_turns", _common_prefix_length(*map(col, SIDES)))


def _response_turns(side: str, prompt_turns: Column) -> Column:
    return F.slice(side, prompt_turns + 1, size(side))


def _validation_flags(prompt_turns: Column, template: ChatTemplate) -> Column:
    """Build the validation flags for a row whose first ``prompt_turns`` turns are the prompt."""
    values = (
        col("chosen") != col("rejected"),
        prompt_turns > 0,
        *(
            array_contains(
                _response_turns(side, prompt_turns)["role"], template.trained_role
            )
            for side in SIDES
        ),
        template.is_forged_in(
            concat("chosen", _response_turns("rejected", prompt_turns))
        ),
    )
    return struct(
        *(
            value.alias(name)
            for name, value in zip(_VALIDATION_FLAGS, values, strict=True)
        )
    )


def _validation_status(flags: Column) -> Column:
    return (
        when(~flags["differs"], "identical")
        .when(~flags["has_prompt"], "no_prompt")
        .when(~(flags["chosen_responds"] & flags["rejected_responds"]), "no_response")
        .when(flags["is_forged"], "forged_marker")
        .otherwise("ok")
    )


def _render_columns(prompt_turns: Column, template: ChatTemplate) -> list[Column]:
    return [
        template.render(F.slice("chosen", 1, prompt_turns)).alias("prompt"),
        *(
            template.render(_response_turns(side, prompt_turns)).alias(side)
            for side in SIDES
        ),
        *(
            template.mask(_response_turns(side, prompt_turns)).alias(f"{side}_mask")
            for side in SIDES
        ),
    ]


def format_pairs(
    pairs: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format (``pair_id``, ``chosen``, ``rejected``) rows, where each side is a (role, text) array.

    ``prompt`` is the rendered common prefix of both sides, which is ``prompt_turns`` turns long.
    ``chosen`` and ``rejected`` are the rendered remaining turns, and their ``_mask`` columns hold
    the spans to train on.

    Returns one row per input row and drops other columns. Null arrays, roles and texts are treated
    as empty. ``status`` is ``ok`` or the first validation failure: ``identical``, ``no_prompt``,
    ``no_response`` (a completion has no turn from the trained role) or ``forged_marker``.
    """
    prompt_turns = col("prompt_turns")
    status = _validation_status(_validation_flags(prompt_turns, template)).alias(
        "status"
    )
    prepared = _with_prompt_turns(pairs, "pair_id")
    return prepared.select(
        "pair_id", status, prompt_turns, *_render_columns(prompt_turns, template)
    )


def _summarize_multipart_pairs(
    prepared: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Return the ``status`` and first diverging part (``fork``) of each multipart pair."""
    multipart_pairs = prepared.groupBy("pair_id").count().filter(col("count") > 1)
    with scratch_folder(prepared.sparkSession) as scratch:
        multipart_ids = broadcast_if_small(materialize(multipart_pairs, scratch))
        candidate_flags = prepared.join(multipart_ids, "pair_id", "left_semi").select(
            "pair_id",
            "part",
            _validation_flags(col("prompt_turns"), template).alias("up_to_fork"),
            _validation_flags(lit(0), template).alias("past_fork"),
        )
        parts = materialize(candidate_flags, scratch)
        diverging_parts = parts.filter("up_to_fork.differs")
        divergence_points = diverging_parts.groupBy("pair_id").agg(
            F.min("part").alias("fork")
        )
        flags = when(_is_after_divergence(), col("past_fork")).otherwise(
            col("up_to_fork")
        )
        pair_flags = struct(
            *(bool_or(flags[name]).alias(name) for name in _VALIDATION_FLAGS)
        )
        return materialize(
            parts.join(
                broadcast_if_small(materialize(divergence_points, scratch)),
                "pair_id",
                "left",
            )
            .groupBy("pair_id", "fork")
            .agg(_validation_status(pair_flags).alias("status"))
        )


def _is_after_divergence() -> Column:
    return col("part") > col("fork")


def format_parts(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Like ``format_pairs``, for pairs with both sides split at the same turns into ``part`` rows.

    Concatenating a pair's prompts in part order gives its full prompt, and likewise for its
    completions. Mask offsets are relative to each row's text. Every row carries the ``status`` of
    the whole pair. A null ``part`` is treated as 0, and a row with a null ``pair_id`` as its own pair.

    The input is scanned three times: for ids, for multipart pairs, and in full. Texts are shuffled
    only if there are too many multipart pairs to broadcast.
    """
    prepared = _with_prompt_turns(parts, "pair_id", "part").fillna({"part": 0})
    prompt_turns = col("prompt_turns")
    status = coalesce(
        "status", _validation_status(_validation_flags(prompt_turns, template))
    ).alias("status")
    return (
        prepared.join(
            broadcast_if_small(_summarize_multipart_pairs(prepared, template)),
            "pair_id",
            "left",
        )
        .withColumn(
            "prompt_turns", when(_is_after_divergence(), 0).otherwise(prompt_turns)
        )
        .select(
            "pair_id",
            "part",
            status,
            prompt_turns,
            *_render_columns(prompt_turns, template),
        )
    )
