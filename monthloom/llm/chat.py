"""Format conversations for training from a declarative template, using Spark built-in functions.

A template defines a finite-state machine over roles and the markers for each role. The current
state is the previous turn's role. Invalid transitions are flagged and formatting continues, so
every conversation is formatted and the caller decides what to do with invalid ones.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthloom.llm.frames import broadcast_if_small
from monthloom.llm.texts import text_or_empty
from monthloom.sources.scratch import materialize

START_STATE = None
TURNS_PER_PART = 256


@dataclass(frozen=True)
class RoleFormat:
    """A role's markers, and whether its text and closing marker contribute to the training loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """A chat format. Every marker must contain one of the ``control_strings``."""

    roles: Mapping[str, RoleFormat]
    # Allowed next roles for each state: START_STATE or the previous turn's role.
    transitions: Mapping[str | None, tuple[str, ...]]
    final_states: tuple[str, ...]
    control_strings: tuple[str, ...]
    prologue: str
    # Markers for an unlisted role: before its name, between its name and text, and after its text.
    unlisted_role: tuple[str, str, str]

    def __post_init__(self) -> None:
        markers = [
            m for role in self.roles.values() for m in (role.opening, role.closing)
        ]
        for marker in (*markers, *self.unlisted_role):
            if not any(control in marker for control in self.control_strings):
                raise ValueError(
                    f"{marker!r} has no control string, so a text could forge it"
                )
        if any(
            not control or control[0] in "&#;0123456789"
            for control in self.control_strings
        ):
            raise ValueError(
                "a control string must not start like a character reference"
            )
        if len({role.opening for role in self.roles.values()}) < len(self.roles):
            raise ValueError("each role needs an opening marker of its own")


INSTRUCT = ChatTemplate(
    roles={
        "system": RoleFormat("<<SYS>>\n", "\n<</SYS>>\n"),
        "user": RoleFormat("[INST] ", " [/INST]"),
        "assistant": RoleFormat("[ANSWER] ", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL] ", " [/TOOL]"),
    },
    transitions={
        START_STATE: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_states=("assistant",),
    control_strings=(
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "[ANSWER]",
        "[TOOL]",
        "[/TOOL]",
        "[ROLE]",
        "[SAYS]",
        "[/ROLE]",
    ),
    prologue="<s>",
    unlisted_role=("[ROLE]", "[SAYS] ", " [/ROLE]"),
)


def format_parts(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCT,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` in parts of ``turns_per_part`` turn numbers.

    This distributes long conversations across tasks. Returns ``conv_id``, ``part`` (zero-based),
    ``parts``, ``segments`` (each a ``text`` and its ``loss`` flag), ``bad_turns`` (zero-based
    positions of invalid role transitions) and ``complete`` (whether the conversation ends in a
    final state).

    Rows are ordered by turn, nulls last, then by role and text; duplicate rows are separate turns.
    Ties that would double a part's length are first split into additional parts by content hash.
    A null text or role is treated as empty, null ids form one conversation, texts may have any
    length, other columns are ignored, and empty input returns no rows.
    """
    rows = turns.select(
        F.struct("conv_id").alias("conversation"),
        F.coalesce(F.expr(f"turn DIV {turns_per_part}"), F.lit(2**63 - 1)).alias(
            "range"
        ),
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            text_or_empty("role").alias("role"),
        ).alias("place"),
        text_or_empty().alias("text"),
    )
    by_part = _split_skewed_ranges(rows, turns_per_part).groupBy(
        "conversation", "range"
    )
    contents = by_part.agg(
        F.sort_array(F.collect_list(F.struct("place", "text"))).alias("turns")
    )

    # Each part needs only the turn counts and last roles of the other parts.
    summaries = by_part.agg(
        F.count("*").alias("size"), F.max("place")["role"].alias("last_role")
    )
    ordered_window = Window.partitionBy("conversation").orderBy("range")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    contexts = summaries.withColumns(
        {
            "part": F.row_number().over(ordered_window) - 1,
            "parts": F.count("*").over(full_window),
            "turns_before": F.sum("size").over(ordered_window) - F.col("size"),
            "entry_state": F.lag("last_role").over(ordered_window),
            "complete": F.last("last_role")
            .over(full_window)
            .isin(*template.final_states),
        }
    )

    def get_position_if_invalid(turn: Column, index: Column) -> Column:
        state = F.when(index == 0, F.col("entry_state")).otherwise(
            F.get("turns", index - 1).place.role
        )
        return F.when(
            ~_is_valid_transition(template, state, turn.place.role),
            F.col("turns_before") + index,
        )

    segments = F.flatten(
        F.transform("turns", lambda turn: _build_turn_segments(template, turn))
    )
    with_prologue = F.array_prepend(
        segments, _build_segment(F.lit(template.prologue), False)
    )
    return contents.join(contexts, ["conversation", "range"]).select(
        "conversation.conv_id",
        "part",
        "parts",
        F.when(F.col("part") == 0, with_prologue).otherwise(segments).alias("segments"),
        F.array_compact(F.transform("turns", get_position_if_invalid)).alias(
            "bad_turns"
        ),
        "complete",
    )


def merge_parts(parts: DataFrame) -> DataFrame:
    """Return one row per conversation: ``conv_id, segments, bad_turns, complete, valid, text``.

    Only multi-part conversations are shuffled again. Each must fit in a single value, so write
    the unmerged parts instead if a conversation may approach 2 GB.
    """
    single_part = parts.filter("parts = 1").drop("part", "parts")
    sorted_parts = F.sort_array(
        F.collect_list(F.struct("part", "segments", "bad_turns"))
    )
    merged = (
        parts.filter("parts > 1")
        .groupBy("conv_id", "complete")
        .agg(
            F.flatten(sorted_parts["segments"]).alias("segments"),
            F.flatten(sorted_parts["bad_turns"]).alias("bad_turns"),
        )
    )
    return single_part.unionByName(merged).withColumns(
        {"valid": F.size("bad_turns") == 0, "text": F.array_join("segments.text", "")}
    )


def parse_turns(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Parse a formatted conversation back into the ``role`` and original ``text`` of each turn."""
    prefix, separator, suffix = map(re.escape, template.unlisted_role)
    listed_roles = sorted(
        template.roles.items(), key=lambda item: -len(item[1].opening)
    )
    role_patterns = [
        f"{re.escape(role.opening)}.*?{re.escape(role.closing)}"
        for _, role in listed_roles
    ]
    unlisted_pattern = f"(?s){prefix}(.*?){separator}(.*?){suffix}"

    def build_turn(role: Column, body: Column) -> Column:
        return F.struct(role.alias("role"), unescape(body, template).alias("text"))

    def parse_turn(formatted: Column) -> Column:
        cases = []
        for name, role in listed_roles:
            length = F.length(formatted) - len(role.opening) - len(role.closing)
            body = F.substring(formatted, len(role.opening) + 1, length)
            cases.append(
                F.when(
                    formatted.startswith(role.opening), build_turn(F.lit(name), body)
                )
            )
        name, body = (
            F.regexp_extract(formatted, unlisted_pattern, group) for group in (1, 2)
        )
        return F.coalesce(*cases, build_turn(unescape(name, template), body))

    turn_pattern = "(?s)" + "|".join([*role_patterns, unlisted_pattern])
    return F.transform(F.regexp_extract_all(text, F.lit(turn_pattern), 0), parse_turn)


def extract_trainable_text(
    segments: Column, template: ChatTemplate = INSTRUCT
) -> Column:
    """Concatenate, in order, the unescaped text of all segments that contribute to the loss."""
    trainable = F.filter(segments, lambda segment: segment.loss)
    return F.array_join(
        F.transform(trainable, lambda segment: unescape(segment.text, template)), ""
    )


def escape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Escape the first character of each control string, and of ``&#``, as ``&#N;``."""
    for prefix, suffixes in _get_escape_prefixes(template).items():
        lookahead = "|".join(map(re.escape, suffixes))
        text = F.regexp_replace(
            text, f"{re.escape(prefix)}(?={lookahead})", f"&#{ord(prefix)};"
        )
    return text


def unescape(text: Column, template: ChatTemplate = INSTRUCT) -> Column:
    """Restore the characters replaced by ``escape``."""
    for prefix in reversed(_get_escape_prefixes(template)):
        text = F.replace(text, F.lit(f"&#{ord(prefix)};"), F.lit(prefix))
    return text


def _split_skewed_ranges(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """Convert ``range`` to an array, appending the turn and a salt in ranges skewed by tied turns.

    Duplicate rows are counted before the shuffle, then expanded in chunks of ``turns_per_part``.
    """
    key = ["conversation", "range"]
    sizes = rows.groupBy(*key).agg(F.expr(f"count(*) DIV {turns_per_part} AS pieces"))
    skewed_ranges = broadcast_if_small(materialize(sizes.filter("pieces > 1")))
    salt = F.pmod(F.xxhash64("place.role", "text", "dealt"), "pieces")
    salted = (
        rows.join(skewed_ranges, key)
        .groupBy(*rows.columns, "pieces")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "dealt", F.expr(f"explode(sequence(0L, copies - 1, {turns_per_part}L))")
        )
        .withColumn("range", F.array("range", "place.turn", salt))
        .repartition(*key)
        .selectExpr(
            "*", f"explode(sequence(1, least(copies - dealt, {turns_per_part})))"
        )
    )
    unsalted = rows.join(skewed_ranges, key, "left_anti").withColumn(
        "range", F.array("range")
    )
    return unsalted.unionByName(salted.select(*rows.columns))


def _get_escape_prefixes(template: ChatTemplate) -> dict[str, list[str]]:
    suffixes_by_prefix = {"&": ["#"]}
    for control in template.control_strings:
        suffixes_by_prefix.setdefault(control[0], []).append(control[1:])
    return suffixes_by_prefix


def _is_valid_transition(template: ChatTemplate, state: Column, role: Column) -> Column:
    """Return whether the template allows a transition from ``state`` to ``role``."""
    allowed = F.lit(False)
    for source, roles in template.transitions.items():
        allowed |= state.eqNullSafe(F.lit(source)) & role.isin(*roles)
    return allowed


def _build_turn_segments(template: ChatTemplate, turn: Column) -> Column:
    """Build a turn's segments: the opening marker, the escaped text and the closing marker."""
    name = turn.place.role
    body = escape(turn.text, template)
    prefix, separator, suffix = map(F.lit, template.unlisted_role)
    opening = F.concat(prefix, escape(name, template), separator)
    segments = F.array(
        _build_segment(opening, False),
        _build_segment(body, False),
        _build_segment(suffix, False),
    )
    for listed_name, role in template.roles.items():
        role_segments = F.array(
            _build_segment(F.lit(role.opening), False),
            _build_segment(body, role.learn_text),
            _build_segment(F.lit(role.closing), role.learn_closing),
        )
        segments = F.when(name == listed_name, role_segments).otherwise(segments)
    return segments


def _build_segment(text: Column, loss: bool) -> Column:
    return F.struct(text.alias("text"), F.lit(loss).alias("loss"))
