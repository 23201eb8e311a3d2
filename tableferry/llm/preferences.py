"""Format pairs of chosen and rejected conversations for preference training, with built-in functions alone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tableferry.frames import aggregate, with_sql_columns, lookup_join, union_all
from tableferry.functions.sql import first_matching_label, literal, quoted
from tableferry.llm.corpus import checkpoint_step

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024

# Turns that can't be placed get parts from this number on, after all others.
_DIVERGENCE_SENTINEL = 2**62


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, its role, ``role_end``, its text and ``turn_end``. The default is ChatML.

    The loss covers the text and the end of each turn of ``trained_role``.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the turns that two conversations of one id share at their start as a prompt, and the rest of each.

    Both inputs have the id, ``turn``, ``role`` and ``text``. The result has:

    - ``pair_id`` and ``part``. A pair is one row, unless its turn numbers reach ``turns_per_part``: each such run of
      numbers is a further part, so that no task gathers an endless conversation. The parts' texts join in order.
    - ``prompt``, ``chosen`` and ``rejected``. The prompt followed by a completion is that whole conversation.
    - ``chosen_mask`` and ``rejected_mask``: the ``start, end`` spans of code points in a completion that bear loss.
    - ``prompt_turns``, ``chosen_turns`` and ``rejected_turns``.
    - ``problem``: null if the pair can be trained on, else ``ambiguous``, ``unpaired``, ``identical`` or
      ``nothing_to_train``.

    Turns are compared in order by role and text. Null text is empty, a null role is the template's ``missing_role``,
    and repeated rows count once. A turn without an id, without a number or with that of a different turn can't be
    placed: it gets a part of its own, and its pair is ambiguous. Other columns are ignored; no turns give no pairs.
    """
    turns = union_all(
        _normalise_turns(rows, side, id_column, template)
        for side, rows in zip(SIDES, (chosen, rejected))
    )
    in_order = (
        "sort_array(collect_set(struct(turn, role, text)) FILTER (WHERE side = '{}'))"
    )
    parts = aggregate(
        _with_part_key(turns, turns_per_part),
        ["key"],
        **{
            side: f"transform({in_order.format(side)}, t -> struct(t.role AS role, t.text AS text))"
            for side in SIDES
        },
    )
    # The place of a part's first difference, from 1; 0 if there is none.
    parts = with_sql_columns(
        parts,
        difference="int(array_position(zip_with(chosen, rejected, (a, b) -> a <=> b), false))",
    )
    # The findings on whole pairs come back under the key of each part, so the texts stay where they were gathered.
    named = parts.select("*", "key.*")
    found = lookup_join(named, _summarise_pairs(named, template), ["pair_id"])
    shared = "CASE WHEN part > fork THEN 0 WHEN part = fork THEN difference - 1 END AS shared"
    split = parts.join(
        found.selectExpr("key", "pair_id", "part", shared, "problem"), "key"
    )
    split = with_sql_columns(split, shared="coalesce(shared, size(chosen))")
    split = with_sql_columns(
        split,
        prompt="slice(chosen, 1, shared)",
        **{side: f"slice({side}, shared + 1, size({side}))" for side in SIDES},
    )
    sections = ("prompt", *SIDES)
    return split.selectExpr(
        "pair_id",
        "part",
        *(
            f"{_render_turns_expr(section, template)} AS {section}"
            for section in sections
        ),
        *(f"{_mask(side, template)} AS {side}_mask" for side in SIDES),
        *(f"size({section}) AS {section}_turns" for section in sections),
        "problem",
    )


def _normalise_turns(
    rows: DataFrame, side: str, id_column: str, template: ChatTemplate
) -> DataFrame:
    return rows.selectExpr(
        f"{quoted(id_column)} AS pair_id",
        f"'{side}' AS side",
        "bigint(turn) AS turn",
        f"coalesce(string(role), {literal(template.missing_role)}) AS role",
        "coalesce(string(text), '') AS text",
    )


def _with_part_key(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Add the ``key`` of each turn's pair and part. Rivals for one number are found by their hashes alone."""
    place = ["pair_id", "side", "turn"]
    contested = aggregate(
        turns, place, has_rival="min(xxhash64(role, text)) <> max(xxhash64(role, text))"
    )
    marked = lookup_join(
        turns, checkpoint_step(contested.filter("has_rival"), "contested-turns"), place
    )
    apart = (
        f"{_DIVERGENCE_SENTINEL} + shiftrightunsigned(xxhash64(turn, role, text), 2)"
    )
    part = f"if(has_rival OR pair_id IS NULL OR turn IS NULL, {apart}, turn DIV {turns_per_part})"
    return with_sql_columns(marked, key=f"struct(pair_id, {part} AS part)")


def _summarise_pairs(parts: DataFrame, template: ChatTemplate) -> DataFrame:
    """Each pair's ``fork``, the first part in which its sides differ, and its ``problem``."""
    measures = {
        "fork": "min(struct(part, difference AS place)) FILTER (WHERE difference > 0)"
    }
    for side in SIDES:
        from_end = f"int(array_position(reverse({side}.role), {literal(template.trained_role)}))"
        last_trained = f"struct(part, size({side}) + 1 - {from_end} AS place)"
        measures[f"{side}_trained"] = (
            f"max({last_trained}) FILTER (WHERE {from_end} > 0)"
        )
        measures[f"{side}_turns"] = f"sum(size({side}))"
    problems = {
        "ambiguous": f"last_part >= {_DIVERGENCE_SENTINEL}",
        "unpaired": "chosen_turns = 0 OR rejected_turns = 0",
        "identical": "fork IS NULL",
        "nothing_to_train": "(chosen_trained >= fork AND rejected_trained >= fork) IS NOT TRUE",
    }
    pairs = aggregate(parts, ["pair_id"], last_part="max(part)", **measures)
    return pairs.selectExpr(
        "pair_id", "fork.part AS fork", f"{first_matching_label(problems)} AS problem"
    )


def _render_turns_expr(turns: str, template: ChatTemplate) -> str:
    start, role_end, end = map(
        literal, (template.turn_start, template.role_end, template.turn_end)
    )
    return f"array_join(transform({turns}, t -> concat({start}, t.role, {role_end}, t.text, {end})), '')"


def _mask(turns: str, template: ChatTemplate) -> str:
    start = f"so_far.length + length(t.role) + {len(template.turn_start + template.role_end)}"
    end = f"{start} + length(t.text) + {len(template.turn_end)}"
    with_span = (
        f"array_append(so_far.spans, named_struct('start', {start}, 'end', {end}))"
    )
    return f"""aggregate(
        {turns},
        named_struct('length', 0L, 'spans', CAST(array() AS array<struct<start: long, end: long>>)),
        (so_far, t) -> named_struct(
            'length', {end}, 'spans', if(t.role = {literal(template.trained_role)}, {with_span}, so_far.spans))
    ).spans"""
