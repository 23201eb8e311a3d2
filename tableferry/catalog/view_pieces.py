"""Tokenize view queries and resolve each identifier to its source relation.

The source quotes identifiers with backticks and leaves keywords unquoted, so window functions over a view's tokens are
enough; no syntax tree is built. Only allowlisted keywords, functions and operators are accepted. Anything else becomes
a token of kind ``problem``.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame

from tableferry.frames import with_sql_columns
from tableferry.functions.sql import array_of, literal, quoted
from tableferry.functions.view_text import (
    IDENTIFIER_PATTERN,
    STRING_LITERAL_PATTERN,
    extract_identifiers,
)

# Operators, keywords and functions with the same semantics in the source and target dialects.
PORTABLE_TOKENS = frozenset(
    """= <> != < <= > >= + - * % all and any as asc between both by case current_date current_timestamp day desc
    distinct else end exists false from group having hour in is leading like limit minute month not null offset on or
    order over partition select some then trailing true union using when where year
    abs avg ceil ceiling char_length coalesce count dense_rank extract floor left lower ltrim max md5 min now nullif
    octet_length power rank replace reverse right round row_number rtrim sign sqrt substr substring sum trim upper
    """.split()
)
# Target dialect rewrites: single tokens, and function calls as (prefix, argument separators, suffix).
TOKEN_REWRITES = {
    "/": "* 1.0 /",
    "<=>": " is not distinct from ",
    "ifnull": "coalesce",
    "lcase": "lower",
    "length": "octet_length",
    "rand": "random",
    "ucase": "upper",
}
FUNCTION_REWRITES = {
    "concat": ("('' || (", [") || ("], "))"),
    "if": ("(case when ", [" then ", " else "], " end)"),
}

# Backslash escapes in source string literals. Unlisted escapes drop the backslash; the target doesn't support NUL.
STRING_ESCAPES = {
    "0": "",
    "b": "\b",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "Z": "\x1a",
    "%": r"\%",
    "_": r"\_",
}

# Bytes of query text to tokenize per task. The tokens take tens of times that space in each downstream sort.
TASK_BYTES = 512 * 1024

_TOKEN_PATTERNS = {
    "string": rf"(?:_\w++)?({STRING_LITERAL_PATTERN})",
    "path": rf"({IDENTIFIER_PATTERN}(?:\.{IDENTIFIER_PATTERN})*+(?:\.\*)?)",
    "number": r"(\d++(?:\.\d*+)?(?:e[-+]?\d++)?(?!\w))",
    "join": r"((?:(?:natural|inner|cross|left|right|outer)\s++)*+(?:straight_)?join\b)",
    "limit": r"(limit\s++\d++\s*+,\s*+\d++)",
    "end": r"(;\z)",
    "word": r"(\w++|<=>|<>|[<>!]=|--|/\*|\S)",
}
_CLAUSES_AFTER_FROM = "'where', 'group', 'having', 'order', 'union'"
_JOIN_TERMINATORS = (
    f"{_CLAUSES_AFTER_FROM}, 'limit', '<limit>', '<join>', ',', ')', '<end>'"
)
_IS_SELECT_ITEM_START = (
    "clause = 'select' AND before IN ('select', 'distinct', 'all', ',')"
)
_IS_COLUMN = "kind IN ('column', 'shared_column', 'every_column')"


def parse_queries(views: DataFrame) -> DataFrame:
    """One row for each piece of each ``query``, with its ``place`` and the other columns, which tell the views apart.

    By its ``kind``, a piece is text, a string, a name, a relation, a column or a problem, after a ``gap``.
    A ``shared_column`` of ``using``, and ``every_column`` of a star or natural join, can't follow a rename.
    ``sources`` are the relations that it is or may belong to. With ``needs_name``, no alias follows it.

    The queries are measured at once to choose the number of tasks. Spark would go by their compressed size instead.
    """
    total_bytes = views.selectExpr("sum(octet_length(query) + 1)").first()[0] or 1
    key_columns = [quoted(name) for name in views.columns if name != "query"]
    keyed = views.selectExpr(
        f"struct({', '.join(key_columns)}, xxhash64(query) AS query_hash) AS view",
        "query",
    )
    tokens = _tokenize(
        keyed.repartition(ceil(total_bytes / TASK_BYTES), "view").distinct()
    )
    translated = _translate_tokens(
        _resolve_column_sources(
            _classify_tokens(_with_clauses(_with_nesting_levels(tokens)))
        )
    )
    token_columns = (
        "place",
        "gap",
        "kind",
        "text",
        "qualifier",
        "needs_name",
        "is_output",
        "is_certain",
        "sources",
    )
    return translated.selectExpr(
        *(f"view.{name}" for name in key_columns), *token_columns
    )


def _tokenize(views: DataFrame) -> DataFrame:
    """Split each query into tokens, ending with an ``<end>`` token.

    Each row has a ``mark`` (the lowercase word or ``<token type>``) and the marks of the neighbouring tokens.
    """
    query = "trim(TRAILING " + literal("; \t\r\n") + " FROM query) || ';'"
    pattern = literal(rf"(?iU)(\s*+)(?:{'|'.join(_TOKEN_PATTERNS.values())})")
    groups = ", ".join(
        f"regexp_extract_all({query}, {pattern}, {group + 1})"
        for group in range(len(_TOKEN_PATTERNS) + 1)
    )
    fields = ", ".join(f"`{name}` string" for name in ("gap", *_TOKEN_PATTERNS))
    matches = f"CAST(arrays_zip({groups}) AS array<struct<{fields}>>)"
    type_cases = " ".join(
        f"WHEN token.`{name}` <> '' THEN '<{name}>'"
        for name in _TOKEN_PATTERNS
        if name != "word"
    )
    tokens = views.selectExpr(
        "view", f"posexplode_outer({matches}) AS (place, token)"
    ).selectExpr(
        "view",
        "place",
        "token.gap",
        f"concat({', '.join(f'token.`{name}`' for name in _TOKEN_PATTERNS)}) AS text",
        f"CASE {type_cases} ELSE lower(token.word) END AS mark",
    )
    neighbours = {
        "earlier": "lag(mark, 2, '')",
        "before": "lag(mark, 1, '')",
        "after": "lead(mark, 1, '')",
    }
    return with_sql_columns(
        tokens,
        **{name: f"{expr} {_running_window()}" for name, expr in neighbours.items()},
    )


def _with_nesting_levels(tokens: DataFrame) -> DataFrame:
    """Add each token's parenthesis ``depth``, ``level`` and ``call``.

    A ``level`` groups the tokens directly inside a pair of parentheses, plus the closing one.
    ``call`` is the token before the opening parenthesis.
    """
    tokens = with_sql_columns(
        tokens, depth=f"sum(int(before = '(') - int(before = ')')) {_running_window()}"
    )
    # An unmatched closing parenthesis leaves the depth at 0.
    tokens = with_sql_columns(tokens, depth=f"depth - min(depth) {_running_window()}")
    return with_sql_columns(
        tokens,
        level=f"max(if(before = '(', place, 0)) {_running_window('depth')}",
        call=_latest("earlier", "before = '('", "depth"),
    )


def _with_clauses(tokens: DataFrame) -> DataFrame:
    """Add each token's ``clause`` and ``scope`` (the position of its enclosing SELECT, or -1 if there is none)."""
    keywords = f"'select', '<join>', 'on', 'using', {_CLAUSES_AFTER_FROM}"
    tokens = with_sql_columns(
        tokens,
        scope=_latest("place", "mark = 'select'", "level"),
        has_clauses=f"bool_or(mark IN ('select', '<join>')) {_running_window('level')}",
        keyword=_latest("struct(mark, place)", f"mark IN ({keywords})", "level"),
        last_from=_latest("place", "mark = 'from'", "level"),
        last_comma=_latest("place", "mark = ','", "level"),
        commas=f"count_if(mark = ',') {_running_window('level')}",
        open_join=_latest(
            "mark = '<join>' AND text RLIKE '(?i)^(join|inner|straight_join)'",
            f"mark IN ('on', 'using', {_JOIN_TERMINATORS})",
            "level",
        ),
    )
    tokens = with_sql_columns(
        tokens,
        clause="""CASE WHEN NOT has_clauses THEN NULL
            WHEN keyword.mark = '<join>' OR keyword.mark = 'select' AND last_from > keyword.place
                OR keyword.mark IN ('on', 'using') AND last_comma > keyword.place THEN 'from'
            WHEN keyword.mark = 'using' AND place > keyword.place + 1 THEN 'on'
            ELSE keyword.mark END""",
        lacks_condition=f"mark IN ({_JOIN_TERMINATORS}) AND lag(open_join) {_running_window('level')}",
        next_edge="""min(if(mark = 'select' OR mark = ')' AND depth > 0, place, NULL))
            OVER (PARTITION BY view, level ORDER BY place DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""",
    )
    return with_sql_columns(
        _with_enclosing_value(_with_enclosing_value(tokens, "clause"), "scope"),
        clause="coalesce(clause, if(outer_clause IN ('from', 'using'), outer_clause, 'value'))",
        scope="coalesce(scope, outer_scope, -1)",
    )


def _with_enclosing_value(tokens: DataFrame, name: str) -> DataFrame:
    """Add ``outer_<name>``, the column's value at the nearest enclosing parenthesis where it is not null.

    Parentheses where the column is null don't count towards the nesting depth.
    """
    tokens = with_sql_columns(
        tokens, handed=f"if(before = '(', lag({name}) {_running_window()}, NULL)"
    )
    tokens = with_sql_columns(
        tokens,
        closes=f"int(mark = ')' AND first(handed) {_running_window('level')} IS NOT NULL)",
    )
    tokens = with_sql_columns(
        tokens,
        nesting=f"sum(int(handed IS NOT NULL) - closes) {_running_window()} + closes",
    )
    return with_sql_columns(
        tokens, **{f"outer_{name}": f"last(handed, true) {_running_window('nesting')}"}
    )


def _classify_tokens(tokens: DataFrame) -> DataFrame:
    """Add each token's ``kind``. For a dotted name, ``text`` becomes the last part and ``qualifier`` the one before it."""
    allowlist = array_of(
        [
            *sorted(PORTABLE_TOKENS),
            *TOKEN_REWRITES,
            "(",
            ",",
            ")",
            "<number>",
            "<join>",
            "<limit>",
            "<end>",
        ]
    )
    tokens = with_sql_columns(
        with_sql_columns(
            tokens,
            first_select=f"min(if(mark = 'select', place, NULL)) {_running_window()}",
        ),
        names=f"""if(mark = '<path>', concat({extract_identifiers("text")}, if(text LIKE '%*', array('*'), array())), NULL)""",
        kind=f"""CASE WHEN mark = '<string>' THEN 'string'
            WHEN mark = '<path>' THEN CASE WHEN text LIKE '%*' THEN 'every_column'
                WHEN clause = 'from' AND before IN ('from', '<join>', ',', '(') THEN 'relation'
                WHEN clause = 'from' OR before IN ('as', 'end', ')', '<path>', '<string>', '<number>') THEN 'name'
                WHEN clause = 'using' THEN 'shared_column'
                ELSE 'column' END
            WHEN mark = '*' AND {_IS_SELECT_ITEM_START} OR mark = '<join>' AND text ILIKE 'natural%' THEN 'every_column'
            WHEN mark = ')' AND depth = 0 OR mark = '<end>' AND (depth > 0 OR first_select IS NULL)
                OR after = '(' AND mark IN ('year', 'month', 'day', 'hour', 'minute') THEN 'problem'
            WHEN array_contains({allowlist}, mark) OR after = '(' AND array_contains({array_of(FUNCTION_REWRITES)}, mark) THEN 'text'
            ELSE 'problem' END""",
    )
    return with_sql_columns(
        tokens,
        text="coalesce(try_element_at(names, -1), text)",
        qualifier="try_element_at(names, -2)",
        needs_name=f"""kind = 'relation' AND after NOT IN ('as', '<path>')
            OR kind = 'column' AND {_IS_SELECT_ITEM_START} AND after IN (',', 'from')""",
    )


def _resolve_column_sources(pieces: DataFrame) -> DataFrame:
    """Resolve each column reference to its candidate source relations.

    A qualified column resolves to the nearest relation with that name. An unqualified column may belong to any
    relation in the nearest SELECT.
    """
    defines_name = "(kind = 'name' OR needs_name)"
    name_window = "OVER (PARTITION BY view, scope, text)"
    follows_subquery = "kind = 'name' AND if(before = 'as', earlier, before) = ')'"
    relation = _latest(
        "struct(qualifier AS owner, text AS relation)", "kind = 'relation'"
    )
    pieces = with_sql_columns(
        pieces,
        source=f"if({follows_subquery}, NULL, {relation})",
        is_output=f"{defines_name} AND clause <> 'from' AND scope <=> first_select",
        is_alias=f"place = max(if({defines_name} AND clause = 'from', place, NULL)) {name_window}",
        needs_source=f"""{_IS_COLUMN} AND NOT (qualifier IS NULL AND clause IN ('group', 'order')
            AND bool_or({defines_name} AND clause <> 'from') {name_window})""",
        reach=_latest("struct(next_edge, depth)", "mark = 'select'", "scope"),
    )
    alias = "struct(scope, reach, struct(text AS alias, source.owner, source.relation) AS source)"
    pieces = with_sql_columns(
        pieces,
        aliases=f"collect_list(if(is_alias, {alias}, NULL)) OVER (PARTITION BY view)",
    )
    pieces = with_sql_columns(
        pieces,
        visible="""filter(if(needs_source, aliases, NULL), one ->
            place BETWEEN one.scope AND coalesce(one.reach.next_edge, place)
            AND (qualifier IS NULL OR qualifier = one.source.alias))""",
    )
    pieces = with_sql_columns(pieces, nearest_scope="array_max(visible.scope)")
    return with_sql_columns(
        with_sql_columns(
            pieces, nearest="filter(visible, one -> one.scope = nearest_scope)"
        ),
        sources="""if(kind = 'relation', array(struct('' AS alias, source.owner, source.relation)),
            filter(nearest.source, one -> one.relation IS NOT NULL))""",
        is_certain="needs_source AND size(nearest) = 1 AND (qualifier IS NOT NULL OR get(nearest, 0).reach.depth = 0)",
        qualifier=f"if({_IS_COLUMN}, qualifier, NULL)",
        kind="if(needs_source AND size(nearest) = 0, 'problem', kind)",
    )


def _translate_tokens(pieces: DataFrame) -> DataFrame:
    """Unescape string literals and translate text tokens to the target dialect.

    The target requires a condition on inner joins, so ``ON true`` is added where one is missing.
    """
    segment_pattern = literal(r"(?s)'{2}|\\.|[^'\\]++")
    unescaped = f"""array_join(transform(regexp_extract_all(substr(text, 2, length(text) - 2), {segment_pattern}, 0), part ->
        if(left(part, 1) IN ({literal("'")}, {literal("\\")}),
            {_case_expression("substr(part, 2)", STRING_ESCAPES)}, part)), '')"""
    function_cases = " ".join(
        f"""WHEN mark = '{name}' THEN ''
        WHEN mark = '(' AND before = '{name}' THEN {literal(prefix)}
        WHEN mark = ',' AND call = '{name}' THEN get({array_of(separators)}, int((commas - 1) % {len(separators)}))
        WHEN mark = ')' AND call = '{name}' THEN {literal(suffix)}"""
        for name, (prefix, separators, suffix) in FUNCTION_REWRITES.items()
    )
    is_dropped = "mark = '<end>' OR mark = 'as' AND clause = 'from'"
    return with_sql_columns(
        pieces,
        gap=f"if(lacks_condition, ' ON true', '') || if({is_dropped}, '', gap)",
        text=f"""CASE WHEN kind = 'string' THEN {unescaped}
            WHEN kind = 'problem' AND mark = '<end>' THEN if(first_select IS NULL, 'no select', '(')
            WHEN kind <> 'text' THEN text
            WHEN {is_dropped} THEN ''
            WHEN mark = '<limit>' THEN regexp_replace(text, {literal(r"(?U)\D+(\d+)\D+(\d+)")}, 'limit $2 offset $1')
            WHEN mark = '<join>' AND lower(text) = 'straight_join' THEN 'join'
            {function_cases}
            ELSE {_case_expression("mark", TOKEN_REWRITES, "text")} END""",
    )


def _running_window(*partition_by: str) -> str:
    return f"OVER (PARTITION BY {', '.join(['view', *partition_by])} ORDER BY place)"


def _latest(value: str, condition: str, *partition_by: str) -> str:
    return (
        f"last(if({condition}, {value}, NULL), true) {_running_window(*partition_by)}"
    )


def _case_expression(
    key: str, mapping: Mapping[str, str], otherwise: str | None = None
) -> str:
    cases = " ".join(
        f"WHEN {literal(old)} THEN {literal(new)}" for old, new in mapping.items()
    )
    return f"CASE {key} {cases} ELSE {otherwise or key} END"
