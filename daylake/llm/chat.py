"""Format conversations as token-limited training windows using only DataFrame operations.

A window is `<s>` followed by `<|role|>\\ntext</s>` for each turn. Control sequences in a role or text are
escaped by inserting a backslash after their first character, even if backslashes are already there. This
keeps escaping reversible and prevents content from being parsed as a template marker.

Long conversations are split at turn boundaries. Each later window repeats the system turn and recent
history. Repeated turns are excluded from the loss, so every assistant text is a target exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    expr,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from daylake.errors import SettingsError
from daylake.operators.lookup import skew_safe_join

BEGIN = "<s>"
ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
END = "</s>"
# Template overhead per turn: three markers and the role. Each window adds one more token for BEGIN.
MARKER_TOKENS = 4
BYTES_PER_TOKEN = 3

_CONTROL_PATTERN = r"<(?=\\*+(?:\||/?s>))|\|(?=\\*+>)"
_ESCAPED_CONTROL_PATTERN = rf"({_CONTROL_PATTERN})\\"
_MAX_TURN = (1 << 63) - 1
# Row types shuffled to a block: its own turns, history from the previous block, and a multi-block notice.
_OWN, _HISTORY, _NOTICE = range(3)


@dataclass(frozen=True)
class WindowBudget:
    """Limits on a window's total `tokens` and on the turns and tokens of history it may repeat.

    Windows are also split at turn numbers that are multiples of `block_turns`. Blocks are processed
    independently, so a task holds rows for that many turn numbers regardless of conversation length.
    """

    tokens: int = 2048
    history_turns: int = 2
    history_tokens: int = 512
    block_turns: int = 256

    def __post_init__(self) -> None:
        if (
            self.tokens < 1
            or self.history_tokens < 0
            or not 0 <= self.history_turns < self.block_turns
        ):
            raise SettingsError(
                "a window needs tokens, and its history must be shorter than a block"
            )


def format_windows(
    turns: DataFrame,
    budget: WindowBudget = WindowBudget(),
    text_tokens: Column | None = None,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as windows whose order is given by (conv_id, block, part).

    Each window has `text`, `n_tokens`, the number of leading `repeated_turns`, and `loss`: the zero-based
    (start, length) character span of every non-repeated assistant text. `text_tokens` gives each row's
    token count, e.g. from the model's tokenizer, and defaults to an estimate based on byte length.
    Turns are never split, so an oversized turn is the only new turn in a window flagged `over_budget`.
    `sole_block` is true if the conversation has a single block, so all its windows are in one partition.

    The system turn is the conversation's first turn with the role `system`. Null roles and texts are
    treated as empty. Null turn numbers sort last, ties are ordered by role and text, and duplicate rows
    count as separate turns. Rows with a null conv_id are dropped. Other columns are ignored.
    """
    text = coalesce("text", lit(""))
    token_count = (
        ceil(octet_length(text) / BYTES_PER_TOKEN)
        if text_tokens is None
        else text_tokens
    )
    normalized_turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        coalesce(col("turn").cast("long"), lit(_MAX_TURN)).alias("turn"),
        coalesce("role", lit("")).alias("role"),
        text.alias("text"),
        (greatest(token_count.cast("long"), lit(0)) + MARKER_TOKENS).alias("tokens"),
    )
    return _render_windows(
        _split_into_windows(_group_into_blocks(normalized_turns, budget), budget),
        budget,
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse each window's text, adding its non-repeated `turns` as (role, text) and its loss `targets`."""

    def parse_turn(rendered_turn: Column) -> Column:
        role, text = (split(rendered_turn, r"\|>\n", 2)[part] for part in (0, 1))
        return struct(
            unescape(substr(role, lit(len(ROLE_OPEN) + 1))).alias("role"),
            unescape(text).alias("text"),
        )

    rendered_turns = split(substr("text", lit(len(BEGIN) + 1)), END)
    new_turns = F.filter(
        rendered_turns,
        lambda turn, index: (index >= col("repeated_turns")) & (turn != ""),
    )
    targets = transform(
        "loss", lambda span: unescape(substr("text", span["start"] + 1, span["length"]))
    )
    return windows.withColumns(
        {"turns": transform(new_turns, parse_turn), "targets": targets}
    )


def escape(text: Column) -> Column:
    return regexp_replace(text, _CONTROL_PATTERN, r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, _ESCAPED_CONTROL_PATTERN, "$1")


def _group_into_blocks(turns: DataFrame, budget: WindowBudget) -> DataFrame:
    """Collect each block's sorted `turns`. `lent` counts the leading turns copied from earlier blocks.

    This is the only shuffle of the full text data. Every block of a multi-block conversation receives a
    notice row, which carries the system turn if it precedes the history range.
    """
    block_size = budget.block_turns
    own_turns = turns.withColumn(
        "block", expr(f"(turn - pmod(turn, {block_size})) div {block_size}")
    )
    history = own_turns.filter(
        pmod("turn", lit(block_size)) >= block_size - budget.history_turns
    )
    turn = struct("turn", "role", "text", "tokens")
    system_turns = (
        turns.filter("role = 'system'")
        .groupBy("conv_id")
        .agg(F.min(turn).alias("system"))
    )
    block_keys = own_turns.select("conv_id", "block").distinct()
    multi_block_keys = skew_safe_join(
        block_keys,
        block_keys.groupBy("conv_id").count().filter("count > 1"),
        "conv_id",
        "left_semi",
    )
    system_before_history = expr(
        f"if(system.turn < block * {block_size} - {budget.history_turns}, system, NULL)"
    )
    notices = skew_safe_join(multi_block_keys, system_turns, "conv_id").withColumn(
        "system", system_before_history
    )
    return (
        own_turns.withColumn("kind", lit(_OWN))
        .unionByName(
            history.withColumns({"block": col("block") + 1, "kind": lit(_HISTORY)})
        )
        .unionByName(
            notices.select("conv_id", "system.*", "block", lit(_NOTICE).alias("kind"))
        )
        .repartition("conv_id", "block")
        .groupBy("conv_id", "block")
        .agg(
            sort_array(collect_list(when(col("turn").isNotNull(), turn))).alias(
                "turns"
            ),
            count(when(col("kind") != _OWN, col("turn"))).cast("int").alias("lent"),
            every(col("kind") != _NOTICE).alias("sole_block"),
        )
        .filter("lent < size(turns)")
    )


def _split_into_windows(blocks: DataFrame, budget: WindowBudget) -> DataFrame:
    """Greedily split each block into windows. `before` holds prefix sums for O(1) span token counts."""

    def token_count_sql(start: str, stop: str) -> str:
        return f"1 + before[{stop}] - before[{start}] + if(system < {start}, turns[system].tokens, 0)"

    history_start_sql = f"""
        filter(
            sequence(greatest(i - {budget.history_turns}, 0), i),
            j -> j = i OR before[i] - before[j] <= {budget.history_tokens} AND {token_count_sql("j", "i + 1")} <= {budget.tokens}
        )[0]"""
    spans_sql = f"""
        aggregate(
            sequence(lent, size(turns) - 1),
            CAST(array() AS array<struct<since: int, first: int>>),
            (spans, i) -> if(
                {token_count_sql("try_element_at(spans, -1).since", "i + 1")} <= {budget.tokens},
                spans,
                array_append(spans, named_struct('since', {history_start_sql}, 'first', i))
            )
        )"""
    stop_sql = "coalesce(get(spans, part + 1).first, size(turns))"
    repeat_system_sql = "if(system < span.since, 1, 0)"
    windows_sql = f"""
        transform(spans, (span, part) -> named_struct(
            'part', part,
            'n_tokens', {token_count_sql("span.since", stop_sql)},
            'repeated_turns', {repeat_system_sql} + span.first - span.since,
            'turns', slice(turns, coalesce(system, 0) + 1, {repeat_system_sql})
                || slice(turns, span.since + 1, {stop_sql} - span.since)
        ))"""
    prefix_sums_sql = "aggregate(turns.tokens, array(0L), (sums, tokens) -> array_append(sums, element_at(sums, -1) + tokens))"
    return (
        blocks.withColumn("before", expr(prefix_sums_sql))
        .withColumn(
            "system",
            expr("CAST(nullif(array_position(turns.role, 'system'), 0) - 1 AS int)"),
        )
        .withColumn("spans", expr(spans_sql))
        .select("conv_id", "block", "sole_block", inline(expr(windows_sql)))
    )


def _render_windows(windows: DataFrame, budget: WindowBudget) -> DataFrame:
    def format_turn(turn: Column, index: Column) -> Column:
        return struct(
            concat(lit(ROLE_OPEN), escape(turn["role"]), lit(ROLE_CLOSE)).alias("head"),
            escape(turn["text"]).alias("body"),
            ((turn["role"] == "assistant") & (index >= col("repeated_turns"))).alias(
                "is_target"
            ),
        )

    def accumulate_loss_spans(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + F.length(turn["head"])
        length = F.length(turn["body"])
        with_span = array_append(
            acc["loss"], struct(start.alias("start"), length.alias("length"))
        )
        loss = when(turn["is_target"], with_span).otherwise(acc["loss"])
        return struct((start + length + len(END)).alias("chars"), loss.alias("loss"))

    empty_spans = array().cast("array<struct<start: int, length: int>>").alias("loss")
    rendered_turns = transform(
        "marked", lambda turn: concat(turn["head"], turn["body"], lit(END))
    )
    return windows.withColumn("marked", transform("turns", format_turn)).select(
        "conv_id",
        "block",
        "part",
        concat(lit(BEGIN), array_join(rendered_turns, "")).alias("text"),
        aggregate(
            "marked",
            struct(lit(len(BEGIN)).alias("chars"), empty_spans),
            accumulate_loss_spans,
        )["loss"].alias("loss"),
        "repeated_turns",
        "n_tokens",
        (col("n_tokens") > budget.tokens).alias("over_budget"),
        "sole_block",
    )
