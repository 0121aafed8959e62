"""Build training text from chat event logs by replaying each conversation and rendering its final messages.

An event has a ``conv_id``, a ``turn``, a sequence number ``seq``, a ``kind``, a ``role`` and a ``text``.
A ``message`` event starts a new message in its turn. The other kinds apply to that turn's latest message:
``delta`` appends streamed text, ``edit`` and ``regenerate`` replace the text, and ``delete`` removes the message.

A message is rendered as ``<turn>role``, a newline, its text, ``</turn>`` and a newline. To prevent delimiter
injection, roles and texts are escaped: backslashes are doubled, and a backslash is inserted after the ``<`` of
either delimiter.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    lag,
    length,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    replace,
    row_number,
    sort_array,
    struct,
    when,
)

from riskmart.llm.joins import broadcast_or_salted_join
from riskmart.llm.storage import store
from riskmart.operators.ordering import order_by_value

TURN_START, TURN_END = "<turn>", "</turn>"
EVENT_KINDS = ("message", "delta", "edit", "regenerate", "delete")

_PART_KEYS = ["conv_id", "part"]
_SECTION_KEYS = [*_PART_KEYS, "section"]
_TURN_KEYS = [*_SECTION_KEYS, "turn"]
_TIE_BREAKERS = ["role", "text", "kind"]
_RENDERED_TURN = re.compile(
    rf"{TURN_START}((?:\\.|[^\\\n])*)\n(.*?){TURN_END}\n", re.DOTALL
)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def format_chats(
    events: DataFrame,
    trained_role: str = "assistant",
    turns_per_part: int = 256,
    messages_per_section: int = 1024,
) -> DataFrame:
    """Render chat events as training text, with one row per conversation section.

    Returns ``conv_id``, ``part``, ``section``, ``n_turns``, ``text`` and ``loss_spans``.

    Conversations are split into parts by turn number. A turn can hold any number of messages (e.g. when many chats
    have no id), so parts are further split into sections by message count. Sections are replayed in parallel, and
    concatenating them in ``part`` and ``section`` order gives the full conversation; most conversations have only one.
    Loss spans are ``[start, end)`` code point offsets into the section's text, covering the escaped texts of
    ``trained_role``.

    Null texts and roles become empty strings, and texts are never truncated. Events with a null ``conv_id`` form one
    conversation. Null turns sort last, in a null part, and null sequence numbers sort last within a turn; ties are
    broken by role and text. Events that repeat a ``seq`` within a turn are dropped as duplicates. Events of unknown
    or null kind are also dropped. Other columns are ignored, and empty input produces no rows.
    """
    return _render(
        replay_events(events, turns_per_part, messages_per_section), trained_role
    )


def events_from_turns(turns: DataFrame) -> DataFrame:
    """Convert complete messages (``conv_id``, ``turn``, ``role``, ``text``) to events, keeping ties and duplicates."""
    null_seq = lit(None).cast("long")
    return turns.select(
        "conv_id",
        "turn",
        null_seq.alias("seq"),
        lit("message").alias("kind"),
        "role",
        "text",
    )


def replay_events(
    events: DataFrame, turns_per_part: int = 256, messages_per_section: int = 1024
) -> DataFrame:
    """Replay an event log and return the final ``role`` and ``text`` of each non-deleted message.

    Message order within a ``conv_id`` is defined by ``part``, ``section``, ``turn`` and ``message_no``.
    """
    if turns_per_part < 1 or messages_per_section < 1:
        raise ValueError(
            "A part needs at least one turn, and a section at least one message"
        )
    kind, seq = col("kind"), col("seq")
    valid_events = events.filter(kind.isin(*EVENT_KINDS)).select(
        "conv_id",
        expr(f"turn div {turns_per_part:d}").alias("part"),
        "turn",
        "seq",
        "kind",
        coalesce("role", lit("")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turn_window = Window.partitionBy(_TURN_KEYS).orderBy(
        seq.asc_nulls_last(), *_TIE_BREAKERS
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = (
        _partition_by_section(valid_events, messages_per_section)
        .withColumn("redelivered", lag(seq).over(turn_window) == seq)
        .filter("redelivered IS NOT true")
        .withColumns(
            {
                "event_no": row_number().over(turn_window),
                "message_no": count_if(kind == "message").over(cumulative_window),
                "version_no": count_if(kind != "delta").over(cumulative_window),
            }
        )
    )
    versions = numbered.groupBy(*_TURN_KEYS, "message_no", "version_no").agg(
        min_by("role", "event_no").alias("role"),
        array_join(
            sort_array(collect_list(struct("event_no", "text")))["text"], ""
        ).alias("text"),
        bool_or(kind == "delete").alias("withdrawn"),
    )
    messages = versions.groupBy(*_TURN_KEYS, "message_no").agg(
        min_by("role", "version_no").alias("role"),
        max_by("text", "version_no").alias("text"),
        max_by("withdrawn", "version_no").alias("withdrawn"),
    )
    return messages.filter("NOT withdrawn").drop("withdrawn")


def parse_turns(rendered: str) -> list[tuple[str, str]]:
    """Parse rendered text back into its original ``(role, text)`` pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _RENDERED_TURN.findall(rendered)
    ]


def unescape(escaped: str) -> str:
    return _ESCAPED.sub(r"\1", escaped)


def _partition_by_section(events: DataFrame, section_size: int) -> DataFrame:
    """Repartition events by their message's ``section``. Only parts over ``section_size`` messages are split."""
    keyed = events.withColumns(
        {"key": struct(*_PART_KEYS), "section": lit(0).cast("long")}
    )
    columns = [*events.columns, "section"]
    counts = (
        keyed.filter("kind = 'message'")
        .groupBy("key")
        .agg(count("*").alias("messages"))
    )
    oversized_parts = store(counts.filter(col("messages") > section_size))
    if oversized_parts.isEmpty():
        # Omit the constant section: Spark drops constant grouping keys and would not reuse a partitioning that includes one.
        return keyed.select(columns).repartition(*_PART_KEYS)
    joined = broadcast_or_salted_join(
        keyed, oversized_parts, ["key"], "left", spread_by="text"
    )
    sectioned = _assign_sections(
        joined.filter("messages IS NOT NULL").select(events.columns), section_size
    )
    return (
        joined.filter("messages IS NULL")
        .select(columns)
        .union(sectioned.select(columns))
        .repartition(*_SECTION_KEYS)
    )


def _assign_sections(events: DataFrame, section_size: int) -> DataFrame:
    """Start a new ``section`` every ``section_size`` messages within a part.

    Uses a range sort that distributes even identical events across partitions. Events are deduplicated first so
    that a redelivered event cannot land in a different section from the original.
    """
    indexed = store(events.withColumn("row_no", monotonically_increasing_id()))
    dedup_keys = [*_PART_KEYS, "turn", "seq", "row_no"]
    deduped = (
        indexed.withColumn("row_no", when(col("seq").isNull(), col("row_no")))
        .groupBy(dedup_keys)
        .agg(F.min(struct(*_TIE_BREAKERS)).alias("first"))
        .select(*dedup_keys, "first.*")
    )
    ordered = order_by_value(
        deduped,
        ["turn", col("seq").asc_nulls_last(), *_TIE_BREAKERS, "row_no"],
        within=_PART_KEYS,
    )
    section = expr(f"greatest(opened - 1, 0) div {section_size:d}")
    return ordered.running_totals(opened="int(kind = 'message')").withColumn(
        "section", section
    )


def _render(messages: DataFrame, trained_role: str) -> DataFrame:
    prefix = concat(
        lit(TURN_START),
        replace(_escape(col("role")), lit("\n"), lit("\\\n")),
        lit("\n"),
    )
    suffix = f"{TURN_END}\n"
    cumulative_window = Window.partitionBy(_SECTION_KEYS).orderBy(
        col("turn").asc_nulls_last(), "message_no"
    )
    with_offsets = (
        messages.withColumn("body", _escape(col("text")))
        .withColumn("rendered", concat(prefix, "body", lit(suffix)))
        .withColumn(
            "end", F.sum(length("rendered")).over(cumulative_window) - len(suffix)
        )
        .withColumn("start", col("end") - length("body"))
    )
    loss_span = when(col("role") == trained_role, struct("start", "end"))
    return with_offsets.groupBy(_SECTION_KEYS).agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("end", "rendered")))["rendered"], ""
        ).alias("text"),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def _escape(text: Column) -> Column:
    text = replace(text, lit("\\"), lit("\\\\"))
    for delimiter in (TURN_START, TURN_END):
        text = replace(text, lit(delimiter), lit(delimiter.replace("<", "<\\")))
    return text
