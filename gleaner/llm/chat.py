"""Chat formatting: folds a log of conversation events into final messages and renders training texts.

The log has one row per event: ``conversation``, ``message`` (place of the message in its conversation),
``seq`` (order of the events), ``kind``, ``role`` and ``text``.

- ``delta`` adds its text to the message; an unknown or null kind counts as a delta;
- ``edit`` replaces the message's whole text by its own;
- ``regenerate`` drops the text so far; its own text, if any, starts the new version.

An event that was delivered twice (all columns equal) is applied once. Null texts and roles are empty;
events without ``seq`` come last. A message takes the last role that its events name. Messages without a
place come first. An empty log gives an empty table; other columns of the log are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<|turn|>", "<|end|>\n"

# Control strings that texts may hold, the escape sign first. Each is written as a backslash and its place in
# this list, so that no text can open or close a turn here or in the other templates whose marks are listed.
CONTROL = ["\\", "<|", "[INST]", "[/INST]", "<s>", "</s>", "<<SYS>>", "<</SYS>>"]
NEWLINE_IN_ROLE = "\\n"


def escape(text: Column) -> Column:
    for i, control in enumerate(CONTROL):
        text = F.replace(text, F.lit(control), F.lit(f"\\{i}"))
    return text


def unescape(text: Column) -> Column:
    for i in reversed(range(len(CONTROL))):
        text = F.replace(text, F.lit(f"\\{i}"), F.lit(CONTROL[i]))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of every conversation: ``conversation``, ``message``, ``role``, ``text``.

    Events are gathered by message, not by conversation, so that a long conversation spreads over tasks.
    """
    restarts = F.coalesce(F.col("kind").isin("edit", "regenerate"), F.lit(False))
    step = F.struct(
        F.coalesce(F.col("seq").cast("long"), F.lit((1 << 63) - 1)).alias("seq"), (~restarts).alias("goes_on"), "role", F.coalesce("text", F.lit("")).alias("text")
    )
    messages = events.groupBy("conversation", "message").agg(F.array_sort(F.collect_set(step)).alias("steps"))
    last_restart = F.array_position(F.reverse(F.transform("steps", lambda s: ~s.goes_on)), F.lit(True))
    valid = F.when(last_restart > 0, F.slice("steps", -last_restart.cast("int"), last_restart.cast("int"))).otherwise(F.col("steps"))
    named = F.filter(F.transform("steps", lambda s: s.role), lambda r: r.isNotNull())
    return messages.select(
        "conversation",
        "message",
        F.coalesce(F.try_element_at(named, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(valid, lambda s: s.text), "").alias("text"),
    )


def render(messages: DataFrame, learn_from: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One training text per conversation: ``conversation``, ``formatted``, ``loss_spans``.

    A span (turn, start, length) marks text to learn from: that of the roles in ``learn_from``, without the
    turn's marks. ``start`` counts code points from the beginning of its turn, so that spans stay valid when
    turns are cut off or conversations are joined. A conversation becomes one row, whatever its length.
    """
    turns = messages.select(
        "conversation",
        F.struct(
            "message",
            F.concat(F.lit(TURN), F.replace(escape(F.col("role")), F.lit("\n"), F.lit(NEWLINE_IN_ROLE)), F.lit("\n")).alias("head"),
            escape(F.col("text")).alias("body"),
            F.col("role").isin(*learn_from).alias("learn"),
        ).alias("turn"),
    )
    spans = F.transform(
        "turns", lambda t, i: F.struct(i.alias("turn"), F.length(t["head"]).alias("start"), F.length(t["body"]).alias("length"), t["learn"].alias("learn"))
    )
    return turns.groupBy("conversation").agg(F.array_sort(F.collect_list("turn")).alias("turns")).select(
        "conversation",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learn"]), lambda s: F.struct(s["turn"], s["start"], s["length"])).alias("loss_spans"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Adds ``turns`` (role and text of each turn) and ``loss_texts`` (the text under each span), unescaped."""
    ends = F.split("formatted", END.replace("|", "\\|"), -1)
    texts = F.transform("loss_spans", lambda s: unescape(F.substr(F.get("_pieces", s["turn"]), s["start"] + 1, s["length"])))

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, "\n", 1)
        role = F.replace(F.substr(head, F.lit(len(TURN) + 1)), F.lit(NEWLINE_IN_ROLE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(F.substr(piece, F.length(head) + 2)).alias("text"))

    pieces = formatted.withColumn("_pieces", F.slice(ends, 1, F.size(ends) - 1))
    return pieces.withColumns({"turns": F.transform("_pieces", turn), "loss_texts": texts}).drop("_pieces")


def format_conversations(events: DataFrame) -> DataFrame:
    """Training texts with their loss spans from an event log."""
    return render(fold_events(events))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Formats a log and sums up what a reader gets back from the formatted texts, one row per conversation.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` and ``loss_chars`` the
    texts under the loss spans, joined without anything between them.
    """
    back = read_back(format_conversations(events))
    loss = F.array_join("loss_texts", "")
    return back.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
