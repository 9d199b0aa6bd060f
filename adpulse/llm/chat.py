"""Conversations from reply trees, as training text with a loss mask.

A thread may branch: several replies answer one message. Self-joins that double the
distance to each message's ancestor find every branch's root and total score in as many
steps as the depth has binary digits. The best branches are walked back the same way, and
each becomes one conversation.

Template: each turn is ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a
newline. Inside texts a ``<|`` gets an exclamation mark between its two characters, and
one that already looks so gets one more, so control strings can't be forged and reading
back gives the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.llm.work import checkpointed, written

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(!*)\|", r"<!$1|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<!(!*)\|", r"<$1|")


def _role_line(role: Column) -> Column:
    return F.replace(F.replace(escaped(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role_read(line: Column) -> Column:
    parts = F.transform(F.split(line, r"\\\\"), lambda x: F.replace(x, F.lit("\\n"), F.lit("\n")))
    return unescaped(F.array_join(parts, "\\"))


def _circle_starts(replies: DataFrame, on_circle: DataFrame, longest: int) -> DataFrame:
    """(node): the smallest message of each circle of replies. ``replies`` has node and up, its parent."""
    ring = checkpointed(replies.join(on_circle, "node", "left_semi").select("node", "up", F.least("node", "up").alias("first")))
    steps = 1
    while steps < longest:
        above = ring.select(F.col("node").alias("up"), F.col("up").alias("_up"), F.col("first").alias("_first"))
        ring = checkpointed(ring.join(above, "up").select("node", F.col("_up").alias("up"), F.least("first", "_first").alias("first")))
        steps *= 2
    return ring.where("node <=> first").select("node")


def best_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(node, branch, position): the ``branches`` best root-to-leaf paths of each conversation, message by message.

    ``messages`` has node (conv_id, message_id), parent (the same, or null) and score. A path's
    score is the sum of its messages'; of equal ones the path with the smaller last message is
    better. A message whose parent is missing starts a path of its own, and so does the smallest
    of messages that answer each other in a circle.
    """
    known = messages.select(F.col("node").alias("up"))
    step = messages.withColumnRenamed("parent", "up").join(known, "up", "left_semi").select("node", "up")
    # up is the ancestor 2^n messages above after n steps; total and depth cover the messages below it.
    # A message that has reached its root leaves the loop, so few long threads cost few rows.
    now = checkpointed(messages.select("node", F.col("score").alias("total"), F.lit(1).alias("depth")).join(step, "node", "left"))
    reached, jumps = now.where("up is null"), [now.where("up is not null")]
    longest = messages.groupBy("node.conv_id").count().agg(F.max("count")).first()[0] or 0
    while not jumps[-1].isEmpty():
        if 2 ** (len(jumps) - 1) >= longest:
            # No path has so many steps, so what lies above these messages is a circle.
            starts = _circle_starts(jumps[0].select("node", "up"), jumps[-1].select(F.col("up").alias("node")).distinct(), longest)
            cut = messages.join(starts.withColumn("_start", F.lit(True)), "node", "left")
            return best_branches(checkpointed(cut.withColumn("parent", F.when(F.col("_start").isNull(), F.col("parent"))).drop("_start")), branches)
        above = reached.unionByName(jumps[-1]).select(
            F.col("node").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("depth").alias("_depth"))
        now = checkpointed(jumps[-1].join(above, "up").select(
            "node", (F.col("total") + F.col("_total")).alias("total"), (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_up").alias("up")))
        reached = reached.unionByName(now.where("up is null"))
        jumps.append(now.where("up is not null"))
    answered = jumps[0].select(F.col("up").alias("node"))
    leaves = reached.join(answered, "node", "left_anti")
    rank = F.row_number().over(Window.partitionBy("node.conv_id").orderBy(F.desc("total"), "node"))
    path = leaves.withColumn("branch", rank).where(F.col("branch") <= branches).select("node", "branch")
    for jump in reversed(jumps[:-1]):
        path = path.join(jump.select("node", "up"), "node", "left").select("branch", F.explode(F.array_compact(F.array("node", "up"))).alias("node"))
    return path.join(reached.select("node", F.col("depth").alias("position")), "node")


def format_threads(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(conv_id, branch, text, loss_spans): the best branches of each reply tree, each as one conversation.

    ``messages`` has conv_id, message_id, parent_id (null: none), role, text and score. Ids may
    come in any order. Null roles and texts are empty, null scores 0; of rows that share a
    message_id the smallest stays, and rows without one go. loss_spans lists what is trained on, the
    assistant's texts, as (turn, start, length) in code points from the turn's start. A conversation
    is one value, so it must fit in one row.
    """
    message = F.struct("parent_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    rows = written(messages.where("message_id is not null").groupBy("conv_id", "message_id").agg(F.min(message).alias("m"))
                   .select(F.struct("conv_id", "message_id").alias("node"),
                           F.when(F.col("m.parent_id").isNotNull(), F.struct("conv_id", F.col("m.parent_id").alias("message_id"))).alias("parent"),
                           "m.role", "m.text", "m.score"), "messages")
    chosen = best_branches(rows.drop("role", "text"), branches).join(rows.select("node", "role", "text"), "node")

    line, text = _role_line(F.col("role")), escaped(F.col("text"))
    turn = F.struct("position", F.concat(F.lit(TURN_START), line, F.lit("\n"), text, F.lit(f"{TURN_END}\n")).alias("text"),
                    (F.char_length(line) + len(TURN_START) + 1).alias("start"), F.char_length(text).alias("length"),
                    (F.col("role") == TRAINED_ROLE).alias("trained"))
    turns = chosen.groupBy("node.conv_id", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    trained = F.filter("turns", lambda t: t["trained"])
    spans = F.transform(trained, lambda t: F.struct((t["position"] - 1).alias("turn"), t["start"].alias("start"), t["length"].alias("length")))
    return turns.select("conv_id", "branch", F.array_join("turns.text", "").alias("text"), spans.alias("loss_spans"))


def read_threads(formatted: DataFrame) -> DataFrame:
    """``formatted`` read back: conv_id, branch, text, turns (role, text) and trained (texts under the loss mask)."""
    # Every turn starts with TURN_START, so the first part is empty.
    raw = F.slice(F.split("text", r"<\|im_start\|>"), 2, (1 << 31) - 1)
    body = lambda t: F.substring(t, F.instr(t, "\n") + 1, F.char_length(t) - F.instr(t, "\n") - len(TURN_END) - 1)
    turn = lambda t: F.struct(_role_read(F.substring_index(t, "\n", 1)).alias("role"), unescaped(body(t)).alias("text"))
    under = lambda s: unescaped(F.substring(F.get("_raw", s["turn"]), s["start"] - len(TURN_START) + 1, s["length"]))
    return formatted.withColumn("_raw", raw).select(
        "conv_id", "branch", "text", F.transform("_raw", turn).alias("turns"), F.transform("loss_spans", under).alias("trained"))


def thread_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, to compare with their source: turns, trained text and size."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return read_threads(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(turns).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"), digest(trained).alias("loss_sha256"),
        F.char_length("text").cast("long").alias("formatted_chars"))
