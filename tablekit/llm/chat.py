"""Reply trees as training conversations.

Every path from a first message to a message without replies is one possible
conversation. Paths are found by self-joins that double the distance climbed
each time, so a tree of depth 100 takes seven of them. The best paths of each
tree are then written in a chat template with markers around every turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.windows import top_n_per_group
from ..session import materialize_shared

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Keep control strings in a text from acting as such: each ``<|`` gets a
    backslash inside, and one more if it has some already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    for char, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(char), F.lit(code))
    return role


def _unescape_role(role: Column) -> Column:
    for char, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(char))
    return role


def reply_paths(messages: DataFrame) -> DataFrame:
    """``(leaf, node, up)``: every message on the way from each message without
    replies to its first message, ``up`` steps above.

    ``messages`` has ``message_id`` and ``parent_id``. A parent that is not in
    the table counts as none. Replies that lead back to themselves are an error.
    """
    nodes = materialize_shared(messages.select(F.col("message_id").alias("node"), "parent_id")
                               .where("node is not null").distinct(), "messages")
    jump = nodes.join(nodes.select(F.col("node").alias("parent")).distinct(), F.col("parent_id") == F.col("parent")).select(
        "node", F.col("parent").alias("above"))
    jump = materialize_shared(jump, "replies")
    leaves = nodes.select("node").distinct().join(jump.select(F.col("above").alias("node")), "node", "left_anti")
    paths = materialize_shared(leaves.select(F.col("node").alias("leaf"), "node", F.lit(0).cast("bigint").alias("up")), "paths")
    step, size = 1, nodes.count()
    while True:
        higher = materialize_shared(paths.join(jump, "node").select(
            "leaf", F.col("above").alias("node"), (F.col("up") + step).alias("up")), "paths")
        if higher.isEmpty():
            return paths
        if step > size:
            raise ValueError("some replies lead back to themselves")
        paths = paths.union(higher)
        onward = jump.select(F.col("node").alias("above"), F.col("above").alias("next"))
        jump = materialize_shared(jump.join(onward, "above").select("node", F.col("next").alias("above")), "replies")
        step *= 2


def format_reply_trees(messages: DataFrame, best: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """``(tree_id, leaf, path_score, formatted, loss_spans)``: a conversation for
    each path of ``messages (tree_id, message_id, parent_id, role, text, score)``.

    ``path_score`` is the mean score of a path's messages, NULL counting as 0;
    with ``best`` only so many paths of each tree stay, ties going to the smaller
    leaf. ``loss_spans`` has start and length, in code points of ``formatted``,
    of the text of each ``learn_from`` turn. NULL roles and texts count as
    empty. Ids must be unique and comparable; rows with a NULL id are left out.
    Other columns are not read. An empty table gives no rows.
    """
    turn = F.struct("up", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    paths = reply_paths(messages).join(messages.withColumnRenamed("message_id", "node"), "node").groupBy("leaf").agg(
        F.first("tree_id").alias("tree_id"), F.avg(F.coalesce("score", F.lit(0.0))).alias("path_score"),
        F.sort_array(F.collect_list(turn), asc=False).alias("turns"))
    if best is not None:
        paths = top_n_per_group(paths, ["tree_id"], [F.col("path_score").desc(), F.col("leaf")], best)

    # the head and the text of each turn; a span starts after all heads, texts and ends before it
    parts = paths.withColumn("parts", F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(START), _escape_role(t.role), F.lit("\n")).alias("head"), escape(t.text).alias("text"),
        (t.role == learn_from).alias("learn"))))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["head"])
        span = F.struct(start.alias("start"), F.length(part["text"]).alias("length"))
        return F.struct((start + F.length(part["text"]) + len(END)).alias("at"),
                        F.when(part["learn"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return parts.select(
        "tree_id", "leaf", "path_score",
        F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.text, F.lit(END))), "").alias("formatted"),
        F.aggregate("parts", none, add, lambda state: state["spans"]).alias("loss_spans"))


def parse_turns(formatted: Column) -> Column:
    """The ``(role, text)`` of each turn, as they were before formatting."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    bare = F.transform(turns, lambda t: F.substr(t, F.lit(len(START) + 1)))
    return F.transform(bare, lambda t: F.struct(
        _unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1)).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """The text under the loss spans, as it was before formatting."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(F.substr(formatted, s.start + 1, s.length))), "")
