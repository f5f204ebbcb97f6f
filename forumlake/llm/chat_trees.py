"""Chat formatting of reply trees: the best root-to-leaf paths, each as one conversation.

Turns are marked by control strings.  Where a text holds one of its own, an escape keeps it from
being read as a mark, and reading back restores the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.session import new_workspace, shared_root


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around turns.  Each mark's first character may occur in it only once."""

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    #: Control strings of common chat formats, escaped like the marks.
    others: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
    #: Roles whose texts a model is trained to produce.
    learned: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        r"""``\`` becomes ``\-``, and ``\+`` goes behind the first character of each control string."""
        controls = "|".join(re.sub(r"([^\w\s/])", r"\\\1", x) for x in (self.turn_start, self.text_start, self.turn_end, *self.others))
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\-")), rf"(?=(?:{controls}))(.)", r"$1\\+")

    def unescape(self, text: Column) -> Column:
        return F.replace(F.replace(text, F.lit("\\+"), F.lit("")), F.lit("\\-"), F.lit("\\"))


def root_paths(nodes: DataFrame, leaves: DataFrame) -> DataFrame:
    """``(tree, leaf, node, up)``: every node from each leaf (``up`` 0) to its root.

    ``nodes`` has tree, node and parent (null for roots).  Self-joins double the distance known from
    each node to an ancestor, and then double the part of each path that is listed, so that
    their number grows with the logarithm of the depth.  Leaves below a ring have no path.
    """
    shared_root(nodes.sparkSession)
    largest = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    jump = nodes.where("parent is not null").select("tree", "node", F.col("parent").alias("above")).checkpoint()
    jumps = []
    while not jump.isEmpty() and 1 << len(jumps) <= largest:
        jumps.append(jump)
        onward = jump.select("tree", F.col("node").alias("above"), F.col("above").alias("further"))
        jump = jump.join(onward, ["tree", "above"]).select("tree", "node", F.col("further").alias("above")).checkpoint()
    # Whoever has an ancestor further up than there are nodes goes round in a ring.
    paths = leaves.join(jump, ["tree", "node"], "left_anti").select("tree", F.col("node").alias("leaf"), "node", F.lit(0).alias("up"))
    for k, jump in reversed(list(enumerate(jumps))):
        higher = paths.join(jump, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), (F.col("up") + (1 << k)).alias("up"))
        paths = paths.union(higher).checkpoint()
    return paths


def best_paths(nodes: DataFrame, most_paths: int) -> DataFrame:
    """The paths of the ``most_paths`` leaves of each tree whose paths have the highest mean score; ties go to the smaller leaf."""
    parents = nodes.select("tree", F.col("parent").alias("node")).where("node is not null").distinct()
    leaves = nodes.select("tree", "node").join(parents, ["tree", "node"], "left_anti")
    paths = root_paths(nodes.select("tree", "node", "parent"), leaves)
    scored = paths.join(nodes.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    order = Window.partitionBy("tree").orderBy(F.col("score").desc_nulls_last(), "leaf")
    chosen = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_paths)
    return paths.join(chosen.select("tree", "leaf", "rank"), ["tree", "leaf"])


def format_trees(messages: DataFrame, template: ChatTemplate = ChatTemplate(), most_paths: int = 1) -> DataFrame:
    """``(tree, rank, n_turns, formatted, loss_spans)``: one conversation for each chosen path.

    ``messages`` has tree, node (unique in its tree), parent, role, text and score.  ``loss_spans`` are the
    parts of ``formatted`` to learn from, as start and length in characters.  A null role or text is
    empty.  A reply to a missing node starts a conversation; nodes that form a ring are left out
    with what hangs below them.  No messages give no rows.
    """
    paths = best_paths(messages, most_paths)
    folder = new_workspace(messages.sparkSession, "chats")
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    head = F.concat(F.lit(template.turn_start), template.escape(role), F.lit(template.text_start))
    marked = messages.select("tree", "node", role.isin(*template.learned).alias("learned"), head.alias("head"), template.escape(text).alias("body"))
    turns = paths.join(marked, ["tree", "node"])
    length = F.length("head") + F.length("body") + len(template.turn_end)
    before = F.sum(length).over(Window.partitionBy("tree", "leaf").orderBy(F.col("up").desc())) - length
    placed = turns.withColumn("span", F.struct((before + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    turn = F.struct((-F.col("up")).alias("place"), F.concat("head", "body", F.lit(template.turn_end)).alias("turn"), "learned", "span")
    whole = placed.groupBy("tree", "rank").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    whole.select(
        "tree", "rank", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"),
        F.transform(F.filter("turns", lambda x: x["learned"]), lambda x: x["span"]).alias("loss_spans"),
    ).write.parquet(folder)
    return messages.sparkSession.read.parquet(folder)


def read_back(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    pieces = F.filter(F.split(formatted, re.escape(template.turn_end)), lambda x: x != "")
    inner = F.transform(pieces, lambda x: F.substring(x, len(template.turn_start) + 1, 2**31 - 1))

    def turn(x: Column) -> Column:
        parts = F.split(x, re.escape(template.text_start), 2)
        return F.struct(template.unescape(parts[0]).alias("role"), template.unescape(parts[1]).alias("text"))

    return F.transform(inner, turn)


def learned_text(formatted: Column, spans: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The text under the loss mask, unescaped, with nothing between its parts."""
    return F.array_join(F.transform(spans, lambda s: template.unescape(F.substring(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def as_trees(turns: DataFrame) -> DataFrame:
    """Conversations of ``(conv_id, turn, role, text)`` as trees of a single branch, in the order of turns.

    Rows with equal or null turns follow each other by role and text, nulls first; rows with a null conv_id are left out.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.where("conv_id is not null").select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    return numbered.withColumn("parent", F.when(F.col("node") > 1, F.col("node") - 1)).withColumn("score", F.lit(0.0))
