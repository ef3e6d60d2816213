"""Reply trees as conversations for training chat models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sunledger.llm.storage import stored

HEAD, HEAD_END, TURN_END = "<|", "|>\n", "</s>\n"
# Strings that steer chat models: <|...|> markers, <s>, </s>, [INST] and [/INST].
# Each pattern finds the first character of one; the rest may follow after backslashes.
CONTROL = r"(<(?=\\*(?:\||/?s>))|\|(?=\\*>)|\[(?=\\*/?INST\]))"
ESCAPED = r"(<(?=\\+(?:\||/?s>))|\|(?=\\+>)|\[(?=\\+/?INST\]))\\"


def escaped(text: Column) -> Column:
    """Put a backslash into every control string, and one more into those that have some already."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of every reply tree.

    ``messages`` has tree_id, message_id, parent_id (null for a root), score,
    role and text.  Self-joins double the distance that each message looks up
    its tree, so a thread of a million replies takes twenty of them.  A branch
    scores the mean of its messages; null scores count as 0.  Of each tree the
    ``branches`` best leaves are taken, of equal ones the smallest id.

    Returns tree_id, branch (from 1, the best), position (from 0, the root),
    role and text.  A message whose parent is missing is a root.  Messages
    without tree_id or message_id, and replies in a circle, have no place in a
    tree and are left out.  A message id that repeats in a tree counts once.
    """
    key = ["tree_id", "message_id"]
    nodes = stored(messages.dropna(subset=key).groupBy(*key).agg(
        F.min(F.struct("parent_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"), "role", "text")).alias("m"))
        .select(*key, "m.*"), "messages")
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.col("message_id").alias("up"))
    jumps = stored(nodes.join(parents, ["tree_id", "parent_id"], "left")
                   .select(*key, "up", F.col("score").alias("total"), F.lit(1).cast("long").alias("depth")), "reply-jumps")
    steps = []
    for _ in range(nodes.count().bit_length() + 1):
        if jumps.filter("up is not null").isEmpty():
            break
        steps.append(jumps.filter("up is not null").select(*key, "up"))
        further = jumps.select("tree_id", F.col("message_id").alias("up"), F.col("up").alias("next"),
                               F.col("total").alias("more"), F.col("depth").alias("deeper"))
        # Messages that have reached their root take no part any more.
        jumped = jumps.filter("up is not null").join(further, ["tree_id", "up"]).select(
            *key, F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("deeper")).alias("depth"))
        jumps = stored(jumps.filter("up is null").unionByName(jumped), "reply-jumps")

    leaves = jumps.filter("up is null").join(
        nodes.select("tree_id", F.col("parent_id").alias("message_id")).distinct(), key, "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message_id")
    paths = (leaves.withColumn("branch", F.row_number().over(order)).filter(F.col("branch") <= branches)
             .select(*key, "branch", (F.col("depth") - 1).alias("position")))
    for step in range(len(steps) - 1, -1, -1):
        above = paths.join(steps[step], key).select("tree_id", F.col("up").alias("message_id"), "branch",
                                                    (F.col("position") - (1 << step)).alias("position"))
        paths = stored(paths.unionByName(above), "reply-paths")
    return paths.join(nodes, key).select("tree_id", "branch", "position", "role", "text")


def format_conversations(paths: DataFrame) -> DataFrame:
    """Write each path of ``best_paths`` as one string, with what a model is to learn from.

    A turn is ``<|role|>``, a line end, its text and ``</s>`` with a line end.
    Control strings in roles and texts are escaped, and ``read_turns`` gives
    the originals back.  ``loss_spans`` holds start and length, in code
    points, of each assistant text.  Null roles and texts are empty.
    """
    path = ["tree_id", "branch"]
    text, head = escaped(F.col("text")), F.concat(F.lit(HEAD), escaped(F.col("role")), F.lit(HEAD_END))
    turns = paths.select(*path, "position", head.alias("head"), text.alias("text"), "role")
    turn = F.concat("head", "text", F.lit(TURN_END))
    before = Window.partitionBy(*path).orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length(turn)).over(before), F.lit(0)) + F.length("head")
    learnt = F.when(F.col("role") == "assistant", F.struct(start.alias("start"), F.length("text").cast("long").alias("length")))
    placed = turns.select(*path, F.struct("position", turn.alias("turn"), learnt.alias("span")).alias("turn"))
    return (placed.groupBy(*path).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select(*path, F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    def turn(part: Column) -> Column:
        role, text = (F.regexp_extract(part, r"(?s)^<\|(.*?)\|>\n(.*)$", i) for i in (1, 2))
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"))

    parts = F.split(formatted, TURN_END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text that a model learns from, as it was before escaping."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(
        F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations (conv_id, turn, role, text) as reply trees in which each turn answers the one before.

    Turns without a number come first, equal ones by role and text.  The
    tree_id holds the conv_id as its only field, so that the turns without
    conv_id make a tree too.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return conversations.select(F.struct("conv_id").alias("tree_id"), number.alias("message_id"),
                                F.when(number > 1, number - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text")
