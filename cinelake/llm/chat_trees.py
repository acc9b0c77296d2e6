r"""Reply trees as training conversations, with DataFrame operations only.

A message names the one it replies to, so messages form trees, and each way from a root to a
leaf is a conversation.  Self-joins double the distance that each message sees upward: first
its parent, then the parent's parent, then four up.  They give every leaf the sum of the
scores on its way; the best leaves of each tree are chosen, and the same links, largest
first, list the messages on their ways.  A tree of depth d takes about log2(d) joins each way.

A conversation is written as turns ``<|im_start|>role``, a line feed, the text and
``<|im_end|>`` with a line feed.  Where a text holds something that reads like a control
string (``<|``, ``<s>``, ``[INST]`` and so on), a backslash goes behind its first character,
also if backslashes are there already; taking one away restores the text.

Null texts and roles are empty.  A message whose parent is missing is a root.  Messages on a
cycle have no root and are left out.  Of messages with the same id in a tree one is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import Scratch
from cinelake.sources.landing import read_landed

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"

_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _role_line(role: Column) -> Column:
    role = F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    return escape(role)


def _role_of(line: Column) -> Column:
    return F.replace(F.replace(unescape(line), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def root_to_leaf_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages of the ``branches`` best ways of each tree, by mean score.

    ``messages`` has tree_id, message_id, parent_id and score.  Returns tree_id, leaf_id,
    branch (1 for the best; ties go to the smaller leaf id), turn (0 for the root) and
    message_id.
    """
    scratch = Scratch(messages.sparkSession, "reply-trees")
    tree = F.coalesce(F.concat(F.lit("="), F.col("tree_id").cast("string")), F.lit(""))
    nodes = messages.select(
        "tree_id", tree.alias("tree"), F.col("message_id").alias("node"), F.col("parent_id").alias("up"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("sum"), F.lit(1).cast("long").alias("n"),
    ).dropDuplicates(["tree", "node"])
    nodes = scratch.save(nodes, "nodes")
    known = nodes.select("tree", F.col("node").alias("up"), F.lit(True).alias("known"))
    level = nodes.drop("tree_id").join(known, ["tree", "up"], "left")
    level = level.select("tree", "node", F.when(F.col("known"), F.col("up")).alias("up"), "sum", "n")
    levels = [scratch.save(level, "up-0")]
    open_, total = levels[0].where("up is not null").count(), nodes.count()
    # Messages that have reached their root are done; each step joins the others only.
    done = levels[0].where("up is null")
    while open_ and 1 << len(levels) <= 2 * total:
        level = levels[-1].where("up is not null")
        above = done.unionByName(level).select(
            "tree", F.col("node").alias("up"), F.col("up").alias("up2"), F.col("sum").alias("s2"), F.col("n").alias("n2")
        )
        joined = level.join(above, ["tree", "up"], "left").select(
            "tree", "node", F.col("up2").alias("up"),
            (F.col("sum") + F.coalesce("s2", F.lit(0.0))).alias("sum"), (F.col("n") + F.coalesce("n2", F.lit(0))).alias("n"),
        )
        levels.append(scratch.save(joined, f"up-{len(levels)}"))
        done = done.unionByName(levels[-1].where("up is null"))
        open_ = levels[-1].where("up is not null").count()

    parents = levels[0].where("up is not null").select("tree", F.col("up").alias("node")).distinct()
    leaves = done.join(parents, ["tree", "node"], "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("sum") / F.col("n")), "node")
    chosen = leaves.withColumn("branch", F.row_number().over(best)).where(F.col("branch") <= branches)
    path = chosen.select("tree", F.col("node").alias("leaf_id"), "branch", (F.col("n") - 1).alias("turn"), "node")
    for k in range(len(levels) - 1, -1, -1):
        links = levels[k].where("up is not null").select("tree", "node", "up")
        above = path.join(links, ["tree", "node"])
        above = above.select("tree", "leaf_id", "branch", (F.col("turn") - (1 << k)).alias("turn"), F.col("up").alias("node"))
        path = scratch.save(path.unionByName(above), f"path-{k}")
    names = nodes.select("tree", "tree_id", "node")
    return path.join(names, ["tree", "node"]).select("tree_id", "leaf_id", "branch", "turn", F.col("node").alias("message_id"))


def format_conversations(turns: DataFrame, *keys: str) -> DataFrame:
    """One ``formatted`` text per conversation from its turns (``keys``, turn, role, text).

    ``loss_spans`` lists start and length, in code points, of the texts to learn from.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), _role_line(role), F.lit("\n"))
    pieces = turns.select(*keys, "turn", head.alias("head"), escape(text).alias("body"), (role == LEARNED_ROLE).alias("learned"))
    # Running sums give each turn its place, so that time grows with the number of turns.
    before = Window.partitionBy(*keys).orderBy("turn", "head", "body", "learned").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.length("head") + F.length("body") + len(END)).over(before), F.lit(0))
    piece = F.struct(at.alias("at"), "head", "body", "learned")
    pieces = pieces.select(*keys, piece.alias("piece")).groupBy(*keys).agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    spans = F.transform(F.filter("pieces", lambda p: p["learned"]), lambda p: F.struct(
        (p["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).cast("long").alias("length")
    ))
    whole = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    return pieces.select(*keys, whole.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    parts = F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))

    def turn(part: Column) -> Column:
        head = F.substring_index(part, "\n", 1)
        return F.struct(
            _role_of(F.substring(head, F.lit(len(START) + 1), F.length(head))).alias("role"),
            unescape(F.substring(part, F.length(head) + 2, F.length(part))).alias("text"),
        )

    return F.transform(parts, turn)


def as_reply_trees(turns: DataFrame) -> DataFrame:
    """A log of conversations (conv_id, turn, role, text) as messages that reply to the one before."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.select(
        F.col("conv_id").alias("tree_id"), number.alias("message_id"),
        F.when(number > 1, number - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text",
    )


def conversations_of_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of each reply tree, formatted: tree_id, leaf_id, branch, formatted, loss_spans."""
    messages = Scratch(messages.sparkSession, "messages").save(messages, "messages")
    paths = root_to_leaf_paths(messages, branches)
    texts = messages.select(F.col("tree_id").alias("t"), F.col("message_id").alias("m"), "role", "text")
    texts = texts.dropDuplicates(["t", "m"])
    same = (paths["message_id"] == texts["m"]) & paths["tree_id"].eqNullSafe(texts["t"])
    return format_conversations(paths.join(texts, same).drop("t", "m"), "tree_id", "leaf_id", "branch")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation of the conversations table in the template."""
    return conversations_of_trees(as_reply_trees(read_landed(spark, folder, "conversations")))
