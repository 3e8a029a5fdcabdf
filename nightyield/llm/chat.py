"""Convert reply trees into training conversations, with a loss mask over the assistant's messages.

Paths are found by pointer jumping, using self-joins on a narrow table of ids. A tree of depth *d* takes about
log2(*d*) joins in each direction, and row size is independent of depth. Texts are shuffled only for formatting.

A turn is formatted as ``<|role|>``, a newline, the text, ``</turn>`` and a newline. The characters ``&``, ``<`` and
``>`` are XML-escaped in roles and texts, so message content can never open or close a turn.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    inline,
    isnull,
    lag,
    length,
    lit,
    nanvl,
    replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from nightyield.llm.frames import materialise
from nightyield.llm.spans import extract_span_texts, let, span
from nightyield.operators.relational import broadcast_if_small, salted_join

ASSISTANT = "assistant"

_OPEN, _SAYS, _CLOSE = "<|", "|>\n", "</turn>\n"
_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Run ``select_best_paths``, then ``format_paths``. ``messages`` must have the columns that both require."""
    return format_paths(messages, select_best_paths(messages, branches))


def format_transcripts(turns: DataFrame) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text``, treating each as a reply to the previous row.

    Every row becomes a turn, including duplicates. Null turns sort last, and rows with the same turn are ordered by
    role and then by text hash. Long texts are not truncated, and empty input gives an empty result.
    """
    sort_keys = [
        isnull("turn").alias("unplaced"),
        "turn",
        "role",
        xxhash64("text").alias("text_hash"),
    ]
    messages = turns.select(
        "conv_id", struct(*sort_keys).alias("message_id"), "role", "text"
    )
    previous_id = lag("message_id").over(
        Window.partitionBy("conv_id").orderBy("message_id")
    )
    links = (
        messages.select("conv_id", "message_id")
        .distinct()
        .withColumn("parent_id", previous_id)
    )
    return format_paths(
        messages, select_best_paths(links.withColumn("score", lit(0.0)))
    )


def select_best_paths(links: DataFrame, branches: int = 1) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` root-to-leaf paths, ranked by mean score.

    ``links`` has ``conv_id``, ``message_id``, ``parent_id`` and ``score``. The result has ``conv_id``,
    ``message_id``, its zero-based ``depth``, and the path's zero-based ``branch`` and ``branch_score``.

    A message whose parent is null, missing or itself is a root. Messages in or below a cycle, or with a null id,
    are excluded. A null ``conv_id`` is treated as a regular key. A null or NaN score counts as 0, and ties go to the
    longer path and then the smaller leaf id. Rows with the same id are deduplicated into one message, using their
    maximum score and minimum parent id.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    parent = when(col("parent_id") != col("message_id"), _node_key("parent_id"))
    valid_links = links.filter(col("message_id").isNotNull())
    # Each message also emits a marker row with no score, which flags its parent as a non-leaf.
    node_rows = valid_links.select(
        _node_key("message_id").alias("node"),
        parent.alias("parent"),
        score.alias("score"),
    )
    node_rows = node_rows.unionByName(
        valid_links.select(parent.alias("node")).dropna(), allowMissingColumns=True
    )
    nodes = node_rows.groupBy("node").agg(
        (count("score") == count("*")).alias("is_leaf"),
        F.min("parent").alias("ancestor"),
        F.max("score").alias("total"),
    )
    leaves, jump_tables = _resolve_ancestors(
        materialise(nodes.filter(col("total").isNotNull()).withColumn("turns", lit(1)))
    )

    num_turns = col("turns")
    leaves = leaves.select(
        "node",
        (num_turns - 1).alias("depth"),
        (col("total") / num_turns).alias("branch_score"),
    )
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        desc("branch_score"), desc("depth"), "node"
    )
    top_leaves = leaves.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= branches
    )

    # Rebuild the paths, longest jump first. Each level adds the messages halfway between those already found.
    path_nodes = materialise(top_leaves)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestors = path_nodes.filter(col("depth") >= 1 << level).join(
            jump_table.select("node", "ancestor"), "node"
        )
        ancestors = ancestors.withColumns(
            {"node": col("ancestor"), "depth": col("depth") - (1 << level)}
        ).drop("ancestor")
        path_nodes = path_nodes.unionByName(materialise(ancestors))
    return path_nodes.select(
        "node.*", "depth", (col("rank") - 1).alias("branch"), "branch_score"
    )


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """Return one row per path with ``conv_id``, ``branch``, ``branch_score``, ``formatted`` and ``loss_spans``.

    ``messages`` has ``conv_id``, ``message_id``, ``role`` and ``text``; extra columns are ignored. A null role or
    text becomes an empty string. Rows with the same id each become a turn, ordered by role and text. The loss spans
    cover the assistant's texts, excluding the turn delimiters.
    """
    role, text = (
        _escape(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in ("role", "text")
    )
    escaped = messages.select(_node_key("message_id").alias("node"), role, text)
    path_nodes = paths.select(
        _node_key("message_id").alias("node"),
        struct("branch", "branch_score", "depth").alias("use"),
    )
    # Drop messages outside the selected paths before repartitioning, so a task receives only what it will output.
    unused_nodes = materialise(
        escaped.select("node").distinct().join(path_nodes, "node", "left_anti")
    )
    combined = escaped.join(
        broadcast_if_small(unused_nodes), "node", "left_anti"
    ).unionByName(path_nodes, allowMissingColumns=True)
    combined = combined.select("node.*", "role", "text", "use").repartition("conv_id")
    turns = combined.withColumn(
        "uses", collect_list("use").over(Window.partitionBy("conv_id", "message_id"))
    )
    turns = turns.filter(col("use").isNull()).select(
        "conv_id", "role", "text", inline("uses")
    )

    turns = turns.withColumn(
        "turn", concat(lit(_OPEN), "role", lit(_SAYS), "text", lit(_CLOSE))
    )
    turn_window = Window.partitionBy("conv_id", "branch").orderBy(
        "depth", "role", "text"
    )
    cumulative_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turns = turns.withColumn(
        "end", (F.sum(length("turn")).over(cumulative_window) - len(_CLOSE)).cast("int")
    )
    loss_span = when(
        col("role") == ASSISTANT, span(col("end") - length("text"), col("end"))
    )
    return turns.groupBy("conv_id", "branch", "branch_score").agg(
        array_join(sort_array(collect_list(struct("end", "turn"))).turn, "").alias(
            "formatted"
        ),
        sort_array(collect_list(loss_span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the unescaped ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role_and_text = split(substr(turn, lit(len(_OPEN) + 1)), rf"\Q{_SAYS}\E", 2)
        return let(
            role_and_text,
            lambda x: struct(
                _unescape(x[0]).alias("role"), _unescape(x[1]).alias("text")
            ),
        )

    return transform(array_remove(split(formatted, rf"\Q{_CLOSE}\E"), ""), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask."""
    return transform(extract_span_texts(formatted, loss_spans), _unescape)


def _node_key(id_column: str) -> Column:
    return struct("conv_id", col(id_column).alias("message_id"))


def _resolve_ancestors(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each leaf's root-to-leaf ``turns`` and ``total`` score, and tables of ancestors 1, 2, 4, ... levels up.

    A node that has reached its root is retained only while another node references it, so shallow trees are not
    reprocessed in the extra iterations that a few deep trees need.
    """
    leaves, jump_tables, previous_count = [], [], None
    while True:
        resolved = nodes.filter(col("ancestor").isNull())
        unresolved = nodes.filter(col("ancestor").isNotNull())
        leaves.append(resolved.filter(col("is_leaf")))
        # Every iteration resolves at least one node, unless only cycles remain.
        if (unresolved_count := unresolved.count()) in (0, previous_count):
            return reduce(DataFrame.unionByName, leaves), jump_tables
        jump_tables.append(unresolved)

        ancestor_counts = unresolved.groupBy("ancestor").count()
        ancestors = nodes.select(
            col("node").alias("ancestor"), struct("*").alias("above")
        )
        advanced = salted_join(
            unresolved, ancestors, ["ancestor"], "left", sizes=ancestor_counts
        ).select(
            "node",
            "is_leaf",
            "above.ancestor",
            (col("total") + coalesce("above.total", lit(0))).alias("total"),
            (col("turns") + coalesce("above.turns", lit(0))).alias("turns"),
        )
        referenced = resolved.join(
            ancestor_counts.select(col("ancestor").alias("node")), "node", "left_semi"
        )
        nodes = materialise(advanced.unionByName(referenced))
        previous_count = unresolved_count


def _escape(text: Column) -> Column:
    return reduce(
        lambda acc, char: replace(acc, lit(char), lit(_ESCAPES[char])), _ESCAPES, text
    )


def _unescape(text: Column) -> Column:
    return reduce(
        lambda acc, char: replace(acc, lit(_ESCAPES[char]), lit(char)),
        reversed(_ESCAPES),
        text,
    )
