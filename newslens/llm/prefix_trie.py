"""Build a prefix trie over conversation turns and count the training tokens saved by prefix sharing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.centroids import subtree_totals
from newslens.llm.turns import distinct_conversation_ids, turn_digest, normalize_turns
from newslens.operators.ordering import with_running_total
from newslens.operators.skew import HotKeys
from newslens.sources.scratch import materialize

# A node ID is the sum of the 28-digit hashes of each (turn, depth) pair in its prefix.
_NODE, _HALF_HASH = "decimal(38, 0)", 10**14
_SUBTREE_TOTAL_COLUMNS = ("n_leaves", "saved_tokens")


@dataclass(frozen=True)
class PrefixTrie:
    """Result of `build_prefix_trie`.

    `nodes` has one row per distinct prefix, keyed by `node` or by (`conv_id`, `depth`):
    - conv_id, parent_conv_id: smallest conversation ID in the node and its parent (root: null).
    - n_convs, n_children: number of conversations with this prefix, and number of child nodes.
    - n_leaves: number of leaves in the subtree, which includes the node itself.
    - saved_tokens: sum over the subtree of each node's tokens times (n_convs - 1).

    `paths` has (conv_id, depth, node) for every prefix of every conversation, starting at depth 0.
    """

    nodes: DataFrame
    paths: DataFrame
    _turns: DataFrame

    def ends(self) -> DataFrame:
        """Return (conv_id, node) for each conversation's terminal node, which duplicates share."""
        return self.paths.groupBy("conv_id").agg(
            F.max_by("node", "depth").alias("node")
        )

    def texts(self) -> DataFrame:
        """Return the prefix-deduplicated corpus: (conv_id, depth, role, text) per non-root node."""
        last_turns = self.nodes.filter("depth > 0").select("conv_id", "depth", "digest")
        join_keys = ["conv_id", "digest"]
        turn_texts = self._turns.select(*join_keys, "role", "text").dropDuplicates(
            join_keys
        )
        return (
            HotKeys.of(last_turns, join_keys)
            .join(last_turns, turn_texts)
            .drop("digest")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
) -> PrefixTrie:
    """Build the prefix trie of `turns` (conv_id, turn, role, text), with totals for every subtree.

    A node at depth d is a distinct prefix of d turns, compared by a 93-bit hash of roles and texts.
    It contains the conversations that start with that prefix. The root has no text and contains
    all conversations, including those listed only in `conversations`. `tokens` gives the size of a
    turn's `text` and defaults to its length in code points. Text is never shuffled.

    Turns are ordered by `turn` (nulls first), then by `turn_digest`. A duplicate row counts as an
    additional turn. A null role or text is treated as empty. Rows with a null `conv_id` are
    excluded, and other columns are ignored regardless of name. If there are no conversations, the
    trie has no nodes, not even a root.
    """
    rows = normalize_turns(turns).withColumn("digest", turn_digest())
    token_count = F.coalesce(F.length("text") if tokens is None else tokens, F.lit(0))
    hashed_turns = rows.select(
        "conv_id", "turn", "digest", token_count.cast("long").alias("tokens")
    )
    hashed_turns = materialize(hashed_turns)
    zero = F.lit(0).cast("long")
    root_rows = distinct_conversation_ids(hashed_turns, conversations).withColumns(
        {"depth": zero, "tokens": zero, "node": zero.cast(_NODE)}
    )
    n_turns = hashed_turns.count()
    paths = materialize(
        _with_prefix_nodes(hashed_turns).unionByName(
            root_rows, allowMissingColumns=True
        ),
        n_turns,
    )
    nodes = materialize(_distinct_nodes(paths), n_turns)

    path_columns = [
        F.col("conv_id").alias("path"),
        "depth",
        "node",
        "parent",
        "component",
    ]
    forest = nodes.filter("depth > 0")
    forest_paths = paths.filter("depth > 0")
    totals = subtree_totals(
        forest.select(*path_columns, *_SUBTREE_TOTAL_COLUMNS),
        forest_paths.select(*path_columns),
        _SUBTREE_TOTAL_COLUMNS,
    )
    totals = totals.union(
        nodes.agg(zero.cast(_NODE), *map(F.sum, _SUBTREE_TOTAL_COLUMNS))
    )

    parents = nodes.filter("n_children > 0").select(
        F.col("node").alias("parent"),
        F.col("conv_id").alias("parent_conv_id"),
        "n_children",
    )
    with_parents = HotKeys.of(parents, ["parent"], "n_children").join(
        nodes.drop(*_SUBTREE_TOTAL_COLUMNS), parents.drop("n_children"), "left"
    )
    node_stats = with_parents.join(totals, "node").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        *_SUBTREE_TOTAL_COLUMNS,
        "node",
        "digest"
    )
    return PrefixTrie(node_stats, paths.select("conv_id", "depth", "node"), rows)


def _with_prefix_nodes(hashed_turns: DataFrame) -> DataFrame:
    """Add each turn's `depth`, `node`, `parent` and `component` (the depth-1 node on its path)."""
    long_conversations = HotKeys.of(hashed_turns, ["conv_id"])

    def add_running_total(
        df: DataFrame, name: str, value: Column, *order_by: str
    ) -> DataFrame:
        return with_running_total(
            df, name, value, ["conv_id"], order_by, long_conversations
        )

    high, low = (
        F.pmod(F.xxhash64(F.lit(salt), "digest", "depth"), _HALF_HASH)
        for salt in (0, 1)
    )
    term = (high.cast("decimal(14, 0)") * _HALF_HASH + low).cast("decimal(28, 0)")
    with_depth = add_running_total(
        hashed_turns, "depth", F.lit(1), "turn", "digest"
    ).withColumn("term", term)
    with_node = add_running_total(with_depth, "node", F.col("term"), "depth")
    first_term = F.when(F.col("depth") == 1, F.col("term")).otherwise(0)
    with_component = add_running_total(with_node, "component", first_term, "depth")
    return with_component.withColumn("parent", F.col("node") - F.col("term")).drop(
        "turn", "term"
    )


def _distinct_nodes(paths: DataFrame) -> DataFrame:
    """Return one row per node, with that node's own contribution to the subtree totals."""
    nodes = paths.groupBy(
        "node", "parent", "component", "depth", "digest", "tokens"
    ).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"))
    child_counts = paths.groupBy(F.col("parent").alias("node")).agg(
        F.count_distinct("node").alias("n_children")
    )
    return nodes.join(child_counts, "node", "left").withColumns(
        {
            "n_children": F.coalesce("n_children", F.lit(0)),
            "n_leaves": F.col("n_children").isNull().cast("long"),
            "saved_tokens": (F.col("n_convs") - 1) * F.col("tokens"),
        }
    )
