"""Detect faults in conversations and apply the minimum-cost edits that make them valid for training.

Each conversation is split into segments with a bounded row count, numbered by the `stretch` column.
Nearly all conversations fit in one segment and are repaired directly. For longer ones, each segment
is first reduced to its minimum-cost transition between every pair of states. These small summaries
determine the states at the segment boundaries, so each segment can be repaired independently. The
result is identical to a single pass over the whole conversation.
"""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from newslens.llm.edit_audits import (
    BLANK,
    DUPLICATE,
    END,
    OTHER_ROLE,
    SOUND,
    START,
    TRUNCATED,
    EditCosts,
    Transition,
    iter_repaired_rows,
)
from newslens.llm.turns import distinct_conversation_ids, turn_digest, normalize_turns
from newslens.operators.ordering import with_running_total
from newslens.sources.scratch import materialize

STRETCH_ROWS = 1_024
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_TRANSITIONS_SCHEMA = (
    "array<struct<source: int, target: int, cost: long, letters: binary>>"
)
_REPAIR_PLAN_SCHEMA = (
    "cost long, audit string, rows array<struct<edit: string, at: int, role: string>>"
)


@dataclass(frozen=True)
class RepairResult:
    """The result of `repair_conversations`.

    `stretches` has one row per segment, keyed by (conv_id, stretch), with its `cost`, `audit` and
    repaired `turns`. `is_whole` is true if the segment is an entire short conversation.
    """

    stretches: DataFrame
    _conversations: DataFrame

    def turns(self) -> DataFrame:
        """Return the repaired rows as (conv_id, turn, role, text, edit, old_turn), from turn 0."""
        segments_df = self.stretches.select("conv_id", "stretch", "is_whole", "turns")
        partial_df = segments_df.where("not is_whole")
        window = Window.partitionBy("conv_id").orderBy("stretch")
        sizes_df = partial_df.select(
            "conv_id", "stretch", F.size("turns").alias("size")
        )
        offsets_df = sizes_df.withColumn(
            "first", F.sum("size").over(window) - F.col("size")
        )
        with_offset_df = segments_df.where("is_whole").withColumn("first", F.lit(0))
        with_offset_df = with_offset_df.unionByName(
            partial_df.join(offsets_df.drop("size"), ["conv_id", "stretch"])
        )
        exploded_df = with_offset_df.select(
            "conv_id", "first", F.posexplode("turns").alias("place", "row")
        )
        return exploded_df.select(
            "conv_id", (F.col("first") + F.col("place")).alias("turn"), "row.*"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation that summarizes its faults and repairs.

        - gaps: count of missing numbers between the min and max `turn`; null on 64-bit overflow.
        - blank, duplicate, truncated: count of rows with that fault, using each row's first fault.
        - illegal: count of adjacent row pairs whose role initials are not su, ua or au.
        - cost, audit: the total edit cost, and the edits' one-letter codes in order.
        """
        turn_numbers_df = self.stretches.select(
            "conv_id", F.explode("numbers").alias("turn")
        )
        span = F.max("turn").cast("decimal(20, 0)") - F.min("turn") + 1
        gaps_df = turn_numbers_df.groupBy("conv_id").agg(
            (span - F.count_distinct("turn")).alias("gaps")
        )

        code_cols = "roles", "faults", "audit"
        sorted_segments = F.sort_array(F.collect_list(F.struct("stretch", *code_cols)))
        summary_df = self.stretches.groupBy("conv_id").agg(
            F.sum("cost").alias("cost"),
            *(
                F.array_join(sorted_segments[name], "").alias(name)
                for name in code_cols
            ),
        )
        report_df = self._conversations.join(gaps_df, "conv_id", "left").join(
            summary_df, "conv_id", "left"
        )

        def count_matches(column: str, pattern: str) -> Column:
            return F.regexp_count(column, F.lit(pattern)).cast("long")

        return report_df.fillna("", code_cols).select(
            "conv_id",
            F.coalesce("gaps", F.lit(0)).try_cast("long").alias("gaps"),
            count_matches("faults", BLANK).alias("blank"),
            count_matches("faults", DUPLICATE).alias("duplicate"),
            count_matches("faults", TRUNCATED).alias("truncated"),
            count_matches("roles", "(?!su|ua|au).(?=.)").alias("illegal"),
            F.coalesce("cost", F.lit(0)).alias("cost"),
            "audit",
        )


def repair_conversations(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
) -> RepairResult:
    """Edit each conversation in `turns` (conv_id, turn, role, text) so that its roles alternate.

    The repaired role initials must match (s?(ua)+)?. A row can be kept, deleted, or relabeled as
    user or assistant, and an empty user or assistant row can be inserted. Ties between minimum-cost
    edit sequences are broken by the ASCII order of their edit codes.

    Each row is assigned the first fault that applies: blank if it contains only ASCII whitespace,
    duplicate if an earlier row has the same role and text, or truncated if it does not end in ., !
    or ? (ignoring trailing whitespace). Blank and duplicate rows are always deleted.

    Rows are ordered by `turn` (nulls first), then role and text; repeated rows count as duplicates.
    A null role or text is treated as empty. Long texts are never shortened. Rows with a null
    `conv_id` are dropped, and other columns are ignored regardless of name. IDs that appear only in
    `conversations` are reported with zeros and an empty audit. Empty input produces empty results.
    """
    segments_df = materialize(
        _build_segments(normalize_turns(turns)), compression="zstd"
    )

    def plan_repair(roles: str, faults: str, source: int, target: int) -> tuple:
        best_path = costs.cheapest(roles, faults, source, target)
        audit = bytes(best_path.audit).decode()
        return best_path.cost, audit, list(iter_repaired_rows(audit, roles, source))

    def build_repaired_turn(row: Column) -> Column:
        original = F.get("rows", row["at"])
        return F.struct(
            F.coalesce(row["role"], original["role"]).alias("role"),
            F.coalesce(original["text"], F.lit("")).alias("text"),
            row["edit"].alias("edit"),
            original["turn"].alias("old_turn"),
        )

    whole_df = segments_df.where("is_whole").withColumns(
        {"source": F.lit(START), "target": F.lit(END)}
    )
    with_states_df = whole_df.unionByName(
        _with_boundary_states(segments_df.where("not is_whole"), costs)
    )
    repair_plan = _make_memoized_udf(plan_repair, _REPAIR_PLAN_SCHEMA)(
        "roles", "faults", "source", "target"
    )
    repaired_df = with_states_df.withColumn("plan", repair_plan).select(
        "conv_id",
        "stretch",
        "is_whole",
        "roles",
        "faults",
        F.col("rows.turn").alias("numbers"),
        "plan.cost",
        "plan.audit",
        F.transform("plan.rows", build_repaired_turn).alias("turns"),
    )
    return RepairResult(
        repaired_df, distinct_conversation_ids(segments_df, conversations)
    )


def _build_segments(rows: DataFrame) -> DataFrame:
    """Group turns by (conv_id, stretch) into sorted `rows` with one-letter role and fault codes."""
    one = F.lit(1)
    numbered_df = with_running_total(
        rows, "place", one, ["conv_id"], ["turn", "role", "text"]
    )
    numbered_df = numbered_df.withColumn("digest", turn_digest())
    occurrences_df = with_running_total(
        numbered_df, "copy", one, ["conv_id", "digest"], ["place"]
    )
    trimmed_text = F.rtrim("text", F.lit(_WHITE_SPACE))
    fault = (
        F.when(trimmed_text == "", BLANK)
        .when(F.col("copy") > 1, DUPLICATE)
        .when(F.right(trimmed_text, one).isin(*_SENTENCE_ENDS), SOUND)
        .otherwise(TRUNCATED)
    )
    role_initial = F.left("role", one)
    role_code = F.when(role_initial.isin(*"sua"), role_initial).otherwise(OTHER_ROLE)
    row = F.struct(
        "place", "turn", "role", "text", role_code.alias("kind"), fault.alias("fault")
    )
    segment_id = F.call_function("div", F.col("place") - 1, F.lit(STRETCH_ROWS)).alias(
        "stretch"
    )
    segments_df = occurrences_df.groupBy("conv_id", segment_id).agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    return segments_df.withColumns(
        {
            "roles": F.array_join("rows.kind", ""),
            "faults": F.array_join("rows.fault", ""),
            "is_whole": (F.col("stretch") == 0) & (F.size("rows") < STRETCH_ROWS),
        }
    )


def _with_boundary_states(segments_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each segment's `source` and `target` states on the minimum-cost edit path."""

    @F.arrow_udf("array<int>")
    def find_boundary_states(conversations: pa.Array) -> pa.Array:
        states = [
            costs.borders(
                [
                    [Transition(**fields) for fields in segment]
                    for segment in conversation
                ]
            )
            for conversation in conversations.to_pylist()
        ]
        return pa.array(states, pa.list_(pa.int32()))

    transitions = _make_memoized_udf(costs.crossings, _TRANSITIONS_SCHEMA)(
        "roles", "faults"
    ).alias("crossings")
    sorted_transitions = F.sort_array(F.collect_list(F.struct("stretch", "crossings")))[
        "crossings"
    ]
    states_df = (
        segments_df.select("conv_id", "stretch", transitions)
        .groupBy("conv_id")
        .agg(sorted_transitions.alias("crossings"))
        .select("conv_id", find_boundary_states("crossings").alias("states"))
    )
    endpoints = (F.slice("states", start, F.size("states") - 1) for start in (1, 2))
    exploded_df = states_df.select(
        "conv_id", F.posexplode(F.arrays_zip(*endpoints)).alias("stretch", "ends")
    )
    boundaries_df = exploded_df.select("conv_id", "stretch", "ends.*")
    return segments_df.join(
        boundaries_df.toDF("conv_id", "stretch", "source", "target"),
        boundaries_df.columns[:2],
    )


def _make_memoized_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that calls it once per distinct input row in each batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        row_to_index: dict[tuple, int] = {}
        rows = zip(*(column.to_pylist() for column in columns))
        indices = [row_to_index.setdefault(row, len(row_to_index)) for row in rows]
        return pa.array([func(*row) for row in row_to_index], arrow_type).take(
            pa.array(indices, "int32")
        )

    return F.arrow_udf(apply, return_type)
