"""Synthetic conversations, and reference implementations of the prefix trie and repair."""

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from newslens.schemas import LONG, STRING, struct_schema
from tests.support import make_df

TURN_SCHEMA = struct_schema(conv_id=LONG, turn=LONG, role=STRING, text=STRING)
Conversations = dict[int, list[tuple]]


def create_turns_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a two-partition DataFrame from (conv_id, turn, role, text) rows."""
    return make_df(spark, rows, TURN_SCHEMA).repartition(2)


def generate_edge_case_turns(
    seed: int, num_conversations: int = 60, max_turns: int = 7
) -> list[tuple]:
    """Generate synthetic chat turns with nulls, ties, duplicates, gaps and few distinct texts."""
    rng = random.Random(seed)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "User", "admin", "", None]
    texts = ["Hi.", "Hi.", "Why?\n", "🙂!", "So. ", "cut of", "", " \t", " ", None]
    rows = [
        (None, 0, "user", "Whose is this?"),
        (-(2**63), 0, "user", "é" * 50_000 + "."),
    ]
    for conv_id in range(-3, num_conversations):
        for turn in range(rng.randint(1, max_turns)):
            turn_number = rng.choice([turn] * 8 + [turn + 1, 2 * turn, None])
            role = rng.choice([roles[turn % 2]] * 20 + roles)
            text = rng.choice([*texts, *[f"Turn {turn}."] * 12])
            rows += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])
    rng.shuffle(rows)
    return rows


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of UTF-8 encoded `text`."""
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(
    rows: Iterable[tuple], tiebreaker=lambda role, text: (role, text)
) -> Conversations:
    """Group (turn, role, text) by conversation, sorted by turn (nulls first), then `tiebreaker`."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            grouped[conv_id].append((turn, role or "", text or ""))
    return {
        conv_id: sorted(
            turns,
            key=lambda row: (row[0] is not None, row[0] or 0, tiebreaker(*row[1:])),
        )
        for conv_id, turns in grouped.items()
    }


def reference_trie(conversations: Conversations) -> list[tuple]:
    """Compute the expected trie report rows from a dictionary of all prefixes."""
    members = defaultdict(list)
    terminal_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        path = tuple(turn[1:] for turn in turns)
        terminal_ids[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
            children[path[:depth]].update(path[depth : depth + 1])
    leaf_counts = defaultdict(int)
    saved_chars = defaultdict(int)
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaf_counts[node[:depth]] += not children[node]
            saved_chars[node[:depth]] += (
                (len(ids) - 1) * len(node[-1][1]) if node else 0
            )
    return [
        (
            ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            leaf_counts[node],
            saved_chars[node],
            sha256(",".join(map(str, terminal_ids[node]))),
        )
        for node, ids in members.items()
    ]


def classify_faults(turns: list[tuple]) -> str:
    """Return each turn's first fault: b (blank), d (duplicate), t (truncated) or - (none)."""
    faults, seen = "", set()
    for _, role, text in turns:
        content = re.sub(r"[\x20\x09-\x0D]", "", text)
        if not content or (role, text) in seen:
            faults += "d" if content else "b"
        else:
            faults += "-" if content[-1] in ".!?" else "t"
        seen.add((role, text))
    return faults


def reference_edits(
    turns: list[tuple], faults: str
) -> tuple[int, str, tuple[str, ...]]:
    """Return the cost, audit string and lines of the optimal repair, found by exhaustive search."""

    @cache
    def search(position: int, role_codes: str, insert_run: int) -> tuple | None:
        if not re.fullmatch("s?(ua)*u?", role_codes):
            return None
        role_codes = role_codes.replace("uau", "u")
        transitions = []
        if insert_run < 3:
            transitions += [
                (3, "I", role, "", position, insert_run + 1)
                for role in ("user", "assistant")
            ]
        if position < len(turns):
            _, role, text = turns[position]
            transitions.append((4, "D", None, None, position + 1, 0))
            if faults[position] in "-t":
                edits = (0, "K", role), (3, "R", "user"), (3, "R", "assistant")
                penalty = 3 * (faults[position] == "t")
                transitions += [
                    (cost + penalty, *edit, text, position + 1, 0)
                    for cost, *edit in edits
                ]
        is_finished = position == len(turns) and re.fullmatch("(s?(ua)+)?", role_codes)
        candidates = [(0, "", ())] if is_finished else []
        for cost, edit_code, role, text, next_position, next_insert_run in transitions:
            role_code, line = (
                ("", ()) if role is None else (role[:1] or "?", (f"{role}:{text}",))
            )
            if suffix := search(next_position, role_codes + role_code, next_insert_run):
                candidates.append(
                    (cost + suffix[0], edit_code + suffix[1], line + suffix[2])
                )
        return min(candidates, default=None)

    return search(0, "", 0)


def reference_repair(conv_id: int, turns: list[tuple]) -> tuple:
    """Compute the expected repair report row for one conversation."""
    turn_numbers = {turn for turn, _, _ in turns} - {None}
    faults = classify_faults(turns)
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    role_pairs = (left[1][:1] + right[1][:1] for left, right in zip(turns, turns[1:]))
    illegal_count = sum(pair not in ("su", "ua", "au") for pair in role_pairs)
    cost, audit, lines = reference_edits(turns, faults)
    return (
        conv_id,
        gaps,
        *map(faults.count, "bdt"),
        illegal_count,
        cost,
        audit,
        sha256("\n".join(lines)),
    )
