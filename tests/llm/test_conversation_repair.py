"""Test conversation repair against an exhaustive edit search. All chat turns are synthetic."""

import random
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from newslens.llm import conversation_repair, edit_audits
from newslens.llm.conversation_repair import repair_conversations
from newslens.llm.edit_audits import Audit, EditCosts
from newslens.llm.queries import repair_report
from newslens.operators import skew
from tests.llm.conversations import (
    group_by_conversation,
    classify_faults,
    generate_edge_case_turns,
    reference_edits,
    reference_repair,
    sha256,
    create_turns_df,
)
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, rows

LETTER_SEQUENCES = st.text("DK", max_size=40).map(str.encode)


def searched(roles: str, faults: str) -> tuple[int, str]:
    return reference_edits([(0, role, "") for role in roles], faults)[:2]


def random_rows(rng: random.Random, count: int) -> tuple[str, str]:
    return "".join(rng.choices("uuaasx", k=count)), "".join(
        rng.choices("----ttbd", k=count)
    )


@pytest.mark.parametrize("modulus", [edit_audits.HASH_MODULUS, 3, 1])
@given(LETTER_SEQUENCES, LETTER_SEQUENCES, LETTER_SEQUENCES)
def test_audits_sort_lexicographically_despite_hash_collisions(
    modulus, prefix, left, right
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(edit_audits, "HASH_MODULUS", modulus)
        prefix_audit = Audit().extended(prefix)
        left_audit = prefix_audit.extended(left)
        right_audit = prefix_audit.extended(right)
    assert (left_audit < right_audit, right_audit < left_audit) == (
        left < right,
        right < left,
    )
    assert (
        bytes(left_audit) == prefix + left
        and left_audit.prefix(len(prefix)) is prefix_audit
    )


def test_audit_comparison_skips_edits_after_first_difference():
    class Uncomparable(int):
        def __ne__(self, other):
            raise AssertionError("a letter after the first difference was compared")

    prefix_audit = Audit().extended(b"K" * 3_000)
    suffix = [Uncomparable(75)] * 5_000
    assert prefix_audit.extended(b"D").extended(suffix) < prefix_audit.extended(
        b"I"
    ).extended(suffix)


def test_short_conversations_get_lexicographically_smallest_min_cost_audit():
    costs = EditCosts()
    for count in range(4):
        for pairs in product(product("suax", "-bt"), repeat=count):
            roles, faults = ("".join(pair[i] for pair in pairs) for i in (0, 1))
            path = costs.cheapest(roles, faults)
            assert (path.cost, bytes(path.audit).decode()) == searched(roles, faults)


@pytest.mark.parametrize("modulus", [edit_audits.HASH_MODULUS, 2])
@pytest.mark.parametrize("stretch", [1, 3, 50])
def test_segmented_search_matches_full_search(monkeypatch, modulus, stretch):
    monkeypatch.setattr(edit_audits, "HASH_MODULUS", modulus)
    costs, rng = EditCosts(), random.Random(stretch)
    for _ in range(60):
        roles, faults = random_rows(rng, rng.randint(1, 25))
        starts = range(0, len(roles), stretch)
        segments = [
            (roles[start : start + stretch], faults[start : start + stretch])
            for start in starts
        ]
        states = costs.borders([costs.crossings(*segment) for segment in segments])
        paths = [
            costs.cheapest(*segment, *endpoints)
            for segment, *endpoints in zip(segments, states, states[1:])
        ]
        audit = b"".join(bytes(path.audit) for path in paths).decode()
        assert (sum(path.cost for path in paths), audit) == searched(roles, faults)


def test_costs_determine_edits_and_are_validated():
    assert bytes(EditCosts().cheapest("uua", "---").audit) == b"KIKK"
    assert bytes(EditCosts(delete=1).cheapest("uua", "---").audit) == b"DKK"
    assert bytes(EditCosts(delete=9, rerole=9).cheapest("s", "-").audit) == b"KII"
    with pytest.raises(ValueError):
        EditCosts(insert=0)


@pytest.mark.parametrize("stretch", [conversation_repair.STRETCH_ROWS, 3])
def test_edge_case_repair_matches_exhaustive_search(session, monkeypatch, stretch):
    monkeypatch.setattr(conversation_repair, "STRETCH_ROWS", stretch)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2 * stretch)
    duplicates = [(500, turn, "user", "Hello?") for turn in range(0, 140, 2)]
    turns = (
        generate_edge_case_turns(2, 30)
        + duplicates
        + [(500, *turn[1:]) for turn in generate_edge_case_turns(3, 5)]
    )
    turns_df = with_conflicting_columns(
        create_turns_df(session, turns), "place", "copy", "stretch", "digest", "rows"
    )
    conv_ids_df = create_turns_df(session, [(7_000, None, None, None), (None,) * 4])
    conversations = group_by_conversation(turns) | {7_000: []}
    expected = [
        reference_repair(*conversation) for conversation in conversations.items()
    ]
    assert_same_rows(repair_report(turns_df, conv_ids_df), expected)

    expected_turns = [
        (conv_id, position, *line.split(":", 1))
        for conv_id, conv_turns in conversations.items()
        for position, line in enumerate(
            reference_edits(conv_turns, classify_faults(conv_turns))[2]
        )
    ]
    assert_same_rows(
        repair_conversations(turns_df).turns().drop("edit", "old_turn"), expected_turns
    )


def test_repaired_turns_record_edit_and_original_turn(session):
    turns = [(1, 2, "assistant", "Yes."), (1, 3, "user", " "), (1, 5, "tool", "Go on!")]
    turns += [(1, 2**63 - 1, "assistant", "Done."), (1, -(2**63), "user", None)]
    repair = repair_conversations(create_turns_df(session, turns))
    assert rows(repair.turns().orderBy("turn").drop("conv_id")) == [
        (0, "user", "", "I", None),
        (1, "assistant", "Yes.", "K", 2),
        (2, "user", "Go on!", "R", 5),
        (3, "assistant", "Done.", "K", 2**63 - 1),
    ]
    assert rows(repair.report()) == [(1, None, 2, 0, 0, 2, 14, "DIKDRK")]


def test_empty_input_reports_only_listed_conversations(session):
    empty_df = create_turns_df(session, [])
    conv_ids_df = create_turns_df(session, [(3, None, None, None)])
    assert repair_conversations(empty_df).turns().isEmpty()
    assert rows(repair_report(empty_df, conv_ids_df)) == [
        (3, 0, 0, 0, 0, 0, 0, "", sha256(""))
    ]
