"""Minimum-cost edits that make a conversation's roles alternate, with ties broken by audit string.

An audit string lists the edits in order: Delete, Insert, Keep and Rerole. The dynamic programme
keeps one audit per state of the role pattern. Audits are never copied. Each is a node that points
to its prefix one letter shorter, so a step takes time and space logarithmic in the audit's length.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, reduce
from itertools import product
from typing import NamedTuple

HASH_MODULUS = 2**61 - 1
_HASH_BASE = 0x1F3D5B79A2C4E687

# Row fault codes. Faults and roles are encoded by first letter; roles are s, u, a, or x for others.
SOUND, BLANK, DUPLICATE, TRUNCATED = FAULTS = "-bdt"
OTHER_ROLE = "x"

# Automaton states for the role pattern (s?(ua)+)?. END marks a complete conversation.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
_STATES = range(END)
_NEXT_ROLE = ("user", "user", "assistant", "user")
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)
_INSERTS_TO_ACCEPT = (0, 2, 1, 0)


class Audit:
    """A persistent string, stored as a parent prefix plus one letter and ordered lexicographically.

    `ancestors[k]` is the prefix that is 2**k letters shorter (binary lifting). Audits can only be
    compared if they descend from the same empty root.
    """

    __slots__ = ("letter", "length", "hash", "ancestors")

    def __init__(self, parent: "Audit | None" = None, letter: int = 0) -> None:
        self.letter = letter
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.length = parent.length + 1
            self.hash = (parent.hash * _HASH_BASE + letter + 1) % HASH_MODULUS
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def extended(self, letters: bytes) -> "Audit":
        """Return this audit with `letters` appended."""
        return reduce(Audit, letters, self)

    def prefix(self, length: int) -> "Audit":
        """Return the audit made of the first `length` letters."""
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: "Audit") -> bool:
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        for level in reversed(range(len(left.ancestors))):
            if level < len(left.ancestors):
                left_prefix = left.ancestors[level]
                right_prefix = right.ancestors[level]
                if left_prefix.hash != right_prefix.hash:
                    left, right = left_prefix, right_prefix
        # Going by the hashes, both nodes now end one letter past their longest common prefix.
        # A shared parent confirms this. After a hash collision, keep walking up until they meet.
        is_less = self.length < other.length
        while left is not right:
            if left.letter != right.letter:
                is_less = left.letter < right.letter
            left = left.ancestors[0]
            right = right.ancestors[0]
        return is_less

    def __bytes__(self) -> bytes:
        letters, node = bytearray(), self
        while node.length:
            letters.append(node.letter)
            node = node.ancestors[0]
        return bytes(letters[::-1])


class EditPath(NamedTuple):
    """A sequence of edits that leads to a state. Paths are ordered by cost, then by audit."""

    cost: int
    audit: Audit


class Transition(NamedTuple):
    """A state transition in one dynamic programming step, with the cost and letters it adds."""

    source: int
    target: int
    cost: int
    letters: bytes


def find_min_cost_paths(
    source: int, steps: Iterable[Iterable[Transition]]
) -> dict[int, EditPath]:
    """Return the best path from `source` to each state reachable with one transition per step.

    The letters of the transitions from a state are prefix-free. So for two paths through the same
    steps, neither audit is a prefix of the other, and appending to them preserves their order.
    """
    paths = {source: EditPath(0, Audit())}
    for transitions in steps:
        next_paths: dict[int, EditPath] = {}
        for state, target, cost, letters in transitions:
            if (path := paths.get(state)) is None:
                continue
            best = next_paths.get(target)
            if best is None or path.cost + cost <= best.cost:
                candidate = EditPath(path.cost + cost, path.audit.extended(letters))
                next_paths[target] = candidate if best is None else min(best, candidate)
        paths = next_paths
    return paths


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit. Keeping is free, but retaining a `truncated` row adds a penalty."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                f"no cost may be negative, and inserting cannot be free: {self}"
            )

    def cheapest(
        self, roles: str, faults: str, source: int = START, target: int = END
    ) -> EditPath:
        """Return the minimum-cost edit path over the given rows from state `source` to `target`."""
        closing_steps = [self._closing_moves] if target == END else []
        return find_min_cost_paths(
            source, [*self._steps(roles, faults), *closing_steps]
        )[target]

    def crossings(self, roles: str, faults: str) -> list[Transition]:
        """Collapse a segment of rows into one step, with a transition per reachable state pair.

        Each transition has a single letter, which encodes its target state and preserves the order
        of the audits from the same source state.
        """
        transitions = []
        for source in _STATES:
            paths = find_min_cost_paths(source, self._steps(roles, faults))
            sorted_targets = sorted(paths, key=lambda target: paths[target].audit)
            for rank, target in enumerate(sorted_targets):
                transitions.append(
                    Transition(
                        source, target, paths[target].cost, bytes([rank * END + target])
                    )
                )
        return transitions

    def borders(self, segments: Sequence[Iterable[Transition]]) -> list[int]:
        """Return the state before each segment on a conversation's best path, followed by `END`."""
        audit = bytes(
            find_min_cost_paths(START, [*segments, self._closing_moves])[END].audit
        )
        return [START, *(letter % END for letter in audit[: len(segments) - 1]), END]

    def _steps(self, roles: str, faults: str) -> Iterator[list[Transition]]:
        return (self._row_moves[key] for key in zip(roles, faults))

    @cached_property
    def _closing_moves(self) -> list[Transition]:
        return [
            Transition(s, END, n * self.insert, b"I" * n)
            for s, n in enumerate(_INSERTS_TO_ACCEPT)
        ]

    @cached_property
    def _row_moves(self) -> dict[tuple[str, str], list[Transition]]:
        return {
            key: list(self._moves(*key)) for key in product("sua" + OTHER_ROLE, FAULTS)
        }

    def _moves(self, role: str, fault: str) -> Iterator[Transition]:
        # Consecutive inserts are redundant, and delete-then-insert sorts before insert-then-delete,
        # so only a single insert before a retained row needs to be considered.
        for source in _STATES:
            yield Transition(source, source, self.delete, b"D")
            if fault in (BLANK, DUPLICATE):
                continue
            for state, cost, prefix in (source, 0, b""), (
                _NEXT_STATE[source],
                self.insert,
                b"I",
            ):
                cost += self.truncated * (fault == TRUNCATED)
                if (target := _next_state_on_keep(state, role)) is not None:
                    yield Transition(source, target, cost, prefix + b"K")
                yield Transition(
                    source, _NEXT_STATE[state], cost + self.rerole, prefix + b"R"
                )


def _next_state_on_keep(state: int, role: str) -> int | None:
    if role == _NEXT_ROLE[state][0]:
        return _NEXT_STATE[state]
    return AFTER_SYSTEM if (state, role) == (START, "s") else None


def iter_repaired_rows(
    audit: str, roles: str, state: int = START
) -> Iterator[tuple[str, int | None, str | None]]:
    """Apply `audit` and yield (edit, index in `roles` or None, new role or None) per output row."""
    index = 0
    for edit in audit:
        if edit == "K":
            yield edit, index, None
            state = _next_state_on_keep(state, roles[index])
        elif edit != "D":
            yield edit, index if edit == "R" else None, _NEXT_ROLE[state]
            state = _NEXT_STATE[state]
        index += edit != "I"
