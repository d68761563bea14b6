"""A deterministic automaton that accepts exactly the token sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(2024). It starts from one state with a self-loop for every byte, and applies each merge rule
``u v -> w`` in priority order:

* every path ``u v`` gets a parallel arc ``w``;
* arcs ``u`` are redirected to a copy of their target state that has no arc ``v``.

Later merges only add arcs parallel to existing paths, so the copy also has no arc for any token
later formed by extending ``v``. Tokens are numbered so that those form a contiguous range, which
makes each merge a single bitset operation. All arcs with the same label share a target, so the
transitions take one bit per state and label plus one target per label.

Exactly one path matches a given word. Encoding finds it by trying the matching labels at each
position, longest first, and backtracking on a dead end. No position is entered twice, so the
running time is linear in the word's length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskflow.llm import arrays

NONE = -1
_START = 0
_ROOT = 0
# With fewer active words than this, NumPy's per-call overhead exceeds the cost of a Python loop.
_FEW_WORDS = 24


class Label(NamedTuple):
    """A token's bytes, and whether it may appear inside a word and at the end of one."""

    spelling: bytes
    inner: bool
    final: bool


@dataclass(frozen=True)
class TokenAutomaton:
    """The DFA transition tables, and a trie for looking up the labels that match input bytes."""

    missing_arcs: np.ndarray
    column: np.ndarray
    target: np.ndarray
    trie: LabelTrie

    @classmethod
    def compile(
        cls, labels: Mapping[int, Label], merges: Sequence[tuple[int, int, int]]
    ) -> TokenAutomaton:
        """Build the automaton from ``merges``, given as (left, right, merged) token ids."""
        alphabet = sorted(labels.keys() - {merged for _, _, merged in merges})
        if len(alphabet) + len(merges) != len(labels):
            raise ValueError("each token must be made by at most one merge")
        vocab_size = max(labels) + 1
        column, removed_ranges = _number_labels(vocab_size, alphabet, merges)
        # Map each label to its target state, represented as a bitset of that state's missing arcs.
        missing_bits = dict.fromkeys(alphabet, 0)
        for (left, right, merged), (low, high) in zip(merges, removed_ranges.tolist()):
            if (
                left in missing_bits
                and right in missing_bits
                and not missing_bits[left] >> low & 1
            ):
                missing_bits[merged] = missing_bits[right]
                missing_bits[left] |= (1 << high) - (1 << low)
        states = {0: _START}
        target = np.zeros(vocab_size, np.int32)
        for token, state in missing_bits.items():
            target[token] = states.setdefault(state, len(states))
        width = int(column.max()) // 8 + 1
        table = np.frombuffer(
            b"".join(state.to_bytes(width, "little") for state in states), "u1"
        )
        trie = LabelTrie.build(
            vocab_size, {token: labels[token] for token in missing_bits}
        )
        return cls(table.reshape(len(states), width), column, target, trie)

    def has_arc(self, state: np.ndarray | int, label: np.ndarray | int) -> np.ndarray:
        column = self.column[label]
        return self.missing_arcs[state, column >> 3] >> (column & 7) & 1 == 0

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words, returning a flat array of token ids and each word's offset."""
        length = self.trie.length
        shorter = self.trie.shorter
        # For each position on a word's path: the state, candidate label and previous position.
        state = np.full(len(data), _START, np.int32)
        label = self.trie.longest_labels(data, offsets)
        predecessor = np.zeros(len(data), np.int64)
        is_token_start = np.zeros(len(data), bool)

        positions = offsets[:-1].copy()
        word_ends = offsets[1:]
        while len(positions) >= _FEW_WORDS:
            candidate = label[positions]
            exhausted = candidate == NONE
            accepted = self.has_arc(state[positions], candidate) & ~exhausted
            positions[exhausted] = predecessor[positions[exhausted]]
            is_token_start[positions] = accepted
            rejected = positions[~accepted]
            label[rejected] = shorter[label[rejected]]
            next_positions = positions + length[candidate] * accepted
            active = next_positions < word_ends
            advanced = np.flatnonzero(accepted & active)
            state[next_positions[advanced]] = self.target[candidate[advanced]]
            predecessor[next_positions[advanced]] = positions[advanced]
            positions = next_positions[active]
            word_ends = word_ends[active]

        for pos, word_end in zip(positions.tolist(), word_ends.tolist()):
            while pos < word_end:
                candidate = label.item(pos)
                if candidate != NONE and self.has_arc(state.item(pos), candidate):
                    is_token_start[pos] = True
                    prev_pos, pos = pos, pos + length.item(candidate)
                    if pos < word_end:
                        state[pos], predecessor[pos] = (
                            self.target.item(candidate),
                            prev_pos,
                        )
                else:
                    pos = predecessor.item(pos) if candidate == NONE else pos
                    is_token_start[pos], label[pos] = False, shorter.item(
                        label.item(pos)
                    )
        return label[is_token_start], arrays.lengths_to_offsets(is_token_start)[offsets]


def _number_labels(
    vocab_size: int, alphabet: Sequence[int], merges: Sequence[tuple[int, int, int]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's transition table column and the column range each merge removes.

    Each token is followed by the tokens that extend it to the right, latest merge first. Labels
    that no merge distinguishes share a column.
    """
    defined = set(alphabet)
    for left, right, merged in merges:
        if left not in defined or right not in defined:
            raise ValueError("a merge uses a token that only a later merge makes")
        defined.add(merged)
    subtree_size = [1] * vocab_size
    range_sizes = []
    for left, right, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
        range_sizes.append(subtree_size[right])
    subtree_start = [0] * vocab_size
    free_end = [0] * vocab_size
    offset = 0
    for token in alphabet:
        subtree_start[token] = offset
        offset = free_end[token] = offset + subtree_size[token]
    for left, _, merged in merges:
        free_end[merged] = free_end[left]
        free_end[left] = subtree_start[merged] = free_end[left] - subtree_size[merged]
    range_starts = np.array([subtree_start[right] for _, right, _ in merges], np.int64)
    removed_ranges = np.column_stack(
        [range_starts, range_starts + np.array(range_sizes[::-1], np.int64)]
    )
    boundaries = np.unique(removed_ranges)
    column = np.searchsorted(boundaries, subtree_start, "right").astype(np.int32)
    return column, np.searchsorted(boundaries, removed_ranges, "right")


@dataclass(frozen=True)
class LabelTrie:
    """A byte trie of labels. A node's child for a byte is stored in slot ``base[node] + byte``."""

    base: np.ndarray
    slot_owner: np.ndarray
    slot_child: np.ndarray
    inner_label: np.ndarray
    final_label: np.ndarray
    length: np.ndarray
    shorter: np.ndarray

    @classmethod
    def build(cls, vocab_size: int, labels: Mapping[int, Label]) -> LabelTrie:
        nodes = {b"": _ROOT}
        children: dict[int, dict[int, int]] = defaultdict(dict)
        # For each node, the longest inner label that is a prefix of its bytes.
        inner_label = [NONE]
        inner_tokens = {
            label.spelling: token for token, label in labels.items() if label.inner
        }
        for token_bytes, _, _ in labels.values():
            for stop in range(1, len(token_bytes) + 1):
                if (prefix := token_bytes[:stop]) not in nodes:
                    parent = nodes[prefix[:-1]]
                    nodes[prefix] = children[parent][prefix[-1]] = len(inner_label)
                    inner_label.append(inner_tokens.get(prefix, inner_label[parent]))

        base = np.zeros(len(inner_label), np.int32)
        slots, next_free_slot = [], 256
        for node, arcs in children.items():
            base[node] = start = next_free_slot - min(arcs)
            slots += [(start + byte, node, child) for byte, child in arcs.items()]
            next_free_slot = start + max(arcs) + 1
        slot_owner, slot_child = np.full((2, next_free_slot + 256), NONE, np.int32)
        used_slots, owners, targets = np.array(slots).T
        slot_owner[used_slots], slot_child[used_slots] = owners, targets

        final_label = np.full(len(inner_label), NONE, np.int32)
        length, shorter = np.zeros((2, vocab_size), np.int32)
        for token, (token_bytes, _, is_final) in labels.items():
            length[token], shorter[token] = (
                len(token_bytes),
                inner_label[nodes[token_bytes[:-1]]],
            )
            if is_final:
                final_label[nodes[token_bytes]] = token
        inner_labels = np.array(inner_label, np.int32)
        return cls(
            base, slot_owner, slot_child, inner_labels, final_label, length, shorter
        )

    def longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest matching label starting at each byte position of each word."""
        is_last = np.zeros(len(data), bool)
        is_last[offsets[1:] - 1] = True
        longest = np.full(len(data), NONE, np.int32)
        start = np.arange(len(data))
        node = np.full(len(data), _ROOT, np.int32)
        depth = 0
        while len(start):
            slot = self.base[node] + data[depth:][start]
            active = np.flatnonzero(self.slot_owner[slot] == node)
            start = start[active]
            node = self.slot_child[slot[active]]
            at_word_end = is_last[depth:][start]
            matches = np.where(
                at_word_end, self.final_label[node], self.inner_label[node]
            )
            longest[start] = np.where(matches == NONE, longest[start], matches)
            start = start[~at_word_end]
            node = node[~at_word_end]
            depth += 1
        return longest
