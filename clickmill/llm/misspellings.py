"""Match misspelt words to a lexicon by intersecting Levenshtein automata with a trie.

A word's automaton is a bit-parallel NFA (Wu and Manber, 1992): bit ``i`` of level ``e`` is set when the
letters read so far are within ``e`` edits of the word's prefix of length ``i``. All words traverse the
trie together, breadth first, and a branch is pruned for a word once its automaton has no active states.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clickmill.llm.common.arrays import (
    binary_buffers,
    bounded_slices,
    sizes_to_offsets,
    expand_ranges,
    find_runs,
)

MAX_EDITS = 2
MAX_TERM_LETTERS = 28

# Digits and symbols commonly substituted for letters.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")

_MAX_STATES_PER_BATCH = 200_000


def allowed_edits(lengths: np.ndarray) -> np.ndarray:
    """Return the edit limit per term: one from five letters, two from nine, as short terms give false positives."""
    return np.clip((lengths - 1) // 4, 0, MAX_EDITS)


def _deobfuscate(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and word lengths after decoding leetspeak and collapsing 3+ repeats ("uuu" to "u")."""
    text = binary_buffers(words)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    for symbol, letter in _LEETSPEAK_TABLE.items():
        code_points[code_points == symbol] = letter
    word_idx = np.repeat(np.arange(len(words)), pc.utf8_length(words).to_numpy())
    starts, sizes = find_runs(word_idx, code_points)
    repeat_pos = expand_ranges(starts[sizes > 2] + 1, sizes[sizes > 2] - 1)[1]
    return np.delete(code_points, repeat_pos), np.bincount(
        np.delete(word_idx, repeat_pos), minlength=len(words)
    )


class LexiconTrie:
    """A trie of lower-case terms, with nodes numbered breadth first so that siblings are adjacent."""

    def __init__(self, terms: Sequence[str]) -> None:
        code_points, lengths = _deobfuscate(pa.array(terms, pa.string()))
        if len(terms) and not 0 < lengths.min() <= lengths.max() <= MAX_TERM_LETTERS:
            raise ValueError(f"Terms must have from 1 to {MAX_TERM_LETTERS} letters")
        alphabet, letters = np.unique(code_points, return_inverse=True)
        # Letter codes start at 1; 0 is reserved for letters that appear in no term.
        self._letter_of = np.zeros(alphabet.max(initial=0) + 2, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._n_letters = len(alphabet) + 1
        offsets = sizes_to_offsets(lengths)
        encoded_terms = [
            tuple((letters[start:end] + 1).tolist())
            for start, end in zip(offsets, offsets[1:])
        ]
        prefixes = sorted(
            {(), *(term[: n + 1] for term in encoded_terms for n in range(len(term)))},
            key=lambda p: (len(p), p),
        )
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}

        self._letters = np.array([prefix[-1] if prefix else 0 for prefix in prefixes])
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._n_children = np.bincount(parents, minlength=len(prefixes))
        self._first_child = sizes_to_offsets(self._n_children)[:-1] + 1
        self._allowed = allowed_edits(lengths)
        self._term_at = np.full(len(prefixes), -1)
        # Per edit count and node, a bitmask of word lengths that could match a subtree term allowing that many edits.
        self._lengths_below = np.zeros((MAX_EDITS + 1, len(prefixes)), np.uint32)
        for term_id, term in reversed(list(enumerate(encoded_terms))):
            edits = int(self._allowed[term_id])
            path = [node_by_prefix[term[: n + 1]] for n in range(len(term))]
            self._term_at[path[-1]] = term_id
            self._lengths_below[: edits + 1, path] |= ((1 << 2 * edits + 1) - 1) << len(
                term
            ) - edits

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each lower-case word's nearest term within that term's edit limit (or -1) and the edit distance.

        An edit is an insertion, deletion, substitution or adjacent transposition. Ties go to the first term.
        """
        code_points, lengths = _deobfuscate(words)
        letters = self._letter_of.take(code_points, mode="clip")
        starts = sizes_to_offsets(lengths)
        n_terms = max(len(self._allowed), 1)
        best_keys = np.full(len(words), (MAX_EDITS + 1) * n_terms)
        candidates = np.flatnonzero(lengths <= MAX_TERM_LETTERS + MAX_EDITS)
        for batch in bounded_slices(
            np.full(len(candidates), self._n_letters), _MAX_STATES_PER_BATCH
        ):
            rows = candidates[batch]
            word_idx, positions = expand_ranges(starts[rows], lengths[rows])
            letter_masks = np.zeros(len(rows) * self._n_letters, np.uint32)
            bits = (2 << positions - starts[rows][word_idx]).astype(np.uint32)
            np.add.at(
                letter_masks, word_idx * self._n_letters + letters[positions], bits
            )
            for matched, term_ids, edits in self._walk(
                letter_masks, (1 << lengths[rows]).astype(np.uint32)
            ):
                np.minimum.at(best_keys, rows[matched], edits * n_terms + term_ids)
        edits, term_ids = np.divmod(best_keys, n_terms)
        return np.where(edits <= MAX_EDITS, term_ids, -1), edits

    def _walk(self, letter_masks: np.ndarray, accept_masks: np.ndarray):
        """Yield matching words, terms and edit counts. ``letter_masks`` marks each letter's positions per word."""
        word_idx = np.arange(len(accept_masks))
        nodes = np.zeros(len(accept_masks), np.int64)
        levels = [
            np.full(len(accept_masks), (2 << edits) - 1, np.uint32)
            for edits in range(MAX_EDITS + 1)
        ]
        transpositions = [np.zeros_like(accept_masks)] * MAX_EDITS
        while len(word_idx):
            parents, nodes = expand_ranges(
                self._first_child[nodes], self._n_children[nodes]
            )
            word_idx, prev_levels = word_idx[parents], [
                level[parents] for level in levels
            ]
            match_bits = letter_masks[word_idx * self._n_letters + self._letters[nodes]]
            levels = [prev_levels[0] << 1 & match_bits]
            for same_level, lower_level, transposition in zip(
                prev_levels[1:], prev_levels, transpositions
            ):
                edit_states = (
                    lower_level
                    | (lower_level | levels[-1]) << 1
                    | transposition[parents] & match_bits << 1
                )
                levels.append(same_level << 1 & match_bits | edit_states)
            transpositions = [level << 2 & match_bits for level in prev_levels[:-1]]

            terminals = np.flatnonzero(self._term_at[nodes] >= 0)
            accept_bits = accept_masks[word_idx]
            term_ids, active = self._term_at[nodes[terminals]], np.zeros(
                len(word_idx), bool
            )
            for edits, level in enumerate(levels):
                is_accepted = (level[terminals] & accept_bits[terminals] > 0) & (
                    edits <= self._allowed[term_ids]
                )
                yield word_idx[terminals[is_accepted]], term_ids[is_accepted], edits
                active |= (level > 0) & (
                    self._lengths_below[edits][nodes] & accept_bits > 0
                )
            active = np.flatnonzero(active)
            word_idx, nodes = word_idx[active], nodes[active]
            levels, transpositions = [level[active] for level in levels], [
                transposition[active] for transposition in transpositions
            ]
