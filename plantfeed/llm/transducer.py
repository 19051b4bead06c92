"""Count tokens with a deterministic finite-state transducer built from a SentencePiece BPE model.

BPE produces the unique segmentation in which no merge would cross an adjacent-token boundary, so
text can be scanned left to right with finite state. A state holds the last token of the text so
far, plus the partial matches that can validly follow their preceding tokens and could still be
completed. Each transition consumes one character and emits the number of newly finalized tokens.
The transition table is populated lazily, with only the transitions that the input uses.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from functools import lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

_SPACE = "▁"
# Symbols 1 to 4 represent characters that never merge; the symbol value is their token count.
_FIRST_MERGING_SYMBOL = 5

# (last token ID or -1, pending token count if the text ended here, partial matches). Each partial
# match is (prefix, bitmask of candidate completions, pending token count before the prefix).
State = tuple[int, int, tuple[tuple[str, int, int], ...]]
_START_STATE: State = (-1, 0, ())


class StateMap(NamedTuple):
    """The effect of a text chunk on the transducer, for any entry state.

    All states converge at a split point: a position between two characters that are not adjacent
    in any token. Only ``head``, the text before the first split point, depends on the entry state.
    The remainder always emits ``tokens`` and ends in state ``exit``. Without a split point,
    ``head`` is the entire text and ``exit`` is None.
    """

    head: str
    tokens: int
    exit: bytes | None


def read_merges(model_path: str) -> dict[str, tuple[float, str, str] | None]:
    """Map each token in a model to the ``(rank, left, right)`` merge that produces it, or None.

    The model must be BPE with byte fallback and no normalization other than a leading space.
    """
    model = SentencePieceProcessor(model_file=model_path)
    ids = range(model.get_piece_size())
    if model.normalize(" ﬁA\t") != f"{_SPACE * 2}ﬁA\t" or not any(
        map(model.is_byte, ids)
    ):
        raise ValueError(f"{model_path} normalises its input or has no byte fallback")
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    regular_ids = [
        token for token in ids if not any(check(token) for check in special_checks)
    ]
    ranks = {model.id_to_piece(token): -model.get_score(token) for token in regular_ids}

    merges = {}
    for piece in ranks:
        parts, merge = list(piece), None
        while len(parts) > 1:
            rank, pos = min(
                (ranks.get(a + b, inf), i) for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank == inf:
                break
            if merge and rank < merge[0]:
                raise ValueError(
                    f"{model_path} ranks {piece!r} before one of its own parts"
                )
            merge = (rank, *parts[pos : pos + 2])
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        else:
            merges[piece] = merge
    return merges


class Transducer:
    """Token counter built from :func:`read_merges` output; caches up to ``max_states`` states."""

    def __init__(
        self,
        merges: dict[str, tuple[float, str, str] | None],
        max_states: int = 1 << 16,
    ):
        self._merges = merges
        self._tokens = sorted(merges)
        self._max_states = max_states
        self._index_tokens()
        self._classify_characters()
        self._followers = lru_cache(1 << 13)(self._find_followers)
        self._known_step = lru_cache(1 << 14)(self._step)
        self._forget_transitions()

    def opening(self) -> StateMap:
        """Return the initial state map, after consuming the leading space that the model adds."""
        return self.compose(
            StateMap("", 0, pickle.dumps(_START_STATE)), StateMap(_SPACE, 0, None)
        )

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive text chunks. Composition is associative."""
        if first.exit is None:
            return second._replace(head=first.head + second.head)
        state = pickle.loads(first.exit)
        token_count = first.tokens
        for symbol in self._symbols_of(second.head).tolist():
            state, emitted = self._known_step(state, symbol)
            token_count += emitted
        if second.exit is None:
            return StateMap(first.head, token_count, pickle.dumps(state))
        return StateMap(first.head, token_count + state[1] + second.tokens, second.exit)

    def count(self, state_map: StateMap) -> int:
        """Return the total token count for a state map composed onto :meth:`opening`."""
        return state_map.tokens + pickle.loads(state_map.exit)[1]

    def state_maps(self, texts: list[str]) -> list[StateMap]:
        """Return each text's state map, vectorizing over lanes (segments cut at split points)."""
        symbols = self._symbols_of("".join(texts))
        bounds = np.cumsum([0, *map(len, texts)])
        splits = np.flatnonzero(~self._joins[symbols[:-1], symbols[1:]]) + 1
        next_split = np.append(splits, len(symbols))[
            np.searchsorted(splits, bounds[:-1], "right")
        ]
        head_ends = np.minimum(next_split, bounds[1:])

        offsets = np.unique(np.concatenate([bounds, head_ends, splits[::16]]))
        text_ids = np.searchsorted(bounds, offsets[:-1], "right") - 1
        lanes = np.flatnonzero(offsets[:-1] >= head_ends[text_ids])
        exit_states, emitted = [], []
        for batch in np.array_split(lanes, 1 + len(lanes) // (self._max_states // 4)):
            states, counts = self._read_lanes(
                symbols, offsets[batch], offsets[batch + 1] - offsets[batch]
            )
            exit_states += states
            emitted += [count + state[1] for count, state in zip(counts, states)]

        token_counts = (
            np.bincount(text_ids[lanes], emitted, len(texts)).astype(np.int64).tolist()
        )
        final_states = dict(zip(text_ids[lanes].tolist(), exit_states))
        return [
            (
                StateMap(text[:length], token_counts[i] - state[1], pickle.dumps(state))
                if (state := final_states.get(i))
                else StateMap(text, 0, None)
            )
            for i, (text, length) in enumerate(zip(texts, head_ends - bounds[:-1]))
        ]

    def _read_lanes(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[list[State], list[int]]:
        """Return each lane's final state and emitted count. Sorting keeps active lanes first."""
        order = np.argsort(-lengths)
        starts = starts[order]
        state_ids, emitted = np.zeros((2, len(order)), np.int64)
        active_counts = len(order) - np.cumsum(np.bincount(lengths))[:-1]
        for offset, num_active in enumerate(active_counts):
            if len(self._states) + num_active > self._max_states:
                live_states = [self._states[state_id] for state_id in state_ids]
                self._forget_transitions()
                state_ids[:] = [self._number_of(state) for state in live_states]
            current_symbols = symbols[starts[:num_active] + offset].astype(np.int64)
            slots = current_symbols * self._max_states + state_ids[:num_active]
            for slot in set(slots[self._table[slots] == 0].tolist()):
                symbol, state_id = divmod(slot, self._max_states)
                state, count = self._step(self._states[state_id], symbol)
                self._table[slot] = self._number_of(state) << 8 | count + 1
            transitions = self._table[slots]
            state_ids[:num_active] = transitions >> 8
            emitted[:num_active] += (transitions & 0xFF) - 1
        inverse = np.argsort(order)
        return [self._states[i] for i in state_ids[inverse].tolist()], emitted[
            inverse
        ].tolist()

    def _step(self, state: State, symbol: int) -> tuple[State, int]:
        last_id, pending, partials = state
        if symbol < _FIRST_MERGING_SYMBOL:
            return _START_STATE, pending + symbol
        character = self._characters[symbol - _FIRST_MERGING_SYMBOL]
        extended = []
        for prefix, mask, preceding in (
            *partials,
            ("", self._followers(last_id), pending),
        ):
            if completions := self._completions.get(prefix + character):
                mask >>= completions.start - self._completions[prefix].start
                mask &= (1 << len(completions)) - 1
                if mask & 1 and self._tokens[completions.start] == prefix + character:
                    last_id, pending, mask = completions.start, preceding + 1, mask - 1
                if mask:
                    extended.append((prefix + character, mask, preceding))
        emitted = min([pending, *(preceding for _, _, preceding in extended)])
        partials = tuple(
            (prefix, mask, preceding - emitted) for prefix, mask, preceding in extended
        )
        return (last_id, pending - emitted, partials), emitted

    def _find_followers(self, token_id: int) -> int:
        """Return a bitmask of the tokens that can follow ``token_id``.

        As two adjacent tokens are built from their characters, progressively larger subtokens meet
        at their boundary. A merge across the boundary takes priority if it ranks before the merge
        that would consume the left subtoken, and no later than the one consuming the right.
        """
        min_ranks = np.full(len(self._tokens), np.nan, np.float32)
        subtoken = self._tokens[token_id] if token_id >= 0 else None
        parent_rank = inf
        while subtoken:
            for rank, right_id in self._merges_after.get(subtoken, ()):
                if rank < parent_rank and not min_ranks[right_id] <= rank:
                    min_ranks[right_id] = rank
            parent_rank, _, subtoken = self._merges[subtoken] or (inf, None, None)
        allowed = np.ones(len(self._tokens), bool)
        token_ids, subtoken_ids, parent_ranks = self._left_edges
        allowed[token_ids[min_ranks[subtoken_ids] <= parent_ranks]] = False
        return int.from_bytes(
            np.packbits(allowed, bitorder="little").tobytes(), "little"
        )

    def _index_tokens(self) -> None:
        """Index tokens by prefix, merges by left operand, and each token's leftmost subtokens."""
        token_to_id = {token: token_id for token_id, token in enumerate(self._tokens)}
        self._completions: dict[str, range] = {}
        self._merges_after = defaultdict(list)
        edges = []
        for token, token_id in token_to_id.items():
            for prefix in (token[:length] for length in range(len(token) + 1)):
                first_id = self._completions.get(prefix, [token_id])[0]
                self._completions[prefix] = range(first_id, token_id + 1)
            if merge := self._merges[token]:
                self._merges_after[merge[1]].append((merge[0], token_to_id[merge[2]]))
            subtoken, parent_rank = token, inf
            while subtoken:
                edges.append((token_id, token_to_id[subtoken], parent_rank))
                parent_rank, subtoken, _ = self._merges[subtoken] or (inf, None, None)
        token_ids, subtoken_ids, ranks = zip(*edges)
        self._left_edges = (
            np.array(token_ids),
            np.array(subtoken_ids),
            np.array(ranks, np.float32),
        )

    def _classify_characters(self) -> None:
        pairs = {pair for token in self._tokens for pair in pairwise(token)}
        self._characters = sorted({character for pair in pairs for character in pair})
        utf8_lengths = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], np.arange(0x110000), "right"
        )
        self._symbols = utf8_lengths.astype(np.uint16)
        self._symbols[[ord(token) for token in self._tokens if len(token) == 1]] = 1
        for symbol, character in enumerate(self._characters, _FIRST_MERGING_SYMBOL):
            self._symbols[ord(character)] = symbol
        self._symbols[ord(" ")] = self._symbols[ord(_SPACE)]
        self._joins = np.zeros(
            (_FIRST_MERGING_SYMBOL + len(self._characters),) * 2, bool
        )
        pair_symbols = self._symbols_of("".join(map("".join, pairs)))
        self._joins[pair_symbols[::2], pair_symbols[1::2]] = True

    def _symbols_of(self, text: str) -> np.ndarray:
        return self._symbols[np.frombuffer(text.encode("utf-32-le"), "<u4")]

    def _forget_transitions(self) -> None:
        """Reset the transition table. Entries are packed as ``next_state_id << 8 | emitted + 1``."""
        self._states: list[State] = [_START_STATE]
        self._numbers = {_START_STATE: 0}
        self._table = np.zeros(len(self._joins) * self._max_states, np.int32)

    def _number_of(self, state: State) -> int:
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id
