"""A SentencePiece model as a cascade of weighted transducers over the tropical semiring.

1. The *normaliser* adds the dummy prefix, collapses extra spaces if the model requires it, and
   replaces spaces with the word boundary marker.
2. The *lexicon* is the closure of a trie over the pieces. Completing a piece emits its id, with
   its negated score as the weight. A fallback arc consumes any character that is not a piece
   and emits the ids of its UTF-8 bytes.
3. A BPE model also has an *acceptor* of piece pairs. A sequence is the BPE encoding if and only
   if each adjacent pair re-encodes to itself (Berglund and van der Merwe, 2023), so all other
   pairs get infinite weight. The acceptor's arcs are computed lazily.

Composing inputs with the cascade produces a lattice whose shortest paths are their encodings.
Short inputs are batched into a prefix tree and composed together. A long input is composed one
window at a time, and its path is emitted up to the point where all active paths agree.
"""

import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import sentencepiece_model_pb2 as proto

WORD_BOUNDARY_MARKER = "▁"

# Normaliser states: start of text, after a character, and after collapsed spaces.
START, WORD, GAP = range(3)

_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_STATES_PER_BATCH = 1 << 14
_PAIR_CACHE_SIZE = 1 << 18


@dataclass(frozen=True)
class PieceTransducer:
    """The compiled transducers for a SentencePiece model.

    ``normaliser[state][is_space]`` gives the next state and the string to emit before any copied
    character. The trie is built over reversed pieces: ``lexicon`` holds a (state, code point) key
    for each arc, and arc ``i`` leads to state ``i + 1`` and completes piece ``completed[i]``
    (-1 if none). Fallback labels are encoded as ``len(pieces)`` plus the code point.
    ``surfaces`` maps each id to its bytes for decoding.
    """

    normaliser: dict[int, tuple[tuple[int, str], tuple[int, str]]]
    lexicon: pd.Index
    completed: np.ndarray
    weights: np.ndarray
    byte_ids: np.ndarray
    pieces: list[str]
    merge_scores: dict[str, float]
    surfaces: pa.Array
    unknown_id: int
    longest_piece: int

    @classmethod
    def compile(cls, serialized: bytes) -> "PieceTransducer":
        """Compile a BPE or unigram model with byte fallback. Raise ``ValueError`` for others."""
        model = proto.ModelProto.FromString(serialized)
        _validate_model(model)
        trainer_spec = model.trainer_spec
        normalizer_spec = model.normalizer_spec
        pieces = [
            entry.piece if entry.type == entry.NORMAL else "" for entry in model.pieces
        ]
        scores = {
            piece: entry.score for piece, entry in zip(pieces, model.pieces) if piece
        }
        surfaces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode() for piece in pieces
        ]
        surfaces[trainer_spec.unk_id] = trainer_spec.unk_surface.encode()
        byte_ids = np.zeros(256, np.int32)
        for piece_id, entry in enumerate(model.pieces):
            if entry.type == entry.BYTE:
                surfaces[piece_id] = bytes.fromhex(entry.piece[3:5])
                byte_ids[surfaces[piece_id][0]] = piece_id
        fallback_score = min(scores.values()) - _UNKNOWN_PENALTY
        return cls(
            _build_normaliser(
                WORD_BOUNDARY_MARKER * normalizer_spec.add_dummy_prefix,
                normalizer_spec.remove_extra_whitespaces,
            ),
            *_build_trie(pieces),
            -np.array([*(entry.score for entry in model.pieces), fallback_score]),
            byte_ids,
            pieces,
            scores if trainer_spec.model_type == trainer_spec.BPE else {},
            pa.array(surfaces, pa.binary()),
            trainer_spec.unk_id,
            max(map(len, pieces)),
        )

    def normalise(self, text: str, state: int) -> tuple[str, int]:
        """Normalise ``text`` starting from ``state`` and return the output and the final state."""
        output = []
        for i, word in enumerate(text.split(" ")):
            if i:
                state, markers = self.normaliser[state][True]
                output.append(markers)
            if word:
                state, markers = self.normaliser[state][False]
                output.append(markers + word)
        return "".join(output), state

    def pair_acceptor(self) -> "PairAcceptor":
        """Create a pair acceptor for this model. Its start state is the unknown piece."""
        return PairAcceptor(self.pieces, self.merge_scores)

    def shortest_paths(
        self, inputs: Sequence[str], acceptor: "PairAcceptor"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode normalised inputs and return the flattened token ids and per-input offsets."""
        tree = _PrefixTree.of(inputs)
        lattice = _Lattice(self.unknown_id, acceptor)
        lattice.extend(len(tree.ends), self._compose(tree))
        return self._spell_bytes(*lattice.labels_to(tree.finals))

    def long_path(
        self, text: str, state: int, acceptor: "PairAcceptor", window: int
    ) -> Iterator[np.ndarray]:
        """Normalise and encode one text ``window`` characters at a time, yielding chunks of ids.

        Only states within one piece length of the end can gain outgoing arcs. The path up to
        their lowest common ancestor is final, so it is emitted and discarded. If a model's paths
        never converge, the lattice keeps growing by 16 bytes per character.
        """
        lattice = _Lattice(self.unknown_id, acceptor)
        overlap = ""
        for start in range(0, len(text), window):
            chunk, state = self.normalise(text[start : start + window], state)
            if not chunk:
                continue
            arcs = self._compose(_PrefixTree.of([overlap + chunk]), known=len(overlap))
            lattice.extend(len(chunk), arcs, origin=lattice.last - len(overlap))
            common_ancestor = lattice.meeting_point(self.longest_piece)
            yield self._spell_bytes(*lattice.labels_to(np.array([common_ancestor])))[0]
            lattice.restart_at(common_ancestor)
            overlap += chunk
            overlap = overlap[
                len(overlap) - min(self.longest_piece - 1, lattice.last) :
            ]
        yield self._spell_bytes(*lattice.labels_to(np.array([lattice.last])))[0]

    def _compose(
        self, tree: "_PrefixTree", known: int = 0
    ) -> Iterator[list[np.ndarray]]:
        """Yield [source, target, label, weight] of arcs into states after ``known``, by target."""
        for batch_start in range(known, len(tree.ends), _STATES_PER_BATCH):
            positions = tree.ends[batch_start : batch_start + _STATES_PER_BATCH]
            targets = tree.after[positions]
            states = np.zeros(len(positions), np.int64)
            matches = []
            while len(positions):
                arcs = self.lexicon.get_indexer(
                    states << _CODE_POINT_BITS | tree.symbols[positions]
                )
                labels = np.where(arcs < 0, -1, self.completed[arcs])
                if not matches:
                    labels = np.where(
                        labels < 0, len(self.pieces) + tree.symbols[positions], labels
                    )
                matches.append(
                    np.stack([tree.before[positions], targets, labels])[:, labels >= 0]
                )
                active = (arcs >= 0) & (tree.before[positions] > 0)
                positions = positions[active] - 1
                targets = targets[active]
                states = arcs[active] + 1
            arcs = np.hstack(matches[::-1])
            arcs = arcs.take(np.argsort(arcs[1], kind="stable"), axis=1)
            yield [*arcs, self.weights.take(arcs[2], mode="clip")]

    def _spell_bytes(
        self, labels: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        code_points = labels - len(self.pieces)
        widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], code_points, "right")
        ids = np.repeat(labels, widths)
        fallback_bytes = "".join(
            map(chr, code_points[code_points >= 0].tolist())
        ).encode()
        ids[ids >= len(self.pieces)] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return ids, np.append(0, np.cumsum(widths))[offsets]


class PairAcceptor(dict):
    """Maps ``left << 32 | right`` to whether label ``right`` may follow label ``left``.

    Results are computed on first access and kept in a bounded cache.
    """

    def __init__(self, pieces: Sequence[str], merge_scores: dict[str, float]) -> None:
        self._pieces = pieces
        self._merge_scores = merge_scores

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _PAIR_CACHE_SIZE:
            self.clear()
        self[pair] = not self._merge_scores or self._stay_apart(divmod(pair, 1 << 32))
        return self[pair]

    def _stay_apart(self, labels: tuple[int, int]) -> bool:
        pieces = self._pieces
        get_score = self._merge_scores.get
        label_texts = (
            pieces[label] if label < len(pieces) else chr(label - len(pieces))
            for label in labels
        )
        pair = [piece for piece in label_texts if piece]
        symbols = list("".join(pair))
        while True:
            scores = [
                get_score(left + right, -inf) for left, right in pairwise(symbols)
            ]
            if (best_score := max(scores, default=-inf)) == -inf:
                return symbols == pair
            i = scores.index(best_score)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]


class _Lattice:
    """Shortest paths from state 0 to every other state, stored as one backpointer per state.

    One path per state is also sufficient with the pair acceptor, which accepts only a single
    path for any prefix.
    """

    def __init__(self, start_label: int, acceptor: PairAcceptor) -> None:
        self._accepts = acceptor
        self._distance = array("d", [0])
        self._entered_by = array("i", [start_label])
        self._parent = array("i", [0])

    @property
    def last(self) -> int:
        return len(self._parent) - 1

    def extend(
        self, n_states: int, arcs: Iterable[list[np.ndarray]], origin: int = 0
    ) -> None:
        """Add states and relax their incoming arcs, whose endpoints are relative to ``origin``."""
        distance = self._distance
        incoming_label = self._entered_by
        parent = self._parent
        acceptor = self._accepts
        distance += array("d", [inf]) * n_states
        incoming_label += array("i", [0]) * n_states
        parent += array("i", [0]) * n_states
        for sources, targets, *rest in arcs:
            fields = (
                field.tolist() for field in (sources + origin, targets + origin, *rest)
            )
            for source, target, label, weight in zip(*fields):
                weight += distance[source]
                if (
                    weight < distance[target]
                    and acceptor[incoming_label[source] << 32 | label]
                ):
                    distance[target], incoming_label[target], parent[target] = (
                        weight,
                        label,
                        source,
                    )

    def labels_to(self, final_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened labels of the paths to ``final_states`` and per-path offsets."""
        states, offsets = _backtrack_paths(final_states, np.asarray(self._parent))
        return np.asarray(self._entered_by)[states], offsets

    def meeting_point(self, n_active: int) -> int:
        """Return the lowest common ancestor of the reachable states among the last ``n_active``."""
        active = {
            state
            for state in range(self.last + 1)[-n_active:]
            if self._distance[state] < inf
        }
        while len(active) > 1:
            furthest = max(active)
            active = active - {furthest} | {self._parent[furthest]}
        return active.pop()

    def restart_at(self, state: int) -> None:
        """Discard all states before ``state`` and renumber so that it becomes state 0."""
        del self._distance[:state], self._entered_by[:state]
        self._parent = array(
            "i", (max(parent - state, 0) for parent in self._parent[state:])
        )


@dataclass(frozen=True)
class _PrefixTree:
    """A prefix tree acceptor in which each input shares its common prefix with the previous one.

    ``symbols[j]`` leads from state ``before[j]`` to state ``after[j]``. State 0 is the root, state
    ``i + 1`` is first reached at position ``ends[i]``, and ``finals`` has each input's final state.
    """

    symbols: np.ndarray
    before: np.ndarray
    after: np.ndarray
    ends: np.ndarray
    finals: np.ndarray

    @classmethod
    def of(cls, inputs: Sequence[str]) -> "_PrefixTree":
        symbols = np.frombuffer("".join(inputs).encode("utf-32-le"), "<i4")
        lengths = np.fromiter(map(len, inputs), np.int32, len(inputs))
        sizes = lengths[lengths > 0]
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        positions = np.arange(len(symbols), dtype=np.int32)
        depth = positions - np.repeat(starts, sizes)
        prev_size = np.repeat(np.diff(starts, prepend=0), sizes)
        n_mismatches = np.cumsum(
            (depth >= prev_size) | (symbols != symbols[positions - prev_size]),
            dtype=np.int32,
        )
        is_new = n_mismatches > np.repeat(np.append(0, n_mismatches)[starts], sizes)
        # A symbol in a shared prefix reuses the most recently created state at the same depth.
        depth_order = np.argsort(
            depth.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        targets = np.empty_like(positions)
        targets[depth_order] = np.cumsum(is_new)[
            depth_order[np.maximum.accumulate(positions * is_new[depth_order])]
        ]
        final_states = np.zeros_like(lengths)
        final_states[lengths > 0] = targets[starts + sizes - 1]
        return cls(
            symbols,
            np.roll(targets, 1) * (depth > 0),
            targets,
            np.flatnonzero(is_new),
            final_states,
        )


def _backtrack_paths(
    final_states: np.ndarray, parent: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened non-root states on the path to each final state, and per-path offsets.

    Uses pointer jumping: each step doubles the known part of each path and the ``parent`` stride.
    """
    path_ids = np.flatnonzero(final_states)
    visited = final_states[path_ids]
    steps_back = np.zeros_like(path_ids)
    stride = 1
    while (active := np.flatnonzero(parent[visited])).size:
        path_ids = np.append(path_ids, path_ids[active])
        steps_back = np.append(steps_back, steps_back[active] + stride)
        visited = np.append(visited, parent[visited[active]])
        parent, stride = parent[parent], 2 * stride
    offsets = np.append(
        0, np.cumsum(np.bincount(path_ids, minlength=len(final_states)))
    )
    states = np.empty_like(visited)
    states[offsets[path_ids + 1] - 1 - steps_back] = visited
    return states, offsets


def _validate_model(model) -> None:
    trainer_spec = model.trainer_spec
    normalizer_spec = model.normalizer_spec
    inner_marker_pattern = re.compile(
        f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}"
    )
    checks = {
        "is neither BPE nor unigram": trainer_spec.model_type
        not in (trainer_spec.BPE, trainer_spec.UNIGRAM),
        "has no byte fallback": not trainer_spec.byte_fallback,
        "rewrites characters": bool(normalizer_spec.precompiled_charsmap),
        "does not mark spaces": not normalizer_spec.escape_whitespaces,
        "has pieces that span words": any(
            inner_marker_pattern.search(entry.piece) for entry in model.pieces
        ),
        "has user-defined or unused pieces": any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ),
    }
    if errors := [message for message, failed in checks.items() if failed]:
        raise ValueError(f"cannot compile a model that {' and '.join(errors)}")


def _build_normaliser(prefix: str, collapse_spaces: bool) -> dict:
    if collapse_spaces:
        return {
            START: ((WORD, prefix), (START, "")),
            WORD: ((WORD, ""), (GAP, "")),
            GAP: ((WORD, WORD_BOUNDARY_MARKER), (GAP, "")),
        }
    return {
        START: ((WORD, prefix), (WORD, prefix + WORD_BOUNDARY_MARKER)),
        WORD: ((WORD, ""), (WORD, WORD_BOUNDARY_MARKER)),
    }


def _build_trie(pieces: Sequence[str]) -> tuple[pd.Index, np.ndarray]:
    transitions, piece_id_by_state = {}, {}
    for piece_id, piece in enumerate(pieces):
        state = 0
        for symbol in reversed(piece):
            state = transitions.setdefault(
                state << _CODE_POINT_BITS | ord(symbol), len(transitions) + 1
            )
        piece_id_by_state[state] = piece_id
    outputs = [piece_id_by_state.get(state, -1) for state in transitions.values()]
    return pd.Index(list(transitions)), np.array(outputs)
