"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

A model compiles to a cascade of three automata, which is lazily composed with each text:

- the normaliser, which deterministically rewrites the longest matching sequence;
- the lexicon, a looped trie of pieces with byte-fallback arcs for unknown characters;
- for BPE models, an acceptor of the adjacent piece pairs that survive merging.

Weights use the tropical semiring: they add along a path, and the minimum total is chosen. Unigram
weights are negative log probabilities. BPE scores are only ranks, and the lowest-rank path does not
match the merge result. However, a sequence is a valid BPE output if and only if each adjacent pair
is (Berglund and van der Merwe, 2023), so the acceptor gives only the correct path a finite weight.

User-defined pieces bypass normalisation. Unigram models give their arcs a bonus. BPE models take
the leftmost-longest match and never merge it with other pieces.

All paths converge between two characters that are not adjacent in any piece. Texts are split at
these boundaries, and the distinct segments of a batch are composed and searched together using
vectorized operations.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tillflow.llm.piece_model import PieceType, PieceModel
from tillflow.llm.text import code_points, mix64

# Bound worker memory by limiting the transition cache size and the number of segments per search.
MAX_CACHED_PAIRS = 1 << 21
SEGMENT_BATCH_SIZE = 20_000

_FALLBACK_PENALTY = 10.0
_USER_DEFINED_BONUS_PER_BYTE = 0.1
_TEXT_PIECE_TYPES = (PieceType.NORMAL, PieceType.USER_DEFINED)
_NEVER_MATCH_PATTERN = re.compile(r"\A(?!)")
_SEGMENT_TERMINATOR = b"\xff" * 4
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(
    range(0xDC80, 0xDD00), "\N{REPLACEMENT CHARACTER}"
)

# An arc's label is a piece id or, for a fallback arc, the bitwise complement of its code point.
_NO_LABEL = 2**31 - 1


class Normaliser:
    """Applies the model's character and whitespace normalisation rules."""

    def __init__(self, model: PieceModel):
        self._model = model
        continuations = re.escape(
            "".join({char for old in model.rewrites for char in old[1:]})
        )
        self._clusters = re.compile(
            f"(?s)(.[{continuations}]+)" if continuations else "(?!)"
        )
        self._replacements = {
            ord(old): new for old, new in model.rewrites.items() if len(old) == 1
        }
        self._longest = max(map(len, model.rewrites), default=1)
        self._kept = _compile_longest_match_pattern(
            piece.replace(" ", "▁") for piece in model.user_defined
        )
        if any(self._clusters.match(f"a{piece}") for piece in model.user_defined):
            raise ValueError(
                "a user-defined piece must not begin with a combining character"
            )

    def __call__(self, text: str) -> str:
        if self._model.rewrites:
            parts = self._kept.split(text)
            parts[0::2] = map(self._rewrite_all, parts[0::2])
            text = "".join(parts)
        if self._model.trim_spaces:
            text = re.sub("  +", " ", text).lstrip(" ").rstrip(" ▁")
        return (f" {text}" if text and self._model.dummy_prefix else text).replace(
            "▁", " "
        )

    def _rewrite_all(self, text: str) -> str:
        parts = self._clusters.split(text)
        parts[0::2] = [part.translate(self._replacements) for part in parts[0::2]]
        parts[1::2] = map(self._rewrite, parts[1::2])
        return "".join(parts)

    def _rewrite(self, cluster: str) -> str:
        rewrites, start, parts = self._model.rewrites, 0, []
        while start < len(cluster):
            prefixes = (cluster[start : start + n] for n in range(self._longest, 1, -1))
            prefix = next(
                (prefix for prefix in prefixes if prefix in rewrites), cluster[start]
            )
            parts.append(rewrites.get(prefix, prefix))
            start += len(prefix)
        return "".join(parts)


class VocabularyTrie:
    """A trie of a model's pieces. States are prefixes; transitions are (state, character) pairs."""

    def __init__(self, model: PieceModel):
        ids = {
            p.text: n for n, p in enumerate(model.pieces) if p.kind in _TEXT_PIECE_TYPES
        }
        states = pd.Index(
            sorted({piece[:n] for piece in ids for n in range(len(piece) + 1)})
        )
        parents = states.get_indexer([state[:-1] for state in states[1:]])
        self._steps = pd.Index(
            [-1, *(parents << 32 | [ord(state[-1]) for state in states[1:]])]
        )
        self._labels = np.array([ids.get(state, -1) for state in states] + [-1])
        weights = [-piece.score for piece in model.pieces]
        self._weights = np.array([*weights, max(weights) + _FALLBACK_PENALTY])
        for piece, label in model.user_defined.items():
            bonus = _USER_DEFINED_BONUS_PER_BYTE * (len(piece.encode()) - 1)
            self._weights[label] = -1 if model.is_bpe else -bonus
        self._frozen = (
            _compile_longest_match_pattern(model.user_defined)
            if model.is_bpe
            else _NEVER_MATCH_PATTERN
        )

        pairs = {pair for piece in ids for pair in pairwise(map(ord, piece))}
        alphabet = sorted({code for pair in pairs for code in pair})
        self._letters = np.zeros(sys.maxunicode + 1, np.int32)
        self._letters[alphabet] = range(1, len(alphabet) + 1)
        self._apart = np.ones((len(alphabet) + 1,) * 2, bool)
        self._apart[*self._letters[np.array(list(pairs), int).reshape(-1, 2).T]] = False

    def cuts(self, text: str, codes: np.ndarray) -> np.ndarray:
        """Return the segment boundaries: offsets after the first character that no arc spans."""
        char_ids = np.pad(self._letters[codes], 1)
        is_boundary = self._apart[char_ids[:-1], char_ids[1:]]
        for match in self._frozen.finditer(text):
            is_boundary[match.start() : match.end()] = False
            is_boundary[list(match.span())] = True
        return 1 + np.flatnonzero(is_boundary[1:])

    def compose(self, codes: np.ndarray) -> np.ndarray:
        """Build the lattice arcs for the code points, as rows of sources, targets and labels."""
        sources = np.flatnonzero(codes <= sys.maxunicode)
        states = self._steps.get_indexer(codes[sources])
        labels = self._labels[states]
        arcs = [(sources, sources + 1, np.where(labels < 0, ~codes[sources], labels))]
        width = 1
        while len(sources := sources[states >= 0]):
            states = self._steps.get_indexer(
                states[states >= 0] << 32 | codes[sources + width]
            )
            labels, width = self._labels[states], width + 1
            match_starts = sources[labels >= 0]
            arcs.append((match_starts, match_starts + width, labels[labels >= 0]))
        return np.concatenate(arcs, axis=1)

    def weights(self, labels: np.ndarray) -> np.ndarray:
        """Return the weight of each arc. Fallback arcs cost more than any piece."""
        return self._weights[np.maximum(labels, -1)]


class PairAcceptor:
    """Accepts adjacent pairs that survive BPE merging. Transitions are computed lazily."""

    def __init__(self, model: PieceModel):
        self._texts = {n: piece.text for n, piece in enumerate(model.pieces)} | {
            _NO_LABEL: ""
        }
        self._ranks = {
            p.text: -p.score for p in model.pieces if p.kind == PieceType.NORMAL
        }
        self._frozen = set(model.user_defined.values())
        self._known = np.full(MAX_CACHED_PAIRS, np.iinfo(np.int64).max)
        self._allowed = np.zeros(MAX_CACHED_PAIRS, bool)

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each `right` label may follow the corresponding `left` label."""
        pairs = (left << 32) + right
        slots = (mix64(pairs.view(np.uint64)) % MAX_CACHED_PAIRS).astype(np.intp)
        allowed = self._allowed[slots]
        is_miss = self._known[slots] != pairs
        if is_miss.any():
            _, indices, inverse = np.unique(
                pairs[is_miss], return_index=True, return_inverse=True
            )
            sides = (side[is_miss][indices].tolist() for side in (left, right))
            allowed[is_miss] = np.array(list(map(self._survives_merging, *sides)))[
                inverse
            ]
            self._known[slots[is_miss]] = pairs[is_miss]
            is_stored = is_miss & (self._known[slots] == pairs)
            self._allowed[slots[is_stored]] = allowed[is_stored]
        return allowed

    def _survives_merging(self, *labels: int) -> bool:
        if not self._frozen.isdisjoint(labels):
            return labels[0] == _NO_LABEL
        pieces = [self._texts[label] if label >= 0 else chr(~label) for label in labels]
        parts = list("".join(pieces))
        while ranks := [
            self._ranks.get("".join(pair), math.inf) for pair in pairwise(parts)
        ]:
            if min(ranks) == math.inf:
                break
            i = ranks.index(min(ranks))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == list(filter(None, pieces))


class Transducer:
    """A compiled SentencePiece model that encodes text to token ids and decodes them back."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._normalise = Normaliser(model)
        self._lexicon = VocabularyTrie(model)
        self._pairs = PairAcceptor(model) if model.is_bpe else None

        indexed = list(enumerate(model.pieces))
        self._byte_ids = {
            int(p.text[1:-1], 16): n for n, p in indexed if p.kind == PieceType.BYTE
        }
        self._unknown = next(n for n, p in indexed if p.kind == PieceType.UNKNOWN)
        surfaces = {
            n: p.text.encode() for n, p in indexed if p.kind in _TEXT_PIECE_TYPES
        }
        surfaces |= {
            piece_id: bytes([byte]) for byte, piece_id in self._byte_ids.items()
        }
        surfaces[self._unknown] = model.unknown_surface
        self._surfaces = np.array(
            [surfaces.get(n, b"") for n, _ in indexed], dtype=object
        )
        self._kinds = np.array([piece.kind for piece in model.pieces], np.int8)

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """Encode each text as the token ids along its shortest path."""
        codes, boundaries, start = [], [], 0
        for text in texts:
            text = self._normalise(text or "")
            codes.append(code_points(text))
            boundaries.append(start + self._lexicon.cuts(text, codes[-1]))
            start += len(text)
        offsets = 4 * np.concatenate([[0], *boundaries])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(b"".join(codes))]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

        encoded = segments.dictionary_encode()
        batch_starts = range(0, len(encoded.dictionary), SEGMENT_BATCH_SIZE)
        paths = [
            self._search(encoded.dictionary[i : i + SEGMENT_BATCH_SIZE])
            for i in batch_starts
        ]
        paths = (
            pa.chunked_array(paths, pa.list_(pa.int32()))
            .combine_chunks()
            .take(encoded.indices)
        )
        ends = paths.offsets.to_numpy()[
            np.cumsum(list(map(len, boundaries)), dtype=int)
        ]
        return [
            self._fuse_unknown(ids)
            for ids in np.split(paths.values.to_numpy(), ends)[:-1]
        ]

    def decode(self, ids: np.ndarray | None) -> str:
        """Decode token ids to text."""
        ids = np.asarray([] if ids is None else ids)
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown
        ).astype(np.intp)
        kinds = self._kinds[ids]
        text = "".join(
            map(self._spell, np.split(ids, np.flatnonzero(kinds == PieceType.CONTROL)))
        )
        model = self._model
        for piece in (model.pieces[n] for n in ids[kinds != PieceType.CONTROL]):
            if piece.kind in _TEXT_PIECE_TYPES and (
                model.dummy_prefix or model.trim_spaces
            ):
                text = text.removeprefix(" ")
            if not model.trim_spaces or piece.text != " ":
                break
        return text

    def _spell(self, ids: np.ndarray) -> str:
        raw = b"".join(self._surfaces[ids].tolist())
        try:
            return raw.decode()
        except UnicodeDecodeError:
            return raw.decode(errors="surrogateescape").translate(
                _INVALID_BYTE_REPLACEMENTS
            )

    def _search(self, segments: pa.Array) -> pa.ListArray:
        """Encode UTF-32 segments to token ids, using the positions between characters as states."""
        joined = _SEGMENT_TERMINATOR.join([*segments.to_pylist(), b""])
        codes = np.frombuffer(joined, np.uint32).astype(np.int64)
        final_states = np.flatnonzero(codes > sys.maxunicode)
        start_states = np.append(0, final_states[:-1] + 1)
        depths = np.arange(len(codes)) - np.repeat(
            start_states, final_states - start_states + 1
        )
        predecessors, best_labels = self._shortest_paths(
            self._lexicon.compose(codes), depths
        )

        on_path = np.zeros(len(codes), bool)
        states = final_states
        while len(states):
            on_path[states] = True
            states = predecessors[states]
            states = states[depths[states] > 0]
        indices, labels = pd.factorize(best_labels[on_path])
        outputs = pa.array(
            map(self._output, labels.tolist()), pa.list_(pa.int32())
        ).take(indices)
        ends = np.append(0, np.cumsum(on_path)[final_states])
        return pa.ListArray.from_arrays(outputs.offsets.take(ends), outputs.values)

    def _shortest_paths(
        self, arcs: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the source and label of each state's best incoming arc.

        States are processed by depth, which is a topological order.
        """
        levels = depths[arcs[1]].astype(np.min_scalar_type(depths.max()))
        arcs = arcs[:, np.argsort(levels, kind="stable")]
        distance = np.where(depths == 0, 0.0, np.inf)
        predecessors = np.zeros_like(depths)
        best_labels = np.full_like(depths, _NO_LABEL)
        for start, end in pairwise(np.cumsum(np.bincount(levels))):
            source, target, label = level = arcs[:, start:end]
            if self._pairs:
                source, target, label = level[
                    :, self._pairs.accepts(best_labels[source], label)
                ]
            candidate_distance = distance[source] + self._lexicon.weights(label)
            np.minimum.at(distance, target, candidate_distance)
            best = candidate_distance == distance[target]
            predecessors[target[best]], best_labels[target[best]] = (
                source[best],
                label[best],
            )
        return predecessors, best_labels

    def _output(self, label: int) -> list[int]:
        if label >= 0:
            return [label]
        return [
            self._byte_ids.get(byte, self._unknown) for byte in chr(~label).encode()
        ]

    def _fuse_unknown(self, ids: np.ndarray) -> np.ndarray:
        is_unknown = ids == self._unknown
        return np.delete(ids, np.flatnonzero(is_unknown[:-1] & is_unknown[1:]))


def _compile_longest_match_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Compile a regex that captures the longest matching piece at each position."""
    alternatives = "|".join(map(re.escape, sorted(pieces, key=len, reverse=True)))
    return re.compile(f"({alternatives})") if alternatives else _NEVER_MATCH_PATTERN
