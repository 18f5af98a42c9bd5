"""Batch Viterbi segmentation that reuses computation across common word prefixes.

Iterating over sorted words is equivalent to a depth-first trie traversal. The lattice of the current
path is kept as a stack: each word pops it back to the common prefix and extends it from there.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from itertools import compress, count
from operator import ne

# Out-of-vocabulary characters score this far below the lowest-scoring piece, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0

_MAX_CACHED_STEPS = 300_000

# The forward score of a prefix, the last piece of its best path, and its active suffix: the longest
# suffix that is also a prefix of some piece. No later piece can start before that suffix.
_Node = tuple[float, str, str]


class Segmenter:
    """Splits words into vocabulary pieces. An out-of-vocabulary character becomes its own piece.

    For a unigram model the scores are log probabilities, and the best path maximises their sum.

    For a BPE model (``merges``) they are merge priorities, so their sum is meaningless. Instead, a
    sequence is the BPE encoding if and only if every adjacent pair, encoded in isolation, yields
    the same two pieces (Berglund and van der Merwe, 2023). Allowing only such transitions leaves
    exactly one path to each lattice node, which is the BPE encoding.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool):
        self._scores, self._merges = scores, merges
        self._unknown = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._beginnings = {
            piece[: last + 1] for piece in scores for last in range(len(piece))
        }
        self._steps_into = lru_cache(_MAX_CACHED_STEPS)(self._final_pieces)
        self._may_follow = lru_cache(_MAX_CACHED_STEPS)(self._stay_apart)

    def segment(self, words: Sequence[str]) -> Iterator[tuple[int, list[str]]]:
        """Yield each word's index in ``words`` and its pieces, in lexicographic word order."""
        lattice, prev_word = [(0.0, "", "")], ""
        for index in sorted(range(len(words)), key=words.__getitem__):
            word = words[index]
            common_prefix_len = next(
                compress(count(), map(ne, prev_word, word)), len(prev_word)
            )
            del lattice[common_prefix_len + 1 :]
            for end in range(len(lattice), len(word) + 1):
                lattice.append(self._best_step(word, end, lattice))
            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(lattice[end][1])
                end -= len(pieces[-1])
            yield index, pieces[::-1]

    def _best_step(self, word: str, end: int, lattice: list[_Node]) -> _Node:
        """Compute the lattice node for ``word[:end]``, preferring the longer piece on ties."""
        active_suffix, candidates = self._steps_into(lattice[-1][2] + word[end - 1])
        best = None
        for piece, score in candidates:
            forward_score, prev_piece, _ = lattice[end - len(piece)]
            if self._merges:
                if self._may_follow(prev_piece, piece):
                    return forward_score + score, piece, active_suffix
            elif best is None or forward_score + score > best[0]:
                best = forward_score + score, piece, active_suffix
        return best

    def _final_pieces(self, text: str) -> tuple[str, list[tuple[str, float]]]:
        """Return the text's active suffix and the scored pieces it ends with, longest first."""
        suffixes = [text[start:] for start in range(len(text))]
        active_suffix = next(
            (suffix for suffix in suffixes if suffix in self._beginnings), ""
        )
        pieces = (
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        )
        return active_suffix, [
            (piece, self._scores.get(piece, self._unknown)) for piece in pieces
        ]

    def _stay_apart(self, prev_piece: str, piece: str) -> bool:
        """Check whether BPE-encoding two concatenated pieces yields the same pieces."""
        return self._merged(prev_piece + piece) == (
            [prev_piece, piece] if prev_piece else [piece]
        )

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest priority first and leftmost on ties."""
        parts = list(text)
        while True:
            pairs = enumerate(map(str.__add__, parts, parts[1:]))
            candidates = [
                (-self._scores[pair], pos)
                for pos, pair in pairs
                if pair in self._scores
            ]
            if not candidates:
                return parts
            pos = min(candidates)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
