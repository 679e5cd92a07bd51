"""Labels and recall estimation for a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each text has one label per tree, and each symbol in a label is a MinHash of the text's shingles.
Two texts with similarity s match on a symbol with probability s, so they share a k-symbol prefix
in at least one tree with probability 1 - (1 - s^k)^trees. Shorter prefixes improve recall at a
higher cost.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelferry.llm.words import TokenizedTexts, combine_hashes, counts_to_offsets

SYMBOL_DTYPE = np.dtype("<u2")
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class Forest:
    """Similarity criteria and search parameters for an LSH forest.

    Attributes:
        shingle_words: Number of words per shingle. Text is lowercased and split on whitespace.
        threshold: Minimum Jaccard similarity between the shingle sets of linked texts.
        target_recall: Prefixes are shortened until the expected recall of links reaches this value.
        trees: Number of trees, and therefore of labels per text.
        depth: Number of symbols per label.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    target_recall: float = 0.99999
    trees: int = 32
    depth: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.trees <= 256 and self.depth > 0):
            raise ValueError(
                "a forest needs a threshold in (0, 1], 1 to 256 trees and some depth"
            )
        if self.match_chance(self.threshold, 1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach the target recall at this threshold"
            )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all texts and the shingle count per text."""
        return TokenizedTexts.of(pc.utf8_lower(texts)).shingles(self.shingle_words)

    def similarities(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the exact Jaccard similarity matrix between the ``left`` and ``right`` texts."""
        hashes, counts = self.shingles(texts.take(np.concatenate([left, right])))
        n_texts = len(counts)
        hash_ids = np.unique(hashes, return_inverse=True)[1]
        flat_indices = np.sort(
            hash_ids * n_texts + np.repeat(np.arange(n_texts), counts)
        )
        shingle_ids, text_ids = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], n_texts
        )
        set_sizes = np.bincount(text_ids)

        is_left = text_ids < len(left)
        on_both_sides = (
            np.bincount(shingle_ids, is_left) * np.bincount(shingle_ids, ~is_left) > 0
        )
        shared_mask = on_both_sides[shingle_ids]
        text_ids = text_ids[shared_mask]
        columns = (np.cumsum(on_both_sides) - 1)[shingle_ids[shared_mask]]
        n_columns = int(on_both_sides.sum())
        overlap = np.zeros((len(left), len(right)))
        for start in range(0, n_columns, _SHINGLE_BATCH_SIZE):
            width = min(_SHINGLE_BATCH_SIZE, n_columns - start)
            batch = slice(*np.searchsorted(columns, [start, start + width]))
            incidence = np.zeros((n_texts, width), np.float32)
            incidence[text_ids[batch], columns[batch] - start] = 1
            overlap += incidence[: len(left)] @ incidence[len(left) :].T
        return overlap / (
            set_sizes[: len(left), None] + set_sizes[len(left) :] - overlap
        )

    def signatures(self, texts: pa.Array) -> pa.Array:
        """Return each text's labels, concatenated in tree order, as one binary value."""
        hashes, counts = self.shingles(texts)
        values = hashes.astype(np.uint32)
        offsets = counts_to_offsets(counts)[:-1]
        symbol_indices = np.arange(self.trees * self.depth, dtype=np.uint64)
        # The hashes are already random, so multiplying by an odd number suffices as a permutation.
        multipliers = (
            combine_hashes(combine_hashes(symbol_indices, self.seed), 1).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.empty((len(multipliers), len(texts)), np.uint32)
        permuted = np.empty_like(values)
        for multiplier, minima in zip(multipliers, minhashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets, out=minima
            )
        return pa.array(
            [row.tobytes() for row in minhashes.T.astype(SYMBOL_DTYPE)], pa.binary()
        )

    def nodes(self, signatures: pa.Array, depth: int) -> np.ndarray:
        """Hash the first ``depth`` symbols of each label into a matrix of shape (trees, texts)."""
        labels = binary_to_matrix(signatures, SYMBOL_DTYPE).reshape(
            -1, self.trees, self.depth
        )
        multipliers = combine_hashes(np.arange(1, depth + 1, dtype=np.uint64), 0) | 1
        return (labels[:, :, :depth].astype(np.uint64) @ multipliers).T

    def match_chance(
        self, similarity: float | np.ndarray, depth: int
    ) -> float | np.ndarray:
        """Return the probability that two texts share a ``depth``-symbol prefix in any tree."""
        return 1 - (1 - similarity**depth) ** self.trees

    def sufficient_depth(
        self, link_counts: Mapping[float, int], searched_depth: int
    ) -> int:
        """Return the longest prefix length that is expected to reach the target recall.

        Each observed link is weighted by 1 / p, where p is the probability of finding a link of
        that similarity. One link exactly at the threshold is always assumed, so with no
        observations the returned depth is sufficient for any corpus.

        Args:
            link_counts: Number of links by similarity, found at prefix length ``searched_depth``.
        """
        similarities = np.maximum([self.threshold, *link_counts], self.threshold)
        estimated_links = np.array([1, *link_counts.values()]) / self.match_chance(
            similarities, searched_depth
        )
        for depth in range(searched_depth, 1, -1):
            if (
                estimated_links @ self.match_chance(similarities, depth)
                >= self.target_recall * estimated_links.sum()
            ):
                return depth
        return 1


def binary_to_matrix(values: pa.Array, dtype: np.dtype) -> np.ndarray:
    """Convert a non-empty array of equal-length binary values to a matrix, one row per value."""
    width = len(values[0].as_py())
    packed = values.cast(pa.binary(width))
    data = packed.buffers()[1].slice(packed.offset * width, len(packed) * width)
    return np.frombuffer(data, dtype).reshape(len(packed), -1)
