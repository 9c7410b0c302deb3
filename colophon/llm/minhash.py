"""Executor-side routines for `near_duplicates`: shingling, MinHash signatures and clustering."""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from colophon.llm.batches import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    get_list_offsets,
    segment_sums,
)

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash signature settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. A shorter text forms a single shingle.
        percent: Minimum Jaccard similarity, in percent, for two shingle sets to match.
        coordinates: Signature length (number of hash functions).
        miss_rate: Accepted probability that a pair at exactly `percent` has too few collisions to
            be compared. The false negative rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 64
    miss_rate: float = 1e-6

    @property
    def min_collisions(self) -> int:
        """The highest threshold on matching coordinates that stays within `miss_rate`."""
        n = self.coordinates
        p = self.percent / 100
        miss_probability = 0.0
        for count in range(n):
            miss_probability += comb(n, count) * p**count * (1 - p) ** (n - count)
            if miss_probability > self.miss_rate:
                return max(count, 1)
        return n

    def reached(self, overlap, size, other_size):
        """Check whether two sets meet the Jaccard threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return each text's sorted, distinct 64-bit shingle hashes, after ASCII lowercasing."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            words.codes
        ]
        remaining = np.repeat(words.offsets[1:], words.counts) - np.arange(len(hashes))
        shingles = np.zeros_like(hashes)
        for step in range(self.shingle_words):
            shingles += np.roll(hashes, -step) * (remaining > step)
            shingles = (shingles ^ (shingles >> 29)) * _GOLDEN_RATIO
        counts = np.maximum(words.counts - self.shingle_words + 1, words.counts > 0)
        sets = [
            _sorted_unique(shingles[start : start + n])
            for start, n in zip(words.offsets, counts)
        ]
        return to_list_array(
            np.concatenate(sets).view(np.int64),
            lengths_to_offsets(list(map(len, sets))),
        )

    def sketches(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
        """Return each shingle set's 128-bit digest, size and signature (empty for an empty set)."""
        sets = self.shingle_sets(texts)
        shingles = sets.flatten().to_numpy().view(np.uint64)
        offsets = get_list_offsets(sets)
        digests = [
            xxhash.xxh3_128_digest(shingle_set)
            for shingle_set in np.split(shingles, offsets[1:-1])
        ]
        sizes = np.diff(offsets)
        starts = offsets[:-1][sizes > 0]
        multipliers = np.random.PCG64(0).random_raw(self.coordinates) | np.uint64(1)
        min_hashes = np.column_stack(
            [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
        )
        signatures = to_list_array(
            min_hashes.ravel().view(np.int64),
            lengths_to_offsets((sizes > 0) * self.coordinates),
        )
        return pa.array(digests, pa.binary()), sizes, signatures


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]


def cluster_block_members(members: pa.Table, similarity: MinHashConfig) -> np.ndarray:
    """Return each member's cluster label (`family`) after merging all matches within the block.

    Each member has `shingles`, a `signature`, and a `prefix` holding the coordinates of its rarest
    values. Members with the same `family` are already known to be connected. Each member with
    `probes` set merges the posting lists of its prefix to find candidates outside its own cluster.
    Longer posting lists are not scanned; their collisions are counted from the signatures instead.
    Candidates with enough collisions are verified against the full shingle sets.
    """
    labels = members["family"].to_numpy().copy()
    signatures = members["signature"].combine_chunks().flatten().to_numpy()
    signatures = signatures.reshape(len(members), -1)
    prefix_index = _PrefixIndex(signatures, members["prefix"].combine_chunks())
    sets = _ShingleSets(members["shingles"].combine_chunks())
    min_collisions = similarity.min_collisions

    for probe in np.flatnonzero(members["probes"].to_numpy()):
        candidates = prefix_index.merged(probe)
        candidates = candidates[labels[candidates] != labels[probe]]
        max_overlap = np.minimum(sets.n_shared[candidates], sets.n_shared[probe])
        candidates = candidates[
            similarity.reached(max_overlap, sets.sizes[candidates], sets.sizes[probe])
        ]
        collisions = np.count_nonzero(
            signatures[candidates] == signatures[probe], axis=1
        )
        candidates = candidates[
            np.argsort(-collisions)[: np.count_nonzero(collisions >= min_collisions)]
        ]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            if similarity.reached(
                sets.overlap(probe, candidate), sets.sizes[probe], sets.sizes[candidate]
            ):
                labels[labels == labels[probe]] = labels[candidate]
                candidates = candidates[labels[candidates] != labels[probe]]
    return labels


def compute_set_differences(sets: pa.Array, reference_index: int) -> pa.Array:
    """Subtract the shingle set at `reference_index` from each set."""
    shingles = sets.flatten().to_numpy()
    offsets = get_list_offsets(sets)
    is_novel = ~np.isin(
        shingles, shingles[offsets[reference_index] : offsets[reference_index + 1]]
    )
    return to_list_array(shingles[is_novel], lengths_to_offsets(is_novel)[offsets])


class _PrefixIndex:
    """Inverted index from each prefix (coordinate, value) pair to the block members that have it."""

    def __init__(self, signatures: np.ndarray, prefixes: pa.Array):
        self._offsets = get_list_offsets(prefixes)
        member_indices = np.repeat(np.arange(len(prefixes)), np.diff(self._offsets))
        coordinates = prefixes.flatten().to_numpy()
        posting_keys = signatures[member_indices, coordinates] ^ coordinates
        order = np.argsort(posting_keys)
        self._members = member_indices[order]
        self._starts = np.searchsorted(posting_keys[order], posting_keys, "left")
        self._ends = np.searchsorted(posting_keys[order], posting_keys, "right")

    def merged(self, member: int) -> np.ndarray:
        """Return the union of the member's posting lists."""
        prefix_slice = slice(self._offsets[member], self._offsets[member + 1])
        posting_lists = [
            self._members[a:b]
            for a, b in zip(self._starts[prefix_slice], self._ends[prefix_slice])
        ]
        return np.flatnonzero(np.bincount(np.concatenate(posting_lists)))


class _ShingleSets:
    """A block's shingle sets. `n_shared` counts each member's shingles found in another member."""

    def __init__(self, sets: pa.Array):
        offsets = get_list_offsets(sets)
        _, codes, counts = np.unique(
            sets.flatten(), return_inverse=True, return_counts=True
        )
        self.sizes = np.diff(offsets)
        self.n_shared = segment_sums(counts[codes] > 1, offsets)
        self._codes = np.split(codes, offsets[1:-1])
        self._marked_by = np.full(len(counts), -1)
        self._marking = -1

    def overlap(self, member: int, other: int) -> int:
        if self._marking != member:
            self._marked_by[self._codes[member]] = self._marking = member
        return np.count_nonzero(self._marked_by[self._codes[other]] == member)
