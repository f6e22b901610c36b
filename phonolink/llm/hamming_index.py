"""SimHash fingerprints (Charikar, 2002) and exact Hamming search by multi-index hashing (Norouzi et al., 2012)."""

from collections.abc import Iterator

import numpy as np

from phonolink.llm.batches import chunk_by_size, spans
from phonolink.llm.words import mix64

_ROWS_PER_STEP = 1 << 19


def compute_simhashes(
    shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the 64-bit SimHash of each range of weighted shingles, using prefix sums for constant cost per range."""
    bits = np.unpackbits(mix64(shingles).view(np.uint8)).reshape(-1, 64)
    prefix_sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(
        (2 * bits.astype(np.int16) - 1) * weights.astype(np.int16)[:, None],
        axis=0,
        out=prefix_sums[1:],
    )
    return np.packbits(prefix_sums[ends] > prefix_sums[starts]).view(np.uint64)


class HammingIndex:
    """Index for finding all fingerprints of the same ``kind`` within Hamming distance ``radius`` of a query.

    Fingerprints are split into 4, 8 or 16 ``blocks``. Two fingerprints within the radius differ by at most
    ``radius // blocks`` bits in some block, so probing all such variants of every block gives no false negatives.
    """

    def __init__(
        self, fingerprints: np.ndarray, kinds: np.ndarray, radius: int, blocks: int
    ):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = blocks
        self._bits = 64 // blocks
        self._variants = np.flatnonzero(
            np.bitwise_count(np.arange(1 << self._bits)) <= radius // blocks
        )
        keys = self._keys_of(fingerprints, kinds).ravel()
        self._entries = np.argsort(keys)
        self._keys = keys[self._entries]

    def _cut(self, fingerprints: np.ndarray) -> np.ndarray:
        return (
            fingerprints.view(np.int64)[:, None] >> np.arange(0, 64, self._bits)
            & (1 << self._bits) - 1
        )

    def _keys_of(self, fingerprints: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        return (
            kinds[:, None] * self._blocks + np.arange(self._blocks)
        ) << self._bits | self._cut(fingerprints)

    def within_radius(
        self, fingerprints: np.ndarray, kind: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(query index, stored fingerprint index, Hamming distance)`` once per matching pair."""
        probes_per_query = self._blocks * len(self._variants)
        for query_slice in chunk_by_size(
            np.full(len(fingerprints), probes_per_query), _ROWS_PER_STEP
        ):
            probes = (
                self._keys_of(fingerprints[query_slice], np.array([kind]))[:, :, None]
                ^ self._variants
            ).ravel()
            starts = np.searchsorted(self._keys, probes)
            counts = np.searchsorted(self._keys, probes, "right") - starts
            for chunk in chunk_by_size(counts, _ROWS_PER_STEP):
                query_ids = (
                    query_slice.start
                    + np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
                    // probes_per_query
                )
                stored_ids, block_ids = np.divmod(
                    self._entries[spans(starts[chunk], counts[chunk])], self._blocks
                )
                diff_bits = fingerprints[query_ids] ^ self._fingerprints[stored_ids]
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self._radius)
                is_block_match = (
                    np.bitwise_count(self._cut(diff_bits[matches]))
                    <= self._radius // self._blocks
                )
                matches = matches[is_block_match.argmax(axis=1) == block_ids[matches]]
                distances = np.bitwise_count(diff_bits[matches])
                yield from zip(
                    query_ids[matches].tolist(),
                    stored_ids[matches].tolist(),
                    distances.tolist(),
                )
