"""Word shingling, b-bit MinHash signatures, and the approximate and exact similarity matchers that tasks run."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

_SHINGLES_PER_CHUNK = 1024
_TOLERATED_DEVIATIONS = 5
_FREQUENT_SHINGLE_FRACTION = 1 / 32


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least `min_percent`.

    Texts are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than `shingle_words` words forms
    a single shingle. With the defaults, the false negative rate at the threshold is below 1 in 100,000.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 32
    rows_per_band: int = 4
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.n_hashes % 64
            or not 1 <= self.bits <= 32
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "MinHash needs a multiple of 64 hashes, 1 to 32 bits and a threshold of 1 to 100 percent"
            )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.rows_per_band

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct 64-bit hashes of a text's shingles, or an empty array if it has no words."""
        words = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(words))
        hashes = np.zeros(len(words) and len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = (
                hashes ^ words[offset : offset + len(hashes)]
            ) * self._multipliers[offset % self.n_hashes]
        hashes.sort()
        return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])

    def minima(self, hashes: np.ndarray) -> np.ndarray:
        """Return the minimum hash value under each permutation."""
        values = (hashes >> 32).astype(np.uint32)
        multipliers = self._multipliers.astype(np.uint32)[:, None]
        minima = np.full(self.n_hashes, 2**32 - 1, np.uint32)
        for start in range(0, len(values), _SHINGLES_PER_CHUNK):
            np.minimum(
                minima,
                (multipliers * values[start : start + _SHINGLES_PER_CHUNK]).min(axis=1),
                out=minima,
            )
        return minima

    def buckets(self, minima: np.ndarray) -> np.ndarray:
        """Return one 64-bit LSH bucket key per band for each row of minima."""
        weighted = (minima + np.uint64(1)) * self._multipliers
        return (
            weighted.reshape(len(minima), self.bands, self.rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, minima: np.ndarray) -> list[bytes]:
        """Pack the low `bits` of each row of minima into a signature of consecutive bit planes."""
        planes = (
            minima[:, None, :] >> np.arange(self.bits, dtype=np.uint32)[:, None] & 1
        )
        return [row.tobytes() for row in np.packbits(planes.astype(bool), axis=2)]

    def estimates(self, query: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from signature bit planes, correcting for random low-bit collisions."""
        mismatches = np.bitwise_count(
            np.bitwise_or.reduce(candidates ^ query[:, :, None], axis=0)
        ).sum(axis=0)
        return 1 - mismatches / self.n_hashes / (1 - 0.5**self.bits)

    def planes(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Convert signatures to an array of 64-bit words indexed by (plane, word, signature)."""
        words = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), self.bits, -1
        )
        return np.ascontiguousarray(words.transpose(1, 2, 0))

    def screen(
        self, signatures: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a prefilter matcher that rejects only pairs with an estimated similarity far below the threshold."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.min_percent / 100
        std_dev = math.sqrt(match_prob * (1 - match_prob) / self.n_hashes) / (
            1 - collision_prob
        )
        cutoff = self.min_percent / 100 - _TOLERATED_DEVIATIONS * std_dev
        planes = self.planes(signatures)
        return lambda query, candidates: candidates[
            self.estimates(planes[:, :, query], planes.take(candidates, axis=2))
            >= cutoff
        ]

    def confirm(
        self, texts: Sequence[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a matcher that verifies prefiltered pairs by exact Jaccard similarity of their unhashed shingles."""
        prefilter = self.screen(
            self.signatures(
                np.array([self.minima(self.shingle_hashes(text)) for text in texts])
            )
        )
        vocab: dict[tuple[bytes, ...], int] = {}
        sets = [
            np.fromiter(
                {
                    vocab.setdefault(shingle, len(vocab))
                    for shingle in self._shingles(text)
                },
                np.intp,
            )
            for text in texts
        ]
        sizes = np.array([len(shingles) for shingles in sets])
        overlaps = _IntersectionCounter(sets)

        def filter_by_jaccard(
            query: int, candidates: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            return candidates[
                (overlap > 0)
                & (
                    100 * overlap
                    >= self.min_percent * (sizes[query] + sizes[candidates] - overlap)
                )
            ]

        def find_matches(query: int, candidates: np.ndarray) -> np.ndarray:
            candidates = prefilter(
                query,
                filter_by_jaccard(
                    query,
                    candidates,
                    np.minimum(overlaps.most[query], overlaps.most[candidates]),
                ),
            )
            return (
                filter_by_jaccard(query, candidates, overlaps(query, candidates))
                if len(candidates)
                else candidates
            )

        return find_matches

    def _shingles(self, text: bytes) -> Iterator[tuple[bytes, ...]]:
        words = text.lower().split()
        return zip(
            *(words[offset:] for offset in range(min(self.shingle_words, len(words))))
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """Random odd multipliers. Multiplying by an odd number permutes the integers of any bit width."""
        return np.random.default_rng(self.seed).integers(
            0, 2**64, self.n_hashes, np.uint64
        ) | np.uint64(1)


class _IntersectionCounter:
    """Computes intersection sizes between sets of small integers.

    Frequent items are compared using bitsets, and the rest through an inverted index. `most` is an upper bound on
    each set's intersection sizes: the number of its items that appear in any other set.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        items = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), [len(item_set) for item_set in sets])
        self._sets = sets
        self._counts = np.bincount(items)
        self.most = np.bincount(set_ids[self._counts[items] > 1], minlength=len(sets))
        self._is_common = self._counts > max(len(sets) * _FREQUENT_SHINGLE_FRACTION, 1)
        is_common = self._is_common[items]
        word, bit = np.divmod(
            (np.cumsum(self._is_common) - 1)[items[is_common]].astype(np.uint64), 64
        )
        self._bits = np.zeros(
            (np.count_nonzero(self._is_common) // 64 + 1, len(sets)), np.uint64
        )
        np.add.at(self._bits, (word, set_ids[is_common]), 1 << bit)
        self._holders = set_ids[~is_common][np.argsort(items[~is_common])]
        self._ends = np.cumsum(self._counts * ~self._is_common)

    def __call__(self, query: int, candidates: np.ndarray) -> np.ndarray:
        rare_items = self._sets[query][~self._is_common[self._sets[query]]]
        counts = self._counts[rare_items]
        posting_idx = np.repeat(
            self._ends[rare_items] - np.cumsum(counts), counts
        ) + np.arange(counts.sum())
        bit_counts = np.bitwise_count(
            self._bits.take(candidates, axis=1) & self._bits[:, [query]]
        ).sum(axis=0, dtype=np.int64)
        return (
            bit_counts
            + np.bincount(self._holders[posting_idx], minlength=len(self._sets))[
                candidates
            ]
        )
