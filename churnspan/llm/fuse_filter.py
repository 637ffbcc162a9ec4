"""A static binary fuse filter (Graf and Lemire 2022): about 9.5 bits per key, with a false positive rate of 1/256.

Each key hashes to one cell in each of three consecutive segments. Cell values are assigned so that the XOR of an
inserted key's three cells equals its one-byte fingerprint.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from churnspan.llm.words import mix64, sorted_distinct


@dataclass(frozen=True)
class FuseFilter:
    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from uint64 keys, which may contain duplicates. Retry with a new seed on failure."""
        keys = sorted_distinct(keys)
        # Sizing parameters from the paper for a 3-wise filter (three cells per key).
        log_size = math.log(max(len(keys), 2))
        segment_length = 1 << min(18, int(log_size / math.log(3.33) + 2.25))
        cells_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6) / log_size)
        n_segments = max(3, math.ceil(len(keys) * cells_per_key / segment_length))
        for seed in count():
            candidate = cls(
                seed,
                segment_length,
                np.zeros((n_segments + seed // 4) * segment_length, np.uint8),
            )
            if candidate._fill(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[indices], axis=0) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(keys ^ mix64(np.full(1, self.seed + 1, np.uint64)))
        segments = (hashes >> np.uint64(8)) % np.uint64(
            len(self.cells) // self.segment_length - 2
        )
        steps = np.arange(3, dtype=np.uint64)[:, None]
        offsets = (mix64(hashes) >> (steps * np.uint64(18))) & np.uint64(
            self.segment_length - 1
        )
        return ((segments + steps) * np.uint64(self.segment_length) + offsets).astype(
            np.int64
        ), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign those cells in reverse. Return False on failure."""
        indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(indices.ravel(), minlength=len(self.cells))
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(key_index_sums, indices.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_cells = indices[:, peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.tile(peeled, 3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        if key_counts.any():
            return False
        for peeled, targets in reversed(rounds):
            self.cells[targets] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.cells[indices[:, peeled]], axis=0
            )
        return True
