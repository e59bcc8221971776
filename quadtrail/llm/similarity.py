"""The near-duplicate similarity criterion, and candidate filtering and verification within a tile of documents."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from quadtrail.llm.setsketch import REGISTER_DTYPE, JointLikelihood, build_sketches

_PROBE_BATCH_SIZE = 32


@dataclass(frozen=True)
class JaccardSimilarity:
    """Treat texts as near duplicates if the Jaccard similarity of their shingle sets is at least `threshold`.

    Candidates come from LSH banding: two texts are compared if their sketches match in all
    `band_width` registers of any of the `bands`. With the defaults, the false negative probability
    is 5 in 10 million at a similarity of exactly 0.8, and 1 in 7 billion at 0.85. A lower threshold
    needs narrower or more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 48
    band_width: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_width) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )
        if self.miss_chance() > 0.01:
            raise ValueError(
                f"these bands would miss {self.miss_chance():.0%} of the pairs at the threshold"
            )

    def miss_chance(self) -> float:
        """Return the probability that a pair exactly at the threshold matches in no band."""
        return (1 - self.threshold**self.band_width) ** self.bands

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct ASCII-lowercased n-grams of `shingle_words` words. A shorter text is a single shingle."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(
                    *(
                        words[start:]
                        for start in range(min(self.shingle_words, len(words)))
                    )
                ),
            )
        )

    def summarise(self, texts: pa.Array) -> list[pa.Array]:
        """Return the size and serialised sketch of each text's shingle set."""
        shingle_sets = (
            self.shingles(text or b"") for text in texts.cast(pa.binary()).to_pylist()
        )
        hash_sets = [
            np.fromiter(map(xxh3_64_intdigest, shingles), np.uint64, len(shingles))
            for shingles in shingle_sets
        ]
        sketches = build_sketches(hash_sets, self.bands * self.band_width)
        return [
            pa.array(map(len, hash_sets), pa.int64()),
            pa.array(map(bytes, sketches), pa.binary()),
        ]

    def screen(self, tile: pa.Table) -> pa.Table:
        """Filter a tile to the rows that are in at least one candidate pair, based on their sketches."""
        is_candidate = np.zeros(len(tile), bool)
        for left_rows, right_rows in self._plausible_pairs(tile):
            is_candidate[left_rows] = is_candidate[right_rows] = True
        return tile.filter(is_candidate)

    def verify(self, tile: pa.Table) -> pa.Table:
        """Verify a tile's candidate pairs by exact Jaccard similarity, and return a spanning forest of the matches.

        Pairs already in the same connected component are skipped, so there are fewer edges than rows.
        """
        texts = tile["text"].cast(pa.binary())
        doc_ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy().copy()
        get_shingles = cache(lambda row: self.shingles(texts[row].as_py()))
        threshold = Fraction(str(self.threshold))
        edges = []
        for left_rows, right_rows in self._plausible_pairs(tile):
            for left, right in zip(left_rows.tolist(), right_rows.tolist()):
                if components[left] == components[right]:
                    continue
                intersection_size = len(get_shingles(left) & get_shingles(right))
                union_size = (
                    len(get_shingles(left))
                    + len(get_shingles(right))
                    - intersection_size
                )
                if (
                    intersection_size * threshold.denominator
                    >= union_size * threshold.numerator
                ):
                    edges.append((left, right))
                    components[components == components[right]] = components[left]
        endpoints = doc_ids[np.array(edges, int).reshape(-1, 2)]
        return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    def _plausible_pairs(
        self, tile: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of candidate pairs between the tile's two blocks, in batches.

        A candidate pair has different `party` values and passes the size and sketch filters. A pair
        that also matches in an earlier band is skipped, because that band's tile handles it.
        """
        sizes, parties, blocks = (
            tile[name].to_numpy() for name in ("n_shingles", "party", "block")
        )
        low_block, high_block, band = (
            tile[name][0].as_py() for name in ("low", "high", "band")
        )
        registers = np.frombuffer(
            b"".join(tile["registers"].to_pylist()), REGISTER_DTYPE
        ).reshape(len(tile), -1)
        earlier_bands = registers.reshape(len(tile), self.bands, self.band_width)[
            :, :band
        ]
        probes = np.flatnonzero(blocks == low_block)
        targets = np.flatnonzero(blocks == high_block)
        for start in range(0, len(probes), _PROBE_BATCH_SIZE):
            batch = probes[start : start + _PROBE_BATCH_SIZE, None]
            eligible = (parties[batch] != parties[targets]) & (
                (low_block != high_block) | (batch < targets)
            )
            min_size = np.minimum(sizes[batch], sizes[targets])
            max_size = np.maximum(sizes[batch], sizes[targets])
            probe_indices, target_indices = np.nonzero(
                eligible & (min_size + 0.5 >= self.threshold * max_size)
            )
            left_rows = batch[probe_indices, 0]
            right_rows = targets[target_indices]
            likelihood = JointLikelihood(
                registers[left_rows],
                registers[right_rows],
                sizes[left_rows],
                sizes[right_rows],
            )
            is_candidate = likelihood.allows(self.threshold)
            left_rows = left_rows[is_candidate]
            right_rows = right_rows[is_candidate]
            is_first_match = (
                ~(earlier_bands[left_rows] == earlier_bands[right_rows])
                .all(axis=2)
                .any(axis=1)
            )
            yield left_rows[is_first_match], right_rows[is_first_match]
