"""Approximate string matching of benchmark passages against a chunk of texts.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a text that contains a passage of m characters with at most k edits
shares at least m + 1 - q(k + 1) of its q-grams, all on k + 1 adjacent diagonals. Diagonals are grouped into bands
that overlap by k (Rasmussen et al., 2006), so every match falls within a single band. A passage starts at every
character of an item, so hits are counted in a sliding window along each band. Only passages that reach the threshold
are aligned, and only within the band. The filter has no false negatives and the alignment is exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from linkrank.llm.batches import expand_ranges

BAND_STEP = 16

# A text range with more q-gram hits than this is split in half, and each half is searched separately.
MAX_HITS = 500_000

_ALIGNED_AT_ONCE = 20_000
_BORDER, _SPACE = 0, ord(" ")
_BASE = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LeakSettings:
    """Matching thresholds for leak detection. Lengths are in characters of normalized text.

    Attributes:
        passage_chars: passage length. Every substring of this length in an item is searched for; shorter items
            are matched in full.
        error_rate: edits allowed per passage character, capped so that at least one shared q-gram is guaranteed.
        q: q-gram length. Smaller values allow more edits but make the search more expensive.
        min_chars: minimum item length. Shorter items are ignored because they match by chance.
    """

    passage_chars: int = 80
    error_rate: float = 0.08
    q: int = 10
    min_chars: int = 20

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_chars <= self.passage_chars and self.error_rate >= 0
        ):
            raise ValueError(
                "need 0 < q <= min_chars <= passage_chars and error_rate >= 0"
            )

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance at which a passage of this length still matches."""
        return np.minimum(
            np.floor(length * self.error_rate + 1e-9), length // self.q - 1
        ).astype(np.int64)

    @property
    def band_step(self) -> int:
        """The stride between consecutive bands, in diagonals."""
        return max(BAND_STEP, int(self.edit_budget(self.passage_chars)))

    @property
    def band_width(self) -> int:
        """The number of diagonals in a band."""
        return self.band_step + int(self.edit_budget(self.passage_chars))


class NormalizedTexts(NamedTuple):
    """Concatenated, lowercased texts, with each run of non-alphanumeric characters collapsed to one space.

    Text i is ``codes[starts[i]:ends[i]]``. Subtracting ``offsets[i]`` from ``origins`` gives the corresponding
    positions in the original text.
    """

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray


def normalize_texts(texts: Sequence[str], border: int) -> NormalizedTexts:
    """Normalize and concatenate texts, separated by ``border`` sentinel characters that match nothing."""
    lengths = np.array([len(text) for text in texts], np.int64)
    offsets = np.cumsum(lengths + border) - lengths
    raw_codes = np.frombuffer(
        (" " * border).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    char_map = np.bincount(raw_codes).astype(np.uint32)
    alphabet = np.flatnonzero(char_map)
    char_map[alphabet] = [
        ord(char.upper()[0].lower()[0]) if char.isalnum() else _SPACE
        for char in map(chr, alphabet)
    ]
    codes = char_map.take(raw_codes)
    codes[np.append(0, offsets + lengths)[:, None] + np.arange(border)] = _BORDER
    origins = np.flatnonzero((codes != _SPACE) | (np.roll(codes, 1) > _SPACE))
    codes = codes.take(origins)
    starts = np.searchsorted(origins, offsets)
    ends = np.searchsorted(origins, offsets + lengths)
    ends -= codes[ends - 1] == _SPACE
    codes[ends] = _BORDER
    return NormalizedTexts(codes, starts, ends, origins, offsets)


def _qgram_hashes(codes: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(codes) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += codes[offset : offset + len(hashes)]
        hashes *= _BASE
    return hashes


class PassageIndex(NamedTuple):
    """Normalized benchmark items, their ordered passages, and an inverted index from q-gram hash to position."""

    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    seen: np.ndarray
    seen_shift: int

    @classmethod
    def build(cls, texts: Sequence[str], settings: LeakSettings) -> "PassageIndex":
        """Build an index of benchmark items, each identified by its position in ``texts``."""
        normalized = normalize_texts(texts, border=1)
        lengths = normalized.ends - normalized.starts
        excess_chars = np.maximum(lengths - settings.passage_chars, 0)
        n_passages = np.where(lengths >= settings.min_chars, excess_chars + 1, 0)
        items, starts = (
            arr.astype(np.int32)
            for arr in expand_ranges(normalized.starts, normalized.starts + n_passages)
        )
        ends = np.minimum(
            starts + settings.passage_chars, normalized.ends.astype(np.int32)[items]
        )
        _, positions = expand_ranges(
            normalized.starts,
            np.where(n_passages > 0, normalized.ends - settings.q + 1, 0),
        )
        hashes = _qgram_hashes(normalized.codes, settings.q)[positions]
        order = np.argsort(hashes, kind="stable")
        # A bitmap over the leading hash bits acts as a prefilter, so most text positions skip the binary search.
        shift = 32 - min(len(hashes).bit_length() + 5, 26)
        seen = np.zeros(1 << (32 - shift), bool)
        seen[hashes >> shift] = True
        return cls(
            normalized.codes,
            starts,
            ends,
            items,
            hashes[order],
            positions[order].astype(np.int32),
            seen,
            shift,
        )

    def search(
        self, codes: np.ndarray, settings: LeakSettings
    ) -> Iterator[tuple[int, int, int]]:
        """Yield matches in normalized text as (passage, end, edits). A match may be reported more than once."""
        for passages, diagonals in self._candidate_bands(codes, settings):
            for offset in range(0, len(passages), _ALIGNED_AT_ONCE):
                batch = slice(offset, offset + _ALIGNED_AT_ONCE)
                yield from self._align(
                    codes, passages[batch], diagonals[batch], settings
                )

    def _candidate_bands(
        self, codes: np.ndarray, settings: LeakSettings
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        hashes = _qgram_hashes(codes, settings.q)
        positions = np.flatnonzero(self.seen.take(hashes >> self.seen_shift))
        posting_starts, posting_ends = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        overlap = settings.passage_chars + settings.band_width
        pending_ranges = [(0, len(positions))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            if (
                high - low > 3 * overlap
                and (posting_ends[low:high] - posting_starts[low:high]).sum() > MAX_HITS
            ):
                middle = (low + high - overlap) // 2
                pending_ranges += [(low, middle + overlap), (middle, high)]
            else:
                hits, postings = expand_ranges(
                    posting_starts[low:high], posting_ends[low:high]
                )
                yield self._count_in_bands(
                    positions[low + hits], self.places[postings], settings
                )

    def _count_in_bands(
        self,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
        settings: LeakSettings,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the passages and starting diagonals of the bands that meet the q-gram lemma's hit threshold."""
        bands, band_offsets = np.divmod(
            text_positions - item_positions, settings.band_step
        )
        keys = bands * len(self.codes) + item_positions
        previous_band_keys = keys[
            band_offsets < settings.band_width - settings.band_step
        ] - len(self.codes)
        bands, item_positions = np.divmod(
            np.sort(np.concatenate([keys, previous_band_keys])), len(self.codes)
        )
        item_positions = item_positions.astype(np.int32)
        # Each hit falls within the passages [low, high), which all have the same length.
        low = np.searchsorted(self.ends, item_positions + settings.q)
        high = np.searchsorted(self.starts, item_positions, "right")
        lengths = self.ends[low] - self.starts[low]
        min_hits = lengths + 1 - settings.q * (settings.edit_budget(lengths) + 1)
        # Emit a passage at its first hit in a band, provided it also contains the hit that reaches the threshold.
        last_hit = np.arange(len(item_positions)) + min_hits - 1
        first_hit = np.flatnonzero(
            (last_hit < len(item_positions))
            & (bands.take(last_hit, mode="clip") == bands)
        )
        previous_high = np.where(
            (first_hit > 0) & (bands[first_hit - 1] == bands[first_hit]),
            high[first_hit - 1],
            0,
        )
        hits, passages = expand_ranges(
            np.maximum(low[last_hit[first_hit]], previous_high), high[first_hit]
        )
        return (
            passages,
            bands[first_hit[hits]] * settings.band_step + self.starts[passages],
        )

    def _align(
        self,
        codes: np.ndarray,
        passages: np.ndarray,
        diagonals: np.ndarray,
        settings: LeakSettings,
    ) -> Iterator[tuple[int, int, int]]:
        """Compute semi-global edit distance (free start and end in the text), one DP row at a time for all bands."""
        starts = self.starts[passages]
        lengths = self.ends[passages] - self.starts[passages]
        n_rows = int(lengths.max())
        width = settings.band_width
        # Use one column per band and the smallest integer dtype that fits, so each step runs over long, dense rows.
        windows = codes.take(
            diagonals + np.arange(n_rows + width)[:, None], mode="clip"
        )
        distances = np.zeros((width, len(passages)), np.min_scalar_type(n_rows + width))
        for row in range(n_rows):
            costs = distances + (
                windows[row : row + width] != self.codes.take(starts + row, mode="clip")
            )
            np.minimum(costs[:-1], distances[1:] + 1, out=costs[:-1])
            for step in range((width - 1).bit_length()):
                gap = 1 << step
                np.minimum(costs[gap:], costs[:-gap] + gap, out=costs[gap:])
            np.copyto(distances, costs, where=row < lengths)
        edits = distances.min(axis=0)
        ends = diagonals + lengths + distances.argmin(axis=0)
        is_match = edits <= settings.edit_budget(lengths)
        return zip(
            passages[is_match].tolist(),
            ends[is_match].tolist(),
            edits[is_match].tolist(),
        )
