"""Shuffle a corpus's suffixes into buckets as fragments instead of one record per suffix.

A suffix's window is its first ``length`` bytes, and its anchor (minimizer) is the window's 12-byte substring
with the lowest hash. The anchor determines the bucket, so suffixes with equal windows are co-located. Adjacent
suffixes usually share an anchor and are shuffled together as a fragment: the bytes that their windows cover.

A mark records a run of suffixes with duplicate windows. A ``distance`` of 0 means the windows also occur
in an earlier document; otherwise, they equal the windows that many bytes earlier in the same text.
"""

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from ticketrail.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    counts_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_runs,
)

ANCHOR_BYTES = 12
MARK_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("count", "<i4"),
        ("distance", "<i4"),
    ]
)

_LOCATION_DTYPE = np.dtype(
    [
        ("doc", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("anchor", "<i2"),
        ("size", "<i2"),
    ]
)
_BLOCK_HEADER = "<III"
_SLICE_BYTES = 2**16
_POSITION_MASK = np.uint64(2**17 - 1)


class Fragmenter:
    """Builds, partitions, deduplicates and serialises the fragments for windows of ``length`` bytes.

    ``heavy_anchors`` are hot keys with too many suffixes for one bucket, so those are partitioned by their full window.
    """

    def __init__(self, length: int, heavy_anchors: np.ndarray | None = None):
        self.length = length
        self._heavy_anchors = np.sort(
            np.zeros(0, np.uint64) if heavy_anchors is None else heavy_anchors
        )
        self._width = 2 * length - ANCHOR_BYTES
        self._type = np.dtype([*_LOCATION_DTYPE.descr, ("text", "u1", (self._width,))])

    @property
    def fragments_per_byte(self) -> float:
        """The expected density of anchors in a text."""
        return 2 / (self.length - ANCHOR_BYTES + 2)

    def cut(
        self, doc_ids: np.ndarray, variants: np.ndarray, texts: pa.Array
    ) -> Iterator[np.ndarray]:
        """Yield fragments that cover every complete window of the texts exactly once, one bounded slice at a time."""
        text_offsets = counts_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(
            b"".join([*texts.to_pylist(), bytes(self._width)]), np.uint8
        )
        split_points = np.union1d(text_offsets, text_offsets - self.length + 1)
        for slice_start in range(0, text_offsets[-1], _SLICE_BYTES):
            slice_end = min(slice_start + _SLICE_BYTES, text_offsets[-1])
            anchors = self._anchors(data[slice_start:], slice_end - slice_start)
            slice_splits = split_points[
                slice(*np.searchsorted(split_points, [slice_start, slice_end]))
            ]
            starts = np.sort(
                np.concatenate([find_runs(anchors)[0] + slice_start, slice_splits])
            )
            counts = np.diff(starts, append=slice_end)
            text_indices = np.searchsorted(text_offsets, starts, "right") - 1
            is_complete = (counts > 0) & (
                starts + self.length <= text_offsets[text_indices + 1]
            )
            starts = starts[is_complete]
            text_indices = text_indices[is_complete]
            fragments = self._filled(
                data, starts, counts[is_complete] + self.length - 1
            )
            fragments["doc"], fragments["variant"] = (
                doc_ids[text_indices],
                variants[text_indices],
            )
            fragments["start"] = starts - text_offsets[text_indices]
            fragments["anchor"] = anchors[starts - slice_start] - (starts - slice_start)
            yield fragments

    def anchor_keys(self, fragments: np.ndarray) -> np.ndarray:
        """Return the hash of each fragment's anchor."""
        return self._hashes(
            fragments, np.arange(len(fragments)), fragments["anchor"], ANCHOR_BYTES
        )

    def routes(self, fragments: np.ndarray) -> np.ndarray:
        """Return each fragment's partition key, a hash that is equal for fragments that share a window."""
        keys = self.anchor_keys(fragments)
        heavy_indices = np.flatnonzero(self._is_heavy(keys))
        keys[heavy_indices] = self._hashes(fragments, heavy_indices, 0, self.length)
        return keys

    def split_heavy(self, fragments: np.ndarray) -> np.ndarray:
        """Split fragments with a heavy anchor into one fragment per suffix."""
        if not len(self._heavy_anchors):
            return fragments
        is_heavy = self._is_heavy(self.anchor_keys(fragments))
        heavy = fragments[is_heavy]
        parents, offsets, starts = self.suffixes(heavy)
        data = np.concatenate([self.text(heavy), np.zeros(self._width, np.uint8)])
        exploded = self._filled(data, starts, np.full(len(starts), self.length))
        exploded["doc"], exploded["variant"] = (
            heavy["doc"][parents],
            heavy["variant"][parents],
        )
        exploded["start"], exploded["anchor"] = (
            heavy["start"][parents] + offsets,
            heavy["anchor"][parents] - offsets,
        )
        return concat_records([fragments[~is_heavy], exploded])

    def combine(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate fragments, returning the earliest occurrences and a mark for each duplicate's location."""
        content_offset = self._type.fields["size"][1]
        content = np.ascontiguousarray(_as_bytes(fragments)[:, content_offset:])
        column = pa.Array.from_buffers(
            pa.binary(content.shape[1]), len(content), [None, pa.py_buffer(content)]
        )
        content_ids = column.dictionary_encode().indices.to_numpy()
        dup_indices = np.flatnonzero(np.bincount(content_ids)[content_ids] > 1)
        dup_indices = dup_indices[
            np.lexsort(
                [
                    *(
                        fragments[name][dup_indices]
                        for name in ("start", "variant", "doc")
                    ),
                    content_ids[dup_indices],
                ]
            )
        ]
        duplicates = fragments.take(dup_indices)
        run_starts, run_lengths = find_runs(content_ids[dup_indices])
        in_later_doc = duplicates["doc"] > np.repeat(
            duplicates["doc"][run_starts], run_lengths
        )
        is_self_repeat = ~in_later_doc
        is_self_repeat[
            find_runs(content_ids[dup_indices], duplicates["variant"])[0]
        ] = False
        distances = np.where(is_self_repeat, np.diff(duplicates["start"], prepend=0), 0)
        marks = make_marks(
            duplicates["doc"],
            duplicates["variant"],
            duplicates["start"],
            self._suffix_counts(duplicates),
            distances,
        )
        retained_indices = np.delete(
            np.arange(len(fragments)), dup_indices[in_later_doc | is_self_repeat]
        )
        location_indices = find_runs(
            content_ids[dup_indices],
            duplicates["doc"],
            duplicates["variant"],
            duplicates["start"],
        )[0]
        return fragments.take(retained_indices), marks.take(
            location_indices[(in_later_doc | is_self_repeat)[location_indices]]
        )

    def with_partners(self, fragments: np.ndarray) -> np.ndarray:
        """Filter out fragments that cannot share a window with another fragment.

        At least half of a window's non-anchor bytes lie on one side of its anchor, so two fragments that
        share a window must match on that side.
        """
        context_bytes = (self.length - ANCHOR_BYTES + 1) // 2
        anchors = fragments["anchor"]
        left = np.flatnonzero(anchors >= context_bytes)
        right = np.flatnonzero(
            anchors + ANCHOR_BYTES + context_bytes <= fragments["size"]
        )
        indices = np.concatenate([left, right])
        starts = np.concatenate([anchors[left] - context_bytes, anchors[right]])
        index_bits = len(fragments).bit_length()
        context_keys = self._hashes(
            fragments, indices, starts, ANCHOR_BYTES + context_bytes
        )
        context_keys = np.sort(context_keys << index_bits | indices.astype(np.uint64))
        run_lengths = find_runs(context_keys >> index_bits)[1]
        is_candidate = np.zeros(len(fragments), bool)
        is_candidate[
            context_keys[np.repeat(run_lengths > 1, run_lengths)] & (2**index_bits - 1)
        ] = True
        return fragments.take(np.flatnonzero(is_candidate))

    def text(self, fragments: np.ndarray) -> np.ndarray:
        """Concatenate the fragments' text bytes, without padding."""
        return fragments["text"][self._used(fragments["size"])]

    def suffixes(
        self, fragments: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each suffix's fragment index, its offset in that fragment and its offset in ``text``."""
        counts = self._suffix_counts(fragments)
        parents = list_parent_indices(counts)
        offsets = concat_ranges(0, counts)
        return parents, offsets, counts_to_offsets(fragments["size"])[parents] + offsets

    def pack(self, fragments: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Serialise each group of ``counts[i]`` consecutive fragments to a compressed block with delta-encoded doc ids.

        All blocks are prepared at once, because a large corpus has many buckets and therefore very small blocks.
        """
        block_starts = counts_to_offsets(counts)[:-1]
        doc_deltas = np.diff(fragments["doc"], prepend=0)
        doc_deltas[block_starts] = fragments["doc"][block_starts]
        locations = np.array(_as_bytes(fragments)[:, : _LOCATION_DTYPE.itemsize])
        locations.view(_LOCATION_DTYPE)["doc"][:, 0] = doc_deltas
        texts = np.split(
            self.text(fragments), counts_to_offsets(fragments["size"])[block_starts[1:]]
        )
        return list(map(_block, np.split(locations, block_starts[1:]), texts))

    def unpack(self, blocks: Iterable[bytes]) -> np.ndarray:
        """Deserialise one or more blocks into a single array of fragments."""
        locations, texts = zip(*map(_unpack_block, blocks))
        counts = np.array([len(block_locations) for block_locations in locations])
        fragments = np.zeros(counts.sum(), self._type)
        _as_bytes(fragments)[:, : _LOCATION_DTYPE.itemsize] = np.concatenate(locations)
        prefix_sums = counts_to_offsets(fragments["doc"])
        fragments["doc"] = prefix_sums[1:] - np.repeat(
            prefix_sums[counts_to_offsets(counts)[:-1]], counts
        )
        fragments["text"][self._used(fragments["size"])] = np.concatenate(texts)
        return fragments

    def _anchors(self, data: np.ndarray, num_windows: int) -> np.ndarray:
        """Return the anchor positions of the first ``num_windows`` windows, taking the leftmost on hash ties."""
        num_candidates = self.length - ANCHOR_BYTES + 1
        size = num_windows + num_candidates - 1
        keys = np.ndarray(size, "<u8", data, strides=(1,)) * GOLDEN_GAMMA
        keys += np.ndarray(size, "<u4", data, offset=8, strides=(1,))
        keys *= GOLDEN_GAMMA
        keys &= ~_POSITION_MASK
        keys |= np.arange(size, dtype=np.uint64)
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        return (keys & _POSITION_MASK).view(np.int64)

    def _hashes(
        self,
        fragments: np.ndarray,
        indices: np.ndarray,
        starts: np.ndarray | int,
        size: int,
    ) -> np.ndarray:
        words = np.ndarray(
            max(fragments.nbytes - 7, 0), "<u8", _as_bytes(fragments), strides=(1,)
        )
        positions = indices * self._type.itemsize + _LOCATION_DTYPE.itemsize + starts
        keys = np.zeros(len(indices), np.uint64)
        for offset in [*range(0, size - 8, 8), size - 8]:
            keys = mix64(keys + words[positions + offset])
        return keys

    def _is_heavy(self, keys: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._heavy_anchors, keys, "right") > np.searchsorted(
            self._heavy_anchors, keys
        )

    def _filled(
        self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        fragments = np.empty(len(starts), self._type)
        fragments["size"] = sizes
        fragments["text"] = sliding_window_view(data, self._width)[starts] * self._used(
            sizes
        )
        return fragments

    def _used(self, sizes: np.ndarray) -> np.ndarray:
        mask_template = np.arange(2 * self._width) < self._width
        return sliding_window_view(mask_template, self._width)[self._width - sizes]

    def _suffix_counts(self, fragments: np.ndarray) -> np.ndarray:
        return fragments["size"] - (self.length - 1)


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays, copying raw bytes instead of individual fields."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def make_marks(*columns: np.ndarray | int) -> np.ndarray:
    """Build marks from one scalar or array per field of ``MARK_DTYPE``."""
    marks = np.empty(len(columns[0]), MARK_DTYPE)
    for name, column in zip(MARK_DTYPE.names, columns):
        marks[name] = column
    return marks


def merged(marks: np.ndarray) -> np.ndarray:
    """Merge marks that are contiguous in a text and have the same ``distance``."""
    marks = marks.take(
        np.lexsort([marks[name] for name in ("start", "variant", "doc")])
    )
    gaps = marks["start"] - counts_to_offsets(marks["count"])[:-1]
    run_starts = find_runs(marks["doc"], marks["variant"], marks["distance"], gaps)[0]
    merged_marks = marks.take(run_starts)
    merged_marks["count"] = np.add.reduceat(marks["count"], run_starts)
    return merged_marks


def _as_bytes(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _block(places: np.ndarray, text: np.ndarray) -> bytes:
    """Serialise one block. The locations in ``places`` are transposed into byte planes, which compress far better."""
    planes = pa.compress(places.T.tobytes(), "zstd", asbytes=True)
    header = struct.pack(_BLOCK_HEADER, len(places), len(planes), len(text))
    return header + planes + pa.compress(text, "zstd", asbytes=True)


def _unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    count, planes_size, text_size = struct.unpack_from(_BLOCK_HEADER, block)
    body = memoryview(block)[struct.calcsize(_BLOCK_HEADER) :]
    planes = _decompress(body[:planes_size], count * _LOCATION_DTYPE.itemsize)
    return planes.reshape(-1, count).T, _decompress(body[planes_size:], text_size)


def _decompress(data: memoryview, size: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size, "zstd", asbytes=True), np.uint8)
