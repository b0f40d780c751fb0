"""Word shingles and their SuperMinHash signatures (Ertl, 2017)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staycast.llm.arrays import concat_ranges, splitmix64, split_words

_EMPTY_SLOT = np.iinfo(np.uint64).max


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return values[is_first]


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces a single
    shingle of all its words, and a text without words produces none.
    """
    words, indices, counts = split_words(pc.ascii_lower(texts))
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )

    # Zero-pad each text so that short texts still produce a full shingle.
    padded_lengths = counts + width
    starts = np.cumsum(padded_lengths) - padded_lengths
    padded = np.zeros(padded_lengths.sum() + width, np.uint64)
    padded[concat_ranges(starts, counts)] = hashes[indices]
    shingles = padded[:-width]
    for shift in range(1, width):
        shingles = splitmix64(shingles) + padded[shift : shift - width]
    sizes = np.maximum(counts - width + 1, counts > 0)
    return [
        _distinct(shingles[start : start + size]) for start, size in zip(starts, sizes)
    ]


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` 16-bit values for each set.

    The fraction of matching slots in two signatures estimates the sets' Jaccard similarity.

    Each element generates its own permutation of the slots and draws a value between ``j`` and
    ``j + 1`` for the slot at rank ``j``; each slot keeps its minimum. One element therefore rarely
    determines many slots, which cuts variance by up to half compared with independent MinHashes.
    Elements are processed rank by rank, and a set stops as soon as its slots are filled, since
    later ranks only produce larger values.
    """
    min_hashes = np.full((len(sets), num_slots), _EMPTY_SLOT)
    elements = np.concatenate(sets)
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    has_empty_slots = np.ones(len(sets), bool)
    permutations = row_offsets = None

    for rank, salt in enumerate(
        splitmix64(np.arange(1, num_slots + 1, dtype=np.uint64))
    ):
        hashes = splitmix64(elements ^ salt)
        slot = swap_index = rank + (((hashes >> 32) * (num_slots - rank)) >> 32).astype(
            np.int64
        )
        if rank:
            slot = permutations[row_offsets + swap_index]
            permutations[row_offsets + swap_index] = permutations[row_offsets + rank]
        np.minimum.at(
            min_hashes.ravel(),
            set_indices * num_slots + slot,
            (hashes & 0xFFFFFFFF) | (rank << 32),
        )

        has_empty_slots[has_empty_slots] = (
            min_hashes[has_empty_slots].max(axis=1) == _EMPTY_SLOT
        )
        is_active = has_empty_slots[set_indices]
        elements = elements[is_active]
        set_indices = set_indices[is_active]
        if not len(elements):
            break
        if rank:
            row_offsets = row_offsets[is_active]
        else:
            # Large sets finish after the first rank, so only small sets need stored permutations.
            identity = np.arange(num_slots, dtype=np.min_scalar_type(num_slots - 1))
            permutations = np.tile(identity, len(elements))
            row_offsets = num_slots * np.arange(len(elements))
            permutations[row_offsets + swap_index[is_active]] = 0
    return min_hashes.astype("<u2")
