"""Executor-side word shingle utilities: hashing, MinHash signatures, and exact pairwise overlaps within a block."""

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PRODUCTS_PER_PASS = 1 << 18
_SHINGLES_PER_PRODUCT = 4096


def extract_shingles(text: bytes, size: int) -> set[tuple]:
    """Return the distinct `size`-word shingles as unhashed word tuples. A shorter text yields a single shingle."""
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(size)))) or {tuple(words)}


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's shingles (see `extract_shingles`)."""
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
    hashes = np.zeros(max(len(word_hashes) - size, 0) + 1, np.uint64)
    for offset in range(min(size, len(word_hashes))):
        hashes += word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    hashes.sort()
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def compute_minhashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the MinHash signature. Each multiplier must be odd so that it permutes the 32-bit integers."""
    signature = np.full(len(multipliers), np.iinfo(np.uint32).max, np.uint32)
    hashes32 = hashes.astype(np.uint32)
    chunk_size = max(_PRODUCTS_PER_PASS // len(multipliers), 1)
    for start in range(0, len(hashes32), chunk_size):
        np.minimum(
            signature,
            (hashes32[start : start + chunk_size, None] * multipliers).min(axis=0),
            out=signature,
        )
    return signature


def pairwise_overlap_sizes(
    texts: list[bytes], size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the intersection and union sizes of the shingle sets for every pair of texts."""
    vocab = {}
    shingle_sets = (extract_shingles(text, size) for text in texts)
    ids_per_text = [
        np.array([vocab.setdefault(shingle, len(vocab)) for shingle in shingles])
        for shingles in shingle_sets
    ]
    set_sizes = np.array(list(map(len, ids_per_text)))
    rows = np.repeat(np.arange(len(texts)), set_sizes)
    shingle_ids = np.concatenate(ids_per_text)
    is_shared = np.bincount(shingle_ids) > 1
    rows = rows[is_shared[shingle_ids]]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]

    intersections = np.zeros((len(texts), len(texts)))
    for start in range(0, is_shared.sum(), _SHINGLES_PER_PRODUCT):
        in_chunk = (start <= columns) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence = np.zeros(
            (len(texts), columns[in_chunk].max() + 1 - start), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections, set_sizes[:, None] + set_sizes - intersections
