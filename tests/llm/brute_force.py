"""Brute-force reference implementations of the corpus operators."""

import re

import numpy as np
from xxhash import xxh64_intdigest


def duplicate_byte_masks(texts, min_bytes=100):
    """Yield a boolean mask per text, marking the bytes covered by a previously seen window."""
    seen = set()
    for content in ((text or "").encode() for text in texts):
        is_duplicate = np.zeros(len(content), bool)
        for start in range(len(content) - min_bytes + 1):
            window = content[start : start + min_bytes]
            if window in seen:
                is_duplicate[start : start + min_bytes] = True
            seen.add(window)
        yield is_duplicate


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_component_roots(fingerprints, max_distance=3):
    """Return the smallest index in each fingerprint's connected component by Hamming distance."""
    hashes = np.array([fingerprint % 2**64 for fingerprint in fingerprints], np.uint64)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    roots = np.arange(len(hashes))
    while (
        (new_roots := np.where(adjacency, roots, len(hashes)).min(axis=1)) != roots
    ).any():
        roots = new_roots
    return roots.tolist()


def nearest(vectors, query_id, k=10):
    """Return (distance, id) for the query's k nearest neighbours in an id-to-vector mapping."""
    ids = [vec_id for vec_id in vectors if vec_id != query_id]
    diffs = np.array([vectors[vec_id] for vec_id in ids], float) - np.array(
        vectors[query_id], float
    )
    return sorted(zip(np.sqrt((diffs**2).sum(axis=1)).tolist(), ids))[:k]
