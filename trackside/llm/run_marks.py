"""Compact fingerprints (marks) of run hashes, used to find runs a host's partitions may share.

Equal runs have equal fingerprints, so there are no false negatives. Occasional collisions only
cause extra runs to be counted in full.
"""

import zlib

import numpy as np

_FINGERPRINT_BITS = 24


def compute_fingerprints(run_hashes: np.ndarray) -> np.ndarray:
    """Fingerprint each 64-bit hash by XORing its high bits with its low bits."""
    mixed = (run_hashes >> (64 - _FINGERPRINT_BITS)) ^ run_hashes
    return mixed & ((1 << _FINGERPRINT_BITS) - 1)


def bucket_keys(buckets: np.ndarray | int, marks: np.ndarray) -> np.ndarray:
    """Encode each (bucket, fingerprint) pair as a single integer key, preserving sort order."""
    return buckets << _FINGERPRINT_BITS | marks


def group_fingerprints_by_bucket(
    run_hashes: np.ndarray, n_buckets: int
) -> list[np.ndarray]:
    """Bucket hashes modulo ``n_buckets`` and return each bucket's sorted, distinct fingerprints."""
    keys = np.sort(
        bucket_keys(run_hashes % n_buckets, compute_fingerprints(run_hashes))
    )
    buckets, fingerprints = np.divmod(
        keys[np.diff(keys, prepend=-1) > 0], 1 << _FINGERPRINT_BITS
    )
    return np.split(fingerprints, np.searchsorted(buckets, np.arange(1, n_buckets)))


def pack_marks(marks: np.ndarray) -> bytes:
    """Delta-encode and compress sorted fingerprints, byte-shuffling them for better compression."""
    deltas = np.diff(marks, prepend=0).astype("<u4")
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        compressor.compress(deltas.view(np.uint8).reshape(-1, 4).T.tobytes())
        + compressor.flush()
    )


def unpack_fingerprints(data: bytes) -> np.ndarray:
    deltas = np.frombuffer(zlib.decompress(data), np.uint8).reshape(4, -1).T.tobytes()
    return np.cumsum(np.frombuffer(deltas, "<u4"), dtype=np.int64)
