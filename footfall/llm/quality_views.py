"""Extract two separate feature views of a document: its text content and its page metadata."""

import math
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

FEATURE_VIEWS = ("content", "metadata")

_WORD_HASH_BUCKETS = 256
VIEW_DIMENSIONS = {"content": 256 + _WORD_HASH_BUCKETS, "metadata": 512}


def extract_content_features(text: bytes) -> bytes:
    """Return the square roots of the byte and hashed-word relative frequencies, as uint8 values."""
    words = text.lower().split()
    buckets = (
        np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % _WORD_HASH_BUCKETS
    )
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    word_freqs = np.bincount(buckets, minlength=_WORD_HASH_BUCKETS) / max(len(words), 1)
    return (
        np.rint(255 * np.sqrt(np.append(byte_freqs, word_freqs)))
        .astype(np.uint8)
        .tobytes()
    )


def extract_metadata_features(n_chars: int | None, *fields: bytes) -> bytes:
    """Return hashed indicators for a page's reported size, other `fields` and their pairwise crosses.

    The text itself is never used.
    """
    size_bucket = b"%d" % (2 * math.log2(1 + max(n_chars or 0, 0)))
    base_features = [
        b"%d=%b" % indexed_field for indexed_field in enumerate((size_bucket, *fields))
    ]
    indicators = bytearray(VIEW_DIMENSIONS["metadata"])
    for feature in (*base_features, *map(b"&".join, combinations(base_features, 2))):
        indicators[xxh3_64_intdigest(feature) % len(indicators)] = 255
    return bytes(indicators)


def build_feature_matrix(view: str, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack a view's features into a matrix with one row per packed value, scaled to [0, 1]."""
    values = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    return values.reshape(-1, VIEW_DIMENSIONS[view]) / np.float32(255)
