"""Byte-aligned variable-length integer encoding with separate control bytes (Stream VByte).

Each integer takes one to four data bytes. Its length is stored as a two-bit code, and four codes
are packed into a control byte, lowest bits first. Control bytes are stored separately from the
data and index lookup tables of lengths and masks, so decoding is branch-free and vectorized.
"""

import numpy as np

GROUP_SIZE = 4

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)
_LENGTHS = ((np.arange(256, dtype=np.uint8)[:, None] >> _SHIFTS) & 3) + 1
_MASKS = ((1 << 8 * _LENGTHS.astype(np.uint64)) - 1).astype(np.uint32)
_BYTES_USED = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, -1)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode unsigned 32-bit `values` as control and data bytes, zero-padded to whole groups."""
    padded = np.zeros(len(values) + -len(values) % GROUP_SIZE, "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(codes[i::GROUP_SIZE] << shift for i, shift in enumerate(_SHIFTS))
    byte_mask = _BYTES_USED.take(control, axis=0).ravel()
    return control.tobytes(), padded.view(np.uint8).compress(byte_mask).tobytes()


def decode(control: bytes, data: bytes) -> np.ndarray:
    """Decode the output of `encode`. The result includes any zero padding."""
    codes = np.frombuffer(control, np.uint8)
    lengths = _LENGTHS.take(codes, axis=0).ravel()
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    if offsets[-1] != len(data):
        raise ValueError("the control bytes do not match the data")
    unaligned_words = np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,))
    return unaligned_words.take(offsets[:-1]) & _MASKS.take(codes, axis=0).ravel()
