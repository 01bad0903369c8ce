"""Tokenize documents using a tokenizer file from the `tokenizers` library.

Words repeat often, and encoding a word with the library is about 100x slower than a cache lookup.
Texts are therefore split into pieces at boundaries that no token can span, and each worker caches
the token ids of the pieces it has already encoded.
"""

import os
import re
import string
import struct
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from footfall.llm.tasks import concat_with_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_CACHE_SIZE = 1_200_000

# Synthetic text covering every character class that can appear next to a split point.
_PROBE_TEXT = "It's  a  test,\n\n of CUTS...  é! 12 345 x'll <a>(b)\tÉté ?\r\n-z 中.  "

# Unicode normalisation and case folding map each of these letters independently of its context.
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


def _build_byte_mask(chars: str) -> np.ndarray:
    return np.isin(np.arange(256), list(chars.encode()))


_IS_LETTER = _build_byte_mask(string.ascii_letters)
_IS_PUNCTUATION = _build_byte_mask(string.punctuation)
_IS_VISIBLE = _IS_LETTER | _IS_PUNCTUATION | _build_byte_mask(string.digits)
# Non-ASCII whitespace has lead byte C2, E1, E2 or E3; no combining mark has a lead byte below CC.
_STARTS_VISIBLE = _IS_VISIBLE | np.isin(
    np.arange(256), np.r_[0xC3:0xCC, 0xCE:0xE1, 0xE4:0xEF]
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file readable by every executor, and the end-of-document token id.

    A relative `file` is resolved against the TOKENIZER_DIR environment variable.
    """

    file: str
    end_id: int

    def path(self) -> str:
        """Return the absolute path of the tokenizer file."""
        return os.path.abspath(
            os.path.join(os.environ.get("TOKENIZER_DIR", ""), self.file)
        )


def make_batch_tokenizer(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that tokenizes UTF-8 texts and appends the end id to each.

    Each text's token ids are packed into one binary value as little-endian unsigned 32-bit
    integers. They match the output of ``Tokenizer.encode(text, add_special_tokens=False)``.
    """
    path, job = vocabulary.path(), uuid.uuid4()
    end_id_bytes = np.array(vocabulary.end_id, TOKEN_ID_DTYPE).tobytes()

    def tokenize(texts: pa.Array) -> pa.Array:
        encoded = _get_cached_encoder(path, job).encode(texts.to_pylist())
        return pa.array([ids + end_id_bytes for ids in encoded], pa.binary())

    return tokenize


class PieceEncoder:
    """Encodes UTF-8 texts piece by piece, using a bounded cache of token ids.

    Splitting is valid for tokenizers that separate words from punctuation and whitespace before
    merging bytes. A piece that is a single plain word skips pre-tokenization and is passed directly
    to the model. Falls back to whole-text encoding if splitting changes the tokenizer's output on
    a probe text, and for any text that contains one of the tokenizer's added tokens.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._known: dict[bytes, bytes] = {}
        self._added = [
            t.content.encode() for t in tokenizer.get_added_tokens_decoder().values()
        ]
        self._tokenize_word = tokenizer.model.tokenize
        self._spelling = {ord(letter): self._spelt(letter) for letter in _LATIN_LETTERS}
        self._spelling[ord(" ")] = self._spelt(" a").removesuffix(self._spelt("a"))
        probe_texts = [
            _PROBE_TEXT.encode(),
            f"{_LATIN_LETTERS} {_LATIN_LETTERS}".encode(),
        ]
        self._may_cut = self._encode_cut(probe_texts) == list(
            map(self._encode_whole, probe_texts)
        )

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text."""
        if not self._may_cut:
            return list(map(self._encode_whole, texts))
        splittable = [not any(token in text for token in self._added) for text in texts]
        encoded = iter(self._encode_cut(list(compress(texts, splittable))))
        return [
            next(encoded) if ok else self._encode_whole(raw)
            for raw, ok in zip(texts, splittable)
        ]

    def _spelt(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to `text`."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return (
            "".join(word for word, _ in splitter.pre_tokenize_str(text))
            if splitter
            else text
        )

    def _encode_whole(self, raw: bytes) -> bytes:
        texts = [raw.decode(errors="replace")]
        return _pack_ids(
            self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
        )

    def _encode_piece(self, raw: bytes) -> bytes:
        word = raw.decode(errors="replace")
        if not _PLAIN_WORD.fullmatch(word):
            return self._encode_whole(raw)
        return _pack_ids(
            [token.id for token in self._tokenize_word(word.translate(self._spelling))]
        )

    def _encode_cut(self, texts: list[bytes]) -> list[bytes]:
        data, text_offsets = concat_with_offsets(texts)
        split_offsets = _find_safe_split_offsets(
            np.frombuffer(data, np.uint8), text_offsets
        )
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(
            pa.large_binary(), len(split_offsets) - 1, buffers
        )
        pieces = pieces.dictionary_encode()
        unique_pieces = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._look_up(unique_pieces), pa.large_binary()).take(
            pieces.indices
        )
        _, offsets, values = ids.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(split_offsets, text_offsets)
        ].tolist()
        return [
            values[start:end].to_pybytes() for start, end in zip(bounds, bounds[1:])
        ]

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._known) > _PIECE_CACHE_SIZE:
            # Evict the newer half of the cache, since frequent pieces tend to be inserted early.
            self._known = dict(islice(self._known.items(), _PIECE_CACHE_SIZE // 2))
        piece_ids = list(map(self._known.get, pieces))
        for i in [i for i, ids in enumerate(piece_ids) if ids is None]:
            piece_ids[i] = self._known[pieces[i]] = self._encode_piece(pieces[i])
        return piece_ids


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_cached_encoder(path: str, job: uuid.UUID) -> PieceEncoder:
    """Return the encoder shared by a worker's tasks, cached until a different `job` requests one."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PieceEncoder(tokenizer)


def _find_safe_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return `text_offsets` plus the byte offsets in between that are guaranteed token boundaries.

    It is safe to split before a space or newline that follows a visible character, before a space
    that precedes a visible character, and between a letter and punctuation.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = _IS_VISIBLE[prev_bytes] & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_split[1:-1] |= _IS_LETTER[prev_bytes] & _IS_PUNCTUATION[next_bytes]
    is_split[:-2] |= (prev_bytes == ord(" ")) & _STARTS_VISIBLE[next_bytes]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
