"""Encoding many texts with the ``tokenizers`` library, asking it about each distinct word only once."""

import os
from collections.abc import Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

# The most distinct pieces whose ids an encoder remembers.
_PIECE_CACHE_SIZE = 2**19
_PIECES_PER_CALL = 128
_CALLS_PER_BATCH = 256

# Kinds of byte. The four listed lead bytes are those with which non-ASCII white space begins.
_SPACE, _CONTROL, _MAYBE_BLANK, _SIGN, _LETTER, _NON_ASCII = range(6)
_BYTE_CLASS_TABLE = np.full(256, _NON_ASCII, np.uint8)
_BYTE_CLASS_TABLE[:128] = [
    _LETTER if chr(code).isalpha() else _SIGN if code > 32 else _CONTROL
    for code in range(128)
]
_BYTE_CLASS_TABLE[ord(" ")] = _SPACE
_BYTE_CLASS_TABLE[[0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_BLANK


def id_type(definition: str, end_id: int) -> str:
    """The narrowest NumPy type, of 16 or 32 bits, that holds every id of a tokenizer given as JSON."""
    return (
        "<u2"
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else "<u4"
    )


class Encoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated or padded.

    Byte-level BPE never merges across the start of a word or the end of a run of letters. Texts are cut there,
    and the ids of the distinct pieces are put together again, which is about ten times faster than encoding every
    occurrence. Other kinds of tokenizer, and texts that hold one of the added tokens, are encoded in one piece.
    """

    def __init__(self, definition: str, dtype: str):
        # A task has one core. The library's own threads would only compete for it, each with a heap of its own.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype(dtype)
        self.added = [
            token.content.encode()
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        vocabulary = self.tokenizer.get_vocab()
        self.divisible = _is_plain_byte_level(self.tokenizer, vocabulary)
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known_pieces = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """The ids of each text, which must be valid UTF-8."""
        divisible = [
            self.divisible and not any(token in text for token in self.added)
            for text in texts
        ]
        by_pieces = iter(
            self._encode_by_pieces([text for text, cut in zip(texts, divisible) if cut])
        )
        return [
            next(by_pieces) if cut else self._ids([text])
            for text, cut in zip(texts, divisible)
        ]

    def _encode_by_pieces(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        data = b"".join(texts)
        borders = np.cumsum([0, *map(len, texts)])
        kinds = _classify_bytes(data)
        cuts = _flag_word_starts(kinds)
        cuts[1:-1] |= (kinds[:-1] == _LETTER) & (
            (kinds[1:] == _SIGN) | (kinds[1:] <= _CONTROL)
        )
        cuts[borders] = True
        offsets = np.flatnonzero(cuts)

        # A dictionary lists values in order of appearance, so the known pieces keep their places.
        known = len(self.known_pieces)
        coded = pa.concat_arrays(
            [self.known_pieces, _to_binary_array(data, offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self.known_ids, self._encode_pieces(coded.dictionary[known:])]
        )
        self.known_pieces, self.known_ids = (
            coded.dictionary[:_PIECE_CACHE_SIZE],
            ids[:_PIECE_CACHE_SIZE],
        )

        payload, ends = _from_binary_array(ids.take(coded.indices[known:]))
        ends = ends[offsets.searchsorted(borders)].tolist()
        return [
            np.frombuffer(payload[start:end], self.dtype)
            for start, end in pairwise(ends)
        ]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """A piece that starts a word may follow any other, so many go into one call and are told apart by length."""
        data, offsets = _from_binary_array(pieces)
        opens_call = ~_flag_word_starts(_classify_bytes(data))[offsets]
        opens_call[::_PIECES_PER_CALL] = True
        ids = self._ids(
            [data[start:end] for start, end in pairwise(offsets[opens_call].tolist())]
        )
        ends = np.cumsum(self.token_bytes[ids]).searchsorted(offsets, "right")
        return _to_binary_array(ids.tobytes(), ends * self.dtype.itemsize)

    def _ids(self, texts: Sequence[bytes]) -> np.ndarray:
        batches = (
            texts[start : start + _CALLS_PER_BATCH]
            for start in range(0, len(texts), _CALLS_PER_BATCH)
        )
        encodings = chain.from_iterable(
            self.tokenizer.encode_batch_fast(
                [text.decode() for text in batch], add_special_tokens=False
            )
            for batch in batches
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.dtype
        )


def _is_plain_byte_level(tokenizer: Tokenizer, vocabulary: dict[str, int]) -> bool:
    splitter = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(symbol in vocabulary for symbol in splitter.alphabet())
        and not any(
            " " in token.content
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _classify_bytes(data: bytes) -> np.ndarray:
    return np.frombuffer(data.translate(_BYTE_CLASS_TABLE.tobytes()), np.uint8)


def _flag_word_starts(kinds: np.ndarray) -> np.ndarray:
    """For each position, the end included, whether a space is there and certainly no white space follows it."""
    starts = np.zeros(len(kinds) + 1, bool)
    starts[:-2] = (kinds[:-1] == _SPACE) & (kinds[1:] > _MAYBE_BLANK)
    return starts


def _to_binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _from_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """The inverse of ``_binary``."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]
