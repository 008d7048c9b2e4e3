"""Encoding whole texts into token ids with the `tokenizers` library."""

import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from placeloom.functions.arrays import nest, vectorized
from placeloom.llm.kernels.batches import text_bytes, iter_text_slices
from placeloom.schemas import INT

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Binary `ids` columns hold little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 4 << 20
_MEMORY_BYTES = 16 << 20
_PIECES_PER_CALL = 1024
# Pieces that are safe to concatenate: `_word_boundary_mask` would split them at the same boundaries.
_JOINABLE_PATTERN = r"(?s)^[ \n].*[!-~\x{C0}-\x{7FF}]$"


@dataclass(frozen=True)
class Vocabulary:
    """A serialized tokenizer definition, sent to executors with each task, and the end-of-document id."""

    definition: str = field(repr=False)
    end_id: int = 0

    @classmethod
    def load(cls, path: str | None = None, end_id: int = 0) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level tokenizer in `TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[object, np.ndarray]]:
        """Yield each row's `key` and the token ids of its `text`, with `end_id` appended."""
        encoder = None
        for batch in batches:
            encoder = encoder or _CachingEncoder(self.definition)
            encoded = (
                ids
                for texts in iter_text_slices(batch["text"], _SLICE_BYTES)
                for ids in encoder.encode(texts)
            )
            for key, ids in zip(batch["key"].to_pylist(), encoded):
                yield key, np.append(ids, TOKEN_ID_DTYPE.type(self.end_id))


class _CachingEncoder:
    """Caches the token ids of each distinct word, which makes encoding several times faster.

    Texts are split only where a byte-level tokenizer always splits them, so the ids match those of
    encoding the whole text. For other tokenizers, texts are not split.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        vocab = tokenizer.get_vocab()
        self._may_cut = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocab.keys() >= set(ByteLevel.alphabet())
            and not any(
                token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
                for token in added_tokens.values()
            )
        )
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _word_boundary_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pa.Array.from_buffers(
            pa.large_string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return np.split(
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets[1:-1])],
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._known.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = pc.index_in(pieces, self._known).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_joinable = (
            pc.match_substring_regex(
                pieces.take(cache_misses), _JOINABLE_PATTERN
            ).to_numpy(False)
            & self._may_cut
        )
        joinable = cache_misses[is_joinable]
        standalone = cache_misses[~is_joinable]
        batches = (
            joinable[start : start + _PIECES_PER_CALL]
            for start in range(0, len(joinable), _PIECES_PER_CALL)
        )
        new_ids = [self._tokenize_together(pieces.take(batch)) for batch in batches]
        new_ids.append(
            pa.array(map(self._tokenize, pieces.take(standalone)), self._known_ids.type)
        )
        new_indices = np.concatenate([joinable, standalone])
        cache_indices[new_indices] = len(self._known) + np.arange(len(new_indices))
        self._known = pa.concat_arrays([self._known, pieces.take(new_indices)])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        return self._known_ids.take(cache_indices)

    def _tokenize(self, text: pa.Scalar) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.as_py()], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)

    def _tokenize_together(self, pieces: pa.Array) -> pa.Array:
        """Tokenize the concatenated pieces, then split the ids per piece using each token's byte length."""
        data, offsets = text_bytes(pieces)
        ids = self._tokenize(pa.scalar(data.tobytes(), pa.string()))
        return nest(
            ids,
            np.diff(
                np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
            ),
        )


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte but the last, whether the byte-level pre-tokenizer always splits after it.

    A split is guaranteed between a visible character and a space or newline, and between a-z and a
    full stop or comma. No character from U+00C0 to U+07FF (lead byte C3 to DF) is whitespace.
    """
    current, following = data[:-1], data[1:]
    is_visible = (current > ord(" ")) & (current <= ord("~"))
    is_visible[1:] |= (current[:-1] >= 0xC3) & (current[:-1] <= 0xDF)
    is_letter = (current >= ord("a")) & (current <= ord("z"))
    before_space = (following == ord(" ")) | (following == ord("\n"))
    return (is_visible & before_space) | (
        is_letter & ((following == ord(".")) | (following == ord(",")))
    )


@vectorized(ArrayType(INT))
def id_array(ids: pa.Array) -> pa.Array:
    """Decode a binary `ids` column into integer arrays. Null becomes an empty array."""
    data, offsets = text_bytes(ids.fill_null(b""))
    return nest(
        data.view(TOKEN_ID_DTYPE).astype(np.int32),
        np.diff(offsets) // TOKEN_ID_DTYPE.itemsize,
    )
