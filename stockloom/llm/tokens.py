"""Cutting Arrow batches of texts into lower-case words, inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20
# Outside ASCII: a character that is a word by itself, or one that is no part of any word.
_UNICODE_BOUNDARY_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[^\p{L}\p{M}\p{N}\x00-\x7f]"
)
_ASCII_DELIMITER_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
)


def batch_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into runs whose sizes, apart from the first of each, stay within a budget."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // budget, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of whole texts that are small enough to be worked on at once."""
    return batch_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of letters and digits in lower case; none for a null text."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _UNICODE_BOUNDARY_PATTERN, r" \1 "
    )
    _, offsets, data = spaced.buffers()
    blanked = pa.py_buffer(bytes(data or b"").translate(_ASCII_DELIMITER_TABLE))
    plain = pa.Array.from_buffers(spaced.type, len(spaced), [None, offsets, blanked])
    trimmed = pc.ascii_trim_whitespace(plain)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return pa.ListArray.from_arrays(words.offsets, words.values.cast(pa.string()))


def encode_words(
    words: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """All words' places in the vocabulary, its length for unknown ones, and each text's offset."""
    ids = pc.index_in(words.values, vocabulary).fill_null(len(vocabulary))
    return ids.to_numpy().astype(np.int64), words.offsets.to_numpy().astype(np.int64)
