"""Pre-tokenize a batch of texts into the words that byte-level BPE encodes separately.

Words are the matches of ``SPLIT_PATTERN``. Running the regex allocates a Python string per word,
so the match boundaries are computed with vectorized operations over the bytes instead.
"""

import numpy as np
import pyarrow as pa
import regex

from courtform.llm.texts import byte_slices, flatten_utf8, lengths_to_offsets, pack_runs

# The split pattern that byte-level BPE vocabularies expect, and its contraction suffixes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

# The four character classes whose runs the pattern matches, numbered from 1.
CLASSES = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
WHITE_SPACE = 1

MAX_BATCH_BYTES = 1 << 18


def split_words(texts: pa.Array) -> tuple[pa.ListArray, pa.BinaryArray]:
    """Split texts into words, returning each text's word indices and the UTF-8 dictionary."""
    words, counts = [pa.array([], pa.binary())], []
    for row_slice in byte_slices(texts, MAX_BATCH_BYTES):
        data, offsets = flatten_utf8(texts[row_slice])
        boundaries = _word_bounds(data, offsets)
        words.append(pack_runs(data, boundaries))
        counts.append(np.diff(np.searchsorted(boundaries, offsets)))
    encoded = pa.chunked_array(words).dictionary_encode()
    indices = pa.chunked_array([chunk.indices for chunk in encoded.chunks], pa.int32())
    offsets = pa.array(lengths_to_offsets(np.concatenate(counts)), pa.int32())
    dictionary = encoded.chunks[-1].dictionary if encoded.chunks else words[0]
    return pa.ListArray.from_arrays(offsets, indices.combine_chunks()), dictionary


def substitute(indices: pa.ListArray, lookup: pa.ListArray) -> pa.ListArray:
    """Replace each index in each list with the elements of ``lookup[index]``."""
    expanded = lookup.take(indices.values)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(indices.offsets), expanded.values
    )


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word start offsets plus the final end offset, for texts delimited by ``offsets``."""
    classes = _classify_bytes(data)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[offsets] = True
    is_class_change = (classes[:-1] != classes[1:]) & ~is_text_boundary[1:-1]
    is_word_boundary = is_text_boundary.copy()
    is_word_boundary[1:-1] |= is_class_change

    # Split the last character off a whitespace run. If it is a space, it starts the next word.
    whitespace_ends = (
        np.flatnonzero(is_class_change & (classes[:-1] == WHITE_SPACE)) + 1
    )
    last_char_starts = whitespace_ends - 1
    while (is_continuation := data[last_char_starts] >> 6 == 0b10).any():
        last_char_starts -= is_continuation
    is_word_boundary[last_char_starts] = True
    is_word_boundary[whitespace_ends] = data[last_char_starts] != ord(" ")

    leading_apostrophes = np.flatnonzero((data == ord("'")) & is_word_boundary[:-1])
    for suffix in CONTRACTIONS:
        apostrophes = leading_apostrophes
        for step, byte in enumerate(suffix, 1):
            apostrophes = apostrophes[~is_text_boundary[apostrophes + step]]
            apostrophes = apostrophes[data[apostrophes + step] == byte]
        is_word_boundary[apostrophes + 1] = False
        is_word_boundary[apostrophes + 1 + len(suffix)] = True
    return np.flatnonzero(is_word_boundary)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""

    def classify(code_points) -> np.ndarray:
        return np.array(
            [CLASSES.match(chr(cp)).lastindex for cp in code_points], np.uint8
        )

    classes = classify(range(0x80)).take(data, mode="clip")
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct, inverse = np.unique(code_points, return_inverse=True)
    n_bytes = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[non_ascii] = classify(distinct.tolist())[inverse].repeat(n_bytes)
    return classes
