"""Batch tokenization of texts using a ``tokenizers`` file."""

from array import array
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from courtform.llm.pretokenize import MAX_BATCH_BYTES, split_words, substitute
from courtform.llm.texts import byte_slices


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer that never truncates or pads, and encodes special tokens as plain text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_ids(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    """Return the token ids of each text, without special tokens.

    A byte-level tokenizer encodes words independently of their context, so each distinct word is
    tokenized only once.
    """
    if not _is_plain_byte_level(tokenizer):
        encodings = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in _iter_strings(texts)
        )
        return _to_id_list_array(encoding.ids for encoding in encodings)
    word_indices, words = split_words(texts)
    tokenize = tokenizer.model.tokenize
    alphabet = _byte_alphabet()
    byte_level_words = (
        word.decode("latin-1").translate(alphabet) for word in _iter_strings(words)
    )
    ids = ([token.id for token in tokenize(word)] for word in byte_level_words)
    return substitute(word_indices, _to_id_list_array(ids))


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _byte_alphabet() -> list[int]:
    """Map each byte to a code point: itself if visible, else the next unused one from U+0100."""
    unused_code_points = count(256)
    visible = set(map(ord, ByteLevel.alphabet()))
    return [
        byte if byte in visible else next(unused_code_points) for byte in range(256)
    ]


def _iter_strings(strings: pa.Array) -> Iterator[str | bytes]:
    for batch_slice in byte_slices(strings, MAX_BATCH_BYTES):
        yield from strings[batch_slice].to_numpy(zero_copy_only=False)


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.ListArray:
    ids, offsets = array("i"), array("i", [0])
    for id_list in id_lists:
        ids.fromlist(id_list)
        offsets.append(len(ids))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))
