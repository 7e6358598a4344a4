"""Batch tokenization that produces the same token ids as a `tokenizers` tokenizer, with less per-word overhead."""

from __future__ import annotations

from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetledger.llm.arrays import to_binary_column, flatten_binary_column

TOKEN_DTYPE = np.dtype("<u4")
WORDS_PER_BATCH = 2**14

# Letters that need no Unicode normalisation, followed by punctuation. Such a word has at most two pre-tokens.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿА-я]*)(?P<marks>[!-&(-/:;?]*)$"
# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)
_PROBE_TEXT = " One  Word,\tor\r\ntwo\x0bof\x0cthem?! 12 DÉJÀ vu, años. Straße*** Яблоко í\n".encode()


class Encoder:
    """Encodes each distinct word once per batch, passing the pre-tokens of plain words directly to the BPE model.

    This fast path is valid for byte-level tokenizers that lowercase text and drop whitespace. Other tokenizers are
    detected with a probe text and fall back to full-text encoding.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._by_word = (
            self._text_ids(_PROBE_TEXT)
            == next(self._encode_by_word(pa.array([_PROBE_TEXT]))).tolist()
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids for each text in a non-null binary column."""
        if self._by_word:
            return self._encode_by_word(texts)
        return (np.array(self._text_ids(text.as_py()), TOKEN_DTYPE) for text in texts)

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        dict_array = words.flatten().dictionary_encode()
        letters, punctuation = pc.extract_regex(
            dict_array.dictionary, _PLAIN_WORD_PATTERN
        ).flatten()
        word_token_ids = pc.binary_join_element_wise(
            _encode_packed_ids(pc.utf8_lower(letters), self._pre_token_ids),
            _encode_packed_ids(punctuation, self._pre_token_ids),
            _encode_packed_ids(
                pc.if_else(letters.is_null(), dict_array.dictionary, None),
                self._text_ids,
            ),
            b"",
        )
        for start, end in pairwise(words.offsets.to_pylist()):
            yield flatten_binary_column(
                word_token_ids.take(dict_array.indices[start:end])
            )[0].view(TOKEN_DTYPE)

    def _pre_token_ids(self, pre_token: bytes) -> list[int]:
        return [
            token.id
            for token in self._model.tokenize(
                charmap_decode(pre_token, "strict", _BYTE_TO_UNICODE)[0]
            )
        ]

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids


@lru_cache(maxsize=1)
def encoder_for(definition: bytes) -> Encoder:
    """Return the encoder for a serialized tokenizer, cached for reuse across tasks on the same worker."""
    return Encoder(definition)


def _encode_packed_ids(
    strings: pa.Array, encode: Callable[[bytes], Iterable[int]]
) -> pa.Array:
    """Pack each string's token ids as bytes, calling `encode` once per distinct string. Nulls are treated as empty."""
    dict_array = strings.fill_null("").view(pa.binary()).dictionary_encode()
    token_ids, offsets = array("I"), array("q", [0])
    for start in range(0, len(dict_array.dictionary), WORDS_PER_BATCH):
        for string in dict_array.dictionary.slice(start, WORDS_PER_BATCH).to_numpy(
            zero_copy_only=False
        ):
            token_ids.extend(encode(string))
            offsets.append(len(token_ids))
    return to_binary_column(np.asarray(token_ids, TOKEN_DTYPE), np.diff(offsets)).take(
        dict_array.indices
    )
