"""Encoding batches of texts with a tokenizer of the ``tokenizers`` library, inside a task."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A worker remembers the ids of words up to this many bytes in all, some four million words.
REMEMBERED_BYTES = 160 << 20

_ENCODE_BATCH_SIZE = 64
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Words, punctuation, digits and a combining mark around every kind of ASCII white space.
_WHITESPACE_PROBE = " It's 12  o'clock,\n\nSam\t(́é)\r\n.\x0b3\x0cend "


class BatchEncoder:
    """The ids that ``tokenizer.encode(text, add_special_tokens=False)`` gives, for many texts.

    A tokenizer that drops white space encodes each word on its own. It is then given only words
    that this object has not met before, a small share of a corpus, and Arrow puts the texts' ids
    together. Any other tokenizer gets the whole texts.
    """

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        whole, *words = self._encoded(
            pa.array([_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()])
        ).tolist()
        self.is_word_by_word = whole == [token for word in words for token in word]
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids end."""
        if not self.is_word_by_word:
            ids = self._encoded(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()[1:]
        split = pc.ascii_split_whitespace(texts)
        words = pc.dictionary_encode(split.flatten())
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[split.offsets.to_numpy()[1:]],
        )

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        """The ids of distinct words. A memory that has grown too large keeps just these."""
        places = pc.index_in(self._words, value_set=words)
        rows = np.full(len(words), -1)
        rows[places.drop_null().to_numpy()] = pc.indices_nonzero(
            places.is_valid()
        ).to_numpy()
        new = np.flatnonzero(rows < 0)
        rows[new] = len(self._words) + np.arange(len(new))
        self._words = pa.concat_arrays([self._words, words.take(new)])
        self._ids = pa.concat_arrays([self._ids, self._encoded(words.take(new))])
        ids = self._ids.take(rows)
        if self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._words, self._ids = words, ids
        return ids

    def _encoded(self, texts: pa.StringArray) -> pa.ListArray:
        parts = [pa.array([], _TOKEN_IDS_TYPE)]
        texts = texts.to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            part = texts[start : start + _ENCODE_BATCH_SIZE]
            encodings = self._tokenizer.encode_batch_fast(
                part, add_special_tokens=False
            )
            parts.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(parts)
