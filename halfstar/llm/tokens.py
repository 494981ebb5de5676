"""Encode texts as token ids with a pretrained tokenizer."""

from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from halfstar.llm import arrays
from halfstar.llm.texts import Texts
from halfstar.llm.word_cache import WordCache

TOKEN = np.dtype("<u4")
# Caps the word cache at 120 MB per worker.
CACHED_WORDS = 2_000_000
WORDS_PER_TEXT = 64

_DIVIDER = " ~ "
_PROBE = " Two  words,\tthen 12 more\r\nwon't\x0b fit: é ?"


@dataclass(frozen=True)
class Encoder:
    """A ``tokenizers`` tokenizer, broadcast once to each worker. It adds no special tokens.

    With ``by_word``, each distinct word is tokenized once and each worker caches up to
    ``CACHED_WORDS`` of them, which is several times faster. The ids are the same as long as the
    tokenizer splits on whitespace and discards it.
    """

    shared: Broadcast
    by_word: bool

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, by_word: bool = False) -> Self:
        """Load and broadcast a tokenizer from a JSON file. Executors need no access to the file."""
        tokenizer = Tokenizer.from_str(Path(path).read_text("utf-8"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        if by_word:
            text_ids, *word_ids = _encode_texts(
                tokenizer, [_PROBE, *_PROBE.split()]
            ).to_pylist()
            if b"".join(word_ids) != text_ids:
                raise ValueError(
                    f"{path} gives other ids for a text than for its words"
                )
        return cls(spark.sparkContext.broadcast((tokenizer, {})), by_word)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per text (0 for a null text)."""
        # Workers reuse their copy of a broadcast across tasks, so the word cache persists too.
        (tokenizer, worker_state), texts = self.shared.value, texts.cast(
            pa.string()
        ).fill_null("")
        if not self.by_word:
            ids, offsets = _unpack_token_ids(
                _encode_texts(tokenizer, texts.to_pylist())
            )
            return ids, np.diff(offsets)

        if not worker_state:
            worker_state["words"] = WordCache(CACHED_WORDS)
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        packed = worker_state["words"].ids_of(
            dict_encoded.dictionary, partial(_encode_words, tokenizer)
        )
        ids, offsets = _unpack_token_ids(packed.take(dict_encoded.indices))
        return ids, np.diff(offsets[words.offsets.to_numpy()])


def _encode_texts(tokenizer: Tokenizer, texts: Iterable[str]) -> pa.Array:
    """Return each text's token ids, packed as unsigned 32-bit integers."""
    # A batch of one skips offset tracking and, unlike a larger batch, uses only the task's core.
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return pa.array(
        [array("I", encoding.ids).tobytes() for [encoding] in encodings],
        pa.large_binary(),
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Encode words like ``_encode_texts``, batched into texts with a delimiter after each word.

    A batch falls back to per-word encoding unless the delimiter's id occurs exactly once per word.
    """
    delimiter_ids, _ = _unpack_token_ids(_encode_texts(tokenizer, [_DIVIDER]))
    if len(delimiter_ids) != 1:
        return _encode_texts(tokenizer, words.to_pylist())
    _, batch_sizes = arrays.find_runs(np.arange(len(words)) // WORDS_PER_TEXT)
    joined = pc.binary_join(
        arrays.to_list_array(words, batch_sizes), _DIVIDER
    ).to_pylist()
    ids, offsets = _unpack_token_ids(
        _encode_texts(tokenizer, (text + _DIVIDER for text in joined))
    )
    word_ends = np.flatnonzero(ids == delimiter_ids)
    word_ids = arrays.to_binary_array(
        np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
    )
    batch_offsets = word_ends.searchsorted(offsets)
    needs_fallback = np.repeat(np.diff(batch_offsets) != batch_sizes, batch_sizes)
    packed = word_ids.take(
        pa.array(
            arrays.concat_ranges(batch_offsets[:-1], batch_sizes), mask=needs_fallback
        )
    )
    fallback_ids = _encode_texts(tokenizer, words.filter(needs_fallback).to_pylist())
    return pc.replace_with_mask(packed, needs_fallback, fallback_ids)


def _unpack_token_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and each value's start offset, plus the total count."""
    values = Texts.of(packed)
    return values.data.view(np.uintc), values.offsets // TOKEN.itemsize
