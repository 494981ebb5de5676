"""A fixed-size cache of token ids per word, with batched lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.texts import Texts

SLOTS_PER_WORD, BYTES_PER_WORD = 4, 36


class WordCache:
    """Caches the first ``n_words`` words it sees, using at most 60 bytes per word.

    A word's hash selects a candidate entry, which is then verified against the stored bytes. A hash
    collision therefore costs an extra tokenizer call but never returns wrong ids.
    """

    def __init__(self, n_words: int) -> None:
        self._slots = np.zeros(SLOTS_PER_WORD * n_words, np.int32)
        # Words are interleaved with their ids. Unused slots point to the empty word, with no ids.
        self._data = np.zeros(BYTES_PER_WORD * n_words, np.uint8)
        self._offsets = np.zeros(2 * (n_words + 1) + 1, np.int32)
        self._n_strings = 2

    def ids_of(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the packed token ids of each word, passing only cache misses to ``encode``."""
        texts = Texts.of(words)
        slots = np.zeros(len(words), np.int64)
        slots[texts.sizes > 0] = texts.words().hashes() % len(self._slots)
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._data)]
        cached = pa.Array.from_buffers(pa.binary(), self._n_strings, buffers)
        entry_idx = self._slots[slots]
        is_miss = pc.not_equal(
            cached.take(entry_idx), words.cast(pa.binary())
        ).to_numpy(False)
        new_words = words.filter(is_miss)
        new_ids = encode(new_words).cast(pa.binary())
        self._remember(slots[is_miss], new_words.cast(pa.binary()), new_ids)
        return pc.replace_with_mask(cached.take(entry_idx + 1), is_miss, new_ids)

    def _remember(self, slots: np.ndarray, words: pa.Array, ids: pa.Array) -> None:
        start_idx = self._n_strings
        start_byte = int(self._offsets[self._n_strings])
        interleave_idx = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        pairs = Texts.of(pa.concat_arrays([words, ids]).take(interleave_idx))
        n_pairs_that_fit = np.count_nonzero(
            start_byte + pairs.offsets[2::2] <= len(self._data)
        )
        n_strings = min(2 * n_pairs_that_fit, len(self._offsets) - 1 - start_idx)
        offsets = pairs.offsets[: n_strings + 1]
        self._data[start_byte : start_byte + offsets[-1]] = pairs.data[: offsets[-1]]
        self._offsets[start_idx : start_idx + len(offsets)] = start_byte + offsets
        self._slots[slots[: n_strings // 2]] = np.arange(
            start_idx, start_idx + n_strings, 2
        )
        self._n_strings += n_strings
