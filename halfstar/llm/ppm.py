"""Byte-level prediction by partial matching (PPM) with static counts.

Each byte is coded in the longest context seen in training. If it never followed that context, an
escape is coded and the model backs off to the next shorter context, ending at a uniform
distribution. Escapes are weighted by method C, one count per distinct successor (Moffat, 1990), and
bytes that a longer context would have predicted are excluded after an escape. The probabilities of
the 256 bytes therefore sum to one for any history, and the costs are exact code lengths.

An n-gram is packed into an integer, with the current byte lowest and its context in higher bytes.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from halfstar.llm import arrays
from halfstar.llm.texts import SPACE, Texts

MAX_ORDER = 7
ALPHABET_SIZE = 256


class TreeLevel(NamedTuple):
    """The context tree nodes at one depth and their successors, stored as sorted arrays."""

    contexts: np.ndarray
    grams: np.ndarray
    log_counts: np.ndarray
    log_totals: np.ndarray
    log_escapes: np.ndarray
    # For each node, its parent's total weight excluding the node's own successors.
    log_totals_after_escape: np.ndarray


def extract_ngrams(texts: Texts, order: int) -> np.ndarray:
    """Return each byte packed with its ``order`` preceding bytes, left-padding with spaces."""
    padded = np.insert(texts.data, np.repeat(texts.offsets[:-1], order), SPACE)
    is_text = arrays.span_mask(*_text_spans(texts, order), len(padded))
    octets = Texts(padded, texts.offsets).octets().view(">u8")
    return octets[is_text].astype(np.uint64) >> 8 * (MAX_ORDER - order)


def _text_spans(texts: Texts, order: int) -> tuple[np.ndarray, np.ndarray]:
    padding_before = order * np.arange(len(texts.sizes))
    return texts.offsets[:-1] + padding_before, texts.offsets[1:] + padding_before


def _truncate_ngrams(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * (order + 1)) - 1)


def build_context_tree(texts: Texts, order: int) -> Iterator[TreeLevel]:
    """Yield the context tree levels for ``texts``, from the empty context to depth ``order``."""
    full_ngrams, full_counts = np.unique(
        extract_ngrams(texts, order), return_counts=True
    )
    parent_ngrams = parent_counts = parent_totals = None
    for depth in range(order + 1):
        ngrams, inverse = np.unique(
            _truncate_ngrams(full_ngrams, depth), return_inverse=True
        )
        counts = np.bincount(inverse, full_counts)
        starts, n_successors = arrays.find_runs(ngrams >> 8)
        escapes = np.where(n_successors < ALPHABET_SIZE, n_successors, 0)
        totals = np.add.reduceat(counts, starts) + escapes
        if depth:
            parent_indices = parent_ngrams.searchsorted(
                _truncate_ngrams(ngrams, depth - 1)
            )
            excluded = np.add.reduceat(parent_counts[parent_indices], starts)
            totals_after_escape = parent_totals[parent_indices[starts]] - excluded
        else:
            totals_after_escape = ALPHABET_SIZE - n_successors
        weights = (counts, totals, escapes, totals_after_escape)
        yield TreeLevel(
            ngrams[starts] >> 8, ngrams, *(np.log2(np.maximum(w, 1)) for w in weights)
        )
        parent_ngrams = ngrams
        parent_counts = counts
        parent_totals = np.repeat(totals, n_successors)


def compute_code_lengths(tree: Sequence[TreeLevel], ngrams: np.ndarray) -> np.ndarray:
    """Return the code length, in bits, of the current byte of each n-gram."""
    bits = np.zeros(len(ngrams))
    escaped = np.zeros(len(ngrams), bool)
    pending = np.arange(len(ngrams))
    for depth, level in reversed(list(enumerate(tree))):
        keys = _truncate_ngrams(ngrams[pending], depth)
        node, has_context = _search_sorted(level.contexts, keys >> 8)
        successor, is_predicted = _search_sorted(level.grams, keys)
        # The escape cost includes the parent's total, since the exclusions depend on the child.
        log_total = np.where(escaped[pending], 0, level.log_totals[node])
        escape_bits = level.log_totals_after_escape[node] - level.log_escapes[node]
        level_bits = log_total + np.where(
            is_predicted, -level.log_counts[successor], escape_bits
        )
        bits[pending] += np.where(has_context, level_bits, 0)
        escaped[pending] |= has_context
        pending = pending[~is_predicted]
    return bits


def _search_sorted(
    sorted_values: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    index = np.minimum(sorted_values.searchsorted(keys), len(sorted_values) - 1)
    return index, sorted_values[index] == keys
