"""Dictionary-encode a batch of texts as word arrays, so tasks process each distinct word once instead of looping."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from latewatch.llm.arrays import combine_hashes, run_offsets, find_runs

CHUNK_BYTES = 2 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """The flattened words of a batch of texts. Word ``i`` is ``vocabulary[ids[i]]``, from text ``owners[i]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word ``values`` for each text."""
        totals = np.zeros(len(self.counts), np.result_type(values, np.int64))
        has_words = self.counts > 0
        totals[has_words] = np.add.reduceat(
            values, run_offsets(self.counts)[:-1][has_words], dtype=totals.dtype
        )
        return totals

    def windows(
        self, word_hashes: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of the n-gram starting at each word, and the word count from there to the end of its text.

        Each n-gram has ``size`` words, truncated at the end of the text.
        """
        n_remaining = np.repeat(np.cumsum(self.counts), self.counts) - np.arange(
            len(self.ids)
        )
        padded = np.concatenate((word_hashes[self.ids], np.zeros(size, np.int64)))
        hashes = padded[: len(n_remaining)]
        for offset in range(1, size):
            hashes = combine_hashes(
                hashes,
                padded[offset : offset + len(n_remaining)] * (n_remaining > offset),
            )
        return hashes, n_remaining


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
    encoded = parts.flatten().filter(is_word).dictionary_encode()
    text_indices = parts.value_parent_indices().filter(is_word).to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts that exceed ``max_bytes`` by at most one text, to bound a task's working memory.

    Unused Arrow memory is released afterwards. Otherwise the worker would stay at its peak memory usage.
    """
    starts, lengths = find_runs(
        run_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1] // max_bytes
    )
    yield from map(slice, starts.tolist(), (starts + lengths).tolist())
    pa.default_memory_pool().release_unused()
