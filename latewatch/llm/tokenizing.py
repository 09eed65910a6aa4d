"""Tokenize documents and split their token ids into pieces that fit in a training sequence."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from latewatch.errors import SettingError
from latewatch.llm.arrays import run_offsets, positions_within_runs, to_blobs
from latewatch.llm.corpus import doc_id_column, text_column
from latewatch.llm.words import chunks, split_words

TOKEN_ID = np.dtype("<u4")
MAX_REMEMBERED_BYTES = 32 << 20

_CHUNK_BYTES = 4 << 20
_ENCODE_BATCH_BYTES = 2 << 10
_RARE_WORD = "^"


def load_tokenizer(filename: str, directory: str | None = None) -> Tokenizer:
    """Load a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is read on the driver; executors do not need it.
    """
    path = os.path.join(directory or os.environ.get("TOKENIZER_DIR", ""), filename)
    if not os.path.isfile(path):
        raise SettingError(
            f"there is no tokenizer at {path}; name its folder or set TOKENIZER_DIR"
        )
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def token_pieces(
    docs: DataFrame,
    tokenizer: Tokenizer,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``eos_id`` and split into pieces of ``max_length`` tokens. The last may be shorter.

    ``piece`` is a zero-based index, ``start`` is the piece's token offset in the document, and ``ids`` holds
    ``length`` little-endian 32-bit integers. A null or empty text yields only ``eos_id``. Rows are processed
    independently, regardless of their ids. Set ``by_word`` if the tokenizer discards whitespace, so that encoding
    word by word gives the same ids. Each distinct word is then encoded once, which is several times faster.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core. Its Python worker caches the broadcast value, so later tasks reuse the encoder.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = CachingEncoder(
                broadcast.value["tokenizer"], by_word
            )
        for batch in batches:
            for chunk in chunks(batch["text"], _CHUNK_BYTES):
                ids, counts = broadcast.value["encoder"].encode(batch["text"][chunk])
                ids = np.insert(ids, np.cumsum(counts), eos_id)
                counts = counts + 1
                n_pieces = -(-counts // max_length)
                doc_indices = np.repeat(np.arange(len(counts)), n_pieces)
                piece_indices = positions_within_runs(n_pieces)
                lengths = np.minimum(
                    counts[doc_indices] - piece_indices * max_length, max_length
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk].take(doc_indices),
                        "piece": pa.array(piece_indices, pa.int32()),
                        "start": piece_indices * max_length,
                        "length": lengths,
                        "ids": to_blobs(ids, lengths),
                    }
                )

    texts = docs.select(doc_id_column(docs), text_column(docs))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class CachingEncoder:
    """A tokenizer wrapper that can cache token ids per word, up to ``MAX_REMEMBERED_BYTES`` and without eviction."""

    def __init__(self, tokenizer: Tokenizer, by_word: bool):
        self._tokenizer = tokenizer
        self._by_word = by_word
        self._ids_type = pa.list_(
            pa.from_numpy_dtype(np.min_scalar_type(max(tokenizer.get_vocab().values())))
        )
        self._rare_ids = tokenizer.encode(_RARE_WORD, add_special_tokens=False).ids
        self._known: list[pa.RecordBatch] = []

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all ``texts`` and the token count of each."""
        if not self._by_word:
            encoded = self._in_chunks(self._encode_each, texts)
            return (
                encoded.flatten().to_numpy().astype(TOKEN_ID),
                encoded.value_lengths().to_numpy(),
            )
        words = split_words(texts)
        encoded = self._encode_vocabulary(words.vocabulary).take(words.ids)
        return encoded.flatten().to_numpy().astype(TOKEN_ID), words.per_text(
            encoded.value_lengths().to_numpy()
        )

    def _encode_vocabulary(self, vocabulary: pa.Array) -> pa.Array:
        cache = pa.Table.from_batches(
            self._known, pa.schema({"word": vocabulary.type, "ids": self._ids_type})
        )
        vocab_indices = pc.index_in(cache["word"], vocabulary)
        hit_indices = vocab_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(vocabulary)), hit_indices)
        new_words = vocabulary.take(miss_indices)
        new_ids = self._in_chunks(self._encode_together, new_words)
        if len(new_words) and cache.nbytes < MAX_REMEMBERED_BYTES:
            self._known.append(pa.record_batch({"word": new_words, "ids": new_ids}))
        ids = pa.concat_arrays(
            [*cache["ids"].filter(vocab_indices.is_valid()).chunks, new_ids]
        )
        return ids.take(np.argsort(np.concatenate((hit_indices, miss_indices))))

    def _in_chunks(
        self, encode: Callable[[list[str]], pa.Array], texts: pa.Array
    ) -> pa.Array:
        batches = (
            texts[chunk].to_numpy(zero_copy_only=False)
            for chunk in chunks(texts, _ENCODE_BATCH_BYTES)
        )
        return pa.concat_arrays(
            [
                pa.array([], self._ids_type),
                *(encode(batch.tolist()) for batch in batches),
            ]
        )

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids_type)

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode the words as one string for speed, with a sentinel after each word to delimit its token ids."""
        text = f" {_RARE_WORD} ".join([*words, ""])
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )
        sentinel_indices = np.flatnonzero(np.isin(ids, self._rare_ids, kind="sort"))
        if len(sentinel_indices) != len(words):
            return self._encode_each(words)
        offsets = run_offsets(np.diff(sentinel_indices, prepend=-1) - 1)
        return pa.ListArray.from_arrays(
            offsets,
            pa.array(np.delete(ids, sentinel_indices), self._ids_type.value_type),
        )
