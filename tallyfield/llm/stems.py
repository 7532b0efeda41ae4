"""Word stem features for text. Stems are the fixed-length prefixes of each lower-cased word, plus the whole word."""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyfield.llm.columns import apply_in_chunks, iter_array_chunks

_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN ]+"
# A space is appended to each word before truncating to these lengths, to distinguish whole words from prefixes.
_STEM_LENGTHS = (4, 5, 6, 7, 8, 24)
# Evidence levels for a stem in a text: distinct words with that stem, as a count and as a fraction of the total words.
_LEAST_WORDS = (1, 2)
_LEAST_SHARES = (1 / 600, 1 / 150)
LEVELS = len(_LEAST_WORDS) + len(_LEAST_SHARES)


class StemOccurrences(NamedTuple):
    """Sorted (text, stem) index pairs, each with its count of distinct matching words and the text's total words."""

    texts: np.ndarray
    stems: np.ndarray
    words: np.ndarray
    all_words: np.ndarray

    def levels(self) -> np.ndarray:
        """Return a boolean matrix indicating which of the ``LEVELS`` thresholds each pair meets."""
        word_counts = self.words[:, None]
        return np.hstack(
            [
                word_counts >= _LEAST_WORDS,
                word_counts >= self.all_words[:, None] * _LEAST_SHARES,
            ]
        )


def find_stems(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, StemOccurrences]:
    """Return the stems in ``vocabulary`` (default: all found) and their occurrences. Stem each distinct word once."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _WORD_SEPARATOR_PATTERN, " "
    )
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalised))
    words = word_lists.flatten().dictionary_encode()
    total_words = word_lists.value_lengths().to_numpy()
    terminated_words = pc.binary_join_element_wise(
        words.dictionary.cast(pa.string()), "", " "
    )
    prefixes = pa.concat_arrays(
        [
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in _STEM_LENGTHS
        ]
    )
    stems = (
        prefixes.filter(pc.not_equal(prefixes, " ")).unique()
        if vocabulary is None
        else vocabulary
    )
    word_stems = (
        pc.index_in(prefixes, stems)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS), -1)
    )
    word_stems = np.where(np.diff(word_stems, axis=0, prepend=-1) == 0, -1, word_stems)

    word_ids = words.indices.to_numpy()
    text_ids = np.repeat(np.arange(len(texts)), total_words)
    pairs, _ = np.unique(
        (text_ids << 32 | word_ids)[(word_stems >= 0).any(axis=0)[word_ids]],
        return_counts=True,
    )
    text_ids, word_ids = np.divmod(pairs, 1 << 32)
    pairs, distinct_word_counts = np.unique(
        (text_ids << 32 | word_stems[:, word_ids])[word_stems[:, word_ids] >= 0],
        return_counts=True,
    )
    text_ids, stem_ids = np.divmod(pairs, 1 << 32)
    return stems, StemOccurrences(
        text_ids, stem_ids, distinct_word_counts, total_words[text_ids]
    )


def count_stems(
    texts: DataFrame, count_col: str, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Return each ``stem`` in ``text`` with its document frequency as ``count_col``, within ``vocabulary`` if given."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = (
            find_stems(chunk, vocabulary)
            for batch in batches
            for chunk in iter_array_chunks(batch["text"])
        )
        stem_counts = (
            (stems, np.bincount(occurrences.stems, minlength=len(stems)))
            for stems, occurrences in results
        )
        if vocabulary is not None:
            stem_counts = [
                (
                    vocabulary,
                    sum(
                        (counts for _, counts in stem_counts),
                        np.zeros(len(vocabulary), np.int64),
                    ),
                )
            ]
        for stems, counts in stem_counts:
            yield pa.record_batch({"stem": stems, count_col: counts}).filter(counts > 0)

    partial_counts_df = texts.select("text").mapInArrow(
        count_partition, f"stem string, {count_col} long"
    )
    return partial_counts_df.groupBy("stem").agg(F.sum(count_col).alias(count_col))


def stem_features(text: Column, stems: Sequence[str]) -> Column:
    """Return the sorted feature indices of the full text: ``LEVELS`` * n + m for each level m that stem n reaches."""
    vocabulary = pa.array(stems, pa.string())

    def extract_features(chunks: Iterable[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            _, occurrences = find_stems(chunk, vocabulary)
            pair_indices, levels = np.nonzero(occurrences.levels())
            offsets = np.searchsorted(
                occurrences.texts[pair_indices], np.arange(len(chunk) + 1)
            )
            yield pa.ListArray.from_arrays(
                offsets,
                (LEVELS * occurrences.stems[pair_indices] + levels).astype(np.int32),
            )

    return apply_in_chunks(extract_features, text, "array<int>")
