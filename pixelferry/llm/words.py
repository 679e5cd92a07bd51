"""Words of texts, split and hashed for a whole batch at a time inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

# The commonest articles, prepositions, conjunctions, pronouns and auxiliaries of four languages.
_COMMON_WORDS_BY_LANGUAGE = {
    "en": "a an and are as at be been but by can do for from had has have he i in is it not of on "
    "or she that the they this to was we were will with you",
    "de": "als auch auf aus bei das dem den der des die ein eine einen es für hat ich im in ist "
    "mit nach nicht sich sie sind und von war wird zu",
    "es": "al como con de del el en es la las lo los más no para pero por que se su un una y",
    "fr": "à au avec ce dans de des du elle en est et il je la le les ne nous par pas pour que qui "
    "se sont sur un une vous",
}
COMMON_WORDS = tuple(sorted(set(" ".join(_COMMON_WORDS_BY_LANGUAGE.values()).split())))

# Arrays derived from this much text stay in the processor's cache.
_SLICE_BYTES = 2**19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Cut a batch between texts into slices of about equal, modest size. There is at least one."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy()) // _SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1), len(texts)]
    for start, stop in zip(cuts, cuts[1:]):
        yield texts[start:stop]


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], kind: str, text: Column
) -> Column:
    """Apply a function of a batch of texts to a column, a modest slice at a time."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in iter_text_slices(texts)])

    return arrow_udf(apply, kind)(text)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same on every machine."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))


def combine_hashes(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of 64-bit values."""
    mixed = (left * _HASH_MULTIPLIER + right) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs of these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts)])


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of some texts in reading order. A word is a run without ASCII white space.

    Attributes:
        vocabulary: The distinct words, so that whatever concerns a word is worked out once.
        codes: For each word of the texts, its place in the vocabulary.
        owners: For each word of the texts, the number of its text.
        counts: For each text, its number of words.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
        owners = pc.list_parent_indices(lists).to_numpy()[is_word]
        counts = np.bincount(owners, minlength=len(texts))
        return cls(encoded.dictionary, codes[is_word].astype(np.intp), owners, counts)

    def bare(self) -> pa.Array:
        """The vocabulary in lower case, without punctuation around the words."""
        around = r"^[^\p{L}\p{N}]+|[^\p{L}\p{M}\p{N}]+$"
        return pc.replace_substring_regex(pc.utf8_lower(self.vocabulary), around, "")

    def total(self, values: pa.Array) -> np.ndarray:
        """For each text, the sum over its words of a value given for the vocabulary."""
        amounts = values.to_numpy(zero_copy_only=False).astype(float)
        return np.bincount(self.owners, amounts[self.codes], len(self.counts))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all runs of ``width`` words, text after text, and each text's number.

        A text with fewer words, even none, has one shingle of all that it has.
        """
        n_texts = len(self.counts)
        padded = np.zeros(len(self.codes) + width * n_texts, np.uint64)
        places = np.arange(len(self.codes)) + width * self.owners
        padded[places] = hash_strings(self.vocabulary)[self.codes]
        hashes = padded
        for step in range(1, width):
            hashes = combine_hashes(hashes[:-1], padded[step:])
        counts = np.maximum(self.counts - width + 1, 1)
        shift = counts_to_offsets(self.counts + width) - counts_to_offsets(counts)
        return hashes[np.arange(counts.sum()) + np.repeat(shift[:-1], counts)], counts
