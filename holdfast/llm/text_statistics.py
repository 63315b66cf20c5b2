"""Character, word and line counts used by the quality rules and the quality classifier."""

import unicodedata
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from holdfast.llm.arrays import combine, coverage_mask, expand_counts, text_slices
from holdfast.llm.stages import single_eval_udf
from holdfast.llm.words import Words, range_hashes, to_terminated_bytes, window_hashes

# Symbols common in markup and spam, sentence-ending punctuation, and list bullets.
SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = ".!?。！？।"
BULLETS = "-*•‣◦▪–"

_IN_WORD, _LETTER, _CAPITAL, _DIGIT, _SYMBOL, _END, _BULLET, _BROKEN = (
    1 << n for n in range(8)
)
_REPEAT_WIDTH = 3
_SHORT_WORD_BYTES = 3


def _char_flags(character: str) -> int:
    if character in " \t\n\v\f\r":
        return 0
    category = unicodedata.category(character)
    return (
        _IN_WORD
        | _LETTER * (category[0] in "LM")
        | _CAPITAL * (category == "Lu")
        | _DIGIT * (category == "Nd")
        | _SYMBOL * (character in SYMBOLS)
        | _END * (character in SENTENCE_ENDS)
        | _BULLET * (character in BULLETS)
        | _BROKEN
        * (category in ("Cc", "Co") or character == "\N{REPLACEMENT CHARACTER}")
    )


_BYTE_FLAGS = np.array(
    [_char_flags(chr(code)) for code in range(128)] + [0] * 128, np.uint8
)


class TextStatistics:
    """Task-local text statistics. Each public attribute lazily computes one count per text.

    Characters are code points. Lines end at a line feed and count only if they contain a word.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts

    @cached_property
    def n_words(self) -> np.ndarray:
        return self._words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        return self._characters(_IN_WORD)

    @cached_property
    def n_letters(self) -> np.ndarray:
        return self._characters(_LETTER)

    @cached_property
    def n_capitals(self) -> np.ndarray:
        return self._characters(_CAPITAL)

    @cached_property
    def n_digits(self) -> np.ndarray:
        return self._characters(_DIGIT)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        return self._characters(_SYMBOL)

    @cached_property
    def n_sentence_ends(self) -> np.ndarray:
        return self._characters(_END)

    @cached_property
    def n_broken_chars(self) -> np.ndarray:
        """Number of control, private-use and replacement characters."""
        return self._characters(_BROKEN)

    @cached_property
    def n_letter_words(self) -> np.ndarray:
        """Number of words containing at least one letter."""
        flags = np.bitwise_or.reduceat(self._byte_traits, self._words.starts)
        return self._tally(self._word_text[flags & _LETTER > 0])

    @cached_property
    def n_short_words(self) -> np.ndarray:
        """Number of words of up to three bytes, a language-agnostic proxy for stop words."""
        return self._tally(self._word_text[self._words.lengths <= _SHORT_WORD_BYTES])

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        return self._distinct(self._word_hashes, self._word_text)

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by trigrams that occur more than once in the text."""
        text_idx, position = expand_counts(
            np.maximum(self.n_words - _REPEAT_WIDTH + 1, 0)
        )
        starts = self._words.offsets[text_idx] + position
        ngram_hashes = combine(
            window_hashes(self._word_hashes, _REPEAT_WIDTH)[starts], text_idx
        )
        _, inverse, counts = np.unique(
            ngram_hashes, return_inverse=True, return_counts=True
        )
        repeated = coverage_mask(
            starts[counts[inverse] > 1], _REPEAT_WIDTH, len(self._word_text)
        )
        return self._tally(self._word_text[repeated])

    @cached_property
    def n_lines(self) -> np.ndarray:
        return self._tally(self._word_text[self._lines[0]])

    @cached_property
    def n_dup_lines(self) -> np.ndarray:
        """Number of lines that duplicate an earlier line in the same text."""
        first_words, starts, lengths = self._lines
        hashes = range_hashes(self._words.data, starts, lengths)
        return self.n_lines - self._distinct(hashes, self._word_text[first_words])

    @cached_property
    def n_bullet_lines(self) -> np.ndarray:
        first_words = self._lines[0]
        is_bullet = self._byte_traits[self._words.starts[first_words]] & _BULLET > 0
        return self._tally(self._word_text[first_words[is_bullet]])

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        return to_terminated_bytes(self._texts)

    @cached_property
    def _byte_traits(self) -> np.ndarray:
        """Bit flags for each character, stored at the offset of its first byte."""
        data = self._bytes[0]
        flags = _BYTE_FLAGS.take(data)
        non_ascii = np.frombuffer(
            data[data >= 0x80].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        codes, inverse = np.unique(non_ascii, return_inverse=True)
        flags[data >= 0xC0] = np.array(
            [_char_flags(chr(code)) for code in codes], np.uint8
        )[inverse]
        return flags

    @cached_property
    def _words(self) -> Words:
        return Words.of(self._texts)

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        return self._words.hashes()

    @cached_property
    def _word_text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self._texts)), self.n_words)

    @cached_property
    def _lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word index, byte offset and byte length of each non-blank line."""
        ends = np.flatnonzero(self._words.data == 0x0A)
        starts = np.concatenate([[0], ends + 1])
        first_words = np.searchsorted(self._words.starts, starts)
        non_blank = np.flatnonzero(np.diff(first_words))
        return (
            first_words[non_blank],
            starts[non_blank],
            ends[non_blank] - starts[non_blank],
        )

    def _characters(self, flag: int) -> np.ndarray:
        return np.add.reduceat(
            self._byte_traits & flag > 0, self._bytes[1][:-1], dtype=np.int64
        )

    def _tally(self, texts: np.ndarray) -> np.ndarray:
        return np.bincount(texts, minlength=len(self._texts))

    def _distinct(self, hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
        return self._tally(
            texts[np.unique(combine(hashes, texts), return_index=True)[1]]
        )


def subset_statistics(statistics: TextStatistics, rows: np.ndarray) -> TextStatistics:
    """Return statistics for the selected rows, reusing any cached counts."""
    subset = TextStatistics(statistics._texts.take(rows))
    vars(subset).update(
        {k: v[rows] for k, v in vars(statistics).items() if k[0] != "_"}
    )
    return subset


def without_cached_counts(statistics: TextStatistics) -> TextStatistics:
    """Return a copy without cached counts, keeping shared intermediates such as words and lines."""
    uncached = TextStatistics(statistics._texts)
    vars(uncached).update({k: v for k, v in vars(statistics).items() if k[0] == "_"})
    return uncached


def text_statistics(text: Column, names: Sequence[str]) -> Column:
    """Return a struct of the named `TextStatistics` counts. All are 0 for null or empty text."""

    @single_eval_udf(", ".join(f"{name} long" for name in names))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        counts = np.zeros((len(names), len(texts)), np.int64)
        for rows in text_slices(texts):
            statistics = TextStatistics(texts[rows])
            counts[:, rows] = [getattr(statistics, name) for name in names]
        return pa.StructArray.from_arrays(list(counts), names)

    return compute_statistics(text)
