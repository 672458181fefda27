"""Document-level statistics for quality filtering in any space-delimited language."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.llm.arrays import row_bytes, slice_by_size, unpack
from broadsheet.llm.words import Parts, split_words, count_codes_per_text

# All but the first three are fractions of the text's characters, words, bigrams or lines.
STATISTIC_NAMES = (
    "n_words",
    "word_length",
    "words_per_line",
    "symbol_characters",
    "digit_characters",
    "punctuation_characters",
    "alphabetic_words",
    "upper_case_words",
    "capitalised_words",
    "short_words",
    "sentence_ends",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_word_pairs",
    "repeated_lines",
    "finished_lines",
)

_SYMBOLS = "#$%&*+<=>@[\\]^_`{|}~"
_DIGITS = "0123456789"
_PUNCTUATION = ".,;:!?'\"()-"
_SENTENCE_MARKS = ".!?"
_SHORT_WORD_LENGTH = 3


def compute_text_statistics(text: Column) -> Column:
    """Return a struct of the `STATISTIC_NAMES` fields for a non-null text, treating 0/0 as 0."""

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTIC_NAMES))
    def text_statistics(texts: pa.Array) -> pa.Array:
        values = np.empty((len(STATISTIC_NAMES), len(texts)))
        for batch_slice in slice_by_size(row_bytes(texts), 2 << 20):
            stats = _character_statistics(texts[batch_slice]) | _word_statistics(
                texts[batch_slice]
            )
            stats |= _line_statistics(texts[batch_slice], stats["n_words"])
            values[:, batch_slice] = [stats[name] for name in STATISTIC_NAMES]
        return pa.StructArray.from_arrays(list(values), STATISTIC_NAMES)

    # Mark the UDF nondeterministic so Spark doesn't inline it into every field access.
    return text_statistics.asNondeterministic()(text)


def _to_numpy(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _ends_sentence(strings: pa.Array) -> pa.Array:
    return pc.not_equal(pc.ascii_rtrim(strings, _SENTENCE_MARKS), strings)


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = unpack(texts)
    lengths = _to_numpy(pc.utf8_length(texts))

    def character_ratio(characters: str) -> np.ndarray:
        lookup_table = bytes(chr(byte) in characters for byte in range(256))
        positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        return _safe_ratio(np.diff(np.searchsorted(positions, offsets)), lengths)

    return {
        "symbol_characters": character_ratio(_SYMBOLS),
        "digit_characters": character_ratio(_DIGITS),
        "punctuation_characters": character_ratio(_PUNCTUATION),
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, n_texts = split_words(texts), len(texts)
    n_words = np.bincount(words.owners, minlength=n_texts)

    def mean_per_text(word_values: pa.Array) -> np.ndarray:
        return _safe_ratio(
            np.bincount(words.owners, _to_numpy(word_values)[words.codes], n_texts),
            n_words,
        )

    row_indices, _, counts = count_codes_per_text(words.owners, words.codes)
    top_word_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(top_word_counts, row_indices, counts)

    is_same_text = words.owners[1:] == words.owners[:-1]
    bigram_rows = words.owners[1:][is_same_text]
    left_codes = words.codes[:-1][is_same_text].astype(np.int64)
    right_codes = words.codes[1:][is_same_text]
    n_distinct_bigrams = np.bincount(
        count_codes_per_text(
            bigram_rows, left_codes * len(words.dictionary) + right_codes
        )[0],
        minlength=n_texts,
    )
    n_bigrams = np.maximum(n_words - 1, 0)

    trimmed_words = pc.ascii_trim(words.dictionary, _PUNCTUATION)
    return {
        "n_words": n_words,
        "word_length": mean_per_text(pc.utf8_length(words.dictionary)),
        "alphabetic_words": mean_per_text(pc.utf8_is_alpha(trimmed_words)),
        "upper_case_words": mean_per_text(pc.utf8_is_upper(trimmed_words)),
        "capitalised_words": mean_per_text(pc.utf8_is_title(trimmed_words)),
        "short_words": mean_per_text(
            pc.less_equal(pc.utf8_length(trimmed_words), _SHORT_WORD_LENGTH)
        ),
        "sentence_ends": mean_per_text(_ends_sentence(words.dictionary)),
        "distinct_words": _safe_ratio(
            np.bincount(row_indices, minlength=n_texts), n_words
        ),
        "commonest_word": _safe_ratio(top_word_counts, n_words),
        "doubled_words": _safe_ratio(
            np.bincount(bigram_rows, left_codes == right_codes, n_texts), n_bigrams
        ),
        "repeated_word_pairs": _safe_ratio(n_bigrams - n_distinct_bigrams, n_bigrams),
    }


def _line_statistics(texts: pa.Array, n_words: np.ndarray) -> dict[str, np.ndarray]:
    lines = Parts.of(pc.split_pattern(texts, "\n"))
    n_texts = len(texts)
    n_lines = np.bincount(lines.owners, minlength=n_texts)
    n_distinct_lines = np.bincount(
        count_codes_per_text(lines.owners, lines.codes)[0], minlength=n_texts
    )
    is_sentence_end = _to_numpy(
        _ends_sentence(pc.utf8_rtrim_whitespace(lines.dictionary))
    )[lines.codes]
    return {
        "words_per_line": _safe_ratio(n_words, n_lines),
        "repeated_lines": _safe_ratio(n_lines - n_distinct_lines, n_lines),
        "finished_lines": _safe_ratio(
            np.bincount(lines.owners, is_sentence_end, n_texts), n_lines
        ),
    }
