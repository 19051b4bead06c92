"""Word, line and character counts used to assess text quality."""

from __future__ import annotations

from collections import Counter
from string import ascii_uppercase, digits, whitespace

import numpy as np
from pyspark.sql import Column, DataFrame

from plantfeed.llm.corpus import document_key, text_bytes
from plantfeed.operators.row_work import with_python_columns

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": ascii_uppercase.encode(),
    "n_digits": digits.encode(),
    "n_pauses": b".,;:",
    "n_exclamations": b"!?",
}
_WORD_COUNTS = ("n_words", "n_distinct_words", "n_repeat_words", "word_chars")
STATISTICS = (*_WORD_COUNTS, "n_lines", "n_dup_lines", *_CHARACTER_CLASSES)

# Removing whitespace and UTF-8 continuation bytes leaves one byte per code point in each word.
_UNCOUNTED_BYTES = whitespace.encode() + bytes(range(0x80, 0xC0))


def compute_text_statistics(docs: DataFrame, *passthrough_columns: Column) -> DataFrame:
    """Return ``doc_key``, ``passthrough_columns`` and the ``STATISTICS`` for each row of ``docs``.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points.
    ``n_repeat_words`` counts the words covered by a word trigram that occurs more than once in the
    text. Lines are split on line feeds, ignoring blank lines; ``n_dup_lines`` counts those that
    duplicate an earlier line. All counts are 0 for a null or empty text.
    """
    return with_python_columns(
        docs.select(document_key(), *passthrough_columns, text_bytes()),
        lambda texts: map(_compute_statistics, texts),
        ["text"],
        ", ".join(f"{name} bigint" for name in STATISTICS),
        drop=["text"],
    )


def _compute_statistics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(text.translate(None, _UNCOUNTED_BYTES)),
        len(lines),
        len(lines) - len(set(lines)),
        *(
            len(text) - len(text.translate(None, chars))
            for chars in _CHARACTER_CLASSES.values()
        ),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(trigram_counts.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return int(np.count_nonzero(np.convolve(is_repeated, [1, 1, 1])))
