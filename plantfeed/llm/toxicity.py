"""Score toxicity by comparing how well two zstandard dictionaries compress a text.

One dictionary is trained on toxic text and one on ordinary text. Every window of a document is
compressed with both, and is *flagged* if its compressed length with the toxic dictionary is both
small and smaller than with the ordinary one. Both thresholds, and the mapping from flagged windows
to a probability, are calibrated on labelled documents using out-of-fold dictionaries.

A window is one word. Abusive words make up only a few percent of a text, so in longer windows the
bytes saved on them are masked by noise from the surrounding words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from zlib import crc32

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantfeed.llm.corpus import text_bytes, clean_labels
from plantfeed.llm.joins import broadcast_if_small
from plantfeed.operators.row_work import with_python_columns
from plantfeed.sources.folders import ScratchFolder

_FOLDS = 4
_WINDOW_CACHE_SIZE = 1 << 17
# Lowercases ASCII letters and replaces ASCII punctuation with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()
# zstandard only compresses a block if that saves enough bytes. This padding ensures that it does.
_PADDING = bytes(24)
# Minimum support (toxic document count) and lift (over the ordinary rate) for a toxic word.
_LEAST_SUPPORT, _LEAST_LIFT = 3, 4


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted compression dictionaries, window thresholds and logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    max_toxic_length: int
    min_saving: int
    weights: tuple[float, float, float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row of ``docs`` in a single pass without a shuffle.

        The result has ``doc_id``, ``score`` (0 to 1), ``n_windows`` and ``n_flagged``.
        """

        def count_flagged(texts: list[bytes]) -> Iterator[tuple[int, int]]:
            toxic_length, ordinary_length = map(
                _make_compressed_length_fn,
                (self.toxic_dictionary, self.ordinary_dictionary),
            )

            @lru_cache(_WINDOW_CACHE_SIZE)
            def is_flagged(window: bytes) -> bool:
                length = toxic_length(window)
                return (
                    length <= self.max_toxic_length
                    and ordinary_length(window) - length >= self.min_saving
                )

            for windows in map(_split_windows, texts):
                yield len(windows), sum(map(is_flagged, windows))

        window_counts = with_python_columns(
            docs.select("doc_id", text_bytes()),
            count_flagged,
            ["text"],
            "n_windows bigint, n_flagged bigint",
            drop=["text"],
        )
        intercept, flagged_weight, windows_weight = self.weights
        log_odds = (
            intercept
            + flagged_weight * F.log1p("n_flagged")
            + windows_weight * F.log1p("n_windows")
        )
        score = 1 / (1 + F.exp(-log_odds))
        return window_counts.select(
            "doc_id", score.alias("score"), "n_windows", "n_flagged"
        )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit on ``labels`` (``doc_id``, ``label``: 1 for toxic) and score every row of ``docs``.

    Scores depend only on the text, so identical texts get the same score. A null or empty text is
    scored as having zero windows. Without any usable label every score is 0.5, and with labels from
    only one class, all scores are biased towards that class.
    """
    return fit_toxicity_model(docs, labels).score(docs)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_per_class: int = 20_000,
    dictionary_words: int = 100_000,
) -> ToxicityModel:
    """Train the dictionaries on a sample of the labelled ``docs``, and calibrate on all of them.

    The sample has at most ``sample_per_class`` documents per class, and the dictionaries hold at
    most ``dictionary_words`` words in total. Documents are split into folds, and each fold is
    evaluated with dictionaries trained on the other folds.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        labels = scratch.stage(clean_labels(labels))
        texts = docs.select("doc_id", text_bytes())
        hash_order = [F.xxhash64("doc_id"), "doc_id"]
        labels_by_class = [
            labels.filter(F.col("label") == label).orderBy(hash_order)
            for label in (0, 1)
        ]
        sample = reduce(
            DataFrame.union, (df.limit(sample_per_class) for df in labels_by_class)
        )
        words, counts = _word_counts(
            texts.join(F.broadcast(sample), "doc_id"), dictionary_words
        )

        total_counts = counts.sum(axis=1)
        fold_dictionaries = [
            _train_dictionaries(words, total_counts - counts[:, fold])
            for fold in range(_FOLDS)
        ]
        labelled_docs = texts.join(broadcast_if_small(labels), "doc_id")
        compression_stats = scratch.stage(
            _compute_compression_stats(labelled_docs, fold_dictionaries)
        )
        thresholds = _fit_window_thresholds(compression_stats)
        weights = _fit_logistic_weights(compression_stats, *thresholds)
    return ToxicityModel(
        *_train_dictionaries(words, total_counts), *thresholds, weights
    )


def _split_windows(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _minhash(words: list[bytes]) -> int:
    """Compute a MinHash, so that most near-duplicates are counted once and share a fold."""
    shingles = map(b" ".join, zip(words, words[1:], words[2:], words[3:]))
    return min(map(crc32, shingles), default=crc32(b" ".join(words)))


def _make_compressed_length_fn(dictionary: bytes) -> Callable[[bytes], int]:
    """Return a function that computes a window's compressed length with the raw ``dictionary``."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=5,
        search_log=5,
        window_log=22,
        hash_log=20,
        chain_log=20,
        write_content_size=False,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return lambda window: len(compress(b" %b %b" % (window, _PADDING)))


def _word_counts(sample: DataFrame, max_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's most frequent words and their document counts by word, fold and label.

    Near-duplicates with the same MinHash (``family``) and label count as one document.
    """

    def extract_vocabulary(texts: list[bytes]) -> Iterator[tuple[int, bytes]]:
        for words in map(_split_windows, texts):
            yield _minhash(words), b" ".join(dict.fromkeys(words))

    count_exprs = [f"count_if(cell = {cell})" for cell in range(2 * _FOLDS)]
    table = (
        with_python_columns(
            sample,
            extract_vocabulary,
            ["text"],
            "family bigint, words binary",
            ["text"],
        )
        .groupBy("family", "label")
        .agg(F.min("words").cast("string").alias("words"))
        .selectExpr(
            f"family % {_FOLDS} * 2 + label AS cell",
            "explode(split(words, ' ')) AS word",
        )
        .filter("octet_length(word) BETWEEN 1 AND 40")
        .groupBy(F.col("word").cast("binary").alias("word"))
        .agg(
            F.count("*").alias("total"),
            F.expr(f"array({', '.join(count_exprs)}) AS counts"),
        )
        .filter("total > 1")
        .orderBy(F.desc("total"), "word")
        .limit(max_words)
        .toArrow()
    )
    counts = (
        table["counts"].combine_chunks().flatten().to_numpy().reshape(-1, _FOLDS, 2)
    )
    return np.array(table["word"].to_pylist(), object), counts


def _train_dictionaries(words: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    """Build the toxic and ordinary dictionaries from per-class word counts.

    zstandard's own trainer selects frequent content, which is the same in both classes. Instead,
    the toxic dictionary gets the words overrepresented in toxic text according to a
    likelihood-ratio test, corrected for multiple comparisons. The ordinary dictionary gets all
    other words that occur in ordinary text.
    """
    ordinary_counts, toxic_counts = counts.T
    toxic_share = (toxic_counts.sum() + 1) / (counts.sum() + 2)
    expected = np.maximum(ordinary_counts + toxic_counts, 1)[:, None] * [
        1 - toxic_share,
        toxic_share,
    ]
    log_likelihood_ratio = np.sum(
        counts * np.log(np.maximum(counts, 1) / expected), axis=1
    )
    is_toxic = (
        (toxic_counts >= _LEAST_SUPPORT)
        & (
            toxic_counts * (1 - toxic_share)
            >= _LEAST_LIFT * ordinary_counts * toxic_share
        )
        & (log_likelihood_ratio >= 0.75 * np.log1p(len(words)))
    )

    def build_dictionary(mask: np.ndarray, frequency: np.ndarray) -> bytes:
        # Put frequent words last, since matches near the end of a dictionary cost the fewest bits.
        # Pad the result because zstandard ignores dictionaries shorter than 8 bytes.
        sorted_words = words[mask][np.argsort(frequency[mask], kind="stable")]
        return b" " * 8 + b" ".join(sorted_words) + b" "

    return build_dictionary(is_toxic, toxic_counts), build_dictionary(
        ~is_toxic & (ordinary_counts > 0), ordinary_counts
    )


def _compute_compression_stats(
    labelled_docs: DataFrame, fold_dictionaries: list[tuple[bytes, bytes]]
) -> DataFrame:
    """Count each document's windows, and tally those on which the toxic dictionary saves bytes."""

    def make_measure_fn(
        dictionaries: tuple[bytes, bytes],
    ) -> Callable[[bytes], tuple | None]:
        toxic_length, ordinary_length = map(_make_compressed_length_fn, dictionaries)

        @lru_cache(_WINDOW_CACHE_SIZE)
        def measure_window(window: bytes) -> tuple[int, int] | None:
            length = toxic_length(window)
            saving = ordinary_length(window) - length
            return (length, saving) if saving > 0 else None

        return measure_window

    def count_windows(texts: list[bytes]) -> Iterator[tuple[int, list]]:
        measure_fns = [
            make_measure_fn(dictionaries) for dictionaries in fold_dictionaries
        ]
        for windows in map(_split_windows, texts):
            histogram = Counter(
                filter(None, map(measure_fns[_minhash(windows) % _FOLDS], windows))
            )
            yield len(windows), [
                (*measurement, count) for measurement, count in histogram.items()
            ]

    output_schema = "n_windows bigint, tallies array<struct<length: int, saving: int, times: bigint>>"
    return with_python_columns(
        labelled_docs, count_windows, ["text"], output_schema, drop=["text"]
    )


def _fit_window_thresholds(compression_stats: DataFrame) -> tuple[int, int]:
    """Find the maximum length and minimum saving that best separate the classes' flag rates.

    Rates are compared after a square-root transform, which stabilizes the variance of counts. A
    window that compresses to over 63 bytes matches no dictionary word, so thresholds stop at 63.
    """
    windows_per_label = dict(
        compression_stats.groupBy("label").sum("n_windows").collect()
    )
    rates = np.zeros((2, 64, 64))
    for label, length, saving, count in (
        compression_stats.selectExpr("label", "inline(tallies)")
        .filter("length < 64")
        .groupBy("label", "length", F.expr("least(saving, 63)"))
        .sum("times")
        .collect()
    ):
        rates[label, length, saving] = count / windows_per_label[label]
    ordinary_sqrt_rates, toxic_sqrt_rates = np.sqrt(
        rates.cumsum(axis=1)[:, :, ::-1].cumsum(axis=2)[:, :, ::-1]
    )
    length, saving = np.unravel_index(
        np.argmax(toxic_sqrt_rates - ordinary_sqrt_rates), toxic_sqrt_rates.shape
    )
    return int(length), max(int(saving), 1)


def _fit_logistic_weights(
    compression_stats: DataFrame, max_length: int, min_saving: int
) -> tuple[float, ...]:
    """Fit a logistic regression on log1p of the flagged and total window counts, rounded to 0.1."""
    n_flagged_sql = (
        f"aggregate(filter(tallies, t -> t.length <= {max_length} AND t.saving >= {min_saving}),"
        " 0L, (total, t) -> total + t.times)"
    )
    log_counts = (
        F.expr(f"round(log1p({count}), 1)") for count in (n_flagged_sql, "n_windows")
    )
    bins = (
        compression_stats.groupBy(*log_counts)
        .agg(F.sum("label"), F.count("*"))
        .collect()
    )
    *features, n_toxic, n_docs = np.array(sorted(bins), float).reshape(-1, 4).T
    design = np.column_stack([np.ones(len(bins)), *features])

    weights, l2_penalty = np.zeros(3), 0.01
    for _ in range(50):
        probs = 0.5 + np.tanh(design @ weights / 2) / 2
        hessian = (
            design.T * n_docs * probs * (1 - probs)
        ) @ design + l2_penalty * np.eye(3)
        step = np.linalg.solve(
            hessian, design.T @ (n_toxic - n_docs * probs) - l2_penalty * weights
        )
        weights += step / max(1.0, np.abs(step).max())
    return tuple(weights.tolist())
