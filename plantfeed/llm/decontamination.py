"""Detect benchmark contamination in training documents with a positional inverted index.

Everything here is built from DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantfeed.llm.corpus import document_key, text_or_empty, exclude_documents
from plantfeed.llm.joins import broadcast_if_small
from plantfeed.operators.row_work import with_columns_once
from plantfeed.sources.folders import ScratchFolder, save, stage

# Matches runs without ASCII control characters, spaces or punctuation. Lowercase A-Z first.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Sentinel term appended to every document, so its position equals the document's length.
_END_TERM, _END_ID = "", -1
# Proximity joins use position buckets of this size as a join key, then compare within each bucket.
_POSITION_BUCKET_SIZE = 32


def extract_terms(text: Column) -> Column:
    """Tokenize ``text`` into an ordered array of terms, lowercasing ASCII letters."""
    lowercased = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)


class PositionalIndex:
    """A stored index of postings (``term_id``, ``doc_key``, ``position``) and term frequencies.

    The index is sharded by document: each file holds the posting lists of one input partition,
    sorted by term id. Building it does not shuffle postings, and a frequent term's postings are
    distributed as evenly as the documents.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.postings = spark.read.parquet(f"{path}/postings")
        self.lexicon = spark.read.parquet(f"{path}/lexicon")

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, terms: DataFrame | None = None
    ) -> PositionalIndex:
        """Build an index of ``docs`` in the new directory ``path``.

        If the query terms are known, pass ``terms`` (a ``term`` column) to index only those.
        """
        spark = docs.sparkSession
        terms_with_sentinel = F.array_append(extract_terms(text_or_empty()), _END_TERM)
        tokens = docs.select(document_key(), terms_with_sentinel.alias("terms")).select(
            "doc_key", F.posexplode("terms").alias("position", "term")
        )
        with ScratchFolder(spark) as scratch:
            vocabulary = scratch.stage(
                (tokens if terms is None else terms)
                .select("term")
                .filter(F.col("term") != _END_TERM)
                .distinct()
                .withColumn("term_id", F.monotonically_increasing_id())
                .union(spark.range(1).select(F.lit(_END_TERM), F.lit(_END_ID)))
            )
            postings = tokens.join(broadcast_if_small(vocabulary), "term").drop("term")
            postings = save(
                postings.sortWithinPartitions("term_id"), f"{path}/postings"
            )
            frequencies = postings.groupBy("term_id").agg(
                F.count("*").alias("frequency")
            )
            save(vocabulary.join(frequencies, "term_id"), f"{path}/lexicon")
        return cls(spark, path)

    def lengths(self) -> DataFrame:
        """Return ``doc_key`` and ``n_words`` for every indexed row."""
        sentinel_postings = self.postings.filter(F.col("term_id") == _END_ID)
        return sentinel_postings.selectExpr("doc_key", "bigint(position) AS n_words")

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of ``phrases`` (a unique ``phrase_id``, and ``terms``).

        Returns ``doc_key``, ``phrase_id``, ``start``, ``length`` and ``drift``. Each match is
        anchored on the phrase's rarest term, and every other term is within ``drift`` of its
        expected position. Drift is 0 for exact matches and at most ``slop`` for proximity matches.

        Subtracting a term's phrase offset from its positions gives candidate start positions. The
        posting lists of the two rarest terms are intersected first. Postings for all terms,
        including frequent ones, are then shuffled only for the candidate documents.
        """
        rarity_window = Window.partitionBy("phrase_id").orderBy(
            "frequency", "term", "offset"
        )
        query_terms = stage(
            phrases.selectExpr(
                "phrase_id",
                "size(terms) AS length",
                "posexplode(terms) AS (offset, term)",
            )
            .join(self.lexicon, "term", "left")
            .withColumn("rarity", F.row_number().over(rarity_window))
            .drop("term", "frequency")
        )

        def find_starts(rarity_expr: str, alias: str) -> DataFrame:
            terms = broadcast_if_small(query_terms.filter(f"rarity = {rarity_expr}"))
            return self.postings.join(terms, "term_id").selectExpr(
                "doc_key", "phrase_id", f"position - offset AS {alias}"
            )

        rarest = find_starts("1", "expected")
        second = find_starts("least(2, length)", "position")
        candidates = stage(
            _proximity_join(rarest, second, "phrase_id", slop, "left_semi")
        )
        expected = candidates.join(
            broadcast_if_small(query_terms), "phrase_id"
        ).withColumns(
            {"start": F.col("expected"), "expected": F.expr("expected + offset")}
        )
        candidate_docs = broadcast_if_small(
            stage(candidates.select("doc_key").distinct())
        )
        postings = self.postings.join(candidate_docs, "doc_key", "left_semi")
        match_keys = ["doc_key", "phrase_id", "start", "length"]
        return (
            _proximity_join(expected, postings, "term_id", slop, "inner")
            .repartition(*match_keys)
            .groupBy(*match_keys, "offset")
            .agg(F.expr("min(abs(position - expected)) AS drift"))
            .groupBy(*match_keys)
            .agg(F.max("drift").alias("drift"), F.count("*").alias("found"))
            .filter("found = length")
            .drop("found")
        )


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    slop: int = 1,
    words_per_hit: int = 20,
) -> DataFrame:
    """Measure each document's n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    An n-gram is ``window_words`` consecutive terms of an item, or the whole item if it is shorter.
    Returns ``doc_id``, ``doc_key``, ``n_words``, ``n_hit`` (words covered by exact n-gram matches),
    ``item_ids`` (items with an exact match, sorted as strings), ``near_item_ids`` (items that match
    only within ``slop``) and ``contaminated`` (at least one word in ``words_per_hit`` is covered).

    Null and empty texts have no words or matches and are not contaminated. Duplicate documents
    produce identical rows, and duplicate items count once. Items with a null id contribute to
    ``n_hit`` but are not listed.
    """
    spark = docs.sparkSession
    with ScratchFolder(spark) as scratch:
        ngrams = scratch.stage(benchmark_windows(benchmark, window_words))
        phrases = ngrams.select("terms").distinct()
        phrases = scratch.stage(
            phrases.withColumn("phrase_id", F.monotonically_increasing_id())
        )
        phrase_items = scratch.stage(
            ngrams.join(phrases, "terms").select("phrase_id", "item_id")
        )
        terms = phrases.select(F.explode("terms").alias("term"))
        index = PositionalIndex.build(docs, f"{scratch.path}/index", terms)
        matches = scratch.stage(index.search(phrases, slop))

        hit_counts = (
            matches.filter("drift = 0")
            .selectExpr(
                "doc_key", "explode(sequence(start, start + length - 1)) AS position"
            )
            .groupBy("doc_key")
            .agg(F.count_distinct("position").alias("n_hit"))
        )
        matched_items = (
            matches.join(broadcast_if_small(phrase_items), "phrase_id")
            .groupBy("doc_key")
            .agg(
                F.expr("collect_set(item_id) FILTER (WHERE drift = 0) AS exact"),
                F.expr("collect_set(item_id) AS near"),
            )
        )
        return stage(
            index.lengths()
            .join(
                scratch.stage(matched_items.join(hit_counts, "doc_key", "left")),
                "doc_key",
                "left",
            )
            .selectExpr(
                "doc_key.doc_id",
                "doc_key",
                "n_words",
                "coalesce(n_hit, 0) AS n_hit",
                "sort_array(coalesce(exact, array())) AS item_ids",
                "sort_array(coalesce(array_except(near, exact), array())) AS near_item_ids",
                f"coalesce({words_per_hit} * n_hit >= n_words, false) AS contaminated",
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop documents flagged by :func:`measure_contamination`, leaving other rows unchanged."""
    contamination = measure_contamination(docs, benchmark, slop=0, **options)
    return exclude_documents(docs, contamination.filter("contaminated"))


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's distinct n-grams as ``item_id`` (cast to string) and ``terms``."""
    items = benchmark.select(F.col("item_id").cast("string"), text_or_empty())
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    return (
        with_columns_once(items, {"words": extract_terms(F.col("text"))})
        .filter("size(words) > 0")
        .withColumn("first", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id", F.slice("words", F.col("first"), window_words).alias("terms")
        )
        .distinct()
    )


def _proximity_join(
    left: DataFrame, right: DataFrame, key: str, slop: int, how: str
) -> DataFrame:
    """Join on ``doc_key`` and ``key``, where ``position`` is within ``slop`` of ``expected``."""
    bounds = (
        F.floor((F.col("expected") + shift) / _POSITION_BUCKET_SIZE)
        for shift in (-slop, slop)
    )
    left = left.withColumn("stretch", F.explode(F.sequence(*bounds)))
    right = right.selectExpr("doc_key AS found_in", f"{key} AS found_key", "position")
    join_condition = (
        f"doc_key = found_in AND {key} = found_key AND stretch = floor(position / {_POSITION_BUCKET_SIZE})"
        f" AND abs(position - expected) <= {slop}"
    )
    return left.join(right, F.expr(join_condition), how).drop(
        "stretch", "found_in", "found_key"
    )
