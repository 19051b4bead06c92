"""PII detection and redaction using regex detectors and bootstrapped context patterns.

Email addresses, IP addresses, card numbers and phone numbers are the seeds. Their surrounding words
form context patterns, which are scored on a bipartite graph of patterns and the values they match.
Trusted patterns detect identifiers in other formats, which in turn add support to more patterns.

Everything here is built from DataFrame functions, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.llm.corpus import document_key, join_decisions, text_or_empty
from plantfeed.llm.spans import bind, find_spans, prefix_scan, span, span_texts
from plantfeed.operators.lookup import lookup
from plantfeed.operators.row_work import with_columns_once
from plantfeed.sources.folders import ScratchFolder, stage

LEARNED_KIND = "identifier"
_CONTEXT_CHARS = 40


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _has_digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.regexp_count(value, F.lit("[0-9]")).between(min_digits, max_digits)


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    return (
        F.aggregate(F.transform(digits, luhn_term), F.lit(0), lambda acc, x: acc + x)
        % 10
        == 0
    )


# Regex and validator for each PII kind. Quantifiers are possessive and matches start only at the
# beginning of a character run, to avoid quadratic time and stack overflows on very long runs.
_PII_DETECTORS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_valid_ipv4),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        lambda value: _has_digit_count_between(value, 12, 19) & _passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _has_digit_count_between(value, 9, 15),
    ),
    LEARNED_KIND: (
        r"(?<![\w.@/-])[A-Za-z_.@/-]*+[0-9](?:[\w.@/-]*[A-Za-z0-9])?",
        lambda value: F.length(value) >= 6,
    ),
}
BASE_KINDS = tuple(kind for kind in _PII_DETECTORS if kind != LEARNED_KIND)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a pattern, and the maximum number of bootstrap iterations.

    A pattern's support is the summed confidence of its distinct values: 1 for a seed, otherwise the
    confidence of the value's best trusted pattern. A pattern's confidence is
    ``support / (n_values + 1)``, so it decays with each hop from the seeds, limiting semantic drift.
    """

    min_support: float = 3.0
    min_confidence: float = 0.7
    max_iterations: int = 3


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``doc_key`` and PII ``spans`` (``start``, ``end``, ``kind``) for each row.

    Each of the ``BASE_KINDS`` is detected independently by regex, so their spans may overlap.
    A learned span is a token of six or more characters that contains a digit, overlaps no base span,
    and whose value matches a trusted pattern anywhere in the corpus. ``seeds`` may list such tokens
    known to be PII in a ``value`` column. Spans are sorted by start, then by detector order.

    Null or empty text has no spans. Duplicate input rows each produce the same output row. The graph
    counts distinct values, so duplicated passages carry no extra weight.
    """
    text = F.col("text")
    doc_mentions = stage(
        docs.select(document_key(), text_or_empty()).select(
            "doc_key",
            F.when(text.rlike("[0-9@]"), _extract_mentions(text))
            .otherwise(F.array())
            .alias("mentions"),
        )
    )
    mentions = doc_mentions.selectExpr("doc_key", "inline(mentions)").withColumn(
        "is_seed", F.col("kind") != LEARNED_KIND
    )
    _, identifiers = learn_patterns(mentions, seeds, bootstrap)
    span_fields = ("start", "order", "end", "kind")
    learned_spans = (
        lookup(mentions.filter("NOT is_seed"), identifiers, ["value"], "left_semi")
        .groupBy("doc_key")
        .agg(F.collect_set(F.struct(*span_fields)).alias("learnt"))
    )
    base_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"] != LEARNED_KIND),
        lambda mention: F.struct(
            *(mention[field].alias(field) for field in span_fields)
        ),
    )
    spans = F.transform(
        F.sort_array(F.concat(base_spans, F.coalesce("learnt", F.array()))),
        lambda found: found.dropFields("order"),
    )
    return lookup(doc_mentions, learned_spans, ["doc_key"], "left").select(
        "doc_key.doc_id", "doc_key", spans.alias("spans")
    )


def redact(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    length_column: str | None = None,
) -> DataFrame:
    """Replace each span from :func:`find_personal_data` with a placeholder such as [EMAIL].

    Overlapping spans use the first span's placeholder. ``length_column`` is updated to the length
    of the redacted text. Rows without spans, including those with null text, are returned unchanged.
    """
    detections = find_personal_data(docs, seeds, bootstrap).filter("size(spans) > 0")
    document = F.col("document")
    spans = F.col("spans")
    joined_df = with_columns_once(
        join_decisions(
            docs, stage(detections.select("doc_key", "spans").distinct()), "left"
        ),
        {"cleaned": F.when(spans.isNotNull(), _redact_spans(document["text"], spans))},
    )
    redacted = document.withField("text", F.coalesce("cleaned", document["text"]))
    if length_column:
        length = F.length("cleaned").cast(docs.schema[length_column].dataType)
        redacted = redacted.withField(
            length_column, F.coalesce(length, document[length_column])
        )
    return joined_df.select(redacted.alias("document")).select("document.*")


def learn_patterns(
    mentions: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the trusted ``pattern`` rows and accepted ``value`` rows, each with a ``confidence``.

    ``mentions`` must have ``value``, ``patterns`` and ``is_seed`` columns. Confidence never
    decreases, and the loop stops early when an iteration adds no new values.
    """
    scratch = ScratchFolder(mentions.sparkSession)
    edges = scratch.stage(
        mentions.selectExpr("value", "explode(patterns) AS pattern").distinct()
    )
    seed_values = mentions.filter("is_seed").select("value")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select("value"))
    accepted_values = scratch.stage(
        seed_values.distinct().withColumn("confidence", F.lit(1.0))
    )

    def get_trusted_patterns() -> DataFrame:
        return (
            lookup(edges, accepted_values, ["value"], "left")
            .groupBy("pattern")
            .agg(F.sum("confidence").alias("support"), F.count("*").alias("n_values"))
            .withColumn("confidence", F.expr("support / (n_values + 1)"))
            .filter(F.col("support") >= bootstrap.min_support)
            .filter(F.col("confidence") >= bootstrap.min_confidence)
        )

    accepted_count = accepted_values.count()
    for _ in range(bootstrap.max_iterations):
        matched_values = lookup(edges, get_trusted_patterns(), ["pattern"]).select(
            "value", "confidence"
        )
        accepted_values = scratch.stage(
            accepted_values.union(matched_values)
            .groupBy("value")
            .agg(F.max("confidence").alias("confidence"))
        )
        previous_count = accepted_count
        accepted_count = accepted_values.count()
        if accepted_count == previous_count:
            break
    return get_trusted_patterns(), accepted_values


def _extract_mentions(text: Column) -> Column:
    """Return seed mentions and non-overlapping candidates in order, with their context patterns."""

    def detect_kind(order: int, kind: str) -> Column:
        regex, is_valid = _PII_DETECTORS[kind]
        return F.transform(
            F.filter(find_spans(text, regex), lambda found: is_valid(found["value"])),
            lambda found: F.struct(
                found["start"].alias("start"),
                F.lit(order).alias("order"),
                found["end"].alias("end"),
                F.lit(kind).alias("kind"),
                found["value"].alias("value"),
            ),
        )

    def add_patterns(mentions: Column) -> Column:
        def get_context_spans(mention: Column) -> Column:
            start, end = mention["start"], mention["end"]
            left_span = span(F.greatest(start - _CONTEXT_CHARS, F.lit(0)), start)
            return F.array(left_span, span(end, end + _CONTEXT_CHARS))

        return bind(
            span_texts(text, F.flatten(F.transform(mentions, get_context_spans))),
            lambda contexts: F.transform(
                mentions,
                lambda mention, index: mention.withField(
                    "patterns",
                    _context_patterns(contexts[2 * index], contexts[2 * index + 1]),
                ),
            ),
        )

    matches = F.sort_array(
        F.concat(
            *(detect_kind(order, kind) for order, kind in enumerate(_PII_DETECTORS))
        )
    )
    return bind(bind(matches, _drop_overlapping_candidates), add_patterns)


def _drop_overlapping_candidates(found: Column) -> Column:
    """Drop candidates that overlap a seed. Candidates are disjoint, so any overlap is with a seed."""

    def filter_mentions(max_ends: Column) -> Column:
        def should_keep(mention: Column, index: Column) -> Column:
            next_start = F.coalesce(F.get(found, index + 1)["start"], mention["end"])
            is_disjoint = (max_ends[index] <= mention["start"]) & (
                mention["end"] <= next_start
            )
            return (mention["kind"] != LEARNED_KIND) | is_disjoint

        return F.filter(found, should_keep)

    return bind(prefix_scan(found["end"], F.greatest), filter_mentions)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from one or two words on either side of a mention, and one word on both sides.

    Punctuation is preserved, and ``{}`` marks the position of the mention.
    """

    def normalize(context: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(F.lower(context), r"\s+", " "), "[0-9]+", "0"
        )

    def build_patterns(contexts: Column) -> Column:
        def build_pattern(n_left: int, n_right: int) -> Column:
            return F.concat(
                F.regexp_substr(
                    contexts[0], F.lit(rf"(?:\p{{L}}++\P{{L}}*?){{{n_left}}}\{{$")
                ),
                F.regexp_substr(
                    contexts[1], F.lit(rf"^\}}(?:\P{{L}}*\p{{L}}++){{{n_right}}}")
                ),
            )

        window_sizes = [(1, 0), (2, 0), (0, 1), (0, 2), (1, 1)]
        return F.array_compact(
            F.array(*(build_pattern(*size) for size in window_sizes))
        )

    contexts = F.array(
        F.concat(normalize(before), F.lit("{")), F.concat(F.lit("}"), normalize(after))
    )
    return bind(contexts, build_patterns)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(max_ends: Column) -> Column:
        def get_gap_span(start: Column, index: Column) -> Column:
            return span(start, F.coalesce(F.get(spans, index)["start"], F.length(text)))

        def append_placeholder(gap_text: Column, index: Column) -> Column:
            pii_span = F.get(spans, index)
            placeholder = F.concat(F.lit("["), F.upper(pii_span["kind"]), F.lit("]"))
            return F.concat_ws(
                "", gap_text, F.when(pii_span["start"] >= max_ends[index], placeholder)
            )

        gap_texts = span_texts(text, F.transform(max_ends, get_gap_span))
        return F.array_join(F.transform(gap_texts, append_placeholder), "")

    return bind(prefix_scan(spans["end"], F.greatest), build_redacted_text)
