"""Resolve "304 Not Modified" revisit records to their original responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.llm.joins import (
    aggregate_preceding_rows,
    broadcast_if_small,
    salted_join,
)
from plantfeed.llm.spans import bind
from plantfeed.llm.warc import header_name, header_value
from plantfeed.sources.folders import stage

# Headers that a 304 may update (RFC 9110, 15.4.5). None of them describes the stored payload.
UPDATABLE_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Query parameters that track a visitor and do not affect the content.
_TRACKING_PARAMETER = r"(?i)^(?:utm_[a-z]+|gclid|fbclid)(?:=|$)"
_ORIGIN_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*"
_PERCENT_ESCAPE_PATTERN = "%[0-9A-Fa-f]{2}"
# Unreserved characters are equivalent to their percent-encoded form (RFC 3986, 2.3).
_UNRESERVED_PATTERN = "[A-Za-z0-9._~-]"


def canonical_url(url: Column) -> Column:
    """Return the canonical form of ``url``, or null if it is not an absolute URL.

    Lowercases the scheme and host and sorts the query parameters. Removes the default port,
    tracking parameters and the fragment, and replaces an empty path with ``/``. Decodes unnecessary
    percent-escapes, uppercases the remaining ones, and resolves ``.`` and ``..`` segments.
    """
    url = F.trim(url)
    origin = F.lower(F.regexp_substr(url, F.lit(_ORIGIN_PATTERN)))
    path = bind(
        F.regexp_extract(url, rf"{_ORIGIN_PATTERN}/?([^?#]*)", 1),
        _normalize_percent_encoding,
    )
    query = bind(
        F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), _normalize_percent_encoding
    )
    parameters = F.filter(
        F.split(query, "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    return F.concat(
        F.regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2"),
        F.lit("/"),
        bind(path, _remove_dot_segments),
        F.regexp_replace(F.array_join(F.sort_array(parameters), "&"), "^(?=.)", "?"),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Match each not-modified revisit in ``captures`` (see ``parse_records``) to its full response.

    The match is the latest complete 200 response for the same canonical URL captured strictly
    before the revisit, with ties broken by the highest record id. The result has one row per
    revisit, including duplicates: ``record_id``, ``url``, ``canonical_url``, ``captured_at``,
    ``original_id``, ``original_at``, ``outcome``, ``headers`` and ``payload``.

    ``outcome`` is ``resolved`` if the response passes validation. Only resolved rows have a
    ``payload`` and ``headers`` (the response's headers, overridden by the revisit's
    ``UPDATABLE_HEADERS``). Otherwise ``outcome`` is the failure reason: ``unreadable`` (missing URL
    or timestamp), ``no_earlier_response``, ``other_record``, ``digest_mismatch``,
    ``etag_mismatch`` or ``last_modified_mismatch``.

    The as-of join shuffles only headers and splits up URLs with very many captures to handle skew.
    Payloads are joined afterwards, for the required responses only.
    """
    is_full_response = F.expr(
        "record_type = 'response' AND status = 200 AND payload IS NOT NULL"
    )
    is_revisit = F.expr(
        "record_type = 'revisit' AND profile LIKE '%server-not-modified'"
        " OR record_type IN ('revisit', 'response') AND status = 304"
    )
    content_key = F.struct("record_id", F.xxhash64("payload").alias("digest")).alias(
        "content"
    )
    metadata_columns = (
        "captured_at",
        "record_id",
        "content",
        "payload_digest",
        "headers",
    )
    timeline = stage(
        captures.filter(is_full_response | is_revisit)
        .withColumn("content", content_key)
        .select(
            *metadata_columns,
            "url",
            "refers_to",
            canonical_url(F.col("url")).alias("canonical_url"),
            is_full_response.eqNullSafe(True).alias("is_full"),
        )
    )
    candidate = F.when(
        F.col("is_full") & F.col("captured_at").isNotNull(), F.struct(*metadata_columns)
    )
    matched = aggregate_preceding_rows(
        timeline.withColumn("offer", candidate),
        ["canonical_url"],
        ["captured_at", "is_full", "record_id"],
        F.max,
        "offer",
        "original",
    )
    is_resolved = F.col("outcome") == "resolved"
    revisits = stage(
        matched.filter("NOT is_full")
        .withColumn("outcome", _validation_outcome())
        .select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            F.expr(
                "if(outcome = 'unreadable', NULL, original.record_id) AS original_id"
            ),
            F.expr(
                "if(outcome = 'unreadable', NULL, original.captured_at) AS original_at"
            ),
            "outcome",
            F.when(is_resolved, _merged_headers()).alias("headers"),
            F.when(is_resolved, F.col("original.content")).alias("content"),
        )
    )
    required_keys = stage(revisits.filter(is_resolved).select("content").distinct())
    payloads = (
        captures.filter(is_full_response)
        .select(content_key, "payload")
        .join(broadcast_if_small(required_keys), "content", "left_semi")
        .dropDuplicates(["content"])
    )
    return salted_join(revisits, payloads, "content", spread_by="record_id").drop(
        "content"
    )


def _normalize_percent_encoding(text: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        escape = F.substring(part, 1, 3)
        suffix = F.substr(part, F.lit(4))
        decoded = F.char(F.conv(F.substring(part, 2, 2), 16, 10).try_cast("int"))
        replacement = F.when(decoded.rlike(_UNRESERVED_PATTERN), decoded).otherwise(
            F.upper(escape)
        )
        return F.when(
            escape.rlike(_PERCENT_ESCAPE_PATTERN), F.concat(replacement, suffix)
        ).otherwise(part)

    normalized = F.array_join(
        F.transform(F.split(text, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape),
        "",
    )
    return F.when(text.contains("%"), normalized).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` segments in ``path``, which must have no leading slash.

    A path that ends in a dot segment is treated as a directory.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == ".", acc).when(segment == "..", parent).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), apply_segment), "/"
    )
    return F.when(path.rlike(r"(?<![^/])\.\.?(?![^/])"), resolved).otherwise(path)


def _validation_outcome() -> Column:
    """Check the WARC header's references, then apply HTTP cache validation (RFC 9111, 4.3.4).

    A strong ETag must equal the stored one, while a weak ETag also matches its strong form.
    Last-Modified is compared only if the revisit has no ETag. A revisit without any validator is
    accepted.
    """
    etag, last_modified = (
        header_value(F.col("headers"), name) for name in ("etag", "last-modified")
    )
    stored_etag, stored_last_modified = (
        header_value(F.col("original.headers"), name)
        for name in ("etag", "last-modified")
    )
    etags_match = etag.eqNullSafe(stored_etag) | etag.eqNullSafe(
        F.concat(F.lit("W/"), stored_etag)
    )
    return (
        F.when(F.expr("canonical_url IS NULL OR captured_at IS NULL"), "unreadable")
        .when(F.col("original").isNull(), "no_earlier_response")
        .when(F.expr("refers_to != original.record_id"), "other_record")
        .when(
            F.expr("lower(payload_digest) != lower(original.payload_digest)"),
            "digest_mismatch",
        )
        .when(
            etag.isNotNull(), F.when(etags_match, "resolved").otherwise("etag_mismatch")
        )
        .when(
            last_modified.isNotNull() & ~last_modified.eqNullSafe(stored_last_modified),
            "last_modified_mismatch",
        )
        .otherwise("resolved")
    )


def _merged_headers() -> Column:
    updates = F.filter(
        F.coalesce("headers", F.array()),
        lambda line: header_name(line).isin(*UPDATABLE_HEADERS),
    )
    updated_names = F.transform(updates, header_name)
    unchanged_headers = F.filter(
        F.coalesce("original.headers", F.array()),
        lambda line: ~F.array_contains(updated_names, header_name(line)),
    )
    return F.concat(unchanged_headers, updates)
