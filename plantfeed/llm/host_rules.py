"""Quality filters based on a document's text statistics and its host's failure rate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.llm.corpus import stage_text_results, exclude_documents
from plantfeed.llm.joins import salted_join
from plantfeed.llm.text_statistics import compute_text_statistics
from plantfeed.sources.folders import stage

# Prior strength in document pseudo-counts. The minimum stops one bad page from rejecting its host;
# the maximum lets a large host's data outweigh the prior even when all other hosts are similar.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1000.0)
# Skips any scheme and userinfo, then captures a bracketed address or a hostname up to the port or
# path.
_HOST_PATTERN = r"^(?:(?:[a-z][a-z0-9+.-]*:)?//)?+(?:[^/?#]*@)?+(\[[^\]]*\]|[^:/?#]*)"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts.

    A document that is too short or too repetitive fails the *base* rules and is rejected. The other
    rules can produce false positives, so they only contribute to the host's failure rate.
    """

    min_words: int = 50
    max_repeated_share: float = 0.5
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.5
    mean_word_lengths: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Check from its text statistics whether a document is too short or too repetitive."""
        n_words = F.col("n_words")
        is_repetitive = F.col("n_repeat_words") > self.max_repeated_share * n_words
        return (n_words < self.min_words) | is_repetitive

    def any_failed(self) -> Column:
        """Check whether a document's text statistics violate any rule."""
        n_words = F.col("n_words")
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(
                *(length * n_words for length in self.mean_word_lengths)
            )
        )


def extract_domain(url: Column) -> Column:
    """Extract a URL's lowercase host without ``www.`` or a trailing dot, or null if it has none.

    The scheme is optional. Subdomains are preserved because they often have different owners.
    """
    host = F.regexp_extract(F.lower(F.trim(url)), _HOST_PATTERN, 1)
    return F.nullif(F.regexp_replace(host, r"^www\.|\.$", ""), F.lit(""))


def apply_rules(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row of ``docs``.

    ``host`` is a column name or an expression, such as :func:`extract_domain` applied to a URL.
    Returns ``doc_id``, ``doc_key``, the text statistics, ``base_failed``, ``any_failed``, the
    columns of :func:`evaluate_hosts`, and ``kept`` (the base rules pass and the host is kept).

    Null and empty texts fail as too short. Rows with a null host are grouped as one host.
    Duplicates are counted and returned once per occurrence. A value equal to a threshold passes.
    """
    host = F.col(host) if isinstance(host, str) else host
    failure_flags = {
        "base_failed": rules.base_failed(),
        "any_failed": rules.any_failed(),
    }
    doc_stats = compute_text_statistics(docs, host.cast("string").alias("host"))
    doc_stats = stage_text_results(doc_stats.withColumns(failure_flags))
    host_stats = evaluate_hosts(doc_stats, rules.max_host_failure_rate)
    return salted_join(doc_stats, host_stats, "host", spread_by="doc_key").selectExpr(
        "doc_key.doc_id", "*", "host_kept AND NOT base_failed AS kept"
    )


def drop_rejected(
    docs: DataFrame, host: str | Column = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop documents rejected by :func:`apply_rules`, leaving other rows unchanged."""
    return exclude_documents(
        docs, stage(apply_rules(docs, host, rules).filter("NOT kept"))
    )


def evaluate_hosts(doc_stats: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's smoothed failure rate and check it against ``max_failure_rate``.

    Returns ``host``, ``host_documents``, ``host_failures``, ``host_failure_rate`` and
    ``host_kept``. The rate is the posterior mean under a beta prior fitted to all hosts, so rates
    of small hosts shrink toward the prior mean while large hosts stay close to their observed rate.
    """
    hosts = stage(
        doc_stats.groupBy("host").agg(
            F.count("*").alias("host_documents"),
            F.count_if("any_failed").alias("host_failures"),
        )
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("host_failures") + alpha) / (F.col("host_documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_kept": rate <= max_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta prior (alpha, beta) to the hosts' true failure rates by the method of moments.

    Sampling variance, which is larger for small hosts, is subtracted from the observed variance.
    Hosts are weighted equally so that a very large host does not dominate the prior.
    """
    rate = F.col("host_failures") / F.col("host_documents")
    mean, variance, mean_inverse_size = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("host_documents"))
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    if variance is None or mean in (0, 1) or mean_inverse_size == 1:
        strength = min_strength
    else:
        correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
            1 - mean_inverse_size
        )
        strength = max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
    return (mean or 0) * strength, (1 - (mean or 0)) * strength
