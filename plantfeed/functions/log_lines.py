"""Format, parse and redact lines of the crawler's failure log.

The format is ``{source} [{time}] [Kind: {kind} GenName: {plant}] [{stage}] {message}``. The
``[Kind: ...]`` feed tag is omitted when there is no plant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantfeed.functions.times import format_time, parse_time

# Crawl stage names as they appear in the log.
REQUESTING = "Requesting data"
COPYING = "Copying data"
SAVING = "Saving to S3"

# This placeholder is valid anywhere a service key can appear in XML.
KEY_PLACEHOLDER = "KEY_REMOVED"

_WORD_PATTERN = "([A-Za-z0-9]+)"
_LOG_PREFIX_PATTERN = (
    rf"\A{_WORD_PATTERN} \[([0-9 :-]{{19}})\] (?:\[Kind: {_WORD_PATTERN} GenName: {_WORD_PATTERN}\] )?"
    rf"\[({REQUESTING}|{COPYING}|{SAVING})\] "
)
# Matches the key as a query parameter (plain or percent-encoded) or in a stringified mapping.
_SERVICE_KEY_PATTERN = r"""(?i)serviceKey['"]?\s*(?:[=:]|%3D)\s*['"]?[^&\s'"]*"""


def line_head() -> Column:
    """Build the log line prefix (everything before the message) from an audit record's columns."""
    feed_tag = F.concat(
        F.lit("[Kind: "), "kind", F.lit(" GenName: "), "plant", F.lit("]")
    )
    time_tag = F.concat(F.lit("["), format_time("logged_at"), F.lit("]"))
    return F.concat_ws(
        " ", "source", time_tag, feed_tag, F.concat(F.lit("["), "stage", F.lit("]"))
    )


def split_line(line: Column) -> Column:
    """Split a log line into an array of six string fields, or return null if it is malformed."""
    delimited = F.regexp_replace(line, _LOG_PREFIX_PATTERN, "$1,$2,$3,$4,$5,")
    return F.when(line.rlike(_LOG_PREFIX_PATTERN), F.split(delimited, ",", 6))


def line_columns(fields: Column) -> dict[str, Column]:
    """Map :func:`split_line` output to named, typed columns. Invalid timestamps become null."""
    return {
        "source": fields[0],
        "logged_at": parse_time(fields[1]),
        "kind": F.nullif(fields[2], F.lit("")),
        "plant": F.nullif(fields[3], F.lit("")),
        "stage": fields[4],
        "message": fields[5],
    }


def without_service_key(text: Column) -> Column:
    """Redact every ``serviceKey`` parameter and its value in ``text``."""
    return F.regexp_replace(text, _SERVICE_KEY_PATTERN, KEY_PLACEHOLDER)


def replace_line_breaks(text: Column) -> Column:
    """Replace each run of line breaks in ``text`` with a space."""
    return F.regexp_replace(text, r"\v+", " ")
