"""Parsing of the XML payloads returned by the feeds.

Parsing is all-or-nothing per payload, and items can be nested at any depth. Spark's XML reader
keeps the leading items of a truncated document and ``from_xml`` needs a fixed envelope, so payloads
go through the standard library's parser instead, in Arrow batches. It loads no external entities.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain, repeat
from xml.etree import ElementTree

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantfeed.functions.csv_text import ITEM_FIELDS, declared_names, items_as_csv
from plantfeed.operators.row_work import with_python_columns
from plantfeed.sources.csv_snapshots import encode

# The XML element that represents one row.
ROW_TAG = "item"

_PARSE_STATUS_SCHEMA = (
    "status string, problem string, item_count bigint, encodable boolean"
)
_ITEMS_SCHEMA = "items array<map<string, string>>"


def parse_payloads(
    responses: DataFrame, row_tag: str = ROW_TAG, any_namespace: Column | bool = False
) -> DataFrame:
    """Replace each response's ``body`` with its parse status columns and ``items``.

    See :func:`classify_payloads` for the status columns. ``items`` has one map per item, in
    document order, from child element names and ``@``-prefixed attribute names to untrimmed text.
    Empty text becomes null, and duplicate names keep the last value. A namespaced child is distinct
    from the declared field of the same name, so it is included only when ``any_namespace`` is true.
    """
    return with_python_columns(
        responses.withColumn("any_namespace", F.lit(any_namespace)),
        lambda bodies, namespace_flags: map(
            _parse, bodies, repeat(row_tag), namespace_flags
        ),
        ["body", "any_namespace"],
        f"{_PARSE_STATUS_SCHEMA}, {_ITEMS_SCHEMA}",
        drop=["body", "any_namespace"],
    )


def render_payloads(
    responses: DataFrame, all_fields: Column, keep_items: bool = False
) -> DataFrame:
    """Parse payloads like :func:`parse_payloads` and add each snapshot's CSV text as ``content``.

    A snapshot has the declared fields of its ``kind``, or every field received when ``all_fields``
    is true. Serialising ``items`` to Spark costs more than parsing them, so the column is null
    unless ``keep_items`` is set.
    """
    return with_python_columns(
        responses.withColumn("all_fields", all_fields),
        lambda *columns: map(_render, *columns, repeat(keep_items)),
        ["body", "kind", "all_fields"],
        f"{_PARSE_STATUS_SCHEMA}, content string, {_ITEMS_SCHEMA}",
        drop=["body", "all_fields"],
    )


def classify_payloads(responses: DataFrame, keep_body: bool = False) -> DataFrame:
    """Add parse status columns to each response, dropping ``body`` unless ``keep_body`` is set.

    ``status`` is ``fetch_error`` if the body is null, ``malformed`` if it is not well-formed XML
    (with the error in ``problem``), ``empty`` if it has no items, and ``ok`` otherwise.
    ``encodable`` is true if all ``item_count`` items can be stored in the raw zone's character set.
    """
    return with_python_columns(
        responses,
        lambda bodies: (_classify(body, ROW_TAG)[0] for body in bodies),
        ["body"],
        _PARSE_STATUS_SCHEMA,
        drop=[] if keep_body else ["body"],
    )


def strip_attribute_prefixes(item: Column) -> Column:
    """Strip the ``@`` prefix from an item's attribute keys."""
    return F.transform_keys(item, lambda name, _text: F.ltrim(name, F.lit("@")))


def explode_items(payloads: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per ``item``, with its zero-based ``row_pos`` and the ``keep_cols``."""
    items = payloads.selectExpr(*keep_cols, "posexplode(items) AS (row_pos, item)")
    return items.selectExpr(*keep_cols, "bigint(row_pos) AS row_pos", "item")


def flatten_items(
    payloads: DataFrame, *keep_cols: str, fields: Mapping[str, str] = ITEM_FIELDS
) -> DataFrame:
    """Apply :func:`explode_items` and extract ``fields`` (tag to column name) as string columns."""
    item = F.col("item")
    field_cols = (item[tag].alias(name) for tag, name in fields.items())
    return explode_items(payloads, *keep_cols).select(
        *keep_cols, "row_pos", *field_cols
    )


def explode_fields(payloads: DataFrame, *keep_cols: str) -> DataFrame:
    """Apply :func:`explode_items` and return one row per ``field``, with its ``field_text``."""
    field = F.explode(strip_attribute_prefixes(F.col("item"))).alias(
        "field", "field_text"
    )
    return explode_items(payloads, *keep_cols).select(*keep_cols, "row_pos", field)


def _classify(
    body: str | None, row_tag: str
) -> tuple[tuple, list[ElementTree.Element]]:
    if body is None:
        return ("fetch_error", None, 0, True), []
    try:
        root = ElementTree.fromstring(body)
    except ElementTree.ParseError as error:
        return ("malformed", str(error), 0, True), []
    items = [element for element in root.iter(row_tag) if element is not root]
    # Fast path: without entity references, items can only contain characters present in the body.
    encodable = ("&" not in body and encode(body) is not None) or all(
        map(_is_encodable, items)
    )
    return ("ok" if items else "empty", None, len(items), encodable), items


def _parse(body: str | None, row_tag: str, any_namespace: bool) -> tuple:
    parse_status, items = _classify(body, row_tag)
    return *parse_status, [_extract_fields(item, any_namespace) for item in items]


def _render(body: str | None, kind: str, all_fields: bool, keep_items: bool) -> tuple:
    parse_status, items = _classify(body, ROW_TAG)
    if all_fields:
        rows = [
            {name.lstrip("@"): text for name, text in _extract_fields(item).items()}
            for item in items
        ]
        field_names = list(dict.fromkeys(chain.from_iterable(rows)))
    else:
        rows = [{child.tag: child.text for child in item} for item in items]
        field_names = declared_names(kind)
    parsed_items = (
        [_extract_fields(item, all_fields) for item in items] if keep_items else None
    )
    return (
        *parse_status,
        items_as_csv(rows, field_names) if rows else None,
        parsed_items,
    )


def _is_encodable(item: ElementTree.Element) -> bool:
    return all(
        encode(name + (text or "")) is not None
        for name, text in _extract_fields(item).items()
    )


def _extract_fields(
    item: ElementTree.Element, any_namespace: bool = True
) -> dict[str, str | None]:
    children = {
        child.tag.rpartition("}")[2]: child.text or None
        for child in item
        if any_namespace or "}" not in child.tag
    }
    if not item.attrib:
        return children
    attributes = {name.rpartition("}")[2]: text or None for name, text in item.items()}
    return {
        f"@{name}": attributes[name] for name in attributes if name not in children
    } | children
