"""Tests for phrase search, and for contamination metrics against a brute-force reference."""

from random import Random

from plantfeed.llm.decontamination import PositionalIndex, measure_contamination
from tests.llm.brute_force import contamination
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, to_sorted_rows

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_contamination_matches_brute_force_ngram_scan(spark, either_join):
    long_item = generate_text("item", 30)
    short_item = generate_text("short", 13)
    repetitive_texts = [
        " ".join(Random(n).choices(["aa", "bb"], [5, 1], k=40)) for n in range(12)
    ]
    items = [
        (2, long_item),
        (10, long_item),
        (10, long_item),
        (3, short_item),
        (4, "Lone"),
        (5, "so so so"),
        (6, None),
    ]
    items += [
        (7, "?!"),
        (None, "no id here"),
        (8, repetitive_texts[0]),
        (9, "absent words only"),
    ]
    texts = [
        *repetitive_texts,
        long_item.replace(" ", ",\n").replace("a", "A"),
        " ".join(long_item.split()[5:17]),
        " ".join(long_item.split()[5:18]),
        f"{short_item} {generate_text(1, 247)}",
        f"{short_item} {generate_text(1, 248)}",
        "so so so so, lone; so so",
        "No id here.",
    ]
    rows = [(n, text, "a") for n, text in enumerate(texts)] + make_edge_case_documents()
    rows += [(None, long_item, "a"), (9008, long_item, "a"), (9008, long_item, "a")]
    docs = table(spark, rows)
    benchmark = table(spark, items, BENCHMARK_SCHEMA)
    result = measure_contamination(
        with_conflicting_columns(docs), with_conflicting_columns(benchmark)
    )
    assert_same_rows(
        result.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        [(n, *contamination(text, items)) for n, text, _ in rows],
    )


def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path):
    texts = [
        "rare red fox",
        "rare old red fox",
        "rare and old red fox",
        "red fox red fox",
    ]
    docs = table(
        spark,
        [(n, f"{generate_text(n, 30)} {text}", "a") for n, text in enumerate(texts)],
    )
    PositionalIndex.build(docs, str(tmp_path))
    phrases = table(
        spark, [(1, ["rare", "red", "fox"])], "phrase_id bigint, terms array<string>"
    )
    matches = PositionalIndex(spark, str(tmp_path)).search(phrases, slop=1)
    assert to_sorted_rows(matches.select("doc_key.doc_id", "start", "drift")) == [
        (0, 30, 0),
        (1, 30, 1),
    ]


def test_inserted_word_produces_only_near_match(spark):
    words = generate_text("item", 13).split()
    docs = table(spark, [(1, " ".join([*words[:6], "inserted", *words[6:]]), "a")])
    row = measure_contamination(
        docs, table(spark, [(5, " ".join(words))], BENCHMARK_SCHEMA)
    ).first()
    assert (row.n_hit, row.item_ids, row.near_item_ids) == (0, [], ["5"])
