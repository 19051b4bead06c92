"""Test the transducer and the prefix scan over its state maps against SentencePiece."""

import os
from functools import reduce
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from plantfeed.llm.reports import TOKENIZER_MODEL
from plantfeed.llm.token_counts import count_tokens, token_offsets
from plantfeed.llm.transducer import Transducer, read_merges
from tests.llm.support import make_edge_case_documents, table, with_conflicting_columns
from tests.support.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    "",
    " ",
    "▁a▁",
    "<s> x</s><unk><0x0A>",
    "a\r\r\n\t b",
    "ﬁＡ梦🙂\U0010ffff\x00",
    "1234.5",
]
REPETITIVE_TEXTS = [
    unit * repeats
    for unit in (" ", "a", "=", "ab", "-", " \r")
    for repeats in range(1, 70)
]


@pytest.fixture(scope="module")
def model_path():
    tokenizer_dir = os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR is not set"
    )
    return os.path.join(tokenizer_dir, TOKENIZER_MODEL)


@pytest.fixture(scope="module")
def tokenizer(model_path):
    return SentencePieceProcessor(model_file=model_path)


def _make_concatenated_token_texts(tokenizer, count):
    """Yield texts of whole and partial tokens joined without separators, so candidate merges overlap."""
    rng = Random(0)
    for _ in range(count):
        frequent_ids = range(259, rng.choice([600, 4000, 32_000]))
        ids = rng.choices(frequent_ids, k=rng.randint(1, 12))
        yield "".join(
            piece[rng.randint(0, 1) :] for piece in tokenizer.id_to_piece(ids)
        )


@pytest.mark.parametrize("max_states", [1 << 16, 256])
def test_composed_state_maps_match_token_count_for_any_split(
    model_path, tokenizer, max_states
):
    transducer = Transducer(read_merges(model_path), max_states)
    rng = Random(1)
    texts = list(
        filter(
            None,
            [
                *EDGE_CASE_TEXTS,
                *REPETITIVE_TEXTS,
                *_make_concatenated_token_texts(tokenizer, 1500),
            ],
        )
    )
    split_points = [sorted(rng.choices(range(len(text) + 1), k=2)) for text in texts]
    chunks = [
        chunk
        for text, (a, b) in zip(texts, split_points)
        for chunk in (text[:a], text[a:b], text[b:])
    ]
    maps = transducer.state_maps(chunks)
    for text, first, second, third in zip(texts, maps[::3], maps[1::3], maps[2::3]):
        left_fold = reduce(
            transducer.compose, [transducer.opening(), first, second, third]
        )
        text_map = transducer.compose(first, transducer.compose(second, third))
        right_fold = transducer.compose(transducer.opening(), text_map)
        expected = len(tokenizer.encode(text))
        assert (transducer.count(left_fold), transducer.count(right_fold)) == (
            expected,
        ) * 2, text


def test_counts_tokens_in_edge_case_documents(spark, model_path, tokenizer):
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + make_edge_case_documents()
    counts_df = count_tokens(
        with_conflicting_columns(table(spark, rows)), model_path, fan_in=4
    )
    texts = [(doc_id, text or "") for doc_id, text, _ in rows]
    sizes = [
        (doc_id, len(text.encode()), len(tokenizer.encode(text)))
        for doc_id, text in texts
    ]
    expected = {(*row, row[2] > 4096) for row in sizes}
    assert_same_rows(counts_df.drop("chars_within_limit"), expected)


def test_empty_input_returns_no_rows(spark, model_path):
    assert count_tokens(table(spark, []), model_path).collect() == []


def test_token_offsets_returns_cumulative_count_per_chunk(spark, model_path, tokenizer):
    texts = [
        " " * 99,
        "=" * 98,
        "é🙂" * 40,
        " ".join(_make_concatenated_token_texts(tokenizer, 20)),
    ]
    docs = table(spark, [(doc_id, text, "a") for doc_id, text in enumerate(texts)])
    offsets = token_offsets(docs, model_path, chunk_chars=7, fan_in=3)
    expected = [
        (doc_id, min(end, len(text)), len(tokenizer.encode(text[:end])))
        for doc_id, text in enumerate(texts)
        for end in range(7, len(text) + 7, 7)
    ]
    assert_same_rows(offsets.select("doc_key.doc_id", "end", "tokens_so_far"), expected)
