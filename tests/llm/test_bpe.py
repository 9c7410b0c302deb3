"""Test word-table encoding and join-based decoding against the tokenizers library."""

import json
import os
import random
import struct
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from colophon.llm.bpe import (
    Vocabulary,
    decode,
    encode,
    run_token_round_trip,
    build_word_table,
)
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, table, add_conflicting_columns
from tests.samples import read_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR"
)

TEXT_FRAGMENTS = [
    *[
        "the",
        "It",
        "'s",
        "'",
        "ll",
        "é",
        "e\u0301",
        "中",
        "😀",
        "𝐀",
        "\U00011f04",
        "7",
        "²",
    ],
    *[".", ","],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\u00a0",
        "\u0085",
        "\u180e",
        "\u3000",
        "\x1c",
    ],
    *["\x00", "\ufeff", "\ufffd", "<|endoftext|>", "<|", "!"],
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 2**24])
def test_encode_matches_library_for_any_broadcast_size(
    spark, vocabulary, library, broadcast_bytes
):
    rng = random.Random(broadcast_bytes)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))))
        for n in range(1500)
    ]
    rows += [*EDGE_CASE_ROWS, (-1, "ab" * 50_000), (-2, " " * 50_000)]
    encoded_df = encode(
        add_conflicting_columns(table(spark, rows)), vocabulary, broadcast_bytes
    )
    expected_ids = [
        library.encode(row[1] or "", add_special_tokens=False).ids for row in rows
    ]
    expected = [
        (row[0], len(ids), ids, _pack_token_ids(ids))
        for row, ids in zip(rows, expected_ids)
    ]
    assert sort_rows(collect_rows(encoded_df)) == sort_rows(expected)


def test_each_distinct_word_is_encoded_once(spark, vocabulary):
    words_df = build_word_table(
        table(spark, [(1, "to be, to be"), (2, "to be")]), vocabulary
    )
    assert_same_rows(
        words_df.drop("ids"), [("to", 2), (" be", 3), (",", 1), (" to", 1)]
    )


def test_decode_matches_library_for_arbitrary_ids(spark, vocabulary, library, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rng = random.Random(0)
    id_lists = [rng.choices(range(300), k=rng.randrange(12)) for _ in range(300)]
    id_lists += [list(range(50_300)), [], [64, None, 65], None]
    rows = [(n, ids, n) for n, ids in enumerate(id_lists)]
    df = table(spark, rows, "id int, ids array<int>, row int")
    non_null_ids = [
        [token_id for token_id in ids or () if token_id is not None] for ids in id_lists
    ]
    texts = library.decode_batch(non_null_ids, skip_special_tokens=False)
    assert_same_rows(
        decode(df, vocabulary), [(n, n, text) for n, text in enumerate(texts)]
    )


def test_handles_empty_input(spark, vocabulary):
    assert decode(encode(table(spark, []), vocabulary), vocabulary).isEmpty()


def test_rejects_tokenizer_whose_tokens_may_span_words(vocabulary):
    with pytest.raises(ValueError, match="word by word"):
        Vocabulary(
            json.dumps(json.loads(vocabulary.definition) | {"pre_tokenizer": None})
        )


def test_round_trip_preserves_every_document(spark, data, library):
    expected = []
    for doc in read_rows(data["small"], "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        digests = [
            sha256(content).hexdigest()
            for content in (_pack_token_ids(ids), doc["text"].encode())
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_same_rows(run_token_round_trip(spark, data["small"]), expected)
