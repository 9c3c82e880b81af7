"""Tests for byte-level BPE, using tiktoken as the reference."""

import random
import sys

import pytest
import regex
import tiktoken
from pyspark.errors import PySparkException

from kickcast.llm import bpe
from kickcast.llm.corpus import resolve_tokenizer_path
from tests.llm.texts import generate_words, table

# Synthetic inputs covering every kind of whitespace, contractions, ties between equal pairs, and very long words.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a  b \n\n c\t\r\n",
    "a    b  　 c\x1c \x85 d à b᠎  e   f   g",
    "it's I'LL we've ''d 1234567 ３.５ ½",
    "日本語のテキスト 👩‍👩‍👧 é\x00�",
    "<|endoftext|>",
    "\u0558's",
    "aaaaaaaaaaaaaaa ============== " + " " * 40 + "x",
    " ".join("ab" * n_pairs + suffix for n_pairs in (127, 128) for suffix in ("", "a")),
    "".join(random.Random(0).choices("abcdefé", k=30_000)),
    " ".join(generate_words(1, 60_000)),
]


def expected_ids(ranks, texts):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary_batch(texts)


@pytest.fixture(scope="module")
def tiny_ranks():
    """Return a vocabulary where ``abc`` has higher merge priority than its pairs, and no merge produces ``xyz``."""
    return {
        token: rank
        for rank, token in enumerate(
            [*(bytes([v]) for v in range(256)), b"abc", b"bc", b"ab", b"xyz"]
        )
    }


def test_encode_matches_tiktoken_and_round_trips(spark):
    rng = random.Random(1)
    ranks = bpe.read_ranks(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("ab's 1é\n\t.  ", k=60)) for _ in range(200)),
    ]
    encoded = bpe.encode(table(spark, enumerate(texts)), ranks)
    rows = sorted(
        encoded.withColumn("decoded", bpe.decode("token_ids", ranks)).collect()
    )
    expected_texts = [text or "" for text in texts]
    assert [row.token_ids for row in rows] == expected_ids(ranks, expected_texts)
    assert [row.decoded for row in rows] == [text.encode() for text in expected_texts]


def test_encode_handles_unusual_vocabulary_and_duplicate_or_null_ids(spark, tiny_ranks):
    texts = ["abcabc", "abcabc", "xyz", "xyzab"]
    rows = bpe.encode(table(spark, zip([1, 1, None, 1], texts)), tiny_ranks).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        zip([1, 1, None, 1], expected_ids(tiny_ranks, texts)), key=str
    )


def test_word_cache_eviction_does_not_change_ids(spark, tiny_ranks):
    texts = [" ".join(generate_words(seed % 3, 40)) + " abc" for seed in range(24)]
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 100)
    try:
        rows = sorted(
            bpe.encode(
                table(spark, enumerate(texts)), tiny_ranks, memory_bytes=0
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert [row.token_ids for row in rows] == expected_ids(tiny_ranks, texts)


def test_encode_handles_empty_input_and_does_not_shuffle(spark, tiny_ranks):
    encoded = bpe.encode(table(spark, []), tiny_ranks)
    assert encoded.collect() == []
    assert "Exchange" not in encoded._jdf.queryExecution().executedPlan().toString()


def test_decode_preserves_partial_characters_and_rejects_unknown_ids(spark, tiny_ranks):
    def decode_ids(ids):
        return (
            spark.createDataFrame([(ids,)], "ids array<int>")
            .select(bpe.decode("ids", tiny_ranks))
            .collect()[0][0]
        )

    assert (decode_ids([0xC3, 256]), decode_ids(None)) == (b"\xc3abc", None)
    with pytest.raises(PySparkException, match="not in the vocabulary"):
        decode_ids([999])


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(table(spark, []), {b"a": 0})


def test_split_pattern_matches_tiktoken_for_every_code_point():
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([value]) for value in range(256)), b"'s"])
    }
    pattern = regex.compile(bpe._split_pattern(), regex.VERSION1)
    text = "".join(
        f"{chr(code_point)}'s"
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    pieces = (piece.encode() for piece in pattern.findall(text))
    assert [
        rank for piece in pieces for rank in ([256] if piece == b"'s" else piece)
    ] == expected_ids(ranks, [text])[0]
