"""Test lossless round trips through the entropy coder and token files."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from kickcast.llm.corpus import resolve_tokenizer_path
from kickcast.llm.rans import SCALE_BITS, FrequencyTable
from kickcast.llm.token_files import read_tokens, write_tokens
from tests.llm.test_bpe import EDGE_CASE_TEXTS
from tests.llm.texts import generate_words, table

BYTE_BPE_FILE = "byte_bpe_50k.json"


@settings(max_examples=40, deadline=None, database=None)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=40), st.integers(1, 40))
def test_rans_round_trips_arbitrary_symbols(values, repeats):
    symbols = np.array(values * repeats)
    frequency_table = FrequencyTable.from_counts(np.bincount(symbols))
    assert frequency_table.frequencies.sum() == 1 << SCALE_BITS
    assert (
        frequency_table.decode(*frequency_table.encode(symbols), len(symbols)).tolist()
        == symbols.tolist()
    )


def test_encoded_size_is_close_to_entropy_bound():
    symbols = np.random.default_rng(0).zipf(1.2, 400_001) % 50_000
    counts = np.bincount(symbols)
    states, words = FrequencyTable.from_counts(counts).encode(symbols)
    assert (
        8 * (states.nbytes + words.nbytes)
        < 1.03 * -np.log2(counts[symbols] / len(symbols)).sum()
    )


@pytest.mark.parametrize(
    ("name", "match_special"), [(BYTE_BPE_FILE, True), ("word_bpe_49k.json", False)]
)
def test_token_files_match_reference_tokenizer_in_document_order(
    spark, tmp_path, name, match_special
):
    texts = [
        *EDGE_CASE_TEXTS,
        "x <|endoftext|> y",
        *(" ".join(generate_words(seed, 300)) for seed in range(30)),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((3 * i, text) for i, text in enumerate(texts)),
    ]
    tokenizer_path = resolve_tokenizer_path(name)
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        table(spark, reversed(rows)),
        output_dir,
        tokenizer_path,
        7,
        match_special,
        shard_tokens=5000,
        block_tokens=1500,
    )

    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.encode_special_tokens = not match_special
    token_ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids)
        for (doc_id, _), offset, ids in zip(rows, offsets, token_ids)
    ]
    assert (
        sorted(read_tokens(spark, output_dir).collect(), key=lambda row: row.start)
        == expected
    )
    assert (
        spark.read.parquet(f"{output_dir}/index").count()
        > len(list(tmp_path.glob("tokens/shards/*.rans")))
        > 1
    )


def test_read_detects_corruption_and_ignores_orphaned_shards(spark, tmp_path):
    write_tokens(
        table(spark, [(1, "hello world")]),
        str(tmp_path),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        0,
    )
    (shard,) = tmp_path.glob("shards/*.rans")
    content = bytearray(shard.read_bytes())
    shard.with_name("000000-000000-lost.rans").write_bytes(content)
    assert read_tokens(spark, str(tmp_path), packed=True).collect() == [
        (1, 0, 3, np.uint32([31373, 995, 0]).tobytes())
    ]
    content[-1] ^= 1
    shard.write_bytes(content)
    with pytest.raises(PythonException, match="CorruptTokenFile"):
        read_tokens(spark, str(tmp_path)).collect()


def test_empty_output_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_tokens(
        table(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_BPE_FILE), 0
    )
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(
            table(spark, []), str(tmp_path), resolve_tokenizer_path(BYTE_BPE_FILE), 0
        )
