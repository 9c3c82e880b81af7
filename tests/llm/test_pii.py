"""Tests for base PII spans against a reference implementation, and for predicted spans on held-out texts.

All names, addresses, numbers and keys are synthetic.
"""

import hashlib
import random
import string
from collections import Counter

import numpy as np
import pytest

from kickcast.llm import cli, pii, queries
from kickcast.llm.pii_rules import ENTITY_TYPES
from kickcast.llm.weak_labels import VOTES, LabelModel
from tests.llm import brute_force
from tests.llm.texts import generate_words, has_python_operator, table
from tests.support import data_dir

EDGE_CASE_TEXTS = [
    "a@b.c_d@e.f and a@b@c.d, x@y, é@z.org, 😀 me@host.example.",
    "1.2.3.4.5.6.7.8 256.1.1.1.1 0001.02.3.000255 1.2.3 99999999999999999999.1.1.1",
    "4111 1111-1111 1111, 4111  1111 1111 1111, 4111111111111111 1, 00000000000000",
    "+30569309025904 +1 (443) 555-5793. +12 +1234567890123456 +1.2.3.4567890@x.yz",
]


def make_pii_examples(rng: random.Random) -> list[tuple[str | None, str, str]]:
    """Return (entity type, context prefix, value) examples for each PII type, plus hard negatives with type None."""

    def random_digits(count: int) -> str:
        return "".join(rng.choices("123456789", k=count))

    def random_word() -> str:
        return "".join(rng.choices("kalomiru", k=6)).title()

    def maybe_include(prefix: str) -> str:
        return prefix if rng.random() < 0.7 else ""

    card_prefix = "4" + random_digits(14)
    account = random_digits(18)
    invalid_card, *_, valid_card = sorted(
        (card_prefix + check_digit for check_digit in string.digits),
        key=brute_force.passes_luhn,
    )
    api_key, digest = (
        "".join(rng.choices(letters + string.digits, k=36))
        for letters in (string.ascii_letters, "abcdef")
    )
    date = f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.19{random_digits(2)}"
    given_name = rng.choice(["Maria", "John", "Yuki"])
    return [
        (
            "email",
            maybe_include("write to"),
            f"{random_word().lower()} [at] {random_word().lower()} [dot] org",
        ),
        (
            "ip",
            maybe_include("client"),
            ":".join(digest[i : i + 4] for i in range(0, 32, 4)),
        ),
        (
            "card",
            maybe_include("card number"),
            ".".join(valid_card[i : i + 4] for i in range(0, 16, 4)),
        ),
        (
            "phone",
            maybe_include("call"),
            f"({random_digits(3)}) 555-{random_digits(4)}",
        ),
        (
            "national_id",
            maybe_include("SSN:"),
            f"2{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
        ),
        (
            "iban",
            maybe_include("account"),
            f"DE{98 - int(account + '131400') % 97:02d}{account}",
        ),
        ("birth_date", "born on", date),
        ("secret", maybe_include("api_key ="), f"ghp_{api_key}7"),
        ("secret", "token:", digest),
        (
            "address",
            maybe_include("lives at"),
            f"{random_digits(2)} {random_word()} Street",
        ),
        ("name", maybe_include("signed"), f"{given_name} {random_word()}"),
        ("name", "Dr.", f"{random_word()} {random_word()}"),
        (None, maybe_include("order"), invalid_card),
        (
            None,
            maybe_include("version"),
            f"3{random_digits(2)}.{random_digits(1)}.{random_digits(2)}.{random_digits(1)}",
        ),
        (None, maybe_include("commit"), digest),
        (None, maybe_include("published"), date),
        (
            None,
            maybe_include("invoice"),
            f"{random_digits(3)} {random_digits(3)} {random_digits(3)}",
        ),
        (None, "", f"{random_word()} {rng.choice(['University', random_word()])}"),
        (None, "", f"{random_digits(2)} {random_word()} {random_word()}"),
    ]


def make_documents_with_pii(seed: int, n_docs: int) -> tuple[list[tuple], set[tuple]]:
    """Return document rows and their ground-truth PII spans as (doc_id, entity type, start, end)."""
    rng, rows, spans = random.Random(seed), [], set()
    for doc_id in range(n_docs):
        text = ""
        for entity_type, prefix, value in rng.sample(make_pii_examples(rng), 5):
            text += f" {' '.join(generate_words(rng.random(), 12))} {prefix} "
            spans |= (
                {(doc_id, entity_type, len(text), len(text) + len(value))}
                if entity_type
                else set()
            )
            text += value
        rows.append((doc_id, text + " done"))
    return rows, spans


@pytest.fixture(scope="module")
def model(spark):
    return pii.train(table(spark, make_documents_with_pii(0, 400)[0]))


def test_base_spans_match_brute_force(spark, model):
    rng = random.Random(1)
    fragments = [
        *"0123456789" * 3,
        *"..  --@@++()a_é😀\n",
        "4111111111111111",
        "10.0.",
        "a@b.c",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(600)),
    ]
    rows = sorted(pii.find_pii_spans(table(spark, enumerate(texts)), model).collect())
    expected = list(map(brute_force.base_spans, texts))
    assert [
        [span[:3] for span in row.spans if span.is_base] for row in rows
    ] == expected
    assert min(Counter(span[0] for spans in expected for span in spans).values()) > 20
    for row in rows:
        predicted_spans = (span for span in row.spans if not span.is_base)
        assert all(
            a == b or a.end <= b.start or b.end <= a.start
            for a in predicted_spans
            for b in row.spans
        )


def test_query_reports_base_spans_without_python_udfs(spark):
    texts = dict(
        spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.personal_data_spans(spark, data_dir("sf0.01"))
    rows = report.collect()
    for row in rows:
        base_spans = brute_force.base_spans(texts[row.doc_id])
        serialized = [":".join(map(str, span)) for span in base_spans]
        assert row[1:5] == tuple(
            sum(span[0] == entity_type for span in base_spans)
            for entity_type in ("email", "ip", "card", "phone")
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(serialized).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        for entity_type, start, end in (
            span.split(":")
            for span in row.spans.split(",")
            if span and span not in serialized
        ):
            assert entity_type == "secret" or brute_force.passes_luhn(
                texts[row.doc_id][int(start) : int(end)]
            )
    assert (
        len(rows) == len(texts)
        and any("secret" in row.spans for row in rows)
        and not has_python_operator(report)
    )


def test_held_out_precision_and_recall_per_entity_type(spark, model):
    rows, expected = make_documents_with_pii(1, 300)
    result = pii.find_pii_spans(table(spark, rows), model)
    actual = {(row.doc_id, *span[:3]) for row in result.collect() for span in row.spans}
    assert len(actual - expected) <= 0.02 * len(actual) and not has_python_operator(
        result
    )
    false_negatives, totals = (
        Counter(span[1] for span in spans) for spans in (expected - actual, expected)
    )
    assert totals.keys() == ENTITY_TYPES.keys() and all(
        false_negatives[entity_type] <= 0.05 * totals[entity_type]
        for entity_type in ENTITY_TYPES
    ), false_negatives


def test_labeler_with_false_positives_has_lower_reliability(spark, model):
    reliability = {
        row[:2]: row.reliability for row in pii.reliabilities(spark, model).collect()
    }
    assert (
        reliability["card", "known_entry"] < 0.7
        and reliability["card", "check_digits"] > 0.95
    )


def test_expectation_maximisation_recovers_labeler_vote_rates():
    rng = np.random.default_rng(0)
    negative_class_rates = [
        [0.7, 0.25, 0.05],
        [0.3, 0.3, 0.4],
        [0.0, 0.9, 0.1],
        [0.6, 0.4, 0.0],
        [0.4, 0.4, 0.2],
    ]
    positive_class_rates = [
        [0.02, 0.08, 0.9],
        [0.1, 0.3, 0.6],
        [0.0, 0.3, 0.7],
        [0.05, 0.95, 0.0],
        [0.1, 0.1, 0.8],
    ]
    rates = np.stack([negative_class_rates, positive_class_rates], axis=1)
    labels = (rng.random(200_000) < 0.2).astype(int)
    vote_indices = (
        rng.random((len(labels), len(rates), 1))
        > rates.cumsum(axis=2)[:, labels].swapaxes(0, 1)
    ).sum(axis=2)
    votes, counts = np.unique(np.take(VOTES, vote_indices), axis=0, return_counts=True)
    fitted = LabelModel.fit(votes, counts, np.zeros(len(votes), bool))
    assert fitted.share == pytest.approx(0.2, abs=0.01)
    np.testing.assert_allclose(fitted.rates, rates, atol=0.02)


def test_scales_to_long_character_runs_and_many_spans(spark, model):
    texts = [
        "a" * 300_000 + " @",
        "7" * 300_000,
        "1 " * 150_000,
        "a-" * 150_000,
        "x@y" + ".z" * 100_000,
    ]
    texts += ["é a@b.c" * 20_000, "a@b.c\n" * 5000 + "a@b.c"]
    rows = sorted(pii.find_pii_spans(table(spark, enumerate(texts)), model).collect())
    assert [sum(span.is_base for span in row.spans) for row in rows] == [
        0,
        0,
        0,
        0,
        1,
        20_000,
        5001,
    ]
    assert [row.spans[-1].end for row in rows[-3:]] == list(map(len, texts[-3:]))


def test_redaction_changes_only_pii_spans(spark, model):
    expected_by_text = {
        None: None,
        "": "",
        "\ufeff😀 a@b.org\ufeff, call (443) 555-5793!": "\ufeff😀 [EMAIL]\ufeff, call [PHONE]!",
        "+30569309025904": "[PHONE]",
    }
    docs = table(spark, enumerate(expected_by_text))
    redacted = pii.redact(docs, model)
    assert redacted.columns == docs.columns and not has_python_operator(redacted)
    assert [row.text for row in sorted(redacted.collect())] == list(
        expected_by_text.values()
    )


def test_preserves_duplicate_and_null_rows_and_handles_empty_input(spark):
    rows = [(1, "a@b.c"), (1, "a@b.c"), (None, "10.0.0.1"), (2, None), (3, "")]
    actual = Counter(
        (row.doc_id, len(row.spans))
        for row in pii.find_pii_spans(table(spark, rows)).collect()
    )
    assert actual == {(1, 1): 2, (None, 1): 1, (2, 0): 1, (3, 0): 1}
    assert pii.find_pii_spans(table(spark, [])).collect() == []


def test_saved_model_redacts_stream_of_unseen_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    rng = random.Random(3)
    schema = "doc_id long, text string"
    corpus = [
        f"so {prefix} {value} then"
        for _ in range(40)
        for _, prefix, value in make_pii_examples(rng)
    ]
    unseen_texts = [
        "she was born 3.4.1987 and left",
        "version 3.4.1987 is out",
        "to me@host.example",
        None,
    ]
    for name, texts in (("corpus", corpus), ("inbox", unseen_texts)):
        table(spark, enumerate(texts), schema).write.parquet(f"{tmp_path}/{name}")
    cli.main(["train-redactor", f"{tmp_path}/corpus", f"{tmp_path}/model"])
    model_df = spark.read.parquet(f"{tmp_path}/model")
    model = pii.read_model(model_df)
    assert pii.model_to_dataframe(spark, model).collect() == model_df.collect()

    writer = pii.redact(
        spark.readStream.schema(schema).parquet(f"{tmp_path}/inbox"), model
    ).writeStream
    writer.trigger(availableNow=True).start(
        f"{tmp_path}/out", checkpointLocation=f"{tmp_path}/at"
    ).awaitTermination()
    redacted = [
        row.text
        for row in spark.read.parquet(f"{tmp_path}/out").orderBy("doc_id").collect()
    ]
    assert redacted == [
        "she was born [BIRTH_DATE] and left",
        unseen_texts[1],
        "to [EMAIL]",
        None,
    ]
    with pytest.raises(ValueError, match="train it again"):
        pii.read_model(
            model_df.selectExpr(
                "reverse(kinds) AS kinds", "labelers", "weights", "label_models"
            )
        )
