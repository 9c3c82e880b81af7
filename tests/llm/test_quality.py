"""Test the quality classifier's accuracy on held-out labels and the shrinkage of its site priors."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kickcast.llm import quality
from kickcast.llm.corpus import read_table
from tests.llm.texts import generate_words, table
from tests.support import data_dir

DOCUMENTS_SCHEMA = "doc_id long, text string, source string, lang string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def score_documents(docs, labels, **settings):
    return quality.score_quality(
        docs, labels, F.col("source"), F.col("lang"), **settings
    )


def test_classifies_held_out_documents_accurately(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    labelled_docs = docs.join(labels, "doc_id", "left_semi")
    is_held_out = F.col("doc_id") % 4 == 0
    predictions = (
        score_documents(labelled_docs, labels.where(~is_held_out))
        .join(labels.where(is_held_out), "doc_id")
        .toPandas()
    )
    assert predictions.query("quality == 1 and toxic == 0").keep.mean() > 0.99
    assert predictions.query("quality == 0").keep.mean() < 0.04
    assert predictions.query("toxic == 1").keep.mean() < 0.06


def test_site_priors_shift_borderline_scores_by_strength_of_evidence(spark):
    def make_site_rows(host, path, n_bad, n_good):
        return [
            (host, path, log_odds)
            for log_odds in [6.0] * n_bad + [-6.0] * n_good + [0.0]
        ]

    rows = [
        *make_site_rows("spam", "a", 90, 10),
        *make_site_rows("spam", "new", 0, 0),
        *make_site_rows("tiny", "a", 1, 0),
        *make_site_rows("lone", "a", 0, 0),
    ]
    rows += [
        *make_site_rows("mixed", "ads", 45, 5),
        *make_site_rows("mixed", "news", 5, 195),
        *make_site_rows("good", "a", 2, 198),
    ]
    log_odds_df = spark.createDataFrame(rows, "host string, path string, junk double")
    posteriors = quality.with_site_posteriors(log_odds_df, {"junk": 0.5}).collect()
    borderline = {
        (row.host, row.path): row.p_junk for row in posteriors if row.junk == 0
    }
    global_rate = sum(1 / (1 + math.exp(-log_odds)) for *_, log_odds in rows) / len(
        rows
    )

    assert borderline["lone", "a"] == pytest.approx(global_rate)
    assert (
        borderline["good", "a"]
        < 0.05
        < global_rate
        < borderline["tiny", "a"]
        < 0.6
        < 0.8
        < borderline["spam", "new"]
    )
    assert borderline["mixed", "news"] < 0.1 and borderline["mixed", "ads"] > 0.8
    assert all((row.p_junk > 0.5) == (row.junk > 0) for row in posteriors if row.junk)


def test_posteriors_match_nested_anova_in_pandas(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {"host": rng.zipf(1.7, 900) % 15, "path": rng.integers(0, 4, 900)}
    )
    pdf["junk"] = (
        rng.normal(0, 4, 900)
        + 3 * np.sin(pdf.host)
        + 3 * np.cos(7 * pdf.host + pdf.path)
    )
    pdf["p"] = 1 / (1 + np.exp(-pdf.junk))
    by_host = pdf.groupby("host").p.transform
    by_path = pdf.groupby(["host", "path"]).p.transform
    n = len(pdf)
    rate = pdf.p.mean()
    n_hosts = pdf.host.nunique()
    n_paths = len(pdf.groupby(["host", "path"]))

    def estimate_prior_weight(deviations, dof, effective_size):
        between_variance = ((deviations**2).sum() - dof * rate * (1 - rate)) / (
            effective_size - dof
        )
        return max(rate * (1 - rate) / between_variance - 1, 2)

    host_weight = estimate_prior_weight(
        by_host("mean") - rate, n_hosts - 1, n - by_host("size").mean()
    )
    path_weight = estimate_prior_weight(
        by_path("mean") - by_host("mean"),
        n_paths - n_hosts,
        n - sum(by_path("size") / by_host("size")),
    )
    host_prior = (by_host("sum") - by_path("sum") + host_weight * rate) / (
        by_host("size") - by_path("size") + host_weight
    )
    host_dispersion = 1 / (by_host("size") - by_path("size") + host_weight + 1)
    shrinkage_weight = (
        1 / (host_dispersion + (1 - host_dispersion) / (path_weight + 1)) - 1
    ).clip(lower=2)
    prior = (
        (by_path("sum") - pdf.p + shrinkage_weight * host_prior)
        / (by_path("size") - 1 + shrinkage_weight)
    ).clip(0.01, 0.99)
    odds = np.exp(pdf.junk) / (0.2 / 0.8) * prior / (1 - prior)
    posteriors = quality.with_site_posteriors(
        spark.createDataFrame(pdf.reset_index()), {"junk": 0.2}
    )
    np.testing.assert_allclose(
        posteriors.toPandas().sort_values("index").p_junk, odds / (1 + odds)
    )
    assert min(host_weight, path_weight) > 2


def test_borderline_text_is_dropped_on_spam_site_and_kept_on_clean_site(spark):
    # The sites and toxic words are synthetic.
    def make_text(seed, *toxic_words):
        return " ".join([*generate_words(seed, 40), *toxic_words])

    spam = [
        (
            doc_id,
            make_text(doc_id, "grobnik", "zarfle"),
            "https://www.spam.example/rants/1",
        )
        for doc_id in range(100)
    ]
    news = [
        (doc_id, make_text(doc_id), "https://news.example/local/1")
        for doc_id in range(100, 500)
    ]
    mixed = [
        (doc_id, make_text(doc_id, "blorpt"), f"https://blog{doc_id}.example/")
        for doc_id in range(500, 580)
    ]
    borderline = [
        (1000 + i, make_text(0, "blorpt"), site_rows[0][2])
        for i, site_rows in enumerate((spam, news))
    ]
    labels = table(
        spark,
        [(doc_id, 1, int(doc_id < 100 or doc_id >= 510)) for doc_id in range(580)],
        LABELS_SCHEMA,
    )
    docs = table(
        spark, spam + news + mixed + borderline, "doc_id long, text string, url string"
    )
    predictions = quality.score_quality(
        docs, labels, quality.url_host("url"), quality.url_section("url")
    )
    assert [
        row.keep for row in sorted(predictions.where("doc_id >= 1000").collect())
    ] == [False, True]


def test_handles_edge_case_rows_and_labels_with_capped_training_sample(spark):
    # The low-quality text is synthetic.
    texts = [
        ("$$$ " if doc_id % 4 == 0 else " ").join(generate_words(doc_id, 80))
        for doc_id in range(120)
    ]
    edge_cases = [
        (200, None, None, None),
        (201, "", "a", None),
        (202, " ".join(generate_words(0, 100_000)), None, "x"),
    ]
    edge_cases += [(None, "", "", "")]
    docs = table(
        spark,
        [
            *((doc_id, text, "a", "x") for doc_id, text in enumerate(texts)),
            *edge_cases,
            *edge_cases,
        ],
        DOCUMENTS_SCHEMA,
    )
    labels = [(doc_id, int(doc_id % 4 > 0), None) for doc_id in range(120)]
    labels += [(0, 1, 0), (None, 0, 1), (999, 0, 1), (200, None, None)]
    predictions = score_documents(
        docs, table(spark, labels, LABELS_SCHEMA), max_training_rows=80
    ).collect()
    assert sorted(row.doc_id for row in predictions) == [*range(120), 200, 201, 202]
    assert {row.doc_id for row in predictions if not row.keep} - {200, 201} == set(
        range(0, 120, 4)
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some text", "a", "x")]], ids=["empty", "unlabelled"]
)
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    docs = table(spark, rows, DOCUMENTS_SCHEMA)
    assert (
        quality.filter_by_quality(
            docs, table(spark, [], LABELS_SCHEMA), F.col("source"), F.col("lang")
        ).collect()
        == docs.collect()
    )


def test_extracts_host_and_section_from_url(spark):
    urls = spark.createDataFrame(
        [("https://WWW.Example.org/news/1?x=/y/",), ("not a url",), (None,)],
        "url string",
    )
    sites = urls.select(quality.url_host("url"), quality.url_section("url")).collect()
    assert sites == [("example.org", "news"), (None, None), (None, None)]
