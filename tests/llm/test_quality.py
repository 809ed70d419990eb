"""Quality scoring tests. The low-quality texts, toxic word and sites are synthetic."""

from random import Random

import pytest
from pyspark.sql import functions as F

from orelake.llm.quality import score_quality, extract_host_and_path_prefix, with_priors
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted_rows
from tests.llm.corpus import generate_text

DOCUMENT_SCHEMA = "doc_id int, text string, url string"
LABEL_SCHEMA = "doc_id int, quality int, toxic int"
EDGE_CASE_LABELS = [(1, 1, 0), (1, 0, 0), (2, None, 0), (None, 1, 0), (77, 1, 0)]


def collect_priors(spark, rows: list[tuple]) -> dict[tuple, float]:
    priors_df, (prior,) = with_priors(
        create_df(spark, "host string, path string, y double", rows), ["y"]
    )
    return {
        row[:3]: row[3]
        for row in priors_df.select("host", "path", "y", prior).collect()
    }


def test_classifies_held_out_documents_with_capped_training_sample(spark):
    rng, docs, labels = Random(4), [], []
    for doc_id in range(900):
        is_good = rng.random() < 0.7
        is_toxic = rng.random() < 0.2
        text = generate_text(doc_id, rng.randint(20, 300))
        if not is_good:
            text = rng.choice([text.replace(" ", "$$ "), text.upper(), text[:30] * 20])
        docs.append(
            (
                doc_id,
                text + " Blockhead." * is_toxic,
                f"http://site{doc_id % 7}.net/a/b",
            )
        )
        labels.append((doc_id, int(is_good), int(is_toxic)))

    docs_df = create_df(spark, DOCUMENT_SCHEMA, docs)
    labels_df = create_df(spark, LABEL_SCHEMA, labels[:600])
    scored_df = score_quality(
        docs_df,
        labels_df,
        *extract_host_and_path_prefix("url"),
        ["quality", "toxic"],
        max_examples=400,
    )
    predictions = collect_sorted_rows(
        scored_df.selectExpr("doc_id", "quality_score > 0.5", "toxic_score > 0.5")
    )
    assert (
        sum(
            actual == expected
            for actual, expected in zip(predictions[600:], labels[600:])
        )
        >= 294
    )


def test_identical_texts_are_scored_by_site_prior(spark):
    sites = {
        "good.net/a/": 1,
        "bad.net/a/": 0,
        "mixed.net/news/": 1,
        "mixed.net/ads/": 0,
    }
    docs = [
        (n, "The same words.", f"http://{site}{n}")
        for n, site in enumerate([*sites] * 40)
    ]
    labels = [(n, label, None) for n, label in enumerate([*sites.values()] * 39)]
    scored_df = score_quality(
        create_df(spark, DOCUMENT_SCHEMA, docs),
        create_df(spark, LABEL_SCHEMA, labels),
        *extract_host_and_path_prefix("url"),
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            scored_df.select("doc_id", "quality_score")
        )[-4:]
    ]
    assert scores == pytest.approx([*sites.values()], abs=0.1)


def test_leave_one_out_priors_shrink_toward_parent_for_sparse_groups(spark):
    rows = (
        [("good", "/", 1.0)] * 200
        + [("bad", "/", 0.0)] * 200
        + [("small", "/", 1.0)] * 2
    )
    rows += [
        ("single", "/", 1.0),
        ("good", "/new/", 0.0),
        ("good", None, 0.0),
        (None, "/", 1.0),
    ]
    priors = collect_priors(spark, rows)
    global_prior = 204.5 / 407
    assert (
        priors["single", "/", 1] == priors[None, "/", 1] == pytest.approx(global_prior)
    )
    assert (
        global_prior < priors["small", "/", 1] < 0.8 and priors["good", "/", 1] > 0.99
    )
    host_prior = (200 + 2 * global_prior) / (201 + 2)
    assert (
        priors["good", "/new/", 0]
        == priors["good", None, 0]
        == pytest.approx(host_prior)
    )


def test_sites_with_random_labels_stay_near_global_prior(spark):
    rng = Random(1)
    rows = [
        (f"h{n % 200}", f"/{n % 3}/", float(rng.random() < 0.7)) for n in range(3_000)
    ]
    assert all(0.62 < prior < 0.78 for prior in collect_priors(spark, rows).values())


@pytest.mark.parametrize("labels", [[], EDGE_CASE_LABELS])
def test_handles_edge_case_documents_and_labels(spark, setting, labels):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    blank = [(3, None, None), (4, "", "no url"), (5, " \n", "http://a.net/")]
    non_blank = [
        (1, "Twice.", None),
        (1, "Twice.", None),
        (2, "Long. " * 50_000, ""),
        (None, "A", ""),
    ]
    docs_df = create_df(spark, DOCUMENT_SCHEMA, blank + non_blank).withColumn(
        "host", F.lit(1)
    )
    scored_df = score_quality(
        docs_df,
        create_df(spark, LABEL_SCHEMA, labels),
        *extract_host_and_path_prefix("url"),
    )
    actual = collect_sorted_rows(
        scored_df.selectExpr("doc_id", "ceil(quality_score)", "quality_evidence")
    )
    assert actual == sort_rows(
        [(row[0], row in non_blank, 0) for row in blank + non_blank]
    )
