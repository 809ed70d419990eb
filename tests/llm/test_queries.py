"""Test the queries on a generated snapshot against SQL, library and pure-Python references."""

import re
import struct
from hashlib import sha256
from itertools import accumulate, combinations
from urllib.parse import urlsplit
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from orelake.llm import queries, queries_sql
from orelake.llm.__main__ import main
from orelake.llm.queries import QUERIES, URL_RULES
from orelake.llm.url_filter import UNWANTED_WORDS
from orelake.session import map_concurrently
from tests.building import create_arrow_table
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import collect_ordered_by_id, brute_force_components
from tests.llm.test_simhash import hamming_distance, plain_fingerprint
from tests.llm.test_tokenizing import BYTE_LEVEL, WORD_LEVEL, library, tiktoken_encoding

pytestmark = pytest.mark.snapshot

TABLES = ("documents", "labels", "benchmark", "embeddings", "pages")


@pytest.fixture(scope="module")
def documents(generated_dir):
    return (
        pq.read_table(f"{generated_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pandas()
    )


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_simhash_groups(spark, generated_dir, documents):
    fingerprints = dict(zip(documents.doc_id, map(plain_fingerprint, documents.text)))
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, generated_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in brute_force_components(fingerprints, pairs).items()
    ]


def test_predicts_held_out_languages_without_labels(spark, documents, tmp_path):
    held_out = np.array(
        [crc32(str(doc_id).encode()) % 4 == 2 for doc_id in documents.doc_id]
    )
    masked_docs = documents.assign(lang=documents.lang.mask(held_out, "hidden"))
    masked_docs.to_parquet(tmp_path / "documents.parquet")
    predictions = (
        queries.document_languages(spark, str(tmp_path)).orderBy("doc_id").toPandas()
    )
    assert (predictions.held_out == held_out).all()
    assert (predictions.lang_pred == documents.lang)[held_out].mean() >= 0.95
    assert predictions.rejected.mean() <= 0.02


def test_secret_findings(spark, generated_dir, documents):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""

    def compute_expected(text: str) -> tuple:
        matches_by_kind = {
            "assign": [
                match
                for match in re.finditer(assignment_pattern, text)
                if len(match[2]) >= 6
            ],
            "access": [
                match
                for match in re.finditer("AKIA[A-Z0-9]+", text)
                if len(match[0]) >= 20
            ],
            "hex": [
                match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
            ],
        }
        spans = [
            (kind, *match.span())
            for kind, matches in matches_by_kind.items()
            for match in matches
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda x: x[1])
        )
        return (
            *map(len, matches_by_kind.values()),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    findings_df = queries.secret_findings(spark, generated_dir)
    assert collect_ordered_by_id(findings_df, *findings_df.columns[1:]) == list(
        map(compute_expected, documents.text)
    )


def test_embedding_groups(spark, generated_dir, tmp_path):
    embeddings = pq.read_table(f"{generated_dir}/embeddings.parquet").to_pandas()
    vectors = np.stack(embeddings.embedding)
    labels = embeddings.label.tolist()
    noise = np.random.default_rng(1).normal(scale=0.04, size=(120, vectors.shape[1]))
    vectors = [
        *vectors.tolist(),
        *(np.tile(vectors[:40], (3, 1)) + noise).tolist(),
        None,
    ]
    rows = zip(range(len(vectors)), vectors, [*labels, *labels[:40] * 3, 1])
    table = create_arrow_table("vec_id bigint, embedding array<float>, label int", rows)
    pq.write_table(table, tmp_path / "embeddings.parquet")
    groups_df = queries.embedding_groups(spark, str(tmp_path))
    assert_matches_sql(groups_df, queries_sql.EMBEDDING_GROUPS, tmp_path)


def test_bpe_round_trip(spark, generated_dir, documents):
    encoded = tiktoken_encoding().encode_ordinary_batch(documents.text)
    assert collect_sorted_rows(queries.bpe_round_trip(spark, generated_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in zip(documents.doc_id, documents.text, encoded)
    ]


def test_token_file_round_trip(spark, generated_dir, documents):
    encoded = [[*library(BYTE_LEVEL)(text), 2] for text in documents.text]
    offsets = accumulate(map(len, encoded), initial=0)
    assert collect_sorted_rows(queries.token_file_round_trip(spark, generated_dir)) == [
        (doc_id, offset, len(ids), crc32(pack_token_ids(ids)))
        for doc_id, offset, ids in zip(documents.doc_id, offsets, encoded)
    ]


def test_benchmark_overlap(spark, generated_dir):
    overlap_df = queries.benchmark_overlap(spark, generated_dir)
    assert_matches_sql(overlap_df, queries_sql.BENCHMARK_OVERLAP, generated_dir)


def test_url_verdicts_use_longest_matching_rule_with_host_fallback(
    spark, generated_dir
):
    def match_rule(url: str) -> tuple:
        host = urlsplit(url).netloc.lower()
        path = urlsplit(url).path
        matches = [
            (rule.host + rule.path, rule.verdict)
            for rule in URL_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return (
            host,
            path,
            *max(matches, key=lambda match: len(match[0]), default=(None, None)),
        )

    pages = pq.read_table(f"{generated_dir}/pages.parquet").sort_by("page_id")
    rule_matches = list(map(match_rule, pages["url"].to_pylist()))

    # These pages have no cross-host links, so distrust does not propagate beyond the seed hosts.
    def get_host_verdict(host: str) -> str:
        blocked = [
            verdict == "block"
            for page_host, _, _, verdict in rule_matches
            if page_host == host
        ]
        unwanted_words = set(re.findall("[a-z]+", host)) & set(UNWANTED_WORDS)
        return "block" if unwanted_words or np.mean(blocked) > 0.5 else "allow"

    actual = collect_ordered_by_id(
        queries.url_verdicts(spark, generated_dir), "host", "path", "rule", "verdict"
    )
    assert actual == [
        (*fields, verdict or get_host_verdict(fields[0]))
        for *fields, verdict in rule_matches
    ]


def test_every_page_gets_a_verdict(spark, generated_dir):
    verdicts = collect_ordered_by_id(
        queries.url_verdicts(spark, generated_dir), "verdict"
    )
    assert len(verdicts) == pq.read_metadata(f"{generated_dir}/pages.parquet").num_rows
    assert set(verdicts) == {"allow", "block"}


def test_predicts_quality_and_toxicity_of_held_out_documents(
    spark, snapshots, tmp_path
):
    labels = pq.read_table(snapshots / "sf0.1" / "labels.parquet").to_pandas()
    (tmp_path / "documents.parquet").symlink_to(
        snapshots / "sf0.1" / "documents.parquet"
    )
    labels[::2].to_parquet(tmp_path / "labels.parquet")
    predictions = (
        queries.document_quality(spark, str(tmp_path)).toPandas().merge(labels[1::2])
    )
    assert (predictions.is_good == predictions.quality).mean() >= 0.98
    assert (predictions.is_toxic == predictions.toxic).mean() >= 0.95


def test_document_token_counts(spark, generated_dir, documents):
    counts = [len(library(WORD_LEVEL)(text)) for text in documents.text]
    assert collect_sorted_rows(queries.document_token_counts(spark, generated_dir)) == [
        (doc_id, len(text.encode()), count, count > 2048)
        for doc_id, text, count in zip(documents.doc_id, documents.text, counts)
    ]


def test_cli_writes_complete_result(spark, generated_dir, documents, tmp_path):
    main(["secret_findings", generated_dir, str(tmp_path / "findings")])
    output_table = pq.read_table(tmp_path / "findings")
    assert sorted(output_table["doc_id"].to_pylist()) == documents.doc_id.tolist()


def test_empty_tables_produce_empty_results(spark, generated_dir, tmp_path):
    for name in TABLES:
        empty_table = pq.read_schema(f"{generated_dir}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    results = map_concurrently(
        spark, lambda query: query(spark, str(tmp_path)).collect(), QUERIES
    )
    assert results == [[]] * len(QUERIES)
