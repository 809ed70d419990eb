"""Test the pipeline stages on a small corpus. The credential and benchmark item are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orelake.llm import bpe
from orelake.llm.queries import MULTILINGUAL_RANKS
from orelake.llm.vocabularies import resolve_tokenizer_path
from orelake.scratch import materialize
from tests.building import create_arrow_table
from tests.llm.corpus import DOCUMENT_COLUMNS, generate_text

ITEM = generate_text("item", 18)
CLEAN_TEXTS = {
    doc_id: generate_text(doc_id, 1 + 3 * doc_id) for doc_id in range(60)
} | {60: generate_text(60, 20_000)}
DIRTY_TEXTS = {
    100: None,
    101: "",
    102: "Qwxv jjfp zzqx vvwq pfqj xqwz.",
    103: CLEAN_TEXTS[20],
    104: f"{CLEAN_TEXTS[60]} Kato.",
    105: f"{generate_text(105, 40)} {ITEM}",
    106: f"{generate_text(106, 900)} {ITEM}",
    107: f"{generate_text(107, 200)} password = hunter2hunter2",
}
CONFLICTING_COLUMNS = (
    "rejected",
    "score",
    "row",
    "fingerprint",
    "node",
    "contaminated",
    "token_ids",
    "_key",
)


def write_corpus(output_dir, texts: dict) -> str:
    rows = [
        (
            doc_id,
            text,
            "ka" if doc_id in CLEAN_TEXTS and doc_id % 9 else None,
            None,
            len(text or ""),
        )
        for doc_id, text in texts.items()
    ]
    pq.write_table(
        create_arrow_table(DOCUMENT_COLUMNS, rows + rows[:2]),
        output_dir / "documents.parquet",
    )
    benchmark = create_arrow_table("item_id bigint, text string", [(1, ITEM)])
    pq.write_table(benchmark, output_dir / "benchmark.parquet")
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, CLEAN_TEXTS | DIRTY_TEXTS | {None: generate_text("no id", 30)}
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs_df = docs_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    input_dtypes = docs_df.dtypes
    dropped_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_dtypes
        dropped_df = previous_df.select("doc_id").exceptAll(docs_df.select("doc_id"))
        dropped_ids_by_stage.append(
            sorted(doc_id for (doc_id,) in dropped_df.collect())
        )
    assert dropped_ids_by_stage == [[100, 101, 102], [0, 1, 103, 104], [105], []]

    edited_texts = {
        106: f"{generate_text(106, 900)} .",
        107: f"{generate_text(107, 200)} [REDACTED]",
    }
    expected = CLEAN_TEXTS | edited_texts | {None: generate_text("no id", 30)}
    rows = docs_df.collect()
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(
        row.n_chars == len(row.text) and set(row[5:]) == {"mine"} for row in rows
    )

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).filter(
        "decodes_to_text"
    )
    decoded_text = bpe.decoded(
        spark, "token_ids", resolve_tokenizer_path(MULTILINGUAL_RANKS)
    ).cast("string")
    assert dict(tokens_df.select("doc_id", decoded_text).collect()) == expected


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_all_null_row(spark, tmp_path, name, stage):
    docs_df = spark.createDataFrame(create_arrow_table(DOCUMENT_COLUMNS, [(None,) * 5]))
    expected = (None, [], 0, True) if name == "byte_level_bpe" else (None,) * 5
    assert stage(spark, docs_df, write_corpus(tmp_path, {})).collect() == [expected]


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path, {}))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "decodes_to_text"]
    assert result_df.isEmpty()
