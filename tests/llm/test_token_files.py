from contextlib import suppress
from io import BytesIO
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from zstandard import ZstdDecompressor

from orelake.llm.seekable import CorruptTokenFile, FrameReader, FrameWriter
from orelake.llm.token_files import read_token_files, write_token_files
from orelake.llm.vocabularies import resolve_tokenizer_path
from tests.building import create_df
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text

TOKENIZER, END = "byte_bpe_50k.json", 2
DOCUMENTS = {-5: [1, 70_000, 3], 0: [], 8: [4] * 50, None: [9]}


def stored() -> bytes:
    buffer = BytesIO()
    writer = FrameWriter(buffer, id_bytes=4)
    for doc_id, token_ids in DOCUMENTS.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return buffer.getvalue()


def read_token_ids_by_doc(content: bytes) -> dict:
    reader = FrameReader(pa.BufferReader(content))
    doc_ids = reader.doc_ids.to_pylist()
    return {
        doc_id: reader.token_ids(index).tolist() for index, doc_id in enumerate(doc_ids)
    }


def test_token_file_round_trips_and_is_valid_zstandard():
    assert read_token_ids_by_doc(stored()) == DOCUMENTS
    decompressed = (
        ZstdDecompressor().stream_reader(stored(), read_across_frames=True).read()
    )
    assert np.frombuffer(decompressed, "<u4").tolist() == sum(DOCUMENTS.values(), [])


def test_corrupt_file_never_returns_incorrect_data():
    # Deliberately corrupt each copy by truncating it or changing one byte.
    content = stored()
    for offset in range(len(content)):
        with pytest.raises(CorruptTokenFile):
            read_token_ids_by_doc(content[:offset])
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        with suppress(CorruptTokenFile):
            assert read_token_ids_by_doc(corrupted) == DOCUMENTS


def test_documents_round_trip_in_id_order(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 20) for seed in range(40))]
    sorted_rows = [(3 * i - 20, text) for i, text in enumerate(texts)]
    sorted_rows = [sorted_rows[0], *sorted_rows, (None, "no id")]
    docs_df = create_df(spark, "doc_id int, text string", sorted_rows[::-1]).selectExpr(
        "*", "'x' AS start"
    )
    output_dir = str(tmp_path / "a b%")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER)
    manifest_df = write_token_files(
        docs_df, output_dir, tokenizer_path, END, documents_per_file=5
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    encoded = [[*tokenizer.encode(text or "").ids, END] for _, text in sorted_rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, offset, ids)
        for (doc_id, _), offset, ids in zip(sorted_rows, offsets, encoded)
    ]
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected
    assert manifest_df.count() >= len(sorted_rows) / 5
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_path, END)


def test_reads_only_requested_frames_from_files_in_manifest(spark, tmp_path):
    docs_df = create_documents_df(
        spark, [generate_text(seed, 20) for seed in range(40)]
    )
    manifest_df = write_token_files(
        docs_df, str(tmp_path), resolve_tokenizer_path(TOKENIZER), END
    )
    expected = (
        read_token_files(spark, str(tmp_path)).filter("doc_id IN (1, 30)").collect()
    )

    # Simulate an orphan file left by a lost task, and corrupt the frame of document 0.
    first_file = Path(tmp_path, manifest_df.orderBy("start").first().file_name)
    first_file.with_name("tokens-000000-000000-lost.zst").write_bytes(
        first_file.read_bytes()
    )
    first_file.write_bytes(bytes(8) + first_file.read_bytes()[8:])

    requested_ids_df = create_df(spark, "doc_id bigint", zip([30, 1, 1, 99, None]))
    assert sorted(
        read_token_files(spark, str(tmp_path), requested_ids_df).collect()
    ) == sorted(expected)
    assert read_token_files(spark, str(tmp_path), requested_ids_df.limit(0)).isEmpty()
    with pytest.raises(Exception, match="Frame 0 cannot be decompressed"):
        read_token_files(spark, str(tmp_path)).collect()
