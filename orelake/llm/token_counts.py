"""Exact token counts of texts, for budgeting a corpus and finding documents that are too long."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orelake.llm.vocabularies import TOKENIZER_FORMATS, counter
from orelake.llm.workers import (
    BATCH_BYTES,
    cache_per_worker,
    sanitize_text,
    with_struct_fields,
)

_SIZES_TYPE = pa.struct({"n_bytes": pa.int64(), "n_tokens": pa.int64()})


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    text_column: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_bytes` (UTF-8 length) and `n_tokens` columns without a shuffle.

    The tokenizer is a `tokenizers` file (.json) or a SentencePiece model (.model). BOS and EOS
    tokens are not added, and special tokens within a text get the library's default handling.

    Workers encode batches sized by `batch_bytes` rather than row count, and return only lengths.
    Longer texts are split at safe boundaries, unless the tokenizer could produce tokens that span
    them. Either way, the count matches that of the unsplit text. Null text is treated as empty.
    Duplicate rows get identical results, output columns overwrite existing columns of the same
    name, and empty input returns an empty DataFrame.
    """
    path = Path(tokenizer_path)
    if path.suffix not in TOKENIZER_FORMATS:
        raise ValueError(
            f"A tokenizer file must end in one of {', '.join(TOKENIZER_FORMATS)}"
        )
    get_tokenizer = cache_per_worker(
        docs.sparkSession, counter, path.suffix, path.read_bytes(), batch_bytes
    )

    def compute_sizes(texts: pa.Array) -> pa.Array:
        columns = [
            pc.binary_length(texts).cast(pa.int64()),
            get_tokenizer().counts(texts),
        ]
        return pa.StructArray.from_arrays(columns, _SIZES_TYPE.names)

    return with_struct_fields(
        docs, compute_sizes, _SIZES_TYPE, sanitize_text(text_column)
    )
