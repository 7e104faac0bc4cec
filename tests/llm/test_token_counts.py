from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm.token_counts import TokenFormat, count_tokens, list_token_files
from tests.llm.corpus import with_extra_columns
from tests.support import collect_multiset, make_df, settings

EOS_TOKEN_ID = 0x0101
FILES = {
    "plain.bin": [5, 6, EOS_TOKEN_ID, 7, EOS_TOKEN_ID],
    "a b+%20é.bin": [EOS_TOKEN_ID, EOS_TOKEN_ID, 8, EOS_TOKEN_ID, EOS_TOKEN_ID, 9, 9],
    "endless.bin": [3] * 50,
    "empty.bin": [],
    # These IDs produce the EOS byte sequence across a token boundary.
    "misaligned.bin": [0x0100, 0x0001, 0x0100, EOS_TOKEN_ID],
    "long.bin": [4] * 700
    + np.random.default_rng(0).choice([EOS_TOKEN_ID, 2, 3, 4, 5], 300).tolist(),
}


def split_documents_sequentially(file_name: str, token_ids: list[int]) -> list[tuple]:
    documents, start = [], 0
    for position, token_id in enumerate(token_ids):
        if token_id == EOS_TOKEN_ID:
            documents.append((file_name, len(documents), start, position - start, True))
            start = position + 1
    return documents + [
        (file_name, len(documents), start, len(token_ids) - start, False)
    ] * (start < len(token_ids))


def collect_with_file_names(counts) -> Counter:
    return collect_multiset(
        counts.withColumn("path", F.substring_index("path", "/", -1))
    )


@pytest.mark.parametrize(
    ("dtype", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 2**22)]
)
def test_counts_match_sequential_scan_for_any_block_size(
    spark, tmp_path, dtype, block_tokens
):
    for file_name, token_ids in FILES.items():
        np.array(token_ids, dtype).tofile(tmp_path / file_name)
    files = list_token_files(spark, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        counts = collect_with_file_names(
            count_tokens(files, TokenFormat(EOS_TOKEN_ID, dtype), block_tokens)
        )
    assert counts == Counter(
        row for file in FILES.items() for row in split_documents_sequentially(*file)
    )


def test_ignores_duplicate_and_null_rows_extra_columns_and_truncated_token(
    spark, tmp_path
):
    path = str(tmp_path / "torn.bin")
    Path(path).write_bytes(np.array([5, EOS_TOKEN_ID, 6], "<u2").tobytes() + b"\x01")
    file_rows = [
        (path, 7),
        (path, 7),
        (path, None),
        (None, 4),
        (f"{path}.missing", None),
    ]
    files = with_extra_columns(
        make_df(spark, "path string, length bigint", file_rows), "first", "ends"
    )
    counts = count_tokens(files, TokenFormat(EOS_TOKEN_ID))
    assert collect_with_file_names(counts) == Counter(
        split_documents_sequentially("torn.bin", [5, EOS_TOKEN_ID, 6])
    )


def test_returns_no_documents_for_empty_file_list(spark):
    files = make_df(spark, "path string, length bigint", [])
    assert count_tokens(files, TokenFormat(EOS_TOKEN_ID)).count() == 0


def test_rejects_eos_token_id_outside_dtype_range():
    with pytest.raises(ValueError, match="cannot hold"):
        TokenFormat(100_257)
