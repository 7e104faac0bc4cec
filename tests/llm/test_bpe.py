import base64
import os
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import jobs
from starhouse.llm.bpe import BUCKET_WIDTHS, DEFAULT_RANK_FILE, SPLIT_PATTERN, Tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_corpus_rows,
    with_extra_columns,
    write_corpus,
)
from tests.support import collect_multiset

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return build_reference_encoding(ranks).encode_ordinary


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.text(st.characters(exclude_categories=["Cs", "Cn"]))
        | st.text(" \t\n\x1c\x85 'stdaé1²!-"),
        min_size=1,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected_ids, texts):
    ids = tokenizer.encode_batch(pa.array(texts))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert tokenizer.decode_batch(ids).to_pylist() == [text.encode() for text in texts]


def test_encodes_bucket_boundary_and_oversized_pieces(tokenizer, expected_ids):
    random = Random(6)
    lengths = [width + offset for width in BUCKET_WIDTHS for offset in (0, 1)] + [
        30_000
    ]
    alphabets = ["a", "ab", "etaoinsh", "=-", " ", "0123456789"]
    texts = [
        "".join(random.choices(letters, k=size))
        for size in lengths
        for letters in alphabets
    ]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_ties_merge_leftmost_and_in_vocabulary_pieces_skip_merging():
    ranks = BYTE_RANKS | {b"aa": 300, b"aaa": 256, b"ab": 257, b"xyz": 400}
    texts = ["aaaaa", "aaab", "xyz", "xyzz", "a" * 3001]
    encoded = Tokenizer(ranks).encode_batch(pa.array(texts)).to_pylist()
    assert encoded[:4] == [[256, 300], [300, 257], [400], list(b"xyzz")]
    assert encoded == list(map(build_reference_encoding(ranks).encode_ordinary, texts))


def test_null_and_unknown_ids_decode_to_null(spark, tokenizer):
    id_lists = [[64, 65], [], None, [64, None], [-1], [tokenizer.size]]
    df = spark.createDataFrame(
        pa.table({"ids": pa.array(id_lists, pa.list_(pa.int32()))})
    )
    decoded = [value for (value,) in df.select(tokenizer.decode("ids")).collect()]
    assert decoded == [b"ab", b"", None, None, None, None]


def test_encode_checked_round_trips_with_extra_columns(spark, tokenizer, expected_ids):
    docs_df = with_extra_columns(
        make_documents_df(spark, enumerate([*EDGE_CASE_TEXTS, "<|endoftext|>"])),
        "token_ids",
    )
    for text, result in docs_df.select(
        "text", tokenizer.encode_checked("text")
    ).collect():
        ids = expected_ids(text or "")
        assert tuple(result) == (ids, len(ids), True)


def test_token_digests_hashes_full_documents(
    spark, tmp_path, medium_folder, expected_ids
):
    texts = [row["text"] for row in read_corpus_rows(medium_folder, "documents")]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "\n".join(texts)]),
        (0, texts[0]),
        (None, "x"),
    ]

    def compute_digests(text: str) -> tuple:
        ids = expected_ids(text)
        packed_ids = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            sha256(packed_ids).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = jobs.token_digests(spark, write_corpus(tmp_path, documents=rows))
    assert collect_multiset(result_df) == Counter(
        (doc_id, *compute_digests(text or "")) for doc_id, text in rows
    )


def test_token_digests_returns_no_rows_for_empty_input(spark, tmp_path):
    assert jobs.token_digests(spark, write_corpus(tmp_path)).collect() == []
