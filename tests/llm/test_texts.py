from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm.text_statistics import (
    STATISTICS,
    compute_text_statistics,
    with_text_statistics,
)
from starhouse.llm.workers import iter_slices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_extra_columns,
    split_words,
)

TEXT_FRAGMENTS = [
    "a",
    "a ",
    "B",
    "é",
    "Ж",
    "漢",
    "7",
    ".",
    "!",
    "»",
    "#",
    " ",
    "\n",
    "\r",
    "\x00",
    " ",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), min_size=1
)


def compute_expected_counts(text: str) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]

    def is_plain_word(word: str) -> bool:
        stripped = word if word[-1].isalpha() or word[-1].isdigit() else word[:-1]
        return word[0].isalpha() and stripped[-1].isalpha()

    plain_words = list(filter(is_plain_word, words))
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(5)}
        ),
        "n_lines": len(lines),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(char.isalpha() and char.isupper() for char in text),
        "n_distinct_words": len(set(words)),
        "n_doubled_words": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_plain_words": len(plain_words),
        "n_short_words": sum(len(word.encode()) <= 3 for word in plain_words),
        "n_sentence_ends": sum(word[-1] in ".!?" for word in plain_words),
    }


@settings(database=None, deadline=None)
@given(TEXTS)
def test_statistics_match_reference_counts_for_any_batch(texts):
    actual = pa.table(compute_text_statistics(pa.array(texts + texts))).to_pylist()
    assert actual == [compute_expected_counts(text) for text in texts + texts]


def test_statistics_handle_edge_case_and_long_texts_and_preserve_other_columns(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(f"w{number % 150_000}" for number in range(200_000)),
    ]
    docs = with_extra_columns(make_documents_df(spark, enumerate(texts)), "n_words")
    for row in with_text_statistics(docs).collect():
        assert {name: row[name] for name in STATISTICS} == compute_expected_counts(
            row.text or ""
        )
        assert (row["a.b"], row["c`d"], row["count"]) == ("a.b", "c`d", "count")


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # The text is intentionally invalid UTF-8.
    docs = spark.sql("SELECT CAST(X'6120FF20C3' AS string) AS text")
    assert tuple(
        with_text_statistics(docs).select("n_words", "word_chars").first()
    ) == (3, 3)


def test_slices_cover_all_rows_in_order_with_bounded_size():
    texts = pa.array(
        ["x" * length for length in [10, 9000, 10, 10, 50_000, 0, 3000, 3000, 3000]]
    )
    slices = list(iter_slices(texts, 4096))
    assert [i for row_slice in slices for i in range(len(texts))[row_slice]] == list(
        range(len(texts))
    )
    assert all(
        len("".join(texts[row_slice].to_pylist()[:-1])) < 4096 for row_slice in slices
    )
