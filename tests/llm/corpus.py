"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
}

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ku ma mi mo na ni sa so ta to ya".split(),
    "bb": "br el en er ge sch ung üb ver zu ach ich".split(),
    "cc": "да ло ми но ра си то ве ка жи ут ом".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "12 34 !?",
    "Two words",
    "two   WORDS\n",
    "ÉA éa no break em \x1c \x00 \x85 é \U0001f600\U0001f600 漢字",
    "a b\r\na b\na b\n\n\n \n \na b\r\n",
    "# *$ %& |<> a#b",
    "la la la la la la",
    "y" * 5000 + " " + "y" * 4999 + "z",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(random: Random, count: int, language: str = "aa") -> str:
    """Generate random sentences totalling ``count`` words."""
    words = []
    for index in range(count):
        word = "".join(
            random.choices(SYLLABLES[language], k=random.choice([1, 1, 2, 3, 3, 4]))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + "." * (random.random() < 0.08 or index == count - 1))
    return " ".join(words)


def junk(random: Random, count: int, language: str = "aa") -> str:
    """Generate low-quality text by corrupting prose in one of four ways."""
    words = prose(random, count, language).split()
    corrupted_texts = [
        " ".join(word + random.choice("#*$") * 3 for word in words),
        " | ".join(word * 2 for word in words),
        " ".join([word.upper() + "!!" for word in words[: count // 4]] * 4),
        " ".join([words[0]] * (count // 2) + [words[1]] * (count // 2)),
    ]
    return random.choice(corrupted_texts)


def make_corpus_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the named schema, filling omitted trailing columns with nulls."""
    records = [dict(zip(TABLES[name], row)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(TABLES[name]))


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_corpus_table("documents", rows))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        pq.write_table(
            make_corpus_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_corpus_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def query_corpus(folder: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.execute(query).fetchall()


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and some with collision-prone names, each set to its own name."""
    default_names = [
        "key",
        "row",
        "count",
        "number",
        "group",
        "_id",
        "_slice",
        "_rank",
        "a.b",
        "c`d",
    ]
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in dict.fromkeys([*default_names, *names])),
    )


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))
