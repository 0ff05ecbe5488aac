"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

# Column names that collide with those the operators use internally.
CLASHING_COLUMNS = (
    "anchor count fingerprint id ids item kept language length offset position row score shard "
    "size spans start words"
).split()
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Ünï 字 😀 \x00 İK",
    "two  words\n",
    "a" * 700,
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text with a few frequent words and many rare ones."""
    rng = random.Random(seed)
    syllables = "an be ci do en fu ga hi jo ka lu mé no pa ri so".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice((1, 1, 2, 3, 3))))
        for _ in range(num_words)
    )


def with_edge_case_texts(texts: Iterable[str]) -> dict[int, str | None]:
    """Assign IDs to the texts from 0 and add each edge-case text twice with negative IDs."""
    return dict(enumerate(texts)) | {
        -1 - n: text for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    }


def make_documents_df(
    spark: SparkSession, texts: Mapping[int, str | None]
) -> DataFrame:
    """Build a documents DataFrame with clashing columns and rows that must not affect results.

    The extra rows are a null ID, an exact duplicate, and a duplicate ID with a lower-sorting text.
    """
    rows = list(texts.items())
    if rows:
        rows += [(None, rows[0][1]), rows[0], (rows[0][0], "")]
    ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array([text for _, text in rows], pa.string())}
    )
    return spark.createDataFrame(table).withColumns(
        {
            "lang": F.when(F.col("doc_id") >= 0, "en"),
            "source": F.lit(None).cast("string"),
            "n_chars": F.length("text").cast("long"),
        }
        | {name: F.lit(name) for name in CLASHING_COLUMNS}
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, Row]:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def has_no_python_udfs(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))
