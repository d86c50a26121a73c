"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "start",
    "end",
    "bucket",
    "block",
    "row",
    "rows",
    "size",
    "label",
    "count",
    "keep",
    "cut",
)


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def generate_overlapping_docs(seed: int) -> list[tuple]:
    """Generate ``(doc_id, text)`` rows with overlapping content.

    Includes exact and near duplicates, shared passages, periodic texts and edge cases.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 120)
    line = generate_text(rng, 12)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "É é\x00 日本語 " * 60,
        "a" * 3000,
        "ab " * 900,
    ]
    for _ in range(12):
        original = generate_text(rng, rng.randrange(5, 300))
        texts += [original] * rng.choice([1, 1, 3])
        texts += [
            apply_random_edits(rng, original, rng.randrange(1, 9))
            for _ in range(rng.randrange(4))
        ]
    for _ in range(25):
        excerpt = passage[rng.randrange(100) : rng.randrange(400, len(passage))]
        texts.append(
            f"{generate_text(rng, 30, 3)}\n{line}\r\n{generate_text(rng, 30, 3)}\t{excerpt} {generate_text(rng, 9)}"
        )
    texts += [
        f"{passage}\n\n{passage}",
        generate_text(rng, 60_000),
        generate_text(rng, 600, 2),
    ]
    rng.shuffle(texts)
    rows = [(7 * i - 50, text) for i, text in enumerate(texts)]
    return [
        *rows,
        rows[3],
        (rows[4][0], "~ the greatest text"),
        (None, passage),
        (2**62, passage),
    ]


def index_texts_by_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null id to its bytewise greatest text (null as empty), as the operators do."""
    docs: dict[int, str] = {}
    for doc_id, text in rows:
        if doc_id is not None:
            docs[doc_id] = max(docs.get(doc_id, ""), text or "", key=str.encode)
    return dict(sorted(docs.items()))


def frame(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns that collide with the operators' internal names."""
    df = spark.createDataFrame(rows, schema)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def read_table_rows(data_dir: Path, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(data_dir / f"{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))
