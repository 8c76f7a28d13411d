"""Small test corpora. All text is synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Column names that the operators also use, included to test for name collisions.
CONFLICTING_COLUMN_NAMES = """
    count digest keep_id kept row document size score draw rate copies traits runs words host ids
    start length offset component_id toxic _salt _splits col
""".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    " two  words\n",
    "12 34 !?",
    "nul\x00byte \x1c no break space \x0bvertical\x0cfeed\r\n",
    "ΟΔΟΣ İstanbul straße é ́ 中文没有空格 😀😀 don't <|endoftext|> it's.",
    "again " * 300,
    "x" * 5_000,
]


def get_tokenizer_path(filename: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_words(
    rng: random.Random, count: int, letters: str = "aeioubdgklmnprst"
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], num_edits: int) -> str:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        [words[position]] = make_random_words(rng, 1)
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with repeated edge cases, long text, exact and near duplicates, and shared passages."""
    rng = random.Random(3)
    passage = make_random_words(rng, 70)
    long_text = make_random_words(rng, 6_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_text),
        apply_random_edits(rng, long_text, 20),
    ]
    for _ in range(25):
        words = make_random_words(rng, rng.randint(1, 150))
        texts += [
            " ".join(words),
            rng.choice([" ", "\n", "  "]).join(words),
            apply_random_edits(rng, words, 1),
        ]
        texts.append(" ".join(words[:9] + passage[: rng.randint(45, 70)] + words[-3:]))
    ids = rng.sample([*range(-5, 200), -(2**63), 2**63 - 1], len(texts) + 80)
    ids = [-(2**63), 2**63 - 1, *(n for n in ids if abs(n) < 1000)][: len(texts)]
    rng.shuffle(ids)
    return [
        (
            doc_id,
            text,
            rng.choice(["en", "en", "de", None]),
            rng.choice(["a", "a", "b", "é", None]),
        )
        for doc_id, text in zip(ids, texts)
    ]


def make_documents_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from tuples, filling missing trailing values with null."""
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame with an extra column for each conflicting name."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    return spark.createDataFrame(make_documents_table(rows)).withColumns(extra_columns)


def write_corpus(
    data_dir: Path, rows: Iterable[tuple], labels: Iterable[tuple] = ()
) -> str:
    pq.write_table(make_documents_table(rows), data_dir / "documents.parquet")
    label_rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), data_dir / "labels.parquet"
    )
    return str(data_dir)
