"""Small test corpora. All prose is synthetic, generated from random syllables."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = "ka ri mo nu te sa lo vi pe du ña é 한 Ze".split()

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = """score predicted n_words kept_text kept label start end position line hash bytes copies
    fingerprint component_id word n first size removed_spans hit_spans token_ids dropped_lines
    contaminated _row_id _result""".split()


def generate_text(seed: int, n_words: int, syllables=SYLLABLES) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def make_edge_case_documents() -> list[tuple]:
    """Return documents with nulls, blanks, long texts and words, and duplicate rows, IDs and passages."""
    shared_passage = generate_text(1, 90)
    duplicate_text = generate_text(2, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r \n"),
        (4, "One"),
        (5, "ÉA İ ß 😀 x y\x00z\x1c 12 it's"),
        (6, duplicate_text),
        (6, duplicate_text),
        (7, generate_text(3, 100)),
        (7, f"{generate_text(4, 70)}\n{shared_passage}"),
        (None, f"{shared_passage} {generate_text(5, 80)}"),
        (None, generate_text(6, 100)),
        (None, None),
        (0, generate_text(7, 100)),
        (8, f"{generate_text(8, 30_000)}\n{shared_passage}"),
        (9, "a" * 5_000),
        (10, "again and " * 400),
        (
            -11,
            f"{generate_text(9, 100)} | {generate_text(10, 20)} | {generate_text(9, 100)}",
        ),
        (2**62, generate_text(7, 100).replace("ka", "KA", 1)),
    ]


def make_documents_df(spark, docs: list[tuple]) -> DataFrame:
    """Build a documents DataFrame with conflicting column names and a passthrough ``extra`` column."""
    ids, texts = ([doc[i] for doc in docs] for i in range(2))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: lit("clash") for name in [*CONFLICTING_COLUMNS, "extra"]}
    return spark.createDataFrame(table).withColumns(extra_columns)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the columns as tuples of Python values, in a deterministic order."""

    def to_python(value):
        if isinstance(value, list):
            return [tuple(item) if isinstance(item, tuple) else item for item in value]
        return bytes(value) if isinstance(value, bytearray) else value

    assert len(set(df.columns)) == len(df.columns)
    return in_order(
        tuple(map(to_python, row)) for row in df.select(*columns or "*").collect()
    )


def in_order(tuples) -> list[tuple]:
    return sorted(tuples, key=repr)


def read_parquet_tuples(path: str, *columns: str) -> list[tuple]:
    return list(zip(*pq.read_table(path, columns=list(columns)).to_pydict().values()))
