"""Builders for small test corpora. All text in these tests is synthetic."""

import math
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "1234 ... !!!",
    "no break space \x1c\x85 İstanbul ΟΔΟΣ é ́",
    "日本語のテキスト。😀😀😀😀😀😀😀😀😀😀\r\nnull\x00byte <|endoftext|> it's",
]


def get_tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "set TOKENIZER_DIR to the folder with the tokenizers"
    )


def words(count, seed, letters="abcdefghiklmnoprstu"):
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def prose(count, seed, **options):
    return " ".join(words(count, seed, **options))


def documents(spark, texts, **extra_columns):
    """Build a DataFrame from ``(doc_id, text)`` pairs or plain texts (numbered from 0), plus any extra columns."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns))


def table(spark, name, records):
    return spark.createDataFrame(_to_arrow_table(name, records))


def write_snapshot(output_dir, **tables):
    for name in SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return output_dir


def _to_arrow_table(name, records):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, record)) for record in records], SCHEMAS[name]
    )


def make_edge_case_tables():
    """Build tables with nulls, blank, tiny and very long texts, exact and near duplicates, and benchmark overlap."""
    item_text = prose(30, "item")
    long_text = "\n".join(prose(20, line % 900) for line in range(1500))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        long_text.upper() + "\nand one more line",
        *(
            f"Accept all {n} cookies\n{prose(60, -n - 1)}\nAccept all cookies now"
            for n in range(12)
        ),
        f"{prose(100, 'a')} {item_text.upper().replace(' ', ', ')}",
        "one two three " * 40,
    ]
    vectors = [[math.sin(n % 30 * dim) for dim in range(64)] for n in range(45)]
    vectors += [
        None,
        [],
        [0.5] * 63,
        [0.5] * 65,
        *(
            [0.5] * 63 + [edge_value]
            for edge_value in (None, math.nan, -math.inf, -0.0)
        ),
    ]
    return {
        "embeddings": [(7 * n - 30, vector) for n, vector in enumerate(vectors)],
        "documents": [
            (3 * n - 20, text, ["en", "en", None][n % 3], ["a", None][n % 2], None)
            for n, text in enumerate(texts)
        ],
        "pages": [
            (n, text, text)
            for n, text in enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, long_text])
        ],
        "benchmark": [
            (10, item_text),
            (10, item_text),
            (9, item_text),
            (2, "Two, three!"),
            (3, None),
            (4, "?!"),
            (5, "x"),
        ],
    }
