"""Small corpora for the operator tests. All texts here are synthetic."""

import random
import re

import pyarrow.parquet as pq

from daylake.operators.inline import inline_table

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "size",
    "digest",
    "bucket",
    "ids",
    "key",
    "kept",
    "first",
    "row",
    "count",
    "grade",
    "offset",
    "a.b",
)


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocab_size)) for _ in range(num_words))


def _make_word(word_id):
    return "w" + "".join("aeioubdfkr"[int(digit)] for digit in str(word_id))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, "one"),
    (5, "ONE"),
    (6, "Äpfel   İ ǅ J̌ 🙂\x00 <|endoftext|>"),
    (7, generate_text(7, 60_000)),
    (8, "x" * 50_000),
    (9, "again " * 3000),
    (-(2**63), generate_text(10, 40)),
    (2**63 - 1, generate_text(10, 40)),
    (11, generate_text(11, 30)),
    (11, generate_text(11, 30)),
    (12, "the lesser text"),
    (12, "the more valid text"),
    (None, "without an id"),
]


def make_corpus(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) rows or a dict, adding columns with conflicting names."""
    df = inline_table(
        spark,
        rows.items() if isinstance(rows, dict) else rows,
        "doc_id long, text string",
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS)
    ).repartition(num_partitions)


def as_documents(rows):
    """Return texts by document ID, handling nulls and duplicate IDs as the operators do."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text in rows if doc_id is not None)
    )


def sample_rows(data_dir, table_name, *columns):
    values_by_column = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values_by_column.values(), strict=True))


def sample_texts(data_dir):
    return as_documents(sample_rows(data_dir, "documents", "doc_id", "text"))


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def ascii_lower(text):
    return text.encode().lower().decode()


def collect_by_id(df):
    """Collect a DataFrame into a dict that maps its first column, which must be unique, to the remaining values."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) for row in rows}
