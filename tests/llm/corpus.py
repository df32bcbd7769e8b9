"""Small synthetic test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

# Names of the operators' intermediate and output columns.
COLLIDING_COLUMNS = (
    "id start end size count spans score key hub offset target digest fingerprint kept ids weight"
    " removed_runs n_tokens component_id copies row col _text"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\0",
    "naïve 字 😀 İß x",
    "\n\na\n",
]


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, so texts from different seeds share no long substring."""
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstué"
    word_chars = (rng.choices(letters, k=rng.randint(2, 9)) for _ in range(n_words))
    return " ".join(map("".join, word_chars))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text[, source])` rows, plus columns with colliding names."""
    rows = [(*row, "web")[:3] for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_colliding_columns(spark.createDataFrame(table).repartition(3, "doc_id"))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(COLLIDING_COLUMNS, lit("clash")))


def sample_rows(data_dir: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    return list(zip(*table.to_pydict().values()))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def connected_component_roots(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
