"""A synthetic test corpus of random words and edge-case rows."""

import re
from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

# Names that could collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = [
    "n_words",
    "kept",
    "bucket",
    "block",
    "score",
    "node",
    "keys",
    "rest",
    "odd.name",
]
_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tor", "é", "ßa", "Ra", "wu", "zen", "pi"]


def generate_words(seed: int, n_words: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def make_edge_case_documents() -> list[Document]:
    passage = " ".join(generate_words(100, 70))
    other_passage = " ".join(generate_words(101, 50))
    base_docs = [(i, " ".join(generate_words(i, 20 + 13 * i))) for i in range(20)]
    return [
        *base_docs,
        base_docs[5],
        (20, None),
        (21, ""),
        (22, " \t\n\v\f\r "),
        (23, "one"),
        (24, "ONE"),
        (25, " ".join(generate_words(25, 30_000))),
        (26, "x" * 20_000),
        (27, f"first\n\n{passage}\n\nlast"),
        (28, f"{passage.replace(' ', '\t', 9)} between {other_passage}"),
        (29, f" lead  {other_passage} {passage}\n"),
        (30, " ".join(["again"] * 120)),
        (31, " ".join(["again"] * 60) + " end"),
        (32, "naïve 東京 😀 İ ΣΑΣ é ́x \x00 \x1c it's 1234 <|endoftext|>  \n"),
        (33, base_docs[19][1]),
        (34, base_docs[19][1].upper()),
        (35, base_docs[18][1] + " more"),
        (35, "the same id with another text"),
        (36, "line\nline\n \n \nline \n\nline\r\nline"),
        (-7, other_passage),
        (2**62, passage),
        (None, passage),
    ]


def table(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Create a three-partition DataFrame of the documents, with ``CONFLICTING_COLUMNS`` added."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in documents]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)
    return docs.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


def reference_split_words(text: str | None, lower: bool = False) -> list[str]:
    text = (text or "").encode().lower().decode() if lower else text or ""
    return re.findall(r"[^ \t-\r]+", text)


def count_rows(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
