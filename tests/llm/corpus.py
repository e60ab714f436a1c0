"""Synthetic documents and shared test helpers."""

import random
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from termtide.llm import linking

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "x",
    "12345 !!!",
    "ünï cödé ΟΔΟΣ 漢字かな 😀",
    "a\x00b",
    "word " * 30_000,
]


def random_words(seed, count: int, vocab_size: int = 50_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def mutate_words(original: list[str], seed, num_edits: int) -> list[str]:
    """Return a copy with `num_edits` randomly chosen words replaced by new ones."""
    rng, mutated = random.Random(seed), list(original)
    for position in rng.sample(range(len(mutated)), num_edits):
        mutated[position] = f"edit{rng.randrange(10**9)}"
    return mutated


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not any(
        node in get_physical_plan(df)
        for node in ("EvalPython", "InArrow", "InPandas", "Cartesian", "NestedLoop")
    )


def reference_components(ids, edges) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    roots = {doc_id: doc_id for doc_id in ids}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {
            doc_id: low if root == high else root for doc_id, root in roots.items()
        }
    return roots


@contextmanager
def rows_dealt(monkeypatch) -> Iterator[list[int]]:
    """Record the number of row-to-tile assignments in each linking step."""
    counts = []
    original_link_tiles = linking._link_tiles

    def link_tiles_spy(assignments_df: DataFrame, *args) -> DataFrame:
        counts.append(assignments_df.selectExpr("explode(seats)").count())
        return original_link_tiles(assignments_df, *args)

    with monkeypatch.context() as patch:
        patch.setattr(linking, "_link_tiles", link_tiles_spy)
        yield counts
