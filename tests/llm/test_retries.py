"""Test that operators that number, salt or store rows return the same result after task retries."""

import pytest
from pyspark import TaskContext

from hourmesh.llm import queries
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows, generate_text


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rows = [
        (n, generate_text(n % 20, 120) + " And more." * (n % 3)) for n in range(120)
    ] + make_edge_case_rows(500)
    tables_dir = tmp_path_factory.mktemp("tables")
    documents(spark, rows).write.parquet(str(tables_dir / "documents.parquet"))
    return str(tables_dir)


def inject_task_failure(map_in_arrow):
    """Wrap mapInArrow so partition 0 fails on its first attempt, after yielding all its rows."""

    def patched_map_in_arrow(df, func, schema):
        def run_and_fail_once(batches):
            yield from func(batches)
            context = TaskContext.get()
            if context.partitionId() == context.attemptNumber() == 0:
                raise OSError("a failure made up for the test")

        return map_in_arrow(df, run_and_fail_once, schema)

    return patched_map_in_arrow


@pytest.mark.parametrize(
    "query",
    [
        queries.packed_pieces,
        queries.huffman_token_stream,
        queries.repeated_passages,
        queries.near_duplicate_classes,
        queries.exact_copies,
    ],
)
def test_task_retries_do_not_drop_or_duplicate_rows(spark, tables, monkeypatch, query):
    baseline_df = query(spark, tables)
    expected = to_multiset(baseline_df, *baseline_df.columns)
    monkeypatch.setattr(
        type(baseline_df),
        "mapInArrow",
        inject_task_failure(type(baseline_df).mapInArrow),
    )
    assert to_multiset(query(spark, tables), *baseline_df.columns) == expected
