"""Test that results are unchanged when every Python task fails after writing its output and is retried."""

import pytest
from pyspark import TaskContext

from shoptrail.llm import queries
from tests.support import assert_same_rows, data_dir, collect_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.archived_pages,
        queries.document_perplexities,
        queries.deduplicated_lines,
        queries.packed_pieces,
    ],
)
def test_task_retries_are_idempotent(spark, monkeypatch, query):
    expected = collect_sorted_rows(query(spark, data_dir("sf0.001")))
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_on_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("made-up loss of an executor")

        return original_map_in_arrow(df, fail_on_first_attempt, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_fail_once)
    assert_same_rows(query(spark, data_dir("sf0.001")), expected)
