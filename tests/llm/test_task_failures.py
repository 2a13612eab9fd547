"""Tests that results are unchanged when tasks writing intermediate tables are retried."""

import pytest
from pyspark import TaskContext

from lexmill.llm import queries
from lexmill.storage.scratch import ScratchFolder
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("job", [queries.repeated_passages, queries.packed_pieces])
def test_results_are_unchanged_after_write_task_retries(spark, small, monkeypatch, job):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("failed by the test")

    def write_table_with_failures(scratch, rows):
        return write_table(
            scratch, rows.mapInArrow(fail_on_first_attempt, rows.schema.toNullable())
        )

    expected = collect_sorted_rows(job(spark, small))
    write_table = ScratchFolder.table
    monkeypatch.setattr(ScratchFolder, "table", write_table_with_failures)
    assert collect_sorted_rows(job(spark, small)) == expected
