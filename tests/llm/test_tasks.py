"""Test how Arrow batches are passed to and returned from Python tasks."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.support import assert_rows
from veragauge.llm.tasks import map_batches, map_groups


@pytest.mark.parametrize("batch_rows", [3, 1_000_000])
def test_map_batches_consumes_all_input_before_yielding(spark, batch_rows):
    mock_df = mock.Mock(sparkSession=spark)
    map_batches(mock_df, lambda batches: batches, "id long")
    task, _ = mock_df.mapInArrow.call_args.args

    batches = [
        pa.record_batch({"id": np.arange(batch_rows) + offset}) for offset in range(3)
    ]
    input_iter = iter(batches)
    output_iter = task(input_iter)
    first_batch = next(output_iter)
    assert next(input_iter, None) is None
    assert [first_batch, *output_iter] == batches


def test_map_groups_reassembles_groups_spanning_batches(spark):
    def aggregate_group(group):
        ids = group["id"].to_numpy()
        return pa.table(
            {"first": [ids.min()], "size": [len(ids)], "total": [ids.sum()]}
        )

    df = spark.range(60_000).selectExpr(
        "id", "id % 2 AS odd", "int(id >= 59998) AS last"
    )
    result_df = map_groups(
        df, ["odd", "last"], aggregate_group, "first long, size long, total long", 7
    )
    groups = [range(0, 59_998, 2), range(1, 59_998, 2), [59_998], [59_999]]
    assert_rows(result_df, [(ids[0], len(ids), sum(ids)) for ids in groups])
    assert result_df.rdd.getNumPartitions() == 7
