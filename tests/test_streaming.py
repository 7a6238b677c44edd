"""Test that streaming results do not depend on batching, arrival order, restarts or compaction."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from brinelab import cli
from brinelab.streaming.catalog import STREAM_JOBS, build_stream_job
from brinelab.streaming.job import StreamJob
from tests.support import awkward
from tests.support.compare import assert_same_rows, collect_rows, run_reference_sql

REFERENCE_QUERIES = {
    "validate": "stream_validate_samples",
    "weekly-gate": "stream_acceptance_gate",
    "latest-versions": "stream_latest_samples",
    "monthly-counts": "stream_monthly_counts",
    "photos": "stream_sample_images",
    "diversity": "stream_sample_diversity",
    "rolling-stats": "stream_grid_rolling_mean",
}


def fail_after_first_write(job: StreamJob) -> StreamJob:
    """Inject a worst-case failure: after a batch is written, but before Spark commits it to the checkpoint."""

    def write_and_fail(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise RuntimeError("stopped by the test")

    return replace(job, write_batch=write_and_fail)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_reference_sql_after_out_of_order_input_and_restart(
    spark, configure, tmp_path, name
):
    configure({"spark.sql.shuffle.partitions": "2"})
    awkward.write_tables(tmp_path)
    _, streaming_tables, static_tables = STREAM_JOBS[name]
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "job")

    def write_input_part(tables, part, num_parts=3):
        for table in tables:
            arrow_table = pq.read_table(tmp_path / f"{table}.parquet")
            (input_dir / f"{table}.parquet").mkdir(parents=True, exist_ok=True)
            indices = np.random.default_rng(0).permutation(len(arrow_table))[
                part::num_parts
            ]
            pq.write_table(
                arrow_table.take(indices),
                input_dir / f"{table}.parquet" / f"part-{part}.parquet",
            )

    write_input_part(static_tables, 0, num_parts=1)
    write_input_part(streaming_tables, 0)
    assert (
        cli.main(["stream", name, "--data", str(input_dir), "--output", output_dir])
        == 0
    )

    write_input_part(streaming_tables, 1)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        fail_after_first_write(
            build_stream_job(name, spark, str(input_dir), output_dir)
        ).catch_up()

    write_input_part(streaming_tables, 2)
    resumed_job = build_stream_job(name, spark, str(input_dir), output_dir)
    assert resumed_job.compact()
    expected = run_reference_sql(str(tmp_path), REFERENCE_QUERIES[name])
    assert_same_rows(
        resumed_job.catch_up().select(expected.column_names), collect_rows(expected)
    )
