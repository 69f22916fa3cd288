"""Stream and feed jobs: batch-independent results, resume after a stop, resends once."""

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import oracle
from wrenchline import jobs
from wrenchline.plans import reference_sql
from wrenchline.streaming import visits as streams


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def split_feed(src: str, dest: str, parts: int) -> str:
    """Copy a table as ``parts`` files in recorded order, the way a feed lands."""
    t = pq.read_table(src)
    order = "recorded_at" if "recorded_at" in t.column_names else t.column_names[0]
    t = t.take(pc.sort_indices(t, sort_keys=[(order, "ascending")]))
    os.makedirs(dest)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(dest, f"part-{i:03d}.parquet"))
    return dest


def rows(df):
    return oracle.rows_of_spark(df)


def test_daily_counts_resume_and_match_batch(spark, small, tmp_path):
    feed = split_feed(os.path.join(small, "service_history.parquet"), str(tmp_path / "feed"), 6)
    job = streams.VisitJob(spark, str(tmp_path / "job"))
    streams.stream_daily_center_visits(job, feed, max_files_per_trigger=1, stop_after_batches=2)
    done = streams.stream_daily_center_visits(job, feed, max_files_per_trigger=1)
    want = oracle.rows_of_duck(oracle.duck(small), reference_sql("stream_daily_center_visits"))
    assert rows(done) == want


def test_lateness_cutoff_side_output(spark, small, tmp_path):
    feed = split_feed(os.path.join(small, "service_history.parquet"), str(tmp_path / "feed"), 3)
    job = streams.VisitJob(spark, str(tmp_path / "late"))
    counts = streams.daily_visits_with_lateness_cutoff(job, feed, max_files_per_trigger=1)
    late_total = counts.agg(F.sum("late_visits")).first()[0]
    side = spark.read.parquet(str(tmp_path / "late" / "late")).select("id").distinct().count()
    assert late_total == side


def test_job_goes_on_in_its_folder_and_reads_only_touched_months(spark, small, tmp_path):
    src, root, work = os.path.join(small, "service_history.parquet"), tmp_path / "root", str(tmp_path / "job")
    split_feed(src, str(tmp_path / "later"), 2)
    feed = root / "service_history.parquet"
    feed.mkdir(parents=True)
    os.link(tmp_path / "later" / "part-000.parquet", feed / "part-000.parquet")
    half = jobs.stream_daily_center_visits(spark, str(root), work).agg(F.sum("visits")).first()[0]
    os.link(tmp_path / "later" / "part-001.parquet", feed / "part-001.parquet")
    done = jobs.stream_daily_center_visits(spark, str(root), work)
    assert half < done.agg(F.sum("visits")).first()[0]
    assert rows(done) == oracle.rows_of_duck(oracle.duck(small), reference_sql("stream_daily_center_visits"))
    ledger = streams.VisitJob(spark, work).ledger()
    assert ledger.read().select("batch_id").distinct().count() == 2
    one = ledger.read(months=["2015-03"])
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "2015-03" in plan.split("PartitionFilters: ")[1].split("PushedFilters")[0]
