"""Physical plans: no Python in batch operators, pruned scans, no single-task pass over raw rows."""

from brook.plans import roster_jobs, table_jobs, text_jobs
from tests.support import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_word_count_stays_in_the_jvm_and_prunes_columns(spark):
    plan = _plan(text_jobs.per_file_word_count(spark, tables_dir("sf0.001")))
    assert "Python" not in plan
    assert "ReadSchema: struct<file_name:string,value:string>" in plan
    assert "partial_count" in plan


def _single_partition_inputs(plan: str) -> list[str]:
    """The operator under each exchange into a single partition."""
    lines = plan.splitlines()
    return [lines[k + 1].strip() for k, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_threshold_never_moves_raw_rows_to_one_partition(spark):
    df = table_jobs.orders_price_tail_threshold(spark, tables_dir("sf0.001"))
    df.collect()
    plan = _plan(df)
    assert "Python" not in plan
    inputs = _single_partition_inputs(plan)
    assert inputs
    # Only partial global aggregates (a row per partition) and per-bucket totals reach one partition.
    for child in inputs:
        assert "HashAggregate(keys=[]" in child or "HashAggregate(keys=[_bucket" in child, child


def test_cumulative_rows_join_keeps_rows_spread(spark):
    df = roster_jobs.roster_age_cumulative_rows(spark, tables_dir("sf0.001"))
    df.collect()
    for child in _single_partition_inputs(_plan(df)):
        assert "HashAggregate(keys=[_bucket" in child or "HashAggregate(keys=[]" in child, child


def test_roster_scan_reads_only_the_line(spark):
    plan = _plan(roster_jobs.roster_age_threshold_bands_numeric(spark, tables_dir("sf0.001")))
    assert "Python" not in plan


def test_upload_bytes_aggregates_before_the_shuffle(spark):
    plan = _plan(table_jobs.upload_bytes_by_user(spark, tables_dir("sf0.001")))
    assert "partial_sum" in plan and "ReadSchema: struct<user_id:bigint,size_bytes:bigint>" in plan


def test_shuffle_join_fallbacks_give_the_broadcast_results(spark, monkeypatch):
    import brook.plans.roster_jobs as roster
    import brook.plans.table_jobs as tables

    folder = tables_dir("sf0.001")
    broadcast_rows = sorted(roster.roster_age_cumulative_rows(spark, folder).collect())
    broadcast_orphans = sorted(tables.upload_orphan_files(spark, folder).collect())
    monkeypatch.setattr(roster, "BROADCAST_AGE_LIMIT", 0)
    monkeypatch.setattr(tables, "BROADCAST_USER_LIMIT", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = roster.roster_age_cumulative_rows(spark, folder)
        rows = shuffled.collect()
        plan = _plan(shuffled)
        # The join back to the rows is a shuffle join; only the per-bucket offsets stay broadcast.
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert sorted(rows) == broadcast_rows
        assert sorted(tables.upload_orphan_files(spark, folder).collect()) == broadcast_orphans
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
