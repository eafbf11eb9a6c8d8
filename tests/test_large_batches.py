"""Test stored-row lookups and partitioning across tasks for large batches."""

from nextclose.operators import joins
from nextclose.session import task_count
from nextclose.sources import stored_tables
from nextclose.sources.stored_tables import (
    KeyedTable,
    Ledger,
    Partitioning,
    MaterializedView,
    View,
)
from tests.support import collect_tuples


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 20)
    df = spark.range(5000).selectExpr("id", "if(id % 3 = 0, NULL, string(id)) AS name")
    candidate_ids = {
        row.id for row in joins.bloom_prefilter(df, df.where("id % 50 = 0")).collect()
    }
    assert candidate_ids >= set(range(0, 5000, 50)) and len(candidate_ids) < 500


def test_key_lookup_scans_once_and_returns_exact_matches(spark, tmp_path, monkeypatch):
    for module in (joins, stored_tables):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", 1)
    table = Ledger(
        spark, str(tmp_path), lambda df: df, Partitioning(("key",), buckets=2)
    )
    df = spark.range(300).selectExpr("nullif(id, 0) AS key", "id AS payload")
    table.append(df)
    matched_df = table.unresolved(
        spark.range(0, 300, 7).selectExpr("nullif(id, 0) AS key")
    )
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1
    assert collect_tuples(matched_df, "payload") == [
        (n or None, n) for n in range(0, 300, 7)
    ]


def make_daily_counts_view(spark, path):
    key = ("ticker", "day")
    view = View(
        lambda df: df.distinct(),
        lambda df: df.groupBy(*key).count(),
        key,
        key,
        Partitioning(("ticker",), "day"),
        grows_only=True,
        keeps_facts=True,
    )
    return MaterializedView(spark, str(path), view)


def make_feed_records(spark, start, end, days=90):
    columns = (
        "id",
        "nullif(id % 2, 0) AS ticker",
        f"DATE '2024-01-01' + int(id % {days}) AS day",
    )
    return spark.range(start, end).selectExpr(*columns)


def test_batch_steps_reuse_single_shuffle(spark, tmp_path, monkeypatch):
    writer_cls, plans = type(spark.range(1).write), []
    original_parquet = writer_cls.parquet

    def parquet_spy(self, *args, **kwargs):
        plans.append(self._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", parquet_spy)
    view = make_daily_counts_view(spark, tmp_path)
    for start, end in ((0, 400), (380, 420)):
        view.absorb(make_feed_records(spark, start, end))
    assert len(plans) == 4
    assert not any(
        "Exchange" in plan.partition("InMemoryRelation")[0] for plan in plans
    )
    expected_df = make_feed_records(spark, 0, 420).groupBy("ticker", "day").count()
    assert collect_tuples(view.read(), "day") == collect_tuples(expected_df, "day")


def test_oversized_group_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "ROWS_PER_TASK", 50)
    monkeypatch.delattr(MaterializedView, "_absorb_in_ranges")
    view = make_daily_counts_view(spark, tmp_path)
    for start, end in ((0, 400), (399, 402)):
        view.absorb(make_feed_records(spark, start, end, days=1))
    assert [row["count"] for row in view.read().collect()] == [201, 201]


def test_read_parallelism_scales_with_table_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_tables, "ROWS_PER_TASK", 100)
    num_keys = 200 * task_count(spark)
    table = KeyedTable(spark, str(tmp_path), ["id"], Partitioning(("id",), buckets=1))
    for version in (1, 2):
        table.upsert(spark.range(num_keys).selectExpr("id", f"{version} AS version"))
    result = table.read().selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert sorted(result.id) == list(range(num_keys)) and set(result.version) == {2}
    assert result.task.value_counts().max() <= 100
