"""Test data movement and intermediate results in a dataset build."""

from nextclose.operators.features import attach_target
from tests.support import collect_tuples


def test_sessions_outside_labelled_period_are_filtered_before_join(spark):
    days = spark.range(9).selectExpr(
        "'X' AS code", "DATE '2024-01-01' + int(id) AS day", "id"
    )
    key_exprs = ("code AS index_code", "day AS trade_date")
    panel = days.selectExpr(*key_exprs, "id AS s01_close")
    target = days.where("id IN (3, 5)").selectExpr(*key_exprs, "-id AS target_return")
    labelled_df = attach_target(panel, target)
    assert labelled_df.columns == [
        "index_code",
        "trade_date",
        "s01_close",
        "target_return",
    ]
    assert [row[2:] for row in collect_tuples(labelled_df, "trade_date")] == [
        (3, -3),
        (5, -5),
    ]
    _, _, below_join = (
        labelled_df._jdf.queryExecution().optimizedPlan().toString().partition("Join")
    )
    assert ">= _born" in below_join.partition("\n")[2]
