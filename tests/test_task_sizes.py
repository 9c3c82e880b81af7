"""Test that partition counts scale with row counts, keeping task sizes bounded and results unchanged."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from kickcast import session
from kickcast.cli import QUERIES
from kickcast.operators import ordering, samples
from tests.builders import make_league_fixtures, merge_tables, trace_rows, write_tables
from tests.support import assert_same_rows

# Maximum shuffle partition count for each query, at 10 matches or 40 team-level posterior draws per task.
TASK_COUNTS = {
    "strength_summary": 12,
    "ess_tail": 12,
    "rhat": 12,
    "convergence_gate": 12,
    "feature_matrix": 18,
    "ess_bulk": 12,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write 180 synthetic matches and 480 team-level posterior draws and return the data directory."""
    fixtures = [
        row
        for league_id in range(1, 16)
        for row in make_league_fixtures(league_id, 4, 1)
    ]
    traces = merge_tables(trace_rows(fit_id, (2, 10), range(8)) for fit_id in (1, 2, 3))
    return write_tables(
        tmp_path_factory.mktemp("sizes") / "tables", fixtures=fixtures, **traces
    )


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins, as if every table exceeded Spark's broadcast threshold."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("n_large_rows", [0, 500])
@pytest.mark.parametrize(("n_rows", "n_tasks"), [(200, 4), (1000, 10), (3000, 30)])
def test_small_group_partition_count_scales_with_rows(
    spark, limit_groups, monkeypatch, n_rows, n_tasks, n_large_rows
):
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    limit_groups(50)
    input_df = spark.range(-n_large_rows, n_rows).select(
        F.greatest("id", F.lit(-1)).alias("key")
    )
    partitioned_df = ordering.apply_by_group_size(
        input_df,
        ["key"],
        lambda df, split: df.withColumn("task", F.spark_partition_id()),
    )
    actual_pdf = partitioned_df.toPandas()
    assert (
        len(actual_pdf) == n_rows + n_large_rows
        and actual_pdf.query("key >= 0").task.nunique() == n_tasks
    )


@pytest.mark.parametrize(("name", "n_tasks"), list(TASK_COUNTS.items()))
def test_query_scales_shuffle_partitions_without_changing_results(
    spark, folder, monkeypatch, capsys, name, n_tasks
):
    expected = QUERIES[name](spark, folder).toArrow()
    monkeypatch.setattr(ordering, "TASK_ROWS", 10)
    repartitioned_df = QUERIES[name](spark, folder)
    repartitioned_df.explain()
    assert (
        f", {n_tasks}), REPARTITION_BY_NUM" in capsys.readouterr().out
        and n_tasks > session.get_task_count(spark)
    )
    assert_same_rows(repartitioned_df, expected)


@pytest.mark.parametrize(
    "operator",
    [
        ordering.with_position,
        partial(ordering.fill_forward, column="value"),
        partial(
            ordering.with_trailing,
            reach=1,
            columns=lambda window: {"back": F.lag("value").over(window)},
        ),
    ],
    ids=["position", "fill", "trailing"],
)
def test_large_group_window_partition_count_scales_with_rows(
    spark, limit_groups, monkeypatch, operator
):
    input_df = spark.range(2000).selectExpr(
        "id div 2000 AS key", "id", "if(id % 7 = 0, id, NULL) AS value"
    )
    operator = partial(operator, keys=["key"], order=["id"])
    monkeypatch.setattr(ordering, "TASK_ROWS", 100)
    limit_groups(100)
    actual = (
        ordering.apply_by_group_size(input_df, ["key"], operator)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
    )
    assert len(actual["task"].unique()) > 2 * session.get_task_count(spark)
    assert_same_rows(operator(input_df, split=False), actual.drop_columns("task"))


@pytest.mark.parametrize("name", ["convergence_gate", "ess_bulk"])
def test_long_trace_is_ranked_in_bounded_slices(
    spark, tmp_path, limit_groups, monkeypatch, name
):
    data_dir = write_tables(tmp_path / "tables", **trace_rows(1, (4, 100), [1]))
    slice_sizes = []
    expected = QUERIES[name](spark, data_dir).toArrow()

    def materialize_spy(df):
        df = session.materialize(df)
        if "_slice" in df.columns:
            slice_sizes.extend(
                row["count"] for row in df.groupBy("_slice").count().collect()
            )
        return df

    monkeypatch.setattr(ordering, "materialize", materialize_spy)
    monkeypatch.setattr(ordering, "TASK_ROWS", 40)
    limit_groups(200)
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
    assert max(slice_sizes) < 300


@pytest.mark.parametrize("chosen", [None, "3"])
def test_shuffle_partitions_are_restored_after_error(spark, chosen):
    isolated_spark = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    isolated_spark.conf.unset(conf_key)
    if chosen:
        isolated_spark.conf.set(conf_key, chosen)
    with pytest.raises(ZeroDivisionError), session.widened(isolated_spark, 500):
        assert session.get_task_count(isolated_spark) == 500
        raise ZeroDivisionError
    assert isolated_spark.conf.get(conf_key, None) == chosen


def test_shuffle_partition_override_never_reduces_partition_count(spark):
    isolated_spark = spark.newSession()
    conf_key = "spark.sql.shuffle.partitions"
    isolated_spark.conf.unset(conf_key)
    with session.widened(isolated_spark, 50):
        assert isolated_spark.conf.get(conf_key) == "200"


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize("name", ["rhat", "convergence_gate", "ess_bulk"])
def test_fit_filter_uses_broadcast_semi_join_within_row_limit(
    spark, folder, monkeypatch, capsys, name
):
    def get_semi_join_strategies(df):
        df.explain()
        return set(re.findall(r"(\w+Join) .*LeftSemi", capsys.readouterr().out))

    broadcast_df = QUERIES[name](spark, folder)
    assert get_semi_join_strategies(broadcast_df) == {"BroadcastHashJoin"}
    monkeypatch.setattr(samples, "MAX_BROADCAST_ROWS", 2)
    sort_merge_df = QUERIES[name](spark, folder)
    assert get_semi_join_strategies(sort_merge_df) == {"SortMergeJoin"}
    assert_same_rows(broadcast_df, sort_merge_df)
