"""Check the physical plan properties needed to handle large and skewed feeds."""

import re

import pytest

from transitpulse.operators import percentiles
from transitpulse.plans import (
    activity,
    calls,
    delays,
    documents,
    flat_tables,
    profiling,
    service,
    volume,
)
from transitpulse.queries.inputs import read_journeys
from transitpulse.sources.tables import read_with_path_partitions, read_table
from transitpulse.workspace import materialize


@pytest.fixture
def explain(capsys):
    def get_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def materialized_plans(explain, monkeypatch):
    """Return a function that patches a module's `materialize` and returns the list its plans are captured in."""

    def capture_plans(module) -> list[str]:
        plans = []

        def materialize_spy(df):
            plans.append(explain(df))
            return materialize(df)

        monkeypatch.setattr(module, "materialize", materialize_spy)
        return plans

    return capture_plans


def plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in execution order."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def operators_before_first_shuffle(plan: str) -> list[str]:
    return plan_operators(plan)[: plan_operators(plan).index("Exchange")]


def shuffled_columns(plan: str) -> list[set[str]]:
    inputs = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_line_counts_prune_columns_and_push_down_filters(spark, sample_tables, explain):
    plan = explain(activity.count_by_line(read_journeys(spark, sample_tables)))
    assert (
        "ReadSchema: struct<ingest_time:timestamp,line_ref:struct<value:string>>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(line_ref.value), Not(EqualTo(line_ref.value,))]"
        in plan
    )
    assert "HashAggregate" in operators_before_first_shuffle(plan)


def test_ranking_applies_group_limit_before_shuffle(spark, sample_tables, explain):
    plan = explain(
        activity.rank_top_lines(
            activity.count_by_line(read_journeys(spark, sample_tables))
        )
    )
    assert "WindowGroupLimit Exchange" in " ".join(plan_operators(plan))


def test_final_reports_are_deduplicated_per_partition_before_shuffle(
    spark, sample_tables, explain
):
    plan = explain(
        calls.get_final_reports(
            read_table(spark, sample_tables, "stop_calls"), "stop_ref"
        )
    )
    assert "WindowGroupLimit" in operators_before_first_shuffle(plan)
    assert plan_operators(plan).count("Exchange") == 1


def test_departed_calls_shuffle_delay_instead_of_estimate_and_status(
    spark, sample_tables, explain
):
    plan = explain(
        delays.get_departed_calls(read_table(spark, sample_tables, "stop_calls"))
    )
    assert shuffled_columns(plan) == [
        {*calls.CALL_KEY, *calls.REPORT_ORDER, "aimed_departure", "delay"}
    ]
    assert "WindowGroupLimit" in operators_before_first_shuffle(plan)


def test_call_pairing_and_delay_gain_ranking_share_one_stage(
    spark, sample_tables, materialized_plans
):
    plans = materialized_plans(percentiles)
    delays.compute_segment_delay_gains(read_table(spark, sample_tables, "stop_calls"))
    (plan,) = plans
    after_shuffle_by_line = operators_before_first_shuffle(
        plan.partition("Arguments: hashpartitioning(line_ref")[2]
    )
    assert [
        operator
        for operator in after_shuffle_by_line
        if operator in ("Sort", "HashAggregate")
    ] == [
        "Sort",
        "Sort",
        "HashAggregate",
    ]


def test_departure_boards_limit_rows_and_prune_columns_before_shuffles(
    spark, sample_tables, explain
):
    plan = explain(
        service.build_departure_boards(read_table(spark, sample_tables, "stop_calls"))
    )
    board_columns = {
        "stop_ref",
        "quarter",
        "line_ref",
        "journey_ref",
        "stop_order",
        "wait_us",
    }
    assert shuffled_columns(plan) == [
        board_columns | {"ingest_time", "report_id"},
        board_columns,
    ]
    assert " ".join(plan_operators(plan)).count("WindowGroupLimit Exchange") == 2


def test_hourly_volume_shuffles_only_partial_sums(spark, sample_tables, explain):
    plan = explain(
        volume.compute_hourly_volume(
            read_with_path_partitions(spark, sample_tables, "raw_files")
        )
    )
    assert "HashAggregate" in operators_before_first_shuffle(plan)
    assert plan_operators(plan).count("Exchange") == 1


@pytest.mark.parametrize(
    ("flatten", "table_name"),
    [
        (documents.vehicle_activities, "raw_documents"),
        (documents.stop_visits, "raw_documents"),
        (documents.estimated_calls, "raw_documents"),
        (flat_tables.journey_records, "feed_responses"),
        (flat_tables.stop_calls, "feed_responses"),
    ],
)
def test_documents_are_parsed_once_in_jvm_without_shuffle(
    spark, sample_tables, explain, flatten, table_name
):
    plan = explain(flatten(read_table(spark, sample_tables, table_name)))
    assert plan.count("from_json(ArrayType(VariantType") == 1
    assert set(plan_operators(plan)) <= {
        "Scan",
        "ColumnarToRow",
        "Filter",
        "Project",
        "Generate",
    }


def test_profiling_parses_each_document_once(spark, sample_tables, materialized_plans):
    plans = materialized_plans(profiling)
    profiling.profile_members(read_table(spark, sample_tables, "raw_documents"))
    (plan,) = plans
    assert plan.count("from_json(ArrayType(VariantType") == 1
    assert "from_json(MapType" not in plan and "regexp_replace" not in plan
    assert "HashAggregate" in operators_before_first_shuffle(plan)
