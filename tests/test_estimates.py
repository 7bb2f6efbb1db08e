"""Tests that sketch and sampling estimates stay within their stated error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import START, collect_dicts, run_sql, values
from transitpulse.plans import sampling, sketches
from transitpulse.queries import estimates
from transitpulse.queries.inputs import read_journeys

RECORDS_SQL = """
    SELECT DISTINCT record_id, source, line_ref.value AS line, journey_ref.value AS journey,
           date_trunc('hour', timezone('UTC', ingest_time)) AS hour_start,
           strftime(hour_start, '%Y-%m-%d') AS dt, strftime(hour_start, '%H') AS hr
    FROM journey_records"""


@pytest.fixture(params=["large_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_by_key(data_dir, sql):
    """Run the query and return a dict mapping each row's leading columns to its last column."""
    rows = (
        tuple(row.values())
        for row in run_sql(
            data_dir, f"WITH records AS ({RECORDS_SQL}) {sql}"
        ).to_pylist()
    )
    return {row[:-1]: row[-1] for row in rows}


def test_distinct_journey_estimates(spark, data_dir):
    exact = query_by_key(
        data_dir,
        """SELECT CASE grouping(dt, hr, line) WHEN 0 THEN 'line_hour' WHEN 2 THEN 'line_day' WHEN 3 THEN 'day'
                  ELSE 'total' END, coalesce(dt, ''), coalesce(hr, ''), coalesce(line, ''), count(DISTINCT journey)
           FROM records WHERE line <> '' AND journey <> '' GROUP BY ROLLUP (dt, line, hr) HAVING count(*) > 0""",
    )
    actual = values(estimates.approx_distinct_journeys(spark, data_dir))
    assert [row[:-1] for row in actual] == sorted(exact)
    assert all(
        abs(row[-1] - exact[row[:-1]]) <= 2 + 0.05 * exact[row[:-1]] for row in actual
    )


def test_sketches_have_bounded_size_and_ignore_duplicates_and_row_order(spark):
    journeys_df = spark.range(60_000).select(
        F.lit(START).alias("hour_start"),
        F.lit("A").alias("line"),
        F.col("id").cast("string").alias("journey"),
    )
    baseline_df = sketches.build_journey_sketches(journeys_df.coalesce(1))
    shuffled_df = sketches.build_journey_sketches(
        journeys_df.union(journeys_df).repartition(7)
    )
    assert max(map(len, values(baseline_df, "sketch"))) < 70_000
    assert values(sketches.estimate_distinct_journeys(baseline_df)) == values(
        sketches.estimate_distinct_journeys(shuffled_df)
    )


def test_delay_percentile_estimates(spark, data_dir):
    exact = query_by_key(
        data_dir,
        """SELECT strftime(timezone('UTC', ingest_time), '%Y-%m-%d'), scope, list(delay ORDER BY delay)
           FROM (SELECT ingest_time, unnest(list_distinct([line_ref, ''])) AS scope,
                        (epoch_us(expected_departure) - epoch_us(aimed_departure)) / 1e6 AS delay FROM stop_calls)
           WHERE delay IS NOT NULL GROUP BY ALL""",
    )
    actual = values(estimates.approx_delay_percentiles(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(delays)) for key, delays in exact.items()
    )
    for dt, line, n, *quantiles in actual:
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.95, 0.99), quantiles):
            min_rank = max(math.floor((probability - 0.005) * n), 1)
            max_rank = min(math.ceil((probability + 0.005) * n + 1), n)
            assert (
                exact[dt, line][min_rank - 1]
                <= estimate
                <= exact[dt, line][max_rank - 1]
            )


def assert_heavy_hitters(result_df, exact):
    estimated = {(kind, name): count for kind, name, count in values(result_df)}
    totals = {
        kind: sum(count for key, count in exact.items() if key[0] == kind)
        for kind in ("line", "stop")
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * totals[key[0]]
    } <= estimated.keys()
    for key, count in estimated.items():
        assert exact[key] >= 0.004 * totals[key[0]]
        assert abs(count - exact[key]) <= 0.001 * totals[key[0]]


def test_heavy_hitters(spark, data_dir):
    exact = query_by_key(
        data_dir,
        """SELECT 'line', line_ref, count(*) FROM stop_calls WHERE line_ref <> '' GROUP BY ALL
           UNION ALL SELECT 'stop', stop_ref, count(*) FROM stop_calls WHERE stop_ref <> '' GROUP BY ALL""",
    )
    assert_heavy_hitters(estimates.approx_heavy_hitters(spark, data_dir), exact)


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    line_expr = """CASE WHEN id % 200 = 0 THEN 'just heavy' WHEN id % 3 = 0 THEN 'hot'
                   WHEN id % 199 = 0 THEN 'light' ELSE id || '' END"""
    reports_df = spark.range(300_000).selectExpr(
        f"{line_expr} AS line_ref", "string(NULL) AS stop_ref"
    )
    exact = Counter(
        ("line", line) for line in reports_df.toArrow()["line_ref"].to_pylist()
    )
    assert_heavy_hitters(sketches.find_heavy_hitters(reports_df), exact)


def test_sampled_line_counts(spark, data_dir):
    exact = query_by_key(
        data_dir, "SELECT line, count(*) FROM records WHERE line <> '' GROUP BY ALL"
    )
    actual = values(estimates.sampled_line_activity(spark, data_dir))
    assert {line for (line,), count in exact.items() if count >= 200} <= {
        row[0] for row in actual
    }
    assert all(
        0 < n_sampled <= exact[(line,)] and estimate == 10 * n_sampled
        for line, n_sampled, estimate in actual
    )
    within_tolerance = [
        abs(estimate - exact[(line,)]) <= 10 + 12 * math.sqrt(exact[(line,)])
        for line, _, estimate in actual
    ]
    assert sum(within_tolerance) >= 0.99 * len(within_tolerance)


def test_hourly_sample_selects_distinct_input_records_per_stratum(spark, data_dir):
    stratum_sizes = query_by_key(
        data_dir, "SELECT source, hour_start, count(*) FROM records GROUP BY ALL"
    )
    records = query_by_key(
        data_dir, "SELECT source, hour_start, record_id, line, journey, 1 FROM records"
    )
    actual = values(estimates.hourly_check_sample(spark, data_dir))
    expected_ranks = [
        (*stratum, rank, size)
        for stratum, size in stratum_sizes.items()
        for rank in range(1, min(size, 5) + 1)
    ]
    assert [row[:4] for row in actual] == sorted(expected_ranks)
    sampled_records = {row[:2] + row[4:] for row in actual}
    assert len(sampled_records) == len(actual) and sampled_records <= records.keys()


@pytest.mark.parametrize(
    "draw", [sampling.hourly_sample, sampling.estimated_line_counts]
)
def test_samples_depend_on_seed_but_not_row_order(spark, awkward_tables, draw):
    journeys_df = read_journeys(spark, awkward_tables)
    assert values(draw(journeys_df)) == values(
        draw(journeys_df.union(journeys_df).repartition(5))
    )
    assert values(draw(journeys_df)) != values(draw(journeys_df, seed=1))


def test_hourly_sample_is_uniform_within_strata(spark):
    columns = [
        "id AS record_id",
        "id DIV 10 AS source",
        "0 hour_start",
        "0 line",
        "0 journey",
    ]
    journeys_df = spark.range(20_000).selectExpr(*columns)
    counts_by_position = Counter(
        row["record_id"] % 10
        for row in collect_dicts(sampling.hourly_sample(journeys_df))
    )
    assert all(900 < counts_by_position[position] < 1_100 for position in range(10))
