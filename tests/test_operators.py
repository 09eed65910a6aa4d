"""Tests for operators: parity with brute-force implementations, and skew handling for hot keys and large groups."""

from __future__ import annotations

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from latewatch.operators import distances, skew, statistics
from latewatch.operators.frames import create_literal_df
from latewatch.operators.joins import (
    find_hot_keys,
    join_group_summaries,
    lookup_join,
    restrict,
    salted_join,
    seek,
)
from latewatch.operators.running import with_row_number, with_running_totals
from latewatch.operators.sampling import allocate_proportional_quotas, stratified_sample
from latewatch.operators.sizing import (
    TASK_SIZE_SETTING,
    is_small,
    get_target_partition_bytes,
)
from latewatch.operators.skew import find_inherited_hot_keys, find_join_hot_keys
from latewatch.sources.scratch import materialize
from tests.comparing import assert_same_rows, count_scanned_rows


def stored(spark, rows: list, schema: str) -> DataFrame:
    return materialize(create_literal_df(spark, rows, schema).repartition(3))


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def compute_wasserstein_distance(u_values: np.ndarray, v_values: np.ndarray) -> float:
    points = np.unique(np.concatenate([u_values, v_values]))
    cdf_diffs = [
        abs(np.mean(u_values <= point) - np.mean(v_values <= point))
        for point in points[:-1]
    ]
    return float(np.dot(cdf_diffs, np.diff(points)))


@pytest.fixture(params=["spark", "strained"])
def either_session(request):
    return request.getfixturevalue(request.param)


def test_size_threshold_follows_session_config(spark, strained):
    assert (
        get_target_partition_bytes(spark),
        get_target_partition_bytes(strained),
    ) == (64 * 1024**2, 1024)
    assert is_small(spark.range(1000))
    assert not is_small(strained.range(1000))
    assert not is_small(spark.range(10**9).groupBy().count())


def test_detects_hot_keys_including_null(strained):
    df = strained.range(900).selectExpr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id END AS key"
    )
    assert find_hot_keys(df, "key") == {-1: 16, None: 16}


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    ("hot_left", "hot_right"),
    [
        ({"a": 3, None: 2, "x": 8}, {}),
        ({}, {"b": 2, "c": 8, None: 3}),
        ({"a": 2, "b": 3}, {"b": 4, "c": 2}),
    ],
    ids=["left", "right", "both"],
)
def test_salted_join_matches_unsalted_join(strained, how, hot_left, hot_right):
    left_rows = list(enumerate([*"aaaaaabbbcxx", None, None]))
    right_rows = list(enumerate([*"aabbbbbbcy", None]))
    left = stored(strained, left_rows, "l int, key string")
    right = stored(strained, right_rows, "r int, key string")
    expected = []
    for left_id, key in left_rows:
        matches = [
            right_id
            for right_id, right_key in right_rows
            if key is not None and key == right_key
        ]
        expected += [
            (key, left_id, right_id) for right_id in matches or [None] * (how == "left")
        ]
    assert_same_rows(
        salted_join(left, right, "key", how, hot_left, hot_right).collect(), expected
    )


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(strained, hot_key):
    skewed_df = strained.range(0, 4000, 1, 8).selectExpr(
        f"if(id % 10 < 9, {hot_key}, id) AS key"
    )
    lookup_df = strained.range(4000).selectExpr("id AS key").groupBy("key").count()
    assert get_max_partition_fraction(skewed_df.join(lookup_df, "key", "left")) > 0.9
    assert get_max_partition_fraction(lookup_join(skewed_df, lookup_df, "key")) < 0.5


@pytest.fixture
def wide(spark):
    """Return a session with 16 shuffle partitions and a target task size of about 1,000 rows."""
    session = spark.newSession()
    session.conf.set(TASK_SIZE_SETTING, "64k")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


def check_skew_and_count_join_rows(left: DataFrame, right: DataFrame) -> int:
    """Assert that all 16 partitions of the salted join are under 3x the median size, and return its row count."""
    hot_keys = find_join_hot_keys({"left": left, "right": right}, "key")
    joined_df = salted_join(
        left, right, "key", "left", hot_keys["left"], hot_keys["right"]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 16 and max(partition_sizes) < 3 * np.median(
        partition_sizes
    )
    return sum(partition_sizes)


def test_salting_distributes_duplicate_hot_key_rows_from_single_file(wide):
    orders_df = materialize(wide.range(0, 30_000, 1, 1).toDF("key"))
    payments_df = materialize(
        wide.range(0, 45_000, 1, 1).selectExpr(
            "greatest(id - 15000, 0) AS key", "1 AS amount"
        )
    )
    assert check_skew_and_count_join_rows(orders_df, payments_df) == 45_000


def test_salting_handles_skew_from_many_to_many_fan_out(wide):
    left, right = (
        materialize(wide.range(-200, 5000, 1, 1).selectExpr("greatest(id, -1) AS key"))
        for _ in range(2)
    )
    assert not find_hot_keys(left, "key")
    assert check_skew_and_count_join_rows(left, right) == 200 * 200 + 5000


def test_inherited_hot_keys_are_limited_to_most_skewed(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    orders_df = spark.range(10).selectExpr("id AS order_id", "id DIV 2 AS customer_id")
    assert find_inherited_hot_keys(
        orders_df, "customer_id", "order_id", {0: 2, 2: 5, 3: 5, 4: 3, 8: 7}
    ) == {1: 10, 4: 7}


@pytest.mark.parametrize(
    "keys", [range(7, 600_000, 200_000), range(300_000, 301_000), range(0)], ids=str
)
def test_seek_avoids_full_scan_of_sorted_table(strained, keys):
    history_df = materialize(strained.range(0, 600_000, 1, 2))
    matched_df = seek(
        history_df, strained.range(keys.start, keys.stop, keys.step), "id"
    )
    assert sorted(row.id for row in matched_df.collect()) == list(keys)
    assert len(keys) <= count_scanned_rows(matched_df) <= 60_000


def test_restrict_preserves_duplicates_without_fan_out(spark):
    df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (3, None)], "n int, key string"
    )
    keys_df = create_literal_df(spark, [("a",), ("a",), (None,)], "key string")
    assert_same_rows(restrict(df, keys_df, "key").collect(), [(1, "a"), (1, "a")])


def test_join_group_summaries_is_null_safe(strained):
    df = create_literal_df(
        strained, [(None, 1), ("a", 2), ("", 3)], "name string, n int"
    )
    joined_df = join_group_summaries(
        df, df.groupBy("name").agg(F.sum("n").alias("total")), ["name"]
    )
    assert_same_rows(joined_df.collect(), [(None, 1, 1), ("a", 2, 2), ("", 3, 3)])


def test_running_totals_match_brute_force(either_session):
    rng = Random(3)
    rows = [
        (rng.choice(["a", "a", "b", None]), position, rng.randrange(5))
        for position in range(400)
    ]
    totals = Counter()
    running_totals = Counter()
    previous_positions = {}
    expected = []
    for name, _, amount in rows:
        totals[name] += amount
    for name, position, amount in rows:
        running_totals[name] += amount
        expected.append(
            (position, running_totals[name], totals[name], previous_positions.get(name))
        )
        previous_positions[name] = position
    df = stored(either_session, rows, "name string, place int, n int")
    result_df = with_running_totals(df, ["name"], ["place"], ["n"], rising=["place"])
    assert_same_rows(
        result_df.select("place", "n_through", "n_total", "place_before").collect(),
        expected,
    )


def test_row_number_distributes_large_group_across_partitions(strained):
    numbered_df = with_row_number(strained.range(4000), [], [F.desc("id")])
    assert numbered_df.filter("position <> 4000 - id OR group_size <> 4000").isEmpty()
    assert get_max_partition_fraction(numbered_df) < 0.6


def test_row_number_matches_brute_force_with_ties_and_null_group(either_session):
    rng = Random(4)
    rows = [(rng.choice(["a", "a", "b", None]), rng.randrange(60)) for _ in range(400)]
    group_sizes = Counter(name for name, _ in rows)
    row_numbers = Counter()
    expected = []
    for name, value in sorted(rows, key=lambda row: -row[1]):
        row_numbers[name] += 1
        expected.append((name, value, row_numbers[name], group_sizes[name]))
    df = stored(either_session, rows, "name string, value int")
    assert_same_rows(
        with_row_number(df, ["name"], [F.desc("value")]).collect(), expected
    )


def test_describe_matches_numpy(either_session):
    rng = np.random.default_rng(5)
    columns = {
        "smooth": rng.lognormal(size=501),
        "tied": rng.choice([-1.0, 0.0, 0.0, 9.0], 501),
    }
    columns["crowded"] = 1e6 + rng.random(501)
    rows = [(*values, None) for values in zip(*columns.values())] + [(None,) * 4]
    df = stored(
        either_session,
        rows,
        "smooth double, tied double, crowded double, absent double",
    )
    expected = [
        (
            name,
            501,
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, values in columns.items()
    ]
    assert_same_rows(
        statistics.describe(df, df.columns).collect(),
        [*expected, ("absent", 0, *[None] * 7)],
    )


@pytest.mark.parametrize(
    "values", [[5.0, 5.0], [-1e9, 3.0], [-0.001, 0.0, 0.001, 7.0, 70.0, 7e300]]
)
def test_quartiles_interpolate_between_widely_spaced_values(spark, values):
    summary_df = statistics.describe(
        stored(spark, [(value,) for value in values], "x double"), ["x"]
    )
    assert_same_rows(
        summary_df.select("p25", "p50", "p75").collect(),
        [np.quantile(values, [0.25, 0.5, 0.75])],
    )


@pytest.mark.parametrize(
    "values", [[0.0, 0.1, 0.3, 0.7, 1.0, 1.0], [4.0, 4.0]], ids=["on_edges", "constant"]
)
def test_histogram_matches_numpy(spark, values):
    df = create_literal_df(
        spark, [(value,) for value in [*values, None]], "value double"
    )
    counts, edges = np.histogram(values, 10)
    expected = zip(range(10), edges[:-1].tolist(), edges[1:].tolist(), counts.tolist())
    assert_same_rows(statistics.histogram(df, F.col("value"), 10).collect(), expected)


def test_correlation_is_null_for_column_constant_on_pairwise_complete_rows(spark):
    rows = [(1.0, 0.1, 3.0), (2.0, 0.1, 1.0), (4.0, 0.1, 0.0), (None, 7.0, 5.0)]
    matrix_df = statistics.correlation_matrix(
        stored(spark, rows, "a double, b double, c double"), "abc"
    )
    stats_by_pair = {
        row.column_a + row.column_b: (row.n_pairs, row.correlation)
        for row in matrix_df.collect()
    }
    assert stats_by_pair["ab"] == stats_by_pair["ba"] == (3, None)
    assert stats_by_pair["bb"] == (4, 1.0)
    assert stats_by_pair["ac"] == (
        3,
        pytest.approx(np.corrcoef([1, 2, 4], [3, 1, 0])[0, 1]),
    )


def test_correlation_matches_numpy_with_mixed_null_patterns(spark):
    rng = np.random.default_rng(6)
    values = 1e6 + rng.normal(size=(600, 4)).cumsum(axis=1)
    is_present = rng.random(values.shape) < np.where(values[:, :1] > 1e6, 0.9, 0.5)
    df = stored(
        spark,
        np.where(is_present, values, None).tolist(),
        "a double, b double, c double, d double",
    )
    expected = []
    for i, j in np.ndindex(4, 4):
        complete_rows = values[is_present[:, i] & is_present[:, j]]
        expected.append(
            (
                "abcd"[i],
                "abcd"[j],
                len(complete_rows),
                np.corrcoef(complete_rows.T)[i, j],
            )
        )
    assert_same_rows(statistics.correlation_matrix(df, "abcd").collect(), expected)


def test_wasserstein_by_group_matches_area_between_cdfs(either_session):
    rng = np.random.default_rng(8)
    baseline = rng.integers(0, 20, 200).astype(float)
    groups = {
        "same": baseline,
        "below": baseline - 100,
        "above": baseline[:7] + 100,
        "one": np.array([3.0]),
    }
    groups["between"] = rng.normal(10, 8, 90).round(1)
    reference_df = stored(either_session, [(value,) for value in baseline], "x double")
    current_df = stored(
        either_session,
        [(name, value) for name in groups for value in groups[name]],
        "g string, x double",
    )
    scores_df = distances.wasserstein_by_group(
        distances.count_values(distances.unpivot_columns(reference_df, ["x"], [])),
        distances.count_values(
            distances.unpivot_columns(current_df, ["x"], [], ["g"]), ["g"]
        ),
        "g",
    )
    expected = [
        (
            name,
            "x",
            len(values),
            compute_wasserstein_distance(baseline, values) / baseline.std(),
        )
        for name, values in groups.items()
    ]
    assert_same_rows(scores_df.collect(), expected)


def test_quotas_sum_to_sample_size_and_are_proportional_within_one_row():
    assert allocate_proportional_quotas({"a": 5, "b": 5, "c": 90}, 10) in (
        {"a": 1, "b": 0, "c": 9},
        {"a": 0, "b": 1, "c": 9},
    )
    assert allocate_proportional_quotas({"a": 2, None: 3}, 10) == {"a": 2, None: 3}


def test_stratified_sample_preserves_proportions_of_strata_and_duplicates(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS value", "int(id % 3 = 1 AND id % 4 = 0) AS late"
    )
    sample = stratified_sample(df, "late", 1200, seed=1).collect()
    assert Counter(row.late for row in sample) == {0: 1100, 1: 100}
    (top_value, top_count), (_, second_count) = Counter(
        row.value for row in sample
    ).most_common(2)
    assert (top_value, second_count) == (-1, 1)
    assert top_count / 1200 == pytest.approx(1 / 3, abs=0.025)
    assert_same_rows(
        stratified_sample(df.orderBy(F.desc("value")), "late", 1200, seed=1).collect(),
        sample,
    )
