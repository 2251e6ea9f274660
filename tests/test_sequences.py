"""Tests comparing windows over whole and block-partitioned groups with a Python reference."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lagwood.operators import running
from lagwood.operators.groups import SkewProfile, Groups, top_rows
from lagwood.operators.sequences import Sequences
from lagwood.session import get_parallelism
from tests.support import assert_rows, make_df

SCHEMA = "key string, step int, x double"


def _generate_rows(seed):
    rng = random.Random(seed)
    group_specs = {
        "long": (160, 0.3),
        "sparse": (90, 0.95),
        "blank": (20, 1),
        None: (25, 0.5),
        "short": (4, 0.3),
        "one": (1, 0),
    }
    rows = [
        (key, step, None if rng.random() < null_rate else float(rng.randrange(100)))
        for key, (size, null_rate) in group_specs.items()
        for step in range(size)
    ]
    return rng.sample(rows, len(rows))


def _reference_windows(rows):
    groups = defaultdict(list)
    for key, step, x in sorted(rows, key=lambda row: row[1]):
        groups[key].append((step, x))
    for key, group_rows in groups.items():
        values = [x for _, x in group_rows]
        first_non_null = next((x for x in values if x is not None), None)
        forward_filled = list(
            accumulate(values, lambda acc, x: acc if x is None else x)
        )
        backfilled = [first_non_null if x is None else x for x in forward_filled]
        for idx, (step, x) in enumerate(group_rows):
            preceding = [v for v in values[: idx + 1] if v is not None]
            following = [v for v in values[idx:] if v is not None]
            yield (
                key,
                step,
                x,
                idx,
                len(values),
                preceding[-1] if preceding else None,
                following[0] if following else None,
                first_non_null,
                max(preceding, default=None),
                *(forward_filled[idx - k] if idx >= k else None for k in range(8)),
                *(backfilled[idx - k] if idx >= k else None for k in range(2)),
            )


def _apply_all_windows(sequences):
    x = F.col("x")
    windowed = sequences.with_running(
        position=running.position(),
        size=running.group_size(),
        last=running.last_non_null(x),
        next=running.next_non_null("x"),
        first=running.first_non_null(x),
        greatest=running.running_max(x),
    )
    forward_filled = windowed.with_filled_lags(
        "x", [f"lag_{k}" for k in range(8)], backfill=False
    )
    return forward_filled.with_filled_lags("x", ["filled", "filled_1"], backfill=True)


@pytest.mark.parametrize("seed", [1, 2])
@pytest.mark.usefixtures("either_path")
def test_windows_match_python_reference(spark, seed):
    rows = _generate_rows(seed)
    sequences = Sequences.ordered(
        Groups.of(make_df(spark, rows, SCHEMA), ["key"]), "step"
    )
    assert_rows(_apply_all_windows(sequences).rows, _reference_windows(rows))


@pytest.mark.usefixtures("tiny_blocks")
def test_windows_span_blocks_emptied_by_filter(spark):
    rows = _generate_rows(3)
    selected_steps = (0, 1, 17, 40, 41, 42, 80, 120, 121, 159)
    sequences = Sequences.ordered(
        Groups.of(make_df(spark, rows, SCHEMA), ["key"]), "step"
    )
    actual = _apply_all_windows(
        sequences.where(F.col("step").isin(*selected_steps))
    ).rows
    assert_rows(
        actual, _reference_windows([row for row in rows if row[1] in selected_steps])
    )


@pytest.mark.usefixtures("either_path")
def test_table_without_partition_keys_is_one_sequence(spark):
    rows = [row for row in _generate_rows(4) if row[0] == "long"]
    sequences = Sequences.ordered(Groups.of(make_df(spark, rows, SCHEMA), []), "step")
    assert_rows(_apply_all_windows(sequences).rows, _reference_windows(rows))
    totals_df = sequences.with_totals(n=F.count("*")).select("n").distinct()
    assert_rows(totals_df, [(len(rows),)])


@pytest.mark.usefixtures("tiny_blocks")
def test_results_are_recomputed_correctly_after_shuffle_output_loss(spark):
    rows = _generate_rows(7)
    shuffled_df = make_df(spark, rows, SCHEMA).repartition(5)
    actual = _apply_all_windows(
        Sequences.ordered(Groups.of(shuffled_df, ["key"]), "step")
    ).rows
    actual.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(actual, _reference_windows(rows))


@pytest.mark.parametrize("crowds", [(1, 1), (400, 2), (2, 400)])
@pytest.mark.usefixtures("tiny_blocks")
def test_joined_pairs_are_numbered_in_balanced_blocks(spark, crowds):
    rng = random.Random(6)
    left, right = (
        list(
            enumerate(rng.sample([*rng.choices(range(700), k=900), *[50] * n], 900 + n))
        )
        for n in crowds
    )
    pairs = Sequences.matched(
        Groups.of(make_df(spark, left, "a int, step int"), []),
        make_df(spark, right, "b int, step int"),
        on="step",
        ids=("a", "b"),
    )
    expected = sorted(
        (step, a, b)
        for a, step in left
        for b, right_step in right
        if step == right_step
    )
    numbered = pairs.with_running(position=running.position())
    assert_rows(numbered.rows, [(*pair, idx) for idx, pair in enumerate(expected)])
    max_block_size = (
        pairs.heavy.groupBy("_block").count().agg(F.max("count")).first()[0]
    )
    assert max_block_size < len(expected) / 6


@pytest.mark.usefixtures("either_path")
def test_group_deduplication_totals_and_lookup_join(spark):
    rows = _generate_rows(5)
    groups = Groups.of(make_df(spark, rows + rows[:50], SCHEMA), ["key"]).distinct(
        "step"
    )
    lookup_df = make_df(
        spark,
        [("long", 1), (None, 2), ("one", 3), ("other", 4)],
        "key string, fact int",
    )
    grouped = (
        groups.with_totals(n=F.count("*"))
        .attach(lookup_df)
        .rows.groupBy("key", "n", "fact")
    )
    assert_rows(
        grouped.count(), [("long", 160, 1, 160), (None, 25, 2, 25), ("one", 1, 3, 1)]
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_skewed_sort_key_is_split_into_balanced_blocks(spark):
    skewed_df = spark.range(30_000).select(
        F.lit("a").alias("key"), F.lit(0).alias("step"), "id"
    )
    blocks_df = Sequences.ordered(Groups.of(skewed_df, ["key"]), "step", "id").heavy
    block_sizes = [
        row["count"] for row in blocks_df.groupBy("_block").count().collect()
    ]
    assert len(block_sizes) >= get_parallelism(spark)
    assert max(block_sizes) < 2 * 30_000 / len(block_sizes)


def test_group_with_one_third_of_rows_is_skewed(spark):
    df = spark.range(300_000).select(F.expr("least(id div 100, 2000)").alias("key"))
    profile = SkewProfile.take(df, ["key"])
    assert (len(profile.heavy_hashes), profile.heavy_rows, profile.light_rows) == (
        1,
        100_000,
        200_000,
    )


@pytest.mark.usefixtures("tiny_blocks")
def test_skewed_group_count_is_bounded(spark):
    df = spark.range(50_000).select(F.expr("id div 10").alias("key"))
    assert (
        0
        < len(SkewProfile.take(df, ["key"]).heavy_hashes)
        <= 2 * get_parallelism(spark)
    )


def test_top_rows_are_limited_before_shuffle(spark, capsys):
    df = spark.range(100).select(F.expr("id div 50").alias("key"), "id")
    top_df = top_rows(df, ["key"], [F.desc("id")], 2)
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out
    assert_rows(top_df, [(0, 49, 1), (0, 48, 2), (1, 99, 1), (1, 98, 2)])
