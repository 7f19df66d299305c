"""Tests that skew-safe query plans return the same rows as their naive equivalents."""

import random
import time
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, desc, lit, pmod, xxhash64

from hitloom.functions.addresses import encode_ip_key
from hitloom.operators.replays.recordings import for_each_recording
from hitloom.operators.traffic import queries as traffic
from hitloom.plans.draws import prefilter_sample_candidates, rank_by_draw
from hitloom.plans.groups import (
    DISTRIBUTED_SCAN,
    SINGLE_TASK_SCAN,
    MAX_GROUP_ROWS,
    SkewAwareGroups,
)
from hitloom.plans.joins import skew_safe_join, prefilter_by_keys
from hitloom.plans.measures import measure, measure_stacked
from hitloom.plans.quantiles import percentile, compute_value_positions
from hitloom.plans.ranges import RangeIndex
from hitloom.plans.ranking import Pages, paginate, top_k
from hitloom.plans.rules import RuleMatcher
from hitloom.plans.scans import (
    BEFORE_CURRENT_ROW,
    THROUGH_CURRENT_ROW,
    WHOLE_PARTITION,
    RunningAggregate,
    range_scan,
    window_scan,
)
from hitloom.sources.schemas import EVENTS, REPLAYS, RULES
from tests.support import (
    assert_same_rows,
    event,
    frame,
    get_physical_plan,
    records,
    settings,
    values,
)

parametrize_walks = pytest.mark.parametrize(
    "walk", [SINGLE_TASK_SCAN, DISTRIBUTED_SCAN], ids=["one task", "many tasks"]
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows on one hot key, and duplicate and null values."""
    rng = random.Random(3)
    rows = [
        {
            "key": "hot" if number % 2 else f"k{rng.randrange(30)}",
            "number": number,
            "value": rng.choice([None, rng.randrange(-20, 200), rng.randrange(200)]),
            "draw": rng.choice([0.0, 1.0, rng.random(), rng.random()]),
        }
        for number in range(400)
    ]
    return frame(spark, "key string, number bigint, value bigint, draw double", rows)


def group_by_key(df, sort_key):
    sorted_rows = sorted(records(df), key=lambda row: (row["key"], sort_key(row)))
    return [
        (key, list(group))
        for key, group in groupby(sorted_rows, lambda row: row["key"])
    ]


def test_range_scan_matches_window_scan(skewed):
    frames = {
        "before": BEFORE_CURRENT_ROW,
        "through": THROUGH_CURRENT_ROW,
        "whole": WHOLE_PARTITION,
    }
    columns = {
        f"{aggregate}_{name}": RunningAggregate(aggregate, "value", window_frame)
        for aggregate in ("sum", "min", "max", "last")
        for name, window_frame in frames.items()
    }
    args = (skewed, ["key"], [desc("number")])
    assert_same_rows(range_scan(*args, **columns), window_scan(*args, **columns))


@parametrize_walks
def test_new_anchor_starts_at_first_tick_after_previous_anchor_expires(skewed, walk):
    ticks = skewed.dropna().selectExpr(
        "key", "number", "value AS tick", "value + 15 AS reach"
    )
    expected = []
    for _, group in group_by_key(ticks, lambda row: row["tick"]):
        anchors = accumulate(
            group, lambda prev, row: row if row["tick"] > prev["reach"] else prev
        )
        expected += [
            row | {"anchor": a["tick"]} for row, a in zip(group, anchors, strict=True)
        ]
    assert_same_rows(walk.anchors(ticks, ["key"]), expected)


def test_anchor_scan_runs_in_roughly_linear_time(spark):
    ticks = spark.range(400_000).selectExpr("0 AS key", "id AS tick", "id + 1 AS reach")
    start_time = time.monotonic()
    assert (
        SINGLE_TASK_SCAN.anchors(ticks, ["key"])
        .where("anchor = tick - tick % 2")
        .count()
        == 400_000
    )
    # An implementation that copies the anchor list at every step takes over ten minutes.
    assert time.monotonic() - start_time < 90


@parametrize_walks
def test_percentiles_interpolate(skewed, walk):
    result_df = (
        compute_value_positions(skewed, ["key"], walk)
        .groupBy("key")
        .agg(percentile(95).alias("p95"))
    )
    expected = [
        {"key": key, "p95": float(np.percentile([row["value"] for row in group], 95))}
        for key, group in group_by_key(skewed.dropna(), lambda row: row["value"])
    ]
    assert_same_rows(result_df.dropna(), expected)


def test_sampling_stops_at_quota(skewed):
    df = skewed.withColumns({"weight": col("number") % 4 + 1, "quota": lit(200)})
    expected = []
    for _, group in group_by_key(df, lambda row: (-row["draw"], row["number"])):
        running_totals = accumulate(row["weight"] for row in group)
        for rank, (row, total) in enumerate(zip(group, running_totals, strict=True), 1):
            expected.append(row | {"rank": rank, "before": total - row["weight"]})
    sampled_df = rank_by_draw(df, ["key"], ["number"], col("weight"), "quota")
    assert_same_rows(sampled_df, [row for row in expected if row["before"] < 200])


@pytest.mark.parametrize("density", [1, 200], ids=["well estimated", "far too narrow"])
def test_prefiltering_candidates_does_not_change_sample(spark, density):
    pool = spark.range(6000).selectExpr("id % 2 AS kind", "id", "id % 3 + 1 AS size")
    quotas = [(0, "few", 1), (0, "some", 90), (1, "more than there are", 9000)]
    groups = spark.createDataFrame(quotas, "kind long, name string, quota int")
    draw = pmod(xxhash64("name", "id"), lit(10**9)) / 10**9
    size = col("size")
    filtered_df = prefilter_sample_candidates(
        pool, groups, ["kind"], ["name"], draw, "quota", size, density
    )
    assert filtered_df.where("kind = 0").count() < 600
    full_df = pool.join(groups, "kind").withColumn("draw", draw)
    assert_same_rows(
        *(
            rank_by_draw(df, ["name"], ["id"], size, "quota")
            for df in (filtered_df, full_df)
        )
    )


def test_only_oversized_groups_use_distributed_scan_regardless_of_group_count(
    spark, skewed
):
    def get_distributed_keys(df):
        def tag_strategy(subset_df, strategy):
            return subset_df.withColumn("spread", lit(strategy is DISTRIBUTED_SCAN))

        tagged_df = SkewAwareGroups(df, ["key"]).apply(df, tag_strategy)
        assert tagged_df.count() == df.count()
        return set(values(tagged_df.where("spread"), "key"))

    assert get_distributed_keys(skewed) == set()
    with settings(spark, {MAX_GROUP_ROWS: 100}):
        assert get_distributed_keys(skewed) == {"hot"}
    with settings(spark, {MAX_GROUP_ROWS: 1}):
        many_groups_df = spark.range(70_000).selectExpr("id % 40000 AS key")
        assert get_distributed_keys(many_groups_df) == set(range(30_000))


def test_recording_skew_is_detected_by_elements_or_bytes_not_declared_count(spark):
    events_by_visit = {"many": ["1"] * 500, "large": ["x" * 300_000], "small": ["1"]}
    rows = [
        {"website_id": "site", "visit_id": visit_id, "events": events, "event_count": 1}
        for visit_id, events in events_by_visit.items()
    ]
    with settings(spark, {MAX_GROUP_ROWS: 1000}):
        distributed_df = for_each_recording(
            frame(spark, REPLAYS, rows),
            lambda df, strategy: df.where(lit(strategy is DISTRIBUTED_SCAN)),
        )
    assert set(values(distributed_df, "visit_id")) == {"many", "large"}


def test_join_to_aggregate_splits_skewed_partition(spark):
    df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha1(id || '')"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 40,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew_safe_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_key_prefilter_broadcasts_and_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(200_000)
    filtered_df = prefilter_by_keys(df, df.where("id % 100 = 0"), ["id"])
    retained_ids = values(filtered_df, "id")
    assert set(range(0, 200_000, 100)) <= set(retained_ids) and len(retained_ids) < 2020
    assert "BroadcastHashJoin" in get_physical_plan(filtered_df)


@pytest.mark.parametrize(
    "name", ["visitor_metrics", "entry_exit_pages", "breakdown_report"]
)
def test_ranking_is_lazy_and_plans_one_scan(spark, sample, name):
    spark.sparkContext.setJobGroup(name, "building only")
    ranking = getattr(traffic, name)(spark, sample)
    assert spark.sparkContext.statusTracker().getJobIdsForGroup(name) == []
    assert get_physical_plan(ranking).count(") Scan parquet") == 1


def test_page_metrics_scans_once_and_does_not_shuffle_session_id_after_unpivot(
    spark, sample
):
    plan = get_physical_plan(traffic.page_metrics(spark, sample))
    exchanges = [node for node in plan.split("\n\n") if ") Exchange" in node]
    assert plan.count(") Scan parquet") == 1 and "session_id" in exchanges[0]
    assert not any("dimension" in node and "session_id" in node for node in exchanges)


@pytest.mark.usefixtures("any_group_size")
def test_measure_counts_visit_shared_across_sessions_once(spark):
    rows = [
        event(f"10:0{n}", "busy", f"/{n % 2}", visit_id=f"v{n % 3}") for n in range(8)
    ]
    rows += [event("10:00", session, "/0", visit_id="v0") for session in "abc"]
    events = frame(spark, EVENTS, [*rows, event("11:00", "d", "/1")])
    metrics = measure(events, ["website_id", "url_path"])
    assert values(metrics, "url_path", "visitors", "visits") == [
        ("/0", 4, 3),
        ("/1", 2, 4),
    ]
    assert_same_rows(
        measure_stacked(events, lambda df: df, metrics.columns[:2]), metrics
    )


def test_top_k_with_large_offset_and_pagination_with_capped_total(spark):
    df = spark.range(3000).withColumn("key", lit("all"))
    ranked_df = top_k(df, ["key"], ["id"], 2, offset=2500)
    assert values(ranked_df, "rank", "id") == [(2501, 2500), (2502, 2501)]
    page = paginate(df, ["key"], ["id"], Pages(first=3, size=2, max_total=1000))
    assert values(page, "id", "page", "total") == [(4, 3, 1000), (5, 3, 1000)]
    assert all(values(page, "is_capped"))


def test_large_rule_table_uses_join_and_matches_inlined_rules(spark):
    specs = [
        *[("os", "Phone OS", "phone"), ("os", "os", "other"), ("os", "É", None)],
        *[
            ("block", pattern, None)
            for pattern in ("10.0.0.0/9", "::/127", "bad/8", "1.1.1.1/40")
        ],
    ]
    columns = ("rule_id", "kind", "pattern", "label")
    rules = [
        dict(zip(columns, (n, *rule), strict=True)) for n, rule in enumerate(specs)
    ]
    rules = frame(spark, RULES, rules)
    texts = [
        "a PHONE os",
        "cosmos",
        "café",
        "",
        None,
        "10.127.0.1",
        "10.128.0.0",
        "::1",
        "bad/8",
    ]
    df = frame(spark, "ip string", [{"ip": text} for text in texts])
    df = df.withColumn("ip_key", encode_ip_key(col("ip")))

    def apply_rules(matcher):
        return matcher.with_match(
            matcher.with_listed(df, "block", "listed"), "os", col("ip"), "rule"
        )

    inlined_df = apply_rules(RuleMatcher(rules))
    assert values(inlined_df.where("listed"), "ip") == ["10.127.0.1", "::1", "bad/8"]
    assert values(inlined_df.select("rule.rule_id").dropna(), "rule_id") == [0, 1, 2]
    assert_same_rows(apply_rules(RuleMatcher(rules, max_inline=1)), inlined_df)
    within_limit_df = RuleMatcher(rules, max_inline=3).with_match(
        df, "os", col("ip"), "rule"
    )
    assert "Join" not in get_physical_plan(within_limit_df)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (10, False)])
def test_ranges_are_broadcast_only_below_limit(spark, limit, is_broadcast):
    bounds = [("400000000", "4FFFFFFFF", (2,)), ("40A000000", "40A0000FF", (1,))]
    ranges = spark.createDataFrame(
        bounds, "first_key string, last_key string, entry struct<id: int>"
    )
    keys = frame(
        spark,
        "key string",
        [{"key": k} for k in ("40A0000FF", "40A000100", "6" + "0" * 32)],
    )
    result_df = RangeIndex(ranges, limit).look_up(keys, "key")
    entries = result_df.select("key", "entry.id")
    assert values(entries, "key", "id") == [("40A0000FF", 1), ("40A000100", 2)]
    assert (
        "broadcast" in result_df._jdf.queryExecution().analyzed().toString()
    ) == is_broadcast


def test_range_lookup_parses_each_address_once(spark):
    schema = "first_key string, last_key string, entry struct<id: int>"
    ranges = spark.createDataFrame([("40A000000", "40A000001", (1,))], schema)
    keys = spark.range(3).select(
        encode_ip_key(concat(lit("10.0.0."), "id")).alias("key")
    )
    result_df = RangeIndex(ranges).look_up(keys, "key")
    assert (
        get_physical_plan(result_df).count("RLIKE")
        == get_physical_plan(keys).count("RLIKE")
        > 0
    )
    assert values(result_df, "key") == ["40A000000", "40A000001"]
