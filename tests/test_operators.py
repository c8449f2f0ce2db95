"""Tests comparing generic operators with brute force. Thresholds are lowered to also cover large-data code paths."""

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sleetmart.operators import components, counts, keys, nearest, proximity
from sleetmart.operators.checkpoints import (
    BROADCAST_LIMIT_SETTING,
    build_lookup,
    create_small_dataframe,
)
from sleetmart.operators.proximity import iter_patch_matches, with_preceding_events
from sleetmart.operators.rows import first_row_per_group, missing_to_null
from sleetmart.operators.runs import merge_intervals
from sleetmart.operators.spelling import suggest_spellings
from sleetmart.session import session_settings
from sleetmart.settings import OTTAWA


def haversine_km(origin, destination):
    lat_term, lon_term = (
        math.sin(math.radians(b - a) / 2) ** 2 for a, b in zip(origin, destination)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(origin[0]))
        * math.cos(math.radians(destination[0]))
        * lon_term
    )
    return 2 * 6371.0088 * math.asin(math.sqrt(haversine))


@pytest.mark.parametrize(
    "bucket_bits, collected, partitions", [(14, 4096, 1), (14, 4096, 7), (12, 8, 3)]
)
def test_keys_are_gapless_and_ordered(
    spark, monkeypatch, bucket_bits, collected, partitions
):
    monkeypatch.setattr(keys, "BUCKET_BITS", bucket_bits)
    monkeypatch.setattr(keys, "MAX_COLLECTED_BUCKETS", collected)
    rng = random.Random(1)
    positions = {
        -(2**63),
        2**63 - 1,
        *range(-50, 50),
        *(rng.getrandbits(bits) for bits in range(1, 63)),
    }
    rows = sorted(product((0, 1), positions))
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "source int, position long"
    ).repartition(partitions)
    keyed_df = keys.assign_keys(df, "key", "position", section=col("source"), start=10)
    assert sorted(keyed_df.collect()) == [
        (key, *row) for key, row in enumerate(rows, start=10)
    ]


@pytest.mark.parametrize(
    "k, limits",
    [
        (1, {}),
        (3, {}),
        (1, {"SHORT_LIST": 0}),
        (3, {"CROWD": 0}),
        (3, {"SHORT_LIST": 0, "SITES_PER_SHARD": 50}),
        (1, {"SITES_PER_SHARD": 50}),
    ],
)
def test_nearest_sites_match_brute_force(spark, monkeypatch, k, limits):
    for name, value in limits.items():
        monkeypatch.setattr(nearest, name, value)
    rng = random.Random(2)

    def sample_coord():
        if rng.random() < 0.2:
            return rng.uniform(-90, 90), rng.uniform(-180, 180)
        return rng.gauss(45.4, 0.2), rng.gauss(-75.7, 0.2)

    site_coords = [sample_coord() for _ in range(120)] + [
        (10.0, 179.99),
        (89.99, 0.0),
        (-30.0, 20.0),
        (-30.0, 21.0),
    ]
    hourly_sites = [(0, *coord) for coord in site_coords * 2] + [
        (1, *sample_coord()),
        (1, *sample_coord()),
        (1, None, 3.0),
    ]
    sites = [
        (site_id, *site)
        for site_id, site in enumerate(rng.sample(hourly_sites, len(hourly_sites)))
    ]
    edge_cases = [
        (10.0, -179.99),
        (90.0, 180.0),
        (0.0, 0.0),
        (-30.0, 20.5),
        (None, 1.0),
        (1.0, None),
        site_coords[0],
    ]
    hourly_points = list(
        product((0, 1, 2, None), [sample_coord() for _ in range(150)] + edge_cases)
    )
    points = [
        (number, hour, *point) for number, (hour, point) in enumerate(hourly_points)
    ]

    schema = "number long, hour int, latitude double, longitude double"
    index = nearest.SiteIndex(
        create_small_dataframe(spark, sites, schema),
        order="number",
        on=["hour"],
        max_sites=len(sites),
    )
    actual = index.neighbours(
        create_small_dataframe(spark, points, schema), k, len(points)
    ).collect()

    assert len(actual) == len(points)
    for row in actual:
        point = (row.latitude, row.longitude)
        candidates = [
            (site_id, coord)
            for site_id, hour, *coord in sites
            if hour == row.hour and None not in coord
        ]
        expected = sorted(
            (0 if None in point else haversine_km(point, coord), site_id)
            for site_id, coord in candidates
        )[:k]
        assert [site.number for site in row.neighbours or []] == [
            site_id for _, site_id in expected
        ]
        assert (row.neighbours is None) == (not expected)
        for site, (distance, _) in zip(row.neighbours or [], expected):
            assert site.distance_km == (
                None if None in point else pytest.approx(distance)
            )


def test_distance_checks_scale_subquadratically_with_cluster_size(spark):
    def count_distance_checks(num_events):
        coord_exprs = (
            "45.4 + rand(1) * 0.002 AS latitude",
            "-75.7 + rand(2) * 0.004 AS longitude",
        )
        events_df = spark.range(0, num_events, 1, 4).selectExpr(
            "id AS row_id", *coord_exprs, "id % 3600 AS second"
        )
        return sum(
            patch_match.distance_tests
            for patch_match in iter_patch_matches(events_df, 0.25, 3600, near=OTTAWA)
        )

    assert count_distance_checks(16_000) < 3.2**2 * count_distance_checks(4000)


@pytest.mark.parametrize("collected_buckets", [4096, 2])
def test_subset_keys_match_population_keys(spark, monkeypatch, collected_buckets):
    monkeypatch.setattr(keys, "MAX_COLLECTED_BUCKETS", collected_buckets)
    row_ids = sorted(
        {*random.Random(1).sample(range(-300, 300), 400), 63, 64, -1, 2**40} - {7}
    )
    subset_df = create_small_dataframe(
        spark, [(row_id,) for row_id in [*row_ids[::3], 63, 7, None]], "row_id bigint"
    )
    population_df = create_small_dataframe(
        spark, [(row_id,) for row_id in row_ids], "row_id bigint"
    )
    actual_df = keys.lookup_population_keys(subset_df, population_df, "key", "row_id")
    assert all(
        key == (row_ids.index(row_id) if row_id in row_ids else None)
        for row_id, key in actual_df.collect()
    )


@pytest.mark.parametrize("tested_spots", [16, 1])
def test_preceding_events_match_brute_force(spark, monkeypatch, tested_spots):
    monkeypatch.setattr(proximity, "MAX_TESTED_SPOTS", tested_spots)
    rng = random.Random(3)
    clusters = [
        (45.4, -75.7, 0.002),
        (45.5, -75.6, 0.00002),
        (45.3, -75.5, 0),
        (-45.4, 104.3, 0.002),
        (0, 180, 0.002),
    ]
    rows = [
        (
            rng.gauss(latitude, stddev),
            rng.gauss(longitude, stddev),
            rng.randrange(-90, 90) * 60,
        )
        for latitude, longitude, stddev in clusters
        for _ in range(120)
    ]
    events = [
        (row_id, *row)
        for row_id, row in enumerate(rng.sample(rows + rows[::7], len(rows)), start=-20)
    ]
    df = create_small_dataframe(
        spark, events, "row_id long, latitude double, longitude double, second long"
    )

    expected = []
    for row_id, *coord, event_time in events:
        preceding = [
            (event_time - other_time, other_id)
            for other_id, *other_coord, other_time in events
            if 0 < event_time - other_time <= 3600
            and haversine_km(coord, other_coord) <= 0.25
        ]
        if preceding:
            expected.append((row_id, len(preceding), min(preceding)[1]))
    actual = with_preceding_events(df, 0.25, 3600, near=OTTAWA).collect()
    assert (
        sorted(
            (row.row_id, row.forerunner_count, row.forerunner.row_id) for row in actual
        )
        == expected
    )


@pytest.mark.parametrize("edges_per_batch", [200_000, 40])
def test_connected_components_of_chains_stars_and_cycles(
    spark, monkeypatch, edges_per_batch
):
    monkeypatch.setattr(components, "EDGES_PER_BATCH", edges_per_batch)
    edges = [
        *((f"chain {i}", f"chain {i + 1}") for i in range(1500)),
        *((f"star {i}", "star hub") for i in range(800)),
        *((f"ring {i}", f"ring {(i + 1) % 9}") for i in range(18)),
        ("pair é", "pair e"),
        ("pair e", "pair é"),
        ("loop one", "loop one"),
    ]
    names = {name for edge in edges for name in edge} | {"alone one"}
    nodes_df = create_small_dataframe(spark, [(name,) for name in names], "node string")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        actual = components.with_component(
            nodes_df, create_small_dataframe(spark, edges, "one string, other string")
        ).collect()

    assert sorted(row.node for row in actual) == sorted(names)
    assert all(row.node.split()[0] == row.component.split()[0] for row in actual)
    assert len({row.component for row in actual}) == 6


def _is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_spelling_suggestions_match_brute_force(spark):
    rng = random.Random(4)
    suffixes = ["".join(rng.choices("AÉ 𝄞", k=rng.randrange(5))) for _ in range(150)]
    name_counts = {
        (city, prefix + suffix): rng.randrange(4)
        for city in "XY"
        for prefix in ("", "LONG " * 12)
        for suffix in suffixes
    }
    df = create_small_dataframe(
        spark,
        [(*key, count) for key, count in name_counts.items()],
        "city string, name string, uses long",
    )

    expected = []
    for (city, name), count in name_counts.items():
        candidates = [
            (-other_count, other_name)
            for (other_city, other_name), other_count in name_counts.items()
            if other_city == city
            and other_count > count
            and _is_one_edit_apart(name, other_name)
        ]
        if candidates:
            expected.append(
                (city, name, count, min(candidates)[1], -min(candidates)[0])
            )
    assert sorted(suggest_spellings(df, ["city"], "name", "uses").collect()) == sorted(
        expected
    )


def test_merged_intervals_match_brute_force(spark):
    rng = random.Random(5)
    max_gap = timedelta(minutes=10)
    starts = [
        datetime(1969, 12, 31) + timedelta(minutes=rng.randrange(3000))
        for _ in range(500)
    ]
    durations = [timedelta(minutes=minutes) for minutes in (0, 0, 0, 45)]
    rows = [
        (rng.choice("ab"), start, start + rng.choice(durations), 1) for start in starts
    ]

    merged = defaultdict(list)
    for key, first_at, last_at, _ in sorted(rows):
        if merged[key] and first_at - merged[key][-1][1] <= max_gap:
            merged_start, merged_end, size = merged[key].pop()
            merged[key].append((merged_start, max(merged_end, last_at), size + 1))
        else:
            merged[key].append((first_at, last_at, 1))
    df = create_small_dataframe(
        spark,
        rows,
        "key string, first_at timestamp_ntz, last_at timestamp_ntz, size long",
    )
    actual = merge_intervals(df, ["key"], max_gap.seconds, {"size": F.sum}).collect()
    assert sorted(actual) == [
        (key, *interval) for key in sorted(merged) for interval in merged[key]
    ]


def test_first_row_per_group_preserves_nulls(spark):
    rows = [("a", 2, 1.0), ("a", 1, math.nan), ("", 5, 2.0), (None, 4, 3.0)]
    df = missing_to_null(
        create_small_dataframe(spark, rows, "key string, row_id long, value double")
    )
    assert set(first_row_per_group(df, ["key"], "row_id").collect()) == {
        ("a", 1, None),
        (None, 4, 3.0),
    }


def test_rankings_break_ties_by_value_with_null_last(spark):
    names = ["b", "b", None, None, "a", "a", "c", "Z", "d", "d", "d"]
    counts_df = counts.count_by(
        create_small_dataframe(spark, [(name,) for name in names], "name string"),
        "name",
    )
    assert [row.name for row in counts.order_by_count_desc(counts_df).collect()] == [
        "d",
        "a",
        "b",
        None,
        "Z",
        "c",
    ]
    assert [row.name for row in counts.top_n(counts_df, 3).collect()] == ["d", "a", "b"]
    assert [row.name for row in counts.bottom_n(counts_df, 3).collect()] == [
        "Z",
        "c",
        "a",
    ]


@pytest.mark.parametrize(
    "value", ["repeat('x', {})", "sequence(1, {})", "array(struct(repeat('x', {})))"]
)
def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, value):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert build_lookup(
            spark.range(2).selectExpr(f"{value.format(10)} AS value")
        ).is_small
        assert not build_lookup(
            spark.range(2).selectExpr(f"{value.format(600)} AS value")
        ).is_small
