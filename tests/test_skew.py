"""Check that skew handling for hot keys and spatial hotspots matches the naive result.

Skew thresholds are set low so that a few hundred rows trigger these code paths.
"""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import cases, history, nearest, photos, zones
from fleetlens.operators.components import with_component
from fleetlens.operators.joins import join_skewed
from fleetlens.operators.lake import find_new_messages
from fleetlens.plans.flights import NEAREST_DRONE_TO_ALERT_SQL
from fleetlens.plans.violations import VIOLATION_CASES_SQL
from fleetlens.sources.dataset import read_table
from fleetlens.sources.scratch import materialize
from tests.building import (
    METRES_PER_DEGREE,
    START_EPOCH_SECONDS,
    make_dataframe,
    lake,
    write_lake_dataset,
    make_message,
    values,
)
from tests.comparing import assert_matches_sql, assert_same_rows


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def make_message_at(north_m: float, east_m: float, **fields) -> dict:
    """Build a message at an offset in metres from where the equator meets the antimeridian."""
    longitude = east_m / METRES_PER_DEGREE % 360 - 180
    return make_message(
        drone_latitude=north_m / METRES_PER_DEGREE, drone_longitude=longitude, **fields
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 60 + ["warm"] * 11 + ["rare", "unknown", None, None]
    skewed_df = make_dataframe(spark, "id BIGINT, key STRING", list(enumerate(keys)))
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        ("warm", 3),
        ("rare", 4),
        ("unused", 5),
        (None, 6),
    ]
    lookup_df = make_dataframe(spark, "key STRING, value BIGINT", lookup_rows)
    salted_df = join_skewed(skewed_df, lookup_df, "key", "id", how, rows_per_task=10)
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", how).collect())


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(8000).withColumn("key", F.lit(1))
    joined_df = join_skewed(
        skewed_df, session.range(3).toDF("key"), "key", "id", rows_per_task=100
    )
    partition_counts = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_counts) < 2400


@pytest.mark.parametrize("edges_per_task", [100, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(5)
    nodes = rng.sample(range(-(10**12), 10**12), 700)
    chain_nodes = nodes[:250]
    star_nodes = nodes[250:450]
    random_nodes = nodes[450:]
    edges = [
        *itertools.pairwise(chain_nodes),
        *((leaf, star_nodes[0]) for leaf in star_nodes),
    ]
    edges += [tuple(rng.choices(random_nodes, k=2)) for _ in range(120)]
    labelled_df = with_component(
        make_dataframe(spark, "node BIGINT", [(node,) for node in nodes]),
        make_dataframe(spark, "a BIGINT, b BIGINT", edges),
        edges_per_task,
    )
    components = labelled_df.groupBy("component").agg(F.collect_list("node")).collect()
    assert {
        frozenset(members) for _, members in components
    } == find_connected_components(nodes, edges)
    assert labelled_df.count() == len(nodes)


def one_edit_apart(left: str, right: str) -> bool:
    longer, shorter = sorted((left, right), key=len, reverse=True)
    if list(filter(str.isdigit, left)) != list(filter(str.isdigit, right)):
        return False
    suffix_offset = 1 - (len(longer) - len(shorter))
    return suffix_offset >= 0 and any(
        longer[:i] == shorter[:i] and longer[i + 1 :] == shorter[i + suffix_offset :]
        for i in range(len(longer))
    )


@pytest.mark.parametrize("segment_length", [1, 3, 64])
def test_one_edit_edges_yield_same_components_as_brute_force(spark, segment_length):
    rng = random.Random(6)
    words = sorted(
        {"".join(rng.choices("aab😀12", k=rng.randint(1, 8))) for _ in range(500)}
    )
    addresses_df = make_dataframe(
        spark, "node BIGINT, address STRING", list(enumerate(words))
    )
    edges = history.build_one_edit_edges(addresses_df, segment_length).collect()
    edges = [(words[src], words[dst]) for src, dst in edges]
    reference_edges = [
        pair for pair in itertools.combinations(words, 2) if one_edit_apart(*pair)
    ]
    assert find_connected_components(words, edges) == find_connected_components(
        words, reference_edges
    )


def test_case_clustering_finds_links_missed_by_representative_points(spark, tmp_path):
    rng, sightings = random.Random(8), []
    for row, column in itertools.product(range(-3, 3), repeat=2):
        for _ in range(10):
            north = row * 38 + rng.uniform(0, 10)
            east = column * 38 + rng.uniform(0, 10)
            time = START_EPOCH_SECONDS + rng.choice((0, 900, 1799, 1800, 2000, 3600))
            sightings.append(
                make_message_at(north, east, time=time, violation_code=1, drone_id=row)
            )
    sightings += [
        make_message_at(300, 0, time=START_EPOCH_SECONDS + second, violation_code=1)
        for second in range(50)
    ]
    sightings += [
        make_message_at(329, 0, time=START_EPOCH_SECONDS + 1849, violation_code=1)
    ] * 3
    result_df = cases.violation_cases(
        lake(spark, sightings), cases.LinkageCriteria(witnesses=2)
    )
    assert 5 < result_df.select("case_id").distinct().count() < 37
    assert_matches_sql(
        result_df, VIOLATION_CASES_SQL, write_lake_dataset(tmp_path, sightings)
    )


def test_nearest_drone_matches_sql_in_and_around_hotspot(spark, tmp_path):
    rng, messages = random.Random(9), []
    for drone_id in range(120):
        spread = (0, 0, 3, 100, 5000)[drone_id % 5]
        for time in rng.sample(
            range(START_EPOCH_SECONDS, START_EPOCH_SECONDS + 400, 20), 3
        ):
            fields = {
                "battery": rng.choice((0, 50, 50)),
                "violation_code": rng.choice((4, None)),
            }
            north, east = (rng.uniform(-spread, spread) for _ in range(2))
            messages.append(
                make_message_at(north, east, drone_id=drone_id, time=time, **fields)
            )
    messages += rng.choices(messages, k=40)
    result_df = nearest.find_nearest_drone_to_alert(lake(spark, messages), crowd=8)
    assert_matches_sql(
        result_df, NEAREST_DRONE_TO_ALERT_SQL, write_lake_dataset(tmp_path, messages)
    )


def test_nearest_drone_avoids_pairwise_join_for_hot_ids(spark):
    """Two IDs alternate alerts from one location. A pairwise join would take many minutes."""
    message_count = 60_000
    messages = [
        make_message_at(
            0,
            5,
            drone_id=1000 + offset % 2,
            time=START_EPOCH_SECONDS + offset / 1024,
            violation_code=4,
        )
        for offset in range(message_count)
    ]
    result_df = nearest.find_nearest_drone_to_alert(lake(spark, messages))
    expected = [
        (offset, offset - 1 if offset else None) for offset in range(message_count)
    ]
    assert sorted(result_df.select("msg_offset", "helper_offset").collect()) == expected


@pytest.mark.parametrize("crowd, keys", [(256, "cell"), (8, "cell, _shard")])
def test_alert_cells_use_sort_merge_join_instead_of_broadcast(
    spark, tmp_path, capsys, monkeypatch, crowd, keys
):
    def materialize_and_explain(df):
        materialized_df = materialize(df)
        df.explain()
        return materialized_df

    monkeypatch.setattr(nearest, "materialize", materialize_and_explain)
    messages = [
        make_message_at(
            300 * row,
            300 * column,
            drone_id=8 * row + column,
            violation_code=None if row else 4,
        )
        for row, column in itertools.product(range(8), repeat=2)
    ]
    data_dir = write_lake_dataset(tmp_path, messages)
    telemetry_df = read_table(spark, data_dir, "telemetry_lake")
    result_df = materialize_and_explain(
        nearest.find_nearest_drone_to_alert(telemetry_df, crowd=crowd)
    )
    plans = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert set(re.findall(rf"(\w+Join) \[{keys}\], .*, Inner", plans)) == {
        "SortMergeJoin"
    }
    assert_matches_sql(result_df, NEAREST_DRONE_TO_ALERT_SQL, data_dir)


def test_dock_candidate_pruning_matches_full_greedy_search(spark):
    rng, dock_count, radius = random.Random(10), 4, 1
    cells = [(rng.randrange(100, 130), rng.randrange(100, 130)) for _ in range(900)]
    messages = [
        make_message(
            drone_latitude=(y + 0.5) / 1000,
            drone_longitude=(x + 0.5) / 1000,
            violation_code=1,
        )
        for y, x in cells
    ]

    def get_uncovered_after(site: tuple[int, int]) -> list[tuple[int, int]]:
        return [
            (y, x)
            for y, x in uncovered
            if max(abs(y - site[0]), abs(x - site[1])) > radius
        ]

    expected, uncovered = [], cells
    for dock in range(1, dock_count + 1):
        site = min(set(cells), key=lambda site: (len(get_uncovered_after(site)), site))
        marginal_gain, uncovered = len(uncovered) - len(
            get_uncovered_after(site)
        ), get_uncovered_after(site)
        expected.append((dock, *site, marginal_gain, len(cells) - len(uncovered)))
    assert_same_rows(
        zones.select_dock_sites(lake(spark, messages), dock_count, radius), expected
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_find_new_messages_with_and_without_broadcast(spark, max_broadcast):
    existing = [
        make_message(),
        make_message(image=1),
        make_message(time=-1),
        make_message(battery=-0.0),
    ]
    new = [make_message(battery=79), make_message(image=2), make_message(time=-2)]
    incoming_df = lake(spark, new + new + existing[:3] + [make_message(battery=0.0)])
    result_df = find_new_messages(incoming_df, lake(spark, existing * 2), max_broadcast)
    assert_same_rows(
        result_df, [(offset, *values(message)) for offset, message in enumerate(new)]
    )


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_attach_photos_with_and_without_broadcast(spark, max_broadcast):
    images = [7, 7, 8, 9, 7.5, None]
    files_df = make_dataframe(
        spark,
        schemas.BINARY_FILES_SCHEMA,
        [("7.jpg", b"x"), ("8.jpg", b""), ("09.jpg", b"y")],
    )
    messages_df = lake(spark, [make_message(image=image) for image in images])
    result_df = photos.attach_photos(messages_df, files_df, max_broadcast).select(
        "msg_offset", "photo"
    )
    assert_same_rows(result_df, enumerate([b"x", b"x", b"", None, None, None]))


def test_join_first_photo_within_handles_hot_key(spark):
    rng, us_per_second = random.Random(11), 1_000_000

    def make_arrivals(count: int) -> list[tuple]:
        times = [
            rng.randrange(-40, 40) * 5 * us_per_second + rng.choice((-1, 0, 1))
            for _ in range(count)
        ]
        return [
            (offset, rng.choice("aaab"), time, 1) for offset, time in enumerate(times)
        ]

    message_rows = make_arrivals(300)
    photo_rows = make_arrivals(40)
    schema = "msg_offset BIGINT, msg_key STRING, arrived_us BIGINT, size_bytes BIGINT"
    result_df = photos.join_first_photo_within(
        make_dataframe(spark, schema, message_rows),
        make_dataframe(spark, schema, photo_rows),
        10,
    )
    expected = []
    for offset, key, time, _ in message_rows:
        matching_offsets = [
            row[0]
            for row in photo_rows
            if row[1] == key and abs(row[2] - time) <= 10 * us_per_second
        ]
        expected.append((offset, min(matching_offsets, default=None)))
    assert_same_rows(result_df.select("msg_offset", "photo.msg_offset"), expected)
