"""Tests for the query plan properties needed to scale to large and skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from dialgraph.algorithms.network import laid_out
from dialgraph.operators import calls, exposure, graph, keyed, risk, sketches
from dialgraph.queries.catalog import QUERIES
from dialgraph.schemas import CALL_KEY
from dialgraph.session import configured
from tests.support import data_dir, get_physical_plan

ROWS = 300_000

# Disable automatic broadcast joins and scale the size thresholds down to the test data.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


@pytest.fixture
def large(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield spark.range(ROWS, numPartitions=16)


def get_max_partition_size(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def make_skewed_edges(ids_df):
    """Build a skewed graph in which a single hub has a third of the edges."""
    edges = ids_df.selectExpr(
        "if(id % 3 = 0, 'hub', string(id div 7)) AS src",
        "string(id) AS dst",
        "id AS calltime_sum",
        "1 + id % 5 AS calltime_cnt",
    )
    return graph.get_contact_links(edges)


def test_merge_distributes_skewed_owner_across_partitions(large):
    records = large.selectExpr(
        "id div 50 AS dump_id",
        "id % 50 AS call_pos",
        "if(id div 50 % 3 = 0, 'dialler', string(id div 100)) AS user_mobile",
        "string(NULL) AS created_time",
        "string(id % 1000) AS call_other_number",
        "string(id) AS call_start_time",
    )
    assert get_max_partition_size(calls.merge_calls(records)) < ROWS / 20
    assert get_max_partition_size(calls.unique_calls(records)) < ROWS / 20
    assert "row_number(), 1, Partial" in get_physical_plan(
        calls.get_latest_calls(records)
    )
    count_df = calls.merge_calls(records).selectExpr("count(*)")
    count_df.collect()
    assert get_physical_plan(count_df).count("Range (") == 2


def test_hot_call_key_is_deduplicated_before_shuffle(large, monkeypatch):
    monkeypatch.setattr(calls, "GIANT_ROWS", ROWS // 2)
    constant_cols = (
        f"left(id + {ROWS * 10}, 1) AS {name}" for name in (*CALL_KEY, "created_time")
    )
    merged = calls.merge_calls(
        large.selectExpr("id AS dump_id", "0L AS call_pos", *constant_cols)
    )
    assert [row.dump_id for row in merged.collect()] == [ROWS - 1]
    assert "row_number(), 1, Partial" in get_physical_plan(merged)


@pytest.mark.parametrize(
    ("operator", "column", "joins_on_links"),
    [
        (exposure.exposure, "over_num", 1),
        (graph.biased_weights, "w2", 3),
        (exposure.two_step_exposure, "one_step + two_step", 4),
        (sketches.two_hop_overdue, "two_hop_overdue", 3),
    ],
)
def test_all_hub_joins_split_skewed_partitions(large, operator, column, joins_on_links):
    watchlist = large.selectExpr("string(id div 9) AS user_mobile").distinct()
    result = operator(make_skewed_edges(large), watchlist).selectExpr(f"max({column})")
    result.collect()
    assert get_physical_plan(result).count("skew=true") == joins_on_links


def test_hub_edges_are_cached_across_partitions(large, monkeypatch):
    monkeypatch.setattr(
        "dialgraph.algorithms.network.LINKS_PER_PARTITION", (10_000, 20_000)
    )
    with laid_out(make_skewed_edges(large)) as network:
        assert network.hubs == ["hub"]
        assert (
            get_max_partition_size(network.send(graph.compute_degrees(network.links)))
            < 25_000
        )


def test_oversized_adjacency_list_raises_and_paged_lists_are_complete(large):
    links = make_skewed_edges(large)
    degree = ROWS // 3
    with pytest.raises(keyed.ListTooLong, match="100,000 entries.*adjacency_pages"):
        graph.build_adjacency_lists(links, max_degree=degree - 1)
    max_size_df = graph.build_adjacency_lists(links, max_degree=degree).agg(
        F.max(F.size("neighbours"))
    )
    assert max_size_df.first()[0] == degree
    pages = (
        graph.build_paged_adjacency_lists(links)
        .filter("src = 'hub'")
        .select(F.size("neighbours"))
    )
    sizes = [size for (size,) in pages.collect()]
    assert sum(sizes) == degree and max(sizes) < 1200


def test_oversized_identity_group_raises_without_leaking_identity_code(spark):
    code = "1" * 18
    profiles = spark.range(50).selectExpr(
        f"'{code}' AS identity_code", "string(id % 10) AS n"
    )
    profiles = profiles.withColumnRenamed("n", "user_mobile")
    empty_watchlist = profiles.select("user_mobile").limit(0)
    with pytest.raises(
        keyed.ListTooLong, match="10 entries.*identity_holders"
    ) as exc_info:
        risk.find_shared_identities(profiles, empty_watchlist, max_numbers=9)
    assert code not in str(exc_info.value)
    assert (
        risk.find_shared_identities(profiles, empty_watchlist, max_numbers=10)
        .first()
        .number_cnt
        == 10
    )


def test_predicate_pushdown_and_column_pruning(spark):
    folder = data_dir("sf0.001")
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        reconciled_plan = get_physical_plan(QUERIES["reconciled_edges"](spark, folder))
        incoming_plan = get_physical_plan(
            QUERIES["incoming_edges"](spark, folder, "1370")
        )
    assert "StringStartsWith(call_other_number,1)" in reconciled_plan
    assert "call_address" not in reconciled_plan
    assert "EqualTo(dst,1370)" in incoming_plan
