"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest

from monthloom import sizing
from monthloom.commands import QUERIES
from monthloom.operators.checks import foreign_key
from monthloom.plans.trips.cleaning import TripCleaner
from monthloom.session import create_literal_df
from monthloom.sources.inputs import Inputs
from monthloom.sources.table import Table
from tests.builders import FEB, JAN


@pytest.fixture
def plan_of(spark, data_dirs, capsys):
    """Return a function that captures a query's formatted physical plan on the sample tables."""

    def explain(query):
        QUERIES[query](spark, data_dirs["sample"]).explain("formatted")
        return capsys.readouterr().out

    return explain


def _count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_trip_standardization_does_not_shuffle(plan_of):
    plan = plan_of("trips_standardize")
    assert (
        _count_plan_nodes(plan, "Exchange") == 0
        and _count_plan_nodes(plan, "BroadcastHashJoin") == 5
    )


@pytest.mark.parametrize("clustered", [False, True])
def test_trip_classification_shuffles_once(spark, data_dirs, capsys, clustered):
    inputs = Inputs(spark, data_dirs["sample"])
    cleaner = TripCleaner.from_inputs(inputs)
    cleaner.classify(inputs["trips_raw"], clustered=clustered).explain("formatted")
    assert _count_plan_nodes(capsys.readouterr().out, "Exchange") == 1


def test_report_prunes_unused_columns_before_shuffle(plan_of):
    exchanges = re.findall(
        r"\) Exchange\nInput .*trip_key.*", plan_of("trips_payment_mix")
    )
    assert exchanges and not any("tolls_amount" in exchange for exchange in exchanges)


def test_foreign_key_check_aggregates_before_joining_large_parent(spark, capsys):
    tables = {
        "fact": spark.range(10**10).selectExpr("id % 3 AS k"),
        "parent": spark.range(10**9),
    }
    foreign_key("fact", "k", "parent", "id").violations(tables).explain()
    plan = capsys.readouterr().out
    assert (
        re.search(r"(?s)Join.*HashAggregate\(keys=\[k", plan) and "Generate" not in plan
    )


@pytest.mark.parametrize("query", ["trip_files_plan", "incident_resources_resolve"])
def test_load_planning_does_not_read_file_bytes(plan_of, query):
    assert "file_bytes" not in plan_of(query)


def test_geo_rollup_prunes_columns_and_parses_each_once(plan_of):
    plan = plan_of("incidents_geo_rollup")
    assert (
        "ReadSchema: struct<fecha:string,cod_parroquia:string,_source_period:date>"
        in plan
    )
    assert plan.count("regexp_replace") == 1


@pytest.mark.parametrize("query", ["trips_route_matrix", "zone_day_panel", "dim_fecha"])
def test_grids_and_matrices_avoid_cross_joins_and_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert not re.search("Cartesian|NestedLoop|Python|MapInArrow", plan)


def test_all_time_features_share_one_window(plan_of):
    assert _count_plan_nodes(plan_of("zone_day_panel"), "Window") == 1


def test_only_small_files_are_broadcast(spark, data_dirs, monkeypatch):
    zones_df = Inputs(spark, data_dirs["sample"])["taxi_zones"]
    assert sizing.broadcast_if_small(zones_df) is not zones_df
    monkeypatch.setattr(sizing, "BROADCAST_BELOW_BYTES", 100)
    assert sizing.broadcast_if_small(zones_df) is zones_df


def test_read_lists_only_requested_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), "period")
    table.overwrite(
        create_literal_df(spark, [(JAN, 1), (FEB, 2)], "period date, n int")
    )
    assert ["2025-02-01" in file for file in table.read([FEB]).inputFiles()] == [True]
