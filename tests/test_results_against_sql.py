"""Tests comparing each query that has a SQL equivalent against its reference SQL in DuckDB."""

from monthloom.commands import QUERIES
from monthloom.plans.demand import sql as demand_sql
from monthloom.plans.incidents import sql as incident_sql
from monthloom.plans.population import sql as population_sql
from monthloom.plans.trips import sql as trip_sql
from monthloom.plans.trips.cleaning import ATTRIBUTE_COLUMNS
from monthloom.streaming import sql as stream_sql
from tests.support import assert_matches_sql, parametrize_queries, collect_tuples


def _collect_sql_statements(suffix: str = "") -> dict[str, str]:
    return {
        query: getattr(module, query.upper() + suffix)
        for module in (trip_sql, incident_sql, population_sql, demand_sql, stream_sql)
        for query in QUERIES
        if hasattr(module, query.upper() + suffix)
    }


STATEMENTS = _collect_sql_statements()
STATEMENTS_WITHOUT_KEY = _collect_sql_statements("_WITHOUT_KEY")


@parametrize_queries(*STATEMENTS)
def test_result_matches_sql(result, query, data_dir):
    assert_matches_sql(result, STATEMENTS[query], data_dir)


@parametrize_queries(*STATEMENTS_WITHOUT_KEY)
def test_result_matches_sql_excluding_trip_key(result, query, data_dir):
    assert result["trip_key"].null_count == 0
    assert_matches_sql(
        result.drop_columns("trip_key"), STATEMENTS_WITHOUT_KEY[query], data_dir
    )


@parametrize_queries("trips_standardize")
def test_trip_keys_map_one_to_one_to_attribute_combinations(result):
    def count_distinct(*columns):
        return len(set(collect_tuples(result.select(columns))))

    assert (
        count_distinct("trip_key")
        == count_distinct(*ATTRIBUTE_COLUMNS)
        == count_distinct("trip_key", *ATTRIBUTE_COLUMNS)
    )


@parametrize_queries("trips_silver", "trips_star_build", "trips_duplicate_groups")
def test_trip_keys_are_unique(result):
    assert len(result["trip_key"].unique()) == result.num_rows
