"""Tests for table storage, scratch directories, inputs, and the CSV and Parquet readers."""

import csv
import io
import shutil
from itertools import count
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from monthloom.operators.incremental import replace_groups
from monthloom.plans.incidents.ingest import find_candidate_resources
from monthloom.plans.trips.warehouse import TripWarehouse
from monthloom.session import create_literal_df
from monthloom.sources.csv_files import split_on_record_boundaries, land_csv
from monthloom.sources.filesystem import Location
from monthloom.sources.inputs import Inputs
from monthloom.sources.landing import for_each_file
from monthloom.sources.parquet_files import land_parquet
from monthloom.sources.schemas import INPUT_SCHEMAS
from monthloom.sources.scratch import shared_folder, temporary_folder
from monthloom.sources.table import Table
from tests.brute_force import read_csv_file
from tests.builders import FEB, JAN, MAR, parquet_bytes, trip
from tests.support import Interrupted, assert_rows, collect_tuples


@pytest.fixture
def rows(spark):
    return lambda *values: create_literal_df(spark, values, "period date, n int")


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), "period")


def _reopen_table(table):
    return Table(table.spark, table.folder, table.period_column)


def test_replace_periods_overwrites_partitions_even_with_empty_input(
    spark, table, rows
):
    table.overwrite(rows((JAN, 1), (FEB, 2), (MAR, 3)))
    table.replace_periods(rows((JAN, 4)), [JAN, FEB])
    table.append(rows((JAN, 5)))
    assert_rows(table.read(), [(JAN, 4), (JAN, 5), (MAR, 3)])
    assert_rows(spark.read.parquet(table.folder), [(4, JAN), (5, JAN), (3, MAR)])
    assert_rows(table.read([FEB, MAR]), [(MAR, 3)])

    table.replace_periods(rows(), [JAN, MAR])
    assert table.read().isEmpty() and table.read().columns == ["period", "n"]
    assert table.unused_folders() == []


def test_overwrite_archives_data_from_previous_run(spark, table, rows):
    table.overwrite(rows((JAN, 1)))
    _reopen_table(table).overwrite(rows((FEB, 2)))
    (unused_folder,) = table.unused_folders()
    assert_rows(spark.read.parquet(f"{unused_folder}/old"), [(1, JAN)])
    with pytest.raises(PermissionError):
        Location(spark, unused_folder).remove()


@pytest.mark.parametrize("moves_done", range(8))
def test_interrupted_partition_swap_is_atomic(table, rows, monkeypatch, moves_done):
    table.overwrite(rows((JAN, 1), (FEB, 2)), step=1)
    original_move = Location.move_to
    move_counter = count()

    def move_or_fail(source, target):
        if table.folder in source.uri + target.uri and next(move_counter) == moves_done:
            raise Interrupted
        return original_move(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    with pytest.raises(Interrupted):
        table.replace_periods(rows((JAN, 3), (MAR, 4)), [JAN, FEB, MAR], step=2)
    reopened = _reopen_table(table)
    assert reopened.properties() == {"step": 2 if moves_done else 1}
    assert_rows(
        reopened.read(), [(JAN, 3), (MAR, 4)] if moves_done else [(JAN, 1), (FEB, 2)]
    )


def test_replace_groups_rewrites_only_affected_files(table, rows):
    table.overwrite(rows((JAN, 1), (FEB, 2)).coalesce(1))
    unaffected_files = set(table.read().inputFiles())
    table.append(rows((JAN, 2), (JAN, 2), (JAN, 3)).coalesce(1))
    replace_groups(table, rows((JAN, 2)), rows((JAN, 2)))
    assert_rows(table.read(), [(JAN, 1), (FEB, 2), (JAN, 2), (JAN, 3)])
    assert unaffected_files < set(table.read().inputFiles())


def test_single_partition_listing_is_processed_by_multiple_tasks(spark):
    ids_df = spark.range(40, numPartitions=1)
    listing_df = ids_df.selectExpr("string(id) AS name", "X'00' AS file_bytes")
    sizes_df = for_each_file(
        listing_df, lambda name, content: [{"size": content.size}], "size int"
    )
    assert len(set(collect_tuples(sizes_df.selectExpr("spark_partition_id()")))) > 1


def test_replace_periods_rejects_rows_outside_target_periods(table, rows):
    with pytest.raises(ValueError, match="2025-02-01"):
        table.replace_periods(rows((JAN, 1), (FEB, 2)), [JAN])
    assert not table.exists()


def test_failed_write_leaves_rows_and_properties_unchanged(table, rows):
    table.overwrite(rows((JAN, 1)), step=1)
    failing_df = table.read().selectExpr("period", "int(raise_error('lost')) AS n")
    with pytest.raises(Exception, match="lost"):
        table.replace_periods(failing_df, [JAN], step=2)
    assert_rows(table.read(), [(JAN, 1)])
    assert table.properties() == {"step": 1}


def test_warehouse_is_initialized_from_copy_of_inputs(spark, make_inputs):
    inputs = make_inputs(trips_raw=[trip(JAN), trip(FEB)])
    warehouse = TripWarehouse(spark).start_from(inputs)
    Path(inputs.path("trips_raw")).write_bytes(b"")
    assert_rows(warehouse.raw.read().select("_source_period"), [[JAN], [FEB]])


def test_schema_evolution_adds_column_without_rewriting_other_periods(table, rows):
    table.overwrite(rows((JAN, 1), (FEB, 2)))
    table.replace_periods(rows((FEB, 3)).selectExpr("*", "'new' AS added"), [FEB])
    assert_rows(table.read(), [(JAN, 1, None), (FEB, 3, "new")])


def test_copied_table_reads_from_new_location(spark, table, rows, tmp_path):
    table.overwrite(rows((JAN, 1)))
    df = Table(
        spark, str(shutil.copytree(table.folder, tmp_path / "elsewhere")), "period"
    ).read()
    assert_rows(df, [(JAN, 1)])
    assert all("elsewhere" in file for file in df.inputFiles())


def test_create_file_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Location(spark, str(tmp_path))
    folder.create_file("one.json", "año")
    with pytest.raises(FileExistsError):
        folder.create_file("one.json", "other")
    assert (folder / "one.json").read_text() == "año"


def test_temporary_folder_cleanup_preserves_parent(spark):
    with temporary_folder(spark, "test") as folder:
        spark.range(1).write.parquet(f"{folder}/rows")
    assert not Location(spark, folder).exists()
    assert Location(spark, shared_folder(spark)).exists()


def _fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    configured_session = _fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_fake_session("yarn", {}))


def test_shared_folder_is_created_in_local_mode():
    assert Path(shared_folder(_fake_session("local[2]", {}))).is_dir()


def test_csv_lookup_table_preserves_leading_zeros(spark, tmp_path):
    Path(tmp_path, "canton_population.csv").write_text(
        'a,b,c,d\n0101,"Río, ""Alto""",2025,\n', "utf-8"
    )
    population_df = Inputs(spark, str(tmp_path))["canton_population"]
    assert_rows(population_df, [("0101", 'Río, "Alto"', 2025, None)])


def test_download_folders_are_read_as_file_listings(spark, tmp_path):
    for name in (
        "trip_files/a_2025-02.parquet",
        "trip_files/a.txt",
        "incident_files/a_202501.csv",
    ):
        Path(tmp_path, name).parent.mkdir(exist_ok=True)
        Path(tmp_path, name).write_bytes(b"content")
    inputs = Inputs(spark, str(tmp_path))
    for name in ("trip_files", "incident_files"):
        assert (
            inputs[name].dtypes
            == create_literal_df(spark, [], INPUT_SCHEMAS[name]).dtypes
        )
    assert_rows(
        inputs["trip_files"].select("source_period", "file_bytes"), [(FEB, b"content")]
    )
    assert_rows(
        find_candidate_resources(inputs["incident_files"]).select("source_period"),
        [[JAN]],
    )
    with pytest.raises(FileNotFoundError, match="taxi_zones"):
        inputs["taxi_zones"]


def _csv_text(records, line_ending):
    """Serialize records with ``csv.writer``, quoting fields that contain any line break."""
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(buffer, delimiter=";").writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_ending)
    return "".join(lines)


_FIELDS = st.text('a;" \n\r', max_size=5)


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(_FIELDS, min_size=2, max_size=3), max_size=8), st.integers(1, 30)
)
def test_csv_chunks_end_on_record_boundaries(records, chunk_bytes):
    content = _csv_text([["h"], *records], "\n").encode()
    chunks = [
        bytes(chunk) for chunk in split_on_record_boundaries(content, chunk_bytes)
    ]
    assert b"".join(chunks) == content
    chunk_records = [
        record for chunk in chunks for record in read_csv_file(b"h\n" + chunk).records
    ]
    assert chunk_records[1:] == read_csv_file(content).records


def test_csv_round_trip_with_small_chunks(spark, tmp_path):
    rng, files, expected = Random(3), [], []
    for encoding, non_ascii in {
        "utf-8-sig": "€𝒜",
        "cp1252": "€ñ",
        "latin-1": "\x80\x81",
    }.items():
        for line_ending in ("\n", "\r\n"):
            fields = (
                "".join(rng.choices('ab;" \t\n\r\\', k=n % 5)) for n in range(300)
            )
            # The encoding can only be detected from the last chunk.
            records = [*zip(fields, fields, fields), (non_ascii, "x", "y")]
            name = f"{encoding}/{line_ending}"
            files.append(
                (name, _csv_text([["h"], *records], line_ending).encode(encoding))
            )
            expected += [
                (name, row_number, encoding, *(field or None for field in record))
                for row_number, record in enumerate(records, 1)
            ]
    files_df = create_literal_df(spark, files, "name string, file_bytes binary")
    landed = land_csv(files_df, str(tmp_path / "landing zone"), piece_bytes=300)
    assert landed.pieces.count() > 3 * len(files)
    assert_rows(landed.records(["a", "b", "c"], "name"), expected)


def test_large_quoted_field_is_read_intact(spark, tmp_path):
    field = 'a";\n' * 100_000
    content = _csv_text([["h"], ["x", field]], "\n").encode()
    files_df = create_literal_df(
        spark, [("f", content)], "name string, file_bytes binary"
    )
    records_df = land_csv(files_df, str(tmp_path / "landed"), piece_bytes=1000).records(
        ["a", "b"]
    )
    assert_rows(records_df, [(1, "utf-8-sig", "x", field)])


def test_parquet_row_numbers_are_preserved_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    files = [
        (
            "large",
            parquet_bytes(pa.table({"n": range(1, 10_001)}), row_group_size=1000),
        ),
        (
            "wider",
            parquet_bytes(pa.table({"other": ["x"], "n": pa.array([1], pa.int32())})),
        ),
    ]
    files_df = create_literal_df(session, files, "name string, file_bytes binary")
    landed = land_parquet(files_df, {"n": "bigint"}, str(tmp_path / "landed"))
    assert len(landed.layouts) == 1
    assert landed.rows().rdd.getNumPartitions() > 2
    assert_rows(
        landed.rows("name"),
        [("wider", 1, 1), *(("large", n, n) for n in range(1, 10_001))],
    )
