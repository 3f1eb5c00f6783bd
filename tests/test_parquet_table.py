from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterledger.sources.days import Days
from meterledger.sources.folders import Folder
from meterledger.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchTable,
    create_scratch_folder,
)
from meterledger.sources.tables import reading_table
from tests.helpers import to_multiset, day, fail_on_evaluation, readings_of

JANUARY = ("A", "L", date(2024, 1, 31), "Heat", 1.0)
EARLY_MARCH = ("A", "L", day(1), "Heat", 2.0)
LATE_MARCH = ("A", None, day(20), None, None)
UNDATED = (None, "L", None, "Heat", 4.0)
ROWS = [JANUARY, EARLY_MARCH, EARLY_MARCH, LATE_MARCH, UNDATED]


@pytest.fixture(params=["written", "adopted"])
def table(request, spark, tmp_path):
    table = reading_table(spark, str(tmp_path / "a table"))
    if request.param == "adopted":
        readings_of(spark, ROWS).write.parquet(str(tmp_path / "earlier"))
        return table.adopt(str(tmp_path / "earlier"))
    table.append(readings_of(spark, ROWS))
    return table


def test_new_table_has_schema_and_no_rows(spark, tmp_path):
    table = reading_table(spark, str(tmp_path))
    table.create_if_missing()
    table.create_if_missing()
    assert table.version().number == 1
    assert table.read().schema == table.schema and table.read().isEmpty()


def test_append_resolves_columns_by_name(spark, table):
    df = readings_of(spark, [JANUARY])
    appended_df = table.append(
        df.select(*reversed(df.columns), F.lit(1).alias("extra"))
    )
    assert to_multiset(appended_df) == to_multiset([JANUARY])
    assert to_multiset(reading_table(spark, table.path).read()) == to_multiset(
        [*ROWS, JANUARY]
    )


def test_read_filters_by_date_range(table):
    assert to_multiset(table.read(Days(((day(2), day(31)),)))) == to_multiset(
        [LATE_MARCH]
    )
    assert to_multiset(table.read(Days(undated=True))) == to_multiset([UNDATED])
    assert table.read(Days()).isEmpty()


def test_date_range_overwrite_preserves_other_dates(spark, table):
    restated_row = ("B", "L", day(20), "Heat", 9.0)
    table.overwrite(
        readings_of(spark, [restated_row]), Days(((day(20), day(20)),), undated=True)
    )
    assert to_multiset(table.read()) == to_multiset(
        [JANUARY, EARLY_MARCH, EARLY_MARCH, restated_row]
    )
    table.overwrite(readings_of(spark, []), Days(((date(2024, 1, 1), day(1)),)))
    assert to_multiset(table.read()) == to_multiset([restated_row])


@pytest.mark.parametrize(
    ("write", "days"),
    [("append", []), ("overwrite", []), ("overwrite", [Days.since(day(1))])],
)
def test_failed_write_leaves_table_unchanged(table, write, days):
    with pytest.raises(Exception, match="made to fail"):
        getattr(table, write)(fail_on_evaluation(table.read()), *days)
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_overwrite_retains_previous_version_files(spark, table, tmp_path):
    previous_df = table.read()
    previous_files = set(tmp_path.rglob("*.parquet"))
    table.overwrite(readings_of(spark, [JANUARY]))
    assert to_multiset(table.read()) == to_multiset([JANUARY])
    assert to_multiset(previous_df) == to_multiset(ROWS)
    assert previous_files < set(tmp_path.rglob("*.parquet"))
    current_files = table.read().inputFiles()
    assert not any(
        Path(folder).name in file
        for folder in table.unused_folders()
        for file in current_files
    )


def test_read_prunes_month_partitions(spark, tmp_path):
    table = reading_table(spark, str(tmp_path))
    table.overwrite(readings_of(spark, ROWS))
    files = table.read(Days(((day(5), day(6)),))).inputFiles()
    assert {Path(file).parent.name for file in files} == {"month=2024-03-01"}


def test_adopt_fails_if_table_exists(table, tmp_path):
    with pytest.raises(FileExistsError):
        table.adopt(str(tmp_path))


def test_rejects_conflicting_commit_of_same_version(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.add("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.add("1.json", "second")
    assert folder.names() == ["1.json"] and folder.read("1.json") == "first"


def test_outlier_dates_do_not_widen_date_ranges(spark):
    dates = [
        date(1970, 1, 1),
        date(2024, 2, 27),
        date(2024, 2, 29),
        day(1),
        day(9),
        None,
    ]
    df = readings_of(spark, [("A", "L", dt, "Heat", 1.0) for dt in dates])
    assert Days.of(df, F.col("recorded_date")) == Days(
        ((dates[0], dates[0]), (dates[1], day(9))), undated=True
    )


def test_sparse_dates_remain_separate_ranges(spark):
    dates = [date(1900 + year, 6, 1) for year in range(300)]
    df = readings_of(spark, [("A", "L", dt, "Heat", 1.0) for dt in dates])
    days = Days.of(df, F.col("recorded_date"))
    assert days == Days(tuple(zip(dates, dates)))
    offsets_df = df.select(
        F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("by"), "recorded_date"
    )
    in_range_df = offsets_df.where(days.contain(F.date_add("recorded_date", "by")))
    assert to_multiset(in_range_df.select("by")) == to_multiset([(0,)] * len(dates))


def test_scratch_table_deletes_only_its_own_folder(spark):
    retained_table = ScratchTable(spark.range(3), "trial")
    discarded_table = ScratchTable(spark.range(3), "trial")
    file, *_ = discarded_table.rows.inputFiles()
    discarded_table.discard()
    assert (
        retained_table.rows.count() == 3
        and not Folder(spark, file.rpartition("/")[0]).names()
    )


def test_scratch_folders_are_created_under_shared_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "trial")
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert folder.startswith(Folder(spark, checkpoint_dir).path)
    assert folder != create_scratch_folder(spark, "trial")
