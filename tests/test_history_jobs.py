"""Test the jobs that load historical CSV files into the raw zone, the archive and the initial silver table."""

from dataclasses import replace
from datetime import date
from itertools import permutations
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.support import (
    assert_rows_equal,
    list_data_files,
    stopping_at,
    utc,
    write_text,
)
from troylake.errors import DataError
from troylake.operators.profile import profile_nulls
from troylake.plans import history
from troylake.plans.lake import LakePaths
from troylake.sources.history_csv import read_prepared_history, read_wide_history
from troylake.sources.silver import silver_table

LOADED_AT = utc("2024-04-02T00:05:07")
TAGS = ("historical_csv", "batch")
EXPORT_CSV = """,USD,EUR
2023-12-29,1990.0,1800.0
2023-12-29,1990.00,1801.0
2024-03-31, 2000.5 ,1845.0
2024-01-02,,1810.0
2024-01-03,"2,010.00",0
"bad ""date"" \\",1995.0,
"""


@pytest.fixture
def exports(tmp_path):
    write_text(tmp_path / "exports" / "a.csv", EXPORT_CSV)
    return str(tmp_path / "exports")


@pytest.fixture
def lake(tmp_path):
    return LakePaths.under(str(tmp_path / "lake"))


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    write_text(tmp_path / "a.csv", ",USD,EUR\n2024-01-01,1,2\n2024-01-02,3\n")
    write_text(
        tmp_path / "b" / "b.csv",
        '\ufeff\r\ndate,EUR,"U.S.",usd,EUR\r\n2024-01-03,4,5,6,7,8\r\n',
    )
    write_text(tmp_path / "c.csv", ",JPY\n")
    wide_df = read_wide_history(spark, str(tmp_path))
    assert wide_df.columns == ["Date", "USD", "EUR", "U.S.", "EUR4", "JPY"]
    expected = [
        ("2024-01-01", "1", "2", None, None, None),
        ("2024-01-02", "3", None, None, None, None),
        ("2024-01-03", "6", "4", "5", "7", None),
    ]
    assert_rows_equal(wide_df, expected)
    assert [
        row.null_count for row in profile_nulls(wide_df).orderBy("column_no").collect()
    ] == [0, 0, 1, 2, 2, 3]


def test_aligns_columns_across_all_header_permutations(spark, tmp_path):
    codes = ["USD", "EUR", "GBP", "JPY", "EGP"]
    for index, columns in enumerate(permutations(codes)):
        write_text(
            tmp_path / f"{index:03}.csv",
            f",{','.join(columns)}\n2024,{','.join(columns)}\n",
        )
    assert_rows_equal(read_wide_history(spark, str(tmp_path)), [("2024", *codes)] * 120)


def test_prepare_is_idempotent_and_preserves_raw_values(spark, exports, lake):
    for _ in range(2):
        history.prepare_history_files(spark, exports, lake.prepared_history)
    expected = [
        ("2023-12-29", "1990.0"),
        ("2023-12-29", "1990.00"),
        ("2024-03-31", " 2000.5 "),
        ("2024-01-02", None),
        ("2024-01-03", "2,010.00"),
        ('bad "date" \\', "1995.0"),
    ]
    assert_rows_equal(
        read_prepared_history(spark, lake.prepared_history),
        [(*row, *TAGS) for row in expected],
    )
    (output_file,) = Path(lake.prepared_history).glob("*.csv")
    assert output_file.read_text().startswith(
        "event_date,gold_price,source,ingestion_type\n"
    )


def test_invalid_input_leaves_prepared_files_unchanged(spark, exports, lake, tmp_path):
    history.prepare_history_files(spark, exports, lake.prepared_history)
    write_text(tmp_path / "no-dollars" / "a.csv", ",EUR\n2024-01-01,1\n")
    (tmp_path / "nothing").mkdir()
    for input_dir, error in (
        ("missing", AnalysisException),
        ("no-dollars", AnalysisException),
        ("nothing", DataError),
    ):
        with pytest.raises(error):
            history.prepare_history_files(
                spark, str(tmp_path / input_dir), lake.prepared_history
            )
    assert read_prepared_history(spark, lake.prepared_history).count() == 6


def test_output_dir_with_unrelated_files_is_not_overwritten(
    spark, exports, lake, tmp_path
):
    for job in (history.prepare_history_files, history.archive_history_files):
        with pytest.raises(DataError, match="also holds a.csv"):
            job(spark, exports, exports)
    with pytest.raises(DataError, match="refusing to replace"):
        history.backfill_history(spark, exports, replace(lake, silver=str(tmp_path)))
    assert (Path(exports) / "a.csv").read_text() == EXPORT_CSV


def test_archive_casts_price_column_only_if_present(spark, exports, lake):
    history.archive_history_files(spark, exports, lake.history_archive)
    assert spark.read.parquet(lake.history_archive).dtypes == [
        ("Date", "string"),
        ("USD", "string"),
        ("EUR", "string"),
    ]

    write_text(Path(exports) / "b.csv", ",price\n2024-01-01,-1.5\n2024-01-02,#N/A\n")
    history.archive_history_files(spark, exports, lake.history_archive)
    assert_rows_equal(
        spark.read.parquet(lake.history_archive).select("price"),
        [(None,)] * 7 + [(-1.5,)],
    )


def test_backfill_can_be_rerun_after_crash(spark, exports, lake):
    with stopping_at(history, "rebuild_silver"):
        history.backfill_history(spark, exports, lake, LOADED_AT)
    history.backfill_history(spark, exports, lake, LOADED_AT)

    expected = [
        (date(2023, 12, 29), 1990.0, "USD", *TAGS, LOADED_AT, 2023, 12, 4),
        (date(2024, 3, 31), 2000.5, "USD", *TAGS, LOADED_AT, 2024, 3, 1),
    ]
    assert_rows_equal(silver_table(spark, lake.silver).read(), expected)
    assert spark.read.parquet(lake.history_archive).count() == 6
    assert read_prepared_history(spark, lake.prepared_history).count() == 6


def test_load_all_currencies_appends_only_missing_rows(spark, exports, lake):
    history.backfill_history(spark, exports, lake, LOADED_AT)
    silver = silver_table(spark, lake.silver)
    files_before = list_data_files(lake.silver)
    history.load_all_currencies(silver, read_wide_history(spark, exports))
    assert_rows_equal(
        silver.read().groupBy("currency").count(), [("USD", 2), ("EUR", 4)]
    )
    assert files_before < list_data_files(lake.silver)
