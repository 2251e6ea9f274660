"""Tests for parsing, validating and quarantining uploads, archives and requests."""

import math
from datetime import datetime

import pandas as pd
import pytest

from lagwood.operators.free_form_dates import parse_free_form
from lagwood.operators.requests import validate
from lagwood.plans import archives, serving
from lagwood.sources.csv_feeds import read_csv_feed
from tests.support import assert_rows, make_df, run_sql, to_sorted_tuples, write_table


@pytest.mark.usefixtures("either_path")
def test_parses_free_form_dates(spark):
    day = datetime(2021, 4, 3)
    expected = [
        (1, "2021-04-03", day, "year_month_day", False),
        (1, "20210403", day, "year_month_day", False),
        (1, "2021.Apr.3", day, "year_month_day", False),
        (1, "2021-04-03T00:00:00Z", day, "year_month_day", False),
        (1, "2021-04-03 05:30+05:30", day, "year_month_day", False),
        (1, "2021-04-02 16:00:00 GMT-0800", day, "year_month_day", False),
        (
            1,
            "2021/4/3 00:00:07.123456789",
            day.replace(second=7, microsecond=123456),
            "year_month_day",
            False,
        ),
        (1, " 03-APR-21 ", day, "day_name_year", False),
        (1, "03Apr2021", day, "day_name_year", False),
        (1, "Sat, 3rd of April 2021 12:00 AM", day, "day_name_year", False),
        (
            1,
            "Sept. 9, 99 at 1:05 pm",
            datetime(1999, 9, 9, 13, 5),
            "name_day_year",
            False,
        ),
        (2, "03/04/2021", day, "day_month_year", False),
        (2, "13/04/2021", day.replace(day=13), "day_month_year", False),
        (3, "04.03.2021", day, "month_day_year", False),
        (3, "04.13.2021", day.replace(day=13), "month_day_year", False),
        (4, "03.04.2021", day, "day_month_year", True),
        (5, "4/3/2021", day, "month_day_year", True),
        (5, "4/4/2021", day.replace(day=4), "month_day_year", False),
    ]
    invalid_dates = [
        "Total",
        "",
        "01/",
        "2021-02-30",
        "3 Avril 2021",
        "0000-01-01",
        "2021-04",
        "2021-04-03 24:00",
        "2021-04-03 13:00 pm",
        "2021-04-03 10:61",
        "1:2:3",
    ]
    expected += [(6, text, None, None, False) for text in invalid_dates]
    input_df = make_df(
        spark, [row[:2] for row in expected], "file_id int, date_text string"
    )
    assert_rows(parse_free_form(input_df, "date_text", ["file_id"]), expected)


def test_csv_feed_resolves_columns_by_header(spark, tmp_path):
    path = tmp_path / "prices.csv"
    path.write_text(
        '﻿Price,Note,Date\n1.5,"a,""b""","Mar 12, 2023"\nN/A,,soon\n2,,NULL\n'
    )
    feed_df = read_csv_feed(spark, str(path), "price", "MMM d, yyyy").drop(
        "received_at"
    )
    with_note = (["Note"], ['a,"b"'], True)
    no_note = (["Note"], [None], False)
    first_row = (0, 0, "2023-03-12 00:00:00", 1.5, *with_note)
    assert_rows(
        feed_df,
        [first_row, (1, 0, "soon", None, *no_note), (2, 0, None, 2.0, *no_note)],
    )
    path.write_text("Date,Price\n1/2/2024,cheap\n")
    with pytest.raises(Exception, match="Price is not a number: cheap"):
        read_csv_feed(spark, str(path), "price").collect()


def test_request_errors_list_invalid_fields_in_order(spark):
    payloads = [
        (
            1,
            '{"data_rolling_mean": " 3 ", "data_lag1": 1e0, "data_change_prev_day": "-2"}',
        ),
        (2, '{"data_rolling_mean": true, "data_change_prev_day": 2}'),
        (3, "data_lag1=1"),
    ]
    assert to_sorted_tuples(
        validate(make_df(spark, payloads, "id int, payload string")).drop("payload")
    ) == [
        (1, 1.0, -2.0, 3.0, None),
        (2, None, 2.0, None, "invalid:data_lag1,data_rolling_mean"),
        (3, None, None, None, "malformed"),
    ]


@pytest.mark.parametrize("job", [serving.validate_requests, serving.score_batch])
def test_rejected_requests_are_quarantined_with_their_payload(
    spark, odd_data, tmp_path, job
):
    job(spark, odd_data, tmp_path)
    errors = {
        row[0]: row[-1]
        for row in to_sorted_tuples(serving.validate_requests(spark, odd_data))
    }
    logged_requests = to_sorted_tuples(run_sql("FROM score_requests", odd_data))
    expected = [(*row, errors[row[0]]) for row in logged_requests if errors[row[0]]]
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)


def test_unreadable_metrics_files_are_reported(spark, odd_data, tmp_path):
    metrics_df = archives.metrics_json_read(spark, odd_data, tmp_path)
    malformed = to_sorted_tuples(
        metrics_df.where("status = 'malformed'").select("archive_id", "feature_set")
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert (
        to_sorted_tuples(quarantine_df.select("archive_id", "feature_set")) == malformed
    )

    n_archives = archives.metrics_review(spark, odd_data, tmp_path).count()
    unreadable_df = spark.read.parquet(f"{tmp_path}/unreadable_files")
    assert (
        to_sorted_tuples(unreadable_df.where("status = 'malformed'").drop("status"))
        == malformed
    )
    assert (
        unreadable_df.where("status = 'absent'").count()
        == 2 * n_archives - metrics_df.count()
    )
