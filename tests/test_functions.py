"""Tests for column expressions and static dimension tables."""

from datetime import date, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, transform

from gatehouse.functions.keys import row_hash, surrogate_key, utc_date_id, utc_time_id
from gatehouse.functions.parsing import cell_text, split_csv_line, strict_cast
from gatehouse.functions.times import seconds_between, utc
from gatehouse.sources import static
from tests.support import make_dataframe, rows_of


@pytest.mark.parametrize(
    ("data_type", "valid", "invalid"),
    [
        (
            "bigint",
            {"0": 0, "-7": -7, "007": 7, str(2**63 - 1): 2**63 - 1},
            ["", "+1", " 1", "1 ", "1\n", "1.0", "1e3", "xx", "٣", str(2**63)],
        ),
        (
            "date",
            {"1987-3-7": date(1987, 3, 7), "2024-02-29": date(2024, 2, 29)},
            [
                "2023-2-30",
                "87-3-7",
                "2024-02",
                "2024-02-01 ",
                "2024-02-01T00",
                "0000-01-01",
            ],
        ),
        (
            "timestamp",
            {
                f"{text} UTC": utc(text)
                for text in ("2024-04-01 08:00:00", "2024-04-01 08:00:00.25")
            },
            [
                "2024-04-01 08:00:00",
                "2024-04-01 08:00:00 CET",
                "2024-04-01 8:00:00 UTC",
                "2024-04-01 08:00:00. UTC",
            ],
        ),
    ],
)
def test_strict_cast_accepts_only_expected_format(spark, data_type, valid, invalid):
    df = make_dataframe(spark, [(text,) for text in [*valid, *invalid]], text="string")
    values = rows_of(df.select("text", strict_cast(col("text"), data_type)))
    assert dict(values) == valid | dict.fromkeys(invalid)


def test_csv_parsing_preserves_quoted_commas_and_whitespace_and_rejects_malformed_quotes(
    spark,
):
    expected = {
        "a,b": ["a", "b"],
        " a ,,": [" a ", None, None],
        '"a,b","c""d",""': ["a,b", 'c"d', None],
        '""""': ['"'],
        '"' + 'x""' * 50_000 + '"': ['x"' * 50_000],
        'a"b,c': None,
        '"a" ,c': None,
        '"a,c': None,
    }
    df = make_dataframe(spark, [(line,) for line in expected], line="string")
    assert (
        dict(
            rows_of(
                df.select("line", transform(split_csv_line(col("line")), cell_text))
            )
        )
        == expected
    )


def test_row_hash_distinguishes_ambiguous_column_values(spark):
    values = [None, "", "-", "a", "A", "a ", "a|", "|a", "1:a", "\\N", "null"]
    df = make_dataframe(
        spark, list(product(values, repeat=2)) * 2, left="string", right="string"
    )
    hashes = rows_of(df.select(row_hash(["left", "right"])))
    assert len(set(hashes)) == len(values) ** 2
    assert (None,) not in hashes


def test_surrogate_key_depends_on_key_and_version_start_only(spark):
    starts = [utc("2024-01-01"), utc("2024-01-01 00:00:00.000001")]
    df = make_dataframe(
        spark, list(product(["1", "11"], starts)) * 3, key="string", start="timestamp"
    )
    assert (
        len(
            set(
                rows_of(
                    df.repartition(5).select(surrogate_key(col("key"), col("start")))
                )
            )
        )
        == 4
    )


def test_date_and_time_keys_use_utc_regardless_of_session_timezone(crowded_spark):
    timestamps = [
        (utc("1969-12-31 23:59:59.5"),),
        (utc("2024-02-29 00:04:05"),),
        (None,),
    ]
    keys_df = make_dataframe(crowded_spark, timestamps, at="timestamp").select(
        utc_date_id("at"), utc_time_id("at")
    )
    assert rows_of(keys_df) == [
        (None, None),
        (19691231, "235959"),
        (20240229, "000405"),
    ]


def test_seconds_between_floors_positive_and_negative_durations(spark):
    start = utc("2024-01-01")
    intervals = [
        (start, start + timedelta(seconds=duration)) for duration in (-0.5, 0.999999, 1)
    ]
    durations_df = make_dataframe(
        spark, intervals, start="timestamp", end="timestamp"
    ).select(seconds_between("start", "end"))
    assert rows_of(durations_df) == [(-1,), (0,), (1,)]


def test_date_dimension_matches_calendar(spark):
    days = map(
        date.fromordinal,
        range(date(1899, 1, 1).toordinal(), date(2999, 1, 1).toordinal() + 1),
    )
    expected = [
        (int(f"{day:%Y%m%d}"), day.year, day.month, day.day, (day.month + 2) // 3)
        + (f"{day:%B}", int(f"{day:%w}"), f"{day:%A}", int(day.weekday() < 5))
        for day in days
    ]
    assert rows_of(static.date_dimension(spark)) == expected


def test_time_dimension_has_every_second(spark):
    expected = [
        (f"{h:02}{m:02}{s:02}", h, m, s)
        for h, m, s in product(range(24), range(60), range(60))
    ]
    assert rows_of(static.time_dimension(spark)) == expected


def test_status_and_direction_dimensions(spark):
    assert rows_of(static.status_dimension(spark), "id", "status_code") == [
        (1, 200),
        (2, 203),
        (3, 401),
        (4, 402),
        (5, 404),
    ]
    assert rows_of(static.direction_dimension(spark)) == [(1, "in"), (2, "out")]
