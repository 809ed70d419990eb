from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orelake.functions.money import money_mean
from orelake.functions.parsing import (
    is_integer,
    is_number,
    parse_amount,
    parse_date,
    parse_epoch_milliseconds,
    parse_slashed_date,
    parse_utc_time,
)
from orelake.functions.text import trim_to_null, upper_trimmed, without_spaces
from orelake.functions.times import hour_start, add_minutes, seconds_between
from orelake.functions.web import campaign_of, page_of
from tests.building import create_df

# The malformed inputs are synthetic test data.
EXAMPLES = {
    trim_to_null: {
        " A1 ": "A1",
        "   ": None,
        "": None,
        "\tA1 ": "\tA1 ",
        "null": "null",
    },
    upper_trimmed: {" completed ": "COMPLETED", "straße": "STRASSE", " ": ""},
    without_spaces: {" /p/ a b": "/p/ab"},
    is_integer: {
        "-007": True,
        "9" * 18: True,
        "9" * 19: False,
        "1.0": False,
        "١٢": False,
    },
    is_number: {
        "1.": True,
        "-.5E+3": True,
        "9" * 50: True,
        "NaN": False,
        "1e": False,
        ".": False,
    },
    parse_date: {
        " 2024-02-29 ": date(2024, 2, 29),
        **dict.fromkeys(
            ["2023-02-29", "2024-1-5", "2024-01", "2024-01-05T00", "2024-01-05\n"]
        ),
    },
    parse_amount: {
        "4.255": Decimal("4.26"),
        " -4.255 ": Decimal("-4.26"),
        "+1e2": Decimal("100.00"),
        "9999999999999999.99": Decimal("9999999999999999.99"),
        "9.9e15": Decimal("9900000000000000.00"),
        "0.05E-1": Decimal("0.01"),
        f"0.{'0' * 10_000}7e10001": Decimal("7.00"),
        **dict.fromkeys(
            ["1e-9999", "1e-10000", "9e-4", f"-1e-{'9' * 400}", "0.0e99999"], 0
        ),
        **dict.fromkeys(["1e16", f".1e{'9' * 400}"]),
        **dict.fromkeys(
            ["9999999999999999.995", "NaN", "Infinity", "1,5", "5\t", "1e999999999"]
        ),
    },
    parse_utc_time: {
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-07-01T00:15:00.25+02:00": datetime(2024, 6, 30, 22, 15, 0, 250000),
        " 2024-07-01T23:45:00-00:30": datetime(2024, 7, 2, 0, 15),
        "1970-01-01T00:00:00Z": datetime(1970, 1, 1),
        **dict.fromkeys(
            ["2024-07-01", "2024-07-01T24:00:00", "2024-07-01T10:00:00.1234567", "now"]
        ),
    },
    parse_slashed_date: {
        " 2024/02/29": date(2024, 2, 29),
        **dict.fromkeys(["2023/02/29", "2024-02-28", "2024/02-28", "2024/2/28"]),
    },
    parse_epoch_milliseconds: {
        "1710037800123 ": datetime(2024, 3, 10, 2, 30, 0, 123000),
        "9999999999999": datetime(2286, 11, 20, 17, 46, 39, 999000),
        **dict.fromkeys(["171003780012", "-171003780012", "soon"]),
    },
    page_of: {"/p/a?x=1#y": "/p/a", "/P#a?b": "/P", "?x": None},
    campaign_of: {
        "/?a=1&utm_campaign=x%20y#z": "x%20y",
        "/?utm_campaign=": None,
        "/?xutm_campaign=a": None,
    },
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_functions_are_independent_of_session_time_zone(
    spark, setting, function
):
    setting("spark.sql.session.timeZone", "America/New_York")
    expected = {**EXAMPLES[function], None: None}
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.select("text", function("text")).collect()) == expected


def test_time_arithmetic_ignores_daylight_saving(spark, setting):
    setting("spark.sql.session.timeZone", "America/New_York")
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    later_ts = datetime(2024, 3, 10, 4, 0, 0, 5)
    input_df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(dst_gap_ts, later_ts)]
    )
    actual = input_df.select(
        hour_start("a"), add_minutes("a", 15), seconds_between("a", "b")
    ).first()
    assert actual == (
        dst_gap_ts.replace(minute=0),
        dst_gap_ts.replace(minute=45),
        Decimal("5400.000005"),
    )


def test_money_mean_avoids_double_rounding(spark):
    # The mean of these amounts is just under half a cent.
    amount = F.when(F.col("id") < 10_000, 0.01).otherwise(0).cast("decimal(18,2)")
    assert spark.range(20_001).agg(money_mean(amount)).first()[0] == 0
