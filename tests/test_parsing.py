import re
from datetime import date
from decimal import Decimal
from itertools import product

from countinghouse.operators import extracts
from countinghouse.schemas import (
    CARDS,
    DATE,
    DISTRICTS,
    INTEGER,
    LOANS,
    MONEY,
    RATIO,
    TEXT,
    columns,
)
from countinghouse.sources.delimited import (
    FileLayout,
    get_accepted_lines,
    parse_lines,
    get_rejected_lines,
)
from tests.builders import make_lines_df
from tests.comparison import collect_rows

REJECTED = object()


def parse_values(spark, data_type, raw_values) -> dict:
    layout = FileLayout(columns(value=data_type, rest=TEXT))
    parsed_df = parse_lines(
        make_lines_df(spark, *(f"{text},x" for text in raw_values)), layout
    )
    rows = parsed_df.filter("line_no > 1").collect()
    return {row.line_text[:-2]: REJECTED if row.reason else row.value for row in rows}


def reference_split_line(line: str) -> list[str | None] | None:
    fields, buffer = [], []
    for token in line.split(","):
        buffer.append(token)
        text = ",".join(buffer)
        if text.count('"') % 2:
            continue
        if '"' in text:
            if not re.fullmatch('"([^"]|"")*"', text):
                return None
            text = text[1:-1].replace('""', '"')
        fields.append(text or None)
        buffer = []
    return None if buffer else fields


def test_parse_lines_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in product('a,"\\', repeat=length)
    ]
    parsed_df = parse_lines(
        make_lines_df(spark, *lines), FileLayout(columns(first=TEXT, second=TEXT))
    )
    for line, first, second, reason in collect_rows(
        parsed_df.drop("file_path", "line_no")
    ):
        fields = reference_split_line(line)
        if fields is None or len(fields) != 2:
            assert reason == "shape", line
        else:
            assert (reason, first, second) == (None, *fields), line


def test_text_is_preserved_except_for_null_markers(spark):
    expected = {
        "": None,
        '""': None,
        "NULL": None,
        '"null"': None,
        "Null": "Null",
        " NULL": " NULL",
        "#\t\0\u2028\uffff\U0001f3e6 ": "#\t\0\u2028\uffff\U0001f3e6 ",
        '"' + 'a,""' * 50_000 + '"': 'a,"' * 50_000,
    }
    assert parse_values(spark, TEXT, expected) == expected


def test_integer_parsing_rounds_and_rejects_overflow_or_malformed_values(spark):
    expected = {
        "1107.50": 1108,
        "-0.5": -1,
        "0.4" + "9" * 60: 0,
        "0" * 60 + "7": 7,
        '"12.00"': 12,
        "9223372036854775807.4": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    } | dict.fromkeys(
        [
            "9223372036854775807.5",
            "9" * 60,
            "+1",
            "1.",
            ".5",
            "1e3",
            " 1",
            "1\u2028",
            "\u0661",
            "-",
        ],
        REJECTED,
    )
    assert parse_values(spark, INTEGER, expected) == expected


def test_money_and_ratios_are_parsed_and_validated(spark):
    expected_money = {
        "1.005": Decimal("1.01"),
        "-7": Decimal(-7),
        "9" * 16 + ".995": REJECTED,
    }
    assert parse_values(spark, MONEY, expected_money) == expected_money
    expected_ratios = {
        "46.7": 46.7,
        "NaN": REJECTED,
        "1d": REJECTED,
        "9" * 400: REJECTED,
    }
    assert parse_values(spark, RATIO, expected_ratios) == expected_ratios


def test_date_parsing_requires_valid_iso_dates(spark):
    invalid_dates = [
        "2021-02-29",
        "2021-2-3",
        "2021",
        "2021-02-03 00:00",
        "0000-01-01",
        "03.02.2021",
    ]
    expected = {"2020-02-29": date(2020, 2, 29)} | dict.fromkeys(
        invalid_dates, REJECTED
    )
    assert parse_values(spark, DATE, expected) == expected


def test_only_header_and_empty_lines_are_skipped(spark):
    lines_df = make_lines_df(spark, "1,a", "", " ", "id,name", "2,b,c")
    parsed_df = parse_lines(lines_df, FileLayout(columns(id=INTEGER, name=TEXT)))
    assert collect_rows(get_accepted_lines(parsed_df).select("id", "name")) == [
        (1, "a")
    ]
    rejected_rows = collect_rows(
        get_rejected_lines(parsed_df).select("line_no", "reason")
    )
    assert sorted(rejected_rows) == [(4, "shape"), (5, "value"), (6, "shape")]


def test_parse_cards_maps_types_once_and_shifts_dates(spark):
    lines_df = make_lines_df(
        spark,
        '1;7;"classic";960229 00:00:00',
        '2;7;"gold";981231 23:59:59',
        '3;;"Gold";',
        '4;7;"junior; old";930101 00:00:00',
        '5;7;"junior";000229 00:00:00',
        '6;7;"junior";930101 24:00:00',
        '7.0;7;"junior";930101 00:00:00',
    )
    assert collect_rows(
        get_accepted_lines(extracts.parse_cards(lines_df)).select(CARDS.columns)
    ) == [
        (1, 7, "Gold", date(2020, 2, 29)),
        (2, 7, "Diamond", date(2022, 12, 31)),
        (3, None, "Gold", None),
        (4, 7, "junior; old", date(2017, 1, 1)),
    ]


def test_parse_loans_preserves_century_and_status(spark):
    parsed_df = extracts.parse_loans(
        make_lines_df(spark, '1;2;930705;16230;12;1352.50;"NULL"')
    )
    assert collect_rows(get_accepted_lines(parsed_df).select(LOANS.columns)) == [
        (1, 2, date(1993, 7, 5), 16230, 12, 1353, "NULL")
    ]


def test_parse_districts_skips_validation_of_unused_rates(spark):
    parsed_df = extracts.parse_districts(
        make_lines_df(spark, "1,Hill,East,4,5,6,7,8,9,10.5,11,?,x,14,,16")
    )
    assert collect_rows(get_accepted_lines(parsed_df).select(DISTRICTS.columns)) == [
        (1, "Hill", "East", 4, 5, 6, 7, 8, 9, 10.5, 11, 14, None, 16)
    ]
