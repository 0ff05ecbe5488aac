"""Test audits and reports on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from countinghouse.queries import (
    accounts,
    cards,
    cleaning,
    clients,
    files,
    loans,
    performance,
    quality,
)
from tests.builders import make_file_lines, write_tables
from tests.comparison import assert_same_rows, collect_rows


def table(column_names: str, *rows: tuple) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(query, expected_rows: list[tuple], **tables) -> None:
        assert_same_rows(
            collect_rows(query(spark, write_tables(tmp_path, **tables))), expected_rows
        )

    return assert_query_result


def test_pk_violations_include_duplicate_and_null_keys(expect):
    expect(
        quality.pk_violations,
        [("bank_card", 1, 2), ("bank_loan", None, 1)],
        bank_card=table("card_id", (1,), (1,), (2,)),
        bank_loan=table("loan_id", (None,), (1,)),
    )


def test_fk_orphans_keep_duplicates_and_do_not_cascade(expect):
    expect(
        quality.fk_orphans,
        [
            ("bank_disposition", "client_id", 1, 7),
            ("bank_disposition", "account_id", 1, 8),
        ]
        + [("bank_card", "disp_id", 3, 9)] * 2,
        bank_disposition=table("disp_id client_id account_id", (1, 7, 8)),
        bank_card=table("card_id disp_id", (1, 1), (2, None), (3, 9), (3, 9)),
    )


def test_standing_order_matches_distinct_entries_on_rounded_amount(expect):
    payments = [(day, 11) for day in ("2021-01-05", "2021-01-05", "2021-04-05")]
    expect(
        quality.standing_order_reconciliation,
        [(1, 2, date(2022, 1, 5), date(2022, 4, 5), 2), (2, 0, None, None, None)],
        bank_order=table(
            "order_id account_id account_to amount", (1, 1, 9, "10.5"), (2, 1, 8, 11)
        ),
        bank_txn=table(
            "account_id account type date amount",
            *(
                (1, 9, "Withdrawal", *payment)
                for payment in [*payments, ("2021-02-05", 10)]
            ),
        ),
    )


def test_main_purpose_excludes_loan_payments_and_breaks_ties_alphabetically(expect):
    spending = [
        ("Loan payment", 99),
        ("Utilities", 3),
        ("Utilities", 3),
        ("Leasing", 6),
        (" ", 9),
    ]
    expect(
        loans.loan_book_by_purpose,
        [("Leasing", "A", 1, 100), (None, "B", 1, 0)],
        bank_loan=table(
            "account_id amount status", (1, 100, "A"), (1, 100, "A"), (2, None, "B")
        ),
        bank_txn=table(
            "account_id type purpose amount",
            *((1, "Withdrawal", *entry) for entry in spending),
        ),
    )


def test_loan_is_attributed_to_known_owner_with_lowest_id(expect):
    dispositions = [
        (1, 1, 1, "Owner"),
        (2, 2, 1, "User"),
        (3, 3, 1, "Owner"),
        (4, 3, 1, "Owner"),
    ]
    expect(
        loans.loan_book_by_segment,
        [("North", "Female", 30, 1, 100, 1, 100), (None, None, None, 1, 5, 0, 0)],
        bank_loan=table(
            "account_id date amount status",
            (1, "2020-01-01", 100, "D"),
            (2, None, 5, "b"),
        ),
        bank_disposition=table("disp_id client_id account_id type", *dispositions),
        bank_client=table(
            "client_id sex birth_date district_id",
            (2, "Male", "1950-01-01", 1),
            (3, "Female", "1990-12-31", 1),
        ),
        bank_district=table("district_code region", (1, "North")),
    )


def test_service_bundle_requires_20_percent_support(expect):
    entries = [(1, "x", "y"), (1, "x", "y"), (2, "x", None), (None, "x", "z")]
    entries += [(account_id, None, None) for account_id in (3, 4, 5)]
    expect(
        accounts.service_bundles,
        [("for:y | op:x", 2, 1, 0.2)],
        bank_txn=table("account_id operation purpose", *entries),
    )


def test_dormancy_ignores_interest_and_requires_over_180_days(expect):
    expect(
        accounts.dormant_accounts,
        [(1, None, date(2022, 1, 1), 181), (3, None, None, 365)],
        bank_account=table(
            "account_id date", (1, None), (2, None), (3, "2021-07-01"), (4, None)
        ),
        bank_txn=table(
            "account_id date operation",
            (1, "2021-01-01", None),
            (1, "2021-07-01", "Interest Credit"),
            (2, "2021-01-02", None),
        ),
    )


def test_retention_ignores_activity_before_the_opening_month(expect):
    entries = [
        (1, "2021-02-28"),
        (1, "2021-03-01"),
        (2, "2021-03-31"),
        *[(2, "2021-05-02")] * 2,
    ]
    expect(
        accounts.account_cohort_retention,
        [(date(2022, 3, 1), 0, 2, 2, 1.0), (date(2022, 3, 1), 2, 2, 1, 0.5)],
        bank_account=table(
            "account_id date", *[(1, "2022-03-09"), (2, "2022-03-20")] * 2
        ),
        bank_txn=table("account_id date", *entries),
    )


def test_calendar_growth_fills_missing_months_and_resets_ytd_total(expect):
    days = ["2020-11-01"] * 3 + ["2020-12-01", "2021-02-01"]
    expect(
        performance.calendar_month_growth,
        [
            ("B", date(2021, 11, 1), 3, 3, None, None),
            ("B", date(2021, 12, 1), 1, 4, -66.67, None),
            ("B", date(2022, 1, 1), 0, 0, -100.0, None),
            ("B", date(2022, 2, 1), 1, 1, None, None),
        ],
        bank_txn=table("bank date", *(("B", day) for day in days)),
    )


def test_closing_balance_is_forward_filled_to_last_ledger_month(expect):
    expect(
        accounts.monthly_closing_balance,
        [
            (1, date(2022, 1, 1), -5, date(2022, 1, 9), 2),
            (1, date(2022, 2, 1), -5, date(2022, 1, 9), 0),
            (2, date(2022, 2, 1), 7, date(2022, 2, 3), 1),
        ],
        bank_txn=table(
            "account_id date trans_id balance",
            (1, "2021-01-09", None, 90),
            (1, "2021-01-09", 1, -5),
            (1, "2021-03-01", 2, None),
            (2, "2021-02-03", 3, 7),
        ),
    )


def test_withdrawal_is_attributed_to_latest_card_as_of_transaction_date(expect):
    issued_cards = [
        (1, "Silver", "2022-02-01"),
        (2, "Gold", "2022-02-01"),
        (3, "Diamond", None),
    ]
    withdrawals = [("2021-01-31", None), ("2021-02-01", 4), ("2021-02-01", 4)]
    expect(
        cards.card_withdrawal_attribution,
        [(2022, False, None, 1, 0, 0), (2022, True, "Gold", 2, 8, 1)],
        bank_disposition=table("disp_id account_id", (1, 1), (1, 1)),
        bank_card=table(
            "disp_id card_id type issued", *((1, *card) for card in issued_cards)
        ),
        bank_txn=table(
            "account_id operation date amount",
            *((1, "Credit card withdrawal", *entry) for entry in withdrawals),
        ),
    )


def test_districts_with_equal_volume_share_a_rank(expect):
    expect(
        clients.district_scorecard,
        [
            (1, None, None, 1, 1, 2, 10, 70, 70, 2.0, 1),
            (2, None, None, 0, 0, 0, 0, 0, 0, None, 2),
            (3, None, None, 0, 0, 0, 0, 0, 0, 0.0, 2),
        ],
        bank_district=table(
            "district_code no_of_inhabitants", (1, 500), (2, 0), (3, 9)
        ),
        bank_client=table("client_id district_id", (1, 1), (1, 1)),
        bank_account=table("account_id district_id", (1, 1), (1, 1)),
        bank_txn=table("account_id amount", (1, 5), (1, 5), (2, 99)),
        bank_loan=table("account_id amount status", (1, 70, "B"), (1, 70, "B")),
    )


def test_joint_account_counts_fully_for_each_client_and_card_only_for_holder(expect):
    account_metrics = (70, 2, date(2022, 2, 1), 8)
    expect(
        clients.client_profile,
        [
            (1, 1, 1, *account_metrics),
            (2, 1, 0, *account_metrics),
            (3, 0, 0, 0, 0, None, None),
        ],
        bank_client=table("client_id", (1,), (2,), (3,), (3,)),
        bank_disposition=table(
            "disp_id client_id account_id", (1, 1, 1), (2, 2, 1), (3, 2, 1)
        ),
        bank_card=table("card_id disp_id", (1, 1), (1, 1)),
        bank_loan=table("account_id amount", (1, 70), (1, 70)),
        bank_txn=table(
            "account_id date balance", (1, "2021-01-01", 8), (1, "2021-02-01", None)
        ),
    )


def test_bank_fill_audit_flags_default_differing_from_counterparty_most_frequent_bank(
    expect,
):
    expect(
        cleaning.bank_fill_audit,
        [(2022, "Sky Bank", 4, 3, 2)],
        bank_txn=table(
            "date account bank",
            *((None, 7, bank) for bank in ("Other", "Other", "Sky Bank")),
            (None, 8, "Sky Bank"),
            *(("2021-05-01", account, None) for account in (7, 7, 8, 9)),
        ),
    )


def test_rows_are_late_after_seven_days_and_resent_only_across_files(expect):
    def make_staged_lines(file_stem: str, arrival_hour: int, *days: str) -> list[dict]:
        lines = make_file_lines(
            f"trnx/{file_stem}.csv", [f"1,1,{day},,,,,,," for day in days]
        )
        return [
            line | {"arrived_at": datetime(2022, 11, 1, arrival_hour)} for line in lines
        ]

    expect(
        files.late_delivery_report,
        [
            ("trnx/a.csv", 4, date(2022, 3, 10), 1, 0),
            ("trnx/b.csv", 2, date(2022, 4, 1), 1, 2),
        ],
        bank_txn=table("trans_id account_id date", (1, 1, "2021-03-10")),
        stage_line=make_staged_lines(
            "a", 1, "2021-03-02", "2021-03-03", "2021-04-01", "2021-04-01"
        )
        + make_staged_lines("b", 2, "2021-04-01", "2021-03-10"),
    )


def test_balance_held_for_one_day_earns_no_time_weighted_tier(expect):
    expect(
        accounts.bonus_tier_moves,
        [(2022, Decimal("0.03"), 0, 1, 3000, 0)],
        bank_account=table("account_id account_type", (1, "Salary account")),
        bank_txn=table(
            "account_id date balance", (1, "2021-01-01", 0), (1, "2021-12-31", 100_000)
        ),
    )
