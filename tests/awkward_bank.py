"""A small synthetic bank dataset dominated by edge cases. All names and numbers are fictional.

Values are drawn from very small ranges, so ties, colliding transaction IDs, duplicates, nulls and
orphan rows occur in every combination.
"""

import random
from datetime import date, datetime, timedelta

from countinghouse import labels
from countinghouse.schemas import BASE_TABLES
from tests.builders import make_file_lines

BANKS = [
    "North",
    "north",
    "North ",
    "Žlutá",
    "\U0001f3e6",
    "Ａ",
    "",
    "Sky Bank",
    'A "B", C',
]
PURPOSES = [
    *labels.PURPOSES[3:6],
    "",
    "  ",
    "NULL",
    "Null",
    "back\\slash",
    "#long " * 400,
]
DAYS = [
    start_date + timedelta(days=offset)
    for start_date in (
        date(2015, 12, 30),
        date(2016, 2, 27),
        date(2019, 6, 29),
        date(2020, 2, 27),
        date(2020, 12, 30),
        date(2021, 12, 30),
    )
    for offset in (0, 1, 2, 3, 4, 91)
]
AMOUNTS = [
    -50,
    0,
    1,
    50,
    50,
    50,
    100,
    1000,
    1001,
    10_000,
    10_001,
    50_000,
    50_001,
    900_000,
]
BALANCES = [
    "-50.50",
    "-0.01",
    "0",
    "0.01",
    "50.49",
    "100.50",
    "20000",
    "40000.01",
    "80000",
    "250000",
]
# Deliberately corrupted fields.
MALFORMED_FIELDS = [
    "x",
    " 1",
    "1e3",
    "+1",
    "1.",
    '"open',
    'mid"quote',
    '"a"b',
    "2021-02-30",
    "9" * 20,
    "1,2",
    "1;2",
]


def generate_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    base_rows = _generate_base_rows(rng)
    return (
        base_rows
        | {"stage_line": _generate_landed_lines(rng, base_rows)}
        | _generate_extracts(rng)
    )


class _RandomDataGenerator(random.Random):
    def pick(self, values, null_share: float = 0.1):
        return None if self.random() < null_share else self.choice(values)

    def row(self, **choices) -> dict:
        return {name: self.pick(values) for name, values in choices.items()}

    def keyed_rows(self, key_column: str, count: int, **choices) -> list[dict]:
        return self.with_copies(
            [{key_column: row_id} | self.row(**choices) for row_id in range(count)]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 4)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def line(self, values, delimiter: str, null_markers=("",)) -> str:
        fields = [
            self._field(self.choice(null_markers) if v is None else str(v), delimiter)
            for v in values
        ]
        if self.random() < 0.15:
            fields[self.randrange(len(fields))] = self.choice(MALFORMED_FIELDS)
        if self.random() < 0.05:
            fields = self.choice([fields[:-1], [""], ["  "]])
        return delimiter.join(fields)

    def _field(self, text: str, delimiter: str) -> str:
        if delimiter in text or '"' in text or self.random() < 0.1:
            return '"' + text.replace('"', '""') + '"'
        return text


def _generate_base_rows(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    account_ids = range(22)
    client_ids = range(28)
    disposition_ids = range(38)
    district_ids = range(6)
    loans = [
        rng.row(
            loan_id=range(40),
            account_id=account_ids,
            date=DAYS,
            amount=AMOUNTS,
            duration=[-1, 0, 12, 60],
            payments=AMOUNTS,
            status="ABCDb",
        )
        for _ in range(80)
    ]
    return {
        "bank_txn": rng.with_copies(_generate_entries(rng, 1500, account_ids)),
        "bank_account": rng.keyed_rows(
            "account_id",
            20,
            district_id=district_ids,
            frequency=["Monthly", "é" * 41],
            date=DAYS,
            account_type=[
                labels.SALARY_ACCOUNT,
                labels.SALARY_ACCOUNT,
                "salary account",
                "Savings",
            ],
        ),
        "bank_client": rng.keyed_rows(
            "client_id",
            25,
            sex=[labels.MALE, labels.FEMALE, "Female "],
            birth_date=[date(1900, 1, 1), date(2000, 12, 31), date(2033, 5, 5)],
            district_id=district_ids,
        ),
        "bank_disposition": rng.keyed_rows(
            "disp_id",
            35,
            client_id=client_ids,
            account_id=[*account_ids, 0, 0, 0, 1, 1],
            type=[labels.OWNER, labels.OWNER, "OWNER", "User"],
        ),
        "bank_card": rng.keyed_rows(
            "card_id",
            30,
            disp_id=disposition_ids,
            type=["Gold", "Silver", "gold"],
            issued=DAYS[::4],
        ),
        "bank_order": rng.keyed_rows(
            "order_id",
            60,
            account_id=range(4),
            account_to=range(6),
            amount=["49.50", "50.49", "-49.50", "999.50"],
        ),
        "bank_loan": rng.with_copies(loans),
        "bank_district": [
            {"district_code": code}
            | rng.row(
                district_name=["Hill", "Dale"],
                region=["East", "east"],
                no_of_inhabitants=[0, 7, 900],
                average_salary=[9000],
                ratio_of_urban_inhabitants=[46.7],
            )
            for code in range(5)
        ],
    }


def _generate_entries(
    rng: _RandomDataGenerator, count: int, account_ids: range
) -> list[dict]:
    """Generate ledger entries, skewed so that about a third belong to account 0."""
    return [
        rng.row(
            trans_id=range(count // 2),
            account_id=[*account_ids, *[0] * 12, *[1] * 4],
            date=DAYS,
            type=[labels.CREDIT, labels.WITHDRAWAL] * 4 + ["CREDIT"],
            operation=[
                *labels.OPERATIONS,
                *labels.OPERATIONS[-2:] * 2,
                "withdrawal in cash",
            ],
            amount=AMOUNTS,
            balance=BALANCES,
            purpose=PURPOSES,
            account=[*range(4), *range(4), *range(4), *range(25)],
        )
        | {"bank": rng.pick(BANKS, null_share=0.5)}
        for _ in range(count)
    ]


def _generate_landed_lines(
    rng: _RandomDataGenerator, base_rows: dict[str, list[dict]]
) -> list[dict]:
    """Generate landed lines with new, conflicting and resent rows. Some files land together."""
    new_rows = _generate_base_rows(rng)
    files = {"trnx/only header.csv": [], "trnx_old/a.csv": ["1,2"], "loose.txt": ["ž"]}
    for table in BASE_TABLES:
        candidate_rows = new_rows[table.name][:150] + base_rows[table.name][:50]
        for name in ("a.csv", "b+c 1%.csv", "again/a.csv"):
            files[f"{table.landing_folder}/{name}"] = [
                rng.line(
                    [row.get(column) for column in table.columns],
                    ",",
                    ("", "NULL", "null"),
                )
                for row in rng.choices(candidate_rows, k=len(candidate_rows) // 2)
            ]
    arrival_times = [
        datetime(2022, 11, 1, 8),
        datetime(2022, 11, 20),
        datetime(2022, 12, 24, 23, 59, 59),
    ]
    lines = []
    for file_path, data_lines in files.items():
        landed_at = rng.choice(arrival_times)
        for line in make_file_lines(file_path, data_lines):
            lines.append(
                line
                | {"arrived_at": landed_at - timedelta(days=rng.choice([0, 0, 30]))}
            )
    return rng.sample(lines, len(lines))


def _generate_extracts(rng: _RandomDataGenerator) -> dict[str, list[dict]]:
    raw_dates = ["960229", "981231", "930101", "000229", "971301"]
    extract_specs = {
        "card_extract": (
            ";",
            [
                range(20, 45),
                range(38),
                ["junior", "classic", "gold", "Gold", "a; b", "NULL", " x,y "],
                [
                    f"{day} {time}"
                    for day in raw_dates
                    for time in ("00:00:00", "23:59:59", "10:60:00")
                ],
            ],
        ),
        "loan_extract": (
            ";",
            [
                range(25, 60),
                range(22),
                raw_dates,
                AMOUNTS,
                [12],
                ["1352.50", "-0.5", "7.49"],
                "ABD",
            ],
        ),
        "district_extract": (
            ",",
            [
                range(9),
                ["Hill, Upper", " Dale"],
                ["East"],
                *[["7", "7.5"]] * 6,
                ["46.7", "100", "0.00001", "123456789012"],
                ["9000"],
                ["?"],
                ["0.4"],
                *[["12"]] * 3,
            ],
        ),
    }
    return {
        name: [
            line
            for file_path in ("b.csv", "B.csv", "a/c.csv")
            for line in make_file_lines(
                file_path,
                [rng.line(map(rng.pick, choices), delimiter) for _ in range(40)],
            )
        ]
        for name, (delimiter, choices) in extract_specs.items()
    }
