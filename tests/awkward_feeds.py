"""Generate small source feeds that consist mostly of edge cases. All values are synthetic.

Values are sampled from short lists, so ties, same-day events, month boundaries, renewals and
duplicate IDs are common. Foreign keys are skewed: a third of all child rows reference one parent.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lossbook.sources.schemas import FEED_COLUMNS, INVESTIGATIONS, SOURCE_COLUMNS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(5,3)": pa.decimal128(5, 3),
    "timestamp_ntz": pa.timestamp("us"),
}
TABLES = {
    **SOURCE_COLUMNS,
    "payment_file_lines": {
        "file_name": "string",
        "line_number": "bigint",
        "line_text": "string",
    },
}
PRODUCT_LINES = [
    ("HOME", 'House, "Plus"\nand Garden', "Personal", Decimal("0.600"), True),
    (" pauto", " Motor ", "Personal ", Decimal("0.700"), True),
    ("GLIAB", "", "Commercial", None, False),
    ("#IDLE", None, None, Decimal("1.600"), None),
]
PAYMENT_HEADER = ",".join(FEED_COLUMNS["claim_payments"])


def write_table(output_dir: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLES[table].items()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{table}.parquet"
    )


def write_edge_case_feeds(output_dir: Path, seed: int = 7) -> None:
    generator = _RowGenerator(seed)
    write_table(output_dir, "product_lines", PRODUCT_LINES)
    write_table(output_dir, "customers", generator.feed(generator.customer, 60))
    write_table(output_dir, "policies", generator.feed(generator.policy, 150))
    write_table(output_dir, "policy_changes", generator.feed(generator.change, 260))
    write_table(output_dir, "premiums", generator.feed(generator.premium, 700))
    write_table(output_dir, "claims", generator.feed(generator.claim, 240))
    write_table(output_dir, "claim_payments", generator.feed(generator.payment, 600))
    write_table(output_dir, "payment_file_lines", generator.file_lines())
    write_table(
        output_dir,
        INVESTIGATIONS,
        [generator.investigation(number) for number in range(200)],
    )


class _RowGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        month_days = [(1, 31), (2, 28), (3, 9), (6, 30), (11, 1), (12, 31)]
        self.anchors = [
            date(year, *month_day)
            for year in (2023, 2024, 2025)
            for month_day in month_days
        ]

    def pick(self, *values):
        return self.random.choice(values)

    def feed(self, make_row, count: int) -> list[tuple]:
        rows = []
        for number in range(count):
            row = make_row(number)
            rows.append(row)
            while self.random.random() < 0.3:
                variant = make_row(number)
                rows.append(
                    self.pick(
                        row, variant, (*variant[:-1], row[-1]), (*row[:-1], variant[-1])
                    )
                )
        self.random.shuffle(rows)
        return rows

    def maybe(self, value):
        return None if self.random.random() < 0.05 else value

    def padded(self, text: str) -> str:
        return self.pick(*[text] * 8, f" {text}", f"{text}\N{NO-BREAK SPACE} ")

    def code(self, *codes: str) -> str | None:
        code = self.pick(*codes * 8, "", "other")
        return self.maybe(self.padded(self.pick(code, code, code.lower())))

    def parent(self, prefix: str, count: int) -> str | None:
        number = self.pick(
            0, self.random.randrange(count + 5), self.random.randrange(count)
        )
        return self.maybe(self.padded(f"{prefix}{number}"))

    def day(self) -> date:
        return self.pick(*self.anchors) + timedelta(
            self.pick(0, 0, 0, 1, -1, 2, 17, 45)
        )

    def written(self, day: date) -> str | None:
        if self.random.random() < 0.05:
            return self.pick(
                None, "", " ", "TBD", "2025-02-30", "03/09/24", f"{day}\n", f"{day}T"
            )
        alternate_formats = (
            f"{day:%Y/%m/%d}",
            f"{day.month}/{day.day}/{day.year}",
            f"{day.year}-{day.month}-{day.day}",
        )
        return self.padded(self.pick(*[str(day)] * 6, *alternate_formats))

    def loaded(self, event_date: date) -> datetime:
        load_date = min(
            event_date + timedelta(self.pick(0, 0, 1, 3, 3, 40, -20)), date(2026, 1, 10)
        )
        load_time = self.pick(time(0), time(2, 30), time(6), time(23, 59, 59, 999999))
        return datetime.combine(load_date, load_time)

    def cents(self, *amounts: int) -> int | None:
        return self.maybe(
            self.pick(*amounts * 4, 0, -amounts[0], self.random.randrange(1, 500_000))
        )

    def customer(self, number: int) -> tuple:
        email = self.pick(
            f"Box{self.random.randrange(45)}@Example.com", "", "none@x.invalid"
        )
        return (
            self.padded(f"C{number}"),
            self.maybe(self.pick("Ána", "ÁNA", "Bo", "Cy", " ")),
            self.maybe(self.pick("Vale", "vale", 'Ash, "Jr"\\', "Two\r\nLines", "")),
            self.maybe(email),
            self.code("CA", "CA", "NY", "VT"),
            self.written(
                self.pick(date(1995, 12, 31), date(1980, 12, 31), date(1950, 5, 5))
            ),
            self.written(self.day() - timedelta(self.random.randrange(4000))),
            self.code("INDIVIDUAL", "INDIVIDUAL", "BUSINESS"),
            self.loaded(self.day()),
        )

    def policy(self, number: int) -> tuple:
        start_date = self.anchors[number % len(self.anchors)]
        renewal_date = start_date.replace(year=start_date.year + 1)
        return (
            self.padded(f"P{number}"),
            self.maybe(f"N-{number}"),
            self.parent("C", 60),
            self.code("HOME", "HOME", "PAUTO", "GLIAB"),
            self.written(start_date),
            self.written(self.pick(*[renewal_date] * 6, start_date, self.day())),
            self.cents(120_006, 2_400_000),
            self.cents(100_000, 10_000_000),
            self.cents(50_000),
            self.code("ACTIVE"),
            self.code("AGENT", "DIRECT", "BROKER"),
            self.loaded(start_date),
        )

    def change(self, number: int) -> tuple:
        change_date = self.day()
        return (
            self.padded(f"E{number}"),
            self.parent("P", 150),
            self.written(change_date),
            self.code(*["ENDORSEMENT"] * 5, "CANCELLATION"),
            *(self.pick(None, self.cents(120_006, 50_000)) for _ in range(3)),
            self.loaded(self.pick(change_date, change_date, self.day())),
        )

    def premium(self, number: int) -> tuple:
        policy_index = number % 150
        start_date = self.pick(
            self.anchors[policy_index % len(self.anchors)], self.day()
        )
        return (
            self.padded(f"P{policy_index}-{number // 150 + 1:02}"),
            self.pick(f"P{policy_index}", self.parent("P", 150)),
            self.maybe(number // 150 + 1),
            self.written(start_date),
            self.written(
                start_date
                + timedelta(self.pick(28, 30, 30, 31, 31, 1, 92, 400, 0, -30))
            ),
            self.cents(10_001, 200_000, 201),
            self.loaded(start_date),
        )

    def claim(self, number: int) -> tuple:
        loss_date = self.day()
        report_date = loss_date + timedelta(self.pick(0, 0, 1, 30, -2))
        close_date = self.written(
            report_date + timedelta(self.pick(0, 30, 31, 366, -1))
        )
        status = self.code("OPEN", "CLOSED")
        return (
            self.padded(f"L{number}"),
            self.maybe(f"M-{number}"),
            self.parent("P", 150),
            self.written(loss_date),
            self.written(report_date),
            status,
            self.code("STORM", "STORM", "STORM", 'SAID "FIRE",\nTHEN LEFT'),
            self.cents(1_000_000, 2_500_000, 10_000_000, 5_000),
            (
                close_date
                if status == "CLOSED"
                else self.pick(None, None, None, close_date)
            ),
            self.loaded(self.pick(report_date, self.day())),
        )

    def payment(self, number: int) -> tuple:
        payment_date = self.day()
        return (
            self.padded(f"T{number}"),
            self.parent("L", 240),
            self.written(payment_date),
            self.code("INDEMNITY", "INDEMNITY", "EXPENSE", "RECOVERY"),
            self.cents(25_000, 150_000),
            self.loaded(payment_date),
        )

    def investigation(self, number: int) -> tuple:
        outcome = self.code("FRAUD", "CLEARED", "CLEARED", "INCONCLUSIVE")
        return (number, self.parent("L", 240), self.pick(*self.anchors, None), outcome)

    def file_lines(self) -> list[tuple]:
        rows = []
        for file_index in range(7):
            header = PAYMENT_HEADER.upper() if file_index == 2 else PAYMENT_HEADER
            lines = [header, *(self.file_line() for _ in range(40))]
            skip_lines = 1 if file_index == 4 else 0
            numbered_lines = list(enumerate(lines, start=1))[skip_lines:]
            rows += [
                (f"payments {file_index}.csv", number, line)
                for number, line in numbered_lines
            ]
        self.random.shuffle(rows)
        return rows

    def file_line(self) -> str:
        *values, loaded_at = self.payment(self.random.randrange(550, 650))
        fields = [
            "" if value is None else str(value).replace("\n", "") for value in values
        ]
        fields.append(f"{loaded_at:%Y-%m-%d %H:%M:%S}")
        # Deliberately corrupt values, keyed by field position.
        corrupt_values = {
            0: ("", '""'),
            3: ('"A, ""B"""', 'A"B', '"A"B', '"A', "A,B"),
            4: (
                "1.5",
                "+5",
                " 5",
                "9223372036854775808",
                "-9223372036854775808",
                '"1,250"',
            ),
            5: (
                "",
                "2026-02-30 00:00:00",
                "2026-01-15 24:00:00",
                "2026-01-15T10:00:00",
            ),
        }
        if self.random.random() < 0.2:
            fields = [f'"{field}"' for field in fields]
        if self.random.random() < 0.35:
            position = self.pick(*corrupt_values)
            fields[position] = self.pick(*corrupt_values[position])
        line = ",".join(fields)
        return self.pick(*[line] * 20, "", " ", line[:12], PAYMENT_HEADER)
