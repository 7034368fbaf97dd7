"""Generate a small shop dataset with a high proportion of edge cases.

All names, addresses and malformed text are synthetic. Every column has nulls, every table has exact
duplicates, id 1 is a hot key throughout, and timestamps fall on the boundaries that reports use.
"""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
BIGINT = pa.int64()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")

INVALID_TIMESTAMPS = [
    "",
    "not a date",
    "2025-02-30 10:00:00",
    "2025-01-01",
    "2025-01-01T10:00:00",
    " 2025-01-01 10:00:00",
    "2025-01-01 10:00:00\n",
    "2025-01-01 10:00:00Z",
    "2025-1-1 10:00:00",
    "2025-01-01 24:00:00",
    "2025-12-31 23:59:60",
    "0000-01-01 00:00:00",
]
EDGE_CASE_TIMESTAMPS = [
    "1969-12-31 23:59:59",
    "2024-02-29 12:00:00",
    "2024-12-31 23:59:59",
    "2025-01-01 00:00:00",
    "2025-03-09 02:30:00",
    "2025-11-02 01:30:00",
    "2025-12-03 23:59:59",
    "2025-12-04 00:00:00",
]
AMOUNTS = [
    0.0,
    -12.5,
    0.004,
    0.005,
    0.333,
    1.005,
    2.675,
    -1.005,
    10.0,
    10.0,
    30.0,
    99.99,
    NAN,
]
NAMES = [
    *["Ann", "Ann", "ann", " Ann ", "", "NA"],
    *['Bo "B", Jr', "C:\\d\\", "two\r\nlines", "ルヴォ", "😀", "～"],
]
COUNTRIES = ["US", "us", " us", "us\t", "\u00a0US", "", " ", "NA", "é"]
DEVICES = ["mobile", "mobile", "desktop", "Mobile", "tablet ", "", "😀", "～"]
SOURCES = ["email", "paid", "Paid", "", "😀", "～"]
EVENT_TYPES = [
    *["page_view"] * 6,
    *["add_to_cart", "checkout", "purchase"] * 2,
    "Page_View",
    "",
]
CSV_FIELDS = [
    *[
        "7",
        "7",
        "-3",
        "3.0",
        "3.50",
        "007",
        "9223372036854775807",
        "9223372036854775808",
    ],
    *["", "NA", "N/A", "null", "None", " 7", "+7", "1e3", "12,50", "$9.00", "7\n"],
    *[
        "true",
        "FALSE",
        "yes",
        'a "q", b',
        '"',
        "back\\",
        "two\r\nlines",
        "\n\n",
        "ルヴォ",
    ],
]

WHOLESALE_KEYS = {
    "customer": ["c_custkey"],
    "orders": ["o_orderkey", "o_custkey"],
    "lineitem": ["l_orderkey", "l_partkey"],
    "part": ["p_partkey"],
}


class _ShopDataGenerator(random.Random):
    def table(self, rows: int, loaded: bool = True, **columns) -> pa.Table:
        """Generate a table. ``columns`` maps each name to its type and a value list or callable."""

        def generate_value(source):
            if self.random() < 0.06:
                return None
            return source() if callable(source) else self.choice(source)

        records = [
            {name: generate_value(source) for name, (_, source) in columns.items()}
            for _ in range(rows)
        ]
        fields = [(name, dtype) for name, (dtype, _) in columns.items()]
        if loaded:
            with_retries = records + self.sample(records, rows // 10)
            records = [
                row | {"ingestion_timestamp": self.load_time()} for row in with_retries
            ]
            fields.append(("ingestion_timestamp", TIME))
        records += self.choices(records, k=rows // 8)
        self.shuffle(records)
        return pa.Table.from_pylist(records, pa.schema(fields))

    def ids(self, count: int, hot_share: float = 0.3):
        other_ids = [-5, 0, 2**62, *range(2, count)]
        return BIGINT, lambda: (
            1 if self.random() < hot_share else self.choice(other_ids)
        )

    def times(self, start: str, step: timedelta, num_steps: int):
        def generate_timestamp() -> str:
            if self.random() < 0.12:
                return self.choice(INVALID_TIMESTAMPS + EDGE_CASE_TIMESTAMPS)
            jitter = timedelta(seconds=self.choice([0, 0, 0, 1, -1]))
            return str(
                datetime.fromisoformat(start)
                + step * self.randrange(num_steps)
                + jitter
            )

        return TEXT, generate_timestamp

    def load_time(self) -> datetime:
        jitter = timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        return datetime(2025, 11, 22) + timedelta(days=3) * self.randrange(12) + jitter

    def csv_file(self, columns: list[str]) -> str:
        header = self.sample(columns, self.randint(len(columns) - 2, len(columns)))
        header += self.sample(["extra", "Country", "a,b", header[0]], self.randrange(3))
        value_pools = [
            self.sample(CSV_FIELDS, self.randint(1, 4)) for _ in range(len(header) + 1)
        ]
        line_ending = self.choice(["\n", "\r\n"])
        buffer = io.StringIO()
        quoting = self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        buffer.write(self.choice(["", "", "\ufeff", line_ending]))
        writer.writerow(header)
        for _ in range(self.choice([0, 1, 6, 6])):
            num_fields = len(header) + self.choice([0, 0, 0, 0, 1, -2, 1 - len(header)])
            writer.writerow(self.choice(pool) for pool in value_pools[:num_fields])
            buffer.write(self.choice(["", "", "", line_ending]))
        return buffer.getvalue().removesuffix(self.choice(["", line_ending]))


def tables(seed: int) -> dict[str, pa.Table]:
    """Generate all ten shop extracts and the key columns of the wholesale tables."""
    generator = _ShopDataGenerator(seed)
    emails = [f"p{n}@mail.example" for n in range(90)]
    emails += [
        "",
        " P1@Mail.example ",
        "guest@shop.example",
        "GUEST@shop.example",
        "Unknown",
    ] * 2
    generate_recent_time = generator.times("2025-11-20", timedelta(hours=12), 84)[1]
    generate_earlier_time = generator.times("2024-06-01", timedelta(days=5), 110)[1]
    extracts = {
        "customers": generator.table(
            90,
            customer_id=generator.ids(50, hot_share=0.1),
            name=(TEXT, NAMES),
            email=(TEXT, emails),
            country=(TEXT, COUNTRIES),
            age=(BIGINT, [-1, 30, 999]),
            signup_date=(
                TEXT,
                ["2024-02-29", "2025-02-29", "2025-1-1", "2025-01-01 ", ""],
            ),
            marketing_opt_in=(pa.bool_(), [True, False]),
        ),
        "orders": generator.table(
            400,
            order_id=generator.ids(200, hot_share=0.05),
            customer_id=generator.ids(60),
            order_time=(
                TEXT,
                lambda: generator.choice(
                    [generate_recent_time, generate_earlier_time]
                )(),
            ),
            payment_method=(TEXT, ["card", "😀", "～"]),
            discount_pct=(BIGINT, [0, 10]),
            subtotal_usd=(DOUBLE, AMOUNTS),
            total_usd=(DOUBLE, [*AMOUNTS, 12345678.9]),
            country=(TEXT, COUNTRIES),
            device=(TEXT, DEVICES),
            source=(TEXT, SOURCES),
        ),
        "products": generator.table(
            70,
            product_id=generator.ids(50, hot_share=0.1),
            name=(TEXT, NAMES),
            category=(
                TEXT,
                ["Toys", " toys ", "toys\t", "Café", "", "Unknown", *"ABCDEFGHIJ"],
            ),
            price_usd=(DOUBLE, [*AMOUNTS, 99999999.995]),
            cost_usd=(DOUBLE, AMOUNTS),
        ),
        "order_items": generator.table(
            900,
            order_id=generator.ids(150, hot_share=0.15),
            product_id=generator.ids(16),
            quantity=(BIGINT, [-2, 0, 1, 1, 1, 3, 5]),
            unit_price_usd=(DOUBLE, AMOUNTS),
        ),
        "events": generator.table(
            900,
            event_id=generator.ids(300, hot_share=0.1),
            session_id=generator.ids(150),
            timestamp=generator.times("2025-10-29 18:00", timedelta(minutes=30), 24),
            event_type=(TEXT, EVENT_TYPES),
            product_id=generator.ids(30),
            referrer=(TEXT, ["", "https://a.example/?q=" + "x" * 200]),
        ),
        "sessions": generator.table(
            200,
            loaded=False,
            session_id=generator.ids(160),
            device=(TEXT, DEVICES),
            customer_id=generator.ids(30),
            start_time=(TEXT, generate_recent_time),
            source=(TEXT, SOURCES),
        ),
        "shipments": generator.table(
            300,
            loaded=False,
            shipment_id=generator.ids(300),
            order_id=generator.ids(220),
            tracking_number=(TEXT, ["T1", "t1", "😀" * 20, "x" * 21]),
            status=(TEXT, [*["delivered"] * 5, "Delivered", "in transit", "y" * 51]),
            location=(TEXT, ["depot", "z" * 100, "z" * 101]),
            delivery_date=(TIME, generator.load_time),
        ),
        "inventory": generator.table(
            60,
            loaded=False,
            inventory_id=generator.ids(60),
            product_id=generator.ids(30),
            stock=(BIGINT, [-4, 0, 7]),
            quantity_reserved=(BIGINT, [0, 2]),
            warehouse=(TEXT, ["North", "NORTH", "w" * 101]),
        ),
        "tickets": generator.table(
            60,
            loaded=False,
            ticket_id=generator.ids(60),
            customer_id=generator.ids(70),
            order_id=generator.ids(220),
            agent_id=(BIGINT, [1, 2]),
            ticket_category=(TEXT, ["Refund", "c" * 101]),
            status=(TEXT, ["Open", "open", "Closed", "s" * 51]),
            priority=(TEXT, ["Low", "p" * 51]),
            created_at=(TIME, generator.load_time),
        ),
    }
    csv_files = [("orders", ""), ("customers", "\ufeff\r\n"), ("returns", "a,b\n1,x\n")]
    for dataset in ("orders", "customers") * 20:
        csv_files.append(
            (dataset, generator.csv_file(extracts[dataset].column_names[:-1]))
        )
    extracts["csv_files"] = pa.Table.from_pylist(
        [
            {"file_id": file_id, "dataset": dataset, "content": content}
            for file_id, (dataset, content) in enumerate(csv_files)
        ]
    )
    for name, keys in WHOLESALE_KEYS.items():
        extracts[f"wholesale_{name}"] = generator.table(
            40, False, **dict.fromkeys(keys, generator.ids(30))
        )
    return extracts


def write(folder: Path, extracts: dict[str, pa.Table]) -> str:
    """Write each extract as two Parquet files and return the output directory."""
    for name, table in extracts.items():
        dataset_dir = folder / f"shop_{name}.parquet".removeprefix("shop_wholesale_")
        dataset_dir.mkdir()
        midpoint = len(table) // 2
        pq.write_table(table.slice(0, midpoint), dataset_dir / "a.parquet")
        pq.write_table(table.slice(midpoint), dataset_dir / "b.parquet")
    return str(folder)
