"""Build small raw tables for tests. All data, including the invalid values, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketgauge.sources.schemas import RAW_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
START = datetime(2022, 1, 1)

# Synthetic, deliberately malformed timestamp strings.
INVALID_TIMESTAMPS = [
    "",
    "n/a",
    "2022-02-30 10:00:00",
    "0000-01-01 00:00:00",
    "2022-03-01 24:00:00",
    "2022-03-01 10:00:60",
    "2022-3-1 10:00:00",
    "2022-03-01T10:00:00",
    "2022-03-01 10:00:00.5",
    " 2022-03-01 10:00:00",
    "2022-03-01 10:00:00\n",
    "2022-03-01",
]
COMMENTS = [
    None,
    "",
    "Late, LATE!",
    "não veio",
    "nao veio 2x",
    "a b c d e f",
    "broken_box 🙂",
]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all nine raw tables and return the directory path. Omitted tables are written empty."""
    for table_name in RAW_SCHEMAS:
        add_file(folder, table_name, tables.get(table_name, []))
    return str(folder)


def add_file(folder: Path, table_name: str, rows: list[tuple]) -> None:
    """Atomically add a Parquet file to a raw table, so streams never read a partial file."""
    fields = [field.split() for field in RAW_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    target_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    temp_path = table_dir / ".incoming"
    pq.write_table(pa.Table.from_pylist(records, schema), temp_path)
    temp_path.rename(target_path)


def order(
    order_id: str, customer: str = "c", day: float = 0, delay: int | None = 0
) -> tuple:
    """Build an order row purchased ``day`` days after ``START``, due for delivery ten days later."""
    purchased_at = START + timedelta(days=day)
    due_at = START + timedelta(days=int(day) + 10)
    delivered_at = None if delay is None else due_at + timedelta(days=delay, hours=15)
    shipped_at = purchased_at + timedelta(days=2)
    return (
        order_id,
        customer,
        "delivered",
        purchased_at,
        purchased_at,
        shipped_at,
        delivered_at,
        due_at,
    )


def item(
    order_id: str,
    item_number: int = 1,
    product: str = "p",
    seller: str = "s",
    price: float | None = 10.0,
    freight: float | None = 1.0,
    deadline: str | None = None,
) -> tuple:
    return order_id, item_number, product, seller, deadline, price, freight


def review(
    order_id: str,
    score: int | None,
    answered_at: str | None = "2022-01-20 12:00:00",
    review_id: str = "r",
    comment: str | None = None,
) -> tuple:
    return review_id, order_id, score, None, comment, answered_at, answered_at


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables with nulls, ties, duplicates, orphaned keys and one hot key per entity type.

    A third of the order items are duplicates of a single row.
    """
    rng = random.Random(seed)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.12 else value

    def sample_skewed_id(prefix: str, cardinality: int) -> str:
        return f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"

    def format_dirty_timestamp(timestamp: datetime) -> str | None:
        return maybe_null(
            rng.choice(INVALID_TIMESTAMPS)
            if rng.random() < 0.1
            else f"{timestamp:%F %T}"
        )

    zip_codes = [
        "01037",
        "1037",
        " 20040 ",
        "30110",
        "40020",
        "50030",
        "60000",
        "70000",
        None,
    ]
    prices = [0.0, -5.0, 9.9, 19.9, 19.9, 42.123456789]
    states = ["AA", "aa", "BB", None]
    categories = [
        "casa",
        "Casa",
        "casa ",
        "ferramentas",
        "brinquedos",
        "sem_nome",
        "ção",
        None,
    ]
    tables: dict[str, list[tuple]] = {name: [] for name in RAW_SCHEMAS}
    tables["raw_category_names"] = [
        ("casa", 'home, "garden"'),
        ("ferramentas", "tools"),
        ("brinquedos", "tools"),
        ("sem_nome", None),
    ]
    tables["raw_geolocation"] = [("60000", 1.5, None, "city", "AA")] + [
        (
            code,
            maybe_null(rng.uniform(-30, 0)),
            maybe_null(rng.uniform(-60, -35)),
            "city",
            "AA",
        )
        for code in [*zip_codes[:6], None] * 5
    ]
    tables["raw_sellers"] = [
        (f"s{n}", zip_codes[n % 9], "São X", states[n % 4]) for n in range(13)
    ]
    tables["raw_customers"] = [
        (f"c{n}", f"u{n % 150}", rng.choice(zip_codes), " city", rng.choice(states))
        for n in range(230)
    ]
    tables["raw_products"] = [
        (
            f"p{n}",
            categories[n % 8],
            *(maybe_null(rng.randrange(40) / 2) for _ in range(4)),
        )
        for n in range(40)
    ]

    for order_number in range(700):
        order_id = f"o{order_number}"
        # Use whole hours to create timestamp ties. One timestamp falls in a DST gap.
        day = (
            71 + 2 / 24
            if order_number == 1
            else rng.randrange(600) + rng.randrange(24) / 24
        )
        _, customer, status, purchased_at, *milestones = order(
            order_id, sample_skewed_id("c", 250), day, rng.randrange(-12, 9)
        )
        if order_number % 40 != 39:
            tables["raw_orders"].append(
                (order_id, customer, status, purchased_at, *map(maybe_null, milestones))
            )
        for item_number in range(1, 150 if order_number == 0 else rng.randrange(1, 6)):
            product = sample_skewed_id("p", 44)
            seller = sample_skewed_id("s", 15)
            price = rng.choice([*prices, rng.randrange(9999) / 100])
            price = None if product == "p7" or seller == "s4" else maybe_null(price)
            freight = maybe_null(rng.choice([0.0, 10.0, rng.randrange(3000) / 100]))
            deadline = format_dirty_timestamp(
                purchased_at + timedelta(days=rng.randrange(1, 4))
            )
            row = item(order_id, item_number, product, seller, price, freight, deadline)
            tables["raw_order_items"] += [row] * rng.choice([1] * 9 + [2])
        for sequence in range(1, rng.randrange(1, 5)):
            payment_type = maybe_null(
                rng.choice(["voucher", "Voucher", "voucher ", "cartão", ""])
            )
            row = (
                order_id,
                sequence,
                payment_type,
                maybe_null(rng.randrange(5)),
                maybe_null(19.9),
            )
            tables["raw_payments"] += [row] * rng.choice([1] * 9 + [2])
        for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
            answered_at = format_dirty_timestamp(
                purchased_at + timedelta(days=rng.choice([-1, 0, 12, 12, 60, 61]))
            )
            comment = COMMENTS[len(tables["raw_reviews"]) % len(COMMENTS)]
            score = maybe_null(rng.randrange(6))
            row = review(order_id, score, answered_at, rng.choice("rRé"), comment)
            tables["raw_reviews"] += [row] * rng.choice([1] * 9 + [2])

    tables["raw_order_items"] += [tables["raw_order_items"][-1]] * 850
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
