"""Builders for small marketplace test datasets. All data is synthetic, including the deliberately corrupted text."""

from __future__ import annotations

import csv
import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from latewatch.plans.ingest import FEED_FIELDS
from latewatch.sources.schemas import INPUT_TABLES

Tables = dict[str, list[dict]]

NAN, INFINITY = float("nan"), float("inf")
# Daylight saving time starts between these two dates in the test time zone.
BOUGHT = datetime(2024, 3, 3, 9, 30)
PROMISED = datetime(2024, 3, 12)

VALID_REQUEST = {
    "estimated_delivery_days": 9.5,
    "order_total_value": 120.4,
    "avg_freight_value": 14.25,
    "n_items": 2,
    "payment_installments": 4,
    "purchase_month": 5,
    "purchase_day_of_week": 0,
    "customer_state": "RJ",
    "primary_seller_state": "SP",
    "primary_product_category": "panelas_potes",
    "payment_type": "boleto",
}

_line_ids = count()


def make_row(table: str, *values: object, **overrides: object) -> dict:
    """Build a row of ``table``, assigning ``values`` to its leading columns in order. Omitted columns are null."""
    return {**dict(zip(INPUT_TABLES[table].names, values)), **overrides}


def order(
    order_id: str | None,
    customer_id: str | None = "c",
    late_by: timedelta = timedelta(),
    **overrides,
) -> dict:
    """Build a ``raw_orders`` row for a delivered order."""
    timestamps = (BOUGHT, str(BOUGHT), BOUGHT, PROMISED + late_by, PROMISED)
    return make_row(
        "raw_orders", order_id, customer_id, "delivered", *timestamps, **overrides
    )


def update(
    update_id: int, changed_hour: int, received_hour: int, changed_order: dict
) -> dict:
    changed_at, received_at = (
        datetime(2025, 1, 6) + timedelta(hours=hour)
        for hour in (changed_hour, received_hour)
    )
    return make_row(
        "order_updates", update_id, changed_at, received_at, **changed_order
    )


def build_request_body(**overrides: object) -> str:
    return json.dumps({**VALID_REQUEST, **overrides})


def csv_lines(feed: str, file_name: str, records: Sequence[str | None]) -> list[dict]:
    lines = [",".join(FEED_FIELDS.get(feed, ["unknown"])), *records]
    return [
        make_row("csv_lines", next(_line_ids), feed, file_name, line_no, BOUGHT, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def write(folder: Path, tables: Mapping[str, Sequence[dict]], files: int = 1) -> str:
    """Write each input table as ``files`` Parquet files. Tables missing from ``tables`` are written empty."""
    for table_name in INPUT_TABLES:
        for part in range(files):
            append_parquet_file(
                folder, table_name, tables.get(table_name, [])[part::files]
            )
    return str(folder)


def append_parquet_file(folder: Path, table_name: str, rows: Sequence[dict]) -> None:
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_TABLES[table_name])
    )
    # Write to a hidden file and then rename it, so a running stream never reads a partial file.
    pq.write_table(arrow_table, table_dir / ".arriving")
    (table_dir / ".arriving").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_csv_delivery(folder: Path, tables: Tables) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for feed, fields in FEED_FIELDS.items():
        with open(folder / f"{feed}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.DictWriter(file, fields, extrasaction="ignore")
            writer.writeheader()
            writer.writerows(tables[f"raw_{feed}"])
    return str(folder)


def generate_clean_tables(n_orders: int = 200) -> Tables:
    """Generate raw tables that pass every data quality check. Orders to state AM are usually late, others rarely."""
    rng = Random(1)
    states = [rng.choice(["SP", "SP", "RJ", "AM"]) for _ in range(n_orders)]
    is_late = [rng.random() < (0.8 if state == "AM" else 0.05) for state in states]
    ids = range(n_orders)
    return {
        "raw_customers": [
            make_row("raw_customers", f"c{n}", f"u{n}", "01234", "vila", states[n])
            for n in ids
        ],
        "raw_sellers": [
            make_row("raw_sellers", f"s{n}", None, "04321", "porto", "SP")
            for n in range(5)
        ],
        "raw_products": [
            make_row("raw_products", f"p{n}", f"kind_{n % 3}", 1.0, 2.0, 3.0, 4.0)
            for n in range(7)
        ],
        "raw_orders": [
            order(f"o{n}", f"c{n}", timedelta(days=2 if is_late[n] else -2))
            for n in ids
        ],
        "raw_order_items": [
            make_row(
                "raw_order_items",
                f"o{n}",
                1,
                f"p{n % 7}",
                f"s{n % 5}",
                Decimal(20 + n),
                Decimal("7.50"),
            )
            for n in ids
        ],
        "raw_order_payments": [
            make_row("raw_order_payments", f"o{n}", "boleto", 1 + n % 4, Decimal(30))
            for n in ids
        ],
        "raw_order_reviews": [
            make_row(
                "raw_order_reviews",
                f"o{n}",
                f"r{n}",
                2 if is_late[n] else 5,
                PROMISED,
                'ok,\n"fine"',
            )
            for n in ids
        ],
    }


def generate_edge_case_tables(seed: int = 7) -> Tables:
    """Generate all input tables with hot keys on both sides of every join, duplicates, nulls and boundary values."""
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_edge_case_dimensions(rng),
        **_generate_edge_case_facts(rng),
        **_generate_edge_case_logs(rng),
        "csv_lines": _generate_edge_case_csv_lines(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


class _RandomDataGenerator(Random):
    def of(self, *values: object) -> object:
        return self.choice(values)

    def mostly(self, typical_value: object, *edge_cases: object) -> object:
        return typical_value if self.random() < 0.92 else self.choice(edge_cases)

    def key(self, prefix: str, n_keys: int, hot: int) -> str | None:
        """Return one of ``n_keys`` foreign keys. About a third are the ``hot`` key; a few are null, empty or orphaned."""
        return self.mostly(
            f"{prefix}{self.of(hot, self.randrange(n_keys), self.randrange(n_keys))}",
            None,
            "",
            "unknown",
        )

    def money(self) -> Decimal | None:
        amount = Decimal(self.randrange(1, 40000)) / 100
        return self.mostly(amount, None, Decimal(0), Decimal(-5), Decimal("9999999.99"))

    def state(self) -> str | None:
        return self.mostly(
            self.of("SP", "SP", "RJ", "AM"), " sp ", "\tSP", "", "ÁB", None
        )

    def city(self) -> str | None:
        return self.of(
            "são d'oeste", " VILA-MIRIM ", 'the "2nd", \\ town', "two\nlines", "", None
        )

    def order(self, order_id: str | None) -> dict:
        purchased_at = datetime(2023, 11, 1) + timedelta(
            seconds=self.randrange(150 * 86400)
        )
        estimated_delivery = datetime.combine(
            purchased_at.date(), datetime.min.time()
        ) + timedelta(days=self.randrange(5, 30))
        # Cover the delay bucket boundaries, one second either side, and a rounding tie (432 seconds is 0.005 days).
        late_by = timedelta(
            days=self.of(-20, -9, -5, -3, -3, 0, 0, 7, 40),
            seconds=self.of(-1, 0, 1, 432, 1296, 50000),
        )
        return make_row(
            "raw_orders",
            order_id,
            self.key("c", 60, hot=0),
            self.of(
                *["delivered"] * 9,
                " Delivered ",
                "shipped",
                self.of("delivered\t", "canceled", "", None),
            ),
            self.mostly(purchased_at, None),
            self.mostly(
                str(purchased_at),
                "2024-03-10 02:30:00",
                " 2024-02-29 ",
                "2023-02-29",
                "2024-01-01T10:00:00",
                None,
            ),
            purchased_at,
            self.mostly(estimated_delivery + late_by, None),
            self.mostly(estimated_delivery, None),
        )


def _generate_edge_case_dimensions(rng: _RandomDataGenerator) -> Tables:
    def make_address() -> tuple:
        return (
            rng.mostly("01234", " 7 ", "1e3", "1234567890", "-12", "", None),
            rng.city(),
            rng.state(),
        )

    def make_measurement() -> float | None:
        return rng.of(12.0, 1.005, -2.675, 0.0, 1e16, NAN, INFINITY, None)

    def make_ids(prefix: str, n_keys: int, hot: int) -> list[str | None]:
        return [
            *(f"{prefix}{n}" for n in (*range(n_keys), 5, 6, *[hot] * 17)),
            None,
            None,
            "",
        ]

    categories = (
        "óculos",
        " ÓCULOS ",
        "toys",
        "",
        None,
        *(f"kind_{n}" for n in range(14)),
    )
    return {
        "raw_customers": [
            make_row("raw_customers", key, rng.key("u", 40, hot=0), *make_address())
            for key in make_ids("c", 60, 1)
        ],
        "raw_sellers": [
            make_row("raw_sellers", key, rng.of("Shop", "", None), *make_address())
            for key in make_ids("s", 30, 0)
        ],
        "raw_products": [
            make_row(
                "raw_products",
                key,
                rng.choice(categories),
                make_measurement(),
                make_measurement(),
                make_measurement(),
                make_measurement(),
            )
            for key in make_ids("p", 40, 1)
        ],
    }


def _generate_edge_case_facts(rng: _RandomDataGenerator) -> Tables:
    def make_item() -> dict:
        keys = (
            rng.key("o", 150, hot=0),
            rng.mostly(1, None),
            rng.key("p", 40, hot=0),
            rng.key("s", 30, hot=0),
        )
        return make_row("raw_order_items", *keys, rng.money(), rng.money())

    def make_payment() -> dict:
        payment_type = rng.mostly(rng.of("boleto", "voucher"), " Boleto", "", None)
        return make_row(
            "raw_order_payments",
            rng.key("o", 150, hot=1),
            payment_type,
            rng.mostly(3, 0, 24, None),
            rng.money(),
        )

    def make_review() -> dict:
        score = rng.mostly(rng.of(1, 2, 4, 5, 5, 5), 0, 11, None)
        return make_row(
            "raw_order_reviews",
            rng.key("o", 150, hot=2),
            "r",
            score,
            rng.mostly(PROMISED, None),
        )

    orders = [order(f"o{n}", f"c{n}", timedelta(days=n - 2)) for n in range(5)]
    orders += [rng.order(f"o{n}") for n in (*range(5, 150), 8, 9)] + [
        orders[3],
        order(None),
    ] * 17
    updates = [
        update(n, rng.randrange(4), n // 3, rng.order(rng.key("o", 170, hot=4)))
        for n in range(150)
    ]
    return {
        "raw_orders": orders,
        "raw_order_items": [make_item() for _ in range(450)],
        "raw_order_payments": [make_payment() for _ in range(330)],
        "raw_order_reviews": [make_review() for _ in range(330)]
        + [make_row("raw_order_reviews", "o3", "r", 1)],
        "order_updates": updates + updates[::9],
    }


def _generate_edge_case_logs(rng: _RandomDataGenerator) -> Tables:
    def make_export(row_id: int) -> dict:
        is_current = row_id >= 300
        return make_row(
            "feature_exports",
            row_id,
            "current" if is_current else "reference",
            date(2024, 7, rng.of(8, 15, 22) if is_current else 1),
            rng.mostly(
                round(rng.uniform(2, 30) + 3 * is_current, 1), NAN, -INFINITY, None
            ),
            rng.mostly(round(rng.lognormvariate(4, 1), 2), 0.0, -0.0, 1e6),
            7.1,
            rng.of(1, 1, 1, 2, 3),
            rng.mostly(rng.randrange(1, 12), None),
            rng.randrange(1, 7) + 6 * is_current,
            rng.randrange(7),
            rng.state(),
            "SP",
            rng.of("óculos", "toys", "it's", "", "new" if is_current else "old"),
            rng.mostly("boleto", "voucher", None),
        )

    def make_score(score_id: int) -> dict:
        return make_row(
            "model_scores",
            score_id,
            rng.mostly(
                rng.of(300, rng.randrange(300, 600), rng.randrange(300, 600)), None, -1
            ),
            rng.mostly(rng.of("first", "second"), "", None),
            datetime(2024, 10, 27, 23) + timedelta(hours=rng.randrange(200)),
            rng.of(
                rng.random(),
                rng.of(
                    0.0,
                    0.12345,
                    0.29,
                    0.4,
                    0.49996,
                    0.5,
                    0.57,
                    0.7,
                    1.0,
                    1.5,
                    NAN,
                    None,
                ),
            ),
        )

    def make_request(request_id: int) -> dict:
        edge_case_value = rng.of(
            None, True, "7", " 7", 3.0, 3.5, 13, -1, 2**31, "1e999", "", [1], {"a": 1}
        )
        mutated_body = build_request_body(
            **{
                rng.choice(list(VALID_REQUEST)): edge_case_value
                for _ in range(rng.randrange(3))
            }
        )
        body = rng.mostly(
            mutated_body,
            None,
            "",
            "[]",
            "{}",
            "null",
            mutated_body[:-1],
            mutated_body + "x",
            mutated_body + mutated_body,
        )
        sent_at = datetime(2024, 11, 2, 22) + timedelta(minutes=20 * request_id)
        return make_row(
            "score_requests",
            request_id,
            sent_at,
            sent_at + timedelta(days=rng.of(0, 6)),
            body,
        )

    exports = [
        {**make_export(n), "is_delayed": rng.mostly(int(rng.random() < 0.3), -1, None)}
        for n in range(600)
    ]
    exports[300]["is_delayed"] = 1
    exports.append(
        make_row("feature_exports", 600, "current", date(2024, 7, 29), is_delayed=0)
    )
    scores = [make_score(n) for n in range(900)] + [
        make_row("model_scores", 900, 600, "one_class", BOUGHT, 0.2)
    ]
    requests = [make_request(n) for n in range(300)]
    return {
        "feature_exports": exports,
        "model_scores": scores + scores[::11],
        "score_requests": requests + requests[::7],
    }


def _generate_edge_case_csv_lines() -> list[dict]:
    malformed_records = [
        None,
        "",
        '"',
        'a"b,c,d,e',
        '"a"b,c,d,e',
        "a,b\nc,d,e",
        "one field",
        ",,,,,,,,,,",
    ]
    records = {
        "customers": ["c1,u1,01234,vila,SP", '"c2","",, padded ,"s""p"'],
        "sellers": ["s1,04321,porto,SP", ",,,"],
        "products": ["p1,toys,1.5,-2,0.0,007", 'p2,,1e3,NaN,.5,"19,90"'],
        "orders": [
            "o1,c1,delivered,2024-03-10 02:30:00,soon,2024-02-29,2024-03-20 10:00:00,2024-03-15",
            'o2,c9, Shipped ,2023-02-29,, 2024-01-01,"2024-01-01T10:00:00",2024-01-01 25:00:00',
        ],
        "order_items": [
            "o1,1,p1,s1,10.005,-0.125",
            "o1,9223372036854775808,p2,s9,9999999999.995,+1",
        ],
        "order_payments": ["o1,boleto,1,10", "o1,voucher,2147483648,5."],
        "order_reviews": [
            'o1,r1,5,2024-03-21,"a, ""b""\\\r\n🙂 "',
            "o2,r2,-7,, back\\slash",
            "o3,r3,4.0,x,",
        ],
        "geolocation": ["01234,-23.5,-46.6"],
    }
    lines = [
        line
        for feed in records
        for line in csv_lines(
            feed, f"{feed}.csv", [*records[feed] * 2, *malformed_records]
        )
    ]
    return lines + csv_lines("orders", "orders_empty.csv", [])
