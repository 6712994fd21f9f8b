"""Generate a small synthetic shop dataset with frequent edge cases.

IDs include duplicate, negative and 64-bit values. Keys are skewed, with a third of the rows on one hot key. Strings
differ only in case or whitespace, amounts have fractional cents, and timestamps have fractional seconds and fall
in the daylight saving time gap. The malformed payloads are also synthetic.
"""

import json
import random
from datetime import datetime, timedelta
from typing import Any

from tests.builders import (
    Record,
    api_cart,
    api_product,
    api_user,
    landed,
    line,
    numbered,
    page,
    product,
    run,
    user,
)

LARGE_ID = 5_000_000_000
NAMES = ["Ada", " ada", "ADA ", "Bén", "Bén", "李", 'C"y\n', "", " ", None]
CATEGORIES = ["audio", "Audio", " audio", "café", "toys", "", None]
PRICES = [0.005, 1.005, 19.99, 50.0, 50.01, 100.0, 249.125]
DST_GAP_TIMESTAMP = datetime(2025, 3, 9, 2, 30, 0, 250_000)


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    return _ShopDataGenerator(random.Random(seed)).tables()


class _ShopDataGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._pick = rng.choice

    def tables(self) -> dict[str, list[Record]]:
        users = [self._user(user_id) for user_id in range(-1, 30) if user_id % 7]
        products = [
            self._product(product_id) for product_id in range(1, 20) if product_id % 4
        ]
        carts = [self._cart(LARGE_ID + offset) for offset in range(120) if offset % 9]
        staged_carts = [
            *carts[:8],
            carts[8] * 2,
            *(self._cart(LARGE_ID + offset) for offset in range(100, 135)),
        ]
        return {
            "users_table": self._with_copies(users),
            "products_table": self._with_copies(products),
            "carts_table": self._with_copies([row for cart in carts for row in cart]),
            "staging_users": [
                *users[:3],
                *map(self._user, range(20, 34)),
                *[self._user(40)] * 2,
            ],
            "staging_products": [
                *products[:2],
                *map(self._product, range(8, 23)),
                *[self._product(4)] * 2,
            ],
            "staging_carts": [row for cart in staged_carts for row in cart],
            "raw_users": self._landed(
                [self._user_record(self._id(45)) for _ in range(150)]
            ),
            "raw_products": self._landed(
                [self._product_record(self._id(30), float("nan")) for _ in range(150)]
            ),
            "raw_carts": self._landed(
                [self._cart_record(self._id(200, LARGE_ID), 0.04) for _ in range(250)]
            ),
            "api_responses": self._responses(),
            "run_log": self._with_copies([self._log_entry() for _ in range(60)]),
        }

    def _id(self, cardinality: int, base: int = 0) -> int | None:
        return self._chance.choices(
            [base + self._hot(cardinality), None, 0, -2], [30, 1, 1, 1]
        )[0]

    def _hot(self, cardinality: int) -> int:
        return (
            1 if self._chance.random() < 1 / 3 else self._chance.randrange(cardinality)
        )

    def _time(self) -> datetime:
        return self._pick(
            [
                DST_GAP_TIMESTAMP,
                *(run(self._chance.randrange(-400, 20)) for _ in range(8)),
            ]
        )

    def _sometimes_null(self, value: Any, null_rate: float = 0.1) -> Any:
        return None if self._chance.random() < null_rate else value

    def _with_copies(self, rows: list[Record]) -> list[Record]:
        with_duplicates = [
            *rows,
            *self._chance.sample(rows, len(rows) // 8),
            *[rows[1]] * (len(rows) // 2),
        ]
        return self._chance.sample(with_duplicates, len(with_duplicates))

    def _user(self, user_id: int) -> Record:
        return user(
            user_id,
            first_name=self._pick(NAMES),
            gender=self._pick(["female", "Male ", "", None]),
            age=self._pick([-1, 0, 30, 30, 30, 119, 120, None]),
            street=self._pick(NAMES),
            city=self._pick(["Oakton", "OAKTON", "Elmby", "unknown", None]),
            load_timestamp=self._time(),
        )

    def _product(self, product_id: int) -> Record:
        return product(
            product_id,
            self._pick(CATEGORIES),
            brand=self._pick(NAMES),
            load_timestamp=self._time(),
        )

    def _cart(self, cart_id: int) -> list[Record]:
        user_id = self._hot(40)
        lines = self._lines(1)
        timestamp = self._time()
        total = round(
            sum(qty * price for _, qty, price in lines) + self._pick([0, 0, 0.004, 1]),
            3,
        )
        shared = {"total_cart_value": total, "load_timestamp": timestamp}
        return [
            line(cart_id, user_id, product_id, quantity=qty, price=price, **shared)
            for product_id, qty, price in lines
        ]

    def _lines(self, min_lines: int) -> list[tuple[int, int, float]]:
        ids = self._pick(
            [
                [1, 2, 3, 5, 6],
                *(
                    [self._hot(24) for _ in range(count)]
                    for count in range(min_lines, 7)
                ),
            ]
        )
        return [
            (product_id, self._pick([-1, 0, 1, 1, 2, 3]), self._pick(PRICES))
            for product_id in ids
        ]

    def _user_record(self, record_id: int | None) -> Record:
        record = api_user(
            record_id,
            self._pick(["Oakton", "oakton", None]),
            firstName=self._pick(NAMES),
        )
        return record | {
            name: self._sometimes_null(record[name]) for name in ("age", "address")
        }

    def _product_record(self, record_id: int | None, *extra_prices: float) -> Record:
        price = self._pick([*PRICES, 60, None, *extra_prices])
        return api_product(
            record_id, price, self._pick(CATEGORIES), brand=self._sometimes_null("Pott")
        )

    def _cart_record(self, record_id: int | None, null_rate: float) -> Record:
        record = api_cart(record_id, self._hot(45), *self._lines(0))
        line_items = [
            self._sometimes_null(
                {k: self._sometimes_null(v, null_rate / 3) for k, v in item.items()},
                null_rate,
            )
            for item in record["products"]
        ]
        record |= {"total": round(record["total"], 3), "products": line_items}
        return record | {
            k: self._sometimes_null(record[k], null_rate)
            for k in ("userId", "total", "products")
        }

    def _landed(self, records: list[Record]) -> list[Record]:
        runs = [0, 1, 28, 29, 32.4, 57.00001, 90]
        update_runs = [None, -300, -108, -16, 3, 3.5, 32.4, 60, 95]
        return self._with_copies(
            [
                landed(record, index, self._pick(runs), self._pick(update_runs))
                for index, record in enumerate(records)
            ]
        )

    def _responses(self) -> list[Record]:
        pages = []
        for run_no in range(100, 106):
            id_span = 8 * (run_no - 99)
            for _ in range(2):
                carts = [
                    self._cart_record(LARGE_ID + 110 + self._hot(3 * id_span), 0)
                    for _ in range(6)
                ]
                tiers = self._chance.choices([1, "1", [], {}, True], k=9)
                users = [
                    self._user_record(self._id(30 + id_span)) | {"tier": tier}
                    for tier in tiers
                ]
                pages += [
                    page(
                        "users",
                        run_no,
                        json.dumps(
                            {"total": 9, "users": users}, indent=1, ensure_ascii=False
                        ),
                    ),
                    page(
                        "products",
                        run_no,
                        [
                            self._product_record(self._id(10 + id_span // 2))
                            for _ in range(8)
                        ],
                    ),
                    page("carts", run_no, carts),
                ]
        pages += [
            page("users", 100, "{}"),
            page("users", 101, None, None),
            page("users", 102, [api_user(999, firstName=7)]),
            page("users", 103, '{"users": null}'),
            page("products", 100, "<html></html>", 503),
            page("products", 102, [api_product(999, "60")]),
            page("products", 103, []),
            page("products", 104, '{"products": {"id": 1}}'),
            page("carts", 101, [api_cart(3, None)]),
            page("carts", 102, '{"carts": [{"id": 9'),
            page("carts", 103, [api_cart(2 * LARGE_ID, None, (1, 1, 1.0))]),
            page("carts", 104, [api_cart(None, 1)]),
        ]
        return numbered(self._chance.sample(pages, len(pages)))

    def _log_entry(self) -> Record:
        data_type = self._pick(["users", "products", "carts"])
        statuses = [
            "EXTRACTED",
            "FAILED",
            "success",
            *(["SUCCESS"] if data_type != "products" else []),
        ]
        timestamp = run(self._pick([0, 1, 2, 3, 11, 12])) - self._pick(
            [timedelta(0), timedelta(microseconds=1)]
        )
        return {
            "data_type": data_type,
            "run_timestamp": timestamp,
            "last_run_timestamp": timestamp,
            "status": self._pick(statuses),
            "records_processed": self._chance.randrange(3),
            "error_message": self._pick([None, "made up"]),
        }
