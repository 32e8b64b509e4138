"""Small synthetic versions of every dataset, covering the edge cases the schemas allow.

The data has nulls throughout, a hot customer key with a third of the rows, many exact duplicates,
timestamps on the jobs' time boundaries, and deliberately malformed JSON and XML.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from featureloom.plans.defaults import DEFAULT_AS_OF, SERVED_FEATURES
from featureloom.schemas import DATASETS
from tests.support import at, write_parquet

HOT_KEY = "walk-in"
IDS = [
    HOT_KEY,
    "WALK-IN",
    "walk-in ",
    "",
    "o'hara",
    "é",
    "\uffee",
    "😀",
    *(f"c{n}" for n in range(30)),
]
FEATURES = [
    *SERVED_FEATURES,
    "Tx_Count_30d",
    "with.dot `and` space",
    "constant",
    "never_known",
]
CATEGORIES = ["Electronics", "Clothing", "Food", "Books", "books", "Food ", "", "a|b"]
AMOUNTS = [0.0, 99.99, 100.0, 0.005, -0.005, 1.005, 2.675, -100.0, 0.1, 25_000.0]
BOUNDARIES = [
    DEFAULT_AS_OF,
    at("2025-10-31 23:00"),
    at("2025-10-15"),
    at("2025-10-02"),
    at("2025-10-01"),
    at("2025-09-15"),
    at("2025-10-08"),
    at("2025-08-01 02:00"),
    at("2025-07-02 02:00"),
    at("2025-10-31 02:00"),
    at("2025-10-28"),
    at("2025-09-30"),
    at("2025-03-09 02:30"),
    at("2025-11-02 01:30"),
    at("1970-01-01"),
]
PAYLOADS = [
    '{"promo":"A1","items":[{"sku":"p1","qty":1},{"sku":"p1","qty":1}]}',
    ' { "items": [{"qty":"-3","sku":null},{"sku":7},null,5,[1]], "promo": null } ',
    '{"promo":"","items":[]}',
    '{"promo":7310,"items":{"sku":"p1"}}',
    '{"Promo":"B","deal":{"promo":"C"},"items":"[1,2]"}',
    '{"promo":" Z\\u00c9 \\"x\\"","items":[{"sku":"p\\t2","qty":2.0},{"qty":2147483648}]}',
    '{"promo":"NO_PROMO","items":[{"qty":" 1"},{"qty":"+1"},{"qty":true},{"qty":"007"}]}',
    '{"promo":"null","items":null}',
    '{"promo":"cut","items":[{"sku":"p1"',
    '{"promo":"tail"} and more',
    '{"promo":"one"},{"promo":"two"}',
    "{'promo':'single quotes'}",
    '[{"promo":"listed"}]',
    "null",
    "{}",
    "",
]
PROFILES = [
    '{"name":"Ab \\"C\\"","age":41,"city":"Oz"}',
    '{"name":"","age":"25","City":"Oz"}',
    '{"name":" pad ","age":"unknown","home":{"city":"Oz"}}',
    '{"name":null,"age":30.5,"city":7}',
    '{"age":-2147483648}',
    '{"name":"cut","age":61,"city":"O',
    '["name"]',
]
EXPORT_AMOUNTS = [12, -12.5, "47.25", None, "12,50", "n/a", "", " 1", "1.", True, 0.001]
EXPORT_TIMES = [
    "2025-06-01 00:12:10",
    "2025-06-01 01:32:20.633348",
    "2024-02-29 23:59:59.5",
    "2025-03-09 02:30:00",
    None,
    "2025-02-30 10:00:00",
    "2025-06-01 24:00:00",
    "2025-06-01T00:12:10",
    "2025-06-01 00:12:10.1234567",
    "14/06/2025 09:05",
]


def write_edge_case_data(data_dir: Path, seed: int = 0) -> Path:
    """Write each dataset as a directory of two Parquet files."""
    generator = _DatasetGenerator(seed)
    for name, schema in DATASETS.items():
        rows = getattr(generator, name)()
        generator.random.shuffle(rows)
        for part in range(2):
            write_parquet(
                data_dir / f"{name}.parquet" / f"{part}.parquet", schema, rows[part::2]
            )
    return data_dir


def write_empty_data(data_dir: Path) -> Path:
    """Write each dataset as a Parquet file with no rows."""
    for name, schema in DATASETS.items():
        write_parquet(data_dir / f"{name}.parquet", schema, [])
    return data_dir


class _DatasetGenerator:
    """Generates the rows for each dataset through a method of the same name."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def customer_transactions(self) -> list[tuple]:
        return self._with_copies([self._transaction(range(500)) for _ in range(600)])

    def transaction_batches(self) -> list[tuple]:
        arrival_times = [
            at("2025-10-30"),
            at("2025-10-31 12:00"),
            at("2025-10-31 23:00"),
            DEFAULT_AS_OF,
        ]
        rows = [
            (*self._transaction(range(400, 700)), self.pick(arrival_times))
            for _ in range(300)
        ]
        return self._with_copies(rows)

    def transaction_files(self) -> list[tuple]:
        bodies = [self._export() for _ in range(150)] + [
            None,
            '"end of export"',
            *PAYLOADS,
        ]
        records = [("a.json", "json", body) for body in bodies]
        records += [
            ("a.xml", "xml", body) for body in (None, "<transaction/>", "<transaction>")
        ]
        return [(record_id, *record) for record_id, record in enumerate(records)]

    def feature_store(self) -> list[tuple]:
        rows = []
        for _ in range(1500):
            name = self.pick(FEATURES)
            value = {"constant": 0.1, "never_known": None}.get(name, self._amount())
            source = self.pick(["job", "Job", "", "é"])
            timestamps = (self._time(), self._time())
            rows.append(self._holed("id", self._id(), name, value, *timestamps, source))
        return self._with_copies(rows)

    def feature_definitions(self) -> list[tuple]:
        def make_definition() -> tuple:
            allow_null = self.pick([True, False])
            ttl_hours = self.pick([0, 1, 408, 720])
            return self._holed(
                "amount", "text", 0.0, 100.0, allow_null, ttl_hours, share=0.25
            )

        return [
            (name, *make_definition())
            for name in [*SERVED_FEATURES[1:], "planned", "never_known"]
        ]

    def customers(self) -> list[tuple]:
        def make_attributes() -> tuple:
            return self._holed(
                self.pick(["Premium", "Premium", "Basic", "premium", "Premium "]),
                self.pick([-1, 0, 20, 21, 30, 40, 41, 60, 61, 92, 123]),
                self.pick(["F", "M", ""]),
                self.pick(["Oz", "oz", "Ys"]),
                self.pick(["A", "A|a", "AB", ""]),
            )

        return [
            (customer_id, *make_attributes()) for customer_id in [*IDS[:-4], "idle"]
        ]

    def customer_data(self) -> list[tuple]:
        return [
            self._holed(self._id(), profile, self._time()) for profile in PROFILES * 3
        ]

    def products(self) -> list[tuple]:
        vectors = [
            [0.1, 0.2, 0.3],
            [1.5, None, -2.0],
            [7.0],
            [],
            None,
            [None],
            [0, 1, 2, 3],
        ]
        return [
            (f"p{n}", *self._holed("thing", "Food"), v) for n, v in enumerate(vectors)
        ]

    def sales_data(self) -> list[tuple]:
        dates = [
            date(2023, 12, 31),
            date(2024, 1, 1),
            date(2025, 10, 2),
            date(2025, 11, 5),
        ]

        def make_sale() -> tuple:
            sale_id = f"s{self.pick(range(300))}"
            product_id = f"p{self.pick(range(9))}"
            sale_date = self.pick([*dates, self._time().date()])
            sale_fields = (sale_id, self._id(), product_id, sale_date)
            return self._holed(*sale_fields, self._amount(), self.pick(CATEGORIES))

        return self._with_copies([make_sale() for _ in range(500)]) + [
            ("s", "c0", "p0"),
            ("s", "bare"),
        ]

    def customer_features(self) -> list[tuple]:
        def make_snapshot() -> tuple:
            snapshot_ts = at("2024-05-01") + timedelta(
                microseconds=self.pick([-1, 0, 1])
            )
            counts = [self.pick(range(3)) for _ in range(3)]
            amounts = [Decimal(self.pick(["0.00", "-1.50", "12.34"])) for _ in range(2)]
            return self._holed(
                self._id(), snapshot_ts, counts[0], *amounts, *counts[1:], share=0.2
            )

        return self._with_copies([make_snapshot() for _ in range(200)])

    def label_events(self) -> list[tuple]:
        rows = [
            self._holed(self._id(), self._time(), self.pick([0, 0, 1]))
            for _ in range(200)
        ]
        return [
            (event_id, *row) for event_id, row in enumerate(self._with_copies(rows))
        ]

    def prediction_log(self) -> list[tuple]:
        def make_prediction(model: str) -> tuple:
            actual, classes = (
                (0.1, "a") if model == "flat" else (self._amount(), "abAc")
            )
            split = self.pick(["train", "test"])
            predicted_class = self.pick("abAd")
            return self._holed(
                model,
                HOT_KEY,
                split,
                actual,
                self._amount(),
                self.pick(classes),
                predicted_class,
            )

        return [
            (row_id, *make_prediction(self.pick(["m", "M", "flat"])))
            for row_id in range(200)
        ]

    def _transaction(self, id_range: range) -> tuple:
        channel = self.pick(["web", "app", "pos", "WEB", "web ", ""])
        ids = (f"t{self.pick(id_range)}", self._id())
        return self._holed(
            *ids, self._time(), self._amount(), channel, self.pick(PAYLOADS)
        )

    def _export(self) -> str:
        record = {
            "transaction_id": self.pick(["t1", " t2 ", 3, None]),
            self.pick(["customer_id", "Customer_id"]): self._id(),
            "transaction_ts": self.pick(EXPORT_TIMES[: self.pick([5, None])]),
            "amount": self.pick(EXPORT_AMOUNTS[: self.pick([4, None])]),
            "channel": self.pick(["web", ""]),
            "metadata": self.pick(
                [json.loads(self.pick(PAYLOADS[:8])), PAYLOADS[0], [], None]
            ),
        }
        return json.dumps(record)

    def _id(self) -> str:
        return HOT_KEY if self.random.random() < 1 / 3 else self.pick(IDS)

    def _amount(self) -> float:
        return self.pick([self.pick(AMOUNTS), round(self.random.uniform(-20, 250), 2)])

    def _time(self) -> datetime:
        boundary_ts = self.pick(BOUNDARIES) + timedelta(
            microseconds=self.pick([-1, 0, 0, 1])
        )
        return self.pick(
            [boundary_ts, DEFAULT_AS_OF - timedelta(hours=self.pick(range(-48, 2_000)))]
        )

    def _holed(self, *values, share: float = 0.07) -> tuple:
        return tuple(
            None if self.random.random() < share else value for value in values
        )

    def _with_copies(self, rows: list[tuple]) -> list[tuple]:
        hot_key_row = next(row for row in rows if HOT_KEY in row and None not in row)
        return (
            rows
            + self.random.sample(rows, len(rows) // 10)
            + [hot_key_row] * (len(rows) // 3)
        )
