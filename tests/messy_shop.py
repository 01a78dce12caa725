"""Generate a small synthetic shop dataset with frequent data quality issues and edge cases.

Values have low cardinality and timestamps are coarse-grained, so ties, duplicate keys and boundary
values are common. Keys are skewed: one device, user, order and item each account for about a third
of the rows.
"""

import json
import random

from tests.support import timestamp_at, millis_at, time_string_at
from tillflow.schemas import ROUTE_CONFIG, SAVED_OFFSETS

PAGES = [
    "home",
    "good_detail",
    "good_detail",
    "cart",
    "trade",
    "payment",
    "search",
    "Home",
    None,
]
CHANNELS = ["web", "web", "app", "Web", "app ", "", None]
RAW_USER_IDS = [
    "1",
    "1",
    "1",
    "1",
    "2",
    "3",
    "4",
    "5",
    "07",
    "7",
    "guest",
    "",
    "99",
    None,
]
ITEM_NAMES = [
    "K9 Pro 智能手机",
    "K9 Pro 智能手机",
    "机手 PRO pro+",
    "ProMax手机",
    "Ｐｒｏ 手机",
    "Crème 手套 6.5寸",
    "pro 手机 🎁 " + "long " * 300,
    "--",
    "",
    None,
]
SEARCH_PHRASES = [
    "手机 pro",
    "Pro手机",
    "CRÈME",
    "6 5",
    "k9",
    "k",
    "absent 手",
    "!!",
    "",
]
BIRTHDAYS = [
    "1990-05-05",
    "2005-03-02",
    "1995-03-03",
    "2000-02-29",
    "2025-03-04",
    "1991-02-30",
    "1990-5-5",
    "",
    None,
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2025-02-30 10:00:00",
    "2025-03-01T10:00:00",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "17",
    '"text"',
    "[{}]",
    '{"ts":1',
    '{"ts":1} x',
    "{'ts':1}",
]


def generate_messy_tables(seed=1):
    """Return generated rows for every input table, keyed by table name."""
    return _MessyDataGenerator(seed).tables()


class _MessyDataGenerator(random.Random):
    def tables(self):
        changes = self.topic(self.raw(self.change()) for _ in range(500))
        views = [self.view() for _ in range(700)]
        tables = {
            "app_log": self.topic(self.raw(self.log()) for _ in range(250)),
            "db_changes": self.sample(changes * 2, 700),
            "page_log": self.topic(views + self.choices(views, k=60) + views[:1] * 30),
            "order_info": self.topic(self.header() for _ in range(150)),
            "order_detail": self.topic(self.line() for _ in range(450)),
            "user_info": [{**self.user(), "id": user_id} for user_id in range(1, 9)],
            "sku_info": [self.sku(sku_id) for sku_id in range(1, 50)],
            "base_province": [
                {**self.province(), "id": province_id} for province_id in range(1, 4)
            ],
            "route_config": self.routes(),
            "saved_offsets": self.offsets(),
        }
        for name, make_record in (
            ("app_log", self.cart_log),
            ("db_changes", self.cart_purchase),
        ):
            tables[name] += self.topic(
                (self.raw(make_record()) for _ in range(120)), first_seq=10_000
            )
        corrections = self.topic(self.raw(self.correction()) for _ in range(150))
        tables["order_corrections"] = self.sample(corrections * 2, 200)
        tables["quarantine_repairs"] = self.topic(
            self.repair(tables) for _ in range(1_500)
        )
        return tables

    def one_of(self, *values):
        return self.choice(values)

    def skewed(self, max_value):
        return 1 if self.random() < 0.35 else self.randint(2, max_value)

    def often(self, value):
        return value if self.random() < 0.9 else None

    def amount(self):
        return self.one_of(0.0, 0.1, 0.2, 9.99, 10.0, 10.0, 250.55, -3.0, None)

    def time(self):
        if self.random() < 0.12:
            return self.choice(INVALID_TIMESTAMPS)
        return time_string_at(
            days=self.one_of(-40, -2, -1, 0, 1, 2, 6, 7), hours=self.one_of(0, 1, 23)
        )

    def arrival(self):
        hours = self.one_of(0, 12, 24, 36, 48, 72, 96, 144)
        return timestamp_at(hours=hours, microseconds=self.one_of(0, 0, 0, 1))

    def topic(self, rows, first_seq=10):
        rows = list(rows)
        seq_range = range(first_seq, first_seq + 10 * (len(rows) - 1))
        rows_with_seq = zip(rows, self.sample(seq_range, len(rows)))
        return [
            {**row, "seq": seq, "arrived_at": self.arrival()}
            for row, seq in rows_with_seq
        ]

    def raw(self, document):
        retained_fields = {
            name: value for name, value in document.items() if self.random() < 0.95
        }
        text = json.dumps(
            retained_fields,
            ensure_ascii=self.random() < 0.5,
            indent=self.one_of(None, 1),
        )
        if self.random() < 0.1:
            text = text.replace('"err"', '"\\u0065rr"').replace(
                '"user_info"', '"\\u0075ser_info"'
            )
        payload = (
            self.choice(MALFORMED_PAYLOADS) if self.random() < 0.08 else f" {text}\n"
        )
        return {"payload": payload, "partition_id": self.randrange(3)}

    def loosely(self, row):
        """Copy the row, randomly dropping fields and stringifying or corrupting numbers."""

        def perturb_number(value):
            is_number = isinstance(value, int | float)
            return (
                self.one_of(*[value] * 12, str(value), str(value), "n/a")
                if is_number
                else value
            )

        return {
            name: perturb_number(value)
            for name, value in row.items()
            if self.random() < 0.96
        }

    def event_time(self):
        day = self.one_of(-31, -23, -8, -1, -1, 0, 0, 1, 6, 6, 7)
        ts = millis_at(days=day, minutes=30 * self.randint(-3, 3)) + self.one_of(
            0, 0, 1, -1
        )
        return self.often(ts if self.random() < 0.98 else self.one_of(5, -5))

    def view(self):
        item_type = self.one_of("sku_id", "sku_id", "sku_id", "keyword")
        item = (
            self.choice(SEARCH_PHRASES)
            if item_type == "keyword"
            else str(self.skewed(12))
        )
        return {
            "mid": self.one_of(*[f"m{self.skewed(12)}"] * 12, "", "M1", None),
            "user_id": self.choice(RAW_USER_IDS),
            "province_id": self.one_of("1", "2", "3", "4", " 1", None),
            "channel": self.choice(CHANNELS),
            "is_new": self.one_of("0", "1", None),
            "page_id": self.choice(PAGES),
            "last_page_id": self.one_of(None, "home", "home", "cart", ""),
            "page_item": self.often(item),
            "page_item_type": item_type,
            "during_time": self.one_of(-1, 0, 500, 9_000, 4_000_000_000, None),
            "ts": self.event_time(),
        }

    def log(self):
        def make_section(**fields):
            return self.one_of(*[self.loosely(fields)] * 12, {}, None, 3, [], "{}")

        def make_array(make_element):
            items = [make_element() for _ in range(self.randrange(4))]
            return self.one_of(*[items] * 8, None, "none")

        def make_item():
            return self.one_of(1, 2, "x", None)

        error = {
            "error_code": self.one_of(7, "8", "x"),
            "msg": ' 超时\n"quoted"',
            "at": [1.5],
        }
        return {
            "common": make_section(
                mid=self.often(f"m{self.skewed(6)}"),
                uid=self.one_of(1, 2, 9, 10, "07", None),
                ar=self.randint(1, 5),
                ch=self.choice(CHANNELS),
                is_new=self.one_of(0, 1),
                md=self.one_of("a", None),
                vc=self.one_of("v1", "v1", "v2", None),
            ),
            **self.loosely(
                {"ts": millis_at(days=self.one_of(11, 12), hours=self.one_of(0, 1))}
            ),
            "err": self.one_of(
                *[None] * 12, error, error, {}, "{}", '{"msg":"text"}', [], 0
            ),
            "page": make_section(
                page_id=self.choice(PAGES),
                last_page_id=self.one_of(None, None, "", "home"),
                item=make_item(),
                during_time=self.randrange(99),
            ),
            "actions": make_array(
                lambda: make_section(
                    action_id=self.one_of("click", "click", "cart_add"),
                    item=make_item(),
                    item_type=self.one_of("sku_id", None),
                    item_tyep="old",
                    ts=self.often(5),
                )
            ),
            "displays": make_array(
                lambda: make_section(
                    display_type=self.one_of("promotion", None),
                    query="old",
                    item=make_item(),
                    order=self.randrange(3),
                    pos_id=self.often(self.randrange(2)),
                )
            ),
            "start": make_section(
                entry="icon",
                loading_time=self.often(self.randint(-2, 60)),
                open_ad_id=self.one_of(1, None),
                open_ad_skip_ms=self.one_of(0, 40),
                ts=self.one_of(9, None),
            ),
        }

    def header(self):
        return {
            "id": self.skewed(50),
            "user_id": self.often(self.skewed(11)),
            "province_id": self.often(self.randint(1, 5)),
            "order_status": self.one_of(
                "unpaid", "unpaid", "paid", "Paid", "done", None
            ),
            "total_amount": self.amount(),
            "activity_reduce_amount": self.one_of(0.0, 0.0, 0.1, None),
            "feight_fee": self.one_of(0.0, 6.0, None),
            "feight_fee_reduce": self.one_of(0.0, 6.0, None),
            "create_time": self.time(),
            "operate_time": self.time(),
            "expire_time": self.time(),
        }

    def line(self):
        return {
            "id": self.one_of(1, *[self.randint(1, 400)] * 9),
            "order_id": self.often(self.skewed(55)),
            "sku_id": self.often(self.skewed(self.one_of(6, 60, 60))),
            "sku_name": self.choice(ITEM_NAMES),
            "sku_num": self.often(self.randrange(4)),
            "order_price": self.amount(),
            "split_total_amount": self.amount(),
            "split_activity_amount": self.one_of(0.0, 0.0, 0.1, None),
            "create_time": self.time(),
        }

    def user(self):
        return {
            "id": self.skewed(10),
            "gender": self.one_of("F", "F", "M", "f", "", None),
            "birthday": self.one_of("1990-05-05", self.choice(BIRTHDAYS)),
            "create_time": self.time(),
        }

    def sku(self, sku_id):
        return {
            "id": sku_id,
            "spu_name": self.often(f"product {self.randrange(12)}"),
            "brand": self.one_of("Acme", "acme", "甲", None),
            "category": self.often(f"c{self.randrange(10)}"),
        }

    def province(self):
        return {
            "id": self.randint(1, 4),
            "name": self.one_of("北", "北", "南", None),
            "iso_code": "XQ-1",
            "area_code": "007",
            self.one_of("iso_3166_2", "3166_2"): f"XQ-{self.randrange(9)}",
        }

    def change(self):
        table, row = self.one_of(
            *[("order_info", self.header())] * 4,
            *[("order_detail", self.line())] * 3,
            *[("user_info", self.user())] * 2,
            ("base_province", self.province()),
            (
                self.one_of("gift cards/ä", "cart", "USER_INFO", None),
                {
                    "id": self.one_of(1, "a:b", ""),
                    "rule": {"off": 1.5},
                    "days": [1],
                    "used": True,
                },
            ),
        )
        change_types = (
            ["insert"] * 6
            + ["update"] * 3
            + ["bootstrap-insert", "delete", "INSERT", "ddl"]
        )
        return {
            "table": table,
            "type": self.choice(change_types),
            "ts": self.randrange(1000),
            "data": self.one_of(*[self.loosely(row)] * 30, {}, None, [], '{"id":1}'),
        }

    def correction(self):
        table, row = self.one_of(
            ("order_info", self.header()), ("order_detail", self.line())
        )
        status = self.one_of("paid", "cancelled", "refunded", "Cancelled", None)
        change_type = self.one_of("update", "update", "update", "insert", "delete")
        return {
            "table": table,
            "type": change_type,
            "data": self.loosely({**row, "order_status": status}),
        }

    def cart_log(self):
        def make_action():
            return {
                "action_id": self.one_of(
                    "cart_add", "cart_add", "cart_add", "cart_remove"
                ),
                "item": self.skewed(4),
                "item_type": self.often("sku_id"),
                "ts": self.often(
                    millis_at(hours=12 * self.randint(-4, 14))
                    + self.one_of(0, 0, 1, -1)
                ),
            }

        user_id = self.one_of(1, 1, 2, 3, "01", None)
        return {
            "common": {"uid": user_id},
            "page": {},
            "actions": [make_action(), make_action()],
        }

    def cart_purchase(self):
        order_id = 100 + self.skewed(12)
        create_time = time_string_at(hours=12 * self.randint(-4, 14))
        header = {"id": order_id, "user_id": self.skewed(3), "create_time": create_time}
        line = {
            "id": 500 + self.randrange(45),
            "order_id": order_id,
            "sku_id": self.skewed(4),
        }
        table, row = self.one_of(
            ("order_info", header),
            ("order_detail", {**line, "create_time": create_time}),
        )
        change_type = self.one_of(*["insert"] * 5, "update")
        old_values = self.one_of(
            None,
            [],
            {"user_id": 1.0, "create_time": time_string_at()},
            {"sku_id": None},
        )
        return {"table": table, "type": change_type, "data": row, "old": old_values}

    def repair(self, tables):
        topic, document = self.one_of(
            ("app_log", self.log()), ("db_changes", self.change())
        )
        return {
            "topic": self.one_of(*[topic] * 8, topic.upper(), None),
            "record_seq": self.often(self.choice(tables[topic])["seq"]),
            "payload": self.raw(document)["payload"],
        }

    def routes(self):
        entries = [
            ("order_info", "fact", timestamp_at(days=-9), None),
            ("order_info", "fact", timestamp_at(hours=12), None),
            ("order_detail", "fact", timestamp_at(hours=24), None),
            ("user_info", "dim", timestamp_at(days=-9), None),
            ("base_province", "dim", timestamp_at(days=-9), None),
            ("gift cards/ä", "dim", timestamp_at(days=-9), None),
            ("gift cards/ä", "fact", timestamp_at(days=-9), timestamp_at(hours=24)),
            ("gift cards/ä", "fact", timestamp_at(hours=72), None),
            ("cart", "fact", timestamp_at(hours=12), timestamp_at(hours=48)),
        ]
        return [dict(zip(ROUTE_CONFIG.names, row)) for row in entries]

    def offsets(self):
        entries = [
            ("app_log", "splitter", 0, 900),
            ("app_log", "splitter", 1, 0),
            ("app_log", "splitter", 5, 40),
            ("db_changes", "router", 0, 2_500),
            ("db_changes", "archiver", 1, 999_999),
            ("elsewhere", "router", 0, 1),
        ]
        return [dict(zip(SAVED_OFFSETS.names, row)) for row in entries]
