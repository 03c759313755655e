"""Synthetic input tables with a high proportion of edge cases.

Timestamps are coarse-grained so that ties and exact window boundaries occur often. The data is skewed toward one
ticker and one client. Every nullable column has nulls, and messages and payloads are deliberately corrupted.
"""

import json
import random
from datetime import date, timedelta

from tests.builders import (
    INF,
    NAN,
    utc_datetime,
    make_bar,
    make_check,
    make_message,
    to_millis,
    make_payload,
    make_request,
    make_trade,
)
from tickerflow import schemas
from tickerflow.schemas import CHECK_TOPIC, HELP_TOPIC, TRADE_TOPIC

TICKERS = ["HOT"] * 6 + [
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "hot",
    "HOT ",
    "zbuy",
    "xsell",
    "ＨＯＴ",
    "😀",
    "",
]
BROKEN_TEXTS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"x"',
    "[1]",
    "[{}]",
    '{"price": 1',
    '{"price": 1} x',
    "{'a': 1}",
]

SCHEMAS = {
    "stock_calls": schemas.CALLS,
    "stock_operations": schemas.OPERATIONS,
    "topic_messages": schemas.MESSAGES,
    "http_requests": schemas.REQUESTS,
    "price_payloads": schemas.PAYLOADS,
    "daily_bars": schemas.DAILY_BARS,
    "watchlist": schemas.WATCHLIST,
    "operation_history": schemas.OPERATIONS,
    "client_reviews": schemas.CLIENT_REVIEWS,
}


class EdgeCaseTables(random.Random):
    """Seeded generator of edge-case input tables."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            "stock_calls": self._with_copies(
                [self._check() for _ in range(700)] + [{}]
            ),
            "stock_operations": self._with_copies(
                [self._trade() for _ in range(700)] + [{}]
            ),
            "topic_messages": self._messages(),
            "http_requests": [self._request() for _ in range(500)],
            "price_payloads": [self._payload() for _ in range(70)],
            "daily_bars": self._with_copies(self._bars()),
            "watchlist": [
                {"stock_name": name, "company_name": None}
                for name in ("HOT", "AAA", "EEE", "IDLE")
            ],
            "operation_history": self._with_copies([self._trade() for _ in range(200)]),
            "client_reviews": [self._review(review_id) for review_id in range(30)],
        }

    def _mostly(self, default, *edge_cases):
        return default if self.random() < 0.85 else self.choice(edge_cases)

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows, len(rows))

    def _event_time(self) -> float | None:
        day = self.choice(
            [
                "2024-03-10",
                "2024-04-01",
                "2024-04-08",
                "2024-04-15",
                "2024-05-01",
                "2024-06-01",
            ]
        )
        millis = (
            to_millis(day)
            + 600_000 * self.randint(-7, 7)
            + self.choice([0, 0, 0, -0.25, 0.25])
        )
        return self._mostly(
            millis,
            None,
            NAN,
            INF,
            0.0,
            millis / 1000,
            millis * 1000,
            to_millis("2100-01-01"),
        )

    def _client(self) -> dict:
        user_agent = self._mostly(
            "Tool/1", None, "", "/2", " TOOL /3", "Éditeur/1", "tool"
        )
        return {"host": self._mostly("h", None, "H", ""), "user_agent": user_agent}

    def _check(self) -> dict:
        row = make_check(
            self._mostly(self.choice(TICKERS), None, "HOT"),
            self._event_time(),
            **self._client(),
        )
        return row | {
            "event_type": self._mostly(
                row["event_type"], None, "check_stock", "checkXstock", "buy"
            )
        }

    def _trade(self) -> dict:
        row = make_trade(
            self._mostly(self.choice(["buy", "sell"]), "BUY", "transfer"),
            self._mostly(self.choice(TICKERS), None, "HOT"),
            self._mostly(self.randint(1, 3), None, 0, 0, -2, -1),
            self._mostly(self.choice([50.0, 100.0, 150.0]), None, 0.0, -5.0, 9000.0),
            self._event_time(),
            **self._client(),
        )
        if row["stock_name"] == "DDD":
            row |= {
                "price": self._mostly(1.0, NAN, INF),
                "quantity": self.choice([2**31 - 1, -(2**31)]),
            }
        return row | {
            "event_type": self._mostly(row["event_type"], None, row["event_type"])
        }

    def _review(self, review_id: int) -> dict:
        verdict = self._mostly(self.choice(["human", "automated"]), None, "unsure")
        return {
            "review_id": review_id,
            "verdict": verdict,
            "reviewed_on": date(2024, 6, 1),
        } | self._client()

    def _messages(self) -> list[dict]:
        rows = []
        for _ in range(700):
            topic = self._mostly(
                self.choice([CHECK_TOPIC, TRADE_TOPIC]), HELP_TOPIC, TRADE_TOPIC
            )
            event = (
                self._check()
                if self._mostly(topic, CHECK_TOPIC, topic) == CHECK_TOPIC
                else self._trade()
            )
            corrupted = event | {
                self.choice([*event, "Extra"]): self.choice(
                    ["NaN", "7", True, 2.5, [1], 2**31]
                )
            }
            redelivered = [
                row["msg_value"] for row in rows[:12] if row["topic"] == topic
            ]
            value = self._mostly(
                self._mostly(event, corrupted),
                b"\xff\xfe",
                *BROKEN_TEXTS,
                *redelivered * 6,
            )
            jitter = timedelta(
                minutes=5 * self.randint(-25, 25),
                milliseconds=self.choice([0, 0, 0, 1]),
            )
            rows.append(
                make_message(
                    topic,
                    value,
                    utc_datetime("2024-06-08") + jitter,
                    partition_id=self.randint(0, 2),
                )
            )
        return rows

    def _fetch_time(self):
        # Times around the daylight saving time gap in the test session's time zone.
        return utc_datetime("2024-03-10 02:00") + timedelta(
            minutes=30 * self.randint(-4, 8)
        )

    def _request(self) -> dict:
        stock = self._mostly(self.choice(TICKERS), "NEW", "A\n")
        quantity = self._mostly(
            "3",
            "0",
            "-2",
            "+6",
            " 9 ",
            "008",
            "2.5",
            "1_0",
            "٣",
            "2147483648",
            "4\n",
            "",
        )
        order_path = f"/{stock}/{self._mostly(self.choice(['buy', 'sell']), 'BUY', '')}/{quantity}"
        method, path = self.choice(
            [("GET", f"/{stock}"), ("POST", order_path), ("POST", order_path)]
        )
        return make_request(
            self._mostly(method, None, "HEAD", "get", "POST", "PUT"),
            self._mostly(path, None, "/", "", f"{path}/", path[1:], f"/{stock}/mean"),
            self._mostly(
                {"Host": "h", "Accept": "*/*"}, None, {}, {"host": "h"}, {"Host": None}
            ),
            self._fetch_time()
            + timedelta(microseconds=self.choice([0, 0, -1, 123_456])),
        )

    def _element(self, days_ago: int):
        keys = ("open", "close", "adjclose")
        prices = {
            key: self._mostly(self.randint(1, 40) / 4, None, 0, "7", True)
            for key in keys
        }
        seconds = self._mostly(
            1_717_113_600 - 86_400 * days_ago,
            1_717_113_600,
            None,
            -1,
            4_102_444_800,
            "today",
        )
        return self._mostly(
            {"date": seconds} | prices, {"date": seconds, "type": "SPLIT"}, None, 5
        )

    def _payload(self) -> dict:
        valid_json = json.dumps(
            {
                "prices": [
                    self._element(days_ago) for days_ago in range(self.randint(0, 6))
                ]
            }
        )
        body = self._mostly(
            valid_json,
            valid_json[:-1],
            '{"prices": 3}',
            '{"Prices": [{}]}',
            *BROKEN_TEXTS[:6],
        )
        return make_payload(
            self.choice(TICKERS),
            body,
            self._fetch_time(),
            fetch_id=self.getrandbits(62) - 2**61,
        )

    def _bars(self) -> list[dict]:
        days = [date(2024, 6, 5) - timedelta(days=5 * n) for n in range(90)] + [
            date(2023, 6, 2)
        ]
        market_prices = {day: self.uniform(80, 120) for day in days}
        rows = []
        for stock in sorted(set(TICKERS) - {"xsell"}):
            noise = self.choice([2, 6, 40])
            for day in days[self.randint(0, 3) : self.choice([4, 40, None, None])]:
                price = (
                    100.0
                    if stock == "EEE"
                    else market_prices[day] + self.uniform(-noise, noise)
                )
                for version in range(self._mostly(1, 2, 3)):
                    fetched_at = utc_datetime("2024-06-06") + timedelta(days=version)
                    rows.append(
                        make_bar(
                            stock,
                            day,
                            self._mostly(price, None, 0.0, -3.0, NAN, INF, price),
                            fetched_at,
                        )
                    )
        return rows
