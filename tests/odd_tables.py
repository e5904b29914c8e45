"""Generate small input tables with frequent ties, boundary values and invalid data.

All data is synthetic, including the malformed API responses. Only the keys are guaranteed to be
valid: they are never null, and rows that share a key are exact duplicates.
"""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, time, timedelta
from itertools import count
from random import Random

from tickloom.functions.market import SENTIMENT_LABELS
from tickloom.moments import NIGHTLY_RUNS
from tickloom.sources.schemas import PRICE_COLUMNS

SYMBOLS = ("AAA", "aaa", "AAA ", "", "Ä/ü'%", "FLAT")
LAST_DAY = date(2024, 12, 31)


def _date_range(num_days: int, end_date: date = LAST_DAY) -> list[date]:
    return [end_date - timedelta(days=offset) for offset in reversed(range(num_days))]


def _to_datetime(day: date, **offset: float) -> datetime:
    return datetime.combine(day, time()) + timedelta(**offset)


def _to_epoch_seconds(day: date) -> int:
    return int(_to_datetime(day).replace(tzinfo=UTC).timestamp())


class _TableGenerator(Random):
    def mostly(self, default: object, *edge_cases: object, rate: float = 0.1) -> object:
        return self.choice(edge_cases or (None,)) if self.random() < rate else default

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def prices(self, symbol: str, decimals: int = 2) -> dict:
        if symbol == "FLAT":
            return dict.fromkeys(PRICE_COLUMNS, 50.0)
        open_close = [round(self.gauss(80, 3), decimals) for _ in range(2)]
        ohlc = (
            open_close[0],
            max(open_close) + self.randrange(4),
            min(open_close) - self.randrange(4),
            open_close[1],
        )
        return {
            name: self.mostly(round(price, decimals), None, 0.0, -40.0, 80.0, rate=0.06)
            for name, price in zip(PRICE_COLUMNS, ohlc, strict=True)
        }

    def load_times(self, day: date) -> dict:
        delay_hours = self.choice((24.5, 24.5, 25, 49, 100))
        return {
            "fetched_at": self.mostly(
                _to_datetime(day, hours=self.choice((24.25, 48, 400)))
            ),
            "inserted_at": self.mostly(_to_datetime(day, hours=delay_hours)),
        }

    def daily_bar(self, symbol: str, day: date) -> dict:
        volume = self.mostly(self.randrange(10**6), None, 2**62)
        key = {"symbol": symbol, "trade_date": day}
        return key | self.prices(symbol) | {"volume": volume} | self.load_times(day)

    def mood(self, day: date) -> dict:
        return {
            "trade_date": day,
            "fng_value": self.mostly(
                self.randrange(101), None, -1, 0, 100, 101, rate=0.2
            ),
            "fng_label": self.mostly(
                self.choice(SENTIMENT_LABELS), None, "", "fear", "Greed\xa0"
            ),
        } | self.load_times(day)

    def snapshot(self, symbol: str, poll_time: datetime) -> dict:
        ratio = self.choice((0.45, 0.5, 0.55, 0.4499, None, round(self.random(), 6)))
        return self.prices(symbol) | {
            "symbol": symbol,
            "fetched_at": self.mostly(poll_time, rate=0.03),
            "snapshot_date": self.mostly(poll_time.date(), None, LAST_DAY, rate=0.05),
            "snapshot_hour": self.mostly(poll_time.hour, None, 99, rate=0.05),
            "volume_base": self.mostly(float(self.randrange(9))),
            "volume_quote": self.mostly(self.randrange(10**5) / 100),
            "trades": self.mostly(self.choice((0, 2, 4, 10))),
            "taker_buy_volume": self.mostly(float(self.randrange(5))),
            "taker_buy_quote": self.mostly(self.randrange(10**4) / 100),
            "taker_buy_ratio": ratio,
            "market_cap_usd": self.mostly(self.randrange(10**12)),
            "inserted_at": self.mostly(
                poll_time + timedelta(hours=self.choice((0, 1, 30)))
            ),
        }

    def poll_times(self) -> list[datetime]:
        # 2024-03-10 is a daylight saving transition, when many time zones skip an hour.
        days = [date(2024, 3, 10), *self.sample(_date_range(36, date(2025, 1, 2)), 24)]
        hours = (0, 1, 2.5, 4, 4.5, 4.5 + 1e-9, 8, 12, 12.25, 12.5, 16, 20, 24 - 1e-9)
        return [
            _to_datetime(day, hours=hour)
            for day in days
            for hour in hours
            if self.random() < 0.4
        ]

    def fetch(self, fetch_id: int, day: date) -> dict:
        return {
            "fetch_id": fetch_id,
            "symbol": self.choice((*SYMBOLS, "NEW")),
            "fetch_kind": self.mostly(
                "scheduled", "backfill", "backfill", "manual", rate=0.3
            ),
            "run_date": day,
            "end_date": day + timedelta(days=self.randrange(4)),
            "fetched_at": _to_datetime(
                date(2025, 1, self.randint(1, 3)), hours=self.choice((0, 4, 4.5))
            ),
        }

    def near(self, day: date) -> list[date]:
        return [
            day + timedelta(days=self.randint(-1, 2)) for _ in range(self.randrange(5))
        ]

    def number(self, value: float) -> object:
        return self.mostly(
            self.choice((value, str(value))), None, "n/a", "", "NaN", [], rate=0.02
        )

    def answer(self, body: object) -> dict:
        payload = json.dumps(body, indent=self.choice((None, 1)))
        malformed_payloads = (
            None,
            "",
            payload[:-3],
            f"{payload} trailing",
            "<html>busy</html>",
            "null",
            '{"a":1}',
        )
        return {
            "http_status": self.mostly(200, None, 500),
            "payload": self.mostly(payload, *malformed_payloads, rate=0.15),
        }

    def download(self, fetch: dict) -> dict:
        bars = [
            {"bar_date": self.mostly(day), "volume": self.mostly(7)}
            | self.prices("", decimals=4)
            for day in self.near(fetch["run_date"])
        ]
        return fetch | {"bars": self.mostly([self.mostly(bar) for bar in bars])}

    def mood_answer(self, fetch: dict) -> dict:
        items = [
            {
                "value": self.mostly(
                    self.number(self.randint(-5, 105)), "4.5", 4.5, True
                ),
                "timestamp": self.mostly(
                    self.number(_to_epoch_seconds(day) + self.choice((0, 86_399))), "x"
                ),
            }
            | self.mostly(
                {"value_classification": self.mostly("Fear", None, " grëed")}, {}
            )
            for day in self.near(fetch["run_date"])
        ]
        return fetch | self.answer(
            {"data": [self.mostly(item, rate=0.03) for item in items]}
        )

    def exchange_answer(self, fetch: dict) -> dict:
        def make_kline(day: date) -> list:
            fields = [self.number(round(self.uniform(70, 90), 8)) for _ in range(12)]
            fields[0] = self.number(1_000 * _to_epoch_seconds(day))
            fields[5] = self.mostly(fields[5], "0.00", "-1")
            fields[8] = self.mostly(self.number(self.randrange(9)), "1.5", rate=0.05)
            return self.mostly(fields, fields[:10], fields[:11], None)

        return fetch | self.answer(
            [make_kline(day) for day in self.near(fetch["run_date"])]
        )

    def cap_answer(self, fetch: dict) -> dict:
        entries = [
            [
                1_000 * _to_epoch_seconds(day),
                self.mostly(self.number(self.randrange(10**13) + 0.75)),
            ]
            for day in self.near(fetch["run_date"])
        ]
        answered_at = fetch["fetched_at"] + timedelta(days=self.choice((0, 0, -40, 40)))
        return (
            fetch | {"answered_at": answered_at} | self.answer({"market_caps": entries})
        )

    def tick(self, tick_id: int) -> dict:
        day = self.choice(
            (date(2024, 3, 10), date(2024, 11, 30), date(2024, 12, 1), LAST_DAY)
        )
        traded_at = _to_datetime(
            day, hours=self.choice((0, 2.5, 4 - 1e-9, 4, 4, 13, 20, 24 - 1e-9))
        )
        return {
            "tick_id": tick_id,
            "symbol": self.choice(SYMBOLS),
            "traded_at": traded_at,
            "price": self.mostly(self.randrange(1, 9_000) / 100, None, 0.0),
            "quantity": self.mostly(self.randrange(1, 500) / 100, None, 0.0, -1.0),
            "taker_is_buyer": self.choice((True, False, None)),
            "received_at": traded_at
            + timedelta(hours=self.choice((0, 0, -1, 8, 8 + 1e-9, 900))),
        }

    def extracts(self, symbol: str, day: date) -> list[dict]:
        rows, bar = [], self.daily_bar(symbol, day)
        for run_time in NIGHTLY_RUNS:
            bar |= self.choice(({}, {}, self.prices(symbol), self.load_times(day)))
            if self.random() < 0.7:
                rows.append(bar | {"extracted_at": run_time})
        return rows

    def moment_near_a_run(self) -> datetime:
        return self.choice(NIGHTLY_RUNS) + timedelta(
            hours=self.choice((0, 0, -0.5, 11, -200))
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    gen, ids = _TableGenerator(seed), count(-20)
    bars = [
        gen.daily_bar(symbol, day)
        for symbol, num_days in zip(
            (*SYMBOLS, "YOUNG"), (95, 80, 70, 45, 20, 70, 3), strict=True
        )
        for day in _date_range(num_days)
        if gen.random() < 0.9 and not (symbol == "AAA" and 10 <= day.day < 17)
    ]
    snapshots = [
        gen.snapshot(symbol, poll_time)
        for symbol in (*SYMBOLS, "NO BARS")
        for poll_time in gen.poll_times()
    ]
    run_dates = _date_range(14, date(2025, 1, 4))

    def make_fetches(num_fetches: int) -> list[dict]:
        return [gen.fetch(next(ids), gen.choice(run_dates)) for _ in range(num_fetches)]

    polls = make_fetches(220)
    purged_snapshots = [
        row for row in gen.choices(snapshots, k=300) if row["fetched_at"]
    ]
    return {
        "raw_daily": bars,
        "raw_sentiment": [
            gen.mood(day) for day in _date_range(100) if gen.random() < 0.85
        ],
        "raw_intraday": gen.with_copies(snapshots),
        "daily_fetches": gen.with_copies(
            [gen.download(fetch) for fetch in make_fetches(90)]
        ),
        "sentiment_fetches": gen.with_copies(
            [gen.mood_answer(fetch) for fetch in make_fetches(70)]
        ),
        "kline_fetches": gen.with_copies(
            [gen.exchange_answer(fetch) for fetch in polls]
        ),
        "cap_fetches": gen.with_copies([gen.cap_answer(fetch) for fetch in polls[15:]]),
        "trade_ticks": gen.with_copies(
            [gen.tick(tick_id) for tick_id in range(-50, 450)]
        ),
        "daily_extracts": [
            row
            for symbol in SYMBOLS
            for day in _date_range(9)
            for row in gen.extracts(symbol, day)
        ],
        "snapshot_purges": [
            row | {"purge_id": next(ids), "purged_at": gen.moment_near_a_run()}
            for row in purged_snapshots
        ],
        "history_lookups": [
            {
                "lookup_id": next(ids),
                "symbol": gen.choice((*SYMBOLS, "NEW")),
                "trade_date": gen.mostly(gen.choice(_date_range(10))),
                "as_of": gen.mostly(gen.moment_near_a_run()),
            }
            for _ in range(400)
        ],
    }
