"""Small input tables with many edge cases. All data, including the malformed response bodies, is synthetic.

Values come from tiny domains, so ties, duplicates, nulls and timestamps outside the reporting window coincide
far more often than in real data. Numbers are multiples of 0.25, so their sums are exact in any order.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from ledgerloom.onchain.keys import ZERO_ADDRESS
from ledgerloom.reports.validation import REPORT_TYPES
from ledgerloom.sources.schemas import SCHEMAS
from tests.support import at, land, response

NETWORKS = ["north", "north", "north", "süd/2", ""]
TOKENS = [f"0xa{number}" for number in range(5)]
UNPRICED_TOKENS = [f"0xe{number}" for number in range(4)]
POOLS = ["0xc0", "0xc1", "0xc2"]
WALLETS = [f"0xb{number}" for number in range(6)] + POOLS + [""]
SYMBOLS = ["USD", "USD", "USD", "USD", "usd", " USD", "", "É𝔘", None]
PLATFORMS = ["north", "north-classic", "North", "south", "island", "unmapped", ""]
COINS = [f"coin-{number}" for number in range(14)]
YIELD_POOLS = [f"pool-{number}" for number in range(12)] + ["Pool-0"]
DAY_OFFSETS = [-45, -20, -14, -13, -12, *range(-1, 13), 21, 22, 23, 31, 32, 35, 36, 70]
TIMES_OF_DAY = [
    "00:00",
    "00:00",
    "00:59:59.999999",
    "01:00",
    "01:30",
    "23:00",
    "23:59:59.500",
]
BASE_EPOCH_SECONDS = 1_704_067_200
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "<html>Bad gateway</html>",
        "{}",
        "[]",
        "null",
        "7",
        '"text"',
        '{"notice":"back soon"}',
    ),
    *(
        '{"error":{"message":"Slow down"}}',
        '{"error":null}',
        '{"error":"no"}',
        '{"data":null}',
        '{"data":{}}',
    ),
    *('{"result":{"rows":null}}', '{"result":[]}', '{"id":null}', "{'data':[]}"),
]
CELL_VALUES = [
    *(
        None,
        True,
        False,
        0,
        -7,
        2.5,
        3_000_000_000,
        1e-7,
        "",
        " ",
        "007",
        "null",
        "a,b",
        'say "hi"',
        '"',
        "back\\slash",
    ),
    *(
        "two\nlines",
        "two\r\nlines",
        "\rx",
        " padded ",
        "#hash",
        "É𝔘",
        "2024-01-05",
        [],
        [1, "a"],
        {"k": {"n": None}},
    ),
]


class EdgeCaseTables:
    """Seeded test data generator. Each table's rows come from the method of the same name."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)

    def write(self, data_dir: Path) -> None:
        """Write every table, split across two files."""
        for table_name in SCHEMAS:
            rows = getattr(self, table_name)()
            self._random.shuffle(rows)
            land(data_dir, table_name, rows[::2])
            land(data_dir, table_name, rows[1::2])

    def _pick(self, values, nulls=0.0):
        return None if self._random.random() < nulls else self._random.choice(values)

    def _amount(self, nulls=0.1):
        return self._pick(
            [0.0, -1.5, 0.25, 1.0, 1.0, 2.0, 2.0, 3.75, 8.0, 100.5], nulls
        )

    def _time(self) -> datetime:
        return at(self._pick(TIMES_OF_DAY), self._pick(DAY_OFFSETS))

    def _loaded(self, event_time: datetime) -> datetime:
        return event_time + self._pick(
            [timedelta(hours=hours) for hours in (0, 0, 1, 24, 24.0000003, 96, -50)]
        )

    def _in_block(self, network=None) -> dict:
        event_time = self._time()
        return {
            "network": network or self._pick(NETWORKS),
            "block_timestamp": event_time,
            "block_number": 2**31 + (event_time - at()) // timedelta(seconds=2),
            "inserted_at": self._loaded(event_time),
        }

    def _with_repeats(self, rows: list[dict], updated_column: str) -> list[dict]:
        duplicates = self._random.sample(rows, len(rows) // 4)
        for index, row in enumerate(duplicates):
            if index % 3:
                duplicates[index] = row = row | {updated_column: self._amount()}
            if index % 2 and "inserted_at" in row:
                duplicates[index] = row | {
                    "inserted_at": self._loaded(row["inserted_at"])
                }
        return rows + duplicates

    def token_transfers(self):
        raw_amounts = [
            "0",
            "000",
            "007",
            "9" * 78,
            "9" * 79,
            "1" + "0" * 20,
            "9" * 40,
            "",
            " 1",
            "1\n",
            "-1",
            "1e3",
            "١",
        ]
        rows = [
            self._in_block(self._pick(["island"], nulls=0.9))
            | {
                "tx_hash": self._pick([f"0xf{number}" for number in range(150)], 0.05),
                "event_index": self._pick(range(2)),
                "contract_address": self._pick(TOKENS),
                "symbol": self._pick(SYMBOLS),
                "from_address": self._pick([*WALLETS, ZERO_ADDRESS], 0.05),
                "to_address": self._pick([*WALLETS, ZERO_ADDRESS], 0.05),
                "origin_from_address": self._pick(WALLETS, 0.2),
                "origin_to_address": self._pick(WALLETS, 0.2),
                "raw_amount": self._pick(raw_amounts, 0.1),
                "amount": self._pick([self._amount()] * 30 + [2.0**230]),
                "amount_usd": self._pick([self._amount(0.2)] * 9 + [0.125]),
            }
            for _ in range(900)
        ]
        outlier_rows = [
            self._in_block()
            | {
                "contract_address": f"0xd{day}",
                "block_timestamp": at(day=day),
                "origin_to_address": address,
            }
            for day, address in [(-45, "0xb1"), (-15, "0xb1"), (3, None), (70, "0xb2")]
        ]
        return self._with_repeats(rows, "amount_usd") + outlier_rows

    def dex_swaps(self):
        rows = []
        for _ in range(500):
            block = self._in_block()
            tx_hashes = [f"0xf{number}" for number in range(50)]
            rows.append(
                block
                | {
                    "swap_id": self._pick(["s1", "s2", "s3"], 0.1),
                    "tx_hash": self._pick(
                        tx_hashes, 0.1 if block["network"] == "north" else 0
                    ),
                    "event_index": self._pick(range(2)),
                    "pool_address": self._pick([*POOLS, "0xc9"]),
                    "origin_from_address": self._pick(WALLETS, 0.1),
                    "token_in": self._pick(TOKENS + UNPRICED_TOKENS, 0.05),
                    "token_out": self._pick(TOKENS + UNPRICED_TOKENS, 0.05),
                    "amount_in": self._amount(),
                    "amount_out": self._amount(),
                }
            )
        outlier_row = self._in_block("desert") | {
            "token_in": "0xd1",
            "block_timestamp": at(day=70),
        }
        return [*self._with_repeats(rows, "amount_in"), outlier_row]

    def ordered_swaps(self):
        blocks = [self._in_block() for _ in range(3)]
        rows = [
            swap
            | self._pick(blocks)
            | {
                "tx_index": self._pick(range(-3, 22), 0.05),
                "pool_address": self._pick(POOLS[:2]),
                "token_in": self._pick(TOKENS[:3], 0.05),
                "token_out": self._pick(TOKENS[:3], 0.05),
            }
            for swap in self.dex_swaps()
        ]
        return self._with_repeats(rows, "amount_out")

    def prices_hourly(self):
        rows = []
        for _ in range(1800):
            hour = self._time().replace(minute=0, second=0, microsecond=0)
            token = {
                "network": self._pick(NETWORKS),
                "token_address": self._pick(TOKENS),
                "symbol": self._pick(SYMBOLS),
            }
            rows.append(
                token
                | {
                    "price_hour": hour,
                    "price": self._amount(),
                    "inserted_at": self._loaded(hour),
                }
            )
        pegged_rows = [
            {
                "network": network,
                "token_address": "0xe0",
                "price_hour": at(day=day),
                "price": 1.0,
            }
            for network in ("north", "island")
            for day in range(1, 14)
        ]
        outlier_rows = [
            {"token_address": f"0xd{day}", "price_hour": at(day=day), "price": 2.0}
            for day in (-400, 70)
        ]
        return self._with_repeats(rows, "price") + pegged_rows + outlier_rows

    def _holding(self, holders) -> dict:
        return {
            "user_address": self._pick(holders),
            "contract_address": self._pick(TOKENS + UNPRICED_TOKENS[-1:], 0.1),
            "symbol": self._pick(SYMBOLS),
            "decimals": self._pick([6, 18], 0.3),
            "current_bal": self._amount(),
        }

    def balance_deltas(self):
        rows = [self._in_block() | self._holding(WALLETS[4:]) for _ in range(900)]
        outlier_rows = [
            self._in_block()
            | self._holding([f"0xd{day}"])
            | {"block_timestamp": at(day=day)}
            for day in (-45, 70)
        ]
        return self._with_repeats(rows, "current_bal") + outlier_rows

    def current_balances(self):
        holders = POOLS * 4 + WALLETS + [f"0xbb{number}" for number in range(20)]
        rows = [
            self._holding(holders)
            | {
                "network": self._pick(NETWORKS),
                "usd_value_now": self._amount(0.2),
                "block_number": 2**31 + 43_200 * self._pick([0, 34, 69, 70]),
            }
            for _ in range(350)
        ]
        return self._with_repeats(rows, "current_bal")

    def chain_map(self):
        network_by_platform = {
            "north": "north",
            "north-classic": "north",
            "south": "süd/2",
            "island": "island",
        }
        return [
            {"platform": platform, "network": network}
            for platform, network in network_by_platform.items()
        ]

    def report_requests(self):
        valid_starts = [
            "2023-11-30 12:00:00",
            "2024-01-01 00:00:00",
            "2024-01-03 00:30:00",
            "2024-01-31 23:59:59",
        ]
        edge_case_starts = [
            "2024-02-05 00:00:00",
            "2024-03-10 01:00:00",
            "2024-02-30 00:00:00",
            "2024-01-05",
            "2024-1-5 0:00:00",
        ]
        edge_case_starts += [
            "2024-01-05T00:00:00",
            "2024-01-05 00:00:00\n",
            "2024-01-05 00:00:60",
            " 2024-01-05 00:00:00",
        ]
        rows = []
        for request_id in range(260):
            report = self._pick(
                [*REPORT_TYPES, *REPORT_TYPES, *REPORT_TYPES, "DEX_STATS"]
            )
            address = self._pick(
                {"pool_tvl": POOLS, "wallet_flows": WALLETS[:2]}.get(report, TOKENS)
            )
            tokens = [
                self._pick([*TOKENS, "0xA1", " 0xa2"], 0.1)
                for _ in range(self._pick(range(6)))
            ]
            rows.append(
                {
                    "request_id": request_id,
                    "report": report,
                    "network": self._pick([*NETWORKS, "nowhere"]),
                    "address": self._pick(
                        [address, address, address.upper(), f"{address} "], 0.05
                    ),
                    "token_addresses": self._pick([tokens], 0.1),
                    "start_date": self._pick(valid_starts * 5 + edge_case_starts, 0.05),
                    "freq": self._pick([*"hddwwmqyDWMQY", "", " d", "min"], 0.05),
                }
            )
        return rows

    def _record(self, **fields) -> dict | None:
        """Build a JSON object in which any field may be missing or null, or occasionally return None."""
        record = {
            name: self._pick([value], 0.06)
            for name, value in fields.items()
            if self._random.random() > 0.06
        }
        return self._pick([record], 0.03)

    def _some(self, factory, max_count=5) -> list:
        return [factory() for _ in range(self._pick(range(max_count + 1)))]

    def _fetch(self, endpoint: str, subject: str, payload: object, **columns) -> dict:
        """Build a response row that may have an error status, a truncated body, trailing garbage or the wrong schema."""
        body = json.dumps(
            payload,
            ensure_ascii=self._pick([True, False]),
            indent=self._pick([None, None, 1]),
        )
        if self._random.random() < 0.15:
            corrupt_bodies = [
                body[:-1],
                body[: len(body) // 2],
                body + " x",
                body + "}",
                body + "]}",
                f"{body},{body}",
            ]
            body = self._pick(MALFORMED_BODIES + corrupt_bodies * 2)
        fetched_at = at(self._pick(TIMES_OF_DAY), self._pick(range(1, 7)))
        status = self._pick([200] * 25 + [429, 500, None])
        return response(
            endpoint,
            subject,
            body,
            **{"fetched_at": fetched_at, "http_status": status} | columns,
        )

    def _pages(self, first_page: int) -> list:
        pages = [
            page
            for page in range(first_page, first_page + 5)
            for _ in range(self._pick([1, 1, 1, 1, 1, 2, 2, 0]))
        ]
        return pages + self._pick([[], [], [None], [-1, first_page - 1], [1000]])

    def _iso_time(self) -> str:
        timestamp = self._time().replace(microsecond=0)
        variants = [
            timestamp.isoformat() + suffix
            for suffix in ("Z", "Z", ".000Z", ".250Z", "", "+01:00", "-05:30")
        ]
        return self._pick(
            [
                *variants,
                *variants,
                str(timestamp.date()),
                "n/a",
                "",
                "2024",
                "2024-02-30T00:00:00Z",
                "now",
            ]
        )

    def query_responses(self):
        def make_volume_record():
            return self._record(
                dt=self._iso_time(),
                symbol=self._pick(SYMBOLS),
                stablecoin_volume=self._amount(),
                tx_count=2**40,
            )

        rows = [self._fetch("run", "run-unpaged", {}, call_id=99)]
        for call_id in range(30):
            for page in self._pages(1):
                rows.append(
                    self._fetch(
                        "run",
                        f"run-{call_id % 26}",
                        {"result": {"rows": self._some(make_volume_record, 9)}},
                        call_id=call_id,
                        page=page,
                    )
                )
            for _ in range(self._pick([0, 0, 2, 5, 11])):
                pending_body = {
                    "error": {
                        "message": self._pick(
                            ["Run is not yet completed.", "NOT YET COMPLETED"]
                        )
                    }
                }
                run_id = (
                    self._pick([f"run-{call_id % 26}", f"slow-{call_id}"])
                    if call_id % 2
                    else f"slow-{call_id}"
                )
                rows.append(
                    response(
                        "run",
                        run_id,
                        pending_body,
                        call_id=call_id,
                        page=1,
                        fetched_at=at(self._pick(TIMES_OF_DAY), 0),
                    )
                )
        keys = [
            "Users",
            "users",
            "a.b",
            "Volume USD",
            "gebühr",
            "",
            'q"uote',
            "com,ma",
            "two\nlines",
            "`tick`",
        ]
        for query_id in [*map(str, range(12)), "007", "", "a/b=c", "größe %20~*"] * 2:
            columns = {
                key: self._random.sample(CELL_VALUES, self._pick([1, 2, 4]))
                for key in self._random.sample(keys, self._pick([1, 3, 6]))
            }
            records = self._some(
                lambda: self._record(
                    **{key: self._pick(values) for key, values in columns.items()}
                ),
                7,
            )
            rows.append(self._fetch("saved", query_id, {"result": {"rows": records}}))
        return [*rows, self._fetch("unheard-of", "all", {"data": []})]

    def yield_responses(self):
        def make_pool_record():
            return self._record(
                pool=self._pick(YIELD_POOLS),
                chain="North",
                project=self._pick(["lend"] * 5 + ["lend v2"]),
                symbol="USD",
                tvlUsd=1000,
                apy=self._amount(),
                apyPct7D=self._amount(),
                volumeUsd7d=self._pick([1e6, 1_000_000.5, 5e6, 5e6, 7_000_000]),
                stablecoin=self._pick([True] * 7 + [False]),
            )

        def make_chart_record():
            return self._record(
                timestamp=self._iso_time(), tvlUsd=self._amount(), apy=self._amount()
            )

        def make_vault_record():
            return self._record(
                timestamp=BASE_EPOCH_SECONDS + self._pick(range(-1, 12)),
                apy=self._amount(),
            )

        rows = [
            self._fetch("pools", "all", {"data": self._some(make_pool_record, 20)})
            for _ in range(30)
        ]
        rows += [
            self._fetch("chart", pool, {"data": self._some(make_chart_record, 60)})
            for pool in YIELD_POOLS[1:] * 3
        ]
        for call_id in range(30):
            request = {
                "network": "north",
                "from_ts": self._pick([BASE_EPOCH_SECONDS], 0.3),
                "to_ts": self._pick([BASE_EPOCH_SECONDS + 10], 0.3),
            }
            for page in self._pages(0):
                payload = self._record(
                    data=self._some(make_vault_record),
                    next_page=(page or 0) + self._pick([1] * 8 + [2, 2, 0, -1, 998]),
                )
                rows.append(
                    self._fetch(
                        "vault",
                        "0xVault",
                        payload,
                        call_id=call_id,
                        page=page,
                        request=self._pick([request], 0.1),
                    )
                )
        return rows

    def market_responses(self):
        def make_platform_map(factory):
            return {
                platform: factory()
                for platform in self._random.sample(
                    PLATFORMS, self._pick([0, 1, 3, 5, 7])
                )
            }

        def make_addresses():
            return make_platform_map(lambda: self._pick([*TOKENS, "0xA1", ""], 0.1))

        def make_market_record():
            return self._record(
                id=self._pick(COINS),
                symbol="c",
                price=1,
                market_cap=self._amount(),
                fdv=self._amount(),
            )

        def make_price_point():
            millis = 1000 * (
                BASE_EPOCH_SECONDS + 86_400 * self._pick(range(-1, 5))
            ) + self._pick([0, 0, 1, -1, 123])
            return self._pick(
                [[self._pick([millis], 0.05), self._amount()]] * 20
                + [[millis], [], None]
            )

        rows = []
        for _ in range(90):
            token = self._pick([*TOKENS, "0xA1"])
            quotes = {
                key: self._record(usd=self._amount(), eur=3)
                for key in self._random.sample([token.lower(), token.upper(), "0x0"], 2)
            }
            request = {
                "platform": self._pick(PLATFORMS[:3], 0.2),
                "quote_currency": self._pick(["usd", "eur", "USD"], 0.2),
            }
            rows.append(
                self._fetch("spot", token, quotes, request=self._pick([request], 0.05))
            )
        for coin in COINS * 3:
            request = {
                "quote_currency": self._pick(["usd", "usd", "eur"], 0.2),
                "from_ts": self._pick([BASE_EPOCH_SECONDS], 0.3),
                "to_ts": self._pick([BASE_EPOCH_SECONDS + 3 * 86_400], 0.3),
            }
            rows.append(
                self._fetch(
                    "range",
                    coin,
                    {"prices": self._some(make_price_point, 20)},
                    request=request,
                )
            )
        for coin in COINS * 2 + [f"minor-{number}" for number in range(60)]:
            details = make_platform_map(
                lambda: self._pick(
                    [self._record(decimal_place=self._pick([0, 8, 18]))] * 3 + [{}], 0.1
                )
            )
            market_data = self._record(
                current_price=self._record(usd=self._pick([1, 2.5]), eur=3)
            )
            payload = self._record(
                id=coin,
                platforms=make_addresses(),
                detail_platforms=details,
                market_data=market_data,
            )
            rows.append(self._fetch("coin", coin, payload))
        for call_id in range(14):
            request = self._pick(
                [
                    None,
                    {},
                    {"ids": []},
                    {"ids": COINS[:2], "category": "defi"},
                    {"category": "defi"},
                ]
            )
            for page in self._pages(1):
                rows.append(
                    self._fetch(
                        "markets",
                        "all",
                        self._some(make_market_record, 8),
                        call_id=call_id,
                        page=page,
                        request=request,
                    )
                )
        for _ in range(8):
            coins = self._some(
                lambda: self._record(
                    id=self._pick(COINS),
                    symbol="c",
                    name="Coin",
                    platforms=make_addresses(),
                ),
                12,
            )
            chains = self._some(
                lambda: self._record(
                    id=self._pick(PLATFORMS), name="Chain", chain_identifier=2**62 + 1
                )
            )
            rows += [
                self._fetch("list", "all", coins),
                self._fetch("platforms", "all", chains),
            ]
        return rows

    def macro_responses(self):
        dates = [f"2024-01-0{day}" for day in range(1, 8)] * 3 + [
            "2024-02-30",
            "2024-1-2",
            "2024-01-02 ",
            "unknown",
        ]
        values = ["4.50", "4.5e0", " 4.5 ", "5", "+5.", "-.25", "0", "-0"] * 3
        values += [".", "", "NaN", "inf", "3d", "1,204.5", "1e999", "\t1", "0x10"]

        def make_observation():
            return self._record(
                published="2024-01-09", date=self._pick(dates), value=self._pick(values)
            )

        rows = []
        for series in ["BILL3M", "bill3m", "JOBS"] * 14:
            request = {
                "start_date": self._pick([date(2024, 1, 2)], 0.4),
                "end_date": self._pick([date(2024, 1, 5)], 0.4),
            }
            payload = {
                "units": "percent",
                "observations": self._some(make_observation, 16),
            }
            endpoint = self._pick(["observations"] * 5 + ["vintages"])
            rows.append(
                self._fetch(
                    endpoint, series, payload, request=self._pick([request], 0.1)
                )
            )
        return rows
