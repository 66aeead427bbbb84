"""Synthetic source tables dominated by edge cases.

Values are drawn from small pools to produce ties and collisions. Keys are skewed: one payer, order,
wallet and timestamp each account for about a third of their rows. Nullable columns are often null.
"""

import json
import random
from datetime import datetime, timedelta

from tests.tables import appeal, change, invoice, ticket, withdraw

FIRST_ID = 5_000_000_000
NUM_INVOICES = 2400

_PAYERS = [
    None,
    "",
    "ann",
    "Ann",
    "ann ",
    "007",
    "7",
    "o'hara%",
    "Пётр",
    "\U0001f642",
    "～",
]
_PAYERS += ["x" * 300, *(f"p{n}" for n in range(60))]
_EDGE_DAYS = [
    "2024-12-31",
    "2025-01-01",
    "2025-01-07",
    "2025-05-31",
    "2025-06-01",
    "2025-07-15",
]
_EDGE_DAYS += [
    "2025-08-09",
    "2025-08-15",
    "2025-08-16",
    "2025-08-31",
    "2025-09-02",
    "2025-09-03",
]
_EDGE_DAYS += [
    "2025-09-07",
    "2025-09-08",
    "2025-09-09",
    "2025-09-10",
    "2025-09-15",
    "2025-09-16",
]
_EDGE_TIMES = [
    "00:00:00",
    "00:00:05",
    "00:00:05.000001",
    "00:10:00",
    "00:30:00",
    "01:00:00",
]
_EDGE_TIMES += ["01:00:00.000001", "23:59:59", "23:59:59.000001", "23:59:59.999999"]
_AMOUNTS = [
    None,
    "0",
    "-5.50",
    "0.01",
    "10",
    "10",
    "10",
    "999.99",
    "1000",
    "9999999999999999.99",
]
_MESSAGES = [
    "",
    " ",
    "suspicious request; requests limit exceeded",
    "Suspicious Request",
]
_MESSAGES += [
    "ip is in Form blacklist",
    "x\n" * 2000 + "primary traffic blocked",
    *[None] * 6,
]
_USER_ENTERED_DATES = [
    None,
    "",
    "2025-9-1",
    "2025-02-30",
    "2025-08-15 ",
    "2025-13-01",
    "01.09.2025",
]
_USER_ENTERED_DATES += _EDGE_DAYS

# JSON documents that are deliberately malformed or have an unexpected structure.
_EDGE_CASE_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    "{}",
    '"text"',
    '{"orderID": "5',
    '{"orderID": 5} x',
]
_EDGE_CASE_DOCUMENTS += [
    "{'orderID': 5}",
    '{"orderid": 5, "userID": "ann"}',
    '{"payerInfo": "ann"}',
]
_EDGE_CASE_DOCUMENTS += [
    '{"orderID": 1, "orderID": "5000000001", "": true}',
    '[{"orderID": 5}]',
]
_EDGE_CASE_DOCUMENTS += [
    '{"payerInfo": {"userID": "ann", "userID": 7}}',
    '{"payerInfo": null}',
]
_EDGE_CASE_DOCUMENTS += [
    json.dumps({"payerInfo": json.dumps({"userID": "ann"}), "files": [1.5]})
]


class _EdgeCaseRandom(random.Random):
    def hot(self, hot_value: object, fallback: object) -> object:
        return hot_value if self.random() < 1 / 3 else fallback

    def time(self) -> datetime | None:
        boundary_time = datetime.fromisoformat(
            f"{self.choice(_EDGE_DAYS)} {self.choice(_EDGE_TIMES)}"
        )
        random_time = datetime(2025, 9, 17) - timedelta(
            seconds=self.uniform(0, 290 * 86400)
        )
        # 02:30 on this day falls in the daylight saving gap of the test session's time zone.
        dst_gap_time = datetime(2025, 3, 9, 2, 30)
        sampled_time = self.choices(
            [boundary_time, random_time, dst_gap_time, None], [12, 6, 1, 1]
        )[0]
        return self.hot(datetime(2025, 8, 30, 12), sampled_time)

    def payer(self) -> str | None:
        return self.hot("guest", self.choice(_PAYERS[: self.randint(1, len(_PAYERS))]))

    def order_id(self) -> int:
        return FIRST_ID + self.hot(1, self.randrange(NUM_INVOICES + 200))

    def order(self) -> dict:
        return {
            "client_id": self.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 99, None]),
            "currency_id": self.choice([1, 1, 1, 1, 2, 3, 4, 99, None]),
            "status_id": self.choice([1, 2, 2, 2, 3, 4, 4, 5, 6, 99, None]),
            "amount": self.choice(_AMOUNTS),
            "created_at": self.time(),
        }

    def payin(self) -> dict:
        order = self.order()
        is_outage = str(order["created_at"]).startswith("2025-09-10")
        return order | {
            "payer_id": self.payer(),
            "engine_id": None if is_outage else self.choice([None, 0, 1, 2, 3]),
            "error_code": self.choice([None, None, 0, 101, 102, 103, 2009, 9999]),
            "fail_cause": self.choice(_MESSAGES),
        }

    def spoiled(self, row: dict, column: str) -> dict:
        return (
            row | {column: self.choice(_EDGE_CASE_DOCUMENTS)}
            if self.random() < 0.15
            else row
        )

    def payout(self, order_id: int) -> dict:
        link_index = self.randrange(60)
        payer, wallet = self.choice(
            [
                (
                    self.choice([self.payer(), 7]),
                    self.choice([None, "", f"own{order_id}"]),
                ),
                (self.choice(_PAYERS[:12]), "ann"),
                (f"link{link_index}", f"w{link_index + self.randrange(2)}"),
                (self.payer(), self.choices([None, f"w{link_index}"], [40, 1])[0]),
            ]
        )
        engine_ids = self.choice([None, [], [None], [1], [1, None, 2, 1, 2], [3, 3, 3]])
        row = withdraw(order_id, payer, wallet, engine_ids=engine_ids, **self.order())
        return self.spoiled(row, "extra")

    def ticket(self, ticket_id: int) -> dict:
        order_id = self.order_id()
        edge_case_ids = [None, "0", 0, "00", "", "#1", "9" * 20, float(order_id)]
        edge_case_ids += [
            f"{order_id}.0",
            f" 00{order_id} ",
            f"{order_id}\n",
            f"+{order_id}",
        ]
        row = ticket(
            ticket_id,
            self.choice(
                [order_id, str(order_id), str(order_id), self.choice(edge_case_ids)]
            ),
            self.choice([None, None, "", "0", 2, "2", "02", 8]),
            status_id=self.choice([4, 4, 4, 1, None]),
            assigned_to=self.choice([None, 0, 1, 1, 1, 2, 3]),
            created_at=self.time(),
        )
        client_json = json.dumps(self.choice(["1", "1", 2, "00", "0", 0, None]))
        row["ticket_info"] = row["ticket_info"].replace(
            '"clientID": "1"', f'"clientID": {client_json}'
        )
        return self.spoiled(row, "ticket_info")

    def appeal(self, appeal_id: int) -> dict:
        return appeal(
            appeal_id,
            self.choices([self.order_id(), None], [20, 1])[0],
            self.choice([None, None, 2, 8, 99, self.randint(1, 12)]),
            created_at=self.time(),
            updated_at=self.choice([None, self.time()]),
        )

    def change(self, change_id: int) -> dict:
        op = self.choice(["I", "I", "U", "U", "U", "D", "u"])
        fields = (
            {}
            if op == "D"
            else self.payin() | {"status_id": self.choice([1, 1, 2, 5, None])}
        )
        changed_at = datetime(2025, 9, 20) + timedelta(minutes=change_id // 60 * 5)
        invoice_id = FIRST_ID + self.hot(
            1, self.randrange(NUM_INVOICES - 80, NUM_INVOICES + 40)
        )
        return change(change_id, op, invoice_id, changed_at=changed_at, **fields)

    def request(self, request_id: int) -> tuple:
        client = self.choice(
            ["Amber Lanternworks", "Amber Lanternworks", "Birch", "", None, "?"]
        )
        return request_id, self.payer(), client, *self.choices(_USER_ENTERED_DATES, k=2)

    def shuffled_with_repeats(self, rows: list) -> list:
        with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(with_duplicates, len(with_duplicates))


def generate_edge_case_rows(seed: int = 0) -> dict[str, list]:
    """Generate rows for the six large tables, deterministically for a given seed."""
    rng = _EdgeCaseRandom(seed)
    return {
        "invoice": [invoice(FIRST_ID + n, **rng.payin()) for n in range(NUM_INVOICES)],
        "withdraw": [rng.payout(FIRST_ID + n) for n in range(1, NUM_INVOICES + 600, 4)],
        "ticket": rng.shuffled_with_repeats([rng.ticket(n) for n in range(1200)]),
        "appeal": [rng.appeal(n) for n in range(600)],
        "invoice_change": rng.shuffled_with_repeats(
            [rng.change(n) for n in range(600)]
        ),
        "report_request": [rng.request(n) for n in range(600)],
    }
