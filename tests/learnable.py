"""A small synthetic transaction history in which fraud depends on the amount, the terminal and the hour."""

import math
import random
from datetime import timedelta

from tests.support import parse_utc, make_payment
from tillguard.schemas import TRANSACTION_COLUMNS

START = parse_utc("2024-03-01 00:00")
VALIDATION_START = parse_utc("2024-05-01 00:00")
TEST_START = parse_utc("2024-06-01 00:00")


def generate_history(size: int = 3000, seed: int = 11) -> list[dict]:
    """Generate transactions from March to June, including duplicates, a hot terminal key and rows unfit for training."""
    rng = random.Random(seed)
    rows = [_random_payment(rng, transaction_id) for transaction_id in range(size)]
    edge_case_rows = [
        rows[0] | {"tx_amount": math.nan},
        rows[1] | {"tx_amount": math.inf},
        rows[2] | {"tx_datetime": None},
        rows[3] | {"terminal_id": None},
        rows[4] | {"tx_fraud": -1},
        rows[5] | {"tx_fraud": None},
        rows[6] | {"transaction_id": None, "customer_id": None},
        rows[7] | {"tx_amount": -5.0},
        rows[8] | {"customer_id": -9999},
        dict.fromkeys(TRANSACTION_COLUMNS),
    ]
    return rows + edge_case_rows + rows[:50] + rows[9:10] * (size // 2)


def is_scorable(row: dict) -> bool:
    return None not in (
        row["tx_datetime"],
        row["terminal_id"],
        row["tx_amount"],
    ) and math.isfinite(row["tx_amount"])


def get_training_examples(rows: list[dict]) -> list[dict]:
    """Return the distinct rows that are scorable and have a valid fraud label."""
    valid_rows = (row for row in rows if is_scorable(row) and row["tx_fraud"] in (0, 1))
    return list({tuple(row.values()): row for row in valid_rows}.values())


def compute_upper_fence(rows: list[dict]) -> float:
    amounts = sorted(row["tx_amount"] for row in rows)
    q1, q3 = (
        amounts[math.ceil(len(amounts) * quartile / 4) - 1] for quartile in (1, 3)
    )
    return q3 + 3 * (q3 - q1)


def _random_payment(rng: random.Random, transaction_id: int) -> dict:
    tx_time = START + timedelta(seconds=rng.randrange(120 * 86_400))
    terminal_id = 500 if rng.random() < 1 / 3 else rng.randrange(1000)
    amount = round(rng.expovariate(0.01) + (2000 if rng.random() < 0.04 else 0), 2)
    fraud_prob = (
        0.99
        if amount > 2000 or 100 <= terminal_id < 250
        else 0.4 if tx_time.hour < 4 else 0.02
    )
    is_fraud = int(rng.random() < fraud_prob)
    return make_payment(
        transaction_id,
        tx_datetime=tx_time,
        terminal_id=terminal_id,
        tx_amount=amount,
        tx_fraud=is_fraud,
        tx_fraud_scenario=is_fraud,
    )
