"""Small synthetic tables that cover the edge cases their schemas allow.

They include hot keys, frequent ties, exact boundary values, non-finite numbers, pre-epoch timestamps,
single-class groups, and deliberately malformed messages.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from tests.support import TABLE_SCHEMAS, parse_utc, write_parquet
from tillguard.schemas import REQUEST_BODY_SCHEMA, TRANSACTION_COLUMNS

HOT_KEY_ID = 5_000_000_000
BASE_TIME = parse_utc("2024-01-01 00:00")
STREAM_START = parse_utc("2024-06-30 22:00")
BOUNDARY_TIMESTAMPS = [
    "1969-12-31 23:59:59.5",
    "2023-12-31 23:59:59.999999",
    "2024-02-29 23:59:59.999999",
    "2024-03-01 00:00",
]
EDGE_CASE_AMOUNTS = [
    0.0,
    -12.5,
    0.004,
    1.005,
    900.0,
    1500.0,
    4e3,
    1e5,
    2.5e5,
    5e5,
    500_000.01,
    math.nan,
    math.inf,
    -math.inf,
]
INVALID_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"17",
    b"[{}]",
    b"{}",
    b"\xff\xfe{}",
    b'{"transaction_id":',
    b"{} {}",
    b"ping",
]


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = _add_duplicates(
        rng, [_make_transaction(rng, index) for index in range(600)]
    )
    incoming_rows = [
        _make_transaction(rng, rng.randrange(500, 700)) for _ in range(300)
    ] + rng.sample(history, 60)
    batch_times = [
        STREAM_START + timedelta(minutes=15 * step) for step in (0, 1, 2, 5, 8, 9, 120)
    ] + [parse_utc("2024-03-01 01:00")]
    messages = [
        (_random_send_time(rng), row) for row in _add_duplicates(rng, incoming_rows)
    ]
    models = [
        _make_model(rng, name, day)
        for name, day in (("a", 1), ("c", 3), ("b", 3), ("d", 2))
    ]
    return {
        "transactions": history,
        "tx_batches": _add_duplicates(
            rng,
            [row | {"batch_time": rng.choice(batch_times)} for row in incoming_rows],
        ),
        "tx_messages": _make_topic_messages(
            rng,
            [
                (sent_at, _make_payload(rng, row, TRANSACTION_COLUMNS))
                for sent_at, row in messages
            ],
        ),
        "result_messages": _make_topic_messages(
            rng,
            [
                result
                for message in messages
                for result in _make_result_events(rng, *message)
            ],
        ),
        "api_requests": [
            _make_request(rng, request_id, row)
            for request_id, row in enumerate(incoming_rows)
        ],
        "past_scores": _add_duplicates(rng, _scores(rng)),
        "model_runs": [_make_run(rng, index) for index in range(80)],
        "saved_models": models,
    }


def write(output_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, rows in rows_by_table.items():
        write_parquet(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(output_dir)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[1:2] * (len(rows) // 3)
    return rng.sample(rows, len(rows))


def _make_transaction(rng: random.Random, id_offset: int, dirt: float = 0.02) -> dict:
    tx_time = (
        parse_utc(rng.choice(BOUNDARY_TIMESTAMPS))
        if rng.random() < 0.1
        else BASE_TIME + timedelta(hours=rng.randrange(0, 2400, 7))
    )
    seconds = math.floor((tx_time - BASE_TIME).total_seconds())
    amount = (
        rng.choice(EDGE_CASE_AMOUNTS)
        if rng.random() < 0.25
        else round(rng.expovariate(0.01), rng.choice([-1, 2]))
    )
    is_fraud = int(rng.random() < (0.97 if amount > 200 else 0.2))
    row = {
        "transaction_id": HOT_KEY_ID + (id_offset if rng.random() < 0.7 else 0),
        "tx_datetime": tx_time,
        "customer_id": rng.choice([-9999, 1, 1, 1, 1, 2, 3, rng.randrange(40)]),
        "terminal_id": rng.choice([10, rng.randrange(30), rng.randrange(30)]),
        "tx_amount": amount,
        "tx_time_seconds": seconds + (rng.random() < 0.05),
        "tx_time_days": seconds // 86_400 - (rng.random() < 0.05),
        "tx_fraud": -1 if rng.random() < 0.03 else is_fraud,
        "tx_fraud_scenario": rng.randrange(4) if is_fraud or rng.random() < 0.05 else 0,
    }
    dirt = 1 if rng.random() < dirt else dirt
    return {name: None if rng.random() < dirt else value for name, value in row.items()}


def _random_send_time(rng: random.Random) -> datetime:
    if rng.random() < 0.3:
        return parse_utc("2024-07-01 00:00") + timedelta(
            milliseconds=rng.choice([-1, 0, 0, 999])
        )
    return STREAM_START + timedelta(seconds=rng.randrange(0, 100_000, 50))


def _make_payload(
    rng: random.Random, row: dict, field_names: list[str]
) -> bytes | None:
    if rng.random() < 0.06:
        return rng.choice(INVALID_PAYLOADS)
    fields = {
        name: row[name]
        for name in field_names
        if row[name] is not None or rng.random() < 0.5
    }
    if row["tx_datetime"]:
        local_time = row["tx_datetime"].astimezone(
            timezone(timedelta(minutes=rng.choice([0, 180, -570])))
        )
        fields["tx_datetime"] = local_time.isoformat(rng.choice("T ")).replace(
            "+00:00", rng.choice(["", "Z"])
        )
    if row["tx_amount"] is not None and not math.isfinite(row["tx_amount"]):
        fields["tx_amount"] = str(row["tx_amount"])
    if rng.random() < 0.2:
        fields[rng.choice(field_names)] = rng.choice(
            ["7", "+7", " 7", 7.0, 7.5, 2**31, True, [7], "2024-02-30 10:00:00"]
        )
    if rng.random() < 0.1:
        fields["note"] = {"tx_amount": 1, "text": 'a "quoted" \\ é'}
    return json.dumps(fields, indent=rng.choice([None, 1]), ensure_ascii=False).encode()


def _make_result_events(
    rng: random.Random, sent_at: datetime, row: dict
) -> list[tuple[datetime, bytes | None]]:
    results = []
    for _ in range(
        rng.choice([0, 0, 0, 1])
        if row["transaction_id"] == HOT_KEY_ID
        else rng.choice([0, 1, 1, 1, 2])
    ):
        delay = timedelta(
            seconds=rng.choice([-10.000001, -10, 0, 0.25, 59, 600, 600.000001, 4000])
        )
        fraud_prob = rng.choice([0, 1e-05, 0.25, 0.75])
        probabilities = rng.choice(
            [[1 - fraud_prob, fraud_prob]] * 12
            + [[fraud_prob], [0.1, 0.2, 0.7], [0.5, "0.5"], [None, 1], None]
        )
        result = {
            "transaction_id": (
                row["transaction_id"]
                if rng.random() < 0.95
                else rng.choice([3, "3", 3.0, 2**63])
            ),
            "probability": {"type": 1, "values": probabilities},
            "prediction": (
                float(fraud_prob > 0.5)
                if rng.random() < 0.95
                else rng.choice([1, "1", None])
            ),
        }
        results.append(
            (
                sent_at + delay,
                (
                    json.dumps(result).encode()
                    if rng.random() < 0.95
                    else rng.choice(INVALID_PAYLOADS)
                ),
            )
        )
    return results


def _make_topic_messages(
    rng: random.Random, events: list[tuple[datetime, bytes | None]]
) -> list[dict]:
    offsets = {0: 2**20 - 30, 1: 0, 2**40: 5}
    messages = []
    for sent_at, payload in events:
        partition = rng.choice([0, 0, 0, 1, 2**40])
        offsets[partition] += (
            1 if rng.random() < 0.9 else rng.choice([2, 7, 2**20, 2**23])
        )
        position = {"msg_partition": partition, "msg_offset": offsets[partition]}
        messages.append(position | {"msg_time": sent_at, "payload": payload})
    return messages


def _make_request(rng: random.Random, request_id: int, row: dict) -> dict:
    body = _make_payload(rng, row, REQUEST_BODY_SCHEMA.names)
    return {
        "request_id": request_id,
        "received_at": STREAM_START,
        "body": None if body is None else body.decode(errors="replace"),
    }


def _scores(rng: random.Random) -> list[dict]:
    scorers = {
        "fine": lambda is_fraud: rng.betavariate(*((3, 1.5) if is_fraud else (1, 3))),
        "Coarse": lambda is_fraud: round(
            rng.betavariate(*((3, 2) if is_fraud else (1, 2))), 1
        ),
        "backwards": lambda is_fraud: rng.choice(
            [0.0, 0.5] if is_fraud else [0.5, 1.0, 1.0, 1.0, 1.0]
        ),
        "flat": lambda is_fraud: 0.5,
        "perfect": lambda is_fraud: float(is_fraud),
        "frauds only": lambda is_fraud: rng.random() if is_fraud else None,
        "good only": lambda is_fraud: None if is_fraud else rng.random(),
    }
    rows = []
    for transaction_id in range(400):
        transaction = _make_transaction(rng, transaction_id, dirt=0) | {
            "transaction_id": transaction_id
        }
        for run_id, scorer in rng.sample(sorted(scorers.items()), 6):
            row = transaction | {
                "run_id": run_id,
                "score": scorer(transaction["tx_fraud"] == 1),
            }
            if rng.random() < 0.1:
                row[rng.choice(["customer_id", "tx_fraud", "tx_fraud_scenario"])] = None
            if rng.random() < 0.04:
                row["score"] = rng.choice([None, math.nan, -0.1, 1.1])
            if run_id == "Coarse" and rng.random() < 0.02:
                row["tx_fraud"] = 1
            rows.append(row)
    return rows


def _make_run(rng: random.Random, index: int) -> dict:
    def sample_metric() -> float | None:
        return rng.choice([None, math.nan, math.inf, 0.8, 0.85, 0.9, 0.9])

    params = {
        rng.choice(["maxDepth"] * 9 + ["maxdepth"]): rng.choice(
            ["5", "5", "10", "5.0", " 5", "7"]
        ),
        "maxIter": rng.choice(["10", "10", "20", "1e1", None]),
        "subsamplingRate": rng.choice(["1", "1.0", "0.70", "0.5", "0.5\n"]),
    }
    experiment = rng.choice(
        ["card-fraud", "card-fraud", "Card-Fraud", "card-fraud ", "unranked"]
    )
    return {
        "run_id": f"{rng.choice('aZé')}{index}",
        "experiment": experiment,
        "started_at": BASE_TIME + timedelta(microseconds=rng.randrange(12)),
        "params": list(params.items()) if rng.random() < 0.9 else None,
        "roc_auc": sample_metric(),
        "val_roc_auc": sample_metric(),
        "test_bootstrap_roc_auc": None if experiment == "unranked" else sample_metric(),
        "p_value": rng.choice([None, math.nan, 0.01, 0.05]),
        "model_path": rng.choice([None, "models/a", "models/b", "models/purged"]),
    }


def _make_model(rng: random.Random, name: str, day: int) -> dict:
    feature_std = [80.0, 0.0 if name == "d" else 7.0, 5.0, 0.4, 0.0, 0.5]
    # Split thresholds exactly match values that occur in the data.
    split_thresholds = [
        [0.0, 50.0, 100.0, 900.0],
        [3, 10, 20],
        [0, 5, 12, 22],
        [0],
        [0],
        [0],
    ]

    def build_subtree(nodes: list[dict], depth: int) -> int:
        node_index = len(nodes)
        node = dict.fromkeys(
            ["feature", "threshold", "left_node", "right_node", "leaf_value"]
        )
        nodes.append(node)
        if depth == 0 or rng.random() < 0.15:
            node["leaf_value"] = rng.uniform(-1, 0.8)
        else:
            feature = rng.choice([0, 0, 1, 1, 2, 3, 4, 5])
            node |= {
                "feature": feature,
                "threshold": rng.choice(split_thresholds[feature])
                / (feature_std[feature] or 1),
            }
            node |= {
                "right_node": build_subtree(nodes, depth - 1),
                "left_node": build_subtree(nodes, depth - 1),
            }
        return node_index

    trees = [{"weight": weight, "nodes": []} for weight in (0.3, 0.1, 0.1, 0.1)]
    for tree in trees:
        build_subtree(tree["nodes"], 4)
    if name in "ab":
        amount_split = {
            "feature": 0,
            "threshold": 200 / feature_std[0],
            "left_node": 1,
            "right_node": 2,
        }
        trees.append(
            {
                "weight": 1.0,
                "nodes": [
                    amount_split,
                    *({"feature": None, "leaf_value": v} for v in (-1.0, 1.0)),
                ],
            }
        )
    saved_at = BASE_TIME + timedelta(days=day)
    return {
        "model_path": f"models/{name}",
        "saved_at": saved_at,
        "feature_std": feature_std,
        "trees": trees,
    }
