"""A small edge-case dataset. All data, including the malformed text, is synthetic."""

import random
from datetime import datetime, timedelta
from math import inf, nan

from riskmart.domain import TYPE_NAMES
from tests.support.tables import (
    TRANSACTION_TYPE_ROWS,
    make_fact_row,
    transaction,
    make_classification_run,
)

EDGE_CASE_ACCOUNT_NAMES = [
    "C1",
    "c1",
    "C1 ",
    " C1",
    "",
    "M1",
    "M22222",
    "💳9",
    "é",
    "é",
    'a"b,c',
    "two\nlines",
    "x" * 300,
]
CSV_HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud"
MINIMAL_CSV_HEADER = (
    "step,type,amount,oldbalanceOrg,newbalanceOrig,oldbalanceDest,newbalanceDest"
)

CSV_UPLOADS = {
    "plain.csv": [
        "   ",
        CSV_HEADER,
        "1,PAYMENT,10,C1,10,0,M1,0,10,0",
        "",
        ' 5.0 ,"TRANSFER",+1e2," C,""1"" ",.5,5.,M1,0,0,1.0',
        "750,TRANSFER,100,C1,200,100,M1,0,100",
        "744,PAYMENT,-1,C1,0,0,M1,0,0,0",
        "744,PAYMENT,100,C1,0,0,M1,0,0,3",
        '5.5, PAYMENT,NaN,,inf,1e999,"",0x10,1d, ',
        "1,PAYMENT,10,C1,10,0,M1,0,10,0,extra",
        '1,PAYMENT,10,"C1,10,0,M1,0,10,0',
        '1,PAYMENT,10,"C1"x,10,0,M1,0,10,0',
        '1,PAYMENT,10,C"1,10,0,M1,0,10,0',
        "1,PAYMENT,١٢,C1,-0.0,0,M1,0,10,\t0",
        "\t",
        ",,,",
        CSV_HEADER,
    ],
    "bare.csv": [
        f"memo,{MINIMAL_CSV_HEADER},step",
        '"' + 'long ""memo"", ' * 5000 + '",2,DEBIT,1,1,0,0,1,oops',
    ],
    "header-only.csv": [MINIMAL_CSV_HEADER],
    "lacking.csv": ["step,Type,amount", "1,PAYMENT,1"],
    "blank.csv": ["", " "],
}

EVENT_STEPS = [None, -2, 0, 1, 50, 350, 350, 351, 500, 760, 770, 9000]
RULES_JSON = [
    None,
    "",
    "{}",
    "[]",
    "7",
    '{"summary": {"total_emerged": 3, "total_extinct": 5000000000, "total_shifted": -1}}',
    '{"summary": {"total_emerged": "3", "total_extinct": 2.5, "total_shifted": 4}}',
    '{"summary": {"total_emerged": true, "total_extinct": null, "total_shifted": [1]}}',
    '{"summary": {"total_emerged": 3}, "note": "cut of',
    '{"summary": {"total_emerged": 3}} trailing',
    '[{"summary": {"total_emerged": 3}}]',
    '{"summary": 3}',
]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    base_time = datetime(2025, 3, 1, 12)
    other_runs = [
        {
            "run_id": f"run-{i}",
            "kind": kind,
            "created_at": base_time + timedelta(days=i // 2),
            "report_json": None,
        }
        for i, kind in enumerate(["Clustering"] + ["association"] * 16)
    ]
    return {
        # DEBIT is missing and its key is reused by another type.
        "dim_transaction_type": [
            row | {"type_name": "wire_out "} if row["type_name"] == "DEBIT" else row
            for row in TRANSACTION_TYPE_ROWS
        ],
        "dim_time": [
            _generate_time_row(rng, step) for step in range(-1, 800) if step % 97
        ],
        "dim_account": [
            {
                "acc_key": 3 * i + 1,
                "account_id": name,
                "account_type": rng.choice(["CUSTOMER", "MERCHANT", None]),
                "risk_tier": rng.choice(["HIGH", "LOW", None]),
            }
            for i, name in enumerate(EDGE_CASE_ACCOUNT_NAMES[::2])
        ],
        "fact_transactions": [
            _generate_fact_row(rng, tx_id) for tx_id in _generate_unique_ids(rng, 1500)
        ],
        "tx_feed": [
            _generate_feed_row(rng, seq_no) for seq_no in _generate_unique_ids(rng, 600)
        ],
        "upload_lines": [
            {
                "line_id": line_index * 10 + file_index,
                "file_name": name,
                "line_text": text,
            }
            for file_index, (name, lines) in enumerate(CSV_UPLOADS.items())
            for line_index, text in enumerate(lines)
        ],
        "fact_drift_events": [
            {"drift_id": 5 * i - 5, "detected_at_step": step, "rules_json": rules_json}
            for i, (step, rules_json) in enumerate(
                zip(EVENT_STEPS, RULES_JSON, strict=True)
            )
        ],
        "mining_runs": [
            make_classification_run("stump", 0.9),
            make_classification_run("cut", 0.1, base_time)
            | {"report_json": '{"tree": {"id": 0, "le'},
            make_classification_run("none", 0.1, base_time) | {"report_json": "{}"},
            make_classification_run(
                "z'new",
                ("amount", 1000.0, 0.12345, ("type_TRANSFER", 0.5, 0.4, 0.98765)),
                base_time,
            ),
            *other_runs,
        ],
        "fact_model_evaluations": [
            {
                "run_id": run_id,
                "tx_id": tx_id,
                "actual": rng.choice(labels),
                "predicted": rng.choice([0, 1, None]),
                "score": rng.choice([0.5, rng.random(), nan, inf, None]),
            }
            for run_id, labels in {
                "stump": [0, 1, None],
                "z'new": [0],
                "unlabelled": [None],
            }.items()
            for tx_id in range(80)
        ],
        "fact_cluster_assignments": [
            {"run_id": run_id, "tx_id": tx_id, "cluster_no": rng.choice(cluster_ids)}
            for run_id, cluster_ids in {"three": [0, 1, 5, None], "one": [0]}.items()
            for tx_id in range(-50, 400)
        ],
        "ingestion_runs": [
            {"batch_id": name, "created_at": base_time}
            for name in EDGE_CASE_ACCOUNT_NAMES
        ],
        "olap_requests": [
            _generate_olap_request(rng, request_id) for request_id in range(300)
        ],
    }


def _generate_unique_ids(rng: random.Random, count: int) -> list[int]:
    """Return shuffled unique IDs: half contiguous around zero, half sampled from a 62-bit range."""
    ids = [*range(-20, count // 2 - 20), *rng.sample(range(2**20, 2**62), count // 2)]
    rng.shuffle(ids)
    return ids


def _maybe_inject_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.04 else default


def _generate_time_row(rng: random.Random, step: int) -> dict:
    values = {
        "hour_of_day": (step - 1) % 24,
        "period_of_day": ["Night", "Morning", "Afternoon", "Evening"][
            (step - 1) % 24 // 6
        ],
        "day_number": (step - 1) // 24 + 1,
        "day_of_week": ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "sun"][
            (step - 1) // 24 % 7
        ],
        "week_number": (step - 1) // 168 + 1,
        "is_night": (step - 1) % 24 < 6,
        "is_weekend": False,
    }
    return {"time_key": step, "step": step} | {
        name: _maybe_inject_edge_case(rng, value, None)
        for name, value in values.items()
    }


def _generate_fact_row(rng: random.Random, tx_id: int) -> dict:
    if rng.random() < 0.1:
        return make_fact_row(
            tx_id,
            dest_balance_delta=rng.choice([0.0, -0.0, 100.0]),
            is_fraud_actual=rng.choice([0, None]),
        )
    step = rng.randint(1, 760)
    type_key = rng.randint(1, 5)
    amount = rng.choice(
        [0.0, 1000.0, 50000.0, 200000.0, 1e6, round(rng.uniform(1, 3e5), 2)]
    )
    label = int(rng.random() < (0.8 if type_key == (2 if step < 350 else 3) else 0.03))
    return make_fact_row(
        tx_id,
        _maybe_inject_edge_case(rng, step, None, 0, -1),
        time_key=_maybe_inject_edge_case(rng, step, None, 0, 99999),
        type_key=_maybe_inject_edge_case(rng, type_key, None, 9),
        orig_acc_key=_maybe_inject_edge_case(
            rng, rng.choice([1, 4, 7, 10, 13, 99]), None
        ),
        dest_acc_key=_maybe_inject_edge_case(rng, rng.choice([7, 10, 19, 12345]), None),
        amount=_maybe_inject_edge_case(rng, amount, None, -5.0),
        orig_balance_delta=_maybe_inject_edge_case(
            rng, rng.choice([-amount, 0.0, amount + 1]), None, nan, -inf
        ),
        dest_balance_delta=_maybe_inject_edge_case(
            rng, rng.choice([amount, 0.0]), None, nan, inf
        ),
        is_fraud_actual=_maybe_inject_edge_case(rng, label, None, 2),
        is_fraud_pred=_maybe_inject_edge_case(rng, int(type_key == 2), None),
        model_version=rng.choice(["z'new", "z'new", "stump", "Not scored", None]),
    )


def _generate_feed_row(rng: random.Random, seq_no: int) -> dict:
    account_names = {
        column: _maybe_inject_edge_case(rng, rng.choice(EDGE_CASE_ACCOUNT_NAMES), None)
        for column in ("name_orig", "name_dest")
    }
    if rng.random() < 0.2:
        return transaction(
            seq_no,
            **account_names,
            new_balance_dest=rng.choice([0.0, -0.0]),
            is_fraud=rng.choice([1, None]),
        )
    return transaction(
        seq_no,
        **account_names,
        step=_maybe_inject_edge_case(rng, rng.randint(300, 900), None, 0, 100001, 2400),
        tx_type=_maybe_inject_edge_case(
            rng, rng.choice(TYPE_NAMES), None, "payment", "DEBIT "
        ),
        amount=_maybe_inject_edge_case(
            rng,
            rng.choice([1000.0, round(rng.uniform(0, 4000), 2)]),
            None,
            nan,
            inf,
            -0.01,
        ),
        old_balance_orig=_maybe_inject_edge_case(
            rng, rng.choice([0.0, 100.0, 5000.0]), None, -inf
        ),
        new_balance_orig=_maybe_inject_edge_case(
            rng, rng.choice([0.0, 10.0, 500.0]), nan
        ),
        is_fraud=_maybe_inject_edge_case(rng, rng.choice([0, 0, 1, None]), 3, -1),
    )


def _generate_olap_request(rng: random.Random, request_id: int) -> dict:
    return {
        "request_id": request_id,
        "op_name": _maybe_inject_edge_case(
            rng, rng.choice(["ROLLUP", "DRILLDOWN", "SLICE", "DICE"]), None, "PIVOT"
        ),
        "granularity": _maybe_inject_edge_case(
            rng, rng.choice(["HOUR", "DAY", "WEEK", "MONTH"]), None, "day"
        ),
        "type_filter": _maybe_inject_edge_case(
            rng, rng.choice([None, None, "TRANSFER"]), "", "wire_out "
        ),
        "type_filters": _maybe_inject_edge_case(
            rng,
            rng.choice([None, [], ["PAYMENT", "PAYMENT", "CASH_IN"]]),
            [None],
            ["x"],
        ),
        "fraud_only": rng.choice([None, False, True]),
        "is_night": rng.choice([None, None, False, True]),
        "step_range_start": _maybe_inject_edge_case(
            rng, rng.choice([None, 0, 1, 2]), -1, 500
        ),
        "step_range_end": _maybe_inject_edge_case(rng, rng.choice([None, 1, 400]), 0),
        "scope_start": rng.choice([None, -3, 30]),
        "scope_end": rng.choice([None, 300]),
    }
