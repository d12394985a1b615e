"""Generate small synthetic input tables with a high proportion of edge cases.

Values are sampled from short lists so that ties, duplicates, nulls and boundary values often occur
together. The data is skewed toward one account ID and one subscription ID.
"""

import math
import random
from datetime import date, timedelta

from runrate.schemas import RAW_COLUMNS
from tests.builders import HEADER, BASE_TIME

HOT_ACCOUNT = 5_000_000_000

_TYPICAL_AMOUNTS = (
    0.1,
    0.2,
    0.3,
    50.0,
    100.0,
    999.999999,
    1000.0,
    2440.2,
    10_000.0,
    100_000.0,
)
_EDGE_CASE_AMOUNTS = (
    0.0,
    1e-9,
    1e-9,
    0.000999,
    0.001,
    1 / 3,
    98_765_432.123456,
    -1e-9,
    -5.0,
)
_NON_FINITE_AMOUNTS = (math.nan, math.inf, -math.inf)
_INVALID_PRODUCT_LINES = (
    "web",
    " Web",
    "",
    "Ｗeb",
    "other",
    'Desk, "top"',
    "two\nlines",
)
_TERM_DAYS = (
    0,
    1,
    27,
    29,
    30,
    31,
    59,
    60,
    61,
    90,
    91,
    180,
    364,
    364,
    364,
    365,
    730,
    -1,
    -200,
)
_EXTRACT_DATES = (
    date(2025, 9, 30),
    date(2025, 10, 15),
    date(2025, 11, 30),
    date(2025, 12, 31),
)

# Deliberately malformed CSV fields, mixed with unusual but valid ones.
_EDGE_CASE_FIELDS = (
    "",
    '""',
    " 1",
    "+1",
    "1.",
    "1e3",
    "NaN",
    "2025-02-30",
    "2025-1-01",
    "9" * 20,
    "١",
)
_EDGE_CASE_QUOTING = ('"a,b"', '"a""b"', 'a"b', '"open', "x,y")


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = [f"{rng.getrandbits(128):032x}" for _ in range(400)]
    raw_rows = _random_export(rng, ids)
    return {
        "raw_subscriptions": raw_rows,
        "subscription_extracts": _random_extracts(rng, ids),
        "subscription_csv_lines": _random_csv_lines(rng, ids),
        "subscription_changes": _random_changes(rng, ids),
        "subscription_fixes": _random_fixes(rng, ids),
        "accounts": _random_accounts(rng),
    }


def _random_date(rng: random.Random) -> date:
    month_start = date(
        rng.choice((2021, 2024, 2024, 2025, 2025, 2025, 2026)), rng.randint(1, 12), 1
    )
    return month_start + timedelta(rng.choice((-2, -1, 0, 0, 1, 14)))


def _random_valid_row(rng: random.Random, subscription_id: str) -> dict:
    start = _random_date(rng)
    values = (
        HOT_ACCOUNT if rng.random() < 1 / 3 else rng.randint(1, 60),
        subscription_id,
        rng.choice((1, 1, 2, 7, 0, -1)),
        start + timedelta(rng.choice((-45, -1, 0, 1, 45))),
        rng.choice(("Desktop", "Desktop", "Verify", "Web")),
        rng.choice(("active", "expired")),
        start,
        start + timedelta(rng.choice(_TERM_DAYS)),
        rng.choice(_TYPICAL_AMOUNTS * 3 + _EDGE_CASE_AMOUNTS + _NON_FINITE_AMOUNTS),
    )
    return dict(zip(RAW_COLUMNS, values))


def _random_row(rng: random.Random, ids: list[str]) -> dict:
    row = _random_valid_row(
        rng, ids[0] if rng.random() < 0.1 else rng.choice([*ids, "", ids[1].upper()])
    )
    if rng.random() < 0.1:
        row["subscription_product_line"] = rng.choice(_INVALID_PRODUCT_LINES)
        row["subscription_status"] = rng.choice(("Active", "expired ", ""))
    return {
        column: None if rng.random() < 0.03 else value for column, value in row.items()
    }


def _random_export(rng: random.Random, ids: list[str]) -> list[dict]:
    rows = [_random_row(rng, ids) for _ in range(600)]
    for subscription_id in ids[:30]:
        id_chars = list(subscription_id)
        for position in rng.sample(range(32), rng.randint(1, 4)):
            id_chars[position] = rng.choice("xX?_😀0")
        original = _random_valid_row(rng, subscription_id)
        rows += [original, {**original, "subscription_id": "".join(id_chars)}]
    # Make the calendar end exactly on the last day of a month.
    for start in (date(2028, 11, 1), date(2029, 3, 2)):
        dates = {
            "subscription_start_date": start,
            "subscription_end_date": date(2029, 3, 31),
        }
        rows.append(
            {**_random_valid_row(rng, ids[2]), **dates, "subscription_arr_usd": 10.0}
        )
    return rows + rng.choices(rows, k=40)


def _random_extracts(rng: random.Random, ids: list[str]) -> list[dict]:
    state = {sub_id: _random_valid_row(rng, sub_id) for sub_id in ids[:120]}
    rows = []
    for extract_index, extract_date in enumerate(_EXTRACT_DATES):
        for sub_id in rng.sample(sorted(state), 40):
            column = rng.choice(list(RAW_COLUMNS))
            state[sub_id] = {
                **state[sub_id],
                column: _random_valid_row(rng, sub_id)[column],
            }
        snapshot = [row for row in state.values() if rng.random() < 0.85]
        if extract_index % 2 == 0:
            snapshot += rng.choices(snapshot, k=5) + [
                _random_row(rng, ids[100:140]) for _ in range(40)
            ]
        rows += [{"extract_date": extract_date, **row} for row in snapshot]
    return rows


def _random_changes(rng: random.Random, ids: list[str]) -> list[dict]:
    rows = []
    id_pool = [*ids[:90], *(f"new-{number}" for number in range(30))]
    for change_id in rng.sample(range(10_000), 500):
        changed_at = BASE_TIME + timedelta(
            days=rng.choice((0, 1, 30, 31, 60, 75, 100)),
            minutes=rng.choice((-30, 0, 30, 60, 75, 360)),
            microseconds=rng.choice((-1, 0, 0, 1)),
        )
        delay = timedelta(
            hours=rng.choice((0, 1, 24, 240)), microseconds=rng.choice((0, 1))
        )
        op = rng.choice(("insert", "insert", "update", "update", "delete"))
        row = _random_row(rng, id_pool)
        subscription_id = row["subscription_id"] or id_pool[1]
        rows.append(
            {
                **({} if op == "delete" and rng.random() < 0.8 else row),
                "change_id": change_id,
                "op": op,
                "changed_at": changed_at,
                "received_at": changed_at + delay,
                "subscription_id": subscription_id,
            }
        )
    rows += rng.choices(rows, k=60)
    return rng.sample(rows, len(rows))


def _random_fixes(rng: random.Random, ids: list[str]) -> list[dict]:
    return [
        {
            "fix_id": fix_id,
            "subscription_id": rng.choice(ids),
            "submitted_at": BASE_TIME + timedelta(days=rng.randint(0, 1)),
            "decision": rng.choice(("correct", "correct", "void", "Void")),
            "new_start_date": rng.choice((None, _random_date(rng))),
            "new_end_date": rng.choice((None, _random_date(rng))),
            "new_arr_usd": rng.choice((None, 100.0, 100.0, 1e-9, -1.0, math.nan)),
        }
        for fix_id in range(500)
    ]


def _random_accounts(rng: random.Random) -> list[dict]:
    chain = {account_id: account_id - 1 for account_id in range(2, 36)}
    cycle_with_tail = {40: 41, 41: 42, 42: 40, 43: 42, 44: 43}
    other_edges = {
        36: 17,
        37: 17,
        45: 45,
        46: 45,
        47: 999,
        48: HOT_ACCOUNT,
        49: HOT_ACCOUNT,
    }
    parents = chain | cycle_with_tail | other_edges
    return [
        {
            "account_id": account_id,
            "parent_account_id": parents.get(account_id),
            "account_name": rng.choice((None, "Acme", "Ünïcode")),
            "segment": rng.choice(
                ("small", "mid_market", "enterprise", "Small ", None)
            ),
            "sales_region": rng.choice(("north", "south", None)),
        }
        for account_id in (HOT_ACCOUNT, *range(1, 56), 70)
    ]


def _random_csv_lines(rng: random.Random, ids: list[str]) -> list[dict]:
    lines = []
    for file_no in range(9):
        quote, line_ending = '"' * (file_no % 2), "\r" * (file_no % 3 == 0)
        texts = [HEADER]
        for _ in range(10 * file_no):
            row = _random_valid_row(rng, rng.choice([*ids, "0012"]))
            row["subscription_arr_usd"] = rng.choice(
                (*_TYPICAL_AMOUNTS, *_EDGE_CASE_AMOUNTS, "")
            )
            fields = [f"{quote}{value}{quote}" for value in row.values()]
            if file_no > 5:
                fields[rng.randrange(9)] = rng.choice(
                    _EDGE_CASE_FIELDS + _EDGE_CASE_QUOTING
                )
            texts.append(rng.choice([",".join(fields)] * 20 + [""]))
        lines += [
            (f"file {file_no}.csv", line_no, text + line_ending)
            for line_no, text in enumerate(texts, 1)
        ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line_text": text}
        for line_id, (name, line_no, text) in enumerate(rng.sample(lines, len(lines)))
    ]
