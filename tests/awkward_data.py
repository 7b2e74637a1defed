"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the tokens and the deliberately malformed strings.
"""

import random
from datetime import timedelta

from tests.support import parse_timestamp, compact

AMOUNTS = [
    None,
    "",
    "nan",
    "NaN",
    "1,204",
    "12.",
    ".5",
    "1e3",
    "+4",
    "7\n",
    "٣",
    "1234567890123",
]
AMOUNTS += [
    "0",
    "-3.25",
    " 8 ",
    "12.0",
    "12.5",
    "12.50",
    "0.1234567",
    "999999999999.999999",
]
TIMES = [
    None,
    "",
    "2024-02-30",
    "2024-3-1",
    "2024-03-01T10:00",
    "2024-03-01 24:00:00",
    "soon",
]
TIMES += [
    "2024-03-10",
    " 2024-03-10 ",
    "2024-03-10T00:00:00Z",
    "2024-03-10T07:00:00+0700",
]
TIMES += [
    "2024-03-10 02:30:00",
    "2024-11-03T05:30:00.5Z",
    "2024-11-03T01:30:00.123456-05:00",
]
TIMES += ["1970-01-01 00:00:00", "2024-01-31"]
NAMES = [
    None,
    "",
    "nan",
    " padded ",
    'say "hi", \\ok',
    "two\nlines",
    "a\r\nb",
    "Tết 🔥",
    "null",
]
NAMES += ['{"looks":"{like json}"}']
NON_OBJECT_PAYLOADS = [
    "[]",
    '[{"id":"1"}]',
    "12",
    '"text"',
    "null",
    "<html>",
    '{"id":"1"',
    '{"id":"1"} x',
]
NON_OBJECT_PAYLOADS += ['{"id":"1"}{"id":"2"}', "{'id':'1'}"]
ACTION_LISTS = [
    None,
    "[]",
    "nan",
    compact(
        ['{"action_type":"purchase","value":"1"}', {"action_type": "{x}", "value": "1"}]
    ),
    '{"action_type":"purchase","value":"1"}',
    '[{"action_type":"purchase","value":"2"},{"action_type":"purch',
    '[{"action_type":"purchase","value":"2"},{"action_type":"purchase","value":3}]',
    '[7,null,[],{"value":"1"},{"action_type":"link_click","value":" 4.5 "}]',
    '[{"action_type":"Purchase","value":"1"},{"action_type":"add_to_cart","value":"~2"}]',
    '[{"action_type":"video_view","value":"30"},{"action_type":"purchase","value":"-1"}]',
    '[{"action_type":"video_view","value":"5"},{"action_type":"video_view","value":17937310.5}]',
]
CURVES = [
    None,
    '[{"action_type":"video_view","value":[100,"50.5",null,"x",10]}]',
    '[{"action_type":"other","value":[1]},{"action_type":"video_view","value":[90,12.25]}]',
    '[{"action_type":"video_view","value":"[7]"},{"action_type":"video_view","value":[1,2]}]',
]
MANAGERS = ["m1", "m2", "m3", "m4", "m5", "m1 "]
ACCOUNTS = [None, "", "a1", "a2", "a3"]
START_TIME = parse_timestamp("2024-04-28T00:00:00")


def generate_edge_case_tables(seed=7):
    """Return generated rows for every input table, keyed by table name."""
    chance = random.Random(seed)
    requests, responses = _generate_traffic(chance)
    return {
        "sync_runs": [
            (1, START_TIME, None),
            (2, START_TIME + timedelta(hours=2), '{"campaign_metrics":{"run":true}}'),
            (3, START_TIME + timedelta(hours=1), '{"campaign_metrics":null}'),
            (4, START_TIME + timedelta(hours=3), "{broken"),
        ],
        "roster_rows": [
            (1, "BM ID", "Token"),
            (2, "m1", "old"),
            (3, "m2", "t2"),
            (5, "m1", "t1"),
            (6, "", "t3"),
            (7, "m3", "t1"),
            (8, "m4", ""),
            (9, "m1 ", " t1"),
            (10, "m5", "t3"),
        ],
        "api_requests": requests,
        "api_responses": responses,
        "landing_files": list(_generate_files(chance)),
        "landing_lines": list(_generate_lines(chance)),
        "campaign_metrics": list(_generate_metrics(chance)),
        "metric_patches": _generate_patches(chance),
        "account_payloads": list(_generate_payloads(chance, _generate_account)),
        "campaign_payloads": list(_generate_payloads(chance, _generate_campaign)),
    }


def _generate_insight(chance):
    insight = {
        "campaign_id": chance.choice(["c1", "c2", "c3", 4, "", None]),
        "account_id": chance.choice(ACCOUNTS),
        "account_currency": chance.choice([None, "USD"]),
        "campaign_name": chance.choice(NAMES),
        "date_start": chance.choice(TIMES[5:11]),
        "date_stop": chance.choice(TIMES[3:]),
        "created_time": chance.choice(TIMES),
        "spend": chance.choice(AMOUNTS),
        "impressions": chance.choice([*AMOUNTS, 40]),
        "clicks": chance.choice([None, 3, "3"]),
        "actions": chance.choice([None, [], [{"action_type": "é/🔥", "value": 1}]]),
        "data_status": chance.choice([None, "EMPTY"]),
        chance.choice(["Spend", 'odd "name" ', ""]): chance.choice(
            [True, {}, "[]", "12", " x"]
        ),
    }
    return {name: value for name, value in insight.items() if chance.random() > 0.05}


def _generate_files(chance):
    for file_id in range(1, 21):
        prefix = chance.choice(["feed1/", "feed2/"])
        manager = chance.choice(MANAGERS)
        updated_at = START_TIME + timedelta(hours=chance.choice([0, 11, 12, 36, 37]))
        path = f"{prefix}{chance.random()}/{manager}.jsonl"
        yield file_id, prefix, chance.choice(
            [1, 3, None, 99]
        ), manager, path, updated_at


def _generate_lines(chance):
    for file_id in range(3, 23):
        for line_no in range(1, chance.randrange(2, 25)):
            noise = chance.choice(["", "  ", "\t", "{}", *NON_OBJECT_PAYLOADS])
            yield file_id, line_no, (
                noise if chance.random() < 0.2 else compact(_generate_insight(chance))
            )


def _generate_metrics(chance):
    extracted_at = parse_timestamp("2024-03-10T02:30:00.000001")
    for campaign_id in [None, "", "c1", "c2", "c3", "4", "c5"]:
        cumulative_spend = 0
        for day in sorted(chance.choices(range(45), k=110)):
            cumulative_spend += chance.choice([0, 10, 11, 12, 13, 400, -5])
            extracted_at += timedelta(minutes=chance.randrange(1, 200))
            is_clean = chance.random() < 0.85
            yield {
                "campaign_id": campaign_id,
                "account_id": chance.choice(ACCOUNTS),
                "account_currency": chance.choice([None, "USD", "USD", "VND"]),
                "objective": chance.choice([None, "SALES"]),
                "campaign_name": chance.choice(NAMES),
                "date_start": chance.choice(
                    [
                        None,
                        parse_timestamp("2024-01-31"),
                        *[parse_timestamp("2024-03-10")] * 8,
                    ]
                ),
                "date_stop": parse_timestamp("2024-03-10")
                + timedelta(day, hours=chance.choice([0, 0, 23])),
                "updated_time": chance.choice([None, extracted_at]),
                "extraction_timestamp": extracted_at,
                "spend": (
                    f"{cumulative_spend}.25" if is_clean else chance.choice(AMOUNTS)
                ),
                "impressions": (
                    str(cumulative_spend * 9 + day)
                    if is_clean
                    else chance.choice(AMOUNTS)
                ),
                "clicks": str(day) if is_clean else chance.choice(AMOUNTS),
                "reach": chance.choice(AMOUNTS),
                "ctr": chance.choice(AMOUNTS),
                "actions": chance.choice(ACTION_LISTS),
                "action_values": chance.choice(ACTION_LISTS),
                "video_play_actions": chance.choice(
                    ACTION_LISTS[-3:] + ACTION_LISTS[-2:] * 3
                ),
                "video_play_curve_actions": chance.choice(CURVES + CURVES[1:3] * 2),
            }
    yield {"extraction_timestamp": parse_timestamp("2024-01-31T16:59:59.999999")}


def _generate_patches(chance):
    received_times = [
        "1969-12-31T23:59:59.5",
        "2024-03-10T02:30:00.9",
        "2024-03-31T23:59:59",
    ]
    patches = [
        (
            patch_id,
            chance.choice([None, "nan", "c1", "c1", "c2", "NaN"]),
            chance.choice(TIMES[4:]),
            chance.choice(TIMES[6:11]),
            chance.choice([*ACCOUNTS, "nan"]),
            chance.choice(NAMES),
            *chance.choices(AMOUNTS, k=3),
            chance.choice([None, float("nan"), 1.5]),
            chance.choice([None, [], [None, {"action_type": "🔥", "value": None}]]),
            chance.choice(
                [*TIMES, "0", " 1710037800 ", "1/3/2024 2:5:9", "30/02/2024 00:00:00"]
            ),
            parse_timestamp(chance.choice(received_times)),
        )
        for patch_id in range(120)
    ]
    return patches + patches[:5]


def _generate_account(chance):
    return {
        "id": chance.choice([None, "m1", *(f"act_{number}" for number in range(150))]),
        "account_id": chance.choice([*ACCOUNTS, "a9"]),
        "amount_spent": chance.choice(AMOUNTS),
        "business": {"name": chance.choice(NAMES), "id": 1},
    }


def _generate_campaign(chance):
    campaign_ids = ["c1", "c2", "c3", 4, "", *(f"x{number}" for number in range(12))]
    return {
        "id": chance.choice([None, *campaign_ids[:4] * 3, *campaign_ids]),
        "source_campaign_id": chance.choice([None, "0", "gone", *campaign_ids]),
        "name": chance.choice(NAMES[:2]),
        "status": chance.choice(["ACTIVE"] * 5 + [None]),
        "daily_budget": chance.choice(["12"] * 5 + ["0", "x"]),
        "lifetime_budget": chance.choice(["12.5"] * 5 + [None]),
        "created_time": chance.choice(TIMES),
        "start_time": chance.choice(TIMES),
        "adlabels": [{"name": chance.choice(NAMES)}],
        chance.choice(["Name", "note", "é"]): None,
    }


def _generate_payloads(chance, generate_entity):
    for payload_id in range(120):
        fetched_at = parse_timestamp("2024-03-10T17:00:00") + timedelta(
            days=chance.randrange(0, 45, 3)
        )
        invalid_payload = chance.choice([None, *NON_OBJECT_PAYLOADS])
        payload = (
            invalid_payload
            if chance.random() < 0.1
            else compact(generate_entity(chance))
        )
        fetched_at -= timedelta(microseconds=chance.randrange(2))
        yield payload_id, chance.choice([None, *MANAGERS]), fetched_at, payload


def _generate_series(page_no):
    times = [
        "2024-01-02T07:00:00+0700",
        "2024-01-02",
        f"2024-02-0{page_no + 1}",
        "2024-02-30",
    ]
    values = [1, f"{page_no}.5", [{"a": '{"b":1}'}, None, "x", 7][page_no], 9]
    points = [{"end_time": time, "value": value} for time, value in zip(times, values)]
    entry = {
        "name": "reach",
        "period": "day",
        "values": [*points, compact(points[0]), None, 4],
    }
    return [
        entry,
        compact(entry),
        entry | {"period": None},
        entry | {"name": 5, "values": {}},
    ]


def _generate_page(chance, path, page_no, next_url):
    if path == "me":
        return {"id": chance.choice(["u1", "u1", "u1", 7, ""])}
    if path == "me?fields=adaccounts":
        data = [
            {"id": "act_1"},
            {"id": chance.choice(["act_1", "act_2", "act_3", None])},
            5,
        ]
        page = {"data": data, "paging": {"next": next_url}}
        return {"adaccounts": page, "id": "u1"} if page_no == 0 else page
    campaigns = [
        {
            "id": 1,
            "insights": {
                "data": [_generate_insight(chance), _generate_insight(chance), None]
            },
        }
    ]
    campaigns += [{"id": "2"}, {"insights": []}, None, 'a "quoted" text', [1], 3]
    campaigns += [
        compact(campaigns[0]),
        {"insights": {"data": [compact(_generate_insight(chance))]}},
    ]
    data = chance.choice([campaigns] * 5 + [[], None, {"id": "lone"}, "[1]"])
    if path.endswith("/insights") and data is campaigns:
        data = [*campaigns, *_generate_series(page_no)]
    return {"data": data, "paging": {"next": next_url}}


def _generate_traffic(chance):
    requests, responses = [], []
    paths = [
        "me",
        "me?fields=adaccounts",
        "act_1/campaigns",
        "act_2/campaigns",
        "9/insights",
    ]
    calls = [
        (run, t, p)
        for run in (1, 2, 3, None)
        for t in ("t1", "t2", "t3")
        for p in paths
    ]
    for request_id, (run_id, token, path) in enumerate(calls + chance.sample(calls, 6)):
        nested_key = "adaccounts" if "adaccounts" in path else None
        until = chance.choice([None, 0, 200, "250", 1000, "x"])
        parameters = compact({"until": until, "access_token": "x", "Z": [1], "a": 'q"'})
        urls = [
            f"https://api.invalid/{path}?access_token=ab%2C-1&until={n}00"
            for n in range(5)
        ]
        requested_at = START_TIME + timedelta(minutes=47 * request_id)
        data_key = nested_key or chance.choice(["data", "data", "", None])
        parameters = chance.choice([parameters] * 6 + ["[]"])
        requests.append(
            (
                request_id,
                run_id,
                token,
                path,
                urls[0],
                data_key,
                nested_key,
                parameters,
                requested_at,
            )
        )
        n_pages = 1 if path == "me" else chance.randrange(1, 5)
        for page_no in range(n_pages):
            final_next_url = chance.choice(
                [None] * 16 + ["", urls[0], "https://api.invalid/lost"]
            )
            next_url = urls[page_no + 1] if page_no + 1 < n_pages else final_next_url
            success = (200, compact(_generate_page(chance, path, page_no, next_url)))
            failure = chance.choice(
                [
                    (None, None),
                    (429, '{"error":{"code":4}}'),
                    (200, chance.choice(NON_OBJECT_PAYLOADS)),
                ]
            )
            attempts = chance.choice(
                [[success], [success], [failure, failure, success], [success, success]]
                * 4
                + [[success, failure]]
            )
            fetched_at = requested_at + timedelta(
                seconds=chance.choice([-1, 0, 0.0015, 300, 301])
            )
            for status, body in attempts:
                response = (
                    request_id,
                    urls[page_no],
                    fetched_at,
                    status,
                    page_no,
                    body,
                )
                responses.append((len(responses), *response))
    responses.append(
        (len(responses), 999, "access_token=access_token=x", START_TIME, 200, 1, "{}")
    )
    return requests, responses
