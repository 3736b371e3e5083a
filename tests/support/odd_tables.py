"""Input tables full of nulls, ties, repeats and broken text. All of it is made up for the tests.

Values come from small pools, so that keys collide and times fall on the bounds of windows.
"""

import hashlib
import json
from datetime import datetime, timedelta, timezone
from functools import cache
from random import Random

from tests.support.rows import utc_time, feed_message, log_record, page

HOT_USER = "4711"
STORED_USERS = ["04711", "4711 ", "", "9", "10", "86", "ü", *map(str, range(100, 130))]
STREAMED_USERS = [0, 9, 10, 86, -3, 2**62, *range(120, 150)]
NAMES = [None, "", "Ana", "ana", "Bo Bot", "Ζωή"]
DOMAINS = [
    None,
    "",
    "nodots",
    " en.site.example",
    "EN.site.example",
    "de.site.example",
    "ζ.lore",
    "a/b=%c",
    "😀.x",
    "ﬁ.x",
]
TITLES = [
    None,
    "",
    ":",
    "Main_page",
    "main page",
    "Talk:Main_page",
    "talk:Lower",
    "User_talk:Ünï:code",
    "Talk",
    "ΟΔΟΣ",
    "οδος",
    "İstanbul",
    "Café",
    "Café",
    "😀",
    "ﬁn",
    'Quote"and\\slash',
    "Two\nlines",
]
HOURS = [
    None,
    "",
    "2024-12-01-10",
    "2024-12-01-14",
    "2024-12-1-9",
    "2024-11-30-23",
    "2024-11-31-00",
    "2024-12-01-24",
    "1999-01-01-00",
    "2030-06-15-7",
    " 2024-12-01-10",
    "2024-12-01",
    "24-12-01-10",
]
BUCKETS = [
    "",
    "2024-12-1-14",
    "2024-12-01-12x",
    "2024-12-01-14",
    "2024-12-01-10",
    "later",
]
INVALID_TIMESTAMPS = [
    "unknown",
    "",
    "2024-11-31T10:00:00Z",
    "03/12/2024 14:05",
    "2024",
    "14:05",
    "2024-12-01T25:00:00Z",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "7",
    "plain text",
    "[]",
    '[{"page_id": 1}]',
    "{}",
    "{'page_id': 1}",
    '{"a": 1} {}',
]
INVALID_VALUES = [None, "2", 1.0, "true", True, 0, 77, "", [], {}]


def _biased_choice(rng: Random, default, alternatives: list, share: float = 0.35):
    return default if rng.random() < share else rng.choice(alternatives)


def _random_timestamp(rng: Random, day: str) -> datetime:
    half_hour_offset = timedelta(
        days=-rng.choice([0, 0, 0, 1, 1, 3]), minutes=30 * rng.randrange(14, 38)
    )
    return (
        utc_time(day)
        + half_hour_offset
        + timedelta(milliseconds=rng.choice([0, 0, 0, 1, -1, 600_000]))
    )


def _generate_pages(rng: Random) -> list[dict]:
    rows = []
    for i in range(500):
        created_at = _random_timestamp(rng, "2024-12-01")
        row = page(
            rng.choice([i, i % 40, f"0{i % 5}"]),
            created_at,
            _biased_choice(rng, HOT_USER, STORED_USERS),
            user_name=rng.choice(NAMES),
            domain=_biased_choice(rng, "en.site.example", DOMAINS),
            page_title=_biased_choice(rng, f"Item_{i}", TITLES),
            is_bot=rng.choice([True, False, False, None]),
            written_at=created_at
            + timedelta(seconds=rng.choice([-2, 0, 5, 5, 3600, 3601, 20_000, 200_000])),
        )
        rows.append(row)
        if i % 9 == 0:
            rows.append(
                row
                | {"date_hour": rng.choice(BUCKETS), "page_title": rng.choice(TITLES)}
            )
    rows += [
        page(
            f"b{step}",
            utc_time("2024-11-30 23:55") + timedelta(seconds=40 * (step // 2)),
            "55",
        )
        for step in range(60)
    ]
    return list(
        {
            (row["date_hour"], row["user_id"], row["created_at"], row["page_id"]): row
            for row in rows
        }.values()
    )


def _generate_pages_by_id(rng: Random, pages: list[dict]) -> list[dict]:
    overrides = [
        {"created_at": None},
        {"domain": None},
        {"page_title": "Other"},
        {"page_id": "only here"},
    ]
    rows = [
        row | _biased_choice(rng, {}, overrides, share=0.8)
        for row in rng.sample(pages, 400)
    ]
    return list({row["page_id"]: row for row in rows}.values())


def _random_timestamp_string(rng: Random, timestamp: datetime) -> str:
    variants = [
        timestamp.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
        f"{timestamp:%Y-%m-%d %H:%M:%S}",
        f"{timestamp:%Y-%m-%dT%H:%M:%S}.000999Z",
        f"{timestamp:%Y-%m-%d}",
        rng.choice(INVALID_TIMESTAMPS),
    ]
    return _biased_choice(
        rng,
        timestamp.isoformat(timespec="milliseconds").replace("+00:00", "Z"),
        variants,
        share=0.7,
    )


def _generate_creations(rng: Random, day: str) -> list[dict]:
    """Generate flat page creation events, including exact duplicates and resends with changed values."""
    events = []
    for i in range(220):
        created_at = _random_timestamp(rng, day)
        event = {
            "page_id": rng.choice([i, i % 30]),
            "page_title": rng.choice(TITLES),
            "user_name": _biased_choice(rng, "Ana", NAMES, share=0.6),
            "user_id": _biased_choice(rng, int(HOT_USER), STREAMED_USERS),
            "is_bot": rng.choice([True, False, None]),
            "domain": _biased_choice(rng, "en.site.example", DOMAINS),
            "created_at": _random_timestamp_string(rng, created_at),
            "date_hour": _biased_choice(
                rng, f"{created_at:%Y-%m-%d-%H}", BUCKETS, share=0.9
            ),
            "event_id": _biased_choice(rng, f"event-{i}", [None, "", "hot"], share=0.8),
        }
        events += [
            event,
            *rng.choice(
                [[], [], [event], [event | {"page_title": "Resent", "is_bot": None}]]
            ),
        ]
    return events


def _maybe_corrupt_fields(rng: Random, fields: dict) -> dict:
    target_field = rng.choice(list(fields))
    random_value = rng.random()
    if random_value < 0.03:
        return {name: value for name, value in fields.items() if name != target_field}
    return (
        fields | {target_field: rng.choice(INVALID_VALUES)}
        if random_value < 0.1
        else fields
    )


def _to_noisy_json(rng: Random, document: dict) -> str | None:
    payload = json.dumps(
        document, indent=rng.choice([None, None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return _biased_choice(
        rng,
        payload,
        [payload[: rng.randrange(len(payload))], rng.choice(MALFORMED_PAYLOADS)],
        share=0.88,
    )


def _generate_raw_payload(rng: Random, event: dict) -> str | None:
    performer = {
        "user_text": event["user_name"],
        "user_id": event["user_id"],
        "user_is_bot": event["is_bot"],
    }
    meta = {
        "id": event["event_id"],
        "domain": event["domain"],
        "dt": event["created_at"],
    }
    document = {name: event[name] for name in ("page_id", "page_title")}
    document |= {
        "performer": _maybe_corrupt_fields(rng, performer),
        "meta": _maybe_corrupt_fields(rng, meta),
    }
    extra_fields = rng.choice(
        [{}, {}, {"rev": {"len": 1.5, "tags": [{"hidden": 1}], "deep": {"er": None}}}]
    )
    return _to_noisy_json(rng, _maybe_corrupt_fields(rng, document) | extra_fields)


def _generate_processed_record(
    rng: Random, offset: int, event: dict, logged_at: datetime
) -> dict:
    fields = {
        name: value
        for name, value in event.items()
        if value is not None and name != "event_id"
    }
    key = _biased_choice(
        rng,
        hashlib.sha256(str(event["user_id"]).encode()).hexdigest(),
        [None, "", "wrong"],
        share=0.9,
    )
    return log_record(
        offset // 3,
        _to_noisy_json(rng, _maybe_corrupt_fields(rng, fields)),
        logged_at,
        offset % 3,
        key,
    )


def _generate_logs(rng: Random, pages: list[dict]) -> dict[str, list[dict]]:
    raw_records, clean_events = [], []
    for offset, event in enumerate(_generate_creations(rng, "2024-12-03")):
        logged_at = utc_time("2024-12-03 18:00") + timedelta(
            hours=6 * rng.randrange(6), minutes=5 * rng.randrange(8)
        )
        key = rng.choice([None, "", str(event["user_id"])])
        raw_records.append(
            log_record(
                offset // 3,
                _generate_raw_payload(rng, event),
                logged_at,
                offset % 3,
                key,
            )
        )
        for delay_us in rng.sample(
            [-1, 0, 1, 60_000_000, 900_000_000, 900_000_001], rng.choice([0, 1, 1, 2])
        ):
            clean_events.append((event, logged_at + timedelta(microseconds=delay_us)))
    for row in rng.sample(pages, 80):
        replayed = row | {
            "created_at": row["created_at"].isoformat(),
            "written_at": None,
        }
        clean_events.append(
            (
                replayed | rng.choice([{}, {"domain": None}, {"domain": "moved"}]),
                utc_time("2024-12-02 00:00"),
            )
        )
    return {
        "input_log": raw_records,
        "processed_log": [
            _generate_processed_record(rng, offset, *entry)
            for offset, entry in enumerate(clean_events)
        ],
    }


def _generate_feed(rng: Random) -> list[dict]:
    payloads = [
        _generate_raw_payload(rng, event)
        for event in _generate_creations(rng, "2024-12-06")
    ]
    payloads += [
        '{"meta": {"domain": null}}',
        '{"meta": {"domain": "d", "id": "e"}, "page_id": 0}',
        '{"meta": "domain"}',
    ]
    messages = [
        feed_message(
            2 * i,
            payload,
            _biased_choice(rng, "message", [None, "Message", "ping"], 0.9),
            f"1{i % 3}:00",
        )
        for i, payload in enumerate(payloads)
    ]
    return messages + rng.sample(messages, 20)


def _generate_requests(rng: Random, pages: list[dict]) -> list[dict]:
    requests = [
        {"endpoint": "pages_by_user", "user_id": user}
        for user in [None, "nobody", HOT_USER, *STORED_USERS[:9]]
    ]
    requests += [
        {"endpoint": "domain_count", "domain": domain}
        for domain in ["nowhere", "en.site.example", *DOMAINS]
    ]
    requests += [
        {"endpoint": "page_by_id", "page_id": row["page_id"]}
        for row in [*pages[:30], {"page_id": None}]
    ]
    requests += [
        {"endpoint": "time_range", "from_hour": from_hour, "to_hour": to_hour}
        for from_hour in HOURS
        for to_hour in HOURS
    ]
    requests += [
        {"endpoint": "domains"},
        {"endpoint": "bots", "user_id": "120"},
        *rng.sample(requests, 60),
    ]
    return [
        request | {"request_id": i, "requested_at": utc_time(f"2024-12-02 0{i % 2}:59")}
        for i, request in enumerate(requests)
    ]


def _generate_runs() -> list[dict]:
    start_times = [
        "2024-11-30 13:00",
        "10:05",
        "11:00",
        "11:30",
        "12:00:05",
        "16:20",
        "16:20",
        "17:59:59",
        "2024-12-09",
    ]
    return [
        {"run_id": 100 - i, "started_at": utc_time(start_time)}
        for i, start_time in enumerate(start_times)
    ]


@cache
def odd_tables() -> dict[str, list[dict]]:
    """Return deterministic edge-case rows for every input table."""
    rng = Random(5)
    pages = _generate_pages(rng)
    return {
        "pages_by_time": pages,
        "pages_by_id": _generate_pages_by_id(rng, pages),
        "feed_messages": _generate_feed(rng),
        "api_requests": _generate_requests(rng, pages),
        "report_runs": _generate_runs(),
        **_generate_logs(rng, pages),
    }
