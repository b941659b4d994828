"""A small dataset with many edge cases, ties and boundary values.

All data is synthetic, including the malformed text. It is skewed: one drone, one photo and one
address each account for about a third of the rows. Arrival order only roughly follows offset order.
"""

import json
import math
import random

from tests.building import (
    METRES_PER_DEGREE,
    START_EPOCH_SECONDS,
    epoch_to_datetime,
    make_lake_rows,
    make_message,
    payload,
)

DRONE_IDS = (1000, 1000, 1000, 1000, 7, 7.5, 8, 9, 10, 11, -3, 0)
BASE_COORDINATES = (
    (48.85, 2.35),
    (48.85, 2.35),
    (0.0002, -0.0003),
    (-17.0, 179.9999),
    (89.999, 30.0),
)
MESSAGE_INTERVALS = (
    0,
    0.5,
    29,
    30,
    *[60] * 14,
    120,
    121,
    300,
    301,
    600,
    900,
    901,
    1800,
)
ARRIVAL_LAGS = (*[0.25, 1, 5] * 8, -60, -61, 600, 601, 86_400, 86_401)
VIOLATION_CODES = (*[None] * 9, 4, 4, 4, 4, 1, 1, 2, 0, -1, 4.5)
IMAGE_IDS = (*[10_000_000] * 12, *range(1, 24), 0, -5, 3.5, 1e18, math.inf)
EDGE_CASE_VALUES = {
    "time": (-1, 0, 999_999_999.5, 4e9, START_EPOCH_SECONDS * 1000, math.inf),
    "drone_latitude": (999, 0, -90.5),
    "drone_longitude": (999, -180, 180),
    "battery": (0.04, 0.25, 0.15, -1, -0.01, 255, 100, math.inf),
    "temperature": (10, 20, -60, 90, -127, 850, math.inf, -math.inf),
}
INVALID_PAYLOADS = (
    None,
    "",
    "  ",
    "null",
    "[]",
    f"[{payload()}]",
    '{"firmware": "2.1"}',
    payload(violation_code=4)[:-1],
    payload(violation_code="4"),
    payload(violation_code=4, image=99, battery=None),
    payload(battery=math.nan),
    payload().replace('"', "'"),
    payload().replace("}", ",}"),
    payload().replace("battery", "Battery"),
)
ADDRESSES = (
    *["12 Rue des Érables"] * 8,
    "12 RUE  DES ÉRABLES",
    "12 Rue des Erables",
    "12 Rue des E\u0301rables",
    "12 Rue des Erable",
    "12 Rue de Erable",
    "13 Rue des Érables",
    "1 2 Rue des Érables",
    '5 "Le Clos", bât. \\B',
    "7 Quai 😀",
    "7 Quai 😁",
    "8 Allée; fond de cour",
    "9 " + "Très longue avenue " * 12,
    "9 " + "Très longue avenue " * 11 + "Tres longue avenue",
    "",
)
MALFORMED_LINES = (
    "",
    "   ",
    "id;status;address;code",
    "7;1",
    "7;1;a;n/a",
    "7.;1;a;4",
    "\t7;1;a;",
)


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the generated rows, keyed by table name."""
    rng = random.Random(7)
    stored = _make_flight_messages(rng, START_EPOCH_SECONDS) + _make_flight_messages(
        rng, START_EPOCH_SECONDS + 2 * 86_400 - 3000
    )
    incoming = _make_flight_messages(
        rng, START_EPOCH_SECONDS + 3 * 86_400 - 4000
    ) + rng.sample(stored, 30)
    alerts = [message for message in stored if message["violation_code"] == 4]
    alerts = rng.choices(alerts, k=len(alerts)) + incoming[:10]
    lake_rows = make_lake_rows(
        rng.sample(stored, len(stored)) + rng.choices(stored, k=40)
    )
    return {
        "telemetry_lake": lake_rows + rng.choices(lake_rows, k=30),
        "iot_topic": _make_message_topic(rng, incoming + rng.choices(incoming, k=40)),
        "alert_topic": _make_message_topic(rng, alerts),
        "history_topic": _make_history_topic(rng),
        "image_topic": _make_image_topic(rng, incoming),
        "drone_logs": _make_drone_logs(
            rng,
            rng.sample(stored, 80)
            + _make_flight_messages(rng, START_EPOCH_SECONDS - 86_400)[:60],
        ),
        "history_files": _make_history_files(rng),
        "photo_files": _make_photo_files(),
        "flat_records": _make_flat_records(rng, stored[:200]),
    }


def _make_flight_messages(rng: random.Random, start_time: int) -> list[dict]:
    messages = []
    for index, drone_id in enumerate(DRONE_IDS):
        event_time = start_time + rng.randrange(60)
        battery = rng.randrange(20, 100)
        status = 0
        latitude, longitude = BASE_COORDINATES[index % len(BASE_COORDINATES)]
        for _ in range(50):
            event_time += rng.choice(MESSAGE_INTERVALS)
            battery = (
                max(battery - rng.choice((0, 1, 2.5, 7)), 0)
                if rng.random() < 0.93
                else 60
            )
            status = rng.choice((status,) * 6 + (0, 1, 2))
            lat_offset, lon_offset = (
                rng.uniform(-80, 80) / METRES_PER_DEGREE for _ in range(2)
            )
            fields = make_message(
                drone_id=drone_id,
                stat_message=status,
                drone_latitude=latitude + lat_offset,
                drone_longitude=(longitude + lon_offset + 180) % 360 - 180,
                time=event_time,
                battery=battery,
                temperature=rng.randrange(index - 5, 20 + index),
                violation_code=rng.choice(VIOLATION_CODES),
                image=rng.choice(IMAGE_IDS) if rng.random() < 0.4 else None,
            )
            if rng.random() < 0.12:
                name = rng.choice(list(EDGE_CASE_VALUES))
                fields[name] = rng.choice(EDGE_CASE_VALUES[name])
            elif rng.random() < 0.08:
                fields.update(drone_latitude=0, drone_longitude=0)
            messages.append(
                {name: value and float(value) for name, value in fields.items()}
            )
    return messages


def _serialize_with_random_format(rng: random.Random, fields: dict) -> str:
    non_null_fields = {
        name: value for name, value in fields.items() if value is not None
    }
    compact_json = json.dumps(non_null_fields, separators=(",", ":"))
    variants = (
        compact_json,
        json.dumps(fields, sort_keys=True),
        json.dumps(
            non_null_fields
            | {"link": {"battery": "ok", "rssi": [-70]}, "fw": "2β", "on": True}
        ),
        f" \t{compact_json} and more",
        '{"battery":"low","image":[1],"image":null,' + compact_json[1:],
        compact_json.replace("image", r"\u0069mage").replace(
            "violation_", r"violation\u005f"
        ),
    )
    return rng.choice(variants).replace("Infinity", "1e999")


def _get_send_time(fields: dict) -> float:
    return (
        fields["time"]
        if 1e9 <= fields["time"] < 4e9
        else START_EPOCH_SECONDS + 3 * 86_400
    )


def _to_out_of_order_records(rng: random.Random, arrivals: list[tuple]) -> list[tuple]:
    arrivals = sorted(arrivals, key=lambda record: record[0] + rng.uniform(-400, 400))
    return [
        (5_000_000_000 + 50_000 * index, epoch_to_datetime(arrival_time), key, value)
        for index, (arrival_time, key, value) in enumerate(arrivals)
    ]


def _make_message_topic(rng: random.Random, messages: list[dict]) -> list[tuple]:
    valid = [
        (
            _get_send_time(message) + rng.choice(ARRIVAL_LAGS),
            None,
            _serialize_with_random_format(rng, message),
        )
        for message in messages
    ]
    invalid = [(rng.choice(valid)[0], "key", text) for text in INVALID_PAYLOADS * 2]
    return _to_out_of_order_records(rng, valid + invalid)


def _make_history_line(rng: random.Random) -> str:
    if rng.random() < 0.15:
        return rng.choice(MALFORMED_LINES)
    fields = (
        rng.choice(("7", "7.0", "8", "-3")),
        "1",
        rng.choice(ADDRESSES),
        rng.choice("4412 "),
    )
    return rng.choice((";", " ; ")).join(fields)


def _make_history_topic(rng: random.Random) -> list[tuple]:
    lines = [_make_history_line(rng) for _ in range(300)] + [
        None,
        "a\nb",
        "a\r\nb\r",
        '"',
        "7;1;a;4\n",
    ]
    keys = (None, None, "", ' k,"1" ')
    return _to_out_of_order_records(
        rng, [(START_EPOCH_SECONDS, rng.choice(keys), line) for line in lines]
    )


def _make_photo_bytes(image_id: int) -> bytes:
    return b"" if image_id == 2 else b"\xff\xd8\x00" + bytes([image_id % 7]) * 20


def _make_photo_files() -> list[tuple]:
    valid_files = [
        (f"{image_id}.jpg", _make_photo_bytes(image_id))
        for image_id in (*range(19), 99, -5, 10**7, 10**18)
    ]
    invalid_names = (
        "20.JPG",
        "021.jpg",
        "22.jpg.tmp",
        "23 (copie).jpg",
        "3.5.jpg",
        "-0.jpg",
    )
    return valid_files + [(name, _make_photo_bytes(1)) for name in invalid_names]


def _make_image_topic(rng: random.Random, messages: list[dict]) -> list[tuple]:
    arrivals = []
    for message in messages:
        if (
            message["image"] is not None
            and math.isfinite(message["image"])
            and rng.random() < 0.5
        ):
            image_id = int(message["image"])
            delay = rng.choice((-599, -600, 1, 5, 601, 605, 5000))
            content = rng.choice(
                (
                    _make_photo_bytes(image_id),
                    _make_photo_bytes(image_id),
                    b"\xff",
                    b"",
                    None,
                )
            )
            arrivals.append((_get_send_time(message) + delay, str(image_id), content))
    keys = (
        None,
        "",
        " 7",
        "../7",
        "cam/7",
        "7.0",
        "..",
        ".",
        "_a",
        "A",
        "a",
        "k" * 200,
        "k" * 201,
    )
    return _to_out_of_order_records(
        rng, arrivals + [(arrivals[0][0], key, b"\x00") for key in keys]
    )


def _make_drone_logs(rng: random.Random, messages: list[dict]) -> list[tuple]:
    lines = [
        _serialize_with_random_format(rng, message) for message in messages
    ] + list(INVALID_PAYLOADS[1:])
    line_endings = ("\n", "\r\n", "\r")
    texts = [
        eol.join(rng.sample(lines, 60)) + suffix
        for eol in line_endings
        for suffix in ("", eol)
    ]
    texts += [texts[0], "", "\n", "\r\n\r\n"]
    return [(f"dock-{index}.jsonl", text) for index, text in enumerate(texts)]


def _make_history_files(rng: random.Random) -> list[tuple]:
    shared_lines, other_lines = (
        [_make_history_line(rng) for _ in range(40)] + ["7;1;a;4"] for _ in range(2)
    )
    texts = (
        "\n".join(["header", *shared_lines]),
        "\r\n".join(["\ufeffother header", *shared_lines, ""]),
        "\r".join(["", *shared_lines]),
        "\n".join(["header", *shared_lines, "", ""]),
        "\n".join(other_lines),
        "header",
        "header\n",
        "header\n\n",
        "",
    )
    return [(f"tickets-{index}.csv", text) for index, text in enumerate(texts)]


def _make_flat_records(rng: random.Random, messages: list[dict]) -> list[tuple]:
    lines = [None, "", "1;2;3"]
    for message in messages:
        field_values = [
            value for name, value in message.items() if name != "stat_message"
        ]
        line = ";".join(
            "None" if value is None else f"{value:.6f}" for value in field_values
        )
        corrupted_lines = (
            line.replace(".", ","),
            line.lower(),
            line[:-9],
            line.replace(";", " ; "),
        )
        lines.append(rng.choice((line,) * 8 + corrupted_lines + (f"{line};extra",)))
    return list(enumerate(lines))
