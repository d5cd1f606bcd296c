"""Generate a small synthetic dataset with a high density of edge cases.

The malformed lines and invalid bytes are intentional. Timestamps are coarse-grained and values are
sampled from short lists, so ties and exact boundary values are common.
"""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

from stationwatch import schemas
from tests.support import (
    LOG_START,
    MARCH,
    line,
    make_message,
    make_reading,
    write_parquet,
)

HOT_STATION = "104242:70707"
STATIONS = [
    HOT_STATION,
    "",
    "zürich",
    "\ufeffmarked",
    "\U0001f321",
    " padded",
    *(f"s{n}" for n in range(14)),
]
EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -9999.0, -0.0, 0.0]
UNUSUAL_NUMBER_FORMATS = ["0", " 7.5\t", "1d", "0x1.8p3", "52E-1", ".5"]
EDGE_CASE_NUMBER_STRINGS = [
    "NaN",
    "-Infinity",
    "+Infinity",
    "-9999",
    "-0.0",
    *UNUSUAL_NUMBER_FORMATS,
]
MALFORMED_LINES = [
    "",
    "wsid,year,month",
    line().rpartition(",")[0],
    line().rpartition(",")[0] + ",,,",
    line(temperature="n/a"),
    line(temperature=""),
    line(temperature="nan"),
    line().replace(",270,", ",270.0,"),
    line().replace(",2008,", ",2147483648,"),
    line().replace(",03,", ", 3,"),
    line(temperature='" \u22125°C "').replace(",", ";"),
]
EDGE_CASE_LINES = [
    line() + ",extra,",
    line().replace(",01,00,", ",01,24,"),
    line().replace(",03,01,", ",02,30,"),
    line().replace(",2008,03,", ",-2147483648,13,"),
    line().replace(",2008,", ",1969,"),
    line(HOT_STATION).replace(",2008,", ",2099,"),
    line("s1").replace(",2008,", ",2011,"),
]


def write_edge_case_dataset(folder: Path, seed: int = 1) -> None:
    chance = random.Random(seed)
    for name, (schema, generate_rows) in _TABLES.items():
        rows = generate_rows(chance)
        chance.shuffle(rows)
        write_parquet(folder / f"{name}.parquet", rows, schema)


def write_empty_dataset(folder: Path) -> None:
    for name, (schema, _) in _TABLES.items():
        write_parquet(folder / f"{name}.parquet", [], schema)


def _generate_line(chance: random.Random, wsid: str, hour_no: int) -> str:
    random_value = chance.random()
    if random_value < 0.06:
        return chance.choice(MALFORMED_LINES + EDGE_CASE_LINES)
    temperature = chance.choice(
        EDGE_CASE_NUMBER_STRINGS
        if random_value < 0.14
        else [-12.5, -3, 4, 9.5, 10, 10, 11, 13, 30]
    )
    text = line(wsid, hour_no, temperature, chance.choice([1000, 1005, 1010.5, -9999]))
    return text.replace(",03,", ",3,", 1) if random_value > 0.95 else text


def _messages(chance: random.Random) -> list[tuple]:
    rows, offsets = [], {}
    for second in sorted(chance.randrange(300) / 2 for _ in range(1500)):
        wsid = HOT_STATION if chance.random() < 0.35 else chance.choice(STATIONS)
        hour_no = (
            730 + int(second / 4) - chance.choice([0, 0, 0, 0, 1, 2, 6, 7, 30, 500])
        )
        key = chance.choice([wsid, wsid, wsid, "relay", "relay", None, ""])
        value = (
            None if chance.random() < 0.02 else _generate_line(chance, wsid, hour_no)
        )
        if chance.random() < 0.15:
            key, value = "relay", line(HOT_STATION, 740, 10)
        elif rows and chance.random() < 0.1:
            key, value = chance.choice(rows)[-2:]
        topic = chance.choices(
            ["weather.rawdata", "weather.backfill", "weather.test"], [18, 1, 1]
        )[0]
        partition = chance.randrange(3)
        offset = offsets.get(
            (topic, partition), partition * 2**32 - 70
        ) + chance.choice([1, 1, 1, 1, 2, 64])
        offsets[topic, partition] = offset
        rows.append(make_message(offset, second, key, value, partition, topic))
    return [*rows, make_message(0, 1, None, None, 7, "weather.test")]


def _generate_readings(chance: random.Random) -> list[tuple]:
    def maybe_corrupt(value: float) -> float | None:
        return (
            chance.choice(EDGE_CASE_VALUES)
            if chance.random() < 0.04
            else round(value, 1)
        )

    rows = []
    for station_index, wsid in enumerate([*STATIONS[:-2], "with,comma", "unlisted"]):
        missing_days = {
            day for day in range(-1, 13) if station_index > 8 and chance.random() < 0.6
        }
        for hour_no in range(
            -1700 if wsid == HOT_STATION else -30, 300, 3 if station_index == 7 else 1
        ):
            if hour_no // 24 in missing_days or chance.random() < 0.08:
                continue
            temperature = (
                4 * math.sin(hour_no * math.pi / 12) + 5 * math.sin(hour_no / 20) + 4
            )
            temperature += chance.gauss(0, 1) + 4 * (
                station_index == 2 and hour_no > 120
            )
            temperature += chance.choices([0, 15, -40], [97, 2, 1])[0]
            is_sensor_stuck = station_index == 3 or hour_no % 128 < 9
            overrides = {
                "dewpoint": maybe_corrupt(temperature - 3 * chance.random()),
                "pressure": maybe_corrupt(chance.gauss(1010, 5)),
                "wind_speed": maybe_corrupt(chance.choice([0, -1, 3, 7.5])),
                "wind_direction": chance.choice(
                    [None, -1, 0, 22, 23, 180, 337, 338, 359, 360]
                ),
                "one_hour_precip": maybe_corrupt(chance.choice([0, 0, 0, 1.5, -1])),
            }
            rows.append(
                make_reading(
                    wsid,
                    hour_no,
                    maybe_corrupt(2.3 if is_sensor_stuck else temperature),
                    **overrides,
                )
            )
            if chance.random() < 0.05:
                rows.append(
                    make_reading(
                        wsid,
                        hour_no,
                        maybe_corrupt(50.0),
                        date=chance.choice(["", "2008-3-1"]),
                    )
                )
    rows += [
        make_reading(HOT_STATION, 5, float(n), date=f"spelling {n}") for n in range(50)
    ]
    rows += [
        make_reading("s1", 0, 1.0, year=1969, month=12, day=31, hour=hour)
        for hour in range(20, 26)
    ]
    rows += [
        make_reading("s1", 0, 1.0, year=1970, month=1, day=1, hour=hour)
        for hour in range(-1, 3)
    ]
    rows += [
        make_reading("s2", 0, 1.0, month=2, day=30),
        make_reading("s2", 0, None, year=2**31 - 1, month=13),
    ]
    return [*rows, make_reading("s2", 0, 1.0, day=-(2**31), hour=-(2**31))]


def _generate_monthly_stats(chance: random.Random) -> list[tuple]:
    rows = []
    for wsid in STATIONS[:12]:
        for year in (1899, 2000, 2004, 2007, 2008, 2**31 - 1):
            for month in chance.sample(range(14), 6):
                values = [
                    20.0,
                    -5.0,
                    chance.gauss(8, 3),
                    chance.choice([0.0, 4.0, 9.0, -1.0]),
                    2.0,
                ]
                if chance.random() < 0.15:
                    values[chance.randrange(5)] = chance.choice(EDGE_CASE_VALUES)
                rows.append(
                    (wsid, year, month, *values, chance.choice([None, LOG_START]))
                )
    return rows


def _files(chance: random.Random) -> list[tuple]:
    fatal_lines = [
        b",",
        b",,,",
        b"caf\xe9,1",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xe2\x82",
    ]
    nonfatal_lines = [
        b",x",
        "\ufffd,kept".encode(),
        "a\u2028b\x85c\x0bd".encode(),
        b"\x00",
    ]
    contents = [
        b"",
        b"\n",
        b"\r\r\n\n",
        b"\xff",
        b"\xef\xbb\xbf",
        line().encode() + b"\n,,",
    ]
    for _ in range(30):
        lines = [
            _generate_line(
                chance, chance.choice(STATIONS[:5]), chance.randrange(30)
            ).encode()
            for _ in range(15)
        ]
        lines.insert(
            chance.randrange(16), chance.choice(fatal_lines + 2 * nonfatal_lines)
        )
        line_ending = chance.choice([b"\n", b"\r\n", b"\r"])
        contents.append(line_ending.join(lines) + chance.choice([b"", line_ending]))
    return [
        (
            f"{chance.choice('.aaB_é')}{n}.csv",
            LOG_START + timedelta(minutes=chance.randrange(6)),
            content,
        )
        for n, content in enumerate(contents)
    ]


def _generate_stations(chance: random.Random) -> list[tuple]:
    antimeridian_coords = [
        (10.0, 180.0),
        (10.0, -180.0),
        (10.0, 179.9),
        (10.0, 179.9),
        (10.1, -179.9),
    ]
    polar_coords = [(90.0, 0.0), (89.9, 120.0), (89.9, -60.0)]
    invalid_coords = [(-9999.0, 5.0), (None, 5.0), (math.nan, 5.0)]
    prime_meridian_coords = [(0.4 * step, 0.0) for step in (0, 0, 1, 2, 3, 4, 5, 6, 7)]
    station_coords = (
        antimeridian_coords + polar_coords + invalid_coords + prime_meridian_coords
    )
    regions = ["north", "(all)", None]
    districts = ["x", "(unknown)", None]
    return [
        (wsid, None, chance.choice(regions), chance.choice(districts), *coords, None)
        for wsid, coords in zip(STATIONS, station_coords, strict=True)
    ]


def _generate_reviews(chance: random.Random) -> list[tuple]:
    rows = [
        (
            n,
            chance.choice(STATIONS[:3]),
            MARCH + timedelta(hours=chance.randrange(240, 310)),
            label,
        )
        for n, label in enumerate(chance.choices([True, False, None], k=300))
    ]
    return rows + rows[:20]


def _generate_requests(chance: random.Random) -> list[tuple]:
    valid_args = [
        ["2008", "3"],
        ["+2008", "03", "more"],
        ["2008", "2"],
        ["2147483647", "13"],
        ["1", "1"],
    ]
    invalid_args = [
        None,
        [],
        ["2008"],
        ["2008", None],
        ["2008", " 1"],
        ["2008", "1\n"],
        ["20080000000", "1"],
    ]
    rows = [
        (n, chance.choice([None, LOG_START]), args)
        for n, args in enumerate(valid_args + invalid_args)
    ]
    return rows + rows[:2]


def _generate_commits(chance: random.Random) -> list[tuple]:
    rows = []
    for n in range(400):
        consumer = chance.choice(
            ["mirror", "mirror", "mirror", "weather.group", "", "größe", None]
        )
        topic = chance.choice(["weather.rawdata"] * 5 + ["weather.test"])
        partition = chance.randrange(4)
        second = chance.randrange(-8, 320) / 2
        offset = (
            partition * 2**32
            + int(second * 35)
            - chance.choice([70, 70, 71, 300, 2000, -400])
        )
        committed_at = (
            None if chance.random() < 0.03 else LOG_START + timedelta(seconds=second)
        )
        rows.append((n, consumer, topic, partition, offset, committed_at))
    return rows + rows[:30]


def _generate_archived_readings(chance: random.Random) -> list[tuple]:
    temperatures = [*EDGE_CASE_VALUES, *range(40)]
    return [
        make_reading(wsid, hour_no, chance.choice(temperatures), year=year)[:7]
        for wsid in STATIONS[:6]
        for year in (2000, 2001)
        for hour_no in range(-2000, 2000, 150)
    ]


def _generate_events(chance: random.Random) -> list[tuple]:
    start = datetime(1969, 12, 31, 12)
    rows = [
        (
            chance.randrange(200),
            chance.choice(
                [None, *[start + timedelta(minutes=30 * chance.randrange(60))] * 9]
            ),
            chance.choice([None, 1, 1, 1, 2, 3]),
            chance.choice(
                EDGE_CASE_VALUES if chance.random() < 0.05 else [-4.0, 7.0, 10.0, 13.0]
            ),
        )
        for _ in range(300)
    ]
    return rows + [(1, start, 1, 10.0)] * 150


_TABLES = {
    "weather_messages": (schemas.MESSAGES_SCHEMA, _messages),
    "stored_readings": (schemas.READINGS_SCHEMA, _generate_readings),
    "monthly_temperature": (schemas.MONTHLY_SCHEMA, _generate_monthly_stats),
    "feed_files": (schemas.FILES_SCHEMA, _files),
    "weather_stations": (schemas.STATIONS_SCHEMA, _generate_stations),
    "reading_reviews": (schemas.REVIEWS_SCHEMA, _generate_reviews),
    "month_requests": (schemas.REQUESTS_SCHEMA, _generate_requests),
    "consumer_offsets": (schemas.CONSUMER_OFFSETS_SCHEMA, _generate_commits),
    "archived_temperatures": (
        schemas.ARCHIVED_TEMPERATURES_SCHEMA,
        _generate_archived_readings,
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, value DOUBLE",
        _generate_events,
    ),
}
