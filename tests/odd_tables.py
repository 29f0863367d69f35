"""A small dataset dense with edge cases: ties, boundary values, nulls, duplicates and hot keys.

All names, phone numbers, malformed lines and malformed messages are synthetic.
"""

import csv
import io
from datetime import date, timedelta
from random import Random

from gatehouse.functions.times import DAY, HOUR, MINUTE, SECOND, utc
from tests.support import landed, payload

_MICROSECOND = timedelta(microseconds=1)

# All thresholds that jobs apply to the interval between two events.
_TIME_THRESHOLDS = [
    10 * SECOND,
    15 * SECOND,
    MINUTE,
    2 * MINUTE,
    30 * MINUTE,
    4 * HOUR,
    10 * HOUR,
    16 * HOUR,
    72 * HOUR,
]
_EVENT_GAPS = [
    0 * SECOND,
    _MICROSECOND,
    *[3 * SECOND] * 6,
    *_TIME_THRESHOLDS,
    *(limit + _MICROSECOND for limit in _TIME_THRESHOLDS),
]
_PUBLISH_DELAYS = [
    *[SECOND] * 12,
    0 * SECOND,
    -SECOND,
    -HOUR,
    10 * MINUTE,
    26 * HOUR,
    48 * HOUR,
    48 * HOUR + _MICROSECOND,
]

# Timestamps at or near the jobs' cutoffs and window boundaries, plus some ordinary ones.
_START_TIMES = [
    *(
        "2024-02-01 09:00",
        "2024-02-05",
        "2024-02-16 03:00",
        "2024-02-20 05:59:57",
        "2024-02-29 23:59:50",
    ),
    *(
        "2024-03-02",
        "2024-03-06 08:00",
        "2024-03-06 08:59:57",
        "2024-03-06 10:29:57",
        "2024-03-12 19:59:57",
    ),
    *(
        "2024-03-17 23:59:57",
        "2024-03-18 11:59:56",
        "2024-03-24 23:59",
        "2024-03-31 23:58",
    ),
]

_LOAD_TIMES = [
    "2024-02-02",
    "2024-02-16 03:00",
    "2024-03-01 23:59:59",
    "2024-03-06 10:30",
    "2024-03-15",
    "2024-04-01",
]

_TEXTS = [
    "Ann",
    "Ann",
    "Ann",
    "Ann",
    "ann",
    " Ann",
    "A|nn",
    'A,"n"',
    "Änn",
    "Änn",
    "-",
    "",
    None,
]

EDGE_CASE_PAYLOADS = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "{}",
        f"[{payload()}]",
        payload()[:-1],
        payload()[:-1] + ",}",
    ),
    *(
        payload() + "x",
        payload() * 2,
        payload() + "]",
        f"{payload()},{payload()}",
        payload().replace('"', "'"),
    ),
    *(
        f" \n{payload(id='padded')}\t",
        payload(extra=float("nan")),
        payload(id='q"\\é'),
        payload(id="a", ID="b"),
    ),
    *(payload(id=value) for value in ("", None, 7, True, ["a"], {"id": "a"})),
    *(
        payload(id=f"g{n}", dm_gate_key=key)
        for n, key in enumerate((0, -1, "1", 1.0, 2**63 - 1, 2**63, None, [1]))
    ),
    *(
        payload(id=f"c{n}", dm_passcard_key=key)
        for n, key in enumerate((0, -(2**63), 1e30, False))
    ),
    *(
        payload(id=f"s{n}", dm_status_id=code)
        for n, code in enumerate((None, "1", 2**40))
    ),
    payload(id="exponent").replace('"dm_gate_key": 1', '"dm_gate_key": 1e0'),
    payload(id="first")[:-1] + ', "\\u0069d": "last", "dm_status_id": "x"}',
    payload(id="nested", reader={"dm_gate_key": 0}, tags=[1, "b"], note="x" * 20_000),
    *(
        payload(id=f"t{n}", timestamp=text)
        for n, text in enumerate(
            (
                *(
                    "2024-02-30 08:00:00 UTC",
                    "2024-04-01 24:00:00 UTC",
                    "2024-04-01 23:59:60 UTC",
                    1711958400,
                ),
                *(
                    "2024-04-01 08:00:00",
                    "2024-04-01T08:00:00 UTC",
                    "2024-04-01 08:00:00.5 UTC",
                ),
                *(
                    "2024-04-01 08:00:00.1234567 UTC",
                    "2024-04-01 08:00:00 UTC\n",
                    "1969-12-31 23:59:59.999999 UTC",
                ),
            )
        )
    ),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    tables = {
        f"{entity}_landing": landed(
            *((time, _random_delivery(rng, entity)) for time in _LOAD_TIMES)
        )
        for entity in ("person", "department", "gate", "location", "passcard")
    }
    tables["department_landing"].append(
        (0, "run 0", utc(_LOAD_TIMES[0]), None, 1, "keyless", None, "d1")
    )
    return tables | {
        "passages": _passages(rng),
        "passage_messages": _random_messages(rng),
        "inbox_lines": _random_inbox_lines(rng),
        "buildings": [
            (1, 3, "US", "OR", "Portland", "First Way", "1"),
            (2, 9, "US", "OR", "portland", "Second Way", "2"),
            (3, 2, None, None, None, None, None),
        ],
        "job_positions": [(1, "Engineer"), (2, None)],
        "security_levels": [
            (1, 1, "top", None, "TRUE"),
            (2, 1, "middle", None, "true"),
            (3, 2, None, None, "TRUE"),
            (4, 5, "loop", None, "FALSE"),
            (5, 4, "loop", None, None),
            (6, 9, "below an unlisted level", None, "TRUE"),
        ],
    }


def _random_delivery(rng: Random, entity: str) -> list[tuple]:
    """Generate a delivery with missing and duplicate keys, whose attributes usually repeat those of earlier loads."""
    num_keys = {
        "person": 14,
        "department": 12,
        "gate": 8,
        "location": 11,
        "passcard": 30,
    }[entity]
    keys = [
        key
        for key in range(1, num_keys + 1)
        for _ in range(rng.choice([0, 1, 1, 1, 2]))
    ]
    return [
        _random_record(
            entity, key, Random(f"{entity} {key} {rng.choice([0, 0, 0, 1, 2])}").choice
        )
        for key in keys
    ]


def _random_record(entity: str, key: int, choice) -> tuple:
    if entity == "person":
        department = choice(["d1", "d1", "d2", "d5", "d8", "D1", None])
        start_date = choice(
            [date(1987, 3, 7), date(2024, 2, 12), date(2024, 4, 1), None]
        )
        end_date = choice(
            [None, None, date(2024, 3, 4), date(2024, 3, 6), date(2024, 4, 1)]
        )
        salary = choice([None, -5, 0, 1000, 1001, 2**53])
        return (
            f"p{key}",
            department,
            choice([1, 2, 9, None]),
            choice(_TEXTS),
            choice(_TEXTS),
            salary,
            "555-0100",
            start_date,
            end_date,
        )
    if entity == "department":
        parent = choice([*[f"d{key - 1}"] * 4, f"d{key + 1}", f"d{key}", None, None])
        return (
            f"d{key}",
            choice([1, 2, 3, 9, None]),
            choice(_TEXTS),
            choice(_TEXTS),
            parent,
        )
    if entity == "gate":
        state = choice(["working", "Working ", "maintenance", " out of order", None])
        return (
            key,
            choice(_TEXTS),
            state,
            choice(["30", "007", "0", "n/a", "30 ", "1234567890", None]),
        )
    if entity == "location":
        gate = choice([key, key, key, key, 1, None])
        building = choice([1, 1, 2, 2, 3, 9, None])
        return (
            str(key),
            building,
            choice([*range(1, 8), None]),
            gate,
            1,
            choice([-1, 0, None]),
            "hall",
        )
    holder = choice(["p1", "p1", f"p{key % 16}", f"p{key % 16}", f"p{key % 7}"])
    expiry = choice([None, None, 21000101, 20240306, 20240401, 20240399, 19990101])
    return (
        key,
        holder,
        choice([*range(1, 7), 9]),
        choice([20240101, 20240101, 20240302, 20240306, 20240307, -1]),
        expiry,
    )


def _passages(rng: Random) -> list[tuple]:
    """Generate passage sequences over a few cards and gates. A third use the same card and gate to create skew."""
    rows, choice = [], rng.choice
    for sequence in range(240):
        event_time = utc(choice(_START_TIMES))
        gate = rng.randint(1, 6)
        card = rng.randint(1, 26)
        gates, cards = (
            ([1], [1])
            if sequence % 3 == 0
            else ([gate, gate, gate, gate + 1], [card, card, card + 1])
        )
        for _ in range(rng.randint(1, 14)):
            status = choice(
                [3, 4, 5, 1] if sequence % 7 == 0 else [*[1] * 14, 2, 3, 4, 5, 9, None]
            )
            direction = choice([*[1, 2] * 8, 0, None])
            passage_id = f"{rng.getrandbits(40):x}"
            rows.append(
                (
                    passage_id,
                    choice(gates),
                    choice(cards),
                    status,
                    direction,
                    event_time,
                    event_time + choice(_PUBLISH_DELAYS),
                )
            )
            event_time += choice(_EVENT_GAPS)
    published_at = utc("2024-03-06 10:30:30")
    for i, time in enumerate(
        [None, "1890-01-01", "1969-12-31 23:59:59.5", "1970-01-01 00:20", "3000-01-01"]
    ):
        rows.append(
            (f"clock {i}", 2, 2, 1, 1 + i % 2, time and utc(time), published_at)
        )
    for i, (gate, card) in enumerate([(-1, 1), (1, 99), (99, -5), (2**62, 2**62)]):
        rows.append((f"stranger {i}", gate, card, 1, 1, published_at, published_at))
    rows += (
        rng.sample(rows, 60)
        + [next(row for row in rows if row[1:5] == (3, row[2], 1, 1))] * 400
    )
    rng.shuffle(rows)
    return rows


def _random_messages(rng: Random) -> list[tuple]:
    payloads = EDGE_CASE_PAYLOADS + [payload(id="stranger 0"), payload(id="clock 3")]
    payloads += [
        payload(
            id=f"m{rng.randint(1, 40)}",
            dm_gate_key=rng.randint(1, 9),
            dm_passcard_key=rng.randint(1, 32),
        )
        for _ in range(60)
    ]
    rows = [
        (i - 3, utc("2024-04-01") + i * HOUR, text) for i, text in enumerate(payloads)
    ]
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


def _random_inbox_lines(rng: Random) -> list[tuple]:
    """Generate inbox lines per entity: files before, at and after the last load, plus duplicate, empty and malformed files."""
    files, last_load = {}, utc(_LOAD_TIMES[-1])
    for entity in ("person", "department", "gate", "location", "passcard"):
        prefix = f"{entity}s/{entity}s_"
        for name, days in (("z", -20), ("y", 0), ("b", 1), ("a", 1), ("c", 2)):
            lines = [_csv_line(record) for record in _random_delivery(rng, entity)]
            files[f"{prefix}{name}.csv"] = (
                last_load + days * DAY,
                [*lines[:3], "", *lines[3:]],
            )
        valid = lines[0]
        malformed = [
            valid,
            f"{valid},",
            '"open',
            f'x"{valid}',
            " ",
            "," + valid.partition(",")[2],
            valid.replace(",", ",x"),
        ]
        files[f"{prefix}copy.csv"] = (last_load + 3 * DAY, files[f"{prefix}b.csv"][1])
        files[f"{prefix}damaged.csv"] = (
            last_load + 4 * DAY,
            [*malformed, f"+{valid}", f"{'9' * 19}{valid}", '"open'],
        )
        files[f"{prefix}empty.csv"] = (last_load + 5 * DAY, [])
    for path in (
        "passcards/passcards_1.csv.tmp",
        "passcards/backup.csv",
        "Persons/a.csv",
        "processed_gates/a.csv",
    ):
        files[path] = (last_load, ["1,p1,1,20240101,"])
    return [
        (path, line_no, arrived_at, line)
        for path, (arrived_at, lines) in files.items()
        for line_no, line in enumerate(["header", *lines], start=1)
    ]


def _csv_line(record: tuple) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(record)
    return buffer.getvalue()
