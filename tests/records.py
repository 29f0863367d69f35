"""Factories for synthetic test records. Times without a date default to Wednesday, 6 March 2024."""

from datetime import date, datetime

from gatehouse.functions.times import utc
from tests.support import landed, make_passage

JAN, FEB, MAR = (utc(f"2024-0{month}-01") for month in (1, 2, 3))
MONDAY, WEDNESDAY, THURSDAY = (date(2024, 3, day) for day in (4, 6, 7))


def expand_timestamp(time: str) -> str:
    return f"2024-{time}" if "-" in time else f"2024-03-06 {time}"


def at(time: str) -> datetime:
    return utc(expand_timestamp(time))


def make_swipe(
    name: str, time: str | None, published: str | None = None, **fields
) -> tuple:
    return make_passage(
        name,
        time and expand_timestamp(time),
        published=expand_timestamp(published or time or "12:00"),
        **fields,
    )


def make_swipes(prefix: str, *times: str, **fields) -> list[tuple]:
    return [make_swipe(f"{prefix}{i}", time, **fields) for i, time in enumerate(times)]


def stay(name: str, start: str, end: str, **fields) -> list[tuple]:
    return [
        make_swipe(name, start, **fields),
        make_swipe(f"{name} out", end, direction=2, **fields),
    ]


def person(
    key: str, department="A", salary=10, start=None, end=None, name="Ann", position=1
) -> tuple:
    return key, department, position, name, "Lee", salary, None, start, end


def card(key: int, holder="p", level=1, start=20240101, expires=None) -> tuple:
    return key, holder, level, start, expires


def gate(key: int, state="working", rating="30") -> tuple:
    return key, None, state, rating


def make_location(key: str, gate: int, building=1, level=1, floor=0) -> tuple:
    return key, building, level, gate, 1, floor, None


def department(key: str | None, parent=None, building=1, name="Sales") -> tuple:
    return key, building, name, None, parent


def building(key: int, city: str | None) -> tuple:
    return key, 1, "NO", None, city, None, None


def monthly_landing_rows(*loads: list[tuple]) -> list[tuple]:
    """Build landing table rows with one load on the first of each month, starting in January."""
    return landed(
        *(
            (f"2024-0{month}-01", records)
            for month, records in enumerate(loads, start=1)
        )
    )


def make_csv_lines(path: str, time: str, *records: str) -> list[tuple]:
    return [
        (path, line_no, at(time), line)
        for line_no, line in enumerate(["header", *records], start=1)
    ]
