"""Small edge-case inputs for each job, with manually calculated expected results."""

from dataclasses import dataclass
from datetime import date

from tests.records import (
    FEB,
    JAN,
    MAR,
    MONDAY,
    THURSDAY,
    WEDNESDAY,
    at,
    building,
    card,
    make_csv_lines,
    department,
    gate,
    monthly_landing_rows,
    person,
    make_location,
    stay,
    make_swipe,
    make_swipes,
)
from tests.support import landed, make_passage, payload


@dataclass(frozen=True)
class Example:
    """A job test case. `rows` is the expected output after filtering by `where` and dropping the `hidden` columns."""

    columns: str
    tables: dict[str, list[tuple]]
    rows: list[tuple]
    where: str = "true"
    hidden: tuple[str, ...] = ()


_SCD2_COLUMNS_DDL = "effective_start_date timestamp, effective_end_date timestamp, current_flag string, hash_key string"
_SINGLE_GATE_AND_CARD_INPUTS = {
    "gate_landing": monthly_landing_rows([gate(1)]),
    "passcard_landing": monthly_landing_rows([card(1)]),
}
_LOCATION_INPUTS = {
    "location_landing": monthly_landing_rows(
        [make_location("a", 1), make_location("b", 1, building=2)]
    )
}
_PASSAGE_MESSAGE_INPUTS = {
    "passage_messages": [
        *[(7, at("08:00"), payload(dm_status_id=1.0))] * 2,
        (5, at("09:00"), payload(dm_gate_key=-1, timestamp="2024-02-30 08:00:00 UTC")),
        (6, at("10:00"), payload(dm_gate_key=0, dm_status_id=None)),
        (8, at("11:00"), "[]"),
    ]
}

LOAD_EXAMPLES = {
    "department_dimension_load": Example(
        "dm_department_id string, department_key string, dm_building_id bigint, name string, description string, "
        f"parent_id string, {_SCD2_COLUMNS_DDL}",
        {
            "department_landing": monthly_landing_rows(
                [department("A"), department(None)], [department("A")]
            ),
            "inbox_lines": make_csv_lines(
                "departments/1.csv", "08:00", 'A,9,"Sales, ""B""",,gone'
            ),
            "buildings": [building(1, "Oslo")],
        },
        [
            ("A", 1, "Sales", None, None, JAN, at("08:00"), "N"),
            ("A", None, 'Sales, "B"', None, "gone", at("08:00"), None, "Y"),
        ],
        hidden=("dm_department_id", "hash_key"),
    ),
    "gate_dimension_load": Example(
        f"dm_gate_id string, gate_key bigint, contact_information string, state string, throughput string, {_SCD2_COLUMNS_DDL}",
        {
            "gate_landing": monthly_landing_rows(
                [gate(1), gate(2)], [gate(1), gate(1, "Working")], [gate(1)]
            )
        },
        [
            (1, "working", JAN, FEB),
            (1, "Working", FEB, MAR),
            (1, "working", MAR, None),
            (2, "working", JAN, None),
        ],
        hidden=(
            "dm_gate_id",
            "contact_information",
            "throughput",
            "current_flag",
            "hash_key",
        ),
    ),
    "location_dimension_load": Example(
        "dm_location_id string, location_key string, dm_building_id bigint, dm_security_id bigint, gate_id bigint, "
        f"gate_since timestamp, room_number bigint, floor_number bigint, description string, {_SCD2_COLUMNS_DDL}",
        {
            "location_landing": monthly_landing_rows(
                [make_location("a", 1, level=9)], [make_location("a", 1, level=8)]
            ),
            "gate_landing": monthly_landing_rows([], [gate(1)]),
            "buildings": [building(1, "Oslo")],
        },
        [
            ("a", 1, None, 1, None, 1, 0, None, JAN, FEB, "N"),
            ("a", 1, None, 1, FEB, 1, 0, None, FEB, None, "Y"),
        ],
        hidden=("dm_location_id", "hash_key"),
    ),
    "inbox_file_routing": Example(
        "file_path string, entity string, arrived_at timestamp, records bigint, queue_position bigint",
        {
            "inbox_lines": [
                *make_csv_lines("gates/1.csv", "09:00", "x", "", "y"),
                *make_csv_lines("gates/3.csv", "08:00"),
                *make_csv_lines("gates/2.csv", "08:00"),
                *make_csv_lines("passcards/passcards_1.CSV", "08:00", "x"),
            ]
        },
        [
            ("gates/2.csv", "gates", at("08:00"), 0, 1),
            ("gates/3.csv", "gates", at("08:00"), 0, 2),
            ("gates/1.csv", "gates", at("09:00"), 2, 3),
            ("passcards/passcards_1.CSV", None, at("08:00"), 1, None),
        ],
    ),
    "fact_error_table": Example(
        "id string, dm_gate_key bigint, dm_passcard_key bigint, dm_status_id int, dm_direction_id int, "
        "event_ts timestamp, reasons string",
        {
            "passages": [
                *[make_swipe("a", None, gate=2, card=2, status=None)] * 2,
                make_swipe("b", "08:00", status=9),
            ]
        }
        | _SINGLE_GATE_AND_CARD_INPUTS,
        [("a", 2, 2, None, 1, None, "gate,passcard,status,timestamp")],
    ),
    "stream_deduplicated_landing": Example(
        "id string, message_id bigint, published_at timestamp, dm_gate_key bigint, dm_passcard_key bigint, "
        "dm_status_id bigint, dm_direction_id bigint, event_ts timestamp",
        _PASSAGE_MESSAGE_INPUTS,
        [("a", 5, at("09:00"), -1, 1, 1, 1, None)],
    ),
    "stream_fact_enrichment": Example(
        "message_id bigint, id string, dm_gate_key bigint, dm_passcard_key bigint, event_ts timestamp, dm_date_id int, "
        "dm_time_id string, gate_state string, person_id string, department_id string, target string",
        _PASSAGE_MESSAGE_INPUTS | _SINGLE_GATE_AND_CARD_INPUTS,
        [
            (5, "a", -1, 1, None, None, None, None, "p", None, "error"),
            (
                7,
                "a",
                1,
                1,
                at("04-01 08:00"),
                20240401,
                "080000",
                "working",
                "p",
                None,
                "error",
            ),
        ],
    ),
    "stream_card_presence": Example(
        "dm_passcard_key bigint, last_id string, last_gate_key bigint, last_seen_at timestamp, direction string, "
        "first_seen_at timestamp",
        {
            "passages": [
                *stay("b", "08:00", "09:00", gate=2),
                make_swipe("a", "09:00"),
                make_swipe("c", "10:00", status=3),
            ]
        },
        [(1, "b out", 2, at("09:00"), "out", at("08:00"))],
    ),
}

DATA_QUALITY_EXAMPLES = {
    "dimension_run_audit": Example(
        "entity string, loaded_at timestamp, rows_read bigint, keyless_rows bigint, superseded_rows bigint, "
        "new_keys bigint, changed_keys bigint, same_keys bigint",
        {
            "department_landing": monthly_landing_rows(
                [
                    department("A", name="old"),
                    department("A"),
                    department("B"),
                    department(None),
                ],
                [department("A"), department("B", name="sales"), department("C")],
            )
        },
        [
            ("departments", JAN, 4, 1, 1, 2, 0, 0),
            ("departments", FEB, 3, 0, 0, 1, 1, 1),
        ],
    ),
    "dimension_orphan_audit": Example(
        "entity string, entity_key string, column_name string, missing_value string",
        {
            "person_landing": monthly_landing_rows(
                [person("p", "gone")], [person("p", None, position=-3)]
            ),
            "passcard_landing": monthly_landing_rows([card(1, "P"), card(2)]),
            "security_levels": [(1, 1, "top", None, None)],
        },
        [("persons", "p", "position_id", "-3"), ("passcards", "1", "person_id", "P")],
    ),
    "stale_dimension_keys": Example(
        "entity string, entity_key string, last_listed_at timestamp, missed_loads bigint",
        {
            "gate_landing": monthly_landing_rows(
                [gate(1), gate(2), gate(3)], [gate(1)], [gate(1), gate(2)]
            )
        },
        [("gates", "3", JAN, 2)],
    ),
    "fact_high_water_mark_audit": Example(
        "publish_date date, mark timestamp, taken bigint, lost bigint, oldest_lost timestamp, next_mark timestamp",
        {
            "passages": [
                make_swipe("a", "12:00"),
                *make_swipes(
                    "b", "11:00", "12:00", "12:00:00.000001", published="03-07"
                ),
            ]
        },
        [
            (WEDNESDAY, None, 1, 0, None, at("12:00")),
            (THURSDAY, at("12:00"), 1, 2, at("11:00"), at("12:00:00.000001")),
        ],
    ),
    "layer_reconciliation": Example(
        "publish_date date, landed_rows bigint, repeated_rows bigint, most_copies bigint, incomplete bigint, "
        "unknown_gate bigint, unknown_passcard bigint, facts bigint, facts_other_day bigint",
        {
            "passages": [
                *[make_swipe("a", "03-05 23:59:59", published="00:00")] * 3,
                make_swipe("b", None, gate=2),
                make_swipe("c", "08:00", gate=2, card=2),
                make_swipe("d", "08:00", card=2),
            ]
        }
        | _SINGLE_GATE_AND_CARD_INPUTS,
        [(WEDNESDAY, 6, 2, 3, 1, 1, 1, 1, 1)],
    ),
    "message_schema_check": Example(
        "publish_date date, field_name string, unreadable bigint, missing bigint, wrong_type bigint, valid bigint",
        _PASSAGE_MESSAGE_INPUTS,
        [(WEDNESDAY, "dm_status_id", 1, 1, 1, 1), (WEDNESDAY, "timestamp", 1, 0, 0, 3)],
        where="valid < 3 OR field_name = 'timestamp'",
    ),
    "message_field_drift": Example(
        "field_name string, json_type string, messages bigint, first_seen timestamp, last_seen timestamp, "
        "in_schema boolean",
        {
            "passage_messages": [
                (1, JAN, '{"id": "a", "\\u0069d": 1, "ID": {"x": 1}}'),
                *[(2, FEB, '{"id": 1.5}')] * 2,
            ]
        },
        [("id", "number", 2, JAN, FEB, True), ("ID", "object", 1, JAN, JAN, False)],
    ),
    "gate_delivery_lag": Example(
        "dm_gate_key bigint, passages bigint, early bigint, late bigint, median_lag_us bigint, p99_lag_us bigint, "
        "max_lag_us bigint",
        {
            "passages": make_swipes(
                "a",
                "12:00:01.000001",
                "12:00:01",
                "11:50",
                "11:49:59.999999",
                published="12:00",
            )
        },
        [(1, 4, 1, 1, -1_000_000, 600_000_001, 600_000_001)],
    ),
    "gate_clock_faults": Example(
        "dm_gate_key bigint, publish_date date, passages bigint, untimed bigint, ahead bigint, restarted bigint, "
        "whole_seconds_only boolean, seconds_ahead bigint",
        {
            "passages": [
                *make_swipes("a", None, "12:00:01", "12:00:02.5", published="12:00"),
                make_passage("b", "2000-01-01", published="2024-03-06"),
                *make_swipes("c", "08:00", "09:00", "10:00", gate=2),
                *make_swipes("d", "08:00", "09:00", gate=3),
            ]
        },
        [(1, WEDNESDAY, 4, 1, 1, 1, False, 2), (2, WEDNESDAY, 3, 0, 0, 0, True, None)],
    ),
}

GATE_AND_BUILDING_EXAMPLES = {
    "passage_star_report": Example(
        "year int, month int, day_is_weekday int, hours int, status_code int, direction string, gate_state string, "
        "security_name string, passages bigint, cards bigint",
        {
            "passages": [
                *make_swipes("a", "03-08 23:59:59.999999", "03-09", "03-10", status=4),
                make_swipe("b", "08:00", status=6),
            ]
        }
        | _SINGLE_GATE_AND_CARD_INPUTS,
        [
            (2024, 3, 1, 23, 402, "in", "working", None, 1, 1),
            (2024, 3, 0, 0, 402, "in", "working", None, 2, 1),
        ],
    ),
    "calendar_daily_traffic": Example(
        "dm_date_id int, year int, month int, day int, quarter int, month_name string, week_day int, day_name string, "
        "day_is_weekday int, passages bigint, denied bigint, cards bigint",
        {
            "passages": [
                make_swipe("a", "02-29 23:59:59"),
                *make_swipes("b", "03-02", "03-02", status=5),
            ]
        },
        [
            (20240229, 2024, 2, 29, 1, "February", 4, "Thursday", 1, 1, 0, 1),
            (20240301, 2024, 3, 1, 1, "March", 5, "Friday", 1, 0, 0, 0),
            (20240302, 2024, 3, 2, 1, "March", 6, "Saturday", 0, 2, 2, 1),
        ],
    ),
    "gate_state_periods": Example(
        "gate_key bigint, state string, state_from timestamp, state_to timestamp, passages bigint, granted bigint",
        {
            "gate_landing": monthly_landing_rows(
                [gate(1)], [gate(1, " Working", "9")], [gate(1, None)], [gate(1, None)]
            ),
            "passages": [
                make_swipe("a", "02-29 23:59:59.999"),
                make_swipe("b", "03-01", status=3),
                make_passage("c", "2023-12-31"),
            ],
        },
        [(1, "working", JAN, MAR, 1, 1), (1, None, MAR, None, 1, 0)],
    ),
    "gate_peak_utilisation": Example(
        "dm_gate_key bigint, event_date date, peak_load bigint, peak_at timestamp, rated_throughput int, "
        "utilisation double",
        {"passages": make_swipes("a", "23:59", "23:59:00.000001", "03-07", "03-07")}
        | _SINGLE_GATE_AND_CARD_INPUTS,
        [
            (1, WEDNESDAY, 2, at("23:59:00.000001"), 30, 2 / 30),
            (1, THURSDAY, 3, at("03-07"), 30, 0.1),
        ],
    ),
    "gate_hour_of_week_profile": Example(
        "dm_gate_key bigint, week_day int, hours int, passages bigint, entries bigint, exits bigint, share double",
        {
            "passages": [
                *stay("a", "03-09 23:59:59", "03-10"),
                *make_swipes("b", "03-10", "03-17", direction=None),
            ]
        },
        [(1, 6, 23, 1, 1, 0, 0.25), (1, 0, 0, 3, 0, 1, 0.75), (1, 0, 1, 0, 0, 0, 0.0)],
        where="passages > 0 OR (week_day = 0 AND hours = 1)",
    ),
    "gate_traffic_spikes": Example(
        "dm_gate_key bigint, hour_start timestamp, passages bigint, prior_total bigint, ratio double",
        {
            "passages": [
                *make_swipes("a", "02-28 08:00", *["08:30"] * 8),
                *make_swipes("b", "02-28 08:00:01", *["08:30"] * 8, gate=2),
                *make_swipes("c", *["02-28 08:00"] * 14, *["08:30"] * 8, gate=3),
                *make_swipes("d", "02-28 08:00", *["08:30"] * 7, gate=4),
            ]
        },
        [(1, at("08:00"), 8, 1, 56.0)],
    ),
    "top_gates_per_building": Example(
        "building_id bigint, week_start date, gate_rank int, dm_gate_key bigint, passages bigint, share double",
        {
            "passages": [
                make_swipe(f"a{i}", "03-10 23:59:59", gate=key)
                for i, key in enumerate([1, 2, 3, 4, 4, 5])
            ],
            "location_landing": monthly_landing_rows(
                [make_location(f"r{key}", key) for key in (1, 2, 3, 4)]
            ),
        },
        [
            (1, MONDAY, 1, 4, 2, 0.4),
            (1, MONDAY, 2, 1, 1, 0.2),
            (1, MONDAY, 3, 2, 1, 0.2),
        ],
    ),
    "building_traffic_rollup": Example(
        "depth int, country string, city string, building_id bigint, floor_number bigint, passages bigint, "
        "denied bigint, cards bigint",
        {
            "passages": [
                make_swipe("a", None),
                make_swipe("b", "08:00", gate=9, status=3),
            ],
            "buildings": [building(1, None)],
        }
        | _LOCATION_INPUTS,
        [
            (0, None, None, None, None, 2, 1, 1),
            (3, None, None, None, None, 1, 1, 1),
            (3, "NO", None, 1, None, 1, 0, 1),
        ],
        where="depth IN (0, 3)",
    ),
    "building_occupancy_timeline": Example(
        "building_id bigint, sampled_at timestamp, occupancy bigint",
        {
            "passages": [
                *stay("a", "08:00", "08:30"),
                *stay("b", "08:00:00.000001", "08:15:00.000001", card=2),
            ]
        }
        | _LOCATION_INPUTS,
        [(1, at("08:00"), 1), (1, at("08:15"), 2)],
    ),
    "location_daily_utilisation": Example(
        "location_key string, use_date date, stays bigint, busy_seconds bigint, person_seconds bigint, "
        "peak_stays bigint",
        {
            "passages": [
                *stay("sixteen hours", "09:00", "03-07 01:00"),
                *stay("too long", "09:00", "03-07 01:00:00.000001", card=2),
                *stay("until midnight", "23:00", "03-07", card=3),
            ]
        }
        | _LOCATION_INPUTS,
        [
            ("a", WEDNESDAY, 2, 15 * 3600, 16 * 3600, 2),
            ("a", THURSDAY, 1, 3600, 3600, 1),
        ],
    ),
    "gate_transition_matrix": Example(
        "from_gate bigint, to_gate bigint, moves bigint, cards bigint, mean_seconds double, share double",
        {
            "passages": [
                *make_swipes("a", "00:00", "08:00:00.000001"),
                make_swipe("b", "04:00", gate=2),
                make_swipe("c", "08:00:00.500001", gate=3),
            ]
        },
        [(1, 2, 1, 1, 14400.0, 0.5), (1, 3, 1, 1, 0.5, 0.5)],
    ),
    "frequent_gate_sets": Example(
        "gate_a bigint, gate_b bigint, gate_c bigint, cards bigint, all_confidence double",
        {
            "passages": [
                make_swipe(f"{gate_key} {card_key}", None, gate=gate_key, card=card_key)
                for gate_key, card_count in {1: 20, 2: 10, 3: 10, 4: 9}.items()
                for card_key in range(card_count)
            ]
        },
        [
            (1, 2, None, 10, 0.5),
            (1, 3, None, 10, 0.5),
            (2, 3, None, 10, 1.0),
            (1, 2, 3, 10, 0.5),
        ],
    ),
}

_DEPARTMENT_HIERARCHY_INPUTS = {
    "department_landing": monthly_landing_rows(
        [
            department(*edge)
            for edge in [("A", None), ("B", "A"), ("C", "a"), ("L", "L"), ("M", "L")]
        ]
    )
}

PEOPLE_EXAMPLES = {
    "person_directory": Example(
        "person_key string, name string, surname string, department_id string, department_name string, "
        "building_id bigint, city string, position_name string, employed boolean, valid_cards bigint",
        {
            "person_landing": monthly_landing_rows(
                [
                    person("p", end=date(2024, 4, 1)),
                    person("q", "Z", start=date(2024, 4, 2)),
                ]
            ),
            "passcard_landing": monthly_landing_rows(
                [
                    card(1, expires=20240401),
                    card(2, expires=20240331),
                    card(3, start=20240402),
                ]
            ),
            "buildings": [building(1, "Oslo")],
        }
        | _DEPARTMENT_HIERARCHY_INPUTS,
        [
            ("p", "Ann", "Lee", "A", "Sales", 1, "Oslo", None, True, 1),
            ("q", "Ann", "Lee", "Z", *[None] * 4, False, 0),
        ],
    ),
    "person_change_classification": Example(
        "person_key string, change_type string, changed_columns string",
        {
            "person_landing": landed(
                ("2024-03-14 23:59:59", [person("a"), person("c"), person("s")]),
                (
                    "2024-03-15",
                    [
                        person("n"),
                        person("c", salary=None, name="ann"),
                        person("s", "B"),
                    ],
                ),
                ("2024-03-16", [person("s")]),
            )
        },
        [
            ("a", "absent", None),
            ("c", "changed", "name,salary"),
            ("n", "new", None),
            ("s", "same", None),
        ],
    ),
    "person_attribute_change_log": Example(
        "person_key string, changed_at timestamp, attribute string, old_value string, new_value string",
        {
            "person_landing": monthly_landing_rows(
                [person("p")],
                [],
                [person("p", "B"), person("p", salary=-5, end=MONDAY)],
            )
        },
        [("p", MAR, "salary", "10", "-5"), ("p", MAR, "end_date", None, "2024-03-04")],
    ),
    "department_transfer_flows": Example(
        "month_start date, from_department string, to_department string, transfers bigint, persons bigint, "
        "salary_change bigint",
        {
            "person_landing": monthly_landing_rows(
                [person("p"), person("q")],
                [person("p", "B", 25), person("q", None)],
                [person("p", "A", None), person("q", "B")],
            )
        },
        [(FEB.date(), "A", "B", 1, 1, 15), (MAR.date(), "B", "A", 1, 1, None)],
    ),
    "weekly_headcount_payroll": Example(
        "report_date date, department_id string, headcount bigint, payroll bigint, median_salary double",
        {
            "person_landing": landed(
                (
                    "2024-03-25",
                    [person("p", None), person("q", None, 15, end=date(2024, 3, 25))],
                ),
                ("2024-03-25 00:00:01", [person("p", None, None)]),
            )
        },
        [
            (date(2024, 3, 25), None, 2, 25, 12.5),
            (date(2024, 4, 1), None, 1, None, None),
        ],
    ),
    "department_hierarchy_paths": Example(
        "department_key string, status string, top_key string, depth int, path array<string>",
        _DEPARTMENT_HIERARCHY_INPUTS,
        [
            ("A", "rooted", "A", 0, ["A"]),
            ("B", "rooted", "A", 1, ["A", "B"]),
            ("C", "orphaned", "C", 0, ["C"]),
            *((key, "looped", None, None, None) for key in "LM"),
        ],
    ),
    "department_subtree_rollup": Example(
        "department_key string, own_headcount bigint, subtree_departments bigint, subtree_headcount bigint, "
        "subtree_payroll bigint",
        {
            "person_landing": monthly_landing_rows(
                [
                    person("p", "B"),
                    person("q", "M", None),
                    person("r", end=date(2024, 3, 31)),
                ]
            )
        }
        | _DEPARTMENT_HIERARCHY_INPUTS,
        [
            ("A", 0, 2, 1, 10),
            ("B", 1, 1, 1, 10),
            ("C", 0, 1, 0, 0),
            ("L", 0, 2, 1, 0),
            ("M", 1, 1, 1, 0),
        ],
    ),
    "department_space_usage": Example(
        "week_start date, building_id bigint, department_id string, stays bigint, cards bigint, stay_seconds bigint, "
        "share double",
        {
            "passages": [
                *stay("a", "03-10 23:00", "03-11 02:00"),
                *stay("b", "08:00", "09:00:00.9", card=2),
            ],
            "person_landing": monthly_landing_rows([person("p")]),
        }
        | _SINGLE_GATE_AND_CARD_INPUTS
        | _LOCATION_INPUTS,
        [(MONDAY, 1, "A", 1, 1, 10800, 0.75), (MONDAY, 1, None, 1, 1, 3600, 0.25)],
    ),
    "person_daily_attendance": Example(
        "person_id string, event_date date, first_in timestamp, last_out timestamp, span_seconds bigint, "
        "passages bigint, gates bigint, cards bigint",
        {
            "passages": [
                *stay("a", "08:00", "08:00:09.9"),
                *stay("b", "22:00", "03-07"),
                make_swipe("c", "03-07 22:00"),
            ]
        }
        | _SINGLE_GATE_AND_CARD_INPUTS,
        [
            ("p", WEDNESDAY, at("08:00"), at("08:00:09.9"), 9, 3, 1, 1),
            ("p", THURSDAY, at("03-07 22:00"), at("03-07"), None, 2, 1, 1),
        ],
    ),
    "department_weekly_attendance": Example(
        "week_start date, department_id string, staff bigint, attendees bigint, person_days bigint, regulars bigint, "
        "days_per_head double",
        {
            "passages": make_swipes(
                "a",
                "03-03 23:59:59",
                "03-04",
                "08:00",
                "09:00",
                "03-10 23:59:59",
                "03-11",
            ),
            "person_landing": monthly_landing_rows(
                [person(key, None, start=MONDAY, end=MONDAY) for key in "pq"]
            ),
        }
        | _SINGLE_GATE_AND_CARD_INPUTS,
        [(MONDAY, None, 2, 1, 3, 1, 1.5)],
    ),
    "after_hours_access": Example(
        "person_id string, month_start date, entries bigint, weekend_entries bigint, night_entries bigint, "
        "after_hours_days bigint, after_hours_share double",
        {
            "passages": make_swipes(
                "a",
                "05:59:59.999999",
                "06:00",
                "19:59:59.999999",
                "20:00",
                "03-09 03:00",
                "02-29 12:00",
            )
        }
        | _SINGLE_GATE_AND_CARD_INPUTS,
        [("p", MAR.date(), 5, 1, 2, 2, 0.6)],
    ),
    "card_holder_timeline": Example(
        "passcard_key bigint, valid_from timestamp, valid_to timestamp, person_id string, security_id bigint, "
        "department_id string, position_id bigint, department_name string, building_id bigint",
        {
            "passcard_landing": monthly_landing_rows(
                [card(1)], [], [card(1, expires=20240302)], [card(1, "q")]
            ),
            "person_landing": monthly_landing_rows(
                [], [person("p")], [person("p", salary=99)], [], [person("p", "B")]
            ),
            "department_landing": monthly_landing_rows(
                [department("A")], [], [], [department("A", name="Stock")]
            ),
        },
        [
            (1, JAN, FEB, "p", 1, None, None, None, None),
            (1, FEB, at("04-01"), "p", 1, "A", 1, "Sales", 1),
            (1, at("04-01"), None, "q", 1, None, None, None, None),
        ],
    ),
}

_ENCOUNTER_TIMES = {1: "08:00", 2: "08:00:10", 3: "08:00:20", 4: "08:00:30.000001"}

SECURITY_EXAMPLES = {
    "stay_overlap_exposure": Example(
        "id string, dm_passcard_key bigint, dm_gate_key bigint, entered_at timestamp, left_at timestamp, "
        "overlapping_stays bigint, shared_seconds bigint",
        {
            "passages": [
                *stay("a", "08:00", "09:00"),
                *stay("b", "08:59:59.4", "09:00:00.6", card=2),
                *stay("c", "09:00", "10:00", card=3),
                *stay("d", "08:30", "08:30", card=4),
            ]
        },
        [("a", 1, 1, 1, 0), ("b", 2, 1, 2, 1), ("c", 3, 1, 1, 0), ("d", 4, 1, 0, 0)],
        hidden=("entered_at", "left_at"),
    ),
    "contact_chain_tracing": Example(
        "dm_passcard_key bigint, hops int, reached_at timestamp",
        {
            "passages": [
                make_swipe("before", "07:59:59", card=9),
                make_swipe("source", "08:59", card=10),
                *(make_swipe(f"a{i}", f"09:0{i}", card=i + 1) for i in range(5)),
                make_swipe("elsewhere", "10:00", gate=2, card=10),
                make_swipe("too late", "10:01:00.000001", gate=2, card=8),
            ]
        },
        [
            (10, 0, at("08:59")),
            (1, 1, at("09:00")),
            (2, 2, at("09:01")),
            (3, 3, at("09:02")),
            (4, 4, at("09:03")),
        ],
    ),
    "companion_groups": Example(
        "dm_passcard_key bigint, group_key bigint, group_size bigint, links bigint",
        {
            "passages": [
                *(
                    make_swipe(f"{day} {key}", f"03-0{day} {time}", card=key)
                    for day in "456"
                    for key, time in _ENCOUNTER_TIMES.items()
                ),
                *(
                    make_swipe(f"{day} {key}", f"03-0{day} 12:00", card=key)
                    for day in "45"
                    for key in (5, 6)
                ),
            ]
        },
        [(1, 1, 3, 1), (2, 1, 3, 2), (3, 1, 3, 1)],
    ),
    "anti_passback_violations": Example(
        "id string, previous_id string, dm_passcard_key bigint, dm_gate_key bigint, event_ts timestamp, "
        "violation string, gap_seconds bigint",
        {
            "passages": make_swipes(
                "a",
                "00:00",
                "00:00:10",
                "00:00:20.000001",
                "16:00:20.000001",
                "03-07 08:00:20.000002",
            )
        },
        [
            ("a2", "a1", 1, 1, at("00:00:20.000001"), "double_in", 10),
            ("a3", "a2", 1, 1, at("16:00:20.000001"), "double_in", 16 * 3600),
        ],
    ),
    "impossible_travel": Example(
        "id string, previous_id string, dm_passcard_key bigint, event_ts timestamp, from_city string, to_city string, "
        "gap_seconds bigint",
        {
            "passages": [
                *make_swipes("a", "08:00", "09:00:00.000001"),
                make_swipe("nowhere", "08:10", gate=3),
                make_swipe("b", "08:30", gate=2, status=3),
            ],
            "location_landing": monthly_landing_rows(
                [make_location(f"r{key}", key, building=key) for key in (1, 2, 3)]
            ),
            "buildings": [building(1, "Oslo"), building(2, "oslo"), building(3, None)],
        },
        [("b", "a0", 1, at("08:30"), "Oslo", "oslo", 1800)],
    ),
    "denial_bursts": Example(
        "dm_passcard_key bigint, started_at timestamp, ended_at timestamp, attempts bigint, gates bigint, "
        "then_granted boolean",
        {
            "passages": [
                *make_swipes(
                    "a",
                    "08:00",
                    "08:02",
                    "08:04",
                    "08:06:00.000001",
                    "09:00",
                    "09:00",
                    "09:00",
                    status=3,
                ),
                *make_swipes("b", "08:01", "08:06", "09:00", "09:02:00.000001", gate=2),
            ]
        },
        [
            (1, at("08:00"), at("08:04"), 3, 1, True),
            (1, at("09:00"), at("09:00"), 3, 1, False),
        ],
    ),
    "tailgating_suspects": Example(
        "id string, dm_gate_key bigint, dm_passcard_key bigint, event_ts timestamp, opener_id string, "
        "opener_passcard_key bigint",
        {
            "passages": [
                *make_swipes("denied", "08:00", "09:00", "10:00", status=3),
                *make_swipes(
                    "other", "08:00", "08:00:15", "09:00:15.000001", "10:00:01", card=2
                ),
                *make_swipes("own", "08:01:00.000001", "10:01", direction=2),
            ]
        },
        [("denied0", 1, 1, at("08:00"), "other1", 2)],
    ),
    "clearance_violations": Example(
        "id string, event_ts timestamp, dm_passcard_key bigint, person_id string, dm_gate_key bigint, "
        "location_key string, card_level bigint, needed_level bigint",
        {
            "passages": [make_swipe(f"a{key}", "08:00", card=key) for key in (1, 3, 9)],
            "passcard_landing": monthly_landing_rows(
                [card(key, level=key) for key in (1, 3, 9)]
            ),
            "security_levels": [
                (*edge, None, None, None) for edge in [(3, 3), (2, 3), (1, 2), (9, 1)]
            ],
        }
        | _LOCATION_INPUTS,
        [("a9", at("08:00"), 9, "p", 1, "a", 9, 1)],
    ),
    "passcard_validity_check": Example(
        "id string, dm_passcard_key bigint, dm_gate_key bigint, dm_date_id int, verdict string, person_id string, "
        "start_date bigint, expires_at bigint",
        {
            "passages": make_swipes(
                "a", "02-29", "03-05 23:59:59", "00:00", "23:59:59", "03-07"
            ),
            "passcard_landing": monthly_landing_rows(
                [], [], [card(1, start=20240306, expires=20240306)], [card(1)]
            ),
        },
        [
            ("a0", 1, 1, 20240229, "unknown_card", None, None, None),
            ("a1", 1, 1, 20240305, "not_yet_valid", "p", 20240306, 20240306),
            ("a4", 1, 1, 20240307, "expired", "p", 20240306, 20240306),
        ],
    ),
    "leaver_access": Example(
        "person_id string, department_id string, end_date date, passages bigint, cards bigint, gates bigint, "
        "first_at timestamp, last_at timestamp, days_after int",
        {
            "passages": make_swipes("a", "03-04 23:59:59", "03-05", "08:00"),
            "person_landing": monthly_landing_rows(
                [person("p")], [], [], [person("p", end=MONDAY)]
            ),
        }
        | _SINGLE_GATE_AND_CARD_INPUTS,
        [("p", "A", MONDAY, 2, 1, 1, at("03-05"), at("08:00"), 2)],
    ),
    "dormant_passcards": Example(
        "passcard_key bigint, person_id string, security_id bigint, last_used_at timestamp, holder_status string",
        {
            "passages": [
                *make_swipes("a", "03-01 23:59:59", "04-01"),
                make_swipe("b", "03-02", card=2),
            ],
            "passcard_landing": monthly_landing_rows(
                [
                    card(1),
                    card(2),
                    card(3, "q", start=20240302),
                    card(4, start=20240303),
                ]
            ),
            "person_landing": monthly_landing_rows(
                [person("p", end=date(2024, 3, 31))]
            ),
        },
        [(1, "p", 1, at("03-01 23:59:59"), "left"), (3, "q", 1, None, "unknown")],
    ),
    "overlapping_passcards": Example(
        "person_id string, first_passcard_key bigint, second_passcard_key bigint, overlap_from bigint, "
        "overlap_to bigint, same_level boolean",
        {
            "passcard_landing": monthly_landing_rows(
                [
                    card(2, expires=20240301),
                    card(1, level=2, start=20240301, expires=20240305),
                    card(3, start=20240306),
                ]
            )
        },
        [("p", 1, 2, 20240301, 20240301, False)],
    ),
    "biometric_failure_rates": Example(
        "dm_passcard_key bigint, checks bigint, let_through bigint, refused bigint, failure_rate double, "
        "failed_gates bigint",
        {
            "passages": [
                make_swipe(f"a{i}", None, status=status)
                for i, status in enumerate([1, 1, 2, 3, 4, 5, None])
            ],
            "security_levels": [(1, 1, "vault", None, "TRUE")],
        }
        | _LOCATION_INPUTS,
        [(1, 4, 1, 1, 0.5, 1)],
    ),
}

EXAMPLES = (
    LOAD_EXAMPLES
    | DATA_QUALITY_EXAMPLES
    | GATE_AND_BUILDING_EXAMPLES
    | PEOPLE_EXAMPLES
    | SECURITY_EXAMPLES
)
