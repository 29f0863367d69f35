"""Tests for parsing and repairing gate messages. All malformed messages are synthetic."""

import json
from random import Random

from gatehouse.functions.times import utc
from gatehouse.operators.messages import parse_messages
from gatehouse.plans.dead_letters import (
    dead_letter_repair,
    passage_dead_letters,
    with_repaired_payload,
)
from gatehouse.sources.topic import from_kafka_records
from tests.odd_tables import EDGE_CASE_PAYLOADS
from tests.support import assert_matches_spec, make_dataframe, payload, rows_of


def parse_with_stdlib(text: str | None) -> tuple:
    """Strictly parse a payload with the stdlib JSON parser and return (id, gate, card, status, rejection reason)."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        fields = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return None, None, None, None, "malformed"
    passage_id = fields["id"] if isinstance(fields.get("id"), str) else None
    raw_keys = map(fields.get, ["dm_gate_key", "dm_passcard_key", "dm_status_id"])
    gate, card, status = (
        n if type(n) is int and -(2**63) <= n < 2**63 else None for n in raw_keys
    )
    rejection_reasons = (
        reason
        for reason, value in (("id", passage_id), ("gate", gate), ("passcard", card))
        if not value
    )
    return passage_id, gate, card, status, next(rejection_reasons, None)


def test_parsing_matches_stdlib_on_fuzzed_messages(spark):
    rng = Random(1)
    valid_payload = payload(dm_gate_key=10, extra={"list": [1.5, None, True]})
    payloads = set(EDGE_CASE_PAYLOADS)
    for _ in range(6000):
        position = rng.randrange(len(valid_payload) + 1)
        inserted = rng.choice([*"{}[]\",:'\\/ \n\t\f\x00-+.e0", "", "//", "﻿", "\xa0"])
        payloads.add(
            valid_payload[:position]
            + inserted
            + valid_payload[position + rng.randint(0, 2) :]
        )
    parsed_df = parse_messages(
        make_dataframe(spark, [(text,) for text in payloads], payload="string")
    )
    rows = rows_of(
        parsed_df,
        "payload",
        "id",
        "dm_gate_key",
        "dm_passcard_key",
        "dm_status_id",
        "reason",
    )
    assert {row[0]: row[1:] for row in rows} == {
        text: parse_with_stdlib(text) for text in payloads
    }


def test_strict_parsing_requires_all_six_fields_but_only_validates_types(spark):
    expected = {
        payload(): None,
        payload(timestamp="soon"): None,
        payload(timestamp=5): "schema",
        payload(dm_direction_id=None): "schema",
        payload(dm_gate_key=0, dm_status_id=None): "gate",
    }
    messages_df = make_dataframe(
        spark, [(text,) for text in expected], payload="string"
    )
    assert (
        dict(rows_of(parse_messages(messages_df, strict=True), "payload", "reason"))
        == expected
    )


def test_repair_fixes_formatting_errors_and_skips_unrepairable_messages(spark):
    original = payload(id="7")
    repairable = [
        original.replace('"', "'"),
        payload(id=7),
        payload(id="7", dm_gate_key="1", dm_passcard_key=1.0),
    ]
    unrepairable = [
        None,
        "",
        original[:-1],
        original[:60],
        f"[{original}]",
        payload(id=True),
        payload(id={"a": 1}),
    ]
    unrepairable += [payload(dm_gate_key=key) for key in (0, None, 1.5, "one", True)]
    unrepairable += [original + payload(id="8"), original + "x"]
    dead_letters_df = make_dataframe(
        spark, [(text,) for text in repairable + unrepairable], payload="string"
    )
    actual = {
        text: repaired and json.loads(repaired)
        for text, repaired in rows_of(with_repaired_payload(dead_letters_df))
    }
    assert actual == dict.fromkeys(repairable, json.loads(original)) | dict.fromkeys(
        unrepairable
    )


def test_repair_preserves_other_fields(spark):
    other_fields = {
        "dm_status_id": 1.5,
        "dm_direction_id": None,
        "timestamp": 5,
        "extra": {"list": [1, "2", True]},
    }
    dead_letters_df = make_dataframe(
        spark,
        [(payload(dm_gate_key="5", **other_fields).replace('"', "'"),)],
        payload="string",
    )
    assert json.loads(
        with_repaired_payload(dead_letters_df).first().repaired_payload
    ) == json.loads(payload(dm_gate_key=5, **other_fields))


def test_repaired_messages_are_valid_and_dead_letters_are_not_duplicated(
    spark, medium_dir, warehouse
):
    repairs = rows_of(
        dead_letter_repair(spark, medium_dir, warehouse.folder.path),
        "message_id",
        "repaired_payload",
    )
    dead_letters_df = passage_dead_letters(spark, medium_dir, warehouse.folder.path)
    assert_matches_spec(dead_letters_df, "passage_dead_letters", medium_dir)
    assert [(message_id,) for message_id, _ in repairs] == sorted(
        set(rows_of(dead_letters_df, "message_id"))
    )
    assert {parse_with_stdlib(text)[-1] for _, text in repairs if text} == {None}


def test_kafka_records_become_messages_with_unique_ids(spark):
    timestamp = utc("2024-04-01")
    records = [
        (partition, offset, timestamp, "é".encode())
        for partition in (0, 1)
        for offset in (0, 1)
    ]
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    messages = rows_of(from_kafka_records(spark.createDataFrame(records, schema)))
    assert len({message[0] for message in messages}) == 4
    assert {message[1:] for message in messages} == {(timestamp, "é")}
