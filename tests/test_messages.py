"""Tests for decoding and encoding topic messages. Malformed payloads are synthetic."""

import json
from datetime import datetime

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    at,
    collect_column,
    events,
    make_message,
    records,
    stored,
    create_df,
)
from tremorlake.plans import ingest
from tremorlake.schema import EVENT_FIELDS, MESSAGE_SCHEMA
from tremorlake.sources import kafka, messages


def decode(spark, payloads, fields=EVENT_FIELDS):
    messages_df = create_df(
        spark,
        MESSAGE_SCHEMA,
        [make_message(offset, payload) for offset, payload in enumerate(payloads)],
    )
    return messages.decode(messages_df, fields)


@pytest.mark.parametrize(
    "fields", [EVENT_FIELDS, ["id"]], ids=["all fields", "id alone"]
)
def test_decode_requires_single_json_object_with_string_id(spark, fields):
    cases = {
        b'{"id": "a"}': None,
        b' \n{"id": " ", "extra": {"deep": [1]}}\n': None,
        b'{"id": "a", "magnitude": NaN}': None,
        None: "no_value",
        b'{"id": "caf\xe9"}': "not_utf8",
        b"": "not_an_object",
        b"null": "not_an_object",
        b'"text"': "not_an_object",
        b'[{"id": "a"}]': "not_an_object",
        b'{"id": "a", "magnitude": 2': "not_an_object",
        b'{"id": "a", "event": {"original": 1}': "not_an_object",
        b'{"id": "a"} and more': "not_an_object",
        b'{"id": "a"}{"id": "b"}': "not_an_object",
        b'{"id": "a"}, {"id": "b"}': "not_an_object",
        b'{"id": "a"}]}': "not_an_object",
        b'{"id": "a", "magnitude": 1.2.3}': "not_an_object",
        b'{"id": "a", "place": nowhere}': "not_an_object",
        b'{"id": "a", "place": "bad \\q escape"}': "not_an_object",
        b'{"id": "a", "place": "raw \n break"}': "not_an_object",
        b'{"id": "a",}': "not_an_object",
        b"{'id': 'a'}": "not_an_object",
        b"{}": "no_id",
        b'{"id": ""}': "no_id",
        b'{"id": 7}': "no_id",
        b'{"id": null}': "no_id",
        b'{"ID": "a"}': "no_id",
    }
    decoded_df = decode(spark, cases, fields)
    assert (
        dict(zip(cases, collect_column(decoded_df, "reject_reason", "msg_offset")))
        == cases
    )
    assert collect_column(messages.invalid(decoded_df), "msg_value", "msg_offset") == [
        v for v, reason in cases.items() if reason
    ]


def test_numeric_fields_are_cast_or_nulled_without_affecting_other_fields(spark):
    cases = [
        (2.5, 2.5, None),
        (7, 7.0, 7),
        (7.0, 7.0, 7),
        ("-12", -12.0, -12),
        ("2.5e1", 25.0, 25),
        (2**32, 2.0**32, None),
        *(
            (invalid, None, None)
            for invalid in (
                "",
                "n/a",
                "NaN",
                "Infinity",
                "2f",
                "0x10",
                1e39,
                True,
                [1],
                {"a": 1},
                None,
            )
        ),
    ]
    decoded_df = decode(
        spark,
        [{"id": "a", "depth": raw, "nst": raw, "net": "xa"} for raw, _, _ in cases],
    )
    actual = [
        (row["depth"], row["nst"], row["net"])
        for row in records(decoded_df, "msg_offset")
    ]
    assert actual == [(as_float, as_int, "xa") for _, as_float, as_int in cases]


def test_parses_iso_and_epoch_millisecond_timestamps_as_utc(spark):
    cases = {
        "2024-03-10T02:30:00.123456Z": at("2024-03-10T02:30:00.123456"),
        "2024-03-10T02:30:00.5": at("2024-03-10T02:30:00.5"),
        "2024-03-10T02:30": at("2024-03-10T02:30"),
        "2024-03-10T02:30:00+05:30": at("2024-03-09T21:00"),
        "2024-03-10T02:30:00-0100": at("2024-03-10T03:30"),
        "2024-03-10": at("2024-03-10"),
        1710037800123: at("2024-03-10T02:30:00.123"),
        "1710037800123": at("2024-03-10T02:30:00.123"),
        "2024": at("1970-01-01T00:00:02.024"),
        -1: at("1969-12-31T23:59:59.999"),
        **dict.fromkeys(
            [
                "",
                "now",
                "2024-02-30",
                "2024-03",
                "02:30:00",
                "2024-03-10\n",
                10**18,
                10**30,
                1.5,
            ]
        ),
    }
    decoded_df = decode(spark, [{"id": "a", "time": raw} for raw in cases])
    assert dict(zip(cases, collect_column(decoded_df, "time", "msg_offset"))) == cases


def test_encode_decode_round_trip(spark):
    original_df = events(
        spark,
        [
            {},
            {
                "place": ' "Pāhala"\\\n\t🌋 ',
                "title": "",
                "magnitude": 2.3,
                "depth": 1e-7,
                "gap": 3e38,
                "sig": -1,
            },
            {
                "time": at("2024-03-10T02:30:00"),
                "updated": at("1969-12-31T23:59:59.000010"),
            },
            {"time": at("0001-01-02"), "updated": at("9999-12-30T00:00:00.1")},
        ],
    )
    assert_same_rows(
        messages.filter_valid(messages.decode(messages.encode(original_df))),
        original_df,
    )


def test_empty_id_encodes_to_null_key(spark):
    assert collect_column(
        messages.encode(events(spark, [{"id": ""}, {"id": "é"}])), "msg_key"
    ) == [None, "é".encode()]


def test_catalog_events_are_encoded_as_plain_json(spark, data_dir):
    def deserialize(value, data_type):
        convert = {
            "float": lambda number: float(np.float32(number)),
            "timestamp": datetime.fromisoformat,
        }.get(data_type)
        return convert(value) if convert and value is not None else value

    encoded = {
        row["id"]: row for row in records(ingest.message_encode(spark, data_dir))
    }
    catalog = stored(data_dir, "quake_catalog")
    assert len(encoded) == len(catalog)
    for event in catalog:
        row = encoded[event["id"]]
        assert {
            name: deserialize(v, EVENT_FIELDS[name])
            for name, v in json.loads(row["msg_value"]).items()
        } == event
        assert row["time_text"] == (
            event["time"] and event["time"].isoformat().replace("+00:00", "Z")
        )


def test_kafka_uri_parsing_and_message_schema(spark):
    assert kafka.KafkaTopic.at("/data/topic") is None
    assert kafka.KafkaTopic.at("kafka://one:9092,two:9092/quakes") == kafka.KafkaTopic(
        "one:9092,two:9092", "quakes"
    )
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    kafka_df = create_df(spark, kafka_schema, [])
    assert (
        kafka.as_messages(kafka_df).dtypes
        == create_df(spark, MESSAGE_SCHEMA, []).dtypes
    )
