"""Tests for parsing feed pages and export files. The malformed bodies are synthetic."""

import json

import pytest

from tests.compare import assert_same_rows
from tests.samples import (
    at,
    collect_column,
    events,
    feature,
    make_message,
    page,
    create_df,
)
from tremorlake.schema import (
    EVENT_FIELDS,
    EXPORT_FILE_SCHEMA,
    FEED_PAGE_SCHEMA,
    MESSAGE_SCHEMA,
)
from tremorlake.sources import catalog, exports, feed, messages
from tremorlake.sources.json_text import DUPLICATE_KEYS_SETTING


def unpack(spark, *pages):
    return feed.parse_pages(create_df(spark, FEED_PAGE_SCHEMA, pages))


def exported(spark, body):
    return exports.documents(
        exports.parse_export_files(
            create_df(spark, EXPORT_FILE_SCHEMA, [(1, at("2024-01-01"), body)])
        )
    )


def test_invalid_pages_are_rejected_entirely(spark):
    body = json.dumps({"features": [feature("a"), feature("b")]})
    parsed_df = unpack(
        spark,
        page(1, body, http_status=503),
        page(2, body, http_status=None),
        page(3, body[:-20]),
        page(4, body + body),
        page(5, f"[{body}]"),
        page(6, None),
    )
    assert feed.accepted_features(parsed_df).isEmpty()
    assert (
        collect_column(feed.rejected(parsed_df), "reject_reason", "page_id")
        == ["http_status"] * 2 + ["body"] * 4
    )
    assert (
        collect_column(feed.rejected(parsed_df), "payload", "page_id")[2] == body[:-20]
    )


def test_valid_page_without_features_yields_no_rows(spark):
    bodies = [
        "{}",
        '{"features": []}',
        '{"features": null}',
        '{"features": {"id": "a"}}',
        '{"Features": [{}]}',
    ]
    assert unpack(
        spark, *(page(page_id, body) for page_id, body in enumerate(bodies))
    ).isEmpty()


def test_each_feature_gets_first_applicable_reject_reason(spark):
    cases = [
        (feature(""), None),
        (feature("a", coordinates=[None, None, None, 4]), None),
        (feature(7, updated=None, coordinates=[]), "id"),
        (None, "id"),
        (json.dumps(feature("a")), "id"),
        (feature("a", updated="1700000000000", coordinates=[]), "time"),
        (feature("a", updated=1700000000000.0), "time"),
        (feature("a", updated=253402300800000), "time"),
        ({**feature("a"), "properties": "none"}, "time"),
        (feature("a", coordinates=[1, 2]), "coordinates"),
        (feature("a", coordinates="[1, 2, 3]"), "coordinates"),
        ({**feature("a"), "geometry": 5}, "coordinates"),
    ]
    parsed_df = unpack(spark, page(1, [element for element, _ in cases]))
    assert collect_column(parsed_df, "reject_reason", "feature_no") == [
        reason for _, reason in cases
    ]
    assert collect_column(parsed_df, "feature_no", "feature_no") == list(
        range(1, len(cases) + 1)
    )


def test_accepts_duplicate_json_keys_even_when_session_disallows_them(spark):
    body = json.dumps({"features": [feature("a"), feature("b")]}).replace(
        '"mag": 3.0', '"mag": 3.0, "mag": 4.0', 1
    )
    spark.conf.set(DUPLICATE_KEYS_SETTING, "false")
    assert collect_column(
        feed.accepted_features(unpack(spark, page(1, body))), "magnitude", "id"
    ) == [4, 3]
    spark.conf.set(DUPLICATE_KEYS_SETTING, "false")
    assert collect_column(
        exported(spark, '[{"id": "a", "zz": 1, "zz": 2}, {"id": "b"}]'), "id"
    ) == ["a", "b"]


@pytest.mark.parametrize(
    "rest",
    [
        '],"x":[1',
        '],"closed":true} junk',
        '],"values":[{}',
        '],"values":[{},{}',
        ",{}]}",
    ],
)
def test_all_readers_reject_json_with_trailing_content(spark, rest):
    messages_df = create_df(
        spark, MESSAGE_SCHEMA, [make_message(1, ('{"id":"a"}' + rest).encode())]
    )
    assert messages.filter_valid(messages.decode(messages_df)).isEmpty()
    assert feed.accepted_features(
        unpack(spark, page(1, json.dumps({"features": [feature("a")]}) + rest))
    ).isEmpty()
    assert exported(spark, '[{"id":"a"}]' + rest.replace("{}", "[]")).isEmpty()


def test_timestamps_parse_consistently_in_exports_and_messages(spark):
    values = [
        {"id": "a", "time": time}
        for time in (1710037800123, 1710037800123.0, "1710037800123", True)
    ]
    decoded_df = messages.decode(
        create_df(
            spark,
            MESSAGE_SCHEMA,
            [make_message(*offset_and_value) for offset_and_value in enumerate(values)],
        )
    )
    expected = [at("2024-03-10T02:30:00.123"), None] * 2
    assert (
        collect_column(exported(spark, json.dumps(values)), "time")
        == collect_column(decoded_df, "time", "msg_offset")
        == expected
    )


def test_defaults_apply_to_absent_keys_only(spark):
    features = [
        feature("absent"),
        feature("null", type=None, tsunami=None, magType=None),
        feature(
            "given", type="", tsunami="1", magType="ml", coordinates=["-0.5", "x", 3]
        ),
        feature("junk", tsunami="n/a"),
    ]
    accepted_df = feed.accepted_features(unpack(spark, page(1, features)))
    assert accepted_df.select(
        "type", "tsunami", "mag_type", "longitude", "latitude"
    ).collect() == [
        ("earthquake", 0, "", 1.5, 2.5),
        (None, None, None, 1.5, 2.5),
        ("", 1, "ml", -0.5, None),
        ("earthquake", None, "", 1.5, 2.5),
    ]


def test_downloaded_responses_can_be_read_from_disk(spark, tmp_path):
    (tmp_path / "month.geojson").write_text(
        json.dumps({"features": [feature("a"), feature("b")]}, indent=2)
    )
    assert collect_column(
        feed.accepted_features(feed.parse_pages(feed.read_pages(spark, str(tmp_path)))),
        "id",
    ) == ["a", "b"]


def test_only_objects_in_valid_json_arrays_become_documents(spark):
    mixed_json = json.dumps(
        [
            {"id": "a", "place": ""},
            5,
            '{"id": "quoted"}',
            None,
            {"id": "", "place": " "},
        ],
        indent=2,
    )
    bodies = [
        mixed_json,
        mixed_json[:-1],
        mixed_json + "]",
        '{"id": "a"}',
        "",
        None,
        "[]",
    ]
    parsed_df = exports.parse_export_files(
        create_df(
            spark,
            EXPORT_FILE_SCHEMA,
            [(n, at("2024-01-01"), body) for n, body in enumerate(bodies)],
        )
    )
    docs_df = exports.documents(parsed_df).select("file_id", "doc_no", "id", "place")
    assert docs_df.collect() == [(0, 1, "a", None), (0, 5, None, " ")]
    assert collect_column(
        exports.rejected(parsed_df).filter("doc_no IS NULL"), "file_id"
    ) == [1, 2, 3, 4, 5]


def test_export_files_can_be_read_from_disk(spark, tmp_path):
    (tmp_path / "dump.json").write_text(
        json.dumps([{"id": "a", "magnitude": "2.5"}], indent=2)
    )
    for path in (tmp_path, tmp_path / "dump.json"):
        docs_df = exports.documents(
            exports.parse_export_files(exports.read_export_files(spark, str(path)))
        )
        assert docs_df.select("id", "magnitude").collect() == [("a", 2.5)]


def test_missing_export_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        exports.read_export_files(spark, str(tmp_path / "nowhere"))


def test_snapshot_round_trips_and_overwrites_previous_snapshot(spark, tmp_path):
    edge_case_event = {
        "place": ' "a"\r\n é ',
        "title": "",
        "magnitude": 2.3,
        "time": at("2024-11-03T03:30:00.000001"),
    }
    exports.write_snapshot(
        catalog.enrich(events(spark, [{"id": "old"}])), str(tmp_path)
    )
    exports.write_snapshot(
        catalog.enrich(events(spark, [edge_case_event, {}])), str(tmp_path)
    )
    assert_same_rows(
        exports.read_snapshot(spark, str(tmp_path)).select(*EVENT_FIELDS),
        events(spark, [edge_case_event, {}]),
    )
