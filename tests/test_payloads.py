import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tagstream.functions.payloads import decode_json, decode_json_array
from tagstream.operators.messages import decode, encode, screen
from tagstream.operators.tags import project_tags
from tagstream.plans.publishing import encode_messages
from tagstream.schemas import MESSAGE_FIELDS
from tagstream.sources.quarantine import (
    RejectedMessagesError,
    validate_and_write_messages,
)
from tests.support import at, create_df, rows, stored

# Synthetic payloads, many deliberately malformed: (bytes, tag list, rejection reason, bad field).
CASES = [
    (
        b'{"hashtags":["art","art","Art","",null]}',
        ["art", "art", "Art", "", None],
        None,
        None,
    ),
    (b' {"hashtags":[]}\n', [], None, None),
    (b'{"hashtags":null}', None, None, None),
    (b"{}", None, None, None),
    (b'{"Hashtags":["a"],"quoted":{"hashtags":["b"]}}', None, None, None),
    (b'{"hashtags":[7,true,{"a":[1]}]}', ["7", "true", '{"a":[1]}'], None, None),
    ('{"hashtags":["café","\\ud83d\\ude00"]}'.encode(), ["café", "😀"], None, None),
    (b'{"_fault":1,"_end":false,"_values":2,"hashtags":["a"]}', ["a"], None, None),
    (b'{"hashtags":"tech"}', None, "bad_type", "hashtags"),
    (b'{"likes":"many","hashtags":["food"]}', ["food"], "bad_type", "likes"),
    (b'{"likes":"","hashtags":["food"]}', ["food"], "bad_type", "likes"),
    (b'{"viral_score":"1","retweets":3000000000}', None, "bad_type", "retweets"),
    (b'{"total_likes":1.0}', None, "bad_type", "total_likes"),
    (b'{"viral_score":"NaN"}', None, "bad_type", "viral_score"),
    (b'[{"hashtags":["music"]}]', None, "not_object", None),
    (b"null", None, "not_object", None),
    (b'""', None, "not_object", None),
    (b'{"hashtags":["travel"],"likes":', None, "not_json", None),
    (b'{"hashtags":["a"]} and more', None, "not_json", None),
    (b'{"hashtags":["a"]},{}', None, "not_json", None),
    (b'{"hashtags":["a"]}],"x":[{}', None, "not_json", None),
    (b'{"hashtags":["a"]},null],"_end":true} junk', None, "not_json", None),
    (b'{}],"_values":[{"hashtags":["b"]}', None, "not_json", None),
    (b'{"hashtags":["a"]},null],"x":[{}', None, "not_json", None),
    (b'{"hashtags":["a"]},{}],"x":[{}', None, "not_json", None),
    (b'{"hashtags":["a"],}', None, "not_json", None),
    (b'{"id":"\\q,"hashtags":["a"]}', None, "not_json", None),
    (b"{'hashtags':['a']}", None, "not_json", None),
    (b'{"hashtags":["a"],"viral_score":NaN}', None, "not_json", None),
    (b'{"hashtags":["a"],"text":"\xff"}', None, "not_json", None),
    (b" ", None, "not_json", None),
    (b"", None, "empty", None),
    (None, None, "empty", None),
]


def create_topic_messages(spark, payloads):
    timestamp = at("2024-02-01T00:00:00")
    return create_df(
        spark,
        [(n, 0, timestamp, value) for n, value in enumerate(payloads)],
        "topic_messages",
    )


@pytest.fixture
def awkward(spark):
    return create_topic_messages(spark, [case[0] for case in CASES])


def test_tags_are_extracted_only_from_valid_json_objects(awkward):
    expected = [(n, case[1]) for n, case in enumerate(CASES)]
    assert rows(project_tags(awkward, "msg_offset")) == expected
    assert (
        rows(decode(awkward, "msg_offset").select("msg_offset", "hashtags")) == expected
    )


def test_validation_reports_first_error(awkward):
    actual = screen(awkward, "msg_offset").select("msg_offset", "reason", "bad_field")
    assert rows(actual) == [(n, *case[2:]) for n, case in enumerate(CASES)]


def test_every_message_is_accepted_or_quarantined_with_raw_payload(awkward, tmp_path):
    validated = validate_and_write_messages(awkward, str(tmp_path))
    assert rows(validated.rejected.select("msg_offset", "value")) == [
        (n, case[0]) for n, case in enumerate(CASES) if case[2]
    ]
    assert rows(validated.accepted.select("msg_offset", "hashtags")) == [
        (n, case[1]) for n, case in enumerate(CASES) if not case[2]
    ]


def test_validation_raises_on_rejected_messages_when_fail_is_set(
    spark, awkward, tmp_path
):
    validate_and_write_messages(
        create_topic_messages(spark, [b"{}"]), str(tmp_path / "sound"), fail=True
    )
    with pytest.raises(RejectedMessagesError):
        validate_and_write_messages(awkward, str(tmp_path / "awkward"), fail=True)


@pytest.mark.parametrize("payload", [b"{", b'{"likes":"many"}'])
def test_strict_decoding_raises_on_invalid_payload(spark, payload):
    with pytest.raises(PySparkException, match="rejected payload"):
        create_topic_messages(spark, [payload]).select(
            decode_json("value", strict=True)
        ).collect()


def test_strict_decoding_accepts_missing_keys(spark):
    assert (
        decode(create_topic_messages(spark, [b'{"id":"4"}']), strict=True).first().id
        == "4"
    )


def test_numbers_in_string_fields_preserve_original_text(spark):
    numbers = [
        "21474836.48",
        "1e2",
        "1e400",
        "-0.10000000000000000001",
        '{"a":[1E-2,"1e2",3]}',
    ]
    template = (
        '{"id":%s,"text":"\\" 1e2","hashtags":[%s,null],"likes":7,"viral_score":5e-1}'
    )
    payloads = [(template % (number, number)).encode() for number in numbers]
    expected = [
        (n, number, '" 1e2', [number, None], 7) for n, number in enumerate(numbers)
    ]
    fields = ["msg_offset", "id", "text", "hashtags", "likes"]
    decoded = decode(create_topic_messages(spark, payloads), "msg_offset")
    assert rows(decoded.filter("viral_score = 0.5").select(fields)) == expected
    json_arrays = create_topic_messages(
        spark, [b"[%s]" % payload for payload in payloads]
    )
    assert (
        rows(
            json_arrays.select("*", F.inline(decode_json_array("value"))).select(fields)
        )
        == expected
    )


def test_array_decoding_rejects_envelope_injection(spark):
    payloads = [b'[{"id":"1"}],null],"_end":true} junk', b'[{"id":"1"}],[{}]],"x":[[]']
    assert (
        rows(create_topic_messages(spark, payloads).select(decode_json_array("value")))
        == [(None,)] * 2
    )


TEXT = st.none() | st.text()
COUNT = st.none() | st.integers(-(2**31), 2**31 - 1)
RECORD = st.tuples(
    *(
        TEXT,
        TEXT,
        TEXT,
        TEXT,
        st.none() | st.lists(TEXT, max_size=4),
        COUNT,
        COUNT,
        COUNT,
        COUNT,
    ),
    *(
        st.none() | st.floats(width=32, allow_nan=False, allow_infinity=False),
        TEXT,
        TEXT,
    ),
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(records=st.lists(RECORD, min_size=10, max_size=20))
def test_encode_decode_round_trip(spark, records):
    timestamp = at("2024-02-01T00:00:00")
    arrivals = [(n, timestamp, *fields) for n, fields in enumerate(records)]
    received = create_df(spark, arrivals, "received_posts")
    decoded = decode(encode(received, "arrival_no"), "arrival_no", strict=True)
    assert rows(decoded) == [(n, *fields) for n, fields in enumerate(records)]


def test_encoded_messages_match_source_records(spark, data_dir):
    records = {row["arrival_no"]: row for row in stored(data_dir, "received_posts")}
    encoded = rows(encode_messages(spark, data_dir))
    assert [arrival_no for arrival_no, _ in encoded] == sorted(records)
    for arrival_no, value in encoded:
        parsed, record = json.loads(value), records[arrival_no]
        assert "\n" not in value and tuple(parsed) == MESSAGE_FIELDS
        score = parsed.pop("viral_score")
        assert parsed == {name: record[name] for name in parsed}
        if record["viral_score"] is None:
            assert score is None
        else:
            assert float(score) == pytest.approx(
                record["viral_score"], rel=1e-6, nan_ok=True
            )
