"""Messages in the layout that jobs write use a decoding fast path that matches the JSON parser."""

import random

import pytest
from pyspark.sql.functions import concat, lit, raise_error, when

from rillwatch import schemas
from rillwatch.functions import json_values
from rillwatch.operators.messages import ALERT, MEASUREMENT, UPDATE, MessageFormat
from tests.support.data import at, collect_rows

# The sample messages and corruption fragments are synthetic.
SAMPLE_MESSAGES = [
    (
        MEASUREMENT,
        '{"n":"Ü:1","t":1715803200250,"v":-0,"g":"1,2","ty":"","u":"}","c":1E-7,"r":9}',
    ),
    (UPDATE, '{"n": "a", "t": 1715803200, "p": "unit", "v": " null "}'),
    (
        ALERT,
        '{"n":"a","t":253402300799999,"v":1.5e308,"min":0.1,"max":9007199254740993}',
    ),
]
CORRUPTION_FRAGMENTS = [
    *'{}[]",:\\ \n\t\x00\x7f\u2028=-+.09e水',
    "",
    "null",
    "NaN",
    "9" * 19,
    "\\u0041",
    '"v":2,',
]


def test_encode_decode_round_trip_skips_json_parser(spark, monkeypatch):
    original_members = json_values.members
    message_format = MessageFormat(MEASUREMENT.fields)

    def fail_on_parse(payload, keys):
        return original_members(
            when(payload.isNull(), payload).otherwise(raise_error(payload)), keys
        )

    monkeypatch.setattr(json_values, "members", fail_on_parse)
    row = (1, at(1), "a-level", at(0.25), 2.5e-4, "1.5,2", "level", "cm", -99.0, 999)
    df = spark.createDataFrame([row], schemas.MEASUREMENTS)
    assert collect_rows(
        message_format.decode(message_format.encode(df))
    ) == collect_rows(df)


@pytest.mark.parametrize(
    ("kind", "sample"), SAMPLE_MESSAGES, ids=["measurement", "update", "alert"]
)
def test_fast_path_matches_parser_values_and_rejection_reasons(spark, kind, sample):
    rng, payloads = random.Random(0), [sample, None]
    for _ in range(5000):
        offset = rng.randrange(len(sample) + 1)
        payloads.append(
            sample[:offset]
            + rng.choice(CORRUPTION_FRAGMENTS)
            + sample[offset + rng.randrange(3) :]
        )
    rows = [(seq, at(0), payload) for seq, payload in enumerate(payloads)]
    messages_df = spark.createDataFrame(rows, schemas.MESSAGES)
    # A leading space is insignificant in JSON but forces every message through the parser.
    padded_df = messages_df.withColumn("payload", concat(lit(" "), "payload"))

    actual, expected = (
        collect_rows(kind.inspect(df).drop("payload"))
        for df in (messages_df, padded_df)
    )
    assert list(map(repr, actual)) == list(map(repr, expected))
    assert {row["reason"] for row in actual} == {
        None,
        "bad_json",
        "missing_field",
        "bad_field",
    }
