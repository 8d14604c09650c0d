import json
import math
import random

from pyspark.sql.functions import col

from riskgrove.functions.keys import decode_utf8, parse_record_id
from riskgrove.operators.history import format_log_lines
from riskgrove.operators.messages import (
    DISPLAY_COLUMNS,
    decode,
    decode_records,
    encode_records,
    decode_results,
)
from riskgrove.operators.profiling import audit_fields
from riskgrove.spec import CLINICAL, Field
from tests import made_up
from tests.comparison import assert_same_rows, to_tuples

FIELDS = [Field("a", "int"), Field("b", "double")]
CORRUPT = (True, None, None)

# Synthetic payloads, most deliberately malformed, mapped to the expected (is_corrupt, a, b).
CASES = {
    '{"a":75,"b":2}': (False, 75, 2.0),
    ' {"b" : 1.5e2 , "a":75.0}\n': (False, 75, 150.0),
    '{"a":60.5,"b":1}': (False, None, 1.0),
    '{"a":2147483647,"b":-0.5}': (False, 2147483647, -0.5),
    '{"a":2147483648,"b":1e999}': (False, None, None),
    '{"a":"7","b":0.1234567890123456789}': (False, None, 0.12345678901234568),
    '{"a":true,"b":"NaN"}': (False, None, None),
    '{"a":NaN,"b":-Infinity}': (False, None, None),
    '{"a":[1],"b":{"b":1,"b":2}}': (False, None, None),
    '{"A":1,"inner":{"a":2},"note":"\\"a\\": 3","b":4}': (False, None, 4.0),
    '{"\\u0061":5}': (False, 5, None),
    '{"a":1,"a":2,"b":"x","b":3}': (False, 2, 3.0),
    '{"a":1,"a":"1","b":2,"b":null}': (False, None, None),
    '{"complaint":"x","items":[],"a":1}': (False, 1, None),
    '{"a":1,"note":"' + "x" * 200_000 + '","b":2}': (False, 1, 2.0),
    '{"a":1,"deep":' + '{"x":[' * 550 + "]}" * 550 + ',"b":2}': (False, 1, 2.0),
    '{"a":' + "[" * 30_000 + "]" * 30_000 + ',"b":2}': (False, None, 2.0),
    '{"a":1,"big":' + "9" * 1200 + ',"b":2}': (False, 1, 2.0),
    '{"a":' + "9" * 1200 + ',"b":2.' + "0" * 1200 + "}": (False, None, 2.0),
    '{"a":1,"' + "n" * 51_200 + '":{"b":7},"b":2}': (False, 1, 2.0),
    '{"a":1,"a":{"x":1,"x":2},"b":2}': (False, None, 2.0),
    '{"a":1,"note":"+INF ] }","b":"x"}': (False, 1, None),
    "{}": (False, None, None),
    '{"a":1},null]} junk': CORRUPT,
    '{"a":"x"},null] junk': CORRUPT,
    '{"a":1},{}]} junk': CORRUPT,
    '{}],"items":[{"a":1}': CORRUPT,
    '{"a":1,"b":+INF}': CORRUPT,
    '{"a":1,"z":-INF}': CORRUPT,
    '{"a":1,"z":[+Infinity]}': CORRUPT,
    '{"a":1,"deep":' + "[" * 1100 + "]" * 1099 + "}": CORRUPT,
    '{"a":1,"' + "n" * 51_200 + '\\q":2}': CORRUPT,
    None: CORRUPT,
    "": CORRUPT,
    "null": CORRUPT,
    "42": CORRUPT,
    '"text"': CORRUPT,
    '[{"a":1}]': CORRUPT,
    '{"a":1,"b":2': CORRUPT,
    '{"a":"x","b":': CORRUPT,
    '{"a":1} trailing': CORRUPT,
    '{"a":1}{"a":2}': CORRUPT,
    '{"a":1},{"a":2}': CORRUPT,
    '{"a":1}]}': CORRUPT,
    "{'a':1}": CORRUPT,
    '{"a":01}': CORRUPT,
    '{"a":1,}': CORRUPT,
    b"\x8b\xff\x00{}": CORRUPT,
}


def create_messages_df(spark, payloads):
    rows = [
        made_up.make_message(offset, "k", payload)
        for offset, payload in enumerate(payloads)
    ]
    return made_up.create_df(spark, "record_messages", rows)


def decode_values(spark, payloads):
    decoded_df = decode(create_messages_df(spark, payloads), FIELDS).orderBy(
        "msg_offset"
    )
    return to_tuples(decoded_df.select("is_corrupt", "a", "b"))


def reference_decode(text):
    try:
        body = json.loads(text)
    except ValueError:
        return CORRUPT
    if not isinstance(body, dict):
        return CORRUPT
    a, b = (
        value if type(value) in (int, float) and math.isfinite(value) else None
        for value in (body.get("a"), body.get("b"))
    )
    is_int = a is not None and a == int(a) and -(2**31) <= a < 2**31
    return False, int(a) if is_int else None, None if b is None else float(b)


def test_decodes_malformed_and_edge_case_payloads(spark):
    assert dict(zip(CASES, decode_values(spark, CASES))) == CASES


def test_decoding_fuzzed_payloads_matches_reference(spark):
    rng = random.Random(1)
    values = [
        "1",
        "75.0",
        "-2.5e1",
        '"7"',
        "null",
        "NaN",
        "true",
        '{"a":9}',
        '[1,{"b":2}]',
    ]
    texts = []
    for _ in range(4000):
        pairs = (
            f'"{rng.choice("abz")}":{rng.choice(values)}'
            for _ in range(rng.randrange(5))
        )
        text = "{" + ",".join(pairs) + "}"
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *'{}[],:"\\ 0.ex'])
                + text[pos + rng.randrange(2) :]
            )
        texts.append(text)
    assert dict(zip(texts, decode_values(spark, texts))) == {
        t: reference_decode(t) for t in texts
    }


def test_audit_distinguishes_json_literal_formats(spark):
    literals = [
        "7",
        "-7",
        "7.0",
        "7e0",
        "7E1",
        "7.5",
        "3000000000",
        '"7"',
        "NaN",
        "null",
    ]
    payloads = [f'{{"a":{text},"b":{text}}}' for text in literals] + ["{}", "{"]
    assert_same_rows(
        audit_fields(create_messages_df(spark, payloads), FIELDS),
        [("a", 2, 2, 2, 3, 2), ("b", 2, 2, 0, 0, 7)],
    )


def test_audit_counts_nested_values_as_non_numeric(spark):
    payloads = ['{"a":{"a":1,"a":2}}', '{"a":' + "[" * 1100 + "]" * 1100 + ',"b":1}']
    audit_df = audit_fields(create_messages_df(spark, payloads), FIELDS)
    assert_same_rows(audit_df, [("a", 0, 2, 0, 0, 0), ("b", 1, 0, 0, 0, 1)])


def test_record_encode_decode_round_trip(spark):
    records = made_up.generate_patients(3)
    records[0] |= {
        "age": 0.1 + 0.2,
        "platelets": 1.2345678912345e22,
        "record_id": 2**62 + 1,
    }
    records[1] |= {
        "age": math.nan,
        "platelets": -math.inf,
        "sex": None,
        "record_id": -5,
    }
    records[2] = {"record_id": 0}
    df = made_up.create_df(spark, "clinical_records", records)
    actual = to_tuples(decode_records(encode_records(df, CLINICAL), CLINICAL))

    for record, (record_id, key, value, *fields) in zip(records, actual, strict=True):
        valid = {k: v for k, v in record.items() if v is not None and math.isfinite(v)}
        assert (record_id, key) == (
            record["record_id"],
            f"record_{record['record_id']}",
        )
        assert fields == [valid.get(name) for name in CLINICAL.field_names]
        expected_items = [
            (f.wire_name, valid[f.name]) for f in CLINICAL.fields if f.name in valid
        ]
        assert repr(list(json.loads(value).items())) == repr(expected_items)


def test_parses_record_id_only_from_canonical_keys(spark):
    keys = {b"record_12": 12, b"record_-3": -3, b"record_0": 0}
    invalid_keys = [
        b"record_012",
        b"record_12 ",
        b"RECORD_12",
        b"record_+1",
        b"record_",
        b"",
        None,
        b"\xff",
    ]
    keys |= dict.fromkeys([*invalid_keys, b"record_-0", b"record_" + b"9" * 30])
    df = spark.createDataFrame([(key,) for key in keys], "msg_key binary")
    actual = to_tuples(
        df.select(parse_record_id(col("msg_key"), "record_"), decode_utf8("msg_key"))
    )
    decoded_keys = [
        None if key is None else key.decode(errors="replace") for key in keys
    ]
    assert actual == list(zip(keys.values(), decoded_keys))


def test_log_line_probabilities_match_python_formatting(spark):
    risks = [step / 2000 for step in range(2001)] + [-0.0001, 73.0, 12345.6785]
    payloads = [{"death_probability": risk} for risk in risks]
    lines_df = format_log_lines(
        decode_results(create_messages_df(spark, payloads), CLINICAL, DISPLAY_COLUMNS)
    )
    assert [row.log_line for row in lines_df.orderBy("log_no").collect()] == [
        f"[{log_no}] Record N/A: Predicted=None, Probability={risk:.3f}, Actual=N/A"
        for log_no, risk in enumerate(risks, 1)
    ]
