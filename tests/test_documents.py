"""Tests for JSON parsing. The malformed documents are synthetic and deliberately corrupted."""

import json
import random

from pyspark.sql import functions as F

from payops.functions.documents import (
    integer_of,
    is_valid_json,
    may_contain,
    outline,
    plain_integer_of,
)
from payops.records.orders import payouts
from payops.records.tickets import tickets


def _evaluate_on_texts(spark, texts, column_fn):
    df = spark.range(1).select(F.explode(F.lit(list(texts))).alias("text"))
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def _is_valid_json(text):
    try:
        json.loads(text)
    except ValueError:
        return False
    return True


def test_extracts_json_field_as_string(spark):
    expected = {
        '{"orderID": "12"}': "12",
        ' {"orderID":12}\n': "12",
        '{"orderID": ""}': "",
        '{"order\\u0049D": "\\u0031"}': "1",
        '{"orderID": 5000000124.0}': "5000000124.0",
        '{"orderID": 1.50}': "1.50",
        '{"orderID": 99999999999999999999}': "99999999999999999999",
        '{"orderID":1e3,"clientID":2E2}': "1e3",
        '{"\\u006FrderID" : -2E+2}': "-2E+2",
        '{"orderID":-0}': "-0",
        '{"orderID":-01}': None,
        '{"orderID":7}],"x":[0': None,
        '{"orderID":7}],"body":[{"orderID":8}': None,
        '{"orderID":7}]},"x":{"y":[0': None,
        '{"orderID":7}]}}': None,
        '{"orderID": true}': "true",
        '{"orderID": [1,"a"]}': '[1,"a"]',
        '{"orderID": 1, "orderID": 2}': "2",
        '{"comment": "\\"orderID\\": 1.5", "orderID": 3}': "3",
        '{"orderID": 1, "orderID": null}': None,
        '{"OrderID": 1}': None,
        '{"files": {"orderID": 1}}': None,
        '[{"orderID": 1}]': None,
        '{"orderID": 1, "comment": "cut o': None,
        '{"orderID": 1} {"orderID": 2}': None,
        '{"orderID": 1,}': None,
        '{"orderID": 01.5}': None,
        "{'orderID': 1}": None,
        None: None,
    }
    df = spark.range(1).withColumn("ticket_info", F.explode(F.lit(list(expected))))
    assert dict(tickets(df).select("ticket_info", "order_text").collect()) == expected


def test_duplicate_payer_info_keys_use_last_value_regardless_of_type(spark):
    expected = {
        '{"payerInfo":"x","payerInfo":{"userID":"a"}}': "a",
        '{"payerInfo":[1],"payerInfo": {"userID":2E2}}': "2E2",
        '{"payerInfo":{"userID":"a"},"payerInfo":7}': None,
        '{"payerInfo":{"userID":"a"},"payerInfo":{"wallet":"w"}}': None,
        '{"payerInfo":"{\\"userID\\":1}"}': None,
        '{"payerInfo":,"payerInfo":{"userID":"a"}}': None,
    }
    df = spark.range(1).selectExpr("id", "id AS status_id", "id AS engine_ids")
    parsed_df = payouts(df.withColumn("extra", F.explode(F.lit(list(expected)))))
    assert dict(parsed_df.select("extra", "payer_id").collect()) == expected


def test_validity_of_corrupted_documents_and_outlines_matches_json_parser(spark):
    valid_json = (
        '{"a": "x\\"1\\u00e9", "b": [10, -2.5e3, true, null], "c": {"d": "", "e": 0}}'
    )
    rng, texts = random.Random(0), {valid_json}
    for _ in range(1500):
        start = rng.randrange(len(valid_json))
        end = start + rng.randrange(3)
        texts.add(
            valid_json[:start] + rng.choice(["", *'"\\{}[],: 01\nx']) + valid_json[end:]
        )
    expected = {text: _is_valid_json(text) for text in texts}
    assert 100 < sum(expected.values()) < len(texts) - 100
    assert _evaluate_on_texts(spark, texts, is_valid_json) == expected
    assert (
        _evaluate_on_texts(spark, texts, lambda text: is_valid_json(outline(text)))
        == expected
    )


def test_outline_preserves_keys_and_strips_long_values(spark):
    large_json = json.dumps({"k12": 'a"\n' * 50_000, "n": [345, "6"]})
    assert _evaluate_on_texts(spark, [large_json], outline) == {
        large_json: '{"k12": "", "n": [3, ""]}'
    }


def test_payer_prefilter_has_no_false_negatives(spark):
    user_ids = [
        '"ann"',
        '"\\u0061nn"',
        "42",
        "1e3",
        '{"a": 1}',
        '"a.b@c.d"',
        '"o\'hara"',
        '""',
    ]
    extras = F.lit([f'{{"payerInfo": {{"userID": {user}}}}}' for user in user_ids])
    df = spark.range(1).selectExpr("id", "id AS status_id", "id AS engine_ids")
    parsed_df = payouts(df.withColumn("extra", F.explode(extras)))
    for extra, payer_id in parsed_df.select("extra", "payer_id").collect():
        assert spark.range(1).select(may_contain(F.lit(extra), payer_id)).first()[0]
    assert parsed_df.filter(may_contain(F.col("extra"), "ann")).count() == 2


def test_parses_order_ids_as_integers(spark):
    valid_cases = {"7": 7, " 007 ": 7, "+7": 7, "-7": -7, str(2**63 - 1): 2**63 - 1}
    invalid_texts = ["", "7.0", "#7", "7\n", "\t7", "7 7", "٧", str(2**63)]
    assert _evaluate_on_texts(
        spark, [*valid_cases, *invalid_texts], integer_of
    ) == valid_cases | dict.fromkeys(invalid_texts)
    strict_cases = {"7": 7, "-7": -7, "07": None, " 7": None, "+7": None}
    assert _evaluate_on_texts(spark, strict_cases, plain_integer_of) == strict_cases
