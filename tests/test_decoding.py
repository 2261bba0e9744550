import math

from pyspark.sql import functions as F

from tidewatch.functions.jsonfields import json_text_field, strict_json_document
from tidewatch.functions.parsing import parse_numeric_text


def test_numbers_keep_their_digits_beside_nested_fields_of_the_same_name(spark):
    # Payloads made up for the test.
    cases = {
        '{"props":{"value":9},"note":"x } \\" {","value":73.10}': "73.10",
        '{"props":{"value":7.5,"a":[{"value":1}]},"value":7.50}': "7.50",
        '{"value":1.250e+01,"props":{"value":12.5}}': "1.250e+01",
        '{"value":"73.10"}': "73.10",
        '{"props":{"value":1}}': None,
        '{"value":true}': "true",
    }
    rows = spark.createDataFrame([(k,) for k in cases], "source string").withColumn("doc", strict_json_document(F.col("source")))
    got = {r.source: r.v for r in rows.select("source", json_text_field(F.col("doc"), F.col("source"), "value").alias("v")).collect()}
    assert got == cases


def test_special_numbers(spark):
    cases = {"NaN": math.nan, "infinity": math.inf, " -Infinity ": -math.inf, "+Infinity": None, "-NaN": None, "+nan": None, "+1.5": 1.5, "1e3": 1000.0}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.v for r in rows.select("t", parse_numeric_text(F.col("t")).alias("v")).collect()}
    assert {k: repr(v) for k, v in got.items()} == {k: repr(v) for k, v in cases.items()}
