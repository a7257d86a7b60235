"""Sources: the JDBC extract plan and JSON edge cases."""

from __future__ import annotations

import json
from types import SimpleNamespace

from pyspark.sql import functions as F

from scrubframe.operators.json_docs import redact_json, split_document
from scrubframe.sources.jdbc import read_jdbc


class _RecordingReader:
    """Stands in for ``spark.read`` and records the JDBC calls it receives."""

    def __init__(self):
        self.calls = []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(url=url, table=table, column=column, lower=lowerBound, upper=upperBound,
                               parts=numPartitions, props=properties))
        return SimpleNamespace(first=lambda: SimpleNamespace(lo=5, hi=104))


def _fake_spark(reader):
    return SimpleNamespace(read=reader, sparkContext=SimpleNamespace(defaultParallelism=8))


def test_jdbc_reads_ranges_of_the_partition_column():
    reader = _RecordingReader()
    read_jdbc(_fake_spark(reader), "jdbc:example://db", "members", partition_column="member_id", num_partitions=4)
    bounds, data = reader.calls
    assert "MIN(member_id)" in bounds["table"] and "MAX(member_id)" in bounds["table"]
    assert (data["column"], data["lower"], data["upper"], data["parts"]) == ("member_id", 5, 105, 4)
    assert data["props"]["fetchsize"] == "10000"


def test_jdbc_without_partition_column_is_one_read():
    reader = _RecordingReader()
    read_jdbc(_fake_spark(reader), "jdbc:example://db", "members")
    assert len(reader.calls) == 1 and reader.calls[0]["column"] is None


def test_json_numbers_and_repeated_keys_survive():
    ok, parts, leaves = split_document('{"n": 1.50e3, "big": 123456789012345678901234567890, "n": -0.0}')
    assert ok and leaves == []
    assert parts == ['{"n":1.50e3,"big":123456789012345678901234567890,"n":-0.0}']


def test_json_of_any_depth_and_with_lone_surrogates_is_masked(spark):
    # Invented passwords, at the bottom of 5,000 levels and beside half a surrogate pair.
    deep = '{"a":[' * 2500 + '{"password":"hunter22"}' + "]}" * 2500
    lone = '{"password": "hunter22", "x": "a@b.example \\ud83d \ufdd1"}'
    rows = spark.createDataFrame([(0, deep), (1, lone), (2, '{"a": [1, 2],}'), (3, "[] 1"), (4, " [ ] ")], "i int, b string")
    out = [r.b for r in rows.select("i", redact_json(F.col("b")).alias("b")).orderBy("i").collect()]
    assert out[0] == deep.replace("hunter22", "[REDACTED:secret]")
    assert json.loads(out[1]) == {"password": "[REDACTED:secret]", "x": "[REDACTED:email] \ud83d \ufdd1"}
    assert out[2:] == ['{"a": [1, 2],}', "[] 1", "[]"]


def test_json_secret_members_are_masked_at_any_depth(spark):
    # Made-up webhook body for the test.
    body = json.dumps({"a": [{"b": {"client_secret": "s3cr3t!", "Token_Count": 0, "ok": "plain"}}]})
    df = spark.createDataFrame([(body,)], "body string")
    out = json.loads(df.select(redact_json(F.col("body")).alias("b")).first().b)
    assert out == {"a": [{"b": {"client_secret": "[REDACTED:secret]", "Token_Count": "[REDACTED:secret]", "ok": "plain"}}]}
