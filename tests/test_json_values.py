"""Tests for extracting values from tagged JSON, using a synthetic document."""

from __future__ import annotations

from pyspark.sql.functions import from_json, lit, transform

from riskframe.functions import json_text


def test_only_nested_values_require_full_untagging(spark, monkeypatch):
    document = lit(r'[1.50, -0, 2E+400, null, "[0,\"7\"]", true, [0,"7"], {"a": 0}]')
    values_df = spark.range(1).select(
        from_json(json_text.tag_json_values(document), "array<string>").alias("values")
    )

    def collect_texts() -> list[str | None]:
        return values_df.select(
            transform("values", json_text.json_value_to_text)
        ).first()[0]

    expected_scalars = ["1.50", "-0", "2E+400", None, '[0,"7"]']
    assert collect_texts() == [*expected_scalars, "true", '[0,"7"]', '{"a":0}']
    monkeypatch.setattr(json_text, "unguarded", lambda _: lit("searched"))
    assert collect_texts()[: len(expected_scalars)] == expected_scalars
