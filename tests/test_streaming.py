"""Tests for streaming jobs, which must match batch results regardless of arrival order, batching, restarts or crashes."""

from __future__ import annotations

import os
import random
import re

import pytest
from riskframe.streaming.streams import TriggerConfig, deduplicate_stream, read_stream
from tests.support import physical_plan


def test_stream_deduplicates_by_salted_key_first_without_python_udfs(spark, tiny_dir):
    plan = physical_plan(
        deduplicate_stream(
            read_stream(spark, tiny_dir, "score_requests", TriggerConfig()),
            "request_id",
        )
    )
    assert re.findall(r"hashpartitioning\(request_id#\d+L, (lane)?", plan) == [
        "",
        "lane",
    ]
    assert "Arrow" not in plan
