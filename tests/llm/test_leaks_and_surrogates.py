"""Benchmark items of every length and id type; personal data that is hard to replace. All of it is made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F
from fleetlens.llm.surrogates import KINDS, PATTERN, has_personal_data, replace_personal_data, surrogate_table


def test_values_that_no_hash_replaces_end_the_job(spark, monkeypatch):
    monkeypatch.setattr("fleetlens.llm.surrogates.TRIES", 3)
    with pytest.raises(ValueError, match="1 values have no surrogate after 3 tries"):
        surrogate_table(spark.createDataFrame([("data", "+49")], "kind string, value string"), "key")


def test_texts_are_searched_where_personal_data_can_begin(spark):
    found = ["a_b@mail.example.org", "10.20.30.40", "4000 1234 5678 9010", "(030) 123 4567", "+49 30 1234567", "555-123-4567",
             "Mr. Ray Doe", "Herr Doe", "Frau Doe", "Señora Doe", "Господин Петров", "Госпожа Петрова", "+1 555 5555a@b.example"]
    clean = [None, "", "a@b", "@", "1.2.3", "Mr ray", "HMr Doe", "in 2026 (12) + 3", "x10.20.30.40.50"]
    texts = [(form.format(t) if t else t, t in found) for t in found + clean for form in ("{}", "see {}, and", "x\n{}\n")]
    rows = spark.createDataFrame(texts, "text string, found boolean")
    plain = "|".join(f"(?:{p})" for p in KINDS.values())
    got = rows.select("text", "found", has_personal_data(F.col("text")).alias("has"), *[
        F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(n) for n, p in (("now", PATTERN), ("all", plain))]).collect()
    assert all(bool(r.has) == r.found and r.now == r["all"] for r in got)
    plan = replace_personal_data(rows.select("text"), "key")._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line and "RLIKE(text#" in line]
    assert filters and all("Contains(text" in line for line in filters)
