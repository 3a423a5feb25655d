"""The backfill against single monthly runs, its restarts, and the links and plans of the mart."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from helpers import spark_rows
from reportkit.functions.periods import previous_month
from reportkit.plans import access_updates, mart
from reportkit.sources import SOURCE_TABLES, load
from test_plans import plan_text


def test_mart_keeps_every_fact_and_joins_without_moving_it(spark, sf0001, scratch):
    spark.sql(f"CREATE DATABASE mart_check LOCATION '{scratch}/mart'")
    links = mart.reporting_mart_build(spark, sf0001, "mart_check")
    assert links.where("linked + unlinked <> rows").isEmpty() and links.count() == 5
    signoffs = spark.table("mart_check.signoffs")
    approvals = load(spark, sf0001, "approvals")
    assert spark_rows(signoffs.select(*approvals.columns)) == spark_rows(approvals)
    assert set(SOURCE_TABLES) >= {link.dimension for links in mart.FACT_LINKS.values() for link in links}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = signoffs.join(load(spark, sf0001, "projects").withColumnRenamed("id", "projects_id"), "projects_id")
        assert plan_text(joined).count("Exchange (") <= 2  # the projects' own, listed in the tree and in the details
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
