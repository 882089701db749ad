"""Sources: JSON Lines with a declared schema, SQL with bound parameters, views, loans from URLs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline import jobs
from ledgerline.plans import cleaning, loads, requests
from ledgerline.schemas import RAW_BRANCH
from ledgerline.sources import feeds
from ledgerline.sources.catalog import register_views
from ledgerline.sources.sqltext import CUSTOMER_ACCOUNT_SQL, TOTALS_BY_BRANCH_STATE_SQL, parameterized_sql


def test_json_lines_with_declared_schema(spark, sf0001, scratch):
    path = os.path.join(scratch, "branches.json")
    feeds.branch_feed(spark, sf0001).write.json(path)
    back = feeds.read_table(spark, path, RAW_BRANCH, fmt="json")
    assert back.schema == RAW_BRANCH
    assert sorted(back.collect()) == sorted(feeds.branch_feed(spark, sf0001).collect())


def test_bound_parameters_match_the_dataframe_requests(spark, sf001):
    txn = cleaning.distinct_clean_transactions(feeds.card_txn(spark, sf001))
    branches = cleaning.current_branches(feeds.branch_feed(spark, sf001))
    customers = cleaning.current_customers(feeds.customer_feed(spark, sf001))
    register_views({"transactions": txn, "branches": branches, "customers": customers})
    by_sql = parameterized_sql(spark, TOTALS_BY_BRANCH_STATE_SQL, {"state": "ca"}).collect()
    assert by_sql == requests.totals_by_branch_state(txn, branches, "ca").collect()
    lookup = parameterized_sql(spark, CUSTOMER_ACCOUNT_SQL, {"first_name": "norulsel", "ssn_last4": "0004"})
    assert sorted(lookup.collect()) == sorted(requests.customer_account_lookup(customers, "norulsel", "0004").collect())
    injected = {"first_name": "x' OR '1'='1", "ssn_last4": "0004"}
    assert parameterized_sql(spark, CUSTOMER_ACCOUNT_SQL, injected).count() == 0


def test_views_take_one_part_names(spark):
    with pytest.raises(ValueError):
        register_views({"db.table": spark.range(1)})
    register_views({"plain_view": spark.range(2)}, global_views=True)
    assert spark.table("global_temp.plain_view").count() == 2


def test_loans_from_urls(spark, sf0001, scratch):
    # Made-up service pages, written from the loaded applications of the test tables.
    apps = jobs._loans(spark, sf0001).limit(30).collect()
    urls = []
    for i in range(3):
        body = json.dumps([{k.title() if k != "application_id" else "Application_ID": v for k, v in a.asDict().items()} for a in apps[i * 10 : (i + 1) * 10]])
        path = os.path.join(scratch, f"page{i}.json")
        with open(path, "w") as fh:
            fh.write(body)
        urls.append((f"file://{path}",))
    loaded = loads.load_loans_from_urls(
        spark, spark.createDataFrame(urls, "page_url string"), os.path.join(scratch, "pages"), os.path.join(scratch, "tables")
    )
    assert sorted(loaded.collect()) == sorted(apps)
    assert loaded.filter(F.col("application_id").isNull()).count() == 0


def test_copy_check_counts_repeats_nulls_and_empty_text(spark):
    from ledgerline.sources.jdbc import multiset_equal

    schema = "id long, name string"
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "")], schema)
    assert multiset_equal(a, spark.createDataFrame([(3, ""), (2, None), (1, "x"), (1, "x")], schema))
    assert not multiset_equal(a, spark.createDataFrame([(1, "x"), (2, None), (3, "")], schema))
    assert not multiset_equal(a, spark.createDataFrame([(1, "x"), (1, "x"), (2, ""), (3, "")], schema))


def test_a_json_line_is_parsed_once_for_all_columns(spark, scratch):
    path = os.path.join(scratch, "lines")
    spark.createDataFrame([('{"BRANCH_CODE": 1}',)], "value string").write.text(path)
    plan = feeds.json_rows(spark, path, RAW_BRANCH)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1 and plan.count("lambdafunction") == 1
