"""Physical plans: batch jobs stay in the JVM and shuffle as little as designed."""

import re

import pytest

from eventide.plans import (
    courses, loaders, matching, messages, names, numbers, purchases, relay)

BATCH_JOBS = [
    messages.decode_user_messages, messages.decode_purchase_messages,
    messages.decode_order_messages, messages.user_message_rejects,
    messages.purchase_message_rejects, messages.display_users, messages.display_purchases,
    messages.display_transport_orders, messages.repair_order_times,
    messages.latest_user_records, messages.user_address_changes,
    purchases.product_purchase_counts, purchases.daily_user_spend,
    purchases.purchase_time_window_average, purchases.product_window_counts,
    purchases.purchase_arrival_lag, purchases.deduplicated_purchases,
    names.copy_text_lines, names.name_lines_hourly_folders, names.running_name_count,
    names.name_totals, names.name_milestones, names.windowed_name_count,
    courses.course_tokens, courses.course_token_filter, courses.course_token_counts,
    numbers.parity_split_numbers, numbers.number_parity_counts, relay.topic_relay,
    loaders.read_user_csv, loaders.read_purchase_csv, loaders.load_users_to_topic,
    loaders.load_purchases_to_topic, matching.transport_orders_job,
    matching.user_order_counts, matching.first_match_orders, matching.first_order_per_user,
    matching.order_audit_records,
]

PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|"
                          r"PythonUDF|FlatMapCoGroupsInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda f: f.__name__)
def test_batch_jobs_run_no_python(spark, sf001, job):
    assert not PYTHON_NODES.search(plan_text(job(spark, sf001)))


def shuffled_inputs(plan):
    """The operator under each shuffle exchange of a plan string."""
    lines = plan.split("\n")
    return [re.sub(r"^[\s:+-]*", "", lines[i + 1]) for i, line in enumerate(lines)
            if "Exchange hashpartitioning" in line and i + 1 < len(lines)]


@pytest.mark.parametrize("job", [names.running_name_count, names.name_milestones,
                                 purchases.purchase_running_spend,
                                 purchases.purchase_count_window_averages],
                         ids=lambda f: f.__name__)
def test_keyed_scans_shuffle_the_rows_once(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    # Every shuffle but one carries partial aggregates (key statistics,
    # chunk totals, window sums); the rows themselves are shuffled once,
    # into the window, and the small tables are broadcast.
    inputs = shuffled_inputs(plan)
    row_shuffles = [op for op in inputs if not op.startswith("HashAggregate")
                    and "partial_" not in op]
    assert len(row_shuffles) == 1, inputs
    assert "SortMergeJoin" not in plan


def test_scans_read_only_the_needed_columns(spark, sf001):
    df = names.name_totals(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "arrived" not in plan and "line_id" not in plan


def test_null_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(relay.topic_relay(spark, sf001))
    assert re.search(r"PushedFilters: \[IsNotNull\(value\)\]", plan)


def test_first_matches_shuffle_both_sides_of_the_last_join(spark, sf001):
    """Adaptive execution splits a hot id only between two shuffles made for the join."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_text(matching.first_match_orders(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    by_id_and_side = re.findall(r"hashpartitioning\(\w+#\d+L?, _(?:side|for)#\d+, \d+\)", plan)
    assert len(by_id_and_side) == 2, plan
