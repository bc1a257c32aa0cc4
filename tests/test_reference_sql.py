import os

import pytest

from eventide.plans import courses, matching, messages, names, numbers, purchases
from tests.sqlcheck import assert_same, duck

CASES = {
    "decode_user_messages": (messages.decode_user_messages, messages.DECODE_USER_MESSAGES_SQL),
    "user_message_rejects": (messages.user_message_rejects, messages.USER_MESSAGE_REJECTS_SQL),
    "decode_purchase_messages": (messages.decode_purchase_messages,
                                 messages.DECODE_PURCHASE_MESSAGES_SQL),
    "purchase_message_rejects": (messages.purchase_message_rejects,
                                 messages.PURCHASE_MESSAGE_REJECTS_SQL),
    "decode_order_messages": (messages.decode_order_messages, messages.DECODE_ORDER_MESSAGES_SQL),
    "display_users": (messages.display_users, messages.DISPLAY_USERS_SQL),
    "display_purchases": (messages.display_purchases, messages.DISPLAY_PURCHASES_SQL),
    "display_transport_orders": (messages.display_transport_orders,
                                 messages.DISPLAY_TRANSPORT_ORDERS_SQL),
    "repair_order_times": (messages.repair_order_times, messages.REPAIR_ORDER_TIMES_SQL),
    "latest_user_records": (messages.latest_user_records, messages.LATEST_USER_RECORDS_SQL),
    "purchase_running_spend": (purchases.purchase_running_spend,
                               purchases.PURCHASE_RUNNING_SPEND_SQL),
    "purchase_spend_milestones": (purchases.purchase_spend_milestones,
                                  purchases.PURCHASE_SPEND_MILESTONES_SQL),
    "product_purchase_counts": (purchases.product_purchase_counts,
                                purchases.PRODUCT_PURCHASE_COUNTS_SQL),
    "daily_user_spend": (purchases.daily_user_spend, purchases.DAILY_USER_SPEND_SQL),
    "purchase_count_window_averages": (purchases.purchase_count_window_averages,
                                       purchases.PURCHASE_COUNT_WINDOW_AVERAGES_SQL),
    "latest_user_average": (purchases.latest_user_average, purchases.LATEST_USER_AVERAGE_SQL),
    "purchase_time_window_average": (purchases.purchase_time_window_average,
                                     purchases.PURCHASE_TIME_WINDOW_AVERAGE_SQL),
    "product_window_counts": (purchases.product_window_counts,
                              purchases.PRODUCT_WINDOW_COUNTS_SQL),
    "purchase_window_passthrough": (purchases.purchase_window_passthrough,
                                    purchases.PURCHASE_WINDOW_PASSTHROUGH_SQL),
    "late_purchase_rows": (purchases.late_purchase_rows, purchases.LATE_PURCHASE_ROWS_SQL),
    "copy_text_lines": (names.copy_text_lines, names.COPY_TEXT_LINES_SQL),
    "name_lines_hourly_folders": (names.name_lines_hourly_folders,
                                  names.NAME_LINES_HOURLY_FOLDERS_SQL),
    "running_name_count": (names.running_name_count, names.RUNNING_NAME_COUNT_SQL),
    "name_totals": (names.name_totals, names.NAME_TOTALS_SQL),
    "name_milestones": (names.name_milestones, names.NAME_MILESTONES_SQL),
    "windowed_name_count": (names.windowed_name_count, names.WINDOWED_NAME_COUNT_SQL),
    "course_tokens": (courses.course_tokens, courses.COURSE_TOKENS_SQL),
    "course_token_filter": (courses.course_token_filter, courses.COURSE_TOKEN_FILTER_SQL),
    "course_token_counts": (courses.course_token_counts, courses.COURSE_TOKEN_COUNTS_SQL),
    "parity_split_numbers": (numbers.parity_split_numbers, numbers.PARITY_SPLIT_NUMBERS_SQL),
    "number_parity_counts": (numbers.number_parity_counts, numbers.NUMBER_PARITY_COUNTS_SQL),
    "user_order_counts": (matching.user_order_counts, matching.USER_ORDER_COUNTS_SQL),
    "first_order_per_user": (matching.first_order_per_user, matching.FIRST_ORDER_PER_USER_SQL),
    "first_match_orders": (matching.first_match_orders, matching.FIRST_MATCH_ORDERS_SQL),
    "purchase_arrival_lag": (purchases.purchase_arrival_lag, purchases.PURCHASE_ARRIVAL_LAG_SQL),
    "deduplicated_purchases": (purchases.deduplicated_purchases,
                               purchases.DEDUPLICATED_PURCHASES_SQL),
    "user_address_changes": (messages.user_address_changes, messages.USER_ADDRESS_CHANGES_SQL),
    "normalised_product_counts": (purchases.normalised_product_counts,
                                  purchases.NORMALISED_PRODUCT_COUNTS_SQL),
    "parity_rejects": (numbers.parity_rejects, numbers.PARITY_REJECTS_SQL),
    "address_at_purchase_orders": (matching.address_at_purchase_orders,
                                   matching.ADDRESS_AT_PURCHASE_ORDERS_SQL),
    "route_purchase_messages": (matching.route_purchase_messages,
                                matching.ROUTE_PURCHASE_MESSAGES_SQL),
    "purchase_window_profiles": (purchases.purchase_window_profiles,
                                 purchases.PURCHASE_WINDOW_PROFILES_SQL),
    "user_purchase_sessions": (purchases.user_purchase_sessions,
                               purchases.USER_PURCHASE_SESSIONS_SQL),
    "topic_field_profile": (messages.topic_field_profile, messages.TOPIC_FIELD_PROFILE_SQL),
    "order_processing_times": (messages.order_processing_times,
                               messages.ORDER_PROCESSING_TIMES_SQL),
    "recover_rejected_purchases": (messages.recover_rejected_purchases,
                                   messages.RECOVER_REJECTED_PURCHASES_SQL),
    "user_record_history": (messages.user_record_history, messages.USER_RECORD_HISTORY_SQL),
    "order_reconciliation": (matching.order_reconciliation, matching.ORDER_RECONCILIATION_SQL),
    "customer_scores": (purchases.customer_scores, purchases.CUSTOMER_SCORES_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def dataset(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} missing")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, dataset, name):
    path, con = dataset
    fn, sql = CASES[name]
    assert_same(fn(spark, path), con, sql)


KEYED = {"chunk_rows": 20}
SPLIT = [
    ("running_name_count", names.running_name_count, KEYED),
    ("name_milestones", names.name_milestones, KEYED),
    ("purchase_running_spend", purchases.purchase_running_spend, KEYED),
    ("purchase_spend_milestones", purchases.purchase_spend_milestones, KEYED),
    ("purchase_count_window_averages", purchases.purchase_count_window_averages, KEYED),
    ("latest_user_average", purchases.latest_user_average, KEYED),
    ("address_at_purchase_orders", matching.address_at_purchase_orders, KEYED),
    ("purchase_window_profiles", purchases.purchase_window_profiles, KEYED),
    ("user_purchase_sessions", purchases.user_purchase_sessions, KEYED),
    ("order_processing_times", messages.order_processing_times, KEYED),
    ("user_record_history", messages.user_record_history, {"chunk_rows": 8}),
    ("customer_scores", purchases.customer_scores, KEYED),
    ("late_purchase_rows", purchases.late_purchase_rows, {"chunk_rows": 500}),
    ("purchase_window_passthrough", purchases.purchase_window_passthrough, {"chunk_rows": 500}),
]


@pytest.mark.parametrize("name, fn, knobs", SPLIT, ids=[s[0] for s in SPLIT])
def test_split_hot_keys_give_the_same_rows(spark, data_root, name, fn, knobs):
    """Force splitting on the real tables: keys are cut into chunks of about 20 rows."""
    path = os.path.join(data_root, "sf0.01")
    assert_same(fn(spark, path, **knobs), duck(path), CASES[name][1])
