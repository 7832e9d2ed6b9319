"""Edge-case tests for analyses and audits, using small synthetic datasets and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest

from stallhouse.cli import QUERIES
from stallhouse.sources.schemas import PAYMENTS
from tests.support import (
    make_item,
    order,
    payment,
    make_review,
    seller,
    to_sorted_tuples,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2018, month, 1) for month in (1, 2, 3))
MONDAY = date(2018, 4, 2)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables and returns sorted rows. All other tables are empty."""
    return lambda query_name, *columns, **tables: to_sorted_tuples(
        QUERIES[query_name](spark, write_tables(tmp_path, **tables)), *columns
    )


class SalesDataBuilder:
    """Build test tables from delivered, single-item orders."""

    def __init__(self):
        self.tables = {"orders": [], "order_items": [], "reviews": []}
        self._numbers = count()

    def add(self, seller_id, day, num_orders=1, late=False, price=100, score=None):
        purchased_at = day and datetime(day.year, day.month, day.day, 23, 59)
        for _ in range(num_orders):
            order_id = f"o{next(self._numbers)}"
            self.tables["orders"].append(
                order(
                    order_id,
                    purchased_at,
                    "2019-01-02",
                    "2019-01-01" if late else "2019-01-02",
                )
            )
            self.tables["order_items"].append(make_item(order_id, seller_id, price))
            self.tables["reviews"] += (
                [make_review(order_id, order_id, score)] if score else []
            )
        return self


def add_days(start_date, days):
    return start_date + timedelta(days=days)


def test_at_risk_queue_lookback_includes_day_91_and_excludes_day_92(run):
    sales = (
        SalesDataBuilder()
        .add("in", add_days(MONDAY, -91), 5, late=True)
        .add("out", add_days(MONDAY, -92), 5, late=True, price=200)
    )
    sales.add("too_small", add_days(MONDAY, -91), 4, late=True)
    for i in range(10):
        sales.add(f"good{i}", add_days(MONDAY, -92)).add(
            f"good{i}", add_days(MONDAY, -91)
        )
    weeks = [add_days(MONDAY, 7 * week) for week in range(-13, 1)]
    expected = [(monday, "out", 1, monday == weeks[0], 1) for monday in weeks[:-1]]
    expected += [
        (monday, "in", 1 if monday == MONDAY else 2, monday == weeks[1], 1)
        for monday in weeks[1:]
    ]
    assert [row[:5] for row in run("weekly_at_risk_queue", **sales.tables)] == sorted(
        expected
    )


def test_at_risk_queue_excludes_rates_equal_to_benchmark(run):
    sales = (
        SalesDataBuilder()
        .add("a", MONDAY, 5, late=True)
        .add("b", MONDAY, 5, late=True)
        .add("c", MONDAY, 5)
    )
    assert run("weekly_at_risk_queue", **sales.tables) == []


def test_followup_window_includes_start_monday_and_excludes_day_30(run):
    sales = (
        SalesDataBuilder()
        .add("slow", add_days(MONDAY, -1), 5, late=True)
        .add("fine", add_days(MONDAY, -1), 5, score=2)
    )
    sales.add("slow", MONDAY, late=True).add("slow", add_days(MONDAY, 29)).add(
        "slow", add_days(MONDAY, 30), 2
    )
    sales.add("fine", add_days(MONDAY, -30), 3, score=3).add(
        "fine", add_days(MONDAY, -31)
    )
    assert run("queue_followup_comparison", **sales.tables) == [
        (MONDAY, "comparison", 30, 1, 8, 0, 0.0, None, 5 / 8, None),
        (MONDAY, "comparison", 60, 1, 9, 0, 0.0, None, 5 / 8, None),
        (MONDAY, "entered", 30, 1, 5, 2, 1.0, 0.5, None, None),
        (MONDAY, "entered", 60, 1, 5, 4, 1.0, 0.25, None, None),
    ]


def test_watchlist_compares_two_60_day_windows_and_includes_tied_top_sellers(run):
    as_of_date = date(2018, 11, 1)
    sales = (
        SalesDataBuilder()
        .add("tied", JANUARY, price=1200)
        .add("small", JANUARY, price=600)
    )
    for day_offset, num_orders, late in (
        (0, 1, True),
        (-1, 4, False),
        (-60, 1, True),
        (-61, 4, False),
        (-120, 1, False),
        (-121, 1, True),
    ):
        sales.add("top", add_days(as_of_date, day_offset), num_orders, late)
    actual = run(
        "strategic_partner_watchlist",
        **sales.tables,
        sellers=list(map(seller, ("top", "tied", "small"))),
    )
    assert [(row[0], *row[4:]) for row in actual] == [
        ("tied", 1200, 0.4, 0, 0, None, None, None, None, False),
        ("top", 1200, 0.4, 5, 5, 0.0, 0.2, None, None, True),
    ]


def test_segment_history_carries_forward_inactive_sellers_and_skips_undated_orders(run):
    sales = (
        SalesDataBuilder()
        .add("a", JANUARY, price=100)
        .add("b", JANUARY, price=50)
        .add("b", MARCH, price=70)
        .add("a", None)
    )
    assert run("partner_segment_history", **sales.tables) == [
        ("a", JANUARY, 1, 100, "Strategic", None),
        ("a", MARCH, 1, 100, "Monitor", "Strategic"),
        ("b", JANUARY, 1, 50, "Monitor", None),
        ("b", MARCH, 2, 120, "Strategic", "Monitor"),
    ]


def test_rolling_window_bounds_are_inclusive(run):
    sales = (
        SalesDataBuilder()
        .add("a", JANUARY, late=True, score=1)
        .add("a", add_days(JANUARY, 29), score=5)
        .add("a", None)
    )
    sales.add("a", add_days(JANUARY, 30)).add("a", add_days(JANUARY, 60), price=None)
    assert [row[2:] for row in run("partner_rolling_service", **sales.tables)] == [
        (1, 100, 1.0, 1.0, 1, 100, 1.0, 1.0),
        (2, 200, 0.5, 0.5, 2, 200, 0.5, 0.5),
        (2, 200, 0.0, 0.0, 3, 300, 1 / 3, 0.5),
        (1, None, 0.0, None, 3, 200, 0.0, 0.0),
    ]


def test_peer_matching_selects_nearest_in_same_state_and_breaks_ties_by_id(run):
    sales = (
        SalesDataBuilder()
        .add("risky", JANUARY, 5, late=True)
        .add("abroad", JANUARY, 5)
        .add("tiny", JANUARY, 4)
    )
    sales.add("b", JANUARY, 10).add("a", JANUARY, 10).add(
        "c", JANUARY, 5, price=300
    ).add("d", JANUARY, 5, price=400)
    sellers = [
        *map(seller, ("risky", "tiny", "a", "b", "c", "d")),
        seller("abroad", state="xz"),
    ]
    assert run("partner_peer_matching", **sales.tables, sellers=sellers) == [
        ("risky", 1, "a", "Monitor", pytest.approx(math.log(2))),
        ("risky", 2, "b", "Monitor", pytest.approx(math.log(2))),
        ("risky", 3, "c", "Strategic", pytest.approx(math.log(3))),
    ]


def test_linking_sellers_requires_two_distinct_shared_orders(run):
    sellers_by_order = {"o1": "ab", "o2": "abc", "o3": "bc", "o4": "cdcd"}
    items = [
        make_item(order_id, seller_id)
        for order_id, sellers in sellers_by_order.items()
        for seller_id in [*sellers, None]
    ]
    expected = [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1), ("d", "d", 1, 0)]
    assert run("partner_shared_order_groups", order_items=items) == expected


def test_pareto_curve_breaks_ties_by_id_and_sorts_null_revenue_last(run):
    sales = (
        SalesDataBuilder()
        .add("b", JANUARY, price=20)
        .add("a", JANUARY, price=20)
        .add("c", JANUARY, price=60)
    )
    assert run(
        "partner_revenue_pareto",
        **sales.add("0", JANUARY, price=None).tables,
        sellers=list(map(seller, "abc0")),
    ) == [
        (1, "c", 60, 1, 60, 0.6),
        (2, "a", 20, 3, 80, 0.8),
        (3, "b", 20, 6, 100, 1.0),
        (4, "0", None, 8, 100, 1.0),
    ]


def test_category_mix_computes_shares_and_ranks_per_seller_and_per_category(run):
    items = [
        make_item("o1", "a", 10),
        make_item("o1", "a", 20),
        make_item("o2", "a", 90, product_id="other"),
        make_item("o2", "b", 30),
    ]
    assert run(
        "partner_category_mix",
        orders=[order("o1", delivered="2018-02-01"), order("o2")],
        order_items=[*items, make_item("o2", None, 500)],
        products=[{"product_id": "p1", "product_category_name": "velturi"}],
        category_translation=[
            {
                "product_category_name": "velturi",
                "product_category_name_english": "lamps",
            }
        ],
    ) == [
        ("a", "lamps", 2, 1, 1, 30, 0.25, 0.5, 2, 1),
        ("a", "unknown", 1, 1, 0, 90, 0.75, 1.0, 1, 1),
        ("b", "lamps", 1, 1, 0, 30, 1.0, 0.5, 1, 2),
    ]


def test_cube_distinguishes_null_month_from_rollup(run):
    items = [
        make_item("o1", price=1),
        make_item("o1", "s2", price=2),
        make_item("undated", price=4),
    ]
    cube = run(
        "revenue_cube", orders=[order("o1"), order("undated", None)], order_items=items
    )
    assert len(cube) == 12
    assert [row for row in cube if row[0] in (3, 6)] == [
        (3, JANUARY, None, None, 2, 1, 2, 3, 20),
        (3, None, None, None, 1, 1, 1, 4, 10),
        (6, None, None, "unknown", 3, 2, 2, 7, 30),
    ]


def test_payment_mix_splits_orders_by_type_and_has_null_share_for_zero_total(run):
    voucher = payment(
        "o1",
        10,
        payment_sequential=2,
        payment_type="voucher",
        payment_installments=None,
    )
    payments = [
        payment("o1", 20, payment_installments=4),
        voucher,
        *[payment("o2", 5)] * 2,
        payment("undated", 0),
    ]
    assert run(
        "payment_method_mix",
        orders=[order("o1"), order("o2"), order("undated", None)],
        payments=payments,
    ) == [
        (JANUARY, "credit_card", 3, 2, 1, 30, 0.75, 2.0),
        (JANUARY, "voucher", 1, 1, 1, 10, 0.25, None),
        (None, "credit_card", 1, 1, 0, 0, None, 1.0),
    ]


def test_cohorts_exclude_cancelled_orders_and_use_calendar_months(run):
    orders = [
        order("o1", "2018-01-31 23:59"),
        *[order("o2", "2018-02-01", customer_id="c2")] * 2,
        order("o3", "2018-02-09"),
    ]
    orders += [
        order("o4", "2017-06-01", customer_id="c3", order_status="canceled"),
        order("o5", customer_id="c3"),
    ]
    customers = [
        {"customer_id": c, "customer_unique_id": unique_id}
        for c, unique_id in (("c1", "x"), ("c2", "x"), ("c3", "y"))
    ]
    assert run(
        "customer_cohort_retention",
        orders=orders,
        customers=customers,
        order_items=[make_item("o2")],
    ) == [
        (JANUARY, 0, 2, 2, 1.0, 2, 0),
        (JANUARY, 1, 2, 1, 0.5, 2, 100),
    ]


def test_dispatch_is_late_only_after_earliest_deadline(run):
    dispatch_fields = {
        "delivered": "2018-02-01",
        "order_delivered_carrier_date": "2018-01-07 12:00",
    }
    deadlines = [
        ("o1", "2018-01-07 12:00"),
        ("o2", "2018-01-07 10:30"),
        ("o2", "2018-01-09"),
        ("o3", "2018-01-01"),
    ]
    items = [
        make_item(order_id, shipping_limit_date=deadline)
        for order_id, deadline in deadlines
    ]
    orders = [
        order("o1", **dispatch_fields),
        *[order("o2", **dispatch_fields)] * 2,
        order("o3"),
    ]
    assert run("partner_dispatch_delays", orders=orders, order_items=items) == [
        ("s1", 2, 1, 0.5, 1.5, 1, 1)
    ]


def test_route_performance_uses_min_state_and_interpolates_quantiles(run):
    orders = [order(f"o{day}", delivered=f"2018-01-{day:02d}") for day in (4, 7, 9, 19)]
    orders.append(order("on_its_way", delivered=None, order_status="shipped"))
    tables = {
        "order_items": [make_item(row["order_id"]) for row in orders],
        "reviews": [make_review("r", "o4", 3)],
    }
    actual = run(
        "delivery_route_performance",
        orders=orders,
        sellers=[seller("s1"), seller("s1", state="xa")],
        **tables,
    )
    assert actual == [
        ("XA", "unknown", 4, 1, 0.25, 3.0, pytest.approx(11.0), 10.0, 3.0)
    ]


def test_backlog_includes_orders_before_calendar_start_and_counts_overdue_from_estimated_date(
    run,
):
    orders = [
        order("ancient", "2015-01-01", None, None, order_status="shipped"),
        order("no_time", delivered=None),
    ]
    orders += [
        order("o1", "2018-01-05", "2018-01-07 08:00", "2018-01-06 23:00"),
        order("backwards", delivered="2018-01-04"),
    ]
    backlog = {
        day: counts for day, *counts in run("daily_order_backlog", orders=orders * 2)
    }
    assert backlog[date(2016, 1, 1)] == backlog[date(2018, 12, 31)] == [0, 0, 1, 0]
    assert [backlog[date(2018, 1, day)] for day in (4, 5, 6, 7)] == [
        [0, 0, 1, 0],
        [1, 0, 2, 0],
        [0, 0, 2, 1],
        [0, 1, 1, 0],
    ]


def test_terms_are_counted_once_per_distinct_review_and_require_five_reviews(run):
    comments = (
        [(2, "KAPÜT,kapüt2day")] * 4
        + [(3, "kapüt")]
        + [(5, "fine")] * 3
        + [(1, "1 2"), (None, "kapüt")]
    )
    reviews = [
        make_review(f"r{n}", "o1", score, review_comment_title=text)
        for n, (score, text) in enumerate(comments)
    ]
    assert run("low_review_terms", reviews=reviews * 2) == [("kapüt", 5, 4, 0.8, 1.6)]


def test_item_details_use_min_of_each_attribute_without_join_fanout(run):
    customers = [
        {"customer_id": "c1", "customer_unique_id": unique_id, "customer_state": state}
        for unique_id, state in (("u1", "xz"), ("u2", "xa"))
    ]
    products = [
        {"product_id": "p1", "product_weight_g": weight} for weight in (None, 9, 7)
    ]
    items = [make_item("o1"), make_item("o1", order_item_id=2, product_id="other")]
    actual = run(
        "item_details",
        orders=[order("o1")],
        order_items=items,
        customers=customers,
        products=products,
    )
    assert [row[-5:] for row in actual] == [
        ("unknown", 7, "unknown", "XA", "u1"),
        ("unknown", None, "unknown", "XA", "u1"),
    ]


def test_order_summary_uses_latest_state_without_double_counting(run):
    actual = run(
        "order_summary",
        orders=[
            order("o1", delivered=None, order_status="shipped"),
            order("o1"),
            order("bare", order_status="canceled"),
        ],
        order_items=[make_item("o1"), make_item("o1"), make_item("o1", None, None)],
        payments=[payment("o1", 200), payment("o1", 30)],
        reviews=[
            make_review("r1", "o1", 1),
            make_review("r2", "o1", 4),
            make_review("r3", "o1", None),
        ],
    )
    assert [(row[4], *row[10:]) for row in actual] == [
        ("canceled", 1, None, None, 0, 0, 0, 0, 0, 0, None),
        ("delivered", 0, 0, 5, 3, 1, 200, 30, 2, 230, 2.5),
    ]


def test_calendar_extends_by_whole_years(run):
    days = run(
        "order_calendar",
        "date_day",
        "day_of_week",
        "order_rows",
        orders=[order("o1", "2015-06-07")] * 2 + [order("o2", None)],
    )
    assert (days[0][0], days[-1][0], len(days)) == (
        date(2015, 1, 1),
        date(2018, 12, 31),
        1461,
    )
    assert [day for day in days if day[2]] == [(date(2015, 6, 7), 0, 2)]


def test_reload_report_compares_typed_values_and_duplicate_counts(run):
    lines = [
        "same,1.0,credit_card,1,110",
        *["doubled,1,credit_card,1,110.00"] * 2,
        "new,1,,,",
        ",1,,,",
    ]
    existing_order_ids = ("same", "doubled", "gone")
    assert run(
        "reload_change_report",
        orders=list(map(order, existing_order_ids)),
        payments=list(map(payment, existing_order_ids)),
        landing_files=[
            {
                "file_name": "payments_2018-01.csv",
                "header_line": PAYMENTS.header,
                "landed_at": "2018-11-02",
            }
        ],
        landing_records=[
            {"record_id": n, "file_name": "payments_2018-01.csv", "record_text": text}
            for n, text in enumerate(lines)
        ],
    ) == [("payments", "2018-01", 3, 5, 1, 1, 1, 1)]


def test_column_profile_uses_typed_ordering_and_treats_empty_string_as_non_null(run):
    payments = [payment("", 9), payment("b", 10), payment("b", 10), payment("B", None)]
    actual = run(
        "source_column_profile",
        payments=payments,
        orders=[order("o1", "2018-01-05 10:00:00.5")],
    )
    profile = {row[:2]: row[2:] for row in actual}
    assert len(profile) == 47
    assert profile["payments", "order_id"] == (4, 0, 3, 1, 2, "", "b")
    assert profile["payments", "payment_value"] == (4, 1, 2, 1, 2, "9.00", "10.00")
    assert profile["orders", "order_purchase_timestamp"][-1] == "2018-01-05 10:00:00"
    assert profile["sellers", "seller_id"] == (0, 0, 0, 0, 0, None, None)


def test_review_id_is_flagged_as_reused_only_across_distinct_orders(run):
    reviews = [
        make_review("r1", "o1", 2),
        make_review("r1", "o1", None),
        make_review("r1", "o2", 4),
        *[make_review("r2", "o1")] * 2,
    ]
    assert run("reused_review_ids", reviews=[*reviews, make_review("r2", None)]) == [
        ("r1", 2, 3, 1, 2, 4)
    ]


def test_timeline_rules_use_strict_comparisons_and_report_multiple_violations_per_row(
    run,
):
    early_order = order(
        "early", order_approved_at="2018-01-05 09:59", order_status=None
    )
    orders = [
        early_order,
        early_order,
        order("blank", None, None),
        order("same_instant", order_approved_at="2018-01-05 10:00"),
    ]
    reviews = [
        make_review("r1", "early", created="2018-01-04"),
        make_review("r2", "same_instant", created="2018-01-05"),
    ]
    assert run("order_timeline_anomalies", orders=orders, reviews=reviews) == [
        ("approved_before_purchase", None, 2, 1),
        ("delivered_without_time", "delivered", 1, 1),
        ("no_purchase_time", "delivered", 1, 1),
        ("review_before_order", None, 2, 1),
    ]


def test_revenue_by_layer_tracks_dropped_rows_and_join_fanout(run):
    items = [
        make_item("o1", price=1, product_id=None),
        make_item("no_order", price=2),
        make_item("twice", price=4),
        make_item("o1", "stranger", 16),
    ]
    assert run(
        "revenue_by_layer",
        orders=[order("o1"), *[order("twice")] * 2],
        order_items=items,
        sellers=[seller("s1")] * 3,
    ) == [
        ("fact_order_items", 3, 24, 2, 4),
        ("partner_kpi_summary", 3, 24, 0, 0),
        ("partner_monthly_performance", 6, 24, 16, 16),
        ("partner_order_performance", 3, 24, 0, 0),
        ("partner_scorecard", 6, 24, 16, 16),
        ("raw_order_items", 4, 23, 0, 0),
        ("stg_order_items", 3, 22, 1, 0),
    ]


def test_payment_reconciliation_allows_one_cent_tolerance(run):
    paid_by_order = {"cent": "110.01", "over": "110.02", "under": "109.98"}
    payments = [
        *[payment(*entry) for entry in paid_by_order.items()],
        payment("unbilled", 5, payment_type="voucher"),
    ]
    items = [make_item(order_id) for order_id in [*paid_by_order, "unpaid"]]
    columns = ("order_id", "order_known", "voucher_value", "difference", "finding")
    assert run(
        "payment_reconciliation",
        *columns,
        orders=[order("over")] * 2,
        order_items=items,
        payments=payments,
    ) == [
        ("over", True, 0, Decimal("0.02"), "overpaid"),
        ("unbilled", False, 5, 5, "no_items"),
        ("under", False, 0, Decimal("-0.02"), "underpaid"),
        ("unpaid", False, 0, -110, "no_payments"),
    ]
