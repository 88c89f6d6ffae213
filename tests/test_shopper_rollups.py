"""Shopper roll-ups against plain-Python versions computed over the same tables."""

from collections import defaultdict
from decimal import Decimal
from cnpguard.plans import merchant_jobs
from cnpguard.plans import shopper_jobs as si
from tests.compare import assert_same_rows, norm, rows_of_spark


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _valid(orders):
    return [o for o in orders if o["exclude_reason"] is None and o["fraud_flag"] is False
            and len(o["shopper_id"] or "") > 3]


def test_valid_shopper_orders(spark, sf001):
    orders = _rows(si.shopper_orders(spark, sf001))
    df = si.valid_shopper_orders(spark, sf001)
    expected = [tuple(norm(o[c]) for c in df.columns) for o in _valid(orders)]
    assert_same_rows(rows_of_spark(df), expected, "valid_shopper_orders")


def test_shopper_commerce_totals(spark, sf001):
    acc = defaultdict(lambda: (set(), set(), None))
    for o in _rows(si.store_orders(spark, sf001)):
        if o["product"] != si.STORE_PRODUCT:
            continue
        domains, orders, gmv = acc[o["shopper_id"]]
        if o["domain"] is not None:
            domains.add(o["domain"])
        if o["order_number"] is not None:
            orders.add(o["order_number"])
        if o["gmv"] is not None:
            gmv = (gmv or Decimal(0)) + o["gmv"]
        acc[o["shopper_id"]] = (domains, orders, gmv)
    expected = [(k, len(d), len(n), norm(g)) for k, (d, n, g) in acc.items()]
    df = si.shopper_commerce_totals(spark, sf001).select("shopper_id", "domain_count", "order_count", "gmv_lifetime")
    assert_same_rows(rows_of_spark(df), expected, "shopper_commerce_totals")


def _lists(spark, sf001):
    out = defaultdict(dict)

    def add(rows, col, alias):
        vals = defaultdict(set)
        for r in rows:
            vals[r["shopper_id"]]  # every shopper with a row gets an entry, even with only nulls
            if r[col] is not None:
                vals[r["shopper_id"]].add(r[col])
        for k, v in vals.items():
            out[k][alias] = ", ".join(str(x) for x in sorted(v)) or None

    store = [o for o in _rows(si.store_orders(spark, sf001)) if o["product"] == si.STORE_PRODUCT]
    verticals = _rows(si.builder_sessions(spark, sf001))
    add(store, "payment_type", "payment_types")
    add(verticals, "vertical", "verticals")
    add(verticals, "vertical_group", "vertical_groups")
    add(_valid(_rows(si.shopper_orders(spark, sf001))), "product_id", "product_ids")
    return out


def test_distinct_value_lists(spark, sf001):
    cols = ["payment_types", "verticals", "vertical_groups", "product_ids"]
    expected = [(k, *[v.get(c) for c in cols]) for k, v in _lists(spark, sf001).items()]
    df = si.distinct_value_lists(spark, sf001).select("shopper_id", *cols)
    assert_same_rows(rows_of_spark(df), expected, "distinct_value_lists")


def _code(orders, sites):
    if not sites:
        return 5 if orders else 0
    ratio = orders / sites
    return 5 if ratio > 1 else 0 if ratio in (0, 1) else 1 + int(ratio * 4)


def test_site_order_ratio_bucket(spark, sf001):
    expected = []
    for s in _rows(si.shopper_sites(spark, sf001)):
        expected.append((s["shopper_id"], s["sites"], s["orders"], _code(s["orders"], s["sites"])))
    assert_same_rows(rows_of_spark(si.site_order_ratio_bucket(spark, sf001)), expected, "site_order_ratio_bucket")


def test_cohort_membership_flags(spark, sf001):
    shoppers = {r["shopper_id"] for r in _rows(si.read_table(spark, sf001, "shoppers"))}
    cohort, campaign = ({r["shopper_id"] for r in _rows(si.sales_list(spark, sf001, k))} for k in ("COHORT", "CAMPAIGN"))
    hardware = {o["shopper_id"] for o in _valid(_rows(si.shopper_orders(spark, sf001)))
                if o["product_id"] in si.HARDWARE_PRODUCTS}
    expected = [(s, int(s in cohort), int(s in campaign), int(s in hardware)) for s in shoppers]
    assert_same_rows(rows_of_spark(si.cohort_membership_flags(spark, sf001)), expected, "cohort_membership_flags")


def test_merchant_master_keeps_one_row_per_decided_application(spark, sf001):
    master = si.merchant_master(spark, sf001)
    decided = merchant_jobs.decided_applications(spark, sf001).select("application_id").distinct().count()
    assert master.count() == master.select("merchant_id").distinct().count() == decided
    bare = merchant_jobs.merchant_master(spark, sf001)
    assert set(bare.columns) < set(master.columns)
    for col in ("tier_canopy", "domain_count", "product_ids", "pay_wallet", "ratio_bucket_code", "in_cohort"):
        assert col in master.columns
    joined = master.select("merchant_id", "shopper_id", "domain_count").join(
        si.shopper_commerce_totals(spark, sf001).select("shopper_id", "domain_count").withColumnRenamed(
            "domain_count", "expected"), "shopper_id", "left")
    assert joined.where(~joined["domain_count"].eqNullSafe(joined["expected"])).count() == 0
