"""Monitoring counts equal the distinct chargebacks."""

from cnpguard.plans import label_jobs


def test_approx_chargeback_counts_are_exact(spark, sf001):
    exact = {r["merchant_id"]: (r["cb_amount"], r["cb_count"])
             for r in label_jobs.merchant_chargeback_totals(spark, sf001).collect()}
    approx = {r["merchant_id"]: (r["cb_amount"], r["cb_count_approx"])
              for r in label_jobs.approx_chargeback_totals(spark, sf001).collect()}
    assert approx == exact
