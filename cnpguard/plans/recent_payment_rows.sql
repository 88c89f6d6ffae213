-- Payment rows of the recent snapshots, repeats kept.
SELECT merchant_id, txn_id, ts, amount, snap_date FROM payments WHERE snap_date >= DATE '2023-07-31'
