"""Learned models: held-out accuracy of low-rank factors, and recommendation properties."""

import numpy as np
from pyspark.sql import functions as F

from tally.plans.models import low_rank_factors, recommend_products, reconstruct


def test_low_rank_factors_predict_held_out_cells(spark):
    rng = np.random.default_rng(11)
    u, w = rng.normal(size=(60, 3)), rng.normal(size=(80, 3))
    full = u @ w.T
    cells = [(i, k, float(full[i, k])) for i in range(60) for k in range(80)]
    rng.shuffle(cells)
    cut = int(len(cells) * 0.8)
    train = spark.createDataFrame(cells[:cut], "row int, col int, v double")
    test = spark.createDataFrame(cells[cut:], "row int, col int, v double")
    factors = low_rank_factors(train, rank=10)
    err = reconstruct(factors, test).agg(
        F.sqrt(F.avg((F.col("v") - F.col("estimate")) ** 2)).alias("rmse"),
        F.sqrt(F.avg(F.col("v") ** 2)).alias("rms")).first()
    assert err.rmse < 0.25 * err.rms


def test_recommendations_rank_the_held_out_product_first(spark):
    # Two made-up customer groups with disjoint product ranges; each customer misses one
    # product of its group, which the model should rank first.
    rows, held_out = [], {}
    for group, products in (("g1", [f"A{i}" for i in range(8)]), ("g2", [f"B{i}" for i in range(8)])):
        for c in range(12):
            customer = f"{group}-c{c}"
            held_out[customer] = products[c % 8]
            for p_i, p in enumerate(products):
                if p_i != c % 8:
                    rows.append((customer, p, 1 + (c + p_i) % 3))
    records = spark.createDataFrame(rows, "customer_id string, product_id string, quantity int")
    recs = recommend_products(records, k=3).collect()
    bought = {(c, p) for c, p, _ in rows}
    assert all((r.customer_id, r.product_id) not in bought for r in recs)
    by_customer = {}
    for r in recs:
        by_customer.setdefault(r.customer_id, []).append((r.rank, r.score, r.product_id))
    assert set(by_customer) == set(held_out)  # every customer is served
    hits = 0
    for customer, ranked in by_customer.items():
        ranked.sort()
        assert [rank for rank, _, _ in ranked] == list(range(1, len(ranked) + 1))
        assert all(a[1] >= b[1] for a, b in zip(ranked, ranked[1:]))
        hits += ranked[0][2] == held_out[customer]
    assert hits >= 0.9 * len(held_out)
