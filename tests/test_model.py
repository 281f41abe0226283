"""The cancellation model learns a planted signal and scores held-out orders."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from retailkit.plans import model


def test_model_finds_planted_signal(spark):
    # Made-up orders: cash on delivery is usually cancelled, other methods rarely.
    rnd = random.Random(3)
    orders, customers = [], []
    for i in range(3000):
        method = rnd.choice(["COD", "CARD", "UPI", "WALLET"])
        cancelled = rnd.random() < (0.85 if method == "COD" else 0.05)
        orders.append((f"O{i}", f"C{i % 300}", float(rnd.randint(1, 5000)), method,
                       rnd.choice(["Pune", "Agra", None]), "CANCELLED" if cancelled else "COMPLETED",
                       None))
    orders.append(("O-open", "C1", 10.0, "CARD", "Pune", "PENDING", None))
    for c in range(300):
        customers.append((f"C{c}", rnd.choice(["MALE", "FEMALE"]), rnd.choice([25, 40, None]), "INDIA"))
    latest = spark.createDataFrame(
        orders, "order_id string, customer_id string, order_amount double, payment_method string, "
                "city string, status string, updated_at timestamp_ntz")
    dims = spark.createDataFrame(customers, "customer_id string, gender string, age int, country string")

    rows = model.training_rows(latest, dims)
    assert rows.count() == 3000  # the open order has no outcome yet
    scored = model.predictions(model.fit(rows), rows)
    probs = scored.select(F.min("cancel_probability"), F.max("cancel_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0
    result = model.holdout_accuracy(scored).first()
    assert result.orders > 400
    # Predicting from the payment method alone gives about 90% accuracy here.
    assert result.accuracy > 0.85
