"""City keys ignore case, accents and spacing."""

from __future__ import annotations

from agora.plans.customers import normalized_city_counts
from tests.fixtures import frame


def test_spelling_variants_share_a_key(spark):
    # Made-up accounts with spelling variants of one city, and one blank city.
    cities = ["Vila Açu", " VILA ACU ", "vila  açu", "Vila Açu\r\n", "São Paulo", "   "]
    rows = [
        {"customer_id": i, "customer_unique_id": i, "customer_zip_code_prefix": "01000", "customer_city": c, "customer_state": "SP"}
        for i, c in enumerate(cities)
    ]
    rows.append(dict(rows[0]))
    got = {r.city_key: (r.account_count, r.spelling_count) for r in normalized_city_counts(frame(spark, "shop_customers", rows)).collect()}
    assert got == {"vila acu": (4, 4), "sao paulo": (1, 1)}
