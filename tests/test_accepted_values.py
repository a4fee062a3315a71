"""Values outside the accepted sets are listed with their rows; missing ones are not."""

from __future__ import annotations

import fixtures as fx
from carbonledger.plans import jobs


def test_wrong_providers_and_categories(spark, tmp_path):
    """Made-up bill lines: a misspelled provider for two SKUs, and categories of the wrong case."""
    bills = fx.BILLS + [
        ("aws", "vm", "Compute", "grid", 1.0), ("aws", "disk", "Storage", "grid", 1.0), ("aws", "disk", "Storage", "other", 1.0),
        (None, "vm", "compute", "grid", 1.0), ("GCP", "vm", None, "grid", 1.0), ("Other", "vm", "Support", "grid", None),
    ]
    folder = fx.write_raw(fx.raw(spark, bills=bills), str(tmp_path / "data"))
    assert [tuple(r) for r in jobs.check_bill_provider_values(spark, folder).collect()] == [("aws", 2)]
    assert [tuple(r) for r in jobs.check_bill_category_values(spark, folder).collect()] == [("compute", 1)]
