"""Quality reports against reference SQL, and the readiness gate."""

from __future__ import annotations

import pytest

from mercato.plans import quality
from tests.support import assert_same_rows, duck_for

CASES = [
    (quality.orders_completeness_query, quality.ORDERS_COMPLETENESS_SQL),
    (quality.products_completeness_query, quality.PRODUCTS_COMPLETENESS_SQL),
    (quality.source_readiness_query, quality.SOURCE_READINESS_SQL),
    (quality.status_spelling_audit_query, quality.STATUS_SPELLING_AUDIT_SQL),
    (quality.timestamp_text_audit_query, quality.TIMESTAMP_TEXT_AUDIT_SQL),
    (quality.payment_reconciliation_query, quality.PAYMENT_RECONCILIATION_SQL),
    (quality.referential_integrity_report_query, quality.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (quality.duplicate_key_report_query, quality.DUPLICATE_KEY_REPORT_SQL),
    (quality.null_profile_query, quality.NULL_PROFILE_SQL),
    (quality.orders_quarantine_query, quality.ORDERS_QUARANTINE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql)


def test_readiness_fails_on_missing_table(spark, sf001, tmp_path):
    with pytest.raises(quality.CheckFailed, match="nowhere"):
        quality.source_readiness(spark, sf001, ["shop_orders", "nowhere"])
