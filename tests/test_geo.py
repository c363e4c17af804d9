"""Geography marts against reference SQL."""

from __future__ import annotations

import pytest

from mercato.plans import geo
from tests.support import assert_same_rows, duck_for

CASES = [
    (geo.zip_centroids_query, geo.ZIP_CENTROIDS_SQL),
    (geo.state_flow_matrix_query, geo.STATE_FLOW_MATRIX_SQL),
    (geo.customer_seller_distance_query, geo.CUSTOMER_SELLER_DISTANCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), duck_for(path), sql, places=4)
