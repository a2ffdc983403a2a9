"""Jobs that depend on which zones border the toll area, against SQL that is given those zones."""

import pytest

from tests.oracle import assert_same, duck
from tollgauge.plans import geo, policy


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_border_jobs_match_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ids = sorted(r.location_id for r in geo.bordering_zones(spark, data_dir).collect())
    border = f"({', '.join(map(str, ids))})"
    assert_same(policy.border_avoidance(spark, data_dir), duck(data_dir, policy.BORDER_AVOIDANCE_SQL.format(border=border)))
    assert_same(policy.policy_revenue_estimate(spark, data_dir), duck(data_dir, policy.POLICY_REVENUE_ESTIMATE_SQL.format(border=border)))
