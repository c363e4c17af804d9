"""Connected components of long chains."""

from __future__ import annotations

from mercato.operators.graph import connected_components


def test_chain_of_a_thousand_nodes(spark):
    nodes = spark.range(1000).selectExpr("(id * 389) % 1000 as node")
    links = spark.range(1000).selectExpr("(id * 389) % 1000 as node", "explode(array(id, id + 1)) as link")
    out = connected_components(nodes, links)
    assert out.count() == 1000 and out.where("component != 0").count() == 0
