"""Friendship-graph jobs: components, group members and the size distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.operators.graph import connected_components
from adtrail.plans.common import materialize
from adtrail.sources.tables import read_table


def _graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    users = read_table(spark, data_dir, "social_users").select("user_id", "name", "age")
    links = read_table(spark, data_dir, "social_links").select("src", "dst")
    return users, links


def social_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, component) for every user and every id a link names."""
    users, links = _graph(spark, data_dir)
    return connected_components(links, users.select(F.col("user_id").alias("id")))


def friend_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per component with declared users: their (user_id, name, age) in user_id order."""
    users, links = _graph(spark, data_dir)
    comps = connected_components(links, users.select(F.col("user_id").alias("id")))
    members = users.join(comps.withColumnRenamed("id", "user_id").hint("merge"), "user_id")
    return members.groupBy("component").agg(
        F.sort_array(F.collect_list(F.struct("user_id", "name", "age"))).alias("members"))


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many components have each size (ids named only by links included)."""
    comps = materialize(spark, social_connected_components(spark, data_dir))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Smallest-label propagation: a label only moves to larger nodes, so the component's
# smallest id reaches every node and the recursion ends once no smaller label is new.
_COMPONENTS = """
WITH RECURSIVE e AS (SELECT src AS a, dst AS b FROM social_links UNION SELECT dst, src FROM social_links),
nodes AS (SELECT user_id AS id FROM social_users UNION SELECT src FROM social_links UNION SELECT dst FROM social_links),
reach(id, r) AS (
  SELECT id, id FROM nodes
  UNION
  SELECT e.b, reach.r FROM reach JOIN e ON e.a = reach.id WHERE reach.r < e.b),
comps AS (SELECT id, min(r) AS component FROM reach GROUP BY id)
"""

SOCIAL_CONNECTED_COMPONENTS_SQL = _COMPONENTS + "SELECT id, component FROM comps"

FRIEND_GROUPS_SQL = _COMPONENTS + """
SELECT component, list({'user_id': user_id, 'name': name, 'age': age} ORDER BY user_id) AS members
FROM social_users JOIN comps ON comps.id = social_users.user_id GROUP BY component
"""

COMPONENT_SIZE_DISTRIBUTION_SQL = _COMPONENTS + """
SELECT size, count(*) AS components FROM (SELECT component, count(*) AS size FROM comps GROUP BY component)
GROUP BY size
"""
