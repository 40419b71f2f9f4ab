"""Test link counts and components against brute force, with broadcast joins disabled to mimic a large corpus."""

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import find_components
from tests.support import NO_BROADCAST
from tillhouse.llm.links import LINK_STATS_SCHEMA, summarize_links
from tillhouse.session import session_settings
from tillhouse.sources.scratch import intermediates
from tillhouse.sources.tables import create_local_dataframe


def test_salted_join_preserves_giant_component(spark):
    edges = [(node, 2) for node in range(10, 2000)] + [(2, 1), (7, 5), (7, 6)]
    degrees = Counter(node for edge in edges for node in edge)
    link_stats = [
        row
        for node, lower_node in edges
        for row in [(node, 1, lower_node), (lower_node, 1, lower_node)]
    ]
    id_col = F.col("id")
    nodes_df = spark.range(2000).withColumns(
        {"node": id_col, "fingerprint": id_col, "first": id_col, "copies": F.lit(1)}
    )
    with session_settings(spark, NO_BROADCAST), intermediates(spark) as checkpoint:
        summary_df = summarize_links(
            nodes_df,
            create_local_dataframe(spark, link_stats, LINK_STATS_SCHEMA),
            checkpoint,
        )
        actual = {
            row.fingerprint: (row.n_links, row.leader) for row in summary_df.collect()
        }
    assert actual == {
        node: (degrees[node], min(component))
        for node, component in find_components(range(2000), edges).items()
    }
