"""Test that large groups are split into blocks without dropping rows or repeating comparisons."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from payops.llm.blocks import cogroup_by_block
from payops.llm.linking import (
    link_cliques,
    link_groups,
    assign_comparison_blocks,
    with_cliques,
)
from payops.llm.steps import working_steps


def test_each_block_receives_its_group_reference_rows_once(spark):
    members_df = spark.range(3000).selectExpr("id", "id % 3 AS kind", "700 AS blocks")
    reference_df = spark.createDataFrame(
        [(0, 700, 1), (0, 700, 2), (1, 700, 5)], ["kind", "blocks", "n"]
    )

    def sum_reference_values(block, reference_rows):
        return {
            "id": block["id"],
            "total": [sum(reference_rows["n"].to_pylist())] * len(block),
        }

    schema = pa.schema({"id": pa.int64(), "total": pa.int64()})
    actual = sorted(
        map(
            tuple,
            cogroup_by_block(
                members_df, reference_df, "kind", sum_reference_values, schema
            ).collect(),
        )
    )
    assert actual == [(i, (3, 5)[i % 3]) for i in range(3000) if i % 3 < 2]


def test_clique_is_counted_and_compared_only_with_rest_of_group(spark):
    items_df = spark.range(2000).selectExpr("id", "2L AS copies", "0 AS kind")
    row_weight = F.lit(1 / 50)

    def select_all_but_first_ten(block, sampled_rows):
        return 0, block["id"].to_numpy() >= 10

    def match_all_pairs(left, right):
        return np.ones((len(left), len(right)), bool)

    with working_steps(spark) as checkpoints:
        items_df = with_cliques(
            items_df, F.col("kind"), row_weight, select_all_but_first_ten, checkpoints
        )
        members_df = assign_comparison_blocks(items_df, ["kind"], row_weight)
        assert members_df.agg(F.sum("meets")).first()[0] == 1990 + 10 * 41
        links_df = link_groups(members_df, ["kind"], match_all_pairs).union(
            link_cliques(items_df)
        )
        link_counts = links_df.groupBy("id").agg(F.sum("links")).collect()
    assert dict(link_counts) == dict.fromkeys(range(2000), 2 * 1999)
