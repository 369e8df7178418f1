"""Tests for training set partitioning. Class sizes are inflated to simulate large tables."""

import pytest

from latecast.models.examples import ModelDataset
from latecast.models.space import FeatureSpace
from latecast.operators.encoding import OneHotEncoding
from latecast.operators.splits import StratifiedSplit
from latecast.sources.schemas import ITEM_KEY
from tests.support import frame

SCHEMA = "order_id string, order_item_id bigint, is_late int, km double, state string"


@pytest.mark.parametrize("train_rows, features", [(5_000_000, 120), (500_000, 1000)])
def test_partition_size_is_bounded_for_large_row_and_feature_counts(
    spark, train_rows, features
):
    items_df = frame(
        spark, SCHEMA, [("o", item_id, item_id % 2, 1.0, "0") for item_id in range(40)]
    )
    split = StratifiedSplit(
        ITEM_KEY,
        0,
        dict.fromkeys((0, 1), train_rows // 2),
        {},
        dict.fromkeys((0, 1), [0.0]),
    )
    space = FeatureSpace.for_trees(
        ["km"], OneHotEncoding({"state": [str(level) for level in range(features - 1)]})
    )
    vectors_df = (
        ModelDataset(split.assign(items_df), split, space).training_set().vectors
    )
    assert 4 * features * train_rows / vectors_df.rdd.getNumPartitions() <= 128 << 20
    assert vectors_df.count() == 40
