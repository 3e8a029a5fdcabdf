"""Tests for the shared relational, validation and session helpers, including skew handling."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when, xxhash64

from nightyield import session
from nightyield.operators import relational
from nightyield.operators.market import weighted_median
from nightyield.operators.relational import (
    first_per_key,
    lookup,
    salted_join,
    exclude_existing_keys,
    with_running_aggregates,
)
from nightyield.operators.validation import (
    conform_to_schema,
    profile_columns,
    require_columns,
    require_rows,
)
from tests.building import NAN, make_df, physical_plan, values

pytestmark = pytest.mark.usefixtures("spark")


def test_first_per_key_applies_group_limit_before_shuffle(spark):
    latest_df = first_per_key(
        spark.range(1000).select((col("id") % 2).alias("key"), "id"),
        ["key"],
        desc("id"),
    )
    assert values(latest_df) == [(0, 998), (1, 999)]
    pre_shuffle_plan = physical_plan(latest_df).split("Exchange")[1]
    assert "WindowGroupLimit" in pre_shuffle_plan and "Partial" in pre_shuffle_plan


def test_small_lookup_uses_broadcast_join(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    joined_df = spark.range(100).join(lookup(spark.range(3)), "id")
    assert len(joined_df.collect()) == 3
    assert "BroadcastHashJoin" in physical_plan(joined_df)


def test_large_lookup_uses_shuffle_join_and_splits_skewed_partition(
    spark, configure, monkeypatch
):
    monkeypatch.setattr(relational, "BROADCAST_ROWS", 10)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000)
    facts_df = spark.range(60_000, numPartitions=8).select(
        skewed_key.alias("key"), xxhash64("id").alias("x")
    )
    joined_df = facts_df.join(lookup(facts_df.groupBy("key").count()), "key")
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in physical_plan(joined_df) and "Broadcast" not in physical_plan(
        joined_df
    )


def test_exclude_existing_keys():
    assert values(
        exclude_existing_keys(
            make_df("k int", [(1,), (2,), (2,)]),
            make_df("k int", [(1,), (1,), (3,)]),
            "k",
        )
    ) == [(2,), (2,)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_across_blocks_match_python_reference(keys):
    rng = random.Random(1)
    rows = [
        (position, rng.choice(["hot", "hot", "cold", None]), rng.randint(-50, 50))
        for position in range(0, 900, 3)
    ]
    running_df = with_running_aggregates(
        make_df("at int, key string, x int", rows),
        keys,
        order=["at"],
        block=floor(col("at") / 20),
        aggregates={"total": (F.sum, col("x")), "lowest": (F.min, col("x"))},
        totals={"whole": "total"},
    )
    expected = []
    for position, key, _ in rows:
        group = [row for row in rows if not keys or row[1] == key]
        preceding = [x for other_position, _, x in group if other_position < position]
        expected.append(
            (
                position,
                sum(preceding) if preceding else None,
                min(preceding, default=None),
                sum(row[2] for row in group),
            )
        )
    assert values(running_df, "at", "total", "lowest", "whole") == expected


def test_weighted_median():
    rows = [
        ("odd", 1, 2),
        ("odd", 500, 3),
        ("even", -4, 1),
        ("even", 10, 1),
        ("even", 20, 2),
        (None, 7, 2),
    ]
    counts_df = make_df(
        "key string, x double, n bigint", [*rows, ("even", None, 9), ("none", None, 1)]
    )
    assert values(weighted_median(counts_df, ["key"], "x", "n")) == [
        (None, 7),
        ("even", 15),
        ("odd", 500),
    ]


def test_validators_raise_descriptive_errors():
    with pytest.raises(TypeError, match="got list"):
        require_columns([], ["a"], "things")
    with pytest.raises(ValueError, match="Missing columns in things: b, c$"):
        require_columns(make_df("A int", []), ["c", "a", "b"], "things")
    with pytest.raises(ValueError, match="No rows in things"):
        require_rows(make_df("a int", []), "things")


def test_conform_to_schema_casts_strings_and_nulls_non_finite_values():
    raw_df = make_df(
        "FLAG string, price double, other int", [("1.0", NAN, 5), ("junk", 2.5, 6)]
    )
    typed_df = conform_to_schema(
        raw_df, {"flag": "int", "price": "double"}, "things", optional={"day": "date"}
    )
    assert typed_df.dtypes == [("flag", "int"), ("price", "double"), ("day", "date")]
    assert values(typed_df) == [(None, 2.5, None), (1, None, None)]


def test_profile_counts_empty_strings_as_non_null_and_handles_empty_table():
    assert values(profile_columns(make_df("a string", [("",), (None,)]))) == [
        ("a", "string", 2, 1, 0.5)
    ]
    assert values(profile_columns(make_df("a bigint", []))) == [
        ("a", "bigint", 0, 0, None)
    ]


def test_stage_as_parquet_writes_to_session_shared_folder(spark):
    assert (
        session.stage_as_parquet(spark.range(3))
        .inputFiles()[0]
        .count(session.get_shared_folder(spark).removeprefix("file:"))
        == 1
    )


def test_checkpoint_survives_source_overwrite_without_caching_on_executors(
    spark, tmp_path
):
    spark.range(100).write.parquet(str(tmp_path / "source"))
    persisted_before = set(spark._jsc.getPersistentRDDs())
    checkpointed_df = session.checkpoint(
        spark.read.parquet(str(tmp_path / "source")).repartition(3)
    )
    assert set(spark._jsc.getPersistentRDDs()) <= persisted_before

    spark.range(0).write.parquet(str(tmp_path / "source"), mode="overwrite")
    assert checkpointed_df.count() == 100
    assert b"ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString()


def test_tune_session_preserves_explicit_settings(spark, configure):
    configure("spark.sql.files.openCostInBytes", "1m")
    spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
    session.tune_session(spark)
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "1m"
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"


def test_shared_folder_must_be_configured_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(spark)


def test_salted_join_distributes_hot_and_null_keys_without_losing_rows(
    spark, configure, monkeypatch
):
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 20)
    id_col = col("id")
    skewed_df = spark.range(3000).withColumn(
        "key", when(id_col % 3 == 0, 0).when(id_col % 3 == 1, id_col)
    )
    details_df = spark.range(0, 3000, 2).select(
        id_col.alias("key"), (-id_col).alias("detail")
    )
    joined_df = salted_join(skewed_df, details_df, ["key"], "left")
    assert values(joined_df) == values(skewed_df.join(details_df, "key", "left"))
    assert (
        max(
            size
            for _, size in values(
                joined_df.groupBy(spark_partition_id().alias("at")).count()
            )
        )
        < 700
    )
