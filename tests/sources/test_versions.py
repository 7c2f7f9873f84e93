"""Tests for versioned tables under retries, failed writes and compaction."""

import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from reviewdesk.sources.incremental import AppendTable, KeyedTable
from reviewdesk.sources.versions import VersionedFolder, read_published
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key string, amount bigint"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("amount").alias("amount"))


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedFolder(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        read_published(spark, tmp_path)
    table.publish(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.publish(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert_same_rows(collect_rows(read_published(spark, tmp_path)), [(0,), (1,)])
    table.publish(spark.range(5, 6))
    assert collect_rows(read_published(spark, tmp_path)) == [(5,)]


def test_upserts_and_deletes_match_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(6)
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_folders=2)
    assert collect_rows(table.read()) == []
    expected = {}
    for version in range(7):
        updates = {
            key: [version] * rng.randint(1, 2) for key in rng.sample("abcdef", 2)
        }
        deleted_keys = rng.sample("abcdef", 2)
        table.upsert(
            spark.createDataFrame(
                [(key, n) for key in updates for n in updates[key]], SCHEMA
            ),
            withdraw=spark.createDataFrame(
                [(key,) for key in deleted_keys], "key string"
            ),
        )
        expected = {
            key: expected[key] for key in expected if key not in deleted_keys
        } | updates
        assert_same_rows(
            collect_rows(table.read()), [(k, n) for k in expected for n in expected[k]]
        )

    referenced_files = {*table.read().inputFiles(), *table.read(before=6).inputFiles()}
    superseded_dirs = {Path(folder).name for folder in table.superseded_folders()}
    assert superseded_dirs and not superseded_dirs & {
        Path(file).parent.name for file in referenced_files
    }


@pytest.mark.parametrize("max_folders", [1, 20])
def test_merge_is_idempotent_per_version(spark, tmp_path, max_folders):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], max_folders)
    table.merge(spark.createDataFrame([("a", 1), ("b", 1)], SCHEMA), add_up, version=0)
    for _ in range(2):
        changed_df = table.merge(
            spark.createDataFrame([("a", 10)], SCHEMA), add_up, version=1
        )
    assert collect_rows(changed_df) == [("a", 11)]
    assert_same_rows(collect_rows(table.read()), [("a", 11), ("b", 1)])


def test_append_table_stores_each_batch_once_and_compacts_folders(spark, tmp_path):
    table = AppendTable(spark, tmp_path, "id bigint", ["id"], max_folders=2)
    for version in (0, 1, 2, 2, 3, 4, 5, 5):
        table.append(spark.range(version, version + 1, numPartitions=1), version)
    assert_same_rows(collect_rows(table.read()), [(number,) for number in range(6)])
    assert_same_rows(collect_rows(table.read(before=2)), [(0,), (1,)])
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2
