from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from devigil.storage.scratch import (
    materialize,
    materialize_with_cleanup,
    materialized,
    create_scratch_folder,
)
from devigil.storage.table import ConcurrentWriteError
from devigil.storage.warehouse import Warehouse
from tests.support import to_multiset, make_df


def make_int_df(spark, *values):
    return make_df(spark, "n int", *[(value,) for value in values]).coalesce(1)


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(make_int_df(spark, 1))
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("n + 1 AS n"))
    table.append(make_int_df(spark, 3))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        to_multiset([(1,)]),
        to_multiset([(2,), (3,)]),
    )


def test_failed_write_preserves_existing_data(spark, table):
    table.replace(make_int_df(spark, 1))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            spark.range(0, 4, numPartitions=4).selectExpr(
                "if(id < 3, id, raise_error('lost')) AS n"
            )
        )
    assert to_multiset(table.read()) == to_multiset([(1,)])


def test_rewrite_replaces_only_affected_files(spark, table):
    for value in (1, 2, 3):
        table.append(make_int_df(spark, value))
    files_before = set(table.read().inputFiles())
    table.rewrite(lambda df: df.where("n = 2"), lambda df: df.selectExpr("n * 10 AS n"))
    assert to_multiset(table.read()) == to_multiset([(1,), (20,), (3,)])
    assert len(files_before & set(table.read().inputFiles())) == 2


@pytest.mark.parametrize("name", ["plain", "with space", "100%25", "é+ü"])
def test_rewrite_does_not_modify_external_files(spark, table, tmp_path, name):
    source_path = str(tmp_path / name)
    spark.range(0, 3, numPartitions=3).write.parquet(source_path)
    table.adopt([source_path])
    table.rewrite(lambda df: df.where("id = 1"), lambda df: df.limit(0))
    assert to_multiset(table.read()) == to_multiset([(0,), (2,)])
    assert spark.read.parquet(source_path).count() == 3


def test_writes_preserve_partition_column(spark, table, tmp_path):
    rows = [("a", 1), ("a", 2), ("b/c d", 3), (None, 4), ("007", 5)]
    make_df(spark, "code string, n int", *rows).write.partitionBy("code").parquet(
        str(tmp_path / "source")
    )
    table.adopt([str(tmp_path / "source")], make_df(spark, "code string, n int").schema)
    table.rewrite(lambda df: df.where("n IN (1, 3)"), lambda df: df.where("n != 1"))
    table.append(make_df(spark, "code string, n int", ("e", 6)))
    assert to_multiset(table.read()) == to_multiset([*rows[1:], ("e", 6)])


def test_warehouse_can_be_moved(spark, warehouse, tmp_path):
    warehouse.store("kept", make_int_df(spark, 1))
    Path(warehouse.root).rename(tmp_path / "moved")
    assert to_multiset(
        Warehouse(spark, str(tmp_path / "moved")).read("kept")
    ) == to_multiset([(1,)])


def test_detects_concurrent_write(spark, table):
    def simulate_concurrent_write(df):
        table.replace(make_int_df(spark, 9))
        return df

    table.replace(make_int_df(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        table.rewrite(lambda df: df, simulate_concurrent_write)
    assert to_multiset(table.read()) == to_multiset([(9,)])


def test_append_may_add_and_widen_columns_but_not_drop_them(spark, table):
    table.replace(make_int_df(spark, 1))
    table.append(make_df(spark, "n bigint, note string", (2**40, "x")))
    assert to_multiset(table.read()) == to_multiset([(1, None), (2**40, "x")])
    with pytest.raises(ValueError, match="note"):
        table.append(make_int_df(spark, 3))


def test_missing_table_and_unsafe_name_raise(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("absent")
    with pytest.raises(ValueError):
        warehouse.table("../outside")


def test_table_replaces_view_with_same_name(spark, warehouse):
    warehouse.create_view("either", make_int_df(spark, 1))
    assert warehouse.is_view("either") and to_multiset(
        spark.table("either")
    ) == to_multiset([(1,)])
    warehouse.store("either", make_int_df(spark, 2))
    assert not warehouse.is_view("either") and to_multiset(
        warehouse.read("either")
    ) == to_multiset([(2,)])


def test_store_each_also_creates_empty_tables(spark, warehouse):
    df = make_int_df(spark, 1, 2).withColumn("kind", lit("a"))
    warehouse.store_each(df, ["kind"], {"of_a": {"kind": "a"}, "of_b": {"kind": "b"}})
    assert (warehouse.read("of_a").count(), warehouse.read("of_b").count()) == (2, 0)
    assert warehouse.read("of_b").columns == ["n"]


def test_materialized_writes_to_checkpoint_dir_and_cleans_up(spark):
    with materialized(make_int_df(spark, 1)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_paths = []

    def build_doubled_df():
        intermediate_df = materialize(make_int_df(spark, 1))
        intermediate_paths.append(
            Path(intermediate_df.inputFiles()[0].removeprefix("file://"))
        )
        return intermediate_df.selectExpr("2 * n AS n")

    assert (
        to_multiset(materialize_with_cleanup(build_doubled_df)) == to_multiset([(2,)])
        and not intermediate_paths[0].exists()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)
