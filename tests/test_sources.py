"""Test warehouse layers, their persisted definitions, and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from tallyfield import shared
from tallyfield.sources.catalog import Layer, read_source
from tallyfield.sources.files import HadoopFolder
from tallyfield.sources.tables import register_input_table
from tests.comparing import assert_same_rows
from tests.inputs import make_df, read_rows, write_table


def test_create_raises_if_table_exists(spark, warehouse):
    warehouse.modelled.create("numbers", spark.range(2))
    with pytest.raises(FileExistsError):
        warehouse.modelled.create("numbers", spark.range(3))
    assert warehouse.modelled.read("numbers").count() == 2
    warehouse.modelled.drop("numbers")
    assert warehouse.modelled.create("numbers", spark.range(3)).count() == 3


def test_layer_name_cannot_be_reused_for_another_location(spark, tmp_path):
    for _ in range(2):
        Layer(spark, "claimed", str(tmp_path / "first 100% é"))
    with pytest.raises(ValueError, match="claimed"):
        Layer(spark, "claimed", str(tmp_path / "second"))


@pytest.mark.parametrize("name", ["", "../elsewhere", "a.b", "two words"])
def test_replace_rejects_unsafe_table_names(spark, warehouse, name):
    with pytest.raises(ValueError):
        warehouse.modelled.replace(name, spark.range(1))


def test_read_source_accepts_table_name_or_query(spark, warehouse):
    warehouse.modelled.create("numbers", spark.range(3))
    name = warehouse.modelled.qualified("numbers")
    assert (
        read_source(spark, name).count()
        == read_source(spark, f"spark_catalog.{name}").count()
        == 3
    )
    assert_same_rows(read_source(spark, f"SELECT max(id) FROM {name}"), [(2,)])


def test_replacing_registered_input_table_preserves_source_files(
    spark, warehouse, tmp_path
):
    write_table(tmp_path, "survey_member", [(1, 48)])
    register_input_table(warehouse.modelled, str(tmp_path), "survey_member")
    assert warehouse.modelled.replace("survey_member", spark.range(3)).count() == 3
    assert read_rows(str(tmp_path), "survey_member") == [{"seqno": 1, "_state": 48}]


def test_failed_replace_leaves_table_and_views_unchanged(spark, warehouse):
    layer = warehouse.modelled
    layer.create("numbers", spark.range(1))
    layer.publish(
        "counted", f"SELECT count(*) AS row_count FROM {layer.qualified('numbers')}"
    )
    for num_rows in (2, 3, 4):
        layer.stamp("numbers", "earlier input")
        with pytest.raises(Exception, match="stopped"):
            layer.replace(
                "numbers",
                spark.range(num_rows).filter(
                    assert_true(col("id") != 1, "stopped").isNull()
                ),
            )
        assert_same_rows(layer.read("counted"), [(num_rows - 1,)])
        assert layer.is_stamped("numbers", "earlier input")
        layer.replace("numbers", spark.range(num_rows))
        assert_same_rows(layer.read("counted"), [(num_rows,)])
        assert not layer.is_stamped("numbers", "earlier input")


def test_failed_swap_preserves_existing_rows(spark, warehouse):
    layer = warehouse.modelled
    layer.create("numbers", spark.range(3))
    for failing_id in (1, 2, 3):
        with pytest.raises(Exception, match="stopped"):
            layer.swap(
                "numbers",
                layer.read("numbers").filter(
                    assert_true(col("id") != failing_id, "stopped").isNull()
                ),
            )
        assert layer.read("numbers").count() == 3
        layer.swap("numbers", layer.read("numbers").withColumn("id", col("id") + 1))
    assert_same_rows(layer.read("numbers"), [(3,), (4,), (5,)])


def test_layer_is_restored_from_storage_after_catalog_loss(spark, tmp_path):
    layer = Layer(spark, "restored", str(tmp_path / "a layer"))
    for num_rows in (1, 5):
        layer.replace("replaced", spark.range(num_rows))
    layer.replace("swapped", spark.range(1))
    layer.swap("swapped", spark.range(2))
    layer.stamp("swapped", "years [2011], 'quoted'")
    layer.replace("dropped", spark.range(1))
    layer.publish("orphaned", "SELECT * FROM restored.dropped")
    layer.drop("dropped")
    layer.declare("yearly", StructType.fromDDL("v long, year long"), ["year"])
    layer.replace_partitions(
        "yearly", make_df(spark, "v long, year long", [(1, 2011), (2, 2012)])
    )
    layer.publish("late", "SELECT * FROM restored.yearly WHERE year > 2011")
    for name in ("late", "orphaned"):
        spark.sql(f"DROP VIEW restored.{name}")
    spark.sql("DROP DATABASE restored CASCADE")

    layer = Layer(spark, "restored", str(tmp_path / "a layer"))
    assert layer.read("swapped").count() == 2
    assert layer.read("replaced").count() == 5
    assert layer.is_stamped("swapped", "years [2011], 'quoted'")
    assert not layer.has("dropped") and not layer.has("orphaned")
    assert layer.read("late").dtypes == [("v", "bigint"), ("year", "bigint")]
    assert_same_rows(layer.read("late"), [(2, 2012)])


@pytest.mark.parametrize("written", [0, 40, -2])
def test_partial_definition_write_preserves_existing_rows(
    spark, tmp_path, monkeypatch, written
):
    name = f"torn_{abs(written)}"
    write_text = HadoopFolder.write_text
    layer = Layer(spark, name, str(tmp_path))
    layer.create("numbers", spark.range(1))
    layer.swap("numbers", spark.range(2))

    def write_part_and_fail(folder, file, text):
        write_text(folder, file, text[:written])
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(HadoopFolder, "write_text", write_part_and_fail)
        layer.swap("numbers", spark.range(3))
    spark.sql(f"DROP DATABASE {name} CASCADE")
    assert Layer(spark, name, str(tmp_path)).read("numbers").count() == 2


def test_replace_is_atomic_or_completed_on_layer_reopen(spark, tmp_path, monkeypatch):
    def fail(layer, table):
        raise OSError("stopped")

    layer = Layer(spark, "switched", str(tmp_path))
    layer.create("numbers", spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(Layer, "_promote", fail)
        assert layer.replace("numbers", spark.range(2)).count() == 2
        with pytest.raises(OSError):
            layer.replace("numbers", spark.range(3).withColumn("added", lit(1)))
    assert Layer(spark, "switched", str(tmp_path)).read("numbers").count() == 3


def test_checkpoints_are_written_to_configured_directory(spark):
    shared.checkpoint(spark.range(3))
    assert any(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_exit_handler_deletes_only_its_own_temporary_table(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    exit_handlers = []
    retained_df = shared.stored(spark.range(3), "lasting")
    monkeypatch.setattr(shared.atexit, "register", exit_handlers.append)
    assert shared.stored(spark.range(3), "passing").count() == 3
    for handler in exit_handlers:
        handler()
    assert not any(checkpoint_dir.glob("passing-*")) and retained_df.count() == 3
