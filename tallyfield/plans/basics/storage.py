"""Basic queries that read and write catalog tables, views and snapshots."""

from pyspark.sql import DataFrame, SparkSession

from tallyfield.operators.shaping import round_to_integers, union_with_label
from tallyfield.plans.modelling.entities import rebuild_entity
from tallyfield.schema import HEALTH_CARE, DEMOGRAPHIC, HEALTH, MEMBER
from tallyfield.shared import new_checkpoint_path
from tallyfield.sources.catalog import Warehouse, read_source
from tallyfield.sources.snapshots import new_run_folder, read_snapshot, write_snapshot
from tallyfield.sources.tables import Inputs, register_input_table, read_table


def table_scan(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read the health entity by its fully qualified, three-part table name."""
    table_name = register_input_table(
        Warehouse.fresh(spark).modelled, inputs, "health_status"
    )
    return read_source(spark, f"{spark.catalog.currentCatalog()}.{table_name}")


def query_source(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Read weight and height from the demographic entity, using a SQL query as the job source."""
    table_name = register_input_table(
        Warehouse.fresh(spark).modelled, inputs, "demographic"
    )
    return read_source(
        spark, f"SELECT seqno, _state, weight2, height3 FROM {table_name}"
    )


def create_namespace(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Create and populate the staging, modelled and reporting layers, and return each layer's row count."""
    staging, modelled, reporting = Warehouse.fresh(spark).open()
    interviews = spark.table(register_input_table(staging, inputs, "interviews"))
    members = modelled.create(
        MEMBER.name, round_to_integers(interviews.select(*MEMBER.columns)).distinct()
    )
    state_counts = reporting.create(
        "members_per_state", members.groupBy("_state").count()
    )
    layers = union_with_label(
        {"staging": interviews, "modelled": members, "reporting": state_counts}, "layer"
    )
    return layers.groupBy("layer").count().withColumnRenamed("count", "row_count")


def create_table_as(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Create a table from the key and year of every staged interview."""
    keys = read_table(spark, inputs, "interviews").select(
        "seqno", "_state", "survey_year"
    )
    return Warehouse.fresh(spark).modelled.create("interview_keys", keys)


def replace_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Create the tobacco table, then overwrite it with its distinct rows."""
    layer = Warehouse.fresh(spark).modelled
    tobacco = read_table(spark, inputs, "tobacco_use")
    layer.create("tobacco_use", tobacco)
    return layer.replace("tobacco_use", tobacco.distinct())


def drop_and_rebuild(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Create the health care table, drop it, and rebuild it from upstream with exact duplicates removed."""
    layer = Warehouse.fresh(spark).modelled
    care = read_table(spark, inputs, HEALTH_CARE.name)
    layer.create(HEALTH_CARE.name, care)
    return rebuild_entity(layer, care, HEALTH_CARE)


def create_view(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Publish a view of the member table's row and distinct respondent counts by state."""
    warehouse = Warehouse.fresh(spark)
    member_table = register_input_table(warehouse.modelled, inputs, MEMBER.name)
    query = f"SELECT _state, count(*) AS row_count, count(DISTINCT seqno) AS key_count FROM {member_table} GROUP BY _state"
    return warehouse.reporting.publish("members_per_state", query)


def typed_table_sink(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the staged health answers, which are doubles, to a table with the entity's declared integer schema."""
    health = read_table(spark, inputs, "interviews").select(*HEALTH.columns)
    return Warehouse.fresh(spark).modelled.replace(
        HEALTH.name, round_to_integers(health).to(HEALTH.schema)
    )


def audit_snapshot(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write the demographic entity as a text snapshot, and read the snapshot back."""
    snapshot_dir = new_run_folder(new_checkpoint_path(spark, "snapshots"))
    write_snapshot(read_table(spark, inputs, DEMOGRAPHIC.name), snapshot_dir)
    return read_snapshot(spark, snapshot_dir, DEMOGRAPHIC.schema)
