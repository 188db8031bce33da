"""Run corpus pipeline stages in sequence, materializing the output of each stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lossbook.llm.queries import read_table
from lossbook.operators.grids import create_literal_df
from lossbook.sources.tables import Warehouse
from lossbook.storage import ScratchFolder, SharedPath

# A stage name and a transform that takes the session, the current documents and the input folder.
Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_PLAN = "_plan"


def run_stages(spark: SparkSession, stages: Sequence[Stage], folder: str) -> DataFrame:
    """Apply the stages to the folder's ``documents``, keeping at most two results at a time."""
    docs = read_table(spark, folder, "documents")
    previous_scratch = None
    for _, stage in stages:
        scratch = ScratchFolder(spark)
        docs = scratch.hold(stage(spark, docs, folder))
        if previous_scratch is not None:
            previous_scratch.discard()
        previous_scratch = scratch
    return docs


def resume_stages(
    warehouse: Warehouse, stages: Sequence[Stage], folder: str
) -> DataFrame:
    """Apply the stages, saving each result as a table named after it and skipping completed ones.

    Tables are written atomically, so an interrupted run loses only the stage in progress. The
    input must not change between runs. Raises ``ValueError`` if the warehouse was initialized
    with a different input folder or different stages.
    """
    spark = warehouse.spark
    plan_path = warehouse.location / _PLAN
    plan = "\n".join(
        [SharedPath(spark, folder).qualified(), *(name for name, _ in stages)]
    )
    docs = read_table(spark, folder, "documents")
    if not plan_path.exists():
        plan_path.create_text(plan)
    elif plan_path.read_text() != plan:
        raise ValueError(
            f"{warehouse.location.uri} holds a run of another input or other stages"
        )
    for name, stage in stages:
        table = warehouse[name]
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, folder))
        )
    return docs


def get_stage_row_counts(
    warehouse: Warehouse, stages: Sequence[Stage], folder: str
) -> DataFrame:
    """Return ``rows_in`` and ``rows_out`` for each ``stage`` completed by ``resume_stages``."""
    names = [name for name, _ in stages if warehouse[name].exists()]
    tables = [
        read_table(warehouse.spark, folder, "documents"),
        *warehouse.require(names).values(),
    ]
    counts = [df.count() for df in tables]
    records = (
        {
            "step": step,
            "stage": name,
            "rows_in": counts[step - 1],
            "rows_out": counts[step],
        }
        for step, name in enumerate(names, 1)
    )
    schema = "step int, stage string, rows_in bigint, rows_out bigint"
    return create_literal_df(warehouse.spark, records, schema)
