"""How the current row of each customer changed from run to run.

Every run offers a customer's row with the latest update date. It becomes the
current one unless the row held so far was updated later. The history keeps
the rows that became current; the others never decide anything later on, so
new runs can be merged into the kept rows alone, in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions.customer import PARTITION_COLUMN
from custlake.operators.merge import create_bucketed, merge_rows
from custlake.operators.ordering import latest_per_key
from custlake.sources.catalog import Lake

REPLACED = "replaced_in"


def current_versions(rows: DataFrame, key: str = "cod_cliente") -> DataFrame:
    """The rows that became current, with ``replaced_in``, the run that replaced each (NULL: still current).

    ``rows`` hold what any number of runs (anomesdia) saw, in the Silver
    columns. In one run, equal update dates are decided by the greatest row, column by column,
    with NULL lowest. A key's rows are reduced to one per run before they are put in order.
    """
    columns = [c for c in rows.columns if c not in (key, PARTITION_COLUMN, "dt_atualizacao", REPLACED)]
    order = [F.desc_nulls_last(c) for c in ("dt_atualizacao", *columns)]
    offered = latest_per_key(rows.drop(REPLACED), [key, PARTITION_COLUMN], order)
    runs = Window.partitionBy(key).orderBy(PARTITION_COLUMN)
    held = F.max("dt_atualizacao").over(runs.rowsBetween(Window.unboundedPreceding, -1))
    became = offered.withColumn("_held", held).filter("_held IS NULL OR dt_atualizacao >= _held").drop("_held")
    return became.withColumn(REPLACED, F.lead(PARTITION_COLUMN).over(runs))


def create_history(lake: Lake, table: str, schema: T.StructType, buckets: int | None = None) -> str:
    """A history table for rows of ``schema``, bucketed by customer."""
    fields = [*schema.fields, T.StructField(REPLACED, T.StringType())]
    return create_bucketed(lake, table, T.StructType(fields), buckets)


def merge_runs(lake: Lake, table: str, rows: DataFrame, key: str = "cod_cliente") -> None:
    """Merge the rows of one or more runs into a history table; rows without a key are left out."""
    keyed = rows.filter(F.col(key).isNotNull()).withColumn(REPLACED, F.lit(None).cast("string"))
    merge_rows(lake, table, keyed, key, lambda both: current_versions(both, key))
