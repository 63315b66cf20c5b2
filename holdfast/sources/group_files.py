"""Tables passed between pipeline stages as CSV with headers, partitioned by study group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nanvl, nullif
from pyspark.sql.types import StructType

from holdfast.errors import MissingInputError
from holdfast.sources.folders import Folder


def write_groups(df: DataFrame, folder: Folder) -> None:
    """Write CSV partitioned by study group, converting empty strings and NaN to null."""
    normalised_columns = {}
    for name, data_type in df.dtypes:
        if data_type == "string":
            normalised_columns[name] = nullif(name, lit(""))
        elif data_type == "double":
            normalised_columns[name] = nanvl(name, lit(None))
    folder.write_csv(df.withColumns(normalised_columns), by=["study_group"])


def read_groups(folder: Folder, schema: str) -> DataFrame:
    """Read all study groups, with columns in `schema` order."""
    parsed_schema = StructType.fromDDL(schema)
    return (
        folder.require("folder of study groups")
        .read_csv(parsed_schema)
        .select(parsed_schema.names)
    )


def read_group(
    folder: Folder,
    schema: str,
    group: str,
    columns: Sequence[str] = (),
    required: bool = True,
) -> DataFrame:
    """Read only one group's partition. A missing group raises if `required`, else gives no rows."""
    df = read_groups(folder, schema).where(col("study_group") == group)
    if required and df.isEmpty():
        raise MissingInputError(f"study group {group!r} is missing: {folder.path}")
    return df.select(*columns) if columns else df
