"""Schema inference for spreadsheets whose columns are not known in advance."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from fuelmart.schemas import SHEET_ROW, WORKBOOK, build_schema
from fuelmart.sources.workbooks import (
    cast_cell,
    cell_number,
    get_cell,
    is_data_row,
    typed_columns,
)
from fuelmart.sources.xlsx import BOOLEAN, DATE

MISMATCHED_CELLS = "misfit_cells"
MAX_SHEET_COLUMNS = 16_384


def parse_with_inferred_schema(sheets_df: DataFrame) -> DataFrame:
    """Parse the data rows of all files, with one column per distinct header.

    A stray dash should neither turn a price column into strings nor be silently dropped. Cells
    that cannot be cast to their column's type become null and are kept as JSON in `misfit_cells`.
    """
    schema, headers = infer_schema(sheets_df)
    entries = []
    for field in schema:
        cell = get_cell(headers[field.name])
        entries += [
            F.lit(field.name),
            F.when(cast_cell(cell, field.dataType).isNull(), cell["text"]),
        ]
    mismatch_map = F.create_map(*entries).cast("map<string,string>")
    mismatch_json = F.to_json(
        F.map_filter(mismatch_map, lambda _, text: text.isNotNull())
    )
    return sheets_df.filter(is_data_row()).select(
        WORKBOOK,
        SHEET_ROW,
        *typed_columns(schema, headers),
        F.nullif(mismatch_json, F.lit("{}")).alias(MISMATCHED_CELLS),
    )


def infer_schema(sheets_df: DataFrame) -> tuple[StructType, dict[str, str]]:
    """Infer one column per header, in sheet order, using the majority cell type across all files.

    Returns the schema and a mapping of column names to headers. Spark column names are
    case-insensitive, so a name that collides with an earlier one gets underscores appended.
    """
    kind = F.col("cell.kind")
    number = cell_number(F.col("cell"))
    cells_df = sheets_df.select(F.explode("cells").alias("header", "cell"))
    headers_df = sheets_df.select(F.explode("headers").alias("header", "position"))
    column_stats = (
        cells_df.unionByName(headers_df, allowMissingColumns=True)
        .groupBy("header")
        .agg(
            F.avg(F.coalesce("position", "cell.position")).alias("position"),
            F.count(kind).alias("n_cells"),
            F.count_if(kind == DATE).alias("n_dates"),
            F.count_if(kind == BOOLEAN).alias("n_booleans"),
            F.count(number).alias("n_numbers"),
            F.bool_and(number.eqNullSafe(number.try_cast("long"))).alias("all_whole"),
        )
        .orderBy("position", "header")
        .take(MAX_SHEET_COLUMNS + 1)
    )
    if len(column_stats) > MAX_SHEET_COLUMNS:
        raise ValueError(
            "the files have more distinct headers than a sheet has columns"
        )
    types = {}
    headers = {}
    used_names = {WORKBOOK, SHEET_ROW, MISMATCHED_CELLS}
    for stats in column_stats:
        name = stats.header
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        types[name], headers[name] = _majority_type(stats), stats.header
    return build_schema(types), headers


def _majority_type(stats: Row) -> DataType:
    threshold = stats.n_cells / 2
    if stats.n_dates > threshold:
        return TimestampNTZType()
    if stats.n_numbers > threshold:
        return LongType() if stats.all_whole else DoubleType()
    return BooleanType() if stats.n_booleans > threshold else StringType()
