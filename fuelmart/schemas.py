"""Column names, table schemas and the two grains at which prices are stored."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

WEEK = "data_inicial"
WEEK_END = "data_final"
REGION = "regiao"
STATE = "estado"
AREA = "area_id"
PRODUCT = "produto"
STATIONS = "num_postos"
UNIT = "unidade_medida"
PRICE = "preco_medio_revenda"
WHOLESALE = "preco_medio_distribuicao"
MARGIN = "margem_media_revenda"
SPREAD = "desvio_padrao_revenda"
NOTE = "observacao"

ISSUE = "issue_date"
ROW_ID = "row_id"
WORKBOOK = "workbook_id"
RECEIVED = "received_at"
SHEET_ROW = "sheet_row"
EXTRA_CELLS = "extra_cells"
BATCH_DATE = "batch_date"

WATERMARK = "ultima_data_carregada"
WATERMARK_UPDATED_AT = "atualizado_em"

DAY = "data"
YEAR = "ano"
MONTH = "mes"
WEEK_NUMBER = "semana"
QUARTER = "trimestre"
WEEKDAY = "dia_semana"

SERIES = (STATE, AREA, PRODUCT)
KEY = (WEEK, *SERIES)
FEED_ORDER = (ISSUE, ROW_ID)

MONEY = DecimalType(38, 9)

# Maps each column name to its header in the published spreadsheet.
HEADERS = {
    WEEK: "DATA INICIAL",
    WEEK_END: "DATA FINAL",
    REGION: "REGIÃO",
    STATE: "ESTADO",
    PRODUCT: "PRODUTO",
    STATIONS: "NÚMERO DE POSTOS PESQUISADOS",
    UNIT: "UNIDADE DE MEDIDA",
    PRICE: "PREÇO MÉDIO REVENDA",
    WHOLESALE: "PREÇO MÉDIO DISTRIBUIÇÃO",
    MARGIN: "MARGEM MÉDIA REVENDA",
}


def build_schema(column_types: dict[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def _without_area(column_types: dict[str, DataType]) -> dict[str, DataType]:
    return {name: data_type for name, data_type in column_types.items() if name != AREA}


_SOURCE_TYPES = {
    WEEK: TimestampNTZType(),
    WEEK_END: TimestampNTZType(),
    REGION: StringType(),
    STATE: StringType(),
    AREA: LongType(),
    PRODUCT: StringType(),
    STATIONS: LongType(),
    UNIT: StringType(),
    PRICE: DoubleType(),
    WHOLESALE: StringType(),
    MARGIN: StringType(),
}
_STAGING_TYPES = _SOURCE_TYPES | {
    WEEK: DateType(),
    WEEK_END: DateType(),
    WHOLESALE: MONEY,
    MARGIN: MONEY,
}

FEED_SCHEMA = build_schema(
    {ROW_ID: LongType(), ISSUE: DateType()}
    | _SOURCE_TYPES
    | {SPREAD: DoubleType(), NOTE: StringType()}
)
STAGING_SCHEMA = build_schema(_STAGING_TYPES)
SHEET_SCHEMA = build_schema(_without_area(_SOURCE_TYPES))
REQUIRED_SCHEMA = build_schema(
    {name: _SOURCE_TYPES[name] for name in (WEEK, STATE, PRODUCT, UNIT, PRICE)}
)
CONTROL_SCHEMA = build_schema(
    {WATERMARK: DateType(), WATERMARK_UPDATED_AT: TimestampType()}
)
CALENDAR_SCHEMA = build_schema(
    {
        DAY: DateType(),
        YEAR: LongType(),
        MONTH: LongType(),
        WEEK_NUMBER: LongType(),
        QUARTER: LongType(),
        WEEKDAY: StringType(),
    }
)
LEDGER_SCHEMA = build_schema(
    {
        WORKBOOK: LongType(),
        "file_name": StringType(),
        "outcome": StringType(),
        "n_loaded": LongType(),
        "last_week": DateType(),
    }
)
REJECTION_SCHEMA = build_schema(
    {
        ISSUE: DateType(),
        "n_rows": LongType(),
        "content_hash": StringType(),
        "mark_before": DateType(),
    }
)


@dataclass(frozen=True)
class Grain:
    """Schemas, key columns and deduplication order for one level of granularity.

    Deduplication keeps the raw row with the latest start timestamp for each key, using the
    `arrival` columns as tie-breakers.
    """

    raw: StructType
    staging: StructType
    keys: tuple[str, ...]
    arrival: tuple[str, ...]


# Area is the first key column because Spark sorts fastest on a high-cardinality leading column.
AREA_GRAIN = Grain(
    raw=FEED_SCHEMA,
    staging=STAGING_SCHEMA,
    keys=(AREA, WEEK, STATE, PRODUCT),
    arrival=FEED_ORDER,
)
STATE_GRAIN = Grain(
    raw=build_schema(
        {WORKBOOK: LongType(), RECEIVED: TimestampNTZType(), SHEET_ROW: LongType()}
        | _without_area(_SOURCE_TYPES)
        | {EXTRA_CELLS: MapType(StringType(), StringType())}
    ),
    staging=build_schema(_without_area(_STAGING_TYPES)),
    keys=(WEEK, STATE, PRODUCT),
    arrival=(RECEIVED, WORKBOOK, SHEET_ROW),
)
