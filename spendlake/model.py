"""Names and schemas shared by all layers: source columns, measures, dimensions and tables."""

from dataclasses import dataclass

PERIOD_TEXT = "ano_e_mes_do_lancamento"

# The classifications of a budget line, in file order. Each has a code and a name column.
CLASSIFICATIONS = (
    "orgao_superior",
    "orgao_subordinado",
    "unidade_gestora",
    "gestao",
    "unidade_orcamentaria",
    "funcao",
    "subfuncao",
    "programa_orcamentario",
    "acao",
    "categoria_economica",
)

# The three spending stages, followed by the three measures of debt carried over from prior years.
COMMITTED = "vl_empenhado_r"
LIQUIDATED = "vl_liquidado_r"
PAID = "vl_pago_r"
DEBT_LISTED = "vl_restos_a_pagar_inscritos_r"
DEBT_CANCELLED = "vl_restos_a_pagar_cancelado_r"
DEBT_SETTLED = "vl_restos_a_pagar_pagos_r"
MEASURES = (COMMITTED, LIQUIDATED, PAID, DEBT_LISTED, DEBT_CANCELLED, DEBT_SETTLED)

RAW_CODE_COLUMNS = tuple(f"codigo_{name}" for name in CLASSIFICATIONS)
RAW_MONEY_COLUMNS = tuple(
    "valor_" + measure.removeprefix("vl_") for measure in MEASURES
)
SOURCE_COLUMNS = (
    PERIOD_TEXT,
    *(f"{prefix}_{name}" for name in CLASSIFICATIONS for prefix in ("codigo", "nome")),
    *RAW_MONEY_COLUMNS,
)

# Audit columns. Together they identify a single load of a single file.
LOADED_AT = "load_timestamp"
SOURCE_FILE = "source_file_name"

PERIOD = ("ano", "mes")

MONEY_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

SILVER_DATABASE = "silver_db"
SILVER_TABLE = "tb_stg_gastos"
GOLD_DATABASE = "gold_db"
FACT_TABLE = "ft_gastos"
CALENDAR_TABLE = "dim_tempo"


@dataclass(frozen=True)
class Dimension:
    """A star schema dimension and the silver classification it is built from."""

    name: str
    classification: str

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def id_column(self) -> str:
        return f"id_{self.name}"

    @property
    def name_column(self) -> str:
        return f"nome_{self.name}"

    @property
    def silver_code(self) -> str:
        return f"cd_{self.classification}"

    @property
    def silver_name(self) -> str:
        return f"nm_{self.classification}"


MINISTRY = Dimension("orgao", "orgao_superior")
ADMINISTRATION = Dimension("gestao", "gestao")
MANAGING_UNIT = Dimension("unidade_gestora", "unidade_gestora")
BUDGET_UNIT = Dimension("unidade_orcamentaria", "unidade_orcamentaria")
DIMENSIONS = (MINISTRY, ADMINISTRATION, MANAGING_UNIT, BUDGET_UNIT)

FACT_IDS = tuple(dimension.id_column for dimension in DIMENSIONS)
FACT_COLUMNS = (*PERIOD, *FACT_IDS, *MEASURES)

# Source columns needed to build the fact table.
FACT_SOURCE_COLUMNS = (
    PERIOD_TEXT,
    *(f"codigo_{dimension.classification}" for dimension in DIMENSIONS),
    *RAW_MONEY_COLUMNS,
)

# Write timestamps for silver rows and fact rows, respectively.
PROCESSED_AT = "dt_processamento"
FACT_LOADED_AT = "dt_carga"

STAGING_SCHEMA = ", ".join(
    [
        *(f"{column} string" for column in SOURCE_COLUMNS),
        f"{LOADED_AT} timestamp",
        f"{SOURCE_FILE} string",
    ]
)
SILVER_SCHEMA = ", ".join(
    [
        f"{PERIOD_TEXT} string",
        *(f"cd_{name} int, nm_{name} string" for name in CLASSIFICATIONS),
        *(f"{measure} {MONEY_TYPE}" for measure in MEASURES),
        f"{LOADED_AT} timestamp, {SOURCE_FILE} string, ano int, mes int, {PROCESSED_AT} timestamp",
    ]
)

# Schema of the question service's request log.
REQUEST_SCHEMA = (
    "request_id bigint, session_id string, requested_at timestamp, input_text string, "
    "action_group string, function_name string, "
    "parameters array<struct<name: string, type: string, value: string>>"
)

# Published gold schemas. Ad-hoc queries may only read these tables and columns.
GOLD_SCHEMAS = {
    **{
        dimension.table: f"{dimension.id_column} int, {dimension.name_column} string"
        for dimension in DIMENSIONS
    },
    CALENDAR_TABLE: "ano int, mes int, data_ref date, semestre int",
    FACT_TABLE: ", ".join(
        [
            *(f"{column} int" for column in (*PERIOD, *FACT_IDS)),
            *(f"{measure} {MONEY_TYPE}" for measure in MEASURES),
            f"{FACT_LOADED_AT} timestamp",
        ]
    ),
}
