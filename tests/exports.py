"""Small test exports. All rows, files and questions are synthetic, and many are malformed."""

import csv
import io
import random
import unicodedata
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spendlake.model import (
    CLASSIFICATIONS,
    RAW_MONEY_COLUMNS,
    PERIOD_TEXT,
    SOURCE_COLUMNS,
)
from spendlake.sources.export import (
    BRONZE,
    DROP_FOLDER,
    MESSAGES,
    REQUESTS,
    RUNS,
    STAGING,
)

NOON = datetime(2026, 1, 15, 12, tzinfo=UTC)
HEADER = "Ano e mês do lançamento;Valor Pago (R$)\n"

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_RAW_FIELDS = dict.fromkeys(SOURCE_COLUMNS, pa.string()) | {
    "load_timestamp": _TIMESTAMP_TYPE,
    "source_file_name": pa.string(),
}
_PARAMETER_TYPE = pa.struct(dict.fromkeys(("name", "type", "value"), pa.string()))
SCHEMAS = {
    STAGING: pa.schema(_RAW_FIELDS),
    BRONZE: pa.schema({"extract_date": pa.date32()} | _RAW_FIELDS),
    DROP_FOLDER: pa.schema(
        {
            "file_path": pa.string(),
            "modified_at": _TIMESTAMP_TYPE,
            "file_bytes": pa.binary(),
        }
    ),
    REQUESTS: pa.schema(
        {
            "request_id": pa.int64(),
            "session_id": pa.string(),
            "requested_at": _TIMESTAMP_TYPE,
        }
        | dict.fromkeys(("input_text", "action_group", "function_name"), pa.string())
        | {"parameters": pa.list_(_PARAMETER_TYPE)}
    ),
    RUNS: pa.schema(
        {"run_id": pa.int64(), "started_at": _TIMESTAMP_TYPE, "started_by": pa.string()}
    ),
}
SCHEMAS[MESSAGES] = pa.schema(list(SCHEMAS[REQUESTS])[:4])

EDGE_CASE_PERIODS = (
    *(
        None,
        "",
        "/",
        "2025/",
        "/3",
        "202503",
        "07/2025",
        "2025-01",
        "2025/13",
        "2025/0",
    ),
    *(
        " 2025 / 1 ",
        "2025/01/15",
        "+02025/11.0",
        "999/1",
        "10000/1",
        "-2025/-7",
        "2019/12",
    ),
)
EDGE_CASE_CODES = (
    None,
    "",
    " ",
    "S/C",
    "-1",
    "0",
    " 2 ",
    "002",
    "2.9",
    "+3",
    "1E3",
    "\t1",
    "2147483648",
)
EDGE_CASE_AMOUNTS = (
    *(
        None,
        "",
        "  ",
        "n/d",
        "(1,00)",
        "-R$ 1,00",
        "R$ 1,00",
        "1,00\n",
        "１２",
        "1,2,3",
        "-",
    ),
    *(
        "12.5",
        "0,005",
        "-0,005",
        "1,5E3",
        " +7, ",
        ",5",
        "R$ -1,00",
        "99999999999999999,00",
    ),
    "9.007.199.254.740.993,01",
)
NAMES = (
    *("Coordenação de Ensaio", "COORDENAÇÃO DE ENSAIO", "Coordenacao  de Ensaio "),
    unicodedata.normalize("NFD", "Coordenação de Ensaio"),
    *(
        "Coordenação de Ensaios",
        "Coordenação de Ensaia",
        "Oordenação de Ensaio",
        "Núcleo 🌳",
    ),
    *(
        "Núcleo 🌲",
        'Posto "A"; anexo\nfundos',
        "a",
        "b",
        "aa",
        "Zona " + "longa " * 300,
    ),
    *(" ", "", None),
)
STATEMENTS = (
    "SELECT SUM(vl_pago_r) FROM ft_gastos WHERE ano = 2025",
    "select count(*), max(ano) from GOLD_DB.ft_gastos; -- fim",
    "SELECT vl_pago_r, ano FROM ft_gastos ORDER BY 1 DESC NULLS LAST, 2 NULLS LAST",
    "SELECT vl_pago_r FROM ft_gastos ORDER BY 1 NULLS LAST LIMIT 150",
    "WITH t AS (SELECT mes FROM ft_gastos ORDER BY 1 NULLS LAST LIMIT 130) "
    "SELECT * FROM t ORDER BY 1 NULLS LAST",
    "SELECT MIN(data_ref) FROM dim_tempo",
    "SELECT id_orgao FROM dim_orgao WHERE nome_orgao = 'x; DROP TABLE dim_orgao'",
    "SELECT SUM(vl_pago_r) FROM ft_gastos WHERE ano = 1",
    "SELECT CAST('a' || COUNT(*) AS INT) FROM dim_gestao",
    "DROP TABLE dim_orgao",
    "SELECT 1; SELECT 2",
    "SELECT nada FROM ft_gastos",
)
QUESTIONS = (
    *(
        "Quanto foi pago em 2025?",
        "QUANTO FOI PAGO EM 2025",
        "Quero TODOS os lançamentos",
    ),
    *(
        "Por quais métodos?",
        unicodedata.normalize("NFD", "métodos"),
        "tódos!",
        "",
        "🙏",
        None,
    ),
)
CHAT_MESSAGES = (
    *(
        "Quanto foi pago em 2024?",
        "Qual a média dos empenhos por órgão?",
        "O valor liquidado?",
    ),
    *(
        "E em março?",
        "e no ano passado",
        "Neste mês, por favor",
        "E NO MÊS PASSADO?",
        "E o menor",
    ),
    *(
        "E entre novembro de 2024 e mês 2 de 2025?",
        "E desde 03/2024, exceto em maio",
        "e até 2024",
    ),
    *(
        "E de fevereiro a junho de 2024",
        "E no segundo semestre",
        "E em 2019/12",
        "e em 1234",
        "E",
    ),
    *(
        "E na Coordenação de Ensaio?",
        "E a unidade gestora 2",
        "E o órgão 3",
        "E o governo?",
    ),
    *(
        "E as duas gestões",
        "E todas as unidades",
        "e 2025 unidades",
        "E os restos a pagar pagos",
    ),
    *(
        "E o total",
        "E em 2024 e em 2025?",
        "E a senha?",
        "E com saúde?",
        "Bom dia",
        None,
    ),
)


def make_raw_row(
    period: str | None = "2025/01", paid: str | None = "1,00", **overrides: object
) -> dict:
    """Build a staging row from valid defaults and the given overrides."""
    row = {f"codigo_{name}": "1" for name in CLASSIFICATIONS}
    row |= {f"nome_{name}": "Ensaio" for name in CLASSIFICATIONS}
    row |= dict.fromkeys(RAW_MONEY_COLUMNS, "0,00")
    row |= {"load_timestamp": NOON, "source_file_name": "a.csv"}
    return row | {PERIOD_TEXT: period, "valor_pago_r": paid} | overrides


def request(
    request_number: int, statement: str | None = None, **overrides: object
) -> dict:
    parameters = [{"name": "query", "type": "string", "value": statement}]
    defaults = {"request_id": request_number, "session_id": "s", "requested_at": NOON}
    return defaults | {"parameters": parameters} | overrides


def make_df(
    spark: SparkSession, rows: Iterable[dict], table: str = STAGING
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), SCHEMAS[table]))


def write_file(path: Path, rows: Iterable[dict], table: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), path)


def write(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write an export with the given rows, leaving the other tables empty."""
    for table in SCHEMAS:
        write_file(folder / f"{table}.parquet", rows_by_table.get(table, ()), table)
    return str(folder)


def drop_folder(folder: Path, files: Mapping[str, str]) -> str:
    """Create a drop folder containing the given files, encoded as Latin-1."""
    folder.mkdir(exist_ok=True)
    for name, text in files.items():
        (folder / name).write_bytes(text.encode("latin-1"))
    return str(folder)


def make_csv_bytes(records: Iterable[Sequence], **dialect: object) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", **dialect).writerows(records)
    return buffer.getvalue().encode("latin-1", "replace")


def _make_edge_case_rows(rng: random.Random, count: int) -> list[dict]:
    """Generate rows with assorted data quality issues. A third are duplicates of one row."""

    def maybe_inject_edge_case(edge_cases: Sequence, default: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.12 else default

    def make_amount() -> str:
        integer_part = rng.choice(
            [0, 10, 10, 25, -10, rng.randrange(30), rng.randrange(90_000)]
        )
        return f"{integer_part},{rng.choice(['00', '00', '01', '50'])}"

    def make_row() -> dict:
        year = rng.choice([2022, 2024, 2025, 2025])
        month = rng.randint(1, 12)
        values = {
            f"codigo_{name}": maybe_inject_edge_case(
                EDGE_CASE_CODES, str(rng.randint(1, 4))
            )
            for name in CLASSIFICATIONS
        }
        values |= {f"nome_{name}": rng.choice(NAMES) for name in CLASSIFICATIONS}
        values |= {
            column: maybe_inject_edge_case(EDGE_CASE_AMOUNTS, make_amount())
            for column in RAW_MONEY_COLUMNS
        }
        values["codigo_acao"] = maybe_inject_edge_case(
            (None, " ", "020rp", "1"), rng.choice(["20RP", " 20rp"])
        )
        if rng.random() < 0.2:
            chain_index = rng.randrange(40)
            values["codigo_unidade_gestora"] = str(100 + chain_index * 7 % 40)
            values["nome_unidade_gestora"] = f"Elo {chain_index + rng.randint(0, 1)}"
        loaded_at = datetime(
            rng.choice([2024, 2025]), rng.choice([1, 3]), 1, tzinfo=UTC
        )
        values["load_timestamp"] = loaded_at - timedelta(microseconds=rng.randint(0, 1))
        values["source_file_name"] = f"{rng.randrange(12)}.csv"
        return (
            make_raw_row(
                maybe_inject_edge_case(EDGE_CASE_PERIODS, f"{year}/{month:02}")
            )
            | values
        )

    rows = [make_row() for _ in range(count)] + [make_raw_row("2025/11", "3,33")] * (
        count // 2
    )
    rng.shuffle(rows)
    return rows


def _make_reloads(rows: Sequence[dict]) -> list[dict]:
    """Simulate a file load and three reloads: reordered, duplicate counts changed, rows removed."""
    row_a = make_raw_row(nome_acao="x")
    row_b = make_raw_row(nome_acao=None)
    loads = (
        [*rows, row_a, row_a, row_b],
        [row_b, row_a, row_a, *rows],
        [*rows, row_a, row_b, row_b],
        rows,
    )
    return [
        row
        | {
            "source_file_name": "again.csv",
            "load_timestamp": NOON + timedelta(days=day_offset),
        }
        for day_offset, load in enumerate(loads)
        for row in load
    ]


def _make_edge_case_extracts(rng: random.Random) -> list[dict]:
    rows, extracts = _make_edge_case_rows(rng, 120), []
    for day in (12, 13, 15, 16, 17):
        dropped_periods = {row[PERIOD_TEXT] for row in rng.sample(rows, 6)}
        rows = [
            row for row in rows if row[PERIOD_TEXT] not in dropped_periods
        ] + _make_edge_case_rows(rng, 8)
        extracts += [row | {"extract_date": date(2026, 1, day)} for row in rows]
    return extracts


def _make_edge_case_files(rng: random.Random) -> list[dict]:
    def make_well_formed_csv(**dialect: object) -> bytes:
        columns = rng.sample(SOURCE_COLUMNS, 24)
        records = (
            [row[column] for column in columns] for row in _make_edge_case_rows(rng, 20)
        )
        header = [column.replace("_", " ").title() for column in columns]
        return make_csv_bytes([header, *records], **dialect)

    header = "Ano e mês do lançamento;Nome Ação;Valor Pago (R$)"
    text_by_path = {
        "short.csv": f'\n\r\n{header}\r\n2025/01\n\n;;\n""\n \n2025/02;"NA";NULL\n2025/02; NA;1,00',
        "quotes.csv": (
            f'{header}\n2025/01;"a""b\r\n\r\nc;d";"2,00"\n2025/01;5" disk;3\n2025/01;"a"b"c;4\n'
        ),
        "return.csv": f"{header}\n2025/01;a\rb\x00c\x85;1,00\n",
        "_hidden.csv": f"{header}\n2025/03;x;1,00\n",
        ".dotted.csv": f"{header}\n2025/03;x;2,00\n",
        "odd [1]*{a}%20 ç=1.csv": f"{header}\n2025/03;x;3,00\n",
        "header only.csv": header,
        "open.csv": f'{header}\n2025/01;x;1,00\n2025/01;"cut',
        "open header.csv": '"',
        "wide.csv": f"{header}\n2025/01;x;1,00;\n",
        "empty.csv": "",
        "blank.csv": "\r\n\n",
        "clash.csv": "Nome Ação;nome acao;Nome Ação;Valor Pago (R$)\na;b;c;1,00\n",
        "silver clash.csv": "Valor X;vl x\n1;2\n",
        "no name.csv": "Valor Pago (R$);\n1,00;\n",
        "other layout.csv": (
            "Mês/Ano;Ano Mês Lançamento;Valor Glosado;Sobrenome\n1/2;2024/5;7,5;x\n;;;\n"
        ),
        "float.csv": "Valor Empenhado;x\n1.500,255;\n;\n -1,5e2 ;\n",
        "float fails.csv": "VALOR EMPENHADO\t\n1,00\nR$ 1,00\n",
        "float none.csv": "Valor Empenhado\n",
        "float twice.csv": "Valor Empenhado;valor empenhado\n1;2\n",
        "upper.CSV": f"{header}\n2025/01;x;1,00\n",
        "year=2025/nested.csv": f"{header}\n2025/01;x;1,00\n",
    }
    files = {path: text.encode("latin-1") for path, text in text_by_path.items()}
    files["marked.csv"] = "Valor Pago (R$)\n1,00\n".encode("utf-8-sig")
    files["plain.csv"] = files["plain (1).csv"] = make_well_formed_csv(
        lineterminator="\n"
    )
    files["quoted.csv"] = make_well_formed_csv(quoting=csv.QUOTE_ALL)
    return [
        {"file_path": path, "modified_at": NOON, "file_bytes": data}
        for path, data in files.items()
    ]


def _make_edge_case_requests(rng: random.Random) -> list[dict]:
    def make_param(value: str | None, name: str = "query") -> dict:
        return {"name": name, "type": "string", "value": value}

    timestamp = datetime(2025, 11, 30, tzinfo=UTC)
    requests = []
    for request_id in range(300):
        timestamp += timedelta(seconds=rng.choice([0, 1, 300, 600, 600.000001, 1_500]))
        statement = rng.choice(STATEMENTS)
        plain_param = make_param(statement)
        padded_param = make_param(f"\t{statement}\r\n")
        edge_case_params = (
            None,
            [],
            [make_param(None), plain_param],
            [make_param(" \n")],
            [make_param(statement, "Query")],
        )
        valid_params = (
            [plain_param],
            [make_param("x", "ano"), padded_param, make_param("x")],
        )
        request_row = request(
            request_id,
            session_id=rng.choice(["busy", "busy", "busy", "Busy", "", None]),
            requested_at=timestamp,
            input_text=rng.choice(QUESTIONS),
            parameters=rng.choice(
                edge_case_params if rng.random() < 0.15 else valid_params
            ),
        )
        requests += [request_row] * rng.choice([1, 1, 2])
    rng.shuffle(requests)
    return requests


def _make_edge_case_messages(rng: random.Random) -> list[dict]:
    timestamp = datetime(2024, 12, 31, 18, tzinfo=UTC)
    messages = []
    for request_id in rng.sample(range(500), 500):
        timestamp += timedelta(
            seconds=rng.choice([0, 0, 1, 1, 5, 5, 5, 5, 600, 600.000001])
        )
        session_id = rng.choice(["busy"] * 8 + ["", None])
        fields = {
            "session_id": session_id,
            "requested_at": timestamp,
            "input_text": rng.choice(CHAT_MESSAGES),
        }
        messages += [request(request_id, **fields)] * rng.choice([1, 1, 2])
    return messages


def write_edge_case_export(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    run_start_times = (
        *(
            "2026-01-13T02:59:59.999999",
            "2026-01-05T12:00",
            "2026-01-15T03:00",
            "2026-01-14T12:00",
        ),
        *("2026-01-18T02:00", "2026-01-18T02:00"),
    )
    tables = {
        STAGING: _make_edge_case_rows(rng, 900)
        + _make_reloads(_make_edge_case_rows(rng, 6)),
        BRONZE: _make_edge_case_extracts(rng),
        DROP_FOLDER: _make_edge_case_files(rng),
        REQUESTS: _make_edge_case_requests(rng),
        MESSAGES: _make_edge_case_messages(rng),
        RUNS: [
            {
                "run_id": run_id,
                "started_at": datetime.fromisoformat(f"{start_time}+00:00"),
            }
            for run_id, start_time in enumerate(run_start_times)
        ],
    }
    return write(folder, **tables)
