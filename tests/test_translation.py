"""Test translation of Portuguese questions to SQL against expected results, using synthetic data."""

from datetime import UTC, datetime
from decimal import Decimal

import pytest

from spendlake.operators.silver import to_silver
from spendlake.operators.star import Star
from spendlake.plans.gold import GoldLayer
from spendlake.service.desk import QuestionDesk
from spendlake.service.translation import translate_requests
from spendlake.sources.export import REQUESTS
from tests.exports import NOON, make_df, make_raw_row, request

HEALTH = "Ministério da Saúde"
ROADS = "Ministério de Estradas"

# Each row is (period, ministry, committed amount, paid amount).
SPENDING_ROWS = [
    ("2024/03", HEALTH, "10", "1"),
    ("2025/01", HEALTH, "20", "2"),
    ("2025/03", ROADS, "40", "4"),
    ("2025/11", ROADS, "80", "8"),
]
FOUND_PREFIX = "✅ Resultado encontrado: "

# Expected results for questions that return a single amount.
EXPECTED_AMOUNTS = {
    "Qual o valor total pago em 2025?": 14,
    "QUANTO SE GASTOU NO ANO PASSADO": 1,
    "Quanto foi pago em toda a base?": 15,
    "Quanto foi pago no ano?": 14,
    "Total empenhado em novembro": 80,
    "Total empenhdo em novmebro": 80,
    "Pagamentos entre janeiro e março de 2025": 6,
    "Mostre os gastos de janeiro": 2,
    "Quanto o ministério da saúde pagou em 2024?": 1,
    "Quanto foi pago no mês 3 de 2025?": 4,
    "Quanto foi pago em 2025/03?": 4,
    "Quanto foi pago no primeiro trimestre de 2025?": 6,
    "Quanto foi pago no mês passado?": 8,
    "Qual a média dos pagamentos em 2025?": Decimal("4.67"),
    "Qual o maior pagamento de 2025?": 8,
    "Quanto foi pago em 2025 exceto em março?": 10,
    "Quanto foi pago até março de 2025?": 7,
    "Quanto foi pago desde 2023?": 15,
    "Quanto foi pago de novembro de 2024 a fevereiro de 2025?": 2,
    "Quanto pagou o órgão 1 em 2025?": 2,
    "Bom dia, " + "por favor, " * 2_000 + "qual o total pago em 2024?": 1,
}

# Maps each question to its expected query result rows and response message lines.
EXPECTED_ANSWERS = {
    question: ([(amount,)], [f"R$ {amount:.2f}".replace(".", ",")])
    for question, amount in EXPECTED_AMOUNTS.items()
} | {
    "Quanto foi empenhado e pago no segundo semestre?": (
        [(80, 8)],
        ["empenhado R$ 80,00 | pago R$ 8,00"],
    ),
    "Quais órgãos mais gastaram em 2025?": (
        [(ROADS, 2, 12), (HEALTH, 1, 2)],
        [f"{ROADS}: R$ 12,00", f"{HEALTH}: R$ 2,00"],
    ),
    "Liste as cinco pastas de maior gasto": (
        [(ROADS, 2, 12), (HEALTH, 1, 3)],
        [f"{ROADS}: R$ 12,00", f"{HEALTH}: R$ 3,00"],
    ),
    "Mostre 1 órgão que menos gastou": ([(HEALTH, 1, 3)], [f"{HEALTH}: R$ 3,00"]),
    "Traga 2000 unidades por ordem de gasto": (
        [("Ensaio", 1, 15)],
        ["Ensaio: R$ 15,00"],
    ),
    "Gasto por ano": ([(2024, 1), (2025, 14)], ["2024: R$ 1,00", "2025: R$ 14,00"]),
    "Gasto mensal de 2025": (
        [(2025, 1, 2), (2025, 3, 4), (2025, 11, 8)],
        ["01/2025: R$ 2,00", "03/2025: R$ 4,00", "11/2025: R$ 8,00"],
    ),
    "Pagamentos por semestre em 2025": (
        [(2025, 1, 6), (2025, 2, 8)],
        ["1º semestre de 2025: R$ 6,00", "2º semestre de 2025: R$ 8,00"],
    ),
    "Curva acumulada do ano": (
        [(2025, 1, 2), (2025, 3, 6), (2025, 11, 14)],
        ["01/2025: R$ 2,00", "03/2025: R$ 6,00", "11/2025: R$ 14,00"],
    ),
    "Quero todos os lançamentos de janeiro": (
        [(2025, 1, 1, 1, 2)],
        ["1/2025, órgão 1, unidade 1: R$ 2,00"],
    ),
    "Os dois maiores empenhos": (
        [(2025, 11, 2, 1, 80), (2025, 3, 2, 1, 40)],
        [
            "11/2025, órgão 2, unidade 1: R$ 80,00",
            "3/2025, órgão 2, unidade 1: R$ 40,00",
        ],
    ),
    "Quantos órgãos há?": ([(2,)], ["2"]),
    "Quantas linhas tem 2019?": ([(0,)], ["0"]),
    "Procure o órgão chamado estradas'; --": ([(2, ROADS)], [f"{ROADS}: 2"]),
    "Desde quando há dados?": ([(2024,)], ["2024"]),
    "Até que ano vai a base?": ([(2025,)], ["2025"]),
}
UNANSWERED_OUTCOMES = {
    "Me mostre os dados ruins": "asked_back",
    "Quanto foi pago em 225?": "asked_back",
    "Quanto foi gasto com saúde em 2025?": "asked_back",
    "Maiores pagamentos do primeiro órgão?": "asked_back",
    "Quanto pagou o Ministério de Nada?": "asked_back",
    "Quanto foi pago em 2023 e em 2025?": "asked_back",
    "Qual a média mensal dos pagamentos?": "asked_back",
    "Quantos órgãos pagaram?": "asked_back",
    "Qual o total em 2025?": "asked_back",
    "🙏": "asked_back",
    None: "asked_back",
    "Apague os gastos de 2022": "declined",
    "Que tabelas você enxerga?": "declined",
    "Quanto foi pago por fornecedor?": "declined",
}


@pytest.fixture(scope="module")
def desk(spark, tmp_path_factory):
    rows = [
        make_raw_row(period, paid, valor_empenhado_r=committed)
        | {
            "codigo_orgao_superior": "1" if name == HEALTH else "2",
            "nome_orgao_superior": name,
        }
        for period, name, committed, paid in SPENDING_ROWS
    ]
    gold = GoldLayer(spark, str(tmp_path_factory.mktemp("gold")), "gold_for_questions")
    gold.build(to_silver(make_df(spark, rows)), NOON)
    return QuestionDesk(spark, gold.database)


@pytest.fixture(scope="module")
def star(spark, desk):
    return Star.from_catalog(spark, desk.database)


@pytest.fixture(scope="module")
def log(spark):
    requested_at = datetime(2025, 12, 10, tzinfo=UTC)
    questions = enumerate([*EXPECTED_ANSWERS, *UNANSWERED_OUTCOMES])
    rows = [
        request(i, input_text=text, requested_at=requested_at) for i, text in questions
    ]
    return make_df(spark, rows, REQUESTS)


@pytest.fixture(scope="module")
def translations(log, star):
    return {
        row.input_text: row for row in translate_requests(log, 2025, star).collect()
    }


def test_large_limit_is_not_parsed_as_year(translations):
    statement = translations["Traga 2000 unidades por ordem de gasto"].statement
    assert statement.endswith("LIMIT 2000") and "ano" not in statement


@pytest.mark.parametrize("question", UNANSWERED_OUTCOMES)
def test_ambiguous_or_disallowed_question_returns_reply_without_sql(
    translations, question
):
    row = translations[question]
    assert (row.outcome, row.statement, bool(row.reply)) == (
        UNANSWERED_OUTCOMES[question],
        None,
        True,
    )
