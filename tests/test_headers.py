import pytest
from hypothesis import given
from hypothesis import strategies as st

from spendlake.functions import headers


@pytest.mark.parametrize(
    ("header", "staged", "silver", "kind"),
    [
        (
            "Ano e mês do lançamento",
            "ano_e_mês_do_lançamento",
            "ano_e_mes_do_lancamento",
            None,
        ),
        ("Código Órgão Superior", "código_órgão_superior", "cd_orgao_superior", "int"),
        (
            "Nome Unidade Orçamentária",
            "nome_unidade_orçamentária",
            "nm_unidade_orcamentaria",
            None,
        ),
        (
            "Valor Empenhado (R$)",
            "valor_empenhado_(r$)",
            "vl_empenhado_r",
            "decimal(18,2)",
        ),
        (" Valor  Pago \t", "_valor__pago_", "vl_pago", "decimal(18,2)"),
        ("Sobrenome", "sobrenome", "sobrenm", None),
        ("Valor", "valor", "vl", None),
        ("", "", "", None),
    ],
)
def test_header_maps_to_column_names_and_type(header, staged, silver, kind):
    assert headers.staged_name(header) == staged
    assert headers.silver_name(header) == silver
    assert headers.infer_silver_type(silver) == kind


@given(st.text())
def test_silver_name_is_consistent_across_layers(header):
    variants = header, headers.staged_name(header), headers.clean_name(header)
    assert len(set(map(headers.silver_name, variants))) == 1


@pytest.mark.parametrize(
    ("names", "expected"),
    [
        (["ano_mes_lancamento", "ano_e_mes_do_lancamento"], "ano_e_mes_do_lancamento"),
        (["mes_ano", "lancamento_mes_ano", "ano_mes_lancamento"], "lancamento_mes_ano"),
        (["ano", "mes_ano", "ano_mes"], "mes_ano"),
        (["ano", "mes", "valor"], None),
    ],
)
def test_find_period_column_prefers_most_specific_match(names, expected):
    assert headers.find_period_column(names) == expected


def test_column_expressions_match_python_for_all_latin_1_characters(spark):
    raw_headers = [f"{char}Valor{char} Ano Mês{char}" for char in map(chr, range(256))]
    df = spark.createDataFrame([(raw_headers,)], ["raw"])
    (actual,) = df.select(headers.describe_headers(df.raw)).first()
    normalizers = (str, headers.staged_name, headers.clean_name, headers.silver_name)
    expected_names = (
        [normalize(header) for normalize in normalizers] for header in raw_headers
    )
    assert actual == [
        (*row, headers.infer_silver_type(row[-1]) or "string") for row in expected_names
    ]
