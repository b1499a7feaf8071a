"""Entity resolution for dimensions: spelling variants, name changes and code changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.money import row_count, total, sum_or_zero
from spendlake.functions.text import normalize_text, one_edit_keys
from spendlake.model import MANAGING_UNIT, PAID, PERIOD
from spendlake.operators.components import connected_components
from spendlake.operators.filters import filter_valid_periods
from spendlake.operators.joins import join_lookup
from spendlake.operators.silver import ACTION
from spendlake.operators.star import unpivot_dimension_members
from spendlake.sources.scratch import checkpoint

# Classifications present in silver that have no dimension table in the star schema.
OTHER_CLASSIFICATIONS = (
    "orgao_subordinado",
    "funcao",
    "subfuncao",
    "programa_orcamentario",
    "categoria_economica",
    "acao",
)

_CODE = MANAGING_UNIT.silver_code
_NAME = MANAGING_UNIT.silver_name
_MOST_FREQUENT_NAME_SQL = "min(if(nome IS NULL, NULL, struct(-n_rows, nome)))"


def build_classification_dimension(lines: DataFrame, classification: str) -> DataFrame:
    """Return each classification `code` as a string, with its most frequent name and row count."""
    code_col = ACTION if classification == "acao" else f"cd_{classification}"
    return (
        lines.groupBy(
            F.col(code_col).alias("code"), F.col(f"nm_{classification}").alias("nome")
        )
        .agg(row_count())
        .groupBy(F.col("code").cast("string").alias("code"))
        .agg(
            F.expr(_MOST_FREQUENT_NAME_SQL).nome.alias("nome"),
            F.sum("n_rows").alias("n_rows"),
        )
        .dropna(subset="code")
    )


def map_canonical_spellings(silver: DataFrame) -> DataFrame:
    """Map each spelling of an id's name to the most frequent one with the same normalized form."""
    variant_window = Window.partitionBy("dimension", "id", "folded")
    canonical = F.expr(_MOST_FREQUENT_NAME_SQL).over(variant_window).nome
    return (
        unpivot_dimension_members(silver)
        .dropna()
        .groupBy("dimension", "id", "nome")
        .agg(row_count())
        .withColumn("folded", normalize_text("nome"))
        .withColumn("canonical", F.when(F.col("folded").isNotNull(), canonical))
        .filter("canonical IS NOT NULL")
        .drop("folded")
    )


def find_similar_unit_names(silver: DataFrame) -> DataFrame:
    """Find all pairs of normalized unit names at edit distance 1 and flag those sharing a code.

    The self-join uses wildcard blocking keys, and any two names sharing a key are a match, so the
    cost scales with the input and output sizes rather than quadratically with the number of names.
    """
    spellings = silver.select(_CODE, _NAME).distinct()
    units = checkpoint(
        spellings.select(_CODE, normalize_text(_NAME).alias("name")).distinct()
    )
    counts = (
        units.filter("name IS NOT NULL")
        .groupBy("name")
        .agg(F.count(_CODE).alias("n_codes"))
    )
    names = checkpoint(counts.withColumn("id", F.monotonically_increasing_id()))

    blocking_keys = names.select(
        "id", F.explode(one_edit_keys(F.col("name"))).alias("key")
    )
    pairs = (
        blocking_keys.toDF("a", "key")
        .join(blocking_keys.toDF("b", "key"), "key")
        .filter("a < b")
        .select("a", "b")
        .distinct()
        .join(names.selectExpr("id AS a", "struct(n_codes, name) AS one"), "a")
        .join(names.selectExpr("id AS b", "struct(n_codes, name) AS other"), "b")
        .filter("levenshtein(one.name, other.name, 1) = 1")
        .selectExpr(
            "least(one, other).name AS rarer", "greatest(one, other).name AS commoner"
        )
    )
    frequent_name_codes = units.toDF("code", "commoner").withColumn("shared", F.lit(1))
    return (
        pairs.join(units.toDF("code", "rarer"), "rarer")
        .join(frequent_name_codes, ["code", "commoner"], "left")
        .groupBy(
            F.least("rarer", "commoner").alias("name_a"),
            F.greatest("rarer", "commoner").alias("name_b"),
        )
        .agg((F.count("shared") > 0).alias("share_code"))
    )


def build_unit_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from each unit's most frequent (name, ministry) per month."""
    tracked_cols = (_NAME, "cd_orgao_superior")
    history_window = Window.partitionBy(_CODE).orderBy("valid_from")
    return (
        filter_valid_periods(silver, _CODE, *tracked_cols)
        .groupBy(_CODE, *PERIOD, *tracked_cols)
        .agg(row_count())
        .groupBy(_CODE, F.make_date(*PERIOD, F.lit(1)).alias("valid_from"))
        .agg(F.min(F.struct(-F.col("n_rows"), *tracked_cols)).alias("majority"))
        .select(_CODE, "valid_from", *(f"majority.{column}" for column in tracked_cols))
        .withColumn("state_before", F.lag(F.struct(*tracked_cols)).over(history_window))
        .filter(~F.struct(*tracked_cols).eqNullSafe(F.col("state_before")))
        .select(
            _CODE,
            F.row_number().over(history_window).alias("version"),
            *tracked_cols,
            "valid_from",
            F.lead("valid_from").over(history_window).alias("valid_to"),
        )
    )


def resolve_unit_lineages(silver: DataFrame) -> DataFrame:
    """Assign each unit code to a lineage: a connected component of codes linked by shared names.

    Codes sharing a name are linked to the smallest of them rather than pairwise, so the edge
    count stays linear in the number of codes per name.
    """
    spellings = checkpoint(
        silver.filter(F.col(_CODE) > 0)
        .groupBy(_CODE, _NAME)
        .agg(total(PAID).alias("paid"))
        .select(_CODE, normalize_text(_NAME).alias("name"), "paid")
    )
    shared_names = (
        spellings.groupBy("name")
        .agg(F.min(_CODE).alias("anchor"), F.max(_CODE).alias("last"))
        .filter("anchor < last")
    )
    edges = join_lookup(spellings, shared_names, ["name"], "inner").select(
        _CODE, "anchor"
    )
    codes = (
        spellings.groupBy(_CODE)
        .agg(total("paid").alias("paid"))
        .join(connected_components(edges).toDF(_CODE, "root"), _CODE, "left")
        .withColumn("lineage_id", F.coalesce("root", _CODE))
    )
    lineages = codes.groupBy("lineage_id").agg(
        row_count("n_codes"), sum_or_zero("paid").alias("lineage_paid")
    )
    return join_lookup(codes, lineages, ["lineage_id"]).select(_CODE, *lineages.columns)
