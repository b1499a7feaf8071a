"""Lightweight models for payment forecasting, seasonality clustering and area code imputation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.money import ratio, row_count, total, sum_or_zero
from spendlake.functions.text import normalize_text
from spendlake.model import PAID, PERIOD
from spendlake.operators.classifier import PhraseClassifier
from spendlake.operators.filters import filter_valid_periods
from spendlake.sources.scratch import checkpoint, checkpoint_and_measure

MONTHS = range(1, 13)

# Row count at which a ministry's seasonal profile and the government-wide one have equal weight.
_SHRINKAGE_PRIOR_ROWS = 200

# Roughly one in this many action names is held out for model evaluation.
_HOLDOUT_MODULUS = 5


def forecast_monthly_payments(fact: DataFrame, year: int) -> DataFrame:
    """Forecast each ministry's monthly payments for `year` and return them with the actuals.

    The ministry's total for the latest training year is allocated across months by a seasonal
    profile. Its own profile is shrunk toward the government-wide one, with less shrinkage the
    more rows it has. Rows from `year` onward are excluded from training.
    """
    is_training = F.col("ano") < year
    monthly = checkpoint(
        filter_valid_periods(fact, "id_orgao")
        .groupBy("id_orgao", *PERIOD)
        .agg(row_count(), sum_or_zero(PAID).alias("paid"))
    )
    outflow = F.when(is_training, F.greatest("paid", F.lit(0)))
    global_stats = monthly.filter(is_training).agg(
        F.struct(
            F.max("ano").alias("last_year"), _sum_by_month(outflow).alias("outflows")
        )
    )
    ministry_stats = (
        monthly.withColumn("government", global_stats.scalar())
        .groupBy("id_orgao")
        .agg(
            F.first("government.outflows").alias("all_outflows"),
            _sum_by_month(outflow).alias("own_outflows"),
            _sum_by_month(F.when(F.col("ano") == year, F.col("paid"))).alias("actuals"),
            sum_or_zero(F.expr("if(ano = government.last_year, paid, 0)")).alias(
                "level"
            ),
            F.sum(F.when(is_training, F.col("n_rows"))).alias("n_rows"),
        )
        .filter("n_rows > 0")
    )

    def month_share(outflows: str) -> Column:
        total_outflow = F.aggregate(outflows, F.lit(0.0), lambda acc, x: acc + x)
        return F.coalesce(
            ratio(F.get(outflows, "index"), total_outflow), F.lit(1 / len(MONTHS))
        )

    weight = F.col("n_rows") / (F.col("n_rows") + _SHRINKAGE_PRIOR_ROWS)
    share = weight * month_share("own_outflows") + (1 - weight) * month_share(
        "all_outflows"
    )
    return ministry_stats.select(
        "*", F.posexplode("actuals").alias("index", "actual")
    ).select(
        "id_orgao",
        (F.col("index") + 1).alias("mes"),
        "actual",
        (F.col("level").cast("double") * share).alias("forecast"),
    )


def _sum_by_month(amount: Column) -> Column:
    """Aggregate `amount` by `mes` into an array of 12 sums, with zero for empty months."""
    sum_exprs = (F.sum(F.when(F.col("mes") == month, amount)) for month in MONTHS)
    return F.array(*map(F.zeroifnull, sum_exprs))


def cluster_units_by_seasonality(
    fact: DataFrame, k: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster managing units by their monthly payment shares using k-means.

    Shares are computed from whole cents so that equal proportions give identical profiles.
    """
    unit_col = "id_unidade_gestora"
    profiles, metrics = checkpoint_and_measure(
        filter_valid_periods(fact, unit_col)
        .groupBy(unit_col, "mes")
        .agg(total(F.when(F.col(PAID) > 0, F.col(PAID))).alias("paid"))
        .filter("paid > 0")
        .groupBy(unit_col)
        .agg(_sum_by_month(F.col("paid")).alias("months"), total("paid").alias("paid"))
        .selectExpr(
            unit_col,
            "int(array_position(months, array_max(months))) AS peak_mes",
            "transform(months, month -> double(month * 100) / double(paid * 100)) AS profile",
        ),
        varied=F.min("profile") < F.max("profile"),
    )
    if metrics["varied"]:
        vectors = profiles.withColumn("features", array_to_vector("profile"))
        # The block solver fails when there are fewer distinct profiles than clusters.
        kmeans = KMeans(k=k, seed=seed, tol=1e-3, solver="row", predictionCol="cluster")
        clustered = kmeans.fit(vectors).transform(vectors)
    else:
        clustered = profiles.withColumn("cluster", F.lit(0))

    mean_profile = F.array(*(F.expr(f"avg(profile[{month - 1}])") for month in MONTHS))
    centroids = clustered.groupBy("cluster").agg(mean_profile.alias("centre"))
    squares_sql = (
        "zip_with(profile, centre, (own, mean) -> (own - mean) * (own - mean))"
    )
    distance_sql = (
        f"sqrt(aggregate({squares_sql}, 0D, (sum, square) -> sum + square)) AS distance"
    )
    with_centroid = clustered.join(F.broadcast(centroids), "cluster")
    return with_centroid.selectExpr(unit_col, "peak_mes", "cluster", distance_sql)


def predict_areas_from_action_names(silver: DataFrame) -> DataFrame:
    """Return each normalized action name with its most frequent and its predicted area code.

    Labelled names are split by length into 'train' and 'test' so that `predicted` can be
    evaluated on held-out names. For 'unlabelled' names, it imputes the missing code.
    """
    split_sql = f"""CASE WHEN label IS NULL THEN 'unlabelled'
                    WHEN length(text) % {_HOLDOUT_MODULUS} = 0 THEN 'test'
                    ELSE 'train' END"""
    action_names = checkpoint(
        silver.groupBy("nm_acao", "cd_funcao")
        .agg(row_count())
        .groupBy(normalize_text("nm_acao").alias("text"), "cd_funcao")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy("text")
        .agg(
            F.expr(
                "min(if(cd_funcao > 0, struct(-n_rows, cd_funcao), NULL)).cd_funcao AS label"
            )
        )
        .withColumn("role", F.expr(split_sql))
    ).filter("text IS NOT NULL")
    training_set = action_names.filter("role = 'train'").withColumn("weight", F.lit(1))
    predictions = PhraseClassifier.train(training_set).predict(action_names)
    return predictions.selectExpr("text AS action_name", "label", "role", "predicted")
