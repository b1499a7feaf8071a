"""Route questions to known statements with a classifier trained on the log, instead of an LLM."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.functions.clock import timestamp_literal
from spendlake.functions.text import normalize_join_key
from spendlake.operators.classifier import PhraseClassifier
from spendlake.operators.joins import join_lookup
from spendlake.service.requests import deduplicate_requests
from spendlake.sources.scratch import checkpoint


def route_questions(log_df: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Train on requests before the cutoff; return `actual` and `predicted` statements for the rest.

    Predictions use only the normalized question text, and each distinct text is classified once.
    """
    normalized_text = normalize_join_key("input_text").alias("text")
    is_training = (F.col("requested_at") < timestamp_literal(training_cutoff)).alias(
        "is_example"
    )
    questions_df = deduplicate_requests(
        log_df.filter("input_text IS NOT NULL"), normalized_text, is_training
    )
    requests_df = checkpoint(questions_df.filter("statement IS NOT NULL"))

    train_df = requests_df.filter("is_example").groupBy("text", "statement").count()
    classifier = PhraseClassifier.train(train_df.toDF("text", "label", "weight"))
    test_df = requests_df.filter("NOT is_example")
    routed_df = join_lookup(
        test_df, classifier.predict(test_df.select("text").distinct()), ["text"]
    )
    return routed_df.selectExpr("request_id", "statement AS actual", "predicted")
