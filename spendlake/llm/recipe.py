"""Production settings for the operators, and helpers to train their models on an export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.decontamination import Decontaminator
from spendlake.llm.memory import use_small_batches
from spendlake.llm.packing import Limits, pack_texts
from spendlake.llm.tokens import Vocabulary
from spendlake.llm.toxicity import ToxicityLearner, ToxicityModel

# Documents can be split anywhere, so fill any gap larger than 0.5% of the sequence length.
DOCUMENT_LIMITS = Limits(tokens=2048, segments=256, loss_tokens=2048, max_padding=10)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an exported table. Also configures the session to use small batches for long texts."""
    use_small_batches(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether an id is in the 20% holdout set, whose labels are never used in training."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train on confirmed toxic documents, using their share of training labels as the prior."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    is_toxic = F.col("toxic") == 1
    (prior,) = labels.agg(F.zeroifnull(F.avg(is_toxic.cast("int")))).first()
    return ToxicityLearner().fit(
        table(spark, data_dir, "documents"), labels.filter(is_toxic), prior
    )


def build_decontaminator(spark: SparkSession, data_dir: str) -> Decontaminator:
    return Decontaminator(table(spark, data_dir, "benchmark"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Tokenize and `pack` documents, renaming example columns to `doc_id` and `doc_tokens`."""
    pieces = pack_texts(documents, Vocabulary.from_file(), DOCUMENT_LIMITS)
    return pieces.withColumnsRenamed(
        {"example_id": "doc_id", "example_tokens": "doc_tokens"}
    )
