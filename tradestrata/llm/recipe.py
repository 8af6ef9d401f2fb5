"""Input tables and production settings shared by the queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from tradestrata.llm.columns import text_or_empty, split_words
from tradestrata.llm.mixing import Marginal, assign_keyword_topic
from tradestrata.llm.packing import pack_sequences
from tradestrata.llm.tokens import tokenize_and_chunk
from tradestrata.llm.toxicity import ToxicityModel, fit_toxicity
from tradestrata.sources.datasets import get_input_path

SEQUENCE_LENGTH = 2048

# Documents have no topic label, so these keywords serve as a proxy.
TOPIC_KEYWORDS = {
    "legal": ("License", "license", "Copyright", "rights reserved"),
    "technical": (" = ", "://", "();"),
    "contact": ("@",),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables."""
    return spark.read.parquet(get_input_path(data_dir, name))


def get_mixture_config() -> dict:
    """Return the sampling arguments for the training mixture.

    The mixture keeps 60% of all words. Sources are weighted by the square root of their size to
    downweight dominant ones; underrepresented languages and topics are upweighted more mildly.
    """
    topic = assign_keyword_topic(text_or_empty(), TOPIC_KEYWORDS, otherwise="general")
    marginals = [
        Marginal("source", col("source"), exponent=0.5),
        Marginal("lang", col("lang"), exponent=0.8),
        Marginal("topic", topic, exponent=0.9),
    ]
    return {
        "marginals": marginals,
        "tokens": size(split_words(text_or_empty())),
        "token_share": 0.6,
    }


def is_holdout() -> Column:
    """Flag a deterministic 25% of document ids as the holdout set for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~is_holdout())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token ids, to a sequence."""
    return pack_sequences(tokenize_and_chunk(docs, SEQUENCE_LENGTH), SEQUENCE_LENGTH)
