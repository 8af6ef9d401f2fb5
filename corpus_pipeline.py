"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the input table directory. Every stage except the last preserves its input columns.

Null and empty texts pass every filter and are packed as a single EOS token. Rows with the same id
are kept or dropped together, except that toxicity is scored per row. A null source or language is
treated as a separate class during mixing. Extra columns are passed through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tradestrata.llm import recipe
from tradestrata.llm.line_dedup import drop_repeated_lines
from tradestrata.llm.mixing import sample_mixture
from tradestrata.llm.near_dedup import drop_near_duplicates
from tradestrata.llm.toxicity import drop_toxic
from tradestrata.sources.scratch import stage_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, recipe.train_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each frequently repeated line in only one document and recompute ``n_chars``."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic weights."""
    return sample_mixture(docs, **recipe.get_mixture_config())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk, with its token ``ids``, to a training sequence."""
    return recipe.tokenize_and_pack(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for _, stage_fn in PIPELINE_STAGES:
        docs = stage_result(stage_fn, spark, docs, sf_dir)
    return docs
