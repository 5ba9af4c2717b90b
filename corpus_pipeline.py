"""Pipeline stages that turn raw documents into a tokenized training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Each stage's operator documents how it handles nulls, empty
and very long texts, duplicate rows and empty tables; no stage fails on them.

The stages share long-lived executors, so those that run Python use small Arrow batches unless the
session already sets a batch size. A stage called on its own leaves that setting in place because
its result is evaluated lazily; ``run`` restores the original configuration.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm import recipes
from routelake.llm.bpe import Tokenizer, encode_texts
from routelake.llm.jaccard import drop_near_duplicates
from routelake.llm.language_id import LanguageModel, filter_by_language_score
from routelake.llm.mixing import MixtureConfig, mix_sources
from routelake.llm.queries import read
from routelake.llm.secrets import redact_secrets
from routelake.llm.tasks import SMALL_BATCH_CONF, prefer_small_batches
from routelake.llm.workspace import store
from routelake.settings import defaults

# Fraction of the cleaned corpus, by word count, to sample into the mixture.
MIXTURE_SHARE = 0.8


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents and drop those matching no known language.

    Texts that are null or contain no letters are also dropped. If no document is labelled, only
    those texts are dropped and a warning is logged.
    """
    prefer_small_batches(spark)
    return filter_by_language_score(docs, LanguageModel.fit(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    prefer_small_batches(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No documents are dropped."""
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the corpus towards the target weights, without replacement."""
    mixture_config = MixtureConfig(recipes.mixture_levels(), share=MIXTURE_SHARE)
    return mix_sources(docs, mixture_config, epoch_column=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each document's text with ``token_ids`` and ``n_tokens``."""
    prefer_small_batches(spark)
    texts = docs.select("doc_id", "lang", "source", "text")
    encoded = encode_texts(texts, Tokenizer.load(recipes.VOCABULARY_FILE)).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_copies),
    ("secret_scan", redact),
    ("source_mixture", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = read(spark, sf_dir, "documents")
    with defaults(spark, SMALL_BATCH_CONF):
        for _, stage in STAGES:
            docs = store(stage(spark, docs, sf_dir))
    return docs
