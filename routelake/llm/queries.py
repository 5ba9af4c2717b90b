"""Predefined queries that apply each operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routelake.llm import recipes
from routelake.llm.bpe import Tokenizer, decode_tokens, encode_texts, packed
from routelake.llm.collocations import mine_collocations
from routelake.llm.embedding_dedup import find_near_duplicate_vectors
from routelake.llm.jaccard import find_jaccard_groups
from routelake.llm.language_id import LanguageModel, identify_languages
from routelake.llm.language_model import score_texts
from routelake.llm.mixing import MixtureConfig, mix_sources
from routelake.llm.neighbours import PermutationIndex
from routelake.llm.piece_model import PieceModel
from routelake.llm.pieces import encode_pieces
from routelake.llm.resampling import resample
from routelake.llm.secrets import find_secrets
from routelake.llm.substrings import remove_duplicate_substrings
from routelake.llm.url_filter import classify_urls, create_rule_table
from routelake.llm.words import normalise_whitespace, word_count
from routelake.llm.workspace import store
from routelake.sources.paths import escape_glob


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on 80% of the documents."""
    return score_texts(read(spark, data_dir, "documents"), ~_in_fold(1, of=5))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list each document's secrets, with a digest of the full pattern match spans."""

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span.kind == kind)).cast(
            "bigint"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    pattern_matches = F.filter("secrets", lambda span: span.kind != "random")
    return find_secrets(
        read(spark, data_dir, "documents"), whole_assignments=True
    ).select(
        "doc_id",
        count_secrets("assign").alias("n_assign"),
        count_secrets("access").alias("n_access"),
        count_secrets("hex").alias("n_hex"),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random").alias("n_random"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the ids and the decoded bytes."""
    tokenizer = Tokenizer.load(recipes.VOCABULARY_FILE)
    encoded = encode_texts(
        read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer
    )
    ids = F.col("token_ids")
    return encoded.select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(packed(ids), 256).alias("ids_sha256"),
        F.sha2(decode_tokens(ids, tokenizer), 256).alias("decoded_sha256"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on 75% of the documents."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = LanguageModel.fit(documents.filter(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host trust and distrust scores."""
    return classify_urls(
        read(spark, data_dir, "pages"), create_rule_table(spark, recipes.URL_RULES)
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a mixture the size of the corpus, using scarce sources for up to two epochs."""
    config = MixtureConfig(recipes.mixture_levels(), share=1.0, max_epochs=2)
    documents = read(spark, data_dir, "documents")
    token_counts = store(
        documents.select(
            "doc_id", "lang", "source", word_count(F.col("text")).alias("n_tokens")
        )
    )
    domain = recipes.source_domain(F.col("source")).alias("domain")
    mixed = mix_sources(token_counts, config, F.col("n_tokens"))
    return mixed.select("doc_id", "epoch", domain, "lang", "source", "n_tokens")


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    return find_jaccard_groups(
        read(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), threshold=0.95
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word spans, and return a digest of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read(spark, data_dir, "documents"), window=35
    )
    digest = F.sha2(normalise_whitespace(F.col("text")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return digests of the ids and the decoded text."""
    texts = read(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.col("token_ids")
    return encode_pieces(
        texts, PieceModel.load(recipes.PIECE_MODEL_FILE), round_trip=True
    ).select(
        "doc_id",
        F.size(ids).cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2000 collocations per language among phrases with at least 100 occurrences."""
    return mine_collocations(
        read(spark, data_dir, "documents"), min_count=100, top=2000
    )


def importance_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every document by its similarity to the benchmark, and sample 5% of them."""
    documents, target = (
        read(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return resample(documents, target, percent=5, seed=42).drop("n_words")


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document hashes to ``fold`` out of ``of`` folds; false for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
