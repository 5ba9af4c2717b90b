"""Production settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from routelake.llm.mixing import Level

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# URL rules as (verdict, host, path) tuples.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Sources in each curated domain. All other sources belong to the "web" domain.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "news": ("src4", "src5", "src6", "src7", "src8"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.3, "reference": 0.2}
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.05


def source_domain(source: Column) -> Column:
    """Map a source to its domain, defaulting to ``web``."""
    curated = (
        F.when(source.isin(*sources), domain)
        for domain, sources in DOMAIN_SOURCES.items()
    )
    return F.coalesce(*curated, F.lit("web"))


def mixture_levels() -> list[Level]:
    """Return the mixture levels: weighted domains and languages, then equally weighted sources."""
    return [
        Level.weighted(source_domain(F.col("source")), DOMAIN_WEIGHTS),
        Level.weighted(F.col("lang"), LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        Level(F.col("source"), F.lit(1.0)),
    ]
