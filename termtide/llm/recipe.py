"""Training data preparation settings shared by the corpus jobs and the pipeline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from termtide.llm.domains import DomainClassifier, fit_domain_classifier

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096
NUM_SHARDS = 16
SAMPLE_PERCENT = 25
MIN_WORDS_TO_SAMPLE = 20
SAMPLE_SEED = 7
# Even clean text has a few percent posterior probability in the other two domains, which is a lower bound for any mix.
DOMAIN_WEIGHTS = {"clean": 0.88, "low_quality": 0.07, "toxic": 0.05}


def fit_quality_classifier(docs: DataFrame, labels_df: DataFrame) -> DomainClassifier:
    """Fit a classifier for the ``DOMAIN_WEIGHTS`` domains from the ``quality`` and ``toxic`` flags.

    The ``toxic`` flag takes precedence over ``quality``.
    """
    quality_domain = when(col("quality") == 1, "clean").when(
        col("quality") == 0, "low_quality"
    )
    domain = when(col("toxic") == 1, "toxic").when(col("toxic") == 0, quality_domain)
    return fit_domain_classifier(
        docs, labels_df.select("doc_id", domain.alias("domain"))
    )
