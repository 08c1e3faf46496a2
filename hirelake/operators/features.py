"""Feature vectors for Spark ML."""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_encoder(
    df: DataFrame, terms_column: str, vocab_size: int | None = None
) -> CountVectorizerModel | None:
    """Fit a ``features`` vectorizer on all terms or the top ``vocab_size``; None if there are none.

    Unlike ``CountVectorizer``, this breaks frequency ties by term, so vectors are deterministic.
    """
    counts = df.select(F.explode(terms_column).alias("term")).groupBy("term").count()
    ranked = counts.orderBy(F.desc("count"), "term")
    vocabulary = [
        row.term
        for row in (ranked.take(vocab_size) if vocab_size else ranked.collect())
    ]
    if not vocabulary:
        return None
    return CountVectorizerModel.from_vocabulary(vocabulary, terms_column, "features")
