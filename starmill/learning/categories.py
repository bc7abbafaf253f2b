"""Predict categories for products missing from the manually maintained lookup table."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.functions.text import fold

# Terms are hashed into this many buckets, so the model does not grow with the vocabulary.
_NUM_HASH_FEATURES = 2**15


def _extract_terms() -> Column:
    """Return the product name tokens, plus terms for the log2 cost bucket and the product line."""
    name_tokens = F.regexp_extract_all(
        F.lower(F.coalesce("product_name", F.lit(""))), F.lit(r"([\p{L}\p{N}]+)")
    )
    cost_bucket = F.concat_ws(":", F.lit("cost"), F.floor(F.log2("product_cost")))
    return F.concat(
        name_tokens,
        F.array(cost_bucket, F.concat_ws(":", F.lit("line"), "product_line")),
    )


def predict_categories(products: DataFrame, holdout_start: date) -> DataFrame:
    """Return the known category and the naive Bayes prediction for each row of the product dimension.

    Products that start on or after ``holdout_start`` are held out of training for evaluation.
    """
    tokenized = products.select(
        "product_key",
        "product_name",
        fold("category").alias("known_category"),
        (F.col("start_date") >= date_literal(holdout_start))
        .eqNullSafe(True)
        .alias("held_out"),
        _extract_terms().alias("terms"),
    )
    columns = [*tokenized.drop("terms").columns, "predicted_category"]
    hashed = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    ).transform(tokenized)
    training = hashed.filter("known_category IS NOT NULL AND NOT held_out")
    indexer = StringIndexer(inputCol="known_category", outputCol="label").fit(training)
    if not indexer.labels:
        return tokenized.withColumn(
            "predicted_category", F.lit(None).cast("string")
        ).select(*columns)

    # Complement naive Bayes is robust to a common term, such as a colour, being absent from one category by chance.
    classifier = NaiveBayes(
        modelType="complement", probabilityCol="", rawPredictionCol=""
    )
    model = classifier.fit(indexer.transform(training))
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return label_decoder.transform(model.transform(hashed)).select(*columns)
