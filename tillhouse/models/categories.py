"""Product category prediction from the words in a product name.

Each word votes for the category it most often occurs with. The vote is weighted by the square of that category's smoothed
share, so one discriminative noun outweighs many uninformative brands, adjectives and model numbers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import fold
from tillhouse.jobs.metrics import get_reference_codes
from tillhouse.jobs.sales import PRODUCT_KEY
from tillhouse.operators.lookups import flag_matching, lookup_join, semi_join, anti_join
from tillhouse.scratch import materialize

# Added to each word's occurrence count to down-weight words seen only once or twice.
_SMOOTHING = 2
# Added to every name, so it votes for the most common category. Acts as the fallback when no other word is known.
_BIAS_TOKEN = ""


@dataclass(frozen=True)
class CategoryModel:
    """One row per `word` with its `voted_category` and `vote`. Kept as a DataFrame since it grows with the vocabulary."""

    votes: DataFrame

    @classmethod
    def train(cls, examples: DataFrame) -> "CategoryModel":
        """Train on rows with `product_name` and `category` columns."""
        word_counts = (
            examples.select("category", _explode_words())
            .groupBy("word", "category")
            .count()
        )
        share = F.max("count") / (F.sum("count") + _SMOOTHING)
        # Decimal sums are order-independent, so identical names always get the same prediction.
        vote = (
            F.when(F.col("word") == _BIAS_TOKEN, 0)
            .otherwise(share * share)
            .cast("decimal(7,6)")
        )
        top_category = F.max(F.struct("count", "category"))["category"]
        return cls(
            materialize(
                word_counts.groupBy("word").agg(
                    top_category.alias("voted_category"), vote.alias("vote")
                )
            )
        )

    def predict(self, products: DataFrame) -> DataFrame:
        """Add `predicted_category` to distinct rows with a `product_name`. An empty model returns no rows."""
        word_votes = lookup_join(
            products.select("*", _explode_words()), self.votes, ["word"], "inner"
        )
        totals = word_votes.groupBy(*products.columns, "voted_category").agg(
            F.sum("vote").alias("vote")
        )
        top_category = F.max(F.struct("vote", "voted_category"))["voted_category"]
        return totals.groupBy(*products.columns).agg(
            top_category.alias("predicted_category")
        )


def propose_categories(
    dim_product: DataFrame, stg_products: DataFrame, master_codes: DataFrame
) -> DataFrame:
    """Predict a category for each staged name of a product that is new or whose current version has no valid category.

    The model is trained on the dimension only. `staged_category` is the valid category from staging, if any.
    """
    valid_categories = get_reference_codes(master_codes, "category").toDF("category")
    examples = semi_join(
        _named(dim_product.where("is_current")), valid_categories, ["category"]
    )
    staged = flag_matching(
        anti_join(_named(stg_products), examples, PRODUCT_KEY),
        valid_categories,
        ["category"],
        "is_valid",
    )
    candidates = staged.groupBy("product_id", "product_name").agg(
        F.min(F.when(F.col("is_valid"), F.col("category"))).alias("staged_category")
    )
    return materialize(CategoryModel.train(examples).predict(candidates))


def agreement(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of predictions that have a staged category and the fraction that match it."""
    is_match = (F.col("predicted_category") == F.col("staged_category")).cast("double")
    return (
        predictions.agg(
            F.count(is_match).alias("compared"), F.avg(is_match).alias("agreement")
        )
        .first()
        .asDict()
    )


def _named(products: DataFrame) -> DataFrame:
    named_products = products.where(
        "product_id IS NOT NULL AND product_name IS NOT NULL"
    )
    return named_products.select(
        "product_id", "product_name", fold("category").alias("category")
    )


def _explode_words() -> Column:
    words = F.split(fold("product_name"), r"[^\p{L}\p{N}]+")
    return F.explode(F.array_union(words, F.lit([_BIAS_TOKEN]))).alias("word")
