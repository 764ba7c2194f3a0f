"""Top-level category prediction for uncategorised products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmill.analytics.products import mode_per_product
from clickmill.models.logistic import fit_logistic_regression
from clickmill.scaling.joins import lookup_join, salted_join
from clickmill.schemas import SESSION_KEY
from clickmill.session import materialize

_GROUP_TYPES = ("brand", "price", "session")


def _build_product_groups(events: DataFrame) -> DataFrame:
    """Return each product's distinct brand, price band and session group memberships."""
    group_keys = {
        "brand": F.when(F.col("brand") != "", F.xxhash64(F.lower(F.trim("brand")))),
        "price": F.floor(2 * F.log2("price")),
        "session": F.when(F.col("user_session") != "", F.xxhash64(*SESSION_KEY)),
    }
    return (
        events.withColumns(group_keys)
        .unpivot("product_id", _GROUP_TYPES, "clue", "group")
        .dropna()
        .distinct()
    )


def _compute_label_shares(product_groups: DataFrame) -> DataFrame:
    """Compute the mean share of each candidate label (``option``) among a product's peers, per group type.

    Labels are counted once per group to avoid a pairwise self-join. A training product's own
    ``label`` is excluded from its counts (leave-one-out) to prevent target leakage.
    """
    group_key = ["clue", "group"]
    label_counts = (
        product_groups.filter(F.col("label").isNotNull())
        .groupBy(*group_key, F.col("label").alias("option"))
        .count()
        .groupBy(*group_key)
        .agg(
            F.collect_list(F.struct("option", "count")).alias("tally"),
            F.sum("count").alias("size"),
        )
    )
    n_matching_peers = F.col("count") - F.col("label").eqNullSafe(F.col("option")).cast(
        "int"
    )
    n_peers = F.col("size") - F.col("label").isNotNull().cast("int")
    share_totals = (
        salted_join(product_groups, label_counts, group_key)
        .select("product_id", "label", "clue", "size", F.inline("tally"))
        .filter(n_matching_peers > 0)
        .groupBy("product_id", "label", "option")
        .agg(
            *(
                F.sum(
                    F.when(F.col("clue") == group_type, n_matching_peers / n_peers)
                ).alias(group_type)
                for group_type in _GROUP_TYPES
            )
        )
    )
    product_window = Window.partitionBy("product_id")
    shares = {
        group_type: F.col(group_type) / F.sum(group_type).over(product_window)
        for group_type in _GROUP_TYPES
    }
    return share_totals.withColumns(shares).fillna(0.0, _GROUP_TYPES)


def predict_categories(events: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Predict a top-level category for unlabelled products and for a labelled holdout set.

    Features are the label shares among products with the same brand, price band or session, and
    a logistic regression learns a weight for each group type. Products with no labelled peers
    fall back to the most common label.
    """
    known_categories = mode_per_product(
        events.filter(F.col("category_l1") != ""), "category_l1"
    )
    is_held_out = F.pmod("product_id", F.lit(holdout_modulus)) == 0
    products = materialize(
        events.select("product_id")
        .distinct()
        .join(
            known_categories.withColumnRenamed("category_l1", "known_l1"),
            "product_id",
            "left",
        )
        .withColumn("label", F.when(~is_held_out, F.col("known_l1")))
    )
    label_shares = materialize(
        _compute_label_shares(
            materialize(
                lookup_join(_build_product_groups(events), products, ["product_id"])
            )
        )
    )

    is_train = F.col("label").isNotNull()
    features = [F.sqrt(group_type) for group_type in _GROUP_TYPES]
    probability = fit_logistic_regression(
        label_shares.filter(is_train), features, F.col("option") == F.col("label")
    )
    best_label = F.max_by(
        "option", F.struct(probability, sum(features), "option")
    ).alias("best")
    predictions = label_shares.filter(~is_train).groupBy("product_id").agg(best_label)
    most_common_label = products.agg(F.mode("label", deterministic=True)).scalar()
    return (
        products.filter(~is_train)
        .join(predictions, "product_id", "left")
        .select(
            "product_id",
            "known_l1",
            F.coalesce("best", most_common_label).alias("predicted_l1"),
        )
    )
