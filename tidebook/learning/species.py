"""Predict a commodity's species group from the words in its name.

Each word votes for the groups of the other codes that use it, weighted by its class purity: "shrimp" is highly
predictive, while "frozen" is not. The model is a table of counts, so subtracting a code's own labels gives
leave-one-out predictions for every code from a single training pass.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import all_not_null
from tidebook.operators.skew import join_summary
from tidebook.sources.folders import materialize

_ENTRY_COLUMNS = ["fao_code", "commodity_name_en", "isscaap_group"]
# Raising purity to this power lets one discriminative word outweigh dozens of generic ones.
_VOTE_EXPONENT = 4


def predict_groups(commodities: DataFrame) -> DataFrame:
    """Add `predicted_group` and `disagrees` to every distinct entry that has a code and a name."""
    entries = (
        commodities.where(all_not_null("fao_code", "commodity_name_en"))
        .select(_ENTRY_COLUMNS)
        .distinct()
    )
    entries = materialize(
        entries.withColumn("entry_id", F.monotonically_increasing_id())
    )
    # Every name also yields an empty token, which acts as a class prior when no other token is informative.
    words = F.regexp_extract_all(
        F.lower(F.upper("commodity_name_en")), F.lit(r"\p{L}+|$"), 0
    )
    tokens = entries.select(
        "entry_id",
        "fao_code",
        "isscaap_group",
        F.explode(F.array_distinct(words)).alias("word"),
    )

    top_label = F.min(F.struct((-F.round("votes", 12)).alias("doubt"), "label"))[
        "label"
    ]
    predictions = (
        _compute_votes(tokens)
        .groupBy("entry_id")
        .agg(top_label.alias("predicted_group"))
    )
    is_mismatch = F.coalesce(
        F.col("predicted_group") != F.col("isscaap_group"), F.lit(False)
    )
    joined = entries.join(predictions, "entry_id", "left")
    return joined.select(
        *_ENTRY_COLUMNS, "predicted_group", is_mismatch.alias("disagrees")
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled entries and the fraction predicted correctly."""
    is_correct = F.col("predicted_group").eqNullSafe(F.col("isscaap_group"))
    return predictions.where(all_not_null("isscaap_group")).agg(
        F.count("*").alias("tested_rows"),
        F.avg(is_correct.cast("int")).alias("accuracy"),
    )


def _compute_votes(tokens: DataFrame) -> DataFrame:
    """Sum the weighted `votes` per entry and `label`, excluding counts from the entry's own code."""
    labelled = tokens.where(all_not_null("isscaap_group")).select(
        "fao_code", "word", F.col("isscaap_group").alias("label")
    )
    code_labels = labelled.groupBy("fao_code", "word").agg(
        F.collect_set("label").alias("own_labels")
    )
    counts = (
        code_labels.select("word", F.explode("own_labels").alias("label"))
        .groupBy("word", "label")
        .count()
    )
    model = counts.groupBy("word").agg(
        F.sum("count").alias("total"),
        F.collect_list(F.struct("label", "count")).alias("labels"),
    )
    own_labels = F.coalesce("own_labels", F.array())
    support = F.col("count") - F.array_contains(own_labels, F.col("label")).cast("int")
    purity = support / (F.col("total") - F.size(own_labels) + 1)
    return (
        join_summary(
            join_summary(tokens, code_labels, ["fao_code", "word"], "left"),
            model,
            ["word"],
        )
        .select("entry_id", "own_labels", "total", F.inline("labels"))
        .where(support > 0)
        .groupBy("entry_id", "label")
        .agg(F.sum(F.pow(purity, _VOTE_EXPONENT)).alias("votes"))
    )
