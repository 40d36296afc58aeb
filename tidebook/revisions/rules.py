"""Rules for selecting the latest revision of each record and applying it to the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions.columns import all_not_null
from tidebook.models import staging
from tidebook.operators.combine import stack
from tidebook.operators.ranking import max_row_per_key
from tidebook.operators.skew import join_summary
from tidebook.schema import RAW_FIGURES, RAW_KEY

SET, WITHDRAW = "set", "withdraw"

# Records are keyed on their raw string values. The latest issued_at takes precedence; the highest id breaks ties.
FIGURE_KEY = ["dataset", *RAW_KEY]
PRECEDENCE = ["issued_at", "revision_id"]


def is_upsert() -> Column:
    """Return a predicate matching upserts ('set') rather than deletes ('withdraw')."""
    return F.col("change_kind") == SET


def filter_valid_revisions(
    revisions: DataFrame, *models: staging.StagingModel
) -> DataFrame:
    """Keep revisions with a complete key and a known change kind for the given datasets (both by default)."""
    datasets = [model.dataset for model in models or staging.MODELS]
    return revisions.where(
        all_not_null(*RAW_KEY)
        & F.col("dataset").isin(datasets)
        & F.col("change_kind").isin(SET, WITHDRAW)
    )


def get_latest_revisions(revisions: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest revision per record key and `extra_keys`. Expects valid revisions."""
    return max_row_per_key(revisions, [*FIGURE_KEY, *extra_keys], PRECEDENCE)


def apply_revisions(raw_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Apply valid revisions: delete all rows for each revised key, then insert its latest revision if it is a 'set'.

    Only revised years and rows with an unparseable year are joined. Other years avoid the shuffle and end up
    in separate files, which a rebuild of the revised years can then skip.
    """
    is_affected = (
        staging.in_years(get_affected_years(revisions)) | F.expr(staging.YEAR).isNull()
    )
    unmatched_df = join_summary(
        raw_df.where(is_affected),
        revisions.select(RAW_KEY).distinct(),
        RAW_KEY,
        "left_anti",
    )
    return stack(
        [
            raw_df.where(~is_affected),
            unmatched_df,
            get_latest_revisions(revisions)
            .where(is_upsert())
            .select(RAW_FIGURES.names),
        ]
    )


def get_affected_years(revisions: DataFrame) -> list[int]:
    """Return the sorted years affected by the given valid revisions, i.e. the partitions to rebuild."""
    years_df = (
        revisions.selectExpr(f"{staging.YEAR} AS trade_year")
        .where(all_not_null("trade_year"))
        .distinct()
    )
    return sorted(year for (year,) in years_df.collect())
