"""Score entities with a trained model using their latest feature values."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featureloom.functions.columns import select_exact_columns
from featureloom.learning.forest import FillStrategy, ForestModel
from featureloom.operators.lookup import prefilter_by_keys, look_up
from featureloom.operators.serving import EntityIds, filter_entities, pivot_features
from featureloom.operators.versions import get_non_null_latest_values
from featureloom.schemas import STRING, schema_of
from featureloom.sources.datasets import create_local_df
from featureloom.sources.files import Location
from featureloom.sources.tables import Table
from featureloom.sources.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

SCORED = "scored"
UNKNOWN_ENTITY = "unknown_entity"

ENTITY_IDS_SCHEMA = schema_of(entity_id=STRING)


def score(
    model: ForestModel,
    log_df: DataFrame,
    entity_ids: EntityIds = None,
    fill: FillStrategy = "zero",
    unknown_at: Location | None = None,
) -> DataFrame:
    """Return imputed, unscaled features and a prediction for each entity with any non-null value.

    If ``entity_ids`` is given, only those are scored. IDs missing from the store overwrite the
    table at ``unknown_at`` (a new table by default), and a warning logs their count and location.
    """
    scores_df = _score_entities(model, log_df, entity_ids, fill)
    if not isinstance(entity_ids, DataFrame) and not entity_ids:
        return scores_df
    scores_df = materialize(scores_df)
    unknown_table = Table(
        unknown_at or resolve_output_folder(log_df.sparkSession, None),
        ENTITY_IDS_SCHEMA,
    )
    unknown_table.replace(unknown_entities(entity_ids, scores_df))
    if unknown_count := unknown_table.read().count():
        logger.warning(
            "%d requested ids are unknown; see %s",
            unknown_count,
            unknown_table.location.path,
        )
    return scores_df


def unknown_entities(entity_ids: EntityIds, scores_df: DataFrame) -> DataFrame:
    """Return the distinct requested IDs that were not scored."""
    if not isinstance(entity_ids, DataFrame):
        ids = [entity_ids] if isinstance(entity_ids, str) else entity_ids or []
        entity_ids = create_local_df(
            scores_df.sparkSession, zip(ids), ENTITY_IDS_SCHEMA
        )
    return (
        entity_ids.toDF("entity_id")
        .distinct()
        .join(scores_df, "entity_id", "left_anti")
    )


def score_requests(
    requests_df: DataFrame, model: ForestModel, log_df: DataFrame
) -> DataFrame:
    """Return each request with a ``status`` and, for known entities, the features and prediction.

    Each entity is scored once across all requests, and unrequested entities are not shuffled.
    """
    scores_df = materialize(
        _score_entities(
            model, prefilter_by_keys(log_df, requests_df, "entity_id"), None, "zero"
        )
    )
    output_cols = scores_df.drop("entity_id").columns
    status = F.when(F.isnull("prediction"), UNKNOWN_ENTITY).otherwise(SCORED)
    joined_df = look_up(requests_df, scores_df, ["entity_id"], "left").withColumn(
        "status", status
    )
    return select_exact_columns(
        joined_df, [*requests_df.columns, "status", *output_cols]
    )


def _score_entities(
    model: ForestModel, log_df: DataFrame, entity_ids: EntityIds, fill: FillStrategy
) -> DataFrame:
    features_df = pivot_features(
        get_non_null_latest_values(filter_entities(log_df, entity_ids)),
        model.predictors,
    )
    return model.predict(model.fills(fill).apply(features_df), fill)
