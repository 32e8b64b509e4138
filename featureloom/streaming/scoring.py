"""Score a stream of prediction requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from featureloom.learning.forest import ForestModel, get_active_version
from featureloom.learning.scoring import score_requests
from featureloom.schemas import DOUBLE, LONG, STRING, schema_of
from featureloom.sources.files import Location
from featureloom.sources.tables import Table
from featureloom.streaming.runner import start_stream

REQUESTS_SCHEMA = schema_of(label_id=LONG, entity_id=STRING)


class RequestScorer:
    """Scores requests with a pinned model version and writes the predictions to a table.

    The first run pins the active version at ``models_location``. Restarts reuse that version, even
    if a newer one has been saved.
    """

    def __init__(self, location: Location, models_location: Location):
        self.location = location
        settings = location / "_settings"
        if not settings.current_settings():
            settings.publish_settings(
                {"model_version": get_active_version(models_location).name}
            )
        self.model = ForestModel.read(
            models_location / settings.current_settings()["model_version"]
        )

        feature_types = dict.fromkeys(self.model.predictors, DOUBLE)
        prediction_type = DOUBLE if self.model.classes is None else STRING
        schema = schema_of(
            REQUESTS_SCHEMA, status=STRING, **feature_types, prediction=prediction_type
        )
        self.answers = Table(location / "answers", schema)

    def follow(
        self,
        requests: DataFrame,
        read_log: Callable[[], DataFrame],
        interval: str | None = None,
    ) -> StreamingQuery:
        """Score each request once. Every micro-batch calls ``read_log`` for current features."""

        def score_batch(batch_df: DataFrame, batch: str) -> None:
            self.answers.append(score_requests(batch_df, self.model, read_log()), batch)

        checkpoint = self.location / "_checkpoint"
        return start_stream(
            requests.select(*REQUESTS_SCHEMA.names), score_batch, checkpoint, interval
        )
