"""Reporting of model evaluation metrics on held-out papers."""

import logging

from pyspark.sql import DataFrame

from colophon.sources.output import Output

# Models are trained on papers up to and including this year and evaluated on later ones.
LAST_TRAINING_YEAR = 2014

_log = logging.getLogger(__name__)


def report_metrics(job_output: Output, metrics: DataFrame) -> None:
    """Write one row of held-out metrics to the `evaluation` table and log it."""
    row = job_output.table("evaluation").publish(metrics).first()
    _log.info(
        "held-out quality, stored in %s/evaluation: %s", job_output.folder, row.asDict()
    )
