"""Logging of job metrics, such as rejected input, model quality and data sizes."""

import json
import logging

LOGGER = logging.getLogger("gaugeworks")


def log_metrics(subject: str, **figures: object) -> None:
    """Log metrics as one line of JSON, and attach ``subject`` and ``figures`` to the log record for handlers."""
    LOGGER.info(
        "%s %s",
        subject,
        json.dumps(figures, default=str),
        extra={"subject": subject, "figures": figures},
    )
