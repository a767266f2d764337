"""Every query that can be run on a folder of tables, by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerline.analytics import queries as reports
from offerline.models import queries as models
from offerline.plans import steps
from offerline.plans import queries as batch_jobs
from offerline.quality import queries as audits
from offerline.streaming import queries as real_time_jobs

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """The public functions of the query modules. Each takes a session and the folder."""
    return {
        name: function
        for module in (batch_jobs, real_time_jobs, audits, reports, models, steps)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
