"""Entry point that runs all three pipeline stages and can resume after an interruption."""

from __future__ import annotations

import logging
import uuid
import zlib
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.plans.outputs import Outputs
from waypost.plans.prepare import prepare_data
from waypost.plans.recommend import recommend_places
from waypost.plans.report import write_analytics_report
from waypost.sources.store import VersionedTable

log = logging.getLogger(__name__)


def full_refresh(source: str, outputs: Outputs, run_id: str | None = None) -> list[str]:
    """Run the preparation, analytics and recommendation stages, and return the names of those executed.

    Every write carries the run's label, and a stage is complete if all its tables were last written
    by this run. Rerunning with the same ``run_id`` therefore executes only the remaining stages. Without
    a ``run_id``, an incomplete run on the same source is resumed; if there is none, a new run starts.
    """
    label = _run_label(source, outputs, run_id)
    places, ratings = outputs.places, outputs.ratings
    stages = {
        "preparation": (
            [places, outputs.users, ratings],
            lambda: prepare_data(source, outputs, label=label),
        ),
        "analytics": (
            [outputs.analytics],
            lambda: write_analytics_report(places.path, outputs, label=label),
        ),
        "recommendation": (
            [outputs.recommendations],
            lambda: recommend_places(ratings.path, places.path, outputs, label=label),
        ),
    }
    executed_stages = []
    for name, (tables, run_stage) in stages.items():
        if not executed_stages and all(_last_label(table) == label for table in tables):
            log.info("%s of %s is finished already", name, label)
            continue
        run_stage()
        executed_stages.append(name)
    return executed_stages


def reconcile(outputs: Outputs) -> DataFrame:
    """Return ``n_records`` per ``artefact``, counted from the written outputs.

    The analytics count should match the number of places. The recommendations count should match the
    number of users, as each user has either a recommendation list or no ratings to train on.
    """
    users_without_ratings = outputs.users.read().join(
        outputs.ratings.read().select("user_id").distinct(), "user_id", "left_anti"
    )
    covered_users = (
        outputs.recommendations.read()
        .select("user_id")
        .union(users_without_ratings.select("user_id"))
    )
    districts = outputs.analytics.read().selectExpr("inline(district_summary)")
    counts = {
        "places": outputs.places.read().groupBy().count(),
        "users": outputs.users.read().groupBy().count(),
        "ratings": outputs.ratings.read().groupBy().count(),
        "analytics": districts.selectExpr("coalesce(sum(total), 0) AS count"),
        "recommendations": covered_users.groupBy().count(),
    }
    rows = (
        count.select(F.lit(name).alias("artefact"), F.col("count").alias("n_records"))
        for name, count in counts.items()
    )
    return reduce(DataFrame.union, rows)


def _last_label(table: VersionedTable) -> str:
    return table.latest().label if table.exists() else ""


def _run_label(source: str, outputs: Outputs, run_id: str | None) -> str:
    """Return the run label. It includes a hash of the source path so that stages are never reused across sources."""
    prefix = f"refresh-{zlib.crc32(str(source).rstrip('/').encode()):08x}-"
    last_label = _last_label(outputs.places)
    if (
        not run_id
        and last_label.startswith(prefix)
        and not outputs.recommendations.has(last_label)
    ):
        return last_label
    return prefix + (run_id or uuid.uuid4().hex[:12])
