"""Loading quote units from landed pulls: choose each unit's document, type its quotes.

The choice of document per unit is written once and reused, so the staged quotes
and the units marked done always describe the same pulls, even if Spark recomputes
a partition or new pulls land meanwhile.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow import codes, schemas
from quoteflow.operators.pulls import (
    COPY_KEY,
    PULL_COLUMNS,
    current_pulls,
    pull_outcomes,
    pulls_of_units,
    quote_elements,
    typed_quotes,
    with_copy_key,
    with_documents,
)
from quoteflow.sources.store import Workspace, replace_table

UNIT_COLUMNS = ["file_extraction_id", "se", "quote_date"]


def choose_pulls(units: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each unit with a usable pull, joined to its current pull.

    A pull matches a unit when its ``se`` equals the unit's exchange exactly and its
    ``quote_date`` the unit's date. Columns: unit columns, ``pull_id``, ``pulled_at``,
    ``usable_pulls``.
    """
    current = current_pulls(outcomes).select("se", "quote_date", "pull_id", "pulled_at", "usable_pulls", *COPY_KEY)
    return units.select(*UNIT_COLUMNS).join(current, ["se", "quote_date"]).select(
        *UNIT_COLUMNS, "pull_id", "pulled_at", "usable_pulls", *COPY_KEY
    )


def unloadable_units(units: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Units without a usable pull, with why: no pull at all, or the latest pull's status."""
    last = outcomes.groupBy("se", "quote_date").agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status").isin(*codes.USABLE_STATUSES)).alias("_usable"),
        F.max(F.struct("pulled_at", "pull_id", "status")).alias("_last"),
    )
    joined = units.select(*UNIT_COLUMNS).join(last, ["se", "quote_date"], "left")
    stuck = joined.where(F.coalesce(F.col("_usable"), F.lit(0)) == 0)
    reason = F.coalesce(F.col("_last.status"), F.lit("not_pulled"))
    return stuck.select(
        *UNIT_COLUMNS,
        F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"),
        F.col("_last.pulled_at").alias("last_pulled_at"),
        reason.alias("reason"),
    )


def quotes_for_units(units: DataFrame, pulls: DataFrame) -> DataFrame:
    """Each pending unit matched to its current usable pull."""
    return choose_pulls(units, pull_outcomes(pulls_of_units(pulls, units))).drop(*COPY_KEY)


def unit_quotes(chosen: DataFrame, pulls: DataFrame) -> DataFrame:
    """Typed quotes of the chosen pulls, once per unit that chose each pull.

    A unit's exchange and date equal its pull's, which is how it was matched.
    """
    rows = quote_elements(pulls, chosen)
    units = chosen.select(*COPY_KEY, "file_extraction_id")
    return typed_quotes(rows.join(units, COPY_KEY))


@dataclasses.dataclass
class LoadResult:
    """What one load wrote: the staged batch, the units it covers, those it could not load,
    and the outcome of every pull it looked at."""

    staged: DataFrame
    loaded: DataFrame
    unloaded: DataFrame
    staging: str
    outcomes: DataFrame


def save_documents(pulls: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse every landed document once and save what it holds in place of its payload.

    For jobs that first choose pulls by their status and then read their quotes.
    """
    location = workspace.fresh("documents")
    documents = with_documents(with_copy_key(pulls), *[c for c in PULL_COLUMNS if c != "payload"], *COPY_KEY)
    documents.write.parquet(location)
    return pulls.sparkSession.read.schema(documents.schema).parquet(location)


def index_pulls(pulls: DataFrame, workspace: Workspace) -> DataFrame:
    """Parse every landed pull once and save the compact outcome of each (no payloads).

    A run reuses this index for every decision it makes about pulls, so documents
    are parsed once for their status and again only for the quotes it stages.
    """
    location = workspace.fresh("pull_index")
    pull_outcomes(pulls).write.parquet(location)
    return pulls.sparkSession.read.parquet(location)


def load_units(
    units: DataFrame,
    pulls: DataFrame,
    workspace: Workspace,
    staging: str | None = None,
    outcomes: DataFrame | None = None,
) -> LoadResult:
    """Fetch, flatten, type and stage the quotes of ``units`` from the landed pulls.

    The unit-to-pull choice is saved first; the batch replaces the staging table
    (an empty batch empties it); units without a usable pull are written to a
    ``pending_report`` table with the reason.
    ``outcomes`` is a pull index from :func:`index_pulls`; when absent, only the pulls of
    ``units`` are parsed and indexed here.
    """
    outcomes = outcomes if outcomes is not None else index_pulls(pulls_of_units(pulls, units), workspace)
    choice_path = workspace.fresh("unit_pulls")
    choose_pulls(units, outcomes).write.parquet(choice_path)
    chosen = units.sparkSession.read.parquet(choice_path)
    staging = staging or workspace.path("staging", "eod")
    staged = replace_table(unit_quotes(chosen, pulls), staging, schemas.EOD)
    report = workspace.fresh("pending_report")
    unloadable_units(units, outcomes).write.parquet(report)
    unloaded = units.sparkSession.read.parquet(report)
    return LoadResult(staged=staged, loaded=chosen, unloaded=unloaded, staging=staging, outcomes=outcomes)


def reply_report(load: LoadResult) -> DataFrame:
    """What the service answered for each unit of a load that fetched its pulls.

    ``status`` is ``not_pulled`` where a failed login kept the unit from being requested.
    """
    units = load.loaded.select(*UNIT_COLUMNS, F.lit(True).alias("completed")).unionByName(
        load.unloaded.select(*UNIT_COLUMNS, F.lit(False).alias("completed"))
    )
    latest = F.max_by(F.struct("http_status", "status", "quote_count"), F.struct("pulled_at", "pull_id")).alias("_reply")
    replies = load.outcomes.groupBy(F.col("se").alias("_se"), F.col("quote_date").alias("_date")).agg(latest).select("_se", "_date", "_reply.*")
    same_unit = F.col("se").eqNullSafe(F.col("_se")) & F.col("quote_date").eqNullSafe(F.col("_date"))
    return units.join(replies, same_unit, "left").select(
        *UNIT_COLUMNS,
        "http_status",
        F.coalesce("status", F.lit("not_pulled")).alias("status"),
        F.coalesce("quote_count", F.lit(0)).alias("quote_count"),
        "completed",
    )


def landed_or_fetched(landed: DataFrame, fetch: Callable[[DataFrame], DataFrame], workspace: Workspace) -> Callable[[DataFrame], DataFrame]:
    """A fetch that goes on after one that stopped: it requests only units without a usable
    pull among ``landed``, and returns the current one of these for the others.

    The pulls of the units are indexed first, so that their documents aren't parsed again
    whenever the choice is read.
    """

    def run(units: DataFrame) -> DataFrame:
        current = current_pulls(index_pulls(pulls_of_units(landed, units), workspace))
        missing = units.join(current, ["se", "quote_date"], "left_anti")
        columns = [*PULL_COLUMNS, *COPY_KEY]
        known = with_copy_key(landed).join(current.select(*COPY_KEY), COPY_KEY, "left_semi")
        return fetch(missing).select(*columns).unionByName(known.select(*columns))

    return run
