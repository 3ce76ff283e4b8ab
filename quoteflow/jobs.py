"""Ready-to-run jobs over a folder of input tables.

Each job takes a ``SparkSession`` and the folder holding the Parquet tables
(``quote_pulls``, ``login_replies``, ``file_load_log``, ``db_load_log``,
``bank_holidays``, ``markets``, and for some ``unlanded_replies`` or ``stage_runs``) and returns a DataFrame. The run clock and window
come from :class:`quoteflow.plans.params.RunParams` (Spark conf, else the example
snapshot's clock). Jobs that write do so under a fresh folder of the session's
shared checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow import codes, schemas
from quoteflow.functions import (
    alert_stage_id,
    canonical_id,
    date_part,
    day_of_week,
    day_text,
    id_exchange,
    id_text,
    in_window,
    mentions,
)
from quoteflow.operators import calendar, db_log, file_log, history, moves, pulls, reports
from quoteflow.plans import backfill as backfill_plan
from quoteflow.plans import cycle as cycle_plan
from quoteflow.plans import loading
from quoteflow.plans import today as today_plan
from quoteflow.plans import warehouse
from quoteflow.plans.params import RunParams
from quoteflow.plans import stage_runs, stages
from quoteflow.plans.stages import file_log_table
from quoteflow.sources import jdbc
from quoteflow.sources.store import Workspace, replace_table, shared_root
from quoteflow.sources.tables import Tables


# When the example tables were taken: the clock of jobs whose session sets none.
TABLES_TAKEN = dt.datetime(2024, 3, 15, 17, 0, 0)


def _setup(spark: SparkSession, tables_dir: str) -> tuple[Tables, RunParams]:
    return Tables(spark, tables_dir), RunParams.from_conf(spark, TABLES_TAKEN)


def _workspace(spark: SparkSession, job: str) -> Workspace:
    base = Workspace(spark, shared_root(spark))
    return Workspace(spark, base.fresh("quoteflow", job))


def _documents(t: Tables, job: str) -> DataFrame:
    """The landed pulls with their documents parsed."""
    return loading.save_documents(t.pulls(), _workspace(t.spark, job))


# -- calendar -------------------------------------------------------------------


def date_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar days of the backfill window before ``as_of``; none when no exchange is served."""
    t, p = _setup(spark, tables_dir)
    return calendar.date_spine(spark, p.as_of, p.days_back, t.served())


def today_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served exchange with ``as_of`` when ``as_of`` trades."""
    t, p = _setup(spark, tables_dir)
    return calendar.today_candidates(t.served(), t.holidays(), p.as_of)


def weekdays_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extraction-log rows whose unit date falls Monday to Friday."""
    t, _ = _setup(spark, tables_dir)
    return calendar.weekdays_only(t.file_log(), "file_extraction_date").select(
        "seq_no", "file_extraction_id", "file_extraction_date"
    )


def exclude_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window days that are not closures (``NOT IN`` semantics)."""
    t, p = _setup(spark, tables_dir)
    return calendar.exclude_holidays(calendar.date_spine(spark, p.as_of, p.days_back), t.holidays())


def trading_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekdays of the window that are not closures."""
    t, p = _setup(spark, tables_dir)
    return calendar.trading_days(calendar.date_spine(spark, p.as_of, p.days_back), t.holidays())


def holiday_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closure list cut to dates."""
    t, _ = _setup(spark, tables_dir)
    return t.holidays()


# -- extraction log ----------------------------------------------------------


def _grid(t: Tables, p: RunParams) -> DataFrame:
    return backfill_plan.backfill_grid(t.file_log(), t.holidays(), t.served(), p)


def file_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending log rows for every served exchange and trading day of the window."""
    t, p = _setup(spark, tables_dir)
    return file_log.file_log_entries(_grid(t, p), p.now, codes.BACKFILL_SOURCE)


def read_file_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extraction log read with its fixed schema."""
    t, _ = _setup(spark, tables_dir)
    return t.file_log()


def log_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending rows of the quote package."""
    t, _ = _setup(spark, tables_dir)
    return file_log.log_by_status(t.file_log(), codes.QUOTE_PACKAGE, codes.PENDING)


def log_for_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log rows whose ID mentions ``NYSE`` (substring, any case)."""
    t, _ = _setup(spark, tables_dir)
    return file_log.log_for_exchange(t.file_log(), "NYSE")


def date_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date fields the jobs derive from each log row."""
    t, p = _setup(spark, tables_dir)
    log = t.file_log()
    return log.select(
        "seq_no",
        day_text("file_extraction_date").alias("day_text"),
        id_text("file_extraction_date").alias("id_text"),
        day_of_week("file_extraction_date").alias("day_of_week"),
        date_part("file_extraction_date").alias("extraction_day"),
        id_exchange("file_extraction_id").alias("id_exchange"),
        in_window(date_part("file_extraction_date"), p.as_of, p.days_back).alias("in_window"),
    )


def value_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID building, substring matching and NULL logic on each log row."""
    t, _ = _setup(spark, tables_dir)
    log = t.file_log()
    canonical = canonical_id("file_extraction_date", "file_extraction_id")
    pending = (F.col("data_package_id") == codes.QUOTE_PACKAGE) & (F.col("file_processed_flag") == codes.PENDING)
    return log.select(
        "seq_no",
        alert_stage_id("file_extraction_date").alias("stage_id"),
        canonical.alias("canonical_id"),
        (canonical == F.col("file_extraction_id")).alias("id_matches"),
        mentions("file_extraction_id", "NYSE").alias("has_nyse"),
        F.coalesce(pending, F.lit(False)).alias("pending"),
    )


def _candidates(t: Tables, p: RunParams) -> DataFrame:
    return file_log.candidate_units(_grid(t, p))


def exclude_logged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window candidates without a quote-package row of the same ID and date."""
    t, p = _setup(spark, tables_dir)
    return file_log.exclude_logged(_candidates(t, p), t.file_log())


def exclude_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window candidates not yet done under any ID naming the exchange."""
    t, p = _setup(spark, tables_dir)
    return file_log.exclude_processed(_candidates(t, p), t.file_log(), t.served(), match=p.match)


def plan_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending log rows for the trading days the log is missing."""
    t, p = _setup(spark, tables_dir)
    return backfill_plan.plan_backfill(t.file_log(), t.holidays(), t.served(), p)


def order_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planned days numbered oldest first."""
    t, p = _setup(spark, tables_dir)
    return file_log.order_plan(backfill_plan.plan_backfill(t.file_log(), t.holidays(), t.served(), p))


def append_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with the backfill plan appended, saved as a new snapshot."""
    t, p = _setup(spark, tables_dir)
    log = file_log_table(_workspace(spark, "append_log"), t.path("file_load_log"))
    current = log.read()
    return log.commit(file_log.append_log(current, backfill_plan.plan_backfill(current, t.holidays(), t.served(), p)))


def pending_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NYSE's pending units numbered in ID order."""
    t, _ = _setup(spark, tables_dir)
    return file_log.pending_units(t.file_log(), "NYSE")


def oldest_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest pending date and smallest pending ID, each on its own."""
    t, _ = _setup(spark, tables_dir)
    return file_log.oldest_pending(t.file_log())


def next_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The oldest pending unit, or no row."""
    t, _ = _setup(spark, tables_dir)
    return file_log.next_unit(file_log.oldest_pending(t.file_log()))


def oldest_pending_per_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each served exchange's oldest pending unit."""
    t, _ = _setup(spark, tables_dir)
    return file_log.oldest_pending_per_exchange(t.file_log(), t.served())


def upsert_file_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with today's units inserted or reopened."""
    t, p = _setup(spark, tables_dir)
    entries = today_plan.today_entries(t.served(), t.holidays(), p)
    return file_log.upsert_file_log(t.file_log(), entries, p.now)


def register_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's quote rows after registering or reopening them, saved as a new snapshot."""
    t, p = _setup(spark, tables_dir)
    log = file_log_table(_workspace(spark, "register_today"), t.path("file_load_log"))
    served = t.served()
    entries = today_plan.today_entries(served, t.holidays(), p)
    changed = log.commit(file_log.upsert_file_log(log.read(), entries, p.now))
    ids = entries.select("file_extraction_id")
    return changed.where(F.col("data_package_id") == codes.QUOTE_PACKAGE).join(ids, "file_extraction_id", "left_semi").select(
        *schemas.FILE_LOG_COLUMNS
    )


def _loadable_ids(t: Tables) -> DataFrame:
    units = file_log.pending_quote_units(t.file_log())
    return loading.quotes_for_units(units, t.pulls()).select("file_extraction_id")


def complete_file_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with every loadable pending unit marked done."""
    t, p = _setup(spark, tables_dir)
    return file_log.complete_file_log(t.file_log(), _loadable_ids(t), p.now)


# -- alert-stage log -----------------------------------------------------------


def _completed_days(t: Tables) -> DataFrame:
    """``yyyyMMdd`` of the rows that completing the loadable units would change."""
    rows = file_log.log_by_status(t.file_log()).join(_loadable_ids(t), "file_extraction_id", "left_semi")
    return rows.select(day_text("file_extraction_date").alias("quote_date"))


def db_log_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert-stage rows for the dates that completing the loadable units covers."""
    t, p = _setup(spark, tables_dir)
    return db_log.db_log_entries(db_log.stage_ids(_completed_days(t)), p.now)


def upsert_db_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert-stage log with those dates opened."""
    t, p = _setup(spark, tables_dir)
    return db_log.upsert_db_log(t.db_log(), db_log.db_log_entries(db_log.stage_ids(_completed_days(t)), p.now))


def complete_db_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert-stage log with those dates closed."""
    t, p = _setup(spark, tables_dir)
    return db_log.complete_db_log(t.db_log(), db_log.stage_ids(_completed_days(t)), p.now)


def open_alert_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert-stage runs opened and never closed."""
    t, _ = _setup(spark, tables_dir)
    return db_log.open_alert_stages(t.db_log())


# -- pulls and quotes ------------------------------------------------------------


def dedupe_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pulls with copies removed."""
    t, _ = _setup(spark, tables_dir)
    return pulls.dedupe_pulls(t.pulls())


def classify_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pull's status; unusable pulls are also written to a quarantine.

    Documents are parsed once: the compact classification is saved, and both the
    quarantine and the result are read from it.
    """
    t, _ = _setup(spark, tables_dir)
    ws = _workspace(spark, "classify_pulls")
    status_path = ws.path("pull_status")
    pulls.classify_pulls(t.pulls()).write.parquet(status_path)
    classified = spark.read.parquet(status_path)
    classified.where(~pulls.is_usable()).write.parquet(ws.path("quarantine"))
    return classified.select("pull_id", "se", "quote_date", "pulled_at", "status", "quote_count", "message")


def login_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token, message and success of each login reply."""
    t, _ = _setup(spark, tables_dir)
    return reports.login_tokens(t.logins())


def login_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logins without a usable token, with the pulls that used them."""
    t, _ = _setup(spark, tables_dir)
    return reports.login_failures(t.logins(), t.pulls())


def flatten_quote_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw attribute text of every quote element of every usable pull."""
    t, _ = _setup(spark, tables_dir)
    return pulls.flatten_quote_xml(t.pulls()).select(*pulls.flat_text_columns())


def project_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quote elements of every usable pull, typed."""
    t, _ = _setup(spark, tables_dir)
    return pulls.project_quotes(pulls.flatten_quote_xml(t.pulls()))


def current_unit_pull(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each unit's current pull with its pull counts."""
    t, _ = _setup(spark, tables_dir)
    return pulls.current_unit_pull(pulls.pull_outcomes(t.pulls()))


def current_unit_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed quotes of each unit's current pull."""
    t, _ = _setup(spark, tables_dir)
    return pulls.current_unit_quotes(_documents(t, "current_unit_quotes"))


def pull_attempts_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit: pulls, usable pulls, pulls without response, and their times."""
    t, _ = _setup(spark, tables_dir)
    return reports.pull_attempts_per_unit(pulls.pull_outcomes(t.pulls()))


def restated_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose usable pulls hold different versions of the day."""
    t, _ = _setup(spark, tables_dir)
    return reports.restated_units(t.pulls())


def repeated_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols occurring more than once in a unit's current document."""
    t, _ = _setup(spark, tables_dir)
    return reports.repeated_symbols(_documents(t, "repeated_symbols"))


def quote_conversion_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute values that are present but do not convert to numbers."""
    t, _ = _setup(spark, tables_dir)
    return reports.quote_conversion_failures(t.pulls())


def empty_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units whose current document is empty, marked by whether the date trades."""
    t, _ = _setup(spark, tables_dir)
    return reports.empty_days(pulls.pull_outcomes(t.pulls()), t.holidays())


def quotes_for_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each pending unit matched to its current usable pull."""
    t, _ = _setup(spark, tables_dir)
    return loading.quotes_for_units(file_log.pending_quote_units(t.file_log()), t.pulls())


def outstanding_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes of every outstanding unit: planned days plus units already pending."""
    t, p = _setup(spark, tables_dir)
    log, served = t.file_log(), t.served()
    planned = backfill_plan.plan_backfill(log, t.holidays(), served, p)
    pending = backfill_plan.served_pending_units(log, served)
    units = (
        planned.select(id_exchange("file_extraction_id").alias("se"), day_text("file_extraction_date").alias("quote_date"))
        .unionByName(pending.select("se", "quote_date"))
        .dropDuplicates(["se", "quote_date"])
        .withColumn("file_extraction_id", F.lit(None).cast("string"))
    )
    chosen = loading.choose_pulls(units, pulls.pull_outcomes(pulls.pulls_of_units(t.pulls(), units)))
    return pulls.typed_quotes(pulls.quote_elements(t.pulls(), chosen))


# -- loading and stages --------------------------------------------------------------


def load_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged batch of every pending unit's current quotes."""
    t, _ = _setup(spark, tables_dir)
    ws = _workspace(spark, "load_units")
    return loading.load_units(file_log.pending_quote_units(t.file_log()), t.pulls(), ws).staged


def replace_staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after replacing it with the batch."""
    t, _ = _setup(spark, tables_dir)
    ws = _workspace(spark, "replace_staging")
    return loading.load_units(file_log.pending_quote_units(t.file_log()), t.pulls(), ws).staged


def export_quotes_jdbc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the staged batch into a relational table.

    The database is an in-memory Derby inside this Spark process; credentials, if any,
    come from ``QUOTEFLOW_JDBC_USER`` / ``QUOTEFLOW_JDBC_PASSWORD``.
    """
    t, _ = _setup(spark, tables_dir)
    ws = _workspace(spark, "export_quotes_jdbc")
    staged = loading.load_units(file_log.pending_quote_units(t.file_log()), t.pulls(), ws).staged
    url = "jdbc:derby:memory:quoteflow;create=true"
    props = jdbc.credentials_from_env("QUOTEFLOW_JDBC_USER", "QUOTEFLOW_JDBC_PASSWORD", "org.apache.derby.jdbc.EmbeddedDriver")
    return jdbc.export_quotes(staged, url, "EOD", props)


def run_load_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load stage's output for the batch; its units are completed afterwards."""
    t, p = _setup(spark, tables_dir)
    ws = _workspace(spark, "run_load_stage")
    log = file_log_table(ws, t.path("file_load_log"))
    result = loading.load_units(file_log.pending_quote_units(log.read()), t.pulls(), ws)
    return stages.run_load_stage(result.staged, result.loaded, log, ws, p.now).output


def run_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extraction log after a backfill run."""
    t, p = _setup(spark, tables_dir)
    return backfill_plan.run_backfill(t, _workspace(spark, "run_backfill"), p).log


def run_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extraction log after today's run."""
    t, p = _setup(spark, tables_dir)
    return today_plan.run_today(t, _workspace(spark, "run_today"), p).log


def run_alert_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert-stage log after today's run."""
    t, p = _setup(spark, tables_dir)
    return today_plan.run_today(t, _workspace(spark, "run_alert_stage"), p).db_log


def run_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extraction log after a backfill followed by today's run."""
    t, p = _setup(spark, tables_dir)
    return cycle_plan.run_cycle(t, _workspace(spark, "run_cycle"), p).log


# -- monitoring -----------------------------------------------------------------------


def stuck_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending units without a usable document, with their latest attempt."""
    t, _ = _setup(spark, tables_dir)
    return reports.stuck_units(t.file_log(), pulls.pull_outcomes(t.pulls()))


def late_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Done units that received newer usable documents after completion."""
    t, _ = _setup(spark, tables_dir)
    return reports.late_restatements(t.file_log(), pulls.pull_outcomes(t.pulls()))


def unit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status of every served exchange and trading day of the window."""
    t, p = _setup(spark, tables_dir)
    return reports.unit_coverage(t.file_log(), _grid(t, p), pulls.pull_outcomes(t.pulls()))


def partial_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents without symbols that the days before and after have."""
    t, _ = _setup(spark, tables_dir)
    return reports.partial_documents(_documents(t, "partial_documents"))


def backfill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange, the stretches of trading days that the extraction log is missing."""
    t, p = _setup(spark, tables_dir)
    planned = backfill_plan.plan_backfill(t.file_log(), t.holidays(), t.served(), p)
    missing = planned.select(id_exchange("file_extraction_id").alias("se"), date_part("file_extraction_date").alias("extraction_date"))
    days = calendar.trading_days(calendar.date_spine(spark, p.as_of, p.days_back), t.holidays())
    return reports.backfill_gaps(missing, days)


def ambiguous_unit_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote IDs that name two or more served exchanges."""
    t, _ = _setup(spark, tables_dir)
    return reports.ambiguous_unit_ids(t.file_log(), t.served())


def plan_blockers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served exchanges whose whole plan a NULL date empties."""
    t, _ = _setup(spark, tables_dir)
    return reports.plan_blockers(t.file_log(), t.holidays(), t.served())


def log_landing_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per served exchange, mismatches between the log and the landed documents."""
    t, _ = _setup(spark, tables_dir)
    return reports.log_landing_reconciliation(t.file_log(), t.served(), pulls.pull_outcomes(t.pulls()))


def pending_backlog_by_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per served exchange, the size and age of its pending queue."""
    t, p = _setup(spark, tables_dir)
    return reports.pending_backlog_by_exchange(t.file_log(), t.served(), p.as_of, p.days_back)


# -- history ------------------------------------------------------------------------------


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's closes with the close before."""
    t, _ = _setup(spark, tables_dir)
    return history.price_changes(_documents(t, "price_changes"))


def unusual_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closes that moved outside the range that their symbol had kept to until then."""
    t, _ = _setup(spark, tables_dir)
    ws = _workspace(spark, "unusual_moves")
    changes = history.price_changes(loading.save_documents(t.pulls(), ws)).select("se", "symbol", "eod_date", "ratio")
    return moves.watch_moves(replace_table(changes, ws.path("changes"), changes.schema), moves.range_store(spark, ws.path("ranges")))


def login_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per login, the units fetched with its token and how the service answered."""
    t, _ = _setup(spark, tables_dir)
    return history.login_usage(t.logins(), t.pulls(), t.unlanded())


def stage_output_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unit, which pulls its stage output was made from over time."""
    t, _ = _setup(spark, tables_dir)
    return history.stage_output_history(t.stage_runs(), t.pulls())


def _replayed(t: Tables, ws: Workspace):
    """The landed documents, and a store with the output of all recorded stage runs."""
    documents, store = loading.save_documents(t.pulls(), ws), stage_runs.run_output(t.spark, ws.path("run_output"))
    stage_runs.replay_runs(t.stage_runs(), documents, store)
    return documents, store


def rebuild_stage_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load stage's output, rebuilt from its recorded runs and compacted."""
    t, _ = _setup(spark, tables_dir)
    _, store = _replayed(t, _workspace(spark, "rebuild_stage_output"))
    store.compact()
    return store.read()


def refresh_stage_output(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes that change in the stage output when it takes up all restated documents."""
    t, p = _setup(spark, tables_dir)
    ws = _workspace(spark, "refresh_stage_output")
    documents, store = _replayed(t, ws)
    runs = ws.snapshots("stage_runs", schemas.STAGE_RUNS, t.path("stage_runs"))
    return stage_runs.refresh_output(store, runs, documents, ws, p.now)


def quote_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value that a quote had over its unit's pulls, with the time it was known."""
    t, _ = _setup(spark, tables_dir)
    return history.quote_versions(_documents(t, "quote_versions"))


# -- downstream stage bodies ------------------------------------------------------------


def vault_load_stage_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default load stage applied to the batch of pending units."""
    t, p = _setup(spark, tables_dir)
    ws = _workspace(spark, "vault_load_stage_body")
    staged = loading.load_units(file_log.pending_quote_units(t.file_log()), t.pulls(), ws).staged
    return warehouse.vault_load_stage(staged, p.now)


def alert_stage_body(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default alert stage over every open alert-stage date and its current quotes."""
    t, _ = _setup(spark, tables_dir)
    open_rows = t.db_log().where(
        (F.col("data_package_id") == codes.ALERT_PACKAGE) & ~F.coalesce(F.col("db_processed_flag") == codes.DONE, F.lit(False))
    )
    return warehouse.alert_stage(open_rows, pulls.current_unit_quotes(t.pulls()))


# -- operational views -------------------------------------------------------------------


def pending_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending quote units of the served exchanges that a load would leave pending, and why.

    ``reason`` is the status of the unit's latest pull (``error_reply``, ``not_xml``,
    ``no_response``) or ``not_pulled`` when nothing landed for it.
    """
    t, _ = _setup(spark, tables_dir)
    units = backfill_plan.served_pending_units(t.file_log(), t.served())
    return loading.unloadable_units(units, pulls.pull_outcomes(pulls.pulls_of_units(t.pulls(), units)))


def quote_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed unit, how many quotes of its current document break each alert rule."""
    t, _ = _setup(spark, tables_dir)
    return warehouse.quote_sanity(pulls.current_unit_quotes(_documents(t, "quote_sanity")))
