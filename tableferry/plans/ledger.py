"""Append-only ledger that makes a migration restartable and is retained as the job history."""

from __future__ import annotations

import itertools
import json
import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession

from tableferry.errors import summarise_error
from tableferry.frames import aggregate
from tableferry.operators.history import LEDGER_SCHEMA, STEP_KEY, latest_entry_expr
from tableferry.sources.files import Folder, escape_glob

log = logging.getLogger(__name__)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read all entries in a ledger folder, for use with ``operators.history``."""
    return spark.read.json(escape_glob(path), LEDGER_SCHEMA, mode="FAILFAST")


class Ledger:
    """Tracks one run's steps in a database's ledger, a folder with one small JSON file per entry."""

    def __init__(self, spark: SparkSession, path: str, db_name: str) -> None:
        self._folder = Folder(spark, path)
        self._db_name = db_name
        steps = (
            _latest_entries(read_ledger(spark, path))
            if self._folder.count("entry-*.json")
            else []
        )
        self._done = {
            (step.db_name, step.stage, step.table_name)
            for step in steps
            if step.status == "done"
        }
        self._entry_ids = itertools.count(
            max((step.last_id for step in steps), default=0) + 1
        )
        self.run_id = max((step.last_run for step in steps), default=0) + 1
        if steps:
            log.info(
                "%s: run %d resumes after %d finished steps",
                db_name,
                self.run_id,
                len(self._done),
            )

    def is_done(self, stage: str, table_name: str | None = None) -> bool:
        """Return whether the step was completed in this run or an earlier one."""
        return (self._db_name, stage, table_name) in self._done

    def run_step(
        self, stage: str, table_name: str | None, action: Callable[[], int | None]
    ) -> None:
        """Run a step unless already completed. Load actions return a row count; errors are logged and re-raised."""
        if self.is_done(stage, table_name):
            return
        start_time = time.monotonic()
        self._record(stage, table_name, "started")
        try:
            rows_loaded = action()
        except Exception as error:
            elapsed = time.monotonic() - start_time
            self._record(
                stage,
                table_name,
                "failed",
                elapsed_seconds=elapsed,
                message=summarise_error(error),
            )
            raise
        self._record(
            stage,
            table_name,
            "done",
            elapsed_seconds=time.monotonic() - start_time,
            rows_loaded=rows_loaded,
        )
        self._done.add((self._db_name, stage, table_name))

    def _record(
        self,
        stage: str,
        table_name: str | None,
        status: str,
        **details: float | str | None,
    ) -> None:
        entry = {
            "entry_id": next(self._entry_ids),
            "run_id": self.run_id,
            "db_name": self._db_name,
            "table_name": table_name,
            "stage": stage,
            "status": status,
            "logged_at": datetime.now(UTC)
            .replace(tzinfo=None)
            .isoformat(timespec="microseconds"),
            **details,
        }
        self._folder.create_text(
            f"entry-{entry['entry_id']:010d}.json", json.dumps(entry) + "\n"
        )
        log.info(
            "%s: %s of %s %s",
            self._db_name,
            stage,
            table_name or "the database",
            status,
        )


def _latest_entries(ledger_df: DataFrame) -> list[Row]:
    status_expr = f"{latest_entry_expr('status')}.status"
    return aggregate(
        ledger_df,
        STEP_KEY,
        status=status_expr,
        last_id="max(entry_id)",
        last_run="max(run_id)",
    ).collect()
