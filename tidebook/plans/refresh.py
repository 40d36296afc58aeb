"""The weekly refresh: load a release, rebuild the models and test them."""

import hashlib
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from tidebook.plans import build, load
from tidebook.quality.rules import QualityReport, run_tests
from tidebook.schema import RAW_TABLES
from tidebook.sources.warehouse import Warehouse

LOADED = "loaded"
COMBINED = "combined"
SUMMARISED = "summarised"


@dataclass(frozen=True)
class RefreshReport:
    """Load reports from this attempt and data quality test results for the marts."""

    loads: list[load.LoadReport]
    quality: QualityReport


def refresh(
    warehouse: Warehouse,
    release: str,
    run_id: str | None = None,
    strict: bool = False,
    on_progress: Callable[[str], None] = lambda stage: None,
) -> RefreshReport:
    """Reload the raw tables, rebuild all models and test the marts. Test failures do not trigger a rollback.

    Each table is replaced atomically, so it stays readable if the run is interrupted. Rerunning with the same
    `run_id` skips completed tables. These are identified by a fingerprint of the run ID and input versions in
    their directory name, so there is no separate checkpoint log to keep in sync.

    Args:
        warehouse: The raw, staging and marts databases.
        release: Directory containing the release's CSV files.
        run_id: Identifier for this run of the release, such as its date. If omitted, every table is rebuilt.
        strict: Fail on an unparseable number instead of excluding its row.
        on_progress: Called with `LOADED`, `COMBINED` and `SUMMARISED` as each stage completes.
    """
    run_id = run_id or uuid.uuid4().hex
    load_reports = load.load_release(
        warehouse, release, _fingerprint_inputs(run_id, release)
    )
    on_progress(LOADED)
    build.build_combined(
        warehouse,
        strict,
        _fingerprint_inputs(
            run_id, strict, [warehouse.raw(n).version() for n in RAW_TABLES]
        ),
    )
    on_progress(COMBINED)
    build.build_summaries(
        warehouse,
        _fingerprint_inputs(run_id, warehouse.mart("mart_trade_combined").version()),
    )
    on_progress(SUMMARISED)
    return RefreshReport(load_reports, run_tests(warehouse.marts()))


def _fingerprint_inputs(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
