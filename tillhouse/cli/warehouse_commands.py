"""Commands to load, validate and query a warehouse."""

import json
import re
from argparse import Namespace
from contextlib import suppress
from datetime import date
from pathlib import Path
from typing import Any

from tillhouse.cli.options import (
    FILE_OPTIONS,
    OUTPUT_OPTIONS,
    SELECTION_OPTIONS,
    Command,
    assignment,
    parse_file_mapping,
    parse_selection,
    output_result,
    option,
)
from tillhouse.dashboard import panels
from tillhouse.dashboard.adhoc import run_query
from tillhouse.ingest.inference import DECLARED_TYPES
from tillhouse.ingest.loader import ingest_folder, require_loaded
from tillhouse.plans.audit import audit
from tillhouse.plans.database_copy import copy_tables, validate_database
from tillhouse.plans.refresh import RefreshOptions, refresh
from tillhouse.plans.warehouse import MART_LAYER, STAGING_LAYER, Warehouse
from tillhouse.quality.model_checks import check_models, require_checks_passed
from tillhouse.quality.raw_suites import (
    failure_cases,
    require_suites_passed,
    validate_raw,
)
from tillhouse.schemas import RAW_SCHEMAS
from tillhouse.session import start_session
from tillhouse.sources.database import Database
from tillhouse.sources.storage import materialize

_SALES_PANELS = {
    "all": lambda sales, selection: panels.build_all_panels(sales, selection).orderBy(
        "panel", "position"
    ),
    "kpis": lambda sales, selection: panels.kpis(sales, {"chosen": selection}).drop(
        "selection"
    ),
    "cards": lambda sales, selection: panels.build_kpi_cards(
        sales, {"chosen": selection}
    ).drop("selection"),
    "months": panels.monthly_trend,
    "categories": panels.top_categories,
    "states": panels.state_revenue,
}
_FILTERS_PANEL = "filters"


def _refresh(given: Namespace) -> None:
    """Load the CSV files, build and check the models, validate the raw tables and print an audit."""
    warehouse = _open(given)
    options = RefreshOptions(
        files=parse_file_mapping(given),
        declared_types=given.declared_types,
        check_first=given.check_first,
        retries=given.retries,
        retry_delay=given.retry_delay,
    )
    report = refresh(given.csv_folder, warehouse, options, given.run_id)
    warehouse.summarize()
    output_result(audit(warehouse, report).orderBy("layer", "relation"), given)
    report.raise_if_failed()


def _ingest(given: Namespace) -> None:
    """Ingest a folder of CSV files, overwriting the corresponding raw tables."""
    require_loaded(
        ingest_folder(
            given.csv_folder,
            _open(given).raw,
            parse_file_mapping(given),
            given.declared_types,
        )
    )


def _build(given: Namespace) -> None:
    """Rebuild and publish the staging views and marts from the raw tables."""
    warehouse = _open(given)
    warehouse.publish(warehouse.build())
    warehouse.summarize()
    output_result(warehouse.describe_models(), given)


def _check(given: Namespace) -> None:
    """Run all model checks on the staging views and the published marts."""
    results = materialize(check_models(_open(given).models()), "verdicts")
    output_result(results.orderBy("passed", "model", "column_name"), given)
    require_checks_passed(results.collect())


def _validate(given: Namespace) -> None:
    """Validate the raw orders, items and payments."""
    raw_tables = dict(_open(given).raw)
    results = materialize(validate_raw(raw_tables), "verdicts")
    if given.failure_cases:
        failure_cases(raw_tables).write.parquet(given.failure_cases)
    output_result(results.orderBy("suite"), given)
    require_suites_passed(results.collect())


def _dashboard(given: Namespace) -> None:
    """Show the sales dashboard, or one of its panels, filtered by date range and state."""
    selection = parse_selection(given)
    warehouse = _open(given)
    if given.panel == _FILTERS_PANEL:
        marts = warehouse.marts()
        output_result(
            panels.get_filter_options(marts.dim_customer, marts.dim_date), given
        )
    else:
        output_result(
            _SALES_PANELS[given.panel](warehouse.dashboard_sales(), selection), given
        )


def _sql(given: Namespace) -> None:
    """Run a query with bound parameters on the raw tables, staging views and published marts."""
    warehouse = _open(given)
    warehouse.register_all()
    parameters = {name: _parse_parameter_value(text) for name, text in given.param}
    output_result(run_query(warehouse.marts(), given.text, parameters), given)


def _list_failures(given: Namespace) -> None:
    """List the invalid values logged by failed refreshes, optionally filtered by run ID."""
    failures = _open(given).failures.read()
    output_result(
        failures.where(failures["run"] == given.run_id) if given.run_id else failures,
        given,
    )


def _export(given: Namespace) -> None:
    """Export the published marts or raw tables to the matching database schema, overwriting existing copies."""
    warehouse = _open(given)
    if given.raw:
        copy_tables(_database_from_args(given), warehouse.staging_schema, warehouse.raw)
    else:
        copy_tables(
            _database_from_args(given),
            warehouse.mart_schema,
            warehouse.marts().models(),
        )


def _validate_database(given: Namespace) -> None:
    """Validate the raw orders, items and payments that another program has loaded into a database."""
    results = validate_database(
        start_session(), _database_from_args(given), given.schema, given.failure_cases
    )
    output_result(results.orderBy("suite", "check_name", "column_name"), given)
    require_suites_passed(results.collect())


def _database_from_args(given: Namespace) -> Database:
    properties = (
        json.loads(Path(given.properties).read_text(encoding="utf-8"))
        if given.properties
        else {}
    )
    return Database(given.url, properties, given.connections)


def _open(given: Namespace) -> Warehouse:
    return Warehouse(
        start_session(), given.warehouse, given.staging_schema, given.mart_schema
    )


def _parse_parameter_value(text: str) -> Any:
    """Parse an ISO date or a JSON value such as a number or list, falling back to the raw string."""
    with suppress(ValueError):
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
            else json.loads(text)
        )
    return text


_SOURCE_OPTIONS = (
    option("csv_folder", "the folder with the delivered CSV files"),
    *FILE_OPTIONS,
    option(
        "--usual-types",
        "give all known columns their usual type if it fits, so that ids of digits only stay text",
        dest="declared_types",
        action="store_const",
        const=RAW_SCHEMAS,
        default=DECLARED_TYPES,
    ),
)
_WAREHOUSE_OPTIONS = (
    option("warehouse", "the warehouse's folder"),
    option(
        "--staging-schema",
        f"the catalog schema of raw tables and staging views (default: {STAGING_LAYER})",
    ),
    option("--mart-schema", f"the catalog schema of the marts (default: {MART_LAYER})"),
)
_RUN_OPTIONS = (
    option(
        "--check-first",
        "publish the new marts only if every check passes",
        action="store_true",
    ),
    option("--run-id", "name the run; giving the name of a stopped run continues it"),
    option(
        "--retries",
        "further attempts at a step (default: %(default)s)",
        type=int,
        default=RefreshOptions.retries,
    ),
    option(
        "--retry-delay",
        "seconds between attempts (default: %(default)s)",
        type=float,
        default=300,
    ),
)
_FAILURE_CASES_OPTION = option(
    "--failure-cases",
    "write every offending value to this new Parquet folder",
    metavar="FOLDER",
)
_PANEL_OPTION = option(
    "--panel",
    "what to show (default: %(default)s)",
    choices=[*_SALES_PANELS, _FILTERS_PANEL],
    default="all",
)
_QUERY_OPTIONS = (
    option("text", "the query, with markers such as :start"),
    option(
        "--param",
        "bind a date, a JSON value or a text to a marker; may be repeated",
        metavar="NAME=VALUE",
        type=assignment,
        action="append",
        default=[],
    ),
)
_DATABASE_OPTIONS = (
    option("url", "the JDBC URL of the database"),
    option(
        "--properties",
        "a JSON file of connection properties, such as user and password",
        metavar="FILE",
    ),
    option(
        "--connections",
        "connections to open (default: %(default)s)",
        type=int,
        default=Database.connections,
    ),
)
_RAW_OPTION = option(
    "--raw", "copy the raw tables instead of the marts", action="store_true"
)
_SCHEMA_OPTION = option(
    "--schema",
    "the database schema of the raw tables (default: %(default)s)",
    default=STAGING_LAYER,
)

COMMANDS = (
    Command(
        "refresh",
        _refresh,
        [*_SOURCE_OPTIONS, *_WAREHOUSE_OPTIONS, *_RUN_OPTIONS, *OUTPUT_OPTIONS],
    ),
    Command("ingest", _ingest, [*_SOURCE_OPTIONS, *_WAREHOUSE_OPTIONS]),
    Command("build", _build, [*_WAREHOUSE_OPTIONS, *OUTPUT_OPTIONS]),
    Command("check", _check, [*_WAREHOUSE_OPTIONS, *OUTPUT_OPTIONS]),
    Command(
        "validate",
        _validate,
        [*_WAREHOUSE_OPTIONS, _FAILURE_CASES_OPTION, *OUTPUT_OPTIONS],
    ),
    Command(
        "failures",
        _list_failures,
        [
            *_WAREHOUSE_OPTIONS,
            option("--run-id", "the run whose values to list"),
            *OUTPUT_OPTIONS,
        ],
    ),
    Command(
        "dashboard",
        _dashboard,
        [*_WAREHOUSE_OPTIONS, _PANEL_OPTION, *SELECTION_OPTIONS, *OUTPUT_OPTIONS],
    ),
    Command("sql", _sql, [*_WAREHOUSE_OPTIONS, *_QUERY_OPTIONS, *OUTPUT_OPTIONS]),
    Command("export", _export, [*_WAREHOUSE_OPTIONS, *_DATABASE_OPTIONS, _RAW_OPTION]),
    Command(
        "validate-database",
        _validate_database,
        [*_DATABASE_OPTIONS, _SCHEMA_OPTION, _FAILURE_CASES_OPTION, *OUTPUT_OPTIONS],
    ),
)
