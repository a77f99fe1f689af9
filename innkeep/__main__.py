"""Command-line entry for schedulers: ``spark-submit innkeep/__main__.py <job> ...`` or
``python -m innkeep <job> ...``.

Runs one job: a report over a data folder (``--data``), a load of exported files or a stream
(``--source``). The result goes to a Parquet table (``--out``), a database table (``--jdbc-url`` and
``--jdbc-table``) or both.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from innkeep.plans import (bookings, forecasting, guests, hotels, loans, movies, players, quality, readings,
                           scores, staff, tickets)
from innkeep.sources.jdbc import nan_to_null, write_table
from innkeep.sources.store import replace_table
from innkeep.streaming import bookings as booking_streams
from innkeep.streaming import readings as reading_streams
from innkeep.streaming import tickets as ticket_streams

JOBS = {
    "enrich_bookings": bookings.enrich_bookings,
    "booking_rejects": bookings.booking_rejects,
    "bookings_upsert": bookings.bookings_upsert,
    "hotel_monthly_revenue_eur": bookings.hotel_monthly_revenue_eur,
    "guest_spend_summary": bookings.guest_spend_summary,
    "top_hotels_by_revenue": bookings.top_hotels_by_revenue,
    "late_booking_report": bookings.late_booking_report,
    "booking_lead_times": bookings.booking_lead_times,
    "booking_corrections": bookings.booking_corrections,
    "guest_return_rate": bookings.guest_return_rate,
    "hotel_revenue_restatements": bookings.hotel_revenue_restatements,
    "guests_current": guests.guests_current,
    "guests_history": guests.guests_history,
    "hotel_duplicate_clusters": hotels.hotel_duplicate_clusters,
    "all_tables_null_census": quality.all_tables_null_census,
    "movies_current": movies.movies_current,
    "clean_players": players.clean_players,
    "classify_readings": readings.classify_readings,
    "best_score_gate": scores.best_score_gate,
    "loan_scenario_series": loans.loan_scenario_series,
    "staff_dependency_violations": staff.staff_dependency_violations,
    "ticket_status_history": tickets.ticket_status_history,
    "ticket_lifecycle": tickets.ticket_lifecycle,
    "ticket_reopen_rate": tickets.ticket_reopen_rate,
    "ticket_cumulative_flow": tickets.ticket_cumulative_flow,
    "booking_cost_model": forecasting.booking_cost_model,
    "hotel_demand_forecast": forecasting.hotel_demand_forecast,
}

# Loads of exported files and runs of streams, which take their input from --source.
JOBS |= {
    "daily_booking_load": bookings.daily_booking_load,
    "load_catalogue": movies.load_catalogue,
    "booking_csv_ingest": bookings.booking_csv_ingest,
    "loan_workbook_load": loans.loan_workbook_load,
    "ticket_sheet_load": tickets.ticket_sheet_load,
    "booking_stream_enrich": booking_streams.booking_stream_enrich,
    "daily_booking_counts_stream": booking_streams.daily_booking_counts_stream,
    "booking_stream_windowed_counts": booking_streams.booking_stream_windowed_counts,
    "incremental_readings": reading_streams.incremental_readings,
    "hourly_readings_watermarked_stream": reading_streams.hourly_readings_watermarked_stream,
    "ticket_current_status_stream": ticket_streams.ticket_current_status_stream,
    "ticket_history_incremental": ticket_streams.ticket_history_incremental,
}

# Option that fills each parameter of a job.
OPTIONS = {"data_dir": "data", "folder": "source", "source": "source", "run_date": "date", "checkpoint": "checkpoint",
           "log_store": "log_store", "target": "target", "sink": "target", "quarantine": "target", "rejected": "target",
           "model_dir": "target"}


def job_arguments(job: Callable, args: argparse.Namespace, parser: argparse.ArgumentParser) -> dict:
    """The job's arguments from the command line; a missing or unused option ends the program."""
    found, used = {}, set()
    for name, parameter in inspect.signature(job).parameters.items():
        option = OPTIONS.get(name)
        if option is None or option in used:
            continue
        value = getattr(args, option)
        if value is not None:
            found[name] = value
            used.add(option)
        elif parameter.default is inspect.Parameter.empty:
            parser.error(f"{args.job} needs --{option.replace('_', '-')}")
    for option in sorted(set(OPTIONS.values()) - {"data"} - used):
        if getattr(args, option) is not None:
            parser.error(f"{args.job} takes no --{option.replace('_', '-')}")
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="innkeep", description="Run one innkeep job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data", help="folder with one Parquet file per raw table")
    parser.add_argument("--source", help="folder of exported files to load, or in which a stream's files land")
    parser.add_argument("--target", help="table folder for jobs that write a table of their own")
    parser.add_argument("--checkpoint", help="folder for a stream's progress")
    parser.add_argument("--log-store", help="folder for the log that ticket_history_incremental keeps")
    parser.add_argument("--date", type=dt.date.fromisoformat, help="run date of the daily load")
    parser.add_argument("--out", help="where to write the job's result table (Parquet)")
    parser.add_argument("--jdbc-url", help="database address; the result replaces --jdbc-table there")
    parser.add_argument("--jdbc-table", help="database table for the result")
    parser.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE",
                        help="connection setting such as driver=...; may be repeated")
    args = parser.parse_args(argv)
    if bool(args.jdbc_url) != bool(args.jdbc_table):
        parser.error("--jdbc-url and --jdbc-table go together")
    if any("=" not in option for option in args.jdbc_option):
        parser.error("--jdbc-option takes NAME=VALUE")
    job = JOBS[args.job]
    arguments = job_arguments(job, args, parser)
    result = job(SparkSession.builder.appName(f"innkeep-{args.job}").getOrCreate(), **arguments)
    if args.out:
        replace_table(result, args.out)
    if args.jdbc_url:
        write_table(nan_to_null(result), args.jdbc_url, args.jdbc_table, "overwrite",
                    dict(option.split("=", 1) for option in args.jdbc_option))


if __name__ == "__main__":
    main()
