"""Service-desk status texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Short codes of the history report: registered -> "З", closed -> "ЗТ"; other statuses verbatim.
STATUS_CODES: dict[str, str] = {"Зарегистрирован": "З", "Закрыт": "ЗТ"}
CLOSED_STATUS = "Закрыт"
HISTORY_TIME_FORMAT = "dd.MM.yy HH.mm"


def short_status(status: Column | str, codes: dict[str, str] | None = None) -> Column:
    """Recode known statuses; others pass unchanged; NULL becomes empty text."""
    s = F.col(status) if isinstance(status, str) else status
    expr = None
    for long, short in (STATUS_CODES if codes is None else codes).items():
        expr = (F.when if expr is None else expr.when)(s == long, F.lit(short))
    expr = s if expr is None else expr.otherwise(s)
    return F.coalesce(expr, F.lit(""))


def history_entry(seconds: Column | str, status: Column | str, fmt: str = HISTORY_TIME_FORMAT) -> Column:
    """'<dd.MM.yy HH.mm> <short status>' in the session zone (jobs run in UTC); NULL time gives NULL."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.concat(F.date_format(F.timestamp_seconds(s), fmt), F.lit(" "), short_status(status))
