"""Weather replies: status gate, temperature extraction and the warm/cold label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

OK_STATUS = 200
WARM_ABOVE = 15.0

# Only the path the jobs read is declared; any other content of the body is ignored.
_BODY = T.StructType([T.StructField("main", T.StructType([T.StructField("temp", T.DoubleType())]))])


def accepted(status: Column | str, ok: int = OK_STATUS) -> Column:
    """True exactly when the status equals ``ok``; NULL status is not accepted."""
    s = F.col(status) if isinstance(status, str) else status
    return s.eqNullSafe(F.lit(ok))


def temperature(body: Column | str) -> Column:
    """``main.temp`` as a double; NULL when missing, null, quoted, NaN or the body isn't valid JSON.

    Spark's parser stops after the first complete value. As the only element of an array, a body with
    anything behind that value is malformed too.
    """
    b = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(F.concat(F.lit("["), b, F.lit("]")), T.ArrayType(_BODY), {
        "mode": "PERMISSIVE", "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"})
    t = F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0)).getField("main").getField("temp"))
    return F.nanvl(t, F.lit(None).cast("double"))


def threshold_label(value: Column | str, threshold: float = WARM_ABOVE,
                    above: str = "warm", otherwise: str = "cold") -> Column:
    """``above`` when value > threshold, ``otherwise`` when <= threshold, NULL when NULL or NaN."""
    v = F.col(value) if isinstance(value, str) else value
    v = F.nanvl(v.cast("double"), F.lit(None).cast("double"))
    return F.when(v > threshold, F.lit(above)).when(v <= threshold, F.lit(otherwise))
