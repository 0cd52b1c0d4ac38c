"""Payment type decoding."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Payment type codes and their descriptions; any other code decodes to NULL.
PAYMENT_DESCRIPTIONS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def payment_description(c: Column | str) -> Column:
    """CASE chain with no ELSE: unknown codes and NULL give NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = None
    for code, text in PAYMENT_DESCRIPTIONS.items():
        expr = (F.when(c == code, F.lit(text)) if expr is None
                else expr.when(c == code, F.lit(text)))
    return expr


def register_sql_functions(spark: SparkSession) -> None:
    """Make ``payment_type_description(code)`` callable from Spark SQL."""
    cases = " ".join(f"WHEN {code} THEN '{text}'" for code, text in PAYMENT_DESCRIPTIONS.items())
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code BIGINT) "
        f"RETURNS STRING RETURN CASE code {cases} END"
    )
