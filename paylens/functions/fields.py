"""Column expressions derived from individual payment fields.

``quoted`` means the value comes from a plain comma split and still has its enclosing double
quotes. Substrings are not validated: short input gives a shorter result, and nulls propagate.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.quoting import identifier
from paylens.schemas import AMOUNT, DISPUTE_STATUS, PAYMENT_DATE

_MONTH_DAY_YEAR = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"


def zip_prefix(zip_code: str = "recipient_zip_code", quoted: bool = False) -> Column:
    """Return the five-digit prefix of a ZIP code."""
    return F.substring(zip_code, 2 if quoted else 1, 5)


def month_prefix(date: str = PAYMENT_DATE, quoted: bool = False) -> Column:
    """Return a date string up to and including its two month digits."""
    return F.substring(date, 1, 3 if quoted else 2)


def date_suffix(date: str = PAYMENT_DATE, quoted: bool = False) -> Column:
    """Return a date string from its second month digit onward, so January and November collide."""
    return F.substr(F.col(date), F.lit(3 if quoted else 2))


def is_disputed(status: str = DISPUTE_STATUS, quoted: bool = False) -> Column:
    """Check whether the status is anything but exactly ``No``. Null counts as disputed."""
    return ~F.col(status).eqNullSafe(_quote_if_needed("No", quoted))


def dispute_label(status: str = DISPUTE_STATUS, quoted: bool = False) -> Column:
    """Return the training label: 1 if :func:`is_disputed` is true, otherwise 0."""
    return is_disputed(status, quoted).cast("int")


def strict_dispute_label(status: str = DISPUTE_STATUS, quoted: bool = False) -> Column:
    """Return 1 for ``yes``, 0 for ``no`` (ignoring ASCII case) and null for anything else."""

    def status_matches(value: str) -> Column:
        return F.col(status).rlike(rf"(?i)\A{_quote_if_needed(value, quoted)}\z")

    return F.when(status_matches("no"), 0).when(status_matches("yes"), 1)


def truncate_to_dollars(amount: str = AMOUNT) -> Column:
    """Truncate an amount toward zero to whole dollars."""
    return F.col(amount).cast("int")


def parse_date(name: str) -> Column:
    """Parse the named column strictly as MM/dd/yyyy. Malformed or invalid dates become null."""
    month = F.substring(name, 1, 2)
    day = F.substring(name, 4, 2)
    year = F.substring(name, 7, 4)
    date = F.concat_ws("-", year, month, day).try_cast("date")
    return F.when(F.col(name).rlike(_MONTH_DAY_YEAR), date)


def all_finite_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true when none of the columns is null, NaN or infinite.

    One comparison per column is enough, because Spark sorts NaN above infinity.
    """
    return " AND ".join(
        f"abs(double({identifier(name)})) < double('inf')" for name in columns
    )


def _quote_if_needed(value: str, quoted: bool) -> str:
    return f'"{value}"' if quoted else value
