"""Parse and format purchase lines: five comma-separated fields, without quoting or trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillworks.schemas import LINE_FIELDS

# Patterns for a date-like substring anywhere in a line, and for a valid price.
EVENT_DATE_PATTERN = "[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2}"
PRICE_PATTERN = r"\A *[+-]?[0-9]+(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)? *\z"

# Represents null in text dumps of a table.
NULL_MARKER = r"\N"


def extract_event_date_string(line: Column) -> Column:
    """Extract the first date-like substring in the line, even if it is inside the product name."""
    return F.regexp_substr(line, F.lit(EVENT_DATE_PATTERN))


def parse_event_date(line: Column) -> Column:
    """Parse the line's partition date; null unless the first match is a valid date with a four-digit year."""
    return extract_event_date_string(line).try_cast("date")


def parse_fields_sql(fields: str, is_dump: bool = False) -> list[str]:
    """Build select expressions that parse the array ``fields`` into the five purchase columns.

    Missing fields and malformed or non-finite prices become null, as does the null marker when ``is_dump``
    is set. The expressions are SQL strings so that DataFrame jobs and catalog views parse lines identically.
    """
    exprs = {
        name: f"get({fields}, {position})" for position, name in enumerate(LINE_FIELDS)
    }
    if is_dump:
        exprs |= {
            name: f"nullif({expr}, r'{NULL_MARKER}')"
            for name, expr in exprs.items()
            if name != "price"
        }
    price = f"try_cast({exprs['price']} AS FLOAT)"
    is_valid_price = (
        f"{exprs['price']} RLIKE r'{PRICE_PATTERN}' AND abs({price}) < float('inf')"
    )
    exprs["price"] = f"CASE WHEN {is_valid_price} THEN {price} END"
    return [f"{expr} AS {name}" for name, expr in exprs.items()]


def format_purchase_line() -> Column:
    """Format a purchase row as a line of a table dump."""
    fields = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_MARKER))
        for name in LINE_FIELDS
    ]
    return F.concat_ws(",", *fields)
