"""Strict parsers and category mappings for scraped text. Malformed values become null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    when,
)

_DAY_FIRST_TIMESTAMP_PATTERN = (
    r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)
# Allow at most 308 integer digits; longer values can overflow a double to infinity.
_DECIMAL_PATTERN = r"^ *-?[0-9]{1,308}(\.[0-9]+)? *\z"
_DOLLAR_AMOUNT_PATTERN = r"^\$[0-9]{1,15}\.[0-9]+\z"
_INTEGER_PATTERN = r"^ *-?[0-9]+(\.0+)? *\z"
_TIME_AGO_PATTERN = r"^(a|[0-9]{1,4}) (day|week|month)s? ago\z"

# Maps each broad category to its property types.
PROPERTY_BUCKETS = {
    "apartment": "loft, guest suite, condominium",
    "house": "townhouse, guesthouse, cottage, bungalow, cabin, tiny house, nature lodge, villa, earth house, "
    "castle, treehouse, chalet, lighthouse",
    "other": "farm stay, bed and breakfast, barn, train, boat, camper/rv, tent, hut, kezhan (china), "
    "casa particular (cuba), campsite, dome house, tipi",
    "serviced": "boutique hotel, serviced apartment, hotel, hostel, aparthotel",
}


def iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format.

    A plain cast also accepts ``2020-1-5`` and ``2020-01-05T``. Checking the length, the dashes and the last digit
    rejects those at half the cost of a regular expression.
    """
    has_dashes = (text.substr(5, 1) == "-") & (text.substr(8, 1) == "-")
    is_iso = (
        (octet_length(text) == 10)
        & has_dashes
        & text.substr(10, 1).between("0", "9")
        & (text >= "0001")
    )
    return when(is_iso, text.try_cast("date"))


def parse_day_first_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in strict ``dd/MM/yyyy HH:mm:ss`` format as ``timestamp_ntz``."""
    iso = concat(
        concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2)),
        text.substr(11, 9),
    )
    return when(text.rlike(_DAY_FIRST_TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))


def decimal(text: Column) -> Column:
    """Parse a plain decimal, ignoring surrounding spaces. Exponents, ``nan`` and ``inf`` are rejected."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse a whole number, such as ``3`` or ``3.0``, as the integer type ``data_type``. Overflow gives null."""
    return when(
        text.rlike(_INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(data_type)
    )


def money(text: Column) -> Column:
    """Parse ``$1,250.00`` as 1250.0, with a fast path for the most common format, such as ``$95.00``."""
    fallback = decimal(replace(replace(text, lit("$")), lit(",")))
    return when(
        text.rlike(_DOLLAR_AMOUNT_PATTERN), substr(text, lit(2)).try_cast("double")
    ).otherwise(fallback)


def percentage(text: Column) -> Column:
    """Parse ``95%`` as 95.0."""
    return decimal(replace(text, lit("%")))


def flag(text: Column) -> Column:
    """Parse ``t`` as 1 and ``f`` as 0."""
    return when(text == "t", 1).when(text == "f", 0)


def booked_flag(available: Column) -> Column:
    """Return 1 for an unavailable night, whether a guest booked it or the host blocked it."""
    return 1 - flag(available)


def parse_as_type(text: Column, data_type: str) -> Column:
    """Parse ``text`` as the Spark type ``data_type``. Empty strings become null."""
    if data_type == "string":
        return nullif(text, lit(""))
    if data_type in ("int", "bigint"):
        return parse_integer(text, data_type)
    return {"double": decimal, "date": iso_date}[data_type](text)


def parse_days_ago(text: Column) -> Column:
    """Convert lower-case text such as ``today``, ``yesterday``, ``a week ago`` or ``3 months ago`` to a day count."""
    count = regexp_extract(text, _TIME_AGO_PATTERN, 1)
    unit = regexp_extract(text, _TIME_AGO_PATTERN, 2)
    days_per_unit = (
        when(unit == "day", 1).when(unit == "week", 7).when(unit == "month", 30)
    )
    days_ago = days_per_unit * when(count == "a", 1).otherwise(count.try_cast("int"))
    return when(text == "today", 0).when(text == "yesterday", 1).otherwise(days_ago)


def parse_list_items(text: Column, brackets: str, quote: str) -> Column:
    """Parse a list such as ``{Wifi,"Pots, pans"}`` into distinct lower-case items.

    Returns an empty array if the enclosing brackets are missing.
    """
    opening, closing = brackets
    item_pattern = f"(?:{quote}[^{quote}]*+{quote}|[^,])++"
    raw_items = regexp_extract_all(
        substring(text, 2, length(text) - 2), lit(item_pattern), 0
    )
    cleaned_items = transform(
        raw_items, lambda item: lower(trim(replace(item, lit(quote))))
    )
    has_brackets = text.startswith(opening) & text.endswith(closing)
    return when(has_brackets, array_except(cleaned_items, lit([""]))).otherwise(array())


def property_bucket(property_type: Column) -> Column:
    """Map a lower-case property type to its broad category. Unmapped types pass through."""
    buckets = (
        when(property_type.isin(members.split(", ")), bucket)
        for bucket, members in PROPERTY_BUCKETS.items()
    )
    return coalesce(*buckets, property_type)


def luxury_flag(cancellation_policy: Column) -> Column:
    """Return 1 if the cancellation policy indicates a luxury listing, otherwise 0."""
    return when(cancellation_policy.contains("luxury"), 1).otherwise(0)
