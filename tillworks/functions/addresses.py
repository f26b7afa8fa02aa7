"""IP address and network expressions. Malformed input returns null or false instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADDRESS_BITS = 32
MAX_IPV4_ADDRESS = 2**ADDRESS_BITS - 1

# Address patterns: decimal octets that may be zero-padded, and hexadecimal IPv6 groups.
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_IPV4 = "[.]".join([_OCTET] * 4)
_HEXTET = "[0-9A-Fa-f]{1,4}"
_OPTIONAL_HEXTETS = f"(?:{_HEXTET}(?::{_HEXTET}){{0,6}})?"
_UNDER_EIGHT_HEXTETS = "(?!(?::*+[^:]++){8})"
_DOTTED_QUAD_PATTERN = r"\A\d{1,3}+\.\d{1,3}+\.\d{1,3}+\.\d{1,3}+\z"
CIDR_PATTERN = rf"\A{_IPV4}/(?:3[0-2]|[0-2]?[0-9])\z"
IPV6_PATTERN = rf"\A(?:{_HEXTET}(?::{_HEXTET}){{7}}|{_UNDER_EIGHT_HEXTETS}{_OPTIONAL_HEXTETS}::{_OPTIONAL_HEXTETS})\z"


def is_ipv6(text: Column) -> Column:
    """Check whether the text is an IPv6 address, allowing an embedded IPv4 address as the last two groups."""
    normalized = F.regexp_replace(text, rf":{_IPV4}\z", ":0:0")
    return F.when(text.contains(":"), normalized.rlike(IPV6_PATTERN)).otherwise(False)


def ipv4_to_long_sql(text: str) -> str:
    """Build the SQL expression for `ipv4_to_long`, so that SQL functions and DataFrame jobs share one definition."""
    octets = [
        f"try_cast(substring_index(substring_index({text}, '.', {n}), '.', -1) AS INT)"
        for n in (1, 2, 3, 4)
    ]
    # Range check: octet - 128 fits a TINYINT only for 0 to 255. This is several times faster than a regex check.
    terms = [
        f"(try_cast({octet} - 128 AS TINYINT) + 128L) * {256 ** (3 - n)}"
        for n, octet in enumerate(octets)
    ]
    return (
        f"CASE WHEN {text} RLIKE r'{_DOTTED_QUAD_PATTERN}' THEN {' + '.join(terms)} END"
    )


def ipv4_to_long(text: str) -> Column:
    """Convert the IPv4 address in a column or SQL expression to a long, or null if it is invalid."""
    return F.expr(ipv4_to_long_sql(text))


def prefix_length(cidr: Column) -> Column:
    """Extract the prefix length from a CIDR block such as ``10.4.0.0/22``, or null if it is invalid."""
    return F.when(
        cidr.rlike(CIDR_PATTERN), F.substring_index(cidr, "/", -1).cast("int")
    )


def network_size(prefix_len: Column) -> Column:
    """Return the number of addresses in a network with the given prefix length."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), ADDRESS_BITS - prefix_len
    )


def network_start(address: Column, prefix_len: Column) -> Column:
    """Return the numeric address with its host bits cleared."""
    return address.bitwiseAND(-network_size(prefix_len))
