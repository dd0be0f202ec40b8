"""Client-address expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_IPV4 = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"
_IPV6 = r"^[0-9A-Fa-f:.]*:[0-9A-Fa-f:.]*\z"


def ipv4_number(ip: Column) -> Column:
    """a*2^24 + b*2^16 + c*2^8 + d for four dot-joined groups of 1 to 3
    decimal digits each at most 255; NULL for anything else (IPv6, '-',
    signs, spaces, five groups ...)."""
    # Only read when the whole address has the form, so cutting at the dots will do.
    octets = [F.substring_index(F.substring_index(ip, ".", i), ".", -1).try_cast("long") for i in range(1, 5)]
    ok = ip.rlike(_IPV4)
    for o in octets:
        ok = ok & (o <= 255)
    number = (
        octets[0] * F.lit(16777216)
        + octets[1] * F.lit(65536)
        + octets[2] * F.lit(256)
        + octets[3]
    )
    return F.when(ok, number)


def address_kind(ip: Column) -> Column:
    """'missing' for '-' or '', 'ipv4', 'ipv6' (has ':' and only hex digits,
    ':' and '.'), else 'invalid'."""
    return (
        F.when(ip.isNull() | (ip == "-") | (ip == ""), F.lit("missing"))
        .when(ipv4_number(ip).isNotNull(), F.lit("ipv4"))
        .when(ip.rlike(_IPV6), F.lit("ipv6"))
        .otherwise(F.lit("invalid"))
    )


def ipv6_bits(ip: Column) -> Column:
    """The 128 binary digits of an IPv6 address as text; NULL for anything else.

    Takes full form, one '::' for one or more zero groups, and a dotted IPv4
    tail; letter case and leading zeros don't matter."""
    tail = ipv4_number(F.regexp_extract(ip, r":([0-9.]+)\z", 1))
    tail_groups = F.concat(
        F.hex(F.shiftright(tail, 16)), F.lit(":"), F.hex(tail.bitwiseAND(F.lit(0xFFFF)))
    )
    plain = F.when(ip.contains("."), F.concat(F.regexp_extract(ip, r"^(.*:)[0-9.]+\z", 1), tail_groups)).otherwise(ip)
    halves = F.split(plain, "::", -1)

    def groups(half: Column) -> Column:
        return F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":", -1))

    left = groups(F.get(halves, 0))
    right = F.coalesce(groups(F.get(halves, 1)), F.array().cast("array<string>"))
    n = F.size(left) + F.size(right)
    short = F.size(halves) == 2
    well_formed = (
        (F.size(halves) <= 2)
        & F.when(short, n <= 7).otherwise(n == 8)
        & F.forall(F.concat(left, right), lambda g: g.rlike(r"^[0-9A-Fa-f]{1,4}\z"))
    )
    every = F.concat(left, F.array_repeat(F.lit("0"), F.greatest(F.lit(8) - n, F.lit(0))), right)
    bits = F.array_join(F.transform(every, lambda g: F.lpad(F.conv(g, 16, 2), 16, "0")), "")
    return F.when(ip.contains(":") & well_formed, bits)
