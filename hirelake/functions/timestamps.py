"""Timestamp expressions: the ISO-8601 insert grammar, backup text, UTC calendar parts.

Everything is built from Spark's own expressions (regular expressions, ``try_make_timestamp``
and epoch arithmetic), so it stays inside whole-stage code generation. None of it depends on the
session time zone: instants are converted through epoch microseconds and UTC calendar days.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.text import floor_div

# Grammar of hire times accepted on insert: a date, optionally followed by any one separator
# character, the hour, optional minutes and seconds, an optional fraction of exactly 3 or 6
# digits and an optional offset (Z or +HH:MM / -HH:MM).
ISO_INSTANT_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}(.([01]\d|2[0-3])(:[0-5]\d(:[0-5]\d(\.\d{3}(\d{3})?)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?)?$"
)

# The same grammar with capture groups for year, month, day, hour, minute, second, fraction
# and offset; the fraction group is filled in per variant below.
_ISO_PARTS = (
    r"^(\d{4})-(\d{2})-(\d{2})(?:.([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.({frac}))?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?)?$"
)
STRICT_FRACTION = r"\d{3}|\d{6}"
WIDE_FRACTION = r"\d{1,6}"

# Backup text: YYYY-MM-DDTHH:MM:SS, an optional fraction of 1 to 6 digits, then Z or the
# legacy +00:00Z ending.
BACKUP_TEXT_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|\+00:00Z)$"

# Largest offset from UTC that a time may carry, in minutes (18 hours).
MAX_OFFSET_MINUTES = 18 * 60

MICROS_PER_DAY = 86_400_000_000


# Pattern that Spark's datetime parser applies once the grammar has been checked: the text is
# first given a T separator, an hour for a bare date and a Z when it has no offset.
_PARSE_FORMAT = "yyyy-MM-dd'T'HH[:mm[:ss[.SSSSSS]]]XXX"
_BACKUP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def parse_iso_instant(text: Column, wide_fraction: bool = False) -> Column:
    """The UTC instant named by ``text`` under the insert grammar, or null when it fails.

    Z means +00:00 and no offset means UTC. A bare date is midnight. Impossible dates and times
    (February 30th), offsets beyond 18 hours and offset minutes over 59 fail. With
    ``wide_fraction`` the fraction may have 1 to 6 digits, as CSV loads allow.

    One regular expression checks the grammar; Spark's datetime parser (strict resolver) then
    reads the text, after the separator is made a T, a bare date gets hour 00 and a text
    without offset gets Z. An offset sign can only stand after the hour, so it is found at the
    sixth character from the end of texts of at least 19 characters.
    """
    pattern = _ISO_PARTS.replace("{frac}", WIDE_FRACTION if wide_fraction else STRICT_FRACTION)
    n = F.length(text)
    has_offset = F.endswith(text, F.lit("Z")) | (
        (n >= 19) & F.substring(text, -6, 1).isin("+", "-"))
    timed = F.when(n == 10, F.concat(text, F.lit("T00"))) \
        .otherwise(F.overlay(text, F.lit("T"), 11, 1))
    full = F.when(has_offset, timed).otherwise(F.concat(timed, F.lit("Z")))
    parsed = F.try_to_timestamp(full, F.lit(_PARSE_FORMAT))
    return F.when(text.rlike(pattern) & (F.substring(text, 1, 4) != "0000"), parsed)


def is_iso_instant(text: Column, wide_fraction: bool = False) -> Column:
    """True when ``text`` is a valid insert time, false otherwise (null text gives false)."""
    return F.coalesce(parse_iso_instant(text, wide_fraction).isNotNull(), F.lit(False))


def decode_backup_text(text: Column) -> Column:
    """The UTC instant of backup text (valid or legacy ending), or null when it does not decode."""
    legacy = F.endswith(text, F.lit("+00:00Z"))
    valid = F.when(legacy, F.concat(F.substring(text, F.lit(1), F.length(text) - 7), F.lit("Z"))) \
        .otherwise(text)
    parsed = F.try_to_timestamp(valid, F.lit(_BACKUP_FORMAT))
    return F.when(text.rlike(BACKUP_TEXT_PATTERN) & (F.substring(text, 1, 4) != "0000"), parsed)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(floor_div(micros, F.lit(MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    return F.year(utc_day(ts)).cast("int")


def utc_quarter(ts: Column) -> Column:
    return F.quarter(utc_day(ts)).cast("int")


def encode_backup_text(ts: Column, legacy: bool = False) -> Column:
    """UTC text YYYY-MM-DDTHH:MM:SS, a point and six digits only for a non-zero fraction, then Z.

    ``legacy`` ends the text with +00:00Z instead, as older backups were written.
    """
    micros = F.unix_micros(ts)
    tod = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hh = F.lpad(floor_div(tod, F.lit(3_600_000_000)).cast("string"), 2, "0")
    mm = F.lpad(F.pmod(floor_div(tod, F.lit(60_000_000)), F.lit(60)).cast("string"), 2, "0")
    ss = F.lpad(F.pmod(floor_div(tod, F.lit(1_000_000)), F.lit(60)).cast("string"), 2, "0")
    frac = F.pmod(tod, F.lit(1_000_000))
    frac_text = F.when(frac != 0, F.concat(F.lit("."), F.lpad(frac.cast("string"), 6, "0"))) \
        .otherwise(F.lit(""))
    day = F.date_format(utc_day(ts), "yyyy-MM-dd")
    ending = F.lit("+00:00Z" if legacy else "Z")
    return F.concat(day, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, frac_text, ending)


def year_start(year: int) -> datetime:
    return datetime(year, 1, 1, tzinfo=timezone.utc)


def in_utc_year(ts: Column, year: int) -> Column:
    """A range test on the raw column, so Parquet scans can push both bounds down."""
    return (ts >= F.lit(year_start(year))) & (ts < F.lit(year_start(year + 1)))
