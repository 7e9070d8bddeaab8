"""Column expressions that decode one arrival record for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from metrolens import vocabulary as V
from metrolens.functions.text import strip_bracket_suffix

_MICROS = 1_000_000
_DAY_SECONDS = 86_400


def is_express(train_line: Column) -> Column:
    return F.coalesce(train_line.contains(V.EXPRESS_MARKER), F.lit(False))


def train_line(train_line_text: Column) -> Column:
    """The line text without its express suffix (for express trains only)."""
    return F.when(is_express(train_line_text), strip_bracket_suffix(train_line_text)).otherwise(train_line_text)


def service_class(train_line_text: Column, status_class: Column) -> Column:
    """Express trains keep their class as given; others default to local."""
    return F.when(is_express(train_line_text), status_class).otherwise(
        F.coalesce(status_class, F.lit(V.LOCAL_CLASS)))


def status_word(code: Column) -> Column:
    """Arrival status code to its word; unknown codes pass through."""
    pairs = []
    for k, v in V.ARRIVAL_STATUS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), code), code)


def eta_raw(barvl: Column) -> Column:
    """Seconds to arrival as the record states them."""
    return F.trim(barvl).try_cast("int")


def received_ts(recptn: Column) -> Column:
    """The record's 'yyyy-MM-dd HH:mm:ss[.f]' text as a wall-clock timestamp."""
    return recptn.try_cast("timestamp_ntz")


def report_ts(recptn: Column) -> Column:
    """As ``received_ts``, but null for text that isn't a whole date and time."""
    whole = recptn.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z")
    return F.when(whole, received_ts(recptn))


def _micros_of_day(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.date_trunc("DAY", ts), ts)


def _floor_seconds(micros: Column) -> Column:
    return ((micros - F.pmod(micros, F.lit(_MICROS))) / F.lit(_MICROS)).cast("long")


def age_time_of_day(as_of: Column, received: Column) -> Column:
    """Record age from the times of day alone, floored, modulo one day."""
    diff = _micros_of_day(as_of) - _micros_of_day(received)
    return F.pmod(_floor_seconds(diff), F.lit(_DAY_SECONDS))


def age_full(as_of: Column, received: Column) -> Column:
    """Record age from full timestamps, floored, never below zero."""
    secs = _floor_seconds(F.timestamp_diff("MICROSECOND", received, as_of))
    return F.when(secs.isNotNull(), F.greatest(secs, F.lit(0)))


def corrected_eta(barvl: Column, age: Column, clamp: bool = False) -> Column:
    """Raw estimate minus the record's age; null for the no-estimate sentinel '0'."""
    raw = eta_raw(barvl)
    eta = (raw - age).cast("int")
    if clamp:
        eta = F.when(eta.isNotNull(), F.greatest(eta, F.lit(0)))
    return F.when(barvl != F.lit("0"), eta)


def eta_label(eta_s: Column) -> Column:
    """'M분 S초 후 도착 예정' (minutes floored, omitted when zero), '-' when unknown."""
    m = F.floor(eta_s / 60).cast("long")
    s = (eta_s - m * 60).cast("long")
    tail = F.concat(s.cast("string"), F.lit(V.SECOND_WORD + " " + V.ARRIVAL_SUFFIX))
    return (F.when(eta_s.isNull(), F.lit("-"))
            .when(m == 0, tail)
            .otherwise(F.concat(m.cast("string"), F.lit(V.MINUTE_WORD + " "), tail)))


def received_label(recptn: Column) -> Column:
    """'HH시 mm분 S초' from the record time: seconds rounded half-even, unpadded,
    never carried into the minute."""
    clock = F.get(F.split(recptn, " "), 1)
    parts = F.split(clock, ":")
    secs = F.bround(F.get(parts, 2).try_cast("decimal(12,6)"), 0).cast("long")
    return F.concat(F.get(parts, 0), F.lit(V.HOUR_WORD + " "), F.get(parts, 1), F.lit(V.MINUTE_WORD + " "),
                    secs.cast("string"), F.lit(V.SECOND_WORD))
