"""Dispatch against plan, minute by minute, for some unit-days at a time.

Spark brings together the rows of each unit-day: its plan, limit and acceptance
pieces, what is known of its half-hours (the price ladder, the half-hourly plan) and
the first minute of the unit's next day with data.  Here
the minutes of a few unit-days are laid out as arrays, so a minute costs a few
additions and never becomes a table row of its own unless it is asked for.  A missing
value is NaN in an array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from gridflow.config import BAND_DEPTH

PLAN, LIMIT, ACCEPTED = range(3)
SIDES = {"offer": 1.0, "bid": -1.0}

MINUTE = 60_000_000
HALF_HOUR = 30 * MINUTE
DAY = 1440 * MINUTE
# Places kept for the microseconds of one unit-day, which start in their middle.
SPAN, MIDDLE = 4 * DAY, 2 * DAY
# Unit-days whose minutes are held at once.
TOGETHER = 64


def band_bit(side: str, k: int) -> int:
    """The bit that marks band ``k`` of a side as unable to hold volume."""
    return 1 << (k - 1 + (BAND_DEPTH if side == "bid" else 0))


NO_LADDER = sum(band_bit(side, k) for side in SIDES for k in range(2, BAND_DEPTH + 1))


def _array(values: pa.Array, kind) -> np.ndarray:
    """The values as numbers, times in microseconds; without a value NaN, or 0."""
    through = pa.float64() if kind is np.float64 else pa.int64()
    return values.cast(through).fill_null(np.nan if kind is np.float64 else 0).to_numpy(zero_copy_only=False)


def _unnest(lists: pa.Array) -> tuple[dict[str, pa.Array], np.ndarray]:
    """The columns of listed structures, and the list that each lies in."""
    names = [f.name for f in lists.type.value_type]
    return dict(zip(names, lists.flatten().flatten())), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


class UnitDays:
    """Some unit-days with their rows in order, and their minutes as arrays.

    A minute's place is one number that orders by unit-day, then time."""

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.rows, self.of_row = _unnest(batch["rows"])
        self.half_hours, self.of_half_hour = _unnest(batch["half_hours"])
        self.midnight = _array(batch["day"].cast(pa.int32()), np.int64) * DAY
        self.kind = self.column("kind", np.int64)
        self.time = self.column("from_time", np.int64)

    def column(self, name: str, kind=np.float64) -> np.ndarray:
        return _array(self.rows[name], kind)

    def next_day(self, name: str, kind=np.float64) -> np.ndarray:
        """A value of the first minute of each unit's next day with data."""
        return _array(self.batch["next_" + name], kind)

    def place(self, unit_day, time):
        return unit_day * SPAN + MIDDLE + time - self.midnight[unit_day]

    def when(self, place):
        return place % SPAN - MIDDLE + self.midnight[place // SPAN]

    def levels(self, only_first: bool = False) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For plan, limit and accepted level: the places of minutes with one, the
        level and its row.  Of the rows that share a minute the last one counts."""
        low, high, n = (self.column(c, np.int64) for c in ("i_lo", "i_hi", "n_minutes"))
        start, end = self.column("from_level"), self.column("to_level")
        if only_first:
            starts = np.full(len(self.batch), np.iinfo(np.int64).max)
            timed = np.flatnonzero((self.kind == PLAN) | (self.kind == ACCEPTED))
            np.minimum.at(starts, self.of_row[timed], self.time[timed] + low[timed] * MINUTE)
            known = starts[self.of_row] < np.iinfo(np.int64).max
            i = np.where(known, starts[self.of_row] - self.time, -MINUTE) // MINUTE
            low, high = np.where((low <= i) & (i <= high), i, 1), np.where((low <= i) & (i <= high), i, 0)
        found = {}
        for kind in (PLAN, LIMIT, ACCEPTED):
            rows = np.flatnonzero(self.kind == kind)
            minutes = high[rows] - low[rows] + 1
            row = np.repeat(rows, minutes)
            i = np.arange(len(row)) - np.repeat(np.cumsum(minutes) - minutes - low[rows], minutes)
            place = self.place(self.of_row[row], self.time[row] + i * MINUTE)
            order = np.argsort(place, kind="stable")
            order = order[np.append(place[order][1:] != place[order][:-1], True)] if len(order) else order
            row, i, place = row[order], i[order], place[order]
            level = np.where(n[row] == 0, end[row], start[row] + (end[row] - start[row]) * i / np.maximum(n[row], 1))
            found[kind] = place, level, row
        return found

    def minutes(self, only_first: bool = False) -> dict[str, np.ndarray]:
        """Every minute with a plan or an accepted level: its ``place``, the capped
        plan ``F``, the accepted level ``B`` and the row of the acceptance."""
        levels = self.levels(only_first)
        place = np.union1d(levels[PLAN][0], levels[ACCEPTED][0])

        def lay(kind: int, column: int = 1) -> np.ndarray:
            at, out = np.searchsorted(place, levels[kind][0]), np.full(len(place), np.nan)
            here = np.flatnonzero(place[np.minimum(at, len(place) - 1)] == levels[kind][0]) if len(place) else at[:0]
            out[at[here]] = levels[kind][column][here]
            return out

        plan, limit, accepted = lay(PLAN), lay(LIMIT), lay(ACCEPTED)
        limit[np.isnan(plan)] = np.nan
        return {"place": place, "F": np.where(plan > limit, limit, plan), "B": np.where(accepted > limit, limit, accepted),
                "acceptance": lay(ACCEPTED, 2)}

    def half_hour(self, place: np.ndarray, with_value: str) -> np.ndarray:
        """Where each minute's half-hour is among ``half_hours`` that have a value, or -1."""
        there = np.flatnonzero(np.asarray(self.half_hours[with_value].is_valid()))
        if not len(there):
            return np.full(len(place), -1)
        begins = self.place(self.of_half_hour[there], _array(self.half_hours["at"], np.int64)[there])
        wanted = self.place(place // SPAN, self.when(place) // HALF_HOUR * HALF_HOUR)
        order = np.argsort(begins, kind="stable")
        at = order[np.minimum(np.searchsorted(begins, wanted, sorter=order), len(order) - 1)]
        return np.where(begins[at] == wanted, there[at], -1)

    def of_ladder(self, place: np.ndarray) -> Callable:
        """A function that gives a value of the ladder of each minute's half-hour."""
        at = self.half_hour(place, "unpriced")

        def value(name: str, missing=np.nan, kind=np.float64) -> np.ndarray:
            return np.where(at < 0, missing, np.append(_array(self.half_hours[name], kind), missing)[at])

        return value


def _fill(d: np.ndarray, widths: list[np.ndarray]) -> np.ndarray:
    """MW of ``d`` in each band of non-negative ``widths``, filled in order.

    Band 1 takes ``d`` up to its width, floored by nothing; every other band what is
    left beyond those before it, from zero to its width.  A missing width is
    unbounded."""
    out, before = [np.fmin(d, widths[0])], widths[0]
    for width in widths[1:]:
        out.append(np.fmin(np.fmax(d - before, 0.0), width))
        before = before + width
    return np.array(out)


def _roll_down(volume: np.ndarray, side: str, unpriced: np.ndarray) -> np.ndarray:
    """Move unpriced volume inward, from band 5 towards band 1.

    A band that holds volume and is unpriced adds it to the band before, where adding
    to a missing band loses it, and is left at zero.  Band 1 has nowhere to move its
    volume to."""
    for k in range(BAND_DEPTH, 0, -1):
        move = (volume[k - 1] * SIDES[side] > 0) & (unpriced & band_bit(side, k) != 0)
        if k > 1:
            volume[k - 2] = np.where(move, volume[k - 2] + volume[k - 1], volume[k - 2])
        volume[k - 1] = np.where(move, 0.0, volume[k - 1])
    return volume


def energy(days: UnitDays, bands: bool, max_gap_minutes: int | None) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Energy (MWh) of each minute between it and the unit's next row: plan ``FV``,
    remaining plan ``co``, ``bid`` and ``offer``; and per band, for the minutes
    ``at`` that have an accepted level and a next one."""
    m = days.minutes()
    # The first minute of the next day stands behind a day's last one, as another row.
    following = np.flatnonzero(np.asarray(days.batch["next_ts"].is_valid()))
    place = np.append(m["place"], following * SPAN + SPAN - 1)
    order = np.argsort(place, kind="stable")
    real = order < len(m["place"])
    place = place[order]

    def lay(own: np.ndarray, name: str, kind=np.float64) -> np.ndarray:
        return np.append(own, days.next_day(name, kind)[following])[order]

    F, B, time = lay(m["F"], "F"), lay(m["B"], "B"), lay(days.when(m["place"]), "ts", np.int64)
    ladder = days.of_ladder(m["place"])
    unpriced = np.append(ladder("unpriced", NO_LADDER, np.int64), np.zeros(len(following), np.int64))[order]

    step = np.diff(time, append=0) // MINUTE
    joined = np.diff(place // SPAN, append=-1) == 0
    if max_gap_minutes is not None:
        joined &= step <= max_gap_minutes
    hours = np.where(joined, step / 60.0, np.nan)
    next_F, next_B = (np.where(joined, np.append(x[1:], np.nan), np.nan) for x in (F, B))
    BV = (B + next_B) / 2 * hours
    FV = (F + np.where(np.isnan(next_F), F, next_F)) / 2 * hours
    up, down = (B > F) | (next_B > next_F), (B < F) | (next_B < next_F)
    known = ~np.isnan(BV)
    out = {
        "FV": FV,
        "offer": np.where(up & known, np.fmax(BV - FV, 0.0), np.nan),
        "bid": np.where(unpriced & band_bit("bid", 1) != 0, 0.0, np.where(down & known, np.fmin(BV - FV, 0.0), np.nan)),
        "co": np.select([~known & (FV > 0), ~known & (up | down), up, down], [FV, np.nan, FV, BV], FV),
        "place": place, "ts": time, "nx_ts": np.where(joined, np.append(time[1:], 0), np.iinfo(np.int64).min),
        "acceptance": np.append(m["acceptance"], np.full(len(following), np.nan))[order],
    }
    by_band = {}
    if bands:
        D = B - F
        told = np.flatnonzero(~np.isnan(D))
        first = np.flatnonzero(joined[told] & (np.diff(told, append=-1) == 1))
        at = told[first]
        by_band["at"] = (np.cumsum(real) - 1)[at]
        for side, sign in SIDES.items():
            names = [f"{side}_width_{k}" for k in range(1, BAND_DEPTH + 1)]
            widths = [sign * lay(ladder(c), c)[told] for c in names]
            mw = sign * _fill(sign * D[told], widths)
            volume = (mw[:, first] + mw[:, first + 1]) / 2 * hours[at]
            volume[sign * volume < 0] = np.nan
            for k, v in enumerate(_roll_down(volume, side, unpriced[at]), 1):
                by_band[f"{side}_vol_{k}"] = v
    return {c: v[real] for c, v in out.items()}, by_band


def _table(days: UnitDays, place: np.ndarray, columns: dict) -> pa.RecordBatch:
    keys = {c: days.batch[c].take(pa.array(place // SPAN)) for c in ("unit_id", "day")}
    return pa.RecordBatch.from_pydict(keys | columns)


def _time(micros: np.ndarray, missing=None) -> pa.Array:
    return pa.array(micros, pa.int64(), mask=missing).cast(pa.timestamp("us"))


def _value(x: np.ndarray) -> pa.Array:
    return pa.array(x, pa.float64(), mask=np.isnan(x))


def over(make: Callable[[UnitDays], pa.RecordBatch]) -> Callable:
    """A function for ``mapInArrow`` that makes rows of a few unit-days at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TOGETHER):
                yield make(UnitDays(batch.slice(at, TOGETHER)))

    return run


def first_minutes(days: UnitDays, widths: list[str]) -> pa.RecordBatch:
    """The first minute of each unit-day: its time, ``B``, ``F`` and the
    widths of its half-hour's ladder."""
    m = days.minutes(only_first=True)
    ladder = days.of_ladder(m["place"])
    return _table(days, m["place"], {"ts": _time(days.when(m["place"])), "B": _value(m["B"]), "F": _value(m["F"]), **{c: _value(ladder(c)) for c in widths}})


def minute_rows(days: UnitDays, max_gap_minutes: int | None) -> pa.RecordBatch:
    """One row per minute with its energy, its next row's time and its acceptance."""
    e, _ = energy(days, False, max_gap_minutes)
    none = np.isnan(e["acceptance"])
    accepted = days.column("acceptance_number", np.int64)[np.where(none, 0, e["acceptance"]).astype(np.int64)]
    return _table(days, e["place"], {
        "ts": _time(e["ts"]), "nx_ts": _time(e["nx_ts"], e["nx_ts"] == np.iinfo(np.int64).min), "acc_number": pa.array(accepted, pa.int64(), mask=none),
        **{c: _value(e[c]) for c in ("FV", "co", "bid", "offer")}})


def half_hours(days: UnitDays, bands: bool, max_gap_minutes: int | None, known: dict[str, list[str]]) -> pa.RecordBatch:
    """Sums of each half-hour with a minute.  An empty plan or remaining plan is 0; of
    the other sums 0 is missing.  ``known`` lists columns of the half-hours to add, by
    a column that has a value wherever they are known."""
    e, by_band = energy(days, bands, max_gap_minutes)
    begins = e["ts"] // HALF_HOUR * HALF_HOUR
    new = np.append(True, (np.diff(begins) != 0) | (np.diff(e["place"] // SPAN) != 0))[:len(begins)]
    half_hour = np.cumsum(new) - 1
    total = lambda x, of: np.bincount(of, np.where(np.isnan(x), 0.0, x), new.sum()).astype(np.float64)
    or_none = lambda x: pa.array(x, pa.float64(), mask=x == 0)
    columns = {"ts": _time(begins[new])}
    columns |= {name: pa.array(total(e[c], half_hour)) for name, c in (("fpn_volume", "FV"), ("co_volume", "co"))}
    columns |= {f"{side}_volume": or_none(total(e[side], half_hour)) for side in ("bid", "offer")}
    if bands:
        of = half_hour[by_band["at"]]
        columns |= {c: or_none(total(by_band[c], of)) for side in ("bid", "offer") for c in (f"{side}_vol_{k}" for k in range(1, BAND_DEPTH + 1))}
    for with_value, names in known.items():
        at = days.half_hour(e["place"][new], with_value)
        columns |= {c: days.half_hours[c].take(pa.array(at, mask=at < 0)) for c in names}
    return _table(days, e["place"][new], columns)
