"""The search for parents among the events and shocks that one task holds."""

import numpy as np
import pyarrow as pa

from tremorlake.functions import geo

# An event first tries so many blocks' worth of the last shocks of its tile, which settles most events.
RECENT_BLOCKS = 4

# In choosing how to halve shocks, the time that they reach counts as so many times the distance that they reach.
TIME_WEIGHT = 2


class ParentSearch:
    """Events and shocks have id, magnitude, tile and coordinates. Of two shocks, the greater number is preferred."""

    def __init__(
        self,
        events: pa.Table,
        shocks: pa.Table,
        km: float,
        micros: int,
        block_size: int,
    ):
        self._events = events
        self._shocks = shocks.sort_by([("t", "ascending"), ("id", "descending")])
        self._event, self._shock = (
            {
                name: rows[name].to_numpy()
                for name in ("magnitude", "tile", "t", *geo.AXES)
            }
            for rows in (self._events, self._shocks)
        )
        self._reach = geo.chord_km(km) ** 2
        self._block_size = block_size
        self._scales = {"t": TIME_WEIGHT * km / micros, **dict.fromkeys(geo.AXES, 1)}
        # An event's parent is numbered from `_first` to below `_beyond`; each find raises `_first` past itself.
        self._first = np.searchsorted(self._shock["t"], self._event["t"] - micros)
        self._beyond = np.searchsorted(self._shock["t"], self._event["t"])
        self._best = np.full(len(events), -1)

    def run(self) -> pa.Table:
        """(id, magnitude, parent_t, parent_id) of the events that have a parent here or are marked `is_first_tile`."""
        unsettled = self._try_recent_shocks()
        if len(unsettled):
            self._descend(
                unsettled,
                np.flatnonzero(
                    np.isin(self._shock["tile"], self._event["tile"][unsettled])
                ),
            )
        listed = np.flatnonzero(
            (self._best >= 0) | self._events["is_first_tile"].to_numpy()
        )
        # The rows compress better with the children of a parent side by side.
        listed = listed[np.argsort(self._best[listed], kind="stable")]
        events = self._events.select(["id", "magnitude"]).take(listed)
        parents = self._shocks.select(["t", "id"]).take(
            pa.array(self._best[listed], mask=self._best[listed] < 0)
        )
        return pa.table(
            [*events.columns, *parents.columns],
            ["id", "magnitude", "parent_t", "parent_id"],
        )

    def _try_recent_shocks(self) -> np.ndarray:
        """Walk each event back through the shocks of its tile, and return the events with some still untried."""
        tiles, tile_numbers = np.unique(self._shock["tile"], return_inverse=True)
        by_tile = np.argsort(tile_numbers, kind="stable")
        places = tile_numbers[by_tile] * len(by_tile) + by_tile
        events = np.flatnonzero(np.isin(self._event["tile"], tiles))
        offsets = np.searchsorted(tiles, self._event["tile"][events]) * len(by_tile)
        low, high = (
            np.searchsorted(places, offsets + bound[events])
            for bound in (self._first, self._beyond)
        )
        going = low < high
        for _ in range(RECENT_BLOCKS * self._block_size):
            if not going.any():
                break
            events, low, high = events[going], low[going], high[going] - 1
            found = self._is_stronger_and_near(events, by_tile[high])
            self._best[events[found]] = by_tile[high[found]]
            going = ~found & (low < high)
        return events[going]

    def _descend(self, events: np.ndarray, shocks: np.ndarray) -> None:
        """Halve the shocks again and again, taking along the events for which they may hold a better parent."""
        values = {name: self._shock[name][shocks] for name in self._scales}
        events = events[
            np.maximum(self._first[events], shocks[0])
            <= np.minimum(self._beyond[events] - 1, shocks[-1])
        ]
        events = events[
            self._event["magnitude"][events] < self._shock["magnitude"][shocks].max()
        ]
        points = ((self._event[axis][events], values[axis]) for axis in geo.AXES)
        events = events[
            sum((at - at.clip(box.min(), box.max())) ** 2 for at, box in points)
            <= self._reach
        ]
        if not len(events):
            return
        if len(shocks) == 1 or len(events) * len(shocks) <= self._block_size**3:
            self._try_all(events, shocks)
            return
        widest = max(values, key=lambda name: np.ptp(values[name]) * self._scales[name])
        halves = map(
            np.sort,
            np.array_split(shocks[np.argsort(values[widest], kind="stable")], 2),
        )
        for half in sorted(halves, key=lambda half: -half[-1]):
            self._descend(events, half)

    def _try_all(self, events: np.ndarray, shocks: np.ndarray) -> None:
        each = events[:, None]
        timely = (self._first[each] <= shocks) & (shocks < self._beyond[each])
        best = np.where(
            timely & self._is_stronger_and_near(each, shocks), shocks, -1
        ).max(axis=1)
        events, best = events[best >= 0], best[best >= 0]
        self._best[events], self._first[events] = best, best + 1

    def _is_stronger_and_near(
        self, events: np.ndarray, shocks: np.ndarray
    ) -> np.ndarray:
        distance = sum(
            (self._shock[axis][shocks] - self._event[axis][events]) ** 2
            for axis in geo.AXES
        )
        return (self._shock["magnitude"][shocks] > self._event["magnitude"][events]) & (
            distance <= self._reach
        )
